"""The engineered fraud features. See ``riskloom.operators.formulas`` for the template syntax."""

from collections.abc import Mapping, Sequence

from riskloom.functions import sql
from riskloom.functions.sql import flag
from riskloom.operators.formulas import Formula

# Replaces a zero denominator, so that a nonzero value divided by zero yields a very large ratio.
DENOMINATOR_EPSILON = 1e-10

# Ratio features as (name, numerator, denominator).
RATIOS = (
    ("amount_vs_avg_ratio", "transaction_amount", "avg_transaction_amount"),
    ("amount_vs_std_ratio", "transaction_amount", "std_transaction_amount"),
    ("hourly_vs_daily_ratio", "transactions_last_1h", "transactions_last_24h"),
    ("failed_vs_total_ratio", "failed_login_attempts", "num_prev_transactions"),
    ("ip_vs_device_shared_ratio", "shared_ip_users", "shared_device_users"),
)
# Long-tailed columns that are log-transformed in the base pipeline.
BASE_LOG_COLUMNS = (
    "transaction_amount",
    "avg_transaction_amount",
    "std_transaction_amount",
    "account_age_days",
    "distance_from_home",
    "num_prev_transactions",
)
# Columns that get a percentile rank.
RANKED_COLUMNS = (
    "transaction_amount",
    "distance_from_home",
    "ip_risk_score",
    "merchant_risk",
    "country_risk",
    "account_age_days",
)
# Columns that are checked for outliers.
OUTLIER_COLUMNS = (
    "transaction_amount",
    "distance_from_home",
    "transactions_last_1h",
    "transactions_last_24h",
    "failed_login_attempts",
)
# Columns that are frequency-encoded.
FREQUENCY_COLUMNS = ("device_type",)
# Risk score columns and the upper bound of each risk band.
RISK_SCORE_COLUMNS = ("ip_risk_score", "merchant_risk", "country_risk")
RISK_BANDS = {"very_low": 0.2, "low": 0.4, "medium": 0.6, "high": 0.8, "very_high": 1.0}
# Exclusive upper bound of each tenure band, as account age in days.
TENURE_BANDS = {
    "very_new": 7,
    "new": 30,
    "established": 90,
    "mature": 365,
    "veteran": None,
}
# Exclusive end hour of each daypart. The first starts at 6, and the remaining hours count as night.
DAYPARTS = {"morning": 12, "afternoon": 18, "evening": 22}
DAY_START_HOUR = 6

_HIGH_AMOUNT = "{transaction_amount} > {transaction_amount.median}"
# The trust score is treated as a percentage although it mostly lies in [0, 1]; the models in use were trained that way.
_DEVICE_RISK = "(1 - {device_trust_score} / 100)"
_RISK_SCORE_PLACEHOLDERS = [f"{{{name}:optional}}" for name in RISK_SCORE_COLUMNS]

_NIGHT_TIME = Formula(
    "is_night_time",
    flag("{time_of_day} >= 0 AND {time_of_day} <= 6 OR {time_of_day} >= 22"),
)
_COMBINED_RISK = Formula(
    "combined_risk",
    "try_divide({}, {})".format(
        " + ".join(f"coalesce({score}, 0)" for score in _RISK_SCORE_PLACEHOLDERS),
        " + ".join(flag(f"{score} IS NOT NULL") for score in _RISK_SCORE_PLACEHOLDERS),
    ),
)

INTERACTION_FORMULAS = (
    Formula("risk_interaction", "{ip_risk_score} * " + _DEVICE_RISK),
    Formula("merchant_country_risk", "{merchant_risk} * {country_risk}"),
    Formula(
        "amount_zscore",
        "try_divide({transaction_amount} - {avg_transaction_amount}, {std_transaction_amount} + 1e-6D)",
        only_if="{std_transaction_amount.mean} > 0",
    ),
    Formula(
        "hourly_concentration",
        "try_divide({transactions_last_1h}, {transactions_last_24h} + 1)",
    ),
    Formula(
        "tx_per_day_age", "try_divide({num_prev_transactions}, {account_age_days} + 1)"
    ),
    Formula("new_location_distance", "{is_new_country} * {distance_from_home}"),
    Formula("failed_login_amount", "{failed_login_attempts} * {transaction_amount}"),
    Formula("total_shared_users", "{shared_ip_users} + {shared_device_users}"),
    Formula("shared_resource_product", "{shared_ip_users} * {shared_device_users}"),
    _NIGHT_TIME,
    Formula("is_weekend", flag("{day_of_week} >= 5")),
    Formula(
        "chargeback_high_amount", "{has_chargeback_history} * " + flag(_HIGH_AMOUNT)
    ),
    Formula("high_risk_high_amount", "{ip_risk_score} * {transaction_amount}"),
    Formula("failed_login_risk", "{failed_login_attempts} * {ip_risk_score}"),
    Formula("new_country_amount", "{is_new_country} * {transaction_amount}"),
    Formula("ip_risk_squared", "{ip_risk_score} * {ip_risk_score}"),
    Formula("merchant_risk_squared", "{merchant_risk} * {merchant_risk}"),
    Formula("country_risk_squared", "{country_risk} * {country_risk}"),
    _COMBINED_RISK,
)

VELOCITY_FORMULAS = (
    Formula(
        "tx_burst_ratio",
        "try_divide({transactions_last_1h}, {transactions_last_24h} / 24 + 0.1D)",
    ),
    Formula("is_tx_burst", flag("{tx_burst_ratio} > 3")),
    Formula(
        "amount_deviation_ratio",
        "try_divide({transaction_amount}, {avg_transaction_amount} + 1)",
    ),
    Formula("is_unusual_amount", flag("{amount_deviation_ratio} > 3")),
)

# Indicator columns that are summed into risk_flag_count.
_RISK_FLAGS = (
    "is_new_country",
    "has_chargeback_history",
    "has_failed_logins",
    "is_tx_burst",
    "is_unusual_amount",
    "is_night_time",
)
COMPOSITE_FORMULAS = (
    Formula("has_failed_logins", flag("{failed_login_attempts} > 0")),
    Formula(
        "risk_flag_count",
        " + ".join(f"coalesce({{{name}:optional}}, 0D)" for name in _RISK_FLAGS),
    ),
    Formula(
        "weighted_risk_impact",
        "try_divide({combined_risk} * {transaction_amount}, {transaction_amount.max})",
    ),
)
# Interaction features that COMPOSITE_FORMULAS depends on, in addition to VELOCITY_FORMULAS.
COMPOSITE_INPUTS = (_NIGHT_TIME, _COMBINED_RISK)

DEVICE_FORMULAS = (
    Formula("max_shared_users", "greatest({shared_ip_users}, {shared_device_users})"),
    Formula("is_shared_resource", flag("{max_shared_users} > 1")),
    Formula("trust_risk_discrepancy", "{ip_risk_score} - " + _DEVICE_RISK),
)


def build_ratio_formulas(epsilon: float = DENOMINATOR_EPSILON) -> list[Formula]:
    """Build the ratio features in ``RATIOS``, replacing zero denominators with ``epsilon``."""
    epsilon_sql = sql.double(epsilon)
    return [
        Formula(name, f"{{{num}}} / IF({{{denom}}} = 0, {epsilon_sql}, {{{denom}}})")
        for name, num, denom in RATIOS
    ]


def build_log_formulas(columns: Sequence[str]) -> list[Formula]:
    """Build ``ln(1 + x)`` features for the columns that are non-negative in the training data."""
    return [
        Formula(f"{name}_log", f"log1p({{{name}}})", only_if=f"{{{name}.min}} >= 0")
        for name in columns
    ]


def build_outlier_formulas(
    columns: Sequence[str] = OUTLIER_COLUMNS, z_threshold: float = 2
) -> list[Formula]:
    """Build z-scores using the sample standard deviation, an outlier flag per column, and a total outlier count."""
    z_scores = [
        Formula(
            f"{c}_zscore",
            f"({{{c}}} - {{{c}.mean}}) / {{{c}.sample_std}}",
            only_if=f"{{{c}.sample_std}} > 0",
        )
        for c in columns
    ]
    flags = [
        Formula(
            f"{c}_is_outlier", flag(f"abs({{{c}_zscore}}) > {sql.double(z_threshold)}")
        )
        for c in columns
    ]
    count_sql = " + ".join(
        f"coalesce({{{formula.name}:optional}}, 0)" for formula in flags
    )
    return [*z_scores, *flags, Formula("total_outlier_count", f"int({count_sql})")]


def build_risk_band_formulas(
    columns: Sequence[str] = RISK_SCORE_COLUMNS, bands: Mapping[str, float] = RISK_BANDS
) -> list[Formula]:
    """Build one indicator per column and risk band. Upper bounds are inclusive, and the first band also includes 0."""
    formulas = []
    for name in columns:
        lower_condition = f"{{{name}}} >= 0"
        for band, upper in bands.items():
            formulas.append(
                Formula(
                    f"{name}_bin_{band}",
                    flag(f"{lower_condition} AND {{{name}}} <= {sql.double(upper)}"),
                )
            )
            lower_condition = f"{{{name}}} > {sql.double(upper)}"
    return formulas


def _build_band_formulas(
    prefix: str, column: str, start: int | None, ends: Mapping[str, int | None]
) -> list[Formula]:
    """Build one indicator for each consecutive ``[start, end)`` band. None leaves that side unbounded."""
    formulas = []
    for band, end in ends.items():
        conditions = [
            f"{{{column}}} {op} {bound}"
            for op, bound in ((">=", start), ("<", end))
            if bound is not None
        ]
        formulas.append(Formula(f"{prefix}_{band}", flag(" AND ".join(conditions))))
        start = end
    return formulas


def _build_cyclical_formulas(prefix: str, column: str, period: int) -> list[Formula]:
    return [
        Formula(f"{prefix}_{func}", f"{func}(2 * pi() * {{{column}}} / {period})")
        for func in ("sin", "cos")
    ]


TIME_FORMULAS = (
    *_build_cyclical_formulas("time", "time_of_day", 24),
    *_build_cyclical_formulas("day", "day_of_week", 7),
    *_build_band_formulas("time", "time_of_day", DAY_START_HOUR, DAYPARTS),
    Formula(
        "time_night",
        flag(
            f"{{time_of_day}} < {DAY_START_HOUR} OR {{time_of_day}} >= {DAYPARTS['evening']}"
        ),
    ),
)

ACCOUNT_AGE_FORMULAS = (
    *_build_band_formulas("account", "account_age_days", None, TENURE_BANDS),
    Formula("is_new_account", flag(f"{{account_age_days}} < {TENURE_BANDS['new']}")),
    Formula("new_account_high_tx", "{is_new_account} * " + flag(_HIGH_AMOUNT)),
)
