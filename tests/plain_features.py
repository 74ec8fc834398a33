"""Pandas reference implementation of the engineered train and test features, before clipping and standardisation."""

import numpy as np
import pandas as pd

from riskloom.plans.features import (
    BASE_LOG_COLUMNS,
    RANKED_COLUMNS,
    RISK_SCORE_COLUMNS,
    RATIOS,
    OUTLIER_COLUMNS,
)
from riskloom.schema import CATEGORICAL, NUMERIC
from tests import brute_force


def impute_mode(train: pd.DataFrame, df: pd.DataFrame) -> pd.DataFrame:
    return df[list(CATEGORICAL)].fillna(train[list(CATEGORICAL)].mode().iloc[0])


def base(train: pd.DataFrame, test: pd.DataFrame) -> list[pd.DataFrame]:
    donors = train[list(NUMERIC)].to_numpy()
    train_numeric, test_numeric = (
        pd.DataFrame(
            brute_force.impute_knn(df[list(NUMERIC)].to_numpy(), donors, 5),
            columns=NUMERIC,
        )
        for df in (train, test)
    )
    return [
        pd.DataFrame(_build_shared_features(train_numeric, df, BASE_LOG_COLUMNS))
        for df in (train_numeric, test_numeric)
    ]


def extended(
    train: pd.DataFrame, test: pd.DataFrame, encoding_folds: pd.Series
) -> list[pd.DataFrame]:
    train_numeric, test_numeric = (
        brute_force.impute_mean(train, df) for df in (train, test)
    )
    train_categories, test_categories = (impute_mode(train, df) for df in (train, test))
    train_features, test_features = (
        _build_extra_features(train_numeric, df) for df in (train_numeric, test_numeric)
    )
    for name in RANKED_COLUMNS:
        train_features[f"{name}_percentile"] = train_numeric[name].rank(pct=True)
        test_features[f"{name}_percentile"] = np.searchsorted(
            np.sort(train_numeric[name]), test_numeric[name]
        ) / len(train_numeric)
    for features, categories in (
        (train_features, train_categories),
        (test_features, test_categories),
    ):
        frequencies = categories.device_type.map(
            train_categories.device_type.value_counts(normalize=True)
        ).fillna(0)
        features |= {
            "device_type_frequency": frequencies,
            "device_type_is_rare": frequencies < 0.05,
        }
    for name, categories in train_categories.items():
        fold_masks = [encoding_folds == fold for fold in range(5)]
        encodings = [
            _target_encode(categories[~mask], train.is_fraud[~mask], categories[mask])
            for mask in fold_masks
        ]
        train_features[f"{name}_te"] = pd.concat(encodings).sort_index()
        test_features[f"{name}_te"] = _target_encode(
            categories, train.is_fraud, test_categories[name]
        )
    return [pd.DataFrame(train_features), pd.DataFrame(test_features)]


def _target_encode(
    train_categories: pd.Series, labels: pd.Series, categories: pd.Series
) -> pd.Series:
    groups = labels.groupby(train_categories)
    weight = (
        groups.size()
        * labels.var(ddof=0)
        / (groups.size() * labels.var(ddof=0) + groups.var(ddof=0))
    )
    return categories.map(weight * groups.mean() + (1 - weight) * labels.mean()).fillna(
        labels.mean()
    )


def _build_shared_features(train: pd.DataFrame, df: pd.DataFrame, log_columns) -> dict:
    amount = df.transaction_amount
    ip_risk = df.ip_risk_score
    failed_logins = df.failed_login_attempts
    return {
        **df,
        **{
            name: df[numerator] / df[denominator].replace(0, 1e-10)
            for name, numerator, denominator in RATIOS
        },
        **{
            f"{name}_log": np.log1p(df[name].where(df[name] > -1))
            for name in log_columns
            if train[name].min() >= 0
        },
        "risk_interaction": ip_risk * (1 - df.device_trust_score / 100),
        "merchant_country_risk": df.merchant_risk * df.country_risk,
        "amount_zscore": (amount - df.avg_transaction_amount)
        / (df.std_transaction_amount + 1e-6),
        "hourly_concentration": df.transactions_last_1h
        / (df.transactions_last_24h + 1).replace(0, np.nan),
        "tx_per_day_age": df.num_prev_transactions
        / (df.account_age_days + 1).replace(0, np.nan),
        "new_location_distance": df.is_new_country * df.distance_from_home,
        "failed_login_amount": failed_logins * amount,
        "total_shared_users": df.shared_ip_users + df.shared_device_users,
        "shared_resource_product": df.shared_ip_users * df.shared_device_users,
        "is_night_time": df.time_of_day.between(0, 6) | (df.time_of_day >= 22),
        "is_weekend": df.day_of_week >= 5,
        "chargeback_high_amount": df.has_chargeback_history
        * (amount > train.transaction_amount.median()),
        "high_risk_high_amount": ip_risk * amount,
        "failed_login_risk": failed_logins * ip_risk,
        "new_country_amount": df.is_new_country * amount,
        **{
            f"{name.removesuffix('_score')}_squared": df[name] ** 2
            for name in RISK_SCORE_COLUMNS
        },
        "combined_risk": df[list(RISK_SCORE_COLUMNS)].mean(axis=1),
    }


def _build_extra_features(train: pd.DataFrame, df: pd.DataFrame) -> dict:
    features = _build_shared_features(train, df, NUMERIC)
    amount = df.transaction_amount
    for name in RISK_SCORE_COLUMNS:
        risk_labels = ["very_low", "low", "medium", "high", "very_high"]
        features |= _one_hot_bins(
            f"{name}_bin",
            df[name],
            [0, 0.2, 0.4, 0.6, 0.8, 1],
            risk_labels,
            include_lowest=True,
        )
    time_labels = ["night", "morning", "afternoon", "evening", "night"]
    features |= _one_hot_bins(
        "time",
        df.time_of_day,
        [-np.inf, 6, 12, 18, 22, np.inf],
        time_labels,
        right=False,
    )
    tenure_labels = ["very_new", "new", "established", "mature", "veteran"]
    features |= _one_hot_bins(
        "account",
        df.account_age_days,
        [-np.inf, 7, 30, 90, 365, np.inf],
        tenure_labels,
        right=False,
    )
    for prefix, phase in {
        "time": df.time_of_day / 24,
        "day": df.day_of_week / 7,
    }.items():
        features |= {
            f"{prefix}_sin": np.sin(2 * np.pi * phase),
            f"{prefix}_cos": np.cos(2 * np.pi * phase),
        }

    z_scores = ((df - train.mean()) / train.std())[list(OUTLIER_COLUMNS)]
    burst_ratio = df.transactions_last_1h / (df.transactions_last_24h / 24 + 0.1)
    deviation_ratio = amount / (df.avg_transaction_amount + 1).replace(0, np.nan)
    flags = {
        "has_failed_logins": df.failed_login_attempts > 0,
        "is_tx_burst": burst_ratio > 3,
        "is_unusual_amount": deviation_ratio > 3,
        "is_night_time": features["is_night_time"],
    }
    max_shared_users = df[["shared_ip_users", "shared_device_users"]].max(axis=1)
    return features | {
        **z_scores.add_suffix("_zscore"),
        **(z_scores.abs() > 2).add_suffix("_is_outlier"),
        "total_outlier_count": (z_scores.abs() > 2).sum(axis=1),
        "tx_burst_ratio": burst_ratio,
        "amount_deviation_ratio": deviation_ratio,
        **flags,
        "risk_flag_count": sum(
            [df.is_new_country, df.has_chargeback_history, *flags.values()]
        ),
        "weighted_risk_impact": features["combined_risk"]
        * amount
        / train.transaction_amount.max(),
        "max_shared_users": max_shared_users,
        "is_shared_resource": max_shared_users > 1,
        "trust_risk_discrepancy": df.ip_risk_score - (1 - df.device_trust_score / 100),
        "is_new_account": df.account_age_days < 30,
        "new_account_high_tx": (df.account_age_days < 30)
        & (amount > train.transaction_amount.median()),
    }


def _one_hot_bins(
    prefix: str, values: pd.Series, edges: list, labels: list[str], **cut_kwargs
) -> dict:
    return dict(
        pd.get_dummies(
            pd.cut(values, edges, labels=labels, ordered=False, **cut_kwargs),
            prefix=prefix,
        )
    )
