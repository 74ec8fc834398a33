"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Spark aggregates token counts for every combination of levels. Iterative proportional fitting (Deming and Stephan 1940)
then finds one factor per level such that sampling each document with the product of its levels' factors, capped at 1,
meets every marginal target. The per-level factors are joined to the documents as lookup tables.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import create_local_df
from riskloom.llm.columns import (
    restore_columns,
    stash_columns,
    text_or_empty,
    split_on_whitespace,
)
from riskloom.llm.raking import TOLERANCE, rake
from riskloom.llm.topics import TopicClustering
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup
from riskloom.workspace import run_concurrently, store

_log = logging.getLogger(__name__)


def with_tokens_and_topic(
    docs: DataFrame, clustering: TopicClustering = TopicClustering()
) -> DataFrame:
    """Add the word count as ``n_tokens`` and, if the column is missing, a ``topic`` learned by clustering the corpus.

    Texts are never truncated. A null or empty text has no tokens, and its learned topic is 0.
    """
    new_columns = {
        "n_tokens": F.size(split_on_whitespace(text_or_empty())).cast("long")
    }
    if "topic" not in docs.columns:
        new_columns["topic"] = clustering.fit(docs).topic(F.col("text"), F.col("lang"))
    return restore_columns(stash_columns(docs, **new_columns), *new_columns)


@dataclass(frozen=True)
class Marginal:
    """A lookup table of size ``n_bytes``, keyed by the values of the SQL expression ``level``, including null.

    ``table`` holds each ``level`` with its ``log_factor``, ``target`` token count and expected tokens ``reached``.
    """

    level: str
    table: DataFrame
    n_bytes: int


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities that retain ``budget`` tokens in expectation.

    ``marginals`` has one entry per column of ``by``, followed by the marginals that enforce the explicit targets.
    """

    token_share: float
    budget: float
    by: Sequence[str]
    marginals: list[Marginal]

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add each row's sampling ``probability`` and a ``kept`` flag. Uncalibrated levels default to a factor of 1.

        Sampling hashes ``doc_id``, so it is independent of partitioning. Rows with the same ID, including null, get the
        same random value.
        """
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
        df = _join_marginals(docs, self.marginals)
        log_factor = sql.total(
            [
                f"coalesce(found_{index}.log_factor, 0)"
                for index in range(len(self.marginals))
            ]
        )
        df = df.withColumn(
            "probability",
            F.least(F.lit(1.0), self.token_share * F.exp(F.expr(log_factor))),
        )
        return restore_columns(
            df.withColumn("kept", uniform < F.col("probability")), "probability", "kept"
        )

    def with_shares(self, docs: DataFrame) -> DataFrame:
        """Add ``<column>_target_share`` and ``<column>_reached_share`` for the row's level in each column of ``by``.

        Both are shares of the budget, the latter in expectation. They differ where targets conflict, and are null for
        an uncalibrated level or a corpus with no tokens.
        """
        shares = {
            f"{column.lower()}_{metric}_share": F.try_divide(
                f"found_{index}.{metric}", F.lit(self.budget)
            )
            for index, column in enumerate(self.by)
            for metric in ("target", "reached")
        }
        return restore_columns(
            _join_marginals(docs, self.marginals[: len(self.by)]).withColumns(shares),
            *shares,
        )


def calibrate_mixture(
    docs: DataFrame,
    token_share: float,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    by: Sequence[str] = ("source", "lang", "topic"),
    exponent: float = 0.5,
) -> Mixture:
    """Fit probabilities that sample ``token_share`` of all ``n_tokens`` and meet the targets for each column of ``by``.

    ``targets`` sets explicit shares for selected columns and levels. The other levels split the remainder in proportion
    to their size raised to ``exponent``, capped at their available tokens. Infeasible explicit targets are rejected.

    The derived targets can conflict, for example when a source and a language contain exactly the same documents. The
    column listed earlier in ``by`` then takes precedence. The later column's conflicting levels get as close as raking
    allows, and its other levels absorb the difference proportionally. This is logged as a warning, and
    ``Mixture.with_shares`` reports it per level.

    Every level, including null, gets its own target regardless of cardinality. Rows are not deduplicated, and a row
    with a null or zero token count has no weight. An empty table yields a uniform probability of ``token_share``.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must lie above 0 and not above 1.")
    explicit_shares = [
        {str(level): share for level, share in (targets or {}).get(column, {}).items()}
        for column in by
    ]
    level_exprs = [f"string({sql.quote(column)})" for column in by]
    cells = docs.groupBy(
        *(
            F.expr(expr).alias(f"level_{index}")
            for index, expr in enumerate(level_exprs)
        )
    )
    cells = store(cells.agg(F.expr("double(sum(greatest(n_tokens, 0))) AS tokens")))
    budget = token_share * _total(cells, "tokens")

    # Explicit targets also get their own margins, ordered first, so that conflicts among the others cannot affect them.
    for index, shares in enumerate(explicit_shares[:]):
        if shares:
            in_list = ", ".join(map(sql.literal, shares))
            explicit_level_expr = (
                f"IF(level_{index} IN ({in_list}), level_{index}, NULL)"
            )
            cells = cells.withColumn(
                f"level_{len(level_exprs)}", F.expr(explicit_level_expr)
            )
            level_exprs.append(
                f"IF({level_exprs[index]} IN ({in_list}), {level_exprs[index]}, NULL)"
            )
            explicit_shares.append(shares)
    margin_order = [*range(len(by), len(level_exprs)), *range(len(by))]
    cells = cells.selectExpr(
        "tokens",
        *(f"level_{index} AS level_{rank}" for rank, index in enumerate(margin_order)),
    )

    spark = docs.sparkSession
    token_tolerance = 10 * TOLERANCE * budget
    tasks = (
        partial(_compute_targets, cells, rank, explicit_shares[index], budget, exponent)
        for rank, index in enumerate(margin_order)
    )
    margins, n_bytes = zip(*run_concurrently(spark, *tasks))
    tables = rake(
        cells, margins, n_bytes, token_share, n_firm=len(level_exprs) - len(by)
    )
    if tables is None or abs(_total(tables[0], "reached") - budget) > token_tolerance:
        raise ValueError(
            "The corpus cannot meet these targets. Name other shares, or keep fewer tokens."
        )

    fitted = dict(zip(margin_order, zip(tables, n_bytes)))
    marginals = [
        Marginal(expr, *fitted[index]) for index, expr in enumerate(level_exprs)
    ]
    deviations = run_concurrently(
        spark,
        *(
            partial(_total, marginal.table, "abs(reached - target) / 2")
            for marginal in marginals
        ),
    )
    for column, deviation in zip(by, deviations):
        if deviation > token_tolerance:
            _log.warning(
                "Targets conflict: %.3g%% of the sample is at other levels of %s.",
                100 * deviation / budget,
                column,
            )
    return Mixture(token_share, budget, by, marginals)


def _total(table: DataFrame, expression: str) -> float:
    return table.selectExpr(f"sum({expression})").first()[0] or 0.0


def _compute_targets(
    cells: DataFrame,
    number: int,
    shares: Mapping[str, float],
    budget: float,
    exponent: float,
) -> tuple[DataFrame, int]:
    """Return a margin's ``level``, ``available`` and ``target`` columns, and its estimated lookup size in bytes.

    A level without an explicit share is capped at its available tokens, and the shortfall is redistributed.
    """
    levels = cells.selectExpr(
        f"level_{number} AS level", "tokens", "double(NULL) AS fixed"
    )
    if shares:
        fixed_targets = [
            (level, 0.0, float(share * budget)) for level, share in shares.items()
        ]
        levels = levels.union(
            create_local_df(
                cells.sparkSession,
                fixed_targets,
                "level string, tokens double, fixed double",
            )
        )
    levels = levels.groupBy("level").agg(
        F.sum("tokens").alias("available"), F.max("fixed").alias("fixed")
    )
    available = F.col("available")
    remaining_budget = budget * (1 - sum(shares.values()))
    weight = F.when(F.col("fixed").isNull() & (available > 0), available**exponent)
    row_bytes = ROW_OVERHEAD_BYTES + 32 + F.coalesce(F.octet_length("level"), F.lit(0))
    rate = 0.0
    while True:
        is_capped = rate * weight >= available
        sums = map(
            F.sum, [F.when(is_capped, available), F.when(~is_capped, weight), row_bytes]
        )
        capped_tokens, uncapped_weight, n_bytes = (
            total or 0 for total in levels.agg(*sums).first()
        )
        if (
            not uncapped_weight
            or (next_rate := (remaining_budget - capped_tokens) / uncapped_weight)
            < rate
            or math.isclose(next_rate, rate)
        ):
            break
        rate = next_rate
    target = F.coalesce("fixed", F.least(available, rate * weight))
    return levels.select("level", "available", target.alias("target")), n_bytes


def _join_marginals(docs: DataFrame, marginals: Sequence[Marginal]) -> DataFrame:
    """Stash the input columns, keep ``doc_id``, and join each marginal's matching row as a ``found_<index>`` struct."""
    level_columns = {
        f"level_{index}": F.expr(marginal.level)
        for index, marginal in enumerate(marginals)
    }
    df = keyed_df = stash_columns(docs, doc_id=F.col("doc_id"), **level_columns)
    for index, marginal in enumerate(marginals):
        lookup = marginal.table.selectExpr(
            "level", f"struct(log_factor, target, reached) AS found_{index}"
        )
        df = join_lookup(
            df,
            lookup,
            {"level": f"level_{index}"},
            marginal.n_bytes,
            "doc_id",
            same_keys=keyed_df,
        )
    return df
