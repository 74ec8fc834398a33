"""Summary statistics for a ``score`` column. No labels are required."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.operators.ordering import estimate_range_edges, with_running_totals
from riskloom.operators.statistics import to_exact_fraction
from riskloom.workspace import materialize

# The thresholds, in percent, at which an analyst usually wants to see the alert volume.
FLAG_PERCENTS = (30, 40, 50, 55, 60, 65, 70)


@dataclass
class ScoreDistribution:
    """Cumulative score distribution per group. Groups are never collected, so their number and size are unbounded."""

    scored: DataFrame
    by: Sequence[str] = ()

    @cached_property
    def _ranked(self) -> DataFrame:
        counts_df = self.scored.groupBy(*self.by, "score").agg(F.count("*").alias("n"))
        counts_df = materialize(counts_df).selectExpr("*", "n * score AS mass")
        return with_running_totals(
            counts_df,
            self.by,
            "score",
            ["n", "mass"],
            estimate_range_edges(counts_df, "score"),
        )

    def summary(self) -> DataFrame:
        """Return each group's count, min, max, mean, exact median and population standard deviation."""
        median_positions = ("(n_total - 1) DIV 2", "n_total DIV 2")
        lower, upper = (
            f"min(IF(n_through > {position}, score, NULL))"
            for position in median_positions
        )
        variance_sql = "sum(n * power(score - mass_total / n_total, 2)) / sum(n)"
        return self._ranked.groupBy(*self.by).agg(
            F.expr("sum(n) AS n_scores"),
            F.expr("min(score) AS min_score"),
            F.expr("max(score) AS max_score"),
            F.expr("IF(count(*) = 1, min(score), sum(mass) / sum(n)) AS mean_score"),
            F.expr(f"({lower} + {upper}) / 2 AS median_score"),
            F.expr(f"IF(count(*) = 1, 0D, sqrt({variance_sql})) AS std_score"),
        )

    def threshold_for_rate(self, rate: float) -> DataFrame:
        """Return the score at 0-based descending rank ``floor(n * rate)`` and the number of rows at or above it."""
        fraction = to_exact_fraction(rate)
        is_flagged_sql = f"n_total - n_through <= CAST(n_total AS DECIMAL(19)) * {fraction.numerator} DIV {fraction.denominator}"
        return self._ranked.groupBy(*self.by).agg(
            F.expr("sum(n) AS n_scores"),
            F.expr(f"min(IF({is_flagged_sql}, score, NULL)) AS threshold"),
            F.expr(f"sum(IF({is_flagged_sql}, n, 0)) AS n_flagged"),
        )


def flag_counts(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    percents: Sequence[int] = FLAG_PERCENTS,
) -> DataFrame:
    """Compute the number and percentage of rows flagged at each threshold in one aggregation."""
    counts_sql = sql.array(
        f"struct({percent} AS threshold_pct, count_if(score >= {sql.double(percent / 100)}) AS n_flagged)"
        for percent in percents
    )
    counts_df = scored_df.groupBy(*by).agg(
        F.expr("count(*) AS n"), F.expr(f"{counts_sql} AS tallies")
    )
    return counts_df.selectExpr(*by, "n", "inline(tallies)").selectExpr(
        *by,
        "threshold_pct",
        "n_flagged",
        f"{sql.share('100D * n_flagged', 'n')} AS pct_flagged",
    )
