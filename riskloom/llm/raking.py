"""Iterative proportional fitting (Deming and Stephan 1940) of probabilities, which are capped at 1.

A cell is a combination of one level of each margin. Its odds are the product of its levels' factors, stored as a sum of
logarithms, and it is saturated once they reach 1. Inputs within a size limit are raked as arrays on the driver, and
larger ones as DataFrames.

Every step increases the dual objective, a concave function of the log-factors that has no maximum if and only if the
targets are infeasible. Its slope along the recent update direction therefore determines how far to extrapolate, and can
prove infeasibility.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import union_all
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup
from riskloom.session import limit
from riskloom.workspace import store

# Cell tables up to this size are collected to the driver; larger ones use joins. See ``riskloom.session.LIMITS``.
LIMITS = {"rakedCellBytes": 32 << 20}
# Iteration limit. Reaching it raises an error and is never treated as infeasibility.
MAX_SWEEPS = 1_000_000
# Maximum sweeps spent refining a best-effort fit. Used only after the targets are proven infeasible.
COMPROMISE_SWEEPS = 1000
SWEEPS_PER_EXTRAPOLATION = 3
# Candidate multiples of the update direction. The last is large enough to drive every cell's probability to 0 or 1.
EXTRAPOLATION_FACTORS = (
    *(2 ** (half_exponent / 2) for half_exponent in range(-4, 24)),
    1e200,
)
TOLERANCE = 1e-7
# Log-odds are clipped to this minimum so that a cell's weight never underflows to zero, which no factor could undo.
MIN_LOG_ODDS = -600


def rake(
    cells: DataFrame,
    margins: Sequence[DataFrame],
    n_bytes: Sequence[int],
    start: float,
    n_firm: int,
) -> list[DataFrame] | None:
    """Fit the margins and return each one's ``level``, ``target``, ``log_factor`` and fitted token total, ``reached``.

    ``cells`` has ``tokens`` and one ``level_<index>`` column per margin. Each margin has ``level``, ``available`` and
    ``target``, and ``n_bytes`` gives its size as a lookup table. ``start`` is an initial factor shared by all cells.
    Return None if the targets of the first ``n_firm`` margins cannot be met.
    """
    spark = cells.sparkSession
    level_columns = [f"level_{index}" for index in range(len(margins))]
    row_bytes = sql.total(
        [
            f"{ROW_OVERHEAD_BYTES} + coalesce(octet_length({name}), 0)"
            for name in level_columns
        ]
    )
    cell_bytes, n_tokens = cells.selectExpr(
        f"coalesce(sum({row_bytes}), 0)", "coalesce(sum(tokens), 0)"
    ).first()
    if cell_bytes > limit(spark, "rakedCellBytes", LIMITS):
        solver = TableRaking(cells, margins, n_bytes, start, n_tokens)
        return (
            [solver.with_reached(index) for index in range(len(margins))]
            if solver.fit(n_firm)
            else None
        )

    cells = cells.toArrow().sort_by([(name, "ascending") for name in level_columns])
    margins = [
        margin.select("level", "target").toArrow().sort_by("level")
        for margin in margins
    ]
    level_indices = [
        pc.index_in(cells[name], margin["level"]).to_numpy()
        for name, margin in zip(level_columns, margins)
    ]
    solver = ArrayRaking(
        level_indices,
        cells["tokens"].to_numpy(),
        [margin["target"].to_numpy() for margin in margins],
        start,
    )
    if not solver.fit(n_firm):
        return None
    for index, margin in enumerate(margins):
        margin = margin.append_column("log_factor", pa.array(solver.log_factors[index]))
        margins[index] = spark.createDataFrame(
            margin.append_column("reached", pa.array(solver.reached(index)))
        )
    return margins


class Raking(ABC):
    """Base class for solvers that iteratively fit scaling factors to the marginal targets.

    Each level takes the larger of two steps that cannot overshoot: one is exact if its saturated cells stay saturated,
    and the other is exact if they all have the minimum odds among them. Without saturated cells, both reduce to the
    standard IPF step, the target divided by the fitted total.
    """

    def __init__(self, n_margins: int, start: float, n_tokens: float):
        self.n_margins = n_margins
        self.log_start = np.log(start)
        self.tolerated = TOLERANCE * max(1, start * n_tokens)

    def fit(self, n_firm: int) -> bool:
        """Add margins to the fit one at a time, and return whether the first ``n_firm`` meet their targets.

        If a later margin conflicts with earlier ones, it keeps its best-effort fit and the earlier ones are refitted.
        """

        def fit_margins(n_margins: int) -> bool:
            if self._settle(n_margins):
                return True
            if n_margins <= n_firm:
                return False
            self._compromise(n_margins)
            if not fit_margins(n_margins - 1):
                return False
            self._accept(n_margins - 1)
            return True

        return all(map(fit_margins, range(1, self.n_margins + 1)))

    def _settle(self, n_margins: int) -> bool:
        """Scale the first ``n_margins`` margins in turn until they converge. Return False if infeasible or stalled."""
        self._leap(self.n_margins, 0)
        for n_sweeps in range(1, MAX_SWEEPS + 1):
            residual = sum(
                self._scale(index, is_plain=False) for index in range(n_margins)
            )
            if residual < self.tolerated:
                return True
            if n_sweeps % SWEEPS_PER_EXTRAPOLATION == 0:
                *slopes, asymptotic_slope = self._slopes()
                if (
                    asymptotic_slope > self.tolerated / 100
                    or self._movement(n_margins) < TOLERANCE**2 * residual
                ):
                    return False
                self._leap(
                    n_margins,
                    max(
                        (
                            step_size
                            for step_size, slope in zip(EXTRAPOLATION_FACTORS, slopes)
                            if slope > 0
                        ),
                        default=0,
                    ),
                )
        raise ArithmeticError(f"The raking has not converged in {MAX_SWEEPS:,} sweeps.")

    def _compromise(self, n_margins: int) -> None:
        """Scale conflicting margins until their updates cancel out.

        Accelerated steps would favor levels with saturated cells. Standard steps distribute the error proportionally.
        """
        for _ in range(COMPROMISE_SWEEPS):
            residual = sum(
                self._scale(index, is_plain=index == n_margins - 1)
                for index in range(n_margins)
            )
            if (
                residual < self.tolerated
                or self._movement(n_margins) < TOLERANCE * residual
            ):
                return

    @abstractmethod
    def _slopes(self) -> Sequence[float]:
        """Return the dual's directional derivative at each of the ``EXTRAPOLATION_FACTORS``.

        Values are in tokens, normalized by the largest absolute component of the update direction.
        """

    @abstractmethod
    def _leap(self, n_margins: int, step_size: float) -> None:
        """Extrapolate the first ``n_margins`` margins by ``step_size`` times their update direction.

        The direction (``course``) is the sum of the previous extrapolation and all steps since.
        """

    @abstractmethod
    def _scale(self, margin_index: int, is_plain: bool) -> float:
        """Update each level of a margin once, and return the total absolute residual in tokens before the update."""

    @abstractmethod
    def _accept(self, margin_index: int) -> None:
        """Relax a margin's goals to its current fitted totals."""

    @abstractmethod
    def _movement(self, n_margins: int) -> float:
        """Return the token-weighted change in log-odds over the last sweep.

        Increases in saturated cells and decreases in zero-probability cells don't contribute.
        """


class ArrayRaking(Raking):
    """In-memory solver for cells within the session's size limit.

    ``places`` holds each cell's level index in each of the ``targets``.
    """

    def __init__(
        self,
        places: Sequence[np.ndarray],
        tokens: np.ndarray,
        targets: Sequence[np.ndarray],
        start: float,
    ):
        super().__init__(len(targets), start, tokens.sum())
        self.places = places
        self.tokens = tokens
        self.goals = list(targets)
        self.steps, self.courses = (
            [np.zeros(len(goal)) for goal in targets] for _ in range(2)
        )
        exclusion_masks = [
            (goal == 0) & (self._sums(index, 1) > 0)
            for index, goal in enumerate(targets)
        ]
        self.log_factors = [np.where(mask, -np.inf, 0.0) for mask in exclusion_masks]
        is_active = (tokens > 0) & np.isfinite(self._log_odds())
        self.places = [indices[is_active] for indices in places]
        self.tokens = tokens[is_active]

    def reached(self, margin_index: int) -> np.ndarray:
        return self._sums(margin_index, _probability(self._log_odds()))

    def _scale(self, margin_index, is_plain):
        log_odds = self._log_odds()
        goal = self.goals[margin_index]
        is_saturated = (log_odds >= 0) & (not is_plain)
        min_log_odds = np.full(len(goal), np.nan)
        saturated = self._sums(margin_index, is_saturated)
        unsaturated = self._sums(margin_index, ~is_saturated * _probability(log_odds))
        np.fmin.at(
            min_log_odds,
            self.places[margin_index][is_saturated],
            log_odds[is_saturated],
        )
        with np.errstate(all="ignore"):
            steps = np.log(
                [
                    (goal - saturated) / unsaturated,
                    goal / (saturated + unsaturated * np.exp(-min_log_odds)),
                ]
            ) - [0 * goal, min_log_odds]
        step = np.where(np.isfinite(steps), steps, -np.inf).max(axis=0)
        self.steps[margin_index] = np.nan_to_num(step, neginf=0)
        self.log_factors[margin_index] += self.steps[margin_index]
        self.courses[margin_index] += self.steps[margin_index]
        return np.abs(saturated + unsaturated - goal).sum()

    def _slopes(self):
        delta = sum(
            direction[indices] for direction, indices in zip(self.courses, self.places)
        )
        log_odds = self._log_odds()
        target_term = sum(
            np.nansum(goal * direction)
            for goal, direction in zip(self.goals, self.courses)
        )
        fitted_terms = np.array(
            [
                (self.tokens * delta) @ _probability(log_odds + step_size * delta)
                for step_size in EXTRAPOLATION_FACTORS
            ]
        )
        return (target_term - fitted_terms) / (
            max(np.abs(direction).max() for direction in self.courses) or 1
        )

    def _leap(self, n_margins, step_size):
        for log_factor, direction in zip(self.log_factors, self.courses[:n_margins]):
            direction *= step_size
            log_factor += direction

    def _accept(self, margin_index):
        self.goals[margin_index] = self.reached(margin_index)

    def _movement(self, n_margins):
        delta = sum(
            step[indices] for step, indices in zip(self.steps[:n_margins], self.places)
        )
        prev_log_odds = self._log_odds() - delta
        return (
            self.tokens
            * np.where(
                delta > 0,
                delta * (prev_log_odds < 0),
                -delta * _probability(prev_log_odds),
            )
        ).sum()

    def _log_odds(self) -> np.ndarray:
        return self.log_start + sum(
            factor[indices] for factor, indices in zip(self.log_factors, self.places)
        )

    def _sums(self, margin_index: int, weights: np.ndarray | float) -> np.ndarray:
        return (
            np.bincount(
                self.places[margin_index],
                self.tokens * weights,
                len(self.goals[margin_index]),
            )
            + 0.0
        )


class TableRaking(Raking):
    """Distributed solver for any number of cells and levels. Only one scalar per step is collected to the driver."""

    def __init__(
        self,
        cells: DataFrame,
        margins: Sequence[DataFrame],
        n_bytes: Sequence[int],
        start: float,
        n_tokens: float,
    ):
        super().__init__(len(margins), start, n_tokens)
        self.cells = cells.filter("tokens > 0")
        self.n_bytes = n_bytes
        factor_expr = (
            "IF(target = 0 AND available > 0, double('-inf'), 0D) AS log_factor"
        )
        initial_columns = [
            "level",
            "target",
            "target AS goal",
            factor_expr,
            "0D AS step",
            "0D AS course",
        ]
        self.margins = [margin.selectExpr(initial_columns) for margin in margins]

    def with_reached(self, margin_index: int) -> DataFrame:
        return store(
            self._with_sums(margin_index).selectExpr(
                "level", "target", "log_factor", "n_full + n_free AS reached"
            )
        )

    def _scale(self, margin_index, is_plain):
        steps = "ln(try_divide(goal - n_full, n_free)), ln(try_divide(goal, n_full + n_free * exp(-least))) - least"
        step = (
            "ln(try_divide(goal, n_full + n_free))"
            if is_plain
            else f"greatest({steps})"
        )
        levels = self._with_sums(margin_index).withColumn(
            "step", F.expr(f"coalesce({step}, 0)")
        )
        updates = [
            "log_factor + step AS log_factor",
            "course + step AS course",
            "abs(n_full + n_free - goal) AS gap",
        ]
        self.margins[margin_index] = store(
            levels.selectExpr("level", "target", "goal", "step", *updates)
        )
        return self.margins[margin_index].agg(F.sum("gap")).first()[0] or 0.0

    def _slopes(self):
        delta = sql.total([f"course_{index}" for index in range(self.n_margins)])
        extrapolated_probs = (
            _probability_sql(f"log_odds + {sql.double(step_size)} * {delta}")
            for step_size in EXTRAPOLATION_FACTORS
        )
        fitted_terms = (
            self._with_log_odds()
            .selectExpr(
                *(f"sum(tokens * {delta} * {prob})" for prob in extrapolated_probs)
            )
            .first()
        )
        target_term, max_norm = (
            union_all(self.margins)
            .selectExpr("sum(goal * course)", "max(abs(course))")
            .first()
        )
        return [
            (target_term - (fitted_term or 0)) / (max_norm or 1)
            for fitted_term in fitted_terms
        ]

    def _leap(self, n_margins, step_size):
        updates = {
            "log_factor": F.col("log_factor") + step_size * F.col("course"),
            "course": step_size * F.col("course"),
        }
        self.margins[:n_margins] = [
            margin.withColumns(updates) for margin in self.margins[:n_margins]
        ]

    def _accept(self, margin_index):
        unchanged_columns = ["level", "target", "log_factor", "step", "course"]
        self.margins[margin_index] = store(
            self._with_sums(margin_index).selectExpr(
                *unchanged_columns, "n_full + n_free AS goal"
            )
        )

    def _movement(self, n_margins):
        delta = sql.total([f"step_{index}" for index in range(n_margins)])
        cells = self._with_log_odds().withColumn("moved", F.expr(delta))
        weight = f"IF(moved > 0, double(log_odds - moved < 0), {_probability_sql('log_odds - moved')})"
        return (
            cells.selectExpr(f"sum(tokens * abs(moved) * {weight})").first()[0] or 0.0
        )

    def _with_log_odds(self) -> DataFrame:
        cells = self.cells
        for index, (margin, n_bytes) in enumerate(zip(self.margins, self.n_bytes)):
            delta_exprs = (f"{name} AS {name}_{index}" for name in ("step", "course"))
            factors = margin.selectExpr(
                "level", f"log_factor AS factor_{index}", *delta_exprs
            )
            cells = cells.withColumn("cell", F.xxhash64(*self.cells.columns))
            cells = join_lookup(
                cells,
                factors,
                {"level": f"level_{index}"},
                n_bytes,
                "cell",
                same_keys=self.cells,
            )
        terms = [
            sql.double(float(self.log_start)),
            *(f"factor_{index}" for index in range(self.n_margins)),
        ]
        return cells.withColumn("log_odds", F.expr(sql.total(terms))).filter(
            "log_odds > double('-inf')"
        )

    def _with_sums(self, margin_index: int) -> DataFrame:
        sums = self._with_log_odds().groupBy(
            F.col(f"level_{margin_index}").alias("summed")
        )
        sums = sums.agg(
            F.expr("sum(tokens) FILTER (WHERE log_odds >= 0) AS n_full"),
            F.expr(
                f"sum(tokens * {_probability_sql('log_odds')}) FILTER (WHERE log_odds < 0) AS n_free"
            ),
            F.expr("min(log_odds) FILTER (WHERE log_odds >= 0) AS least"),
        )
        return (
            self.margins[margin_index]
            .join(sums, F.expr("level <=> summed"), "left")
            .fillna(0, ["n_full", "n_free"])
        )


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(log_odds, MIN_LOG_ODDS, 0))


def _probability_sql(log_odds: str) -> str:
    return f"exp(least(greatest({log_odds}, {MIN_LOG_ODDS}), 0))"
