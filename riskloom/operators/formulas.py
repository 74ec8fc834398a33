"""Derived columns defined by SQL templates, and polynomial expansion."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from string import Formatter

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators.statistics import moments, compute_quantiles
from riskloom.stages import Estimator, Transformer
from riskloom.workspace import run_concurrently


@dataclass(frozen=True)
class Formula:
    """A derived column. Its SQL ``template`` may contain:

    - ``{x}``: the numeric column or earlier formula x, with missing values as null;
    - ``{x:optional}``: the same, but evaluates to null if x does not exist;
    - ``{x.mean}``, ``{x.sample_std}``, ``{x.min}``, ``{x.max}``, ``{x.median}``: a training statistic of column x.

    ``only_if`` is a condition on training statistics that determines whether the column is created.
    """

    name: str
    template: str
    only_if: str = "true"

    def placeholders(self) -> list[tuple[str, bool]]:
        """Return each placeholder's field name and whether it is optional."""
        parts = Formatter().parse(f"{self.template} {self.only_if}")
        return [
            (field, format_spec == "optional")
            for _, field, format_spec, _ in parts
            if field
        ]

    def can_be_made(self, available: set[str]) -> bool:
        """Return whether all required inputs, and at least one input, are available."""
        inputs = [
            (field.partition(".")[0] in available, optional)
            for field, optional in self.placeholders()
        ]
        return any(exists for exists, _ in inputs) and all(
            exists or optional for exists, optional in inputs
        )


@dataclass
class FormulaEstimator(Estimator):
    """Computes the statistics that the formulas reference, skipping formulas whose input columns are missing.

    A formula whose ``only_if`` fails is also skipped. With ``keep_unmet`` it produces a null column instead, which
    keeps the schema stable.
    """

    formulas: Sequence[Formula]
    keep_unmet: bool = False

    def _fit(self, df):
        bindings = {name: sql.number(name) for name in df.columns} | self._statistics(
            df
        )
        enabled = self._allowed(df, bindings)
        expressions = {}
        for formula in self.formulas:
            if formula.can_be_made(set(bindings)) and (
                formula in enabled or self.keep_unmet
            ):
                expr = (
                    f"({_render_template(formula.template, bindings)})"
                    if formula in enabled
                    else sql.double(None)
                )
                bindings[formula.name] = expressions[formula.name] = expr
        return Projection(expressions)

    def _statistics(self, df: DataFrame) -> dict[str, str]:
        fields = {
            field for formula in self.formulas for field, _ in formula.placeholders()
        }
        requested = sorted(
            field.split(".")
            for field in fields
            if "." in field and field.split(".")[0] in df.columns
        )
        median_columns = [
            name for name, statistic in requested if statistic == "median"
        ]
        moment_columns = sorted(
            {name for name, statistic in requested if statistic != "median"}
        )
        medians, column_moments = run_concurrently(
            df.sparkSession,
            lambda: compute_quantiles(df, median_columns, [0.5]),
            lambda: moments(df, moment_columns),
        )
        return {
            f"{name}.{statistic}": sql.double(
                medians[name][0]
                if statistic == "median"
                else getattr(column_moments[name], statistic)
            )
            for name, statistic in requested
        }

    def _allowed(self, df: DataFrame, bindings: dict[str, str]) -> set[Formula]:
        conditions = [
            _render_template(formula.only_if, bindings) for formula in self.formulas
        ]
        if all(condition == "true" for condition in conditions):
            return set(self.formulas)
        results = df.sparkSession.sql(f"VALUES ({', '.join(conditions)})").first()
        return {formula for formula, is_met in zip(self.formulas, results) if is_met}


def _render_template(template: str, bindings: dict[str, str]) -> str:
    parts = Formatter().parse(template)
    return "".join(
        text + (bindings.get(field, sql.double(None)) if field else "")
        for text, field, _, _ in parts
    )


@dataclass
class Projection(Transformer):
    """Adds columns defined by SQL expressions in a single projection."""

    expressions: dict[str, str]

    @property
    def names(self) -> list[str]:
        return list(self.expressions)

    def _transform(self, df):
        return sql.with_expressions(df, self.expressions)


@dataclass
class PolynomialFeatures(Transformer):
    """Adds an array of an optional bias term, the columns, their pairwise products and, at degree 3, their cubes.

    Third-degree interaction terms are deliberately omitted, as they would make the size cubic in the column count.
    ``interaction_only`` restricts products to distinct columns. A term is null if any factor is missing.
    """

    columns: Sequence[str]
    degree: int = 2
    interaction_only: bool = False
    include_bias: bool = False
    output: str = "terms"

    @property
    def factors(self) -> list[tuple[str, ...]]:
        """The columns multiplied together in each term."""
        factors = [()] * self.include_bias + [(name,) for name in self.columns]
        if self.degree >= 2:
            factors += (
                combinations if self.interaction_only else combinations_with_replacement
            )(self.columns, 2)
        if self.degree >= 3 and not self.interaction_only:
            factors += [(name,) * 3 for name in self.columns]
        return factors

    def _transform(self, df):
        terms = [" * ".join(map(sql.number, names)) or "1D" for names in self.factors]
        return sql.with_expressions(df, {self.output: sql.array(terms)})
