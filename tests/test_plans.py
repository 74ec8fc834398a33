"""Check that physical plans keep the properties needed to scale to large tables."""

import re

import numpy as np
import pytest

from riskloom.functions.frames import unpivot_numeric
from riskloom.operators import statistics
from riskloom.operators.splits import with_folds
from riskloom.operators.vectors import FeatureSpec, VectorModel
from riskloom.plans.features import RANKED_COLUMNS
from riskloom.queries import cleaning, encoding, evaluation, features, splits
from riskloom.sources.tables import read_table
from tests.frames import with_read_counter, read

SLOW_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        splits.kfold_stratified,
        splits.sample_stratified,
        cleaning.winsorize,
        encoding.one_hot,
        features.interaction_features,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(
    spark, small_dir, plan_of, query
):
    assert not re.search("Exchange|Python|Arrow", plan_of(query(spark, small_dir)))


def test_scans_prune_unused_columns(spark, small_dir, plan_of):
    schemas = re.findall(
        "ReadSchema: struct<(.*)>", plan_of(evaluation.roc_curve(spark, small_dir))
    )
    assert set(schemas) == {
        "id:bigint,model_name:string,score:double",
        "id:bigint,is_fraud:int",
    }


def test_score_ranking_is_partitioned_by_model_and_range(spark, small_dir, plan_of):
    plan = plan_of(evaluation.model_leaderboard(spark, small_dir))
    assert re.search(r"hashpartitioning\(model_name#\d+, _range#\d+", plan)


@pytest.mark.parametrize("stratify", [None, "y"])
def test_fold_boundary_computation_avoids_sorts_and_cross_joins(
    spark, plan_of, monkeypatch, stratify
):
    plans = []
    original_collect = statistics.collect_bounded

    def explain_and_collect(df, *args):
        plans.append(plan_of(df))
        return original_collect(df, *args)

    monkeypatch.setattr(statistics, "collect_bounded", explain_and_collect)
    with_folds(spark.range(50_000).selectExpr("id", "id % 2 AS y"), 20, stratify)
    assert len(plans) == 2
    assert not any(
        SLOW_OPERATOR_PATTERN.search(plan) or "Sort" in plan for plan in plans
    )


def test_statistics_pass_scans_once_regardless_of_column_count(spark, capsys):
    columns = [f"9 + sin(id * {number}) AS c{number}" for number in range(130)]
    wide_df, rows_read = with_read_counter(
        spark.range(0, 500, 1, 2).selectExpr(columns)
    )
    statistics.moments(wide_df, wide_df.columns)
    assert rows_read.value == 500
    statistics.compute_clipped_moments(
        wide_df, dict.fromkeys(wide_df.columns, 0.0), 0.01, 0.99
    )
    assert rows_read.value == 4 * 500

    totals_df = (
        unpivot_numeric(wide_df, wide_df.columns).groupBy("column_no").sum("value")
    )
    totals_df.collect()
    totals_df.explain()
    assert re.search(
        r"\*\(\d\) Generate", capsys.readouterr().out
    ), "The generator is not compiled."


def test_wide_vector_is_built_outside_whole_stage_codegen(spark, capsys):
    model = VectorModel(
        [FeatureSpec(f"item_{number:02}", "id", mean=number) for number in range(60)]
    )
    vectors_df = model.transform(spark.range(1))
    assert vectors_df.collect()[0].features == [-number for number in range(60)]
    vectors_df.explain()
    assert re.search(
        r"^Project", capsys.readouterr().out, re.MULTILINE
    ), "One overlong method builds the vector."
