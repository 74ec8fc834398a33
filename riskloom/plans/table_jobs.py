"""Jobs that ingest, profile, scale and score tables without training a model."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.evaluation.metrics import DEFAULT_THRESHOLD
from riskloom.functions.frames import get_feature_names, union_all, with_feature_names
from riskloom.operators.scaling import ScalerModel
from riskloom.operators.vectors import VectorModel
from riskloom.plans.reports import gaps_by_source
from riskloom.profiling.counts import ValueCountProfile
from riskloom.schema import FEATURES, IDENTIFIERS, KEY, LABEL
from riskloom.sources.deliveries import LINE_COLUMNS, parse_transactions
from riskloom.sources.outputs import Output
from riskloom.sources.saved_models import SavedLinearModels
from riskloom.sources.tables import repartition_if_needed
from riskloom.stages import ChainModel, Transformer
from riskloom.workspace import run_concurrently, materialize

PREVIEW_ROWS = 5


def ingest(lines: DataFrame, output: Output) -> DataFrame:
    """Parse raw input lines, writing valid records to ``transactions`` and invalid ones to ``quarantine``.

    Returns every line's status, with its parsed values if the status is 'ok'.
    """
    parsed_df = materialize(parse_transactions(lines))
    valid_df, quarantined_df = run_concurrently(
        output.spark,
        lambda: output.table(
            "transactions",
            parsed_df.filter("status = 'ok'").drop("line_text", "status"),
        ),
        lambda: output.table(
            "quarantine",
            parsed_df.filter("status != 'ok'").select(*LINE_COLUMNS, "status"),
        ),
    )
    return union_all(
        [valid_df.withColumn("status", F.lit("ok")), quarantined_df]
    ).select(*parsed_df.drop("line_text").columns)


def profile(transactions: DataFrame, output: Output) -> DataFrame:
    """Write reports on a table's missing values, outliers, distributions and, if labelled, associations with fraud.

    Returns the per-column summary. The table is scanned four times: for the value counts, the
    correlations, the incomplete rows and the preview.
    """
    table_profile = ValueCountProfile(
        repartition_if_needed(transactions),
        IDENTIFIERS,
        LABEL if LABEL in transactions.columns else None,
    )

    def build_class_reports():
        if table_profile.label is None:
            return {}
        return {
            "boxes_by_class": table_profile.boxes_by_label(),
            "class_balance": table_profile.class_balance(),
        }

    column_stats, class_reports = run_concurrently(
        output.spark, lambda: materialize(table_profile.columns()), build_class_reports
    )
    output.reports(
        columns=column_stats,
        overview=table_profile.overview(column_stats),
        preview=transactions.orderBy(KEY).limit(PREVIEW_ROWS),
        missing=gaps_by_source(transactions, None),
        boxes=table_profile.boxes(),
        correlations=table_profile.correlations(),
        histograms=table_profile.histograms(),
        densities=table_profile.densities(),
        top_categories=table_profile.top_categories(),
        skewness=table_profile.skewness(),
        **class_reports,
    )
    return column_stats


def scale(scaler: ScalerModel, df: DataFrame, output: Output) -> DataFrame:
    """Write the scaled rows to ``scaled``, and save the ``scaler`` for the inverse transform."""
    output.model("scaler", scaler)
    return output.table("scaled", scaler.transform(df))


def scale_by_state(
    vector_model: VectorModel, transactions: DataFrame, output: Output
) -> DataFrame:
    """Write only the keys and standardised vectors to ``scaled``, and the means and standard deviations to ``scaler``."""
    output.model(
        "scaler",
        ScalerModel(
            {spec.feature: [spec.mean, spec.std] for spec in vector_model.specs}
        ),
    )
    vectors = vector_model.transform(transactions).select(KEY, vector_model.output)
    return output.table(
        "scaled", with_feature_names(vectors, vector_model.output, vector_model.names)
    )


def load_scaler(job_dir: str) -> ScalerModel:
    """Load the scaler saved by ``scale`` or ``scale_by_state``."""
    return ScalerModel.load(f"{job_dir}/scaler")


def unscale(job_dir: str, df: DataFrame) -> DataFrame:
    """Inverse-transform a scaled table to its original units using a saved scaler.

    Features are matched by name, whether they are columns or vector elements. Imputation and clipping are not reversed.
    """
    scaler = load_scaler(job_dir)
    vector_columns = get_feature_names(df)
    if not vector_columns:
        return scaler.inverse_transform(df)
    for column in vector_columns:
        df = scaler.inverse_transform_vector(df, column, column)
    return df


def score_with_linear_models(
    saved_models: SavedLinearModels,
    transactions: DataFrame,
    output: Output,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score with every saved logistic model in one scan, and write each model's probabilities and labels."""
    scores = materialize(saved_models.score(transactions, [KEY], threshold))

    def write_submission(model_name, output_name, column):
        model_scores = scores.filter(F.col("model_name") == model_name)
        output.submission(
            f"{output_name}/model_name={quote(model_name, safe='')}",
            model_scores,
            column,
        )

    output_columns = {"probabilities": "score", "labels": "prediction"}
    run_concurrently(
        output.spark,
        *(
            partial(write_submission, model.model_name, *item)
            for model in saved_models.models
            for item in output_columns.items()
        ),
    )
    return scores


def score_with_trained_model(
    job_dir: str, transactions: DataFrame, output: Output
) -> DataFrame:
    """Score with the feature pipeline and model saved by a training job, and write probabilities and labels."""
    scores = materialize(
        _load_trained_model(job_dir)
        .transform(transactions)
        .select(KEY, "score", "prediction")
    )
    output.submission("probabilities", scores, "score")
    output.submission("labels", scores, "prediction")
    return scores


def score_deliveries(job_dir: str, lines: DataFrame, output: Output) -> DataFrame:
    """Validate raw input lines, score valid records with a training job's saved model, and quarantine the rest.

    Returns each record's file name, line number and ``status``, with its key and ``score`` if the status is 'ok'.
    Records with duplicate keys are each scored, and labels are validated but never used.
    """
    # Stages may join on the key, and source keys may not be unique, so use a surrogate key during scoring.
    parsed_df = parse_transactions(lines).withColumns(
        {"delivered_key": F.col(KEY), KEY: F.monotonically_increasing_id()}
    )
    records, model = run_concurrently(
        output.spark,
        lambda: materialize(parsed_df),
        lambda: _load_trained_model(job_dir),
    )
    metadata_columns = ["file_name", "line_no", "status"]
    scored_df = model.transform(
        repartition_if_needed(
            records.filter("status = 'ok'").select(
                *metadata_columns, "delivered_key", KEY, *FEATURES
            )
        )
    )
    scores = materialize(
        scored_df.selectExpr(*metadata_columns, f"delivered_key AS {KEY}", "score")
    )
    agg_exprs = [
        "count(*) AS n_scores",
        *(f"{stat}(score) AS {stat}_score" for stat in ("min", "max", "mean")),
    ]
    quarantined_df, *_ = run_concurrently(
        output.spark,
        lambda: output.table(
            "quarantine",
            records.filter("status != 'ok'").select(*LINE_COLUMNS, "status"),
        ),
        lambda: output.submission("probabilities", scores, "score"),
        lambda: output.reports(
            scores=scores.selectExpr(*agg_exprs),
            line_counts=records.groupBy("status").count(),
        ),
    )
    return union_all([scores, quarantined_df.select(metadata_columns)])


def _load_trained_model(job_dir: str) -> ChainModel:
    return ChainModel(
        [
            Transformer.load(f"{job_dir}/{stage_name}")
            for stage_name in ("preparation", "model")
        ]
    )
