"""Fraud scoring jobs on Spark. Inputs are catalog tables, or files or directories of Parquet or CSV with headers."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import fields, is_dataclass, replace

from pyspark.sql import SparkSession

from riskloom.evaluation.metrics import DEFAULT_THRESHOLD
from riskloom.logistic.classifier import OPTIMIZERS
from riskloom.logistic.descent import SCHEDULES
from riskloom.neighbours.inverted import Probing
from riskloom.operators.cleaning import get_feature_columns
from riskloom.operators.scaling import MinMaxScaler, StandardScaler
from riskloom.operators.vectors import RARE_LEVELS, VectorModel
from riskloom.plans import (
    comparison_jobs,
    filling_jobs,
    logistic_jobs,
    neighbour_jobs,
    preparation,
    settings,
    table_jobs,
    tree_jobs,
)
from riskloom.schema import (
    LABELLED_TRANSACTION_SCHEMA,
    SCORE_LOG_SCHEMA,
    TRANSACTION_SCHEMA,
)
from riskloom.session import build_session
from riskloom.sources.deliveries import infer_schemas, read_lines
from riskloom.sources.outputs import Output
from riskloom.sources.saved_models import SavedLinearModels
from riskloom.sources.tables import read_transactions
from riskloom.streaming import monitors
from riskloom.streaming.sinks import read_parquet_stream
from riskloom.workspace import scratch_scope

RECIPES = {
    "plain": preparation.plain_recipe,
    "base": preparation.base_recipe,
    "extended": preparation.extended_recipe,
}
SCALERS = {"standard": StandardScaler, "minmax": MinMaxScaler}

# Each command's options are derived from its function signature. Parameters without a default are required.
OPTIONS = {
    "train": {"help": "the labelled transactions"},
    "test": {"help": "the transactions to score"},
    "output": {"help": "the folder to write to; nothing in it is overwritten"},
    "deliveries": {
        "help": "a folder of headed CSV files, which may differ in layout, or a .parquet table of lines"
    },
    "recipe": {"help": "which features to make", "choices": RECIPES},
    "donors": {
        "help": "fill each missing number from this many similar rows",
        "type": int,
    },
    "fill": {
        "help": "a method as compare-fills names it, such as 'mean' or 'knn7'; it overrides --donors"
    },
    "methods": {
        "help": "the ways of filling to compare, such as mean knn3 knn5",
        "nargs": "+",
    },
    "k": {
        "help": "the numbers of neighbours to choose from",
        "type": int,
        "nargs": "+",
    },
    "recall": {
        "help": "use an approximate index that finds about this share of the true neighbours",
        "type": float,
    },
    "scaler": {"help": "how to scale the numbers", "choices": SCALERS},
    "scaled": {"help": "a table in scaled units"},
    "trained": {"help": "the output folder of the job that fitted the model or scaler"},
    "state": {"help": "a Parquet table of preparation state, one row per feature"},
    "models": {"help": "a Parquet table of logistic models, one row each"},
    "threshold": {
        "help": "the score from which a transaction is flagged",
        "type": float,
    },
    "arrivals": {"help": "the folder in which Parquet files arrive"},
    "interval": {
        "help": "keep looking for files this often, e.g. '1 minute', instead of stopping when caught up"
    },
}
# Commands with a **logistic, **tree or **neighbours parameter also accept these hyperparameters. Each overrides the
# field of the same name in the job's tuned estimator.
MODEL_OPTIONS = {
    "logistic": {
        "optimizer": {"help": "how to train", "choices": OPTIMIZERS},
        "regularization": {"help": "the strength of the penalty", "type": float},
        "l1_ratio": {"help": "the share of the penalty that is L1", "type": float},
        "balanced": {
            "help": "give both classes the same weight",
            "action": argparse.BooleanOptionalAction,
        },
        "focal_gamma": {
            "help": "the exponent of the focal loss; 0 is the cross-entropy",
            "type": float,
        },
        "indicators": {
            "help": "also learn from the levels that clipping would silence",
            "choices": [RARE_LEVELS],
        },
        "learning_rate": {
            "help": "the step size of the descending optimizers",
            "type": float,
        },
        "schedule": {"help": "how the step size changes", "choices": SCHEDULES},
        "momentum": {"help": "the share of a step that carries over", "type": float},
        "max_iterations": {"help": "the most steps or epochs", "type": int},
        "patience": {
            "help": "stop after this many of them without progress",
            "type": int,
        },
        "batch_size": {"help": "the rows per step", "type": int},
        "shard_rows": {
            "help": "the rows that train in sequence before averaging",
            "type": int,
        },
    },
    "tree": {
        "criterion": {"help": "the impurity to lower", "choices": ("gini", "entropy")},
        "max_depth": {"help": "the most steps from the root", "type": int},
        "min_rows": {"help": "the smallest node that is split", "type": int},
        "max_values": {
            "help": "thin a node's distinct values to this many",
            "type": int,
        },
        "ccp_alpha": {"help": "the price of a leaf in pruning", "type": float},
    },
    "neighbours": {
        "metric": {
            "help": "the distance",
            "choices": ("euclidean", "manhattan", "minkowski"),
        },
        "p": {"help": "the power of the Minkowski distance", "type": float},
        "slack": {
            "help": "accept neighbours up to this many times too far",
            "type": float,
        },
    },
}


def _with_overrides(estimator, overrides: dict):
    """Return a copy of an estimator with the given fields overridden, recursing into nested dataclasses."""
    values = {field.name: getattr(estimator, field.name) for field in fields(estimator)}
    nested = {
        name: _with_overrides(value, overrides)
        for name, value in values.items()
        if is_dataclass(value)
    }
    return replace(
        estimator,
        **nested,
        **{name: value for name, value in overrides.items() if name in values},
    )


def _load_job_inputs(
    spark: SparkSession, train: str, test: str | None, output: str
) -> tuple:
    return (
        read_transactions(spark, train),
        read_transactions(spark, test) if test else None,
        Output(spark, output),
    )


def _resolve_donor_count(fill: str | None, donors: int | None) -> int | None:
    return filling_jobs.donor_count(fill) if fill else donors


def _load_saved_models(
    spark: SparkSession, state: str, models: str
) -> SavedLinearModels:
    return SavedLinearModels.from_tables(
        spark.read.parquet(state), spark.read.parquet(models)
    )


def ingest(spark, deliveries, output):
    """Ingest CSV files into one typed table, quarantine malformed lines and report each file's schema."""
    lines_df = read_lines(spark, deliveries)
    writer = Output(spark, output)
    status_counts_df = table_jobs.ingest(lines_df, writer).groupBy("status").count()
    writer.csv("file_schemas", infer_schemas(lines_df))
    writer.reports(line_counts=status_counts_df)


def profile(spark, train, output):
    """Write reports on missing values, outliers, distributions and associations with fraud."""
    table_jobs.profile(read_transactions(spark, train), Output(spark, output))


def prepare(spark, train, test, output, recipe="base", donors=None):
    """Write the train and test sets as feature vectors, along with the fitted preprocessing state."""
    train_df, test_df, writer = _load_job_inputs(spark, train, test, output)
    imputer_kwargs = {} if donors is None else {"k": donors}
    preparation.run_preparation_job(
        RECIPES[recipe](train_df, **imputer_kwargs), train_df, test_df, writer
    )


def scale(spark, train, output, scaler="standard"):
    """Scale a table's numeric features, and write the result and the fitted scaler."""
    train_df = read_transactions(spark, train)
    numeric_columns, _ = get_feature_columns(train_df, preparation.NON_FEATURE_COLUMNS)
    table_jobs.scale(
        SCALERS[scaler](numeric_columns).fit(train_df), train_df, Output(spark, output)
    )


def scale_saved(spark, state, test, output):
    """Standardise a table using saved preprocessing state, and write the feature vectors and the scaler."""
    model = VectorModel.from_state(spark.read.parquet(state))
    table_jobs.scale_by_state(
        model, read_transactions(spark, test), Output(spark, output)
    )


def unscale(spark, trained, scaled, output):
    """Inverse-transform a table to its original units using a saved scaler."""
    Output(spark, output).table(
        "unscaled", table_jobs.unscale(trained, read_transactions(spark, scaled))
    )


def train_logistic(
    spark,
    train,
    test,
    output,
    donors=settings.MAIN_JOB_IMPUTER_K,
    fill=None,
    **logistic,
):
    """Train the main logistic model, tune its threshold on a holdout set, refit and score."""
    estimator = _with_overrides(settings.MAIN_MODEL, logistic)
    logistic_jobs.train_and_submit(
        *_load_job_inputs(spark, train, test, output),
        estimator,
        _resolve_donor_count(fill, donors),
    )


def cross_validate_logistic(
    spark, train, test, output, donors=None, fill=None, **logistic
):
    """Cross-validate the final logistic model on the extended features, refit and score."""
    estimator = _with_overrides(settings.FINAL_MODEL, logistic)
    logistic_jobs.cross_validate_and_submit(
        *_load_job_inputs(spark, train, test, output),
        estimator,
        _resolve_donor_count(fill, donors),
    )


def validate_tree(spark, train, output, test=None, **tree):
    """Train and evaluate a decision tree (default depth 10) on an 80/20 split, then predict labels."""
    tree_jobs.holdout_and_submit(
        *_load_job_inputs(spark, train, test, output),
        _with_overrides(settings.HOLDOUT_TREE, tree),
    )


def train_tree(spark, train, test, output, **tree):
    """Train a decision tree (default depth 15) on the full training set and predict labels."""
    tree_jobs.train_and_submit(
        *_load_job_inputs(spark, train, test, output),
        _with_overrides(settings.DEEP_TREE, tree),
    )


def tune_neighbours(
    spark, train, test, output, k=settings.K_VALUES, recall=None, **neighbours
):
    """Tune the number of neighbours on a holdout set and predict labels with weighted k-NN."""
    estimator = _with_overrides(
        settings.WEIGHTED_KNN, neighbours | {"probing": recall and Probing(recall)}
    )
    neighbour_jobs.tune_and_predict(
        *_load_job_inputs(spark, train, test, output), k, estimator
    )


def compare(spark, train, test, output):
    """Cross-validate decision tree, logistic regression and k-NN models on shared folds."""
    train_df, test_df, writer = _load_job_inputs(spark, train, test, output)
    writer.table("scores", comparison_jobs.compare_models(train_df, test_df, writer))


def compare_fills(
    spark, train, output, methods=settings.IMPUTATION_METHODS, **logistic
):
    """Find the numeric imputation method that gives the logistic model the best holdout AUC."""
    estimator = _with_overrides(settings.MAIN_MODEL, logistic)
    filling_jobs.compare_fill_methods(
        read_transactions(spark, train), Output(spark, output), methods, estimator
    )


def score(spark, trained, test, output):
    """Score transactions with the preprocessing state and model saved by a training job."""
    table_jobs.score_with_trained_model(
        trained, read_transactions(spark, test), Output(spark, output)
    )


def score_deliveries(spark, trained, deliveries, output):
    """Score raw CSV files with a training job's saved artifacts, and quarantine malformed lines."""
    table_jobs.score_deliveries(
        trained, read_lines(spark, deliveries), Output(spark, output)
    )


def score_saved(spark, state, models, test, output, threshold=DEFAULT_THRESHOLD):
    """Score transactions with every logistic model in a model table."""
    saved_models = _load_saved_models(spark, state, models)
    test_df = read_transactions(spark, test)
    table_jobs.score_with_linear_models(
        saved_models, test_df, Output(spark, output), threshold
    )


def watch_alerts(
    spark, arrivals, state, models, output, threshold=DEFAULT_THRESHOLD, interval=None
):
    """Append an alert for each incoming transaction that a saved model flags."""
    stream_df = read_parquet_stream(spark, arrivals, TRANSACTION_SCHEMA)
    saved_models = _load_saved_models(spark, state, models)
    monitors.fraud_alerts(stream_df, saved_models, output, threshold).start(
        interval
    ).awaitTermination()


def watch_models(spark, arrivals, train, output, interval=None):
    """Update each model's daily confusion counts from a stream of score logs."""
    stream_df = read_parquet_stream(spark, arrivals, SCORE_LOG_SCHEMA)
    monitors.daily_confusion(stream_df, read_transactions(spark, train), output).start(
        interval
    ).awaitTermination()


def watch_features(spark, arrivals, output, interval=None):
    """Update the feature statistics from a stream of labelled transactions."""
    stream_df = read_parquet_stream(spark, arrivals, LABELLED_TRANSACTION_SCHEMA)
    monitors.scaler_state(stream_df, output).start(interval).awaitTermination()


STREAMING_COMMANDS = (watch_alerts, watch_models, watch_features)
COMMANDS: Sequence[Callable] = (
    ingest,
    profile,
    prepare,
    scale,
    scale_saved,
    unscale,
    train_logistic,
    cross_validate_logistic,
    validate_tree,
    train_tree,
    tune_neighbours,
    compare,
    compare_fills,
    score,
    score_deliveries,
    score_saved,
    *STREAMING_COMMANDS,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.kind is parameter.VAR_KEYWORD:
                for option, option_kwargs in MODEL_OPTIONS[name].items():
                    subparser.add_argument(
                        f"--{option.replace('_', '-')}",
                        **option_kwargs,
                        default=argparse.SUPPRESS,
                    )
                continue
            required_or_default = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(f"--{name}", **OPTIONS[name], **required_or_default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in options.pop("conf"))
    )
    command = options.pop("command")
    # Skip cleanup for streams: a query may still be reading its intermediate tables if awaitTermination is interrupted.
    with nullcontext() if command in STREAMING_COMMANDS else scratch_scope(spark):
        command(spark, **options)
