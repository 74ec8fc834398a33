"""Pipelines that transform raw transactions into feature vectors. All statistics come from the training data.

Pipelines that take ``k`` impute missing numeric values from that many neighbours, or with the column mean if it is None.
With ``keep_rare``, rare category levels that clipping would zero out are encoded as sparse indicators instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions.frames import max_partition_rows, union_with_source
from riskloom.neighbours.imputation import NeighbourImputer
from riskloom.neighbours.points import PointModel, PointVectorizer
from riskloom.operators.cleaning import get_feature_columns, select_features
from riskloom.operators.encoding import FrequencyEncoder, LabelEncoder, TargetEncoder
from riskloom.operators.formulas import FormulaEstimator
from riskloom.operators.imputation import Imputer
from riskloom.operators.ranks import PercentileRanker
from riskloom.operators.vectors import ClippedVectorizer, FeatureSpec, VectorModel
from riskloom.plans import features
from riskloom.schema import IDENTIFIERS, KEY, LABEL
from riskloom.session import limit
from riskloom.sources.outputs import Output
from riskloom.sources.tables import repartition_if_needed
from riskloom.stages import Chain, ChainModel, Checkpoint, ParallelStages
from riskloom.workspace import run_concurrently, materialize

NON_FEATURE_COLUMNS = (*IDENTIFIERS, LABEL)
# If any partition of vectors would exceed this size, repartition to half this size before materializing.
STORED_PARTITION_BYTES = 512 << 20


def plain_recipe(train: DataFrame, k: int | None = 5) -> Chain:
    """Build a pipeline of KNN and mode imputation, one-hot encoding, clipping and standardisation."""
    return Chain(
        [
            *_build_imputation_stages(train, k),
            ClippedVectorizer(NON_FEATURE_COLUMNS, "constant"),
        ]
    )


def base_recipe(train: DataFrame, k: int | None = 5, keep_rare: bool = False) -> Chain:
    """Build the plain pipeline plus ratio, log and interaction features, which are 0 where undefined."""
    formulas = [
        *features.build_ratio_formulas(),
        *features.build_log_formulas(features.BASE_LOG_COLUMNS),
        *features.INTERACTION_FORMULAS,
    ]
    vectorizer = ClippedVectorizer(NON_FEATURE_COLUMNS, "constant", keep_rare=keep_rare)
    return Chain(
        [*_build_imputation_stages(train, k), FormulaEstimator(formulas), vectorizer]
    )


def _build_imputation_stages(train: DataFrame, k: int | None) -> list:
    numeric, categorical = get_feature_columns(train, NON_FEATURE_COLUMNS)
    if not k:
        return [Imputer(numeric, categorical)]
    return [
        ParallelStages(
            [NeighbourImputer(numeric, k), Imputer(categorical=categorical)]
        ),
        Checkpoint(),
    ]


def extended_recipe(
    train: DataFrame, k: int | None = None, keep_rare: bool = False
) -> Chain:
    """Build a pipeline with all engineered features, one-hot encoding and cross-fitted target encoding.

    Categorical columns are imputed with the mode, and numeric ones with the mean or, if given, from ``k`` neighbours.
    """
    numeric, categorical = get_feature_columns(train, NON_FEATURE_COLUMNS)
    rank_columns = [name for name in features.RANKED_COLUMNS if name in numeric]
    frequency_columns = [
        name for name in features.FREQUENCY_COLUMNS if name in categorical
    ]
    encoders = [
        TargetEncoder(categorical, LABEL),
        FrequencyEncoder(frequency_columns),
        PercentileRanker(rank_columns),
    ]
    formulas = [
        *features.build_ratio_formulas(),
        *features.build_log_formulas(numeric),
        *features.INTERACTION_FORMULAS,
        *features.build_risk_band_formulas(),
        *features.build_outlier_formulas(),
        *features.VELOCITY_FORMULAS,
        *features.COMPOSITE_FORMULAS,
        *features.DEVICE_FORMULAS,
        *features.TIME_FORMULAS,
        *features.ACCOUNT_AGE_FORMULAS,
    ]
    return Chain(
        [
            *_build_imputation_stages(train, k),
            ParallelStages([encoder for encoder in encoders if encoder.columns]),
            Checkpoint(),
            FormulaEstimator(formulas),
            ClippedVectorizer(
                [
                    *NON_FEATURE_COLUMNS,
                    *(f"{name}_count" for name in frequency_columns),
                ],
                "constant",
                keep_rare=keep_rare,
            ),
        ]
    )


def build_label_encoding_pipeline(train: DataFrame) -> Chain:
    """Build a pipeline of median and mode imputation and label encoding for tree models, which need no scaling."""
    numeric, categorical = get_feature_columns(train, NON_FEATURE_COLUMNS)
    specs = [FeatureSpec(name, name) for name in numeric] + [
        FeatureSpec(name, f"{name}_code") for name in categorical
    ]
    encoders = [LabelEncoder(categorical)] if categorical else []
    return Chain(
        [Imputer(numeric, categorical, "median"), *encoders, VectorModel(specs)]
    )


def build_minmax_pipeline(train: DataFrame) -> Chain:
    """Build a pipeline for KNN: median imputation, drop-first one-hot encoding, and min-max scaling to [0, 1]."""
    return Chain([PointVectorizer(*get_feature_columns(train, NON_FEATURE_COLUMNS))])


@dataclass
class PreparedData:
    """A fitted feature pipeline, the labelled training vectors, and the optional test vectors."""

    model: ChainModel
    train: DataFrame
    test: DataFrame | None = None

    @property
    def vectors(self) -> VectorModel | PointModel:
        return self.model.stages[-1]

    @property
    def names(self) -> Sequence[str]:
        return self.vectors.names

    def save(self, output: Output) -> None:
        """Save the fitted pipeline and list each feature's name, fill value, bounds, mean and standard deviation in order."""
        output.model("preparation", self.model)
        output.listing(
            "feature_state", self.vectors.state(output.spark), self.vectors.n_features
        )


def prepare_features(
    recipe: Chain, train: DataFrame, test: DataFrame | None = None, reused: bool = True
) -> PreparedData:
    """Fit a feature pipeline on the training set, then transform it and the optional test set.

    If ``reused``, small vector tables are materialized to avoid replanning their wide projection. Large ones are
    not: they take many times the space of their source columns, and are cheaper to recompute than to read.
    """
    spark = train.sparkSession
    train_input = repartition_if_needed(
        select_features(train, NON_FEATURE_COLUMNS, keep=[KEY, LABEL])
    )
    if test is None:
        model, *transformed_dfs = recipe.fit_transform(train_input)
    else:
        model, *transformed_dfs = recipe.fit_transform_both(
            train_input,
            repartition_if_needed(test.drop(*set(NON_FEATURE_COLUMNS) - {KEY})),
        )
    row_bytes = 8 * len(model.stages[-1].names)

    def prepare_vectors(
        df: DataFrame, source_df: DataFrame, label_columns: list[str]
    ) -> DataFrame:
        df = df.select(KEY, *model.stages[-1].outputs, *label_columns)
        if not reused or (n_bytes := source_df.count() * row_bytes) > limit(
            spark, "storedVectorBytes"
        ):
            return df
        if (
            n_bytes > STORED_PARTITION_BYTES
            and max_partition_rows(df) * row_bytes > STORED_PARTITION_BYTES
        ):
            df = df.repartition(math.ceil(2 * n_bytes / STORED_PARTITION_BYTES))
        return materialize(df)

    task_args = zip(transformed_dfs, [train, test], [[LABEL], []])
    return PreparedData(
        model,
        *run_concurrently(
            spark, *(partial(prepare_vectors, *args) for args in task_args)
        ),
    )


def require_all_numeric(train: DataFrame, prepared: PreparedData) -> None:
    """Raise if ``build_label_encoding_pipeline`` could not encode a feature as a number, e.g. a date or an array."""
    if unsupported_columns := [
        name
        for name in train.columns
        if name not in (*NON_FEATURE_COLUMNS, *prepared.names)
    ]:
        raise ValueError(
            f"Neither numbers nor text, so not usable as features: {', '.join(unsupported_columns)}."
        )


def run_preparation_job(
    recipe: Chain, train: DataFrame, test: DataFrame, output: Output
) -> DataFrame:
    """Write the training and test vectors and the fitted pipeline state. Returns all vectors, tagged by source."""
    prepared = prepare_features(recipe, train, test, reused=False)
    train_vectors, test_vectors, _ = run_concurrently(
        output.spark,
        lambda: output.table("train_vectors", prepared.vectors.widened(prepared.train)),
        lambda: output.table("test_vectors", prepared.vectors.widened(prepared.test)),
        lambda: prepared.save(output),
    )
    return union_with_source({"train": train_vectors.drop(LABEL), "test": test_vectors})
