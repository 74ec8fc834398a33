"""Training with MLlib's quasi-Newton solvers (L-BFGS, or OWL-QN for L1) when there are too many features for a Hessian.

Rows stay sparse, each pass aggregates only a gradient, and the solver stores just a few weight vectors. This takes
many more passes than Newton's method, but the cost of each is linear in the number of non-zero entries.
"""

import math

import numpy as np
from pyspark.ml import classification
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskloom.functions import sparse
from riskloom.logistic.blocks import FAN_IN
from riskloom.logistic.descent import Trace
from riskloom.logistic.objective import MAX_MARGIN, Objective
from riskloom.workspace import new_scratch_folder

# Limit the model size, since the weights are broadcast on every pass.
MAX_WEIGHTS = 1 << 22
MAX_ITERATIONS = 2_000
# Training stops when the relative decrease in the objective falls below this value.
TOLERANCE = 1e-7


def sparse_rows(rows: DataFrame, n_features: int, n_indicators: int) -> DataFrame:
    """Concatenate ``features`` and ``indicators`` into an MLlib ``vector`` column, materialised once for all models."""
    size = n_features + n_indicators
    if size > MAX_WEIGHTS:
        raise ValueError(
            f"A model may have up to {MAX_WEIGHTS:,} weights; target-encode the column with most levels."
        )
    indices, values = sparse.sparse_vector_sql("features", n_features, "indicators")
    vector_sql = f"named_struct('type', 0Y, 'size', {size}, 'indices', {indices}, 'values', {values}) AS vector"
    scratch_path = new_scratch_folder(rows.sparkSession, "sparse-rows")
    rows.selectExpr("label", "fold", vector_sql).write.parquet(scratch_path)
    # The struct matches VectorUDT's storage layout, so it can be read back as a sparse vector without a Python UDF.
    schema = StructType(
        [*rows.select("label", "fold").schema, StructField("vector", VectorUDT())]
    )
    return rows.sparkSession.read.schema(schema).parquet(scratch_path)


def quasi_newton(rows: DataFrame, objective: Objective, trace: Trace) -> None:
    """Minimise the penalised cross-entropy over the output of ``sparse_rows``."""
    train_df = (
        rows
        if objective.held_out is None
        else rows.filter(F.col("fold") != objective.held_out)
    )
    estimator = classification.LogisticRegression(
        featuresCol="vector",
        weightCol="weight",
        family="binomial",
        regParam=objective.l1 + objective.l2,
        elasticNetParam=objective.l1 and objective.l1 / (objective.l1 + objective.l2),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        aggregationDepth=max(
            2, math.ceil(math.log(max(1, rows.rdd.getNumPartitions()), FAN_IN))
        ),
    )
    model = estimator.fit(
        train_df.withColumn(
            "weight", F.lit(list(objective.class_weights))[F.col("label")]
        )
    )
    losses = model.summary.objectiveHistory
    if len(losses) > MAX_ITERATIONS:
        raise ArithmeticError(
            f"No minimum in {MAX_ITERATIONS:,} steps; scale the features or add a penalty."
        )
    # MLlib returns an infinite intercept when the training data has only one class.
    bias = (
        model.intercept
        if math.isfinite(model.intercept)
        else math.copysign(MAX_MARGIN, model.intercept)
    )
    trace.weights = np.append(model.coefficients.toArray(), bias)
    trace.objective, trace.losses, trace.rates = losses[-1], losses, [1.0] * len(losses)
