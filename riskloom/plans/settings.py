"""Tuned hyperparameters and validation settings for the fraud models."""

from pyspark.sql import DataFrame

from riskloom.logistic.classifier import LogisticRegression
from riskloom.logistic.descent import DescentConfig
from riskloom.neighbours.classifier import NeighbourClassifier
from riskloom.operators.splits import with_folds
from riskloom.schema import LABEL
from riskloom.trees.classifier import DecisionTree
from riskloom.trees.rules import GrowthRules

N_FOLDS = 5
# Differs from the holdout and target encoding seed, so that the validation folds are independent of both.
FOLD_SEED = 182
HOLDOUT_FRACTION = 0.2
EXPECTED_FRAUD_RATE = 0.14
K_VALUES = (3, 5, 7, 9, 11)
MAIN_JOB_IMPUTER_K = 8
IMPUTATION_METHODS = ("mean", "knn3", "knn5", "knn7", "knn8", "knn10")
# Single-row SGD updates are noisy and cannot be vectorised, so they work best averaged over many small shards.
SGD_CONFIG = DescentConfig(shard_rows=1024)

# Both logistic models are solved to convergence by default. Their gradient descent settings apply when a job
# uses another optimizer: Adam for the main model, mini-batch gradient descent for the final one.
MAIN_MODEL = LogisticRegression(
    LABEL,
    regularization=0.0006,
    l1_ratio=0.5,
    balanced=True,
    descent=DescentConfig(
        learning_rate=0.0015,
        max_iterations=3000,
        batch_size=256,
        patience=10,
        tolerance=1e-9,
    ),
)
FINAL_MODEL = LogisticRegression(
    LABEL,
    regularization=0.0000689,
    l1_ratio=0.6777,
    descent=DescentConfig(
        learning_rate=0.000704,
        batch_size=256,
        momentum=0.115,
        nesterov=True,
        tolerance=1e-9,
    ),
)

HOLDOUT_TREE = DecisionTree(
    LABEL, GrowthRules(max_depth=10, min_rows=100, max_values=100), merge_twins=True
)
DEEP_TREE = DecisionTree(
    LABEL, GrowthRules(max_depth=15, min_rows=50, max_values=100), merge_twins=True
)
SHALLOW_TREE = DecisionTree(LABEL, GrowthRules(max_depth=5, min_rows=200))
FULL_GINI_TREE = DecisionTree(LABEL)
FULL_ENTROPY_TREE = DecisionTree(LABEL, GrowthRules("entropy"))
PRUNED_TREE = DecisionTree(LABEL, GrowthRules("entropy"), ccp_alpha=0.001)

WEIGHTED_KNN = NeighbourClassifier(LABEL, k=5, weighted=True)

# One candidate per model family; ties in the model comparison go to the first listed.
CANDIDATE_MODELS = {"tree": SHALLOW_TREE, "logreg": MAIN_MODEL, "knn": WEIGHTED_KNN}
# Baseline models by penalty type, each with regularization strength 1 relative to the summed loss.
MODELS_BY_PENALTY = {
    name: LogisticRegression(
        LABEL, regularization=1.0, l1_ratio=l1_ratio, penalize_total=True
    )
    for name, l1_ratio in (("ridge", 0.0), ("lasso", 1.0), ("elastic", 0.5))
}


def with_validation_folds(labelled_df: DataFrame) -> DataFrame:
    """Add the stratified ``fold`` column shared by all cross-validation jobs."""
    return with_folds(labelled_df, N_FOLDS, stratify=LABEL, seed=FOLD_SEED)
