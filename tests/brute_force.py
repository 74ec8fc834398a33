"""Brute-force, single-machine reference implementations for validating the distributed algorithms."""

import statistics
from collections import Counter

import numpy as np
import pandas as pd

from riskloom.schema import NUMERIC


def impute_mean(train: pd.DataFrame, df: pd.DataFrame | None = None) -> pd.DataFrame:
    """Return the numeric features of ``df``, imputing missing values with the correctly rounded means of ``train``."""
    means = {
        name: statistics.mean(list(train[name].dropna()) or [0.0]) for name in NUMERIC
    }
    return (train if df is None else df)[list(NUMERIC)].fillna(means)


def standardise(train: pd.DataFrame, df: pd.DataFrame | None = None) -> np.ndarray:
    """Mean-impute and standardise the numeric features of ``df`` using ``train``; constant columns become 0."""
    numeric = train[list(NUMERIC)]
    mean = numeric.mean().fillna(0)
    scaled = (
        (train if df is None else df)[list(NUMERIC)].fillna(mean) - mean
    ) / numeric.fillna(mean).std(ddof=0)
    return np.where(numeric.nunique() > 1, scaled, 0.0)


def nearest(
    query, candidates, keys, k, power=2.0, shared_only=False
) -> list[tuple[int, float]]:
    """Return the keys and distances of the k nearest candidates."""
    powers = np.abs(candidates - query) ** power
    counts = np.count_nonzero(~np.isnan(powers), axis=1)
    distances = (
        np.nansum(powers, axis=1) / (np.maximum(counts, 1) if shared_only else 1)
    ) ** (1 / power)
    valid_indices = np.flatnonzero(counts)[np.argsort(distances[counts > 0])]
    return top_k_with_tiebreak(((keys[i], distances[i]) for i in valid_indices), k)


def top_k_with_tiebreak(sorted_neighbours, k: int) -> list[tuple[int, float]]:
    """Return the top k (key, distance) pairs, breaking ties (within 1e-12 of the nearest remaining pair) by key."""
    ranked = []
    for key, distance in sorted_neighbours:
        is_tied = ranked and distance - ranked[-1][0] <= 1e-12
        if not is_tied and len(ranked) >= k:
            break
        ranked.append((ranked[-1][0] if is_tied else distance, key, distance))
    return [(key, distance) for _, key, distance in sorted(ranked)[:k]]


def impute_knn(rows: np.ndarray, donors: np.ndarray, k: int) -> np.ndarray:
    """Impute missing values in ``rows`` from the k nearest donors. ``donors`` must be sorted by key."""
    imputed = rows.copy()
    for row, col in zip(*np.nonzero(np.isnan(rows))):
        donor_indices = np.flatnonzero(~np.isnan(donors[:, col]))
        neighbours = nearest(
            rows[row], donors[donor_indices], donor_indices, k, shared_only=True
        )
        if not neighbours:
            imputed[row, col] = (
                donors[donor_indices, col].mean() if len(donor_indices) else 0
            )
            continue
        keys, distances = map(np.array, zip(*neighbours))
        weights = distances == 0 if (distances == 0).any() else 1 / distances
        imputed[row, col] = np.average(donors[keys, col], weights=weights)
    return imputed


def impurity(labels: np.ndarray, criterion: str) -> float:
    class_probs = np.unique(labels, return_counts=True)[1] / len(labels)
    return (
        1 - (class_probs**2).sum()
        if criterion == "gini"
        else -(class_probs * np.log2(class_probs)).sum()
    )


def majority_class(labels) -> int:
    return min(Counter(labels).items(), key=lambda pair: (-pair[1], pair[0]))[0]


def build_tree(
    points, labels, params, ccp_alpha=0.0, merge_identical_subtrees=False
) -> dict[str, tuple]:
    """Fit a tree and map each node's path to its feature, threshold, row count and prediction."""

    def grow(rows, depth):
        """Return a leaf label or a (feature, threshold, left, right) split, along with its pruning cost."""
        y = labels[rows]
        leaf = (
            majority_class(y),
            impurity(y, params.criterion) * len(rows) / len(labels) + ccp_alpha,
        )
        if len(set(y)) == 1 or len(rows) < params.min_rows or depth == params.max_depth:
            return leaf
        splits = []
        for feature, x in enumerate(points[rows].T):
            values = np.unique(x)
            if params.max_values and len(values) > params.max_values:
                step = (len(values) - 1) / (params.max_values - 1)
                values = values[
                    [*(int(i * step) for i in range(params.max_values - 1)), -1]
                ]
            for threshold in (values[:-1] + values[1:]) / 2:
                sides = y[x <= threshold], y[x > threshold]
                splits.append(
                    (
                        sum(impurity(s, params.criterion) * len(s) for s in sides)
                        / len(y),
                        feature,
                        threshold,
                    )
                )
        if not splits:
            return leaf
        min_impurity = min(splits)[0]
        feature, threshold = max(
            split[1:] for split in splits if split[0] <= min_impurity + 1e-12
        )
        left_mask = points[rows, feature] <= threshold
        (left, left_cost), (right, right_cost) = grow(rows[left_mask], depth + 1), grow(
            rows[~left_mask], depth + 1
        )
        if ccp_alpha and leaf[1] <= left_cost + right_cost:
            return leaf
        should_merge = merge_identical_subtrees and str(left) == str(right)
        return (
            left if should_merge else (feature, threshold, left, right)
        ), left_cost + right_cost

    def flatten(node, rows, path):
        if not isinstance(node, tuple):
            return {path: (None, None, len(rows), majority_class(labels[rows]))}
        feature, threshold, left, right = node
        left_mask = points[rows, feature] <= threshold
        descendants = flatten(left, rows[left_mask], path + "L") | flatten(
            right, rows[~left_mask], path + "R"
        )
        return {
            path: (feature, threshold, len(rows), majority_class(labels[rows]))
        } | descendants

    all_rows = np.arange(len(labels))
    return flatten(grow(all_rows, 0)[0], all_rows, "T")


def find_leaf_path(nodes: dict[str, tuple], point: np.ndarray) -> str:
    path = "T"
    while nodes[path][0] is not None:
        path += "L" if point[nodes[path][0]] <= nodes[path][1] else "R"
    return path


def tree_scores(points, labels, params, query_points, ccp_alpha=0.0) -> list[float]:
    """Score each query point as the fraction of class 1 training points in its leaf."""
    nodes = build_tree(points, labels, params, ccp_alpha)
    leaves = np.array([find_leaf_path(nodes, point) for point in points])
    return [
        labels[leaves == find_leaf_path(nodes, point)].mean() for point in query_points
    ]


def probabilities(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -500, 500)))


def objective(
    weights, x, y, strength=0.0, l1_ratio=0.0, balanced=False, gamma=0.0
) -> float:
    """Return the regularised mean loss. The last element of ``weights`` is the bias."""
    p_true = np.where(
        y == 1, probabilities(weights, x), probabilities(-weights, x)
    ).clip(1e-15 if gamma else 0)
    losses = -((1 - p_true) ** gamma) * np.log(p_true)
    mean_loss = (
        np.mean([losses[y == label].mean() for label in (0, 1)])
        if balanced
        else losses.mean()
    )
    w = weights[:-1]
    return (
        mean_loss + strength * (l1_ratio * np.abs(w) + (1 - l1_ratio) * w**2 / 2).sum()
    )


def gradient(weights, x, y, sample_weights=1.0) -> np.ndarray:
    errors = (probabilities(weights, x) - y) * sample_weights
    return np.append(errors @ x, errors.sum()) / len(y)


def balanced_class_weights(y: np.ndarray) -> np.ndarray:
    return 0.5 / np.where(y == 1, y.mean(), 1 - y.mean())


def fit_logistic(
    x, y, strength=0.0, l1_ratio=0.0, balanced=False, steps=3000
) -> np.ndarray:
    """Minimise the regularised cross-entropy by proximal gradient descent and return the weights."""
    sample_weights = balanced_class_weights(y) if balanced else np.ones(len(y))
    lr = (
        4
        * len(y)
        / np.linalg.norm(
            np.column_stack([x, np.ones(len(y))]) * np.sqrt(sample_weights)[:, None], 2
        )
        ** 2
    )
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        weights = weights - lr * gradient(weights, x, y, sample_weights)
        soft_thresholded = np.maximum(
            np.abs(weights[:-1]) - lr * strength * l1_ratio, 0
        )
        weights[:-1] = (
            np.sign(weights[:-1])
            * soft_thresholded
            / (1 + lr * strength * (1 - l1_ratio))
        )
    return weights


def descend(
    x, y, descent, strength=0.0, l1_ratio=0.0, balanced=False
) -> tuple[np.ndarray, list[float]]:
    """Run full-batch gradient descent and return the final weights and the loss history."""
    weights, velocity = np.zeros((2, x.shape[1] + 1))
    losses, best, n_no_improvement = [], None, 0
    for iteration in range(descent.max_iterations):
        losses.append(objective(weights, x, y, strength, l1_ratio, balanced))
        if best is None or losses[-1] < best[0] - descent.tolerance:
            best, n_no_improvement = (losses[-1], weights), 0
        elif (n_no_improvement := n_no_improvement + 1) == descent.patience:
            return best[1], losses
        grad = gradient(weights, x, y, balanced_class_weights(y) if balanced else 1.0)
        grad[:-1] += strength * (
            l1_ratio * np.sign(weights[:-1]) + (1 - l1_ratio) * weights[:-1]
        )
        prev_velocity = velocity
        velocity = descent.momentum * velocity - descent.rate(iteration) * grad
        weights = (
            weights
            + velocity
            + descent.nesterov * descent.momentum * (velocity - prev_velocity)
        )
    return weights, losses


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def f1(labels, predictions) -> float:
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    return 2 * (labels * predictions).sum() / max(1, labels.sum() + predictions.sum())


def best_threshold(labels, scores) -> float:
    return max(
        (percent / 100 for percent in range(5, 95, 2)),
        key=lambda threshold: f1(labels, scores >= threshold),
    )
