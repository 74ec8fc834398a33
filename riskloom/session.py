"""Spark session defaults and the size limits used to choose between execution plans."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Each limit can be overridden with the session setting ``spark.riskloom.<name>``.
# Exceeding a limit selects the plan for larger data. Results are the same up to rounding and solver tolerance.
LIMITS = {
    # Max levels collected from a table's string columns. Above this, rare levels stay in a table.
    "collectedLevels": 512,
    # Max table rows for refitting folds concurrently. Above this, folds are refitted sequentially.
    "concurrentFitRows": 250_000,
    # Max rows for an exhaustive tree split search. Above this, histograms prune most candidates first.
    "exhaustiveRows": 50_000,
    # Max size of levels or positions inlined in the query plan. Above this, they are joined.
    "inlinedBytes": 32 << 10,
    # Max size of a broadcast lookup table. Larger tables are shuffled, with hot keys salted.
    "lookupBytes": 32 << 20,
    # Max working memory for broadcasting labelled points. Above this, they are partitioned into regions.
    "neighbourBroadcastBytes": 256 << 20,
    # Working memory for the points on each side when one task searches a region.
    "neighbourTaskBytes": 64 << 20,
    # Max features for which Newton's method holds a square matrix. Above this, a matrix-free solver is used.
    "newtonFeatures": 1_000,
    # Max size of feature vectors materialized for reuse across a job's steps. Above this, each step recomputes them.
    "storedVectorBytes": 2 << 30,
    # Max nodes for broadcasting trees during scoring. Larger trees are joined level by level.
    "treeBroadcastNodes": 1_000_000,
    # Max upper-level nodes collected and broadcast while growing a tree. Below those, each row tracks its own node.
    "treeCrownNodes": 100_000,
    # Max cells (rows times features) in a tree node for a single task to grow its whole subtree.
    "subtreeCells": 4_000_000,
    # Max rows in a tree node for a single task to sort one feature. Larger nodes are range-partitioned by value.
    "sortedRows": 4_000_000,
}


def limit(spark: SparkSession, name: str, defaults: Mapping[str, int] = LIMITS) -> int:
    """Return the session's value for a size limit, falling back to its default."""
    return int(spark.conf.get(f"spark.riskloom.{name}", str(defaults[name])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a full-table shuffle."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def choose_task_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose a task count that uses as many cores as ``min_rows`` per task allows, with at most ``max_rows`` each."""
    return max(
        1, min(get_parallelism(spark), n_rows // min_rows), math.ceil(n_rows / max_rows)
    )


def choose_partition_count(spark: SparkSession, n_groups: int) -> int:
    """Choose one shuffle partition per task-sized group, capped once there are enough to keep all cores busy."""
    return max(1, min(n_groups, 4 * get_shuffle_partitions(spark)))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    app_name: str = "riskloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. On a cluster, the cluster config or ``settings`` must set a checkpoint directory."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds at about 60 columns.
        # With this limit Spark falls back to smaller methods and builds feature vectors several times faster.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )
