"""Storage for intermediate results that survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 16
# Delete an action's shuffle files when it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_folder_lock = threading.Lock()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster without it is an error.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                configured_folder or _folder_for_local_session(sc.master)
            )
    return configured_folder or sc.getCheckpointDir()


def _folder_for_local_session(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    folder = tempfile.mkdtemp(prefix="riskloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``scratch/`` in the shared folder. It is deleted when its scratch scope exits."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/scratch/{prefix}-{uuid.uuid4().hex}"
    )
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the scratch folders created in a block and delete only those on exit, even if the block fails.

    Data needed afterwards must be collected or written elsewhere first. Scopes can be nested and propagate to actions
    submitted with ``run_concurrently``, but not to other threads. Yields a ``scratch_checkpoint`` function bound to
    the enclosing scope, so that the block's result can outlive it.
    """
    tracked_folders: list[str] = []
    checkpoint_in_parent = partial(_checkpoint_in, _scoped_folders.get())
    token = _scoped_folders.set(tracked_folders)
    try:
        yield checkpoint_in_parent
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            _delete_folder(spark, folder)


@contextmanager
def relay(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``store`` function for loop state. Each call deletes the previous table; the last is deleted on exit."""
    tracked_folders: list[str] = []

    def store_state(df: DataFrame) -> DataFrame:
        tracked_folders.append(new_scratch_folder(spark, "table"))
        stored_df = _written(df, tracked_folders[-1])
        while len(tracked_folders) > 1:
            _delete_folder(spark, tracked_folders.pop(0))
        return stored_df

    try:
        yield store_state
    finally:
        for folder in tracked_folders:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
        path, True
    )


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique path for results under ``outputs/`` in the shared folder.

    If the shared folder is a local session's temporary one, return a separate folder that outlives the session.
    """
    folder = get_shared_folder(spark)
    if spark.conf.get(
        "spark.checkpoint.dir", None
    ) is None and spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="riskloom-output-")
    return f"{folder.rstrip('/')}/outputs/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint and return the checkpointed DataFrame."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but the checkpoint is deleted when its scratch scope exits."""
    return _checkpoint_in(_scoped_folders.get(), df)


def _checkpoint_in(scope: list[str] | None, df: DataFrame) -> DataFrame:
    checkpointed_df = materialize(df)
    if scope is not None:
        scope.append(checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get())
    return checkpointed_df


def store(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet: slower to write, but column pruning makes narrow reads much cheaper."""
    return _written(df, new_scratch_folder(df.sparkSession, "table"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Store the DataFrame returned by ``compute`` and delete the intermediate data it created."""
    folder = new_scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _written(compute(), folder)


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a block. Partitions that don't fit in memory spill to disk, and lost ones are recomputed."""
    df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so that small jobs don't underutilize the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
