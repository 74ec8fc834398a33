"""File-based streaming sources and sinks. A stream restarted on the same folder resumes from its checkpoint."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.functions.frames import create_local_df
from riskloom.session import preferring
from riskloom.workspace import cached

# State may outgrow the heap, so default to RocksDB unless the session configures its own state store.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files from a folder or glob pattern as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


@dataclass
class AppendSink:
    """Sink that appends a stream to a Parquet table under ``folder`` with exactly-once semantics."""

    stream: DataFrame
    folder: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query. It processes the available files and stops, or triggers every ``interval`` if given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with preferring(self.stream.sparkSession, _STATE_STORE_DEFAULTS):
            return (
                self._writer()
                .option("checkpointLocation", self._progress)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the output table."""
        self.start().awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        """Return the current output table, which is empty until data has been written."""
        return self._read(self._rows, self.stream.schema.toDDL())

    def _read(self, path: str, schema: str, file_format: str = "parquet") -> DataFrame:
        spark = self.stream.sparkSession
        try:
            return spark.read.load(path, file_format, schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_local_df(spark, [], schema)

    @property
    def _rows(self) -> str:
        return f"{self.folder}/rows"

    @property
    def _progress(self) -> str:
        return f"{self.folder}/progress"

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option("path", self._rows)


@dataclass
class SnapshotSink(AppendSink):
    """Sink for a small streaming aggregation, with one current row for each value of ``keys``.

    Each micro-batch writes the full result as a single file in its own partition, and the latest snapshot is current.
    Readers therefore never see a partial write, and earlier snapshots remain available.
    """

    keys: Sequence[str]

    def current(self):
        """Return the last committed batch's snapshot, using Spark's commit log to avoid scanning other partitions."""
        commits = self._read(
            f"{self._progress}/commits", "value string", "text"
        ).inputFiles()
        latest_id = max(
            (
                int(name)
                for path in commits
                if (name := path.rpartition("/")[2]).isdigit()
            ),
            default=-1,
        )
        return self._snapshot(latest_id)

    @property
    def _schema(self) -> str:
        return self.stream.schema.toDDL()

    def _snapshot(self, batch_id: int) -> DataFrame:
        # Deduplicate, because a batch replayed after a crash writes its snapshot twice.
        return self._read(
            f"{self._rows}/batch_id={batch_id}", self._schema
        ).dropDuplicates(list(self.keys))

    def _add_snapshot(self, snapshot_df: DataFrame, batch_id: int) -> None:
        snapshot_df.repartition(1).write.mode("append").parquet(
            f"{self._rows}/batch_id={batch_id}"
        )

    def _writer(self):
        return self.stream.writeStream.outputMode("complete").foreachBatch(
            self._add_snapshot
        )


@dataclass
class IncrementalSnapshotSink(SnapshotSink):
    """Sink that builds snapshots with ``schema`` by merging each micro-batch into the previous one using ``fold``.

    Unlike a streaming aggregation, it can inspect a batch before deciding what other data to read.
    """

    schema: str
    fold: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def _schema(self):
        return self.schema

    def _writer(self):
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Streaming state only advances if the batch is fully evaluated. Cache it so that this happens once.
            with cached(batch_df):
                batch_df.count()
                self._add_snapshot(
                    self.fold(self._snapshot(batch_id - 1), batch_df), batch_id
                )

        return self.stream.writeStream.foreachBatch(merge_batch)
