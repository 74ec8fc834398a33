"""Large tables that are bucketed once and then probed repeatedly without being reshuffled."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructType

from riskloom.functions import sql
from riskloom.functions.arrays import packed, unpack_tables
from riskloom.functions.frames import create_local_df
from riskloom.session import get_parallelism, get_shuffle_partitions

# Spark's own default limit.
MAX_BUCKETS = 100_000
# If the probe side references at most this many groups, the scan skips the others.
MAX_LISTED = 5_000
# Replicating a group is not worthwhile for fewer probe rows than this.
SMALLEST_CROWD = 1_024

# Handler factory: takes one group's stored (build-side) rows and returns a function that processes a probe batch.
Host = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]


def choose_bucket_count(spark: SparkSession, n_groups: int) -> int:
    """Choose a bucket count, adding extra buckets when there are few groups so they rarely hash to the same task."""
    return min(
        MAX_BUCKETS, max(n_groups, 4 * min(n_groups, get_shuffle_partitions(spark)))
    )


@dataclass
class BucketedTable:
    """A Parquet table bucketed by the integer ``column``. Each group must fit in a single task."""

    rows: DataFrame
    column: str
    n_buckets: int

    @classmethod
    def write(
        cls, df: DataFrame, folder: str, column: str, n_buckets: int
    ) -> "BucketedTable":
        """Write non-empty ``df`` to a new folder. Use ``repartition(n_buckets, column)`` for one file per bucket."""
        with _temp_table_name(df.sparkSession) as table_name:
            df.write.bucketBy(n_buckets, column).saveAsTable(
                table_name, "parquet", path=folder
            )
        return cls.read(df.sparkSession, folder, column, n_buckets)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, column: str, n_buckets: int
    ) -> "BucketedTable":
        """Read a table from ``folder``. ``column`` and ``n_buckets`` must match the values it was written with."""
        df = spark.read.parquet(folder)
        location = unquote(df.inputFiles()[0].rpartition("/")[0])
        layout = f"USING parquet CLUSTERED BY ({sql.quote(column)}) INTO {n_buckets} BUCKETS LOCATION {location!r}"
        with _temp_table_name(spark) as table_name:
            spark.sql(f"CREATE TABLE {table_name} ({df.schema.toDDL()}) {layout}")
            return cls(spark.table(table_name), column, n_buckets)

    def visit(
        self,
        probe_df: DataFrame,
        make_handler: Host,
        schema: StructType | str,
        batch_rows: int,
        spread_by: str,
    ) -> DataFrame:
        """Shuffle ``probe_df`` by the bucket column and process its rows against the matching stored groups.

        Probe rows are streamed in batches of about ``batch_rows``, so their number is unbounded. Only groups skewed
        enough to delay the whole job are replicated to extra tasks, with their probe rows salted by ``spread_by``.
        """
        group_key = F.col(sql.quote(self.column)).alias("_group")
        group_fn = _make_group_handler(make_handler, probe_df.columns, batch_rows)
        build_df = self.rows.select(
            group_key, F.struct(*self.rows.drop(self.column).columns).alias("_resident")
        )
        spark = probe_df.sparkSession
        probe_df = probe_df.select("*", group_key)
        # The grand total sorts first. About one group per bucket is collected, which includes every skewed group.
        counts = probe_df.select("_group").rollup("_group").count()
        top_counts = counts.orderBy(F.desc("count"), "_group").take(self.n_buckets + 2)
        if len(top_counts) < min(self.n_buckets + 2, MAX_LISTED):
            build_df = build_df.filter(
                f"_group IN ({', '.join(f'{key}L' for key, _ in top_counts[1:]) or 'NULL'})"
            )
        max_rows = _max_probe_rows_per_task(
            spark, top_counts[0]["count"] if top_counts else 0, batch_rows
        )
        skewed_groups = [
            (key, math.ceil(count / max_rows))
            for key, count in top_counts[1:]
            if count > max_rows
        ]
        if not skewed_groups:
            return self._in_place(build_df, probe_df, group_fn, schema)

        task_counts = F.broadcast(
            create_local_df(spark, skewed_groups, "_group long, _n_tasks int")
        )
        salt = F.expr(
            f"int(pmod(xxhash64({sql.quote(spread_by)}), coalesce(_n_tasks, 1)))"
        )
        salted_df = (
            probe_df.join(task_counts, "_group", "left")
            .withColumn("_task", salt)
            .drop("_n_tasks")
        )
        replicas = build_df.join(task_counts, "_group").withColumn(
            "_task", F.expr("explode(sequence(1, _n_tasks - 1))")
        )
        overflow = _union_padded(
            replicas.drop("_n_tasks"), salted_df.filter("_task > 0")
        )
        overflow = overflow.repartition(
            2 * sum(n_tasks - 1 for _, n_tasks in skewed_groups), "_group", "_task"
        )
        colocated_results = self._in_place(
            build_df, salted_df.filter("_task = 0").drop("_task"), group_fn, schema
        )
        return colocated_results.unionByName(
            _apply_per_group(overflow, ["_group", "_task"], group_fn, schema)
        )

    def _in_place(
        self, build_df: DataFrame, probe_df: DataFrame, group_fn: Callable, schema
    ) -> DataFrame:
        """Apply ``group_fn`` to each group without shuffling the build side.

        Spark unions co-partitioned tables bucket by bucket, so it eliminates the second shuffle. It only detects the
        matching partitioning when the column name has no table qualifier, hence the ``_group`` alias.
        """
        partitioning = self.n_buckets, "_group"
        combined_df = _union_padded(
            build_df, probe_df.repartition(*partitioning)
        ).repartition(*partitioning)
        return _apply_per_group(combined_df, ["_group"], group_fn, schema)


@dataclass
class PackedTable:
    """A bucketed table that stores each group as one compressed binary value containing rows of ``schema``.

    This uses less disk than individual rows, and probing avoids per-row decoding, sorting and conversion.
    """

    packs: BucketedTable
    schema: str

    @classmethod
    def write(
        cls,
        df: DataFrame,
        folder: str,
        column: str,
        n_buckets: int,
        transform_group: Callable[[pa.Table], pa.Table],
        schema: StructType,
    ) -> "PackedTable":
        """Write non-empty ``df`` to a new folder, applying ``transform_group`` to each group before packing it."""

        def pack(group: pa.Table) -> pa.Table:
            return pa.table(
                {column: group[column][:1], "pack": [packed(transform_group(group))]}
            )

        groups = df.repartition(n_buckets, sql.quote(column)).groupBy(sql.quote(column))
        packed_df = groups.applyInArrow(
            pack, StructType([df.schema[column]]).add("pack", BinaryType())
        )
        return cls(
            BucketedTable.write(packed_df, folder, column, n_buckets),
            schema.toNullable().toDDL(),
        )

    @property
    def rows(self) -> DataFrame:
        """The stored groups unpacked into individual rows."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                rows
                for batch in batches
                for blob in batch["pack"]
                for rows in unpack_tables([blob]).to_batches()
            )

        return self.packs.rows.mapInArrow(unpack, self.schema)

    def visit(
        self,
        probe_df: DataFrame,
        make_handler: Host,
        schema: StructType | str,
        batch_rows: int,
        spread_by: str,
    ) -> DataFrame:
        """See ``BucketedTable.visit``."""
        return self.packs.visit(
            probe_df,
            lambda group: make_handler(unpack_tables(group["pack"])),
            schema,
            batch_rows,
            spread_by,
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Bucketing can only be declared through the catalog. The files and the DataFrame's bucketing survive the drop.
    """
    table_name = f"riskloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _max_probe_rows_per_task(
    spark: SparkSession, n_visitors: int, batch_rows: int
) -> int:
    """Return the skew threshold: twice the mean rows per task, and at least one batch unless cores would be idle."""
    target_rows = max(batch_rows, 2 * n_visitors // get_shuffle_partitions(spark))
    return max(
        SMALLEST_CROWD, min(target_rows, 2 * n_visitors // get_parallelism(spark))
    )


def _union_padded(build_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    def align_schema(df: DataFrame, other: DataFrame) -> DataFrame:
        placeholders = {
            field.name: _placeholder_value(field.dataType)
            for field in other.schema
            if field.name not in df.columns
        }
        return df.withColumns(placeholders | {"_is_visitor": F.lit(df is probe_df)})

    return align_schema(build_df, probe_df).unionByName(
        align_schema(probe_df, build_df)
    )


def _placeholder_value(data_type: DataType) -> Column:
    """Return a typed placeholder with no null arrays, as Spark takes quadratic time to write runs of them to Arrow."""
    if isinstance(data_type, StructType):
        return F.struct(
            *(
                _placeholder_value(field.dataType).alias(field.name)
                for field in data_type
            )
        )
    return (F.array() if isinstance(data_type, ArrayType) else F.lit(None)).cast(
        data_type
    )


def _apply_per_group(
    df: DataFrame, keys: list[str], group_fn: Callable, schema
) -> DataFrame:
    return (
        df.sortWithinPartitions(*keys, "_is_visitor")
        .groupBy(keys)
        .applyInArrow(group_fn, schema)
    )


def _make_group_handler(
    make_handler: Host, columns: list[str], batch_rows: int
) -> Callable:
    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_batches, handler = [], None

        def iter_probe_batches() -> Iterator[pa.Table]:
            buffer = []
            for batch in batches:
                n_build_rows = batch["_is_visitor"].false_count
                if n_build_rows:
                    build_batches.append(
                        pa.RecordBatch.from_struct_array(
                            batch["_resident"][:n_build_rows]
                        )
                    )
                if n_build_rows < len(batch):
                    buffer.append(batch[n_build_rows:].select(columns))
                if sum(map(len, buffer)) >= batch_rows:
                    yield pa.Table.from_batches(buffer)
                    buffer = []
            if buffer:
                yield pa.Table.from_batches(buffer)

        for probe_batch in iter_probe_batches():
            handler = handler or make_handler(pa.Table.from_batches(build_batches))
            build_batches.clear()
            yield from handler(probe_batch).to_batches()

    return process_group
