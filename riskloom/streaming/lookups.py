"""Stream-static joins that avoid a full scan of a large static table for every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES
from riskloom.operators.ordering import estimate_range_edges, with_bucket
from riskloom.session import limit
from riskloom.workspace import new_scratch_folder


class RangePartitionedLookup:
    """A numeric lookup table with a unique integer ``key``, as of the start of the stream.

    Small tables are broadcast. Large tables are written once, range-partitioned by key. Keys in the same micro-batch
    tend to be close in value, so each batch reads only a few partitions.
    """

    def __init__(self, table: DataFrame, key: str):
        spark = table.sparkSession
        self.table = table
        self.key = key
        self.edges = None
        if table.count() * (ROW_OVERHEAD_BYTES + 8 * len(table.columns)) > limit(
            spark, "lookupBytes"
        ):
            self.edges = estimate_range_edges(table, key)
            folder = new_scratch_folder(spark, "key-ranges")
            df_with_range = self._ranged(table)
            df_with_range.repartition("_range").write.partitionBy("_range").parquet(
                folder
            )
            self.table = spark.read.schema(df_with_range.schema).parquet(folder)

    def join(self, batch_df: DataFrame) -> DataFrame:
        """Inner join a cached micro-batch with the lookup table on its key."""
        if self.edges is None:
            return batch_df.join(F.broadcast(self.table), self.key)
        range_ids = [
            range_id
            for (range_id,) in self._ranged(batch_df)
            .select("_range")
            .distinct()
            .collect()
        ]
        pruned_df = self.table.filter(
            f"_range IN ({', '.join(map(sql.literal, range_ids or [None]))})"
        )
        return batch_df.join(pruned_df.drop("_range"), self.key)

    def _ranged(self, df: DataFrame) -> DataFrame:
        return with_bucket(df, self.key, self.edges, "_range")
