"""Writer for a job's output folder. Existing output is never overwritten, so a rerun needs a new folder."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.schema import CSV_KEY, KEY, LABEL
from riskloom.stages import Transformer
from riskloom.workspace import run_concurrently, new_output_folder

SHORT_LISTING_ROWS = 1_000_000

_log = logging.getLogger(__name__)


class Output:
    """Writes job outputs under ``folder``, which defaults to a new folder separate from the scratch data."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_output_folder(spark)).rstrip("/")
        _log.info("Writing to %s", self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table of any size and return a DataFrame that reads it back."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame of any size as CSV with a header, one file per partition."""
        df.write.csv(
            self.path(name),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def submission(self, name: str, df: DataFrame, value_col: str) -> None:
        """Write a column of scores or labels as CSV with the header columns ID and is_fraud."""
        self.csv(name, df.selectExpr(f"{KEY} AS {CSV_KEY}", f"{value_col} AS {LABEL}"))

    def reports(self, **reports: DataFrame) -> None:
        """Write small results under ``reports/``, each as a single CSV file."""
        write_tasks = (
            partial(self.csv, f"reports/{name}", report.coalesce(1))
            for name, report in reports.items()
        )
        run_concurrently(self.spark, *write_tasks)

    def listing(self, name: str, sorted_df: DataFrame, n_rows: int) -> None:
        """Write a report with one row per feature or level. Large reports span several files, ordered by file name."""
        self.csv(
            f"reports/{name}",
            sorted_df.coalesce(1) if n_rows <= SHORT_LISTING_ROWS else sorted_df,
        )

    def model(self, name: str, model: Transformer) -> str:
        """Save a fitted stage and return the path to load it from."""
        model.save(self.path(name))
        return self.path(name)
