"""Helpers for building small test DataFrames and collecting results."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from riskloom.functions.frames import create_local_df


def table(spark, schema: str, *rows):
    """Create a DataFrame from tuples, or from scalars for a single column, prepending a zero-based ``id``."""
    indexed_rows = [
        (i, *(row if isinstance(row, tuple) else (row,))) for i, row in enumerate(rows)
    ]
    return create_local_df(spark, indexed_rows, f"id bigint, {schema}")


def column(df, name: str) -> list:
    """Collect a column's values, sorted by ``id``."""
    return [
        value
        for _, value in sorted(
            df.select("id", f"`{name}`").collect(), key=lambda row: row[0]
        )
    ]


def make_points_df(spark, points: np.ndarray, **columns):
    """Create a DataFrame with ``id``, ``features`` (NaN converted to null) and any extra integer columns."""
    features = pa.array(
        [[None if np.isnan(x) else x for x in row] for row in points],
        pa.list_(pa.float64()),
    )
    extra = {
        name: pa.array(values, pa.int64() if name == "id" else pa.int32())
        for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "features": features} | extra)
    )


def with_read_counter(df):
    """Return a wrapped DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read a standard table into pandas, sorted by its key."""
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def collect_sorted_by_id(df, source: str | None = None) -> pd.DataFrame:
    """Collect a result into pandas, optionally filtered by ``source``, and sort it by ``id``."""
    pdf = df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()
    return (pdf[pdf.source == source] if source else pdf).sort_values(
        "id", ignore_index=True
    )


def read_csv_output(folder) -> pd.DataFrame:
    """Read and concatenate all CSV files in a folder. Each must have a header row."""
    parts = [
        pd.read_csv(path, float_precision="round_trip")
        for path in sorted(Path(folder).glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)
