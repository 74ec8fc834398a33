import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from riskloom.plans import table_jobs
from riskloom.sources.deliveries import read_lines
from riskloom.sources.outputs import Output
from riskloom.sources.tables import read_csv, read_table, read_transactions
from tests.awkward_tables import DELIVERIES
from tests.frames import collect_sorted_by_id, read


def test_csv_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'whole,gappy,real,text\n1,2,1e3,x\n 2 ,N/A,-.5,"4,5"\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert list(map(tuple, df.collect())) == [
        (1, 2.0, 1000.0, "x"),
        (2, None, -0.5, "4,5"),
    ]


def test_value_not_matching_schema_type_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ID,age\n1,forty\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="forty"):
        read_transactions(spark, str(tmp_path / "a.csv")).collect()


def test_transactions_match_across_csv_parquet_and_catalog(spark, small_dir, tmp_path):
    train = read(small_dir, "txn_train")
    train.astype({"user_id": "Int64"}).rename(columns={"id": "ID"}).to_csv(
        tmp_path / "train.csv", index=False
    )
    read_table(spark, small_dir, "txn_train").createOrReplaceTempView(
        "labelled_transactions"
    )
    for location in (f"{small_dir}/txn_train.parquet", "labelled_transactions"):
        pd.testing.assert_frame_equal(
            collect_sorted_by_id(read_transactions(spark, location)), train
        )
    # CSV cannot distinguish an empty string from null.
    pd.testing.assert_frame_equal(
        collect_sorted_by_id(read_transactions(spark, str(tmp_path))),
        train.replace({"": None}),
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name, n_lines in (("long.csv", 3000), ("short.csv", 2)):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\r\n" for line_no in range(1, n_lines + 1))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 3002 and all(
        line.line_text == str(line.line_no) for line in lines
    )


def test_ingest_writes_valid_transactions_and_quarantines_invalid_lines(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/mixed.csv").write_text("\n".join(DELIVERIES["mixed.csv"]))
    table_jobs.ingest(
        read_lines(spark, str(tmp_path / "in")), Output(spark, str(tmp_path / "out"))
    )

    accepted = collect_sorted_by_id(pd.read_parquet(tmp_path / "out/transactions"))
    assert list(accepted.id) == [1, 2, 10, 11]
    assert list(accepted.country) == ['a "b", c', " padded ", '"' * 20_000, None]
    rejected = pd.read_parquet(tmp_path / "out/quarantine").sort_values("line_no")
    assert rejected.groupby("status").line_no.agg(list).to_dict() == {
        "bad_shape": [9, 10, 14, 16],
        "bad_value": [4, 5, 6, 7, 8, 12],
    }
    assert list(rejected.line_text) == [
        DELIVERIES["mixed.csv"][line_no - 1] for line_no in rejected.line_no
    ]


def test_existing_output_is_never_overwritten(spark, tmp_path):
    writer = Output(spark, str(tmp_path))
    writer.table("rows", spark.range(3))
    with pytest.raises(AnalysisException, match="already exists"):
        writer.table("rows", spark.range(1))
