"""Small versions of the standard tables with the edge cases their data contracts allow. All changes are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schema import FEATURES

NAN = float("nan")
EDGE_CASE_LEVELS = [
    "it's",
    "back\\slash",
    "${spark.master}",
    "a`b.c",
    "{braces}",
    "line\nbreak",
    "\U0001f600",
    "￮",
    " ",
]

# Synthetic CSV files, deliberately malformed.
DELIVERIES = {
    "only_header.csv": ["ID,age"],
    "no_key.csv": ["age,country", "1,XA"],
    "mixed.csv": [
        'is_fraud,"ID",age,country,extra,user_id',
        '1,1,1e2,"a ""b"", c",7,-5',
        '0, 2 ,.5," padded ",+8,9223372036854775807',
        '0,3,5.,"NA",9,9223372036854775808',
        "2,4,1,XA,10,1",
        "0,5,1e999,XA,11,1",
        "0,6,1d,XA,12,1",
        "0,7.0,1,XA,13,1",
        '0,8,1,X"A,14,1',
        '0,9,1,"XA"x,15,1',
        '0,10,1,"' + '""' * 20_000 + '",16,1',
        'is_fraud,"ID",age,country,extra,user_id',
        "",
        " ",
        ",11,,,17,",
        "0,12,1,XA,18,1,",
    ],
}


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> str:
    transforms = {
        "txn_train": _add_train_edge_cases,
        "txn_test": _add_test_edge_cases,
        "txn_csv_lines": _add_line_edge_cases,
        "score_log": _log,
        "embeddings": _add_embedding_edge_cases,
        "saved_tree_nodes": _add_node_edge_cases,
        "saved_features": lambda rows: rows[::-1],
        "saved_linear_models": _add_linear_model_edge_cases,
    }
    for name, transform in transforms.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(transform(table.to_pylist()), table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _add_train_edge_cases(rows):
    rows = rows[:300]
    skewed_values = {name: rows[0][name] for name in (*FEATURES, "user_id")}
    for i, row in enumerate(rows):
        if i % 3 == 0:
            row.update(skewed_values)
        elif i % 20 == 1:
            row.update(
                country=EDGE_CASE_LEVELS[i // 20 % len(EDGE_CASE_LEVELS)],
                user_id=None,
                distance_from_home=-0.0,
            )
        elif i % 20 == 2:
            row.update(
                avg_transaction_amount=-1.0,
                account_age_days=-1.0,
                std_transaction_amount=-1e-6,
            )
        # One entirely missing column, one constant column and one mostly null column.
        row.update(
            age=[None, NAN][i % 2],
            transactions_last_1h=0.1,
            merchant_risk=0.3 if i == 7 else None,
        )
    rows[4].update(dict.fromkeys(FEATURES))
    rows[5].update(transaction_amount=1e12, id=-(2**63))
    return rows


def _add_test_edge_cases(rows):
    rows = rows[:60]
    rows[0].update(dict.fromkeys(FEATURES))
    rows[1].update(
        transaction_amount=-1.0,
        transactions_last_24h=-1.0,
        time_of_day=-3.0,
        country="never seen",
    )
    rows[2].update(
        transaction_duration=-0.5,
        distance_from_home=-0.0,
        country=EDGE_CASE_LEVELS[2],
        user_id=None,
    )
    return rows


def _add_line_edge_cases(rows):
    extra_lines = [
        (name, i, text)
        for name, lines in DELIVERIES.items()
        for i, text in enumerate(lines, start=1)
    ]
    return [
        dict(zip(("file_name", "line_no", "line_text"), line)) for line in extra_lines
    ][::-1] + rows


def _log(rows):
    base_row = rows[0] | {"id": 0}
    extra_rows = [
        base_row | {"model_name": "single", "score": -0.0},
        base_row | {"model_name": "silent", "score": NAN},
        base_row | {"model_name": "unlabelled", "id": -7, "score": 1.0},
    ]
    return rows + extra_rows + [rows[1]] * (len(rows) // 2)


def _add_embedding_edge_cases(rows):
    rows = rows[:120]
    vector = rows[0]["embedding"]
    invalid_embeddings = [
        None,
        [],
        vector[:-1],
        [None, *vector[1:]],
        [NAN, *vector[1:]],
    ]
    for row, embedding in zip(rows[1:], invalid_embeddings + [vector] * 8):
        row["embedding"] = embedding
    rows[-1]["label"] = None
    return rows


def _add_linear_model_edge_cases(rows):
    return [
        *rows,
        rows[0] | {"model_name": "bias/only", "feature_names": [], "weights": []},
    ]


def _add_node_edge_cases(rows):
    deep_splits = [row for row in rows if row["feature"] and row["node_depth"] > 1]
    faults = [
        {"feature": "unknown"},
        {"feature": None},
        {"threshold": None},
        {"left_id": None},
        {"right_id": None},
    ]
    for i, row in enumerate(deep_splits[::9]):
        row.update(faults[i % len(faults)])
    return rows
