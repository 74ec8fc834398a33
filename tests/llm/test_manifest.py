from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskloom.llm import manifest as merkle
from riskloom.llm.manifest import MerkleLayout, Manifest, fold
from tests.llm import plain_manifest
from tests.llm.corpus import (
    to_documents_table,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)

# Partition sizes just below, at and just above a sibling-group or subtree boundary,
# with more partitions than fit in one sibling group.
SIZES = {
    None: 1,
    "": 2,
    "de": 7,
    "en": 513,
    "En": 8,
    "é": 9,
    "fr": 64,
    "😀": 65,
    "￿": 1,
    "zh": 512,
}
LANGUAGES = list(Counter(SIZES).elements())
ROWS = [(7919 * i % 1201 - 100, f"text {i}", lang) for i, lang in enumerate(LANGUAGES)]


def collect_proofs(df) -> Counter:
    return Counter((*row[:4], tuple(map(tuple, row.proof))) for row in df.collect())


def reference_proofs(rows, arity: int = 8) -> Counter:
    entries = plain_manifest.entries(to_documents_table(rows).to_pylist(), arity)
    return Counter(
        (entry.row["doc_id"], entry.leaf, entry.subroot, entry.root, entry.proof)
        for entry in entries
    )


@pytest.mark.parametrize("arity, stride", [(8, 3), (8, 1), (3, 2)])
def test_proofs_match_full_tree_regardless_of_stored_levels(
    spark, tmp_path, arity, stride
):
    written = Manifest.write(
        documents(spark, ROWS),
        str(tmp_path / "manifest"),
        MerkleLayout(arity=arity, stride=stride),
    )
    loaded = Manifest.open(spark, written.folder)
    assert collect_proofs(loaded.proofs()) == reference_proofs(ROWS, arity)
    assert loaded.sizes[:2] == [
        len(ROWS),
        sum(-(-size // arity**stride) for size in SIZES.values()),
    ]
    assert len(list(tmp_path.glob("manifest/level_*"))) == len(loaded.sizes)


def test_verify_rejects_only_modified_and_unknown_rows(spark, limits, tmp_path):
    limits(lookupBytes=0)
    rows = [
        *make_edge_case_rows(),
        (900, None, None, None),
        (901, "", "", ""),
        (902, "Kept", "de"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS key", "0 AS node", "0 AS tree"
    )
    manifest = Manifest.write(docs, str(tmp_path / "manifest"))
    verification_df = manifest.verify(docs)
    assert collect_proofs(verification_df.filter("verified")) == reference_proofs(rows)

    changed_rows = [
        (900, "", None, None),
        (901, "", "", None),
        (902, "kept", "de"),
        (903, "new"),
    ]
    results_by_id = {
        row.doc_id: row
        for row in manifest.verify(documents(spark, changed_rows)).collect()
    }
    assert (
        not any(row.verified for row in results_by_id.values())
        and results_by_id[903].folded_root is None
    )
    for row in to_documents_table(changed_rows[:3]).to_pylist():
        result = results_by_id[row["doc_id"]]
        assert result.folded_root == plain_manifest.folded(
            plain_manifest.leaf_of(row), result.proof
        )
        assert plain_manifest.folded(result.leaf, result.proof) == manifest.root


@pytest.fixture(scope="module")
def deep(spark, tmp_path_factory) -> Manifest:
    """Write a manifest with 25-node subtrees so that a level is stored between the leaves and the subroots."""
    folder = str(tmp_path_factory.mktemp("deep") / "manifest")
    return Manifest.write(
        documents(spark, [*ROWS, (None, "no key", "de")]),
        folder,
        MerkleLayout(arity=5, stride=2),
    )


def test_selected_proofs_regenerate_only_subtrees_on_their_paths(
    spark, deep, monkeypatch
):
    node_counts = []
    original_subtrees = merkle._subtrees

    def spy_subtrees(nodes, layout):
        node_counts.append(nodes.count())
        return original_subtrees(nodes, layout)

    monkeypatch.setattr(merkle, "_subtrees", spy_subtrees)
    keys = [ROWS[0][0], ROWS[522][0], ROWS[522][0], ROWS[700][0], None, 10**12]
    requested_df = with_clashing_columns(documents(spark, [(key, "") for key in keys]))
    all_proofs = reference_proofs([*ROWS, (None, "no key", "de")], arity=5)
    assert collect_proofs(deep.proofs(of=requested_df)) == {
        entry: 1 for entry in all_proofs if entry[0] in keys
    }
    # Two rows are in full subtrees; the others are in partitions with one and eight leaves.
    assert node_counts[-1] == 2 * 25 + 1 + 8


def test_audit_detects_corrupted_and_missing_nodes(deep, tmp_path):
    assert deep.audit().collect() == []
    # Simulate corruption: overwrite one leaf and drop the last subtree of its partition.
    tree = deep.level(0).filter("width = 513").first().tree
    corrupted_node = F.expr(
        f"IF(tree = {tree} AND position = 60, repeat('0', 64), node)"
    )
    leaves_df = (
        deep.level(0)
        .withColumn("node", corrupted_node)
        .filter(f"tree != {tree} OR position < 500")
    )
    for level in range(len(deep.sizes)):
        (deep.level(level) if level else leaves_df).write.parquet(
            str(tmp_path / f"level_{level}")
        )
    mismatches = sorted(
        replace(deep, folder=str(tmp_path), root="f" * 64).audit().collect()
    )
    assert [row[:3] for row in mismatches] == [
        (1, tree, 2),
        (1, tree, 20),
        (len(deep.sizes), 0, 0),
    ]
    assert [row.recomputed for row in mismatches[1:]] == [None, deep.root]


def test_single_leaf_is_root_and_write_rejects_existing_path(spark, tmp_path):
    docs = documents(spark, [(1, "only")])
    manifest = Manifest.write(docs, str(tmp_path / "manifest"))
    row = (
        manifest.proofs()
        .withColumn("folded", fold(F.col("leaf"), F.col("proof")))
        .first()
    )
    assert row.proof == [] and row.leaf == row.subroot == row.folded == manifest.root
    assert manifest.root == plain_manifest.digest(
        "1:1", "3:web", "2:en", "1:4", "4:only"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        Manifest.write(docs, manifest.folder)


def test_empty_input(spark, tmp_path):
    manifest = Manifest.write(documents(spark, []), str(tmp_path / "manifest"))
    assert (
        manifest.root is None
        and manifest.proofs().count() == manifest.audit().count() == 0
    )
    assert [
        row.verified
        for row in manifest.verify(documents(spark, [(1, "new")])).collect()
    ] == [False]
