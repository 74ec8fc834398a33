"""Merkle tree manifest for a dataset, with inclusion proofs that link any row to one published root hash.

Each partition, such as a language, has its own tree, and a top-level tree combines their roots (the subroots). Only
every ``stride``-th level is persisted. Between two persisted levels are aligned subtrees of at most ``arity**stride``
stored nodes. To generate proofs, each subtree is aggregated into one row, its internal nodes are recomputed, and the
sibling hashes are propagated down before the row is discarded. Group size is therefore bounded regardless of partition
size, and the path above a subtree is shuffled once for all its nodes. When only a few rows need proofs, only the
subtrees on their paths are shuffled and recomputed.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import create_local_df, union_all
from riskloom.operators.lookups import (
    ROW_OVERHEAD_BYTES,
    join_lookup_on_columns,
    join_lookup,
)
from riskloom.operators.ordering import with_group_row_number
from riskloom.sources.outputs import Output
from riskloom.workspace import store

DIGEST_BYTES = 64
MAX_SUBTREE_SIZE = 1 << 16
PROOF_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class MerkleLayout:
    """Tree configuration: the ``fields`` hashed into each leaf, the partition column ``part`` and the sort ``key``.

    ``stride`` trades storage against recomputation and does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    part: str = "lang"
    arity: int = 8
    stride: int = 3

    def __post_init__(self):
        if self.arity < 2 or self.stride < 1 or self.span > MAX_SUBTREE_SIZE:
            raise ValueError(
                f"The arity must be at least 2, and a subtree may have up to {MAX_SUBTREE_SIZE:,} nodes."
            )

    @property
    def span(self) -> int:
        """Number of stored nodes in a full subtree."""
        return self.arity**self.stride

    def leaf(self) -> Column:
        """Return the hex SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or as '-' if null."""
        values = [F.col(sql.quote(name)).cast("string") for name in self.fields]
        length_prefixed = (
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
        )


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its inclusion proof. Does not require access to the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle tree. ``sizes`` is the node count per stored level; level ``junction`` holds the subroots.

    While a tree's level has multiple nodes, each run of ``arity`` siblings is hashed into a parent (the hex SHA-256 of
    their digests), including a trailing run of one. A partition's only leaf is its own subroot. Partitions are sorted
    in ascending byte order, nulls first.

    Null and empty fields produce different leaves, and texts are never truncated before hashing. Rows with a null key
    sort last in their partition, ties on the key are broken by ascending leaf hash, and each duplicate row gets its own
    leaf. Other columns are ignored. The root of an empty table is None.
    """

    spark: SparkSession
    folder: str
    layout: MerkleLayout
    sizes: Sequence[int]
    junction: int
    root: str | None

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, layout: MerkleLayout = MerkleLayout()
    ) -> "Manifest":
        """Hash all rows in one scan, and write the tree to a new folder. No text is shuffled."""
        spark = docs.sparkSession
        writer = Output(docs.sparkSession, folder)
        sizes = []
        junction = None
        nodes = _build_leaves(docs, layout)
        while True:
            nodes = writer.table(f"level_{len(sizes)}", nodes)
            n_nodes, max_width = nodes.selectExpr(
                "count(*)", "coalesce(max(width), 0)"
            ).first()
            sizes.append(n_nodes)
            if junction is not None and n_nodes <= 1:
                break
            width_expr = f"(width - 1) DIV {layout.span} + 1 AS width"
            root_expr = f"row_{layout.stride}[0] AS node"
            nodes = _subtrees(nodes, layout).selectExpr(
                "tree", "subtree AS position", width_expr, root_expr
            )
            if junction is None and max_width <= layout.span:
                junction, subroots = len(sizes), store(nodes)
                nodes = subroots.selectExpr(
                    "0L AS tree",
                    "tree AS position",
                    f"{subroots.count()}L AS width",
                    "node",
                )
        root = nodes.first().node if n_nodes else None
        # Write the summary last so that it acts as the completion marker for the folder.
        summary = {
            "layout": asdict(layout),
            "sizes": sizes,
            "junction": junction,
            "root": root,
        }
        create_local_df(spark, [[json.dumps(summary)]], "value string").write.text(
            writer.path("summary")
        )
        return cls(spark, writer.folder, layout, sizes, junction, root)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load an existing manifest from ``folder``."""
        summary = json.loads(spark.read.text(f"{folder}/summary").first().value)
        return cls(spark, folder, MerkleLayout(**summary.pop("layout")), **summary)

    def level(self, level_index: int) -> DataFrame:
        """Read a stored level: each ``node`` with its ``tree``, ``position`` and the ``width`` of that tree's level."""
        return self.spark.read.parquet(f"{self.folder}/level_{level_index}")

    def proofs(self, of: DataFrame | None = None) -> DataFrame:
        """Return the key, ``leaf``, ``subroot``, ``root`` and inclusion ``proof`` for each row.

        A proof has one step per level, from leaf to root. Each step holds the concatenated sibling digests ``before``
        and ``after`` the node.

        Pass a DataFrame of keys as ``of`` to return only the matching rows. The match is null-safe, and duplicate or
        unknown keys are ignored.
        """
        leaves = self.level(0).select("key", "tree", "position")
        if of is None:
            return self._proved(leaves)
        key = F.col(sql.quote(self.layout.key)).cast(leaves.schema["key"].dataType)
        requested_keys = store(
            of.select(key.alias("key"), F.lit(True).alias("is_wanted")).distinct()
        )
        joined = join_lookup_on_columns(
            leaves,
            requested_keys,
            ["key"],
            _measure_lookup_size(requested_keys, "key")[1],
        )
        return self._proved(store(joined.filter("is_wanted").drop("is_wanted")))

    def audit(self) -> DataFrame:
        """Check the integrity of the stored files and return any mismatches. An intact manifest returns no rows.

        Every stored node above the leaves is ``recomputed`` from its stored descendants. Nodes that differ from the
        ``stored`` digest are listed by ``level``, ``tree`` and ``position``, with null for a missing side. The root in
        the summary is treated as one level above the last.
        """
        join_keys = ["tree", "position"]
        last_level = len(self.sizes) - 1
        level_pairs = []
        for level_index in range(last_level):
            tree, position = self._parent(level_index)
            root_exprs = (
                f"bigint({tree}) AS tree",
                f"{position} AS position",
                f"row_{self.layout.stride}[0] AS node",
            )
            level_pairs.append(
                (
                    self.level(level_index + 1),
                    _subtrees(self.level(level_index), self.layout).selectExpr(
                        *root_exprs
                    ),
                )
            )
        root_rows = [(0, 0, self.root)] if self.root else []
        level_pairs.append(
            (
                create_local_df(
                    self.spark, root_rows, "tree long, position long, node string"
                ),
                self.level(last_level),
            )
        )
        comparison = union_all(
            stored.selectExpr(*join_keys, "node AS stored")
            .join(
                recomputed.selectExpr(*join_keys, "node AS recomputed").hint("merge"),
                join_keys,
                "full",
            )
            .selectExpr(f"{level_index} AS level", "*")
            for level_index, (stored, recomputed) in enumerate(level_pairs, start=1)
        )
        return comparison.filter("NOT stored <=> recomputed")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning the ``proofs`` columns plus ``folded_root`` and ``verified``.

        ``folded_root`` is the root computed from the row's current contents and the stored sibling hashes. A row that
        matches none of the leaves with its key is compared with the first of them. A row with an unknown key has no
        proof and fails verification.
        """
        row_hashes = store(
            docs.select(
                F.col(sql.quote(self.layout.key)).alias("key"),
                self.layout.leaf().alias("claim"),
            )
        )
        with_proofs = self._proved(self._located(row_hashes), "claim")
        with_roots = with_proofs.withColumn(
            "folded_root", fold(F.col("claim"), F.col("proof"))
        ).drop("claim")
        return with_roots.withColumn(
            "verified", F.expr("coalesce(folded_root = root, false)")
        )

    def _located(self, row_hashes: DataFrame) -> DataFrame:
        """Add the ``tree`` and ``position`` of the leaf that each row is verified against."""
        row_hashes = row_hashes.withColumn("split", F.spark_partition_id())

        def join_first_leaf(
            df: DataFrame, lookup_key: str, probe_key: str
        ) -> tuple[DataFrame, int]:
            first_leaves = store(
                self.level(0)
                .groupBy(lookup_key)
                .agg(F.expr(f"min((tree, position)) AS by_{lookup_key}"))
            )
            n_entries, n_bytes = _measure_lookup_size(first_leaves, lookup_key)
            return (
                join_lookup(
                    df,
                    first_leaves,
                    {lookup_key: probe_key},
                    n_bytes,
                    "split",
                    same_keys=row_hashes,
                ),
                n_entries,
            )

        matched, n_keys = join_first_leaf(row_hashes, "key", "key")
        if n_keys < self.sizes[0]:
            matched = join_first_leaf(matched, "node", "claim")[0].withColumn(
                "by_key", F.coalesce("by_node", "by_key")
            )
        return store(matched.select("key", "claim", "by_key.*"))

    def _proved(self, df: DataFrame, *keep: str) -> DataFrame:
        root_exprs = (
            f"CAST(array() AS {PROOF_TYPE}) AS above",
            "true AS is_top",
            "string(NULL) AS subroot",
        )
        runs = self.level(len(self.sizes) - 1).selectExpr(
            "tree", "0L AS run", "array(node) AS nodes", *root_exprs
        )
        n_rows = df.count()
        for level_index, nodes in reversed(
            list(enumerate(self._levels_for(df, n_rows)))
        ):
            runs = self._runs(level_index, nodes, runs)
        n_steps = len(self.sizes) * self.layout.stride
        n_runs = min(
            self.sizes[0], n_rows * self.layout.span
        ) // self.layout.arity + min(self.sizes[1], n_rows)
        n_bytes = (
            n_runs * n_steps * (ROW_OVERHEAD_BYTES + self.layout.arity * DIGEST_BYTES)
        )
        join_keys = {"run_tree": "tree", "run": f"position DIV {self.layout.arity}"}
        df = df.withColumn("split", F.spark_partition_id())
        runs = runs.withColumnRenamed("tree", "run_tree")
        return join_lookup(df, runs, join_keys, n_bytes, "split").selectExpr(
            f"key AS {sql.quote(self.layout.key)}",
            f"nodes[int(position % {self.layout.arity})] AS leaf",
            "subroot",
            f"string({sql.literal(self.root)}) AS root",
            f"{self._path('position')} AS proof",
            *keep,
        )

    def _levels_for(self, df: DataFrame, n_rows: int) -> Iterator[DataFrame]:
        """Yield each stored level below the root, pruned to the rows' proof paths if it has more subtrees than rows."""
        positions = df.select("tree", "position")
        for level_index, n_subtrees in enumerate(self.sizes[1:]):
            nodes = self.level(level_index)
            path_subtrees = positions.selectExpr(
                "tree", f"position DIV {self.layout.span} AS subtree"
            )
            if n_rows < n_subtrees:
                path_subtrees = store(
                    path_subtrees.distinct().withColumn("is_touched", F.lit(True))
                )
                nodes = nodes.selectExpr(
                    "*", f"position DIV {self.layout.span} AS subtree"
                )
                nodes = join_lookup_on_columns(
                    nodes,
                    path_subtrees,
                    ["tree", "subtree"],
                    2 * ROW_OVERHEAD_BYTES * n_rows,
                )
                nodes = nodes.filter("is_touched").drop("subtree", "is_touched")
            yield nodes
            tree, position = self._parent(level_index)
            positions = path_subtrees.selectExpr(
                f"bigint({tree}) AS tree", f"{position} AS position"
            )

    def _parent(self, level_index: int) -> tuple[str, str]:
        """Return SQL expressions for the tree and position of a ``subtree``'s root in the next stored level."""
        return (
            ("0", "tree") if level_index + 1 == self.junction else ("tree", "subtree")
        )

    def _runs(
        self, level_index: int, nodes: DataFrame, parent_runs: DataFrame
    ) -> DataFrame:
        """Build each sibling ``run`` of a level, with its ``nodes`` and the steps ``above`` it, from its parents."""
        arity = self.layout.arity
        is_below_junction = level_index + 1 == self.junction
        tree, position = self._parent(level_index)
        parents = parent_runs.withColumnRenamed("tree", "run_tree").hint("merge")
        subtrees = _subtrees(nodes, self.layout)
        subtrees = subtrees.join(
            parents, F.expr(f"run_tree = {tree} AND run = {position} DIV {arity}")
        ).selectExpr(
            *subtrees.columns,
            f"{self._path(position)} AS path",
            (
                f"nodes[int(tree % {arity})] AS subroot"
                if is_below_junction
                else "subroot"
            ),
        )
        steps = [
            _steps(
                f"row_{height}",
                f"(first DIV {arity**height})",
                arity,
                unless=f"width <= {arity**height}",
            )
            for height in range(1, self.layout.stride)
        ]
        return subtrees.selectExpr(
            "*", f"explode_outer(sequence(0, size(row_0) - 1, {arity})) AS first"
        ).selectExpr(
            "tree",
            f"(subtree * {self.layout.span} + first) DIV {arity} AS run",
            f"slice(row_0, first + 1, {arity}) AS nodes",
            "width = 1 AS is_top",
            f"{' || '.join([*steps, 'path'])} AS above",
            "subroot",
        )

    def _path(self, position: str) -> str:
        """Return a SQL expression for the proof steps from a node to the root, given its sibling run."""
        arity = self.layout.arity
        return f"{_steps('nodes', f'({position} % {arity})', arity, unless='is_top')} || above"


def _build_leaves(docs: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Build the leaf level. ``tree`` is the partition's index; large partitions are numbered by range, in parallel."""
    columns = {
        "key": F.col(sql.quote(layout.key)),
        "part": F.col(sql.quote(layout.part)),
        "node": layout.leaf(),
    }
    columns["serial"] = F.monotonically_increasing_id()
    leaves = store(
        docs.select(*(column.alias(name) for name, column in columns.items()))
    )
    partitions = leaves.groupBy("part").agg(
        F.count("*").alias("width"), F.lit(0).alias("all")
    )
    partitions = store(
        with_group_row_number(partitions, "all", "part", "tree").drop("all")
    )
    leaves = join_lookup(
        leaves,
        partitions,
        {"part": "part"},
        _measure_lookup_size(partitions, "part")[1],
        "serial",
    )
    with_sort_key = leaves.withColumn(
        "order", F.expr("(key IS NULL, key, node, serial)")
    )
    return with_group_row_number(with_sort_key, "tree", "order", "position").select(
        "tree", "position", "width", "node", "key"
    )


def _measure_lookup_size(lookup: DataFrame, key: str) -> tuple[int, int]:
    """Return the row count and estimated byte size of a lookup with a key of any type and a few numeric values."""
    row_bytes = f"{2 * ROW_OVERHEAD_BYTES} + coalesce(octet_length(string({key})), 0)"
    return lookup.selectExpr("count(*)", f"coalesce(sum({row_bytes}), 0)").first()


def _subtrees(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Aggregate a level into one row per aligned ``subtree``, with stored nodes in ``row_0`` and the rest recomputed.

    Any ``row_<height>`` column above a tree's root repeats that root.
    """
    grouped = nodes.groupBy(
        "tree", "width", F.expr(f"position DIV {layout.span} AS subtree")
    )
    subtrees = grouped.agg(
        F.expr("sort_array(collect_list((position, node))).node AS row_0")
    )
    for height in range(layout.stride):
        parent_hash = (
            f"sha2(array_join(slice(row_{height}, first, {layout.arity}), ''), 256)"
        )
        parent_hashes = f"transform(sequence(1, size(row_{height}), {layout.arity}), first -> {parent_hash})"
        level_expr = f"IF(width <= {layout.arity**height}, row_{height}, {parent_hashes}) AS row_{height + 1}"
        subtrees = subtrees.selectExpr("*", level_expr)
    return subtrees


def _steps(nodes_col: str, position: str, arity: int, unless: str) -> str:
    """Return a SQL array with the proof step from the node at ``position`` to its parent, empty if it has no parent."""
    sibling_index = f"int({position} % {arity})"
    before = f"array_join(slice({nodes_col}, int({position}) - {sibling_index} + 1, {sibling_index}), '') AS before"
    after = f"array_join(slice({nodes_col}, int({position}) + 2, {arity - 1} - {sibling_index}), '') AS after"
    return f"IF({unless}, array(), array(struct({before}, {after})))"
