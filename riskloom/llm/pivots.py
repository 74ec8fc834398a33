"""Find edges between 64-bit fingerprints within a small Hamming distance, using pivot-based filtering.

The distance table holds each fingerprint's Hamming distance to a set of reference fingerprints, the pivots. By the
triangle inequality, two rows that differ by more than the maximum distance in any coordinate cannot be near duplicates.
The exact distance is computed only for the candidate pairs that pass this filter.

The table also provides the blocking keys. The pivots are grouped into ``max_distance + 1`` families, and the pivots of
a family differ from each other only within that family's band of bits. Two near-duplicate fingerprints match on at
least one band, so their distances to that family's pivots differ by a constant. Rows are therefore partitioned into
cells (hash buckets) by those distances, after subtracting the first one. Oversized cells are split recursively by new
families over the remaining bits. This blocking produces no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.frames import union_all
from riskloom.llm.columns import join_numeric_lookup
from riskloom.llm.components import union_sets
from riskloom.workspace import store

N_BITS = 64


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    family_size: int = 16,
    cell_rows: int = 1024,
) -> DataFrame:
    """Return edges (``node``, ``root``) between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would. Cells with more than
    ``cell_rows`` rows are split. ``cell_rows`` and ``family_size`` affect only performance, never the result.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must lie between 0 and {N_BITS - 1}.")
    pivot_tree = PivotTree(max_distance, family_size)
    n_remaining_bits = N_BITS
    pending_df = fingerprints.selectExpr("0L AS family", "0L AS cell", "fingerprint")
    completed_dfs = []
    while True:
        cells = store(
            pending_df.mapInArrow(
                pivot_tree.cut, "family long, cell long, fingerprint long"
            )
        )
        n_remaining_bits -= n_remaining_bits // (max_distance + 1)
        oversized_cells = store(
            cells.groupBy("cell").count().filter(f"count > {cell_rows}")
        )
        n_oversized = oversized_cells.count()
        if not n_oversized or n_remaining_bits <= max_distance:
            break
        cells = join_numeric_lookup(
            cells, oversized_cells, "cell", n_oversized, spread_by="fingerprint"
        )
        completed_dfs.append(cells.filter("count IS NULL").drop("count"))
        pending_df = cells.filter("count IS NOT NULL").drop("count")
    cells = union_all([*completed_dfs, cells]).select("cell", "fingerprint")
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(pivot_tree.link, "node long, root long")
    )


@dataclass(frozen=True)
class PivotTree:
    """A tree of pivot families, with the per-partition functions that assign cells and find edges.

    Families are indexed like the nodes of a heap: the root, 0, represents the whole table, and each family has
    ``max_distance + 1`` children.
    """

    max_distance: int
    family_size: int

    def distance_table(self, fingerprints: np.ndarray, families: range) -> np.ndarray:
        """Return the Hamming distance from each fingerprint to each pivot of the given families."""
        pivots = np.concatenate([self._pivots(family) for family in families])
        return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).view(
            np.int8
        )

    def _children(self, family: int) -> range:
        n_families = self.max_distance + 1
        return range(family * n_families + 1, (family + 1) * n_families + 1)

    def _bits(self, family: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit positions in a family's band and the positions remaining for its children."""
        if family == 0:
            return np.arange(0, dtype=np.uint64), np.arange(N_BITS, dtype=np.uint64)
        parent, child_index = divmod(family - 1, self.max_distance + 1)
        remaining_bits = self._bits(parent)[1]
        band = remaining_bits[child_index :: self.max_distance + 1]
        return band, np.setdiff1d(remaining_bits, band)

    def _pivots(self, family: int) -> np.ndarray:
        random_values = np.random.PCG64(family).random_raw(self.family_size + 1)
        return random_values[0] ^ (
            random_values[1:] & np.sum(np.uint64(1) << self._bits(family)[0])
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each row to one cell per child of its family. Cell ids are hashes."""
        weights = np.random.PCG64(0).random_raw(self.family_size + 1).view(np.int64) | 1
        for batch in batches:
            families, cells, fingerprints = (
                column.to_numpy() for column in batch.columns
            )
            for parent in np.unique(families).tolist():
                members = fingerprints[families == parent]
                parent_cells = cells[families == parent]
                for family in self._children(parent):
                    table = self.distance_table(members, range(family, family + 1))
                    cell_ids = (parent_cells + family) * weights[0] + (
                        table - table[:, :1]
                    ) @ weights[1:]
                    yield pa.record_batch(
                        {
                            "family": np.full(len(cell_ids), family),
                            "cell": cell_ids,
                            "fingerprint": members,
                        }
                    )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the edges within each cell. A batch's last cell is buffered, as it may continue in the next batch."""
        buffered_rows = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [buffered_rows, [column.to_numpy() for column in batch.columns]]
            )
            complete_rows, buffered_rows = np.hsplit(
                rows, [np.searchsorted(rows[0], rows[0, -1])]
            )
            yield self._search(*complete_rows)
        yield self._search(*buffered_rows)

    def _search(self, cells: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
        """Scan each cell in order of distance to the first pivot. Return at most one edge per row, not all pairs."""
        table = self.distance_table(fingerprints, self._children(0))
        order = np.lexsort([table[:, 0], cells])
        cells = cells[order]
        fingerprints = fingerprints[order]
        table = table[order]
        indices = np.arange(len(cells))
        roots = np.arange(len(cells))
        for offset in range(1, len(cells)):
            indices = indices[indices + offset < len(cells)]
            in_range = (
                table[indices + offset, 0] - table[indices, 0] <= self.max_distance
            )
            indices = indices[in_range & (cells[indices + offset] == cells[indices])]
            if not len(indices):
                break
            candidates = indices[
                np.abs(table[indices] - table[indices + offset]).max(axis=1)
                <= self.max_distance
            ]
            distances = np.bitwise_count(
                (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                    np.uint64
                )
            )
            matches = candidates[distances <= self.max_distance]
            union_sets(roots, matches, matches + offset)
        min_fingerprints = fingerprints.copy()
        np.minimum.at(min_fingerprints, roots, fingerprints)
        has_edge = fingerprints != min_fingerprints[roots]
        return pa.record_batch(
            {"node": fingerprints[has_edge], "root": min_fingerprints[roots][has_edge]}
        )
