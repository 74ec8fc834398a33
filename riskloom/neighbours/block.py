"""Task-level k-NN search: match a batch of queries against one size-bounded block of candidates."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.functions.arrays import to_list_array, to_matrix
from riskloom.neighbours.cells import Cells
from riskloom.neighbours.distances import Minkowski
from riskloom.neighbours.screens import select_prefilter

QUERY_COLUMNS = ("features", "_barred_group", "_needs", "_radius")
CELL_SIZE = 1024
QUERY_BATCH_SIZE = 256
PAIR_BATCH_SIZE = 4096
ITEM_BATCH_SIZE = 1 << 16
# If more than this fraction of pairs pass the prefilter, the metric's own lower bound is cheaper than exact distances.
MAX_UNSCREENED_FRACTION = 0.1
# If more than this many points per neighbour pass in a cell, tighten the threshold before computing exact distances.
MAX_CANDIDATES_PER_NEIGHBOUR = 3
# Sample size for estimating how many points would pass the threshold.
PROBE_SAMPLE_SIZE = 64
# Distances within this tolerance may be treated as ties, which are broken by ascending key.
TIE_TOLERANCE = 1e-12


@dataclass
class Queries:
    """Query points and their per-query search constraints."""

    points: np.ndarray
    barred_group: np.ndarray | None
    needs: np.ndarray | None
    radius: np.ndarray

    @classmethod
    def read(cls, table: pa.Table, n_features: int) -> "Queries":
        """Read queries from a table with ``features`` and, optionally, the other ``QUERY_COLUMNS``."""
        excluded_group, required_feature, radius = (
            table[name].to_numpy() if name in table.column_names else None
            for name in QUERY_COLUMNS[1:]
        )
        radius = np.full(len(table), np.inf) if radius is None else radius
        return cls(
            to_matrix(table["features"], n_features),
            excluded_group,
            required_feature,
            radius,
        )

    def __getitem__(self, rows: np.ndarray | slice) -> "Queries":
        return Queries(
            *(
                None if column is None else column[rows]
                for column in vars(self).values()
            )
        )


def padded(radius: np.ndarray, power: float) -> np.ndarray:
    """Return ``radius ** power`` with a margin so that no neighbour is missed because of ties or rounding."""
    return (radius * (1 + 1e-9) + 2 * TIE_TOLERANCE) ** power


def build_cell_index(candidates: pa.Table, n_features: int, max_k: int) -> pa.Table:
    """Convert candidates (``key``, ``point``, ``value``, ``group``) to the storage layout for exact search.

    Adds each row's ``cell`` ID and stores the serialised k-d tree in the first row of ``cells``.
    """
    candidates = candidates.sort_by("key")
    points = to_matrix(candidates["point"], n_features)
    groups = candidates["group"].to_numpy()
    tree = Cells.around(points, CELL_SIZE)
    members = _rows_by_cell(tree.locate(points))
    # An oversized cell holds duplicates of a single point, so only the lowest keys in each group can be returned.
    members = [
        _first_per_group(rows, groups[rows], max_k) if len(rows) > CELL_SIZE else rows
        for rows in members
    ]
    boxes = [
        (pts.min(axis=0), pts.max(axis=0), ~np.isnan(pts).all(axis=0))
        for pts in map(points.__getitem__, members)
    ]
    tree.measure(*map(np.array, zip(*boxes)))
    cell_ids = np.repeat(
        np.arange(len(members), dtype=np.int32), list(map(len, members))
    )
    tree_col = pa.concat_arrays(
        [pa.array([tree.to_bytes()]), pa.nulls(len(cell_ids) - 1, pa.binary())]
    )
    return (
        candidates.take(np.concatenate(members))
        .append_column("cell", [cell_ids])
        .append_column("cells", tree_col)
    )


class CandidateBlock:
    """A block of indexed candidates, stored contiguously by cell.

    A search returns each query's k nearest candidates, plus any that tie-breaking could move into the top k,
    sorted by distance and key.
    """

    def __init__(self, table: pa.Table, n_features: int, distance: Minkowski):
        key_order = pc.sort_indices(table["key"]).to_numpy()
        cell_ids = table["cell"].to_numpy()
        self.distance = distance
        self.key_rank = np.argsort(cell_ids[key_order], kind="stable")
        order = key_order[self.key_rank]
        self.cell_numbers, starts = np.unique(cell_ids[order], return_index=True)
        self.starts = np.append(starts, len(order))
        self.keys = table["key"].take(order).combine_chunks()
        self.points = to_matrix(table["point"], n_features)[order]
        self.values = table["value"].to_numpy()[order]
        self.groups = table["group"].to_numpy()[order]
        self.screen = select_prefilter(distance, n_features)
        self.frame = self.screen.frame(self.points)
        self.operands = self.operands_of(self.points, as_queries=False)
        if "cells" in table.column_names:
            self.cells = Cells.from_bytes(table["cells"].drop_null()[0].as_py())

    def operands_of(self, points: np.ndarray, as_queries: bool) -> np.ndarray:
        with np.errstate(all="ignore"):
            return _apply_in_chunks(
                lambda chunk: self.screen.operands(chunk, self.frame, as_queries),
                points,
            )

    def in_reach(self, queries: Queries, slack: float) -> np.ndarray:
        """Return a mask of the queries whose search radius intersects the block's bounding box."""
        power = self.distance.power
        with np.errstate(all="ignore"):
            max_box_distance = padded(
                queries.radius / slack, power
            ) * self.distance.n_averaged(queries.points)
            return (
                _bounding_box_distances(queries.points, self.points, power)
                <= max_box_distance
            )

    def nearest(self, queries: Queries, k: int, slack: float) -> pa.ListArray:
        """Search all candidates indexed by ``build_cell_index``.

        Each query scans its own cell first. The resulting distance bound prunes most other cells, and tightens
        further as the remaining ones are scanned.
        """
        with np.errstate(all="ignore"):
            search = _Search(self, queries, k, slack)
            query_cells = self.cells.locate(
                np.where(np.isnan(queries.points), self.frame.centre, queries.points)
            )
            search.visit_each(
                query_cells, np.arange(len(query_cells)), only_in_reach=True
            )
            for cell, rows, _ in self.cells.reachable(
                queries.points, search.budget, search.power, queries.needs
            ):
                search.visit(
                    cell, search.in_reach(cell, rows[query_cells[rows] != cell])
                )
            search.settle()
            return search.contenders()

    def nearest_in(
        self, queries: Queries, cells: pa.ListArray | pa.ChunkedArray, k: int
    ) -> pa.ListArray:
        """Search only the cells listed for each query. The most promising cell should be listed first."""
        lengths = pc.list_value_length(cells).to_numpy()
        rows = np.repeat(np.arange(len(lengths)), lengths)
        cell_ids = pc.list_flatten(cells).to_numpy()
        is_first = np.diff(rows, prepend=-1) > 0
        cell_indices = np.searchsorted(self.cell_numbers, cell_ids)
        with np.errstate(all="ignore"):
            search = _Search(self, queries, k, slack=1)
            search.visit_each(cell_indices[is_first], rows[is_first])
            search.visit_each(
                cell_indices[~is_first], rows[~is_first], only_in_reach=True
            )
            return search.contenders()


def _bounding_box_distances(
    queries: np.ndarray, points: np.ndarray, power: float
) -> np.ndarray:
    """Return each query's distance to the points' bounding box, raised to ``power``. Missing features count as 0."""
    low, high = points.min(axis=0), points.max(axis=0)
    return _apply_in_chunks(
        lambda x: (np.fmax(np.fmax(low - x, x - high), 0) ** power).sum(axis=1), queries
    )


def _apply_in_chunks(
    function: Callable[[np.ndarray], np.ndarray], points: np.ndarray
) -> np.ndarray:
    """Apply a row-wise function in chunks to keep its intermediate arrays small."""
    chunk_size = max(1, ITEM_BATCH_SIZE // max(1, points.shape[1]))
    first_result = function(points[:chunk_size])
    result = np.empty((len(points), *first_result.shape[1:]), first_result.dtype)
    for start in range(0, len(points), chunk_size):
        result[start : start + chunk_size] = (
            function(points[start : start + chunk_size]) if start else first_result
        )
    return result


def _rows_by_cell(cells: np.ndarray) -> list[np.ndarray]:
    return np.split(
        np.argsort(cells, kind="stable"), np.cumsum(np.bincount(cells))[:-1]
    )


def _first_per_group(rows: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    return np.concatenate(
        [rows[groups == group][:count] for group in np.unique(groups)]
    )


class _Search:
    """Search state that tracks each query's current top k candidates in a block.

    To enter the top k, a candidate's lower bound must be within the query's ``limit``, and the distance to its cell
    must be within the query's ``budget``.
    """

    def __init__(self, block: CandidateBlock, queries: Queries, k: int, slack: float):
        self.block = block
        self.queries = queries
        self.k = k
        self.power = block.distance.power
        self.operands = block.operands_of(queries.points, as_queries=True)
        self.distances = np.full((len(queries.points), k), np.inf)
        self.members = np.full((len(queries.points), k), -1)
        self.limit = padded(queries.radius, self.power)
        self._budget_per_limit = (
            block.distance.n_averaged(queries.points) / slack**self.power
        )
        self.budget = self.limit * self._budget_per_limit
        self._pending = []
        self._n_pending = 0
        self._tied = []

    def visit_each(
        self, cells: np.ndarray, query_rows: np.ndarray, only_in_reach: bool = False
    ) -> None:
        """Scan ``cells[i]`` for each query ``query_rows[i]``, then update the top k."""
        for cell, indices in enumerate(_rows_by_cell(cells) if len(cells) else []):
            self.visit(
                cell,
                (
                    self.in_reach(cell, query_rows[indices])
                    if only_in_reach
                    else query_rows[indices]
                ),
            )
        self.settle()

    def in_reach(self, cell: int, rows: np.ndarray) -> np.ndarray:
        """Return the query rows whose distance to the cell's bounding box, over all features, is within ``budget``."""
        if np.isinf(self.budget[rows]).all():
            return rows
        cell_points = self.block.points[
            self.block.starts[cell] : self.block.starts[cell + 1]
        ]
        return rows[
            _bounding_box_distances(self.queries.points[rows], cell_points, self.power)
            <= self.budget[rows]
        ]

    def visit(self, cell: int, query_rows: np.ndarray) -> None:
        """Scan a cell and buffer the query-candidate pairs that are not pruned by their lower bounds."""
        block, queries = self.block, self.queries
        members = slice(block.starts[cell], block.starts[cell + 1])
        for start in range(0, len(query_rows), QUERY_BATCH_SIZE):
            rows = query_rows[start : start + QUERY_BATCH_SIZE]
            lower_bounds = block.screen.floor(
                self.operands[rows], block.operands[members]
            )
            pairs = self._hopeful_pairs(rows, members, lower_bounds)
            if (
                block.screen != block.distance
                and pairs.shape[1] > MAX_UNSCREENED_FRACTION * lower_bounds.size
            ):
                query_operands = block.distance.operands(
                    queries.points[rows], block.frame, as_queries=True
                )
                member_operands = block.distance.operands(
                    block.points[members], block.frame, as_queries=False
                )
                pairs = self._hopeful_pairs(
                    rows, members, block.distance.floor(query_operands, member_operands)
                )
            if pairs.size:
                self._pending.append(pairs)
                self._n_pending += pairs.shape[1]
            if self._n_pending >= PAIR_BATCH_SIZE:
                self.settle()

    def _hopeful_pairs(
        self, rows: np.ndarray, members: slice, lower_bounds: np.ndarray
    ) -> np.ndarray:
        block, queries = self.block, self.queries
        has_candidates = np.fmin.reduce(lower_bounds, axis=1) <= self.limit[rows]
        if not has_candidates.any():
            return np.empty((2, 0), np.int64)
        rows = rows[has_candidates]
        lower_bounds = lower_bounds[has_candidates]
        if queries.barred_group is not None:
            np.putmask(
                lower_bounds,
                queries.barred_group[rows, None] == block.groups[members],
                np.nan,
            )
        if queries.needs is not None:
            np.putmask(
                lower_bounds,
                np.isnan(block.points[members]).T[queries.needs[rows]],
                np.nan,
            )

        limit = np.nextafter(
            self._limits(rows, lower_bounds, members.start).astype(lower_bounds.dtype),
            np.inf,
        )
        query_idx, member_idx = np.divmod(
            np.flatnonzero(lower_bounds <= limit[:, None]), lower_bounds.shape[1]
        )
        return np.array([rows[query_idx], members.start + member_idx])

    def _limits(
        self, rows: np.ndarray, lower_bounds: np.ndarray, cell_offset: int
    ) -> np.ndarray:
        """Return pruning thresholds, tightening loose ones using the k eligible candidates with the lowest bounds."""
        limit = self.limit[rows]
        sample = lower_bounds[:, :PROBE_SAMPLE_SIZE]
        n_passing = (
            np.count_nonzero(sample <= limit[:, None], axis=1)
            * lower_bounds.shape[1]
            / sample.shape[1]
        )
        loose_idx = np.flatnonzero(n_passing > MAX_CANDIDATES_PER_NEIGHBOUR * self.k)
        if len(loose_idx):
            top_k = np.argpartition(lower_bounds[loose_idx], self.k - 1, axis=1)[
                :, : self.k
            ]
            distances = self._exact(rows[loose_idx, None], cell_offset + top_k)
            distances[
                np.isnan(distances) | np.isnan(lower_bounds[loose_idx[:, None], top_k])
            ] = np.inf
            limit[loose_idx] = np.minimum(
                limit[loose_idx], padded(distances.max(axis=1), self.power)
            )
        return limit

    def _exact(self, rows: np.ndarray, members: np.ndarray) -> np.ndarray:
        return self.block.distance.exact(
            self.queries.points[rows], self.block.points[members]
        )

    def settle(self) -> None:
        """Compute exact distances for the buffered pairs, update the top k, and tighten ``limit`` and ``budget``."""
        pairs = np.hstack(self._pending or [np.empty((2, 0), dtype=np.int64)])
        self._pending, self._n_pending = [], 0
        for start in range(0, pairs.shape[1], 2 * PAIR_BATCH_SIZE):
            rows, members = pairs[:, start : start + 2 * PAIR_BATCH_SIZE]
            distances = self._exact(rows, members)
            within_limit = distances**self.power <= self.limit[rows]
            updated, n_new = np.unique(rows[within_limit], return_counts=True)
            rows = np.concatenate([np.repeat(updated, self.k), rows[within_limit]])
            members = np.concatenate(
                [self.members[updated].ravel(), members[within_limit]]
            )
            distances = np.concatenate(
                [self.distances[updated].ravel(), distances[within_limit]]
            )

            tie_break = np.where(
                members < 0, np.iinfo(np.int64).max, self.block.key_rank[members]
            )
            order = _argsort_neighbours(rows, distances, tie_break)
            top_k = order[
                (np.cumsum(n_new + self.k) - n_new - self.k)[:, None]
                + np.arange(self.k)
            ]
            self.distances[updated], self.members[updated] = (
                distances[top_k],
                members[top_k],
            )
            self._note_ties(rows[order], members[order], distances[order])
            self.limit[updated] = np.minimum(
                self.limit[updated], padded(self.distances[updated, -1], self.power)
            )
            self.budget[updated] = self.limit[updated] * self._budget_per_limit[updated]

    def _note_ties(
        self, rows: np.ndarray, members: np.ndarray, distances: np.ndarray
    ) -> None:
        """From sorted pairs, record those outside the top k that nearly tie with a top-k pair with a higher key."""
        k, key_rank = self.k, self.block.key_rank
        idx = k + np.flatnonzero(
            (rows[k:] == rows[:-k]) & (distances[k:] > distances[:-k])
        )
        idx = idx[distances[idx] - self.distances[rows[idx], -1] <= TIE_TOLERANCE]
        is_close = distances[idx, None] - self.distances[rows[idx]] <= TIE_TOLERANCE
        idx = idx[
            (
                is_close
                & (key_rank[self.members[rows[idx]]] > key_rank[members[idx], None])
            ).any(axis=1)
        ]
        if len(idx):
            self._tied.append((rows[idx], members[idx], distances[idx]))

    def contenders(self) -> pa.ListArray:
        block = self.block
        required_feature = self.queries.needs
        is_found = self.members >= 0
        rows, members, distances = top_k = (
            np.nonzero(is_found)[0],
            self.members[is_found],
            self.distances[is_found],
        )
        if self._tied:
            rows, members, distances = map(np.concatenate, zip(top_k, *self._tied))
            order = _argsort_neighbours(rows, distances, block.key_rank[members])
            order = order[
                distances[order] - self.distances[rows[order], -1] <= TIE_TOLERANCE
            ]
            rows = rows[order]
            members = members[order]
            distances = distances[order]
        values = (
            block.values[members]
            if required_feature is None
            else block.points[members, required_feature[rows]]
        )
        columns = [distances, block.keys.take(members), values, block.groups[members]]
        neighbours = pa.StructArray.from_arrays(
            columns, ["distance", "key", "value", "group"]
        )
        return to_list_array(neighbours, np.bincount(rows, minlength=len(self.members)))


def _argsort_neighbours(
    rows: np.ndarray, distances: np.ndarray, tie_break: np.ndarray
) -> np.ndarray:
    """Argsort by row, distance and tie-breaker. Unlike ``np.lexsort``, this is fast on nearly sorted input."""

    def composite_key(primary, secondary):
        # Complex numbers sort by their real and then their imaginary part.
        return (
            np.column_stack([primary, secondary])
            .astype(np.float64)
            .view(np.complex128)[:, 0]
        )

    order = np.argsort(composite_key(rows, distances), kind="stable")
    is_run_start = (np.diff(rows[order], prepend=0) != 0) | (
        np.diff(distances[order], prepend=0) > 0
    )
    return order[
        np.argsort(
            composite_key(np.cumsum(is_run_start), tie_break[order]), kind="stable"
        )
    ]
