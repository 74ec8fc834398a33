"""In-memory reference implementation of the Merkle manifest."""

import hashlib
from dataclasses import dataclass


@dataclass
class Entry:
    row: dict
    leaf: str
    subroot: str
    root: str
    proof: tuple[tuple[str, str], ...]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def folded(node: str, proof) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def compute_root_and_proofs(nodes: list[str], arity: int) -> tuple[str, list[tuple]]:
    proofs = [()] * len(nodes)
    positions = list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for i, position in enumerate(positions):
            positions[i], offset = divmod(position, arity)
            proofs[i] += (
                (
                    "".join(groups[positions[i]][:offset]),
                    "".join(groups[positions[i]][offset + 1 :]),
                ),
            )
        nodes = [digest(*group) for group in groups]
    return nodes[0], proofs


def entries(rows: list[dict], arity: int = 8) -> list[Entry]:
    """Return one manifest entry per row. Duplicate rows share the entry of their first occurrence."""
    languages = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0, leaf_of(row))
    )
    partitions = [
        [row for row in sorted_rows if row["lang"] == lang] for lang in languages
    ]
    subtrees = [
        compute_root_and_proofs(list(map(leaf_of, partition)), arity)
        for partition in partitions
    ]
    root, subroot_proofs = compute_root_and_proofs(
        [subroot for subroot, _ in subtrees], arity
    )
    entry_by_leaf = {}
    for partition, (subroot, proofs), subroot_proof in zip(
        partitions, subtrees, subroot_proofs
    ):
        for row, proof in zip(partition, proofs):
            entry_by_leaf.setdefault(
                leaf_of(row),
                Entry(row, leaf_of(row), subroot, root, proof + subroot_proof),
            )
    return [entry_by_leaf[leaf_of(row)] for row in rows]
