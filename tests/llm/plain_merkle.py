"""Pure-Python reference implementation of the Merkle manifest."""

import hashlib
from itertools import groupby


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    """Return the leaf hash of (doc_id, source, lang, n_chars, text)."""
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each input node's proof path of (left, right) siblings per level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for path, position in zip(paths, positions):
            start = position - position % fan_out
            path.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fan_out]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return nodes[0], paths


def build_expected_entries(
    rows: list[tuple], fan_out: int = 16, tamper=lambda row: row
) -> list[tuple]:
    """Return per row: doc_id, leaf, subroot, root, proof, the root recomputed after tampering, and whether the roots match."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf, source_rows)), fan_out)
        for source_rows in source_groups
    ]
    root, subroot_paths = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    entries = []
    for source_rows, (subroot, paths), subroot_path in zip(
        source_groups, subtrees, subroot_paths
    ):
        for row, path in zip(source_rows, paths):
            computed_hash = leaf(tamper(row))
            for left, right in path + subroot_path:
                computed_hash = digest(left, computed_hash, right)
            proof = "".join(left + right for left, right in path + subroot_path)
            entries.append(
                (
                    row[0],
                    leaf(row),
                    subroot,
                    root,
                    proof,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return entries
