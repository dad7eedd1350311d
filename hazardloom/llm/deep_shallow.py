"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm", 2004).

Multikey quicksort orders the suffixes by their leading bytes. Suffixes that are still tied share long common prefixes
and are sorted with a blind trie, which needs only one full string comparison per insertion.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

SHALLOW_DEPTH = 32
_KEY_BYTES = 8


@dataclass(slots=True)
class _TrieNode:
    """An internal node, storing only the depth at which its suffixes diverge. Leaves list the indices of equal suffixes."""

    depth: int
    branches: dict[bytes, _TrieNode | list[int]]


def common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _iter_shallow_groups(
    suffixes: Sequence[bytes], shallow_depth: int
) -> Iterator[list[int]]:
    """Run multikey quicksort up to ``shallow_depth`` and yield groups of tied suffix indices in ascending suffix order."""
    stack = [(list(range(len(suffixes))), 0)] if suffixes else []
    while stack:
        group, depth = stack.pop()
        if len(group) == 1 or depth >= shallow_depth:
            yield group
            continue
        keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in group]
        pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
        lower, equal, higher = [], [], []
        for index, key in zip(group, keys, strict=True):
            (equal if key == pivot else lower if key < pivot else higher).append(index)
        stack += [
            partition
            for partition in (
                (higher, depth),
                (equal, depth + _KEY_BYTES),
                (lower, depth),
            )
            if partition[0]
        ]


def _insert(trie: dict, suffixes: Sequence[bytes], index: int) -> None:
    suffix, node = suffixes[index], trie[b""]
    while isinstance(node, _TrieNode):
        node = node.branches.get(suffix[node.depth : node.depth + 1]) or next(
            iter(node.branches.values())
        )
    # Of all suffixes in the trie, this leaf has the longest common prefix with the new suffix.
    nearest = suffixes[node[0]]
    if nearest == suffix:
        node.append(index)
        return
    depth = common_prefix_length(suffix, nearest)
    branches = trie
    key = b""
    while isinstance(node := branches[key], _TrieNode) and node.depth < depth:
        branches = node.branches
        key = suffix[node.depth : node.depth + 1]
    if not isinstance(node, _TrieNode) or node.depth > depth:
        node = branches[key] = _TrieNode(depth, {nearest[depth : depth + 1]: node})
    node.branches[suffix[depth : depth + 1]] = [index]


def build_suffix_array(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> tuple[list[int], list[int]]:
    """Return the suffix array and the LCP array (each entry's longest common prefix length with the previous entry)."""
    suffix_array, lcp_array = [], []
    for first, *rest in _iter_shallow_groups(suffixes, shallow_depth):
        trie = {b"": [first]}
        for index in rest:
            _insert(trie, suffixes, index)
        stack = [
            (
                trie[b""],
                (
                    common_prefix_length(suffixes[suffix_array[-1]], suffixes[first])
                    if suffix_array
                    else 0
                ),
            )
        ]
        while stack:
            node, depth = stack.pop()
            if isinstance(node, _TrieNode):
                *other_branches, first_branch = (
                    node.branches[key] for key in sorted(node.branches, reverse=True)
                )
                stack += [
                    *((branch, node.depth) for branch in other_branches),
                    (first_branch, depth),
                ]
            else:
                suffix_array += node
                lcp_array += [depth, *[len(suffixes[node[0]])] * (len(node) - 1)]
    return suffix_array, lcp_array
