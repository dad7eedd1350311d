"""Set similarity join within a single task, using signature trees.

Every token shared by at least two sets is assigned its own bit. A leaf holds one set's bitmap, and an internal node
holds the OR of its children's bitmaps and the range of their set sizes. A dual-tree traversal prunes a pair of nodes
as soon as the upper bound on their overlap is too small. For two leaves, that bound is the exact overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from operator import attrgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa

Tree = TypeVar("Tree")


@dataclass(slots=True, eq=False)
class Node:
    """A tree node. ``member`` indexes a representative set; ``most_bits`` is the maximum shared-token count per set."""

    bits: int
    smallest: int
    largest: int
    most_bits: int
    member: int
    children: tuple[Node, ...] = ()


def make_leaves(token_sets: pa.ListArray) -> list[Node]:
    """Build a leaf per list of distinct tokens. Frequent tokens get the high bits, so similar bitmaps sort together."""
    sizes = token_sets.value_lengths().to_numpy()
    _, codes, counts = np.unique(
        token_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    bit_by_code = np.empty(len(counts), np.int64)
    bit_by_code[np.argsort(counts, kind="stable")] = np.arange(
        len(counts)
    ) - np.count_nonzero(counts == 1)
    is_shared = counts[codes] > 1
    bits = bit_by_code[codes[is_shared]]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bit_matrix = np.zeros((len(sizes), bits.max(initial=0) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        bit_matrix, (set_indices, bits // 8), (1 << bits % 8).astype(np.uint8)
    )
    bitmaps = [int.from_bytes(row.tobytes(), "little") for row in bit_matrix]
    return [
        Node(bitmaps[i], size, size, bitmaps[i].bit_count(), i)
        for i, size in enumerate(sizes.tolist())
    ]


def build_tree(leaves: Sequence[Node], threshold: Fraction) -> Node:
    """Build a binary tree, splitting by set size while size alone can prune pairs and by bitmap after that."""
    if len(leaves) == 1:
        return leaves[0]
    min_size = min(leaf.smallest for leaf in leaves)
    max_size = max(leaf.largest for leaf in leaves)
    ordered = sorted(
        leaves,
        key=attrgetter("smallest" if min_size < threshold * max_size else "bits"),
    )
    left = build_tree(ordered[: len(leaves) // 2], threshold)
    right = build_tree(ordered[len(leaves) // 2 :], threshold)
    max_bits = max(left.most_bits, right.most_bits)
    return Node(
        left.bits | right.bits, min_size, max_size, max_bits, left.member, (left, right)
    )


def dual_tree_traversal(
    tree_a: Tree, tree_b: Tree, may_match: Callable[[Tree, Tree], bool]
) -> Iterator[tuple[Tree, Tree]]:
    """Yield pairs of distinct leaves, pruning node pairs that fail ``may_match``. Pass a tree twice to self-join."""
    stack = [(tree_a, tree_b)]
    while stack:
        node_a, node_b = stack.pop()
        if node_a is node_b:
            if node_a.children:
                left, right = node_a.children
                stack += [(left, right), (right, right), (left, left)]
        elif may_match(node_a, node_b):
            if node_a.children or node_b.children:
                stack += [
                    (left, right)
                    for left in node_a.children or (node_a,)
                    for right in node_b.children or (node_b,)
                ]
            else:
                yield node_a, node_b


def find_similar_pairs(
    tree_a: Node,
    tree_b: Node,
    threshold: Fraction,
    should_skip: Callable[[Node, Node], bool] | None = None,
) -> Iterator[tuple[int, int, float]]:
    """Yield the set indices and Jaccard similarity of pairs that meet ``threshold``. Pass a tree twice to self-join."""
    numerator = threshold.numerator
    denominator = threshold.denominator

    def may_match(node_a: Node, node_b: Node) -> bool:
        max_overlap = min(
            (node_a.bits & node_b.bits).bit_count(), node_a.most_bits, node_b.most_bits
        )
        min_union = (
            max(node_a.smallest, max_overlap)
            + max(node_b.smallest, max_overlap)
            - max_overlap
        )
        return max_overlap * denominator >= min_union * numerator and not (
            should_skip and should_skip(node_a, node_b)
        )

    for leaf_a, leaf_b in dual_tree_traversal(tree_a, tree_b, may_match):
        overlap = (leaf_a.bits & leaf_b.bits).bit_count()
        yield leaf_a.member, leaf_b.member, overlap / (
            leaf_a.smallest + leaf_b.smallest - overlap
        )


def find_spanning_edges(
    tree_a: Node, tree_b: Node, threshold: Fraction, labels: Sequence[int]
) -> list[tuple[int, int]]:
    """Return ``(label, smallest connected label)`` for each label that similar pairs connect to a smaller one.

    Uses union-find, treating sets with equal labels as already connected. Nodes whose sets all belong to the same
    component are skipped, so a near-duplicate cluster costs about one comparison per set instead of one per pair.
    """
    parents = {label: label for label in labels}
    connected_nodes: set[Node] = set()

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    def is_connected(node: Node) -> bool:
        if (
            node.children
            and node not in connected_nodes
            and in_same_component(*node.children)
        ):
            connected_nodes.add(node)
        return not node.children or node in connected_nodes

    def in_same_component(a: Node, b: Node) -> bool:
        return (
            find_root(labels[a.member]) == find_root(labels[b.member])
            and is_connected(a)
            and is_connected(b)
        )

    for i, j, _ in find_similar_pairs(tree_a, tree_b, threshold, in_same_component):
        min_root, max_root = sorted((find_root(labels[i]), find_root(labels[j])))
        parents[max_root] = min_root
    return [(label, find_root(label)) for label in parents if find_root(label) != label]
