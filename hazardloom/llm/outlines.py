"""Prune the pairs of parts to compare in a large block, using the signature tree levels above a single task.

A block's sets are sorted by their lowest shingle hashes and split into parts, so sets in the same part tend to share
passages. A part's *summary* holds its range of set sizes and two hashed bitmaps: the OR and the AND of its sets'
bitmaps. A bit that is set in one part's AND but not in another's OR marks a shingle that no pair across the two parts
shares. Only summaries are shuffled until a dual-tree traversal has selected the pairs of parts whose upper bound on
overlap meets the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, spark_partition_id

from hazardloom.functions.sql import aliased_exprs
from hazardloom.llm.signature_tree import dual_tree_traversal
from hazardloom.llm.staging import broadcast_if_small, store
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import MaterializedTable

PARTS_PER_GROUP = 256

_BITMAP_BITS = 1 << 17
_ORDERING_SHINGLES = 16
_SEGMENT_KEYS = ["block", "is_open", "stretch"]
_SUMMARY_SCHEMA = "block long, part long, is_open boolean, smallest long, largest long, any_bits binary, all_bits binary"


@dataclass(frozen=True, slots=True, eq=False)
class PartSummary:
    """Summary of the sets in one ``part`` or subtree. Two parts are compared only if at least one ``is_open``."""

    part: int
    is_open: bool
    smallest: int
    largest: int
    any_bits: int
    all_bits: int
    children: tuple[PartSummary, ...] = ()


def may_link(threshold: Fraction, one: PartSummary, other: PartSummary) -> bool:
    """Check if two summaries may cover a similar pair. Bit collisions only hide differences, so no match is missed."""
    if not (one.is_open or other.is_open):
        return False
    n_only_one = (one.all_bits & ~other.any_bits).bit_count()
    n_only_other = (other.all_bits & ~one.any_bits).bit_count()
    overlap = min(one.largest - n_only_one, other.largest - n_only_other)
    return overlap >= threshold * (
        max(one.smallest, overlap + n_only_one)
        + max(other.smallest, overlap + n_only_other)
        - overlap
    )


def _tree(leaves: Sequence[PartSummary]) -> PartSummary:
    if len(leaves) == 1:
        return leaves[0]
    left = _tree(leaves[: len(leaves) // 2])
    right = _tree(leaves[len(leaves) // 2 :])
    size_bounds = min(left.smallest, right.smallest), max(left.largest, right.largest)
    bitmaps = left.any_bits | right.any_bits, left.all_bits & right.all_bits
    return PartSummary(
        left.part, left.is_open or right.is_open, *size_bounds, *bitmaps, (left, right)
    )


def _build_bitmap(shingles: np.ndarray) -> bytes:
    return np.packbits(
        np.bincount(shingles & (_BITMAP_BITS - 1), minlength=_BITMAP_BITS) > 0
    ).tobytes()


def outline_part(part: pa.Table) -> pa.Table:
    """Aggregate a part's ``block, part, is_open, shingles`` rows into a single summary row."""
    sets = part["shingles"].combine_chunks()
    sizes, (shingles, frequencies) = sets.value_lengths().to_pylist(), np.unique(
        sets.flatten(), return_counts=True
    )
    bitmaps = {
        "any_bits": _build_bitmap(shingles),
        "all_bits": _build_bitmap(shingles[frequencies == len(sets)]),
    }
    (keys,) = part.select(["block", "part", "is_open"])[:1].to_pylist()
    return pa.Table.from_pylist(
        [keys | {"smallest": min(sizes), "largest": max(sizes)} | bitmaps]
    )


def _row_to_summary(row: dict) -> PartSummary:
    bitmaps = int.from_bytes(row["any_bits"]), int.from_bytes(row["all_bits"])
    return PartSummary(
        row["part"], row["is_open"], row["smallest"], row["largest"], *bitmaps
    )


def pair_summaries(threshold: Fraction, summaries: pa.Table) -> pa.Table:
    """Return candidate part pairs across the table's two ``shelf`` groups, or within the group if there is only one."""
    rows = summaries.sort_by("part").to_pylist()
    trees = [
        _tree([_row_to_summary(row) for row in rows if row["shelf"] == group_id])
        for group_id in {row["shelf"] for row in rows}
    ]
    pairs = [
        (left.part, right.part)
        for left, right in dual_tree_traversal(
            trees[0], trees[-1], partial(may_link, threshold)
        )
    ]
    low, high = np.sort(np.array(pairs, np.int64).reshape(-1, 2)).T
    return pa.table(
        {
            "block": np.full(len(low), rows[0]["block"]),
            "low_part": low,
            "high_part": high,
        }
    )


def split_into_parts(
    members: DataFrame, sets: DataFrame, capacity: int
) -> MaterializedTable:
    """Assign ``members`` (``block, set_id, weight, is_open``) to a ``part`` with total weight of about ``capacity``."""
    sort_keys = sets.select(
        "set_id", F.slice("shingles", 1, _ORDERING_SHINGLES).alias("lowest")
    )
    keyed = store(sort_keys.join(broadcast_if_small(store(members)), "set_id")).frame
    partitioned = keyed.repartitionByRange("block", "is_open", "lowest", "set_id")
    # Materialize so the range boundaries stay the same across reads.
    segments = store(
        partitioned.withColumn("stretch", spark_partition_id().cast("long"))
    ).frame
    local_offset_sql = "sum(weight) OVER (PARTITION BY stretch, block, is_open ORDER BY lowest, set_id) - weight"
    # Let parts span range boundaries, since underfilled parts would increase the number of pairs to compare.
    segment_weights = segments.groupBy(*_SEGMENT_KEYS).agg(
        F.sum("weight").alias("load")
    )
    segment_offset_sql = "sum(load) OVER (PARTITION BY block, is_open ORDER BY stretch) - load AS carried"
    with_offsets = join_lookup(
        segments,
        store(segment_weights.selectExpr(*_SEGMENT_KEYS, segment_offset_sql)),
        _SEGMENT_KEYS,
    )
    part_sql = f"2 * ((carried + {local_offset_sql}) div {capacity}) + int(is_open)"
    return store(
        with_offsets.withColumn("part", expr(part_sql)).drop(
            "lowest", "stretch", "carried"
        )
    )


def find_candidate_part_pairs(
    parts: DataFrame, threshold: Fraction, parts_per_group: int = PARTS_PER_GROUP
) -> DataFrame:
    """Return ``block, low_part, high_part``, pairing each open part with itself and with every part it may match.

    ``parts`` has one row per set. Summaries are hashed into groups (the ``shelf`` column) and compared at most two
    groups at a time, which bounds task memory.
    """

    def compare_groups(group_summaries: pa.Table) -> pa.Table:
        return pair_summaries(threshold, group_summaries)

    by_part = parts.select("block", "part", "is_open", "shingles").groupBy(
        "block", "part"
    )
    summaries = store(by_part.applyInArrow(outline_part, _SUMMARY_SCHEMA)).frame
    group_counts = aliased_exprs(
        n_open=f"ceil(count_if(is_open) / {parts_per_group})",
        n_closed=f"ceil(count_if(NOT is_open) / {parts_per_group})",
    )
    replicated = join_lookup(
        summaries, store(summaries.groupBy("block").agg(*group_counts)), ["block"]
    ).selectExpr(
        "*",
        "if(is_open, pmod(xxhash64(part), n_open), n_open + pmod(xxhash64(part), n_closed)) AS shelf",
        "explode(sequence(0, n_open + if(is_open, n_closed, 0) - 1)) AS other",
    )
    group_pairs = replicated.withColumns(
        {"low": least("shelf", "other"), "high": greatest("shelf", "other")}
    )
    part_pairs = group_pairs.groupBy("block", "low", "high").applyInArrow(
        compare_groups, "block long, low_part long, high_part long"
    )
    return part_pairs.union(summaries.where("is_open").select("block", "part", "part"))
