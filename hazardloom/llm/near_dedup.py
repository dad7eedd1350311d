"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

The join finds every similar pair (*link*), barring hash collisions. Hashes are 64 bits per shingle and 128 per set.

1. Documents with identical shingle sets are deduplicated. Sets with too many unique shingles to reach the threshold
   are pruned; for most sets, a sketch covering a fixed fraction of the hash range is enough to determine this.
2. Prefix filtering: similar sets share one of their rarest shingles. Each such shingle assigns its sets to a *block*
   keyed by the minimum id of the sets containing it, so a cluster of near duplicates is compared in one or two blocks
   rather than once per shingle.
3. Each block is joined in one task using signature trees. Oversized blocks are split into *parts*, and two parts are
   compared only if their summaries show that they could contain a similar pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
)

from hazardloom.functions.sql import aliased_exprs
from hazardloom.llm.batches import map_text_batches, lengths_to_offsets
from hazardloom.llm.columns import row_struct
from hazardloom.llm.components import connected_components
from hazardloom.llm.hashing import mix_bits, build_shingle_sets
from hazardloom.llm.outlines import split_into_parts, find_candidate_part_pairs
from hazardloom.llm.signature_tree import (
    Node,
    build_tree,
    make_leaves,
    find_similar_pairs,
    find_spanning_edges,
)
from hazardloom.llm.staging import (
    bounded_partition_share,
    broadcast_if_small,
    shuffle_partitions,
    store,
    store_with_cleanup,
)
from hazardloom.plans.joins import join_lookup, null_safe_join
from hazardloom.plans.scratch import MaterializedTable

# A sketch covers (1 - threshold) of the hash range plus this margin. With this value, a set is usually pruned if a
# third of its shingles are unique to it.
_SKETCH_MARGIN = 0.3
# Fixed per-set overhead added to its shingle count. Together with the part size, this bounds a task's bitmap memory.
_SET_WEIGHT = 128
_MIN_PART_SHINGLES = 32_768
_MIN_PART_SETS = 32
_MIN_HOT_SHINGLE_FREQUENCY = 64
_N_PIVOTS = 8
_IS_OPEN_SQL = "count(1) > 1 AND max(is_close)"
_TILE_KEYS = ["block", "low_part", "high_part"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. Text with fewer words forms a single shingle; null or
    blank text has no shingles and never matches. ``part_shingles`` bounds task memory and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    part_shingles: int = 262_144

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _min_fraction_sql(count_sql: str, fraction: Fraction) -> str:
    return (
        f"({count_sql}) * {fraction.denominator} >= n_shingles * {fraction.numerator}"
    )


def _shingle_documents(
    docs: DataFrame, shingle_words: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return each row's two set hashes, set size, and shingles in the lowest ``sample_fraction`` of the hash range."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batch(texts: pa.Array) -> tuple:
        shingles, offsets = build_shingle_sets(texts, shingle_words)
        prefix_sums = [
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
            for hashes in (shingles, mix_bits(shingles))
        ]
        is_sampled = shingles <= max_hash
        sample_offsets = pa.array(lengths_to_offsets(is_sampled)[offsets], pa.int32())
        sampled = pa.ListArray.from_arrays(
            sample_offsets, shingles[is_sampled].view(np.int64)
        )
        return (
            *(np.diff(sums[offsets]).view(np.int64) for sums in prefix_sums),
            np.diff(offsets),
            sampled,
        )

    output_schema = "set_id long, spare_id long, n_shingles long, shingles array<long>"
    return map_text_batches(docs, ["doc_id"], "text", shingle_batch, output_schema)


def find_id_collisions(sets: DataFrame) -> MaterializedTable:
    """Return the ``set_id`` values shared by distinct sets. A few collisions are expected among billions of sets."""
    collision_flags = sets.groupBy("set_id").agg(
        *aliased_exprs(clashes="min(spare_id) != max(spare_id)")
    )
    return store(collision_flags.where("clashes"))


def resolve_id_collisions(sets: DataFrame, collisions: MaterializedTable) -> DataFrame:
    """Replace colliding set ids with ``spare_id``, so only a 64-bit id has to be shuffled with each shingle."""
    if collisions.n_rows:
        flagged = join_lookup(sets, collisions, ["set_id"], "left")
        sets = flagged.withColumn(
            "set_id", expr("if(clashes, spare_id, set_id)")
        ).select(sets.columns)
    return sets.drop("spare_id")


def _find_shared_shingles(postings: DataFrame) -> DataFrame:
    """Return postings of shingles in multiple sets, adding their frequency ``n_holders`` and minimum set id ``block``."""
    frequencies = postings.groupBy("shingle").agg(
        *aliased_exprs(n_holders="count(1)", block="min(set_id)")
    )
    shared = store(
        frequencies.where("n_holders > 1"),
        total="coalesce(sum(n_holders), 0)",
        most="max(n_holders)",
    )
    skew_threshold = max(
        shared.measures["total"] // (4 * shuffle_partitions(postings.sparkSession)),
        _MIN_HOT_SHINGLE_FREQUENCY,
    )
    if (shared.measures["most"] or 0) <= skew_threshold:
        return postings.join(shared.frame, "shingle")
    # Safe to broadcast: each hot key has over a quarter of a partition's postings, so there are at most four per partition.
    hot_shingles = broadcast(shared.frame.where(f"n_holders > {skew_threshold}"))
    cold_postings = postings.join(hot_shingles, "shingle", "left_anti").join(
        shared.frame, "shingle"
    )
    return postings.join(hot_shingles, "shingle").unionByName(cold_postings)


def _build_tile_trees(tile: pa.Table, threshold: Fraction) -> tuple[Node, Node]:
    """Build a signature tree for each of a tile's two parts. A single-part tile returns the same tree twice."""
    leaves = make_leaves(tile["shingles"].combine_chunks())
    parts = tile["part"].to_numpy()
    trees = [
        build_tree([leaves[i] for i in np.flatnonzero(parts == part)], threshold)
        for part in np.unique(parts)
    ]
    return trees[0], trees[-1]


class _SimilarityJoin:
    """The materialized stages of the similarity join, from sketching through block assignment."""

    def __init__(self, docs: DataFrame, similarity: SimilaritySettings) -> None:
        self.ratio = similarity.ratio
        shingle_words = similarity.shingle_words
        sketches = store(
            _shingle_documents(
                docs, shingle_words, 1 - similarity.threshold + _SKETCH_MARGIN
            )
        ).frame
        collisions = find_id_collisions(sketches)
        self.sketches = resolve_id_collisions(sketches, collisions)
        self.suspects = self._suspects()
        candidates = broadcast_if_small(self.suspects).where("could_link")
        texts = null_safe_join(
            docs.select("doc_id", "text"), candidates, ["doc_id"], "left_semi"
        )
        self.sets = store(
            resolve_id_collisions(
                _shingle_documents(texts, shingle_words), collisions
            ).drop("doc_id"),
            total="sum(n_shingles)",
        )
        if self.sets.n_rows > self.suspects.measures["n_wanted"]:
            # Duplicate doc_ids let extra rows through the semi join.
            self.sets = store(
                self.sets.frame.dropDuplicates(["set_id"]), total="sum(n_shingles)"
            )
        total_shingles = self.sets.measures["total"] or 0
        max_part_shingles = similarity.part_shingles
        self.capacity = bounded_partition_share(
            docs.sparkSession, total_shingles, _MIN_PART_SHINGLES, max_part_shingles
        )
        self.members = self._block_members()

    def _suspects(self) -> MaterializedTable:
        """Return ``set_id`` and minimum ``doc_id`` for sets that occur in multiple rows or ``could_link`` to another."""
        by_shingle = self.sketches.select(
            "set_id", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
        ).where("set_id = last")
        unique_counts = unique_shingles.groupBy("set_id").agg(count("*").alias("n_own"))
        by_set = self.sketches.where("n_shingles > 0").groupBy("set_id")
        set_stats = by_set.agg(
            *aliased_exprs(
                doc_id="min(doc_id)", n_shingles="max(n_shingles)", n_rows="count(1)"
            )
        )
        could_link = expr(
            _min_fraction_sql("n_shingles - coalesce(n_own, 0)", self.ratio)
        )
        flagged = set_stats.join(unique_counts, "set_id", "left").withColumn(
            "could_link", could_link
        )
        candidates = flagged.where("could_link OR n_rows > 1").select(
            "set_id", "doc_id", "could_link"
        )
        return store(candidates, n_wanted="count_if(could_link)")

    def _block_members(self) -> MaterializedTable:
        """Return ``block, set_id, weight`` with each block's ``n_sets``, ``n_parts`` and ``hub`` (most-shared set)."""
        postings = self.sets.frame.select(
            "set_id", "n_shingles", explode("shingles").alias("shingle")
        )
        shared_counts = (
            _find_shared_shingles(postings)
            .groupBy("set_id", "n_shingles", "n_holders", "block")
            .count()
        )
        # Prefix filter: in frequency order, two sets' entire overlap lies at or after their rarest common shingle.
        suffix_size_sql = (
            "sum(count) OVER (PARTITION BY set_id ORDER BY n_holders DESC, block DESC)"
        )
        prefixes = shared_counts.withColumn("later", expr(suffix_size_sql)).where(
            _min_fraction_sql("later", self.ratio)
        )
        # The smaller set of a pair must meet a stricter overlap bound, so each block needs at least one set that does.
        is_close = expr(
            f"max({_min_fraction_sql('later', 2 * self.ratio / (1 + self.ratio))}) AS is_close"
        )
        weight = least(
            col("n_shingles") + _SET_WEIGHT, lit(self.capacity // _MIN_PART_SETS + 1)
        )
        by_member = prefixes.groupBy(
            "set_id", "block", "n_shingles", weight.alias("weight")
        )
        members = store(by_member.agg(is_close, F.max("later").alias("later"))).frame
        # A match needs an overlap of ratio / (1 + ratio) of the combined set sizes. Most near misses fail this even
        # against the smallest set in their block, so pruning them here avoids comparing them with all the others.
        numerator = self.ratio.numerator
        denominator = self.ratio.numerator + self.ratio.denominator
        slack_sql = f"later * {denominator} - n_shingles * {numerator}"
        min_sizes = members.groupBy("block").agg(
            *aliased_exprs(smallest="min(n_shingles)", is_open=_IS_OPEN_SQL)
        )
        with_min_size = join_lookup(
            members, store(min_sizes.where("is_open").drop("is_open")), ["block"]
        )
        eligible = store(
            with_min_size.where(f"{slack_sql} >= smallest * {numerator}")
        ).frame
        n_parts_sql = f"ceil(sum(weight) / {self.capacity})"
        hub_sql = f"max(struct({slack_sql}, set_id)).set_id"
        block_stats = eligible.groupBy("block").agg(
            *aliased_exprs(
                n_sets="count(1)",
                n_parts=n_parts_sql,
                hub=hub_sql,
                is_open=_IS_OPEN_SQL,
            )
        )
        blocks = store(block_stats.where("is_open").drop("is_open"))
        assignments = join_lookup(
            eligible.select("set_id", "block", "weight"), blocks, ["block"]
        )
        return store(assignments, n_split="count_if(n_parts > 1)")

    def _with_shingles(self, members: MaterializedTable) -> DataFrame:
        return self.sets.frame.select("set_id", "shingles").join(
            broadcast_if_small(members), "set_id"
        )

    def _pairs_of_parts(self, members: DataFrame) -> DataFrame:
        """Build tiles (pairs of parts) that group each ``is_open`` member with all candidate matches in its block."""
        parts = split_into_parts(members, self.sets.frame, self.capacity)
        pairs = find_candidate_part_pairs(self._with_shingles(parts), self.ratio)
        tile_parts = store(
            pairs.selectExpr(
                "*", "explode(array_distinct(array(low_part, high_part))) AS part"
            )
        )
        return self._with_shingles(
            store(parts.frame.join(broadcast_if_small(tile_parts), ["block", "part"]))
        )

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        threshold = self.ratio

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            edges = find_spanning_edges(
                *_build_tile_trees(tile, threshold),
                threshold,
                tile["label"].to_pylist(),
            )
            return pa.table(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
            )

        return (
            tiles.select(*_TILE_KEYS, "part", "label", "shingles")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(find_tile_edges, "node long, root long")
        )

    def roots(self) -> MaterializedTable:
        """Return ``node, root`` for the linked sets, as produced by ``connected_components``.

        The first pass self-joins each part, with a few pivot sets replicated to every part of the block to connect
        them. Only sets outside their block's largest component can then add edges, so the second pass compares only
        those sets across parts.
        """
        is_pivot = (
            f"set_id = hub OR pmod(xxhash64(set_id, block), n_sets) < {_N_PIVOTS}"
        )
        part_ids = expr(
            f"explode(if({is_pivot}, sequence(0, n_parts - 1), array(pmod(xxhash64(set_id), n_parts))))"
        )
        partitioned = self._with_shingles(self.members).withColumn("part", part_ids)
        single_part_tiles = partitioned.selectExpr(
            "*", "part AS low_part", "part AS high_part", "set_id AS label"
        )
        roots = connected_components(self._spanning_links(single_part_tiles))
        if not self.members.measures["n_split"]:
            return roots

        split_members = self.members.frame.where("n_parts > 1").join(
            broadcast_if_small(roots).toDF("set_id", "root"), "set_id", "left"
        )
        labelled = split_members.select(
            "block", "set_id", "weight", coalesce("root", "set_id").alias("label")
        )
        weights_by_block = (
            labelled.groupBy("block", "label")
            .agg(F.sum("weight").alias("load"))
            .groupBy("block")
        )
        block_stats = weights_by_block.agg(
            expr("max(struct(load, label)) AS main"),
            expr("sum(load) - max(load) AS strays"),
        )
        unresolved_blocks = store(
            block_stats.where("strays > 0").selectExpr("block", "main.label AS main")
        )
        if not unresolved_blocks.n_rows:
            return roots
        members = (
            join_lookup(labelled, unresolved_blocks, ["block"])
            .withColumn("is_open", expr("label != main"))
            .drop("main")
        )
        new_edges = store(self._spanning_links(self._pairs_of_parts(members)))
        return (
            connected_components(roots.frame.union(new_edges.frame))
            if new_edges.n_rows
            else roots
        )

    def all_links(self) -> DataFrame:
        """Return ``one, other, similarity`` for every pair of similar sets, once per block that contains both."""
        threshold = self.ratio

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            left_idx, right_idx, similarity = (
                np.array(
                    list(
                        find_similar_pairs(
                            *_build_tile_trees(tile, threshold), threshold
                        )
                    )
                )
                .reshape(-1, 3)
                .T
            )
            set_ids = tile["set_id"].to_numpy()
            return pa.table(
                {
                    "one": set_ids[left_idx.astype(int)],
                    "other": set_ids[right_idx.astype(int)],
                    "similarity": similarity,
                }
            )

        members = self.members.frame.selectExpr(
            "block", "set_id", "weight", "true AS is_open"
        )
        tiles = self._pairs_of_parts(members).select(
            *_TILE_KEYS, "part", "set_id", "shingles"
        )
        return tiles.groupBy(*_TILE_KEYS).applyInArrow(
            find_tile_pairs, "one long, other long, similarity double"
        )


def near_duplicate_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for each row of ``docs``.

    ``component_id`` is the minimum non-null ``doc_id`` in the row's connected component, including the row itself.
    Rows with the same ``set_id``, such as duplicate rows, have identical shingle sets. Text is compared in full
    regardless of length. Other columns are ignored, and empty input yields an empty result.
    """

    def build_components() -> DataFrame:
        similarity_join = _SimilarityJoin(docs, similarity)
        with_roots = similarity_join.suspects.frame.join(
            broadcast_if_small(similarity_join.roots()).toDF("set_id", "root"),
            "set_id",
            "left",
        )
        members = store(
            with_roots.select(
                "set_id", "doc_id", coalesce("root", "set_id").alias("root")
            )
        ).frame
        canonical_ids = store(
            members.groupBy("root").agg(F.min("doc_id").alias("leader"))
        )
        set_to_canonical = store(
            join_lookup(members, canonical_ids, ["root"]).select("set_id", "leader")
        )
        rows = join_lookup(
            similarity_join.sketches.drop("shingles"),
            set_to_canonical,
            ["set_id"],
            "left",
        )
        return rows.select(
            "doc_id",
            "n_shingles",
            coalesce("leader", "doc_id").alias("component_id"),
            "set_id",
        )

    return store_with_cleanup(docs.sparkSession, build_components).frame


def near_duplicate_links(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``set_id, other_set_id, similarity`` once per pair of distinct similar sets, with the smaller id first.

    Use ``near_duplicate_components`` to map sets to documents. The number of links is quadratic in the size of a
    near-duplicate cluster, so prefer components when individual pairs are not needed.
    """

    def build_links() -> DataFrame:
        links = _SimilarityJoin(docs, similarity).all_links()
        ordered = links.selectExpr(
            "least(one, other) AS set_id",
            "greatest(one, other) AS other_set_id",
            "similarity",
        )
        return ordered.distinct()

    return store_with_cleanup(docs.sparkSession, build_links).frame


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the rows with the minimum id in their component, preserving all columns. Duplicate rows are kept once."""
    by_doc_id = near_duplicate_components(docs, similarity).groupBy("doc_id")
    id_stats = by_doc_id.agg(
        expr("max(doc_id <=> component_id) AS leads"), count("*").alias("n_rows")
    )
    duplicate_ids = store(
        id_stats.where("NOT leads OR n_rows > 1"), n_repeated="count_if(leads)"
    )
    rows = docs.select(row_struct(), "doc_id", "text")
    deduplicated = null_safe_join(
        rows, broadcast_if_small(duplicate_ids), ["doc_id"], "left_anti"
    )
    if duplicate_ids.measures["n_repeated"]:
        canonical_duplicates = null_safe_join(
            rows,
            broadcast_if_small(duplicate_ids).where("leads"),
            ["doc_id"],
            "left_semi",
        )
        deduplicated = deduplicated.union(
            canonical_duplicates.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select("row.*")
