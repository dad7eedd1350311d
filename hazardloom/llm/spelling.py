"""Group the rare spelling variants in a vocabulary under frequent words at edit distance 1.

Words one edit apart are identical outside any span that contains the edit, so the vocabulary is blocked by length and
by the characters outside each half of a word. An oversized block is split by halving its span again, until it is small
enough or its words differ in only one position. Every pair falls in exactly one block, where a bit-sliced position
index finds it. Tasks emit only each word's neighbour count and best neighbour, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, regexp_extract_all

from hazardloom.errors import require_columns
from hazardloom.functions.sql import aliased_exprs
from hazardloom.llm.bit_slices import PositionBitsets
from hazardloom.llm.columns import ascii_lower, text_or_empty
from hazardloom.llm.staging import (
    bounded_partition_share,
    shuffle_partitions,
    store,
    store_with_cleanup,
)
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import MaterializedTable
from hazardloom.plans.workers import ship_package

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
BLOCK_WORDS = 2048

_MIN_BLOCK_WORDS = 64
_ENTRIES_PER_TASK = 1 << 20
# A block holds the words of ``length`` or ``length + 1`` characters that match ``outside`` the span ``low`` to ``high``.
_BLOCK_KEYS = ["length", "low", "high", "outside"]


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Texts are never truncated, null texts produce no rows, and duplicate rows are processed separately.
    """
    require_columns(docs, "doc_id", "text")
    runs = docs.select(
        "doc_id",
        explode(
            regexp_extract_all(text_or_empty(), lit(f"{letter_pattern}+"), 0)
        ).alias("run"),
    )
    return runs.where(F.length("run") >= min_length).select(
        "doc_id", ascii_lower(col("run")).alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Aggregate occurrences into a ``word, n`` vocabulary, dropping short words, which often match by chance."""
    require_columns(occurrences, "word")
    word_counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return word_counts.where(col("n") >= min_count)


def _split_spans(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per non-empty half of its span."""
    midpoint_sql = "int((low + high) div 2)"
    halves_sql = f"inline(array(struct(low, {midpoint_sql} AS high), struct({midpoint_sql} AS low, high)))"
    spans = entries.selectExpr("word", "n", "length", halves_sql).where("low < high")
    return spans.withColumn(
        "outside", expr("xxhash64(left(word, low), right(word, length - high))")
    )


def _build_blocks(words: DataFrame, block_words: int) -> Iterator[DataFrame]:
    """Yield DataFrames of (word, block) entries. Single-position blocks are bounded only by the alphabet size."""
    lengths = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS length"
    )
    entries = _split_spans(lengths.selectExpr("*", "0 AS low", "length AS high"))
    is_oversized = f"count > {block_words}"
    while (
        oversized := store(
            entries.where("high - low > 1")
            .groupBy(_BLOCK_KEYS)
            .count()
            .where(is_oversized)
        )
    ).n_rows:
        with_counts = join_lookup(entries, oversized, _BLOCK_KEYS, "left")
        yield with_counts.where("count IS NULL").drop("count")
        entries = store(_split_spans(with_counts.where("count IS NOT NULL"))).frame
    yield entries


def _find_block_starts(entries: pa.Table) -> np.ndarray:
    keys = [entries[name].to_numpy() for name in _BLOCK_KEYS]
    return np.flatnonzero(
        np.append(True, np.logical_or.reduce([key[1:] != key[:-1] for key in keys]))
    )


def _rebatch_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted entries into tables of roughly one batch each, without splitting a block across tables."""
    carryover = []
    for batch in filter(len, batches):
        entries = pa.Table.from_batches([*carryover, batch])
        last_block_start = _find_block_starts(entries)[-1]
        carryover = entries[last_block_start:].to_batches()
        yield entries[:last_block_start]
    if carryover:
        yield pa.Table.from_batches(carryover)


def _search_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_block(batches):
        lengths, offsets, sizes = np.unique(
            table["length"].to_numpy(), return_index=True, return_counts=True
        )
        for length, offset, size in zip(lengths.tolist(), offsets, sizes, strict=True):
            yield _find_best_neighbours(table.slice(offset, size), length)


def _find_best_neighbours(entries: pa.Table, length: int) -> pa.RecordBatch:
    """Return the neighbour count and most frequent neighbour of each entry that has neighbours in its block."""
    words = entries["word"].combine_chunks()
    counts = entries["n"].to_numpy()
    starts = _find_block_starts(entries)
    sizes = np.diff(starts, append=len(entries))
    spans = (entries[name].to_numpy() for name in ("low", "high"))
    src, dst = PositionBitsets(words, length).neighbours(
        starts.repeat(sizes), (starts + sizes).repeat(sizes), *spans
    )
    order = np.lexsort((pc.rank(words).to_numpy()[dst], -counts[dst], src))
    matched_idx, offsets, n_neighbours = np.unique(
        src[order], return_index=True, return_counts=True
    )
    best_idx = dst[order[offsets]]
    columns = [
        words.take(matched_idx),
        n_neighbours,
        words.take(best_idx),
        counts[best_idx],
    ]
    return pa.record_batch(columns, ["word", "n_near", "near", "near_n"])


def _with_preferred_forms(
    words: MaterializedTable, min_ratio: int, block_words: int
) -> DataFrame:
    spark = words.frame.sparkSession
    n_entries = 4 * words.n_rows
    max_block_words = bounded_partition_share(
        spark, n_entries, _MIN_BLOCK_WORDS, block_words
    )
    entries = reduce(DataFrame.union, _build_blocks(words.frame, max_block_words))
    ship_package(spark)
    partitioned = entries.repartition(
        max(shuffle_partitions(spark), n_entries // _ENTRIES_PER_TASK), *_BLOCK_KEYS
    )
    neighbour_schema = "word string, n_near long, near string, near_n long"
    neighbours = partitioned.sortWithinPartitions(_BLOCK_KEYS).mapInArrow(
        _search_blocks, neighbour_schema
    )
    best_neighbour_sql = "min(if(near IS NULL, NULL, struct(-near_n AS rarity, near)))"
    aggregated = (
        words.frame.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            *aliased_exprs(
                n="max(n)", n_near="coalesce(sum(n_near), 0)", best=best_neighbour_sql
            )
        )
    )
    meets_ratio = f"-best.rarity div {min_ratio} >= n"
    form_cols = aliased_exprs(
        form=f"if({meets_ratio}, best.near, NULL)",
        form_n=f"if({meets_ratio}, -best.rarity, NULL)",
    )
    return aggregated.select("word", "n", "n_near", *form_cols)


def _with_root_forms(forms: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping over the forms that have a form of their own, halving each chain per round."""
    chained = forms.join(
        forms.selectExpr("form AS word").distinct(), "word", "left_semi"
    ).where("form IS NOT NULL")
    pointers = store(
        chained.selectExpr("word AS form", "form AS root"), n_moved="count(1)"
    )
    while pointers.measures["n_moved"]:
        current = pointers.frame.select("form", "root")
        next_hops = join_lookup(
            current, pointers.narrowed(current.toDF("root", "next")), ["root"], "left"
        )
        pointers = store(
            next_hops.selectExpr("form", "coalesce(next, root) AS root", "next"),
            n_moved="count(next)",
        )
    joined = join_lookup(forms, pointers, ["form"], "left")
    return joined.selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def group_variants(
    vocabulary: DataFrame, min_ratio: int = 10, *, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each word in a ``vocabulary`` of ``word`` and its count ``n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is
    its most frequent neighbour, with ties broken by code-point order, if that neighbour is at least ``min_ratio`` times
    as frequent; otherwise it is null. ``root`` is the end of the chain of forms, so it identifies the variant group.

    Words may have any length. Counts for duplicate words are summed, and rows with a null or empty word, or a count
    that is null or below 1, are dropped. Other columns are ignored, and empty input gives empty output.
    ``block_words`` limits the work per task and doesn't affect results.
    """
    require_columns(vocabulary, "word", "n")
    if min_ratio < 2 or block_words < 2:
        raise ValueError("The ratio and the words of a block must be at least 2.")
    valid_rows = vocabulary.select(
        *aliased_exprs(word="make_valid_utf8(word)", n="bigint(n)")
    ).where("word != '' AND n > 0")

    def build_groups() -> DataFrame:
        words = store(valid_rows.groupBy("word").agg(F.sum("n").alias("n")))
        return _with_root_forms(
            store(_with_preferred_forms(words, min_ratio, block_words)).frame
        )

    return store_with_cleanup(vocabulary.sparkSession, build_groups).frame
