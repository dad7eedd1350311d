"""Mix the sources of a corpus to target weights, with exact word counts.

Each source's documents are ordered by a seeded hash and sampled in that order, over multiple epochs if needed, until
the source's word budget is reached. Only ids and sizes are sorted; the text itself is not shuffled for this.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from hazardloom.errors import require_columns
from hazardloom.functions.sql import array_literal, aliased_exprs
from hazardloom.llm.columns import (
    NON_SPACE,
    SPACE,
    text_or_empty,
    row_struct,
    word_count,
)
from hazardloom.llm.staging import broadcast_if_small, shuffle_partitions, store
from hazardloom.plans import sizing
from hazardloom.plans.joins import null_safe_join
from hazardloom.plans.scratch import create_small_table

_KEY_BITS = 62
_FAN_OUT = 64


def _random_sort_key(seed: int) -> Column:
    """Return a pseudorandom key derived from the seed and row, so it is stable across reruns and task retries."""
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - _KEY_BITS
    ).alias("key")


def _truncate_words(text: Column, n_words: Column) -> Column:
    return array_join(
        F.slice(split(text, f"(?<={NON_SPACE})(?={SPACE})"), 1, n_words.cast("int")), ""
    )


@dataclass(frozen=True)
class MixPlan:
    """The number of words to sample from each document. Created by ``plan_mix``."""

    _docs: DataFrame
    _placed: DataFrame
    _seed: int

    def amounts(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and its total words ``taken``."""
        words_taken = col("epochs") * col("size") + col("extra")
        return self._placed.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with the input schema and one row for each time a document is sampled.

        The document that exhausts a budget is truncated after its last sampled word, and its ``n_chars`` is updated
        if that column exists. Duplicate rows at the cutoff consume the remaining budget one after another. Documents
        with no words are dropped.
        """
        key_aggs = aliased_exprs(
            epochs="max(epochs)",
            n_rows="count(1)",
            extra="sum(extra)",
            size="max(size)",
        )
        cutoff_aggs = aliased_exprs(
            epochs="max(epochs)",
            last="max(if(extra > 0, struct(key, n_rows, extra, size), NULL))",
        )
        by_source = (
            self._placed.groupBy("source", "key").agg(*key_aggs).groupBy("source")
        )
        cutoffs = store(by_source.agg(*cutoff_aggs), n_ties="count_if(last.n_rows > 1)")
        non_blank_docs = self._docs.where(text_or_empty().rlike(NON_SPACE))
        keyed = non_blank_docs.select(
            row_struct(), col("source").cast("string"), _random_sort_key(self._seed)
        )
        rows = null_safe_join(
            keyed, broadcast_if_small(cutoffs), ["source"]
        ).withColumn("n_left", col("last.extra"))
        rows = (
            _allocate_budget_across_ties(rows) if cutoffs.measures["n_ties"] else rows
        )
        n_copies = expr(
            "epochs + if(key < last.key OR key = last.key AND n_left > 0, 1, 0)"
        )
        copies = rows.where(n_copies > 0).withColumn(
            "copy", explode(sequence(lit(1), n_copies))
        )

        is_truncated = expr("copy > epochs AND key = last.key AND n_left < last.size")
        truncated_text = _truncate_words(text_or_empty("row.text"), col("n_left"))
        row = col("row").withField(
            "text", when(is_truncated, truncated_text).otherwise(col("row.text"))
        )
        if "n_chars" in self._docs.columns:
            n_chars = length(truncated_text).cast(self._docs.schema["n_chars"].dataType)
            row = row.withField(
                "n_chars", when(is_truncated, n_chars).otherwise(col("row.n_chars"))
            )
        return copies.select(row.alias("row")).select("row.*")


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling through ``pattern`` over the sources in code point order, nulls last."""
    sort_order = col("source").asc_nulls_last()
    sources = store(docs.select(col("source").cast("string")).distinct()).frame
    partitioned = store(
        sources.repartitionByRange(sort_order).withColumn("part", spark_partition_id())
    ).frame
    counts = dict(partitioned.groupBy("part").count().collect())
    partition_offsets = accumulate(
        (counts.get(part, 0) for part in range(max(counts, default=0))), initial=0
    )
    local_rank = row_number().over(Window.partitionBy("part").orderBy(sort_order)) - 1
    rank = expr(array_literal(partition_offsets, "bigint"))[col("part")] + local_rank
    return partitioned.select(
        "source", expr(array_literal(pattern))[rank % len(pattern)].alias("weight")
    )


def _solve_words_per_weight(sources: DataFrame, total_budget: float) -> float:
    """Return the words per unit of weight after redistributing the excess of sources that reach their ``cap``."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > col("cap")
        aggs = (
            count_if(is_capped),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*aggs).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (total_budget - (capped_words or 0.0)) / uncapped_weight
        prev_n_capped = n_capped


def _with_cumulative_size(
    rows: DataFrame, order_cols: Sequence[str], n_ranges: int
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` per source, ordered by ``range`` and then ``order_cols``.

    Range totals are summed recursively in the same way, so no window partition is larger than one range.
    """
    range_window = (
        Window.partitionBy("source", "range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = rows.withColumn(
        "before", F.sum("size").over(range_window) - col("size")
    )
    if n_ranges <= 1:
        return local_sums
    range_totals = store(
        rows.groupBy("source", col("range").alias("part")).agg(
            F.sum("size").alias("size")
        )
    ).frame
    parent_ranges = range_totals.withColumn("range", expr(f"part div {_FAN_OUT}"))
    cumulative_totals = _with_cumulative_size(
        parent_ranges, ["part"], math.ceil(n_ranges / _FAN_OUT)
    )
    offsets = store(
        cumulative_totals.selectExpr("source", "part AS range", "before AS offset")
    )
    joined = null_safe_join(
        local_sums, broadcast_if_small(offsets), ["source", "range"]
    )
    return joined.withColumn("before", col("before") + col("offset")).drop("offset")


def _allocate_budget_across_ties(rows: DataFrame) -> DataFrame:
    """For duplicate rows at a budget cutoff, reduce ``n_left`` by the size of the preceding duplicates."""
    is_tied = expr("key <=> last.key")
    position_cols = aliased_exprs(
        size="last.size",
        range="spark_partition_id()",
        place="monotonically_increasing_id()",
    )
    tied = store(
        rows.where(is_tied).select("*", *position_cols), n_ranges="max(range) + 1"
    )
    cumulative = _with_cumulative_size(tied.frame, ["place"], tied.measures["n_ranges"])
    return rows.where(~is_tied).union(
        cumulative.withColumn("n_left", expr("n_left - before")).select(rows.columns)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    total_words: int | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``total_words`` (default: the word count of ``docs``) across sources in proportion to ``weights``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources
    by weight. Each source contributes its target rounded to a whole word. A null source is treated like any other,
    and a source without a positive weight contributes nothing. Null text counts as zero words, and long text is
    counted in full. Duplicate rows count separately, other columns are ignored, and empty input yields an empty mix.
    """
    require_columns(docs, "doc_id", "text", "source")
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        weights = create_small_table(
            spark, weights.items(), "source string, weight double"
        )
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = store(
        docs.select(
            "doc_id", col("source").cast("string"), size, _random_sort_key(seed)
        ),
        words="sum(size)",
    )

    # Split each source into key ranges according to its row count, so a large source is sorted by many tasks.
    rows_per_range = min(
        doc_sizes.n_rows // (4 * shuffle_partitions(spark)) + 1,
        sizing.limit(spark, sizing.MAX_SLICE_ROWS),
    )
    n_ranges = ceil(count("*") / rows_per_range).alias("n_ranges")
    source_sizes = doc_sizes.frame.groupBy("source").agg(
        F.sum("size").alias("source_size"), n_ranges
    )
    weighted = null_safe_join(
        source_sizes,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    bounds = {
        "weight": greatest("weight", lit(0.0)),
        "cap": col("source_size") * float(max_epochs),
    }
    sources = store(
        weighted.withColumns(bounds), most_ranges="coalesce(max(n_ranges), 1)"
    )

    words_per_weight = _solve_words_per_weight(
        sources.frame,
        (doc_sizes.measures["words"] or 0) if total_words is None else total_words,
    )
    rows = null_safe_join(
        doc_sizes.frame, broadcast_if_small(sources), ["source"]
    ).select(
        "*",
        expr(f"key div ({1 << _KEY_BITS} div n_ranges + 1) AS range"),
        least(col("weight") * words_per_weight, "cap").alias("target"),
    )
    cumulative = _with_cumulative_size(
        rows, ["key", "doc_id"], sources.measures["most_ranges"]
    )
    allocations = cumulative.withColumn(
        "budget", expr("least(bigint(round(target)), floor(cap))")
    ).selectExpr(
        "*",
        "budget div greatest(source_size, 1) AS epochs",
        "least(greatest(budget % greatest(source_size, 1) - before, 0), size) AS extra",
    )
    return MixPlan(docs, allocations, seed)
