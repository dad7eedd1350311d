"""Detect benchmark contamination in training documents by phrase search over a positional index, in pure Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    transform,
)

from hazardloom.errors import require_columns
from hazardloom.functions.sql import aliased_exprs
from hazardloom.llm.columns import bind_once, text_or_empty
from hazardloom.llm.positional_index import PositionalIndex, tokenize_for_index
from hazardloom.llm.staging import broadcast_if_small, store, store_with_cleanup
from hazardloom.plans.joins import join_lookup, null_safe_join


def build_item_ngrams(items: DataFrame, window: int) -> DataFrame:
    """Return ``item_id, words`` for each distinct ``window``-word n-gram. A shorter, non-empty item yields one n-gram."""
    require_columns(items, "item_id", "text")

    def to_ngrams(words):
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window))

    ngrams = items.select(
        "item_id",
        explode(bind_once(tokenize_for_index(text_or_empty()), to_ngrams)).alias(
            "words"
        ),
    )
    return ngrams.where("size(words) > 0").distinct()


def _merge_passages(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into maximal ``passages``.

    Starts and stops are sorted independently, so there is a gap wherever a start exceeds the previous stop.
    """
    spans_by_doc = matches.groupBy("doc_no").agg(
        *aliased_exprs(spans="collect_set(struct(start, stop))")
    )
    endpoints = spans_by_doc.selectExpr(
        "doc_no", "sort_array(spans.start) AS opens", "sort_array(spans.stop) AS closes"
    )
    start, stop = aliased_exprs(
        start="filter(opens, (at, i) -> i = 0 OR at > closes[i - 1])",
        stop="filter(closes, (at, i) -> i = size(opens) - 1 OR opens[i + 1] > at)",
    )
    return endpoints.select("doc_no", arrays_zip(start, stop).alias("passages"))


def _build_contamination_report(
    index: PositionalIndex, ngrams: DataFrame, slop: int
) -> DataFrame:
    phrases = store(
        ngrams.select("words")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    phrase_items = store(join_lookup(ngrams, phrases, ["words"]).drop("words"))
    matches = store(index.find(phrases.frame, slop).drop("doc_id")).frame
    matched_items = join_lookup(
        matches.select("doc_no", "phrase_id").distinct(), phrase_items, ["phrase_id"]
    )
    # Wrap item_id in a struct so that collect_set keeps null IDs.
    items_by_doc = matched_items.groupBy("doc_no").agg(
        *aliased_exprs(item_ids="sort_array(collect_set(struct(item_id)).item_id)")
    )
    joined = index.documents().join(
        broadcast_if_small(
            store(_merge_passages(matches).join(items_by_doc, "doc_no"))
        ),
        "doc_no",
        "left",
    )
    passages, item_ids = (
        coalesce(name, array()).alias(name) for name in ("passages", "item_ids")
    )
    n_hit = "coalesce(aggregate(passages, 0L, (total, span) -> total + span.stop - span.start), 0)"
    return joined.select(
        "doc_id", "n_words", *aliased_exprs(n_hit=n_hit), passages, item_ids
    )


def find_contamination(
    docs: DataFrame | PositionalIndex, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Find where each document contains ``window`` consecutive words of a benchmark item, or all of a shorter item.

    ``docs`` may be a prebuilt index. ``slop`` is the number of extra words allowed within a matched n-gram.

    Returns one row per row of ``docs``, including duplicates and null IDs, with ``doc_id, n_words, n_hit``, the maximal
    ``passages`` of matched words as ``start`` and ``stop``, and the sorted ``item_ids`` that matched. Texts are never
    truncated, and null or empty texts have no words. Rows of ``items`` that share an ID (including null) count as one
    item, but n-grams never span rows. Other columns are ignored. Empty ``items`` produces no matches, and empty
    ``docs`` produces no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def build_report() -> DataFrame:
        ngrams = store(build_item_ngrams(items, window)).frame
        terms = ngrams.select(explode("words").alias("term"))
        return _build_contamination_report(
            PositionalIndex.build(docs, terms) if isinstance(docs, DataFrame) else docs,
            ngrams,
            slop,
        )

    return store_with_cleanup(items.sparkSession, build_report).frame


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop all rows of ``docs`` whose ID (including null) ``find_contamination`` flags. Other rows are unchanged."""
    contaminated_ids = (
        find_contamination(docs, items, window, slop)
        .where("n_hit > 0")
        .select("doc_id")
        .distinct()
    )
    return null_safe_join(
        docs, broadcast_if_small(store(contaminated_ids)), ["doc_id"], "left_anti"
    )
