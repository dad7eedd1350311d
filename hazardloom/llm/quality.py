"""Quality filtering with heuristic rules and an n-gram likelihood ratio between trusted text and the raw corpus.

The score follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023), but is normalised
by text length and compared with a threshold instead of used for sampling, so filtering is deterministic. It runs
entirely in Spark SQL in three passes: deduplicate token sequences, count their n-grams in a fixed number of hash
buckets, and score each document without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    ln,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hazardloom.errors import require_columns
from hazardloom.functions.sql import array_literal, aliased_exprs
from hazardloom.llm.columns import (
    NON_SPACE,
    bind_once,
    text_or_empty,
    row_struct,
    words,
)
from hazardloom.llm.staging import broadcast_if_small, store
from hazardloom.plans.id_sets import IdSet
from hazardloom.plans.joins import null_safe_join

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Punctuation runs count as tokens because they make up most low-quality text.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
# Log ratios are stored as fixed-point integers (millionths) so that their sums are exact.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``min_score`` is in nats per n-gram; a text equally likely in both corpora scores 0."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.25


@dataclass(frozen=True)
class NgramRatios:
    """Log ratios of relative frequency in trusted text to that in all text, per hash bucket of unigrams and bigrams."""

    log_ratios: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's n-grams, or 0 if it has none."""
        lookup_table = expr(array_literal(self.log_ratios, "bigint"))

        def get_log_ratio(*tokens: Column) -> Column:
            return lookup_table[_hash_bucket(len(self.log_ratios), *tokens)]

        def compute_mean(tokens: Column) -> Column:
            def accumulate(acc: Column, idx: Column) -> Column:
                return (
                    acc
                    + get_log_ratio(tokens[idx])
                    + get_log_ratio(tokens[idx - 1], tokens[idx])
                )

            n_tokens = size(tokens)
            total = aggregate(
                _index_range(lit(1), n_tokens), get_log_ratio(tokens[0]), accumulate
            )
            return when(
                n_tokens > 0, total / (2.0 * n_tokens - 1) / _FIXED_POINT_SCALE
            ).otherwise(0.0)

        return bind_once(_tokenize(text), compute_mean)


def _index_range(start: Column, stop: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)


def _hash_bucket(n_buckets: int, *tokens: Column) -> Column:
    return pmod(F.hash(*tokens), lit(n_buckets))


def _count_ngrams(n_buckets: int, texts: DataFrame) -> DataFrame:
    """Count the n-grams in ``text, is_trusted`` rows per hash bucket, returning ``bucket, raw, trusted``."""
    tokens = texts.select("is_trusted", _tokenize(col("text")).alias("tokens"))
    pairs = tokens.selectExpr(
        "is_trusted",
        "inline(arrays_zip(tokens, slice(tokens, 2, size(tokens)))) AS (one, two)",
    )
    token, next_token = col("one"), col("two")
    buckets = array(
        _hash_bucket(n_buckets, token),
        when(next_token.isNotNull(), _hash_bucket(n_buckets, token, next_token)),
    )
    ngrams = pairs.select("is_trusted", explode(buckets).alias("bucket")).dropna(
        subset="bucket"
    )
    return ngrams.groupBy("bucket").agg(
        *aliased_exprs(raw="count(1)", trusted="count_if(is_trusted)")
    )


def _count_deduplicated(
    docs: DataFrame,
    trusted_flags: DataFrame,
    count_fn: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Deduplicate ``docs`` by token sequence and return ``count_fn`` applied to disjoint subsets of the result.

    A sequence is trusted if any of its rows is. Rows with a unique integer id are selected by id during the scan, so
    only the remaining rows are shuffled for deduplication.
    """
    texts = docs.select(
        "doc_id",
        col("doc_id").try_cast("long").alias("number"),
        text_or_empty().alias("text"),
    )
    sequence_hash = xxhash64(_tokenize(col("text")))
    doc_hashes = store(
        texts.select("doc_id", "number", sequence_hash.alias("sequence"))
    ).frame.join(trusted_flags, "doc_id", "left")
    canonical_ids = doc_hashes.groupBy("sequence").agg(
        *aliased_exprs(number="min(number)", is_trusted="count(is_trusted) > 0")
    )
    ambiguous_ids = store(
        doc_hashes.groupBy("number")
        .count()
        .where("count > 1 OR number IS NULL")
        .select("number")
    )
    partial_counts = []
    if ambiguous_ids.n_rows:
        ambiguous_hashes = store(
            null_safe_join(
                canonical_ids,
                broadcast_if_small(ambiguous_ids),
                ["number"],
                "left_semi",
            ).drop("number")
        )
        ambiguous_rows = null_safe_join(
            texts, broadcast_if_small(ambiguous_ids), ["number"], "left_semi"
        ).withColumn("sequence", sequence_hash)
        partial_counts.append(
            count_fn(
                ambiguous_rows.dropDuplicates(["sequence"]).join(
                    broadcast_if_small(ambiguous_hashes), "sequence"
                )
            )
        )
        canonical_ids = null_safe_join(
            canonical_ids, broadcast_if_small(ambiguous_ids), ["number"], "left_anti"
        )
    return partial_counts + IdSet.of(canonical_ids, "number", ["is_trusted"]).summarize(
        texts, "number", count_fn
    )


def fit_ngram_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    n_buckets: int = 10_000,
    smoothing: float = 10.0,
    max_trusted: int = 500_000,
) -> NgramRatios:
    """Fit log ratios from the n-gram counts of all ``docs`` and of those whose ``doc_id`` is in ``trusted``.

    At most ``max_trusted`` trusted ids are sampled by hash, which bounds the broadcast size. Both distributions get
    the same proportion of uniform smoothing, equivalent to ``smoothing`` trusted n-grams per bucket. Scores therefore
    shrink towards 0 with fewer trusted texts, and with none only the heuristic rules reject documents. Texts are
    deduplicated by token sequence so that a heavily duplicated text does not lower the scores of its own n-grams.
    """
    require_columns(docs, "doc_id", "text")
    trusted_ids = (
        trusted.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    trusted_flags = broadcast(
        store(trusted_ids.withColumn("is_trusted", lit(True))).frame
    )
    partial_counts = reduce(
        DataFrame.union,
        _count_deduplicated(docs, trusted_flags, partial(_count_ngrams, n_buckets)),
    )
    bucket_totals = partial_counts.groupBy("bucket").agg(
        *aliased_exprs(raw="sum(raw)", trusted="sum(trusted)")
    )
    counts = store(bucket_totals, trusted_share="try_divide(sum(trusted), sum(raw))")

    expected = col("raw") * (counts.measures["trusted_share"] or 0.0)
    log_ratio = F.round(
        _FIXED_POINT_SCALE * ln((col("trusted") + smoothing) / (expected + smoothing))
    ).cast("long")
    ratio_by_bucket = dict(counts.frame.select("bucket", log_ratio).collect())
    return NgramRatios(
        tuple(ratio_by_bucket.get(bucket, 0) for bucket in range(n_buckets))
    )


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The items' natural sort order must be by that key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, idx - 1)), key(get(sorted_items, idx + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), keep_duplicates)


def _count_repeated_trigram_words(all_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is first packed into a long for sorting, with its hash in the high bits and its position in the low
    bits. Only trigrams that share a hash are then compared as strings.
    """

    def get_trigram(idx: Column) -> list[Column]:
        return [all_words[idx], all_words[idx + 1], all_words[idx + 2]]

    def unpack_trigram(packed: Column) -> Column:
        idx = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(concat_ws(" ", *get_trigram(idx)).alias("text"), idx.alias("at"))

    starts = _index_range(lit(0), size(all_words) - 2)
    packed_trigrams = transform(
        starts, lambda idx: shiftleft(F.hash(*get_trigram(idx)).cast("long"), 32) + idx
    )
    candidates = _filter_duplicate_keys(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )
    covered_positions = flatten(
        transform(repeated["at"], lambda idx: array(idx, idx + 1, idx + 2))
    )
    return size(array_distinct(covered_positions))


def measure_text(text: Column) -> Column:
    """Return a struct of the counts documented in ``evaluate_quality``."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE))

    def compute_counts(all_words: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines,
                lambda all_lines: size(all_lines) - size(array_distinct(all_lines)),
            ),
            "n_repeat_words": _count_repeated_trigram_words(all_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(words(text), compute_counts)


def _with_quality_columns(
    docs: DataFrame, passthrough_col: Column, model: NgramRatios, rules: QualityRules
) -> DataFrame:
    require_columns(docs, "text")
    text = text_or_empty()
    metrics = struct(
        measure_text(text).alias("counts"), model.score(text).alias("score")
    )
    # Use a generator to evaluate the metrics once. With a projection, filter pushdown would duplicate the expressions.
    metrics_df = docs.select(passthrough_col, inline(array(metrics)))
    flat_df = metrics_df.select(metrics_df.columns[0], "counts.*", "score")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    fails_rules = (col("n_words") < rules.min_words) | is_repetitive
    is_kept = ~fails_rules & (col("score") >= rules.min_score)
    return flat_df.select(
        *flat_df.columns[:-1],
        fails_rules.alias("base_failed"),
        is_kept.alias("kept"),
        "score",
    )


def evaluate_quality(
    docs: DataFrame, model: NgramRatios, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id`` and quality metrics for each row of ``docs``, including duplicates. Other columns are dropped.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` counts the characters ``#*$%&|<>``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered
    by a repeated trigram. ``base_failed`` flags text that is too short or too repetitive, including null or empty
    text. ``kept`` flags the remaining rows whose ``score`` is at or above the threshold. Texts are never truncated,
    and an empty input returns an empty DataFrame.
    """
    return _with_quality_columns(docs, col("doc_id"), model, rules)


def drop_low_quality(
    docs: DataFrame, model: NgramRatios, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` flags as ``kept``, with all columns unchanged. No text is shuffled."""
    return (
        _with_quality_columns(docs, row_struct(), model, rules)
        .where("kept")
        .select("row.*")
    )
