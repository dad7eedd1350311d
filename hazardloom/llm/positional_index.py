"""A positional inverted index in Spark SQL, for exact phrase and proximity search.

A phrase matches where its words' posting lists intersect after each word's offset is subtracted from its positions.
The lists of a phrase's two rarest words are intersected first, and the others are checked only in the remaining
documents. Phrases with the same rarest word share its list, so a posting is replicated once per distance rather than
once per phrase. Lists are joined on document and position, so neither frequent words nor heavily duplicated passages
skew the join key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
)

from hazardloom.errors import require_columns
from hazardloom.functions.sql import aliased_exprs
from hazardloom.llm.columns import ascii_lower, text_or_empty
from hazardloom.llm.staging import is_small, store
from hazardloom.plans.id_sets import IdSet
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import MaterializedTable

# All ASCII characters except digits and lowercase letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sentinel appended to every document. It is never a real word, so its postings list all documents and their lengths.
_END_TOKEN = ""
# Greedily match each word at its earliest position after the previous one. ``shift`` counts the words skipped so far.
_OFFSET_SCAN_SQL = """aggregate(sort_array(collect_list(struct(offset, shift))), named_struct('offset', -1, 'shift', 0),
                     (last, hit) -> if(hit.offset = last.offset + 1 AND hit.shift >= last.shift, hit, last))"""


def tokenize_for_index(text: Column) -> Column:
    """Split text into runs of digits, ASCII letters and non-ASCII characters, lowercasing only A-Z."""
    return array_remove(split(ascii_lower(text), _SEPARATOR_PATTERN), "")


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index backed by ``postings``, with columns ``term, doc_no, doc_id, position``.

    To reuse the index, save ``postings`` and pass it back to the constructor. ``doc_no`` is a surrogate key that
    identifies each indexed row regardless of its ``doc_id``. Positions are zero-based word offsets.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, terms: DataFrame | None = None) -> PositionalIndex:
        """Index full texts of any length without shuffling them. Null text has no words; other columns are ignored.

        If ``terms`` is given, its ``term`` column must contain every term that will be queried, because postings for
        other terms may be omitted.
        """
        require_columns(docs, "doc_id", "text")
        tokens = concat(tokenize_for_index(text_or_empty()), array(lit(_END_TOKEN)))
        numbered_docs = docs.select(
            "doc_id", "text", monotonically_increasing_id().alias("doc_no")
        )
        postings = numbered_docs.select(
            "doc_no", "doc_id", posexplode(tokens).alias("position", "term")
        )
        if terms is not None:
            end_token_df = docs.sparkSession.range(1, numPartitions=1).select(
                lit(_END_TOKEN)
            )
            postings = _filter_postings(
                postings, store(terms.select("term").union(end_token_df).distinct())
            )
        return cls(store(postings.select("term", "doc_no", "doc_id", "position")).frame)

    def documents(self) -> DataFrame:
        """Return ``doc_no, doc_id, n_words`` for each indexed row."""
        end_postings = self.postings.where(col("term") == _END_TOKEN)
        return end_postings.selectExpr(
            "doc_no", "doc_id", "bigint(position) AS n_words"
        )

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id, doc_no, doc_id, start, stop`` for each phrase match, including overlapping matches.

        ``phrases`` must have a unique, non-null ``phrase_id`` and a ``words`` array; an empty phrase never matches.
        The words must appear in order, with at most ``slop`` other words between them in total. Only the shortest
        match is returned for each ``start``, and ``stop`` is exclusive.
        """
        require_columns(phrases, "phrase_id", "words")
        if slop < 0:
            raise ValueError("slop must not be negative.")
        phrase_terms = store(
            phrases.selectExpr(
                "phrase_id",
                "size(words) AS length",
                "posexplode(words) AS (offset, term)",
            )
        )
        candidates = store(self._rarest_pairs(self._probes(phrase_terms, slop), slop))
        shift_expr = f"explode(sequence(0, if(offset = 0, 0, {slop}))) AS shift"
        candidate_terms = join_lookup(
            candidates.frame, phrase_terms, ["phrase_id"]
        ).selectExpr("*", shift_expr)
        expected_postings = candidate_terms.withColumn(
            "position", expr("start + offset + shift")
        )
        candidate_postings = IdSet.of(candidates.frame, "doc_no").thin_out(
            self.postings, "doc_no"
        )
        hits = expected_postings.join(
            candidate_postings.hint("merge"), ["doc_no", "position", "term"]
        )
        prefix_matches = hits.groupBy(
            "phrase_id", "length", "doc_no", "doc_id", "start"
        ).agg(*aliased_exprs(reached=_OFFSET_SCAN_SQL))
        full_matches = prefix_matches.where("reached.offset = length - 1")
        return full_matches.selectExpr(
            "phrase_id",
            "doc_no",
            "doc_id",
            "start",
            "start + length + reached.shift AS stop",
        )

    def _probes(self, phrase_terms: MaterializedTable, slop: int) -> MaterializedTable:
        """Return each phrase's rarest ``term``, its ``offset`` and the next rarest ``partner``, one row per ``gap``.

        A single-word phrase uses that word as its partner. A phrase with a word missing from the index gets no probe.
        """
        term_postings = _filter_postings(
            self.postings, store(phrase_terms.frame.select("term").distinct())
        )
        terms_with_counts = join_lookup(
            phrase_terms.frame, store(term_postings.groupBy("term").count()), ["term"]
        )
        terms_by_frequency = terms_with_counts.groupBy("phrase_id", "length").agg(
            *aliased_exprs(
                rarest="sort_array(collect_list(struct(count, offset, term)))"
            )
        )
        pairs = terms_by_frequency.where("size(rarest) = length").selectExpr(
            "phrase_id",
            "rarest[0] AS one",
            "rarest[least(1, length - 1)] AS two",
            "two.offset - one.offset AS least_gap",
        )
        gap_expr = f"explode(sequence(least_gap, least_gap + int(sign(least_gap)) * {slop})) AS gap"
        return store(
            pairs.selectExpr(
                "phrase_id", "one.term", "one.offset", "two.term AS partner", gap_expr
            )
        )

    def _rarest_pairs(self, probes: MaterializedTable, slop: int) -> DataFrame:
        """Return candidate ``phrase_id, doc_no, start`` rows based on the positions of each phrase's two rarest words."""
        postings = self.postings.drop("doc_id")
        anchors = join_lookup(
            postings, store(probes.frame.select("term", "gap").distinct()), ["term"]
        )
        partners = _filter_postings(
            postings, store(probes.frame.selectExpr("partner AS term").distinct())
        )
        shifted_anchors = anchors.withColumn("position", expr("position + gap"))
        matched_pairs = shifted_anchors.join(
            partners.withColumnRenamed("term", "partner").hint("merge"),
            ["doc_no", "position"],
        )
        start_expr = f"explode(sequence(position - gap - offset - {slop}, position - gap - offset)) AS start"
        candidates = join_lookup(
            matched_pairs, probes, ["term", "partner", "gap"]
        ).selectExpr("phrase_id", "doc_no", start_expr)
        return candidates.where("start >= 0").distinct()


def _filter_postings(postings: DataFrame, terms: MaterializedTable) -> DataFrame:
    """Filter postings to ``terms`` if it is small enough to broadcast; otherwise leave filtering to downstream joins."""
    return (
        postings.join(broadcast(terms.frame), "term", "left_semi")
        if is_small(terms)
        else postings
    )
