"""Predefined reports over a directory of the Parquet tables ``documents``, ``labels``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from hazardloom.llm import recipe
from hazardloom.llm.columns import text_or_empty
from hazardloom.llm.decontamination import find_contamination
from hazardloom.llm.exact_dedup import mark_copies
from hazardloom.llm.html_extraction import extract_main_text
from hazardloom.llm.lexical_search import SketchIndex
from hazardloom.llm.near_dedup import SimilaritySettings, near_duplicate_components
from hazardloom.llm.pii import PATTERN_KINDS, find_personal_data
from hazardloom.llm.quality import evaluate_quality
from hazardloom.llm.recipe import read_corpus_table
from hazardloom.llm.suffix_dedup import remove_repeats
from hazardloom.llm.tokens import count_tokens, tokenizer_file
from hazardloom.llm.url_filters import UrlRule, classify_urls, label_by_content

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    return recipe.plan_standard_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).amounts()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to the documents labelled as good, and filter decision."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(docs, recipe.fit_quality_model(docs, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash of the validated pattern matches, plus all spans and their count."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_spans = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return pii_spans.selectExpr(
        "*", "filter(spans, span -> span.is_pattern) AS matches"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(matches, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans_sql('matches')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans)) AS n_spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a 0.85 similarity threshold on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_components(
        docs, SimilaritySettings(shingle_words=4, threshold=0.85)
    ).drop("set_id")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(recipe.TOKENIZER_FILE),
    )
    return counts.withColumn("over_limit", col("n_tokens") > 2048)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the copy to keep, and the SHA-256 of its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mark_copies(
        docs.withColumn("text_sha256", sha2(text_or_empty(), 256)),
        carry=["text_sha256"],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte passages, with a hash of the remainder.

    Quoted paragraphs are often shorter than that, so 200-byte duplicates are reported but not removed:
    ``n_noticed`` counts their bytes, and ``n_passages`` counts their maximal spans of more than 50 words.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeats(docs, window=400, notice_window=200).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(noticed, 0L, (total, span) -> total + span.stop - span.start) AS n_noticed",
        "bigint(size(filter(noticed, span -> span.n_words > 50))) AS n_passages",
        "n_passages > 0 AS has_repeated_passage",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to fetch each page's URL by rule, falling back to the junk content under its URL template."""
    return classify_urls(
        label_by_content(read_corpus_table(spark, data_dir, "pages")), URL_RULES
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return recipe.build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), with_ids=False
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 10-grams, and hash the matching item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return SketchIndex.build(docs).search(items, top=10)
