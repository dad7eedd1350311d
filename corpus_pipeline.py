"""Pipeline from raw documents to packed training sequences, in five stages that each read a materialized table.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages but the last
preserve the input columns, including any extra ones. Every stage processes texts of any length without truncation and
returns an empty table for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazardloom.llm import recipe
from hazardloom.llm.exact_dedup import drop_copies
from hazardloom.llm.near_dedup import drop_near_duplicates
from hazardloom.llm.quality import drop_low_quality
from hazardloom.llm.staging import store_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive texts and those the quality model rejects. Duplicate rows get the same result."""
    return drop_low_quality(docs, recipe.fit_quality_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id. Null text is treated as empty."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle overlap). Blank texts never match."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target word share. Drop blank texts; upsampled rows keep their id."""
    return recipe.plan_standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks and their token ids into sequences. A null text yields only the end token."""
    return recipe.build_training_pieces(docs, with_ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store_with_cleanup(spark, partial(stage, spark, docs, sf_dir)).frame
    return docs
