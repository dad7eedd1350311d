"""Corpus table schemas and the settings shared by the reports and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hazardloom.llm.mixing import MixPlan, assign_round_robin_weights, plan_mix
from hazardloom.llm.packing import pack_pieces
from hazardloom.llm.quality import NgramRatios, fit_ngram_ratios
from hazardloom.llm.tokens import tokenize_into_pieces, tokenizer_file
from hazardloom.sources.tables import read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def fit_quality_model(docs: DataFrame, data_dir: str) -> NgramRatios:
    """Fit the quality model, using documents labelled as good and not labelled as toxic as the reference set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_ngram_ratios(
        docs, labels.where("quality = 1 AND toxic IS DISTINCT FROM 1")
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a data mix whose word budget equals the word count of the corpus."""
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )


def build_training_pieces(docs: DataFrame, *, with_ids: bool) -> DataFrame:
    """Tokenize and pack ``docs``. Each piece includes a CRC-32 of its token ids so a data loader can verify it."""
    pieces = tokenize_into_pieces(
        docs,
        tokenizer_file(TOKENIZER_FILE),
        max_length=SEQUENCE_LENGTH,
        end_id=EOS_TOKEN_ID,
    )
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_cols = ["ids"] if with_ids else []
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).select(
        *metadata_cols, *token_cols
    )
    return pack_pieces(checksummed, SEQUENCE_LENGTH).select(
        *metadata_cols, "sequence_id", "offset", *token_cols
    )
