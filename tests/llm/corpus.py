"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazardloom.llm.filler import random_sentence
from hazardloom.plans import sizing
from hazardloom.plans.scratch import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  two",
    "naïve café\u00a0東京 🙂 x\x0by\x1cz\x00",
    "a\na\n\n \n \na",
    "x" * 5000,
]
# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "size",
    "kept",
    "score",
    "counts",
    "bucket",
    "count",
    "offset",
    "spans",
    "set_id",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        random_sentence(rng, min(10, n_words - offset))
        for offset in range(0, n_words, 10)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows, with extra columns to expose name collisions."""
    return (
        create_small_table(spark, rows, schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("extra")))
    )


def session_without_broadcast_joins(spark: SparkSession) -> SparkSession:
    """Return a session that shuffles both sides of every join, as it would for a large corpus."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(sizing.MAX_BROADCAST_BYTES, "-1")
    return session


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
