"""Skew-tolerant joins against lookup tables with one row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, lit, struct, to_json

from hazardloom.functions.sql import quoted, quote_identifiers
from hazardloom.plans import sizing
from hazardloom.plans.scratch import MaterializedTable, materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Add the columns of ``lookup`` to ``df`` with a null-safe inner or left join on ``keys``.

    The lookup table is materialized to measure its size. It is broadcast if small; otherwise a shuffle join is
    used, with hot keys salted. Without join keys, the single lookup row is added as literal columns.
    """
    if not keys:
        return _join_constants(
            df, lookup.frame if isinstance(lookup, MaterializedTable) else lookup, how
        )
    materialized = (
        lookup if isinstance(lookup, MaterializedTable) else materialize(lookup)
    )
    if materialized.n_bytes <= sizing.limit(
        df.sparkSession, sizing.MAX_BROADCAST_BYTES
    ):
        return null_safe_join(df, broadcast(materialized.frame), keys, how)
    return _salted_join(df, materialized.frame, keys, how)


def _join_constants(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    json_row = lookup_df.select(to_json(struct("*"))).first()
    constants = from_json(lit(json_row[0] if json_row else "{}"), lookup_df.schema)
    joined_df = df.withColumns({name: constants[name] for name in lookup_df.columns})
    return joined_df if json_row or how == "left" else joined_df.limit(0)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = expr(f"xxhash64({quote_identifiers(keys)})")
    key_counts = df.groupBy(key_hash.alias("_key")).count()
    key_stats = materialize(
        key_counts, total="coalesce(sum(count), 0)", largest="coalesce(max(count), 0)"
    )
    rows_per_task = sizing.slice_rows(df.sparkSession, key_stats.measures["total"])
    if key_stats.measures["largest"] <= rows_per_task:
        return null_safe_join(df, lookup_df, keys, how)
    # Safe to broadcast: each hot key has more than one slice's worth of rows, so there are at most MAX_SLICES of them.
    hot_keys = broadcast(
        key_stats.frame.where(f"count > {rows_per_task}").selectExpr(
            "_key", f"ceil(count / {rows_per_task}) AS _ways"
        )
    )

    def with_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = (
            input_df.withColumn("_key", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna({"_ways": 1})
        )
        return joined_df.withColumn("_salt", expr(salt_sql)).drop("_key", "_ways")

    # Salting by input partition also spreads duplicate rows, and is deterministic across task retries.
    salted_df = with_salt(df, "spark_partition_id() % _ways")
    replicated_lookup_df = with_salt(lookup_df, "explode(sequence(0, _ways - 1))")
    return null_safe_join(salted_df, replicated_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )
