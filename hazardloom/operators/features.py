"""Feature vector assembly, missing-value imputation and standardization."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BooleanType, NumericType, StringType

from hazardloom.errors import DataValidationError, require_columns
from hazardloom.functions.numbers import finite_or_null_sql
from hazardloom.functions.sql import (
    array_literal,
    aliased_exprs,
    quoted,
    string_array_literal,
)
from hazardloom.plans import sizing
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.quantiles import quantiles
from hazardloom.plans.scratch import materialize, create_small_table
from hazardloom.sources.tables import deduplicate_column_names

ID_COLUMNS = (
    "sample",
    "sample_barcode",
    "patient",
    "_PATIENT",
    "PATIENT_ID",
    "patient_id",
    "ID",
    "id",
    "profile_id",
)
# Identifiers, outcomes and clinical covariates, which are used as features only if requested explicitly.
NON_FEATURE_COLUMNS = (
    *ID_COLUMNS,
    "row_no",
    "duration",
    "event",
    "age",
    "gender_num",
    "stage_num",
)
# Prefix for user columns that collide with an internal column name. ``to_columns`` strips it.
RESERVED_COLUMN_PREFIX = "_own_"

_LANE_WIDTH = 16
# Up to this many features are selected individually, which lets Spark prune columns. More would slow plan compilation.
_MAX_UNROLLED = 32
_HAS_NULL_FEATURE_SQL = "exists(features, value -> value IS NULL)"


@dataclass(frozen=True)
class FeatureTable:
    """The input of every model: one row per ``key``, with ``duration``, ``event`` and an array of ``features``.

    ``names`` labels the array elements, each a finite double or null. Other columns are passed through.
    On a table returned directly by ``with_interactions``, ``factors`` holds the original table.
    """

    frame: DataFrame
    names: tuple[str, ...]
    key: str
    factors: FeatureTable | None = None

    @classmethod
    def from_columns(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str] | None = None,
        *,
        exclude: Iterable[str] = (),
        duration: str = "duration",
        event: str = "event",
    ) -> FeatureTable:
        """Assemble the ``features`` columns of a wide table into an array; by default, all that may hold numbers.

        The default includes string columns, so ``exclude`` any that you want to group by later. Outcome columns are
        optional in a table used only for scoring.
        """
        excluded = {key, duration, event, *exclude}
        if features is None:
            feature_types = NumericType | BooleanType | StringType
            features = [
                f.name
                for f in df.schema
                if isinstance(f.dataType, feature_types)
                and f.name not in NON_FEATURE_COLUMNS
            ]
        names = tuple(name for name in features if name not in excluded)
        require_columns(df, key, *names)
        if not names:
            raise DataValidationError(
                "No usable feature: the table has no feature columns."
            )
        renames = {
            old: new
            for old, new in ((duration, "duration"), (event, "event"))
            if old != new
        }
        require_columns(df, *renames)
        dropped, renames = {*names, *renames.values()}, {
            "features": f"{RESERVED_COLUMN_PREFIX}features",
            **renames,
        }
        passthrough = [
            f"{quoted(name)} AS {quoted(renames.get(name, name))}"
            for name in df.columns
            if name not in dropped
        ]
        elements_sql = ", ".join(finite_or_null_sql(quoted(name)) for name in names)
        return cls(
            df.selectExpr(*passthrough, f"array({elements_sql}) AS features"),
            names,
            key,
        )

    def with_frame(self, df: DataFrame) -> FeatureTable:
        return replace(self, frame=df, factors=None)

    def where(self, condition: Column | str) -> FeatureTable:
        return self.with_frame(self.frame.where(condition))

    def stored(self) -> FeatureTable:
        """Materialize the table to shared storage. Use this when it is expensive to compute and will be reused."""
        return self.with_frame(materialize(self.frame).frame)

    def complete_cases(self) -> FeatureTable:
        """Return the rows with no null features."""
        return self.where("forall(features, value -> value IS NOT NULL)")

    def positions(self, names: Sequence[str]) -> list[int]:
        """Return the array indices of the named features."""
        position_by_name = {name: position for position, name in enumerate(self.names)}
        missing = [name for name in names if name not in position_by_name]
        if missing:
            raise DataValidationError(f"Missing feature: {', '.join(missing)}")
        return [position_by_name[name] for name in names]

    def select(self, names: Sequence[str]) -> FeatureTable:
        """Select the named features, in the given order."""
        if tuple(names) == self.names:
            return self
        positions = self.positions(names)
        features_sql = (
            "cast(array("
            + ", ".join(f"features[{position}]" for position in positions)
            + ") AS array<double>)"
        )
        if len(positions) > _MAX_UNROLLED:
            positions_sql = array_literal(positions, "int")
            features_sql = f"transform(array(features), vector -> transform({positions_sql}, position -> vector[position]))[0]"
        return FeatureTable(
            self.frame.withColumn("features", expr(features_sql)),
            tuple(names),
            self.key,
        )

    def cells(self, *columns: str) -> DataFrame:
        """Explode to long format: ``columns``, ``position``, ``feature`` and ``value`` for each array element."""
        exploded = self.frame.selectExpr(
            *map(quoted, columns), "posexplode_outer(features) AS (position, value)"
        )
        return exploded.withColumn(
            "feature", expr(f"{string_array_literal(self.names)}[position]")
        )

    def to_columns(self) -> DataFrame:
        """Convert to wide format, with one column per feature after the other columns."""
        other_columns = [name for name in self.frame.columns if name != "features"]
        feature_exprs = [f"features[{position}]" for position in range(len(self.names))]
        names = deduplicate_column_names(
            [
                *(name.removeprefix(RESERVED_COLUMN_PREFIX) for name in other_columns),
                *self.names,
            ]
        )
        return self.frame.selectExpr(*map(quoted, other_columns), *feature_exprs).toDF(
            *names
        )


def collect_features(features: DataFrame) -> list[Row]:
    """Collect a table with one row per feature to the driver. Raises if it exceeds the maximum vector length."""
    max_length = sizing.limit(features.sparkSession, sizing.MAX_VECTOR_LENGTH)
    rows = features.limit(max_length + 1).collect()
    if len(rows) > max_length:
        raise DataValidationError(
            f"More than {max_length} features; select some first, or raise {sizing.MAX_VECTOR_LENGTH}."
        )
    return rows


def collect_ranked_names(features: DataFrame) -> tuple[str, ...]:
    """Collect the ``feature`` names ordered by ``feature_rank``, best first."""
    return tuple(
        name
        for _, name in sorted(
            collect_features(features.select("feature_rank", "feature"))
        )
    )


def assemble_vectors(cells: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Aggregate cells (``position``, ``value``) into one ``features`` array per key, with nulls for missing cells.

    ``collect_list`` makes Spark sort its input, so cells are first packed into fixed-width chunks by a plain hash
    aggregation. That leaves only a fraction of the rows to shuffle and collect.
    """
    n_chunks = -(-length // _LANE_WIDTH)
    chunk_sql = (
        "array("
        + ", ".join(
            f"max(if(position % {_LANE_WIDTH} = {lane}, value, NULL))"
            for lane in range(_LANE_WIDTH)
        )
        + ")"
    )
    chunks = cells.groupBy(
        *keys, *aliased_exprs(number=f"int(position div {_LANE_WIDTH})")
    ).agg(*aliased_exprs(run=chunk_sql))
    padding_sql = f"""transform(array_except(sequence(0, {n_chunks - 1}), runs.number),
                         number -> named_struct('number', number, 'run', array_repeat(double(NULL), {_LANE_WIDTH})))"""
    all_chunks_sql = f"if(size(runs) = {n_chunks}, runs, concat(runs, {padding_sql}))"
    return (
        chunks.groupBy(*keys)
        .agg(*aliased_exprs(runs="collect_list(struct(number, run))"))
        .select(
            *keys,
            *aliased_exprs(
                features=f"slice(flatten(sort_array({all_chunks_sql}).run), 1, {length})"
            ),
        )
    )


def _medians_at_positions(
    table: FeatureTable, by: Sequence[str], positions: Sequence[int], small_groups: bool
) -> DataFrame:
    selected = table.select([table.names[position] for position in positions]).frame
    cells = selected.selectExpr(
        *map(quoted, by), "posexplode_outer(features) AS (position, value)"
    )
    medians = quantiles(
        cells, [*by, "position"], "value", {"value": 0.5}, small_groups=small_groups
    )
    reindexed = medians.withColumn(
        "position", expr(f"{array_literal(positions, 'int')}[position]")
    )
    return assemble_vectors(reindexed, by, len(table.names)).withColumnRenamed(
        "features", "medians"
    )


def feature_medians(table: FeatureTable, by: Sequence[str] = ()) -> DataFrame:
    """Compute a ``medians`` array per group: each feature's exact median, or null if the group has no value for it."""
    return _medians_at_positions(table, by, range(len(table.names)), small_groups=False)


def _medians_for_imputation(table: FeatureTable, by: Sequence[str]) -> DataFrame | None:
    """Compute ``feature_medians`` only for features that contain nulls. Return ``None`` if there are none."""
    null_positions_sql = f"if({_HAS_NULL_FEATURE_SQL}, array_compact(transform(features, (value, i) -> if(value IS NULL, i, NULL))), array())"
    counts = dict(
        table.frame.selectExpr(
            f"explode_outer(array_append({null_positions_sql}, -1)) AS at"
        )
        .groupBy("at")
        .count()
        .collect()
    )
    is_small = sizing.fits_one_task(table.frame.sparkSession, counts.pop(-1, 0))
    return (
        _medians_at_positions(table, by, sorted(counts), is_small) if counts else None
    )


def impute_medians(
    table: FeatureTable, by: Sequence[str] = (), medians: DataFrame | None = None
) -> FeatureTable:
    """Impute null features with the median of the row's batch, and count the imputed values in ``n_imputed``.

    Each ``by`` group is a batch. Pass the training set's ``feature_medians`` as ``medians`` to use those instead.
    """
    medians = _medians_for_imputation(table, by) if medians is None else medians
    if medians is None:
        return table.with_frame(table.frame.withColumn("n_imputed", lit(0)))
    joined = join_lookup(table.frame, medians, by, "left")
    should_impute = f"{_HAS_NULL_FEATURE_SQL} AND medians IS NOT NULL"
    imputed_sql = f"if({should_impute}, zip_with(features, medians, (value, median) -> coalesce(value, median)), features)"
    return table.with_frame(
        joined.withColumn("_filled", expr(imputed_sql))
        .withColumn(
            "n_imputed",
            expr("size(array_compact(_filled)) - size(array_compact(features))"),
        )
        .withColumn("features", col("_filled"))
        .drop("medians", "_filled")
    )


def fit_scaling(train: FeatureTable) -> DataFrame:
    """Compute each feature's ``mean`` and ``scale`` (population standard deviation, or 1 if it is constant)."""
    is_constant = "min(value) = max(value)"
    agg_exprs = aliased_exprs(
        mean=f"if({is_constant}, min(value), avg(value))",
        scale=f"if({is_constant}, 1d, stddev_pop(value))",
    )
    stats_by_position = {
        row.position: row[1:]
        for row in train.cells().groupBy("position").agg(*agg_exprs).collect()
    }
    rows = [
        (name, *stats_by_position.get(position, (None, None)))
        for position, name in enumerate(train.names)
    ]
    return create_small_table(
        train.frame.sparkSession, rows, "feature string, mean double, scale double"
    )


def standardize(table: FeatureTable, scaling: DataFrame) -> FeatureTable:
    """Centre and scale features using the output of ``fit_scaling``. Features without statistics become null."""
    stats_by_name = {row.feature: row for row in collect_features(scaling)}
    means, scales = (
        array_literal(
            stats_by_name[name][field] if name in stats_by_name else None
            for name in table.names
        )
        for field in ("mean", "scale")
    )
    scaled = expr(
        f"transform(features, (value, i) -> try_divide(value - {means}[i], {scales}[i]))"
    )
    return table.with_frame(table.frame.withColumn("features", scaled))


def with_interactions(table: FeatureTable) -> FeatureTable:
    """Append all pairwise interaction terms, named like ``a * b``. A product is null if either factor is null.

    Call ``standardize`` first, or products will be highly collinear with their factors. Use an L1 penalty with this
    many terms. Filter rows first too: a Cox fit on the returned table shuffles and caches only the factors, and
    computes the products within tasks.
    """
    n_features = len(table.names)
    max_length = sizing.limit(table.frame.sparkSession, sizing.MAX_VECTOR_LENGTH)
    if math.comb(n_features + 1, 2) > max_length:
        raise DataValidationError(
            f"More than {max_length} terms; use fewer features, or raise {sizing.MAX_VECTOR_LENGTH}."
        )
    feature_products_sql = f"transform(slice(vector, at + 2, {n_features}), other -> {finite_or_null_sql('(one * other)')})"
    all_products_sql = (
        f"flatten(transform(vector, (one, at) -> {feature_products_sql}))"
    )
    terms_sql = (
        f"transform(array(features), vector -> concat(vector, {all_products_sql}))"
    )
    names = (*table.names, *map(" * ".join, combinations(table.names, 2)))
    return FeatureTable(
        table.frame.withColumn("features", expr(terms_sql)[0]),
        names,
        table.key,
        factors=table,
    )
