"""Cleaners: drop columns and incomplete rows, remove repeats, keep one row per key.

``clean_immigration``, ``clean_demographics`` and ``clean_airports`` are the three
input cleaners of the lake; the others are the schema-generic steps they use.
Row filters are written as conjunctions of ``IS NOT NULL`` (plus ``NOT isnan``
on doubles) rather than ``na.drop`` so the NULL tests reach the Parquet scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borderlake.functions.expressions import is_missing, percentage, present_sql
from borderlake.schemas import (
    ADMISSIONS_SPARSE_COLUMNS,
    AIRPORTS_UNUSED_COLUMNS,
    DEMOGRAPHICS_KEY,
    DEMOGRAPHICS_REQUIRED,
)


# Rows that one task sorts or groups when a large table is dealt out by its key.
ROWS_PER_TASK = 250_000


def tasks_for(records: DataFrame) -> int | None:
    """How many tasks to deal ``records`` over, so that none holds more as the table grows.

    None leaves a small table to Spark.  For a table as stored, counting reads only file footers.
    """
    rows = records.count()
    if rows <= ROWS_PER_TASK:
        return None
    return max(math.ceil(rows / ROWS_PER_TASK), records.sparkSession.sparkContext.defaultParallelism)


def dealt(df: DataFrame, keys: Sequence[str], tasks: int, place: str) -> DataFrame:
    """``df`` dealt over ``tasks`` by a hash of ``keys``, kept as column ``place``.

    Grouping by ``place`` and the keys needs no further shuffle, whatever the keys' types.
    """
    return df.withColumn(place, F.xxhash64(*[F.col(f"`{k}`") for k in keys])).repartition(tasks, place)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove named columns; names that are not columns are ignored."""
    return df.drop(*names)


def all_present(df: DataFrame, subset: Iterable[str] | None = None) -> Column:
    """Predicate: none of the columns is NULL, and no double among them is NaN.

    Built as one SQL expression: ``c IS NOT NULL`` for every column, plus
    ``NOT isnan(c)`` for floating columns.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(types) if subset is None else list(subset)
    unknown = [n for n in names if n not in types]
    if unknown:
        raise ValueError(f"not columns of the table: {unknown}")
    if not names:
        return F.lit(True)
    return F.expr(" AND ".join(present_sql(n, types[n]) for n in names))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no NULL (and no NaN in a double column) in any column."""
    return df.where(all_present(df))


def drop_missing_in_subset(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is present; a name that is not a column raises."""
    return df.where(all_present(df, subset))


def distinct_rows(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Remove fully identical rows (NULL equals NULL, NaN equals NaN).

    With ``tasks`` (see ``tasks_for``) rows are dealt out before they are compared.
    """
    if tasks is None:
        return df.distinct()
    return dealt(df, df.columns, tasks, "__place").distinct().drop("__place")


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Keep one row per key, the smallest by ``order_by``.

    By default the order is every non-key column in schema order, ascending,
    NULLs last (NaN sorts above every number), so the survivor is the same on
    every run.  A NULL key forms one group.  Spark plans ``row_number() = 1``
    with a partial group limit before the shuffle, so a hot key sends at most
    one row per map partition across the network.  With ``tasks`` (see ``tasks_for``)
    rows are dealt out by key before they are sorted, so no task sorts a whole input split.
    """
    if order_by is None:
        order_by = [F.col(f"`{c}`").asc_nulls_last() for c in df.columns if c not in keys]
    if not order_by:
        order_by = [F.lit(1)]
    rn, place = "__row_in_key", "__place"
    groups = [F.col(f"`{k}`") for k in keys]
    if tasks is not None:
        df, groups = dealt(df, keys, tasks, place), [F.col(place), *groups]
    w = Window.partitionBy(*groups).orderBy(*order_by)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn, place)


def missing_share(df: DataFrame) -> DataFrame:
    """One row per column: column_name, missing_count, total_rows, missing_pct (one scan)."""
    fields = df.schema.fields
    total = "__total_rows"
    wide = df.agg(
        F.count(F.lit(1)).alias(total),
        *[F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f.name) for f in fields],
    )
    long = wide.unpivot([total], [F.col(f"`{f.name}`") for f in fields], "column_name", "missing_count")
    return long.select(
        "column_name",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        F.col(total).cast("bigint").alias("total_rows"),
        percentage("missing_count", total).alias("missing_pct"),
    )


def drop_sparse_columns(
    df: DataFrame, max_missing_pct: float = 60.0, keep: Iterable[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Drop columns whose missing share is strictly above ``max_missing_pct``.

    Returns ``(report, table)``: the report has one row per input column
    (column_name, missing_pct, dropped) in input order; the table is ``df``
    without the dropped columns, rows unchanged.  Only the one-row-per-column
    report reaches the driver, to decide which columns to drop.
    """
    keep = set(keep)
    profile = missing_share(df)
    spared = F.col("column_name").isin(sorted(keep)) if keep else F.lit(False)
    dropped = (F.col("missing_pct") > F.lit(float(max_missing_pct))) & ~spared
    report = profile.select(
        "column_name", "missing_pct", F.coalesce(dropped, F.lit(False)).alias("dropped")
    )
    rows = report.collect()  # one per column; the table is profiled once
    table = df.drop(*[r.column_name for r in rows if r.dropped])
    return df.sparkSession.createDataFrame(rows, report.schema), table


def clean_immigration(df: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Drop the four mostly empty columns, then rows missing any remaining value.

    Repeated rows stay.  ``required`` narrows the completeness test to the
    listed columns.
    """
    trimmed = df.drop(*ADMISSIONS_SPARSE_COLUMNS)
    return trimmed.where(all_present(trimmed, required))


def clean_demographics(df: DataFrame) -> DataFrame:
    """Drop rows missing a city figure, then keep one row per city, state and race.

    The survivor of a key is the smallest by median_age, the populations,
    veterans, foreign_born, household size and count, ascending, NULLs last.
    """
    kept = df.where(all_present(df, DEMOGRAPHICS_REQUIRED))
    order = [
        "median_age", "male_population", "female_population", "total_population",
        "number_of_veterans", "foreign_born", "average_household_size", "count",
    ]
    return dedupe_by_key(kept, DEMOGRAPHICS_KEY, [F.col(c).asc_nulls_last() for c in order])


def clean_airports(df: DataFrame) -> DataFrame:
    """Drop two unused columns and incomplete rows, then keep the smallest ident per IATA code.

    Incomplete rows go first, so a code is never lost to an incomplete copy.
    """
    trimmed = df.drop(*AIRPORTS_UNUSED_COLUMNS)
    complete = trimmed.where(all_present(trimmed))
    return dedupe_by_key(complete, ["iata_code"], [F.col("ident").asc()])
