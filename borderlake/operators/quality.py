"""Data-quality checks over lake tables.

Each check returns rows of (table_name, check_name, violations, passed);
checks of several tables are combined with ``unionByName``.  Every check is a
distributed aggregate: nothing but the final counts reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borderlake.operators.cleaning import dealt


def _result(counted: DataFrame, table_name: str, check_name: str) -> DataFrame:
    v = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.lit(check_name).alias("check_name"),
        v.alias("violations"),
        (v == 0).alias("passed"),
    )


def _cols(names: Iterable[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def check_not_null(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Rows whose key (any key column) is NULL."""
    cond = reduce(lambda a, b: a | b, [c.isNull() for c in _cols(keys)])
    return _result(df.agg(F.count_if(cond).alias("violations")), table_name, "key_not_null")


def _surplus(df: DataFrame, keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """rows - distinct values of ``keys``: a grouped count, with map-side combine unless ``tasks`` deals the rows out first."""
    n, place = "__n", "__place"
    if tasks is not None:
        df, keys = dealt(df, keys, tasks, place), [place, *keys]
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(n)).agg(
        F.sum(F.col(n) - 1).alias("violations")
    )


def check_no_duplicates(df: DataFrame, table_name: str, tasks: int | None = None) -> DataFrame:
    """Rows beyond the first among rows equal in every column (NULL equals NULL).

    ``tasks`` (see ``cleaning.tasks_for``) is for large tables that hold few repeats.
    """
    return _result(_surplus(df, df.columns, tasks), table_name, "no_duplicate_rows")


def check_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Rows beyond the first per key value (a NULL key counts as one value)."""
    return _result(_surplus(df, keys), table_name, "key_unique")


def check_references(
    fact: DataFrame, fact_col: str, dim: DataFrame, dim_col: str, table_name: str = "i94_fact"
) -> DataFrame:
    """Fact rows whose non-NULL ``fact_col`` has no equal ``dim_col`` value in ``dim``.

    Rows are counted per value first, so the join meets one row per value.  NULLs are
    left out of the sum, not filtered before, so that several checks share one fact.
    """
    keys = dim.select(F.col(dim_col).alias("__ref")).distinct()
    refs = fact.groupBy(F.col(fact_col).alias("__ref")).agg(F.count(F.lit(1)).alias("__n"))
    orphans = refs.join(keys, "__ref", "left_anti")
    violations = F.sum(F.when(F.col("__ref").isNotNull(), F.col("__n")))
    return _result(orphans.agg(violations.alias("violations")), table_name, f"fk_{fact_col}")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack check results."""
    return reduce(lambda a, b: a.unionByName(b), frames)
