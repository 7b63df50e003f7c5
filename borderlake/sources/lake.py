"""The lake's Parquet tables: partitioned writes and typed read-back.

Writes replace the whole target by default.  Before writing, rows are
rebalanced on the partition column: adaptive execution then splits a large
partition value over several tasks and packs small values together, so a
partition folder gets a few well-sized files instead of one file per task
(or one task holding a whole year, as a plain ``repartition`` would do).
Reads always use the table spec, so partition values keep their declared
type and an empty table still has every column.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from borderlake.schemas import LAKE_SPECS, TableSpec


# A text value that cannot name a folder, or would read back as NULL, is written with this mark before it.
MARK = "~"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _as_folder(name: str) -> Column:
    value = F.col(name)
    marked = (value == "") | (value == NULL_FOLDER) | value.startswith(MARK)
    return F.when(marked, F.concat(F.lit(MARK), value)).otherwise(value)


def _from_folder(name: str) -> Column:
    value = F.col(name)
    return F.when(value.startswith(MARK), F.substring(value, len(MARK) + 1, 1 << 30)).otherwise(value).alias(name)


def _text_columns(schema: StructType, names: list[str]) -> list[str]:
    return [n for n in names if isinstance(schema[n].dataType, StringType)]


# Files that one task holds open at once when it writes rows as they come.
OPEN_FILES = 32


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes inside keep a file open per folder instead of sorting each task's rows by folder.

    A task that meets more than ``OPEN_FILES`` folders sorts the rows of the others.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def table_location(root: str, name: str) -> str:
    """Path of one lake table under a lake root (any Hadoop file-system URI)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: str | list[str],
    mode: str = "overwrite",
    dynamic: bool = False,
    small_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet partitioned by one (or more) columns.

    ``mode='overwrite'`` replaces the whole target; with ``dynamic=True`` only
    the partitions present in ``df`` are replaced.  With ``small_partitions``
    (no value holds more than a few rows) values are hash-spread over
    ``spark.sql.shuffle.partitions`` tasks, one file per folder, written in
    parallel; otherwise rows are rebalanced, splitting a large value.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    df = df.withColumns({c: _as_folder(c) for c in _text_columns(df.schema, cols)})
    if small_partitions:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = df.repartition(n, *cols)
    else:
        spread = df.hint("rebalance", *cols)
    writer = (
        spread
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*cols)
    )
    writer.parquet(path)


def write_table(df: DataFrame, root: str, spec: TableSpec, partition_by: str | list[str] | None = None,
                mode: str = "overwrite", dynamic: bool = False) -> str:
    """Write a lake table under ``root`` in spec column order; returns its path."""
    path = table_location(root, spec.name)
    write_partitioned(df.select(*spec.columns), path, partition_by or spec.partition_by, mode, dynamic,
                      small_partitions=spec.small_partitions and partition_by is None)
    return path


def read_partitioned(
    spark: SparkSession, path: str, spec: TableSpec, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Read a partitioned Parquet table under ``spec``'s schema, in spec column order.

    The declared schema fixes the partition column's type, so text values such
    as ``060`` are not read as numbers, and a folder holding no data files
    reads as an empty table with the full column list.  ``partition_by`` names the
    columns that the folders stand for, where they are not those of ``spec``.
    """
    folders = partition_by or spec.partition_by
    texts = _text_columns(spec.schema, [folders] if isinstance(folders, str) else folders)
    return (
        spark.read.schema(spec.schema)
        .option("basePath", path)
        .parquet(path)
        .select(*[_from_folder(c) if c in texts else c for c in spec.columns])
    )


def read_table(spark: SparkSession, root: str, spec: TableSpec | str) -> DataFrame:
    """One lake table under ``root``."""
    spec = LAKE_SPECS[spec] if isinstance(spec, str) else spec
    return read_partitioned(spark, table_location(root, spec.name), spec)


def read_month(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Fact rows of one file month; the year filter prunes folders, the month filter is pushed down."""
    fact = read_table(spark, root, "i94_fact")
    return fact.where((F.col("year") == F.lit(year)) & (F.col("i94_month") == F.lit(month)))


def read_latest_month(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the latest file month that the written table holds.

    The latest year needs no column of the files, only their row counts; the month is then
    looked up in that year's files alone, and only these are read.
    """
    fact = read_table(spark, root, "i94_fact")
    year = fact.agg(F.max("year")).first()[0]
    month = fact.where(F.col("year") == F.lit(year)).agg(F.max("i94_month")).first()[0]
    return fact.where((F.col("year") == F.lit(year)) & (F.col("i94_month") == F.lit(month)))
