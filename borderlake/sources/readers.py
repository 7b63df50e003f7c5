"""Read raw inputs under a declared schema, setting aside rows that do not fit it.

No reader infers types.  Each column is read in its stored form and converted
to the declared type with ``try_cast``; a row holding a value that does not
convert (a present value that would become NULL) is a misfit.  Misfits are
returned separately so callers can count and keep them, never silently
turned to NULL.  Files of one delivery may store a column under different types.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borderlake.schemas import RAW_SCHEMAS


@dataclass
class Ingested:
    """Rows that fit the declared schema, and the rows set aside (values as text).

    ``misfits`` is None when every stored column already has its declared
    type, so no row can fail to fit.
    """

    rows: DataFrame
    misfits: DataFrame | None

    def misfit_count(self) -> int:
        return 0 if self.misfits is None else self.misfits.count()


def table_path(source_dir: str, name: str) -> str:
    """Location of a delivered table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stored_tables(spark: SparkSession, path: str, names: list[str], **options: str) -> list[DataFrame]:
    """The Parquet files under ``path``, one table per set of files whose stored column types agree.

    Spark compares the files' footers in one distributed job.  Where types differ, the
    files are halved by name until those of each part agree, so a change of type
    between deliveries costs a few such jobs, not one per file.  Tables have the columns
    ``names`` that their files hold; a name that no file holds is an error.
    """

    def agreeing(files: list[str]) -> list[tuple[T.StructType, list[str]]]:
        try:
            merged = spark.read.options(**options).option("mergeSchema", "true").parquet(*files).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception) or files == [path]:
                raise
            half = len(files) // 2
            return agreeing(files[:half]) + agreeing(files[half:])
        return [(T.StructType([T.StructField(f.name, f.dataType) for f in merged.fields if f.name in names]), files)]

    try:
        parts = agreeing([path])
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
        parts = agreeing(sorted(spark.read.options(**options).parquet(path).inputFiles()))
    missing = [n for n in names if not any(n in schema.names for schema, _ in parts)]
    if missing:
        raise ValueError(f"declared columns absent from {path}: {missing}")
    by_types: dict[str, tuple[T.StructType, list[str]]] = {}
    for schema, files in parts:
        by_types.setdefault(schema.json(), (schema, []))[1].extend(files)
    return [spark.read.options(**options).schema(schema).parquet(*files) for schema, files in by_types.values()]


def _fitted(stored: DataFrame, schema: T.StructType) -> Ingested:
    """Convert one stored table; a declared column that it lacks is NULL."""
    types = {f.name: f.dataType for f in stored.schema.fields}
    source = {n: F.col(f"`{n}`") if n in types else F.lit(None) for n in schema.names}
    converted, fits = [], []
    for f in schema.fields:
        if types.get(f.name) == f.dataType:
            converted.append(source[f.name].alias(f.name))
            continue
        value = source[f.name].try_cast(f.dataType)
        converted.append(value.alias(f.name))
        if f.name in types:
            fits.append(source[f.name].isNull() | value.isNotNull())
    if not fits:
        return Ingested(stored.select(*converted), None)
    ok = reduce(lambda a, b: a & b, fits)
    as_text = [source[n].cast("string").alias(n) for n in schema.names]
    return Ingested(stored.where(ok).select(*converted), stored.where(~ok).select(*as_text))


def read_source(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> Ingested:
    """Read ``path`` under ``schema``.

    Parquet keeps its stored column types, which may differ from file to file; text
    formats (CSV, JSON) are read with every declared column as a string.  Each column is
    then converted to its declared type; rows where a present value fails to convert go
    to ``misfits``.  Column names may hold capitals, blanks and hyphens.
    """
    if fmt == "parquet":
        tables = stored_tables(spark, path, schema.names, **options)
    else:
        as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
        tables = [spark.read.format(fmt).schema(as_text).options(**options).load(path)]
    parts = [_fitted(table, schema) for table in tables]
    misfits = [part.misfits for part in parts if part.misfits is not None]
    return Ingested(
        reduce(DataFrame.unionByName, [part.rows for part in parts]),
        reduce(DataFrame.unionByName, misfits) if misfits else None,
    )


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One delivered table (admissions, airport_codes, ...) under its declared schema.

    A value that does not fit its declared type stops the query: a report must not
    silently leave rows out.  ``ingest_raw`` loads the rest and keeps such rows apart.
    """
    schema = RAW_SCHEMAS[name]
    stored = spark.read.parquet(table_path(source_dir, name))
    if all(f.name in stored.columns and stored.schema[f.name].dataType == f.dataType for f in schema.fields):
        return stored.selectExpr(*[f"`{n}`" for n in schema.names])
    columns = []
    for f in schema.fields:
        source = F.col(f"`{f.name}`")
        value = source.try_cast(f.dataType)
        message = F.concat(F.lit(f"{name}.{f.name} is not {f.dataType.simpleString()}: "), source.cast("string"))
        fits = source.isNull() | value.isNotNull()
        columns.append(F.when(fits, value).otherwise(F.raise_error(message).cast(f.dataType)).alias(f.name))
    return stored.select(*columns)


def ingest_raw(spark: SparkSession, source_dir: str, name: str, aside: str) -> DataFrame:
    """The rows of a delivered table that fit; the others are written to ``aside/name``, with their values as text.

    ``aside/name_count`` holds their number, 0 if every row fits.
    """
    ingested = read_source(spark, table_path(source_dir, name), RAW_SCHEMAS[name])
    misfits = 0
    if ingested.misfits is not None:
        path = f"{aside.rstrip('/')}/{name}"
        ingested.misfits.write.mode("overwrite").parquet(path)
        misfits = spark.read.schema(ingested.misfits.schema).parquet(path).count()
    spark.createDataFrame([(name, misfits)], "table_name string, misfits bigint").write.mode("overwrite").parquet(
        f"{aside.rstrip('/')}/{name}_count"
    )
    return ingested.rows
