"""Raw readers: declared schemas, no inference, misfit rows set aside."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import types as T

from borderlake.schemas import ADMISSIONS_SCHEMA
from borderlake.sources.readers import read_raw, read_source

SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("Male Population", T.LongType()),
        T.StructField("Average Household-Size", T.DoubleType()),
    ]
)


def test_csv_misfits_are_set_aside(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    # Made-up rows: one value does not fit its declared type, one is empty, one is NaN.
    with open(path, "w") as f:
        f.write("code,Male Population,Average Household-Size\n")
        f.write("060,12,2.5\n")
        f.write("061,twelve,2.5\n")
        f.write("062,,NaN\n")
    got = read_source(spark, path, SCHEMA, fmt="csv", header="true")
    rows = sorted(tuple(r) for r in got.rows.collect())
    assert rows[0] == ("060", 12, 2.5)
    assert rows[1][0:2] == ("062", None) and math.isnan(rows[1][2])
    assert got.misfit_count() == 1
    assert [r["Male Population"] for r in got.misfits.collect()] == ["twelve"]
    assert got.rows.schema == SCHEMA


def test_parquet_keeps_every_row_and_nan(spark, data_root):
    src = os.path.join(data_root, "odd")
    adm = read_raw(spark, src, "admissions")
    assert adm.schema == ADMISSIONS_SCHEMA
    raw = spark.read.parquet(f"{src}/admissions.parquet")
    assert adm.count() == raw.count()
    got = read_source(spark, f"{src}/admissions.parquet", ADMISSIONS_SCHEMA)
    assert got.misfit_count() == 0


def test_files_may_store_a_column_under_different_types(spark, scratch_dir):
    path = f"{scratch_dir}/in.parquet"
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("age", T.DoubleType()), T.StructField("note", T.StringType())])
    # Made up: six deliveries, in which ages are numbers, text or missing.
    for i, columns in enumerate([
        "id, CAST(id AS DOUBLE) age, 'a' note", "id, CAST(id AS STRING) age, 'a' note", "id, CAST(id AS INT) age, 'a' note",
        "id, CAST(id AS STRING) age", "id, CAST(id AS DOUBLE) age, 'a' note, 1 extra", "id, IF(id = 1, 'young', '7') age, 'a' note",
    ]):
        spark.sql(f"SELECT {columns} FROM range(3)").coalesce(1).write.mode("append").parquet(path)
    got = read_source(spark, path, schema)
    assert got.rows.schema == schema and got.rows.count() == 17
    assert [tuple(r) for r in got.misfits.collect()] == [("1", "young", "a")]
    assert got.rows.where("note IS NULL").count() == 3 and got.rows.agg({"age": "sum"}).first()[0] == 5 * 3 + 14
    with pytest.raises(ValueError, match="nowhere"):
        read_source(spark, path, schema.add("nowhere", T.StringType()))
