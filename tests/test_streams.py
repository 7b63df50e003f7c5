"""Streaming jobs: files delivered in several drops, with a stop between drops.

The drops are the odd test table split by file month, written by the test.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from borderlake.operators import modeling
from borderlake.plans import tables
from borderlake.schemas import ADMISSIONS_SCHEMA
from borderlake.streaming import streams


def _deliver(spark, src, folder, months):
    adm = tables.admissions(spark, src)
    for m in months:
        adm.where(F.col("i94mon") == float(m)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_m{m}")
        part = [f for f in os.listdir(f"{folder}/_m{m}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_m{m}/{part}", f"{folder}/admissions_{m:02d}.parquet")


def test_dedupe_across_restarts(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "odd")
    drops = f"{scratch_dir}/in"
    os.makedirs(drops)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _deliver(spark, src, drops, [1, 2, 3])
    streams.dedupe_records(spark, drops, out, ckpt, "admissions_*.parquet")
    _deliver(spark, src, drops, range(4, 13))
    streams.dedupe_records(spark, drops, out, ckpt, "admissions_*.parquet")
    streams.dedupe_records(spark, drops, out, ckpt, "admissions_*.parquet")
    got = spark.read.schema(ADMISSIONS_SCHEMA).parquet(out)
    want = tables.admissions(spark, src).distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_arrival_counts_survive_restart(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "odd")
    drops = f"{scratch_dir}/in"
    os.makedirs(drops)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    lab = tables.code_labels(spark, src)
    _deliver(spark, src, drops, [1, 2])
    streams.arrival_counts(spark, drops, lab, out, ckpt, "admissions_*.parquet")
    _deliver(spark, src, drops, range(3, 13))
    streams.arrival_counts(spark, drops, lab, out, ckpt, "admissions_*.parquet")
    got = {(r.file_year, r.file_month, r.port_code): r.records for r in spark.read.parquet(out).collect()}
    adm = tables.admissions(spark, src)
    want = {
        (r[0], r[1], r[2]): r[3]
        for r in adm.groupBy(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"),
                             F.upper(F.trim("i94port"))).count().collect()
    }
    assert got == want


def test_upsert_keeps_latest_month_in_any_order(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "odd")
    drops = f"{scratch_dir}/in"
    os.makedirs(drops)
    target, ckpt = f"{scratch_dir}/fact", f"{scratch_dir}/ckpt"
    _deliver(spark, src, drops, [12, 11, 10])
    streams.upsert_fact(spark, drops, target, ckpt, "admissions_*.parquet")
    _deliver(spark, src, drops, range(1, 10))
    streams.upsert_fact(spark, drops, target, ckpt, "admissions_*.parquet")
    got = streams.read_merged(spark, target)
    adm = tables.admissions(spark, src)
    mapped = adm.select(*modeling.fact_columns(adm))
    latest = mapped.groupBy("cicid").agg(F.max(F.struct("year", "i94_month")).alias("m"))
    assert got.count() == latest.count() == got.select("cicid").distinct().count()
    joined = got.join(latest, "cicid")
    assert joined.where((F.col("year") != F.col("m.year")) | (F.col("i94_month") != F.col("m.i94_month"))).count() == 0
