"""No row is lost silently: odd deliveries, emptied months, long chains, values that look like separators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from borderlake.functions import expressions as X
from borderlake.operators import labels, profiling
from borderlake.plans import cleaning_jobs, lake_jobs, tables
from borderlake.plans.pipeline import load_month
from borderlake.sources import lake
from borderlake.sources.readers import read_raw
from borderlake.streaming import streams


def test_stream_reads_a_table_folder_of_part_files(spark, small_dir, scratch_dir):
    records = tables.admissions(spark, small_dir)
    records.repartition(3).write.parquet(f"{scratch_dir}/in/admissions.parquet")
    streams.dedupe_records(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt", "admissions*.parquet")
    assert spark.read.parquet(f"{scratch_dir}/out").count() == records.distinct().count()


def test_a_value_of_the_wrong_type_stops_reports_and_is_set_aside_on_ingest(spark, small_dir, scratch_dir):
    records = tables.admissions(spark, small_dir)
    # Made up: one age is a word.
    bad = F.when(F.col("cicid") == records.agg(F.min("cicid")).first()[0], "young").otherwise(F.col("i94bir").cast("string"))
    records.withColumn("i94bir", bad).write.parquet(f"{scratch_dir}/admissions.parquet")
    with pytest.raises(Exception, match="i94bir is not double: young"):
        read_raw(spark, scratch_dir, "admissions").agg(F.sum("i94bir")).collect()
    aside = f"{scratch_dir}/aside"
    fitting = cleaning_jobs.source_ingest(spark, scratch_dir, aside)
    lost = spark.read.parquet(f"{aside}/admissions_count").first()["misfits"]
    assert lost > 0 and spark.read.parquet(f"{aside}/admissions").count() == lost
    assert fitting.count() + lost == records.count()


def test_reloading_a_month_without_complete_rows_empties_it(spark, small_dir, scratch_dir):
    inputs = lake_jobs.raw_inputs(spark, small_dir)
    load_month(spark, inputs, scratch_dir, 2016, 4)
    load_month(spark, inputs, scratch_dir, 2016, 5)
    assert lake.read_month(spark, scratch_dir, 2016, 4).count() > 0
    may = lake.read_month(spark, scratch_dir, 2016, 5).count()
    inputs.admissions = inputs.admissions.withColumn("gender", F.lit(None).cast("string"))
    report = load_month(spark, inputs, scratch_dir, 2016, 4).collect()
    assert [r["rows_in_month"] for r in report if r["table_name"] == "i94_fact"] == [0]
    assert lake.read_month(spark, scratch_dir, 2016, 4).count() == 0
    assert lake.read_month(spark, scratch_dir, 2016, 5).count() == may > 0


def test_port_chains_are_followed_to_their_end(spark):
    chain = [("admprtl", f"P{i}", f"Collapsed (P{i + 1}) 06/15") for i in range(40)] + [("admprtl", "P40", "PLACE, TX")]
    loop = [("admprtl", "L1", "Collapsed (L2) 06/15"), ("admprtl", "L2", "Collapsed (L1) 06/15")]
    found = labels.resolve_collapsed_ports(spark.createDataFrame(chain + loop, "list_name string, code string, label string"))
    ends = {r["port_code"]: r["successor_code"] for r in found.collect()}
    assert {ends[f"P{i}"] for i in range(40)} == {"P40"}
    assert {"L1", "L2"} <= set(ends)


def test_surrogate_keys_differ_for_values_with_separators(spark):
    rows = spark.createDataFrame([("a\u001fvb", "c"), ("a", "b\u001fvc"), ("a", None), (None, "a")], "x string, y string")
    assert rows.select(X.surrogate_key("x", "y")).distinct().count() == 4


def test_profiles_count_empty_text_and_write_plain_decimals(spark):
    rows = spark.createDataFrame([("", 5.0e-4), ("a", 12345678.5), ("b", 1.0)], "t string, d double")
    assert {r[0]: r[1] for r in profiling.approx_distinct_profile(rows).collect()} == {"t": 3, "d": 3}
    values = {r["column_name"]: (r["min_value"], r["max_value"]) for r in profiling.column_value_profile(rows).collect()}
    assert values["d"] == ("0.0005", "12345678.5")


def test_all_lake_tables_are_views(spark, small_dir):
    assert lake_jobs.sql_over_views(spark, small_dir).count() > 0
    joined = spark.sql("""
        SELECT count(*) AS n FROM i94_fact f LEFT JOIN immigrants i ON f.cicid = i.cicid
        LEFT JOIN airports p ON f.port_of_entry = p.airport_iata_code LEFT JOIN arrivals a ON f.arr_date = a.arrdate
        LEFT JOIN departures d ON f.dep_date = d.depdate LEFT JOIN demographics g ON f.arrival_state = g.state_code
    """)
    assert joined.first()["n"] > 0
