"""Large tables are dealt over more tasks as they grow, with the same results; a small limit stands for a large table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from borderlake.operators import cleaning, profiling, quality, travel
from borderlake.plans import lake_jobs, pipeline, report_jobs, tables
from borderlake.sources import lake, typed


@pytest.fixture()
def large(monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _rows(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.fixture()
def repeats(spark):
    # Made up: equal rows under both zeros, NaN and NULL keys, 300 rows in all.
    nan = float("nan")
    return spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (nan, "b"), (nan, None), (None, "c"), (1.0, "d")] * 50, "k double, t string").repartition(3)


def test_value_ranges_of_text_sort_no_cells(repeats):
    found = profiling.column_value_profile(repeats)
    assert "SortAggregate(key=[pos" not in _plan(found)
    assert [tuple(r) for r in found.where("column_name = 't'").collect()] == [("t", 250, 4, "a", "d")]


def test_accepted_and_set_aside_records_have_a_folder_each(spark, small_dir, scratch_dir):
    records = tables.admissions(spark, small_dir).limit(20).withColumn("cicid", F.lit(1.0))
    records.write.parquet(f"{scratch_dir}/in")
    loaded = typed.load_typed(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    parts = [spark.read.parquet(f"{scratch_dir}/out/records/accepted={x}").count() for x in ("true", "false")]
    assert sum(parts) == loaded.count() == 20


def test_dealt_rows_keep_one_per_key(repeats, large):
    found = cleaning.dedupe_by_key(repeats, ["k"], tasks=cleaning.tasks_for(repeats))
    assert _rows(found) == _rows(cleaning.dedupe_by_key(repeats, ["k"])) and found.count() == 4
    assert _plan(found).count("Exchange hashpartitioning") == 1


def test_dealt_rows_keep_one_of_each(repeats, large):
    tasks = cleaning.tasks_for(repeats)
    found = cleaning.distinct_rows(repeats, tasks)
    assert _rows(found) == _rows(cleaning.distinct_rows(repeats)) and found.count() == 5
    assert _plan(found).count("Exchange hashpartitioning") == 1


def test_open_counts_deal_records_by_their_number(spark, small_dir, large):
    records = tables.admissions(spark, small_dir)
    assert f", {cleaning.tasks_for(records)}), REPARTITION_BY_NUM" in _plan(travel.open_counts(records))


def test_facts_and_travellers_are_dealt_by_their_number(spark, small_dir, large):
    star = tables.Star(spark, small_dir)
    wanted = max(-(-star.admissions.count() // 100), spark.sparkContext.defaultParallelism)
    for name, table in (("fact", star.fact), ("immigrants", star.immigrants)):
        assert "hashpartitioning(cicid#" in _plan(table) and f", {wanted}), REPARTITION_BY_NUM" in _plan(table), name


@pytest.mark.parametrize("job", [
    report_jobs.weekly_arrivals_iso, report_jobs.arrivals_by_port_month, report_jobs.visitors_per_state_population, lake_jobs.check_foreign_keys
])
def test_reports_deal_the_fact_by_its_number(spark, small_dir, large, job):
    tasks = cleaning.tasks_for(tables.admissions(spark, small_dir))
    assert f", {tasks}), REPARTITION_BY_NUM" in _plan(job(spark, small_dir))


def test_a_month_load_deals_records_by_their_number_and_cities_over_all_tasks(spark, small_dir, scratch_dir, large, monkeypatch):
    write, written = lake.write_partitioned, {}

    def noted(df, path, *args, **options):
        written[path.rsplit("/", 1)[1]] = (_plan(df), options.get("small_partitions", False))
        write(df, path, *args, **options)

    monkeypatch.setattr(lake, "write_partitioned", noted)
    monkeypatch.setattr(pipeline, "SPREAD_BELOW", 0)
    pipeline.load_month(spark, lake_jobs.raw_inputs(spark, small_dir), scratch_dir, 2016, 4)
    assert "REPARTITION_BY_NUM" in written["i94_fact.parquet"][0]
    assert written["demographics.parquet"][1] and not written["arrivals.parquet"][1]


def test_dealt_rows_count_the_same_copies(repeats, large):
    found = quality.check_no_duplicates(repeats, "t", cleaning.tasks_for(repeats))
    assert [tuple(r) for r in found.collect()] == [("t", "no_duplicate_rows", 295, False)]


@pytest.mark.parametrize("rows", [3_000_000, 30_000_000])
def test_a_task_gets_no_more_rows_of_a_larger_table(spark, rows):
    assert rows / cleaning.tasks_for(spark.range(rows)) <= 250_000
