"""Reports build the fact once and do not shuffle it to meet a small table; hand-made rows give known answers."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from borderlake.operators import analytics, quality
from borderlake.plans import report_jobs
from borderlake.schemas import AIRPORTS
from borderlake.sources import lake


def _shuffles_of_records(df) -> int:
    """Distinct shuffles on the record id in the plan that ran; reused ones count once."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum("Exchange hashpartitioning(cicid" in line and "Reused" not in line for line in plan.splitlines())


@pytest.mark.parametrize("job", ["join_arrivals", "join_departures", "join_airports", "join_demographics"])
def test_fact_is_not_shuffled_to_meet_a_dimension(spark, small_dir, job):
    plan = getattr(report_jobs, job)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_presence_is_carried_over_days_without_events(spark):
    # Made up: one stay of three nights, one traveller who has not left, one recorded as leaving before arriving.
    fact = spark.createDataFrame([
        (1, date(2016, 1, 1), date(2016, 1, 4)), (2, date(2016, 1, 6), None), (3, date(2016, 1, 6), date(2015, 12, 30)),
    ], "cicid long, arr_date date, dep_date date")
    rows = [(r.day.day, r.arrivals, r.departures, r.present) for r in analytics.daily_presence_count(fact).orderBy("day").collect()]
    assert rows == [(1, 1, 0, 1), (2, 0, 0, 1), (3, 0, 0, 1), (4, 0, 1, 0), (5, 0, 0, 0), (6, 2, 0, 2)]
    assert analytics.daily_presence_count(fact.where("false")).count() == 0


def test_median_stay_is_the_lower_middle_one(spark):
    # Made up: four measurable business stays of 1, 2, 5 and 9 days and one without a departure; one student without any.
    day = date(2016, 1, 1)
    stays = [(1, 2), (2, 3), (3, 6), (4, 10), (5, None), (6, None)]
    fact = spark.createDataFrame(
        [(i, day, d and date(2016, 1, d)) for i, d in stays], "cicid long, arr_date date, dep_date date")
    people = spark.createDataFrame([(i, "Student" if i == 6 else "Business") for i, _ in stays], "cicid long, visa_desc string")
    rows = {r.visa_desc: tuple(r)[1:] for r in analytics.stay_length_by_visa(fact, people).collect()}
    assert rows == {"Business": (4, 1, 1, 9, 4.25, 2), "Student": (0, 1, None, None, None, None)}


def test_references_count_every_row_with_an_unknown_value(spark):
    fact = spark.createDataFrame([("A",), ("X",), ("X",), ("Y",), (None,)], "port string")
    ports = spark.createDataFrame([("A",), ("A",), (None,)], "code string")
    assert quality.check_references(fact, "port", ports, "code").first().violations == 3
    assert quality.check_references(fact.where("port = 'A'"), "port", ports, "code").first().violations == 0


def test_any_text_can_name_a_partition(spark, scratch_dir):
    names = ["", "~", "~~x", "060", "__HIVE_DEFAULT_PARTITION__", "a/b=c", None]
    table = spark.createDataFrame([(n,) for n in names], "airport_country string")
    other = [F.lit(None).cast(f.dataType).alias(f.name) for f in AIRPORTS.schema.fields if f.name != "airport_country"]
    path = f"{scratch_dir}/airports"
    lake.write_partitioned(table.select("*", *other), path, "airport_country")
    back = lake.read_partitioned(spark, path, AIRPORTS, "airport_country")
    assert sorted(map(str, (r.airport_country for r in back.collect()))) == sorted(map(str, names))
    one = back.where("airport_country = '060'")
    assert one.count() == 1
    assert "PartitionFilters: []" not in one._jdf.queryExecution().executedPlan().toString()
