"""Deliveries, their history and what is reported from them, on a few made-up records."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from borderlake.operators import analytics, deliveries, history, labels, star, summary, travel
from borderlake.plans import delivery_jobs, lake_jobs, pipeline
from borderlake.schemas import ADMISSIONS_SCHEMA, AIRPORT_CODES_SCHEMA, CITY_DEMOGRAPHICS_SCHEMA, DEMOGRAPHICS, I94_FACT, IMMIGRANTS
from borderlake.sources import compaction, lake

NAN = float("nan")
PLAIN = {
    "cicid": 1.0, "i94yr": 2016.0, "i94mon": 1.0, "i94cit": 101.0, "i94res": 101.0, "i94port": "AAA", "arrdate": 20454.0, "i94mode": 1.0,
    "i94addr": "TX", "depdate": 20464.0, "i94bir": 30.0, "i94visa": 2.0, "count": 1.0, "dtadfile": "20160101", "entdepa": "G", "entdepd": "O",
    "matflag": "M", "biryear": 1986.0, "dtaddto": "06302016", "gender": "F", "airline": "AB", "admnum": 12345678901.0, "fltno": "00123",
    "visatype": "B2",
}


def day(number: float) -> date:
    return date(1960, 1, 1) + timedelta(days=int(number))


def records(spark, *changes: dict):
    return spark.createDataFrame([tuple((PLAIN | c).get(n) for n in ADMISSIONS_SCHEMA.names) for c in changes], ADMISSIONS_SCHEMA)


def test_values_that_do_not_fit_are_named_and_their_rows_stay(spark, scratch_dir):
    rows = records(
        spark, {}, {"cicid": 2.0, "i94bir": 30.5, "arrdate": 3e6, "dtaddto": "02302016"}, {"cicid": 3.0, "i94cit": 3e9, "dtadfile": ""},
        {"cicid": 4.0, "i94visa": NAN, "depdate": 0.0, "dtaddto": "D/S", "airline": None}, {"cicid": 5.0, "depdate": 20464.9, "dtaddto": "01010000"},
    )
    path = f"{scratch_dir}/admissions.parquet"
    rows.coalesce(1).write.parquet(path)
    # A later file stores ages as text, one of which is a word.
    text = F.when(F.col("cicid") == 6, "young").otherwise(F.col("i94bir").cast("string"))
    records(spark, {"cicid": 6.0}, {"cicid": 7.0}).withColumn("i94bir", text).coalesce(1).write.mode("append").parquet(path)
    out = delivery_jobs.load_typed_admissions(spark, scratch_dir, f"{scratch_dir}/out")
    found = {r["cicid"]: r for r in out.collect()}
    assert {i: r["misfits"] for i, r in found.items()} == {
        1: [], 2: ["arrdate", "i94bir", "dtaddto"], 3: ["i94cit", "dtadfile"], 4: [], 5: ["dtaddto"], 6: ["i94bir"], 7: []}
    assert found[2]["i94bir"] is None and found[2]["depdate"] == day(20464) and found[7]["i94bir"] == 30
    assert (found[1]["dtadfile"], found[1]["dtaddto"], found[4]["dtaddto"], found[4]["depdate"]) == (date(2016, 1, 1), date(2016, 6, 30), None, None)
    assert tuple(spark.read.parquet(f"{scratch_dir}/out/counts").first()) == (7, 3, 4)
    aside = spark.read.parquet(f"{scratch_dir}/out/records/accepted=false")
    assert {r["cicid"]: r["original"]["i94bir"] for r in aside.collect()} == {2: "30.5", 3: "30.0", 5: "30.0", 6: "young"}


def test_revisions_keep_what_was_known_in_each_month(spark):
    rows = records(
        spark, {"depdate": None, "matflag": None}, {"depdate": None, "matflag": None}, {"i94mon": 2.0, "depdate": None, "matflag": None},
        {"i94mon": 3.0}, {"i94mon": 3.0, "airline": "CD"}, {"i94mon": 5.0}, {"cicid": 2.0, "i94yr": 2015.0, "i94mon": 12.0, "i94mode": NAN},
    )
    found = history.admission_revisions(rows)
    shown = [tuple(r) for r in found.select("cicid", "revision", "i94_month", "until_year", "until_month", "changed", "airline").orderBy("cicid", "revision").collect()]
    assert shown == [
        (1, 1, 1, 2016, 3, [], "AB"), (1, 2, 3, 2016, 3, ["dep_date", "match_flag"], "AB"), (1, 3, 3, 2016, 5, ["airline"], "CD"),
        (1, 4, 5, None, None, ["airline"], "AB"), (2, 1, 12, None, None, [], "AB"),
    ]

    def known(year, month):
        return {r["cicid"]: (r["dep_date"], r["airline"]) for r in history.as_known_in(found, year, month).collect()}

    left = day(20464)
    assert known(2015, 11) == {} and known(2016, 2) == {1: (None, "AB"), 2: (left, "AB")}
    assert known(2016, 4)[1] == (left, "CD") and known(2016, 9)[1] == (left, "AB")
    assert history.admission_revisions(rows.limit(0)).count() == 0


def test_overstays_are_decided_by_the_latest_departure_of_all_versions(spark):
    until = 20635.0  # 30 June 2016
    rows = records(
        spark, {"depdate": None}, {"depdate": until - 3}, {"cicid": 2.0, "depdate": until + 1}, {"cicid": 2.0, "depdate": until + 4, "gender": None},
        {"cicid": 3.0, "depdate": None, "airline": None}, {"cicid": 4.0, "depdate": None, "dtaddto": "D/S"}, {"cicid": 5.0, "depdate": until},
        {"cicid": 6.0, "arrdate": until + 10, "dtaddto": "12312016", "depdate": None},
    )
    found = {r["cicid"]: (r["status"], r["days_over"]) for r in analytics.overstay_candidates(rows).collect()}
    assert found == {2: ("late_departure", 4), 3: ("no_departure", 10)}
    assert analytics.overstay_candidates(rows.limit(0)).count() == 0


@pytest.fixture(scope="module")
def joined(spark):
    rows = [
        (1, 1, "AAA", "Business", 1, 10), (1, 2, "AAA", "Business", 1, 20), (1, 2, "AAA", "Pleasure", 1, 20), (2, 1, "AAA", None, None, None),
        (3, 1, None, None, 1, -1), (4, 1, "aaa", "Business", 1, 0),
    ]
    columns = "cicid long, year int, i94_month int, port_of_entry string, visa_desc string, mode int, arr_date date, dep_date date"
    arrived = date(2016, 1, 1)
    return spark.createDataFrame(
        [(c, 2016, m, p, v, k, arrived, None if d is None else arrived + timedelta(days=d)) for c, m, p, v, k, d in rows], columns)


def test_dashboard_levels_add_up_and_count_each_record_once(joined):
    rows = summary.dashboard_summary(joined).collect()
    found = {tuple(r)[:6]: tuple(r)[6:] for r in rows}
    assert len(found) == len(rows) and len({r["level"] for r in rows}) == 16
    assert found["total", None, None, None, None, None] == (6, 4, 4, 12.5)
    assert found["month", 2016, 2, None, None, None] == (2, 1, 2, 20.0)
    assert found["port", None, None, "AAA", None, None] == (4, 2, 3, 50 / 3)
    assert found["port", None, None, None, None, None] == (1, 1, 0, None)
    assert found["visa+mode", None, None, None, "Business", 1] == (3, 2, 3, 10.0)
    for level in {r["level"] for r in rows}:
        assert sum(r["admissions"] for r in rows if r["level"] == level) == 6
    assert [tuple(r) for r in summary.dashboard_summary(joined.limit(0)).collect()] == [("total", *[None] * 5, 0, 0, 0, None)]


def test_star_aggregate_filters_joined_rows(spark):
    fact = spark.createDataFrame([(1, "AAA", 1), (2, "AAA", 1), (2, "BBB", 2), (3, "CCC", 1)], "cicid long, port_of_entry string, mode int")
    people = spark.createDataFrame([(1, "F", "Business"), (2, "M", "Student")], "cicid long, sex string, visa_desc string")
    out = star.star_aggregate(
        fact, ["visa_desc"], {"n": F.count(F.lit(1)), "ports": F.count_distinct("port_of_entry")}, "mode = 1 OR sex = 'M'", immigrants=people)
    assert {tuple(r) for r in out.collect()} == {("Business", 1, 1), ("Student", 2, 2), (None, 1, 1)}
    assert star.star_aggregate(fact, []).first()["admissions"] == 4


def test_every_delivered_record_is_accounted_for(spark):
    rows = records(
        spark, {}, {}, {"cicid": 2.0, "depdate": None, "matflag": None}, {"cicid": 3.0, "gender": None, "matflag": None}, {"cicid": 4.0, "i94bir": NAN},
        {"cicid": 5.0, "i94mon": 2.0, "airline": None},
    )
    fact = spark.createDataFrame([(2016, 1)], "year int, i94_month int")
    found = [tuple(r) for r in deliveries.reconcile_fact(rows, fact).orderBy("i94_month").collect()]
    assert found == [(2016, 1, 5, 3, 1, 1, 1, "matflag", 2), (2016, 2, 1, 1, 0, 0, 0, "airline", 1)]


def test_drift_compares_each_file_with_the_last_one_present(spark):
    rows = records(
        spark, *[{"gender": g} for g in ("F", "F", "M", None)], *[{"i94mon": 4.0, "gender": g} for g in ("F", "f")],
        *[{"i94mon": 5.0, "gender": None}] * 2,
    )
    found = {(r["i94_month"], r["column_name"]): tuple(r)[3:] for r in deliveries.delivery_drift(rows).collect()}
    assert len(found) == 24
    assert found[4, "gender"] == pytest.approx((0.0, -25.0, 1, 1, 0.5))
    assert found[5, "gender"] == (100.0, 100.0, 0, 2, None)
    assert found[5, "i94port"] == (0.0, 0.0, 0, 0, 0.0)


def test_ports_are_matched_by_town_not_by_code(spark):
    ports = spark.createDataFrame([("LOS", "Los  Angeles", "CA"), ("AUS", "AUSTIN", "TX"), ("XXX", "NOWHERE", "TX"), ("MEX", "CANCUN", None)],
                                  "port_code string, place string, state_code string")
    sites = [
        ("K1", "small_airport", "US", "US-CA", "los angeles ", None), ("K2", "large_airport", "US", "US-CA", "Los Angeles", "LAX"),
        ("K0", "heliport", "US", "US-CA", "Los Angeles", "LOS"), ("K3", "small_airport", "US", "US-TX", "Austin", "AUS"),
        ("K4", "small_airport", "US", "US-TX", "Austin", None), ("K5", "large_airport", "CA", "CA-TX", "Austin", None),
    ]
    made = [{"ident": i, "type": t, "name": f"site {i}", "iso_country": c, "iso_region": r, "municipality": m, "iata_code": a} for i, t, c, r, m, a in sites]
    airports = spark.createDataFrame([tuple(s.get(n) for n in AIRPORT_CODES_SCHEMA.names) for s in made], AIRPORT_CODES_SCHEMA)
    found = {r["port_code"]: tuple(r)[3:] for r in labels.match_ports_to_airports(ports, airports).collect()}
    assert found == {
        "LOS": (2, "K2", "site K2", "LAX", True), "AUS": (2, "K3", "site K3", "AUS", False), "XXX": (0, None, None, None, False)}


def _lake(spark, root, months):
    rows = records(spark, *[{"cicid": float(100 * m + i), "i94mon": float(m), "i94cit": 100.0 + i % 3} for m in months for i in range(6)])
    airports, cities = (spark.createDataFrame([], s) for s in (AIRPORT_CODES_SCHEMA, CITY_DEMOGRAPHICS_SCHEMA))
    for month in months:
        pipeline.load_month(spark, pipeline.RawInputs(rows, airports, cities), root, 2016, month)


def _people(spark, root):
    return sorted(map(tuple, lake.read_table(spark, root, "immigrants").collect()))


def test_compaction_merges_files_and_survives_a_stop(spark, scratch_dir, monkeypatch):
    _lake(spark, scratch_dir, (1, 2, 3))
    people = _people(spark, scratch_dir)
    move, moves = compaction.Folders.move, []

    def stops(self, source, target):
        if len(moves) == 3:
            raise KeyboardInterrupt
        moves.append(source)
        move(self, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(compaction.Folders, "move", stops)
        with pytest.raises(KeyboardInterrupt):
            lake_jobs.compact_tables(spark, scratch_dir, {"i94_fact": pipeline.MONTHLY_FACT_PARTITIONS})
    assert len(_people(spark, scratch_dir)) < len(people)
    for _ in range(2):
        report = {r["table_name"]: tuple(r)[1:] for r in lake_jobs.compact_tables(spark, scratch_dir, {"i94_fact": pipeline.MONTHLY_FACT_PARTITIONS}).collect()}
        assert _people(spark, scratch_dir) == people
        assert report["immigrants"][0] == 18 and report["immigrants"][2] == 3 and report["i94_fact"][2] == 3
    assert report["immigrants"][1] == 3


def test_compaction_opens_no_file_of_a_folder_that_stays(spark, scratch_dir):
    _lake(spark, scratch_dir, (1, 2))
    alone = f"{scratch_dir}/immigrants.parquet/birth_country=999"
    os.makedirs(alone)
    with open(f"{alone}/part-0.parquet", "w") as file:
        file.write("made up for this test: not a Parquet file")
    assert compaction.compact_table(spark, scratch_dir, IMMIGRANTS) == (7, 4)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_compaction_finds_folders_whose_names_are_escaped(spark, scratch_dir):
    names = ["St. Paul + 1", "a/b=c", "50%", "é", None, ""]  # made up
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "unique_id long, city string")
    table = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in DEMOGRAPHICS.schema])
    for _ in range(2):
        lake.write_table(table, scratch_dir, DEMOGRAPHICS, mode="append")
    assert compaction.compact_table(spark, scratch_dir, DEMOGRAPHICS) == (12, 6)
    back = lake.read_table(spark, scratch_dir, DEMOGRAPHICS).select("unique_id", "city").collect()
    assert sorted((r[0], r[1]) for r in back) == sorted([*enumerate(names)] * 2, key=lambda r: r[0])


def test_latest_month_is_found_in_the_table(spark, scratch_dir):
    _lake(spark, scratch_dir, (2, 3))
    assert {r["i94_month"] for r in lake.read_latest_month(spark, scratch_dir).collect()} == {3}
    _lake(spark, scratch_dir, (11,))
    latest = lake.read_latest_month(spark, scratch_dir)
    assert latest.count() == 6 and {r["i94_month"] for r in latest.collect()} == {11}
    empty = f"{scratch_dir}/empty"
    lake.write_table(latest.limit(0), empty, I94_FACT)
    assert lake.read_latest_month(spark, empty).columns == I94_FACT.columns and lake.read_latest_month(spark, empty).count() == 0


def test_loading_every_month_reports_each(spark, small_dir):
    report = lake_jobs.incremental_month_load(spark, small_dir)
    months = report.where("table_name = 'i94_fact'")
    assert months.count() == 12
    assert months.agg(F.sum("rows_in_month")).first()[0] == lake_jobs.build_fact_i94(spark, small_dir).count()


def test_flights_count_travellers_once(spark):
    rows = records(
        spark, {}, {"fltno": " 123"}, {"cicid": 2.0, "i94cit": 105.0}, {"cicid": 3.0, "i94cit": NAN, "airline": "ab "}, {"cicid": 4.0, "fltno": "12A"},
        {"cicid": 5.0, "i94mode": 2.0}, {"cicid": 6.0, "airline": " "}, {"cicid": 7.0, "fltno": "000", "i94cit": None}, {"cicid": 8.0, "arrdate": 0.0},
    )
    found = {tuple(r) for r in travel.flights(rows).collect()}
    assert found == {("AB", "123", day(20454), "AAA", 3, 2, 101), ("AB", "0", day(20454), "AAA", 1, 0, None)}


def test_open_counts_stand_for_ten_records_or_more(spark):
    rows = records(
        spark, *[{"cicid": float(i)} for i in range(10)], *[{"cicid": 0.0}] * 5, *[{"cicid": 100.0 + i, "gender": "FMXU"[i % 4]} for i in range(9)],
        *[{"cicid": 200.0 + i, "i94cit": 200.0 + i} for i in range(4)],
    )
    found = [(r["level"], r["birth_country"], r["sex"], r["records"]) for r in travel.open_counts(rows).collect()]
    # Three of the nine have the attributes of the first ten; the other six are too few, but ten with the last four.
    assert sorted(found) == [(1, 101, "F", 13), (3, None, None, 10)]


def test_survival_counts_those_who_have_not_left(spark):
    rows = records(
        spark, {"depdate": 20456.0}, {"depdate": None}, {"cicid": 2.0, "depdate": None}, {"cicid": 3.0, "depdate": 20459.0},
        {"cicid": 4.0, "depdate": 20470.0}, {"cicid": 5.0, "depdate": 20450.0}, {"cicid": 6.0, "arrdate": 20460.0, "depdate": None},
    )
    found = [tuple(r) for r in travel.stay_survival(rows).orderBy("stay_days").collect()]
    assert found == [("Pleasure", 2, 4, 1, 0.75), ("Pleasure", 5, 3, 1, 0.5)]
