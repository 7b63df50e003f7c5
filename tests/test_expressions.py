"""Edge cases of the column expressions and cleaners, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from borderlake.functions import expressions as X
from borderlake.operators import cleaning, modeling, profiling, quality, star
from borderlake.schemas import ADMISSIONS_SCHEMA, AIRPORT_CODES_SCHEMA, CITY_DEMOGRAPHICS_SCHEMA


def test_day_numbers(spark):
    rows = [(20545.0,), (20513.0,), (1.9,), (-1.0,), (-0.5,), (0.0,), (None,), (math.nan,), (math.inf,), (1e12,)]
    df = spark.createDataFrame(rows, "x double")
    got = [r[0] for r in df.select(X.epoch_days_to_date("x")).collect()]
    assert got == [dt.date(2016, 4, 1), dt.date(2016, 2, 29), dt.date(1960, 1, 2), dt.date(1959, 12, 31),
                   dt.date(1959, 12, 31), None, None, None, None, None]
    zero = df.where(F.col("x") == 0).select(X.epoch_days_to_date("x", zero_is_missing=False)).first()[0]
    assert zero == dt.date(1960, 1, 1)


def test_calendar_parts_use_iso_weeks(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2018, 12, 31),)], "d date")
    got = [tuple(r) for r in df.select(*modeling.calendar_parts("d")).collect()]
    assert got == [(2016, 1, 53, 1), (2018, 12, 1, 31)]


def test_split_coordinates(spark):
    df = spark.createDataFrame([("1.5, -2.5",), ("1.5",), ("unknown",), ("",), (" 3, x",)], "c string")
    got = [tuple(r) for r in df.select(*X.split_coordinates("c")).collect()]
    assert got == [(1.5, -2.5), (1.5, None), (None, None), (None, None), (3.0, None)]


def test_decode_visa(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("2",), ("3.0",), ("4",), (None,), ("x",), ("NaN",)], "v string")
    got = [r[0] for r in df.select(X.decode_visa("v")).collect()]
    assert got == ["Business", "Business", "Pleasure", "Student"] + ["Unclassified"] * 4


def test_surrogate_key_tells_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "b"), ("null", None)], "x string, y string")
    ids = [r[0] for r in df.select(X.surrogate_key("x", "y")).collect()]
    assert len(set(ids)) == 4 and all(i >= 0 for i in ids)
    again = [r[0] for r in df.repartition(3).orderBy("x", "y").select(X.surrogate_key("x", "y")).collect()]
    assert sorted(again) == sorted(ids)


def test_parse_date_rejects_bad_text(spark):
    df = spark.createDataFrame([("04012016",), ("13012016",), ("99999999",), ("D/S",), ("",), (None,), ("0401201",)], "s string")
    got = [r[0] for r in df.select(X.parse_date("s", "MMddyyyy")).collect()]
    assert got == [dt.date(2016, 4, 1)] + [None] * 6


def test_missing_profile_counts_nan_only_in_doubles(spark):
    df = spark.createDataFrame(
        [(1.0, ""), (math.nan, "NaN"), (None, None), (2.0, "a")], "d double, s string"
    )
    got = {r.column_name: (r.missing_count, r.missing_pct) for r in profiling.missing_profile(df).collect()}
    assert got == {"d": (2, 50.0), "s": (1, 25.0)}
    empty = profiling.missing_profile(df.where("false")).collect()
    assert [(r.column_name, r.missing_count, r.total_rows, r.missing_pct) for r in empty] == [
        ("d", 0, 0, None), ("s", 0, 0, None)
    ]
    wide = profiling.missing_counts(df.where("false")).collect()
    assert [tuple(r) for r in wide] == [(0, 0)]


def _admission(**kw):
    base = {f.name: (1.0 if f.dataType.typeName() == "double" else "x") for f in ADMISSIONS_SCHEMA.fields}
    base.update(kw)
    return tuple(base[n] for n in ADMISSIONS_SCHEMA.names)


def test_clean_immigration_ignores_dropped_columns(spark):
    rows = [_admission(cicid=1.0, occup=None), _admission(cicid=2.0, depdate=None),
            _admission(cicid=3.0, depdate=math.nan), _admission(cicid=4.0, gender="")]
    df = spark.createDataFrame(rows, ADMISSIONS_SCHEMA)
    got = sorted(r.cicid for r in cleaning.clean_immigration(df).collect())
    assert got == [1.0, 4.0]
    assert len(cleaning.clean_immigration(df).columns) == 24


def _city(city, race, **kw):
    base = dict(city=city, state="St", median_age=30.0, male_population=1, female_population=1,
                total_population=2, number_of_veterans=1, foreign_born=1, average_household_size=2.0,
                state_code="S1", race=race, count=5)
    base.update(kw)
    return tuple(base[n] for n in CITY_DEMOGRAPHICS_SCHEMA.names)


def test_clean_demographics_keeps_smallest_complete_row(spark):
    rows = [_city("A", "r1", median_age=None), _city("B", "r1", foreign_born=None),
            _city("C", "r1", average_household_size=math.nan), _city("D", "r1", count=9),
            _city("D", "r1", count=3), _city("D", "r1", median_age=None, count=1)]
    df = spark.createDataFrame(rows, CITY_DEMOGRAPHICS_SCHEMA)
    got = sorted((r.city, r["count"]) for r in cleaning.clean_demographics(df).collect())
    assert got == [("A", 5), ("D", 3)]


def _airport(ident, iata, **kw):
    base = dict(ident=ident, type="small_airport", name="n", elevation_ft=1, continent=None,
                iso_country="US", iso_region="US-S1", municipality="m", gps_code="g", iata_code=iata,
                local_code=None, coordinates="1, 2")
    base.update(kw)
    return tuple(base[n] for n in AIRPORT_CODES_SCHEMA.names)


def test_clean_airports_drops_incomplete_before_dedupe(spark):
    rows = [_airport("A1", "XYZ", municipality=None), _airport("B2", "XYZ"), _airport("C3", None),
            _airport("D4", "QQQ"), _airport("C0", "QQQ")]
    df = spark.createDataFrame(rows, AIRPORT_CODES_SCHEMA)
    got = sorted((r.iata_code, r.ident) for r in cleaning.clean_airports(df).collect())
    assert got == [("QQQ", "C0"), ("XYZ", "B2")]


def test_demographics_dimension_reads_real_columns(spark):
    df = spark.createDataFrame([_city("A", "r1", state_code="S1")], CITY_DEMOGRAPHICS_SCHEMA)
    row = modeling.build_dim_demographics(df).first()
    assert row.state_code == "S1" and row.total_veterans == 1


def test_fact_keeps_cicid_with_two_airlines(spark):
    rows = [_admission(cicid=7.0, airline="A1", arrdate=20545.0, depdate=20550.0),
            _admission(cicid=7.0, airline="A2", arrdate=20545.0, depdate=20550.0),
            _admission(cicid=7.0, airline="A2", arrdate=20545.0, depdate=20550.0)]
    fact = modeling.build_fact_i94(cleaning.clean_immigration(spark.createDataFrame(rows, ADMISSIONS_SCHEMA)))
    assert fact.count() == 2
    assert quality.check_no_duplicates(fact, "f").first().violations == 0
    assert quality.check_unique(fact, ["cicid"], "f").first().violations == 1


def test_departure_calendar_skips_day_zero(spark):
    rows = [_admission(depdate=20545.0), _admission(depdate=20545.0), _admission(depdate=0.0)]
    dim = modeling.build_dim_departures(spark.createDataFrame(rows, ADMISSIONS_SCHEMA))
    assert [tuple(r) for r in dim.collect()] == [(dt.date(2016, 4, 1), 2016, 4, 13, 1)]


def test_state_population_counts_each_city_once(spark):
    demo = spark.createDataFrame(
        [("C", "St", "S1", f"r{i}", 100 + i, 1000, 50) for i in range(5)],
        "city string, state string, state_code string, race string, count bigint, total_population bigint, "
        "foreign_born bigint",
    )
    fact = spark.createDataFrame([(1, "S1"), (2, "S9")], "cicid bigint, arrival_state string")
    got = sorted((r.cicid, r.state_population, r.cities_listed) for r in star.join_demographics(fact, demo).collect())
    assert got == [(1, 1000, 1), (2, None, None)]


def test_drop_missing_in_subset_rejects_unknown_column(spark):
    df = spark.createDataFrame([(1.0,)], "a double")
    try:
        cleaning.drop_missing_in_subset(df, ["a", "nope"])
    except ValueError:
        return
    raise AssertionError("an unknown column must raise")


def test_drop_columns_ignores_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert cleaning.drop_columns(df, "b", "nope").columns == ["a"]


def test_dedupe_by_key_orders_nan_above_numbers(spark):
    df = spark.createDataFrame([(1.0, math.nan), (1.0, 5.0), (None, 2.0), (None, 1.0)], "k double, v double")
    got = sorted(((r.k if r.k is not None else -1), r.v) for r in cleaning.dedupe_by_key(df, ["k"]).collect())
    assert got == [(-1, 1.0), (1.0, 5.0)]
