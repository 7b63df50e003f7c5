"""Jobs that join the star and answer aggregate questions over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderlake.operators import analytics, star, travel
from borderlake.operators.approx import heavy_hitters, stratified_sample
from borderlake.operators.summary import ATTRIBUTES, COLUMNS, LEVELS, dashboard_summary
from borderlake.plans import tables
from borderlake.plans.sql_text import (
    AIRPORTS_CTE,
    CLEAN_AIRPORTS_CTE,
    CLEAN_DEMOGRAPHICS_CTE,
    DEMOGRAPHICS_CTE,
    LABELS_CTE,
    STAR,
    VISA_SQL,
    code_text_sql,
    day_sql,
    whole_sql,
    with_ctes,
)
from borderlake.schemas import ADMISSIONS_SCHEMA, I94_FACT
from borderlake.session import work_dir

FACT_COLS = ", ".join(f"f.{c}" for c in I94_FACT.columns)
STAR_WITH_PLACES = STAR.rstrip() + ", " + ", ".join(
    [CLEAN_AIRPORTS_CTE, AIRPORTS_CTE, CLEAN_DEMOGRAPHICS_CTE, DEMOGRAPHICS_CTE, LABELS_CTE]
) + " "

# Per state code: summed city population and foreign-born, number of listed cities.
STATE_POPULATION_CTE = (
    "state_pop AS (SELECT state_code, CAST(sum(pop) AS BIGINT) AS state_population, CAST(sum(fb) AS BIGINT) AS "
    "state_foreign_born, CAST(count(*) AS BIGINT) AS cities_listed FROM (SELECT city, state, state_code, "
    "max(total_population) AS pop, max(foreign_born) AS fb FROM demographics GROUP BY city, state, state_code) "
    "GROUP BY state_code)"
)


def join_immigrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with the attributes of each traveller row of its cicid."""
    st = tables.Star(spark, source_dir)
    return star.join_immigrants(st.fact, st.immigrants)


JOIN_IMMIGRANTS_SQL = STAR + (
    f"SELECT {FACT_COLS}, i.birth_year, i.age, i.sex, i.birth_country, i.res_country, i.visa_type, "
    "i.visa_desc, i.valid_till_date FROM fact f LEFT JOIN immigrants i ON f.cicid = i.cicid"
)


def join_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with the calendar parts of its arrival date."""
    st = tables.Star(spark, source_dir)
    return star.join_arrivals(st.fact, st.arrivals)


JOIN_ARRIVALS_SQL = STAR + (
    f"SELECT {FACT_COLS}, a.year AS arr_year, a.month AS arr_month, a.week AS arr_week, a.day AS arr_day "
    "FROM fact f LEFT JOIN arrivals a ON f.arr_date = a.arrdate"
)


def join_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with the calendar parts of its departure date."""
    st = tables.Star(spark, source_dir)
    return star.join_departures(st.fact, st.departures)


JOIN_DEPARTURES_SQL = STAR + (
    f"SELECT {FACT_COLS}, d.year AS dep_year, d.month AS dep_month, d.week AS dep_week, d.day AS dep_day "
    "FROM fact f LEFT JOIN departures d ON f.dep_date = d.depdate"
)


def join_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with the airport whose IATA code equals its port code."""
    st = tables.Star(spark, source_dir)
    return star.join_airports(st.fact, st.written("airports"))


JOIN_AIRPORTS_SQL = STAR_WITH_PLACES + (
    f"SELECT {FACT_COLS}, a.airport_name, a.airport_type, a.airport_mun, a.airport_region, a.latitude, a.longitude "
    "FROM fact f LEFT JOIN airports a ON f.port_of_entry = a.airport_iata_code"
)


def join_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with its address state's listed population, counting each city once."""
    st = tables.Star(spark, source_dir)
    return star.join_demographics(st.fact, st.written("demographics"))


JOIN_DEMOGRAPHICS_SQL = STAR_WITH_PLACES.rstrip() + ", " + STATE_POPULATION_CTE + (
    f" SELECT {FACT_COLS}, s.state_population, s.state_foreign_born, s.cities_listed "
    "FROM fact f LEFT JOIN state_pop s ON f.arrival_state = s.state_code"
)


def star_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air admissions and distinct travellers by arrival month, visa purpose, airport type and population of the address state.

    Shows the generic ``star.star_aggregate``: only the dimensions named are
    joined, the filter (air arrivals) applies to joined rows, then one grouped
    aggregate runs.
    """
    st = tables.Star(spark, source_dir)
    return star.star_aggregate(
        st.fact,
        by=["arr_year", "arr_month", "visa_desc", "airport_type", "state_population"],
        measures={
            "admissions": F.count(F.lit(1)),
            "travellers": F.count_distinct("cicid"),
        },
        where=F.col("mode") == 1,
        immigrants=st.immigrants,
        arrivals=st.arrivals,
        airports=st.written("airports"),
        demographics=st.written("demographics"),
    )


def refresh_dashboard_summary(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Admissions from the grand total down to month, port, visa purpose and travel mode.

    The table replaces what ``target`` held, by default a new folder of the job.
    """
    st = tables.Star(spark, source_dir)
    summary = dashboard_summary(star.join_immigrants(st.fact, st.immigrants.select("cicid", "visa_desc")))
    path = target or work_dir(spark, "refresh_dashboard_summary", source_dir)
    summary.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(summary.schema).parquet(path)


def _level_sql(level: tuple[str, ...]) -> str:
    own = [c for attribute in level for c in ATTRIBUTES[attribute]]
    types = {f.name: "VARCHAR" if f.dataType.typeName() == "string" else "INTEGER" for f in I94_FACT.schema.fields} | {"visa_desc": "VARCHAR"}
    columns = ", ".join(c if c in own else f"CAST(NULL AS {types[c]}) AS {c}" for c in COLUMNS)
    return (
        f"SELECT '{'+'.join(level) or 'total'}' AS level, {columns}, count(*) AS admissions, count(DISTINCT cicid) AS records, "
        f"count(stay) AS stays, avg(stay) AS avg_stay_days FROM joined" + (f" GROUP BY {', '.join(own)}" if own else "")
    )


REFRESH_DASHBOARD_SUMMARY_SQL = STAR.rstrip() + (
    ", joined AS (SELECT f.*, i.visa_desc, CASE WHEN f.dep_date >= f.arr_date THEN f.dep_date - f.arr_date END AS stay "
    "FROM fact f LEFT JOIN immigrants i ON f.cicid = i.cicid) " + " UNION ALL ".join(map(_level_sql, LEVELS))
)


def monthly_admissions_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions per arrival year and month by visa purpose."""
    st = tables.Star(spark, source_dir)
    return analytics.monthly_admissions_by_visa(st.fact, st.immigrants, st.arrivals)


MONTHLY_ADMISSIONS_BY_VISA_SQL = STAR + (
    "SELECT a.year, a.month, i.visa_desc, CAST(count(*) AS BIGINT) AS admissions FROM fact f "
    "LEFT JOIN immigrants i ON f.cicid = i.cicid LEFT JOIN arrivals a ON f.arr_date = a.arrdate "
    "GROUP BY a.year, a.month, i.visa_desc"
)


def arrivals_by_port_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions and distinct travellers per file month and port, naming each port."""
    return analytics.arrivals_by_port_month(tables.fact(spark, source_dir), tables.code_labels(spark, source_dir))


ARRIVALS_BY_PORT_MONTH_SQL = (
    STAR.rstrip() + ", " + LABELS_CTE + " "
    "SELECT f.year, f.i94_month, f.port_of_entry, p.label AS port_name, CAST(count(*) AS BIGINT) AS admissions, "
    "CAST(count(DISTINCT f.cicid) AS BIGINT) AS records FROM fact f "
    "LEFT JOIN (SELECT code, label FROM labels WHERE list_name = 'admprtl') p ON trim(f.port_of_entry) = p.code "
    "GROUP BY f.year, f.i94_month, f.port_of_entry, p.label"
)


def arrivals_by_origin_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions per origin country and visa purpose, with the country's name and code class."""
    st = tables.Star(spark, source_dir)
    return analytics.arrivals_by_origin_country(st.fact, st.immigrants, st.code_labels)


ARRIVALS_BY_ORIGIN_COUNTRY_SQL = STAR.rstrip() + ", " + LABELS_CTE + (
    " SELECT g.birth_country, g.visa_desc, c.label AS country_name, coalesce(c.code_class, 'unlisted') AS code_class, "
    "g.admissions FROM (SELECT i.birth_country, i.visa_desc, CAST(count(*) AS BIGINT) AS admissions FROM fact f "
    "LEFT JOIN immigrants i ON f.cicid = i.cicid GROUP BY i.birth_country, i.visa_desc) g "
    "LEFT JOIN (SELECT code, label, code_class FROM classified WHERE list_name = 'admcntyl') c "
    "ON CAST(g.birth_country AS VARCHAR) = c.code"
)


def visitors_per_state_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions per 100,000 residents of listed cities in each address state."""
    return analytics.visitors_per_state_population(
        tables.fact(spark, source_dir), tables.demographics(spark, source_dir)
    )


VISITORS_PER_STATE_POPULATION_SQL = STAR_WITH_PLACES.rstrip() + ", " + STATE_POPULATION_CTE + (
    " SELECT s.state_code, CAST(coalesce(c.n, 0) AS BIGINT) AS admissions, s.state_population, "
    "CAST(100000.0 * coalesce(c.n, 0) / NULLIF(s.state_population, 0) AS DOUBLE) AS per_100k FROM state_pop s "
    "LEFT JOIN (SELECT arrival_state, count(*) AS n FROM fact GROUP BY arrival_state) c ON s.state_code = c.arrival_state"
)

# Joined rows with their stay in days, or NULL when not measurable.
STAYS_CTE = (
    "stays AS (SELECT i.visa_desc, CASE WHEN f.arr_date IS NOT NULL AND f.dep_date IS NOT NULL "
    "AND f.dep_date >= f.arr_date THEN CAST(f.dep_date - f.arr_date AS INTEGER) END AS stay FROM fact f "
    "LEFT JOIN immigrants i ON f.cicid = i.cicid)"
)


def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stay length summary (count, excluded, min, max, mean, lower median) per visa purpose."""
    st = tables.Star(spark, source_dir)
    return analytics.stay_length_by_visa(st.fact, st.immigrants)


STAY_LENGTH_BY_VISA_SQL = STAR.rstrip() + ", " + STAYS_CTE + (
    " SELECT visa_desc, CAST(count(stay) AS BIGINT) AS stays, CAST(count(*) - count(stay) AS BIGINT) AS excluded, "
    "CAST(min(stay) AS INTEGER) AS min_days, CAST(max(stay) AS INTEGER) AS max_days, CAST(avg(stay) AS DOUBLE) AS avg_days, "
    "CAST(quantile_disc(stay, 0.5) AS INTEGER) AS median_days FROM stays GROUP BY visa_desc"
)


def approx_stay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate stay quartiles and 90th/99th percentiles per visa purpose."""
    st = tables.Star(spark, source_dir)
    return analytics.approx_stay_quantiles(st.fact, st.immigrants)


def overstay_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that left after their admitted-until date, or had not left by the end of the data."""
    return analytics.overstay_candidates(tables.admissions(spark, source_dir))


OVERSTAY_CANDIDATES_SQL = (
    f"WITH r AS (SELECT {whole_sql('cicid', 'BIGINT')} AS cicid, {day_sql('arrdate')} AS arr_date, {day_sql('depdate')} AS dep_date, "
    "CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until "
    "FROM admissions), versions AS (SELECT cicid, arr_date, admitted_until, max(dep_date) AS departure, "
    "(SELECT max(arr_date) FROM r) AS cutoff FROM r WHERE admitted_until IS NOT NULL GROUP BY cicid, arr_date, admitted_until) "
    "SELECT cicid, arr_date, admitted_until, CASE WHEN departure IS NULL THEN 'no_departure' ELSE 'late_departure' END AS status, "
    "CAST(coalesce(departure, cutoff) - admitted_until AS INTEGER) AS days_over FROM versions "
    "WHERE coalesce(departure, cutoff) > admitted_until"
)


def weekly_arrivals_iso(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions per ISO week-year and week with the week's Monday."""
    return analytics.weekly_arrivals_iso(tables.fact(spark, source_dir))


WEEKLY_ARRIVALS_ISO_SQL = STAR + (
    "SELECT CAST(isoyear(arr_date) AS INTEGER) AS week_year, CAST(weekofyear(arr_date) AS INTEGER) AS week, "
    "CAST(min(date_trunc('week', arr_date)) AS DATE) AS first_day, CAST(count(*) AS BIGINT) AS admissions "
    "FROM fact WHERE arr_date IS NOT NULL GROUP BY 1, 2"
)


def top_ports_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest ports of each file month with their share of the month."""
    return analytics.top_ports_per_month(tables.fact(spark, source_dir))


TOP_PORTS_PER_MONTH_SQL = STAR + (
    "SELECT year, i94_month, CAST(rnk AS INTEGER) AS rank, port_of_entry, admissions, "
    "CAST(admissions / tot AS DOUBLE) AS share FROM (SELECT year, i94_month, port_of_entry, "
    "CAST(count(*) AS BIGINT) AS admissions, row_number() OVER (PARTITION BY year, i94_month ORDER BY count(*) DESC, "
    "port_of_entry ASC) AS rnk, sum(count(*)) OVER (PARTITION BY year, i94_month) AS tot FROM fact "
    "GROUP BY year, i94_month, port_of_entry) WHERE rnk <= 10"
)


def airline_share_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier's share of air admissions at each port."""
    return analytics.airline_share_by_port(tables.fact(spark, source_dir))


AIRLINE_SHARE_BY_PORT_SQL = STAR + (
    "SELECT port_of_entry, airline, CAST(count(*) AS BIGINT) AS admissions, "
    "CAST(count(*) / sum(count(*)) OVER (PARTITION BY port_of_entry) AS DOUBLE) AS share "
    "FROM fact WHERE mode = 1 GROUP BY port_of_entry, airline"
)


def daily_presence_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals, departures and travellers present on every day of the arrival span."""
    return analytics.daily_presence_count(tables.fact(spark, source_dir))


DAILY_PRESENCE_COUNT_SQL = STAR.rstrip() + (
    ", trips AS (SELECT cicid, arr_date, max(dep_date) AS dep_date FROM fact WHERE arr_date IS NOT NULL "
    "GROUP BY cicid, arr_date), days AS (SELECT CAST(unnest(generate_series(min(arr_date), max(arr_date), "
    "INTERVAL 1 DAY)) AS DATE) AS day FROM trips), last_day AS (SELECT max(arr_date) AS hi FROM trips) "
    "SELECT d.day, (SELECT CAST(count(*) AS BIGINT) FROM trips t WHERE t.arr_date = d.day) AS arrivals, "
    "(SELECT CAST(count(*) AS BIGINT) FROM trips t WHERE t.dep_date = d.day) AS departures, "
    "(SELECT CAST(count(*) AS BIGINT) FROM trips t WHERE t.arr_date <= d.day AND "
    "(t.dep_date IS NULL OR (t.dep_date > t.arr_date AND d.day < t.dep_date) OR (t.dep_date <= t.arr_date AND d.day = t.arr_date))) "
    "AS present FROM days d"
)


def late_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly file: records arriving before, after or without a date relative to the file month."""
    return analytics.late_record_report(tables.admissions(spark, source_dir))


LATE_RECORD_REPORT_SQL = (
    f"WITH r AS (SELECT CAST(trunc(i94yr) AS INTEGER) AS fy, CAST(trunc(i94mon) AS INTEGER) AS fm, "
    f"{day_sql('arrdate')} AS arr FROM admissions), m AS (SELECT *, make_date(fy, fm, 1) AS first FROM r) "
    "SELECT fy AS file_year, fm AS file_month, CAST(count(*) AS BIGINT) AS records, "
    "CAST(count(*) FILTER (WHERE arr < first) AS BIGINT) AS late, "
    "CAST(count(*) FILTER (WHERE arr > last_day(first)) AS BIGINT) AS future, "
    "CAST(count(*) FILTER (WHERE arr IS NULL) AS BIGINT) AS no_date, "
    "CAST(max(CASE WHEN arr < first THEN first - arr END) AS INTEGER) AS max_days_late FROM m GROUP BY fy, fm"
)


def mode_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of records per travel mode in each file month."""
    return analytics.mode_share_by_month(tables.admissions(spark, source_dir), tables.code_labels(spark, source_dir))


MODE_SHARE_BY_MONTH_SQL = with_ctes(LABELS_CTE) + (
    f"SELECT file_year, file_month, mode_name, CAST(count(*) AS BIGINT) AS records, "
    "CAST(count(*) / sum(count(*)) OVER (PARTITION BY file_year, file_month) AS DOUBLE) AS share FROM ("
    f"SELECT CAST(trunc(a.i94yr) AS INTEGER) AS file_year, CAST(trunc(a.i94mon) AS INTEGER) AS file_month, "
    f"CASE WHEN {code_text_sql('a.i94mode')} IS NULL THEN 'missing' ELSE coalesce(m.label, 'unlisted') END AS mode_name "
    f"FROM admissions a LEFT JOIN (SELECT code, label FROM labels WHERE list_name = 'admmodel') m "
    f"ON {code_text_sql('a.i94mode')} = m.code) GROUP BY file_year, file_month, mode_name"
)


def age_band_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travellers per ten-year age band, sex and visa purpose."""
    return analytics.age_band_by_visa(tables.immigrants(spark, source_dir))


AGE_BAND_BY_VISA_SQL = STAR + (
    "SELECT CASE WHEN age BETWEEN 0 AND 120 THEN CAST(floor(age / 10) * 10 AS INTEGER) END AS age_band, sex, visa_desc, "
    "CAST(count(*) AS BIGINT) AS travellers FROM immigrants GROUP BY 1, 2, 3"
)


# Carriers holding at least this share of records are reported.
TOP_AIRLINE_SHARE = 0.01


def approx_top_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers with at least 1 percent of records, found in one pass with bounded memory."""
    return heavy_hitters(tables.admissions(spark, source_dir), "airline", TOP_AIRLINE_SHARE)


# Sampling probability per visa stratum (codes 1, 2, 3; every other value shares the default).
VISA_SAMPLE_FRACTIONS = {1.0: 0.01, 2.0: 0.01, 3.0: 0.01}
OTHER_VISA_FRACTION = 0.01
SAMPLE_SEED = 20160401


def stratified_sample_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable one-percent sample of admission records from each visa purpose."""
    df = tables.admissions(spark, source_dir)
    return stratified_sample(df, F.col("i94visa"), VISA_SAMPLE_FRACTIONS, OTHER_VISA_FRACTION, SAMPLE_SEED)


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def build_flights(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The flights behind the air arrivals, written to ``target``, by default a new folder of the job."""
    flights = travel.flights(tables.admissions(spark, source_dir))
    return _written(flights, target or work_dir(spark, "build_flights", source_dir))


BUILD_FLIGHTS_SQL = (
    f"WITH named AS (SELECT upper(trim(airline)) AS airline, upper(trim(fltno)) AS number, {day_sql('arrdate')} AS arr_date, "
    f"upper(trim(i94port)) AS port_code, cicid, {whole_sql('i94cit')} AS origin FROM admissions WHERE i94mode = 1), "
    "air AS (SELECT *, CASE WHEN ltrim(number, '0') = '' THEN '0' ELSE ltrim(number, '0') END AS flight_no FROM named "
    "WHERE regexp_full_match(number, '[0-9]+') AND airline <> '' AND arr_date IS NOT NULL), "
    "origins AS (SELECT airline, flight_no, arr_date, port_code, origin FROM air WHERE origin IS NOT NULL GROUP BY airline, flight_no, arr_date, port_code, origin QUALIFY row_number() "
    "OVER (PARTITION BY airline, flight_no, arr_date, port_code ORDER BY count(DISTINCT cicid) DESC, origin) = 1) "
    "SELECT a.airline, a.flight_no, a.arr_date, a.port_code, count(DISTINCT a.cicid) AS travellers, count(DISTINCT a.origin) AS origins, "
    "any_value(o.origin) AS main_origin FROM air a LEFT JOIN origins o ON a.airline = o.airline AND a.flight_no = o.flight_no "
    "AND a.arr_date = o.arr_date AND a.port_code = o.port_code GROUP BY a.airline, a.flight_no, a.arr_date, a.port_code"
)


def publish_open_counts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Admission counts in which every figure stands for ten records or more, written to ``target``."""
    counts = travel.open_counts(tables.admissions(spark, source_dir))
    return _written(counts, target or work_dir(spark, "publish_open_counts", source_dir))


def _open_counts_sql() -> str:
    every = travel.OPEN_LEVELS[0]
    order = ", ".join(f'"{n}" ASC NULLS LAST' for n in ADMISSIONS_SCHEMA.names if n != "cicid")
    age = whole_sql("i94bir")
    steps = [
        f"left1 AS (SELECT {whole_sql('i94yr')} AS year, {whole_sql('i94mon')} AS i94_month, {VISA_SQL} AS visa_desc, "
        f"upper(trim(i94port)) AS port_code, {whole_sql('i94cit')} AS birth_country, gender AS sex, CASE WHEN ({age}) BETWEEN 0 AND 120 "
        f"THEN CAST(floor(({age}) / 10) * 10 AS INTEGER) END AS age_band FROM (SELECT * FROM admissions "
        f"QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY {order}) = 1))"
    ]
    found = []
    for level, columns in enumerate(travel.OPEN_LEVELS, 1):
        names = ", ".join(columns)
        shown = ", ".join(c if c in columns else f"NULL AS {c}" for c in every)
        steps.append(f"left{level + 1} AS (SELECT * FROM left{level} QUALIFY count(*) OVER (PARTITION BY {names}) < 10)")
        found.append(f"SELECT {level} AS level, {shown}, count(*) AS records FROM left{level} GROUP BY {names} HAVING count(*) >= 10")
    return "WITH " + ", ".join(steps) + " " + " UNION ALL ".join(found)


PUBLISH_OPEN_COUNTS_SQL = _open_counts_sql()


def stay_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of travellers still present after any number of days, per visa purpose."""
    return travel.stay_survival(tables.admissions(spark, source_dir))


STAY_SURVIVAL_SQL = (
    f"WITH r AS (SELECT cicid, {day_sql('arrdate')} AS arr, {day_sql('depdate')} AS dep, {VISA_SQL} AS visa_desc FROM admissions), "
    "stays AS (SELECT visa_desc, arr, max(dep) AS dep, (SELECT max(arr) FROM r) AS cutoff FROM r WHERE arr IS NOT NULL "
    "GROUP BY cicid, arr, visa_desc HAVING max(dep) IS NULL OR max(dep) >= arr), "
    "seen AS (SELECT visa_desc, coalesce(dep <= cutoff, false) AS over, least(coalesce(dep, cutoff), cutoff) - arr AS days FROM stays), "
    "risk AS (SELECT visa_desc, days, count(*) FILTER (WHERE over) AS ended, "
    "sum(count(*)) OVER (PARTITION BY visa_desc ORDER BY days DESC) AS at_risk FROM seen GROUP BY visa_desc, days) "
    "SELECT visa_desc, CAST(days AS INTEGER) AS stay_days, CAST(at_risk AS BIGINT) AS at_risk, ended, "
    "product(1 - ended / at_risk) OVER (PARTITION BY visa_desc ORDER BY days) AS still_present FROM risk WHERE ended > 0"
)
