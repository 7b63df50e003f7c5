"""Jobs that build, write, read back and check lake tables.

Tables are written under ``session.work_dir`` (inside ``spark.checkpoint.dir``),
a new folder for every run; each job returns what it wrote as read back, so the result no longer depends on the raw input's lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from borderlake.operators import quality
from borderlake.operators.cleaning import tasks_for
from borderlake.plans import tables
from borderlake.plans.pipeline import (
    MONTHLY_FACT_PARTITIONS, RawInputs, build_lake as build_lake_at, load_month, monthly_refresh as refresh_at, write_tables,
)
from borderlake.plans.sql_text import (
    AIRPORTS_CTE,
    ARRIVALS_CTE,
    CLEAN_AIRPORTS_CTE,
    CLEAN_DEMOGRAPHICS_CTE,
    CLEANED_CTE,
    DEMOGRAPHICS_CTE,
    DEPARTURES_CTE,
    FACT_CTE,
    IMMIGRANTS_CTE,
    with_ctes,
)
from borderlake.schemas import (
    AIRPORTS,
    ARRIVALS,
    DEMOGRAPHICS,
    DEPARTURES,
    I94_FACT,
    IMMIGRANTS,
    LAKE_TABLES,
    TableSpec,
)
from borderlake.session import work_dir
from borderlake.sources.readers import ingest_raw
from borderlake.sources import lake
from borderlake.sources.compaction import compact_table


def _write_and_read(spark: SparkSession, df: DataFrame, spec: TableSpec, job: str, source_dir: str) -> DataFrame:
    root = work_dir(spark, job, source_dir)
    lake.write_table(df, root, spec)
    return lake.read_table(spark, root, spec)


def build_fact_i94(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the admissions fact (partitioned by year) and return it as read back."""
    return _write_and_read(spark, tables.fact(spark, source_dir), I94_FACT, "build_fact_i94", source_dir)


BUILD_FACT_I94_SQL = with_ctes(CLEANED_CTE, FACT_CTE) + "SELECT * FROM fact"


def build_dim_immigrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the traveller dimension (partitioned by birth_country) and return it as read back."""
    return _write_and_read(spark, tables.immigrants(spark, source_dir), IMMIGRANTS, "build_dim_immigrants", source_dir)


BUILD_DIM_IMMIGRANTS_SQL = with_ctes(CLEANED_CTE, IMMIGRANTS_CTE) + "SELECT * FROM immigrants"


def build_dim_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean airport listings, write the airport dimension (partitioned by country), read it back."""
    return _write_and_read(spark, tables.airports(spark, source_dir), AIRPORTS, "build_dim_airports", source_dir)


BUILD_DIM_AIRPORTS_SQL = with_ctes(CLEAN_AIRPORTS_CTE, AIRPORTS_CTE) + "SELECT * FROM airports"


def build_dim_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean city demographics, write the dimension (partitioned by city), read it back."""
    return _write_and_read(spark, tables.demographics(spark, source_dir), DEMOGRAPHICS, "build_dim_demographics", source_dir)


BUILD_DIM_DEMOGRAPHICS_SQL = with_ctes(CLEAN_DEMOGRAPHICS_CTE, DEMOGRAPHICS_CTE) + "SELECT * FROM demographics"


def build_dim_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the calendar of observed arrival dates (partitioned by year), read it back."""
    return _write_and_read(spark, tables.arrivals(spark, source_dir), ARRIVALS, "build_dim_arrivals", source_dir)


BUILD_DIM_ARRIVALS_SQL = with_ctes(CLEANED_CTE, ARRIVALS_CTE) + "SELECT * FROM arrivals"


def build_dim_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the calendar of observed departure dates (partitioned by year), read it back."""
    return _write_and_read(spark, tables.departures(spark, source_dir), DEPARTURES, "build_dim_departures", source_dir)


BUILD_DIM_DEPARTURES_SQL = with_ctes(CLEANED_CTE, DEPARTURES_CTE) + "SELECT * FROM departures"


def raw_inputs(spark: SparkSession, source_dir: str) -> RawInputs:
    return RawInputs(
        tables.admissions(spark, source_dir),
        tables.airport_codes(spark, source_dir),
        tables.city_demographics(spark, source_dir),
    )


def build_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, write and check the whole lake; returns the 12 check rows.

    Raw rows that do not fit their declared schema are kept, and counted, in the lake's folder ``_aside``.
    """
    root = work_dir(spark, "build_lake", source_dir)
    names = ("admissions", "airport_codes", "city_demographics")
    inputs = RawInputs(*[ingest_raw(spark, source_dir, n, f"{root}/_aside") for n in names])
    return build_lake_at(spark, inputs, root)


ALL_STAR_CTES = with_ctes(
    CLEANED_CTE, FACT_CTE, IMMIGRANTS_CTE, ARRIVALS_CTE, DEPARTURES_CTE,
    CLEAN_AIRPORTS_CTE, AIRPORTS_CTE, CLEAN_DEMOGRAPHICS_CTE, DEMOGRAPHICS_CTE,
)

_LAKE_KEYS = [("i94_fact", "fact", "cicid"), ("immigrants", "immigrants", "cicid"),
              ("airports", "airports", "airport_iata_code"), ("demographics", "demographics", "unique_id"),
              ("arrivals", "arrivals", "arrdate"), ("departures", "departures", "depdate")]


def _checks_sql(kind: str) -> str:
    parts = []
    for name, cte, key in _LAKE_KEYS:
        if kind == "key_not_null":
            v = f"(SELECT count(*) FROM {cte} WHERE {key} IS NULL)"
        elif kind == "no_duplicate_rows":
            v = f"((SELECT count(*) FROM {cte}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {cte})))"
        else:
            v = f"((SELECT count(*) FROM {cte}) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {cte})))"
        parts.append(f"SELECT '{name}' AS table_name, '{kind}' AS check_name, CAST({v} AS BIGINT) AS violations")
    return " UNION ALL ".join(parts)


BUILD_LAKE_SQL = ALL_STAR_CTES + (
    "SELECT table_name, check_name, violations, violations = 0 AS passed FROM ("
    + _checks_sql("key_not_null") + " UNION ALL " + _checks_sql("no_duplicate_rows") + ")"
)


def monthly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all six tables from every delivered month; row counts as read back."""
    root = work_dir(spark, "monthly_refresh", source_dir)
    return refresh_at(spark, raw_inputs(spark, source_dir), root)


MONTHLY_REFRESH_SQL = ALL_STAR_CTES + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {cte}" for name, cte, _ in _LAKE_KEYS
)


def load_every_month(spark: SparkSession, source_dir: str, root: str) -> list[DataFrame]:
    """Load every delivered file month into the lake at ``root``, in calendar order; returns the loads' reports.

    The delivered records are first dealt into one folder per file month, so that each
    load reads its own month and no other.
    """
    sources = raw_inputs(spark, source_dir)
    delivered = f"{root}/_delivered"
    file_month = ["i94yr", "i94mon"]
    with lake.unsorted_writes(spark):
        sources.admissions.write.partitionBy(*file_month).parquet(delivered)
    by_month = spark.read.schema(sources.admissions.schema).parquet(delivered).select(*sources.admissions.columns)
    months = sorted(
        (int(r[0]), int(r[1])) for r in by_month.select(*file_month).distinct().collect() if r[0] is not None and r[1] is not None)
    inputs = RawInputs(by_month, sources.airport_codes, sources.city_demographics)
    return [load_month(spark, inputs, root, year, month) for year, month in months]


def incremental_month_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivered file month, one at a time in calendar order, into a new lake.

    Each load replaces only its own fact month and appends missing dimension
    rows; the result stacks the per-load reports.
    """
    return reduce(DataFrame.unionByName, load_every_month(spark, source_dir, work_dir(spark, "incremental_month_load", source_dir)))


def compact_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every month into a new lake, then merge the small files that this leaves.

    One row per table: its rows as read back, and its data files before and after.
    """
    root = work_dir(spark, "compact_lake", source_dir)
    load_every_month(spark, source_dir, root)
    return compact_tables(spark, root, {I94_FACT.name: MONTHLY_FACT_PARTITIONS})


def compact_tables(spark: SparkSession, root: str, partitions: dict[str, list[str]]) -> DataFrame:
    """Compact the six tables of a lake; ``partitions`` names the folders of those not laid out as their spec says."""
    report = []
    for spec in LAKE_TABLES:
        before, after = compact_table(spark, root, spec, partitions.get(spec.name))
        report.append((spec.name, lake.read_table(spark, root, spec).count(), before, after))
    return spark.createDataFrame(report, "table_name string, row_count bigint, files_before bigint, files_after bigint")


# File month read back by ``lake_scan``.
SCAN_YEAR, SCAN_MONTH = 2016, 4


def lake_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """One file month of the written fact, read with partition pruning on year."""
    root = work_dir(spark, "lake_scan", source_dir)
    lake.write_table(tables.fact(spark, source_dir), root, I94_FACT)
    return lake.read_month(spark, root, SCAN_YEAR, SCAN_MONTH)


LAKE_SCAN_SQL = with_ctes(CLEANED_CTE, FACT_CTE) + f"SELECT * FROM fact WHERE year = {SCAN_YEAR} AND i94_month = {SCAN_MONTH}"


def lake_scan_latest_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest file month of the written fact, found in the table itself."""
    root = work_dir(spark, "lake_scan_latest_month", source_dir)
    lake.write_table(tables.fact(spark, source_dir), root, I94_FACT)
    return lake.read_latest_month(spark, root)


LAKE_SCAN_LATEST_MONTH_SQL = with_ctes(CLEANED_CTE, FACT_CTE) + (
    "SELECT * FROM fact WHERE (year, i94_month) = (SELECT (year, i94_month) FROM fact ORDER BY year DESC, i94_month DESC LIMIT 1)"
)


def partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the traveller dimension partitioned by birth_country twice; read the result back."""
    root = work_dir(spark, "partitioned_write", source_dir)
    dim = tables.immigrants(spark, source_dir)
    path = lake.table_location(root, IMMIGRANTS.name)
    lake.write_partitioned(dim, path, "birth_country")
    lake.write_partitioned(dim, path, "birth_country")
    return lake.read_partitioned(spark, path, IMMIGRANTS)


PARTITIONED_WRITE_SQL = BUILD_DIM_IMMIGRANTS_SQL


def sql_over_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the six lake tables as temporary views and run a user query over them.

    The query shown counts fact rows per address state joined to its listed
    population; any SQL over the views works the same way.
    """
    root = work_dir(spark, "sql_over_views", source_dir)
    write_tables(raw_inputs(spark, source_dir), root)
    register_views(spark, root)
    return spark.sql(
        "SELECT f.arrival_state, count(*) AS admissions, max(d.state_population) AS state_population "
        "FROM i94_fact f LEFT JOIN (SELECT state_code, sum(pop) AS state_population FROM "
        "(SELECT city, state, state_code, max(total_population) AS pop FROM demographics "
        "GROUP BY city, state, state_code) GROUP BY state_code) d ON f.arrival_state = d.state_code "
        "GROUP BY f.arrival_state"
    )


def register_views(spark: SparkSession, root: str, specs=LAKE_TABLES) -> list[str]:
    """Expose lake tables under ``root`` as temporary views named after the tables."""
    names = []
    for spec in specs:
        lake.read_table(spark, root, spec).createOrReplaceTempView(spec.name)
        names.append(spec.name)
    return names


def _star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    st = tables.Star(spark, source_dir)
    return {
        "i94_fact": st.fact,
        "immigrants": st.immigrants,
        "airports": st.airports,
        "demographics": st.demographics,
        "arrivals": st.arrivals,
        "departures": st.departures,
    }


def check_key_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a NULL primary key in each of the six lake tables."""
    star = _star(spark, source_dir)
    return quality.union_all(
        quality.check_not_null(star[s.name], s.key, s.name) for s in LAKE_TABLES
    )


CHECK_KEY_NOT_NULL_SQL = ALL_STAR_CTES + (
    "SELECT table_name, check_name, violations, violations = 0 AS passed FROM (" + _checks_sql("key_not_null") + ")"
)

_RAW_KEYS = [("admissions", ["cicid"]), ("airport_codes", ["ident"]),
             ("city_demographics", ["city", "state", "state_code", "race"])]


def _raw_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "admissions": tables.admissions(spark, source_dir),
        "airport_codes": tables.airport_codes(spark, source_dir),
        "city_demographics": tables.city_demographics(spark, source_dir),
    }


def check_no_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus copies of whole rows in the six lake tables and the three raw inputs."""
    star = _star(spark, source_dir)
    raw = _raw_sources(spark, source_dir)
    return quality.union_all(
        [quality.check_no_duplicates(star[s.name], s.name) for s in LAKE_TABLES]
        + [quality.check_no_duplicates(raw[n], n, tasks_for(raw[n])) for n, _ in _RAW_KEYS]
    )


def _raw_checks_sql(kind: str) -> str:
    parts = []
    for name, keys in _RAW_KEYS:
        cols = "*" if kind == "no_duplicate_rows" else ", ".join(keys)
        v = f"((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name})))"
        parts.append(f"SELECT '{name}' AS table_name, '{kind}' AS check_name, CAST({v} AS BIGINT) AS violations")
    return " UNION ALL ".join(parts)


CHECK_NO_DUPLICATE_ROWS_SQL = ALL_STAR_CTES + (
    "SELECT table_name, check_name, violations, violations = 0 AS passed FROM ("
    + _checks_sql("no_duplicate_rows") + " UNION ALL " + _raw_checks_sql("no_duplicate_rows") + ")"
)


def check_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows beyond the first per key value in the six lake tables and three raw inputs."""
    star = _star(spark, source_dir)
    raw = _raw_sources(spark, source_dir)
    return quality.union_all(
        [quality.check_unique(star[s.name], s.key, s.name) for s in LAKE_TABLES]
        + [quality.check_unique(raw[n], keys, n) for n, keys in _RAW_KEYS]
    )


CHECK_KEY_UNIQUE_SQL = ALL_STAR_CTES + (
    "SELECT table_name, check_name, violations, violations = 0 AS passed FROM ("
    + _checks_sql("key_unique") + " UNION ALL " + _raw_checks_sql("key_unique") + ")"
)

# Fact references: fact column, dimension, dimension column.
FACT_REFERENCES = (
    ("cicid", "immigrants", "cicid"),
    ("arr_date", "arrivals", "arrdate"),
    ("dep_date", "departures", "depdate"),
    ("port_of_entry", "airports", "airport_iata_code"),
    ("arrival_state", "demographics", "state_code"),
)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose non-NULL reference has no row in its dimension (five rows)."""
    star = _star(spark, source_dir)
    fact = star["i94_fact"]
    return quality.union_all(
        quality.check_references(fact, col, star[dim], dim_col) for col, dim, dim_col in FACT_REFERENCES
    )


CHECK_FOREIGN_KEYS_SQL = ALL_STAR_CTES + (
    "SELECT table_name, check_name, violations, violations = 0 AS passed FROM (" + " UNION ALL ".join(
        f"SELECT 'i94_fact' AS table_name, 'fk_{col}' AS check_name, CAST(count(*) AS BIGINT) AS violations "
        f"FROM fact WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {dc} FROM {dim} WHERE {dc} IS NOT NULL)"
        for col, dim, dc in FACT_REFERENCES
    ) + ")"
)
