"""Jobs for the cleaners, per-column functions and profiles over the delivered tables.

Each ``*_SQL`` constant is equivalent SQL (DuckDB) stating what the job beside it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderlake.functions.expressions import (
    decode_visa as visa_label,
    epoch_days_to_date as day_to_date,
    parse_date,
    split_coordinates as split_coords,
    surrogate_key as natural_id,
)
from borderlake.operators import cleaning, profiling
from borderlake.plans import tables
from borderlake.plans.sql_text import (
    CLEAN_AIRPORTS_CTE,
    CLEAN_DEMOGRAPHICS_CTE,
    CLEANED_CTE,
    VISA_SQL,
    day_sql,
    nan_sql,
    with_ctes,
)
from borderlake.schemas import ADMISSIONS_SCHEMA, AIRPORT_CODES_SCHEMA
from borderlake.session import work_dir
from borderlake.sources.readers import ingest_raw

ADMISSION_COLUMNS = ", ".join(f'"{n}"' for n in ADMISSIONS_SCHEMA.names)


def source_ingest(spark: SparkSession, source_dir: str, aside: str | None = None) -> DataFrame:
    """Admission records read under the declared schema.

    Rows that do not fit it, and their number, are kept under ``aside``, by default in a new folder of the job.
    """
    return ingest_raw(spark, source_dir, "admissions", aside or work_dir(spark, "source_ingest", source_dir))


SOURCE_INGEST_SQL = f"SELECT {ADMISSION_COLUMNS} FROM admissions"


def clean_immigration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission records without the four sparse columns and without incomplete rows."""
    return tables.cleaned_admissions(spark, source_dir)


CLEAN_IMMIGRATION_SQL = with_ctes(CLEANED_CTE) + "SELECT * FROM cleaned"


def clean_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """City demographics with complete city figures, one row per city, state and race."""
    return cleaning.clean_demographics(tables.city_demographics(spark, source_dir))


CLEAN_DEMOGRAPHICS_SQL = with_ctes(CLEAN_DEMOGRAPHICS_CTE) + "SELECT * FROM clean_demographics"


def clean_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete airport listings, one row per IATA code (smallest ident)."""
    return cleaning.clean_airports(tables.airport_codes(spark, source_dir))


CLEAN_AIRPORTS_SQL = with_ctes(CLEAN_AIRPORTS_CTE) + "SELECT * FROM clean_airports"


# Columns whose missing share is above this percentage are dropped unless spared.
SPARSE_THRESHOLD_PCT = 60.0
SPARED_COLUMNS = ("cicid",)


def drop_sparse_columns(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the admission records without columns too sparse to keep, and report on every column.

    The trimmed records go to ``target``, by default a new folder of the job.
    """
    report, table = cleaning.drop_sparse_columns(
        tables.admissions(spark, source_dir), SPARSE_THRESHOLD_PCT, SPARED_COLUMNS
    )
    table.write.mode("overwrite").parquet(target or work_dir(spark, "drop_sparse_columns", source_dir))
    return report


def _missing_union(table: str, schema, with_pct: bool) -> str:
    parts = []
    for f in schema.fields:
        q = f'"{f.name}"'
        miss = f"{q} IS NULL OR {nan_sql(q)}" if f.dataType.typeName() == "double" else f"{q} IS NULL"
        parts.append(
            f"SELECT '{f.name}' AS column_name, CAST(count(*) FILTER (WHERE {miss}) AS BIGINT) AS missing_count, "
            f"CAST(count(*) AS BIGINT) AS total_rows FROM {table}"
        )
    return " UNION ALL ".join(parts)


DROP_SPARSE_COLUMNS_SQL = (
    "SELECT column_name, CAST(100.0 * missing_count / NULLIF(total_rows, 0) AS DOUBLE) AS missing_pct, "
    f"coalesce(100.0 * missing_count / NULLIF(total_rows, 0) > {SPARSE_THRESHOLD_PCT} AND column_name <> 'cicid', false) AS dropped "
    f"FROM ({_missing_union('admissions', ADMISSIONS_SCHEMA, False)})"
)


def drop_incomplete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport listing rows with no NULL in any column."""
    return cleaning.drop_incomplete_rows(tables.airport_codes(spark, source_dir))


DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM airport_codes WHERE " + " AND ".join(
    f'"{n}" IS NOT NULL' for n in AIRPORT_CODES_SCHEMA.names
)

# Columns an admission record must carry for ``drop_missing_in_subset``.
REQUIRED_SUBSET = ("depdate", "i94addr", "gender")


def drop_missing_in_subset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission records with departure, address state and sex present; other columns may be missing."""
    return cleaning.drop_missing_in_subset(tables.admissions(spark, source_dir), REQUIRED_SUBSET)


DROP_MISSING_IN_SUBSET_SQL = (
    f"SELECT * FROM admissions WHERE depdate IS NOT NULL AND NOT {nan_sql('depdate')} "
    "AND i94addr IS NOT NULL AND gender IS NOT NULL"
)


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One admission record per distinct combination of all 28 values."""
    admissions = tables.admissions(spark, source_dir)
    return cleaning.distinct_rows(admissions, cleaning.tasks_for(admissions))


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM admissions"


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One admission record per cicid, the smallest by the other columns in table order."""
    admissions = tables.admissions(spark, source_dir)
    return cleaning.dedupe_by_key(admissions, ["cicid"], tasks=cleaning.tasks_for(admissions))


DEDUPE_BY_KEY_SQL = (
    f"SELECT {ADMISSION_COLUMNS} FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY "
    + ", ".join(f'"{n}" ASC NULLS LAST' for n in ADMISSIONS_SCHEMA.names if n != "cicid")
    + ") AS rn FROM admissions) WHERE rn = 1"
)

# Airport columns kept by ``project_rename``, with their new names.
AIRPORT_RENAMES = {
    "ident": "airport_ident",
    "name": "airport_name",
    "type": "airport_type",
    "iata_code": "airport_iata_code",
    "iso_country": "airport_country",
}


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport columns chosen and renamed from a mapping; every row kept."""
    df = tables.airport_codes(spark, source_dir)
    return df.select(*[F.col(src).alias(dst) for src, dst in AIRPORT_RENAMES.items()])


PROJECT_RENAME_SQL = "SELECT " + ", ".join(f'"{s}" AS {d}' for s, d in AIRPORT_RENAMES.items()) + " FROM airport_codes"

# Columns removed by ``drop_columns``; the last is deliberately not a column.
DEMOGRAPHICS_DROPPED = ("median_age", "count", "no_such_column")


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """City demographics without two columns; a name that is not a column is ignored."""
    return cleaning.drop_columns(tables.city_demographics(spark, source_dir), *DEMOGRAPHICS_DROPPED)


DROP_COLUMNS_SQL = (
    "SELECT city, state, male_population, female_population, total_population, number_of_veterans, "
    "foreign_born, average_household_size, state_code, race FROM city_demographics"
)


def epoch_days_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival and departure day numbers of every record turned into dates."""
    df = tables.admissions(spark, source_dir)
    return df.select("cicid", "arrdate", "depdate", day_to_date("arrdate").alias("arr_date"),
                     day_to_date("depdate").alias("dep_date"))


EPOCH_DAYS_TO_DATE_SQL = (
    f"SELECT cicid, arrdate, depdate, {day_sql('arrdate')} AS arr_date, {day_sql('depdate')} AS dep_date FROM admissions"
)


def split_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport coordinate text as numeric latitude and longitude."""
    df = tables.airport_codes(spark, source_dir)
    return df.select("ident", "coordinates", *split_coords("coordinates"))


SPLIT_COORDINATES_SQL = (
    "SELECT ident, coordinates, TRY_CAST(trim(string_split(coordinates, ',')[1]) AS DOUBLE) AS latitude, "
    "TRY_CAST(trim(string_split(coordinates, ',')[2]) AS DOUBLE) AS longitude FROM airport_codes"
)


def decode_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visa purpose of every record from its numeric code."""
    df = tables.admissions(spark, source_dir)
    return df.select("cicid", "i94visa", visa_label("i94visa").alias("visa_desc"))


DECODE_VISA_SQL = f"SELECT cicid, i94visa, {VISA_SQL} AS visa_desc FROM admissions"


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable 64-bit id for each distinct demographics natural key."""
    keys = tables.city_demographics(spark, source_dir).select("city", "state", "state_code", "race").distinct()
    return keys.select("city", "state", "state_code", "race", natural_id("city", "state", "state_code", "race").alias("id"))


# Text date patterns of the two character dates of a record.
FILED_DATE_PATTERN = "yyyyMMdd"
ADMITTED_UNTIL_PATTERN = "MMddyyyy"


def parse_character_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filed date and admitted-until date texts parsed into dates; bad text gives NULL."""
    df = tables.admissions(spark, source_dir)
    return df.select(
        "cicid", "dtadfile", "dtaddto",
        parse_date("dtadfile", FILED_DATE_PATTERN).alias("filed_date"),
        parse_date("dtaddto", ADMITTED_UNTIL_PATTERN).alias("admitted_until"),
    )


PARSE_CHARACTER_DATES_SQL = (
    "SELECT cicid, dtadfile, dtaddto, "
    "CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS filed_date, "
    "CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until "
    "FROM admissions"
)


def missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per admission column: count, total rows and percentage."""
    return profiling.missing_profile(tables.admissions(spark, source_dir))


MISSING_PROFILE_SQL = (
    "SELECT column_name, missing_count, total_rows, CAST(100.0 * missing_count / NULLIF(total_rows, 0) AS DOUBLE) AS missing_pct "
    f"FROM ({_missing_union('admissions', ADMISSIONS_SCHEMA, True)})"
)


def missing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per airport listing column, as one wide row."""
    return profiling.missing_counts(tables.airport_codes(spark, source_dir))


MISSING_COUNTS_SQL = "SELECT " + ", ".join(
    f'CAST(count(*) FILTER (WHERE "{n}" IS NULL) AS BIGINT) AS "{n}"' for n in AIRPORT_CODES_SCHEMA.names
) + " FROM airport_codes"


def column_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present and distinct values, minimum and maximum of every admission column."""
    return profiling.column_value_profile(tables.admissions(spark, source_dir))


def _value_profile_sql() -> str:
    parts = []
    for f in ADMISSIONS_SCHEMA.fields:
        q = f'"{f.name}"'
        if f.dataType.typeName() == "double":
            pres = f"{q} IS NOT NULL AND NOT {nan_sql(q)}"
            fmt = "CASE WHEN v = floor(v) THEN CAST(CAST(v AS BIGINT) AS VARCHAR) ELSE CAST(v AS VARCHAR) END"
            parts.append(
                f"SELECT '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS present, "
                f"CAST(count(DISTINCT {q}) AS BIGINT) AS distinct_values, "
                f"(SELECT {fmt} FROM (SELECT min({q}) AS v FROM admissions WHERE {pres})) AS min_value, "
                f"(SELECT {fmt} FROM (SELECT max({q}) AS v FROM admissions WHERE {pres})) AS max_value "
                f"FROM admissions WHERE {pres}"
            )
        else:
            parts.append(
                f"SELECT '{f.name}' AS column_name, CAST(count({q}) AS BIGINT) AS present, "
                f"CAST(count(DISTINCT {q}) AS BIGINT) AS distinct_values, "
                f"min({q}) AS min_value, max({q}) AS max_value FROM admissions"
            )
    return " UNION ALL ".join(parts)


COLUMN_VALUE_PROFILE_SQL = _value_profile_sql()


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of every admission column, from one pass of sketches."""
    return profiling.approx_distinct_profile(tables.admissions(spark, source_dir))
