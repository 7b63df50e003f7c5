"""Star-schema builders: the admissions fact and the five dimensions.

Each builder takes a cleaned frame and returns the table as a lazy DataFrame
in its spec's column order; writing is a separate step (``sources.lake``).
Conversions happen before ``distinct`` so that rows equal after conversion
appear once, and calendar parts are derived after the distinct dates are
found, so they are computed once per date rather than once per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borderlake.functions.expressions import (
    decode_visa,
    epoch_days_to_date,
    epoch_days_to_date_sql,
    split_coordinates,
    surrogate_key,
)
from borderlake.schemas import (
    AIRPORTS,
    ARRIVALS,
    DEMOGRAPHICS,
    DEMOGRAPHICS_KEY,
    DEPARTURES,
    I94_FACT,
    IMMIGRANTS,
)


def fact_columns(df: DataFrame | None = None) -> list[Column]:
    """The 15 fact columns computed from admission columns (no filtering).

    Written as SQL expressions: each is parsed once by Spark, which keeps
    plan construction cheap; the result is the same native expression tree.
    """
    return [
        F.expr("try_cast(cicid AS BIGINT) AS cicid"),
        F.expr("try_cast(i94yr AS INT) AS year"),
        F.expr("i94port AS port_of_entry"),
        F.expr(f"{epoch_days_to_date_sql('arrdate')} AS arr_date"),
        F.expr("try_cast(i94mode AS INT) AS mode"),
        F.expr("i94addr AS arrival_state"),
        F.expr(f"{epoch_days_to_date_sql('depdate')} AS dep_date"),
        F.expr("dtadfile AS dtad_file"),
        F.expr("entdepa AS arr_flag"),
        F.expr("entdepd AS dep_flag"),
        F.expr("matflag AS match_flag"),
        F.expr("airline"),
        F.expr("try_cast(admnum AS BIGINT) AS adm_num"),
        F.expr("fltno AS flight_num"),
        F.expr("try_cast(i94mon AS INT) AS i94_month"),
    ]


def _distinct(df: DataFrame, cluster_by: str | None, tasks: int | None) -> DataFrame:
    """Distinct rows; with ``cluster_by`` the rows are first hash-partitioned on that column.

    A hash partitioning on one output column already places equal rows
    together, so the distinct needs no second shuffle, and later joins or
    aggregates keyed by that column reuse the partitioning.  ``tasks`` is the number of
    partitions (see ``cleaning.tasks_for``); None leaves it to Spark.
    """
    if cluster_by is None:
        return df.distinct()
    return (df.repartition(cluster_by) if tasks is None else df.repartition(tasks, cluster_by)).distinct()


def build_fact_i94(cleaned: DataFrame, cluster_by: str | None = None, tasks: int | None = None) -> DataFrame:
    """Admissions fact: 15 renamed and converted columns, one row per distinct combination."""
    return _distinct(cleaned.select(*fact_columns()), cluster_by, tasks).select(*I94_FACT.columns)


def immigrant_columns() -> list[Column]:
    """The nine traveller columns computed from admission columns."""
    return [
        F.expr("try_cast(cicid AS BIGINT) AS cicid"),
        F.expr("try_cast(biryear AS INT) AS birth_year"),
        F.expr("try_cast(i94bir AS INT) AS age"),
        F.expr("gender AS sex"),
        F.expr("try_cast(i94cit AS INT) AS birth_country"),
        F.expr("try_cast(i94res AS INT) AS res_country"),
        F.expr("visatype AS visa_type"),
        decode_visa("i94visa").alias("visa_desc"),
        F.expr("dtaddto AS valid_till_date"),
    ]


def build_dim_immigrants(cleaned: DataFrame, cluster_by: str | None = None, tasks: int | None = None) -> DataFrame:
    """Traveller dimension: one row per distinct traveller attribute combination."""
    return _distinct(cleaned.select(*immigrant_columns()), cluster_by, tasks).select(*IMMIGRANTS.columns)


def build_dim_airports(cleaned_airports: DataFrame) -> DataFrame:
    """Airport dimension from cleaned listings: renamed columns, coordinates as two doubles."""
    return cleaned_airports.select(
        F.col("ident").alias("airport_ident"),
        F.col("name").alias("airport_name"),
        F.col("type").alias("airport_type"),
        F.col("elevation_ft").cast("int").alias("airport_elevation"),
        F.col("iata_code").alias("airport_iata_code"),
        F.col("gps_code").alias("airport_gps_code"),
        F.col("municipality").alias("airport_mun"),
        F.col("iso_country").alias("airport_country"),
        F.col("iso_region").alias("airport_region"),
        *split_coordinates("coordinates"),
    ).distinct().select(*AIRPORTS.columns)


def build_dim_demographics(cleaned_demographics: DataFrame) -> DataFrame:
    """Demographics dimension with a repeatable 64-bit id of (city, state, state_code, race)."""
    return cleaned_demographics.select(
        surrogate_key(*DEMOGRAPHICS_KEY).alias("unique_id"),
        "city", "state", "state_code", "race",
        F.col("count").cast("bigint").alias("count"),
        F.col("median_age").cast("double").alias("median_age"),
        F.col("male_population").cast("bigint").alias("male_population"),
        F.col("female_population").cast("bigint").alias("female_population"),
        F.col("total_population").cast("bigint").alias("total_population"),
        F.col("number_of_veterans").cast("bigint").alias("total_veterans"),
        F.col("foreign_born").cast("bigint").alias("foreign_born"),
        F.col("average_household_size").cast("double").alias("avg_household_size"),
    ).distinct().select(*DEMOGRAPHICS.columns)


def calendar_parts(date_col: str | Column, prefix: str = "") -> list[Column]:
    """Calendar year, month, ISO week (1-53) and day of month of a date column."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return [
        F.year(d).alias(f"{prefix}year"),
        F.month(d).alias(f"{prefix}month"),
        F.weekofyear(d).alias(f"{prefix}week"),
        F.dayofmonth(d).alias(f"{prefix}day"),
    ]


def date_dimension(dates: DataFrame, date_col: str) -> DataFrame:
    """Calendar rows for the distinct non-NULL dates of one date column.

    Dates without records are not filled in.  The distinct runs first (a
    partial aggregate keeps at most one row per date per map task), then the
    parts are derived once per date.
    """
    days = dates.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    return days.select(date_col, *calendar_parts(date_col))


def build_dim_arrivals(cleaned: DataFrame) -> DataFrame:
    """Calendar dimension of every observed arrival date of cleaned records."""
    dates = cleaned.select(epoch_days_to_date("arrdate").alias("arrdate"))
    return date_dimension(dates, "arrdate").select(*ARRIVALS.columns)


def build_dim_departures(cleaned: DataFrame) -> DataFrame:
    """Calendar dimension of every observed departure date of cleaned records."""
    dates = cleaned.select(epoch_days_to_date("depdate").alias("depdate"))
    return date_dimension(dates, "depdate").select(*DEPARTURES.columns)


def calendar_from_fact(fact: DataFrame, fact_col: str, dim_col: str) -> DataFrame:
    """Calendar dimension from a fact date column.

    Every cleaned record has a fact row carrying its converted dates, so the
    fact's distinct dates are exactly the dimension's; reading one date column
    of a written fact is much cheaper than rescanning the raw records.
    """
    return date_dimension(fact.select(F.col(fact_col).alias(dim_col)), dim_col)
