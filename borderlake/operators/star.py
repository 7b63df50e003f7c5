"""Joins of the fact to its dimensions, and star aggregation.

All joins are left joins that keep every fact row.  Only calendars carry a
broadcast hint: they have one row per day, whatever the number of records.
Airports and demographics should come from written tables: Spark then knows their
size and broadcasts them below ``spark.sql.autoBroadcastJoinThreshold``; above it
the sort-merge join stays, with skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_immigrants(fact: DataFrame, immigrants: DataFrame) -> DataFrame:
    """Fact rows with traveller attributes on cicid (every matching traveller row)."""
    extra = [c for c in immigrants.columns if c != "cicid"]
    return fact.join(immigrants, "cicid", "left").select(*fact.columns, *extra)


def join_calendar(fact: DataFrame, calendar: DataFrame, fact_col: str, dim_col: str, prefix: str) -> DataFrame:
    """Fact rows with the year, month, ISO week and day of one date, prefixed."""
    parts = [c for c in calendar.columns if c != dim_col]
    dim = calendar.select(F.col(dim_col).alias("__d"), *[F.col(c).alias(prefix + c) for c in parts])
    joined = fact.join(F.broadcast(dim), fact[fact_col] == dim["__d"], "left")
    return joined.select(*fact.columns, *[prefix + c for c in parts])


def join_arrivals(fact: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Fact rows with arr_year, arr_month, arr_week and arr_day."""
    return join_calendar(fact, arrivals, "arr_date", "arrdate", "arr_")


def join_departures(fact: DataFrame, departures: DataFrame) -> DataFrame:
    """Fact rows with dep_year, dep_month, dep_week and dep_day."""
    return join_calendar(fact, departures, "dep_date", "depdate", "dep_")


# Airport attributes attached to fact rows.
AIRPORT_ATTRIBUTES = ("airport_name", "airport_type", "airport_mun", "airport_region", "latitude", "longitude")


def join_airports(
    fact: DataFrame, airports: DataFrame, crosswalk: DataFrame | None = None, attributes: Sequence[str] = AIRPORT_ATTRIBUTES
) -> DataFrame:
    """Fact rows with the airport whose IATA code equals the port code.

    Port codes are not airport codes, so a match may name an unrelated place;
    a ``crosswalk`` (port_of_entry, airport_iata_code) can map ports to
    airports instead of plain equality.
    """
    dim = airports.select(F.col("airport_iata_code").alias("__iata"), *attributes)
    if crosswalk is None:
        joined = fact.join(dim, fact["port_of_entry"] == dim["__iata"], "left")
    else:
        cw = crosswalk.select(F.col("port_of_entry").alias("__port"), F.col("airport_iata_code").alias("__via"))
        mapped = fact.join(cw, fact["port_of_entry"] == cw["__port"], "left")
        joined = mapped.join(dim, mapped["__via"] == dim["__iata"], "left")
    return joined.select(*fact.columns, *attributes)


def state_population(demographics: DataFrame) -> DataFrame:
    """Per state code: summed city population and foreign-born, and the number of cities.

    A city is (city, state, state_code); its figures repeat on every race row,
    so the largest value per city is taken before summing, counting each city
    once.  The result has one row per state code.
    """
    cities = demographics.groupBy("city", "state", "state_code").agg(
        F.max("total_population").alias("pop"), F.max("foreign_born").alias("fb")
    )
    return cities.groupBy("state_code").agg(
        F.sum("pop").cast("bigint").alias("state_population"),
        F.sum("fb").cast("bigint").alias("state_foreign_born"),
        F.count(F.lit(1)).alias("cities_listed"),
    )


def join_demographics(fact: DataFrame, demographics: DataFrame) -> DataFrame:
    """Fact rows with their address state's population figures (NULL when no city is listed)."""
    states = state_population(demographics).withColumnRenamed("state_code", "__state")
    joined = fact.join(states, fact["arrival_state"] == states["__state"], "left")
    return joined.select(*fact.columns, "state_population", "state_foreign_born", "cities_listed")


def star_aggregate(
    fact: DataFrame,
    by: Sequence[str | Column],
    measures: Mapping[str, Column] | None = None,
    where: Column | str | None = None,
    *,
    immigrants: DataFrame | None = None,
    arrivals: DataFrame | None = None,
    departures: DataFrame | None = None,
    airports: DataFrame | None = None,
    demographics: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the fact by attributes of the dimensions passed in.

    Only the dimensions given are joined.  ``measures`` maps output names to
    aggregate expressions (default: ``admissions`` = row count); ``where`` filters
    the joined rows before grouping.
    """
    star = fact
    if immigrants is not None:
        star = join_immigrants(star, immigrants)
    if arrivals is not None:
        star = join_arrivals(star, arrivals)
    if departures is not None:
        star = join_departures(star, departures)
    if airports is not None:
        star = join_airports(star, airports, attributes=airports.columns)
    if demographics is not None:
        star = join_demographics(star, demographics)
    if where is not None:
        star = star.where(where)
    measures = measures or {"admissions": F.count(F.lit(1))}
    return star.groupBy(*by).agg(*[expr.alias(name) for name, expr in measures.items()])
