"""Declared schemas of the raw inputs and specs of the six lake tables.

The raw readers never infer types: every input is read under one of these
schemas, and every lake table is read back under its spec so that partition
values keep their declared type (a port code ``060`` stays text).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_D, _S, _I, _L = T.DoubleType(), T.StringType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ADMISSIONS_SCHEMA = _struct(
    ("cicid", _D), ("i94yr", _D), ("i94mon", _D), ("i94cit", _D), ("i94res", _D),
    ("i94port", _S), ("arrdate", _D), ("i94mode", _D), ("i94addr", _S), ("depdate", _D),
    ("i94bir", _D), ("i94visa", _D), ("count", _D), ("dtadfile", _S), ("visapost", _S),
    ("occup", _S), ("entdepa", _S), ("entdepd", _S), ("entdepu", _S), ("matflag", _S),
    ("biryear", _D), ("dtaddto", _S), ("gender", _S), ("insnum", _S), ("airline", _S),
    ("admnum", _D), ("fltno", _S), ("visatype", _S),
)

AIRPORT_CODES_SCHEMA = _struct(
    ("ident", _S), ("type", _S), ("name", _S), ("elevation_ft", _I), ("continent", _S),
    ("iso_country", _S), ("iso_region", _S), ("municipality", _S), ("gps_code", _S),
    ("iata_code", _S), ("local_code", _S), ("coordinates", _S),
)

CITY_DEMOGRAPHICS_SCHEMA = _struct(
    ("city", _S), ("state", _S), ("median_age", _D), ("male_population", _L),
    ("female_population", _L), ("total_population", _L), ("number_of_veterans", _L),
    ("foreign_born", _L), ("average_household_size", _D), ("state_code", _S), ("race", _S),
    ("count", _L),
)

CODE_LABEL_LINES_SCHEMA = _struct(("line_no", _L), ("line", _S))

CODE_LABELS_SCHEMA = _struct(("list_name", _S), ("code", _S), ("label", _S))

RAW_SCHEMAS = {
    "admissions": ADMISSIONS_SCHEMA,
    "airport_codes": AIRPORT_CODES_SCHEMA,
    "city_demographics": CITY_DEMOGRAPHICS_SCHEMA,
    "code_label_lines": CODE_LABEL_LINES_SCHEMA,
}

# Columns the admission cleaner drops because they are mostly empty.
ADMISSIONS_SPARSE_COLUMNS = ("visapost", "occup", "entdepu", "insnum")
# Columns the airport cleaner drops.
AIRPORTS_UNUSED_COLUMNS = ("continent", "local_code")
# City figures a demographics row must carry to be kept.
DEMOGRAPHICS_REQUIRED = (
    "male_population", "female_population", "number_of_veterans", "foreign_born",
    "average_household_size",
)
# Natural key of a demographics row: one row per city, state and race group.
DEMOGRAPHICS_KEY = ("city", "state", "state_code", "race")


@dataclass(frozen=True)
class TableSpec:
    """A lake table: name, full schema in column order, primary key, partition column.

    ``small_partitions`` marks tables where no partition value can hold more
    than a handful of rows (a city has one row per race group), so writes may
    hash-spread values over a fixed number of tasks; elsewhere a value such as
    a year or a country can hold a large share of the rows and writes
    rebalance with skew splitting.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    partition_by: str
    small_partitions: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.names


I94_FACT = TableSpec(
    "i94_fact",
    _struct(
        ("cicid", _L), ("year", _I), ("port_of_entry", _S), ("arr_date", T.DateType()),
        ("mode", _I), ("arrival_state", _S), ("dep_date", T.DateType()), ("dtad_file", _S),
        ("arr_flag", _S), ("dep_flag", _S), ("match_flag", _S), ("airline", _S),
        ("adm_num", _L), ("flight_num", _S), ("i94_month", _I),
    ),
    ("cicid",),
    "year",
)

IMMIGRANTS = TableSpec(
    "immigrants",
    _struct(
        ("cicid", _L), ("birth_year", _I), ("age", _I), ("sex", _S), ("birth_country", _I),
        ("res_country", _I), ("visa_type", _S), ("visa_desc", _S), ("valid_till_date", _S),
    ),
    ("cicid",),
    "birth_country",
)

AIRPORTS = TableSpec(
    "airports",
    _struct(
        ("airport_ident", _S), ("airport_name", _S), ("airport_type", _S),
        ("airport_elevation", _I), ("airport_iata_code", _S), ("airport_gps_code", _S),
        ("airport_mun", _S), ("airport_country", _S), ("airport_region", _S),
        ("latitude", _D), ("longitude", _D),
    ),
    ("airport_iata_code",),
    "airport_country",
)

DEMOGRAPHICS = TableSpec(
    "demographics",
    _struct(
        ("unique_id", _L), ("city", _S), ("state", _S), ("state_code", _S), ("race", _S),
        ("count", _L), ("median_age", _D), ("male_population", _L), ("female_population", _L),
        ("total_population", _L), ("total_veterans", _L), ("foreign_born", _L),
        ("avg_household_size", _D),
    ),
    ("unique_id",),
    "city",
    small_partitions=True,
)


def _calendar(date_col: str, name: str) -> TableSpec:
    return TableSpec(
        name,
        _struct((date_col, T.DateType()), ("year", _I), ("month", _I), ("week", _I), ("day", _I)),
        (date_col,),
        "year",
    )


ARRIVALS = _calendar("arrdate", "arrivals")
DEPARTURES = _calendar("depdate", "departures")

LAKE_TABLES = (I94_FACT, IMMIGRANTS, AIRPORTS, DEMOGRAPHICS, ARRIVALS, DEPARTURES)
LAKE_SPECS = {spec.name: spec for spec in LAKE_TABLES}
