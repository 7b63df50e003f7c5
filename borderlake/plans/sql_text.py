"""Building blocks of the equivalent SQL (DuckDB dialect) that states what the jobs return.

A job's equivalent SQL runs over the delivered tables registered as views
under their names (admissions, airport_codes, city_demographics,
code_label_lines).  These pieces define the cleaned records, the star tables
and the parsed code lists once, as common table expressions, with the same
rules the Spark operators apply; tests compare the two.
"""

from __future__ import annotations

from borderlake.schemas import ADMISSIONS_SCHEMA, ADMISSIONS_SPARSE_COLUMNS
from pyspark.sql import types as T


def nan_sql(x: str) -> str:
    """NaN test that reads the value itself.

    DuckDB folds ``isnan`` to false when a Parquet file's column statistics
    leave NaN out, so the test goes through the value's text instead.
    """
    return f"(CAST({x} AS VARCHAR) ILIKE '%nan')"


def day_sql(x: str) -> str:
    """Date of a day number counted from 1960-01-01 (NULL for NULL, NaN, 0 or out of range)."""
    return (
        f"CASE WHEN {x} IS NULL OR {nan_sql(x)} OR {x} = 0 OR {x} < -715509 OR {x} > 2936549 "
        f"THEN NULL ELSE CAST(DATE '1960-01-01' + CAST(floor({x}) AS INTEGER) AS DATE) END"
    )


def whole_sql(x: str, to: str = "INTEGER") -> str:
    """A double as an integer, dropping the fraction; NULL for NULL or NaN."""
    return f"CASE WHEN {x} IS NULL OR {nan_sql(x)} THEN NULL ELSE TRY_CAST(trunc({x}) AS {to}) END"


def code_text_sql(x: str) -> str:
    """A numeric code as whole-number text ('101'); NULL for NULL or NaN."""
    return (
        f"CASE WHEN {x} IS NULL OR {nan_sql(x)} THEN NULL WHEN {x} = floor({x}) "
        f"THEN CAST(TRY_CAST({x} AS BIGINT) AS VARCHAR) ELSE CAST({x} AS VARCHAR) END"
    )


def _present(name: str, dtype: T.DataType) -> str:
    q = f'"{name}"'
    if isinstance(dtype, T.DoubleType):
        return f"{q} IS NOT NULL AND NOT {nan_sql(q)}"
    return f"{q} IS NOT NULL"


_KEPT = [f for f in ADMISSIONS_SCHEMA.fields if f.name not in ADMISSIONS_SPARSE_COLUMNS]

# Admission records without the four sparse columns and with every other value present.
CLEANED_CTE = (
    "cleaned AS (SELECT " + ", ".join(f'"{f.name}"' for f in _KEPT) + " FROM admissions WHERE "
    + " AND ".join(_present(f.name, f.dataType) for f in _KEPT) + ")"
)

# The 15 fact columns of one admission row (shared by the fact and the stream merge).
FACT_SELECT = (
    f"{whole_sql('cicid', 'BIGINT')} AS cicid, {whole_sql('i94yr')} AS year, i94port AS port_of_entry, "
    f"{day_sql('arrdate')} AS arr_date, {whole_sql('i94mode')} AS mode, i94addr AS arrival_state, "
    f"{day_sql('depdate')} AS dep_date, dtadfile AS dtad_file, entdepa AS arr_flag, entdepd AS dep_flag, "
    f"matflag AS match_flag, airline, {whole_sql('admnum', 'BIGINT')} AS adm_num, fltno AS flight_num, "
    f"{whole_sql('i94mon')} AS i94_month"
)

FACT_CTE = f"fact AS (SELECT DISTINCT {FACT_SELECT} FROM cleaned)"

VISA_SQL = (
    "CASE WHEN i94visa = 1 THEN 'Business' WHEN i94visa = 2 THEN 'Pleasure' "
    "WHEN i94visa = 3 THEN 'Student' ELSE 'Unclassified' END"
)

IMMIGRANTS_CTE = (
    f"immigrants AS (SELECT DISTINCT {whole_sql('cicid', 'BIGINT')} AS cicid, {whole_sql('biryear')} AS birth_year, "
    f"{whole_sql('i94bir')} AS age, gender AS sex, {whole_sql('i94cit')} AS birth_country, "
    f"{whole_sql('i94res')} AS res_country, visatype AS visa_type, {VISA_SQL} AS visa_desc, "
    f"dtaddto AS valid_till_date FROM cleaned)"
)


def calendar_cte(name: str, source_col: str, date_col: str) -> str:
    """Calendar dimension of the distinct converted dates of one cleaned column."""
    return (
        f"{name} AS (SELECT d AS {date_col}, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
        f"CAST(weekofyear(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day "
        f"FROM (SELECT DISTINCT {day_sql(source_col)} AS d FROM cleaned) WHERE d IS NOT NULL)"
    )


ARRIVALS_CTE = calendar_cte("arrivals", "arrdate", "arrdate")
DEPARTURES_CTE = calendar_cte("departures", "depdate", "depdate")

# Airports: drop incomplete rows (ignoring continent and local_code), keep the smallest ident per code.
CLEAN_AIRPORTS_CTE = (
    "clean_airports AS (SELECT ident, type, name, elevation_ft, iso_country, iso_region, municipality, "
    "gps_code, iata_code, coordinates FROM (SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY ident) AS rn "
    "FROM airport_codes WHERE ident IS NOT NULL AND type IS NOT NULL AND name IS NOT NULL AND elevation_ft IS NOT NULL "
    "AND iso_country IS NOT NULL AND iso_region IS NOT NULL AND municipality IS NOT NULL AND gps_code IS NOT NULL "
    "AND iata_code IS NOT NULL AND coordinates IS NOT NULL) WHERE rn = 1)"
)

COORD_SQL = (
    "TRY_CAST(trim(string_split(coordinates, ',')[{i}]) AS DOUBLE)"
)

AIRPORTS_CTE = (
    "airports AS (SELECT DISTINCT ident AS airport_ident, name AS airport_name, type AS airport_type, "
    "CAST(elevation_ft AS INTEGER) AS airport_elevation, iata_code AS airport_iata_code, gps_code AS airport_gps_code, "
    "municipality AS airport_mun, iso_country AS airport_country, iso_region AS airport_region, "
    + COORD_SQL.format(i=1) + " AS latitude, " + COORD_SQL.format(i=2) + " AS longitude FROM clean_airports)"
)

# Demographics: drop rows missing a city figure, keep the smallest row per (city, state, state_code, race).
CLEAN_DEMOGRAPHICS_CTE = (
    "clean_demographics AS (SELECT city, state, median_age, male_population, female_population, total_population, "
    "number_of_veterans, foreign_born, average_household_size, state_code, race, \"count\" FROM ("
    "SELECT *, row_number() OVER (PARTITION BY city, state, state_code, race ORDER BY median_age ASC NULLS LAST, "
    "male_population ASC NULLS LAST, female_population ASC NULLS LAST, total_population ASC NULLS LAST, "
    "number_of_veterans ASC NULLS LAST, foreign_born ASC NULLS LAST, average_household_size ASC NULLS LAST, "
    "\"count\" ASC NULLS LAST) AS rn FROM city_demographics WHERE male_population IS NOT NULL "
    "AND female_population IS NOT NULL AND number_of_veterans IS NOT NULL AND foreign_born IS NOT NULL "
    f"AND average_household_size IS NOT NULL AND NOT {nan_sql('average_household_size')}) WHERE rn = 1)"
)


def surrogate_key_sql(*cols: str) -> str:
    """The repeatable 64-bit id of text values (see ``functions.surrogate_key``)."""
    tagged = ", ".join(f"coalesce('v' || length({c}) || ':' || {c}, 'n')" for c in cols)
    return f"CAST(('0x' || substr(sha256(concat({tagged})), 1, 15)) AS BIGINT)"


DEMOGRAPHICS_CTE = (
    "demographics AS (SELECT DISTINCT " + surrogate_key_sql("city", "state", "state_code", "race")
    + " AS unique_id, city, state, state_code, race, CAST(\"count\" AS BIGINT) AS \"count\", "
    "CAST(median_age AS DOUBLE) AS median_age, CAST(male_population AS BIGINT) AS male_population, "
    "CAST(female_population AS BIGINT) AS female_population, CAST(total_population AS BIGINT) AS total_population, "
    "CAST(number_of_veterans AS BIGINT) AS total_veterans, CAST(foreign_born AS BIGINT) AS foreign_born, "
    "CAST(average_household_size AS DOUBLE) AS avg_household_size FROM clean_demographics)"
)

_ENTRY = r"('[^']*'|[^\s=';]+)\s*=\s*'((?:[^']|'')*)'"
_BLOCK = r"(?is)\bvalue\s+\$?[A-Za-z_][A-Za-z0-9_]*[^;]*;"
_BLOCK_NAME = r"(?is)^value\s+\$?([A-Za-z_][A-Za-z0-9_]*)"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# Parsed code lists: (list_name, code, label) from the code-label file lines.
LABELS_CTE = (
    "label_text AS (SELECT regexp_replace(string_agg(replace(line, chr(13), ''), chr(10) ORDER BY line_no), "
    + _q(r"(?s)/\*.*?\*/") + ", ' ', 'g') AS t FROM code_label_lines), "
    "label_blocks AS (SELECT unnest(regexp_extract_all(t, " + _q(_BLOCK) + ")) AS block FROM label_text), "
    "label_bodies AS (SELECT lower(regexp_extract(block, " + _q(_BLOCK_NAME) + ", 1)) AS list_name, "
    "regexp_replace(block, " + _q(_BLOCK_NAME) + ", '') AS body FROM label_blocks), "
    "label_raw AS (SELECT list_name, unnest(regexp_extract_all(body, " + _q(_ENTRY) + ", 1)) AS c, "
    "unnest(regexp_extract_all(body, " + _q(_ENTRY) + ", 2)) AS l FROM label_bodies), "
    "labels AS (SELECT list_name, trim(replace(c, '''', '')) AS code, trim(replace(l, '''''', '''')) AS label FROM label_raw), "
    "classified AS (SELECT list_name, code, label, CASE "
    "WHEN upper(ltrim(label)) LIKE 'INVALID%' THEN 'invalid' "
    "WHEN upper(ltrim(label)) LIKE 'COLLAPSED%' THEN 'collapsed' "
    "WHEN upper(ltrim(label)) LIKE 'NO COUNTRY CODE%' THEN 'unassigned' "
    "WHEN upper(ltrim(label)) LIKE 'NO PORT CODE%' THEN 'unassigned' ELSE 'valid' END AS code_class FROM labels)"
)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


STAR = with_ctes(CLEANED_CTE, FACT_CTE, IMMIGRANTS_CTE, ARRIVALS_CTE, DEPARTURES_CTE)
