"""Jobs over the code-label file: the lookup table, code classes and decoded records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from borderlake.operators import labels
from borderlake.plans import tables
from borderlake.plans.sql_text import LABELS_CTE, code_text_sql, with_ctes
from borderlake.schemas import CODE_LABELS_SCHEMA
from borderlake.session import work_dir

LABELS = with_ctes(LABELS_CTE)


def ingest_code_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the code-label file, write the lookup table and return it as read back."""
    path = work_dir(spark, "ingest_code_labels", source_dir) + "/code_labels.parquet"
    tables.code_labels(spark, source_dir).write.mode("overwrite").parquet(path)
    return spark.read.schema(CODE_LABELS_SCHEMA).parquet(path)


INGEST_CODE_LABELS_SQL = LABELS + "SELECT list_name, code, label FROM labels"


def classify_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every code-list entry with its class: valid, invalid, collapsed or unassigned."""
    return labels.classify_codes(tables.code_labels(spark, source_dir))


CLASSIFY_CODES_SQL = LABELS + "SELECT list_name, code, label, code_class FROM classified"


def decode_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin and residence country names of every admission record."""
    return labels.decode_country(tables.admissions(spark, source_dir), tables.code_labels(spark, source_dir))


DECODE_COUNTRY_SQL = LABELS + (
    f"SELECT a.cicid, a.oc AS origin_code, o.label AS origin_name, a.rc AS residence_code, r.label AS residence_name "
    f"FROM (SELECT cicid, {code_text_sql('i94cit')} AS oc, {code_text_sql('i94res')} AS rc FROM admissions) a "
    "LEFT JOIN (SELECT code, label FROM labels WHERE list_name = 'admcntyl') o ON a.oc = o.code "
    "LEFT JOIN (SELECT code, label FROM labels WHERE list_name = 'admcntyl') r ON a.rc = r.code"
)


def decode_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Port of entry names of every admission record (code trimmed, case kept)."""
    return labels.decode_port(tables.admissions(spark, source_dir), tables.code_labels(spark, source_dir))


DECODE_PORT_SQL = LABELS + (
    "SELECT a.cicid, a.i94port, p.label AS port_name FROM admissions a "
    "LEFT JOIN (SELECT code, label FROM labels WHERE list_name = 'admprtl') p ON trim(a.i94port) = p.code"
)


def decode_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travel mode names of every admission record; missing stays distinct from not reported."""
    return labels.decode_mode(tables.admissions(spark, source_dir), tables.code_labels(spark, source_dir))


DECODE_MODE_SQL = LABELS + (
    f"SELECT a.cicid, a.i94mode, m.label AS mode_name FROM admissions a "
    f"LEFT JOIN (SELECT code, label FROM labels WHERE list_name = 'admmodel') m ON {code_text_sql('a.i94mode')} = m.code"
)


def decode_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address state code and name of every admission record; unlisted codes become 99."""
    return labels.decode_state(tables.admissions(spark, source_dir), tables.code_labels(spark, source_dir))


DECODE_STATE_SQL = LABELS + (
    "SELECT a.cicid, a.i94addr, coalesce(s.code, '99') AS state_code, "
    "coalesce(s.label, (SELECT label FROM labels WHERE list_name = 'admaddrl' AND code = '99')) AS state_name "
    "FROM admissions a LEFT JOIN (SELECT code, label FROM labels WHERE list_name = 'admaddrl') s ON a.i94addr = s.code"
)


def resolve_collapsed_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each retired port with the port that absorbed it, following chains of retirements."""
    return labels.resolve_collapsed_ports(tables.code_labels(spark, source_dir))


RESOLVE_COLLAPSED_PORTS_SQL = "WITH RECURSIVE " + LABELS_CTE + (
    ", ports AS (SELECT code, label, code_class FROM classified WHERE list_name = 'admprtl'), "
    "retired AS (SELECT code AS port_code, trim(CASE WHEN regexp_extract(label, '\\(([^)]*)\\)', 1) <> '' "
    "THEN regexp_extract(label, '\\(([^)]*)\\)', 1) ELSE regexp_extract(label, '(?i)\\binto\\s+([^\\s,;()]+)', 1) END) "
    "AS succ FROM ports WHERE code_class = 'collapsed'), "
    "chain(port_code, succ, depth) AS (SELECT port_code, succ, 0 FROM retired UNION ALL "
    "SELECT c.port_code, r.succ, c.depth + 1 FROM chain c JOIN retired r ON c.succ = r.port_code "
    "WHERE c.depth < 32 AND r.succ <> c.port_code) "
    "SELECT x.port_code, x.succ AS successor_code, p.label AS successor_label FROM (SELECT port_code, succ, "
    "row_number() OVER (PARTITION BY port_code ORDER BY depth DESC) AS rn FROM chain) x "
    "LEFT JOIN ports p ON x.succ = p.code WHERE x.rn = 1"
)


def port_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each port label split into place and validated state code."""
    return labels.port_location(tables.code_labels(spark, source_dir))


PORT_LOCATION_SQL = LABELS + (
    "SELECT p.code AS port_code, CASE WHEN s.code IS NOT NULL THEN trim(regexp_extract(p.label, '^(.*),\\s*([A-Za-z]{2})$', 1)) "
    "ELSE p.label END AS place, s.code AS state_code FROM (SELECT * FROM labels WHERE list_name = 'admprtl') p "
    "LEFT JOIN (SELECT code FROM labels WHERE list_name = 'admaddrl') s "
    "ON regexp_extract(p.label, '^(.*),\\s*([A-Za-z]{2})$', 2) = s.code"
)


def match_ports_to_airports(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The crosswalk from ports of entry to the airports of their towns.

    It is written to ``target``, by default a new folder of the job, and read back.
    """
    matched = labels.match_ports_to_airports(port_location(spark, source_dir), tables.airport_codes(spark, source_dir))
    path = target or work_dir(spark, "match_ports_to_airports", source_dir)
    matched.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(matched.schema).parquet(path)


_TOWN = "upper(regexp_replace(trim({}), ' +', ' ', 'g'))"
_SERVES = (
    "a.iso_country = 'US' AND a.iso_region = 'US-' || p.state_code AND a.type NOT IN ('closed', 'heliport') AND "
    f"{_TOWN.format('a.municipality')} = {_TOWN.format('p.place')}"
)
MATCH_PORTS_TO_AIRPORTS_SQL = (
    LABELS.rstrip() + ", places AS (" + PORT_LOCATION_SQL[len(LABELS):] + "), ranked AS (SELECT p.port_code, a.*, "
    "count(*) OVER (PARTITION BY p.port_code) AS n, row_number() OVER (PARTITION BY p.port_code ORDER BY CASE a.type "
    "WHEN 'large_airport' THEN 1 WHEN 'medium_airport' THEN 2 WHEN 'small_airport' THEN 3 ELSE 4 END, a.iata_code IS NULL, a.ident) AS place "
    f"FROM places p JOIN airport_codes a ON {_SERVES}) "
    "SELECT p.port_code, p.place, p.state_code, coalesce(r.n, 0) AS airports, r.ident AS airport_ident, r.name AS airport_name, "
    "r.iata_code AS airport_iata_code, EXISTS (SELECT 1 FROM airport_codes a WHERE a.iata_code = p.port_code "
    f"AND NOT coalesce({_SERVES}, false)) AS misleading_code FROM places p "
    "LEFT JOIN (SELECT * FROM ranked WHERE place = 1) r ON p.port_code = r.port_code WHERE p.state_code IS NOT NULL"
)


def code_validity_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per coded admission column: missing, unlisted, not valid and valid counts."""
    return labels.code_validity_rates(tables.admissions(spark, source_dir), tables.code_labels(spark, source_dir))


def _validity_sql() -> str:
    specs = [
        ("i94cit", "admcntyl", code_text_sql("i94cit")),
        ("i94res", "admcntyl", code_text_sql("i94res")),
        ("i94port", "admprtl", "trim(i94port)"),
        ("i94mode", "admmodel", code_text_sql("i94mode")),
        ("i94addr", "admaddrl", "i94addr"),
    ]
    parts = []
    for col, lst, key in specs:
        parts.append(
            f"SELECT '{col}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
            f"CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS missing, "
            f"CAST(count(*) FILTER (WHERE k IS NOT NULL AND c.code_class IS NULL) AS BIGINT) AS unlisted, "
            f"CAST(count(*) FILTER (WHERE c.code_class IS NOT NULL AND c.code_class <> 'valid') AS BIGINT) AS not_valid "
            f"FROM (SELECT {key} AS k FROM admissions) a LEFT JOIN "
            f"(SELECT code, code_class FROM classified WHERE list_name = '{lst}') c ON a.k = c.code"
        )
    return (
        LABELS + "SELECT column_name, total_rows, missing, unlisted, not_valid, "
        "CAST(total_rows - missing - unlisted - not_valid AS BIGINT) AS valid FROM (" + " UNION ALL ".join(parts) + ")"
    )


CODE_VALIDITY_RATES_SQL = _validity_sql()
