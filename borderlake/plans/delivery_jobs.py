"""Jobs over the monthly deliveries: typed loads, revisions, accounting and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from borderlake.operators import deliveries, history
from borderlake.plans import tables
from borderlake.plans.sql_text import CLEANED_CTE, FACT_CTE, FACT_SELECT, day_sql, nan_sql, whole_sql, with_ctes
from borderlake.schemas import ADMISSIONS_SCHEMA, I94_FACT
from borderlake.session import work_dir
from borderlake.sources import lake, typed
from borderlake.sources.readers import table_path


def load_typed_admissions(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every admission record under its described types, with the names of the columns that did not fit.

    Accepted records and those set aside are written to ``target``, by default a new folder of the job.
    """
    return typed.load_typed(
        spark, table_path(source_dir, "admissions"), target or work_dir(spark, "load_typed_admissions", source_dir))


def _typed_sql(name: str) -> tuple[str, str]:
    """A column's typed value and whether it fits."""
    x = f'"{name}"'
    if name in typed.DATE_TEXTS:
        pattern = {"yyyyMMdd": "%Y%m%d", "MMddyyyy": "%m%d%Y"}[typed.DATE_TEXTS[name]]
        value = f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '{pattern}') AS DATE) END"
        return value, f"{x} IS NULL OR ({value}) IS NOT NULL" + (f" OR {x} = 'D/S'" if name == "dtaddto" else "")
    if name in typed.DAY_NUMBERS:
        return day_sql(x), f"{x} IS NULL OR {nan_sql(x)} OR {x} BETWEEN -715509 AND 2936549"
    if name in typed.WHOLE_NUMBERS:
        whole = f"CASE WHEN {x} = floor({x}) THEN {whole_sql(x, typed.WHOLE_NUMBERS[name].upper())} END"
        return whole, f"{x} IS NULL OR {nan_sql(x)} OR ({whole}) IS NOT NULL"
    return x, "true"


LOAD_TYPED_ADMISSIONS_SQL = (
    "SELECT " + ", ".join(f'{_typed_sql(n)[0]} AS "{n}"' for n in ADMISSIONS_SCHEMA.names) + ", list_filter(["
    + ", ".join(f"CASE WHEN NOT ({_typed_sql(n)[1]}) THEN '{n}' END" for n in ADMISSIONS_SCHEMA.names)
    + "], lambda x: x IS NOT NULL) AS misfits FROM admissions"
)


def admission_revisions(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The history of every admission record, written to ``target`` by year of delivery and read back."""
    revisions = history.admission_revisions(tables.admissions(spark, source_dir))
    path = target or work_dir(spark, "admission_revisions", source_dir)
    lake.write_partitioned(revisions, path, "year")
    return spark.read.schema(revisions.schema).parquet(path).select(*revisions.columns)


_DETAILS = ", ".join(history.DETAILS)
_IN_ORDER = "PARTITION BY cicid ORDER BY " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in ("year", "i94_month", "dep_date", *[c for c in history.DETAILS if c != "dep_date"]))
ADMISSION_REVISIONS_SQL = (
    f"WITH rows_once AS (SELECT DISTINCT {FACT_SELECT} FROM admissions), compared AS (SELECT *, row_number() OVER w AS place, "
    + ", ".join(f"lag({c}) OVER w AS old_{c}" for c in history.DETAILS) + f" FROM rows_once WINDOW w AS ({_IN_ORDER})), "
    "named AS (SELECT *, CASE WHEN place = 1 THEN CAST([] AS VARCHAR[]) ELSE list_filter(["
    + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in history.DETAILS)
    + "], lambda x: x IS NOT NULL) END AS changed FROM compared) "
    f"SELECT {', '.join(I94_FACT.columns)}, CAST(row_number() OVER w AS INTEGER) AS revision, lead(year) OVER w AS until_year, "
    f"lead(i94_month) OVER w AS until_month, changed FROM named WHERE place = 1 OR len(changed) > 0 WINDOW w AS ({_IN_ORDER})"
)


def reconcile_fact_with_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file month, how many delivered records are in the written fact, were merged, or are incomplete."""
    star = tables.Star(spark, source_dir)
    root = work_dir(spark, "reconcile_fact_with_source", source_dir)
    lake.write_table(star.fact, root, I94_FACT)
    return deliveries.reconcile_fact(star.admissions, lake.read_table(spark, root, I94_FACT))


def _missing_sql(name: str) -> str:
    double = ADMISSIONS_SCHEMA[name].dataType.typeName() == "double"
    return f'("{name}" IS NULL' + (f' OR {nan_sql(chr(34) + name + chr(34))})' if double else ")")


_REQUIRED = [f.name for f in deliveries.REQUIRED]
_OTHER = " OR ".join(_missing_sql(n) for n in _REQUIRED if n not in deliveries.DEPARTURE_VALUES)
_DEPARTURE = " OR ".join(_missing_sql(n) for n in deliveries.DEPARTURE_VALUES)
_MONTH = f"{whole_sql('i94yr')} AS year, {whole_sql('i94mon')} AS i94_month"
RECONCILE_FACT_WITH_SOURCE_SQL = with_ctes(CLEANED_CTE, FACT_CTE).rstrip() + (
    f", files AS (SELECT {_MONTH}, count(*) AS delivered, count(*) FILTER (WHERE {_OTHER} OR {_DEPARTURE}) AS incomplete, "
    f"count(*) FILTER (WHERE NOT ({_OTHER}) AND ({_DEPARTURE})) AS no_departure FROM admissions GROUP BY ALL), missing AS ("
    + " UNION ALL ".join(
        f"SELECT {_MONTH}, '{n}' AS name, {i} AS place, count(*) FILTER (WHERE {_missing_sql(n)}) AS n FROM admissions GROUP BY ALL"
        for i, n in enumerate(_REQUIRED))
    + "), worst AS (SELECT * FROM missing QUALIFY row_number() OVER (PARTITION BY year, i94_month ORDER BY n DESC, place) = 1), "
    "kept AS (SELECT year, i94_month, count(*) AS n FROM fact GROUP BY ALL) "
    "SELECT f.year, f.i94_month, f.delivered, f.incomplete, f.delivered - f.incomplete - coalesce(k.n, 0) AS merged, "
    "coalesce(k.n, 0) AS in_fact, f.no_departure, CASE WHEN w.n > 0 THEN w.name END AS worst_column, w.n AS worst_missing "
    "FROM files f JOIN worst w ON f.year = w.year AND f.i94_month = w.i94_month "
    "LEFT JOIN kept k ON f.year = k.year AND f.i94_month = k.i94_month"
)


def delivery_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly file and coded column, what changed since the file before."""
    return deliveries.delivery_drift(tables.admissions(spark, source_dir))


DELIVERY_DRIFT_REPORT_SQL = (
    "WITH long AS (" + " UNION ALL ".join(
        f"SELECT {_MONTH}, '{n}' AS name, CASE WHEN NOT {_missing_sql(n)} THEN CAST(\"{n}\" AS VARCHAR) END AS v FROM admissions"
        for n in deliveries.CODED_COLUMNS)
    + "), files AS (SELECT year, i94_month, name, count(*) AS n, count(v) AS present, row_number() OVER "
    "(PARTITION BY name ORDER BY year, i94_month) AS place FROM long GROUP BY year, i94_month, name), "
    "shares AS (SELECT f.place, l.name, l.v, count(*) / f.present AS s FROM long l JOIN files f USING (year, i94_month, name) "
    "WHERE l.v IS NOT NULL GROUP BY f.place, l.name, l.v, f.present), pairs AS (SELECT a.year, a.i94_month, a.name, a.place, "
    "100.0 * (a.n - a.present) / a.n AS pct, 100.0 * (b.n - b.present) / b.n AS pct_before, a.present > 0 AND b.present > 0 AS both_present "
    "FROM files a JOIN files b ON a.name = b.name AND a.place = b.place + 1), moved AS (SELECT p.place, p.name, v, "
    "max(CASE WHEN s.place = p.place THEN s.s ELSE 0 END) AS now, max(CASE WHEN s.place < p.place THEN s.s ELSE 0 END) AS old "
    "FROM pairs p JOIN shares s ON p.name = s.name AND s.place IN (p.place, p.place - 1) GROUP BY p.place, p.name, v) "
    "SELECT p.year, p.i94_month, p.name AS column_name, CAST(pct AS DOUBLE) AS missing_pct, CAST(pct - pct_before AS DOUBLE) AS missing_change, "
    "count(*) FILTER (WHERE m.old = 0) AS new_values, count(*) FILTER (WHERE m.now = 0) AS lost_values, "
    "CASE WHEN both_present THEN CAST(sum(abs(m.now - m.old)) / 2 AS DOUBLE) END AS shift "
    "FROM pairs p LEFT JOIN moved m ON p.place = m.place AND p.name = m.name GROUP BY p.year, p.i94_month, p.name, pct, pct_before, both_present"
)
