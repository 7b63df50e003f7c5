"""Lake pipelines: the full build, the monthly full refresh and the one-month load.

``build_lake`` loads the three raw inputs, profiles and cleans them, builds
the fact and the five dimensions, writes them as partitioned Parquet under
one root and checks the tables as read back.  The raw records are scanned
twice (fact, travellers); the two calendar dimensions are read from the
written fact's date columns, which hold exactly the converted dates of the
cleaned records, instead of scanning the records twice more.

``load_month`` adds or replaces one file month without rebuilding the
others.  Its fact is partitioned by (year, i94_month) so one month's folder
can be replaced on its own; dimension rows made from the month are appended
only when absent, by an anti-join against the table as it is at that moment,
so a load stopped part way and started again converges on the same lake.
The month's records are cleaned and stored once, and met only by table rows
whose keys lie in their range.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderlake.operators import cleaning, modeling, quality
from borderlake.operators.cleaning import missing_share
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
from borderlake.sources import lake


@dataclass
class RawInputs:
    """The three raw inputs of a lake build."""

    admissions: DataFrame
    airport_codes: DataFrame
    city_demographics: DataFrame


def profile_inputs(sources: RawInputs, root: str) -> None:
    """Write the missing-value profile of each raw input under ``root/_profiles``."""
    for name, df in (
        ("admissions", sources.admissions),
        ("airport_codes", sources.airport_codes),
        ("city_demographics", sources.city_demographics),
    ):
        missing_share(df).coalesce(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/_profiles/{name}.parquet")


def write_tables(sources: RawInputs, root: str) -> dict[str, str]:
    """Clean the inputs and write the six lake tables under ``root``, replacing them."""
    cleaned = cleaning.clean_immigration(sources.admissions)
    paths = {
        I94_FACT.name: lake.write_table(modeling.build_fact_i94(cleaned), root, I94_FACT),
        IMMIGRANTS.name: lake.write_table(modeling.build_dim_immigrants(cleaned), root, IMMIGRANTS),
        AIRPORTS.name: lake.write_table(
            modeling.build_dim_airports(cleaning.clean_airports(sources.airport_codes)), root, AIRPORTS
        ),
        DEMOGRAPHICS.name: lake.write_table(
            modeling.build_dim_demographics(cleaning.clean_demographics(sources.city_demographics)),
            root, DEMOGRAPHICS,
        ),
    }
    fact = lake.read_table(cleaned.sparkSession, root, I94_FACT)
    paths[ARRIVALS.name] = lake.write_table(
        modeling.calendar_from_fact(fact, "arr_date", "arrdate"), root, ARRIVALS
    )
    paths[DEPARTURES.name] = lake.write_table(
        modeling.calendar_from_fact(fact, "dep_date", "depdate"), root, DEPARTURES
    )
    return paths


def check_lake(spark: SparkSession, root: str) -> DataFrame:
    """Key-not-NULL and no-duplicate checks on the six tables as read back (12 rows)."""
    checks = []
    for spec in LAKE_TABLES:
        df = lake.read_table(spark, root, spec)
        checks.append(quality.check_not_null(df, spec.key, spec.name))
        checks.append(quality.check_no_duplicates(df, spec.name))
    return quality.union_all(checks)


def build_lake(spark: SparkSession, sources: RawInputs, root: str) -> DataFrame:
    """Profile, clean, build, write and check the lake; returns the check rows."""
    profile_inputs(sources, root)
    write_tables(sources, root)
    return check_lake(spark, root)


def monthly_refresh(spark: SparkSession, sources: RawInputs, root: str) -> DataFrame:
    """Rebuild every table from all months delivered so far, replacing it; row counts as read back."""
    write_tables(sources, root)
    counts = [
        lake.read_table(spark, root, spec).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(spec.name).alias("table_name"), F.col("row_count").cast("bigint"))
        for spec in LAKE_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def _append_missing(spark: SparkSession, new_rows: DataFrame, root: str, spec: TableSpec) -> int:
    """Append rows of ``new_rows``, which are distinct, not yet in the table; returns how many were added.

    The rows to add are written to a staging folder first, so the count and the
    append see the same rows; the anti-join is against the table as it is now,
    which makes a rerun after a partial append add only what is still missing.
    """
    path = lake.table_location(root, spec.name)
    rows = _staged(new_rows.select(*spec.columns), root, f"{spec.name}_all")
    known = _exists(spark, path)
    key = spec.key[0]
    low, high, added, folders = rows.agg(F.min(key), F.max(key), F.count(F.lit(1)), F.approx_count_distinct(spec.partition_by)).first()
    if known:
        current = lake.read_partitioned(spark, path, spec).where(F.col(key).between(F.lit(low), F.lit(high)) | F.col(key).isNull())
        cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(current[c]) for c in spec.columns])
        rows = _staged(rows.join(current, cond, "left_anti"), root, spec.name)
        added = rows.count()
    if added or not known:
        # A few rows for very many folders would otherwise all be written by one task.
        spread = spec.small_partitions or (folders > FEW_FOLDERS and added < SPREAD_BELOW)
        lake.write_partitioned(rows, path, spec.partition_by, mode="append", small_partitions=spread)
    return added


# Appends of fewer rows to more folders are spread over tasks by partition value; others by size.
SPREAD_BELOW = 1_000_000
FEW_FOLDERS = 16


def _staged(rows: DataFrame, root: str, name: str) -> DataFrame:
    """``rows`` stored under the lake's staging folder, so that all later steps see the same ones."""
    path = f"{root.rstrip('/')}/_staging/{name}.parquet"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# Partition layout of the fact in an incrementally loaded lake: one folder per file month.
MONTHLY_FACT_PARTITIONS = ["year", "i94_month"]


def load_month(spark: SparkSession, sources: RawInputs, root: str, year: int, month: int) -> DataFrame:
    """Add or replace file month (year, month) in the lake at ``root``.

    The fact folder of that month is replaced (dynamic partition overwrite);
    traveller and calendar rows made from the month are appended when absent;
    airports and demographics are built once, when the lake has none.
    Returns one row per table changed: table_name, year, i94_month, rows_in_month.
    """
    batch = sources.admissions.where(
        (F.col("i94yr") == F.lit(float(year))) & (F.col("i94mon") == F.lit(float(month)))
    )
    cleaned = _staged(cleaning.clean_immigration(batch), root, "records")
    fact_path = lake.table_location(root, I94_FACT.name)
    # Dealt out by record before repeats are dropped, so no task holds those of a whole file.
    tasks = cleaning.tasks_for(cleaned)
    month_rows = modeling.build_fact_i94(cleaned, cluster_by="cicid", tasks=tasks)
    lake.write_partitioned(month_rows.select(*I94_FACT.columns), fact_path, MONTHLY_FACT_PARTITIONS,
                           mode="overwrite", dynamic=True)
    if cleaned.isEmpty():
        # Replacing partitions leaves one without new rows as it was, so its folder is written empty.
        month_rows.select(*[c for c in I94_FACT.columns if c not in MONTHLY_FACT_PARTITIONS]).write.mode("overwrite").parquet(
            f"{fact_path}/year={year}/i94_month={month}"
        )
    fact_month = lake.read_month(spark, root, year, month)
    report = [(I94_FACT.name, fact_month.count())]
    travellers = modeling.build_dim_immigrants(cleaned, cluster_by="cicid", tasks=tasks)
    report.append((IMMIGRANTS.name, _append_missing(spark, travellers, root, IMMIGRANTS)))
    report.append((ARRIVALS.name, _append_missing(
        spark, modeling.calendar_from_fact(fact_month, "arr_date", "arrdate"), root, ARRIVALS)))
    report.append((DEPARTURES.name, _append_missing(
        spark, modeling.calendar_from_fact(fact_month, "dep_date", "depdate"), root, DEPARTURES)))
    for spec, build in (
        (AIRPORTS, lambda: modeling.build_dim_airports(cleaning.clean_airports(sources.airport_codes))),
        (DEMOGRAPHICS, lambda: modeling.build_dim_demographics(cleaning.clean_demographics(sources.city_demographics))),
    ):
        if not _exists(spark, lake.table_location(root, spec.name)):
            report.append((spec.name, _append_missing(spark, build(), root, spec)))
    changed = [(t, year, month, n) for t, n in report if t == I94_FACT.name or n > 0]
    return spark.createDataFrame(
        changed, "table_name string, year int, i94_month int, rows_in_month bigint"
    )
