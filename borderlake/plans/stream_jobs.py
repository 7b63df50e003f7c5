"""Streaming jobs over the delivered admission files of a source folder.

Each job keeps its checkpoint and output under ``stream_dir``; running it again
over the same folder resumes from the checkpoint and so changes nothing
unless new files have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from borderlake.plans import tables
from borderlake.plans.sql_text import FACT_SELECT, LABELS_CTE, with_ctes
from borderlake.schemas import ADMISSIONS_SCHEMA
from borderlake.session import stream_dir
from borderlake.streaming import streams

# Delivered admission files inside a source folder.
ADMISSION_FILES = "admissions*.parquet"


def stream_arrival_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running record counts per file month and port, kept by a restartable stream."""
    out = stream_dir(spark, "stream_arrival_counts", source_dir)
    streams.arrival_counts(
        spark, source_dir, tables.code_labels(spark, source_dir), f"{out}/counts", f"{out}/_checkpoint",
        ADMISSION_FILES,
    )
    return spark.read.parquet(f"{out}/counts")


STREAM_ARRIVAL_COUNTS_SQL = with_ctes(LABELS_CTE) + (
    "SELECT c.file_year, c.file_month, c.port_code, p.label AS port_name, c.records FROM "
    "(SELECT CAST(trunc(i94yr) AS INTEGER) AS file_year, CAST(trunc(i94mon) AS INTEGER) AS file_month, "
    "upper(trim(i94port)) AS port_code, CAST(count(*) AS BIGINT) AS records FROM admissions GROUP BY 1, 2, 3) c "
    "LEFT JOIN (SELECT code, label FROM labels WHERE list_name = 'admprtl') p ON c.port_code = p.code"
)


def stream_dedupe_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct admission record written once by a restartable stream."""
    out = stream_dir(spark, "stream_dedupe_admissions", source_dir)
    streams.dedupe_records(spark, source_dir, f"{out}/records", f"{out}/_checkpoint", ADMISSION_FILES)
    return spark.read.schema(ADMISSIONS_SCHEMA).parquet(f"{out}/records")


STREAM_DEDUPE_ADMISSIONS_SQL = "SELECT DISTINCT * FROM admissions"


def stream_upsert_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact merged by cicid from streamed records, the latest file month winning."""
    out = stream_dir(spark, "stream_upsert_fact", source_dir)
    streams.upsert_fact(spark, source_dir, f"{out}/fact", f"{out}/_checkpoint", ADMISSION_FILES)
    return streams.read_merged(spark, f"{out}/fact")


STREAM_UPSERT_FACT_SQL = (
    f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY year DESC NULLS LAST, "
    "i94_month DESC NULLS LAST, port_of_entry ASC NULLS LAST, arr_date ASC NULLS LAST, mode ASC NULLS LAST, "
    "arrival_state ASC NULLS LAST, dep_date ASC NULLS LAST, dtad_file ASC NULLS LAST, arr_flag ASC NULLS LAST, "
    "dep_flag ASC NULLS LAST, match_flag ASC NULLS LAST, airline ASC NULLS LAST, adm_num ASC NULLS LAST, "
    f"flight_num ASC NULLS LAST) AS rn FROM (SELECT {FACT_SELECT} FROM admissions)) WHERE rn = 1"
)
