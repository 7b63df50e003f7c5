"""Inputs of the jobs: delivered tables under their declared schemas, and the star built from them.

A ``Star`` reads each delivered table once and builds each lake table once,
so a job that needs the fact, the travellers and a calendar plans one read
and one cleaning of the records.  The fact and the travellers are both
hash-partitioned on cicid before their distinct: their join, and any count
keyed by cicid, then reuse that one shuffle, and a hot port is spread over
every task by the record id.  The calendars come from the cleaned records'
day numbers alone: a scan of one column and a small distinct, instead of
building the fact again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from borderlake.operators import cleaning, labels, modeling
from borderlake.session import work_dir
from borderlake.sources.readers import read_raw


class Star:
    """The delivered tables of one source folder and the star schema built from them."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @cached_property
    def admissions(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "admissions")

    @cached_property
    def airport_codes(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "airport_codes")

    @cached_property
    def city_demographics(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "city_demographics")

    @cached_property
    def code_labels(self) -> DataFrame:
        """The parsed code-label file (list_name, code, label)."""
        return labels.parse_code_labels(read_raw(self.spark, self.source_dir, "code_label_lines"))

    @cached_property
    def cleaned(self) -> DataFrame:
        return cleaning.clean_immigration(self.admissions)

    @cached_property
    def tasks(self) -> int | None:
        """How many tasks the records are dealt over."""
        return cleaning.tasks_for(self.admissions)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact, hash-partitioned on cicid (see ``modeling.build_fact_i94``)."""
        return modeling.build_fact_i94(self.cleaned, cluster_by="cicid", tasks=self.tasks)

    @cached_property
    def immigrants(self) -> DataFrame:
        """The travellers, hash-partitioned on cicid like the fact, so joining them needs no shuffle."""
        return modeling.build_dim_immigrants(self.cleaned, cluster_by="cicid", tasks=self.tasks)

    @cached_property
    def arrivals(self) -> DataFrame:
        return modeling.build_dim_arrivals(self.cleaned)

    @cached_property
    def departures(self) -> DataFrame:
        return modeling.build_dim_departures(self.cleaned)

    def written(self, name: str) -> DataFrame:
        """The dimension ``name`` written and read back, so that joins to it are planned by its real size."""
        table = getattr(self, name)
        path = f"{work_dir(self.spark, 'dimensions', self.source_dir)}/{name}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    @cached_property
    def airports(self) -> DataFrame:
        return modeling.build_dim_airports(cleaning.clean_airports(self.airport_codes))

    @cached_property
    def demographics(self) -> DataFrame:
        return modeling.build_dim_demographics(cleaning.clean_demographics(self.city_demographics))


def admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "admissions")


def airport_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "airport_codes")


def city_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "city_demographics")


def code_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed code-label file (list_name, code, label)."""
    return Star(spark, source_dir).code_labels


def cleaned_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).cleaned


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).fact


def immigrants(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).immigrants


def arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival calendar built from the cleaned records' own arrival dates."""
    return modeling.build_dim_arrivals(Star(spark, source_dir).cleaned)


def departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure calendar built from the cleaned records' own departure dates."""
    return modeling.build_dim_departures(Star(spark, source_dir).cleaned)


def airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).airports


def demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).demographics
