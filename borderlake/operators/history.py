"""The history of admission records that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderlake.operators.modeling import fact_columns
from borderlake.schemas import I94_FACT

FILE_MONTH = ("year", "i94_month")
# Columns in which two revisions of a record can differ.
DETAILS = [c for c in I94_FACT.columns if c not in ("cicid", *FILE_MONTH)]


def admission_revisions(admissions: DataFrame) -> DataFrame:
    """One row per revision of each record, with the file months between which it was the current one.

    Records are mapped to fact columns without leaving out incomplete ones.  Deliveries of
    one cicid are ordered by file month, then departure date, then the other columns,
    NULLs first; one that repeats the values before it is no revision.  ``until_year``
    and ``until_month`` name the file month of the next revision, and ``changed`` the
    columns in which a revision differs from the one before.

    All steps work within one cicid, so the records are shuffled once.
    """
    rows = admissions.select(*fact_columns()).repartition("cicid").distinct()
    order = [*FILE_MONTH, "dep_date", *[c for c in DETAILS if c != "dep_date"]]
    deliveries = Window.partitionBy("cicid").orderBy(*order)
    before = F.lag(F.struct(*DETAILS)).over(deliveries)
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in DETAILS]))
    revisions = (
        rows.withColumn("before", before)
        .withColumn("changed", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(differing))
        .where(F.col("before").isNull() | (F.size("changed") > 0))
    )
    return revisions.select(
        *I94_FACT.columns, F.row_number().over(deliveries).alias("revision"),
        F.lead("year").over(deliveries).alias("until_year"), F.lead("i94_month").over(deliveries).alias("until_month"), "changed",
    )


def as_known_in(revisions: DataFrame, year: int, month: int) -> DataFrame:
    """The records as they were known when the file of ``month`` had come: one fact row per cicid."""
    asked = F.struct(F.lit(year), F.lit(month))
    since, until = F.struct(*FILE_MONTH), F.struct("until_year", "until_month")
    return revisions.where((since <= asked) & (F.col("until_year").isNull() | (until > asked))).select(*I94_FACT.columns)
