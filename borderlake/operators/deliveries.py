"""Checks on monthly deliveries: where each record went, and how far a file's values moved from the last one's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borderlake.functions.expressions import is_missing, percentage
from borderlake.schemas import ADMISSIONS_SCHEMA, ADMISSIONS_SPARSE_COLUMNS

# What cleaning requires of a record, and what a traveller who has not left yet cannot have.
REQUIRED = [f for f in ADMISSIONS_SCHEMA.fields if f.name not in ADMISSIONS_SPARSE_COLUMNS]
DEPARTURE_VALUES = ("depdate", "entdepd", "matflag")

CODED_COLUMNS = (
    "i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "entdepa", "entdepd", "matflag", "gender", "airline", "visatype",
)


def _file_month() -> list[Column]:
    return [F.expr("try_cast(i94yr AS INT) AS year"), F.expr("try_cast(i94mon AS INT) AS i94_month")]


def reconcile_fact(admissions: DataFrame, fact: DataFrame) -> DataFrame:
    """Account for every delivered record, per file month.

    A record is in the fact table, was merged with an equal one, or is incomplete:
    ``delivered = incomplete + merged + in_fact``.  ``no_departure`` counts incomplete
    records that lack departure values only, and ``worst_column`` names the required
    column missing most often, the first of them if several are.  Each side is
    reduced to a row per month before they meet.
    """
    missing = {f.name: is_missing(f.name, f.dataType) for f in REQUIRED}
    flags = F.array(*missing.values())
    departure = F.array(*[missing[n] for n in DEPARTURE_VALUES])
    gaps, open_ends = (F.size(F.filter(a, lambda gone: gone)) for a in (flags, departure))
    worst = F.array_max(F.array(*[
        F.struct(F.count_if(F.col("flags")[i]).alias("rows"), F.lit(-i).alias("order"), F.lit(n).alias("name")) for i, n in enumerate(missing)
    ]))
    delivered = admissions.select(*_file_month(), flags.alias("flags"), gaps.alias("gaps"), open_ends.alias("open_ends")).groupBy("year", "i94_month").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("gaps") > 0).alias("incomplete"),
        F.count_if((F.col("gaps") > 0) & (F.col("gaps") == F.col("open_ends"))).alias("no_departure"), worst.alias("worst"),
    )
    kept = fact.groupBy(F.col("year").alias("y"), F.col("i94_month").alias("m")).agg(F.count(F.lit(1)).alias("rows"))
    joined = delivered.join(kept, F.col("year").eqNullSafe(F.col("y")) & F.col("i94_month").eqNullSafe(F.col("m")), "left")
    in_fact = F.coalesce("rows", F.lit(0))
    return joined.select(
        "year", "i94_month", "delivered", "incomplete", (F.col("delivered") - F.col("incomplete") - in_fact).alias("merged"),
        in_fact.alias("in_fact"), "no_departure", F.when(F.col("worst.rows") > 0, F.col("worst.name")).alias("worst_column"),
        F.col("worst.rows").alias("worst_missing"),
    )


def delivery_drift(admissions: DataFrame, columns: tuple[str, ...] = CODED_COLUMNS) -> DataFrame:
    """How each coded column of a monthly file differs from the file before it.

    ``shift`` is half the summed difference between the values' shares in the two files: 0 if
    they are distributed alike, 1 if they have none in common, NULL if either has no present value.

    One pass counts the values of all columns; what follows works on these counts.  Each
    count then stands once for its own file and once, as the earlier one, for the next.
    """
    types = {f.name: f.dataType for f in admissions.schema.fields}

    def text(name: str) -> Column:
        value = F.col(name) if types[name].typeName() == "string" else F.col(name) + F.lit(0.0)  # -0.0 is 0.0
        return F.when(~is_missing(name, types[name]), value.cast("string"))

    each = F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), text(n).alias("value")) for n in columns]))
    file = ["year", "i94_month"]
    counts = admissions.select(*_file_month(), each).groupBy(*file, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("column_name").orderBy(*file)
    # One row per file and column.
    files = counts.groupBy(*file, "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("present")
    ).select(
        *file, "column_name", "rows", "present", F.lag("rows").over(in_order).alias("rows_before"),
        F.lag("present").over(in_order).alias("present_before"), F.lead(F.struct(*file)).over(in_order).alias("next"),
    )
    own = F.struct(*file, (F.col("n") / F.col("present")).alias("share"), F.lit(0.0).alias("share_before"))
    later = F.struct("next.year", "next.i94_month", F.lit(0.0).alias("share"), (F.col("n") / F.col("present")).alias("share_before"))
    values = (
        counts.where("value IS NOT NULL").join(files.select(*file, "column_name", "present", "next"), [*file, "column_name"])
        .select("column_name", "value", F.inline(F.array(own, later))).where("year IS NOT NULL")
        .groupBy(*file, "column_name", "value").agg(F.sum("share").alias("share"), F.sum("share_before").alias("share_before"))
        .groupBy(*file, "column_name").agg(
            F.count_if(F.col("share_before") == 0).alias("new_values"), F.count_if(F.col("share") == 0).alias("lost_values"),
            (F.sum(F.abs(F.col("share") - F.col("share_before"))) / 2).alias("shift"),
        )
    )
    missing, before = (percentage(F.col(r) - F.col(p), r) for r, p in (("rows", "present"), ("rows_before", "present_before")))
    both = (F.col("present") > 0) & (F.col("present_before") > 0)
    return files.where("rows_before IS NOT NULL").join(values, [*file, "column_name"], "left").select(
        *file, "column_name", missing.alias("missing_pct"), (missing - before).alias("missing_change"),
        F.coalesce("new_values", F.lit(0)).alias("new_values"), F.coalesce("lost_values", F.lit(0)).alias("lost_values"),
        F.when(both, F.col("shift")).alias("shift"),
    )
