"""Tables derived from admission records for planners and outside users: flights, open counts and stay survival."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borderlake.functions.expressions import age_band, decode_visa, epoch_days_to_date
from borderlake.operators.cleaning import dedupe_by_key, tasks_for

FLIGHT = ("airline", "flight_no", "arr_date", "port_code")


def plain_code(name: str) -> Column:
    """A text code without surrounding blanks, in upper case."""
    return F.upper(F.trim(name))


def flights(admissions: DataFrame) -> DataFrame:
    """One row per flight that air arrivals name: carrier, number, day and port.

    ``travellers`` are distinct records, ``origins`` the distinct countries they come
    from, and ``main_origin`` is that of most travellers, the smallest code if several are.
    Each traveller's countries are gathered first; they are a few values, so a busy flight
    is counted from partial sums.
    """
    number = plain_code("fltno")
    named = admissions.where("i94mode = 1").select(
        plain_code("airline").alias("airline"), F.regexp_replace(number, "^0+(?=[0-9])", "").alias("flight_no"),
        epoch_days_to_date("arrdate").alias("arr_date"), plain_code("i94port").alias("port_code"), "cicid",
        F.expr("try_cast(i94cit AS INT) AS origin"), number.rlike("^[0-9]+$").alias("numbered"),
    ).where("numbered AND airline <> '' AND arr_date IS NOT NULL")
    travellers = named.groupBy(*FLIGHT, "cicid").agg(F.collect_set("origin").alias("origins"))
    by_origin = travellers.select(*FLIGHT, F.posexplode_outer("origins").alias("place", "origin")).groupBy(*FLIGHT, "origin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("travellers")
    )
    most = F.min(F.when(F.col("origin").isNotNull(), F.struct(-F.col("n"), "origin")))
    return by_origin.groupBy(*FLIGHT).agg(
        F.sum("travellers").alias("travellers"), F.count("origin").alias("origins"), most["origin"].alias("main_origin"))


# Attributes of open counts, from the most detailed level to the coarsest.
OPEN_LEVELS = (
    ("year", "i94_month", "visa_desc", "port_code", "birth_country", "sex", "age_band"),
    ("year", "i94_month", "visa_desc", "port_code", "birth_country"),
    ("year", "i94_month", "visa_desc", "port_code"),
    ("year", "i94_month", "visa_desc"),
)


def open_counts(admissions: DataFrame, least: int = 10) -> DataFrame:
    """Counts of records in as much detail as leaves ``least`` records in every group.

    Records are counted at the most detailed level.  Groups that are large enough are
    published; the others are merged at the next level, and what is too small even at
    the last is withheld.  So no record counts twice, and no published figure can be
    split by subtracting another.  Each level works on what the one before left over.
    """
    records = dedupe_by_key(admissions, ["cicid"], tasks=tasks_for(admissions)).select(
        F.expr("try_cast(i94yr AS INT) AS year"), F.expr("try_cast(i94mon AS INT) AS i94_month"), decode_visa("i94visa").alias("visa_desc"),
        plain_code("i94port").alias("port_code"), F.expr("try_cast(i94cit AS INT) AS birth_country"), F.col("gender").alias("sex"),
        age_band(F.col("i94bir").try_cast("int")).alias("age_band"),
    )
    left, published = records.withColumn("records", F.lit(1).cast("long")), []
    for level, columns in enumerate(OPEN_LEVELS, 1):
        groups = left.groupBy(*columns).agg(F.sum("records").alias("records"))
        published.append(groups.where(F.col("records") >= least).withColumn("level", F.lit(level)))
        left = groups.where(F.col("records") < least)
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), published)
    return every.select("level", *OPEN_LEVELS[0], "records")


def stay_survival(admissions: DataFrame) -> DataFrame:
    """The share of travellers still in the country after any number of days, per visa purpose.

    Those who have not left by the latest arrival date count for as long as they were
    seen (the product-limit estimate), instead of being left out.  Rows with the same record, arrival and
    purpose are versions of one stay, which ends on the latest departure.  Stays are
    reduced to counts per day before the running sums.
    """
    rows = admissions.select(
        "cicid", epoch_days_to_date("arrdate").alias("arr_date"), epoch_days_to_date("depdate").alias("dep_date"),
        decode_visa("i94visa").alias("visa_desc"))
    cutoff = F.lit(rows.agg(F.max("arr_date")).first()[0]).cast("date")
    left = F.col("left")
    stays = rows.where("arr_date IS NOT NULL").groupBy("cicid", "arr_date", "visa_desc").agg(F.max("dep_date").alias("left"))
    days = stays.where(left.isNull() | (left >= F.col("arr_date"))).select(
        "visa_desc", F.coalesce(left <= cutoff, F.lit(False)).alias("over"), F.datediff(F.least(left, cutoff), "arr_date").alias("stay_days")
    ).groupBy("visa_desc", "stay_days").agg(F.count(F.lit(1)).alias("stays"), F.count_if("over").alias("ended"))
    longer = Window.partitionBy("visa_desc").orderBy(F.desc("stay_days"))
    shorter = Window.partitionBy("visa_desc").orderBy("stay_days").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("at_risk", F.sum("stays").over(longer)).where("ended > 0").select(
        "visa_desc", "stay_days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("still_present"))
