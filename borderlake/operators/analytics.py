"""Aggregate reports over the star schema.

Every report aggregates before it joins anything small: counts are reduced
by their grouping keys first (Spark combines map-side), and only the reduced
rows meet a calendar, a label list or a population table.  Group keys that
include the port or country, which are skewed, are always combined map-side,
so a hot port costs one partial row per task, not a third of the data in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borderlake.functions.expressions import age_band, code_text, epoch_days_to_date, parse_date
from borderlake.operators.labels import (
    COUNTRY_LIST,
    MODE_LIST,
    PORT_LIST,
    classify_codes,
    label_list,
)
from borderlake.operators.star import join_immigrants, state_population


def monthly_admissions_by_visa(fact: DataFrame, immigrants: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Admissions per arrival year, month and visa purpose.

    The fact is joined to travellers on cicid, the joined rows are counted per
    (arrival date, visa purpose), and only those counts meet the arrivals
    calendar, which is then summed to months.
    """
    joined = fact.select("cicid", "arr_date").join(
        immigrants.select("cicid", "visa_desc"), "cicid", "left"
    )
    per_day = joined.groupBy("arr_date", "visa_desc").agg(F.count(F.lit(1)).alias("n"))
    cal = arrivals.select(F.col("arrdate").alias("__d"), "year", "month")
    dated = per_day.join(cal, per_day["arr_date"] == cal["__d"], "left")
    return dated.groupBy("year", "month", "visa_desc").agg(
        F.sum("n").cast("bigint").alias("admissions")
    ).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "visa_desc", "admissions"
    )


def arrivals_by_port_month(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """Admissions and distinct travellers per file month and port, with the port's name.

    The distinct count is a two-level aggregate whose first shuffle is keyed
    by (month, port, cicid), so a hot port is spread over every task.
    """
    per_traveller = fact.groupBy("year", "i94_month", "port_of_entry", "cicid").agg(
        F.count(F.lit(1)).alias("n")
    )
    counted = per_traveller.groupBy("year", "i94_month", "port_of_entry").agg(
        F.sum("n").cast("bigint").alias("admissions"), F.count(F.lit(1)).cast("bigint").alias("records")
    )
    names = label_list(labels, PORT_LIST).select(F.col("code").alias("__code"), F.col("label").alias("port_name"))
    named = counted.join(F.broadcast(names), F.trim(counted["port_of_entry"]) == names["__code"], "left")
    return named.select("year", "i94_month", "port_of_entry", "port_name", "admissions", "records")


def arrivals_by_origin_country(fact: DataFrame, immigrants: DataFrame, labels: DataFrame) -> DataFrame:
    """Admissions per origin country and visa purpose, with the country name and code class."""
    joined = join_immigrants(fact.select("cicid"), immigrants.select("cicid", "birth_country", "visa_desc"))
    counted = joined.groupBy("birth_country", "visa_desc").agg(F.count(F.lit(1)).cast("bigint").alias("admissions"))
    countries = classify_codes(labels.where(F.col("list_name") == COUNTRY_LIST)).select(
        F.col("code").alias("__code"), F.col("label").alias("country_name"), F.col("code_class").alias("__cls")
    )
    named = counted.join(
        F.broadcast(countries), code_text(F.col("birth_country").cast("double")) == countries["__code"], "left"
    )
    return named.select(
        "birth_country", "visa_desc", "country_name",
        F.coalesce("__cls", F.lit("unlisted")).alias("code_class"), "admissions",
    )


def visitors_per_state_population(fact: DataFrame, demographics: DataFrame) -> DataFrame:
    """Admissions per 100,000 residents of the listed cities of each address state."""
    states = state_population(demographics)
    counted = fact.groupBy("arrival_state").agg(F.count(F.lit(1)).alias("admissions"))
    joined = states.join(counted, states["state_code"] == counted["arrival_state"], "left")
    adm = F.coalesce(F.col("admissions"), F.lit(0)).cast("bigint")
    return joined.select(
        "state_code",
        adm.alias("admissions"),
        "state_population",
        F.try_divide(adm.cast("double") * 100000.0, F.col("state_population").cast("double")).alias("per_100k"),
    )


def stays(fact: DataFrame, immigrants: DataFrame) -> DataFrame:
    """Joined fact-traveller rows with ``stay`` in days, NULL when not measurable."""
    joined = join_immigrants(fact.select("cicid", "arr_date", "dep_date"), immigrants.select("cicid", "visa_desc"))
    measurable = F.col("arr_date").isNotNull() & F.col("dep_date").isNotNull() & (F.col("dep_date") >= F.col("arr_date"))
    return joined.select("visa_desc", F.when(measurable, F.datediff("dep_date", "arr_date")).alias("stay"))


def stay_length_by_visa(fact: DataFrame, immigrants: DataFrame) -> DataFrame:
    """Stay length summary per visa purpose, with an exact lower median.

    Stays are whole days in a bounded range, so the median comes from a
    histogram: (visa, stay) counts are combined map-side, and a running sum
    over that small histogram finds the middle value.  No group's stays are
    ever gathered into one task.
    """
    hist = stays(fact, immigrants).groupBy("visa_desc", "stay").agg(F.count(F.lit(1)).alias("n"))
    stay, n = F.col("stay"), F.col("n")
    measured = F.when(stay.isNotNull(), n)
    visa = Window.partitionBy("visa_desc")
    ranked = hist.withColumns({
        "up_to": F.sum(measured).over(visa.orderBy(stay.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)),
        "total": F.sum(measured).over(visa),
    })
    return ranked.groupBy("visa_desc").agg(
        F.coalesce(F.sum(measured), F.lit(0)).cast("bigint").alias("stays"),
        F.coalesce(F.sum(F.when(stay.isNull(), n)), F.lit(0)).cast("bigint").alias("excluded"),
        F.min("stay").cast("int").alias("min_days"),
        F.max("stay").cast("int").alias("max_days"),
        F.try_divide(F.sum(stay * n).cast("double"), F.sum(measured).cast("double")).alias("avg_days"),
        F.min(F.when(F.col("up_to") >= F.ceil(F.col("total") / 2), stay)).cast("int").alias("median_days"),
    )


def approx_stay_quantiles(fact: DataFrame, immigrants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and the 90th and 99th percentiles of stay per visa purpose.

    ``percentile_approx`` keeps a bounded summary per group and merges them
    across tasks; ``accuracy`` 10,000 bounds the rank error at 0.01 percent.
    """
    q = F.percentile_approx("stay", [0.25, 0.5, 0.75, 0.9, 0.99], accuracy)
    measured = stays(fact, immigrants).where(F.col("stay").isNotNull())
    agg = measured.groupBy("visa_desc").agg(q.alias("q"))
    return agg.select(
        "visa_desc", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90", "p99"])]
    )


def overstay_candidates(admissions: DataFrame) -> DataFrame:
    """Records that left after their admitted-until date, or had not left by the end of the data.

    The end of the data is the latest arrival.  Rows with the same (cicid, arrival,
    admitted-until) are versions of one record, which left on the latest departure that
    any of them has.  Incomplete records count: those who have not left lack values.
    """
    records = admissions.select(
        F.expr("try_cast(cicid AS BIGINT) AS cicid"), epoch_days_to_date("arrdate").alias("arr_date"),
        epoch_days_to_date("depdate").alias("dep_date"), parse_date("dtaddto", "MMddyyyy").alias("admitted_until"),
    )
    cutoff = F.lit(records.agg(F.max("arr_date")).first()[0]).cast("date")
    until, departure = F.col("admitted_until"), F.col("departure")
    end = F.coalesce(departure, cutoff)
    return (
        records.where(until.isNotNull()).groupBy("cicid", "arr_date", "admitted_until").agg(F.max("dep_date").alias("departure"))
        .where(end > until)
        .select(
            "cicid", "arr_date", "admitted_until", F.when(departure.isNull(), "no_departure").otherwise("late_departure").alias("status"),
            F.datediff(end, until).alias("days_over"),
        )
    )


def weekly_arrivals_iso(fact: DataFrame) -> DataFrame:
    """Admissions per ISO week-year and week, with the Monday that starts the week."""
    per_day = fact.where(F.col("arr_date").isNotNull()).groupBy("arr_date").agg(F.count(F.lit(1)).alias("n"))
    d = F.col("arr_date")
    return per_day.groupBy(
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("week_year"),
        F.weekofyear(d).cast("int").alias("week"),
    ).agg(
        F.min(F.date_trunc("week", d).cast("date")).alias("first_day"),
        F.sum("n").cast("bigint").alias("admissions"),
    )


def top_ports_per_month(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest ports of each file month, with their share of the month.

    Ports are counted first (map-side combined); ranking runs over the small
    (month, port) table.
    """
    counted = fact.groupBy("year", "i94_month", "port_of_entry").agg(F.count(F.lit(1)).alias("admissions"))
    month = Window.partitionBy("year", "i94_month")
    ranked = counted.withColumn(
        "rank", F.row_number().over(month.orderBy(F.col("admissions").desc(), F.col("port_of_entry").asc()))
    ).withColumn("__month_total", F.sum("admissions").over(month))
    return ranked.where(F.col("rank") <= top).select(
        "year", "i94_month", F.col("rank").cast("int"), "port_of_entry",
        F.col("admissions").cast("bigint"),
        (F.col("admissions") / F.col("__month_total")).cast("double").alias("share"),
    )


def airline_share_by_port(fact: DataFrame) -> DataFrame:
    """Each carrier's share of air (mode 1) admissions at each port."""
    counted = fact.where(F.col("mode") == 1).groupBy("port_of_entry", "airline").agg(
        F.count(F.lit(1)).alias("admissions")
    )
    port = Window.partitionBy("port_of_entry")
    return counted.select(
        "port_of_entry", "airline", F.col("admissions").cast("bigint"),
        (F.col("admissions") / F.sum("admissions").over(port)).cast("double").alias("share"),
    )


def daily_presence_count(fact: DataFrame) -> DataFrame:
    """Arrivals, departures and travellers present for every day of the arrival span.

    Each stay becomes a +1 on its first day and a -1 on the day after its
    last; the events are summed per day (map-side combined), so the windows
    run over one row per day, never over the records.  Days without an event
    repeat the number present on the day before.
    """
    trips = fact.where(F.col("arr_date").isNotNull()).groupBy("cicid", "arr_date").agg(
        F.max("dep_date").alias("dep_date")
    )
    arr, dep = F.col("arr_date"), F.col("dep_date")
    end = F.when(dep.isNull(), F.lit(None).cast("date")).when(dep > arr, dep).otherwise(F.date_add(arr, 1))
    events = trips.select(
        F.explode(
            F.array(
                F.struct(arr.alias("day"), F.lit(1).alias("arrivals"), F.lit(0).alias("departures"), F.lit(1).alias("delta")),
                F.struct(dep.alias("day"), F.lit(0).alias("arrivals"), F.lit(1).alias("departures"), F.lit(0).alias("delta")),
                F.struct(end.alias("day"), F.lit(0).alias("arrivals"), F.lit(0).alias("departures"), F.lit(-1).alias("delta")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("day").isNotNull())
    per_day = events.groupBy("day").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"), F.sum("delta").alias("delta")
    )
    by_day, day = Window.orderBy("day"), F.col("day")
    every_day = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    arrived = F.when(F.col("arrivals") > 0, day)
    counted = per_day.select(
        "day", "arrivals", "departures",
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("present"),
        F.lead("day").over(by_day).alias("next"),
        F.min(arrived).over(every_day).alias("first"), F.max(arrived).over(every_day).alias("last"),
    ).where(day.between(F.col("first"), F.col("last")))
    until = F.least(F.date_sub("next", 1), F.col("last"))

    def on_the_day(events: str) -> Column:
        return F.when(day == F.col("event_day"), F.col(events)).otherwise(F.lit(0)).cast("bigint").alias(events)

    return counted.withColumnRenamed("day", "event_day").select(
        F.explode(F.sequence("event_day", until)).alias("day"), "event_day", "arrivals", "departures", "present"
    ).select("day", on_the_day("arrivals"), on_the_day("departures"), F.col("present").cast("bigint").alias("present"))


def late_record_report(admissions: DataFrame) -> DataFrame:
    """Per monthly file: records, early (late-filed), future and undated arrivals."""
    fy, fm = F.col("i94yr").try_cast("int"), F.col("i94mon").try_cast("int")
    first = F.to_date(F.format_string("%04d-%02d-01", fy, fm))
    arr = epoch_days_to_date("arrdate")
    rows = admissions.select(fy.alias("file_year"), fm.alias("file_month"), first.alias("__first"), arr.alias("__arr"))
    last = F.last_day("__first")
    is_late = F.col("__arr") < F.col("__first")
    return rows.groupBy("file_year", "file_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(is_late).cast("bigint").alias("late"),
        F.count_if(F.col("__arr") > last).cast("bigint").alias("future"),
        F.count_if(F.col("__arr").isNull()).cast("bigint").alias("no_date"),
        F.max(F.when(is_late, F.datediff("__first", "__arr"))).cast("int").alias("max_days_late"),
    )


def mode_share_by_month(admissions: DataFrame, labels: DataFrame) -> DataFrame:
    """Share of records per travel mode in each file month; missing and unlisted kept apart."""
    modes = label_list(labels, MODE_LIST).select(F.col("code").alias("__code"), F.col("label").alias("__label"))
    code = code_text("i94mode")
    counted = admissions.groupBy(
        F.col("i94yr").try_cast("int").alias("file_year"), F.col("i94mon").try_cast("int").alias("file_month"),
        code.alias("__mode"),
    ).agg(F.count(F.lit(1)).alias("records"))
    named = counted.join(F.broadcast(modes), counted["__mode"] == modes["__code"], "left")
    mode_name = F.when(F.col("__mode").isNull(), F.lit("missing")).otherwise(F.coalesce("__label", F.lit("unlisted")))
    regrouped = named.groupBy("file_year", "file_month", mode_name.alias("mode_name")).agg(
        F.sum("records").cast("bigint").alias("records")
    )
    month = Window.partitionBy("file_year", "file_month")
    return regrouped.select(
        "file_year", "file_month", "mode_name", "records",
        (F.col("records") / F.sum("records").over(month)).cast("double").alias("share"),
    )


def age_band_by_visa(immigrants: DataFrame) -> DataFrame:
    """Travellers per ten-year age band, sex and visa purpose."""
    return immigrants.groupBy(
        age_band("age").alias("age_band"), F.col("sex"), F.col("visa_desc")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("travellers"))
