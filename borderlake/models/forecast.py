"""Forecast the monthly arrivals of every port of entry for a year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How many arrivals the season common to all ports counts for beside a port's own.
COMMON_SEASON = 20.0


def forecast_months(arrivals: DataFrame, year: int) -> DataFrame:
    """``port_code, month, forecast`` for the twelve months of ``year``, from ``arrivals(port_code, arr_date)``.

    Only arrivals of the two years before are looked at for figures, and a port needs one before ``year`` to be listed.

    - A port's growth is shrunk towards that of all ports, the more the fewer arrivals it
      rests on; how much true growth differs between ports is estimated from its scatter.
    - Its season is the share of each month in both years, mixed with the common season.
    - The forecast is the median of what such a rate of arrivals brings, so that actual
      numbers lie above it about as often as below; for quiet months that is 0.

    Arrivals are counted per port and month first; all else works on a row per port.
    """
    known = arrivals.where(F.col("arr_date") < F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    counts = known.groupBy("port_code", F.year("arr_date").alias("year"), F.month("arr_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    last, first = F.col("year") == year - 1, F.col("year") == year - 2
    months = [F.coalesce(F.sum(F.when((last | first) & (F.col("month") == m), F.col("n"))), F.lit(0)) for m in range(1, 13)]
    ports = counts.groupBy("port_code").agg(
        F.coalesce(F.sum(F.when(first, F.col("n"))), F.lit(0)).alias("one"), F.coalesce(F.sum(F.when(last, F.col("n"))), F.lit(0)).alias("two"),
        F.array(*months).alias("months"),
    )
    sums = ports.agg(F.sum("one"), F.sum("two"), *[F.sum(F.col("months")[m]) for m in range(12)]).first()
    one, two, season = (sums[0] or 0) + 0.5, (sums[1] or 0) + 0.5, [(n or 0) + 0.5 for n in sums[2:]]
    ports = ports.withColumns({
        "growth": F.log((F.col("two") + 0.5) / (F.col("one") + 0.5)) - F.log(F.lit(two / one)),
        "noise": 1 / (F.col("one") + 0.5) + 1 / (F.col("two") + 0.5),
    })
    weight = 1 / (F.col("noise") + 0.05)
    scatter = max(0.0, ports.agg(F.sum(weight * (F.col("growth") ** 2 - F.col("noise"))) / F.sum(weight)).first()[0] or 0.0)
    rate = F.exp(F.col("growth") * scatter / (scatter + F.col("noise"))) * (two / one)
    common = F.array(*[F.lit(COMMON_SEASON * n / sum(season)) for n in season])
    total = F.col("one") + F.col("two") + COMMON_SEASON
    expected = (F.col("one") * F.col("rate") + F.col("two")) / 2 * F.col("rate") * (F.col("n") + common[F.col("place")]) / total
    median = F.greatest(F.lit(0.0), F.floor(expected + 1 / 3 - 0.02 / F.greatest(expected, F.lit(1e-9))).cast("double"))
    return ports.withColumn("rate", rate).select("*", F.posexplode("months").alias("place", "n")).select(
        "port_code", (F.col("place") + 1).alias("month"), median.alias("forecast"))


def forecast_beside_actual(arrivals: DataFrame, year: int) -> DataFrame:
    """The forecast for ``year``, made without its arrivals, beside what came."""
    came = arrivals.where(F.year("arr_date") == year).groupBy("port_code", F.month("arr_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    return forecast_months(arrivals, year).join(came, ["port_code", "month"], "left").select(
        "port_code", "month", "forecast", F.coalesce("n", F.lit(0)).alias("actual"))
