"""Bounded-memory summaries and repeatable sampling.

``heavy_hitters`` finds the values holding at least a given share of a column
with Misra-Gries summaries: each task folds its Arrow batches into at most
``counters`` counters (mergeable summaries: add, then subtract the
(counters+1)-th largest count and drop what falls to zero), the per-task
summaries are summed by value across tasks, and every estimate undercounts
by at most rows / (counters + 1).  Memory per task is bounded by
``counters`` plus one batch, whatever the number of distinct values.

``stratified_sample`` keeps each row with its stratum's probability, decided
by a seeded hash of the row's values, so one seed always gives the same
sample and exact copies are kept or dropped together; no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borderlake.session import ensure_checkpoint_dir

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType(), True),
        T.StructField("est", T.LongType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def _misra_gries(column: str, counters: int):
    def fold(batches):
        counts: dict[str, int] = {}
        rows = 0
        for pdf in batches:
            values = pdf[column].dropna()
            rows += len(values)
            for item, n in values.value_counts(sort=False).items():
                counts[item] = counts.get(item, 0) + int(n)
            if len(counts) > counters:
                cut = sorted(counts.values(), reverse=True)[counters]
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        out = pd.DataFrame({"item": list(counts), "est": list(counts.values()), "rows": [0] * len(counts)})
        tally = pd.DataFrame({"item": [None], "est": [0], "rows": [rows]})
        yield pd.concat([out, tally], ignore_index=True).astype({"est": "int64", "rows": "int64"})

    return fold


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of its non-NULL rows, with estimated counts.

    Every value at or above ``min_share`` is returned; a value is returned only
    if its estimate reaches ``min_share - 1/(counters+1)``; each estimate is
    below the true count by at most rows/(counters+1).  The data is read once:
    the per-task summaries are checkpointed to the shared checkpoint folder,
    and only their row total is brought to the driver.
    """
    ensure_checkpoint_dir(df.sparkSession)
    summaries = (
        df.select(F.col(column).cast("string").alias(column))
        .mapInPandas(_misra_gries(column, counters), _SUMMARY_SCHEMA)
        .checkpoint(eager=True)
    )
    rows = summaries.agg(F.sum("rows")).first()[0] or 0
    floor = (min_share - 1.0 / (counters + 1)) * rows
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("est").alias("est"))
    return merged.where((F.col("est") >= F.lit(floor)) & (F.col("est") > 0)).select(
        F.col("item").alias(column), F.col("est").cast("bigint").alias("est_records")
    )


def uniform_hash(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) from a seeded 64-bit hash of the values."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(
    df: DataFrame,
    stratum: Column,
    fractions: Mapping[object, float],
    default_fraction: float,
    seed: int = 17,
) -> DataFrame:
    """Rows kept with probability ``fractions[stratum]`` (else ``default_fraction``).

    The decision is a seeded hash of every column's value (NULL included as
    a marker), so it depends only on the row and the seed.
    """
    cols = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\u0000")) for c in df.columns]
    frac = F.lit(float(default_fraction))
    expr = None
    for key, p in fractions.items():
        expr = (F.when(stratum == F.lit(key), F.lit(float(p))) if expr is None
                else expr.when(stratum == F.lit(key), F.lit(float(p))))
    if expr is not None:
        frac = expr.otherwise(frac)
    return df.where(uniform_hash(seed, *cols) < frac)
