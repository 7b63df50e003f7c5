"""The summary table behind a daily dashboard: admissions at every level of detail."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Attributes a level may group by, in the order in which its name lists them, with their columns.
ATTRIBUTES = {"month": ("year", "i94_month"), "port": ("port_of_entry",), "visa": ("visa_desc",), "mode": ("mode",)}
COLUMNS = [c for columns in ATTRIBUTES.values() for c in columns]
LEVELS = [level for size in range(len(ATTRIBUTES) + 1) for level in combinations(ATTRIBUTES, size)]


def dashboard_summary(joined: DataFrame) -> DataFrame:
    """Admissions, distinct records and stays for each of the 16 subsets of month, port, visa purpose and mode.

    ``joined`` has fact rows with their traveller's ``visa_desc``.  ``level`` names the attributes of a
    row, or says ``total``; columns outside its level are NULL.

    Distinct records are counted exactly without copying the rows once per level: the rows
    of one cicid are reduced to its distinct combinations, and each combination notes at
    which levels it is the first of its cicid.  These marks are summed per combination, and
    only that small table is grouped 16 times.
    """
    days = F.when(F.col("dep_date") >= F.col("arr_date"), F.datediff("dep_date", "arr_date"))
    per_record = joined.groupBy("cicid", *COLUMNS).agg(
        F.count(F.lit(1)).alias("admissions"), F.count(days).alias("stays"), F.coalesce(F.sum(days), F.lit(0)).alias("days")
    )
    earlier = F.collect_list(F.struct(*COLUMNS)).over(
        Window.partitionBy("cicid").orderBy(*COLUMNS).rowsBetween(Window.unboundedPreceding, -1))

    def first_at(level: tuple[str, ...]):
        columns = [c for attribute in level for c in ATTRIBUTES[attribute]]
        same = F.exists("earlier", lambda e: F.forall(F.array(*[F.col(c).eqNullSafe(e[c]) for c in columns]), lambda equal: equal))
        return F.col("cicid").isNotNull() & ~(same if columns else F.size("earlier") > 0)

    cells = per_record.withColumn("earlier", earlier).groupBy(*COLUMNS).agg(
        *[F.sum(c).alias(c) for c in ("admissions", "stays", "days")],
        F.array(*[F.count_if(first_at(level)) for level in LEVELS]).alias("records"),
    )
    types = dict(joined.dtypes)
    shown = F.array(*[
        F.struct(
            F.lit("+".join(level) or "total").alias("level"), F.col("records")[i].alias("n_records"),
            *[(F.col(c) if c in [x for a in level for x in ATTRIBUTES[a]] else F.lit(None).cast(types[c])).alias(f"own_{c}") for c in COLUMNS],
        ) for i, level in enumerate(LEVELS)
    ])
    # A table without rows still has a total.
    nothing = joined.sparkSession.createDataFrame([("total", 0, 0, 0, 0)], "level string, n_records long, admissions long, stays long, days long")
    rows = cells.select("admissions", "stays", "days", F.inline(shown)).unionByName(nothing, allowMissingColumns=True)
    return rows.groupBy("level", *[f"own_{c}" for c in COLUMNS]).agg(
        F.sum("admissions").alias("admissions"), F.sum("n_records").alias("records"), F.sum("stays").alias("stays"), F.sum("days").alias("days")
    ).select(
        "level", *[F.col(f"own_{c}").alias(c) for c in COLUMNS], "admissions", "records", "stays",
        F.try_divide(F.col("days").cast("double"), F.col("stays").cast("double")).alias("avg_stay_days"),
    )
