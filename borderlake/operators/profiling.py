"""Column profiles of a table: missing values, distinct counts, value ranges.

Each profile is one distributed pass over the table (value ranges of text take a second).  Wide aggregates are
reshaped to one row per column with ``unpivot`` or ``inline`` after
aggregation, so only one row per column ever leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borderlake.functions.expressions import is_missing, present
from borderlake.operators.cleaning import missing_share


def missing_counts(df: DataFrame) -> DataFrame:
    """One wide row: per column, the number of NULL (or NaN in doubles) values."""
    return df.agg(
        *[
            F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).cast("bigint").alias(f.name)
            for f in df.schema.fields
        ]
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, missing_count, total_rows, missing_pct."""
    return missing_share(df)


def _as_text(c, data_type: T.DataType):
    """Values as text: whole doubles without fraction ('101'), other doubles as the shortest plain decimal."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        short = c.cast("string")
        plain = F.regexp_replace(short.try_cast("decimal(38,18)").cast("string"), r"0+$", "")
        return (
            F.when(c == F.floor(c), F.coalesce(c.try_cast("bigint").cast("string"), short))
            .when(short.contains("E"), F.coalesce(plain, short)).otherwise(short)
        )
    return c.cast("string")


def column_value_profile(df: DataFrame) -> DataFrame:
    """Per column: present values, distinct present values, minimum and maximum as text.

    Rows are unpivoted into (column, number, text) cells, distinct cells are
    found with a grouped count (map-side combined, spread over all tasks by the
    value hash, so a hot value never lands on one task), and a second small
    aggregate gives the per-column figures.  Numbers are compared as numbers,
    text in binary order.  The ends of text columns come from a plain aggregate over
    the table: among the cells they would make every task sort all of its cells.
    """
    fields = df.schema.fields
    cells = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, T.NumericType)
        cells.append(
            F.when(
                present(c, f.dataType),
                F.struct(
                    F.lit(i).alias("pos"),
                    (c.cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
                    (F.lit(None).cast("string") if numeric else c.cast("string")).alias("txt"),
                ),
            )
        )
    # Cells carry the column's position, not its name, to keep the shuffled rows narrow.
    exploded = df.select(F.explode(F.array(*cells)).alias("cell")).where(F.col("cell").isNotNull())
    distinct_cells = exploded.groupBy(
        F.col("cell.pos").alias("pos"), F.col("cell.num").alias("num"), F.col("cell.txt").alias("txt"),
    ).agg(F.count(F.lit(1)).alias("n"))
    per_col = distinct_cells.groupBy("pos").agg(
        F.sum("n").cast("bigint").alias("present"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.min("num").alias("min_num"), F.max("num").alias("max_num"),
    )
    texts = {i: F.col(f"`{f.name}`").cast("string") for i, f in enumerate(fields) if not isinstance(f.dataType, T.NumericType)}
    ends = df.agg(F.count(F.lit(1)), *[end(c).alias(f"{end.__name__}_{i}") for i, c in texts.items() for end in (F.min, F.max)])
    names = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"), F.lit(i not in texts).alias("is_num"),
                 *[(F.col(f"{end}_{i}") if i in texts else F.lit(None).cast("string")).alias(f"{end}_txt") for end in ("min", "max")])
        for i, f in enumerate(fields)
    ])
    catalog = ends.select(F.inline(names))
    joined = catalog.join(F.broadcast(per_col), "pos", "left")
    return joined.orderBy("pos").select(
        "column_name",
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.when(F.col("is_num"), _as_text(F.col("min_num"), T.DoubleType())).otherwise(F.col("min_txt")).alias("min_value"),
        F.when(F.col("is_num"), _as_text(F.col("max_num"), T.DoubleType())).otherwise(F.col("max_txt")).alias("max_value"),
    )


def approx_distinct_profile(df: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct non-NULL values per column in one pass (HLL sketches).

    A sketch with ``lg_config_k`` = 12 has a relative standard error of about
    1.6 percent and counts small sets exactly.  Doubles are sketched through
    their text form, so NaN counts as one value.
    """
    sketches = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            v = F.concat(F.lit("="), c)  # sketches leave empty strings out
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            v = c
        elif isinstance(f.dataType, (T.ShortType, T.ByteType)):
            v = c.cast("int")
        else:
            v = c.cast("string")
        sketches.append(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_config_k)).alias(f.name))
    wide = df.agg(*sketches)
    long = wide.unpivot([], [F.col(f"`{f.name}`") for f in df.schema.fields], "column_name", "approx_distinct")
    return long.select("column_name", F.col("approx_distinct").cast("bigint").alias("approx_distinct"))
