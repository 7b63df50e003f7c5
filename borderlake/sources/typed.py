"""Load admission records under the types their description gives, value by value.

The delivered records hold every number as a double and dates as day numbers or text.
``load_typed`` turns each value into what it stands for.  A value that does not fit
becomes NULL and is named, and the rest of its row is still converted, so that one bad
field neither stops a load nor costs a record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borderlake.functions.expressions import MAX_DAY, MIN_DAY, epoch_days_to_date, parse_date
from borderlake.schemas import ADMISSIONS_SCHEMA
from borderlake.sources.readers import stored_tables

WHOLE_NUMBERS = {
    "cicid": "bigint", "i94yr": "int", "i94mon": "int", "i94cit": "int", "i94res": "int", "i94mode": "int",
    "i94bir": "int", "i94visa": "int", "count": "int", "biryear": "int", "admnum": "bigint",
}
DAY_NUMBERS = ("arrdate", "depdate")
# Patterns of dates written as eight digits, and words that may stand there without being a date.
DATE_TEXTS = {"dtadfile": "yyyyMMdd", "dtaddto": "MMddyyyy"}
DATE_WORDS = {"dtaddto": "D/S"}


def _typed(name: str, stored: Column) -> tuple[Column, Column]:
    """A column's value under its described type, and whether what was stored fits it."""
    if name in DATE_TEXTS:
        parsed = parse_date(stored.cast("string"), DATE_TEXTS[name])
        value = F.when(parsed >= F.lit("0001-01-01").cast("date"), parsed)
        return value, stored.isNull() | value.isNotNull() | (stored == F.lit(DATE_WORDS.get(name)))
    if name not in WHOLE_NUMBERS and name not in DAY_NUMBERS:
        return stored.cast("string"), F.lit(True)
    number = stored.try_cast("double")
    missing = stored.isNull() | F.coalesce(F.isnan(number), F.lit(False))
    if name in DAY_NUMBERS:
        return epoch_days_to_date(number), missing | number.between(MIN_DAY, MAX_DAY)
    value = F.when(number == F.floor(number), number.try_cast(WHOLE_NUMBERS[name]))
    return value, missing | value.isNotNull()


def typed_admissions(stored: DataFrame) -> DataFrame:
    """Every record with its 28 columns typed, ``misfits`` and ``original``.

    ``misfits`` names the columns whose stored value does not fit, in table order;
    ``original`` holds the row as text where there are any, and is NULL otherwise.
    NULL and NaN are missing values, which fit.  A column that ``stored`` lacks is NULL.
    """
    source = {n: F.col(n) if n in stored.columns else F.lit(None).cast("string") for n in ADMISSIONS_SCHEMA.names}
    values = {n: _typed(n, column) for n, column in source.items()}
    named = F.array(*[F.when(~F.coalesce(fits, F.lit(False)), F.lit(n)) for n, (_, fits) in values.items()])
    as_text = F.struct(*[column.cast("string").alias(n) for n, column in source.items()])
    misfits = F.array_compact(named)
    return stored.select(
        *[value.alias(n) for n, (value, _) in values.items()], misfits.alias("misfits"),
        F.when(F.size(misfits) > 0, as_text).alias("original"),
    )


def load_typed(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load the delivered records at ``path`` into ``target`` and return them as read back.

    Accepted records go to the folder ``accepted=true`` of ``target/records``, and those set
    aside, with their reasons and original values, to ``accepted=false``.  Each is written by
    itself: one write to both folders would have every task sort its records first.  ``target/counts`` says how many there are of each; a load that
    did not write every delivered record raises.
    """
    tables = stored_tables(spark, path, ADMISSIONS_SCHEMA.names)
    typed = reduce(DataFrame.unionByName, [typed_admissions(t) for t in tables])
    marked = typed.withColumn("accepted", F.size("misfits") == 0)
    records = f"{target.rstrip('/')}/records"
    for accepted in (True, False):
        part = marked.where(F.col("accepted") == accepted).drop("accepted")
        part.write.mode("overwrite").parquet(f"{records}/accepted={str(accepted).lower()}")
    written = spark.read.schema(marked.schema).parquet(records)
    counts = {r["accepted"]: r["count"] for r in written.groupBy("accepted").count().collect()}
    delivered, accepted, aside = sum(t.count() for t in tables), counts.get(True, 0), counts.get(False, 0)
    if accepted + aside != delivered:
        raise RuntimeError(f"{delivered} records delivered, but {accepted} accepted and {aside} set aside")
    spark.createDataFrame([(delivered, accepted, aside)], "delivered bigint, accepted bigint, set_aside bigint").write.mode(
        "overwrite").parquet(f"{target.rstrip('/')}/counts")
    return written.drop("accepted", "original")
