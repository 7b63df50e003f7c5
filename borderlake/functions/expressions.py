"""Native column expressions used throughout the lake.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; there is no Python UDF anywhere.
All expressions are safe under ANSI mode: dirty values give NULL, not errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Day numbers count days since this date.
EPOCH = "1960-01-01"
# Day numbers outside this range fall outside years 1..9999 and give NULL.
MIN_DAY, MAX_DAY = -715509, 2936549

# Visa purpose by numeric code; every other value, NULL and NaN included, is unclassified.
VISA_PURPOSES = {1: "Business", 2: "Pleasure", 3: "Student"}
UNCLASSIFIED = "Unclassified"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, data_type: T.DataType) -> Column:
    """True when the value is NULL, or NaN in a float or double column.

    An empty string or the text 'NaN' is a present value; ``isnan`` is only
    applied to floating types, where it is defined.
    """
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present(c: str | Column, data_type: T.DataType) -> Column:
    """Negation of :func:`is_missing`, written so Parquet can take the NULL test."""
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def quote(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def present_sql(name: str, data_type: T.DataType) -> str:
    """SQL text of :func:`present` for one column (one expression, parsed once by Spark)."""
    q = quote(name)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return f"({q} IS NOT NULL AND NOT isnan({q}))"
    return f"{q} IS NOT NULL"


def epoch_days_to_date_sql(x: str, zero_is_missing: bool = True) -> str:
    """SQL text of :func:`epoch_days_to_date` over column ``x``."""
    q = quote(x)
    ok = f"{q} IS NOT NULL AND NOT isnan({q}) AND {q} >= {MIN_DAY} AND {q} <= {MAX_DAY}"
    if zero_is_missing:
        ok += f" AND {q} != 0"
    return f"CASE WHEN {ok} THEN date_add(DATE'{EPOCH}', CAST(floor({q}) AS INT)) END"


def epoch_days_to_date(c: str | Column, zero_is_missing: bool = True) -> Column:
    """Date of a day number counted from 1960-01-01, fractions rounded down.

    NULL, NaN, out-of-range values and (by default) 0 give NULL.
    """
    x = _col(c).cast("double")
    ok = x.isNotNull() & ~F.isnan(x) & (x >= MIN_DAY) & (x <= MAX_DAY)
    if zero_is_missing:
        ok = ok & (x != 0)
    return F.when(ok, F.date_add(F.lit(EPOCH).cast("date"), F.floor(x).cast("int")))


def whole_number(c: str | Column, to: str = "int") -> Column:
    """A double as an integer type, dropping any fraction; NaN or overflow gives NULL."""
    return _col(c).try_cast(to)


def code_text(c: str | Column) -> Column:
    """A numeric code as text: whole numbers without fraction ('101'), NULL for NULL or NaN."""
    x = _col(c).cast("double")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(x == F.floor(x), x.try_cast("bigint").cast("string"))
        .otherwise(x.cast("string"))
    )


def decode_visa(c: str | Column) -> Column:
    """Visa purpose label from its numeric code; text codes are read as numbers."""
    x = _col(c).try_cast("double")
    out = F
    for code, label in VISA_PURPOSES.items():
        out = out.when(x == code, F.lit(label))
    return out.otherwise(F.lit(UNCLASSIFIED))


def split_coordinates(c: str | Column, order: tuple[str, str] = ("latitude", "longitude")) -> list[Column]:
    """Two doubles from 'a, b' text: items split at commas, trimmed, NULL when not numeric."""
    parts = F.split(_col(c), ",")
    return [
        F.trim(F.get(parts, i)).try_cast("double").alias(name) for i, name in enumerate(order)
    ]


def surrogate_key(*cols: str | Column) -> Column:
    """Repeatable 64-bit id of a tuple of text values.

    Each value is tagged ('v', its length, ':' and the value, or 'n' for NULL), so
    that no two tuples give the same text; the id is the first 15 hex digits
    of the SHA-256 of that text, read as a non-negative bigint.  It depends only
    on the values, never on partitioning or row order.
    """
    texts = [_col(c).cast("string") for c in cols]
    tagged = [F.coalesce(F.concat(F.lit("v"), F.length(t).cast("string"), F.lit(":"), t), F.lit("n")) for t in texts]
    digest = F.sha2(F.concat(*tagged), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def parse_date(c: str | Column, pattern: str, digits: int | None = 8) -> Column:
    """Date from character text in ``pattern``; text that does not fit gives NULL.

    With ``digits`` set, the text must be exactly that many digits.
    """
    col = _col(c)
    parsed = F.try_to_date(col, pattern)
    if digits is None:
        return parsed
    return F.when(col.rlike(f"^[0-9]{{{digits}}}$"), parsed)


def percentage(part: str | Column, total: str | Column) -> Column:
    """100 * part / total as a double; NULL when total is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(total).cast("double"))


def age_band(c: str | Column, width: int = 10, low: int = 0, high: int = 120) -> Column:
    """Lower bound of the ``width``-year band of an age; NULL outside [low, high]."""
    x = _col(c)
    return F.when(x.between(low, high), (F.floor(x / width) * width).cast("int"))
