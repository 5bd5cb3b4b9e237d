"""Keys of the warehouse: hashed surrogate keys and integer date and time keys.

All of them are plain column expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Text that stands in for a missing value inside a surrogate key, so that a
# key is never NULL: md5 of a lone missing value is f14cc5cdce0420f4a5a6b6d9d7b85f39.
KEY_NULL_TEXT = "_dbt_utils_surrogate_key_null_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_double_text(c) -> Column:
    """Shortest decimal text that reads back to the same double, never in
    scientific notation (``55.5``, ``11.648213``, ``0.0001``).

    Spark prints doubles below 1e-3 or from 1e7 up in scientific notation; for
    those the value goes through a wide decimal and loses its trailing zeros.
    """
    c = _col(c)
    plain = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    a = F.abs(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when((a == 0) | ((a >= 1e-3) & (a < 1e7)), c.cast("string"))
        .otherwise(plain)
    )


def key_text(c, dtype=None) -> Column:
    """Text form of one key part; doubles use :func:`plain_double_text`."""
    c = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return plain_double_text(c)
    return c.cast("string")


def surrogate_key(*cols, types=None) -> Column:
    """Stable key: lower-case MD5 hex of the parts' texts joined by ``-``.

    A missing part becomes :data:`KEY_NULL_TEXT`, so the key itself is never
    NULL and rows that lack a part share one key.  ``types`` optionally gives
    the Spark type of each part so that doubles hash by their plain text.
    """
    types = types or [None] * len(cols)
    parts = [F.coalesce(key_text(c, t), F.lit(KEY_NULL_TEXT)) for c, t in zip(cols, types)]
    return F.md5(F.concat_ws("-", *parts))


def surrogate_key_of(df, *names: str) -> Column:
    """:func:`surrogate_key` over named columns of ``df``, typed from its schema."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    return surrogate_key(*[F.col(n) for n in names], types=[fields[n] for n in names])


def date_key(ts) -> Column:
    """``yyyymmdd`` integer of a date or timestamp; 0 when it is NULL."""
    ts = _col(ts)
    k = F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)
    return F.coalesce(k.cast("bigint"), F.lit(0).cast("bigint"))


def time_key(ts) -> Column:
    """``hhmmss`` integer of a timestamp; 0 when it is NULL (midnight shares it)."""
    ts = _col(ts)
    k = F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)
    return F.coalesce(k.cast("bigint"), F.lit(0).cast("bigint"))
