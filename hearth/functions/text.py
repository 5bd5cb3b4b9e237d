"""Text clean-up expressions used by the staging models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c, sentinel: str) -> Column:
    """NULL where the text equals ``sentinel`` (``'None'``, ``'nan'``, ``''``)."""
    c = _col(c)
    return F.when(c == F.lit(sentinel), F.lit(None)).otherwise(c)


def prefer_override(override, base, sentinel: str = "None") -> Column:
    """The corrected value unless it is NULL or the sentinel, else ``base``."""
    return F.coalesce(null_sentinel(override, sentinel), _col(base))


def file_extension(name) -> Column:
    """Text after the last ``.`` of a file name; a dotless name is its own
    extension and ``.gitignore`` has extension ``gitignore``."""
    return F.substring_index(_col(name), ".", -1)


def join_labels(sep: str, *cols) -> Column:
    """Labels such as ``yyyy-MM`` joined with ``sep``; any NULL part gives NULL
    (unlike ``concat_ws``, which skips NULLs)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def boolean_text(c) -> Column:
    """``TRUE``/``1`` as true and ``FALSE``/``0`` as false, case-insensitive;
    anything else NULL."""
    t = F.upper(F.trim(_col(c).cast("string")))
    return F.when(t.isin("TRUE", "1", "T", "YES"), F.lit(True)).when(
        t.isin("FALSE", "0", "F", "NO"), F.lit(False)
    )
