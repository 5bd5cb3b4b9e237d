"""Joins, set operations and per-key selection used across the models.

Everything is expressed with DataFrame operations so Catalyst chooses the
physical join; helpers only add what the optimizer cannot know, such as
routing NULL join keys around a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shuffled(side: DataFrame) -> DataFrame:
    """A side of a join that grows with the data and so must not be broadcast.
    Spark judges a table by its compressed files: one of a few megabytes can
    hold millions of rows, which would all pass through the driver."""
    return side.hint("merge")


def left_lookup(
    df: DataFrame,
    lookup: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    columns: dict[str, str],
    *,
    broadcast: bool = False,
    grows: bool = False,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left join that fetches ``columns`` (output name -> lookup column).

    Rows whose key has a NULL part can never match.  In a shuffle join they
    would all hash to one task, and a key that is mostly NULL (an optional
    link such as a counter posting) would put most of the table there, so
    such rows get a salted stand-in key spread over many tasks and a flag
    that no lookup row carries.  Repeated lookup keys multiply rows, as in
    any left join.  ``broadcast`` is only for lookups whose size is bounded
    by construction; a broadcast join needs no salting.  ``grows`` is for those
    that grow with the data: see :func:`shuffled`.  ``salt_by`` names a
    row id to salt from, so that a plan need not read every column for it.
    """
    right = lookup.select(
        *[F.col(r).alias(f"_lk{i}") for i, r in enumerate(right_keys)],
        *[F.col(src).alias(out) for out, src in columns.items()],
    )
    if broadcast:
        cond = None
        for i, k in enumerate(left_keys):
            c = df[k] == right[f"_lk{i}"]
            cond = c if cond is None else cond & c
        joined = df.join(F.broadcast(right), cond, "left")
        return joined.drop(*[f"_lk{i}" for i in range(len(right_keys))])
    has_null = F.lit(False)
    for k in left_keys:
        has_null = has_null | F.col(k).isNull()
    types = {f.name: f.dataType for f in df.schema.fields}
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by or df.columns]), F.lit(8192))
    left = df.withColumn("_lj_null", has_null)
    for i, k in enumerate(left_keys):
        left = left.withColumn(f"_lj{i}", F.when(F.col("_lj_null"), salt.cast(types[k])).otherwise(F.col(k)))
    right = right.withColumn("_lk_null", F.lit(False))
    cond = left["_lj_null"] == right["_lk_null"]
    for i in range(len(left_keys)):
        cond = cond & (left[f"_lj{i}"] == right[f"_lk{i}"])
    joined = left.join(shuffled(right) if grows else right, cond, "left")
    return joined.drop("_lj_null", "_lk_null", *[f"_lj{i}" for i in range(len(left_keys))], *[f"_lk{i}" for i in range(len(right_keys))])


def best_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per key: the ``keep`` columns of the row with the smallest
    ``rank`` tuple (ascending).  Written as a hash aggregate of ``min(struct)``
    so each task combines its rows before the shuffle, instead of sorting
    every candidate in a window."""
    best = F.min(F.struct(*[F.col(c) for c in rank], *[F.col(c).alias(f"_k_{c}") for c in keep]))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col(f"_best._k_{c}").alias(c) for c in keep])


def newest_version(df: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Rows of each key that carry its greatest ``version`` tuple; repeats of
    that version stay.  NULL keys form one group."""
    w = Window.partitionBy(*key)
    ver = F.struct(*[F.col(c) for c in version])
    ranked = df.withColumn("_ver", ver).withColumn("_top", F.max("_ver").over(w))
    return ranked.where(F.col("_ver") == F.col("_top")).drop("_ver", "_top")


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL ``UNION``: positional union that also merges equal rows within
    each side, so two identical postings become one ledger row."""
    return a.union(b).distinct()


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames with differing columns by name; absent columns are NULL
    and duplicates are kept."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def distinct_rows(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Dimension members: the distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def missing_keys(df: DataFrame, lookup: DataFrame, keys: Sequence[str], lookup_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose key has no exactly equal row in ``lookup``."""
    lookup_keys = list(lookup_keys or keys)
    right = lookup.select(*[F.col(r).alias(f"_mk{i}") for i, r in enumerate(lookup_keys)])
    cond = None
    for i, k in enumerate(keys):
        c = df[k] == F.col(f"_mk{i}")
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left_anti")
