"""Order-dependent columns over a total order, without a single-partition window.

A running balance, a row sequence or the previous fix of a device need every
row of a group in one order.  A plain ``Window`` without ``partitionBy`` (or
partitioned by a key that holds a third of the data) pulls that group into one
task.  :func:`ordered_scan` instead

1. range-partitions the rows on the full sort key (Spark samples the key, so a
   hot group or day is split across many tasks) and sorts each partition,
2. scans each partition once in Arrow batches (``mapInArrow``), producing
   partition-local sequence numbers, running sums and previous values,
3. materialises that result in the shared checkpoint folder,
4. derives per-partition offsets and carries from a table with at most one
   row per (partition, group), and adds them back with a broadcast join whose
   side holds at most one row per partition.

Only the first group of a partition can continue from earlier partitions, so
the broadcast side is bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    StructField,
    StructType,
    BooleanType,
    IntegerType,
    ShortType,
    ByteType,
)

from hearth.session import cut_lineage


@dataclass(frozen=True)
class _SumSpec:
    out: str
    src: str
    kind: str  # "long" (exact, possibly scaled decimal) or "double"
    scale: int
    out_type: object


def _sum_spec(df: DataFrame, out: str, src: str) -> _SumSpec:
    dtype = df.schema[src].dataType
    if isinstance(dtype, DecimalType):
        return _SumSpec(out, src, "long", dtype.scale, DecimalType(38, dtype.scale))
    if isinstance(dtype, (LongType, IntegerType, ShortType, ByteType)):
        return _SumSpec(out, src, "long", 0, LongType())
    if isinstance(dtype, (DoubleType, FloatType)):
        return _SumSpec(out, src, "double", 0, DoubleType())
    raise TypeError(f"cannot sum column {src} of type {dtype}")


def _group_starts(rows: pa.RecordBatch, by: list[str]) -> np.ndarray:
    """Whether each row but the first has another group than the row before;
    NULL equals NULL, and NaN equals NaN."""
    changed = np.zeros(rows.num_rows - 1, bool)
    for c in by:
        x, y = rows.column(c).slice(0, rows.num_rows - 1), rows.column(c).slice(1)
        equal = pc.fill_null(pc.equal(x, y), False)
        missing = pc.and_(pc.is_null(x, nan_is_null=True), pc.is_null(y, nan_is_null=True))
        same = pc.or_(equal, pc.and_(missing, pc.equal(pc.is_null(x), pc.is_null(y))))
        changed |= ~same.to_numpy(zero_copy_only=False)
    return changed


def _running_min(values: pa.Array, group: np.ndarray, before: pa.Array | None) -> pa.Array:
    """Smallest value of a group so far, NULLs left out.  ``before`` holds that
    of the row before the first one, whose group is number 0.  Works on places in sorted
    order, and so for text, dates and numbers alike."""
    known = values if before is None else pa.concat_arrays([values, before])
    rank = pc.rank(known, null_placement="at_end", tiebreaker="dense").to_numpy().astype(np.int64)
    of_rank = pc.sort_indices(known, null_placement="at_end").to_numpy()
    ranks, first = np.unique(rank[of_rank], return_index=True)
    place = pd.Series(rank[: len(values)]).groupby(group).cummin().to_numpy()
    if before is not None:
        place = np.where(group == 0, np.minimum(place, rank[-1]), place)
    return known.take(pa.array(of_rank[first[np.searchsorted(ranks, place)]]))


def _make_scan(by: list[str], sums: list[_SumSpec], lags: dict[str, str], mins: dict[str, str]):
    """Per-partition scan: batches arrive in sorted order; groups are contiguous.
    Columns stay in Arrow, so dates of any year pass through; only the numbers
    to be summed become numpy arrays."""

    def scan(batches):
        last, seq, totals, least = None, 0, {s.out: 0 for s in sums}, dict.fromkeys(mins)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            # The row before the batch comes first, so that every row has one.
            rows = batch.slice(0, 1) if last is None else last
            rows = pa.Table.from_batches([rows, batch]).combine_chunks().to_batches()[0]
            changed = _group_starts(rows, by)
            changed[0] |= last is None
            group = np.cumsum(changed)
            going_on = group == 0  # rows of the previous batch's last group
            starts = np.r_[0, np.flatnonzero(changed)]
            place = np.arange(n) - starts[group] + 1 + np.where(going_on, seq, 0)
            out = {c: batch.column(c) for c in batch.schema.names} | {"_lseq": pa.array(place, pa.int64())}
            for s in sums:
                kind = np.int64 if s.kind == "long" else np.float64
                v = pc.fill_null(batch.column("_v_" + s.out), 0).to_numpy(zero_copy_only=False).astype(kind)
                total = pd.Series(v).groupby(group).cumsum().to_numpy()
                total = np.where(going_on, total + totals[s.out], total)
                out["_lsum_" + s.out] = pa.array(total)
                totals[s.out] = total[-1]
            for name, src in mins.items():
                low = _running_min(batch.column(src), group, least[name])
                out["_lmin_" + name], least[name] = low, low.slice(n - 1)
            for name, src in lags.items():
                before = rows.column(src).slice(0, n)
                out["_lprev_" + name] = pc.if_else(pa.array(changed), pa.scalar(None, before.type), before)
            out["_first"] = pa.array(changed)
            last, seq = batch.slice(n - 1, 1), int(place[-1])
            yield pa.record_batch(out)

    return scan


def ordered_scan(
    df: DataFrame,
    order: list[Column],
    *,
    by: list[str] | tuple[str, ...] = (),
    seq: str | None = None,
    sums: dict[str, str] | None = None,
    lags: dict[str, str] | None = None,
    mins: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add order-dependent columns to ``df``.

    ``order`` is the sort order within a group (Columns with direction and
    NULL placement); ``by`` names the group columns (NULL is its own group).
    ``seq`` names a 1-based position, ``sums`` maps output names to columns
    summed from the group's first row up to and including the current one
    (exact for decimals and integers), ``lags`` maps output names to columns
    whose previous value in the group is wanted (NULL on the group's first row),
    and ``mins`` maps them to columns whose smallest value up to and including
    the current row is wanted.
    Rows that tie on the whole order take an arbitrary but consistent order, so
    callers pass a total order.
    """
    spark = df.sparkSession
    by = list(by)
    sums = sums or {}
    lags = lags or {}
    mins = mins or {}
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_spec = [F.col(c).asc_nulls_first() for c in by] + list(order)

    sum_specs = [_sum_spec(df, out, src) for out, src in sums.items()]
    # Sums run on integers (unscaled decimals) or doubles prepared in the JVM,
    # so the Python side only calls numpy's cumulative sum.
    prepared = df
    for s in sum_specs:
        v = F.col(s.src)
        if s.kind == "long":
            v = (v * F.lit(10**s.scale)).cast("long") if s.scale else v.cast("long")
        else:
            v = v.cast("double")
        prepared = prepared.withColumn("_v_" + s.out, v)
    ranged = (
        prepared.repartitionByRange(n, *sort_spec)
        .sortWithinPartitions(*sort_spec)
        .withColumn("_pid", F.spark_partition_id())
    )
    fields = list(ranged.schema.fields) + [StructField("_lseq", LongType())]
    for s in sum_specs:
        fields.append(StructField("_lsum_" + s.out, LongType() if s.kind == "long" else DoubleType()))
    fields += [StructField("_lmin_" + k, df.schema[src].dataType) for k, src in mins.items()]
    for out_name, src in lags.items():
        fields.append(StructField("_lprev_" + out_name, df.schema[src].dataType))
    fields.append(StructField("_first", BooleanType()))
    scanned = cut_lineage(ranged.mapInArrow(_make_scan(by, sum_specs, lags, mins), StructType(fields)))

    # One row per (partition, group): what the partition adds to the group.
    agg = [F.max("_lseq").alias("_cnt")]
    for s in sum_specs:
        agg.append(F.max_by(F.col("_lsum_" + s.out), F.col("_lseq")).alias("_tot_" + s.out))
    for out_name, src in lags.items():
        agg.append(F.max_by(F.col(src), F.col("_lseq")).alias("_last_" + out_name))
    agg += [F.min(src).alias("_least_" + k) for k, src in mins.items()]
    # Local sums restart only at group changes inside a partition, and the
    # group's row with the largest local sequence holds its partition total.
    stats = scanned.groupBy("_pid", *by).agg(*agg)
    w = Window.partitionBy(*[F.col(c) for c in by]).orderBy("_pid") if by else Window.orderBy("_pid")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    offs = stats.select(
        "_pid",
        *by,
        F.lag("_pid").over(w).alias("_prior"),
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_cnt"),
        *[F.sum("_tot_" + s.out).over(before).alias("_off_" + s.out) for s in sum_specs],
        *[F.min("_least_" + k).over(before).alias("_below_" + k) for k in mins],
        *[F.lag("_last_" + k).over(w).alias("_carry_" + k) for k in lags],
    ).where(F.col("_prior").isNotNull())
    # At most one row per partition survives: only a partition's first group
    # can have rows in an earlier partition.
    offs = offs.drop("_prior").withColumnRenamed("_pid", "_opid")
    for c in by:
        offs = offs.withColumnRenamed(c, "_o_" + c)
    cond = F.col("_pid") == F.col("_opid")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col("_o_" + c))
    joined = scanned.join(F.broadcast(offs), cond, "left")

    result_cols = [F.col(c) for c in df.columns]
    if seq:
        result_cols.append((F.col("_lseq") + F.coalesce(F.col("_off_cnt"), F.lit(0))).cast("bigint").alias(seq))
    for s in sum_specs:
        local = F.col("_lsum_" + s.out)
        off = F.coalesce(F.col("_off_" + s.out), F.lit(0))
        if s.kind == "long" and s.scale:
            total = ((local + off).cast(DecimalType(38, 0)) / F.lit(10**s.scale)).cast(s.out_type)
        else:
            total = (local + off).cast(s.out_type)
        result_cols.append(total.alias(s.out))
    for out_name in lags:
        first_here = F.col("_first") & F.col("_opid").isNotNull()
        result_cols.append(
            F.when(first_here, F.col("_carry_" + out_name)).otherwise(F.col("_lprev_" + out_name)).alias(out_name)
        )
    result_cols += [F.least("_lmin_" + k, "_below_" + k).alias(k) for k in mins]
    return joined.select(*result_cols)
