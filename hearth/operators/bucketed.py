"""Stored tables that are merged by key without rewriting all of them.

Rows lie in buckets by the hash of their key.  A merge reads and writes only
the buckets that the batch touches; a small manifest names the folder in which
each bucket's live files are.  The manifest is written last, so readers see
the table before or after a merge, and a merge that fails leaves it as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.incremental import replace_by_key
from hearth.streaming.versions import VersionedTable


class BucketedTable:
    """``keys`` name the row's key.  ``buckets`` counts for a new table; choose
    it so that a bucket holds a few hundred megabytes."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 64):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), list(keys), buckets
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")

    def live_folders(self) -> dict[int, str]:
        """The folder of each bucket that has rows; one small row a bucket."""
        now = self.manifest.current()
        rows = [] if now is None else now.collect()
        if rows:
            self.buckets = rows[0]["buckets"]
        return {r["bucket"]: r["folder"] for r in rows}

    def read(self) -> DataFrame | None:
        """All rows, or None if nothing was stored yet."""
        folders = self.live_folders()
        return self.spark.read.parquet(*folders.values()) if folders else None

    def merge(self, batch: DataFrame) -> DataFrame | None:
        """Replace every stored row whose key is in ``batch`` by the batch's
        rows; NULL is a key like any other, and rows of the batch that share a
        key all stay.  The same batch again gives the same table.  Returns the
        merged table."""
        live = self.live_folders()
        place = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = sorted(r[0] for r in batch.select(place).distinct().collect())
        if not touched:
            return self.read()
        old = [live[b] for b in touched if b in live]
        merged = replace_by_key(self.spark.read.parquet(*old), batch, self.keys) if old else batch
        versions = self.manifest.versions()
        number = versions[-1] + 1 if versions else 0
        folder = f"{self.root}/data/v={number}"
        # Adaptive execution splits a large bucket over several tasks and files.
        merged.withColumn("_bucket", place).hint("rebalance", F.col("_bucket")).write.mode("overwrite").partitionBy("_bucket").parquet(folder)
        live |= {b: f"{folder}/_bucket={b}" for b in touched}
        rows = [(b, f, self.buckets) for b, f in sorted(live.items())]
        self.manifest.write_version(number, self.spark.createDataFrame(rows, "bucket int, folder string, buckets int").coalesce(1))
        return self.read()
