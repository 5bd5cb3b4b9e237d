"""Bounded samples of labelled documents to fit small models on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_labels(labels: DataFrame, label: str, held_out: tuple[int, int] | None = None, id_col: str = "doc_id") -> DataFrame:
    """``(_id, _label)``: the label of each id that may teach a model; labels
    of one id count as the larger of them."""
    known = labels.select(F.col(f"`{id_col}`").cast("long").alias("_id"), F.col(f"`{label}`").cast("int").alias("_label")).dropna()
    if held_out:
        known = known.where(F.crc32(F.col("_id").cast("string").cast("binary")) % held_out[0] != held_out[1])
    return known.groupBy("_id").agg(F.max("_label").alias("_label"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, held_out: tuple[int, int] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[list[str], np.ndarray]:
    """Whole texts and labels (0 or 1) of at most ``per_class`` documents a label.

    The documents are those with the smallest hashes of their ids, so the
    sample is the same on every run.  With ``held_out = (n, r)`` no
    document is read whose id, as text, has a CRC-32 that leaves ``r`` when
    divided by ``n``.  NULL ids, texts and labels are left out.
    """
    known = known_labels(labels, label, held_out, id_col).withColumn("_order", F.xxhash64("_id"))
    chosen = known.where("_label = 0").orderBy("_order").limit(per_class).unionByName(known.where("_label = 1").orderBy("_order").limit(per_class))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("_id"), F.col(f"`{text_col}`").cast("string").alias("_text"))
    rows = texts.join(F.broadcast(chosen), "_id").where("_text is not null").dropDuplicates(["_id"]).select("_order", "_text", "_label").collect()
    rows.sort()
    return [r[1] for r in rows], np.array([r[2] for r in rows], np.int64)


def is_held_out(doc_id: str, held_out: tuple[int, int]):
    """Column: whether ``labelled_sample`` never reads the document."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % held_out[0] == held_out[1], F.lit(False))
