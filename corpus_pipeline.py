"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame, which is
stored before the next stage reads it.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hearth.llm import contamination, packing, quality_model, simhash, suffixes
from hearth.session import scratch_dir
from hearth.sources.tables import read_table

#: A document goes if its quality score is below this.  Below one half, so
#: that a document of doubtful quality stays.
REJECT_BELOW = 0.2


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality_model.train(docs, read_table(spark, tables, "labels"))
    return docs.where(quality_model.quality_score(docs, model) >= REJECT_BELOW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.one_of_each(docs, shingle=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 50 words or more that earlier ones hold;
    a document of which nothing is left goes."""
    return suffixes.cut_passages(docs, least=50)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold little or nothing of the benchmark."""
    return contamination.clean(docs, read_table(spark, tables, "benchmark"), window=13)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of the documents in sequences of 2,048 tokens, with their ids."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], size=2048, end_id=1)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-copy removal", drop_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of Parquet tables."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
