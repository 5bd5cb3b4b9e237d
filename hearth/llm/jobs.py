"""Jobs that read ``documents`` (and ``benchmark`` or ``labels``) from a folder
of Parquet tables and return one flat result each.

They set the parameters for whole collections and reduce texts and token ids
to counts and checksums; the operators give the texts, spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import (
    contamination,
    filter_audit,
    licences,
    packing,
    phrases,
    quality_model,
    quality_rules,
    simhash,
    substrings,
    suffixes,
    token_files,
    toxicity,
    url_filter,
)
from hearth.llm.samples import is_held_out
from hearth.session import scratch_dir
from hearth.sources.tables import read_table

#: Documents whose ids leave this rest (divisor, rest) never teach a model.
QUALITY_HELD_OUT = (3, 1)
TOXICITY_HELD_OUT = (4, 2)
#: Verdicts for hosts, their subdomains, and the paths below them.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of four-word shingles
    differ in at most four bits."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"), shingle=4, max_bits=4)


def repeated_window_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the 13-word windows that earlier
    documents hold."""
    kept = substrings.without_repeats(read_table(spark, tables, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in 13-word windows of benchmark items."""
    hits = contamination.benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), window=13)
    return contamination.is_contaminated(hits).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of documents in training sequences of 2,048 tokens."""
    pieces = packing.pack(read_table(spark, tables, "documents"), _tokenizers(), size=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document by a compression classifier."""
    docs = read_table(spark, tables, "documents")
    model = quality_model.train(docs, read_table(spark, tables, "labels"), held_out=QUALITY_HELD_OUT)
    scores = docs.select(F.col("doc_id").cast("long").alias("doc_id"), quality_model.quality_score(docs, model).alias("score"))
    return scores.select("doc_id", is_held_out("doc_id", QUALITY_HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that a document repeats from earlier ones."""
    return suffixes.passages(read_table(spark, tables, "documents"), least=50)


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as token files and describes each from what is
    read back."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables, "documents"), path, _tokenizers(), end_id=2)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def licence_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document."""
    return licences.licence_notices(read_table(spark, tables, "documents"))


def toxicity_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document by a recurrent network."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.train(docs, read_table(spark, tables, "labels"), held_out=TOXICITY_HELD_OUT)
    scores = docs.select(F.col("doc_id").cast("long").alias("doc_id"), toxicity.toxicity_score(docs, model).alias("score"))
    return scores.select("doc_id", is_held_out("doc_id", TOXICITY_HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition figures of every document, and whether the rules keep it."""
    return quality_rules.judged(read_table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page is kept, by rules and by the path templates of its host."""
    return url_filter.judged(read_table(spark, tables, "pages"), URL_RULES)


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return phrases.collocations(read_table(spark, tables, "documents"), least=10, most=2000)


def filter_order_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove and cost in each order, by language."""
    return filter_audit.audit(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
