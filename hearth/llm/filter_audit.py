"""How text filters interact: what each removes, at any place in any order.

Five filters fail a document: A, too few words; B, too many repeated words;
C, too many capitals; D, symbols of markup or code; E, the text of a document
with a smaller id.  Which of them a document fails is a set of five bits.
Only the number of documents with each set matters, so the audit of all 120
orders works on at most 32 counts for each part of the corpus.
"""

from __future__ import annotations

import json
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
#: The bit that stands for a copy of an earlier document.
COPY = 1 << FILTERS.index("E")
#: The most common texts, so many at most, have their copies dealt out over
#: several tasks, this many copies to each.
COMMON, DEAL = 1000, 500

_CAPITALS, _SYMBOLS, _INNER_BYTES = bytes(range(65, 91)), b"#$%&*|", bytes(range(0x80, 0xC0))


def text_failures(text: bytes) -> int:
    """Bits of the filters A to D that a text fails."""
    words = text.split()
    size = len(text)
    points, capitals = len(text.translate(None, _INNER_BYTES)), size - len(text.translate(None, _CAPITALS))
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * points, len(text.translate(None, _SYMBOLS)) < size)
    return sum(f << k for k, f in enumerate(fails))


def later_copies(rows: DataFrame) -> DataFrame:
    """Those of ``rows`` (``doc_id``, ``key``, ``text`` and others) whose text
    a row with a smaller ``doc_id`` has too; ``key`` is a hash of the text.

    Each distinct text with copies is one row with its smallest id, so copies
    never meet each other.  The copies of a very common text are dealt out
    over tasks, which all get that row."""
    copied = rows.groupBy("key", "text").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where(F.col("rows") > 1)
    common = rows.groupBy("key").count().where(F.col("count") > 1).orderBy(F.desc("count"), "key").limit(COMMON)
    common = F.broadcast(common.select("key", F.ceil(F.col("count") / DEAL).alias("tasks")))
    dealt = rows.join(common, "key", "left").withColumn("deal", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("tasks")), F.lit(0)).cast("int")).drop("tasks")
    firsts = copied.join(common, "key", "left").withColumn("deal", F.explode(F.sequence(F.lit(0), F.coalesce("tasks", F.lit(1)).cast("int") - 1)))
    a, b = dealt.alias("a"), firsts.alias("b")
    same = (F.col("a.key") == F.col("b.key")) & (F.col("a.deal") == F.col("b.deal")) & (F.col("a.text") == F.col("b.text"))
    return a.join(b, same & (F.col("b.first") < F.col("a.doc_id")), "left_semi").drop("deal")


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``(doc_id, key, part, mask, rows)``: the filters that each document
    fails, as bits.  Equal rows are counted in ``rows``."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("key"),
        F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
        text.alias("text"),
    )
    bits = F.arrow_udf(lambda texts: pa.array([text_failures(t.as_py()) for t in texts], pa.int32()), "int")
    own = rows.select("doc_id", "key", "part", bits(F.col("text").cast("binary")).alias("mask"), F.lit(1).alias("rows"))
    copies = later_copies(rows).select("doc_id", "key", "part", F.lit(COPY).alias("mask"), F.lit(0).alias("rows"))
    return own.unionByName(copies).groupBy("doc_id", "key", "part").agg(F.bit_or("mask").alias("mask"), F.sum("rows").alias("rows"))


def _steps() -> Column:
    """Every step of every order: its filter's bit, and those before it."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            rows.append({"filter_order": "".join(order), "step": step, "own": own, "before": before})
            before |= own
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<filter_order:string,step:int,own:int,before:int>>")


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row for each part, order of the five filters, and step.

    Documents of the part are counted: ``kept`` after this step, ``removed`` by
    it, ``redundant`` if its filter fails them but an earlier one removed them,
    ``unique_fails`` if only its filter does.  ``good_lost`` and ``toxic_lost``
    are the removed documents labelled so.  ``shapley`` is the number of
    documents that the filter removes over all 120 orders.

    ``part_col`` names the parts; NULL is the empty one.  NULL texts are empty.
    A row with a NULL id is never a later copy nor an earlier one.  Rows with
    one id count one by one; labels of one id count as the larger of them.  An
    empty table has no parts.
    """
    is_one = lambda c: F.max((F.col(c) == 1).cast("int")).alias(c)
    known = labels.groupBy(F.col(id_col).cast("long").alias("_id")).agg(is_one("quality"), is_one("toxic"))
    found = failures(docs, id_col, text_col, part_col)
    found = found.join(known, found["doc_id"] == known["_id"], "left")
    sets = found.groupBy("part", "mask").agg(
        F.sum("rows").alias("rows"), *[F.sum(F.col("rows") * F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("quality", "toxic")]
    )
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("mask", "rows", "quality", "toxic")).alias("sets"))
    steps = parts.select("part", "sets", F.inline(_steps()))

    def total(field: str, fits) -> Column:
        return F.aggregate(F.filter("sets", lambda s: fits(s["mask"])), F.lit(0).cast("long"), lambda n, s: n + s[field])

    own, before = F.col("own"), F.col("before")
    fails = lambda mask, bits: mask.bitwiseAND(bits) != 0
    removed = lambda m: fails(m, own) & ~fails(m, before)
    # Each of the filters that a document fails comes first in an equal share of the orders.
    shares = F.filter("sets", lambda s: fails(s["mask"], own))
    shapley = F.aggregate(shares, F.lit(0).cast("long"), lambda n, s: n + (s["rows"] * 120 / F.bit_count(s["mask"])).cast("long"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        total("rows", lambda m: ~fails(m, own.bitwiseOR(before))).alias("kept"),
        total("rows", removed).alias("removed"),
        total("rows", lambda m: fails(m, own) & fails(m, before)).alias("redundant"),
        total("rows", lambda m: m == own).alias("unique_fails"),
        total("quality", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        shapley.alias("shapley"),
    )
