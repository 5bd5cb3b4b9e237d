"""Runs of words that an earlier document holds too.

A span is a range of words of one document.  The functions here work on the
words of a block of documents as one array of word hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text import blocks, id_and_text, id_array, ids_of, word_hashes

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SPANS = "doc_id long, version int, start int, length int"


class Words(NamedTuple):
    """Word hashes of several documents, one after the other: ``owner`` is the
    document of each word and ``first`` the first word of each document."""

    hashes: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    doc_id: np.ndarray
    version: np.ndarray


def versioned(docs: DataFrame, id_col: str, text_col: str, whole: bool = False) -> DataFrame:
    """Id, text and a number that tells rows of one id apart by their text."""
    return id_and_text(docs, id_col, text_col, whole).withColumn("version", F.hash("text"))


def words_of(batch: pa.RecordBatch) -> Words:
    each = [word_hashes(t.split()) for t in batch.column("text").to_pylist()]
    sizes = np.array([len(x) for x in each], np.int64)
    return Words(
        np.concatenate(each),
        np.repeat(np.arange(len(each)), sizes),
        np.cumsum(sizes) - sizes,
        ids_of(batch),
        batch.column("version").to_numpy(),
    )


def within_one(owner: np.ndarray, length: int) -> np.ndarray:
    """Whether each run of ``length`` words lies in one document."""
    return owner[: len(owner) - length + 1] == owner[length - 1 :] if len(owner) >= length else np.empty(0, bool)


def held_earlier(key: np.ndarray, check: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same key.  Equal keys are
    neighbours after sorting; ``check`` tells apart keys that only collide."""
    if not len(key):
        return np.empty(0, bool)
    order = np.argsort(key)
    same, other = key[order][1:] == key[order][:-1], check[order][1:] != check[order][:-1]
    if (same & other).any():
        order = np.lexsort((check, key))
        same, other = key[order][1:] == key[order][:-1], check[order][1:] != check[order][:-1]
    starts = np.flatnonzero(np.r_[True, ~same | other])
    lowest = np.repeat(np.minimum.reduceat(doc_id[order], starts), np.diff(np.r_[starts, len(key)]))
    out = np.empty(len(key), bool)
    out[order] = doc_id[order] > lowest
    return out


def runs(at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring positions ``at`` with
    one owner, as indexes into ``at``."""
    if not len(at):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    new = np.r_[True, (np.diff(at) != 1) | (np.diff(owner) != 0)]
    start = np.flatnonzero(new)
    return start, np.r_[start[1:], len(at)] - 1


def span_batch(doc_id: np.ndarray, version: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": id_array(doc_id), "version": pa.array(version, pa.int32()), "start": pa.array(start, pa.int32()), "length": pa.array(length, pa.int32())}
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``version``) and the ``spans`` of each row
    as an array, bounded by the length of the text; NULL if there are none."""
    gathered = spans.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return docs.join(gathered, docs["doc_id"].eqNullSafe(gathered["_id"]) & (docs["version"] == gathered["_version"]), "left").drop("_id", "_version")


def covered(count: int, spans: list[dict] | None) -> np.ndarray:
    """Which of ``count`` words lie in a span."""
    edge = np.zeros(count + 1, np.int64)
    for s in spans or ():
        edge[s["start"]] += 1
        edge[min(count, s["start"] + s["length"])] -= 1
    return np.cumsum(edge[:-1]) > 0


def cut_words(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the words marked in ``gone`` and the white space that
    follows them; all else stays as it is."""
    if not gone.any():
        return text
    starts = np.array([m.start() for m in _WORD.finditer(text)] + [len(text)])
    edge = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
    kept, at = [], 0
    for a, b in zip(edge[::2], edge[1::2]):
        kept.append(text[at : starts[a]])
        at = starts[b]
    return b"".join([*kept, text[at:]])


def apply_spans(docs: DataFrame, spans: DataFrame, one_space: bool) -> DataFrame:
    """Every row of ``docs`` with the words of its spans taken out of
    ``text``, and the columns ``n_words`` and ``n_removed``.  ``one_space``
    joins the kept words by one space; else the rest of the text keeps its form."""
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            text, found = text.as_py(), found.as_py()
            words = text.split()
            gone = covered(len(words), found)
            if one_space:
                text = b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if found else words)
            else:
                text = cut_words(text, gone)
            out.append((text.decode(), len(words), int(gone.sum())))
        return pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), kind)] if out else [pa.array([], f.type) for f in kind], fields=list(kind))

    cutter = F.arrow_udf(cut, "text string, n_words long, n_removed long")
    rows = with_spans(docs, spans).withColumn("_cut", cutter("text", "spans"))
    return rows.drop("text", "spans", "version").select("*", "_cut.*").drop("_cut")


#: Spans or packed windows on their way to a bucket, many in one row.
PACKED = "bucket int, doc_id array<long>, version array<int>, start array<int>, length array<int>, content binary"


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes of all elements of several ranges, one range after another."""
    first = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - first, length)


def packed(bucket: int, w: Words, start: np.ndarray, length: np.ndarray, content: bytes) -> dict:
    doc = w.owner[start]
    return {
        "bucket": bucket,
        "doc_id": w.doc_id[doc],
        "version": w.version[doc],
        "start": (start - w.first[doc]).astype(np.int32),
        "length": length.astype(np.int32),
        "content": content,
    }


def packed_batch(row: dict) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "version": pa.int32(), "start": pa.int32(), "length": pa.int32()}
    lists = {c: pa.ListArray.from_arrays(pa.array([0, len(row[c])], pa.int32()), pa.array(row[c], kind)) for c, kind in kinds.items()}
    return pa.record_batch({"bucket": pa.array([row["bucket"]], pa.int32()), **lists, "content": pa.array([row["content"]], pa.binary())})


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``(doc_id, version, start, length, content)`` of each packed row."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            yield *(row.column(c).flatten().to_numpy() for c in ("doc_id", "version", "start", "length")), row.column("content")[0].as_py()
