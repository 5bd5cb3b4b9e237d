"""Removing word windows that an earlier document holds, by super-k-mers.

A window is ``window`` consecutive words of one text.  Its minimiser is the
smallest hash among its short word runs, so equal windows have equal
minimisers and meet in one bucket.  Consecutive windows with one minimiser
share most of their words and travel as one packed string.

A task first settles what it can see itself: a window that a smaller id of the
same block holds is removed at once and never sent.  A window found in a third
of all documents therefore reaches its bucket once for each block of text, not
once for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hearth.llm.spans import (
    PACKED,
    SPANS,
    Words,
    apply_spans,
    held_earlier,
    packed,
    packed_batch,
    runs,
    smallest,
    span_batch,
    spread,
    unpacked,
    versioned,
    within_one,
    words_of,
)
from hearth.llm.text import blocks, window_hashes

#: Words of the runs among which a window's minimiser is found.
RUN = 2
#: Bits cut from a word's hash on its way.  Two windows that differ in one word
#: are taken for equal with a chance of 1 in 2 ** 44.
CUT = np.uint64(20)
#: Text that a task settles by itself, in bytes; what it settles is not sent.
LOCAL_BYTES = 16 << 20


def _planes(numbers: np.ndarray) -> bytes:
    """Compressed bytes of whole numbers, all lowest bytes first."""
    size = numbers.dtype.itemsize
    return zstandard.ZstdCompressor(level=3).compress(numbers.view(np.uint8).reshape(-1, size).T.tobytes())


def _from_planes(content: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(content), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def squeezed(words: np.ndarray, *places: np.ndarray) -> bytes:
    """Word hashes and the places they come from in little room: the steps
    between the distinct hashes in order, and each word's rank among them."""
    distinct, rank = np.unique(words >> CUT, return_inverse=True)
    parts = [np.diff(distinct, prepend=np.uint64(0)), rank.astype(np.uint32), *places]
    packed_parts = [_planes(np.ascontiguousarray(p)) for p in parts]
    return np.array([*map(len, packed_parts)], "<u4").tobytes() + b"".join(packed_parts)


def unsqueezed(content: bytes, *kinds: str) -> list[np.ndarray]:
    """The cut hashes, and the places, whose types are ``kinds``."""
    count = 2 + len(kinds)
    ends = 4 * count + np.cumsum([0, *np.frombuffer(content, "<u4", count)], dtype=np.int64)
    steps, rank, *places = (_from_planes(content[a:b], k) for a, b, k in zip(ends, ends[1:], ("<u8", "<u4", *kinds)))
    return [*places, np.cumsum(steps, dtype=np.uint64)[rank]]


def _super_kmers(w: Words, window: int, buckets: int) -> Iterator[dict]:
    """Spans settled within the block, without words, and the packed strings
    of the windows that other blocks have to judge, one row a bucket."""
    key, check = window_hashes(w.hashes, window), window_hashes(w.hashes, window, 1)
    at = np.flatnonzero(within_one(w.owner, window))
    if not len(at):
        return
    seen = held_earlier(key[at], check[at], w.doc_id[w.owner[at]])
    settled = at[seen]
    if len(settled):
        a, b = runs(settled, w.owner[settled])
        yield packed(int(key[settled[0]] % np.uint64(buckets)), w, settled[a], settled[b] - settled[a] + window, b"")
    at = at[~seen]
    low = smallest(window_hashes(w.hashes, min(RUN, window)), window - min(RUN, window) + 1)[at]
    new = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (low[1:] != low[:-1]) | (np.diff(w.owner[at]) != 0)]) if len(at) else at
    start, length = at[new], at[np.r_[new[1:], len(at)] - 1] - at[new] + window if len(at) else at
    bucket = (low[new] >> np.uint64(8)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    start, length, bucket = start[order], length[order], bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else bucket
    for a, b in zip(cuts, np.r_[cuts[1:], len(bucket)]):
        row = packed(int(bucket[a]), w, start[a:b], length[a:b], b"")
        places = [row[c] for c in ("doc_id", "version", "start", "length")]
        content = squeezed(w.hashes[spread(start[a:b], length[a:b])], *places)
        yield packed(int(bucket[a]), w, start[:0], length[:0], content)


def _unpacked_windows(content: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Id, version, start and two hashes of every window in packed strings."""
    doc_id, version, start, length, words = unsqueezed(content, "<i8", "<i4", "<i4", "<i4")
    owner = np.repeat(np.arange(len(length)), length)
    at = np.flatnonzero(within_one(owner, window))
    kmer, first = owner[at], np.cumsum(length, dtype=np.int64) - length
    check = (window_hashes(words, window, 1)[at] >> np.uint64(32)).astype(np.uint32)
    return doc_id[kmer], version[kmer], (start[kmer] + at - first[kmer]).astype(np.int32), window_hashes(words, window)[at], check


def repeated_spans(docs: DataFrame, window: int, buckets: int | None = None) -> DataFrame:
    """``(doc_id, version, start, length)``: word spans made of windows that
    also start in a document with a smaller id.  ``docs`` comes from
    ``versioned``.  ``buckets`` defaults to the session's shuffle partitions,
    which are set by the size of the data."""
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=LOCAL_BYTES):
            for row in _super_kmers(words_of(batch), window, buckets):
                yield packed_batch(row)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for bucket, (doc_id, version, start, length, content) in zip(batch.column("bucket").to_pylist(), unpacked([batch])):
                if content:
                    held.setdefault(bucket, []).append(_unpacked_windows(content, window))
                else:
                    yield span_batch(doc_id, version, start, length)
        while held:  # one bucket after another, so that sorting needs little memory
            doc_id, version, start, key, check = (np.concatenate(x) for x in zip(*held.popitem()[1]))
            again = np.flatnonzero(held_earlier(key, check, doc_id))
            if len(again):
                doc_id, version, start = doc_id[again], version[again], start[again].astype(np.int64)
                a, b = runs(start, doc_id)
                yield span_batch(doc_id[a], version[a], start[a], start[b] - start[a] + window)

    return docs.mapInArrow(split, PACKED).repartition(buckets, "bucket").mapInArrow(judge, SPANS)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, buckets: int | None = None) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``, one row for each row of ``docs``.

    Every word goes that lies in a window whose words also start in a document
    with a smaller id; windows are judged on the texts as given.  ``text`` is
    the kept words joined by one space.  NULL and empty texts have no words.
    Rows that share an id never remove each other's words; a NULL id counts as
    smaller than all others.  An empty table gives an empty result.
    """
    rows = versioned(docs, id_col, text_col)
    return apply_spans(rows, repeated_spans(rows, window, buckets), one_space=True)
