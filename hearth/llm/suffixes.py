"""Removing long passages that an earlier document holds, by a sparse suffix
array.

Of all suffixes of the texts only those are kept that start at a minimiser:
the smallest hash of a short word run among ``reach`` neighbouring ones.  The
words themselves choose these places, so two texts that share a passage of
``least`` words keep a suffix at the same place of it, with at least
``least - reach + 1`` shared words to its right.

First the kept suffixes are sorted by those words and compared with their
neighbours; most meet no equal one and drop out.  The rest are extended: for
each way to start up to ``reach - 1`` words further left, the passage of
``least`` words is compared with its sorted neighbours.  Overlapping hits join
into passages of any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
    with_spans,
    within_one,
    words_of,
)
from hearth.llm.text import blocks, whole_rows, window_hashes

#: Words in the runs that minimisers are chosen by, and neighbouring runs of
#: which at least one starts a kept suffix.
RUN, REACH = 4, 16
_EXTENDED = np.dtype([("key", "<u8"), ("check", "<u4")])


def _reach(least: int) -> int:
    return max(1, min(REACH, least - RUN + 1))


def kept_suffixes(w: Words, least: int) -> np.ndarray:
    """Positions of minimisers with at least ``least - reach + 1`` words left."""
    run, reach = min(RUN, least), _reach(least)
    hashes = window_hashes(w.hashes, run)
    if len(hashes) < reach:
        return np.empty(0, np.int64)
    low = np.where(within_one(w.owner, run + reach - 1), smallest(hashes, reach), np.uint64(0))
    edge = np.zeros(reach - 1, np.uint64)
    # The largest of the minima around a run is its own hash if it is one.
    chosen = ~smallest(~np.r_[edge, low, edge], reach) == hashes
    enough = within_one(w.owner, least - reach + 1)
    return np.flatnonzero(chosen[: len(enough)] & enough[: len(chosen)])


def _suffix_of(hashes: np.ndarray, starts: np.ndarray, reach: int) -> np.ndarray:
    """The kept suffix that a passage's own words choose: the first smallest
    hash among the ``reach`` runs from its start on."""
    low, suffix = hashes[starts], starts.copy()
    for k in range(1, reach):
        less = hashes[starts + k] < low
        low, suffix = np.where(less, hashes[starts + k], low), np.where(less, starts + k, suffix)
    return suffix


def _in_several(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether several documents have the key of each entry, and whether the
    entry is the first of its key."""
    order = np.lexsort((doc, key))
    start = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
    size = np.diff(np.r_[start, len(key)])
    several, first = np.empty(len(key), bool), np.zeros(len(key), bool)
    several[order] = np.repeat(doc[order][start] != doc[order][start + size - 1], size)
    first[order[start]] = True
    return several, first


def _by_bucket(key: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = (key >> np.uint64(8)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0]) if len(order) else order
    for a, b in zip(cuts, np.r_[cuts[1:], len(order)]):
        yield int(bucket[order[a]]), order[a:b]


def shared_suffixes(docs: DataFrame, least: int, buckets: int) -> DataFrame:
    """Kept suffixes whose first words other documents have at a kept suffix
    too.  What a block of texts shows by itself is settled there, and each
    distinct beginning leaves the block once."""
    right = least - _reach(least) + 1

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            w = words_of(batch)
            at = kept_suffixes(w, least)
            if not len(at):
                continue
            key, length = window_hashes(w.hashes, right)[at], np.full(len(at), right)
            several, first = _in_several(key, w.owner[at])
            if several.any():
                yield packed_batch(packed(int(key[0] % np.uint64(buckets)), w, at[several], length[several], b""))
            sent = np.flatnonzero(~several | first)
            for bucket, some in _by_bucket(key[sent], buckets):
                some = sent[some]
                yield packed_batch(packed(bucket, w, at[some], length[some], key[some].tobytes()))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for k, (doc_id, version, start, length, content) in enumerate(unpacked(batches)):
            if content:
                held.append((doc_id, version, start, length, np.frombuffer(content, np.uint64), np.full(len(start), k)))
            else:
                yield span_batch(doc_id, version, start, length)
        if held:
            doc_id, version, start, length, key, source = (np.concatenate(x) for x in zip(*held))
            # Two blocks may hold rows with one id, so blocks tell documents apart.
            several, _ = _in_several(key, source)
            again, _ = _in_several(key, doc_id)
            several |= again
            yield span_batch(doc_id[several], version[several], start[several], length[several])

    return docs.mapInArrow(split, PACKED).repartition(buckets, "bucket").mapInArrow(judge, SPANS)


def repeated_passages(docs: DataFrame, least: int = 50, buckets: int | None = None) -> DataFrame:
    """``(doc_id, version, start, length)``: spans of at least ``least`` words
    whose every run of ``least`` words a document with a smaller id holds too.
    ``docs`` comes from ``versioned``."""
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reach = _reach(least)

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            w = words_of(batch)
            shared = np.zeros(len(w.hashes), bool)
            for first, found in zip(w.first, batch.column("spans").to_pylist()):
                shared[[first + s["start"] for s in found]] = True
            starts = np.flatnonzero(within_one(w.owner, least))
            suffix = _suffix_of(window_hashes(w.hashes, min(RUN, least)), starts, reach)
            starts, suffix = starts[shared[suffix]], suffix[shared[suffix]]
            if not len(starts):
                continue
            key, check = window_hashes(w.hashes, least)[starts], window_hashes(w.hashes, least, 1)[starts]
            seen = held_earlier(key, check, w.doc_id[w.owner[starts]])
            if seen.any():
                at = starts[seen]
                a, b = runs(at, w.owner[at])
                yield packed_batch(packed(int(key[0] % np.uint64(buckets)), w, at[a], at[b] - at[a] + least, b""))
            starts, suffix, key, check = (x[~seen] for x in (starts, suffix, key, check))
            if not len(starts):
                continue
            new = np.flatnonzero(np.r_[True, (np.diff(starts) != 1) | (np.diff(suffix) != 0)])
            count = np.diff(np.r_[new, len(starts)])
            content = np.empty(len(starts), _EXTENDED)
            content["key"], content["check"] = key, (check >> np.uint64(32)).astype(np.uint32)
            common = window_hashes(w.hashes, least - reach + 1)[suffix[new]]
            for bucket, some in _by_bucket(common, buckets):
                yield packed_batch(packed(bucket, w, starts[new[some]], count[some], content[spread(new[some], count[some])].tobytes()))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for doc_id, version, start, length, content in unpacked(batches):
            if content:
                held.append((doc_id, version, start, length, np.frombuffer(content, _EXTENDED)))
            else:
                yield span_batch(doc_id, version, start, length)
        if held:
            doc_id, version, start, count, passages = (np.concatenate(x) for x in zip(*held))
            owner = np.repeat(np.arange(len(count)), count)
            at = np.flatnonzero(held_earlier(passages["key"], passages["check"], doc_id[owner]))
            a, b = runs(at, owner[at])
            group = owner[at[a]]
            first = np.cumsum(count, dtype=np.int64) - count
            yield span_batch(doc_id[group], version[group], start[group] + at[a] - first[group], at[b] - at[a] + least)

    sharing = with_spans(docs, shared_suffixes(docs, least, buckets)).where(F.col("spans").isNotNull())
    return sharing.mapInArrow(extend, PACKED).repartition(buckets, "bucket").mapInArrow(judge, SPANS)


def passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50, buckets: int | None = None) -> DataFrame:
    """``(doc_id, start, n_words)``: the repeated passages of each document.

    A passage is a longest range of words, counted from 0, made of runs of
    ``least`` words that a document with a smaller id holds too.  The first
    holder of a passage has no row, nor has a text without words (NULL, empty)
    or a shorter one.  Rows of one id never count as earlier than each other;
    equal rows give one result.  A NULL id counts as smaller than all others.
    """
    rows = versioned(docs, id_col, text_col)
    spans = repeated_passages(rows, least, buckets).groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("s"))
    end = "cast(s.start + s.length as int)"
    joined = F.expr(
        f"""aggregate(s, cast(array() as array<struct<start:int,end:int>>), (done, s) ->
            if(size(done) > 0 and element_at(done, -1).end >= s.start,
               concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, {end})))),
               concat(done, array(named_struct('start', s.start, 'end', {end})))))"""
    )
    return spans.select("doc_id", F.explode(joined).alias("p")).select(
        "doc_id", F.col("p.start").cast("long").alias("start"), (F.col("p.end") - F.col("p.start")).cast("long").alias("n_words")
    )


def cut_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50, buckets: int | None = None) -> DataFrame:
    """The rows and columns of ``docs`` with their repeated passages taken out
    of the text, which otherwise keeps its form.  A document that consists of
    repeated passages goes; one that had no words before stays."""
    rows = versioned(docs, id_col, text_col, whole=True)
    spans = repeated_passages(rows.drop("row"), least, buckets)
    left = apply_spans(rows, spans, one_space=False).where("n_removed = 0 or n_removed < n_words")
    return whole_rows(left, text_col)
