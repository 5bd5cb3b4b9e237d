"""Finding benchmark passages in documents by a prefix-filtered set join.

An item's windows of consecutive words are sets of short word runs (shingles).
A document holds a window only if it holds all of its shingles, so its rarest
one is enough as a prefix: shingles are counted over all documents, each
window is filed under its rarest, and only documents with that shingle are
looked at.  Its place in the window says where the window must begin and end
in the text; there the words are compared one by one.

The items are a stated query set.  They are worked on in groups of bounded
size, so the table that a task holds never grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm.text import blocks, id_and_text, whole_rows
from hearth.session import scratch_dir

#: Words of a shingle, and item words that one pass over the documents holds.
SHINGLE = 3
GROUP_WORDS = 500_000

#: A-Z become a-z, and all ASCII characters but letters and digits a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def item_words(text: bytes) -> list[bytes]:
    """Lower-case runs of letters, digits and all characters beyond ASCII."""
    return text.translate(_FOLD).split()


class Windows:
    """Distinct windows of a group of items, filed by a shingle of each."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.names = sorted({name for name, _ in items})
        number, words, owners = {n: k for k, n in enumerate(self.names)}, {}, {}
        for name, text in items:
            ids = [words.setdefault(w, len(words)) for w in item_words(text)]
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[k : k + window]), set()).add(number[name])
        self.words, self.windows = words, list(owners)
        self.owners = [sorted(x) for x in owners.values()]
        self.size = np.array([len(x) for x in self.windows], np.int64)
        self.padded = np.full((len(self.windows), window), -1, np.int64)
        for k, x in enumerate(self.windows):
            self.padded[k, : len(x)] = x
        self.shingles = {n: self._all(n) for n in range(1, min(SHINGLE, window) + 1)}

    def _all(self, n: int) -> np.ndarray:
        mine = self.padded[np.minimum(self.size, SHINGLE) == n]
        return np.unique(np.concatenate([self.coded(x[x >= 0], n) for x in mine])) if len(mine) else np.empty(0, np.int64)

    def coded(self, ids: np.ndarray, n: int) -> np.ndarray:
        """One number for each run of ``n`` word numbers; -1 if one is no item word."""
        if len(ids) < n:
            return np.empty(0, np.int64)
        count, out, known = len(ids) - n + 1, np.zeros(len(ids) - n + 1, np.int64), np.ones(len(ids) - n + 1, bool)
        for k in range(n):
            out = out * len(self.words) + ids[k : k + count]
            known &= ids[k : k + count] >= 0
        return np.where(known, out, -1)

    def numbered(self, text: bytes) -> np.ndarray:
        words = item_words(text)
        return np.array([self.words.get(w, -1) for w in words], np.int64)

    def file_by_rarest(self, seen: dict[tuple[int, int], int]) -> None:
        """Choose each window's shingle with the fewest occurrences."""
        self.filed = {}
        for n, all_of in self.shingles.items():
            rows = []
            for k in np.flatnonzero(np.minimum(self.size, SHINGLE) == n):
                codes = self.coded(self.padded[k, : self.size[k]], n)
                place = min(range(len(codes)), key=lambda p: (seen.get((n, int(codes[p])), 0), int(codes[p])))
                rows.append((int(codes[place]), int(k), place))
            rows = np.array(sorted(rows), np.int64).reshape(-1, 3)
            self.filed[n] = np.unique(rows[:, 0]), rows

    def found_in(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur in a text, and where each occurrence begins."""
        which, where = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for n, (prefixes, rows) in self.filed.items():
            if not len(prefixes) or len(ids) < n:
                continue
            codes = self.coded(ids, n)
            near = np.searchsorted(prefixes, codes)
            at = np.flatnonzero(prefixes[np.minimum(near, len(prefixes) - 1)] == codes)
            a, b = (np.searchsorted(rows[:, 0], codes[at], side=s) for s in ("left", "right"))
            at = np.repeat(at, b - a)
            row = rows[np.arange(len(at)) + np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a)]
            window, start = row[:, 1], at - row[:, 2]
            fits = (start >= 0) & (start + self.size[window] <= len(ids))
            window, start = window[fits], start[fits]
            words = np.r_[ids, np.full(self.window, -1)][start[:, None] + np.arange(self.window)]
            want = self.padded[window]
            equal = ((words == want) | (want < 0)).all(axis=1)
            which.append(window[equal])
            where.append(start[equal])
        return np.concatenate(which), np.concatenate(where)


def _groups(items: DataFrame, window: int) -> Iterator[Windows]:
    """Items in groups of about ``GROUP_WORDS`` words, read one partition after
    another."""
    held, words = [], 0
    for name, text in items.toLocalIterator():
        held.append((name, bytes(text)))
        words += len(text) // 4
        if words > GROUP_WORDS:
            yield Windows(held, window)
            held, words = [], 0
    yield Windows(held, window)


def _occurrences(docs: DataFrame, windows: Windows) -> dict[tuple[int, int], int]:
    """How often each shingle of the items occurs in all documents.  A task
    returns one row for each shingle at most."""
    held = docs.sparkSession.sparkContext.broadcast(windows)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = held.value
        totals = {n: np.zeros(len(s), np.int64) for n, s in w.shingles.items() if len(s)}
        for batch in blocks(batches):
            for text in batch.column("text").to_pylist():
                ids = w.numbered(text)
                for n, total in totals.items():
                    codes = w.coded(ids, n)
                    codes = codes[codes >= 0]
                    at = np.minimum(np.searchsorted(w.shingles[n], codes), len(total) - 1)
                    np.add.at(total, at[w.shingles[n][at] == codes], 1)
        for n, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.record_batch({"n": np.full(len(some), n, np.int32), "shingle": w.shingles[n][some], "times": total[some]})

    rows = docs.select("text").mapInArrow(count, "n int, shingle long, times long").groupBy("n", "shingle").sum("times").collect()
    return {(r[0], r[1]): r[2] for r in rows}


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    whole: bool = False,
) -> DataFrame:
    """``(doc_id, text, n_words, n_hit, items)``, one row for each row of
    ``docs``; ``whole`` adds all columns of ``docs`` as the struct ``row``.

    A word is hit if it lies in any occurrence of an item's window of
    ``window`` consecutive words; an item with fewer words is one window.
    ``items`` lists the ids of the items found, as sorted strings.  Case and
    ASCII punctuation don't matter.  NULL and empty texts have no words, and
    an item without words or without an id is never found.  An item's id may
    repeat; its texts then count together.
    """
    spans = "array<struct<start:int,end:int>>"
    rows = id_and_text(docs, id_col, text_col, whole)
    source = rows.select("text")
    rows = rows.withColumns({"spans": F.lit(None).cast(spans), "items": F.lit(None).cast("array<string>"), "n_words": F.lit(None).cast("long")})
    kind = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    known = items.select(F.col(f"`{item_id_col}`").cast("string"), F.col(f"`{item_text_col}`").cast("string").cast("binary")).dropna()
    for number, windows in enumerate(_groups(known, window)):
        if number:  # the passes before this one are read back, not done again
            path = scratch_dir(docs.sparkSession, "hits")
            rows.write.parquet(path)
            rows = docs.sparkSession.read.parquet(path)
        windows.file_by_rarest(_occurrences(source, windows))
        held = docs.sparkSession.sparkContext.broadcast(windows)

        def scan(batches: Iterable[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            w = held.value
            for batch in blocks(batches):
                spans, names, counts = [], [], []
                before = zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), batch.column("items").to_pylist())
                for text, old, had in before:
                    ids = w.numbered(text)
                    which, start = w.found_in(ids)
                    edge = np.zeros(len(ids) + 1, np.int64)
                    np.add.at(edge, start, 1)
                    np.subtract.at(edge, start + w.size[which], 1)
                    for s in old or ():
                        edge[s["start"]] += 1
                        edge[s["end"]] -= 1
                    turn = np.flatnonzero(np.diff(np.r_[False, np.cumsum(edge[:-1]) > 0, False].astype(np.int8)))
                    spans.append([{"start": int(a), "end": int(b)} for a, b in zip(turn[::2], turn[1::2])])
                    names.append(sorted({*(had or ()), *(w.names[o] for k in np.unique(which) for o in w.owners[k])}))
                    counts.append(len(ids))
                new = {
                    "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    "items": pa.array(names, pa.list_(pa.string())),
                    "n_words": pa.array(counts, pa.int64()),
                }
                yield pa.record_batch({c: new.get(c, batch.column(c)) for c in batch.schema.names})

        rows = rows.mapInArrow(scan, kind)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    row = ["row"] if whole else []
    return rows.select(*row, "doc_id", F.col("text").cast("string").alias("text"), "n_words", hit.alias("n_hit"), "items")


def is_contaminated(hits: DataFrame, share: int = 20) -> DataFrame:
    """Adds ``contaminated``: at least one word in ``share`` is hit."""
    return hits.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))


def clean(docs: DataFrame, items: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """The rows and columns of ``docs`` that are not contaminated."""
    return whole_rows(is_contaminated(benchmark_hits(docs, items, window=window, whole=True), share).where("not contaminated"))
