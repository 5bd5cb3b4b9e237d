"""Rules on text quality: repetition, and distance from a language's habits.

A text has two histograms: its characters by class, and its words by whether
they are among the common words of its language or how long they are.  The
same histograms over all documents of a language are the reference, and the
Jensen-Shannon distance between text and reference tells texts apart that are
built unlike the rest.  Short texts vary by chance, so they are allowed more,
and below a least length the distance decides nothing.  Nor does it for a
language with too few words for steady histograms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm.text import blocks, window_hashes, word_hashes

#: Common words of each language, and letters up to which word lengths count.
COMMON, LONGEST = 50, 12
#: Words that a text needs before its distance decides.
LEAST_WORDS = 50
#: Words that a language needs for its own reference.  Chance then moves its
#: histogram of words by about 0.03, a tenth of ``LIMIT``.
LEAST_REFERENCE = 10_000
#: Distance that a very long text may have, and how much more a short one may.
LIMIT, CHANCE = 0.35, 2.0
_SYMBOLS = b"#*$%&|<>"
#: Character classes by byte: small letters, capitals, digits, white space,
#: sentence marks, other ASCII, and bytes of characters beyond ASCII.
_CLASS = np.full(256, 5)
_CLASS[[*range(97, 123)]], _CLASS[[*range(65, 91)]], _CLASS[[*range(48, 58)]] = 0, 1, 2
_CLASS[[9, 10, 11, 12, 13, 32]], _CLASS[[*b".,;:!?'\"()-"]], _CLASS[128:] = 3, 4, 6
CLASSES = 7


def class_counts(text: bytes) -> np.ndarray:
    return np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=CLASSES)


def word_counts(words: list[bytes], common: dict[bytes, int]) -> np.ndarray:
    """Counts of the common words, then of the others by length."""
    at = np.array([common.get(w, -min(len(w), LONGEST)) for w in words], np.int64)
    return np.bincount(np.where(at < 0, COMMON - 1 - at, at), minlength=COMMON + LONGEST)


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 to 1; 0 if one is empty."""
    if not a.sum() or not b.sum():
        return 0.0
    p, q = a / a.sum(), b / b.sum()
    m = (p + q) / 2

    def part(x: np.ndarray) -> float:
        some = x > 0
        return float((x[some] * np.log2(x[some] / m[some])).sum())

    return max(0.0, (part(p) + part(q)) / 2) ** 0.5


def repetition(text: bytes, words: list[bytes]) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and words in 8-word
    windows that the text holds more than once."""
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\r\x0b\x0c")]
    keys = window_hashes(word_hashes(words), 8)
    if not len(keys):
        return len(lines) - len(set(lines)), 0
    _, number, times = np.unique(keys, return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[number] > 1)
    edge[again] += 1
    edge[again + 8] -= 1
    return len(lines) - len(set(lines)), int((np.cumsum(edge[:-1]) > 0).sum())


class Reference:
    """Common words of a language and its two histograms."""

    def __init__(self, common: list[tuple[bytes, int]], lengths: np.ndarray, classes: np.ndarray):
        self.common = {w: k for k, (w, _) in enumerate(common)}
        times = np.zeros(COMMON, np.int64)
        lengths = lengths.copy()
        for k, (word, count) in enumerate(common):
            times[k] = count
            lengths[min(len(word), LONGEST) - 1] -= count
        self.words, self.classes = np.r_[times, np.maximum(lengths, 0)], classes

    def distance(self, text: bytes, words: list[bytes]) -> float:
        """The larger of the distances by characters and by words."""
        return max(distance(class_counts(text), self.classes), distance(word_counts(words, self.common), self.words))


def references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, Reference]:
    """The reference of each language over all of its documents, for every
    language of at least ``LEAST_REFERENCE`` words, however small its share.

    All words are counted, so the way that the table is split into files does
    not matter.  A reference takes about 5 kB."""
    rows = docs.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").cast("string").cast("binary").alias("text"))
    rows = rows.where("lang != '' and text is not null")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, classes = defaultdict(Counter), defaultdict(lambda: np.zeros(CLASSES, np.int64))
            for name, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                classes[name] += class_counts(text)
                words[name].update(text.lower().split())
            out = []
            for name, counter in words.items():
                lengths = Counter()
                for word, times in counter.items():
                    lengths[min(len(word), LONGEST)] += times
                out += [(name, "word", w, n) for w, n in counter.items()]
                out += [(name, "length", b"%d" % k, n) for k, n in lengths.items()]
                out += [(name, "class", b"%d" % k, n) for k, n in enumerate(classes[name].tolist()) if n]
            if out:
                yield pa.record_batch(dict(zip(("lang", "kind", "item", "times"), map(pa.array, zip(*out)))))

    counts = rows.mapInArrow(count, "lang string, kind string, item binary, times long")
    counted = counts.groupBy("lang", "kind", "item").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("times"), "item"))
    few = counted.withColumn("place", place).where(F.col("place") <= COMMON)
    size = F.sum(F.when(F.col("kind") == "length", F.col("times"))).over(Window.partitionBy("lang"))
    few = few.withColumn("size", size).where(F.col("size") >= LEAST_REFERENCE)
    held = defaultdict(lambda: defaultdict(list))
    for name, kind, item, times in few.orderBy("place").select("lang", "kind", "item", "times").collect():
        held[name][kind].append((bytes(item), times))
    return {name: Reference(x["word"], _dense(x["length"], LONGEST, 1), _dense(x["class"], CLASSES, 0)) for name, x in held.items()}


def _dense(counts: list[tuple[bytes, int]], size: int, first: int) -> np.ndarray:
    out = np.zeros(size, np.int64)
    for item, times in counts:
        out[int(item) - first] = times
    return out


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", limit: float = LIMIT) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``distance`` and ``kept``.

    The base rules fail a text of fewer than 20 words, or with over 30 in 100
    words in 8-word windows that it repeats.  A text that passes them is kept
    if its distance from its language's reference is at most
    ``limit + CHANCE / sqrt(words)``, or if it has fewer than ``LEAST_WORDS``
    words.  Where the language is NULL or has no reference, the base rules
    decide alone and ``distance`` is 0.  NULL and empty texts have no words and
    fail."""
    known = docs.sparkSession.sparkContext.broadcast(references(docs, text_col, lang_col))
    kind = T.StructType.fromDDL(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, distance double, kept boolean"
    )

    def judge(texts: pa.Array, langs: pa.Array) -> pa.Array:
        out = []
        for text, lang in zip(texts, langs):
            text = text.as_py()
            words = text.split()
            n = len(words)
            lines, again = repetition(text, words)
            letters = len(text.decode()) - len(text) + sum(map(len, words))
            symbols = len(text) - len(text.translate(None, _SYMBOLS))
            failed = n < 20 or 100 * again > 30 * n
            reference = known.value.get(lang.as_py())
            far = reference.distance(text, text.lower().split()) if reference else 0.0
            out.append((n, letters, symbols, lines, again, failed, far, not failed and (n < LEAST_WORDS or far <= limit + CHANCE / n**0.5)))
        columns = zip(*out) if out else [[] for _ in kind]
        arrow = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow)], names=kind.names)

    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
    lang = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.arrow_udf(judge, kind)(text, lang).alias("_j"))
    return rows.select("doc_id", "_j.*")
