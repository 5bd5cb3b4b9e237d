"""Phrases whose words belong together, found by counting all word runs.

A task counts the runs of one to three words of its texts, sorts them and
builds count transducers, one for each part of the phrases.  A phrase's part
follows from its first two words, so all counts of a phrase meet in one task,
which sums its transducers one part after another and keeps the frequent
phrases.  A phrase is then judged by the counts of the two pieces it can be
cut into; these lookups travel to the part that holds the piece and are
composed with its transducer.

The language of a text is the first word of every phrase's path, so languages
never mix; its own count is the number of words in that language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm import transducers
from hearth.llm.text import word_hashes
from hearth.llm.transducers import Level, Lookup, Transducer
from hearth.session import scratch_dir

#: Text that is counted before its transducers leave a task, in bytes, and
#: text of one document that is read at once.
SHARD_BYTES, SLICE_BYTES = 4 << 20, 1 << 20
#: New arcs that a task holds before it sums them, or half of those it has
#: summed if that is more.
HELD_ARCS = 1 << 17
#: Frequent phrases are few, so each part's transducer goes to this many
#: tasks, which share the lookups of a very common word.
COPIES = 8

#: Punctuation and line ends that end a piece of text, and tabs.
_BREAKS = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))
#: Stands before a language's name; lower-cased words hold no capital letter.
_BREAK = b"A"


def _slices(text: bytes) -> Iterator[bytes]:
    """Lower-cased parts of a text that each hold whole pieces."""
    text = text.lower().translate(_BREAKS)
    at = 0
    while at < len(text):
        end = text.find(b"\n", at + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _part(first: np.ndarray, second: np.ndarray | None, parts: int) -> np.ndarray:
    """The part of the phrases that begin with two words, given by their
    hashes, or that consist of one."""
    if second is not None:
        with np.errstate(over="ignore"):
            first = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    return ((first ^ (first >> np.uint64(32))) % np.uint64(parts)).astype(np.int32)


def _words(text: bytes) -> tuple[np.ndarray, pa.BinaryArray]:
    """Numbers of a slice's words, from 1, with 0 before each piece, and the
    distinct words."""
    letters = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(letters) + 2, bool)
    np.logical_and(letters != 32, letters != 10, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    ends = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(sizes, out=ends[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters[inside[1:-1]])])
    words = words.dictionary_encode()
    piece = np.cumsum(letters == 10, dtype=np.int32)[starts]
    at = np.arange(1, len(starts) + 1)
    at[1:] += np.cumsum(piece[1:] != piece[:-1])
    run = np.zeros(len(starts) and at[-1] + 1, np.int32)
    run[at] = words.indices.to_numpy() + 1
    return run, words.dictionary


def _numbered(several: list[pa.BinaryArray]) -> tuple[pa.BinaryArray, list[np.ndarray]]:
    """All distinct words in order, and the place of each given word."""
    words = pa.concat_arrays(several).dictionary_encode()
    order = pc.array_sort_indices(words.dictionary)
    rank = np.empty(len(order), np.int32)
    rank[order.to_numpy()] = np.arange(len(order), dtype=np.int32)
    return words.dictionary.take(order), np.split(rank[words.indices.to_numpy()], np.cumsum([*map(len, several)])[:-1])


class _Places:
    """Finds the places of chosen numbers below ``size`` among themselves."""

    def __init__(self, size: int) -> None:
        self.there, self.place = np.zeros(size, bool), np.empty(size, np.int64)

    def of(self, *numbers: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The distinct numbers in order, and the place of each one there."""
        for x in numbers:
            self.there[x] = True
        distinct = np.flatnonzero(self.there)
        self.there[distinct] = False
        self.place[distinct] = np.arange(len(distinct))
        return distinct, [self.place[x] for x in numbers]


class Shard:
    """Some texts by language, on their way to phrase counts."""

    def __init__(self) -> None:
        self.texts: dict[bytes, list[bytes]] = {}
        self.size = 0

    def add(self, lang: bytes, text: bytes) -> None:
        self.texts.setdefault(lang, []).append(text)
        self.size += len(text)

    def transducers(self, parts: int) -> Iterator[tuple[int, Transducer]]:
        """One transducer for each part that has phrases."""
        langs = sorted(self.texts)
        read = [[_words(some) for some in _slices(b"\n".join(self.texts[lang]))] for lang in langs]
        names, ranks = _numbered([pa.array([], pa.binary()), *(words for runs in read for _, words in runs)])
        if not len(names):
            return
        ranks, hashes = iter(ranks[1:]), word_hashes(transducers.spelt(names))
        # First words by language: language, word and count, and each word's place there.
        spoken, first, place = [], [], []
        run, gap = [], np.zeros(1, np.int32)
        for lang, runs in enumerate(read):
            # Words are numbered from 1 here too.
            some = np.concatenate([gap, *(np.r_[gap, next(ranks) + np.int32(1)][x] for x, _ in runs)])
            count = np.bincount(some, minlength=len(names) + 1)
            count[0] = 0
            there = np.flatnonzero(count)
            at = np.zeros(len(count), np.int32)
            at[there] = np.arange(len(there), dtype=np.int32) + np.int32(sum(map(len, first)))
            run.append(some)
            place.append(at[some])
            first.append(there - 1)
            spoken.append((np.full(len(there), lang), count[there]))
        run, place, first = np.concatenate(run), np.concatenate(place), np.concatenate(first)
        lang1, count1 = (np.concatenate(x) for x in zip(*spoken))
        part1 = _part(hashes[first], None, parts)
        ones = np.argsort(part1, kind="stable")
        pairs, triples = _phrases(run, place, hashes, hashes[first], parts)
        edges = [np.searchsorted(x, np.arange(parts + 1)).tolist() for x in (part1[ones], pairs[0])]
        edges.append(np.searchsorted(triples[0], edges[1]).tolist())
        words, firsts = _Places(len(names)), _Places(len(first))
        for part in range(parts):
            one, two, three = (slice(e[part], e[part + 1]) for e in edges)
            if one.start == one.stop and two.start == two.stop:
                continue
            # First words are those counted here, and those of longer phrases.
            begin, (counted, begun) = firsts.of(ones[one], pairs[1][two])
            own = np.zeros(len(begin), np.int64)
            own[counted] = count1[ones[one]]
            total = np.bincount(lang1[begin], own, len(langs)).astype(np.int64)
            here = np.flatnonzero(np.bincount(lang1[begin], minlength=len(langs)))
            used, word = words.of(first[begin], pairs[2][two], triples[1][three])
            alphabet = pa.concat_arrays([names.take(pa.array(used)), pa.array([_BREAK + langs[k] for k in here.tolist()], pa.binary())])
            tree = [Level(np.zeros(len(here), np.int64), len(used) + np.arange(len(here)), total[here]), Level(np.searchsorted(here, lang1[begin]), word[0], own)]
            if two.start < two.stop:
                tree.append(Level(begun, word[1], pairs[3][two]))
            if three.start < three.stop:
                tree.append(Level(triples[0][three] - two.start, word[2], triples[2][three]))
            yield part, transducers.from_levels(alphabet, tree)


def _phrases(run: np.ndarray, place: np.ndarray, hashes: np.ndarray, first: np.ndarray, parts: int) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Phrases of two words, sorted by part: part, place of the first word,
    second word and count; and those of three words: place of the first two
    words, third word and count.  ``run`` holds word numbers from 1, and 0
    between pieces; ``hashes`` are those of all words, ``first`` of all first words."""
    bits, high = len(hashes).bit_length(), len(first).bit_length()
    real, word = run > 0, run.astype(np.int64) - 1
    at = np.flatnonzero(real[:-1] & real[1:])
    part = _part(first[place[at]], hashes[word[at + 1]], parts).astype(np.int64)
    key = (part << high | place[at]) << bits | word[at + 1]
    pair, above, count = np.unique(key, return_inverse=True, return_counts=True)
    low = (1 << bits) - 1
    pairs = pair >> (bits + high), pair >> bits & ((1 << high) - 1), pair & low, count
    on = real[np.minimum(at + 2, len(run) - 1)] & (at + 2 < len(run))
    triple, count = np.unique(above[on] << bits | word[at[on] + 2], return_counts=True)
    return pairs, (triple >> bits, triple & low, count)


def phrase_counts(docs: DataFrame, text_col: str, lang_col: str, least: int, parts: int) -> DataFrame:
    """``(part, content)``: for each part of the phrases the transducer of
    those that all texts together hold at least ``least`` times."""
    texts = docs.select(
        F.url_encode(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und"))).cast("binary").alias("lang"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary").alias("text"),
    )

    def batch(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        return pa.record_batch({"part": pa.array([r[0] for r in rows], pa.int32()), "content": pa.array([r[1] for r in rows], pa.binary())})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(shard: Shard) -> Iterator[pa.RecordBatch]:
            rows = []
            for part, t in shard.transducers(parts):
                rows.append((part, transducers.to_bytes(t)))
                if len(rows) == 64:
                    yield batch(rows)
                    rows = []
            if rows:
                yield batch(rows)

        shard = Shard()
        for some in batches:
            for lang, text in zip(some.column("lang"), some.column("text")):
                lang, text = lang.as_py(), text.as_py()
                for piece in _slices(text) if len(text) > SLICE_BYTES else [text]:
                    shard.add(lang, piece)
                    if shard.size >= SHARD_BYTES:
                        yield from sent(shard)
                        shard = Shard()
        if shard.texts:
            yield from sent(shard)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total, new, settled = None, None, 0, 0
        for some in batches:
            for part, content in zip(some.column("part").to_pylist(), some.column("content")):
                if part != now:
                    if total:
                        yield batch([(now, transducers.to_bytes(total.transducer(least)))])
                    now, total, new, settled = part, transducers.Sum(), 0, 0
                total.add(transducers.from_bytes(content.as_py()))
                new += sum(len(x.up) for x in total.held[-1])
                if new > max(HELD_ARCS, settled // 2):
                    total.settle()
                    new, settled = 0, sum(len(x.up) for x in total.held[0])
        if total:
            yield batch([(now, transducers.to_bytes(total.transducer(least)))])

    kind = "part int, content binary"
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.mapInArrow(count, kind).repartition(tasks, "part").sortWithinPartitions("part").mapInArrow(add, kind)


def _listed(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, a)`` for every phrase; the empty phrase counts all words
    of its language, a part of them in each row."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batches:
            for content in some.column("content"):
                t = transducers.from_bytes(content.as_py())
                words, names, langs = transducers.spelt(t.words), [], []
                for depth, (up, word, count) in enumerate(transducers.to_levels(t)):
                    if depth == 0:
                        langs, names = [words[k][1:] for k in word.tolist()], [b""] * len(word)
                    else:
                        langs = [langs[k] for k in up.tolist()]
                        names = [(names[u] + b" " if depth > 1 else b"") + words[w] for u, w in zip(up.tolist(), word.tolist())]
                    there = pa.array(count > 0)
                    rows = {"lang": pa.array(langs, pa.binary()).cast(pa.string()), "phrase": pa.array(names, pa.binary()).cast(pa.string()), "a": pa.array(count)}
                    yield pa.record_batch(rows).filter(there)

    return counts.mapInArrow(scan, "lang string, phrase string, a long")


def _composed(requests: DataFrame, counts: DataFrame, parts: int) -> DataFrame:
    """``requests`` (``lang``, ``phrase``, ``piece`` and others) with the count
    of each ``piece``."""
    names = requests.columns

    def route(pieces: pa.Array) -> pa.Array:
        words = [p.as_py().split(b" ", 2)[:2] for p in pieces]
        first, second = word_hashes([w[0] for w in words]), word_hashes([w[-1] for w in words])
        single = np.array([len(w) == 1 for w in words], bool)
        return pa.array(np.where(single, _part(first, None, parts), _part(first, second, parts)).astype(np.int32))

    routed = requests.withColumn("part", F.arrow_udf(route, "int")(F.col("piece").cast("binary")))
    routed = routed.withColumn("copy", F.pmod(F.xxhash64("phrase"), F.lit(COPIES)).cast("int"))
    tables = counts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    both = routed.unionByName(tables, allowMissingColumns=True).withColumn("asks", F.col("content").isNull())
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = both.repartition(tasks, "part", "copy").sortWithinPartitions("part", "copy", "asks")

    def compose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for some in batches:
            asks = some.column("asks").to_pylist()
            cuts = [k for k, a in enumerate(asks) if not a] + [some.num_rows]
            at = 0
            for cut in cuts:
                if cut > at:
                    rows = some.slice(at, cut - at)
                    paths = [[_BREAK + lang.encode(), *piece.encode().split(b" ")] for lang, piece in zip(rows.column("lang").to_pylist(), rows.column("piece").to_pylist())]
                    yield pa.record_batch({**{c: rows.column(c) for c in names}, "found": pa.array(table.counts(paths))})
                if cut < some.num_rows:
                    table = Lookup(transducers.from_bytes(some.column("content")[cut].as_py()))
                at = cut + 1

    return dealt.mapInArrow(compose, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema) + ", found long")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, most: int = 2000, absorbed: int = 50, parts: int | None = None
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``most`` best phrases of
    two or three words in each language.

    ``a`` counts the phrase, which must occur ``least`` times, within pieces of
    text between punctuation marks; ``n`` counts all words.  Cut in two, its
    pieces occur ``l`` and ``r`` times; the score is a million times
    ``a * a / (l * r)``, rounded down, at the cut where that is least.  A
    phrase that makes up part of a longer one goes if the longer one occurs in
    at least ``absorbed`` percent of its places.

    Case does not matter.  NULL and empty texts hold no phrases; a NULL
    language counts as ``und``.  Repeated rows count each time.  Very long
    texts are read in parts that end at a punctuation mark.  An empty table
    gives an empty result.  ``parts`` is the number of parts in which phrases
    are summed, one at a time; it follows the session's shuffle partitions,
    which are set by the size of the data.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_dir(spark, "phrase-counts")
    phrase_counts(docs, text_col, lang_col, least, parts).write.parquet(path)
    counts = spark.read.schema("part int, content binary").parquet(path)
    listed = _listed(counts)
    words = F.size(F.split("phrase", " "))
    candidates = listed.where((F.col("a") >= least) & (words > 1)).withColumn("three", words == 3)

    head, tail = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    ask = lambda name, piece: F.struct(F.lit(name).alias("side"), piece.alias("piece"))
    longer = [ask("r1", F.substring_index("phrase", " ", -2)), ask("l2", F.substring_index("phrase", " ", 2)), ask("r2", tail)]
    asked = F.when(F.col("three"), F.array(ask("l1", head), *longer)).otherwise(F.array(ask("l1", head), ask("r1", tail)))
    answers = _composed(candidates.select("lang", "phrase", "a", F.explode(asked).alias("_a")).select("lang", "phrase", "a", "_a.*"), counts, parts)
    sides = {s: F.max(F.when(F.col("side") == s, F.col("found"))).alias(s) for s in ("l1", "r1", "l2", "r2")}
    exact = "cast(cast(a as decimal(18,0)) * cast(a as decimal(18,0)) * 1000000 div (cast({0} as decimal(18,0)) * cast({1} as decimal(18,0))) as long)"
    cut = lambda k: F.when(F.col(f"l{k}").isNotNull(), F.struct(F.expr(exact.format(f"l{k}", f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    scored = answers.groupBy("lang", "phrase", "a").agg(*sides.values()).withColumn("_c", F.least(cut(1), cut(2)))

    inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    around = candidates.where("three").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_longer") < absorbed * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = free.select("lang", "phrase", "a", "_c.l", "_c.r", "_c.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = listed.where("phrase = ''").groupBy("lang").agg(F.sum("a").alias("n"))
    return best.join(totals, "lang").select(F.url_decode("lang").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
