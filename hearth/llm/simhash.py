"""Near-copies by SimHash: fingerprints, and groups of fingerprints that
differ in few bits.

Equal fingerprints are one node.  Fingerprints within ``max_bits`` of each
other agree on some ``b - max_bits`` of ``b`` blocks of bits, so every
fingerprint goes to one bucket for each such choice of blocks.  In a bucket
the fingerprints form a binary trie that is joined with itself: pairs of
nodes go down together, gather the bits in which they differ, and are given up
beyond ``max_bits``.  A task keeps only links that join two groups, so a large
group of near-copies gives as many links as it has members, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.spans import versioned
from hearth.llm.text import blocks, whole_rows
from hearth.session import cut_lineage

BITS = 64
#: Fingerprints that a bucket holds on average before more blocks are used.
#: Comparing that many costs about as much as the further copies that a finer
#: choice of blocks sends.
BUCKET_FILL = 512
#: Fingerprints of one bucket that one task compares; a larger bucket is dealt
#: out as pairs of parts of this size.
BUCKET_PART = 50_000
#: Node pairs that are expanded at once, and leaf pairs that end a descent.
FRONTIER, LEAVES = 1 << 18, 64


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over the XXH64 (seed 42) of the text's word shingles, as an
    unsigned number: a bit is set if more than half of the hashes set it.
    Repeated shingles count each time; a text of fewer words is one shingle,
    and one without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    runs = map(b" ".join, zip(*(words[k:] for k in range(size))))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 16):
        some = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``(doc_id, version, bits)``: the fingerprint of every row as a signed
    long; ``version`` tells rows of one id apart by their text."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "version": batch.column("version"), "bits": found.view(np.int64)})

    return versioned(docs, id_col, text_col).mapInArrow(scan, "doc_id long, version int, bits long")


def block_masks(count: int, max_bits: int) -> list[int]:
    """Masks of bits, one for each choice of blocks to agree on.  Enough
    blocks are used that ``count`` evenly spread fingerprints put about
    ``BUCKET_FILL`` into a bucket."""
    n = max_bits + 1
    while n < 2 * max_bits + 2 and count / 2 ** (BITS * (n - max_bits) / n) > BUCKET_FILL:
        n += 1
    edges = [BITS * k // n for k in range(n + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(each, n - max_bits)]


def _join_groups(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give both ends of every link the smallest label among their groups."""
    while True:
        a, b = label[i], label[j]
        if not (differ := a != b).any():
            return label
        a, b, i, j = a[differ], b[differ], i[differ], j[differ]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := label[label], label):
            label = up


def trie_self_join(bucket: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Groups of fingerprints linked within their bucket.

    ``bucket`` and ``bits`` are sorted together and hold no row twice.  The
    result names, for every row, the first row of its group.  A trie node is a
    range of rows that agree on the bits above a depth."""
    n, label = len(bits), np.arange(len(bits))
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if n else np.empty(0, int)
    ends = np.r_[starts[1:], n]
    many = ends - starts > 1
    nodes = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, many]
    todo = [(0, nodes)]
    zeros: dict[int, np.ndarray] = {}
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
            continue
        # Nothing is left to find between nodes that lie in one group already.
        turns = np.r_[0, np.cumsum(label[1:] != label[:-1])]
        a, b, c, d, _ = pairs
        pairs = pairs[:, ~((turns[b - 1] == turns[a]) & (turns[d - 1] == turns[c]) & (label[a] == label[c]))]
        a, b, c, d, _ = pairs
        small = ((b - a) * (d - c) <= LEAVES) | (depth == BITS)
        if small.any():
            a, b, c, d, _ = pairs[:, small]
            size = (b - a) * (d - c)
            which = np.repeat(np.arange(len(size)), size)
            k = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
            i, j = a[which] + k // (d - c)[which], c[which] + k % (d - c)[which]
            near = (i < j) & (np.bitwise_count(bits[i] ^ bits[j]) <= max_bits)
            label = _join_groups(label, i[near], j[near])
        a, b, c, d, off = pairs[:, ~small]
        if not len(a):
            continue
        if depth not in zeros:
            unset = (bits >> np.uint64(BITS - 1 - depth)) & np.uint64(1) == 0
            zeros[depth] = np.r_[0, np.cumsum(unset)]
        z = zeros[depth]
        ab, cd, same = a + z[b] - z[a], c + z[d] - z[c], a == c
        below = np.concatenate(
            [
                np.stack([a, ab, c, cd, off]),
                np.stack([ab, b, cd, d, off]),
                np.stack([a, ab, cd, d, off + 1]),
                np.stack([ab, b, c, cd, off + 1])[:, ~same],
            ],
            axis=1,
        )
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        keep &= (below[0] != below[2]) | (below[1] - below[0] > 1)
        todo.append((depth + 1, below[:, keep]))
    return label


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``bits`` which
    differ in at most ``max_bits`` bits, directly or over others."""
    masks = block_masks(nodes.count(), max_bits)
    keyed = nodes.select(
        "bits",
        F.explode(F.array(*[F.struct(F.lit(k).alias("choice"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("agreed")) for k, m in enumerate(masks)])).alias("_k"),
    ).select("bits", "_k.*")
    large = keyed.groupBy("choice", "agreed").count().where(F.col("count") > BUCKET_PART)
    large = large.select("choice", "agreed", F.ceil(F.col("count") / BUCKET_PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    dealt = (
        keyed.join(large, ["choice", "agreed"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("bits", F.xxhash64("choice", "agreed", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
        .repartition("bucket")
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column("bucket").to_numpy(), b.column("bits").to_numpy().view(np.uint64)) for b in batches if b.num_rows]
        if not held:
            return
        bucket, bits = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((bits, bucket))
        bucket, bits = bucket[order], bits[order]
        first = trie_self_join(bucket, bits, max_bits)
        linked = first != np.arange(len(first))
        yield pa.record_batch({"a": bits[linked].view(np.int64), "b": bits[first[linked]].view(np.int64)})

    return dealt.mapInArrow(scan, "a long, b long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """Every fingerprinted row with the ``root`` and smallest id of its group."""
    found = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    nodes = found.groupBy("bits").agg(F.min("doc_id").alias("low"))
    groups = components(near_links(nodes.select("bits"), max_bits), "a", "b")
    named = nodes.join(groups, nodes["bits"] == groups["node"], "left").select("bits", "low", F.coalesce("component", "bits").alias("root"))
    lowest = named.groupBy("root").agg(F.min("low").alias("component_id"))
    return found.join(named.join(lowest, "root").drop("low"), "bits")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that
    differ in at most ``max_bits`` bits.  Texts without words (NULL, empty)
    share fingerprint zero and are linked like any other.  Rows with a NULL id
    are grouped too, but never name a group that has other ids.  An empty
    table gives an empty result.
    """
    groups = _grouped(docs, id_col, text_col, shingle, max_bits)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-copies: of every group the document
    with the smallest id stays, with all its columns.  If several rows carry
    that id, one of them stays; a row with a NULL id only stays if its group
    has no other."""
    groups = _grouped(docs, id_col, text_col, shingle, max_bits).groupBy("root", "doc_id", "version").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version", "rows")).alias("first")
    kept = groups.groupBy("root").agg(first).select(F.col("first.doc_id").alias("_id"), F.col("first.version").alias("_version"), F.col("first.rows").alias("_rows"))
    rows = versioned(docs, id_col, text_col, whole=True)
    held = rows.join(kept, rows["doc_id"].eqNullSafe(kept["_id"]) & (rows["version"] == kept["_version"]))
    repeated = held.where("_rows > 1").dropDuplicates(["doc_id", "version"])
    return whole_rows(held.where("_rows = 1").unionByName(repeated), text_col)
