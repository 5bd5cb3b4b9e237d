"""Packing documents into training sequences along a space-filling curve.

Each document is a point: its token counts, hashed into ``BUCKETS`` numbers
and projected to few dimensions.  A Hilbert curve through that space gives
every point one number, and documents with near numbers are alike.  The
documents are range-sorted by it, joined to one stream of tokens per
partition, and cut wherever a sequence is full, so sequences hold related
texts and almost no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text import blocks, id_and_text
from hearth.llm.tokens import byte_encoder
from hearth.session import scratch_dir

DIMENSIONS, ORDER, BUCKETS = 4, 15, 4096


def hilbert_keys(points: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``points``, whose
    columns are whole numbers below ``2 ** order``.  Neighbours on the curve
    differ by one in one column."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    step = 1 << (order - 1)
    while step > 1:  # undo the turns that the curve makes in each cube
        low = step - 1
        for k in range(n):
            high = (x[k] & step) > 0
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(high, low, swap)
            x[k] ^= swap if k else 0
        step >>= 1
    for k in range(1, n):
        x[k] ^= x[k - 1]
    turn, step = np.zeros(x.shape[1], np.int64), 1 << (order - 1)
    while step > 1:
        turn ^= np.where(x[n - 1] & step, step - 1, 0)
        step >>= 1
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(order - 1, -1, -1):
        for k in range(n):
            key = (key << 1) | ((x[k] >> bit) & 1)
    return key


def document_point(tokens: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Grid cell of a document: hashed token counts, damped, of length one,
    and projected; a normal spread is stretched evenly over the grid."""
    counts = np.sqrt(np.bincount(tokens % BUCKETS, minlength=BUCKETS))
    place = counts @ directions / max(1e-9, np.linalg.norm(counts))
    return np.minimum((1 << ORDER) - 1, (1 / (1 + np.exp(-1.7 * place)) * (1 << ORDER))).astype(np.int64)


def _sequence_sizes(tokens: int, size: int) -> list[int]:
    """Sizes of the sequences that hold a rest of fewer than ``size`` tokens:
    powers of two, which need no padding."""
    return [1 << k for k in range(size.bit_length() - 1, -1, -1) if tokens >> k & 1]


def pack(
    docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 1, partitions: int | None = None
) -> DataFrame:
    """One row for each piece of a document in a sequence: ``(doc_id, start,
    length, tokens, doc_tokens, sequence_id, offset)``.

    ``tokens`` holds the ids of the piece, of which ``start`` ids of its
    document lie before it; ``offset`` is its place in the sequence.  Every id,
    the end id included, lies in exactly one piece.  Sequences hold ``size``
    tokens; what remains of a partition fills sequences of smaller powers of
    two.  NULL and empty texts consist of the end id.  Rows that share an id
    are packed one by one.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = byte_encoder(tokenizer_dir)
        directions = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
        for batch in blocks(batches):
            ids = [np.append(to_ids(t), end_id).astype("<u4") for t in batch.column("text").to_pylist()]
            keys = hilbert_keys(np.array([document_point(x, directions) for x in ids]))
            narrow = [x.astype("<u2").tobytes() for x in ids]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "curve": keys, "tokens": pa.array(narrow, pa.binary())})

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, at, last = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            rows = []
            for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), batch.column("tokens").to_pylist()):
                ids, start = np.frombuffer(tokens, "<u2"), 0
                while start < len(ids):
                    length = min(size - at, len(ids) - start)
                    last.append((doc_id, start, length, ids[start : start + length].astype("<u4").tobytes(), len(ids), sequence, at))
                    start, at = start + length, at + length
                    if at == size:
                        rows.extend(last)
                        last, sequence, at = [], sequence + 1, 0
            if rows:
                yield _pieces(rows)
        rows, sizes, room = [], iter(_sequence_sizes(at, size)), 0
        for doc_id, start, length, tokens, total, _, _ in last:
            while length:
                if not room:
                    whole = room = next(sizes)
                    sequence += bool(rows)
                part = min(room, length)
                rows.append((doc_id, start, part, tokens[: 4 * part], total, sequence, whole - room))
                start, length, tokens, room = start + part, length - part, tokens[4 * part :], room - part
        if rows:
            yield _pieces(rows)

    path = scratch_dir(spark, "tokens")
    id_and_text(docs, id_col, text_col).mapInArrow(encode, "doc_id long, curve long, tokens binary").write.parquet(path)
    order = ["curve", "doc_id", "check"]
    ranged = spark.read.parquet(path).withColumn("check", F.xxhash64("tokens")).repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    return ranged.select("doc_id", "tokens").mapInArrow(
        cut, "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = ("doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset")
    return pa.record_batch({n: pa.array(x, pa.binary() if n == "tokens" else pa.int64()) for n, x in zip(names, zip(*rows))})

