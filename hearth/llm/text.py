"""Reading document texts inside Arrow-batched tasks.

Texts travel as UTF-8 bytes.  ``bytes.lower`` changes only A-Z and
``bytes.split`` cuts at the six ASCII white-space characters, so one C call
gives the words of a text without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text that a task works on at once, in bytes.  Arrays over its words take
#: about fifteen times as much.
BLOCK_BYTES = 4 << 20


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole: bool = False) -> DataFrame:
    """``doc_id`` (long) and ``text`` (UTF-8 bytes; NULL becomes empty).
    ``whole`` adds the struct ``row`` with all columns of the input, where
    their names clash with nothing.  The text itself travels once: ``row``
    only says whether it was NULL."""
    kept = [(F.col(f"`{c}`").isNull() if c == text_col else F.col(f"`{c}`")).alias(c) for c in docs.columns]
    return docs.select(
        *([F.struct(*kept).alias("row")] if whole else []),
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary").alias("text"),
    )


def whole_rows(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """The input columns of ``id_and_text(..., whole=True)``, with what is now
    in ``text`` as their text; a text that was NULL is NULL again."""
    names = rows.schema["row"].dataType.names
    value = {c: F.col("row").getField(c) for c in names}
    value[text_col] = F.when(~value[text_col], F.col("text").cast("string"))
    return rows.select(*[value[c].alias(c) for c in names])


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows of at most about ``limit`` text
    bytes (one row at least), so memory follows the text and not the row count."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def ids_of(batch: pa.RecordBatch, column: str = "doc_id") -> np.ndarray:
    """Ids as int64; NULL sorts below every real id."""
    return batch.column(column).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


def id_array(ids: np.ndarray) -> pa.Array:
    """The inverse of :func:`ids_of`."""
    ids = np.asarray(ids, np.int64)
    return pa.array(ids, mask=ids == np.iinfo(np.int64).min)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """One 64-bit hash for every run of ``length`` consecutive word hashes.

    Hashes of runs of 1, 2, 4 ... words are built by doubling and joined up to
    ``length``, so the cost grows with its logarithm.  Other seeds give
    independent hashes."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        run, size, at, out = _mix(words * _ODD[0] + np.uint64(seed)), 1, 0, None
        while size <= length:
            if length & size:
                part = run[at : at + count]
                out = part if out is None else _mix(out * _ODD[1] + part)
                at += size
            if 2 * size <= length:
                run = _mix(run[:-size] * _ODD[0] + run[size:])
            size *= 2
    return out
