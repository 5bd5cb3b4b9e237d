"""Token ids on disk, one compressed frame for each document.

A table of token files has two parts.  ``dictionary`` holds one zstandard
dictionary, trained on the ids of a bounded sample.  Each row of ``shards``
holds some consecutive documents: their ids, token counts and byte offsets,
the hash of the dictionary, and the frames.  Since each frame stands alone, one
short document is read without its neighbours.

Documents are range-sorted by id before they are encoded, so ids are written
once, in order, by the tasks that made them.  Both parts are Parquet, which
Spark commits as a whole even if executors are lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.text import blocks, id_and_text, id_array, ids_of
from hearth.llm.tokens import word_encoder

#: Text of one shard, documents that train the dictionary, and its size.
SHARD_BYTES, SAMPLE, DICTIONARY_BYTES = 4 << 20, 1000, 64 << 10
LEVEL = 3
_SHARDS = "part int, shard int, start long, dictionary string, doc_id array<long>, n_tokens array<int>, offset array<long>, frames binary"


def _ids(text: bytes, tokenizer_dir: str, end_id: int) -> np.ndarray:
    return np.append(word_encoder(tokenizer_dir).encode(text), end_id).astype("<u4")


def train_dictionary(docs: DataFrame, tokenizer_dir: str, end_id: int) -> bytes:
    """A dictionary from the ids of the ``SAMPLE`` documents with the smallest
    hashes, 20,000 characters of each at most.  A sample that is too small to
    train on gives an empty dictionary."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("k"), F.substring("text", 1, 20_000).alias("t"))
    last = keyed.select("k").orderBy("k").limit(SAMPLE).agg(F.max("k")).first()[0]
    rows = keyed.where(F.col("k") <= F.lit(last)).groupBy("k").agg(F.min("t").alias("t")).orderBy("k").collect() if last is not None else []
    samples = [_ids(bytes(r["t"]).decode(errors="ignore").encode(), tokenizer_dir, end_id).tobytes() for r in rows]
    if sum(map(len, samples)) < 10 * DICTIONARY_BYTES or len(samples) < 100:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()


def _held(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_token_files(
    docs: DataFrame, path: str, tokenizer_dir: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", partitions: int | None = None
) -> None:
    """Encode every text, add ``end_id``, and write all ids in ascending order
    of the documents' ids to the new folder ``path``.

    NULL and empty texts consist of the end id.  A NULL id comes first; rows
    that share an id follow each other in a fixed order."""
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dictionary = train_dictionary(rows, tokenizer_dir, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    held = spark.sparkContext.broadcast(dictionary)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=_held(held.value))
        part, start = TaskContext.get().partitionId(), 0
        for shard, batch in enumerate(blocks(batches, limit=SHARD_BYTES)):
            ids = [_ids(t, tokenizer_dir, end_id) for t in batch.column("text").to_pylist()]
            frames = [packer.compress(x.tobytes()) for x in ids]
            ends = np.cumsum([len(f) for f in frames])
            counts = [len(x) for x in ids]
            row = {"part": part, "shard": shard, "start": start, "dictionary": digest, "doc_id": id_array(ids_of(batch)).to_pylist(), "n_tokens": counts}
            row |= {"offset": [0, *ends.tolist()], "frames": b"".join(frames)}
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW)
            start += sum(counts)

    order = ["doc_id", "check"]
    ranged = rows.withColumn("check", F.xxhash64("text")).repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    ranged.select("doc_id", "text").mapInArrow(write, _SHARDS).write.parquet(f"{path}/shards")
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")


_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("shard", pa.int32()),
        ("start", pa.int64()),
        ("dictionary", pa.string()),
        ("doc_id", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int32())),
        ("offset", pa.list_(pa.int64())),
        ("frames", pa.binary()),
    ]
)


def read_token_files(spark: SparkSession, path: str, only: Sequence[int] | None = None) -> DataFrame:
    """``(doc_id, start, tokens)`` of every document, or of those whose ids are
    in ``only``; of the others no frame is opened.

    ``tokens`` are little-endian unsigned 32-bit ids, and ``start`` counts the
    ids of all documents before.  A dictionary other than the one that the
    files were written with is an error."""
    row = spark.read.parquet(f"{path}/dictionary").first()
    held = spark.sparkContext.broadcast((row["hash"], bytes(row["content"])))
    shards = spark.read.parquet(f"{path}/shards")
    # One number for each writing task: where its documents begin.
    sizes = shards.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n))).collect()
    totals = dict(map(tuple, sizes))
    begins = dict(zip(sorted(totals), np.cumsum([0, *(totals[p] for p in sorted(totals))]).tolist()))
    wanted = None if only is None else set(only)
    if wanted is not None:
        shards = shards.where(F.arrays_overlap("doc_id", F.array(*map(F.lit, wanted)).cast("array<long>")))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, dictionary = held.value
        opener = zstandard.ZstdDecompressor(dict_data=_held(dictionary))
        for batch in batches:
            for k in range(batch.num_rows):
                shard = {c: batch.column(c)[k].as_py() for c in ("part", "start", "dictionary", "doc_id", "n_tokens", "offset")}
                if shard["dictionary"] != digest:
                    raise ValueError("token files and their dictionary do not belong together")
                frames = memoryview(batch.column("frames")[k].as_buffer())
                counts, offset = shard["n_tokens"], shard["offset"]
                starts = begins[shard["part"]] + shard["start"] + np.cumsum(counts) - counts
                take = [n for n, d in enumerate(shard["doc_id"]) if wanted is None or d in wanted]
                tokens = [opener.decompress(frames[offset[n] : offset[n + 1]]) for n in take]
                ids = pa.array([shard["doc_id"][n] for n in take], pa.int64())
                yield pa.record_batch({"doc_id": ids, "start": pa.array(starts[take], pa.int64()), "tokens": pa.array(tokens, pa.binary())})

    return shards.mapInArrow(read, "doc_id long, start long, tokens binary")
