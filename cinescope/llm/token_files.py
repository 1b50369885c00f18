"""Token-id files: patched frame-of-reference blocks in document order.

A file row holds a run of consecutive documents: their ids and lengths, the ids of
all their tokens in compressed blocks, and where each block starts, so any document
can be read without unpacking the others.

A block holds up to 4,096 values.  The smallest is subtracted, and the rest are cut to
the width that a given share of them needs and stored as bit planes.  Values that
need more bits are listed as exceptions with their position and high bits.  Layout,
little-endian: value count (u4), smallest value (u4), exception count (u2), width (u1),
bit planes, exception positions (u2 each), high bits (u4 each).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm.texts import slices
from cinescope.llm.tokens import END_ID, default_vocabulary, word_encoder
from cinescope.session import run_dir
from cinescope.sources.tables import read_table

BLOCK_VALUES = 4096
WIDTH_SHARE = 0.95
_HEAD = struct.Struct("<IIHB")

FILE_SCHEMA = ("part int, first_token long, doc_ids array<long>, lengths array<long>, "
               "block_starts array<long>, blocks binary")
READ_SCHEMA = "part int, doc_id long, first_token long, ids binary"


def pack_block(values: np.ndarray, share: float = WIDTH_SHARE) -> bytes:
    """Compress 1 to 4,096 unsigned 32-bit values."""
    least = values.min()
    rest = values - least
    width = int(np.partition(rest, k := int(share * (len(rest) - 1)))[k]).bit_length()
    high = rest.astype(np.uint64) >> np.uint64(width)
    odd = np.flatnonzero(high)
    shifts = np.arange(width, dtype=np.uint32)[:, None]
    planes = np.packbits(((rest >> shifts) & np.uint32(1)).astype(np.uint8), axis=1)
    return b"".join((_HEAD.pack(len(values), int(least), len(odd), width), planes.tobytes(),
                     odd.astype("<u2").tobytes(), high[odd].astype("<u4").tobytes()))


def unpack_block(block: bytes) -> np.ndarray:
    """The values of one compressed block."""
    count, least, exceptions, width = _HEAD.unpack_from(block)
    row = (count + 7) // 8
    planes = np.frombuffer(block, np.uint8, width * row, _HEAD.size).reshape(width, row)
    values = np.zeros(count, np.uint64)
    for k, bits in enumerate(np.unpackbits(planes, axis=1, count=count) if width else ()):
        values |= bits.astype(np.uint64) << np.uint64(k)
    at = _HEAD.size + width * row
    odd = np.frombuffer(block, "<u2", exceptions, at)
    values[odd] |= np.frombuffer(block, "<u4", exceptions, at + 2 * exceptions).astype(np.uint64) << np.uint64(width)
    return (values + np.uint64(least)).astype("<u4")


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write the token ids of every whole text, in ascending ``doc_id`` order, to ``path``.

    Each document ends with ``end_id``; a null or empty text is that id alone.  A null
    ``doc_id`` comes first, equal ones are ordered by text, and other columns are left out.
    The documents are sorted over the cluster by ranges of ``doc_id``; a task holds the
    ids of a few megabytes of text, or of one longer text, at a time.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        part, first = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            texts = [ids + end for ids in encoder.encode(batch["text"])]
            ids = np.frombuffer(b"".join(texts), "<u4")
            blocks = [pack_block(ids[k:k + BLOCK_VALUES]) for k in range(0, len(ids), BLOCK_VALUES)]
            starts = np.cumsum([0] + [len(b) for b in blocks])[:-1]
            yield pa.RecordBatch.from_pylist([{
                "part": part, "first_token": first, "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": [len(t) // 4 for t in texts], "block_starts": starts, "blocks": b"".join(blocks)}],
                pa.schema([("part", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int64())), ("block_starts", pa.list_(pa.int64())), ("blocks", pa.binary())]))
            first += len(ids)

    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), documents.rdd.getNumPartitions())
    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token-id files: ``doc_id``, ``start`` (ids before it in all files) and ``ids`` (little-endian u4)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, doc_ids, lengths, starts, blocks = (c[row].as_py() for c in batch.columns)
                ids = np.concatenate([unpack_block(memoryview(blocks)[a:b]) for a, b in zip(starts, [*starts[1:], len(blocks)])])
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * len(doc_ids), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(first + ends - lengths, pa.int64()),
                    pa.array([ids[end - n:end].tobytes() for n, end in zip(lengths, ends)], pa.binary()),
                ], ["part", "doc_id", "first_token", "ids"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per written part: its number of ids, and from these the ids in earlier parts.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")).collect()
    before, total = [], 0
    for part, n in sorted(map(tuple, sizes)):
        before.append((part, total))
        total += n
    before = spark.createDataFrame(before, "part int, before long")
    return (files.mapInArrow(decode, READ_SCHEMA).join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("first_token")).alias("start"), "ids"))


def token_file_index(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document of the folder as token ids, read the files back, and list where each document lies."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, vocabulary or default_vocabulary())
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
