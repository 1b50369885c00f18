"""Near-copy components by SimHash fingerprints that differ in a few bits.

Fingerprints within three bits of each other agree in a whole quarter of their bits, so they
are compared only with those that do.  Where too many share a quarter's value, that group is divided by
further quarters, drawn across the first ones, until groups are of bounded size.

Groups are compared bit-sliced: the fingerprints are stored as 64 planes, one for each bit,
so a single operation on a word of a plane updates the distances of 64 fingerprints.  The
distances are counters in carry-save form, and a word is abandoned once all of its
distances exceed the radius.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinescope.llm.components import connected_components
from cinescope.llm.texts import slices
from cinescope.session import materialize, run_dir
from cinescope.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
# Larger groups are divided further.
GROUP_PRINTS = 4096
# Smaller groups are compared together, up to this many fingerprints.
TILE_PRINTS = 256
# Words of planes that are compared at once, and bytes of text split at once.
COMPARED_WORDS = 1 << 14
PIECE_BYTES = 1 << 20

_SPACE = re.compile(rb"[ \t-\r]")


def _quarters() -> list[list[int]]:
    """Four ways to deal the 64 bits into quarters; parts of different ways share few bits."""
    digits = [(bit >> 4, bit >> 2 & 3, bit & 3) for bit in range(64)]
    ways = [[d[0] for d in digits], [d[1] for d in digits], [d[2] for d in digits], [sum(d) % 4 for d in digits]]
    masks = [[sum(1 << bit for bit in range(64) if way[bit] == part) for part in range(4)] for way in ways]
    return [[mask - (mask >> 63 << 64) for mask in way] for way in masks]


QUARTERS = _quarters()


def _shingles(text: bytes, words: int) -> Iterator[list[bytes]]:
    """The runs of ``words`` words of a text, some at a time; a text of fewer words is one run."""
    at, kept, found = 0, [], False
    while at < len(text):
        space = _SPACE.search(text, at + PIECE_BYTES)
        end = space.start() if space else len(text)
        kept += text[at:end].split()
        at = end
        if len(kept) >= words:
            yield [*map(b" ".join, zip(*(kept[k:] for k in range(words))))]
            kept, found = kept[len(kept) - words + 1:], True
    if kept and not found:
        yield [b" ".join(kept)]


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The bits set in more than half of the 64-bit hashes of a text's word runs, A-Z folded; 0 without words."""
    ones, total = np.zeros(64, np.int64), 0
    for runs in _shingles((text or "").encode().lower(), words):
        hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), "<u8", len(runs))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(runs)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def near_blocks(planes: np.ndarray, queries: np.ndarray, radius: int, ignored: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which fingerprints differ from a query in at most ``radius`` bits.

    ``planes`` holds bit b of 64 fingerprints in each word of row b, ``queries`` the 64 bits of one
    query a row, and ``ignored`` the bits of each word that stand for none.  Returned are the
    queries' rows, the words' columns and the bits of the near fingerprints in them.
    """
    query, word = (part.ravel() for part in np.indices((len(queries), planes.shape[1])))
    flips = np.where(queries.T, ~np.uint64(0), np.uint64(0))
    # The counters start so high that they overflow just beyond the radius.
    start = (1 << radius.bit_length()) - 1 - radius
    counters = [np.full(len(word), ~np.uint64(0) if start >> k & 1 else np.uint64(0)) for k in range(radius.bit_length())]
    over = ignored[word]
    for bit in range(64):
        carry = planes[bit][word] ^ flips[bit][query]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over = over | carry
        if bit % 8 == 7:
            near = over != ~np.uint64(0)
            query, word, over, counters = query[near], word[near], over[near], [c[near] for c in counters]
    return query, word, ~over


def linked(prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint the position of the first one that it is linked with, directly or through others."""
    count = len(prints)
    lanes = -(-count // 64)
    bits = np.zeros((64 * lanes, 64), np.uint8)
    bits[:count] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    ignored = np.packbits(np.arange(64 * lanes) >= count, bitorder="little").view("<u8")
    label, at = np.arange(count), 0
    while at < count:
        first = at // 64
        to = min(count, at + max(1, COMPARED_WORDS // (lanes - first)))
        query, word, near = near_blocks(planes[:, first:], bits[at:to], radius, ignored[first:])
        pair, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = query[pair] + at, 64 * (word[pair] + first) + lane
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(label, high[apart], low[apart])
            while (label[label] != label).any():
                label = label[label]
        at = to
    return label


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each row's group of fingerprints, as ids; small groups are compared together."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch["members"]).to_numpy(zero_copy_only=False))
        prints, ids = (part.to_numpy() for part in batch["members"].flatten().flatten())
        row = at = 0
        while row < len(ends):
            row = max(row + 1, int(np.searchsorted(ends, at + TILE_PRINTS, side="right")))
            end = int(ends[row - 1])
            label, own = linked(prints[at:end].view(np.uint64)), ids[at:end]
            joined = own != own[label]
            yield pa.RecordBatch.from_arrays([pa.array(own[joined]), pa.array(own[label][joined])], ["a", "b"])
            at = end


def _groups(prints: DataFrame, path: str) -> DataFrame:
    """``print, doc_id, mask, key``: fingerprints that agree in the bits of a mask share its key; any two within three bits do so somewhere."""
    rows, done = prints.withColumn("mask", F.lit(0).cast("long")), []
    for turn, quarters in enumerate(QUARTERS):
        part = F.explode(F.array(*(F.lit(mask).cast("long") for mask in quarters)))
        rows = (rows.select("print", "doc_id", "mask", part.alias("part")).withColumn("mask", F.col("mask").bitwiseOR(F.col("part")))
                .select("print", "doc_id", "mask", F.col("print").bitwiseAND(F.col("mask")).alias("key")))
        if turn + 1 < len(QUARTERS):
            large = materialize(rows.groupBy("mask", "key").count().where(F.col("count") > GROUP_PRINTS).select("mask", "key"), f"{path}/{turn}")
            if large.isEmpty():
                break
            done.append(rows.join(large, ["mask", "key"], "left_anti"))
            rows = rows.join(large, ["mask", "key"], "left_semi")
    for part in done:
        rows = rows.unionByName(part)
    return rows


def near_copies(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` as 16 hexadecimal digits, and ``component_id``, the smallest id of the document's near copies.

    Documents are linked if their fingerprints differ in at most three bits; components hold all
    that links reach.  Words are split at ASCII white space.  Null texts and those without words have fingerprint
    zero and are linked like any other.  Rows that repeat an id are each given back; a row
    without an id has its fingerprint, but no component, and links nothing.  Other columns are ignored.
    """
    path = run_dir(documents.sparkSession, "simhash")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(text.as_py(), words) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = materialize(texts.mapInArrow(describe, "doc_id long, print long"), f"{path}/prints")
    kinds = materialize(rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id")), f"{path}/kinds")
    groups = (_groups(kinds, f"{path}/large").groupBy("mask", "key").agg(F.collect_list(F.struct("print", "doc_id")).alias("members"))
              .where(F.size("members") > 1).select("members"))
    links = materialize(groups.mapInArrow(_links, "a long, b long"), f"{path}/links")
    found = connected_components(links, f"{path}/components").withColumnRenamed("node", "doc_id")
    kinds = kinds.join(found, "doc_id", "left").select("print", F.coalesce("component", "doc_id").alias("component_id"))
    return (rows.join(materialize(kinds, f"{path}/found"), "print", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy component of every document of the folder, by fingerprint."""
    return near_copies(read_table(spark, tables_dir, "documents"))
