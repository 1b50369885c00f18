"""Removing passages that also occur earlier in the corpus.

Every run of ``window`` consecutive words is a window.  A first scan counts windows in a
count-min sketch, which can only overestimate.  A second scan hashes the windows
estimated to be repeated, and only those are shuffled and compared exactly.

The sketch counts each window under its minimiser, the smallest hash among the shorter
runs of words inside it.  Equal windows have equal minimisers at equal offsets, so the
count of a minimiser is never below that of its windows, and there are far fewer of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinescope.llm.bitmaps import are_marked, marked_cells
from cinescope.llm.texts import mixed, slices, window_hashes, word_hashes
from cinescope.sources.tables import read_table

WINDOW_WORDS = 20
MINIMISER_WORDS = 8
# The sketch has this many counters in each of its rows, whatever the input's size; fuller rows pass more windows on.
SKETCH_BITS = 27
SKETCH_ROWS = 2
# Windows are hashed for about this many bytes of text at a time, beside the sketch that every task holds.
SLICE_BYTES = 1 << 20
# Repeated windows are compared within a task in lots of about this many before they are shuffled.
LOT_WINDOWS = 500_000

WINDOW_SCHEMA = "key1 long, key2 int, doc_id long, start int, repeated boolean"
KEPT_SCHEMA = "doc_id long, n_words long, n_removed long, kept string"


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - size + width], values[size - width:]) if width < size else values


def window_minimisers(words: np.ndarray, bounds: np.ndarray, window: int, runs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and minimisers of all windows that lie in one text, and the minimiser of every place that is one."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = window_hashes(words, runs)
    width = window - runs + 1
    least = _sliding(hashes, width, np.minimum)
    within = np.arange(len(least)) + window <= ends[:len(least)]
    pad = np.zeros(width - 1, np.uint64)
    covering = _sliding(np.concatenate([pad, np.where(within, least, np.uint64(0)), pad]), width, np.maximum)
    starts = np.flatnonzero(within)
    return starts, least[starts], hashes[(hashes == covering) & (hashes > 0)]


def sketch_cells(hashes: np.ndarray) -> np.ndarray:
    """The counter of each hash in every row of the sketch, as one number each."""
    return np.stack([(mixed(hashes + np.uint64(row)) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64) + (row << SKETCH_BITS)
                     for row in range(SKETCH_ROWS)])


def repeated_cells(documents: DataFrame, window: int, runs: int) -> np.ndarray:
    """Merge the partitions' sketches: one bit for each counter, set where it is 2 or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            places = window_minimisers(*word_hashes(batch["text"]), window, runs)[2]
            cells, counts = np.unique(sketch_cells(places), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(counts, pa.int64())], ["cell", "n"])

    cells = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    return marked_cells(cells, F.col("cell"), SKETCH_ROWS << SKETCH_BITS)


def _lot(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One lot of windows: the first of each kind still has to be compared with other lots, later ones are repeated."""
    key1, key2, docs, starts = (np.concatenate(p) for p in zip(*parts))
    order = np.lexsort((starts, docs, key2, key1))
    key1, key2, docs, starts = key1[order], key2[order], docs[order], starts[order]
    opens = np.ones(len(order), bool)
    opens[1:] = (key1[1:] != key1[:-1]) | (key2[1:] != key2[:-1])
    first = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    repeated = (docs != docs[first]) | (starts != starts[first])
    # A settled window needs no partner, so its key only spreads the rows.
    key1, key2 = np.where(repeated, docs, key1), np.where(repeated, starts, key2)
    return pa.RecordBatch.from_arrays(
        [pa.array(key1), pa.array(key2, pa.int32()), pa.array(docs), pa.array(starts, pa.int32()), pa.array(repeated)],
        ["key1", "key2", "doc_id", "start", "repeated"])


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS, runs: int = MINIMISER_WORDS) -> DataFrame:
    """``doc_id`` and ``start`` of every window whose words also occur earlier: at a smaller ``doc_id`` or an earlier start."""
    known = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketch = documents.sparkSession.sparkContext.broadcast(repeated_cells(known, window, runs))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            words, bounds = word_hashes(batch["text"])
            starts, minimisers, _ = window_minimisers(words, bounds, window, runs)
            starts = starts[are_marked(sketch.value, sketch_cells(minimisers)).all(axis=0)]
            text = np.searchsorted(bounds, starts, side="right") - 1
            docs = batch["doc_id"].to_numpy(zero_copy_only=False)
            parts.append((window_hashes(words, window, 2)[starts].view(np.int64), window_hashes(words, window, 3)[starts].astype(np.uint32).view(np.int32),
                          docs[text], starts - bounds[text]))
            held += len(starts)
            if held > LOT_WINDOWS:
                yield _lot(parts)
                parts, held = [], 0
        if held:
            yield _lot(parts)

    same = Window.partitionBy("key1", "key2", "repeated").orderBy("doc_id", "start")
    return (known.mapInArrow(candidates, WINDOW_SCHEMA)
            .withColumn("place", F.rank().over(same)).where("repeated or place > 1").select("doc_id", "start"))


def _repeat_starts(documents: DataFrame, window: int) -> DataFrame:
    return (repeated_windows(documents, window).groupBy(F.col("doc_id").alias("_id"))
            .agg(F.collect_list("start").alias("_starts")))


def _cut(texts: pa.Array, starts: pa.Array, window: int) -> tuple[list[int], list[int], list[str]]:
    """Word counts, counts of words in the given windows, and the other words joined by single spaces."""
    sizes, removed, kept = [], [], []
    for text, at in zip(texts.to_pylist(), starts):
        words = (text or "").encode().split()
        sizes.append(len(words))
        if at.is_valid:
            at = at.values.to_numpy()
            covers = np.zeros(len(words) + 1, np.int64)
            np.add.at(covers, at, 1)
            np.add.at(covers, at + window, -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(covers[:-1]) == 0).tolist()]
        removed.append(sizes[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return sizes, removed, kept


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the words of windows that also occur earlier in the corpus.

    ``kept`` is the remaining words joined by single spaces.  Words are separated by ASCII
    white space.  All windows are judged on the input.  Null, empty and short texts have no
    window and keep their words.  ``doc_id`` names a document: whole-row copies stand at the
    same place and don't remove each other.  Rows with a null ``doc_id`` stay as they are and
    are compared with nothing.  Other columns are ignored.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, removed, kept = _cut(batch["text"], batch["_starts"], window)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return (texts.join(_repeat_starts(documents, window), F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", "text", "_starts").mapInArrow(keep, KEPT_SCHEMA))


def cut_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``document``, each whole row as a struct, and ``kept``: its remaining words if any were removed, else null.

    Rows are treated as by ``remove_repeats``; they are moved once, whatever columns they have.
    """
    starts = _repeat_starts(documents, window)
    whole = F.struct(*[documents[name] for name in documents.columns]).alias("document")
    schema = StructType([StructField("document", documents.schema), StructField("kept", StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, removed, kept = _cut(batch["text"], batch["_starts"], window)
            changed = pa.array([k if n else None for n, k in zip(removed, kept)], pa.string())
            yield pa.RecordBatch.from_arrays([batch["document"], changed], ["document", "kept"])

    return (documents.join(starts, documents["doc_id"] == starts["_id"], "left")
            .select(whole, documents["text"].alias("text"), starts["_starts"]).mapInArrow(cut, schema))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document of the folder, with a digest in place of its text."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
