"""Packing documents into training sequences next to lexically similar documents.

A first scan counts in how many documents each word occurs.  Each document then goes to
the shard of its rarest word that another document has too, so documents that share rare
words meet, wherever they were stored.  A shard has an inverted index with BM25 weights.
The document that opens a window is the seed: the unused documents that score
best for its words follow it until the window is full, and what no longer fits opens
the next window.  So every window but a shard's last is full, and that one is cut
into sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm.texts import FOLDED, mixed, slices, word_hashes
from cinescope.llm.tokens import END_ID, default_vocabulary, word_encoder
from cinescope.sources.tables import read_table

WINDOW_TOKENS = 4096
# A shard holds documents of about this many bytes of text, or one longer document.
SHARD_BYTES = 8 << 20
K1, B = 1.2, 0.75
# Words are counted in this many cells (as a power of 2) at any input size; words that share one count as more frequent than they are.
CELL_BITS = 24
# A count is kept as its logarithm in steps of an eighth of a doubling, which takes one byte.
STEPS = 8
# Documents led by a word that more documents than this have are dealt into several groups.
GROUP_DOCUMENTS = 1000

PIECES_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordSpread:
    """In how many of all documents each word occurs, by the word's hash."""

    def __init__(self, documents: int, cells: np.ndarray, counts: np.ndarray):
        self.documents, self.levels = documents, np.zeros(1 << CELL_BITS, np.uint8)
        self.levels[cells] = np.rint(STEPS * np.log2(counts))

    def found_in(self, hashes: np.ndarray) -> np.ndarray:
        return 2 ** (self.levels[word_cells(hashes)] / STEPS)

    def places(self, ids: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A number for each document, equal for those with the same rarest shared word; frequent words have several."""
        levels = self.levels[word_cells(hashes)]
        levels[levels == 0] = 255  # a word of one document comes last
        ranks = (levels.astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8))
        own, worded = mixed(ids.astype(np.uint64) + np.uint64(1)), np.flatnonzero(np.diff(bounds))
        places = own.copy()
        if len(worded):
            least = np.minimum.reduceat(ranks, bounds[worded])
            groups = 1 + (2 ** ((least >> np.uint64(56)) / STEPS) / GROUP_DOCUMENTS).astype(np.uint64)
            groups[least >> np.uint64(56) == 255] = 1
            places[worded] = mixed(least + own[worded] % groups)
        return places.view(np.int64)


def word_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def word_spread(documents: DataFrame) -> WordSpread:
    """Count the documents of every word; the driver gets a number per cell at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(1 << CELL_BITS, np.int32), 0
        for batch in slices(batches):
            hashes, bounds = word_hashes(batch["text"], FOLDED)
            pairs = np.sort(np.repeat(np.arange(batch.num_rows) << CELL_BITS, np.diff(bounds)) | word_cells(hashes))
            cells, found_in = np.unique(pairs[np.diff(pairs, prepend=-1) > 0] & ((1 << CELL_BITS) - 1), return_counts=True)
            counts[cells] += found_in.astype(np.int32)
            rows += batch.num_rows
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(cells, -1), pa.int32()), pa.array(np.append(counts[cells], rows), pa.int64())], ["cell", "n"])

    counts = documents.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1 or cell < 0").toArrow()
    cells, numbers = counts["cell"].to_numpy(), counts["n"].to_numpy()
    return WordSpread(int(numbers[cells < 0].sum()), cells[cells >= 0], numbers[cells >= 0])


class Bm25Index:
    """An inverted index over the words of one shard's documents, weighted by their spread over all documents."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, spread: WordSpread):
        self.size = len(bounds) - 1
        lengths = np.diff(bounds)
        terms, words = pd.factorize(hashes)
        docs = np.repeat(np.arange(self.size), lengths)
        pairs, counts = np.unique(docs * max(1, len(words)) + terms, return_counts=True)
        docs, terms = np.divmod(pairs, max(1, len(words)))
        found_in = spread.found_in(words)
        idf = np.log(np.maximum(spread.documents - found_in + 0.5, 0.5) / (found_in + 0.5))
        # A word of one document retrieves nothing here, and one of most documents has no positive weight.
        useful = (np.bincount(terms, minlength=len(words))[terms] > 1) & (idf[terms] > 0)
        docs, terms, counts = docs[useful], terms[useful], counts[useful]
        norm = K1 * (1 - B + B * lengths / max(1, lengths.mean()))
        weights = idf[terms] * counts * (K1 + 1) / (counts + norm[docs])
        self.doc_terms, self.doc_bounds = terms, np.searchsorted(docs, np.arange(self.size + 1))
        order = np.argsort(terms, kind="stable")
        self.docs, self.weights = docs[order], weights[order]
        self.term_bounds = np.searchsorted(terms[order], np.arange(len(words) + 1))

    def drop(self, used: np.ndarray) -> None:
        """Return these documents no more; they can still be seeds."""
        kept = ~used[self.docs]
        self.term_bounds = np.append(0, np.cumsum(kept))[self.term_bounds]
        self.docs, self.weights = self.docs[kept], self.weights[kept]

    def neighbours(self, seed: int) -> np.ndarray:
        """Documents sharing a weighted word with ``seed``, best score first, ties in table order."""
        terms = self.doc_terms[self.doc_bounds[seed]:self.doc_bounds[seed + 1]]
        if not len(terms):
            return terms
        starts, ends = self.term_bounds[terms], self.term_bounds[terms + 1]
        sizes = ends - starts
        starts, sizes = starts[sizes > 0], sizes[sizes > 0]  # most rare words have no unused document left
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = np.bincount(self.docs[at], self.weights[at], self.size)
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def packing_order(index: Bm25Index, lengths: np.ndarray, window: int) -> Iterator[int]:
    """Every document once: each window's opening document, then its unused neighbours, best first."""
    used = np.zeros(index.size, bool)
    filled, unused, last, held = 0, 0, None, index.size
    while unused < index.size:
        if last is None:
            if used[unused]:
                unused += 1
                continue
            last = unused
            used[last] = True
            filled += lengths[last]
            yield last
        room = -filled % window
        if index.size - used.sum() < 0.9 * held:
            index.drop(used)
            held = index.size - used.sum()
        for doc in index.neighbours(last) if room else ():
            if not used[doc]:
                used[doc] = True
                filled += lengths[doc]
                room -= lengths[doc]
                last = int(doc)
                yield last
                if room <= 0:
                    break
        # A cut document opens the next window; otherwise the next unused one does, or fills this one up.
        if room >= 0:
            last = None


def pack_documents(documents: DataFrame, vocabulary: str, window: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut and order all documents into sequences of at most ``window`` tokens, one row per piece.

    A document is the token ids of its whole text and ``end_id``; null and empty texts are
    ``end_id`` alone.  ``start`` counts the document's ids before the piece and ``offset``
    the sequence's.  Repeated rows are packed as often as they occur.  Other columns are
    ignored and an empty table gives no rows.  ``sequence_id`` is unique, not gapless.
    Texts are moved once, to the shard of their rarest shared word.
    """
    spread = documents.sparkSession.sparkContext.broadcast(word_spread(documents))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch["doc_id"].fill_null(-1).to_numpy()
            yield batch.append_column("place", pa.array(spread.value.places(ids, *word_hashes(batch["text"], FOLDED))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        for shard in slices(batches, max_bytes=SHARD_BYTES):
            yield (packed := pack_shard(shard, sequence))
            sequence = packed["sequence_id"][-1].as_py() + 1

    def pack_shard(shard: pa.RecordBatch, sequence: int) -> pa.RecordBatch:
        encoder = word_encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        ids, words, sizes = [], [], [np.zeros(1, np.int64)]
        for part in slices(iter([shard])):
            some, hashes, bounds = encoder.encode_hashed(part["text"])
            ids += [i + end for i in some]
            words.append(hashes)
            sizes.append(np.diff(bounds))
        index = Bm25Index(np.concatenate(words), np.cumsum(np.concatenate(sizes)), spread.value)
        del words
        lengths = np.array([len(i) // 4 for i in ids], np.int64)
        total, at, rows = int(lengths.sum()), 0, []
        tail = total - total % window
        cuts = [*range(window, tail + 1, window)]
        for power in reversed(range((total - tail).bit_length())):
            if (total - tail) >> power & 1:
                cuts.append((cuts[-1] if cuts else 0) + (1 << power))
        cuts.reverse()
        opened = 0
        for doc in packing_order(index, lengths, window):
            start, left = 0, int(lengths[doc])
            while left:
                size = min(left, cuts[-1] - at)
                rows.append((doc, start, ids[doc][4 * start:4 * (start + size)], sequence, at - opened))
                start, left, at = start + size, left - size, at + size
                if at == cuts[-1]:
                    cuts.pop()
                    opened, sequence = at, sequence + 1
            ids[doc] = None
        doc, start, piece, number, offset = zip(*rows)
        doc = np.array(doc)
        return pa.RecordBatch.from_arrays([
            shard["doc_id"].take(pa.array(doc)), pa.array(start, pa.int64()), pa.array(piece, pa.binary()),
            pa.array(lengths[doc]), pa.array(number, pa.int64()), pa.array(offset, pa.int64()),
        ], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    placed = texts.mapInArrow(place, "doc_id long, text string, place long").repartition("place").sortWithinPartitions("place", "doc_id")
    return placed.select("doc_id", "text").mapInArrow(pack, PIECES_SCHEMA)


def packed_pieces(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every piece of the packed documents with a checksum in place of its ids."""
    return pack_documents(documents, vocabulary or default_vocabulary()).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of the folder, packed."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))
