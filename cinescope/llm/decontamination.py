"""Finding benchmark passages in documents.

Benchmark texts are cut into windows of consecutive words and put into one
Aho-Corasick automaton whose symbols are words, so each document is scanned once
and every match is already an offset in the document's own word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm.texts import FOLDED_ALPHANUMERIC, slices, word_hashes
from cinescope.sources.tables import read_table

WINDOW_WORDS = 13
# An automaton holds benchmark texts of about this many bytes; more texts are spread over further automata.
AUTOMATON_BYTES = 4 << 20

HITS_SCHEMA = "doc_id long, n_words long, hit_words array<int>, item_ids array<string>"


class WindowAutomaton:
    """All word windows of the benchmark items, ready to scan word sequences."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        hashes, bounds = word_hashes(pa.array([text for _, text in items], pa.string()), FOLDED_ALPHANUMERIC)
        self.vocabulary, symbols = np.unique(hashes, return_inverse=True)
        owners: dict[tuple[int, ...], set[str]] = {}
        for (item_id, _), start, end in zip(items, bounds[:-1], bounds[1:]):
            words = tuple(symbols[start:end].tolist())
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(words[k:k + window], set()).add(item_id)
        self.shortest = min(map(len, owners), default=0)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, ids in owners.items():
            self.automaton.add_word(words, (len(words), ids))
        if owners:
            self.automaton.make_automaton()

    def matches(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of every window that occurs in texts given by their word hashes.

        The automaton reads each stretch of benchmark words long enough to hold a window;
        any other word would only send it back to its root.
        """
        if not self.shortest or not len(hashes):
            return
        symbols = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[symbols] == hashes
        first, last = known.copy(), known.copy()
        cuts = bounds[(bounds > 0) & (bounds < len(hashes))]
        first[1:] &= ~known[:-1]
        last[:-1] &= ~known[1:]
        first[cuts] = known[cuts]
        last[cuts - 1] = known[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            for at, (length, ids) in self.automaton.iter(tuple(symbols[start:end].tolist())):
                yield start + at + 1 - length, start + at + 1, ids


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where benchmark passages occur: one row per document, in its own words.

    ``hit_words`` lists the positions of words inside any occurring window and
    ``item_ids`` the items those windows come from.  An item of fewer than ``window``
    words is one window.  Null and wordless texts have no words and no hits; repeated
    rows give repeated rows; an empty benchmark hits nothing; rows of the benchmark
    with a null id can hit words but are not listed.  Other columns are ignored.

    Each scan of the documents uses one automaton of bounded size.  The benchmark is
    read by the driver, which suits tables of test questions; its texts are spread over
    several automata, used one after the other, when they outgrow the bound.
    """
    items = [(r[0], r[1]) for r in benchmark.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator()]
    groups: list[list[tuple[str, str]]] = [[]]
    size = 0
    for item in items:
        size += len(item[1] or "")
        if size > AUTOMATON_BYTES:
            groups.append([])
            size = len(item[1] or "")
        groups[-1].append(item)
    shared = documents.sparkSession.sparkContext.broadcast(groups)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = WindowAutomaton(shared.value[0], window) if len(shared.value) == 1 else None
        for batch in slices(batches):
            hashes, bounds = word_hashes(batch["text"], FOLDED_ALPHANUMERIC)
            covers = np.zeros(len(hashes) + 1, np.int32)
            found: list[set[str]] = [set() for _ in range(batch.num_rows)]
            for group in shared.value:
                for start, end, ids in (only or WindowAutomaton(group, window)).matches(hashes, bounds):
                    covers[start] += 1
                    covers[end] -= 1
                    found[int(np.searchsorted(bounds, start, side="right")) - 1] |= ids
            hits = np.flatnonzero(np.cumsum(covers[:-1]) > 0)
            parts = np.searchsorted(hits, bounds)
            within = hits - np.repeat(bounds[:-1], np.diff(parts))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()),
                pa.array(np.diff(bounds), pa.int64()),
                pa.ListArray.from_arrays(pa.array(parts, pa.int32()), pa.array(within, pa.int32())),
                pa.array([sorted(ids - {None}) for ids in found], pa.list_(pa.string())),
            ], ["doc_id", "n_words", "hit_words", "item_ids"])

    return documents.select("doc_id", "text").mapInArrow(scan, HITS_SCHEMA)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Counts of benchmark words per document; a document is contaminated when they make up a twentieth of it."""
    hits = benchmark_hits(documents, benchmark)
    n_hit = F.size("hit_words").cast("long")
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def documents_with_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document of the folder."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
