"""Scoring texts with a Katz backoff model of their spelling.

The model reads a text as its words, folded and joined by spaces, and an end mark.  Each
token is spelled symbol by symbol (UTF-8 bytes), so words never seen have a probability
too, and a token's probability is the product over its symbols given the ones before.

Symbol runs seen r times in training have their counts discounted by Good and Turing's
estimate, and what a context loses by that goes to the symbols not seen after it, in
proportion to their probability after the next shorter context.  The backoff weights are
worked out from the stored probabilities themselves, so each context's add up to 1.
Below single symbols lies the uniform distribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm.language_id import is_held_out
from cinescope.llm.texts import FOLDED, slices, word_hashes
from cinescope.session import materialize, run_dir
from cinescope.sources.tables import read_table

ORDER = 6
# Counts above this are taken as they are.
LARGEST_DISCOUNTED = 5
SYMBOLS = 256
END = b"\n"
# The key of the end mark among word keys, and the text scored by one task at a time.
END_KEY = 0
BLOCK_BYTES = 24 << 20
LOT_KEYS = 1_000_000
# Text worked on at once: a symbol takes some 50 bytes while runs are made and counted.
SLICE_BYTES = 1 << 19

SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_sum double, score double"


def symbol_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol of each text with the ``ORDER - 1`` before it, packed into an integer, and the texts' bounds."""
    spelled = [END * (ORDER - 1) + b" ".join((t or "").encode().lower().split()) + END for t in texts]
    data = np.frombuffer(b"".join(spelled), np.uint8)
    runs = np.zeros(len(data) - ORDER + 1 if spelled else 0, np.int64)
    for k in range(ORDER):
        runs = (runs << 8) | data[k:k + len(runs)]
    sizes = np.array([len(s) for s in spelled], np.int64)
    starts = np.cumsum(sizes) - sizes
    inside = np.ones(len(runs), bool)
    for k in range(ORDER - 1):
        inside[starts[1:] - 1 - k] = False
    return runs[inside], np.concatenate([[0], np.cumsum(sizes - ORDER + 1)])


def _word_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = word_hashes(column, FOLDED)
    return words.view(np.int64), bounds


def _tallied(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    places, kinds = pd.factorize(np.concatenate(keys))
    return kinds, np.bincount(places, np.concatenate(counts), len(kinds)).astype(np.int64)


def count_keys(documents: DataFrame) -> DataFrame:
    """How often each word and each symbol run occurs in the training documents: ``is_word``, ``key``, ``n``.

    Runs that only occur in other documents are listed with a count of 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list] = {True: [], False: []}

        def tallies(least: int) -> Iterator[pa.RecordBatch]:
            for is_word, parts in held.items():
                if sum(len(keys) for keys, _ in parts) > least:
                    keys, counts = _tallied(*zip(*parts))
                    parts[:] = [(keys, counts)]
                    if len(keys) > least:
                        parts.clear()
                        order = np.argsort(keys)  # neighbours share their leading bytes, which shuffles then compress
                        keys, counts = keys[order], counts[order]
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_word)), pa.array(keys), pa.array(counts)], ["is_word", "key", "n"])

        for batch in slices(batches, max_bytes=SLICE_BYTES):
            trained = ~batch["held_out"].to_numpy(zero_copy_only=False)
            words, bounds = _word_keys(batch["text"])
            words = words[np.repeat(trained, np.diff(bounds))]
            held[True].append(_tallied([words, np.array([END_KEY])], [np.ones(len(words)), np.array([trained.sum()])]))
            runs, bounds = symbol_runs(batch["text"].to_pylist())
            held[False].append(_tallied([runs], [np.repeat(trained, np.diff(bounds))]))
            yield from tallies(LOT_KEYS)
        yield from tallies(0)

    return (documents.select("text", "held_out").mapInArrow(count, "is_word boolean, key long, n long")
            .groupBy("is_word", "key").agg(F.sum("n").alias("n")).where("n > 0 or not is_word"))


def discounts(counts: DataFrame) -> list[float]:
    """The factor for each count from 1 to ``LARGEST_DISCOUNTED``; 1 where so few counts occur that the estimate fails."""
    kinds = {r.n: r["count"] for r in counts.where(F.col("n") <= LARGEST_DISCOUNTED + 1).groupBy("n").count().collect()}
    kinds = [kinds.get(r, 0) for r in range(LARGEST_DISCOUNTED + 2)]
    if not all(kinds[1:]):
        return [1.0] * LARGEST_DISCOUNTED
    over = (LARGEST_DISCOUNTED + 1) * kinds[-1] / kinds[1]
    factors = [((r + 1) * kinds[r + 1] / (r * kinds[r]) - over) / (1 - over) if over != 1 else 1.0 for r in range(1, LARGEST_DISCOUNTED + 1)]
    return [f if 0 < f < 1 else 1.0 for f in factors]


def _last(symbols: int) -> Column:
    return F.col("run").bitwiseAND((1 << 8 * symbols) - 1)


def fit_katz(runs: DataFrame, path: str) -> list[tuple[DataFrame, DataFrame]]:
    """Fit the model to counts of symbol runs (``run``, ``n``) and store it below ``path``.

    For each length from 1 to ``ORDER`` there is a table of the runs seen (``run``, ``p``: the last
    symbol's probability after the others) and one of the contexts seen (``context``, ``backoff``).
    Every context counts one more symbol than it has been followed by, so something is
    left for unseen symbols even where no count is discounted.
    """
    spark, tables = runs.sparkSession, []
    for length in range(1, ORDER + 1):
        counts = materialize(runs.where("n > 0").groupBy(_last(length).alias("run")).agg(F.sum("n").alias("n")), f"{path}/counts/{length}")
        kept = F.coalesce(*[F.when(F.col("n") == r, F.lit(f)) for r, f in enumerate(discounts(counts), 1)], F.lit(1.0))
        context = F.shiftright("run", 8).alias("context")
        totals = counts.groupBy(context).agg(F.sum("n").alias("total"))
        seen = materialize(counts.withColumn("context", context).join(totals, "context")
                           .select("run", (kept * F.col("n") / (F.col("total") + 1)).alias("p")), f"{path}/runs/{length}")
        if tables:
            shorter = tables[-1][0].withColumnsRenamed({"run": "shorter", "p": "q"})
            both = seen.withColumn("shorter", _last(length - 1)).join(shorter, "shorter")
        else:
            both = seen.withColumn("q", F.lit(1 / SYMBOLS))
        contexts = both.groupBy(context).agg(((1 - F.sum("p")) / (1 - F.sum("q"))).alias("backoff"))
        tables.append((seen, materialize(contexts, f"{path}/contexts/{length}")))
    return tables


def run_scores(runs: DataFrame, tables: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``run`` and ``value``: the log10 probability of each run's last symbol after the others.

    Runs seen in training have theirs in the longest table.  The others are worked out from the
    shortest context to the longest, each step keeping a stored probability or weighing the one before.
    """
    longest = tables[-1][0]
    unseen = runs.select("run").join(longest, "run", "left_anti").withColumn("value", F.lit(1 / SYMBOLS))
    for length, (seen, contexts) in enumerate(tables, 1):
        unseen = (unseen.withColumns({"_run": _last(length), "_context": F.shiftright(_last(length), 8)})
                  .join(seen.withColumnRenamed("run", "_run"), "_run", "left")
                  .join(contexts.withColumnRenamed("context", "_context"), "_context", "left")
                  .select("run", F.coalesce("p", F.col("value") * F.coalesce("backoff", F.lit(1.0))).alias("value")))
    known = runs.select("run").join(longest, "run").select("run", F.col("p").alias("value"))
    return known.union(unseen).select("run", F.log10("value").alias("value"))


def _block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and symbol runs of each block; the rows of a block come one after another."""
    def parts() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            blocks = batch["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            yield from ((int(blocks[start]), batch.slice(start, end - start)) for start, end in pairwise(cuts))

    for block, texts in groupby(parts(), key=lambda part: part[0]):
        found = {True: [np.array([END_KEY])], False: []}
        for _, part in texts:
            found[True].append(pd.unique(_word_keys(part["text"])[0]))
            found[False].append(pd.unique(symbol_runs(part["text"].to_pylist())[0]))
            for keys in found.values():
                if sum(map(len, keys[1:])) > LOT_KEYS:
                    keys[:] = [pd.unique(np.concatenate(keys))]
        for is_word, keys in found.items():
            keys = np.sort(pd.unique(np.concatenate(keys)))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block)), pa.array(np.full(len(keys), is_word)), pa.array(keys)],
                                             ["block", "is_word", "key"])


def _score_block(texts: pa.Table, values: pa.Table) -> pa.Table:
    """Add up the values of each text's words and symbol runs."""
    is_word = values["is_word"].to_numpy()
    keys, numbers = values["key"].to_numpy(), values["value"].to_numpy().astype(np.float64)
    # A word without a value is found at -1, where the appended count is 0.
    words, counts = pd.Index(keys[is_word]), np.append(numbers[is_word], 0)
    runs, scores = pd.Index(keys[~is_word]), numbers[~is_word]
    end, out = counts[words.get_indexer([END_KEY])[0]], []
    for batch in slices(texts.to_batches(), max_bytes=SLICE_BYTES):
        hashes, bounds = _word_keys(batch["text"])
        found, owner = counts[words.get_indexer(hashes)], np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        symbols, ends = symbol_runs(batch["text"].to_pylist())
        symbol_owner = np.repeat(np.arange(batch.num_rows), np.diff(ends))
        out.append(pa.RecordBatch.from_arrays([
            batch["doc_id"], batch["held_out"], pa.array(np.diff(bounds) + 1),
            pa.array(np.bincount(owner, found > 0, batch.num_rows).astype(np.int64) + int(end > 0)),
            pa.array(np.bincount(owner, np.log10(found + 1), batch.num_rows) + np.log10(end + 1)),
            pa.array(np.bincount(symbol_owner, scores[runs.get_indexer(symbols)], batch.num_rows)),
        ], ["doc_id", "held_out", "n_tokens", "n_known", "base_sum", "score"]))
    return pa.Table.from_batches(out)


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of every whole text under a model of the documents not ``held_out``.

    ``base_score`` is the score of a plain model of single words with one added to every count,
    and ``n_known`` the number of tokens that occur in training (``train_tokens`` in all).  A null or
    empty text is the end mark alone.  Repeated rows count and are scored as often as they occur.
    With nothing to train on, all symbols are equally likely.  Other columns are ignored.

    Texts are dealt into blocks by document, and only a block's distinct words and runs are
    looked up, so a frequent one costs a row per block.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "katz")
    texts = documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    counts = materialize(count_keys(texts), f"{path}/keys")
    words, runs = counts.where("is_word"), counts.where("not is_word").select(F.col("key").alias("run"), "n")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scores = materialize(run_scores(runs, fit_katz(runs, f"{path}/model")), f"{path}/scores")
    # Single precision halves what each lookup sends back and changes a count's logarithm by less than 1e-7.
    values = (words.select("is_word", "key", F.col("n").cast("float").alias("value"))
              .unionByName(scores.select(F.lit(False).alias("is_word"), F.col("run").alias("key"), F.col("value").cast("float").alias("value"))))

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(-(-size // BLOCK_BYTES) or 1)).alias("block")
    placed = texts.select(block, "doc_id", "held_out", "text").repartition("block")
    found = (placed.sortWithinPartitions("block").mapInArrow(_block_keys, "block long, is_word boolean, key long")
             .join(values, ["is_word", "key"]).select("block", "is_word", "key", "value"))
    return (placed.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_score_block, SCORES_SCHEMA)
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base_sum") - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"), "score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document of the folder under a model of six sevenths of them."""
    return score_documents(read_table(spark, tables_dir, "documents"), is_held_out(7))
