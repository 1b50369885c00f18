"""Language identification with high-dimensional random vectors.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound into
one vector by multiplying theirs, each rotated by its place, and a text is the sum
(bundle) of these.  A language's prototype is the sum of its texts' unit vectors, and
a text is given the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm.texts import slices
from cinescope.sources.tables import read_table

DIMENSIONS = 1024
UNDETERMINED = "und"
# Texts are counted in pieces of at most this many characters, as many at a time as have that many in all, but no
# more than COUNTED_AT_ONCE; so many kinds of letter runs are bound at a time.
PIECE_CHARS = 1 << 18
COUNTED_AT_ONCE = 512
BOUND_AT_ONCE = 4096

_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """Each code point itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else _SPACE for c in range(0x110000)], np.uint32)


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """The random vector of each code point, the same wherever it is made."""
    return np.stack([np.random.default_rng(c).integers(0, 2, dimensions) * 2 - 1 for c in letters.tolist()]).astype(np.float32)


def bound_vectors(runs: np.ndarray, dimensions: int) -> np.ndarray:
    """Vectors of three-letter runs given as packed code points."""
    places = np.stack([runs >> np.uint64(42), (runs >> np.uint64(21)) & np.uint64(0x1FFFFF), runs & np.uint64(0x1FFFFF)])
    letters, at = np.unique(places, return_inverse=True)
    vectors, at = letter_vectors(letters, dimensions), at.reshape(places.shape)
    return vectors[at[0]] * np.roll(vectors, 1, axis=1)[at[1]] * np.roll(vectors, 2, axis=1)[at[2]]


def _count_runs(texts: list[str], rows: list[int], vectors: np.ndarray) -> None:
    """Add the bundled vector of each text to its row."""
    codes = _letters()[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)].astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    single = np.ones(len(codes), bool)
    single[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE) | (owner[1:] != owner[:-1])
    codes, owner = codes[single], owner[single]
    runs = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    within = owner[:-2] == owner[2:]
    kinds, runs = pd.factorize(runs[within])[0], pd.unique(runs[within])
    owner = owner[:-2][within]
    for start in range(0, len(runs), BOUND_AT_ONCE):
        some = runs[start:start + BOUND_AT_ONCE]
        here = (kinds >= start) & (kinds < start + len(some)) if len(runs) > BOUND_AT_ONCE else slice(None)
        counts = np.bincount(owner[here] * len(some) + kinds[here] - start, minlength=len(texts) * len(some))
        sums = counts.reshape(len(texts), len(some)).astype(np.float32) @ bound_vectors(some, vectors.shape[1])
        np.add.at(vectors, rows, sums)


def text_vectors(texts: list[str | None], dimensions: int) -> np.ndarray:
    """A unit vector for each text, all zero if it has fewer than three letters and spaces in a row."""
    vectors = np.zeros((len(texts), dimensions), np.float32)
    held: list[str] = []
    rows: list[int] = []
    size = 0
    for row, text in enumerate(texts):
        text = f" {(text or '').lower()} "
        for start in range(0, len(text), PIECE_CHARS):
            held.append(text[start:start + PIECE_CHARS])
            rows.append(row)
            size += len(held[-1])
            if size >= PIECE_CHARS or len(held) == COUNTED_AT_ONCE:
                _count_runs(held, rows, vectors)
                held, rows, size = [], [], 0
    if held:
        _count_runs(held, rows, vectors)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def language_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The unit prototype of every language in ``labelled`` (``lang``, ``text``); null labels teach nothing.

    Tasks send one sum per language and few megabytes of text, so what is shuffled
    depends on the languages, not on how many texts one of them has.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            vectors = text_vectors(batch["text"].to_pylist(), dimensions)
            langs = np.array(batch["lang"].to_pylist())
            names = np.unique(langs)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(names, dimensions), pa.string()), pa.array(np.tile(np.arange(dimensions), len(names)), pa.int32()),
                pa.array(np.concatenate([vectors[langs == n].sum(axis=0) for n in names]), pa.float64())], ["lang", "place", "value"])

    sums = (labelled.where("lang is not null").select("lang", "text").mapInArrow(bundle, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).getField("value").alias("vector")))
    found = {lang: np.array(vector, np.float32) for lang, vector in sums.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def predict_languages(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, at least 0) of every document, from its whole text.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts when
    there is no prototype.  Equal cosines go to the first language by name.  Repeated rows
    give repeated rows; other columns are ignored.
    """
    names = np.array([*prototypes, UNDETERMINED])
    known = np.stack([*prototypes.values()]).T if prototypes else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if known is not None:
                cosines = text_vectors(texts, len(known)) @ known
                lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
                best = np.where(lettered, cosines.argmax(axis=1), best)
                score = np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))


def is_held_out(parts: int) -> Column:
    """Whether a document is kept from training: one part in ``parts``, chosen by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def trained_predictions(documents: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled documents and predict the language of all."""
    prototypes = language_prototypes(documents.where(~is_held_out(4)))
    return predict_languages(documents, prototypes).select("doc_id", is_held_out(4).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document of the folder."""
    return trained_predictions(read_table(spark, tables_dir, "documents"))
