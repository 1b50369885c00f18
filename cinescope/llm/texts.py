"""Word hashing over whole Arrow string columns.

Texts are handled as UTF-8 bytes, where the ASCII white space and letters that
separate and fold words can never be part of another character.  Words are hashed
in numpy over the column's own buffer, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
# Words are hashed in pieces of about this many bytes; a longer single word is one piece.
HASH_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x94D049BB133111EB)


def _byte_values(separators: list[int], lower: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    values[separators] = 0
    return values


# The value of each byte within a word's hash; bytes of value 0 separate words.
EXACT = _byte_values(list(SPACES), lower=False)
FOLDED = _byte_values(list(SPACES), lower=True)
FOLDED_ALPHANUMERIC = _byte_values([b for b in range(128) if not chr(b).isalnum()], lower=True)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for k, base in enumerate((_BASE, inverse)):
            steps = np.full(max(size, HASH_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _STEP
    return hashes ^ (hashes >> np.uint64(31))


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's first byte, with the total last; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array, values: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of every text, and each text's first word, with the total last (see ``located_words``)."""
    return located_words(*utf8_column(column), values)[:2]


def located_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the bytes of a column (see ``utf8_column``): every word's 64-bit hash, each text's first word, with the total last, and every word's first byte.

    ``values`` says which bytes separate words and which count as equal: words are split at
    ASCII white space (``EXACT``), also with A-Z folded (``FOLDED``), or are folded runs of
    ASCII letters, digits and non-ASCII characters (``FOLDED_ALPHANUMERIC``).
    """
    inside = (values != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + HASH_BYTES)))
        end = starts[to] if to < len(starts) else len(data)
        power, inverse = _power_tables(int(end - starts[at]))
        local = starts[at:to] - starts[at]
        sums = np.add.reduceat(values[data[starts[at]:end]] * power[:end - starts[at]], local)
        out[at:to] = mixed(sums * inverse[local])
        at = to
    return out, bounds, starts


def window_hashes(words: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """A hash for every run of ``size`` consecutive values, one per start."""
    count = max(0, len(words) - size + 1)
    factor = mixed(np.array([seed], np.uint64)) | np.uint64(1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * factor + words[k:k + count]
    return mixed(out)


# The C library keeps the memory of freed arrays for later ones, unless it is asked to return it; not every C library can be.
_return_freed = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: 0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about ``max_bytes``; a longer single text is a run of its own.

    After each batch the memory of freed arrays, NumPy's and Arrow's, goes back to the system, as Python workers live on beside those of the next stage.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
        pa.default_memory_pool().release_unused()
        _return_freed(0)
