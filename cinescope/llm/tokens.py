"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence
from tokenizers.pre_tokenizers import CharDelimiterSplit

from cinescope.llm.texts import FOLDED, located_words, utf8_column

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
# Beyond this number an encoder forgets the words that it has not met for longest; it needs some 50 bytes for each.
MAX_WORDS = 1_000_000
# New words are encoded about so many at a time, as each takes some 500 bytes meanwhile.
ENCODED_AT_ONCE = 1 << 15
# The pieces of words of ASCII characters and Latin, Greek and Cyrillic letters: letters, single digits and signs.
# Apostrophes can join letters to them, and some letters change when they are composed or lower-cased; such words are left out.
_LETTERS = "a-zÀ-ÖØ-öø-įı-ɏά-ώЀ-ҁҊ-ԓ"
_SIGNS = "!-&(-/:-@[-`{-~"
_PIECES, _UNUSUAL = re.compile(f"[{_LETTERS}]+|[0-9]|[{_SIGNS}]+"), re.compile(f"[^ 0-9{_LETTERS}{_SIGNS}]+")
_WORD_END = "</w>"


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on; a space stays."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    letters = [chr(byte if byte in printable else next(others)) for byte in range(256)]
    letters[32] = " "
    return "".join(letters)


def _words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The lower-cased word in each of these ranges of bytes, which may hold white space after it."""
    sizes = ends - starts + 1
    closes = np.cumsum(sizes)
    found = data[np.minimum(np.repeat(starts - closes + sizes, sizes) + np.arange(sizes.sum()), len(data) - 1)]
    found[closes - 1] = 32
    return b" ".join(found.tobytes().lower().split()).decode().split(" ")


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that lower-cases and never joins text across white space.

    The ids of a text are then those of its words in a row, so words are encoded once and
    looked up from then on, by a 64-bit hash in sorted arrays.  New words go to the tokenizer's
    model in pieces, unusual ones through all of its steps.  A text holding the opening of a special
    token, which is matched before lower-casing, goes to the tokenizer whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = Tokenizer(self.tokenizer.model)  # the same one in memory, without the other steps
        self.model.normalizer, self.model.pre_tokenizer = Sequence([]), CharDelimiterSplit(" ")
        self.letters = _byte_letters()
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith(_WORD_END)]] = True
        self.hashes, self.ids, self.turn = np.zeros(0, np.uint64), np.zeros(0, "<u4"), 0
        # For each known word, where its ids start, how many there are, and the turn that met it last.
        self.words = np.zeros((3, 0), np.int64)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        return self.encode_hashed(texts)[0]

    def encode_hashed(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The ids as by ``encode``, and the hashes and bounds of the texts' folded words as by ``word_hashes``."""
        data, offsets = utf8_column(texts)
        hashes, bounds, places = located_words(data, offsets, FOLDED)
        word, distinct = pd.factorize(hashes)
        self.turn += 1
        at, known = self._find(distinct)
        self.words[2, at[known]] = self.turn
        if not known.all():
            first = np.flatnonzero(np.diff(np.maximum.accumulate(word), prepend=-1))[~known]
            self._learn(distinct[~known], _words(data, places[first], np.append(places, len(data))[first + 1]))
            at, _ = self._find(distinct)
        starts, sizes = self.words[:2, at][:, word]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[bounds]).tolist()
        out = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for k in np.flatnonzero(pc.fill_null(pc.match_substring(texts, "<|"), False).to_numpy(zero_copy_only=False)).tolist():
            out[k] = np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
        return out, hashes, bounds

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's place among the known ones, and whether it is there."""
        at = np.searchsorted(self.hashes, hashes)
        return at, np.append(self.hashes, ~np.uint64(0))[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) > MAX_WORDS:
            self._forget()
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        is_plain = np.ones(len(words), bool)
        is_plain[np.searchsorted(ends, [found.start() for found in _UNUSUAL.finditer(" ".join(words))], side="right")] = False
        plain, other = np.flatnonzero(is_plain), np.flatnonzero(~is_plain)
        parts = np.array_split(plain, len(plain) // ENCODED_AT_ONCE + 1)
        ids, sizes = zip(*(self._plain_ids([words[k] for k in part.tolist()]) for part in parts), self._other_ids([words[k] for k in other.tolist()]))
        sizes, hashes = np.concatenate(sizes), hashes[np.concatenate([plain, other])]
        new = np.stack([len(self.ids) + np.cumsum(sizes) - sizes, sizes, np.full(len(sizes), self.turn)])
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.ids = np.concatenate([self.ids, *ids])
        self.hashes, self.words = np.insert(self.hashes, at, hashes[order]), np.insert(self.words, at, new[:, order], axis=1)

    def _forget(self) -> None:
        """Drop the half of the words met longest ago, but none of this turn."""
        met = self.words[2]
        kept = (met > np.median(met)) | (met == self.turn)
        starts, sizes = self.words[:2, kept]
        ends = np.cumsum(sizes)
        self.ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]
        self.hashes, self.words = self.hashes[kept], np.stack([ends - sizes, sizes, met[kept]])

    def _plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and how many each has."""
        pieces = _PIECES.findall(" ".join(words))
        spelt = " ".join(pieces).lower().encode().decode("latin-1").translate(self.letters)
        ids = np.array(self.model.encode_batch_fast([spelt], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(0, np.flatnonzero(self.is_end[ids]) + 1)
        # The pieces fill the words, so each word ends where one of its pieces does.
        piece_ends, word_ends = (np.cumsum([0, *map(len, some)]) for some in (pieces, words))
        return ids, np.diff(ends[np.searchsorted(piece_ends, word_ends)])

    def _other_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        return np.array(encoded.ids, "<u4"), np.diff(np.searchsorted(np.array([start for start, _ in encoded.offsets], np.int64), starts))


@cache
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a vocabulary file, which keeps its words from task to task."""
    return WordEncoder(path)
