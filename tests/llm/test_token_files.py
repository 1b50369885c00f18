"""Token files and packing against the tokenizer run on whole texts."""

import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinescope.llm import tokens
from cinescope.llm.packing import B, K1, STEPS, Bm25Index, WordSpread, pack_documents, word_cells
from cinescope.llm.token_files import pack_block, read_token_files, unpack_block, write_token_files
from cinescope.llm.texts import FOLDED, word_hashes
from cinescope.llm.tokens import END_ID, WordEncoder, default_vocabulary
from tests.llm.odd_rows import documents, texts, words

TOKENIZER = Tokenizer.from_file(default_vocabulary())
ENCODER = WordEncoder(default_vocabulary())


def whole(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="aB É.,'s\n\u0301\xa0日1½-<|>İΣσж_{\x1c", max_size=20), max_size=4))
def test_words_encode_like_the_whole_text(some):
    assert [np.frombuffer(ids, "<u4").tolist() for ids in ENCODER.encode(pa.array(some, pa.string()))] == [*map(whole, some)]


def test_new_words_are_taken_apart_in_one_step(monkeypatch):
    taken, pattern = [], tokens._PIECES
    monkeypatch.setattr(tokens, "_PIECES", SimpleNamespace(findall=lambda text: taken.append(text) or pattern.findall(text)))
    WordEncoder(default_vocabulary()).encode(pa.array([" ".join(words(1, 500))]))
    assert len(taken) == 1


def test_an_encoder_forgets_words_but_stays_right(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_WORDS", 100)
    encoder = WordEncoder(default_vocabulary())
    for k in range(30):
        some = [" ".join(words(k % 7, 60)), None, "", f"Word{k}. l'été {k}", " ".join(words(k, 10))]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(some))] == [*map(whole, some)]
    assert len(encoder.hashes) < 300


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9), min_size=1, max_size=300))
def test_blocks_round_trip(values):
    assert unpack_block(pack_block(np.array(values, "<u4"))).tolist() == values


def test_files_hold_all_documents_in_order(spark, tmp_path):
    rows = [*texts().items(), (1, "again"), (None, "no id")]
    write_token_files(documents(spark, rows), str(tmp_path / "files"), default_vocabulary())
    got = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*whole(text), END_ID]
        expected.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [(r.doc_id, r.start, bytes(r.ids)) for r in got] == expected


def test_no_documents_give_empty_files(spark, tmp_path):
    write_token_files(documents(spark, {}), str(tmp_path / "files"), default_vocabulary())
    assert read_token_files(spark, str(tmp_path / "files")).collect() == []


@pytest.mark.parametrize("window", [64, 4096])
def test_packing_places_every_token_once_without_padding(spark, window):
    rows = [*texts().items(), (1, texts()[1])]
    pieces = pack_documents(documents(spark, rows), default_vocabulary(), window=window).collect()
    by_document, by_sequence = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.start, p.sequence_id)):
        by_document.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for doc_id, text in texts().items():
        ids = np.array([*whole(text), END_ID], "<u4").tobytes()
        if doc_id != 1:
            assert b"".join(bytes(p.ids) for p in by_document[doc_id]) == ids
        assert {p.doc_tokens for p in by_document[doc_id]} == {len(ids) // 4}
    total = sum(len(whole(t)) + 1 for _, t in rows)
    assert sum(len(p.ids) for p in pieces) == 4 * total
    for sequence in by_sequence.values():
        at = 0
        for piece in sorted(sequence, key=lambda p: p.offset):
            assert piece.offset == at
            at += len(piece.ids) // 4
        assert at == window or at < window and at.bit_count() == 1


def test_packing_puts_similar_documents_together(spark):
    rows = {k: " ".join([*(["fish", "boat", "net"] if k % 2 else ["cloud", "rain", "wind"]), *(f"w{k}x{n}" for n in range(3))]) for k in range(12)}
    rows |= {k: f"other{k} text{k}" for k in range(12, 30)}
    pieces = pack_documents(documents(spark, rows).coalesce(1), default_vocabulary(), window=64).orderBy("sequence_id", "offset").collect()
    order = [p.doc_id for p in pieces if p.start == 0 and p.doc_id < 12]
    assert sum(a % 2 == b % 2 for a, b in zip(order, order[1:])) >= 8


def test_packing_joins_similar_documents_of_different_partitions(spark):
    rows = {k: " ".join(["the", "same", "start", *(f"rare{k % 20}x{n}" for n in range(9)), f"own{k}"]) for k in range(40)}
    pieces = pack_documents(documents(spark, rows).repartition(8), default_vocabulary()).collect()
    order = list(dict.fromkeys(p.doc_id for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))))
    assert len(order) == 40 and all(abs(order.index(k) - order.index(k + 20)) == 1 for k in range(20))


def test_neighbours_come_in_the_order_of_their_plain_bm25_score():
    random = np.random.default_rng(5)
    words = [[f"w{n}" for n in random.zipf(1.3, size) if n < 500] for size in random.integers(0, 60, 80)]
    spread_over = Counter(word for text in words for word in set(text))
    keys = list(spread_over)
    spread = WordSpread(len(words), word_cells(word_hashes(pa.array(keys), FOLDED)[0]), np.array([spread_over[k] for k in keys]))
    index = Bm25Index(*word_hashes(pa.array([" ".join(text) for text in words]), FOLDED), spread)
    mean = sum(map(len, words)) / len(words)
    used = random.random(len(words)) < 0.3

    def score(seed: int, other: int) -> float:
        total = 0.0
        for word in set(words[seed]) & set(words[other]):
            found_in, n = 2 ** (round(STEPS * math.log2(spread_over[word])) / STEPS), words[other].count(word)
            idf = math.log((len(words) - found_in + 0.5) / (found_in + 0.5))
            if idf > 0 and spread_over[word] > 1:
                total += idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words[other]) / mean))
        return total

    for dropped in (np.zeros(len(words), bool), used):
        index.drop(dropped)
        for seed in range(len(words)):
            scores = [0 if dropped[k] else score(seed, k) for k in range(len(words))]
            got = index.neighbours(seed).tolist()
            assert set(got) == {k for k, s in enumerate(scores) if s > 0}
            assert [scores[k] for k in got] == pytest.approx(sorted((s for s in scores if s > 0), reverse=True))


def test_packing_nothing(spark):
    assert pack_documents(documents(spark, {}), default_vocabulary()).collect() == []
