"""Benchmark passages against a search of every window in every text."""

import hashlib
import re

import pytest

from cinescope.llm import decontamination
from tests.llm.odd_rows import documents, texts, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(rows, items):
    windows = {}
    for item_id, text in items:
        item = split(text)
        for k in range(max(1, len(item) - 12) if item else 0):
            windows.setdefault(tuple(item[k:k + 13]), set()).add(item_id)
    out = []
    for doc_id, text in rows:
        own, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        listed = ",".join(sorted(str(i) for i in found if i is not None))
        out.append((doc_id, len(own), len(hit), len(found - {None}), hashlib.sha256(listed.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(own)))
    return out


@pytest.mark.parametrize("automaton_bytes", [4 << 20, 100])
def test_matches_a_search_of_every_window(spark, monkeypatch, automaton_bytes):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    passage = " ".join(words(2, 45))
    items = [(1, passage.upper()), (2, passage.replace(" ", ", ")), (10, "One two"), (3, None), (4, ""), (5, "--"), (None, "same " * 5), (10, "One two")]
    rows = [*texts().items(), (11, texts()[11]), (None, "one-two"), (20, " ".join(words(2, 45)[:12]))]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id int, text string, doc_id string")
    got = decontamination.contamination(documents(spark, rows), benchmark).collect()
    assert sorted(map(tuple, got), key=str) == sorted(searched(rows, items), key=str)


def test_empty_tables(spark):
    some, none = documents(spark, {1: "one two"}), documents(spark, {})
    items = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r)[:4] for r in decontamination.contamination(some, items).collect()] == [(1, 2, 0, 0)]
    assert decontamination.contamination(none, items).collect() == []
