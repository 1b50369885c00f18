"""Repeated passages and near copies against comparisons of everything with everything."""

import random

import numpy as np
import pytest

from cinescope.llm import substring_dedup
from cinescope.llm.components import connected_components
from tests.llm.odd_rows import WORD, documents, folded, texts, words


def without_repeats(rows, window=20):
    seen, out = {}, []
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        own = WORD.findall(text or "")
        covered = [False] * len(own)
        for k in range(len(own) - window + 1):
            if seen.setdefault(tuple(own[k:k + window]), (doc_id, k)) != (doc_id, k):
                covered[k:k + window] = [True] * window
        out.append((doc_id, len(own), sum(covered), " ".join(w for w, c in zip(own, covered) if not c)))
    return out + [(None, len(WORD.findall(t or "")), 0, " ".join(WORD.findall(t or ""))) for i, t in rows if i is None]


@pytest.mark.parametrize("lot", [1_000_000, 10])
def test_repeats_are_cut_as_by_comparing_all_windows(spark, monkeypatch, lot):
    monkeypatch.setattr(substring_dedup, "LOT_WINDOWS", lot)
    rows = [*texts().items(), (11, texts()[11]), (None, texts()[1]), *((k, " ".join(words(9, 22))) for k in range(30, 50))]
    got = substring_dedup.remove_repeats(documents(spark, rows)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(without_repeats(rows), key=str)


def test_no_documents_have_no_repeats(spark):
    assert substring_dedup.remove_repeats(documents(spark, {})).collect() == []


def components(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        own = folded(text)
        sets[doc_id] = {tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    return sorted((i, len(s), root[i]) for i, s in sets.items())


def test_components_of_long_paths_and_stars(spark, tmp_path):
    pairs = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 30)] + [(5, 5), (1, 3), (3, 1)]
    links = spark.createDataFrame(random.Random(1).sample(pairs, len(pairs)), "a long, b long")
    got = dict(map(tuple, connected_components(links, str(tmp_path / "rounds")).collect()))
    assert got == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 30)} | {1: 1, 3: 1}
