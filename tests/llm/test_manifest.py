"""Merkle proofs against a tree that is built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cinescope.llm import manifest

COLUMNS = "doc_id long, lang string, text string, place int, tree string, digest string, subroot int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def grown(nodes):
    """The root of a list of digests and each one's siblings on the way to it."""
    proofs, at = [[] for _ in nodes], [*range(len(nodes))]
    while len(nodes) > 1:
        for k, place in enumerate(at):
            pair = nodes[place // 2 * 2:place // 2 * 2 + 2]
            proofs[k] += [pair[1 - place % 2]] if len(pair) == 2 else []
            at[k] = place // 2
        nodes = [digest("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected(rows):
    parts = {}
    for doc_id, lang, text in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)))
        parts.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf, doc_id))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {name: grown([row[2] for row in sorted(parts[name], key=lambda r: r[:3])]) for name in names}
    root, above = grown([trees[name][0] for name in names])
    return sorted(((row[3], row[2], trees[name][0], root, digest("".join(proof + up)))
                   for name, up in zip(names, above) for row, proof in zip(sorted(parts[name], key=lambda r: r[:3]), trees[name][1])), key=str)


@pytest.mark.parametrize("block_rows, languages", [(700, ["en"]), (37, ["en", None, "", "de", "é", "zh", "null"]), (2, ["en"]), (1, ["fr", "en"])])
def test_proofs_are_those_of_a_tree_built_by_levels(spark, block_rows, languages):
    rows = [(7 * k % 1009, lang, f"text {k} {lang}" if k % 5 else None) for j, lang in enumerate(languages) for k in range(block_rows + j)]
    rows += [(3, "en", "twice"), (3, "en", "twice"), (None, "en", ""), (4, "it", "a" * 100_000)] if block_rows > 2 else []
    table = spark.createDataFrame([(*row, 1, "x", "y", 2) for row in rows], COLUMNS)
    leaves = table.select("doc_id", "lang", manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"))
    proved = manifest.with_proofs(leaves, "lang", ["doc_id"])
    got = proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("siblings"))).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)
    folds = proved.select((manifest.folded_root(F.col("leaf"), F.col("siblings")) == F.col("root")).alias("same"),
                          (manifest.folded_root(F.sha2("leaf", 256), F.col("siblings")) == F.col("root")).alias("changed"))
    assert {tuple(row) for row in folds.collect()} == {(True, False)}


def test_no_rows_have_no_proofs(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.with_proofs(none, "lang", ["doc_id"]).collect() == []
