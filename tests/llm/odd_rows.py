"""Small made-up tables with the rows that real ones hold rarely."""

from __future__ import annotations

import random
import re

WORD = re.compile("[^\x20\x09-\x0D]+")

# The columns after text carry names that the operators use themselves.
DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, kept string, n_words int, score string, "
             "component_id long, block string, held_out string, is_word string, start string, signature string")


def words(seed: int, count: int) -> list[str]:
    """Invented words, the same for the same seed."""
    some = random.Random(seed)
    return ["".join(some.choice(("ka", "lo", "mi", "tus", "er", "an")) for _ in range(some.randint(1, 4))) for _ in range(count)]


def texts() -> dict[int, str | None]:
    """Texts by document id: null, blank, short and very long ones, copies, near copies and shared passages."""
    plain, passage = words(1, 120), words(2, 45)
    near = [*plain]
    near[60] = "changed"
    return {
        1: " ".join(plain), 2: " ".join(plain), 3: " ".join(near), 4: " ".join(plain).upper(),
        5: None, 6: "", 7: " \t\n ", 8: "One", 9: "one two", 10: "one\ttwo three.",
        11: " ".join([*words(3, 30), *passage, *words(4, 30)]), 12: " ".join([*words(5, 10), *passage]),
        13: " ".join(["same"] * 60), 14: " ".join(words(6, 30_000)), 15: "Ünïcode œuvre — 日本語 ½ ıİ <|endoftext|> é", 16: "12 34 -- !!",
        17: " ".join([*words(7, 25), *words(7, 25)]), 18: "x" * 70_000,
    }


def documents(spark, rows: dict[int, str | None] | list[tuple]):
    pairs = rows.items() if isinstance(rows, dict) else rows
    return spark.createDataFrame([(i, t, None if i is None or i % 3 else "en", *[None] * 11) for i, t in pairs], DOCUMENTS)


def folded(text: str | None) -> list[str]:
    """Words at ASCII white space, with A-Z in lower case."""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
