"""Text conversions agree with a plain-Python statement of the rules on generated strings."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cinescope.functions.convert import to_epoch_seconds, to_int32, to_rating

WS = " \t\n\r"
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def py_int(text, bits):
    if text is None or not INTEGER.fullmatch(text.strip(WS)):
        return None
    value = int(text.strip(WS))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def py_rating(text):
    if text is None or not DECIMAL.fullmatch(text.strip(WS)):
        return None
    return float(np.float32(float(text.strip(WS))))


pieces = st.sampled_from(["0", "1", "7", "9", "00", "12", "3000000000", "99999999999999999999", "+", "-", ".",
                          " ", "\t", "e", "E", "NaN", "Infinity", ",", "a", "f"])
texts = st.one_of(st.none(), st.lists(pieces, min_size=0, max_size=6).map("".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_conversions_match_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(to_int32("t").alias("i"), to_epoch_seconds("t").alias("l"), to_rating("t").alias("r")).collect()
    for text, row in zip(values, got):
        assert row.i == py_int(text, 32), text
        assert row.l == py_int(text, 64), text
        want = py_rating(text)
        assert (row.r is None and want is None) or row.r == want, text
