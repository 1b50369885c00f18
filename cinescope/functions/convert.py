"""Strict conversions of raw rating text to typed values.

Raw files carry every column as text.  Conversions use ``try_cast``, so junk
becomes NULL instead of failing the job under ANSI mode.  Spark's integer
cast already reads exactly base-10 integer text (surrounding white space,
a sign and leading zeros allowed; ``12.0`` and overflow give NULL).  Its
floating-point cast is looser, so a rating must also consist only of digits,
a point, a sign and white space, which rules out ``NaN``, ``Infinity``,
exponents, hexadecimal and ``4.5f``.  All checks are native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1

# Characters a decimal rating may consist of: digits, point, sign and white space.
DECIMAL_CHARS = "0123456789.+- \t\n\r\f\x0b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int64(c) -> Column:
    """Base-10 integer text as BIGINT; anything else, or a value beyond 64 bits, is NULL."""
    return _col(c).try_cast("bigint")


def to_int32(c) -> Column:
    """Base-10 integer text fitting 32 signed bits as INT (leading zeros and sign allowed), else NULL."""
    return _col(c).try_cast("int")


def to_rating(c) -> Column:
    """Finite decimal text as FLOAT, else NULL (``NaN``, ``3,5``, ``4.5.1`` and numbers too large for a float give NULL)."""
    col = _col(c)
    value = col.try_cast("float")
    return F.when((F.translate(col, DECIMAL_CHARS, "") == "") & (F.abs(value) < float("inf")), value)


def to_epoch_seconds(c) -> Column:
    """Integer epoch-second text as BIGINT, else NULL (date text gives NULL)."""
    return to_int64(c)
