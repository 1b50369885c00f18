"""Bitmaps of fixed size that sum up a column of any length for use in every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def marked_cells(rows: DataFrame, cell: Column, size: int) -> np.ndarray:
    """A bitmap of ``size`` bits with those set whose number, from 0, occurs as ``cell``.

    Spark builds it in pieces of 4 KB, so the driver gets ``size`` bits at most.
    """
    bits = np.zeros(size // 8, np.uint8)
    pieces = (rows.select((cell + 1).alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
    for piece, some in pieces.collect():
        at = (piece - 1) * len(some)
        bits[at:at + len(some)] = np.frombuffer(some, np.uint8)
    return bits


def are_marked(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell's bit is set."""
    return ((bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1).astype(bool)
