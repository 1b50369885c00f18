"""Score presentation: two-decimal rounding with ties to even, and one-point bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_BANDS = 5


def round_score(c) -> Column:
    """Nearest hundredth of a double score, exact halves to the even hundredth (3.125 -> 3.12)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.rint(col.cast("double") * 100.0) / 100.0


def score_band(c) -> Column:
    """Band b in 1..5 with b - 1 < score <= b; NULL for a score <= 0 or above 5."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when((col > 0) & (col <= N_BANDS), F.ceil(col).cast("int"))


def band_label(band) -> Column:
    """Label ``0-1`` ... ``4-5`` of a band, NULL for no band."""
    col = F.col(band) if isinstance(band, str) else band
    return F.when(col.isNotNull(), F.concat((col - 1).cast("string"), F.lit("-"), col.cast("string")))
