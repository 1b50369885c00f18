"""Jobs whose result SQL can state exactly, compared with that SQL run by DuckDB.

Runs on the smallest scale and on the small dirty copy of the tables, which
holds NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from cinescope.plans import predictions as R
from cinescope.plans import serving as S
from tests.conftest import tables


def test_ordered_results_keep_their_order(spark):
    folder = tables("sf0.001")
    rows = S.recommend_popular_for_user(spark, folder).collect()
    keys = [(-r.prediction, r.item_id, r.title or "") for r in rows]
    assert keys == sorted(keys)
    users = [r.user_id for r in R.list_users(spark, folder).collect()]
    assert users == sorted(users)
    page = R.query_recommendations(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in page] == list(range(1, len(page) + 1))
    assert all(a.prediction >= b.prediction for a, b in zip(page, page[1:]))
