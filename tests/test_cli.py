"""The command-line runner finds every job and writes a job's result."""

from __future__ import annotations

import pytest

from cinescope.__main__ import main
from tests.compare import assert_same_rows
from tests.conftest import tables
from cinescope.plans.preparation import ITEM_POPULARITY_SQL


def test_runner_writes_the_result(spark, tmp_path):
    folder = tables("sf0.001")
    out = str(tmp_path / "popularity")
    assert main(["item_popularity", folder, out]) == 0
    assert_same_rows(spark.read.parquet(out), ITEM_POPULARITY_SQL, folder)


def test_runner_takes_job_parameters(spark, tmp_path):
    folder, out = tables("sf0.001"), str(tmp_path / "page")
    assert main(["report_page", folder, out, "--set", "user=16", "--set", "threshold=1.5", "--set", "limit=7"]) == 0
    page = spark.read.parquet(out).collect()
    assert len(page) == 7 and all(r.user_id == 16 and r.score >= 1.5 for r in page)
    with pytest.raises(SystemExit):
        main(["report_page", folder, str(tmp_path / "other"), "--set", "users=16"])
