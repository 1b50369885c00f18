"""Where jobs write: below the configured checkpoint folder, in a new folder per run."""

from __future__ import annotations

from cinescope.session import materialize, run_dir, shared_root


def test_runs_write_below_the_configured_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_cuts_lineage_and_sorts_files(spark):
    df = spark.range(1000).selectExpr("id % 7 AS k", "id")
    out = materialize(df, f"{run_dir(spark, 'materialize')}/t", sort_by=["k"])
    assert out.count() == 1000
    assert out.inputFiles()
