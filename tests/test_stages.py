"""Stage store round trips, replacement, descriptions and resumable runs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from retail_lifecycle.plans.pipeline import STAGE_ORDER, StageRun
from retail_lifecycle.sources.stages import StageStore, materialize_stage, read_stage
from retail_lifecycle.sources.tables import read_invoice_lines


def test_round_trip_replaces_whole_and_records_description(spark, scratch_dir):
    store = StageStore(spark, f"{scratch_dir}/stages", "stage_tests")
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    stored = materialize_stage(store, df, "t", "first version", ["k"])
    assert sorted(stored.collect()) == sorted(df.collect())
    materialize_stage(store, df.where("k > 1"), "t", "second version", ["k"])
    assert spark.table("stage_tests.t").count() == 2
    assert store.describe("t") == "second version"
    assert spark.catalog.getTable("stage_tests.t").description == "second version"
    ordered = read_stage(store, "t", [F.col("k").desc()])
    assert [r.k for r in ordered.collect()] == [3, 2]


def test_failed_write_keeps_previous_version(spark, scratch_dir):
    store = StageStore(spark, f"{scratch_dir}/stages", "stage_tests")
    materialize_stage(store, spark.createDataFrame([(1,)], "k int"), "u", "good")
    bad = spark.createDataFrame([(0,)], "k int").select((F.lit(1) / F.col("k")).cast("int").alias("k"))
    with pytest.raises(Exception):
        materialize_stage(store, bad, "u", "broken")
    assert [r.k for r in read_stage(store, "u").collect()] == [1]


def test_rerun_with_same_key_skips_finished_stages(spark, scratch_dir, data_root):
    store = StageStore(spark, f"{scratch_dir}/stages", "stage_tests")
    raw = read_invoice_lines(spark, str(data_root / "sf0.001"))
    first = StageRun(store, raw, run_key="batch-1")
    first.clean()
    first.rfm()
    committed = store.entries("clean_lines").count()
    summary = StageRun(store, raw, run_key="batch-1").summary().collect()
    assert store.entries("clean_lines").count() == committed  # not rebuilt
    for name in STAGE_ORDER:
        assert store.is_done(name, "batch-1")
    assert len(summary) == 9


def test_jobs_can_commit_at_the_same_time(spark, scratch_dir):
    root = f"{scratch_dir}/stages"

    def commit(i):
        StageStore(spark, root, "stage_tests")._record(f"t{i}", f"v{i}", f"{root}/t{i}/v{i}", "test", None)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(commit, range(40)))
    assert StageStore(spark, root, "stage_tests")._log().count() == 40
