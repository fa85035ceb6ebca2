"""A stopped refresh goes on where it stopped; a finished one, or new lines, start afresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from retail_lifecycle.plans.pipeline import StageRun, refresh_all_stages, unfinished_run_key
from retail_lifecycle.sources.stages import StageStore
from retail_lifecycle.sources.tables import read_invoice_lines


def _versions(store: StageStore) -> dict[str, int]:
    return {r["table"]: r["count"] for r in store._log().groupBy("table").count().collect()}


def test_refresh_resumes_only_unfinished_runs(spark, data_root, scratch_dir):
    raw = read_invoice_lines(spark, str(data_root / "sf0.001"))

    def store():
        # A new object each time, as after a restart.
        return StageStore(spark, f"{scratch_dir}/stages", "refresh_test")

    StageRun(store(), raw, unfinished_run_key(store(), raw, "daily")).rfm()  # stopped after two stages
    first = refresh_all_stages(store(), raw, unfinished_run_key(store(), raw, "daily")).collect()
    assert _versions(store())["clean_lines"] == _versions(store())["segment_summary"] == 1

    again = refresh_all_stages(store(), raw, unfinished_run_key(store(), raw, "daily")).collect()
    assert again == first
    assert _versions(store())["clean_lines"] == _versions(store())["segment_summary"] == 2

    key = unfinished_run_key(store(), raw, "daily")
    assert key != unfinished_run_key(store(), raw.where(F.col("price") > 1), "daily")
