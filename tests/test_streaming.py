"""Streaming jobs give the batch answer whatever the batch sizes and restarts.

The raw lines are split into several files in load order; each stream first
runs over the files present (one file per micro-batch), then more files land
and the stream is restarted from its checkpoint.
"""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from retail_lifecycle.sources.stages import StageStore
from retail_lifecycle.plans import jobs
from retail_lifecycle.sources.tables import read_invoice_lines
from retail_lifecycle.streaming import arrivals, lines
from tests.compare import as_bag, diff
from tests.test_reports import REPORTS, Shop

PARTS = 4


def _land(folder: str, table, start: int, stop: int) -> None:
    """Write parts start..stop-1 of the table (ordered by load time) as separate files."""
    n = table.num_rows
    for i in range(start, stop):
        part = table.slice(i * n // PARTS, (i + 1) * n // PARTS - i * n // PARTS)
        path = os.path.join(folder, f"invoice_lines_{i:03d}.parquet")
        pq.write_table(part, path)
        stamp = 1_700_000_000 + i * 60
        os.utime(path, (stamp, stamp))
        time.sleep(0.01)


@pytest.fixture(scope="module")
def ordered_lines(data_root):
    table = pq.read_table(str(data_root / "sf0.001" / "invoice_lines.parquet"))
    return table.take(pc.sort_indices(table, sort_keys=[("loaded_at", "ascending")]))


def _run_in_two_goes(spark, scratch_dir, ordered_lines, run):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land(landing, ordered_lines, 0, PARTS // 2)
    run(landing, max_files=1)
    _land(landing, ordered_lines, PARTS // 2, PARTS)
    return run(landing, max_files=1)


def _check(result, data_root, name):
    got, folder = result.collect(), str(data_root / "sf0.001")
    if name in REPORTS:
        expected = [tuple(r) for r in REPORTS[name](Shop(result.sparkSession, folder))]
    else:
        batch = getattr(jobs, f"{name.removeprefix('stream_')}_job")(result.sparkSession, folder)
        assert result.columns == batch.columns
        expected = batch.collect()
    assert as_bag(got) == as_bag(expected), diff(got, expected)


def test_stream_clean_lines(spark, scratch_dir, ordered_lines, data_root):
    def run(folder, max_files):
        return lines.stream_clean_lines(spark, folder, f"{scratch_dir}/sink", f"{scratch_dir}/ck", max_files)
    _check(_run_in_two_goes(spark, scratch_dir, ordered_lines, run), data_root, "stream_clean_lines")


def test_stream_daily_revenue(spark, scratch_dir, ordered_lines, data_root):
    store = StageStore(spark, f"{scratch_dir}/tables", "stream_tests")

    def run(folder, max_files):
        return lines.stream_daily_revenue(spark, folder, store, "daily", f"{scratch_dir}/ck", max_files)
    _check(_run_in_two_goes(spark, scratch_dir, ordered_lines, run), data_root, "stream_daily_revenue")


def test_stream_first_purchases(spark, scratch_dir, ordered_lines, data_root):
    store = StageStore(spark, f"{scratch_dir}/tables", "stream_tests")

    def run(folder, max_files):
        return lines.stream_first_purchases(spark, folder, store, "firsts", f"{scratch_dir}/ck", max_files)
    _check(_run_in_two_goes(spark, scratch_dir, ordered_lines, run), data_root, "stream_first_purchases")


def test_stream_customer_metrics(spark, scratch_dir, ordered_lines, data_root):
    store = StageStore(spark, f"{scratch_dir}/tables", "stream_tests")

    def run(folder, max_files):
        return lines.stream_customer_metrics(spark, folder, store, "metrics", f"{scratch_dir}/ck", max_files)
    _check(_run_in_two_goes(spark, scratch_dir, ordered_lines, run), data_root, "stream_customer_metrics")


def test_stream_hourly_country_revenue(spark, scratch_dir, ordered_lines, data_root):
    def run(folder, max_files):
        return arrivals.stream_hourly_country_revenue(spark, folder, f"{scratch_dir}/home", max_files)
    _check(_run_in_two_goes(spark, scratch_dir, ordered_lines, run), data_root, "stream_hourly_country_revenue")


def test_stream_shopping_sessions(spark, scratch_dir, ordered_lines, data_root):
    def run(folder, max_files):
        return arrivals.stream_shopping_sessions(spark, folder, f"{scratch_dir}/home", max_files)
    _check(_run_in_two_goes(spark, scratch_dir, ordered_lines, run), data_root, "stream_shopping_sessions")


def test_replayed_batch_after_stop_between_commits(spark, scratch_dir, ordered_lines, data_root):
    """A stop after the table commit but before the stream's own commit replays the batch."""
    store = StageStore(spark, f"{scratch_dir}/tables", "stream_tests")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land(landing, ordered_lines, 0, PARTS)
    checkpoint = f"{scratch_dir}/ck"
    first = lines.stream_customer_metrics(spark, landing, store, "metrics", checkpoint)
    want = sorted(first.collect())
    # Forget the streams' last commits, as if the job stopped right after writing its tables.
    for query in ("totals", "invoices"):
        commits = os.path.join(checkpoint, query, "commits")
        for name in os.listdir(commits):
            os.remove(os.path.join(commits, name))
    again = lines.stream_customer_metrics(spark, landing, StageStore(spark, f"{scratch_dir}/tables", "stream_tests"),
                                          "metrics", checkpoint)
    assert sorted(again.collect()) == want


def test_upsert_sink_keeps_newest_row_per_key_across_snapshots(spark, scratch_dir):
    sink = lines.UpsertSink(StageStore(spark, f"{scratch_dir}/tables", "stream_tests"), "t", ["k"], "test",
                            compact_every=2)
    expected = {}
    for batch_id in range(7):
        rows = [(k, batch_id * 10 + k) for k in range(batch_id % 3, 6, 2)]
        for k, v in rows:
            expected[k] = v
        sink(spark.createDataFrame(rows, "k int, v int"), batch_id)
    got = {r.k: r.v for r in sink.result("k int, v int").collect()}
    assert got == expected
    # A replayed batch (same rows again) leaves the table as it was.
    sink(spark.createDataFrame([(k, 60 + k) for k in range(0, 6, 2)], "k int, v int"), 6)
    assert {r.k: r.v for r in sink.result("k int, v int").collect()} == expected


def _no_state_in_memory(checkpoint):
    """Seen rows are tables on disk: no stream keeps a state store, which lives in the executors' memory."""
    return not [name for folder, names, _ in os.walk(checkpoint) for name in names if name == "state"]


def test_customer_metrics_stream_keeps_no_state_store(spark, scratch_dir, ordered_lines):
    os.makedirs(f"{scratch_dir}/landing")
    _land(f"{scratch_dir}/landing", ordered_lines, 0, 1)
    lines.stream_customer_metrics(spark, f"{scratch_dir}/landing", StageStore(spark, f"{scratch_dir}/tables"), "m", f"{scratch_dir}/ck")
    assert _no_state_in_memory(f"{scratch_dir}/ck")


def test_daily_revenue_stream_keeps_no_state_store(spark, scratch_dir, ordered_lines):
    os.makedirs(f"{scratch_dir}/landing")
    _land(f"{scratch_dir}/landing", ordered_lines, 0, 1)
    lines.stream_daily_revenue(spark, f"{scratch_dir}/landing", StageStore(spark, f"{scratch_dir}/tables"), "d", f"{scratch_dir}/ck")
    assert _no_state_in_memory(f"{scratch_dir}/ck")


def test_clean_lines_stream_keeps_no_state_store(spark, scratch_dir, ordered_lines):
    os.makedirs(f"{scratch_dir}/landing")
    _land(f"{scratch_dir}/landing", ordered_lines, 0, 1)
    lines.stream_clean_lines(spark, f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ck")
    assert _no_state_in_memory(f"{scratch_dir}/ck")


def _times_read(spark, data_root, body):
    """How often a batch body reads its batch."""
    read, batch = spark.sparkContext.accumulator(0), spark.read.parquet(str(data_root / "sf0.001" / "invoice_lines.parquet"))

    def count(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows
    body(batch.mapInArrow(count, batch.schema), 0)
    return read.value / batch.count()


def test_hourly_revenue_collapses_a_batch_once(spark, scratch_dir, data_root):
    body = arrivals.HourlyCountryRevenue(arrivals.BatchTables(spark, scratch_dir))
    assert _times_read(spark, data_root, body) <= 3  # arrival times, the spread of dates, the lines


def test_shopping_sessions_collapse_a_batch_once(spark, scratch_dir, data_root):
    body = arrivals.ShoppingSessions(arrivals.BatchTables(spark, scratch_dir))
    assert _times_read(spark, data_root, body) <= 2  # the spread of dates, the lines


def test_late_lines_are_judged_once(spark, data_root, scratch_dir):
    """Revenue and the count of late lines are made of stored hours, not each of lines that meet all loads again."""
    plans = {}

    class Watched(arrivals.BatchTables):
        def put(self, df, table, batch_id, partition_by=()):
            plans[table] = df._jdf.queryExecution().executedPlan().toString()
            super().put(df, table, batch_id, partition_by)

    body = arrivals.HourlyCountryRevenue(Watched(spark, scratch_dir))
    body(read_invoice_lines(spark, str(data_root / "sf0.001")), 0)
    assert "Join" not in plans["deltas"] + plans["late"]
