"""Raw lines are shuffled once, and not gathered in memory before that."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from retail_lifecycle.operators import approx, bundles, cleaning, quality, sales, segments
from retail_lifecycle.plans import jobs
from retail_lifecycle.sources.tables import read_invoice_lines
from retail_lifecycle.streaming.lines import stream_clean_lines


def _plan(df) -> list[str]:
    """Names of the physical steps, the last one first."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip(" +-:").split("(")[0].split(" ")[0] for line in text.splitlines()]


@pytest.fixture()
def raw(spark, data_root):
    return read_invoice_lines(spark, str(data_root / "sf0.001"))


def test_duplicate_line_report_shuffles_lines_once(raw):
    assert _plan(quality.duplicate_line_report(raw)).count("Exchange") == 1


def _gathered_first(df) -> bool:
    """Whether tasks that read lines keep them in a table before the shuffle."""
    steps = _plan(df)
    return "HashAggregate" in steps[len(steps) - steps[::-1].index("Exchange"):]


def test_data_quality_report_gathers_lines_after_the_shuffle(raw):
    assert not _gathered_first(quality.data_quality_report(raw))


def test_dedupe_lines_gathers_lines_after_the_shuffle(raw):
    assert not _gathered_first(cleaning.dedupe_lines(raw))


def test_load_file_audit_deals_lines_by_order(raw):
    plan = quality.load_file_audit(raw)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(invoice" in plan


def _segments(spark):
    return spark.createDataFrame([(1, "Lost")], "customer_id int, rfm_segment string")


def _dealt(df) -> bool:
    return "REPARTITION_BY_COL" in df._jdf.queryExecution().executedPlan().toString()


def test_segment_revenue_deals_lines_by_order(spark, raw):
    assert _dealt(segments.segment_monthly_revenue(cleaning.clean_lines(raw), _segments(spark)))


def test_top_products_deal_lines_by_order(spark, raw):
    assert _dealt(segments.top_products_by_segment(cleaning.clean_lines(raw), _segments(spark)))


def test_order_value_percentiles_deal_lines_by_order(spark, raw):
    assert _dealt(approx.approx_order_value_percentiles(sales.invoice_totals(cleaning.clean_lines(raw)), _segments(spark)))


@pytest.fixture()
def small_tasks(monkeypatch, raw):
    """Lets a task gather few lines, so that a small table needs more tasks than a shuffle has by itself."""
    monkeypatch.setattr(cleaning, "TASK_LINES", raw.count() // 20)


def test_large_tables_are_shared_among_more_tasks(raw, small_tasks):
    for df in (cleaning.dedupe_lines(raw), cleaning.clean_lines(raw), quality.load_file_audit(raw),
               quality.data_quality_report(raw), quality.duplicate_line_report(raw)):
        assert "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def many_partitions(spark):
    """More shuffle partitions than cores; adaptive execution merges them by size, so a task may get any number of lines."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "200")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("report", [quality.data_quality_report, cleaning.dedupe_lines])
def test_tasks_stay_small_with_many_partitions(raw, many_partitions, report, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_LINES", raw.count() // 150)
    assert "REPARTITION_BY_NUM" in report(raw)._jdf.queryExecution().executedPlan().toString()


def test_large_batches_of_a_stream_are_shared_among_more_tasks(spark, data_root, small_tasks, scratch_dir):
    stored = stream_clean_lines(spark, str(data_root / "sf0.001"), f"{scratch_dir}/lines", f"{scratch_dir}/checkpoint")
    files = stored.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct()
    assert files.count() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_order_sums_need_no_shuffle_of_their_own(raw):
    assert _plan(cleaning.order_sums(cleaning.clean_lines(raw))).count("Exchange") == 1


@pytest.mark.parametrize("job", [jobs.customer_profile_job, jobs.segment_monthly_revenue_job, jobs.approx_order_value_percentiles_job,
                                 jobs.monthly_segment_trend_job, jobs.customer_segment_history_job, jobs.segment_transition_rates_job])
def test_jobs_without_products_shuffle_lines_once(spark, data_root, job):
    """Lines are added up by order and written; what follows reads orders and doesn't deal lines again."""
    assert not _dealt(job(spark, str(data_root / "sf0.001")))


def test_month_end_scores_leave_customers_where_they_are(spark, data_root):
    """There is a row for each customer and month: none is sorted among all others, or put together again."""
    plan = jobs.monthly_segment_trend_job(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"partitioning\([^)]*customer_id", plan)


def test_transition_rates_shuffle_months_of_customers_once(spark, data_root):
    plan = jobs.segment_transition_rates_job(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"partitioning\([^)]*customer_id", plan)) == 1  # to find the month before


def test_recommendations_are_made_where_a_customers_products_are(spark, raw):
    lines = cleaning.clean_lines(raw)
    plan = bundles.recommend_products(lines, bundles.product_bundles(lines))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_products_and_segments_share_stored_lines(spark, data_root):
    assert not _dealt(jobs.top_products_by_segment_job(spark, str(data_root / "sf0.001")))
