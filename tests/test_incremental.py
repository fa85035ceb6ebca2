"""Incremental merge and cohort upsert end where a full rebuild ends."""

from __future__ import annotations

from pyspark.sql import functions as F

from retail_lifecycle.operators.cleaning import clean_lines
from retail_lifecycle.operators.cohorts import customer_cohort
from retail_lifecycle.plans.incremental import clean_by_date, merge_new_lines, upsert_customer_cohort, write_clean_store
from retail_lifecycle.sources.stages import StageStore
from retail_lifecycle.sources.tables import read_invoice_lines
from tests.compare import as_bag


def test_merge_new_lines_equals_full_cleaning(spark, data_root, scratch_dir):
    raw = read_invoice_lines(spark, str(data_root / "odd"))
    cutoff = F.lit("2023-07-01 00:00:00").cast("timestamp_ntz")
    stored = f"{scratch_dir}/clean"
    write_clean_store(clean_lines(raw.where(F.col("loaded_at") < cutoff)), stored)
    batch = raw.where(F.col("loaded_at") >= cutoff)
    merged_df = merge_new_lines(spark, stored, batch)
    assert merged_df.columns == clean_lines(raw).columns
    merged = merged_df.collect()
    assert as_bag(merged) == as_bag(clean_lines(raw).collect())
    again = merge_new_lines(spark, stored, batch).collect()
    assert as_bag(again) == as_bag(merged)


def test_upsert_cohort_equals_full_cohort_and_resumes(spark, data_root, scratch_dir):
    raw = read_invoice_lines(spark, str(data_root / "sf0.001"))
    store = StageStore(spark, f"{scratch_dir}/stages", "upsert_tests")
    early = raw.where(F.col("loaded_at") < F.lit("2022-01-01 00:00:00").cast("timestamp_ntz"))
    upsert_customer_cohort(store, early, key="k")
    applied = store.entries("customer_cohort_current").count()
    final = upsert_customer_cohort(store, raw, key="k").collect()
    assert as_bag(final) == as_bag(customer_cohort(clean_lines(raw)).collect())
    months = raw.select(F.trunc(F.to_date("loaded_at"), "month")).distinct().count()
    # Each month has a version, and the last one before the stop was applied again.
    entries = store.entries("customer_cohort_current")
    assert (entries.select("run_key").distinct().count(), entries.count()) == (months, months + 1)
    assert applied < months


def test_merge_and_upsert_into_empty_stores(spark, data_root, scratch_dir):
    raw = read_invoice_lines(spark, str(data_root / "sf0.001"))
    write_clean_store(clean_lines(raw.limit(0)), f"{scratch_dir}/clean")
    assert merge_new_lines(spark, f"{scratch_dir}/clean", raw.limit(0)).count() == 0
    assert as_bag(merge_new_lines(spark, f"{scratch_dir}/clean", raw).collect()) == as_bag(clean_lines(raw).collect())
    cohorts = upsert_customer_cohort(StageStore(spark, f"{scratch_dir}/stages", "upsert_tests"), raw.limit(0), key="none")
    assert cohorts.columns == ["customer_id", "cohort_month"] and cohorts.count() == 0


def test_lines_dealt_by_date_are_stored_without_another_shuffle(spark, data_root, scratch_dir):
    raw = read_invoice_lines(spark, str(data_root / "sf0.01")).where(F.col("loaded_at") < F.lit("2023-07-01").cast("timestamp_ntz"))
    lines = clean_by_date(raw)
    assert lines._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    write_clean_store(lines, f"{scratch_dir}/clean", by_date=True)
    stored = spark.read.parquet(f"{scratch_dir}/clean")
    assert as_bag(stored.select(*lines.columns).collect()) == as_bag(clean_lines(raw).collect())
    files, months = stored.select(F.input_file_name()).distinct().count(), stored.select("invoice_month").distinct().count()
    assert files < months + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_merge_compares_lines_of_orders_on_both_sides(spark, scratch_dir):
    def lines(*rows):
        made = spark.createDataFrame(rows, "invoice string, stock_code string, customer_id int, day string")
        return made.selectExpr("invoice", "stock_code", "'MUG' AS description", "1 AS quantity", "CAST(day AS timestamp_ntz) AS invoice_date",
                               "CAST(2 AS decimal(12,2)) AS price", "customer_id", "'UK' AS country",
                               "'a.xlsx' AS source_file", "TIMESTAMP_NTZ'2023-01-01 00:00:00' AS loaded_at")
    old = lines(("1", "10", 7, "2022-05-01"), (None, "10", 7, None))
    batch = lines(("1", "10", 7, "2022-05-01"), ("1", "11", 7, "2022-05-01"), (None, "10", 7, None), (None, "12", 7, None), ("2", "10", 7, None))
    write_clean_store(clean_lines(old), f"{scratch_dir}/clean")
    merged = merge_new_lines(spark, f"{scratch_dir}/clean", batch).select("invoice", "stock_code").collect()
    assert as_bag(merged) == as_bag([("1", "10"), ("1", "11"), (None, "10"), (None, "12"), ("2", "10")])
