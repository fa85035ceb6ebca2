"""Erased customers are gone from every table, and sales totals stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retail_lifecycle.operators.cleaning import clean_lines
from retail_lifecycle.operators.rfm import customer_metrics, customer_rfm, rfm_scores
from retail_lifecycle.plans.erasure import CUSTOMER_TABLES, erase_customers, without_customers
from retail_lifecycle.plans.pipeline import refresh_all_stages
from retail_lifecycle.sources.stages import StageStore
from retail_lifecycle.sources.tables import read_invoice_lines
from tests.compare import as_bag


def test_lines_of_erased_customers_become_guest_checkouts(spark):
    raw = spark.createDataFrame([("1", 7, "x"), ("1", 7, "x"), ("C2", 7, "y"), ("3", 8, "x"), ("4", None, None)],
                                "invoice string, customer_id int, country string")
    erased = spark.createDataFrame([(7,), (7,), (99,), (None,)], "customer_id int")
    assert as_bag(without_customers(raw, erased).collect()) == as_bag(
        [("1", None, "x"), ("1", None, "x"), ("C2", None, "y"), ("3", 8, "x"), ("4", None, None)])
    assert as_bag(without_customers(raw, erased.limit(0)).collect()) == as_bag(raw.collect())


def test_erasure_reaches_every_table(spark, data_root, scratch_dir):
    given = read_invoice_lines(spark, str(data_root / "odd"))
    earlier = StageStore(spark, f"{scratch_dir}/stages", "erasure_tests")
    refresh_all_stages(earlier, earlier.write(given, "raw", "Raw lines."))
    old_clean = earlier.latest("clean_lines")["path"]

    store = StageStore(spark, f"{scratch_dir}/stages", "erasure_tests")
    asked = spark.table("erasure_tests.raw").where("customer_id % 5 = 0").select("customer_id")
    ids = {r[0] for r in asked.collect()}
    assert ids
    raw = erase_customers(store, asked, "raw", f"{scratch_dir}/lists")
    want = given.withColumn("customer_id", F.expr("CASE WHEN customer_id % 5 <> 0 THEN customer_id END"))
    assert as_bag(raw.collect()) == as_bag(want.collect()) == as_bag(spark.table("erasure_tests.raw").collect())
    for table in CUSTOMER_TABLES:
        assert not ids & {r[0] for r in store.read(table).select("customer_id").collect()}
    scored = customer_rfm(rfm_scores(customer_metrics(clean_lines(want))))
    assert as_bag(store.read("customer_rfm").collect()) == as_bag(scored.collect())
    assert spark.read.parquet(f"{scratch_dir}/lists").count() == scored.count()
    # Another run's versions are listed, not removed.
    assert old_clean in {r.path for r in store.read("versions_to_remove").collect()}
    assert spark.read.parquet(old_clean).count()

    # Once more: nothing changes, and the versions that this run has replaced are gone.
    mine = store.latest("clean_lines")["path"]
    again = erase_customers(store, spark.createDataFrame([(i,) for i in ids], "customer_id int"), "raw", f"{scratch_dir}/lists")
    assert as_bag(again.collect()) == as_bag(want.collect())
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(mine)
    assert mine not in {r.path for r in store.read("versions_to_remove").collect()}
