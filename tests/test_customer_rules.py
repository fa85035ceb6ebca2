"""Customer tables against the rules worked out in plain Python, and results after new files land."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lifecycle.plans import jobs
from retail_lifecycle.sources.workbooks import _price
from retail_lifecycle.streaming.lines import read_line_stream

EIGHT = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country")


def clean(spark, folder):
    rows = {tuple(r[c] for c in EIGHT) for r in spark.read.parquet(f"{folder}/invoice_lines.parquet").select(*EIGHT).collect()}
    keep = [r for r in rows if r[6] is not None and (r[5] or 0) > 0 and (r[1] or "")[:1].isdigit()]
    return [dict(zip(EIGHT, r, strict=True)) for r in keep]


def test_metrics_and_cohorts_follow_the_rules(spark, data_root):
    folder = str(data_root / "sf0.001")
    lines = clean(spark, folder)
    end = max(x["invoice_date"] for x in lines if x["invoice_date"]).date() + dt.timedelta(days=1)
    bought = defaultdict(list)
    for x in lines:
        if x["invoice"] and not x["invoice"].startswith("C") and (x["quantity"] or 0) > 0 and x["invoice_date"]:
            bought[x["customer_id"]].append(x)
    months = {c: {(x["invoice_date"].year, x["invoice_date"].month) for x in own} for c, own in bought.items()}
    got = {r["customer_id"]: r["cohort_month"] for r in jobs.customer_cohort_job(spark, folder).collect()}
    assert got == {c: dt.date(*min(m), 1) for c, m in months.items()}
    sizes = Counter(got.values())
    assert {r["cohort_month"]: r[1] for r in jobs.cohort_sizes_job(spark, folder).collect()} == dict(sizes)
    metrics = {r["customer_id"]: r for r in jobs.customer_metrics_job(spark, folder).collect()}
    assert set(metrics) == set(bought)
    for customer, own in bought.items():
        assert metrics[customer]["frequency"] == len({x["invoice"] for x in own})
        assert metrics[customer]["monetary"] == sum(x["quantity"] * x["price"] for x in lines if x["customer_id"] == customer and x["quantity"] is not None)
    assert jobs.snapshot_date_job(spark, folder).first()[0] == end


def test_new_files_count_in_the_same_session(spark, data_root, scratch_dir):
    table = f"{scratch_dir}/invoice_lines.parquet"
    lines = spark.read.parquet(str(data_root / "sf0.001" / "invoice_lines.parquet"))
    lines.where("customer_id % 2 = 0").coalesce(1).write.parquet(table)
    before = jobs.customer_main_country_job(spark, scratch_dir).count()
    lines.where("customer_id % 2 = 1").coalesce(1).write.mode("append").parquet(table)
    after = jobs.customer_main_country_job(spark, scratch_dir).count()
    assert before < after == jobs.customer_main_country_job(spark, str(data_root / "sf0.001")).count()
    shutil.copy(data_root / "sf0.001" / "invoice_lines.parquet", f"{scratch_dir}/invoice_lines_2.parquet")
    query = read_line_stream(spark, scratch_dir).writeStream.format("memory").queryName("landed").trigger(availableNow=True).option("checkpointLocation", f"{scratch_dir}/c").start()
    query.awaitTermination()
    assert spark.table("landed").count() == lines.count() + lines.where("customer_id is not null").count()


def test_prices_round_once(spark):
    texts = ["1.0049999999999999", "1.005", "-1.005", "1E-3", "2.5e1", ".5", "7", "7.", " 3.335 ", "x", "1e", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], T.StructType([T.StructField("t", T.StringType())])).select(_price(F.col("t"))).collect()]
    exact = [None if t in ("x", "1e", None) else Decimal(t.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP) for t in texts]
    assert got == exact
