"""Reports by calendar day: unusual revenue, and distinct buyers in any range of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lifecycle.functions.calendar import month_start
from retail_lifecycle.operators.cohorts import purchases

# Preceding days of the same weekday that tell what is normal; odd, so that a median is one of them.
USUAL_DAYS = 13
# Times the usual deviation from which a day is unusual.
UNUSUAL_FROM = 5
# Registers of a summary as a power of 2: estimates are off by 0.8 % as a rule, and hardly ever by 3 %.
SKETCH_SIZE = 14


def unusual_sales_days(lines: DataFrame) -> DataFrame:
    """Every calendar day's net revenue against that of the preceding days of its weekday.

    Medians aren't moved by single odd days, so one exceptional order doesn't hide the next.
    After the first aggregation there is one row a day.
    """
    daily = lines.where(F.col("invoice_date").isNotNull()).groupBy(F.to_date("invoice_date").alias("sales_day")).agg(F.sum("line_revenue").alias("revenue"))
    calendar = (daily.agg(F.min("sales_day").alias("first"), F.max("sales_day").alias("last")).where(F.col("first").isNotNull())
                .select(F.explode(F.sequence("first", "last")).alias("sales_day")))
    days = calendar.join(daily, "sales_day", "left").select("sales_day", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("net_revenue"))
    before = Window.partitionBy(F.weekday("sales_day")).orderBy("sales_day").rowsBetween(-USUAL_DAYS, -1)
    median = lambda values: F.when(F.size(values) == USUAL_DAYS, F.get(F.array_sort(values), F.lit(USUAL_DAYS // 2))).cast("decimal(20,2)")
    return (days.withColumn("before", F.collect_list("net_revenue").over(before)).withColumn("usual_revenue", median(F.col("before")))
            .withColumn("usual_deviation", median(F.transform("before", lambda r: F.abs(r - F.col("usual_revenue")))))
            .select("sales_day", "net_revenue", "usual_revenue", "usual_deviation",
                    (F.abs(F.col("net_revenue") - F.col("usual_revenue")) > UNUSUAL_FROM * F.col("usual_deviation")).alias("unusual")))


def daily_customers(lines: DataFrame) -> DataFrame:
    """One small summary (a sketch) of the distinct buyers of each day: sales_day, buyers."""
    dated = purchases(lines).where(F.col("invoice_date").isNotNull())
    return dated.groupBy(F.to_date("invoice_date").alias("sales_day")).agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("buyers"))


def add_daily_customers(stored: DataFrame, late: DataFrame) -> DataFrame:
    """Stored summaries with those of later loaded lines; earlier lines aren't read, and repeats don't matter."""
    return stored.unionByName(late).groupBy("sales_day").agg(F.hll_union_agg("buyers").alias("buyers"))


def month_ranges(summaries: DataFrame) -> DataFrame:
    """Every range from the first day of one month with sales to the last day of the same or a later one."""
    months = summaries.select(month_start(F.col("sales_day")).alias("from_date")).distinct()
    later = months.agg(F.sort_array(F.collect_list("from_date")).alias("months"))
    return (later.select(F.explode("months").alias("from_date"), "months")
            .select("from_date", F.explode(F.filter("months", lambda m: m >= F.col("from_date"))).alias("last_month"))
            .select("from_date", F.last_day("last_month").alias("to_date")))


def customers_in_date_range(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """About how many distinct customers bought in each range (from_date, to_date, both included).

    Whole months of a range are answered from one summary a month, so that a long range merges
    few of them; its other days from their own.
    """
    months = summaries.groupBy(month_start(F.col("sales_day")).alias("day")).agg(F.hll_union_agg("buyers").alias("buyers"))
    pieces = summaries.select(F.lit(False).alias("whole"), F.col("sales_day").alias("day"), "buyers").unionByName(months.withColumn("whole", F.lit(True)))
    wanted = ranges.select("from_date", "to_date").distinct()
    days = wanted.where(F.col("from_date") <= F.col("to_date")).withColumn("day", F.explode(F.sequence("from_date", "to_date")))
    first = month_start(F.col("day"))
    whole = (first >= F.col("from_date")) & (F.last_day("day") <= F.col("to_date"))
    needed = days.withColumn("whole", whole).where(~F.col("whole") | (F.col("day") == first))
    found = (needed.join(pieces, ["whole", "day"]).groupBy("from_date", "to_date")
             .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_customers")))
    return wanted.join(found, ["from_date", "to_date"], "left").fillna(0.0, ["approx_customers"])
