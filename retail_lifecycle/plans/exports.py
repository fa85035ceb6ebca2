"""Campaign exports: one customer list per RFM segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_COLUMNS = ("rfm_segment", "customer_id", "recency_days", "monetary", "total_estimated_clv")


def segment_lists(rfm: DataFrame, clv: DataFrame) -> DataFrame:
    """Every scored customer with its segment, recency, value and total estimated CLV."""
    return (rfm.join(clv.select("customer_id", "total_estimated_clv"), "customer_id", "left")
            .select(*EXPORT_COLUMNS))


def export_segment_lists(spark: SparkSession, rfm: DataFrame, clv: DataFrame, target: str) -> DataFrame:
    """Write one folder per segment under ``target``, replacing any earlier export whole.

    The rows are partitioned by segment on write, so each segment's customers
    land in ``target/rfm_segment=<segment>/`` and no customer is in two
    folders. Every task writes its own share of each segment, so a segment
    holding a third of all customers is still written in parallel.
    """
    (segment_lists(rfm, clv)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")  # vanished segments go too
     .partitionBy("rfm_segment").parquet(target))
    return spark.read.parquet(target).select(*EXPORT_COLUMNS)
