"""Erasing customers who ask for it, from the raw lines and from all that is derived from them.

Their lines stay, as guest checkouts, so that sales totals don't change. Every stage is
then rebuilt, as quintiles and segments of the other customers depend on who is ranked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.operators.ranking import cut_lineage
from retail_lifecycle.plans.exports import export_segment_lists
from retail_lifecycle.plans.loading import RAW_TABLE_DESCRIPTION
from retail_lifecycle.plans.pipeline import StageRun
from retail_lifecycle.sources.stages import StageStore

#: Stage tables with a row or more for each customer.
CUSTOMER_TABLES = ("clean_lines", "customer_rfm", "customer_cohort", "customer_clv")


def without_customers(raw: DataFrame, erased: DataFrame) -> DataFrame:
    """``raw`` with the customer_id of each line of an ``erased`` customer set to NULL.

    Repeated, unknown and NULL ids in ``erased`` change nothing.
    """
    gone = erased.select(F.col("customer_id").alias("_erased_id")).distinct()
    kept = F.when(F.col("_erased_id").isNull(), F.col("customer_id"))
    return (raw.join(gone, F.col("customer_id") == F.col("_erased_id"), "left")
            .select(*(kept.alias(c) if c == "customer_id" else F.col(c) for c in raw.columns)))


def tables_naming(tables: dict[str, DataFrame], customers: DataFrame) -> list[str]:
    """Names of the ``tables`` that hold any of the ``customers``."""
    ids = reduce(DataFrame.unionAll, [t.select(F.lit(name).alias("name"), "customer_id") for name, t in tables.items()])
    found = ids.join(customers, "customer_id", "left_semi")
    return sorted(r[0] for r in found.select("name").distinct().collect())


def erase_customers(store: StageStore, erased: DataFrame, raw_table: str, segment_lists: str) -> DataFrame:
    """Erase customers from the store's raw table, every stage table and the exported segment lists.

    Returns the raw lines as they are afterwards. A stopped run is repeated whole: it
    finds the raw lines rewritten or not, and rebuilds all the rest from them.

    Earlier versions of the tables still hold the customers. Those that ``store`` wrote
    itself are removed; those of earlier runs are listed in the stage table
    ``versions_to_remove``, for whoever keeps the files. Intermediate results under
    ``spark.checkpoint.dir`` are not searched: let that folder's files expire.
    """
    spark = store.spark
    erased = cut_lineage(erased.select("customer_id").distinct())  # it may be read from tables that change here
    raw = spark.table(store.qualified(raw_table))
    if tables_naming({raw_table: raw}, erased):
        raw = store.write(without_customers(raw, erased), raw_table, RAW_TABLE_DESCRIPTION)
    run = StageRun(store, raw)
    run.summary()
    exported = export_segment_lists(spark, run.rfm(), run.clv(), segment_lists)
    still = tables_naming({raw_table: raw, "segment_lists": exported, **{t: run.tables[t] for t in CUSTOMER_TABLES}}, erased)
    if still:
        raise RuntimeError(f"erased customers are still in {', '.join(still)}")
    tables = (raw_table, *CUSTOMER_TABLES)
    store.remove_replaced(tables)
    store.write(store.replaced(tables), "versions_to_remove",
                "Files of earlier table versions, which may hold customers erased since.")
    return raw
