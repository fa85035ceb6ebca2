"""Session settings the jobs are designed for.

The library never changes a running session; pass these to the session
builder (or the cluster's defaults) when starting one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured sizes, coalesces small
# shuffle partitions and splits skewed join partitions (one account can hold
# a tenth of all lines). State of streaming aggregations lives in RocksDB on
# local disk with checkpointed snapshots instead of executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def builder_with_recommended_conf(builder: SparkSession.Builder, shuffle_partitions: int) -> SparkSession.Builder:
    """Apply the recommended settings and a shuffle partition count to a session builder.

    Size ``shuffle_partitions`` so one partition of the largest shuffle (the
    de-duplication of raw lines) holds roughly 128-256 MB.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
