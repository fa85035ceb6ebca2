"""Exact equal-count buckets (``NTILE``) without a single-partition window.

``ntile(k).over(Window.orderBy(...))`` moves every row to one task. At
hundreds of millions of customers that task is the job. Here the rows are
range-partitioned and sorted by Spark's own ``orderBy``, each row takes its
position inside its sorted partition, the (small) per-partition row counts are
prefix-summed, and the global position gives the bucket by the ``NTILE``
formula. The sorted, numbered rows are written to the session's shared
checkpoint folder first, so the counts and the positions that use them come
from the same frozen assignment even if a task is retried.

The per-partition count table has at most one row per (sorted partition,
group) pair, which is bounded by the shuffle partition count plus the number
of groups, so it is broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_ID = "_bucket_row_id"
_PART = "_bucket_part"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The folder is the cluster's ``spark.checkpoint.dir`` (see
    :func:`retail_lifecycle.sources.stages.shared_folder`), so the frozen rows
    survive the loss of any executor. One write job, and later readers get
    columnar, pruned scans of exactly the rows written.
    """
    from retail_lifecycle.sources.stages import shared_folder

    path = f"{shared_folder(df.sparkSession)}/lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def exact_rank(df: DataFrame, order: Sequence[Column], out: str,
               partition_by: Sequence[str] = (), size_col: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` within its group.

    ``order`` must be a total order (end it with a unique key), so the result
    equals ``row_number()`` over the same window. ``size_col``, when given,
    receives the group's row count. Groups should be few (months, segments):
    the count table holds one row per (sorted partition, group) pair.
    """
    groups = list(partition_by)
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    numbered = cut_lineage(df.orderBy(*sort_keys).withColumn(_ROW_ID, F.monotonically_increasing_id()))

    part = F.shiftrightunsigned(F.col(_ROW_ID), 33)
    counts = (numbered.groupBy(part.alias(_PART), *groups)
              .agg(F.count(F.lit(1)).alias("_rows"), F.min(_ROW_ID).alias("_first")))
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .withColumn("_grp_rows", F.sum("_rows").over(Window.partitionBy(*groups))))
    counts = counts.select(_PART, "_first", "_before", "_grp_rows", *[F.col(g).alias(f"_g_{g}") for g in groups])

    cond = part == F.col(_PART)
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = numbered.join(F.broadcast(counts), cond, "inner")
    pos = (F.col("_before") + (F.col(_ROW_ID) - F.col("_first")) + 1).cast("long")
    joined = joined.withColumn(out, pos)
    if size_col:
        joined = joined.withColumn(size_col, F.col("_grp_rows").cast("long"))
    return joined.drop(_ROW_ID, _PART, "_first", "_before", "_grp_rows", *[f"_g_{g}" for g in groups])


def equal_count_buckets(df: DataFrame, order: Sequence[Column], k: int, out: str,
                        partition_by: Sequence[str] = ()) -> DataFrame:
    """Add column ``out``: ``NTILE(k)`` over ``order`` (within ``partition_by`` groups).

    ``order`` must be a total order (end it with a unique key); then the result
    equals ``ntile(k).over(Window.partitionBy(*partition_by).orderBy(*order))``:
    with ``n`` rows, ``q = n div k`` and ``r = n mod k``, buckets ``1..r`` hold
    ``q + 1`` rows and the rest ``q``.
    """
    ranked = exact_rank(df, order, "_pos", partition_by, "_size")
    pos = F.col("_pos")
    n = F.col("_size")
    q = F.floor(n / k).cast("long")
    r = (n % k).cast("long")
    big = r * (q + 1)
    bucket = (F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1)
              .otherwise(r + F.floor((pos - 1 - big) / F.greatest(q, F.lit(1))) + 1))
    return ranked.withColumn(out, bucket.cast("int")).drop("_pos", "_size")


# Share of a group's rows on either side of a bucket's estimated end among which its last row is looked for.
_MARGIN = 0.004


def near_money(value: Column, unique: Column) -> Column:
    """A double that never falls along (``value``, ``unique``), NULL values last: the ``near`` of :func:`bucket_ends`.

    ``value`` has at most two decimals and ``unique`` is an int. It tells equal values apart, as long as
    a double holds the value exactly.
    """
    cents = (value * 100).cast("double")
    apart = F.when(F.abs(cents) < 2.0 ** 53, unique + F.lit(2.0 ** 31)).otherwise(0.0)
    return F.coalesce(cents * 2.0 ** 32 + apart, F.lit(1e300))


def bucket_ends(rows: DataFrame, k: int, groups: Sequence[str]) -> DataFrame:
    """For every group, ``ends``: the keys of the last rows of its ``NTILE(k)`` buckets, but for the last bucket.

    ``rows`` have the ``groups``, never NULL, a ``key`` that orders them totally, and ``near``, a number that
    never falls along that order. Sketches of ``near`` tell about where buckets end. Rows between
    these places are counted, and only those around an end are sorted. The result is exact
    whatever the sketches say; they decide how many rows are sorted. Groups should be few.
    """
    shares = [j / k + side for j in range(1, k) for side in (-_MARGIN, _MARGIN)]
    edges = rows.groupBy(*groups).agg(F.percentile_approx("near", shares, 500).alias("_edges"))
    zone = sum(((F.col("near") > F.col("_edges")[i]).cast("int") for i in range(len(shares))), F.lit(0))
    zoned = rows.join(F.broadcast(edges), list(groups)).select(*groups, "key", zone.alias("_zone"))

    group = Window.partitionBy(*groups)
    size, before = F.sum("_rows").over(group), F.sum("_rows").over(group.orderBy("_zone")) - F.col("_rows")
    last = [F.floor(F.col("_size") / k) * j + F.least(F.lit(j), F.col("_size") % k) for j in range(1, k)]
    inside = F.filter(F.array(*last), lambda at: (at > F.col("_before")) & (at <= F.col("_before") + F.col("_rows")))
    zones = (zoned.groupBy(*groups, "_zone").agg(F.count(F.lit(1)).alias("_rows"))
             .withColumns({"_size": size, "_before": before})
             .select(*groups, "_zone", "_before", inside.alias("_last")).where(F.size("_last") > 0))
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*groups, "_zone").orderBy("key"))
    return (zoned.join(F.broadcast(zones), [*groups, "_zone"])  # at most k - 1 rows per group
            .withColumn("_place", place).where(F.array_contains("_last", F.col("_place")))
            .groupBy(*groups).agg(F.array_sort(F.collect_list("key")).alias("ends")))
