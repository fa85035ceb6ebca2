"""Exact half-away-from-zero ratios agree with Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from retail_lifecycle.functions.exact import percent, round_ratio


def test_round_ratio_matches_decimal(spark):
    rnd = random.Random(3)
    cases = [(rnd.randint(-10**6, 10**6), rnd.randint(1, 4000)) for _ in range(3000)]
    # Exact ties, both signs.
    cases += [(1, 8), (-1, 8), (5, 2), (-5, 2), (25, 1000), (-25, 1000), (1, 3), (2, 3), (0, 7)]
    df = spark.createDataFrame(cases, "a long, b long")
    got = df.select("a", "b", round_ratio(F.col("a"), F.col("b"), 2, 0, "decimal(20,2)").alias("r")).collect()
    for row in got:
        want = (Decimal(row.a) / Decimal(row.b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        exact = Decimal(row.a) / Decimal(row.b)
        # Decimal division is rounded at 28 digits; compare on the exact fraction instead.
        q, rem = divmod(abs(row.a) * 100, row.b)
        magnitude = q + (1 if 2 * rem >= row.b else 0)
        expected = Decimal(magnitude if row.a >= 0 else -magnitude) / 100
        assert row.r == expected, (row.a, row.b, row.r, want, exact)


def test_percent_null_on_zero_and_money_scale(spark):
    df = spark.createDataFrame([(0, 0), (1, 3)], "a long, b long")
    got = [r.p for r in df.select(percent(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [None, Decimal("33.3")]
    money = spark.createDataFrame([(Decimal("-0.05"), 2)], "m decimal(20,2), n long")
    assert money.select(round_ratio(F.col("m"), F.col("n"), 2, 2).alias("r")).first().r == Decimal("-0.03")
