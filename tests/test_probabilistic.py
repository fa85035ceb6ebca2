"""Numerics and fit of the model-based CLV."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retail_lifecycle.operators import cleaning, probabilistic as P
from retail_lifecycle.sources.tables import read_invoice_lines


def test_lgamma_matches_math():
    z = np.array([1e-3, 0.2, 0.5, 1.0, 2.5, 10.0, 171.3, 1e4])
    assert np.allclose(P.lgamma(z), [math.lgamma(v) for v in z], rtol=1e-12, atol=1e-10)


def test_hypergeometric_series(spark):
    df = spark.createDataFrame([(0.3,), (0.8,)], "z double")
    got = df.select(P._hyp2f1(1.0, 1.0, F.lit(2.0), F.col("z")).alias("f")).collect()
    # 2F1(1, 1; 2; z) = -ln(1 - z) / z
    for row, z in zip(got, (0.3, 0.8)):
        assert row.f == pytest.approx(-math.log(1 - z) / z, rel=1e-9)


def test_bgnbd_fit_recovers_simulated_parameters(spark):
    # Simulated buyers (made up for the test) from known BG/NBD parameters.
    rng = np.random.default_rng(5)
    r, alpha, a, b = 0.8, 6.0, 0.9, 3.0
    n = 20000
    lam = rng.gamma(r, 1 / alpha, n)
    p = rng.beta(a, b, n)
    T = rng.uniform(20, 80, n)
    x = np.zeros(n)
    t_x = np.zeros(n)
    for i in range(n):
        t = 0.0
        while True:
            t += rng.exponential(1 / lam[i])
            if t > T[i]:
                break
            x[i] += 1
            t_x[i] = t
            if rng.random() < p[i]:
                break
    buyers = pd.DataFrame({"x": x, "t_x": t_x, "T": T, "n": 1})
    fit = P.fit_bgnbd(spark.createDataFrame(buyers))
    assert fit["r"] == pytest.approx(r, rel=0.25)
    assert fit["alpha"] == pytest.approx(alpha, rel=0.3)
    assert fit["a"] == pytest.approx(a, rel=0.35)
    assert fit["b"] == pytest.approx(b, rel=0.4)


def test_gamma_gamma_fit_recovers_simulated_parameters(spark):
    # Simulated spend (made up for the test) from known Gamma-Gamma parameters.
    rng = np.random.default_rng(6)
    p, q, gamma, n = 5.0, 4.0, 20.0, 20000
    x = rng.integers(2, 12, n)
    spend = rng.gamma(p * x, 1 / (x * rng.gamma(q, 1 / gamma, n)))
    fit = P.fit_gamma_gamma(spark.createDataFrame(pd.DataFrame({"x": x, "spend": spend, "n": 1})))
    assert fit["p"] == pytest.approx(p, rel=0.1)
    assert fit["q"] == pytest.approx(q, rel=0.1)
    assert fit["gamma"] == pytest.approx(gamma, rel=0.15)


def test_holdout_purchases_are_forecast(spark, data_root):
    """Fit on lines before a cutoff; the forecast total of repeat purchase days in
    the following 26 weeks is close to what the held-out lines show."""
    raw = read_invoice_lines(spark, str(data_root / "sf0.01"))
    cutoff = "2023-01-01 00:00:00"
    before = cleaning.clean_lines(raw.where(F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz")))
    forecast = P.probabilistic_clv(before, horizon_weeks=26)
    predicted = forecast.agg(F.sum("expected_purchases")).first()[0]
    after = cleaning.clean_lines(raw).where(
        (F.col("invoice_date") >= F.lit(cutoff).cast("timestamp_ntz"))
        & (F.col("invoice_date") < F.lit("2023-07-02 00:00:00").cast("timestamp_ntz"))
        & ~F.col("is_cancellation"))
    known = forecast.select("customer_id")
    actual = (after.join(known, "customer_id", "left_semi")
              .select("customer_id", F.to_date("invoice_date")).distinct().count())
    assert predicted == pytest.approx(actual, rel=0.35)
    row = forecast.agg(F.min("p_alive"), F.max("p_alive")).first()
    assert 0.0 <= row[0] <= row[1] <= 1.0
