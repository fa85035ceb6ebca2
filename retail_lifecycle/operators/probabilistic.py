"""Model-based customer lifetime value: BG/NBD purchase counts and Gamma-Gamma spend.

Each customer's repeat-buying history is summarised by Spark as
(x, t_x, T, m): repeat purchase days, weeks from first to last purchase day,
weeks from first purchase day to the snapshot, and mean value of its purchase
days. Both models are fitted by maximum likelihood, and every customer's
expected purchases, probability of being active and expected spend over the
next weeks are then computed as Spark column expressions.

The BG/NBD likelihood depends on a customer only through (x, t_x, T), and the
Gamma-Gamma likelihood through (x, mean spend). Spark groups customers on those
values (times in days, spend on a fine logarithmic grid), and every evaluation of
a likelihood is a sum over all groups on the executors. The driver sees one number
for each set of parameters that it tries, however many customers there are.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.functions.codes import is_purchase
from retail_lifecycle.operators.ranking import cut_lineage

HORIZON_WEEKS = 52
SPEND_BINS_PER_DECADE = 200   # spend grid: 200 bins per factor of ten, about 1.2% wide
SERIES_TERMS = 400             # terms of the hypergeometric series in the forecast

# The likelihoods run in Python workers that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# -- customer summaries ---------------------------------------------------------------

def repeat_buying_summary(lines: DataFrame) -> DataFrame:
    """Per purchasing customer: x, t_x and T in weeks, and mean purchase-day value.

    A purchase day is a calendar day with at least one purchase line; its value
    is the net revenue of those lines. The snapshot is the day after the last
    clean line.
    """
    bought = lines.where(is_purchase(F.col("is_cancellation")) & F.col("invoice_date").isNotNull())
    days = (bought.groupBy("customer_id", F.to_date("invoice_date").alias("day"))
            .agg(F.sum("line_revenue").alias("value")))
    snapshot = lines.agg(F.date_add(F.to_date(F.max("invoice_date")), 1)).scalar()
    per = (days.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("days"), F.min("day").alias("first"), F.max("day").alias("last"),
                F.avg(F.col("value").cast("double")).alias("mean_value")))
    return per.select("customer_id",
                      (F.col("days") - 1).cast("int").alias("x"),
                      F.datediff("last", "first").cast("int").alias("t_x_days"),
                      F.datediff(snapshot, "first").cast("int").alias("T_days"),
                      "mean_value")


# -- likelihoods, summed on the executors ----------------------------------------------

# Lanczos approximation of log-gamma (g = 7, nine coefficients), accurate to
# about 1e-15 for positive arguments.
_LANCZOS_G = 7
_LANCZOS = (0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313,
            -176.61502916214059, 12.507343278686905, -0.13857109526572012,
            9.9843695780195716e-6, 1.5056327351493116e-7)


def lgamma(z: np.ndarray) -> np.ndarray:
    z = np.asarray(z, dtype=float)
    small = z < 0.5
    zz = np.where(small, z + 1.0, z) - 1.0
    acc = np.full_like(zz, _LANCZOS[0])
    for i, c in enumerate(_LANCZOS[1:], start=1):
        acc = acc + c / (zz + i)
    t = zz + _LANCZOS_G + 0.5
    out = 0.5 * math.log(2 * math.pi) + (zz + 0.5) * np.log(t) - t + np.log(acc)
    return np.where(small, out - np.log(z), out)


def mean_over(groups: DataFrame, columns: list[str],
              score: Callable[..., np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """A function of many parameter sets: for each the mean of ``score``, weighted by column ``n``.

    ``score`` takes a parameter set and the ``columns`` as arrays. All sets are scored in
    one pass over ``groups``. A set with an undefined mean gets minus infinity.
    """
    weight = groups.agg(F.sum("n")).first()[0]

    def means(points: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(points))
            for batch in batches:
                n, *values = (batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ["n", *columns])
                with np.errstate(all="ignore"):
                    totals += [np.sum(n * score(point, *values)) for point in points]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(points)), pa.int32()), pa.array(totals)],
                                             names=["point", "total"])

        sums = (groups.select("n", *columns).mapInArrow(add_up, "point int, total double")
                .groupBy("point").agg(F.sum("total").alias("total")))
        out = np.full(len(points), -np.inf)
        for row in sums.collect():
            out[row.point] = row.total / weight
        return np.where(np.isfinite(out), out, -np.inf)

    return means


def maximise(means: Callable[[np.ndarray], np.ndarray], start: np.ndarray,
             steps: int = 100, tol: float = 1e-10, h: float = 1e-3) -> np.ndarray:
    """The best point from ``start`` by damped Newton steps; ``means`` scores many points at once.

    Slope and curvature come from one call on a small grid around the point, and steps of
    several lengths are tried in a second one.
    """
    size = len(start)
    unit = np.eye(size) * h
    first, second = np.triu_indices(size, 1)
    around = np.concatenate([np.zeros((1, size)), unit, -unit, unit[first] + unit[second], -unit[first] - unit[second]])
    damping = 10.0 ** np.arange(-8, 3)
    now = np.asarray(start, float)
    for _ in range(steps):
        value = means(now + around)
        here, up, down = value[0], value[1:size + 1], value[size + 1:2 * size + 1]
        both_up, both_down = np.split(value[2 * size + 1:], 2)
        slope = (up - down) / (2 * h)
        curve = np.diag(up - 2 * here + down)
        curve[first, second] = curve[second, first] = (
            both_up + both_down - up[first] - up[second] - down[first] - down[second] + 2 * here) / 2
        bend, axes = np.linalg.eigh(curve / h**2)
        moves = np.stack([axes @ (axes.T @ slope / (np.abs(bend) + d)) for d in damping])
        moves /= np.maximum(1.0, np.abs(moves).max(axis=1, keepdims=True) / 2)
        tried = means(now + moves)
        best = int(np.argmax(tried))
        if not tried[best] > here + tol * (abs(here) + tol):
            break
        now = now + moves[best]
    return now


def _rising_log(base: float, counts: np.ndarray) -> np.ndarray:
    """log Gamma(base + k) - log Gamma(base) for integer k, via cumulative sums."""
    top = int(counts.max()) if counts.size else 0
    table = np.concatenate([[0.0], np.cumsum(np.log(base + np.arange(top)))])
    return table[counts]


def _bgnbd_likelihood(log_params: np.ndarray, x: np.ndarray, t_x: np.ndarray, T: np.ndarray) -> np.ndarray:
    r, alpha, a, b = np.exp(log_params)
    counts = x.astype(int)
    first = -(r + x) * np.log(alpha + T)
    second = np.where(x > 0, np.log(a) - np.log(np.maximum(b + x - 1, 1e-300)) - (r + x) * np.log(alpha + t_x), -np.inf)
    return (_rising_log(r, counts) + r * np.log(alpha) + _rising_log(b, counts) - _rising_log(a + b, counts)
            + np.logaddexp(first, second))


def fit_bgnbd(groups: DataFrame) -> dict:
    """Maximum-likelihood BG/NBD parameters r, alpha, a, b from groups (x, t_x, T) of n customers."""
    age = groups.agg(F.sum(F.col("T") * F.col("n")) / F.sum("n")).first()[0]
    best = maximise(mean_over(groups, ["x", "t_x", "T"], _bgnbd_likelihood), np.log([1.0, max(age, 1.0), 1.0, 1.0]))
    return dict(zip(("r", "alpha", "a", "b"), np.exp(best).tolist()))


def _gamma_gamma_likelihood(log_params: np.ndarray, x: np.ndarray, spend: np.ndarray) -> np.ndarray:
    p, q, g = np.exp(log_params)
    return (lgamma(p * x + q) - lgamma(p * x) - lgamma(np.full_like(x, q)) + q * np.log(g)
            + (p * x - 1) * np.log(spend) + p * x * np.log(x) - (p * x + q) * np.log(g + x * spend))


def fit_gamma_gamma(groups: DataFrame) -> dict:
    """Maximum-likelihood Gamma-Gamma parameters p, q, gamma from groups (x, spend) of n customers."""
    spend = groups.agg(F.sum(F.col("spend") * F.col("n")) / F.sum("n")).first()[0]
    best = maximise(mean_over(groups, ["x", "spend"], _gamma_gamma_likelihood), np.log([1.0, 2.0, max(spend, 1.0)]))
    return dict(zip(("p", "q", "gamma"), np.exp(best).tolist()))


# -- forecasts as Spark expressions ------------------------------------------------------

def _hyp2f1(a: float, b: float, c: Column, z: Column, terms: int = SERIES_TERMS) -> Column:
    """Gauss hypergeometric 2F1(a, b; c; z) for 0 <= z < 1 by its power series."""
    step = F.aggregate(
        F.sequence(F.lit(0), F.lit(terms - 1)),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda acc, k: F.struct(
            (acc["term"] * (F.lit(a) + k) * (F.lit(b) + k) / ((c + k) * (k + 1)) * z).alias("term"),
            (acc["total"] + acc["term"] * (F.lit(a) + k) * (F.lit(b) + k) / ((c + k) * (k + 1)) * z)
            .alias("total")))
    return step["total"]


def bgnbd_columns(params: dict, horizon_weeks: float = HORIZON_WEEKS) -> dict[str, Column]:
    """Probability of being active and expected purchases in the next ``horizon_weeks``.

    Uses the Euler transform of the hypergeometric term so the series
    parameters do not grow with a customer's purchase count.
    """
    r, alpha, a, b = params["r"], params["alpha"], params["a"], params["b"]
    x = F.col("x").cast("double")
    t_x = F.col("t_x")
    T = F.col("T")
    ratio = F.pow((F.lit(alpha) + T) / (F.lit(alpha) + t_x), F.lit(r) + x)
    death = F.when(x > 0, F.lit(a) / (F.lit(b) + x - 1) * ratio).otherwise(F.lit(0.0))
    p_alive = 1 / (1 + death)
    z = F.lit(horizon_weeks) / (F.lit(alpha) + T + F.lit(horizon_weeks))
    series = _hyp2f1(a + b - 1 - r, a - 1, F.lit(a + b - 1) + x, z)
    expected = ((F.lit(a + b - 1) + x) / (a - 1)
                * (1 - F.pow(1 - z, F.lit(a - 1)) * series) / (1 + death))
    return {"p_alive": p_alive, "expected_purchases": expected}


def expected_spend(params: dict | None, population_mean: float) -> Column:
    """Gamma-Gamma conditional expected value of a purchase day.

    The mean is taken over all ``x + 1`` purchase days, so that is the count
    the spend model sees; one-day customers get the population mean. Without repeat
    buyers there is no model (``params`` is None) and everyone is a one-day customer.
    """
    if params is None:
        return F.lit(population_mean)
    p, q, g = params["p"], params["q"], params["gamma"]
    x = F.col("x").cast("double") + 1
    m = F.col("mean_value")
    cond = (F.lit(g) + x * m) * p / (F.lit(p) * x + q - 1)
    return F.when((x > 1) & (m > 0), cond).otherwise(F.lit(population_mean))


# -- the job -----------------------------------------------------------------------------

def probabilistic_clv(lines: DataFrame, horizon_weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Fit both models and forecast every purchasing customer's next ``horizon_weeks``."""
    summary = cut_lineage(repeat_buying_summary(lines))
    buying = cut_lineage(summary.groupBy("x", "t_x_days", "T_days").agg(F.count(F.lit(1)).alias("n"))
                         .select("x", (F.col("t_x_days") / 7.0).alias("t_x"), (F.col("T_days") / 7.0).alias("T"), "n"))
    if buying.isEmpty():
        return lines.sparkSession.createDataFrame(
            [], "customer_id int, x int, t_x_weeks double, T_weeks double, mean_value double, p_alive double, "
                "expected_purchases double, expected_value double, predicted_clv double")
    bg = fit_bgnbd(buying)

    log_spend = F.floor(F.log10("mean_value") * SPEND_BINS_PER_DECADE)
    spending = cut_lineage(summary.where((F.col("x") > 0) & (F.col("mean_value") > 0))
                           .groupBy((F.col("x") + 1).alias("x"), log_spend.alias("bin"))
                           .agg(F.count(F.lit(1)).alias("n"), F.avg("mean_value").alias("spend")))
    population_mean = summary.where(F.col("mean_value") > 0).agg(F.avg("mean_value")).first()[0] or 0.0
    gg = None if spending.isEmpty() else fit_gamma_gamma(spending)

    weeks = summary.select("customer_id", "x", (F.col("t_x_days") / 7.0).alias("t_x"),
                           (F.col("T_days") / 7.0).alias("T"), "mean_value")
    forecast = bgnbd_columns(bg, horizon_weeks)
    spend = expected_spend(gg, float(population_mean))
    return weeks.select("customer_id", "x", F.col("t_x").alias("t_x_weeks"), F.col("T").alias("T_weeks"),
                        "mean_value", forecast["p_alive"].alias("p_alive"),
                        forecast["expected_purchases"].alias("expected_purchases"),
                        spend.alias("expected_value"),
                        (forecast["expected_purchases"] * spend).alias("predicted_clv"))
