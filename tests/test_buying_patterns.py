"""Bundles, offers, returns, campaigns, survival and daily reports against plain Python over the same clean lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from math import sqrt
from statistics import median

import pytest

from retail_lifecycle.operators import bundles, daily
from retail_lifecycle.operators.campaigns import segment_campaign_test
from retail_lifecycle.operators.cleaning import clean_lines
from retail_lifecycle.operators.cohorts import second_purchase_survival
from retail_lifecycle.operators.returns import match_returns
from retail_lifecycle.operators.rfm import rfm_as_of
from retail_lifecycle.sources.tables import read_invoice_lines


def rounded(value: Fraction, places: int) -> Decimal:
    whole = (abs(value) * 10**places * 2 + 1) // 2
    return Decimal(int(whole if value >= 0 else -whole)).scaleb(-places)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def given(spark, data_root, request):
    lines = spark.createDataFrame((rows := clean_lines(raw := read_invoice_lines(spark, str(data_root / request.param))).collect()), clean_lines(raw).schema)
    return raw, lines, rows, [r for r in rows if r.is_cancellation is False]


def best_partners(bought):
    orders = defaultdict(set)
    for r in bought:
        orders[r.invoice].add(r.stock_code)
    held, both = Counter(c for o in orders.values() for c in o), Counter(p for o in orders.values() for p in combinations(sorted(o), 2))
    partners = defaultdict(list)
    for (a, b), n in both.items():
        for own, other in ((a, b), (b, a)):
            partners[own].append((-Fraction(n, held[a] + held[b] - n), other.encode(), n))
    return {(a, k): (b.decode(), n, rounded(-100 * overlap, 2), rounded(Fraction(100 * n, held[a]), 2))
            for a, rows in partners.items() for k, (overlap, b, n) in enumerate(sorted(rows)[:10], start=1)}


@pytest.mark.parametrize("part_products", [500, 3])
def test_bundles_and_recommendations(given, monkeypatch, part_products):
    _, lines, _, bought = given
    monkeypatch.setattr(bundles, "PART_PRODUCTS", part_products)
    monkeypatch.setattr(bundles, "HELD_PAIRS", 1000)
    found = bundles.product_bundles(lines)
    listed = {(r.stock_code, r.rank_no): tuple(r)[2:] for r in found.collect()}
    assert listed == best_partners(bought)
    if part_products == 3:
        return
    own, companions = defaultdict(set), defaultdict(list)
    for r in bought:
        own[r.customer_id].add(r.stock_code)
    for (a, _), (b, _, overlap, _) in listed.items():
        companions[a].append((b, overlap))
    expected = {}
    for customer, codes in own.items():
        scores = Counter()
        for code in codes:
            for b, overlap in companions[code]:
                scores[b] += overlap
        ranked = sorted((-s, b.encode()) for b, s in scores.items() if b not in codes)[:10]
        expected |= {(customer, k): (b.decode(), -s) for k, (s, b) in enumerate(ranked, start=1)}
    assert {(r.customer_id, r.rank_no): (r.stock_code, r.score) for r in bundles.recommend_products(lines, found).collect()} == expected


def test_returns_match_the_latest_earlier_purchase(given):
    _, lines, rows, bought = given
    purchases, returned = defaultdict(list), defaultdict(list)
    for r in bought:
        if r.invoice_date:
            purchases[r.customer_id, r.stock_code].append((r.invoice_date, r.invoice))
    for r in rows:
        if r.is_cancellation and r.invoice_date:
            returned[r.invoice, r.customer_id, r.stock_code].append(r)
    expected = {}
    for key, own in returned.items():
        at, units = min(r.invoice_date for r in own), [r.quantity for r in own if r.quantity is not None]
        earlier = [p for p in purchases[key[1:]] if p[0] < at]
        last = max((t for t, _ in earlier), default=None)
        invoice = min((i for t, i in earlier if t == last), default=None)
        expected[key] = (at, -sum(units) if units else None, invoice, last, (at.date() - last.date()).days if last else None)
    found = match_returns(lines).collect()
    assert len(found) == len(expected) and {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_campaign_results(given):
    raw, lines, rows, _ = given
    start = dt.datetime(2023, 1, 1)
    segments = rfm_as_of(raw, "2023-01-01").select("customer_id", "rfm_segment")
    during = defaultdict(list)
    for r in rows:
        if r.invoice_date and start <= r.invoice_date < start + dt.timedelta(days=90):
            during[r.customer_id].append(r)
    groups = defaultdict(lambda: ([], []))
    for c in segments.collect():
        own = during[c.customer_id]
        groups[c.rfm_segment][c.customer_id % 10 == 0].append((any(r.is_cancellation is False for r in own), sum((r.line_revenue or 0 for r in own), Decimal(0))))
    found = {r.rfm_segment: r for r in segment_campaign_test(segments, segments.customer_id % 10 == 0, lines, "2023-01-01").collect()}
    assert set(found) == set(groups)
    for name, both in groups.items():
        (n, m), (a, b) = ([len(g) for g in both], [sum(buyer for buyer, _ in g) for g in both])
        means = [rounded(Fraction(sum(v for _, v in g)) / len(g), 2) if g else None for g in both]
        share = (a + b) / (n + m)
        uplift = rounded(100 * (Fraction(a, n) - Fraction(b, m)), 1) if n and m else None
        z = (a / n - b / m) / sqrt(share * (1 - share) * (1 / n + 1 / m)) if n and m and 0 < a + b < n + m else None
        assert tuple(found[name])[1:-1] == (n, m, a, b, *means, uplift) and found[name].z_score == (pytest.approx(z) if z is not None else None)


def test_survival_counts_customers_still_waiting(given):
    _, lines, rows, bought = given
    last = max(r.invoice_date for r in rows if r.invoice_date).date()
    invoices = defaultdict(dict)
    for r in bought:
        if r.invoice_date:
            own = invoices[r.customer_id]
            own[r.invoice] = min(own.get(r.invoice, r.invoice_date), r.invoice_date)
    waits = []
    for own in invoices.values():
        days = [t.date() for t, _ in sorted((t, i) for i, t in own.items())]
        waits.append(((days[1] - days[0]).days, True) if len(days) > 1 else ((last - days[0]).days, False))
    share, expected = 1.0, []
    for day in sorted({d for d, second in waits if second}):
        at_risk, second = sum(d >= day for d, _ in waits), waits.count((day, True))
        share *= 1 - second / at_risk
        expected.append((day, at_risk, second, pytest.approx(share)))
    assert [tuple(r) for r in second_purchase_survival(lines).orderBy("days").collect()] == expected


def test_unusual_days(given):
    _, lines, rows, _ = given
    revenue = defaultdict(Decimal)
    for r in rows:
        if r.invoice_date:
            revenue[r.invoice_date.date()] += r.line_revenue or 0
    day, expected = min(revenue), []
    while day <= max(revenue):
        before = [revenue.get(day - dt.timedelta(days=7 * k), Decimal(0)) for k in range(1, 14)]
        if day - dt.timedelta(days=91) < min(revenue):
            expected.append((day, revenue.get(day, 0), None, None, None))
        else:
            usual = median(before)
            off = median(abs(b - usual) for b in before)
            expected.append((day, revenue.get(day, 0), usual, off, abs(revenue.get(day, 0) - usual) > 5 * off))
        day += dt.timedelta(days=1)
    assert [tuple(r) for r in daily.unusual_sales_days(lines).orderBy("sales_day").collect()] == expected


def test_customers_of_any_range(spark, given):
    _, lines, _, bought = given
    days = defaultdict(set)
    for r in bought:
        if r.invoice_date:
            days[r.invoice_date.date()].add(r.customer_id)
    # Lines of 2022 arrive later than the others, some of them a second time.
    late = lines.where("year(invoice_date) = 2022 or day(invoice_date) = 3")
    stored = daily.add_daily_customers(daily.daily_customers(lines.where("year(invoice_date) <> 2022")), daily.daily_customers(late))
    ends = [(dt.date(2021, 1, 15), dt.date(2023, 3, 9)), (dt.date(2022, 5, 3), dt.date(2022, 5, 3)), (dt.date(2021, 12, 1), dt.date(2022, 2, 28)),
            (dt.date(1999, 1, 1), dt.date(1999, 12, 31)), (dt.date(2022, 2, 1), dt.date(2022, 1, 1))]
    ranges = daily.month_ranges(stored).union(spark.createDataFrame(ends, "from_date date, to_date date"))
    found = daily.customers_in_date_range(stored, ranges).collect()
    assert len(found) == len({tuple(r) for r in ranges.collect()}) > 600
    for r in found:
        exact = len(set().union(*(own for day, own in days.items() if r.from_date <= day <= r.to_date)))
        assert abs(r.approx_customers - exact) <= 0.05 * exact


def test_without_lines(given):
    _, lines, _, _ = given
    none = lines.limit(0)
    for result in (bundles.product_bundles(none), match_returns(none), second_purchase_survival(none), daily.unusual_sales_days(none),
                   daily.customers_in_date_range(daily.daily_customers(none), daily.month_ranges(daily.daily_customers(none)))):
        assert result.count() == 0
