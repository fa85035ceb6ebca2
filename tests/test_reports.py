"""Every report against its rules worked out in plain Python, on lines with nulls and repeats."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from functools import cached_property

import pytest

from retail_lifecycle.functions.codes import SOURCE_COLUMNS
from retail_lifecycle.plans import jobs
from tests.compare import as_bag, diff

DAY = dt.timedelta(days=1)


def ratio(part, whole, places):
    """part / whole, rounded half away from zero."""
    if part is None or not whole:
        return None
    exact = Fraction(part) / Fraction(whole) * 10**places
    size = (abs(exact) * 2 + 1) // 2
    return Decimal(int(size if exact >= 0 else -size)).scaleb(-places)


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def mean(values, places):
    known = [v for v in values if v is not None]
    return ratio(sum(known), len(known), places)


def month(moment):
    return moment and dt.date(moment.year, moment.month, 1)


def months_between(later, earlier):
    return None if later is None else 12 * (later.year - earlier.year) + later.month - earlier.month


def grouped(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(k(r) if callable(k) else getattr(r, k) for k in keys)].append(r)
    return out


class Line:
    def __init__(self, values):
        for name, value in zip(SOURCE_COLUMNS, values, strict=True):
            setattr(self, name, value)
        self.values, self.month = values, month(self.invoice_date)
        self.problem = ("no customer" if self.customer_id is None else "bad price" if self.price is None or self.price <= 0
                        else "not a product" if not self.stock_code or self.stock_code[0] not in "0123456789" else None)
        self.returned = None if self.invoice is None else self.invoice[:1] == "C"
        self.bought = self.returned is False
        self.revenue = None if None in (self.quantity, self.price) else self.quantity * self.price


NAMES = {5: ("New Customers", "Potential Loyalists", "Champions"), 3: ("About to Sleep", "Needs Attention", "Loyal Customers"), 1: ("Lost", "Hibernating", "At Risk")}


def scored(lines):
    """customer: (recency_days, frequency, monetary, three scores, blended score, segment)."""
    last = max((x.invoice_date for x in lines if x.invoice_date), default=None)
    metrics = {}
    for (customer,), own in grouped(lines, "customer_id").items():
        if invoices := {x.invoice for x in own if x.bought}:
            latest = max((x.invoice_date for x in own if x.bought and x.invoice_date), default=None)
            metrics[customer] = (latest and ((last.date() + DAY) - latest.date()).days, len(invoices), total(x.revenue for x in own))
    orders = [lambda c: (metrics[c][0] is not None, -(metrics[c][0] or 0), c), lambda c: (metrics[c][1], c), lambda c: (metrics[c][2] is None, metrics[c][2] or 0, c)]
    scores = defaultdict(list)
    for order in orders:
        small, larger = divmod(len(metrics), 5)
        for place, customer in enumerate(sorted(metrics, key=order)):
            cut = larger * (small + 1)
            scores[customer].append(place // (small + 1) + 1 if place < cut else larger + (place - cut) // small + 1)
    out = {}
    for c, (r, f, m) in scores.items():
        blended = (f + m + 1) // 2
        out[c] = (*metrics[c], r, f, m, blended, NAMES[5 if r > 3 else 3 if r == 3 else 1][(blended > 1) + (blended > 3)])
    return out


class Shop:
    """The given lines and what follows from them."""

    def __init__(self, spark, folder):
        landed = spark.read.parquet(f"{folder}/invoice_lines.parquet").select(*SOURCE_COLUMNS, "loaded_at").collect()
        self.raw, self.loaded = [Line(tuple(r)[:8]) for r in landed], [r.loaded_at for r in landed]
        self.distinct = [Line(v) for v in {x.values for x in self.raw}]
        self.lines = [x for x in self.distinct if not x.problem]
        self.bought = [x for x in self.lines if x.bought]
        self.dated = [x for x in self.lines if x.invoice_date]
        self.orders = defaultdict(dict)
        self.cohort = {c: min((x.month for x in own if x.month), default=None) for (c,), own in grouped(self.bought, "customer_id").items()}
        for (c, invoice), own in grouped([x for x in self.bought if x.invoice_date], "customer_id", "invoice").items():
            self.orders[c][invoice] = min(x.invoice_date for x in own)
        self.country = {}
        for (c,), own in grouped(self.bought, "customer_id").items():
            count = Counter(x.country for x in own if x.country is not None)
            self.country[c] = (min(count, key=lambda k: (-count[k], k), default=None), len(count))
        self.months = {(x.customer_id, x.month) for x in self.bought}
        self.rfm = scored(self.lines)
        self.spark, self.folder = spark, folder

    @cached_property
    def clv(self):
        """Lifetime values as stored; they have hand-worked tests of their own."""
        return {r.customer_id: r for r in jobs.customer_clv_job(self.spark, self.folder).collect()}

    def segment(self, x):
        return self.rfm[x.customer_id][-1]


def sessions(shop):
    for (c,), own in grouped([x for x in shop.bought if x.invoice_date], "customer_id").items():
        own.sort(key=lambda x: x.invoice_date)
        starts = [0] + [k for k in range(1, len(own)) if own[k].invoice_date - own[k - 1].invoice_date > dt.timedelta(minutes=30)] + [len(own)]
        for a, b in zip(starts, starts[1:], strict=False):
            yield c, own[a].invoice_date, own[b - 1].invoice_date, len({x.invoice for x in own[a:b]}), total(x.revenue for x in own[a:b])


def retention(shop, place=lambda c: ()):
    """(place..., cohort, period): (active, size)."""
    cells = Counter((*place(c), shop.cohort[c], months_between(m, shop.cohort[c])) for c, m in shop.months if shop.cohort[c])
    return {k: (n, cells[*k[:-1], 0]) for k, n in cells.items()}


def heatmap(shop, cell):
    cells = retention(shop)
    for cohort in {k[0] for k in cells}:
        size = cells[cohort, 0][1]
        yield cohort, f"{cohort:%Y-%m} (n={size})", *(cell(*cells[cohort, p]) if (cohort, p) in cells else None for p in range(13))


def cohort_revenue(shop):
    cells = grouped([x for x in shop.dated if shop.cohort.get(x.customer_id) and x.month >= shop.cohort[x.customer_id]],
                    lambda x: shop.cohort[x.customer_id], lambda x: months_between(x.month, shop.cohort[x.customer_id]))
    return {k: total(x.revenue for x in own) for k, own in cells.items()}


def cumulative(shop):
    revenue, sizes, last = cohort_revenue(shop), Counter(filter(None, shop.cohort.values())), max(x.month for x in shop.dated)
    for cohort, size in sizes.items():
        so_far = Decimal(0)
        for period in range(months_between(last, cohort) + 1):
            so_far += revenue.get((cohort, period)) or 0
            yield cohort, period, size, so_far, ratio(so_far, size, 2)


def repeats(shop):
    for (cohort,), own in grouped([c for c in shop.orders if shop.cohort[c]], shop.cohort.get).items():
        again = sum(any(min(t.values()) < x <= min(t.values()) + 90 * DAY for x in t.values()) for t in (shop.orders[c] for c in own))
        yield cohort, len(own), again, ratio(100 * again, len(own), 1)


def second_orders(shop):
    waits = defaultdict(list)
    for c, own in shop.orders.items():
        days = [t.date() for t, _ in sorted((t, i) for i, t in own.items())]
        if len(days) > 1:
            waits[shop.cohort[c]].append((days[1] - days[0]).days)
    return [(cohort, len(w), sorted(w)[(len(w) + 1) // 2 - 1], sum(d <= 30 for d in w)) for cohort, w in waits.items()]


def gaps(shop):
    for c, own in shop.orders.items():
        days = sorted(t.date() for t in own.values())
        if len(days) > 1:
            yield c, len(days), ratio((days[-1] - days[0]).days, len(days) - 1, 1), max((b - a).days for a, b in zip(days, days[1:], strict=False))


def kpis(shop):
    for (m,), own in grouped(shop.dated, "month").items():
        bought, orders = [x for x in own if x.bought], {x.invoice for x in own if x.bought}
        yield (m, total(x.revenue for x in own), len(orders), len({x.customer_id for x in bought}), list(shop.cohort.values()).count(m),
               len({x.invoice for x in own if x.returned}), ratio(total(x.revenue for x in bought), len(orders), 2))


def new_and_returning(shop):
    for (m,), own in grouped([x for x in shop.bought if x.month], "month").items():
        parts = [[x for x in own if (shop.cohort[x.customer_id] == m) is new] for new in (True, False)]
        yield m, *(total(x.revenue for x in p) or 0 for p in parts), *(len({x.customer_id for x in p}) for p in parts)


def prices(shop):
    for (code, m), own in grouped([x for x in shop.bought if x.month and x.quantity is not None], "stock_code", "month").items():
        units = sum(x.quantity for x in own)
        yield code, m, min(x.price for x in own), max(x.price for x in own), units, ratio(sum(x.revenue for x in own), units, 4)


def return_rates(shop):
    for (code,), own in grouped(shop.lines, "stock_code").items():
        sold, back = total(x.quantity for x in own if x.bought) or 0, -(total(x.quantity for x in own if x.returned) or 0)
        yield code, sold, back, total(x.revenue for x in own), ratio(back, sold, 4)


def cancellations(shop):
    for (m,), own in grouped(shop.dated, "month").items():
        back = [x for x in own if x.returned]
        value, sales = -(total(x.revenue for x in back) or 0), total(x.revenue for x in own if x.bought) or 0
        yield m, len(back), len({x.invoice for x in back}), value, sales, ratio(100 * value, sales, 1)


def quality(shop):
    raw = shop.raw
    return [(len(raw), len(raw) - len(shop.distinct), sum(x.customer_id is None for x in raw), sum(x.price is None or x.price <= 0 for x in raw),
             sum(not x.stock_code or not "0" <= x.stock_code[0] <= "9" for x in raw), sum(x.returned is True for x in raw), sum(x.invoice_date is None for x in raw), len(shop.lines))]


def country_segments(shop):
    for (country, segment), own in grouped(shop.rfm, lambda c: shop.country[c][0], lambda c: shop.rfm[c][-1]).items():
        money = [shop.rfm[c][2] for c in own]
        yield country, segment, len(own), total(money), mean(money, 2), mean([shop.rfm[c][0] for c in own], 0)


def cohort_values(shop):
    for (cohort, segment), own in grouped(shop.clv.values(), lambda r: shop.cohort[r.customer_id], "rfm_segment").items():
        yield cohort, segment, len(own), mean([r.historical_clv for r in own], 2), mean([r.total_estimated_clv for r in own], 2)


def value(shop, c):
    return shop.clv[c].total_estimated_clv if c in shop.clv else None


def win_back(shop):
    low = lambda v: (v is None, -(v or 0))
    best = sorted((c for c, r in shop.rfm.items() if r[-1] == "At Risk"), key=lambda c: (low(shop.rfm[c][2]), low(value(shop, c)), c))[:100]
    return [(k, c, *shop.rfm[c][:3], value(shop, c)) for k, c in enumerate(best, start=1)]


def segment_revenue(shop):
    for (m, segment), own in grouped([x for x in shop.dated if x.customer_id in shop.rfm], "month", shop.segment).items():
        bought = [x for x in own if x.bought]
        yield m, segment, total(x.revenue for x in own), len({x.customer_id for x in bought}), len({x.invoice for x in bought})


def top_products(shop):
    ranked = defaultdict(list)
    for (segment, code), own in grouped([x for x in shop.lines if x.customer_id in shop.rfm], shop.segment, "stock_code").items():
        if (revenue := total(x.revenue for x in own)) is not None:
            ranked[segment].append((-revenue, code, len({x.customer_id for x in own if x.bought})))
    return [(s, k, code, -r, n) for s, rows in ranked.items() for k, (r, code, n) in enumerate(sorted(rows)[:10], start=1)]


def profiles(shop):
    lines, bought = grouped(shop.lines, "customer_id"), grouped([x for x in shop.bought if x.invoice_date], "customer_id")
    for c, r in shop.rfm.items():
        times = [x.invoice_date for x in bought.get((c,), [])]
        yield c, r[-1], *r[:3], shop.cohort[c], value(shop, c), shop.country[c][0], min(times, default=None), max(times, default=None), len(lines[c,])


def migration(shop):
    before = scored([x for x in shop.dated if x.invoice_date < dt.datetime(2023, 1, 1)])
    moves = grouped(set(before) | set(shop.rfm), lambda c: before[c][-1] if c in before else None, lambda c: shop.rfm[c][-1] if c in shop.rfm else None)
    return [(*k, len(own), total(shop.rfm[c][2] for c in own if c in shop.rfm)) for k, own in moves.items()]


def history(shop):
    m, last = min(x.month for x in shop.dated), max(x.month for x in shop.dated)
    while m <= last:
        after = month(m + 32 * DAY)
        for c, r in scored([x for x in shop.dated if x.invoice_date.date() < after]).items():
            yield m, c, *r
        m = after


def trend(shop):
    return [(*k, len(own), total(r[4] for r in own)) for k, own in grouped(history(shop), lambda r: r[0], lambda r: r[-1]).items()]


def transitions(shop):
    segment = {r[:2]: r[-1] for r in history(shop)}
    first = min(x.month for x in shop.dated)
    moves = Counter((segment.get((month(m - DAY), c)), s) for (m, c), s in segment.items() if m > first)
    leaving = Counter()
    for (a, _), n in moves.items():
        leaving[a] += n
    return [(a, b, n, n / leaving[a]) for (a, b), n in moves.items()]


def daily(shop):
    for (day,), own in grouped(shop.dated, lambda x: x.invoice_date.date()).items():
        yield day, len(own), total(x.revenue for x in own), len({x.invoice for x in own if x.bought})


def hourly(shop):
    arrivals, first = grouped(range(len(shop.raw)), shop.loaded.__getitem__), {}
    watermark = latest = None
    for arrival in sorted(arrivals):
        rows = [shop.raw[k] for k in arrivals[arrival]]
        for x in rows:
            first.setdefault(x.values, watermark)
        latest = max([latest, *(x.invoice_date for x in rows)], key=lambda t: t or dt.datetime.min)
        watermark = latest and latest - 3 * DAY
    on_time = [x for x in shop.dated if first[x.values] is None or x.invoice_date >= first[x.values]]
    for (hour, country), own in grouped(on_time, lambda x: x.invoice_date.replace(minute=0, second=0, microsecond=0), "country").items():
        yield hour, hour + dt.timedelta(hours=1), country, len(own), total(x.revenue for x in own)


def first_purchases(shop):
    for c, own in shop.orders.items():
        at = min(own.values())
        yield c, at, min(x.invoice for x in shop.bought if x.customer_id == c and x.invoice_date == at), month(at)


def invoices(shop):
    for (invoice, c), own in grouped([x for x in shop.lines if x.invoice is not None], "invoice", "customer_id").items():
        yield (invoice, c, min((x.invoice_date for x in own if x.invoice_date), default=None), own[0].returned, len(own), total(x.quantity for x in own), total(x.revenue for x in own))


REPORTS = {
    "clean_lines": lambda s: [(*x.values, x.returned, x.revenue) for x in s.lines],
    "materialize_stage": lambda s: [(*x.values, x.returned, x.revenue) for x in s.lines],
    "filter_valid_lines": lambda s: [x.values for x in s.raw if not x.problem],
    "quarantine_invalid_lines": lambda s: [(*x.values, x.problem) for x in s.distinct if x.problem],
    "data_quality_report": quality,
    "snapshot_date": lambda s: [(max(x.invoice_date for x in s.dated).date() + DAY,)],
    "customer_rfm": lambda s: [(c, *r) for c, r in s.rfm.items()],
    "customer_main_country": lambda s: [(c, *k) for c, k in s.country.items()],
    "monthly_activity": lambda s: s.months,
    "period_counts": lambda s: [(*k, n) for k, n in Counter((s.cohort[c], months_between(m, s.cohort[c]) if s.cohort[c] else None) for c, m in s.months).items()],
    "cohort_retention": lambda s: [(*k, n, size, ratio(100 * n, size, 1)) for k, (n, size) in retention(s).items()],
    "retention_by_country": lambda s: [(*k, n, size, ratio(100 * n, size, 1)) for k, (n, size) in retention(s, lambda c: s.country[c][:1]).items()],
    "retention_heatmap": lambda s: heatmap(s, lambda n, size: ratio(100 * n, size, 1)),
    "retention_heatmap_counts": lambda s: heatmap(s, lambda n, size: n),
    "cohort_revenue_retention": lambda s: [(*k, v, ratio(100 * v, r[k[0], 0], 1) if v is not None and (k[0], 0) in r else None) for r in [cohort_revenue(s)] for k, v in r.items()],
    "cohort_cumulative_revenue": cumulative,
    "repeat_within_90_days": repeats,
    "second_purchase_timing": second_orders,
    "inter_purchase_gaps": gaps,
    "invoice_totals": invoices,
    "monthly_kpis": kpis,
    "new_vs_returning_revenue": new_and_returning,
    "price_history": prices,
    "product_return_rates": return_rates,
    "cancellation_summary": cancellations,
    "country_segment_summary": country_segments,
    "segment_clv_by_cohort": cohort_values,
    "win_back_targets": win_back,
    "segment_monthly_revenue": segment_revenue,
    "top_products_by_segment": top_products,
    "customer_profile": profiles,
    "export_segment_lists": lambda s: [(r[-1], c, r[0], r[2], value(s, c)) for c, r in s.rfm.items()],
    "segment_migration": migration,
    "customer_segment_history": history,
    "monthly_segment_trend": trend,
    "segment_transition_rates": transitions,
    "shopping_sessions": sessions,
    "stream_clean_lines": lambda s: [(*x.values, x.returned, x.revenue) for x in s.lines],
    "stream_shopping_sessions": sessions,
    "stream_daily_revenue": daily,
    "stream_first_purchases": first_purchases,
    "stream_hourly_country_revenue": hourly,
}


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return Shop(spark, str(data_root / "odd"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_follows_its_rules(spark, data_root, shop, name):
    found = getattr(jobs, f"{name}_job")(spark, str(data_root / "odd")).collect()
    expected = [tuple(r) for r in REPORTS[name](shop)]
    assert as_bag(found) == as_bag(expected), diff(found, expected)
