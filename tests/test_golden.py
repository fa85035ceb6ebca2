"""Hand-checked golden rows: thirty invoice lines (made up for the test) that
reach all nine segments, several half-cent ties, a return-only customer, a
duplicate row, a non-product code, a zero and a negative price. Expected values
were worked out by hand in exact fractions from the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retail_lifecycle.operators import cleaning, clv, cohorts, quality, rfm, segments
from retail_lifecycle.sources.tables import INVOICE_LINES_SCHEMA, conform

GOLDEN_CSV = """\
1001,85123A,mug,1,2020-01-05 09:00:00,2.50,1,UK
1002,20001,pen,1,2020-11-02 10:00:00,1.25,2,UK
1003,20001,pen,2,2021-03-01 23:59:00,1.25,3,UK
C1003,20001,pen,-4,2021-03-02 08:00:00,1.25,3,UK
1004,20002,,4,2020-01-31 18:00:00,5.00,4,FR
1004,20002,,4,2020-01-31 18:00:00,5.00,4,FR
1005,20003,lamp,2,2020-11-15 12:00:00,20.00,5,FR
1005,20001,pen,4,2020-11-15 12:00:00,1.25,5,FR
1006,20002,tray,5,2021-01-10 11:00:00,5.00,6,DE
1006,POST,postage,1,2021-01-10 11:00:00,18.00,6,DE
1007,20002,tray,6,2020-02-01 00:00:00,5.00,7,UK
1007,20004,sample,1,2020-02-01 00:00:00,0.00,7,UK
1008,20003,lamp,5,2020-02-29 14:00:00,20.00,8,UK
1009,20002,tray,5,2020-01-31 23:00:00,5.00,9,UK
1010,20005,vase,1,2020-04-01 09:00:00,25.01,9,UK
1011,20002,tray,6,2020-02-10 09:00:00,5.00,10,UK
1012,20002,tray,6,2020-03-10 09:00:00,5.00,10,UK
1013,20003,lamp,10,2020-11-20 09:00:00,20.00,11,DE
1014,20003,lamp,10,2020-12-05 09:00:00,20.00,11,DE
1015,20003,lamp,3,2020-11-03 09:00:00,20.00,12,UK
1016,20003,lamp,3,2020-11-25 09:00:00,20.00,12,UK
1017,20003,lamp,4,2021-02-14 09:00:00,20.00,12,UK
1018,20003,lamp,10,2020-01-15 09:00:00,20.00,13,UK
1019,20003,lamp,10,2020-02-15 09:00:00,20.00,13,UK
1020,20003,lamp,10,2021-01-15 09:00:00,20.00,13,UK
1021,20003,lamp,10,2021-03-05 09:00:00,20.00,13,UK
C1021,20003,lamp,-2,2021-03-06 09:00:00,20.00,13,UK
C1022,20002,tray,-1,2021-03-09 16:00:00,5.00,14,UK
1023,20002,tray,3,2021-04-01 09:00:00,5.00,,UK
1024,20006,adjust,1,2021-04-02 09:00:00,-9.00,1,UK
"""

# customer: recency, frequency, monetary, r, f, m, fm, segment, tenure, aov, rate, projected, total
EXPECTED_CUSTOMERS = {
    1: (430, 1, "2.50", 1, 1, 1, 1, "Lost", 1, "2.50", "1.000", "1.93", "4.43"),
    2: (128, 1, "1.25", 3, 1, 1, 1, "About to Sleep", 1, "1.25", "1.000", "0.97", "2.22"),
    3: (9, 1, "-2.50", 5, 1, 1, 1, "New Customers", 1, "-2.50", "1.000", "-1.93", "-4.43"),
    4: (404, 1, "20.00", 1, 2, 2, 2, "Hibernating", 1, "20.00", "1.000", "15.46", "35.46"),
    5: (115, 1, "45.00", 3, 2, 3, 3, "Needs Attention", 1, "45.00", "1.000", "34.79", "79.79"),
    6: (59, 1, "25.00", 4, 2, 2, 2, "Potential Loyalists", 1, "25.00", "1.000", "19.33", "44.33"),
    7: (403, 1, "30.00", 1, 3, 2, 3, "Hibernating", 1, "30.00", "1.000", "23.19", "53.19"),
    8: (375, 1, "100.00", 2, 3, 4, 4, "At Risk", 1, "100.00", "1.000", "77.30", "177.30"),
    9: (343, 2, "50.01", 2, 3, 3, 3, "Hibernating", 4, "25.01", "0.500", "9.66", "59.67"),
    10: (365, 2, "60.00", 2, 4, 3, 4, "At Risk", 2, "30.00", "1.000", "23.19", "83.19"),
    11: (95, 2, "400.00", 3, 4, 5, 5, "Loyal Customers", 2, "200.00", "1.000", "154.60", "554.60"),
    12: (24, 3, "200.00", 4, 5, 4, 5, "Champions", 4, "66.67", "0.750", "38.65", "238.65"),
    13: (5, 4, "760.00", 5, 5, 5, 5, "Champions", 15, "190.00", "0.267", "39.17", "799.17"),
}

EXPECTED_RETENTION = [
    ("2020-01-01", 0, 4, 4, "100.0"), ("2020-01-01", 1, 1, 4, "25.0"), ("2020-01-01", 3, 1, 4, "25.0"),
    ("2020-01-01", 12, 1, 4, "25.0"), ("2020-01-01", 14, 1, 4, "25.0"),
    ("2020-02-01", 0, 3, 3, "100.0"), ("2020-02-01", 1, 1, 3, "33.3"),
    ("2020-11-01", 0, 4, 4, "100.0"), ("2020-11-01", 1, 1, 4, "25.0"), ("2020-11-01", 3, 1, 4, "25.0"),
    ("2021-01-01", 0, 1, 1, "100.0"), ("2021-03-01", 0, 1, 1, "100.0"),
]

EXPECTED_CURVE = [(1, 3, 11, "27.3"), (3, 2, 8, "25.0"), (12, 1, 4, "25.0")]

EXPECTED_SUMMARY = [
    ("Loyal Customers", 1, "7.7", "95", "2.0", "100.0", "400.00", "400.00", "23.7", "154.60", "554.60", "554.60"),
    ("Champions", 2, "15.4", "15", "3.5", "100.0", "480.00", "960.00", "56.8", "38.91", "518.91", "1037.82"),
    ("At Risk", 2, "15.4", "370", "1.5", "50.0", "80.00", "160.00", "9.5", "50.25", "130.25", "260.49"),
    ("Needs Attention", 1, "7.7", "115", "1.0", "0.0", "45.00", "45.00", "2.7", "34.79", "79.79", "79.79"),
    ("Hibernating", 3, "23.1", "383", "1.3", "33.3", "33.34", "100.01", "5.9", "16.10", "49.44", "148.32"),
    ("Potential Loyalists", 1, "7.7", "59", "1.0", "0.0", "25.00", "25.00", "1.5", "19.33", "44.33", "44.33"),
    ("Lost", 1, "7.7", "430", "1.0", "0.0", "2.50", "2.50", "0.1", "1.93", "4.43", "4.43"),
    ("About to Sleep", 1, "7.7", "128", "1.0", "0.0", "1.25", "1.25", "0.1", "0.97", "2.22", "2.22"),
    ("New Customers", 1, "7.7", "9", "1.0", "0.0", "-2.50", "-2.50", "-0.1", "-1.93", "-4.43", "-4.43"),
]


def _parse(row: str):
    inv, code, desc, qty, ts, price, cust, country = row.split(",")
    return (inv, code, desc or None, int(qty), dt.datetime.fromisoformat(ts), D(price),
            int(cust) if cust else None, country, "golden.csv", dt.datetime(2021, 5, 1))


@pytest.fixture(scope="module")
def raw(spark):
    rows = [_parse(r) for r in GOLDEN_CSV.strip().splitlines()]
    return conform(spark.createDataFrame(rows, INVOICE_LINES_SCHEMA), INVOICE_LINES_SCHEMA)


@pytest.fixture(scope="module")
def stages(raw):
    lines = cleaning.clean_lines(raw)
    scored = rfm.customer_rfm(rfm.rfm_scores(rfm.customer_metrics(lines)))
    cohort = cohorts.customer_cohort(lines)
    retention = cohorts.cohort_retention(cohorts.cohort_activity(lines))
    curve = clv.overall_retention_curve(retention)
    horizon = clv.expected_active_months(curve)
    values = clv.customer_clv(scored, clv.customer_tenure(lines, cohort), horizon)
    return {"lines": lines, "rfm": scored, "retention": retention, "curve": curve, "horizon": horizon,
            "clv": values, "summary": segments.segment_summary(values, scored)}


def test_profile_and_cleaning(raw, stages):
    profile = quality.load_profile(raw).first()
    assert (profile.total_rows, profile.missing_customer, profile.missing_customer_pct,
            profile.cancellation_lines) == (30, 1, D("3.3"), 3)
    assert cleaning.dedupe_lines(raw).count() == 29
    lines = stages["lines"]
    assert lines.count() == 25
    assert lines.agg(F.sum("line_revenue")).first()[0] == D("1686.26")
    assert rfm.snapshot_date(lines).first()[0] == dt.date(2021, 3, 10)


def test_customer_rfm_and_clv(stages):
    got_rfm = {r.customer_id: r for r in stages["rfm"].collect()}
    got_clv = {r.customer_id: r for r in stages["clv"].collect()}
    assert set(got_rfm) == set(EXPECTED_CUSTOMERS) == set(got_clv)
    for cid, exp in EXPECTED_CUSTOMERS.items():
        r, c = got_rfm[cid], got_clv[cid]
        assert (r.recency_days, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.fm_score,
                r.rfm_segment) == (exp[0], exp[1], D(exp[2]), *exp[3:8]), cid
        assert (c.tenure_months, c.aov, c.monthly_purchase_rate, c.projected_future_clv,
                c.total_estimated_clv) == (exp[8], D(exp[9]), D(exp[10]), D(exp[11]), D(exp[12])), cid
    assert stages["rfm"].agg(F.sum("monetary")).first()[0] == D("1691.26")


def test_retention_curve_and_horizon(stages):
    got = sorted((str(r.cohort_month), r.period_number, r.active_customers, r.cohort_size, str(r.retention_pct))
                 for r in stages["retention"].collect())
    assert got == sorted(EXPECTED_RETENTION)
    curve = sorted((r.period_number, r.active_customers, r.total_customers, str(r.retention_pct))
                   for r in stages["curve"].collect())
    assert curve == EXPECTED_CURVE
    assert stages["horizon"].first()[0] == D("0.773")


def test_headline_retention(stages):
    got = {r.period_number: r.avg_retention_pct for r in cohorts.headline_retention(stages["retention"]).collect()}
    assert got == {1: D("27.8"), 3: D("25.0")}


def test_segment_summary_and_matrix(stages):
    rows = stages["summary"].collect()
    got = [tuple(str(v) if not isinstance(v, (int, str)) else v for v in r) for r in rows]
    assert got == EXPECTED_SUMMARY
    matrix = {r.customers: r.bubble_size for r in segments.segment_priority_matrix(stages["summary"]).collect()}
    assert matrix[1] == pytest.approx(300 + 2500 / 3)
    assert matrix[2] == pytest.approx(300 + 5000 / 3)
    assert matrix[3] == pytest.approx(2800.0)
