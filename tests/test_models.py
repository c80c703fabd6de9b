"""Models on small tables built here (all values are made up for the tests):
the forecast against a brute-force least-squares fit, the segments against
planted usage profiles, and churn scores on a held-out month."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from subscriber_analytics.plans import models
from subscriber_analytics.schemas import INVOICES, USAGE_DAILY


def _usage_rows(customer, line, days, data, sms=0, mobile=0, landline=0, start=dt.date(2026, 1, 1)):
    return [(customer, line, start + dt.timedelta(days=i), data, sms, mobile, landline,
             dt.datetime.combine(start + dt.timedelta(days=i + 1), dt.time(6))) for i in range(days)]


def test_forecast_matches_brute_force_fit(spark):
    rows = []
    rng = random.Random(3)
    per_customer = {}
    for customer in range(1, 6):
        months = list(range(1 + customer % 3, 7))
        for m in months:
            first = dt.date(2026, m, 1)
            days = (dt.date(2026, m + 1, 1) - first).days if m < 12 else 31
            daily = rng.randint(50, 900)
            rows += _usage_rows(customer, f"+999 6{customer}", days, daily, start=first)
            per_customer.setdefault(customer, []).append((m - 6, daily))
    # A repeated row and a re-issue must not change a month's total.
    rows.append(rows[0])
    usage = spark.createDataFrame(rows, USAGE_DAILY)
    got = {r["customer_id"]: r for r in models.next_month_data_forecast(usage).collect()}
    for customer, points in per_customer.items():
        x = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[1] for p in points], dtype=float)
        slope, intercept = np.polyfit(x, y, 1) if len(x) > 1 else (0.0, y[0])
        expected = max(intercept + slope, 0.0) * 31
        assert abs(got[customer]["forecast_data_mb"] - expected) <= 1.0
        assert got[customer]["history_months"] == len(points)


def test_segments_recover_planted_profiles(spark):
    rows = []
    for c in range(1, 31):
        rows += _usage_rows(c, f"+999 7{c}", 60, data=20000 + c, sms=1, mobile=5)
    for c in range(31, 61):
        rows += _usage_rows(c, f"+999 7{c}", 60, data=10, sms=2, mobile=300 + c, landline=60)
    for c in range(61, 91):
        rows += _usage_rows(c, f"+999 7{c}", 60, data=0, sms=0, mobile=0)
    usage = spark.createDataFrame(rows, USAGE_DAILY)
    seg = {r["customer_id"]: r["segment"] for r in models.usage_segments(usage, k=3).collect()}
    assert {seg[c] for c in range(1, 31)} == {"data-heavy"}
    assert {seg[c] for c in range(31, 61)} == {"voice-heavy"}
    assert {seg[c] for c in range(61, 91)} == {"idle"}


def test_churn_scores_rank_held_out_churners_higher(spark):
    rng = random.Random(5)
    invoices, usage = [], []
    for c in range(1, 301):
        loyal = c % 2 == 0
        last = 6 if loyal else rng.randint(2, 6)
        for m in range(1, last + 1):
            invoices.append((c, 4000 + c % 7, 30 + (c % 5) * 10 + 0.5, dt.date(2026, m, 28)))
            # Customers about to leave barely use the line in their last month.
            daily = 5 if (not loyal and m == last) else 400 + rng.randint(0, 200)
            usage += _usage_rows(c, f"+999 8{c}", 3, daily, start=dt.date(2026, m, 1))
    inv = spark.createDataFrame(invoices, "customer_id long, offer_id long, amount double, invoice_date date").select(
        *[F.col(f.name).cast(f.dataType) for f in INVOICES.fields])
    use = spark.createDataFrame(usage, USAGE_DAILY)
    scored = models.churn_propensity(inv, use, score_month="2026-05", train_months=3)
    features = models.customer_month_features(inv, use).filter("month = '2026-05'").select("customer_id", "churned")
    pairs = [(r["churn_probability"], r["churned"]) for r in scored.join(features, "customer_id").collect()]
    pos = [p for p, y in pairs if y == 1.0]
    neg = [p for p, y in pairs if y == 0.0]
    assert pos and neg
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert wins / (len(pos) * len(neg)) > 0.8
