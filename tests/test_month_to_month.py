"""Reports that compare months or tables with each other, against reference
SQL and against plain recomputation over small made-up rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from subscriber_analytics import jobs
from subscriber_analytics.plans import models, revenue, usage_changes
from subscriber_analytics.schemas import INVOICES, USAGE_DAILY
from tests.compare import assert_same, duck

CASES = {
    "monthly_revenue_bridge": revenue.MONTHLY_REVENUE_BRIDGE_SQL,
    "billing_usage_reconciliation": revenue.BILLING_USAGE_RECONCILIATION_SQL,
    "july_billing_run": revenue.JULY_BILLS_SQL,
    "closed_month_corrections": usage_changes.CLOSED_MONTH_CORRECTIONS_SQL,
    "erase_deleted_usage": usage_changes.ERASE_DELETED_USAGE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, folder):
    assert_same(getattr(jobs, name)(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), CASES[name])


def _usage(spark, rows):
    """Rows of customer, day, data and, if given, arrival and line."""
    return spark.createDataFrame(
        [(c, rest[1] if len(rest) > 1 else f"line {c}", day, data, 0, 0, None,
          rest[0] if rest else dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)) for c, day, data, *rest in rows],
        USAGE_DAILY)


def _invoices(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, offer_id long, amount double, invoice_date date").select(
        *[F.col(f.name).cast(f.dataType) for f in INVOICES.fields])


def test_corrections_follow_the_customer_of_the_final_record(spark):
    day, close = dt.date(2026, 6, 30), dt.datetime(2026, 7, 8)
    just_before = close - dt.timedelta(microseconds=1)
    usage = _usage(spark, [
        (1, day, 100, just_before, "a"), (2, day, 130, close, "a"),        # moves to another customer after the close
        (3, day, 50, dt.datetime(2026, 7, 1), "b"), (3, day, 60, just_before, "b"),  # re-issued in time
        (4, day, None, dt.datetime(2026, 7, 1), "c"), (4, day, 0, close, "c")])      # null and 0 are the same
    got = {(r.customer_id, r.month, r.data_mb_correction) for r in usage_changes.closed_month_corrections(usage).collect()}
    assert got == {(1, "2026-06", -100), (2, "2026-06", 130)}


def test_billing_run_again_replaces_the_month(spark, tmp_path):
    feed = spark.createDataFrame(
        [(1, "f", "7", "4001", "10.00", "2026-07-05", None), (2, "f", "7", None, "5.55", "2026-07-06", None),
         (2, "f", "7", None, "5.55", "2026-07-06", None), (3, "f", "x\n", None, "1", "2026-07-06", None)],
        "record_id long, source_file string, customer_id string, offer_id string, amount string, invoice_date string, "
        "loaded_at timestamp_ntz")
    earlier = _invoices(spark, [(7, 4001, 10.0, dt.date(2026, 6, 5))])
    offers = spark.createDataFrame([(4001, "fibra y datos ilimitados")], "offer_id long, description string")

    def run(batch, n):
        return [tuple(map(float, r)) for r in revenue.billing_run(
            batch, earlier, offers, "2026-07", "t_bills", "t_bills_rejected", str(tmp_path / "bills"),
            str(tmp_path / f"rejected-{n}")).collect()]

    # 10.00 less 7% is 9.30; plus 15% is 10.695, so 10.70.
    assert run(feed, 1) == run(feed, 2) == [(7, 2, 15.55, 0.70, 1.40, 16.25)]
    assert [r.reason for r in spark.read.table("t_bills_rejected").collect()] == ["bad_customer_id"]
    assert run(feed.limit(0), 3) == [] and spark.read.table("t_bills").count() == 0


def test_next_best_offers_equal_a_plain_recomputation(spark):
    june = dt.date(2026, 6, 3)
    held = {1: [1, 2], 2: [1, 2], 3: [1, 3], 4: [2], 5: [], 6: [1, 2, 3, 4, 5], 7: [4], 8: [1, 2, 3, 4, 5, 6]}
    rows = [(c, o, 1.0, june) for c, offers in held.items() for o in offers] * 2
    rows += [(5, None, 1.0, june), (5, 99, 1.0, june), (9, 1, 1.0, dt.date(2026, 5, 3))]
    catalogue = range(1, 8)
    offers = spark.createDataFrame([(o,) for o in catalogue], "offer_id long")
    holders = Counter(o for x in held.values() for o in x)
    together = Counter((a, b) for x in held.values() for a in x for b in x)

    def score(basket, o):
        overall = holders[o] / len(held)
        return sum((together[h, o] + 10 * overall) / (holders[h] + 10) for h in basket) / len(basket) if basket else overall

    got = defaultdict(list)
    for r in revenue.next_best_offers(_invoices(spark, rows), offers).orderBy("customer_id", "rank").collect():
        got[r.customer_id].append((r["rank"], r.offer_id, round(r.score, 9)))
    for c, basket in held.items():
        best = sorted((-round(score(basket, o), 9), o) for o in catalogue if o not in basket)[:3]
        assert got[c] == [(i, o, -s) for i, (s, o) in enumerate(best, 1)]
    assert got.keys() == held.keys()


def test_sets_of_offers_are_scored_in_parts_of_bounded_size(spark):
    june = dt.date(2026, 6, 3)
    invoices = _invoices(spark, [(c, o, 1.0, june) for c in range(12) for o in (c, c + 1)])
    best = revenue.next_best_offers(invoices, spark.range(20).withColumnRenamed("id", "offer_id"), sets_per_part=1)
    plan = best._jdf.queryExecution().executedPlan().toString()
    scored = [x for x in plan.splitlines() if "Exchange hashpartitioning(basket" in x and "13), REPARTITION_BY_NUM" in x]
    assert scored and best.count() == 36


def test_segment_moves_add_up(spark, sf001):
    moves = jobs.segment_migration(spark, sf001).collect()
    con = duck(sf001)
    for month in range(2, 7):
        here = [r for r in moves if r.month == f"2026-{month:02d}"]
        either = con.sql(f"SELECT count(DISTINCT customer_id) FROM usage_daily WHERE month(usage_date) IN ({month - 1}, {month})")
        assert sum(r.customers for r in here) == either.fetchall()[0][0]
        assert not any(r.from_segment is None and r.to_segment is None for r in here)
        for start in {r.from_segment for r in here}:
            assert sum(r.share for r in here if r.from_segment == start) == pytest.approx(1)


def test_months_without_use_are_idle_and_equal_use_gets_equal_segments(spark):
    rows = [(c, dt.date(2026, m, 5), 0 if c == 1 else 9000 * c) for c in range(1, 8) for m in range(1, 4)]
    rows += [(8, dt.date(2026, 2, 5), 9000 * 3), (9, dt.date(2026, 1, 9), None)]
    got = {(r.customer_id, r.usage_month): r.segment for r in models.customer_month_segments(_usage(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert {got[1, f"2026-0{m}"] for m in (1, 2, 3)} | {got[9, "2026-01"]} == {"idle"}
    assert {s for (c, _), s in got.items() if c not in (1, 9)} == {"data-heavy"}


def test_customers_who_stopped_are_forecast_without_data(spark):
    # Customer 1 stops after April; customer 2 skips April, which counts as zero.
    rows = [(1, dt.date(2026, m, 1), 3000) for m in (1, 2, 3, 4)]
    rows += [(2, dt.date(2026, m, 1), mb) for m, mb in ((3, 3100), (5, 6200), (6, 9000))]
    got = {r.customer_id: r for r in models.next_month_data_forecast(_usage(spark, rows)).collect()}
    assert (got[1].last_month_data_mb, got[1].forecast_data_mb) == (0, 0)
    # Daily rates 100, 0, 200, 300: mean 150, slope 80, so 350 a day in July.
    assert (got[2].history_months, got[2].forecast_data_mb) == (4, 350 * 31)


def test_churn_quality_bands_and_auc(spark, sf001):
    rows = sorted(jobs.churn_model_quality(spark, sf001).collect())
    billed, left = duck(sf001).sql("""
        SELECT count(*), count(*) FILTER (WHERE NOT june) FROM (
            SELECT bool_or(month(invoice_date) = 5) AS may, bool_or(month(invoice_date) = 6) AS june
            FROM invoices GROUP BY customer_id) WHERE may""").fetchall()[0]
    sizes = [r.customers for r in rows]
    assert [r.band for r in rows] == list(range(1, 11))
    assert sum(sizes) == billed and sum(r.churned for r in rows) == left
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    assert [r.mean_probability for r in rows] == sorted(r.mean_probability for r in rows)
    assert len({r.auc for r in rows}) == 1 and 0 <= rows[0].auc <= 1


def test_churn_scores_ignore_later_rows(spark, sf001):
    t = jobs.Tables(spark, sf001)
    used = t.usage_daily.where("usage_date < '2026-06-01'")
    full = {r.band: r.mean_probability for r in models.churn_model_quality(t.invoices, t.usage_daily).collect()}
    none = models.churn_model_quality(t.invoices.where("invoice_date < '2026-06-01'"), used).collect()
    assert {r.band: r.auc for r in none} == dict.fromkeys(full)  # everybody left, so there is nobody to compare with
    assert {r.band: r.mean_probability for r in none} == pytest.approx(full, abs=1e-6)
