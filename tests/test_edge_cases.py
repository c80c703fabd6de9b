"""Reports on a small hand-built fixture whose answers are worked out by
hand: band boundaries, repeated prior lines, a two-offer bill, offer text
that differs only in case or spacing, weekend days, day 15 in and day 16
out, ties, an orphan usage row, a missing reading and a threshold met
exactly.  Names and values are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from subscriber_analytics.plans import billing, cohorts, usage
from subscriber_analytics.schemas import INVOICES, OFFERS, SUBSCRIBERS, USAGE_DAILY

MAY, JUNE = dt.date(2026, 5, 31), dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def t(spark):
    people = [(1, "Ada", 25, "F"), (2, "Ben", 26, "M"), (3, "Cy", 40, "M"), (4, "Di", 41, "F"),
              (5, "Eli", 65, "M"), (6, "Flo", 66, "F"), (7, "Gus", 17, "M"), (8, "Hal", None, "M")]
    subscribers = spark.createDataFrame(
        [(c, n, a, s, "P", "Land", dt.date(2020, 1, 1)) for c, n, a, s in people], SUBSCRIBERS)
    offers = spark.createDataFrame([
        (1, "basic", D("20.00"), None), (2, "max datos ilimitados", D("50.50"), None),
        (3, "Datos Ilimitados promo", D("30.00"), None), (4, "datos  ilimitados", D("10.00"), None)], OFFERS)
    may = [(1, 2, "50.50"), (1, 2, "50.50"), (2, 1, "20.00"), (3, 1, "20.00"), (3, 3, "30.00"), (7, 1, "20.00")]
    june = [(1, 2, "50.50"), (2, 1, "22.00"), (3, 1, "20.00"), (4, 2, "50.50"), (4, 3, "30.00"), (5, 1, "20.00"),
            (6, 1, "20.00")]
    invoices = spark.createDataFrame([(c, o, D(a), MAY) for c, o, a in may] +
                                     [(c, o, D(a), JUNE) for c, o, a in june], INVOICES)

    def u(c, day, data, sms, mob, land):
        d = dt.date(2026, 6, day)
        return (c, f"+999 60000{c}", d, data, sms, mob, land, dt.datetime.combine(d + dt.timedelta(days=1), dt.time(7)))

    rows = [u(1, 5, 20000, 0, 10, 0), u(1, 8, 480, 0, 10, 0), u(2, 7, 100, 1, 20, 0), u(2, 20, 900, 2, 0, 0),
            u(3, 15, 100, 0, 40, 0), u(3, 16, None, None, 0, 0), u(4, 11, 300, 4, 5, 7), u(6, 12, 50, 8, 0, 0),
            u(99, 5, 5000, 0, 0, 0)]
    use = spark.createDataFrame(rows, USAGE_DAILY)
    return type("T", (), {"subscribers": subscribers, "offers": offers, "invoices": invoices, "usage": use})


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_age_bands(t):
    bands = by(usage.subscriber_age_bands(t.subscribers), "customer_id")
    assert [bands[c]["age_band"] for c in range(1, 9)] == [1, 2, 2, 3, 3, 4, 1, 4]


def test_multi_contract(t):
    got = by(billing.multi_contract_customers(t.invoices, t.subscribers), "customer_id")
    assert {c: r["contracts"] for c, r in got.items()} == {1: 2, 3: 2}
    assert billing.multi_contract_customer_count(t.invoices, t.subscribers).collect()[0]["customers"] == 2


def test_loyalty_discount_keeps_rows_and_rounds_half_up(t):
    rows = billing.loyalty_discount(t.invoices).collect()
    assert len(rows) == 7
    disc = {(r.customer_id, r.offer_id): r.discounted_amount for r in rows}
    assert disc[(1, 2)] == D("46.97") and disc[(3, 1)] == D("18.60") and disc[(2, 1)] == D("22.00")
    assert disc[(4, 2)] == D("50.50")
    by_customer = {(r.customer_id, r.offer_id): r.discounted_amount
                   for r in billing.loyalty_discount_by_customer(t.invoices).collect()}
    assert by_customer[(2, 1)] == D("20.46") and by_customer[(4, 3)] == D("30.00")


def test_surcharge_matches_phrase_exactly(t):
    rows = billing.offer_surcharge(billing.loyalty_discount(t.invoices), t.offers).collect()
    got = {(r.customer_id, r.offer_id): (r.amount, r.discounted_amount) for r in rows}
    assert got[(1, 2)] == (D("58.08"), D("54.02"))
    assert got[(4, 2)] == (D("58.08"), D("58.08"))
    assert got[(4, 3)] == (D("30.00"), D("30.00"))
    assert {r.offer_id for r in billing.offers_matching_keyword(t.offers).collect()} == {2}


def test_repriced_lines(t):
    assert [(r.customer_id, r.amount) for r in billing.repriced_contract_lines(t.invoices).collect()] == [(2, D("22.00"))]


def test_means_over_rows_ignore_missing_readings(t):
    got = by(usage.usage_by_age_band(t.usage, t.subscribers), "age_band")
    assert {b: r["avg_data_mb"] for b, r in got.items()} == {1: D("10240.00"), 2: D("366.67"), 3: D("300.00"),
                                                             4: D("50.00")}
    assert got[2]["avg_sms"] == D("1.00") and got[2]["avg_mobile_min"] == D("15.00")


def test_weekend_is_friday_to_sunday(t):
    got = by(usage.weekend_usage_by_sex(t.usage, t.subscribers), "sex")
    assert (got["F"]["weekend_data_mb"], got["F"]["weekend_mobile_min"]) == (20050, 10)
    assert (got["M"]["weekend_data_mb"], got["M"]["weekend_mobile_min"]) == (1000, 20)


def test_top_user_first_fifteen_days_keeps_ties(t):
    got = by(usage.top_data_user_by_age_band(t.usage, t.subscribers), "customer_id")
    assert {c: r["total_data_mb"] for c, r in got.items()} == {1: 20480, 2: 100, 3: 100, 4: 300, 6: 50}


def test_new_customer_minutes(t):
    got = by(cohorts.new_customer_minutes(t.invoices, t.usage, t.subscribers), "customer_id")
    assert {c: (r["total_amount"], r["total_minutes"]) for c, r in got.items()} == {
        4: (D("80.50"), 12), 6: (D("20.00"), 0)}


def test_days_without_sms(t):
    got = by(cohorts.retained_days_without_sms(t.invoices, t.usage, t.subscribers), "customer_id")
    assert {c: r["days_without_sms"] for c, r in got.items()} == {1: 2, 3: 1}
    got = by(cohorts.retained_days_without_sms(t.invoices, t.usage, t.subscribers, include_zero=True), "customer_id")
    assert {c: r["days_without_sms"] for c, r in got.items()} == {1: 2, 2: 0, 3: 1}


def test_value_score_with_an_all_zero_measure(t):
    got = by(cohorts.customer_value_score(t.invoices, t.usage, t.subscribers), "customer_id")
    assert {c: r["score"] for c, r in got.items()} == {1: D("0.50"), 2: D("0.25"), 3: D("0.40"), 6: D("0.10")}
    got = by(cohorts.customer_value_score(t.invoices, t.usage, t.subscribers, scale=3), "customer_id")
    assert {c: r["score"] for c, r in got.items()} == {1: D("0.500"), 2: D("0.252"), 3: D("0.401"), 6: D("0.101")}


def test_threshold_met_exactly_and_unreached_bands(t):
    got = by(usage.data_threshold_date(t.usage, t.subscribers), "age_band")
    assert {b: (r["threshold_date"], r["top_k_total_mb"]) for b, r in got.items()} == {
        1: (dt.date(2026, 6, 8), 20480), 2: (None, 1100), 3: (None, 300), 4: (None, 50)}


def test_cohorts_partition_current_customers(t):
    retained = {r.customer_id for r in cohorts.retained_customers(t.invoices).collect()}
    new = {r.customer_id for r in cohorts.new_customer_invoices(t.invoices).collect()}
    churned = {r.customer_id for r in cohorts.churned_customers(t.invoices).collect()}
    assert retained == {1, 2, 3} and new == {4, 5, 6} and churned == {7}


def test_orphans(t):
    assert [r.customer_id for r in usage.orphan_usage_rows(t.usage, t.subscribers).collect()] == [99]


def test_results_do_not_depend_on_partitioning(t):
    spread = t.usage.repartition(7)
    a = usage.data_threshold_date(t.usage, t.subscribers).collect()
    b = usage.data_threshold_date(spread, t.subscribers).collect()
    assert sorted(a) == sorted(b)
