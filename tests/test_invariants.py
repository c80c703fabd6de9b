"""Properties that hold on any input: row counts, partitions of the
customers, value ranges, ordering and independence from partitioning."""

import pytest
from pyspark.sql import functions as F

from subscriber_analytics import jobs, operator_jobs
from subscriber_analytics.operators import relational as rel
from subscriber_analytics.plans import billing, cohorts, usage
from subscriber_analytics.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, data_root, request):
    return Tables(spark, f"{data_root}/{request.param}")


def test_discount_and_surcharge_keep_every_line(t):
    june = billing.month_lines(t.invoices, "2026-06").count()
    discounted = billing.loyalty_discount(t.invoices)
    assert discounted.count() == june
    assert billing.offer_surcharge(discounted, t.offers).count() == june
    assert billing.loyalty_discount_all_months(t.invoices).count() == t.invoices.count()


def test_new_and_retained_partition_the_current_customers(t):
    current = {r[0] for r in billing.month_lines(t.invoices, "2026-06").select("customer_id").distinct().collect()}
    retained = {r[0] for r in cohorts.retained_customers(t.invoices).collect()}
    new = {r[0] for r in cohorts.new_customer_invoices(t.invoices).select("customer_id").distinct().collect()}
    assert retained | new == current and not retained & new


def test_scores_lie_between_zero_and_one(t):
    scores = [r.score for r in cohorts.customer_value_score(t.invoices, t.usage_daily, t.subscribers).collect()]
    assert scores and all(0 <= float(s) <= 1 for s in scores)


def test_threshold_date_is_null_exactly_below_the_threshold(t):
    for r in usage.data_threshold_date(t.usage_daily, t.subscribers).collect():
        assert (r.threshold_date is None) == (r.top_k_total_mb < usage.THRESHOLD_MB)


def test_shares_of_a_band_add_up_to_one(t):
    rows = usage.customer_share_of_band_data(t.usage_daily, t.subscribers)
    for r in rows.groupBy("age_band").agg(F.sum("share").alias("s"), F.max("band_total_mb").alias("b")).collect():
        assert r.b == 0 or abs(r.s - 1.0) < 1e-9


def test_quarantine_and_accepted_cover_every_record_once(spark, t):
    from subscriber_analytics.plans import ingest
    checked = ingest.checked_feed(t.invoice_feed)
    accepted = ingest.accepted_invoices(checked).select("record_id")
    rejected = ingest.quarantined_invoices(checked).select("record_id")
    assert accepted.join(rejected, "record_id").count() == 0
    assert accepted.count() + rejected.count() == t.invoice_feed.select("record_id").distinct().count()


def test_clean_usage_has_one_row_per_line_day(t):
    from subscriber_analytics.plans import ingest
    cleaned = ingest.clean_usage(t.usage_daily)
    assert cleaned.count() == t.usage_daily.select("line_id", "usage_date").distinct().count()


def test_preview_is_in_report_order(spark, sf001):
    rows = jobs.invoice_preview(spark, sf001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.customer_id, -r.amount, r.offer_id if r.offer_id is not None else float("inf")) for r in rows]
    assert keys == sorted(keys)


def test_sort_rows_orders_globally(spark, sf001):
    rows = operator_jobs.sort_rows(spark, sf001).collect()
    keys = [(r.customer_id, -r.amount) for r in rows]
    assert keys == sorted(keys)


def test_top_customers_are_ranked(spark, sf001):
    rows = jobs.top_data_customers(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert [r.total_data_mb for r in rows] == sorted((r.total_data_mb for r in rows), reverse=True)


def test_null_keys_never_match(spark):
    left = spark.createDataFrame([(1,), (None,), (2,)], "k long")
    right = spark.createDataFrame([(None,), (2,), (2,)], "k long")
    assert sorted(r.k for r in rel.intersect_keys(left, right, ["k"]).collect()) == [2]
    flagged = {r.k: r.hit for r in rel.join_match_flag(left, right, ["k"], "hit").collect()}
    assert flagged == {1: False, None: False, 2: True}


def test_count_where_can_keep_zero_groups(spark):
    df = spark.createDataFrame([(1, 0), (1, 3), (2, 5), (3, None)], "k long, sms long")
    kept = {r.k: r.n for r in rel.count_where(df, ["k"], F.col("sms") == 0, "n", include_zero=True).collect()}
    assert kept == {1: 1, 2: 0, 3: 0}
    assert {r.k for r in rel.count_where(df, ["k"], F.col("sms") == 0, "n").collect()} == {1}


@pytest.mark.parametrize("name", ["usage_by_age_band", "data_threshold_crossings", "customer_value_score",
                                  "loyalty_discount", "monthly_cohort_counts"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name, monkeypatch):
    def rows():
        return sorted(map(repr, getattr(jobs, name)(spark, sf001).collect()))

    base = rows()
    original = Tables.__getattr__

    def spread(self, table):
        return original(self, table).repartition(13)

    monkeypatch.setattr(Tables, "__getattr__", spread)
    assert rows() == base
