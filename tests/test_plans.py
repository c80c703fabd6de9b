"""Physical-plan properties the reports rely on to scale."""

import pytest

from subscriber_analytics import jobs
from subscriber_analytics.plans import customer_matching


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_REPORTS = [
    "usage_by_age_band", "monthly_usage_by_age_band", "weekend_usage_by_sex", "top_data_user_by_age_band",
    "monthly_top_data_user_by_band", "data_threshold_date", "monthly_data_threshold_date", "data_threshold_crossings",
    "customer_peak_data_days", "customer_running_data", "customer_share_of_band_data", "top_data_customers",
    "top_data_customers_per_province", "usage_by_iso_weekday", "usage_by_province_month", "customer_usage_profile",
    "line_activity_gaps", "usage_quality_by_day", "orphan_usage_rows", "multi_contract_customers",
    "loyalty_discount", "loyalty_discount_all_months", "loyalty_discount_totals", "offer_surcharge",
    "repriced_contract_lines", "invoice_preview", "arpu_by_age_band", "offer_mix_by_age_band",
    "new_customer_minutes", "retained_days_without_sms", "customer_value_score", "customer_month_summary",
    "monthly_cohort_counts", "subscriber_field_issues", "approx_data_quantiles_by_band", "upsert_subscribers",
    "subscriber_history",
]


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_in_the_plan(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


@pytest.mark.parametrize("name", ["top_data_user_by_age_band", "data_threshold_date",
                                  "top_data_customers_per_province", "monthly_top_data_user_by_band"])
def test_top_k_runs_as_partial_group_limit(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["customer_value_score", "top_data_customers", "customer_share_of_band_data"])
def test_no_single_partition_window_or_cross_join(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if line.strip().startswith(("+- Window", "Window")) and "SinglePartition" in "".join(lines[i:i + 4]):
            # Only the numbering of an already-limited top list may be a single-partition window.
            assert name == "top_data_customers" and "TakeOrderedAndProject" in plan


def test_month_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.usage_by_age_band(spark, sf001))
    assert "PushedFilters: [IsNotNull(usage_date), GreaterThanOrEqual(usage_date,2026-06-01)" in plan


def test_keyword_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.offers_matching_keyword(spark, sf001))
    assert "StringContains(description,datos ilimitados)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.usage_by_iso_weekday(spark, sf001))
    assert "ReadSchema: struct<usage_date:date,data_mb:bigint,sms:bigint,mobile_min:bigint,landline_min:bigint>" in plan


def test_usage_joins_the_master_after_aggregating(spark, sf001):
    plan = plan_of(jobs.usage_by_age_band(spark, sf001))
    join_at = plan.index("Join")
    assert "partial_sum" in plan[join_at:], "usage must be aggregated below the join"


def test_forms_of_names_are_not_sent_to_every_task(spark):
    names = spark.createDataFrame([("ana",), ("eva",)], "name string")
    assert "Broadcast" not in plan_of(customer_matching.similar_names(names, names))


@pytest.mark.parametrize("name", ["usage_quality_by_day"])
def test_rows_that_need_much_memory_stay_spread(spark, sf001, name):
    assert "REPARTITION_BY_NUM" in plan_of(getattr(jobs, name)(spark, sf001))
