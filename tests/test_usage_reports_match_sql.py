"""Each usage report equals its reference SQL on the sf0.01 tables."""

import pytest

from subscriber_analytics import jobs
from subscriber_analytics.plans import usage as u
from tests.compare import assert_same, duck

CASES = {
    "usage_by_age_band": u.USAGE_BY_AGE_BAND_SQL,
    "monthly_usage_by_age_band": u.MONTHLY_USAGE_BY_AGE_BAND_SQL,
    "subscriber_age_bands": u.SUBSCRIBER_AGE_BANDS_SQL,
    "weekend_usage_by_sex": u.WEEKEND_USAGE_BY_SEX_SQL,
    "top_data_user_by_age_band": u.TOP_DATA_USER_BY_AGE_BAND_SQL,
    "monthly_top_data_user_by_band": u.MONTHLY_TOP_DATA_USER_BY_BAND_SQL,
    "data_threshold_date": u.DATA_THRESHOLD_DATE_SQL,
    "monthly_data_threshold_date": u.MONTHLY_DATA_THRESHOLD_DATE_SQL,
    "data_threshold_crossings": u.DATA_THRESHOLD_CROSSINGS_SQL,
    "customer_peak_data_days": u.CUSTOMER_PEAK_DATA_DAYS_SQL,
    "customer_running_data": u.CUSTOMER_RUNNING_DATA_SQL,
    "customer_share_of_band_data": u.CUSTOMER_SHARE_OF_BAND_DATA_SQL,
    "top_data_customers": u.TOP_DATA_CUSTOMERS_SQL,
    "top_data_customers_per_province": u.TOP_DATA_CUSTOMERS_PER_PROVINCE_SQL,
    "usage_by_iso_weekday": u.USAGE_BY_ISO_WEEKDAY_SQL,
    "usage_by_province_month": u.USAGE_BY_PROVINCE_MONTH_SQL,
    "customer_usage_profile": u.CUSTOMER_USAGE_PROFILE_SQL,
    "line_activity_gaps": u.LINE_ACTIVITY_GAPS_SQL,
    "usage_quality_by_day": u.USAGE_QUALITY_BY_DAY_SQL,
    "orphan_usage_rows": u.ORPHAN_USAGE_ROWS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), CASES[name])


@pytest.mark.parametrize("name", ["usage_by_age_band", "data_threshold_date", "weekend_usage_by_sex"])
def test_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), CASES[name])
