"""Each billing and cohort report equals its reference SQL on the sf0.01
tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from subscriber_analytics import jobs
from subscriber_analytics.plans import billing as b
from subscriber_analytics.plans import cohorts as c
from tests.compare import assert_same, duck

CASES = {
    "multi_contract_customers": b.MULTI_CONTRACT_CUSTOMERS_SQL,
    "multi_contract_customer_count": b.MULTI_CONTRACT_CUSTOMER_COUNT_SQL,
    "loyalty_discount": b.LOYALTY_DISCOUNT_SQL,
    "loyalty_discount_by_customer": b.LOYALTY_DISCOUNT_BY_CUSTOMER_SQL,
    "loyalty_discount_all_months": b.LOYALTY_DISCOUNT_ALL_MONTHS_SQL,
    "loyalty_discount_totals": b.LOYALTY_DISCOUNT_TOTALS_SQL,
    "offers_matching_keyword": b.OFFERS_MATCHING_KEYWORD_SQL,
    "offer_surcharge": b.OFFER_SURCHARGE_SQL,
    "offer_surcharge_all_months": b.OFFER_SURCHARGE_ALL_MONTHS_SQL,
    "repriced_contract_lines": b.REPRICED_CONTRACT_LINES_SQL,
    "invoice_preview": b.INVOICE_PREVIEW_SQL,
    "duplicate_invoice_lines": b.DUPLICATE_INVOICE_LINES_SQL,
    "invoice_offer_exceptions": b.INVOICE_OFFER_EXCEPTIONS_SQL,
    "invoice_price_vs_list": b.INVOICE_PRICE_VS_LIST_SQL,
    "invoice_month_totals": b.INVOICE_MONTH_TOTALS_SQL,
    "offer_revenue_by_month": b.OFFER_REVENUE_BY_MONTH_SQL,
    "arpu_by_age_band": b.ARPU_BY_AGE_BAND_SQL,
    "offer_mix_by_age_band": b.OFFER_MIX_BY_AGE_BAND_SQL,
    "retained_customers": c.RETAINED_CUSTOMERS_SQL,
    "churned_customers": c.CHURNED_CUSTOMERS_SQL,
    "new_customer_invoices": c.NEW_CUSTOMER_INVOICES_SQL,
    "new_customer_minutes": c.NEW_CUSTOMER_MINUTES_SQL,
    "retained_days_without_sms": c.RETAINED_DAYS_WITHOUT_SMS_SQL,
    "retained_days_without_sms_all": c.RETAINED_DAYS_WITHOUT_SMS_ALL_SQL,
    "customer_value_score": c.CUSTOMER_VALUE_SCORE_SQL,
    "customer_value_score_3dp": c.CUSTOMER_VALUE_SCORE_3DP_SQL,
    "customer_month_summary": c.CUSTOMER_MONTH_SUMMARY_SQL,
    "monthly_cohort_counts": c.MONTHLY_COHORT_COUNTS_SQL,
    "monthly_arpu_by_age_band": b.MONTHLY_ARPU_BY_AGE_BAND_SQL,
    "customer_tenure": c.CUSTOMER_TENURE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), CASES[name])
