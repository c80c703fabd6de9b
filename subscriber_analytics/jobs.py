"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (one Parquet file per table) and returns the report as a lazy
DataFrame.  Nothing is collected; the caller writes or inspects the result.

Run one from the command line with::

    python -m subscriber_analytics JOB_NAME TABLES_DIR [OUTPUT_PATH]
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscriber_analytics.plans import (
    active_customers,
    billing,
    cohorts,
    customer_matching,
    customer_records,
    customer_state,
    ingest,
    models,
    monthly_batch,
    offer_fit,
    quality,
    revenue,
    subscribers,
    usage_changes,
    usage_trends,
)
from subscriber_analytics.plans import usage as usage_plans
from subscriber_analytics.session import job_home, run_location, run_name
from subscriber_analytics.streaming import invoice_feed, silent_lines, subscriber_changes, usage_feed
from subscriber_analytics.sources import catalog
from subscriber_analytics.sources.tables import Tables


def usage_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily data, SMS and call minutes per age band in the current month."""
    t = Tables(spark, tables_dir)
    return usage_plans.usage_by_age_band(t.usage_daily, t.subscribers)


def monthly_usage_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily usage per age band for every month of the history."""
    t = Tables(spark, tables_dir)
    return usage_plans.monthly_usage_by_age_band(t.usage_daily, t.subscribers)


def subscriber_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age band of every subscriber."""
    return usage_plans.subscriber_age_bands(Tables(spark, tables_dir).subscribers)


def weekend_usage_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friday-to-Sunday data and mobile minutes per sex in the current month."""
    t = Tables(spark, tables_dir)
    return usage_plans.weekend_usage_by_sex(t.usage_daily, t.subscribers)


def top_data_user_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heaviest data user of each age band over days 1-15 of the current month."""
    t = Tables(spark, tables_dir)
    return usage_plans.top_data_user_by_age_band(t.usage_daily, t.subscribers)


def monthly_top_data_user_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heaviest data user of each age band over days 1-15 of every month."""
    t = Tables(spark, tables_dir)
    return usage_plans.monthly_top_data_user_by_band(t.usage_daily, t.subscribers)


def data_threshold_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day each band's three heaviest users jointly reach 20 GB this month."""
    t = Tables(spark, tables_dir)
    return usage_plans.data_threshold_date(t.usage_daily, t.subscribers)


def monthly_data_threshold_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day each band's three heaviest users jointly reach 20 GB, per month."""
    t = Tables(spark, tables_dir)
    return usage_plans.monthly_data_threshold_date(t.usage_daily, t.subscribers)


def data_threshold_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day each customer's monthly data first reaches 20 GB."""
    return usage_plans.data_threshold_crossings(Tables(spark, tables_dir).usage_daily)


def customer_peak_data_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's day or days of highest data use."""
    return usage_plans.customer_peak_data_days(Tables(spark, tables_dir).usage_daily)


def customer_running_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative data per customer, day by day."""
    return usage_plans.customer_running_data(Tables(spark, tables_dir).usage_daily)


def customer_share_of_band_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's share of their age band's data this month."""
    t = Tables(spark, tables_dir)
    return usage_plans.customer_share_of_band_data(t.usage_daily, t.subscribers)


def top_data_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest data users over the whole history."""
    t = Tables(spark, tables_dir)
    return usage_plans.top_data_customers(t.usage_daily, t.subscribers)


def top_data_customers_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three heaviest data users of the month per province."""
    t = Tables(spark, tables_dir)
    return usage_plans.top_data_customers_per_province(t.usage_daily, t.subscribers)


def usage_by_iso_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage totals by ISO day of the week."""
    return usage_plans.usage_by_iso_weekday(Tables(spark, tables_dir).usage_daily)


def usage_by_province_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage totals per province and month."""
    t = Tables(spark, tables_dir)
    return usage_plans.usage_by_province_month(t.usage_daily, t.subscribers)


def customer_usage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, active days, totals and mean daily data per customer."""
    return usage_plans.customer_usage_profile(Tables(spark, tables_dir).usage_daily)


def line_activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting span and days without a record per phone line."""
    return usage_plans.line_activity_gaps(Tables(spark, tables_dir).usage_daily)


def usage_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily repeats, re-issues, missing readings and late arrivals."""
    return usage_plans.usage_quality_by_day(Tables(spark, tables_dir).usage_daily)


def orphan_usage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage of customer ids unknown to the customer master."""
    t = Tables(spark, tables_dir)
    return usage_plans.orphan_usage_rows(t.usage_daily, t.subscribers)


def multi_contract_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with more than one contract line last month."""
    t = Tables(spark, tables_dir)
    return billing.multi_contract_customers(t.invoices, t.subscribers)


def multi_contract_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers held more than one line last month."""
    t = Tables(spark, tables_dir)
    return billing.multi_contract_customer_count(t.invoices, t.subscribers)


def loyalty_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with 7% off contracts carried over from last month."""
    t = Tables(spark, tables_dir)
    return billing.loyalty_discount(t.invoices)


def loyalty_discount_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with 7% off for every customer billed last month."""
    t = Tables(spark, tables_dir)
    return billing.loyalty_discount_by_customer(t.invoices)


def loyalty_discount_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carried-over discount for every month against the month before."""
    t = Tables(spark, tables_dir)
    return billing.loyalty_discount_all_months(t.invoices)


def loyalty_discount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines discounted and discount cost per month."""
    t = Tables(spark, tables_dir)
    return billing.loyalty_discount_totals(t.invoices)


def offers_matching_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers whose description mentions unlimited data."""
    t = Tables(spark, tables_dir)
    return billing.offers_matching_keyword(t.offers)


def offer_surcharge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounted current lines with 15% more on unlimited-data offers."""
    t = Tables(spark, tables_dir)
    return billing.offer_surcharge(billing.loyalty_discount(t.invoices), t.offers)


def offer_surcharge_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surcharge on top of the discount for every month."""
    t = Tables(spark, tables_dir)
    return billing.offer_surcharge_all_months(t.invoices, t.offers)


def repriced_contract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines of contracts held last month at another price."""
    t = Tables(spark, tables_dir)
    return billing.repriced_contract_lines(t.invoices)


def invoice_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 current lines in report order."""
    t = Tables(spark, tables_dir)
    return billing.invoice_preview(t.invoices)


def duplicate_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines occurring more than once identically."""
    t = Tables(spark, tables_dir)
    return billing.duplicate_invoice_lines(t.invoices)


def invoice_offer_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose offer is missing or not in the catalogue."""
    t = Tables(spark, tables_dir)
    return billing.invoice_offer_exceptions(t.invoices, t.offers)


def invoice_price_vs_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines billed at another price than the list price."""
    t = Tables(spark, tables_dir)
    return billing.invoice_price_vs_list(t.invoices, t.offers)


def invoice_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, customers and revenue per month."""
    t = Tables(spark, tables_dir)
    return billing.invoice_month_totals(t.invoices)


def offer_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, customers and revenue per offer and month."""
    t = Tables(spark, tables_dir)
    return billing.offer_revenue_by_month(t.invoices)


def arpu_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and average revenue per billed customer per age band."""
    t = Tables(spark, tables_dir)
    return billing.arpu_by_age_band(t.invoices, t.subscribers)


def offer_mix_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and customers per age band and offer this month."""
    t = Tables(spark, tables_dir)
    return billing.offer_mix_by_age_band(t.invoices, t.subscribers)


def retained_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers billed in both months."""
    t = Tables(spark, tables_dir)
    return cohorts.retained_customers(t.invoices)


def churned_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers billed last month but not this month."""
    t = Tables(spark, tables_dir)
    return cohorts.churned_customers(t.invoices)


def new_customer_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines of customers not billed last month."""
    t = Tables(spark, tables_dir)
    return cohorts.new_customer_invoices(t.invoices)


def new_customer_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill and call minutes of each new customer."""
    t = Tables(spark, tables_dir)
    return cohorts.new_customer_minutes(t.invoices, t.usage_daily, t.subscribers)


def retained_days_without_sms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMS-free usage rows of each retained customer."""
    t = Tables(spark, tables_dir)
    return cohorts.retained_days_without_sms(t.invoices, t.usage_daily, t.subscribers)


def retained_days_without_sms_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMS-free usage rows of each retained customer, zeros included."""
    t = Tables(spark, tables_dir)
    return cohorts.retained_days_without_sms(t.invoices, t.usage_daily, t.subscribers, include_zero=True)


def customer_value_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted usage score of single-contract customers, two decimals."""
    t = Tables(spark, tables_dir)
    return cohorts.customer_value_score(t.invoices, t.usage_daily, t.subscribers)


def customer_value_score_3dp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value score to three decimals."""
    t = Tables(spark, tables_dir)
    return cohorts.customer_value_score(t.invoices, t.usage_daily, t.subscribers, scale=3)


def customer_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill and usage totals per current customer, side by side."""
    t = Tables(spark, tables_dir)
    return cohorts.customer_month_summary(t.invoices, t.usage_daily)


def monthly_cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, retained and churned customers per month."""
    t = Tables(spark, tables_dir)
    return cohorts.monthly_cohort_counts(t.invoices)


def subscriber_field_issues(spark: SparkSession, tables_dir: str, name: str = "subscriber_field_issues",
                            database: str = "default") -> DataFrame:
    """Missing or malformed fields of the customer master, written to a
    validation table (the master itself is only read)."""
    t = Tables(spark, tables_dir)
    return catalog.table_overwrite(quality.subscriber_field_issues(t.subscribers), name, run_location(spark, name),
                                   database)


def approx_distinct_lines_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active lines per day."""
    t = Tables(spark, tables_dir)
    return quality.approx_distinct_lines_per_day(t.usage_daily)


def approx_distinct_customers_per_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers ever billed per offer."""
    t = Tables(spark, tables_dir)
    return quality.approx_distinct_customers_per_offer(t.invoices)


def approx_data_quantiles_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of daily data per age band."""
    t = Tables(spark, tables_dir)
    return quality.data_quantiles_by_band(t.usage_daily, t.subscribers)


def upsert_subscribers(spark: SparkSession, tables_dir: str, keep: str | None = None) -> DataFrame:
    """The customer master after the change feed, merged in place into a
    master table that starts as a copy of the subscribers."""
    t, home = Tables(spark, tables_dir), job_home(spark, "subscriber-master", keep)
    return subscribers.merge_changes(t.subscribers, t.subscriber_changes, home.name("subscriber_master"),
                                     home.path("subscriber_master"))


def subscriber_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of every customer record."""
    t = Tables(spark, tables_dir)
    return subscribers.subscriber_history(t.subscribers, t.subscriber_changes)


# Jobs that write tables.  Each run stores its files in a new folder under
# the session's warehouse, so a rerun never meets a leftover directory, and
# (except where a fixed name is the point) writes tables named for the run,
# so batches of other folders or concurrent runs never mix in.  The
# incremental, once-only behaviour lives in the library functions they call,
# which keep appending to whatever table they are given.

def publish_subscribers_table(spark: SparkSession, tables_dir: str, name: str = "subscribers",
                              database: str = "default") -> DataFrame:
    """Load the customer master into a typed catalog table, replacing any
    earlier one, and read it back by name."""
    t = Tables(spark, tables_dir)
    return catalog.table_overwrite(t.subscribers, name, run_location(spark, name), database)


def load_invoice_months(spark: SparkSession, tables_dir: str, name: str = "invoice_months",
                        database: str = "default") -> DataFrame:
    """Invoice lines in a catalog table partitioned by billing month."""
    t = Tables(spark, tables_dir)
    return ingest.load_invoice_months(t.invoices, name, run_location(spark, name), database)


def ingest_invoice_feed(spark: SparkSession, tables_dir: str, table: str | None = None,
                        quarantine_table: str | None = None, database: str = "default") -> DataFrame:
    """Validate the raw billing batch, quarantine bad records and append the
    good ones once to the month-partitioned invoice table (by default a
    table of this run's own)."""
    t = Tables(spark, tables_dir)
    table = table or run_name("invoice_lines")
    quarantine_table = quarantine_table or f"{table}_quarantine"
    return ingest.ingest_invoice_feed(t.invoice_feed, table, quarantine_table, run_location(spark, table), database)


def invoice_feed_quarantine(spark: SparkSession, tables_dir: str, database: str = "default") -> DataFrame:
    """The rejected records of the billing batch, as written by the ingest."""
    table = run_name("invoice_lines")
    ingest_invoice_feed(spark, tables_dir, table, f"{table}_quarantine", database)
    return spark.read.table(catalog.qualified(f"{table}_quarantine", database))


def ingest_usage_daily(spark: SparkSession, tables_dir: str, name: str | None = None,
                       database: str = "default") -> DataFrame:
    """Clean usage (latest version per line and day) merged into a table
    partitioned by usage month (by default a table of this run's own)."""
    t = Tables(spark, tables_dir)
    name = name or run_name("usage_clean")
    return ingest.merge_usage(spark, ingest.clean_usage(t.usage_daily), name, run_location(spark, name), database)


# Streaming jobs: the table folder is watched as a landing folder (only the
# files of the named table are picked up), every file available is
# processed, and the maintained table is returned.  With a folder to ``keep``
# the tables in, the next run takes up only the files that are new.

def _landing(spark: SparkSession, tables_dir: str, table: str) -> dict[str, str | None]:
    """Where a stream finds a table's files: the table's own folder, or, for
    a table that is one file, that file in the folder around it."""
    path = f"{tables_dir}/{table}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{table}.parquet"):
        return {"landing": tables_dir, "file_glob": f"{table}.parquet"}
    return {"landing": path, "file_glob": None}


def _run_usage_stream(spark: SparkSession, tables_dir: str, purpose: str, outputs: tuple[str, ...],
                      keep: str | None) -> usage_feed.UsageFeedTables:
    home = job_home(spark, purpose, keep)
    tables = usage_feed.UsageFeedTables(home.location, landed=home.name("usage_landed"),
                                        daily_totals=home.name("usage_daily_totals"), late=home.name("usage_late_quarantine"),
                                        alerts=home.name("data_threshold_alerts"), outputs=outputs)
    stream = usage_feed.read_usage_stream(spark, **_landing(spark, tables_dir, "usage_daily"))
    usage_feed.start_usage_stream(stream, tables, home.checkpoint).awaitTermination()
    return tables


def stream_usage_ingest(spark: SparkSession, tables_dir: str, keep: str | None = None) -> DataFrame:
    """Arriving usage records landed once each."""
    return usage_feed.landed_usage(spark, _run_usage_stream(spark, tables_dir, "usage-ingest", (), keep))


def stream_daily_usage_totals(spark: SparkSession, tables_dir: str, keep: str | None = None) -> DataFrame:
    """Daily totals of records arriving within the grace period; later
    records go to the late-record quarantine instead."""
    return usage_feed.daily_usage_totals(
        spark, _run_usage_stream(spark, tables_dir, "usage-totals", ("daily_totals", "late"), keep))


def stream_late_usage_quarantine(spark: SparkSession, tables_dir: str, keep: str | None = None) -> DataFrame:
    """Records that arrived after the grace period, with days late."""
    return usage_feed.late_usage(spark, _run_usage_stream(spark, tables_dir, "usage-late", ("late",), keep))


def stream_data_threshold_alerts(spark: SparkSession, tables_dir: str, keep: str | None = None) -> DataFrame:
    """Customer-months whose data reached the threshold, kept current."""
    return usage_feed.threshold_alerts(spark, _run_usage_stream(spark, tables_dir, "usage-alerts", ("alerts",), keep))


def stream_silent_lines(spark: SparkSession, tables_dir: str, keep: str | None = None) -> DataFrame:
    """Phone lines that did not report for a week or longer."""
    home = job_home(spark, "silent-lines", keep)
    tables = silent_lines.SilentLineTables(home.location, home.name("line_reporting_periods"), home.name("silent_lines"))
    stream = usage_feed.read_usage_stream(spark, **_landing(spark, tables_dir, "usage_daily"))
    silent_lines.start_silent_line_stream(stream, tables, home.checkpoint).awaitTermination()
    return silent_lines.silent_lines(spark, tables)


def stream_invoice_feed_ingest(spark: SparkSession, tables_dir: str, keep: str | None = None) -> DataFrame:
    """Billing records validated and accepted once as they land."""
    home = job_home(spark, "invoice-feed", keep)
    tables = invoice_feed.InvoiceFeedTables(home.location, invoices=home.name("invoice_lines"),
                                            quarantine=home.name("invoice_feed_quarantine"))
    stream = invoice_feed.read_invoice_stream(spark, **_landing(spark, tables_dir, "invoice_feed"))
    invoice_feed.start_invoice_stream(stream, tables, home.checkpoint).awaitTermination()
    return invoice_feed.accepted_records(spark, tables)


def stream_subscriber_upserts(spark: SparkSession, tables_dir: str, keep: str | None = None) -> DataFrame:
    """The customer master with the change feed applied as it arrives."""
    home = job_home(spark, "subscriber-changes", keep)
    tables = subscriber_changes.open_master(Tables(spark, tables_dir).subscribers, subscriber_changes.MasterTables(
        home.location, base=home.name("subscribers_base"), winners=home.name("subscriber_winning_changes"),
        master=home.name("subscribers_current")))
    stream = subscriber_changes.read_change_stream(spark, **_landing(spark, tables_dir, "subscriber_changes"))
    subscriber_changes.start_change_stream(stream, tables, home.checkpoint).awaitTermination()
    return subscriber_changes.current_master(spark, tables)


def usage_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers clustered into usage profiles by their usage mix."""
    return models.usage_segments(Tables(spark, tables_dir).usage_daily)


def churn_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each current customer is not billed next month."""
    t = Tables(spark, tables_dir)
    return models.churn_propensity(t.invoices, t.usage_daily)


def next_month_data_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's forecast mobile data for the next month."""
    return models.next_month_data_forecast(Tables(spark, tables_dir).usage_daily)


def monthly_report_batch(spark: SparkSession, tables_dir: str, month: str = "2026-06") -> DataFrame:
    """Write the ten monthly reports of ``month`` to their own tables."""
    return monthly_batch.run_monthly_batch(spark, tables_dir, run_location(spark, "monthly-reports"), month)


def invoice_feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered billing file: records accepted and rejected by rule."""
    return ingest.invoice_feed_file_summary(Tables(spark, tables_dir).invoice_feed)


def customer_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last billed month, months billed and gaps per customer."""
    return cohorts.customer_tenure(Tables(spark, tables_dir).invoices)


def monthly_arpu_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and average revenue per billed customer, per month and band."""
    t = Tables(spark, tables_dir)
    return billing.monthly_arpu_by_age_band(t.invoices, t.subscribers)


def churn_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and calibration of the churn scores on the last month whose
    outcome is known."""
    t = Tables(spark, tables_dir)
    return models.churn_model_quality(t.invoices, t.usage_daily)


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per move between usage segments from month to month."""
    return models.segment_migration(Tables(spark, tables_dir).usage_daily)


def july_billing_run(spark: SparkSession, tables_dir: str, keep: str | None = None) -> DataFrame:
    """July's bills from the delivered billing batch, one per customer,
    stored beside the rejected records."""
    t, home = Tables(spark, tables_dir), job_home(spark, "billing-run", keep)
    bills, rejected = "customer_bills", "rejected_billing_records"
    catalog.reattach(spark, home.name(bills), home.path(bills), {"billing_month": "string"})
    return revenue.billing_run(t.invoice_feed, t.invoices, t.offers, "2026-07", home.name(bills), home.name(rejected),
                               catalog.new_version(home.path(bills)), catalog.new_version(home.path(rejected)))


def erase_deleted_usage(spark: SparkSession, tables_dir: str, database: str = "default") -> DataFrame:
    """Store daily usage without the customers whom the change feed deletes;
    report what was removed from each month."""
    t = Tables(spark, tables_dir)
    name = run_name("usage_retained")
    return usage_changes.erase_deleted_usage(t.usage_daily, t.subscriber_changes, name, run_location(spark, name), database)


def billing_usage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-months with usage but no bill, or a bill but no usage."""
    t = Tables(spark, tables_dir)
    return revenue.billing_usage_reconciliation(t.invoices, t.usage_daily)


def closed_month_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late and re-issued records change in months already closed."""
    return usage_changes.closed_month_corrections(Tables(spark, tables_dir).usage_daily)


def monthly_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why revenue changed from each month to the next."""
    return revenue.monthly_revenue_bridge(Tables(spark, tables_dir).invoices)


def next_best_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three further offers for every current customer."""
    t = Tables(spark, tables_dir)
    return revenue.next_best_offers(t.invoices, t.offers)


def usage_by_customer_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage per province and sex on record when each usage record arrived."""
    t = Tables(spark, tables_dir)
    return customer_state.usage_by_customer_state(t.usage_daily, t.subscribers, t.subscriber_changes)


def distinct_customers_any_period(spark: SparkSession, tables_dir: str, keep: str | None = None) -> DataFrame:
    """Active customers per day, week and 30 days, from stored daily summaries."""
    home = job_home(spark, "active-customers", keep)
    name, root = home.name("active_customer_days"), home.path("active_customer_days")
    catalog.reattach(spark, name, root)
    return active_customers.trailing_active_customers(
        active_customers.store_summaries(Tables(spark, tables_dir).usage_daily, name, catalog.new_version(root)))


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and customers by province, age band, offer and month, with
    every subtotal."""
    t = Tables(spark, tables_dir)
    return revenue.revenue_cube(t.invoices, t.subscribers)


def offer_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of offers that many customers hold together."""
    t = Tables(spark, tables_dir)
    return offer_fit.offer_bundles(t.invoices, t.offers)


def data_allowance_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the included data that customers use each month."""
    t = Tables(spark, tables_dir)
    return offer_fit.data_allowance_use(t.invoices, t.offers, t.usage_daily)


def customer_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers still billed one to five months after their first bill."""
    t = Tables(spark, tables_dir)
    return cohorts.customer_survival(t.invoices, t.subscribers)


def rolling_30_day_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's data over the 30 calendar days up to each day of use."""
    return usage_trends.rolling_data(Tables(spark, tables_dir).usage_daily)


def usage_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which a customer's daily data changed its level for good."""
    return usage_trends.usage_level_shifts(Tables(spark, tables_dir).usage_daily)


def possible_duplicate_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquired customers who are probably in the customer master already."""
    t = Tables(spark, tables_dir)
    return customer_matching.possible_duplicate_subscribers(t.acquired_subscribers, t.subscribers)


def usage_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added or removed between the usage as received by July and the
    cleaned usage."""
    return usage_changes.usage_snapshot_diff(Tables(spark, tables_dir).usage_daily, run_name("usage_versions"),
                                             run_location(spark, "usage-versions"))


def customer_360(spark: SparkSession, tables_dir: str, keep: str | None = None) -> DataFrame:
    """One record per customer for the service desk, stored for look-ups by
    customer_id: master data, current offers, monthly bills and usage."""
    t, home = Tables(spark, tables_dir), job_home(spark, "customer-records", keep)
    return customer_records.publish_customer_records(
        t.subscribers, t.offers, t.invoices, t.usage_daily, home.name("customer_records"),
        catalog.new_version(home.path("customer_records")))
