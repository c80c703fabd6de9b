"""Subscriber billing and usage analytics on Apache Spark.

The package turns a telephone operator's customer master, tariff catalogue,
monthly invoice lines and daily per-line usage into reports: loyalty
discounts and surcharges in exact decimals, customer cohorts, usage profiles
by age band and sex, top consumers, value scores and the day on which usage
crosses a threshold.  It also ingests raw billing batches, applies change
feeds to the customer master and keeps streaming totals and alerts.

Every report is a function from DataFrames to a DataFrame, built from
built-in Spark SQL expressions so that Catalyst plans and optimises it.
"""

__all__ = ["jobs", "session"]
