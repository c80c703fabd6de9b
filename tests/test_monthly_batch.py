"""The monthly batch against the single reports, and its reruns."""

from collections import Counter

import pytest

from subscriber_analytics.operators.relational import avg_by
from subscriber_analytics.plans import monthly_batch, usage
from subscriber_analytics.sources.tables import Tables


@pytest.fixture(scope="module")
def batch(spark, sf001, tmp_path_factory):
    """A function that runs June's batch over a folder of tables."""
    location = str(tmp_path_factory.mktemp("batch"))
    return lambda tables_dir: monthly_batch.run_monthly_batch(spark, tables_dir, location, prefix="batch_test_")


def contents(df):
    return Counter(map(tuple, df.collect()))


def test_every_table_equals_its_single_report_and_a_rerun_can_empty_it(spark, sf001, batch, tmp_path):
    t = Tables(spark, sf001)
    rows = {r.report: r["rows"] for r in batch(sf001).collect()}
    single = monthly_batch.monthly_reports(t, t.usage_daily, "2026-06")
    assert rows.keys() == single.keys() and len(rows) == 10
    for name, build in single.items():
        expected = build()
        stored = spark.read.table(f"batch_test_{name}").where("report_month = '2026-06'").select(*expected.columns)
        assert contents(stored) == contents(expected), name
        assert rows[name] == stored.count()

    for name in ("subscribers", "offers", "invoices"):
        getattr(t, name).write.parquet(f"{tmp_path}/{name}.parquet")
    t.usage_daily.where("usage_date < '2026-06-01'").write.parquet(f"{tmp_path}/usage_daily.parquet")
    again = {r.report: r["rows"] for r in batch(str(tmp_path)).collect()}
    without_usage = {name for name, n in again.items() if n == 0}
    assert without_usage == {"usage_by_age_band", "weekend_usage_by_sex", "top_data_user_by_age_band", "new_customer_minutes",
                             "retained_days_without_sms", "customer_value_score", "data_threshold_date"}
    assert spark.read.table("batch_test_usage_by_age_band").isEmpty()


def test_reports_read_customer_days_instead_of_usage_rows(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    usage.customer_days(t.usage_daily).write.parquet(f"{tmp_path}/days")
    for name, build in monthly_batch.monthly_reports(t, spark.read.parquet(f"{tmp_path}/days"), "2026-06").items():
        assert not any("usage_daily" in f for f in build().inputFiles()), name


def test_means_by_a_looked_up_key(spark):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, None), (9, 50)], "id int, x long")
    groups = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id int, g string")
    got = {r.g: r.avg_x for r in avg_by(rows, ["g"], ["x"], lookup=groups, on="id").collect()}
    assert {g: None if x is None else float(x) for g, x in got.items()} == {"a": 1.67, None: None}
