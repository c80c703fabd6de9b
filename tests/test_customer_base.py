"""Reports on the customer base against reference SQL, and against plain
recomputation over small made-up rows."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from subscriber_analytics import jobs
from subscriber_analytics.operators.relational import row_changes
from subscriber_analytics.operators.temporal import join_as_of
from subscriber_analytics.plans import (
    active_customers,
    cohorts,
    customer_matching,
    customer_records,
    customer_state,
    offer_fit,
    revenue,
    usage_changes,
    usage_trends,
)
from subscriber_analytics.schemas import ACQUIRED_SUBSCRIBERS, INVOICES, OFFERS, SUBSCRIBERS, USAGE_DAILY
from subscriber_analytics.streaming import silent_lines
from tests.compare import assert_same, duck

CASES = {
    "usage_by_customer_state": customer_state.USAGE_BY_CUSTOMER_STATE_SQL,
    "revenue_cube": revenue.REVENUE_CUBE_SQL,
    "customer_survival": cohorts.CUSTOMER_SURVIVAL_SQL,
    "rolling_30_day_data": usage_trends.ROLLING_30_DAY_DATA_SQL,
    "usage_level_shifts": usage_trends.USAGE_LEVEL_SHIFTS_SQL,
    "usage_snapshot_diff": usage_changes.USAGE_SNAPSHOT_DIFF_SQL,
    "stream_silent_lines": silent_lines.SILENT_LINES_SQL,
    "customer_360": customer_records.CUSTOMER_RECORDS_SQL,
    "data_allowance_use": offer_fit.DATA_ALLOWANCE_USE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, folder):
    assert_same(getattr(jobs, name)(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), CASES[name])


def _frame(spark, rows, schema):
    """Rows given by the first columns of ``schema``; the others are null."""
    return spark.createDataFrame([(*r, *[None] * (len(schema) - len(r))) for r in rows], schema)


def _usage(spark, rows):
    """Rows of customer, line, day and data that arrive the next morning."""
    return spark.createDataFrame(
        [(c, line, day, data, 0, 0, None, dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=1)) for c, line, day, data in rows],
        USAGE_DAILY)


def test_as_of_join_finds_the_current_version(spark):
    random.seed(1)
    start = dt.datetime(2026, 7, 1)
    moment = lambda: start + dt.timedelta(hours=random.randrange(0, 240, 6))
    versions = [(k, None, 0, f"{k} first") for k in range(0, 20, 2)]
    versions += [(random.choice([0, 0, 0, *range(22)]), moment(), n, None if n % 7 == 0 else f"state {n}") for n in range(1, 120)]
    facts = [(random.choice([0, 0, *range(24)]), moment(), n) for n in range(800)]
    got = join_as_of(spark.createDataFrame(facts, "k int, t timestamp_ntz, n int"),
                     spark.createDataFrame(versions, "k int, since timestamp_ntz, v int, state string"), "k", "t", "since", "v", ["state"])
    early = dt.datetime.min
    expected = set()
    for k, t, n in facts:
        known = [(since or early, v, state) for key, since, v, state in versions if key == k and (since or early) <= t]
        expected.add((k, t, n, max(known, key=lambda x: x[:2])[2] if known else None))
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(facts)


def test_summaries_answer_any_period_within_five_percent(spark, tmp_path):
    # 6,000 customers, so that the sketches estimate instead of counting.
    days = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in (0, 1, 2, 9, 40)]
    rows = spark.range(6000).select(F.col("id").alias("customer_id"), F.explode(F.array(*map(F.lit, days))).alias("usage_date")).where(
        F.pmod(F.xxhash64("customer_id", "usage_date"), F.lit(3)) == 0)
    first, second = rows.where("usage_date < '2026-03-03'"), rows.where("usage_date >= '2026-03-02'")
    for part in (first, second, second):  # one day comes in both, and a batch comes twice
        stored = active_customers.store_summaries(part, "t_active_days", str(tmp_path / "days"))
    assert stored.count() == len(days)

    def exact(low, high):
        return rows.where(F.col("usage_date").between(low, high)).select("customer_id").distinct().count()

    for r in active_customers.trailing_active_customers(stored).collect():
        for n, estimate in ((1, r.customers_1d), (7, r.customers_7d), (30, r.customers_30d)):
            assert estimate == pytest.approx(exact(r.usage_date - dt.timedelta(days=n - 1), r.usage_date), rel=0.05)
    assert active_customers.customers_between(stored, days[1], days[3]).first()[0] == pytest.approx(exact(days[1], days[3]), rel=0.05)
    assert active_customers.customers_between(stored, dt.date(2020, 1, 1), dt.date(2020, 1, 2)).first()[0] == 0


def test_survival_allows_for_those_who_have_not_left(spark):
    # First and last month of six customers of one band: two leave after a month, one after two,
    # one is still billed in June, and two come too late to be watched for long.
    spans = {1: (1, 1), 2: (2, 2), 3: (1, 2), 4: (1, 6), 5: (5, 6), 6: (6, 6)}
    invoices = _frame(spark, [(c, None, None, dt.date(2026, m, 28)) for c, span in spans.items() for m in span], INVOICES)
    got = {r.months: (r.at_risk, r.departed, round(r.survival, 6)) for r in
           cohorts.customer_survival(invoices, _frame(spark, [(c, None, 30) for c in spans], SUBSCRIBERS)).collect()}
    assert got == {1: (5, 2, 0.6), 2: (2, 1, 0.3), 3: (1, 0, 0.3), 4: (1, 0, 0.3), 5: (1, 0, 0.3)}


def test_cube_tells_missing_values_from_subtotals(spark):
    day = dt.date(2026, 1, 31)
    invoices = spark.createDataFrame([(1, None, 1, day), (1, None, 1, day), (2, 7, 1, day)], "customer_id long, offer_id long, amount int, invoice_date date")
    got = {(r.grouped_by, r.offer_id): (float(r.revenue), r.customers) for r in revenue.revenue_cube(
        invoices.withColumn("amount", F.col("amount").cast("decimal(17,2)")), _frame(spark, [], SUBSCRIBERS)).collect()}
    assert got["", None] == (3, 2) and got["offer_id", None] == (2, 1) and got["offer_id", 7] == (1, 1)
    assert len({name for name, _ in got}) == 16


def test_bundles_equal_counting_all_combinations(spark):
    random.seed(2)
    baskets = {c: set(random.sample(range(1, 9), random.randint(1, 6))) for c in range(60)}
    baskets[99] = set(range(100, 130))  # an account with very many offers that nobody shares
    day = dt.date(2026, 6, 30)
    rows = [(c, o, None, day) for c, held in baskets.items() for o in held] * 2 + [(1, None, None, day), (2, 555, None, day), (7, 1, None, dt.date(2026, 5, 31))]
    offers = _frame(spark, [(o,) for o in [*range(1, 9), *range(100, 130)]], OFFERS)
    got = {r.offer_ids: (r.offers, r.customers, r.share) for r in offer_fit.offer_bundles(_frame(spark, rows, INVOICES), offers, one_in=10).collect()}
    counted = Counter(s for c, held in baskets.items() if c != 99 for n in range(2, 7) for s in combinations(sorted(held), n))
    assert got == {",".join(map(str, s)): (len(s), n, n / 61) for s, n in counted.items() if n >= 7}
    assert offer_fit.offer_bundles(_frame(spark, [], INVOICES), offers).collect() == []


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_comparing_all_pairs(spark):
    # Made-up names: short ones, lengthy ones and variants with up to four typing errors.
    random.seed(3)
    letters = "aábñ n"
    names = ["".join(random.choices(letters, k=random.choice([1, 2, 3, 8, 15, 37, 38, 39, 40, 41, 42, 43, 70, 300]))) for _ in range(120)]

    def mistyped(name):
        text = list(name)
        for _ in range(random.randint(0, 4)):
            at = random.randrange(len(text) + 1)
            text[at:at + random.randint(0, 1)] = random.choices(letters, k=random.randint(0, 1))
        return "".join(text)

    left, right = sorted(set(names)), sorted({mistyped(n) for n in names} - {""})
    got = customer_matching.similar_names(*(spark.createDataFrame([(n,) for n in x], "name string") for x in (left, right))).collect()
    expected = {(a, b, _edits(a, b)) for a in left for b in right if abs(len(a) - len(b)) <= 2}
    assert {tuple(r) for r in got} == {x for x in expected if x[2] <= 2} and len(got) == len(set(got))


def test_duplicate_people_need_age_and_province(spark):
    mine = [(1, "Ana  Núñez ", 30, None, "North"), (2, "ana núñez", 31, None, None), (3, "Ana Nuñez", 33, None, "North"),
            (4, "Ana Núñez", 30, None, "South"), (5, " ", 30, None, None), (6, None, 30, None, None)]
    theirs = [(10, "ANA NÚÑEZ", 30, None, "North"), (11, "Ana Nunez", 32, None, None), (12, "Ana Núñez", None, None, None), (13, "", 30)]
    got = customer_matching.possible_duplicate_subscribers(_frame(spark, theirs, ACQUIRED_SUBSCRIBERS), _frame(spark, mine, SUBSCRIBERS))
    assert sorted(map(tuple, got.collect())) == [(10, 1, 0), (10, 2, 0), (11, 2, 2), (11, 3, 1)]


def test_duplicate_people_of_the_tables(spark, sf001):
    con = duck(sf001)
    read = lambda table, key: con.sql(f"SELECT {key}, name, age, province FROM {table} WHERE trim(name) <> '' AND age IS NOT NULL").fetchall()
    plain = lambda name: " ".join(name.lower().split())
    expected = {(a[0], s[0], _edits(plain(a[1]), plain(s[1]))) for a in read("acquired_subscribers", "acquired_id")
                for s in read("subscribers", "customer_id")
                if abs(a[2] - s[2]) <= 1 and (a[3] is None or s[3] is None or a[3] == s[3]) and abs(len(plain(a[1])) - len(plain(s[1]))) <= 2}
    got = {tuple(r) for r in jobs.possible_duplicate_subscribers(spark, sf001).collect()}
    assert got == {x for x in expected if x[2] <= 2} and got


def test_level_shift_is_found_where_it_was_planted(spark):
    day = lambda i: dt.date(2026, 1, 1) + dt.timedelta(days=i)
    rows = [(1, "a", day(i), 100 + i % 3 if i < 70 else 210 + i % 3) for i in range(120)]     # doubles on day 70
    rows += [(2, "b", day(i), 100 + i % 7) for i in range(120)]                               # steady
    rows += [(3, "c", day(i), 0 if i < 30 else 5) for i in range(59)]                         # too short
    rows += [(4, "d", day(2 * i), 0 if i < 30 else 5) for i in range(60)]                     # gaps between days
    rows += [(5, "e", day(i), 0) for i in range(100)]                                         # nothing at all
    got = {r.customer_id: r.shift_date for r in usage_trends.usage_level_shifts(_usage(spark, rows)).collect()}
    assert got == {1: day(70), 4: day(60)}


def test_row_changes_rebuild_the_new_version(spark):
    old, new = ([(1, None)] * 3 + [(2, "a"), (3, "b")]), ([(1, None)] + [(2, "a")] * 4 + [(4, None)])
    changes = row_changes(*(spark.createDataFrame(x, "n int, s string") for x in (old, new))).collect()
    count = Counter(old)
    count.update({(r.n, r.s): r.copies if r.change == "added" else -r.copies for r in changes})
    assert +count == Counter(new) and len(changes) == 4


def test_stored_versions_are_compared_without_a_shuffle(spark, tmp_path):
    day, late = dt.date(2026, 6, 1), dt.datetime(2026, 7, 2)
    arrived = [("a", dt.datetime(2026, 6, 2)), ("a", dt.datetime(2026, 6, 2)), ("b", dt.datetime(2026, 6, 2)), ("b", late), ("c", late)]
    rows = [(1, line, day, 5, 0, 0, 0, at) for line, at in arrived]
    usage = spark.createDataFrame(rows, USAGE_DAILY)
    changes = usage_changes.usage_snapshot_diff(usage, "t_usage_versions", str(tmp_path / "versions"), rows_per_file=2)
    assert "Exchange" not in changes._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.line_id, r.received_at == late, r.change, r.copies) for r in changes.collect()) == [
        ("a", False, "removed", 1), ("b", False, "removed", 1), ("b", True, "added", 1), ("c", True, "added", 1)]
    stored = spark.read.table("t_usage_versions").groupBy("version").count().collect()
    assert {r.version: r["count"] for r in stored} == {"received": 3, "later": 2, "cleaned": 3}


def test_looking_up_a_customer_reads_one_file(spark, tmp_path, capsys):
    day = dt.date(2026, 6, 30)
    people = _frame(spark, [(c,) for c in range(40)], SUBSCRIBERS)
    bills = spark.createDataFrame([(7, 2, 5.0, day), (7, None, 9.0, day), (7, 2, 5.0, day), (8, 99, 1.0, dt.date(2026, 5, 31))],
                                  "customer_id long, offer_id long, amount double, invoice_date date").select(
        *[F.col(f.name).cast(f.dataType) for f in INVOICES.fields])
    usage = _usage(spark, [(7, "a", dt.date(2026, 4, 2), None), (8, "b", day, 30)])
    offers = _frame(spark, [(2, "fibra")], OFFERS)
    for n in range(2):  # the second run replaces the table of the first
        records = customer_records.publish_customer_records(people, offers, bills, usage, "t_customer_records",
                                                            str(tmp_path / f"records-{n}"), customers_per_file=10)
    assert records.count() == 40
    found = spark.read.table("t_customer_records").where("customer_id = 7")
    planned = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(planned, "false")  # Spark prunes either way, but only then says so
    try:
        found.explain("formatted")
    finally:
        spark.conf.unset(planned)
    assert "SelectedBucketsCount: 1 out of 5" in capsys.readouterr().out
    row = found.first()
    assert [(o.offer_id, o.description, float(o.amount)) for o in row.offers] == [(None, None, 9), (2, "fibra", 5), (2, "fibra", 5)]
    assert [(m.month, m.invoice_lines, float(m.billed), m.data_mb) for m in row.months] == [("2026-04", 0, 0, 0), ("2026-06", 3, 19, 0)]
    assert records.where("customer_id = 9").first().offers == []
