"""Exact decimal pricing and half-up means against Python's Decimal on
random inputs, including half-way cases."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import money_times, round_half_up_div
from subscriber_analytics.schemas import MONEY

amounts = st.integers(min_value=-10**12, max_value=10**12).map(lambda c: Decimal(c).scaleb(-2))


@settings(max_examples=25, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=40), st.sampled_from(["0.93", "1.15", "0.5", "1.005"]))
def test_money_times_rounds_half_up_exactly(spark, values, factor):
    df = spark.createDataFrame([(v,) for v in values], "amount decimal(17,2)")
    got = [r[0] for r in df.select(money_times("amount", factor)).collect()]
    want = [(v * Decimal(factor)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**13, 10**13), st.integers(1, 10**9)), min_size=1, max_size=40),
       st.sampled_from([2, 3]))
def test_half_up_mean_is_exact(spark, pairs, scale):
    # Half-way cases on purpose: s / n with n = 2 * 10^k.
    pairs = pairs + [(5, 2), (-5, 2), (1, 8), (125, 1000), (-125, 1000)]
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(round_half_up_div("s", "n", scale)).collect()]
    q = Decimal(1).scaleb(-scale)
    want = [(Decimal(s) / Decimal(n)).quantize(q, rounding=ROUND_HALF_UP) for s, n in pairs]
    assert got == want


def test_a_mean_too_large_for_the_output_type_raises(spark):
    import pytest
    df = spark.createDataFrame([(10**14, 1)], "s long, n long")
    with pytest.raises(Exception):
        df.select(round_half_up_div("s", "n", 3)).collect()


def test_money_sums_stay_decimal(spark):
    df = spark.createDataFrame([(Decimal("0.10"),)] * 3, "amount decimal(17,2)")
    total = df.agg(F.sum("amount").cast(MONEY).alias("t")).collect()[0].t
    assert total == Decimal("0.30")
