"""Window and scaling operators: running sums, first threshold crossing and
table-wide normalisation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.session import checkpointed


def partition_max(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Every row with its group's maximum of ``col``.

    The maxima are a grouped aggregate joined back rather than a window, so
    a handful of huge groups never means a handful of huge tasks; adaptive
    execution broadcasts the small side once its size is known.
    """
    return _with_group_value(df, keys, F.max(col).alias(out))


def partition_total(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Every row with its group's total of ``col`` (joined back, as above)."""
    return _with_group_value(df, keys, F.sum(col).alias(out))


def _with_group_value(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Join an aggregate per group back to the rows; NULL is a group too."""
    names = {k: f"_group_{k}" for k in keys}
    groups = df.groupBy(*keys).agg(value).withColumnsRenamed(names)
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(g)) for k, g in names.items()))
    joined = df.join(groups, same).drop(*names.values())
    return joined.select(*keys, *(c for c in joined.columns if c not in keys))


def global_max(df: DataFrame, cols: Sequence[str], suffix: str = "_max") -> DataFrame:
    """Every row with the table-wide maximum of each column, from one
    scalar subquery (no window over a constant key, no cross join)."""
    maxima = df.agg(F.struct(*[F.max(c).alias(c) for c in cols])).scalar()
    return df.select("*", *[maxima.getField(c).alias(c + suffix) for c in cols])


def running_sum(df: DataFrame, keys: Sequence[str], order: str, col: str, out: str) -> DataFrame:
    """Cumulative sum of ``col`` within each group, in ``order`` order, on a
    ROWS frame from the first row to the current one."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(col).over(w))


def first_crossing(daily: DataFrame, keys: Sequence[str], time_col: str, value_col: str,
                   threshold: int, date_out: str = "threshold_date",
                   total_out: str = "total") -> DataFrame:
    """Per group, the first ``time_col`` at which the running sum of
    ``value_col`` reaches ``threshold`` (NULL if never) and the group total.

    ``daily`` must hold one row per group and time; the running sum then
    equals a row-level running sum as long as values are not negative.
    """
    cum = running_sum(daily, keys, time_col, value_col, "_cum")
    return cum.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= threshold, F.col(time_col))).alias(date_out),
        F.sum(value_col).alias(total_out),
    )


def scale_by_max(df: DataFrame, cols: Sequence[str], suffix: str = "_ratio") -> DataFrame:
    """Divide each column by its table-wide maximum; an all-zero column gives 0.

    The maxima come from one scalar subquery over ``df`` instead of a window
    over a constant key, which would move every row into one partition.
    """
    maxima = df.agg(F.struct(*[F.max(c).alias(c) for c in cols])).scalar()
    ratios = []
    for c in cols:
        top = maxima.getField(c)
        ratios.append(F.when(top == 0, F.lit(0.0)).otherwise(F.col(c).cast("double") / top.cast("double")).alias(c + suffix))
    return df.select("*", *ratios)


def numbered_rows(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Number all rows from 1 in ``order``, which must tell any two rows
    apart.

    Rows are split into ranges of ``order`` and numbered within each; the
    ranges' sizes, one row per partition, give the numbers they start from.
    So no task sees the whole table, unlike with a window over all rows.
    """
    ranges = checkpointed(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn(out, within).join(starts, "_range").withColumn(
        out, F.col(out) + F.col("_start")).drop("_range", "_start")
