"""Relational building blocks: filters, joins that enrich, flag, restrict
or exclude, grouped aggregates, top-k, set operations, argmax with ties and
latest version per key.

Each is a composition of DataFrame operations, so Catalyst still sees and
optimises the whole plan a report builds from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import round_half_up_div, zero_if_null

_COMPARISONS = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}


def filter_compare(df: DataFrame, left: str, op: str, right) -> DataFrame:
    """Rows where column ``left`` compares with ``right`` (a literal, or a
    ``Column`` for a column-to-column test) by ``op``."""
    return df.filter(_COMPARISONS[op](F.col(left), right))


def filter_in(df: DataFrame, col: str | Column, values: Sequence) -> DataFrame:
    """Rows whose value is in ``values``."""
    c = F.col(col) if isinstance(col, str) else col
    return df.filter(c.isin(list(values)))


def filter_any(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows meeting at least one predicate."""
    condition = predicates[0]
    for p in predicates[1:]:
        condition = condition | p
    return df.filter(condition)


def filter_having(df: DataFrame, keys: Sequence[str], agg: Column, predicate) -> DataFrame:
    """Groups whose aggregate meets ``predicate`` (a function of the
    aggregate column), one row per group with the aggregate as ``value``."""
    grouped = df.groupBy(*keys).agg(agg.alias("value"))
    return grouped.filter(predicate(F.col("value")))


def join_enrich(fact: DataFrame, dim: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Inner join attaching ``cols`` of ``dim``; rows without a match drop."""
    return fact.join(dim.select(*keys, *cols), list(keys), "inner")


def join_match_flag(left: DataFrame, right: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Left-join ``left`` to the distinct keys of ``right`` and add a non-null
    boolean ``flag`` that is true where a right row exists.

    Deduplicating the right side first means every left row appears exactly
    once however many right rows share its key; NULL keys never match.
    """
    marks = right.select(*keys).distinct().withColumn(flag, F.lit(True))
    return left.join(marks, list(keys), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def join_lookup_flag(fact: DataFrame, dim: DataFrame, keys: Sequence[str], predicate: Column,
                     flag: str) -> DataFrame:
    """Flag ``fact`` rows whose dimension row meets ``predicate``.  The
    predicate is applied to the dimension before the join, so it reaches
    the dimension's scan."""
    return join_match_flag(fact, dim.filter(predicate), keys, flag)


def join_anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` without a match in ``right``."""
    return left.join(right.select(*keys), list(keys), "left_anti")


def join_semi(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with at least one match in ``right``, each once."""
    return left.join(right.select(*keys), list(keys), "left_semi")


def count_rows(df: DataFrame, keys: Sequence[str], out: str = "rows") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def count_values(df: DataFrame, keys: Sequence[str], col: str, out: str | None = None) -> DataFrame:
    """Non-null values of ``col`` per group, duplicates included."""
    return df.groupBy(*keys).agg(F.count(col).alias(out or f"{col}_count"))


def sum_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Totals per group; NULL values add nothing."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def avg_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str], scale: int = 2,
           lookup: DataFrame | None = None, on: str | None = None) -> DataFrame:
    """Exact means per group of integer measures, rounded half up to
    ``scale`` decimals; NULLs are ignored and an all-NULL group gives NULL.

    Keys that ``df`` lacks come from ``lookup``, joined by column ``on``.
    The rows are added up per ``on`` first, so a value of ``on`` that owns
    many rows reaches the join as one.  Where ``df`` itself holds totals, its
    column ``n_<measure>`` says how many values each of them has.
    """
    sums = df.groupBy(*(k for k in [on, *keys] if k in df.columns)).agg(
        *[F.sum(c).alias(f"_s_{c}") for c in cols],
        *[(F.sum(f"n_{c}") if f"n_{c}" in df.columns else F.count(c)).alias(f"_n_{c}") for c in cols])
    if lookup is not None:
        parts = [f"_{part}_{c}" for part in "sn" for c in cols]
        sums = (sums.join(lookup.select(on, *(k for k in keys if k not in df.columns)), on)
                .groupBy(*keys).agg(*[F.sum(p).alias(p) for p in parts]))
    return sums.select(*keys, *[round_half_up_div(f"_s_{c}", f"_n_{c}", scale).alias(f"avg_{c}") for c in cols])


def max_by_group(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Maximum of each column per group (numbers or text)."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def combined_total(df: DataFrame, keys: Sequence[str], cols: Sequence[str], out: str) -> DataFrame:
    """The sum of several columns' totals per group, NULL counted as 0."""
    total = None
    for c in cols:
        part = F.sum(zero_if_null(c))
        total = part if total is None else total + part
    return df.groupBy(*keys).agg(total.alias(out))


def count_where(df: DataFrame, keys: Sequence[str], predicate: Column, out: str = "rows",
                include_zero: bool = False) -> DataFrame:
    """Rows per group meeting ``predicate`` (a NULL test is not a match);
    groups with none are dropped unless ``include_zero``."""
    counted = df.groupBy(*keys).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(out))
    return counted if include_zero else counted.filter(F.col(out) > 0)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def aggregate_then_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_aggs: Sequence[Column],
                        right_aggs: Sequence[Column], how: str = "inner") -> DataFrame:
    """Totals of two tables of different grain side by side: each is
    aggregated to the key first, so the join is one-to-one and neither
    side's rows multiply the other's totals."""
    return left.groupBy(*keys).agg(*left_aggs).join(right.groupBy(*keys).agg(*right_aggs), list(keys), how)


def sort_rows(df: DataFrame, *order: Column) -> DataFrame:
    """A global sort (range-partitioned, so it scales with the data)."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``: a per-partition top-k merged into
    one, never a full sort."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """A bounded, ordered preview of a result (a top-n, not a print)."""
    return top_k(df, order, n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenation by column position, duplicates kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out


def intersect_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys present in both tables.  NULL keys never match (unlike
    ``intersect``, which treats NULLs as equal)."""
    return left.select(*keys).join(right.select(*keys), list(keys), "left_semi").distinct()


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str | None = None, ties: bool = False) -> DataFrame:
    """The first ``k`` rows of each group by ``order``.

    With ``ties`` all rows tied at a kept rank stay (``rank``), otherwise
    exactly ``k`` rows are kept (``row_number``).  Spark runs such a filter
    as a partial group limit before the shuffle, so only ``k`` rows per group
    and task cross the network even for a handful of huge groups.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    name = rank_col or "_rank"
    out = df.withColumn(name, fn.over(w)).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def argmax_rows(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows equal to their group's maximum of ``col``; ties stay and NULLs
    never win."""
    return top_k_per_group(df.filter(F.col(col).isNotNull()), keys, [F.col(col).desc()], 1, ties=True)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    A ``row_number`` filter, which Spark runs as a partial group limit
    before the shuffle, so each task sends at most one row per key.  Rows
    tied on ``order`` must be copies of each other (any one is kept).
    """
    w = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return df.withColumn("_version", F.row_number().over(w)).filter(F.col("_version") == 1).drop("_version")


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that ``new`` has more or fewer copies of than ``old``: one row for
    each, with ``change`` (added or removed) and ``copies``."""
    return copy_changes(old.withColumn("_sign", F.lit(-1)).unionByName(new.withColumn("_sign", F.lit(1))), "_sign")


def copy_changes(rows: DataFrame, sign: str) -> DataFrame:
    """The same for two versions in one table, whose column ``sign`` is -1 in
    rows of the old version and 1 in rows of the new one.

    Nulls equal each other.  Copies are counted before they are shuffled, so
    a row that repeats very often is no burden.  Rows stored in files by some
    of their columns are not shuffled.
    """
    columns = [c for c in rows.columns if c != sign]
    balance = rows.groupBy(*columns).agg(F.sum(sign).alias("_balance")).where("_balance != 0")
    return balance.select(*columns, F.when(F.col("_balance") > 0, "added").otherwise("removed").alias("change"),
                          F.abs("_balance").alias("copies"))


def measure_sums(measures: Sequence[str], prefix: str = "") -> list[Column]:
    """``sum`` of each measure with NULL counted as 0."""
    return [F.sum(zero_if_null(m)).alias(f"{prefix}{m}") for m in measures]
