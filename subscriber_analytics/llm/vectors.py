"""Reading vector columns for the vector operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared.

    Left out are rows without a key and vectors that are null, all zero or
    hold null, infinite or not-a-number components.  Of rows with equal keys
    the one with the greatest vector counts.
    """
    number = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    usable = number.where("id is not null and vector is not null").where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    repeated = usable.groupBy("id").count().where("count > 1").limit(1)
    return usable if repeated.isEmpty() else usable.groupBy("id").agg(F.max("vector").alias("vector"))


def for_each_length(vectors: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``compare`` applied to the vectors of each length by themselves.  The
    lengths, usually one, are listed on the driver."""
    lengths = [r.n for r in vectors.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    parts = [compare(vectors.where(F.size("vector") == n)) for n in lengths] or [compare(vectors)]
    return reduce(DataFrame.union, parts)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as rows of double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
