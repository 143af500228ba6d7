"""The value that occurs most often in each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(rows: DataFrame, by: Sequence[str], values: Sequence[str], count: str | None = None,
                  besides: str | None = None) -> DataFrame:
    """One row for each group of ``by`` with its most frequent combination of
    ``values``; ties go to the first in code-point order, nulls before others.

    Rows count once each, or as often as the column ``count`` says.  Combinations
    that begin with ``besides`` win only where there are no others.  Equal
    combinations are counted before groups meet, so a large group is no burden.
    """
    n = F.sum(count) if count else F.count(F.lit(1))
    counted = rows.groupBy(*by, *values).agg(n.alias("__n"))
    last = F.lit(False) if besides is None else F.coalesce(F.col(values[0]) == besides, F.lit(False))
    first = F.min(F.struct(last.alias("last"), (-F.col("__n")).alias("order"), *values)).alias("__first")
    return counted.groupBy(*by).agg(first).select(*by, *[F.col(f"__first.{v}").alias(v) for v in values])
