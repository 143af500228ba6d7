"""Join and partitioning helpers: key lookups and spreading small inputs over
all cores.  How a join runs is left to Catalyst and adaptive execution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a small input over every core before CPU-heavy per-row work
    (regular expressions, HTML parsing, pair scoring).

    A small table is often one file with one row group, hence one task.
    When ``df`` has fewer partitions than the cluster's default parallelism
    it is round-robin repartitioned; a large input, already split into many
    partitions, passes through without a shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if current < target else df


def lookup_key(fact: DataFrame, dim: DataFrame, on: str, key: str, dim_on: str | None = None) -> DataFrame:
    """Left equi-join from a natural value to its surrogate key; no match
    gives null.  The dimension is reduced to one key per value first (the
    lowest), so the lookup never multiplies fact rows."""
    dim_on = dim_on or on
    keys = dim.groupBy(F.col(dim_on).alias("__v")).agg(F.min(key).alias(key))
    return fact.join(keys, fact[on] == keys["__v"], "left").drop("__v")
