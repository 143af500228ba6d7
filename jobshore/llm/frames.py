"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from jobshore.session import checkpoint_dir, work_dir

ROW = "source_row"


def packed(docs: DataFrame, **work: Column) -> DataFrame:
    """The input row as one struct beside the named work columns.

    Work columns then never clash with columns of the input.
    """
    return docs.select(F.struct("*").alias(ROW), *[c.alias(name) for name, c in work.items()])


def unpacked(frame: DataFrame, **results: Column) -> DataFrame:
    """The input's columns followed by the results; a result replaces an
    input column of the same name (compared without case)."""
    taken = {name.lower() for name in results}
    fields = frame.schema[ROW].dataType.names
    kept = [F.col(ROW).getField(name).alias(name) for name in fields if name.lower() not in taken]
    return frame.select(*kept, *[c.alias(name) for name, c in results.items()])


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for a row: as a lambda's
    variable it isn't copied into every place that reads it.

    The variable is what aggregating nothing ends with.  Unlike elements of a
    transformed array, that result is handed on without a deep copy.
    """
    return F.aggregate(F.array().cast("array<int>"), value, lambda start, _: start, use)


def cut(frame: DataFrame) -> DataFrame:
    """Computes the frame once and stores it in the shared checkpoint folder,
    so that later jobs, and retries after a lost executor, read it from there."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like ``cut``, as a Parquet table: for large frames, of which it takes
    less disk and lets later jobs read single columns."""
    path = work_dir(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
