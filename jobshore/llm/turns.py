"""Conversations as streams of turns: each task reads its conversations turn by
turn, so that even a very long one needs no more memory than its longest turn."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BATCH_ROWS = 10_000
BATCH_CHARS = 8 << 20


def together(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
             turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rows (id, present, turn, role, text) with each conversation in one partition.

    ``in_order`` sorts them there.  A null role or text is empty.  Rows without a conversation's id belong to none and are left
    out.  Every id of ``conversations`` has a first row that isn't ``present``,
    so that conversations without turns show up too.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.lit(True).alias("present"), F.col(turn).cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    if conversations is not None:
        ids = conversations.select(F.col(id_col).alias("id")).distinct()
        rows = rows.unionByName(ids.select(
            "id", F.lit(False).alias("present"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
            F.lit("").alias("text")))
    return rows.filter("id IS NOT NULL").repartition("id")


def in_order(rows: DataFrame, *then: str) -> DataFrame:
    """Each partition's rows by conversation and turn: null turns first, equal ones by role and text."""
    return rows.sortWithinPartitions("id", "present", F.asc_nulls_first("turn"), "role", "text", *then)


def grouped(batches: Iterable[pa.RecordBatch], keys: int = 1) -> Iterator[tuple[Any, Iterator[tuple]]]:
    """Neighbouring rows that agree in their first columns: these values, and the rows."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    return groupby(rows, key=itemgetter(*range(keys)))


def batched(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size from rows of plain values."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= BATCH_ROWS or size >= BATCH_CHARS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()
