"""Shards of near equal size in bytes, found by histogram sort.

Rows are ordered by a hash of their text, then by a hash of their id, so
shards are well mixed and equal texts stay together unless they outgrow a
shard.  To cut this order into shards, the exact bytes below evenly spaced
candidate boundaries are counted over all partitions; around each wanted cut
new candidates are placed more closely, until every boundary is near enough.
Only then do the rows move, once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F, Window

from jobshore.llm.frames import cut, packed, unpacked

HALF_BITS = 60  # of each of the two hashes that make up a row's sort key
STEP_BITS = 12  # each count tells apart 4096 candidates in an interval
LEVELS = 2 * HALF_BITS // STEP_BITS


def _half_key(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - HALF_BITS)


@dataclass(frozen=True)
class Interval:
    """All sort keys that start with ``prefix``, of ``level`` steps; ``below``
    bytes have smaller keys."""
    level: int
    prefix: int
    below: int

    def holds(self) -> Column:
        bits = self.level * STEP_BITS
        if bits <= HALF_BITS:
            return F.shiftrightunsigned("key_text", HALF_BITS - bits) == self.prefix
        rest = bits - HALF_BITS
        return ((F.col("key_text") == self.prefix >> rest)
                & (F.shiftrightunsigned("key_id", HALF_BITS - rest) == self.prefix & ((1 << rest) - 1)))

    def digit(self) -> Column:
        """The next step of a key in this interval."""
        half, level = ("key_text", self.level) if self.level < LEVELS // 2 else ("key_id", self.level - LEVELS // 2)
        return F.shiftrightunsigned(half, HALF_BITS - (level + 1) * STEP_BITS).bitwiseAND((1 << STEP_BITS) - 1)


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The sort keys at which shards 1, 2, ... begin.

    ``keys`` has key_text, key_id and size.  Each is at most ``tolerance`` of
    a shard's bytes away from its place, or as near as single rows allow.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = {j: total * j // shards for j in range(1, shards)}
    splitters: dict[int, int] = {}
    open_cuts = {j: Interval(0, 0, 0) for j in wanted}
    while open_cuts:
        intervals = sorted(set(open_cuts.values()), key=lambda v: v.prefix)
        level = intervals[0].level
        which, digit = F, F
        for i, interval in enumerate(intervals):
            which = which.when(interval.holds() if level else F.lit(True), i)
        counts = (keys.select(which.alias("i"), intervals[0].digit().alias("digit"), "size")
                  .filter("i IS NOT NULL").groupBy("i", "digit").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
                  .collect())  # at most 4096 rows for each open interval
        histograms: dict[Interval, list] = {v: [] for v in intervals}
        for r in sorted(counts, key=lambda r: (r["i"], r["digit"])):
            histograms[intervals[r["i"]]].append((r["digit"], r["bytes"], r["rows"]))
        still_open = {}
        for j, interval in open_cuts.items():
            below = interval.below
            for digit, size, rows in histograms[interval]:
                if below + size >= wanted[j]:
                    break
                below += size
            else:
                digit, size, rows = 0, 0, 0
            step = (interval.prefix << STEP_BITS) + digit
            before, after = wanted[j] - below, below + size - wanted[j]
            if min(before, after) <= tolerance * total / shards or rows <= 1 or level + 1 == LEVELS:
                splitters[j] = (step + (after < before)) << (2 * HALF_BITS - (level + 1) * STEP_BITS)
            else:
                still_open[j] = Interval(level + 1, step, below)
        open_cuts = still_open
    return [splitters[j] for j in sorted(splitters)]


def _shard(splitters: list[int]) -> Column:
    """How many splitters are at or below a row's key."""
    shard = F.lit(0)
    for s in splitters:
        text, own = s >> HALF_BITS, s & ((1 << HALF_BITS) - 1)
        shard = shard + ((F.col("key_text") > text)
                         | ((F.col("key_text") == text) & (F.col("key_id") >= own))).cast("int")
    return shard


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text: str = "text",
                   tolerance: float = 0.002, row_bytes: int = 8, part_bytes: int = 256 << 20) -> DataFrame:
    """Deals the rows into ``shards`` shards of near equal bytes.

    Adds ``size`` (UTF-8 bytes of the text and ``row_bytes``), ``shard`` and
    ``slot``, a row's place in its shard, without gaps from 0.  Rows within a
    shard lie in the order of their id's hash.  The exchange deals each shard
    out in parts of about ``part_bytes``, at least eight, so no task holds a
    shard.  A null text has no bytes.  Rows equal in id and text can't be told
    apart and share a shard.  Input columns named like a result are replaced.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + row_bytes).cast("long")
    own = {"key_text": _half_key(F.coalesce(F.col(text), F.lit(""))), "key_id": _half_key(F.col(id_col)), "size": size}
    keys = cut(docs.select(*[c.alias(n) for n, c in own.items()]))
    splitters = find_splitters(keys, shards, tolerance)
    total = keys.agg(F.sum("size")).first()[0] or 0
    bits = max(3, (total // shards // part_bytes).bit_length())
    place = {"shard": _shard(splitters), "part": F.shiftrightunsigned("key_id", HALF_BITS - bits)}

    # Rows before each part of a shard: one row for each part.
    parts = keys.select(*[c.alias(n) for n, c in place.items()]).groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))

    in_part = Window.partitionBy("shard", "part").orderBy("key_id", "key_text")
    moved = (packed(docs, **own).withColumns(place)
             .withColumn("row", F.row_number().over(in_part))
             .join(F.broadcast(parts), ["shard", "part"]))
    return unpacked(moved, size=F.col("size"), shard=F.col("shard"),
                    slot=(F.col("before") + F.col("row") - 1).cast("long"))
