"""Finds names that may be alike through an index of their pieces.

Two names with a Ratcliff-Obershelp ratio of ``t`` share enough characters, in
order, that at most ``(1 - t)(|a| + |b|)`` must be taken out or put in to turn one
into the other.  So the longer name is cut into one piece more than that.  One of
these pieces then stands in the shorter name too; better still, some piece number
``i`` has exactly ``i`` of the edits before it, which leaves it few places.  Both
names' lengths, the piece's number and its text make one key, and names meet in an
equi-join on keys.

A piece that very many names have (of ``conseil``, say) would bring all of these
together.  What stands beside it must agree in the same way with the edits that are
left, so the keys of such pieces are made finer by a piece of that, and again if
need be.  No pair that qualifies is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# Keeps products like 0.85 * 20 from rounding up to the next whole number.
_SLACK = 1e-9
# A key that more names than this are cut to is made finer, up to so many pieces.
BUSY = 8
PIECES = 3


def allowed_edits(long: Column, short: Column, threshold: float) -> Column:
    """How many characters may be taken out or put in between names of these
    lengths: all but twice those that must be shared."""
    shared = F.ceil(F.lit(threshold / 2) * (long + short) - _SLACK)
    return (long + short - 2 * shared).cast("int")


def _stored(names: DataFrame) -> DataFrame:
    """The names as they stand in the checkpoint folder: they are read many times."""
    checkpoint_dir(names.sparkSession)
    return names.select("name").checkpoint()


def _whole(names: DataFrame, own: str, other: str, lengths: Column, threshold: float) -> DataFrame:
    """Each name with every length that a partner may have; nothing is matched yet.

    ``low`` to ``high`` is the part of the name still to be matched, ``cut`` the
    length of the longer name's part, and ``edits`` what may differ there.
    """
    sized = names.select("name", F.char_length("name").alias(own)).filter(F.col(own) > 0)
    return sized.withColumn(other, F.explode(lengths)).select(
        "name", F.xxhash64("long", "short").alias("key"), F.lit(0).alias("low"), F.col(own).alias("high"),
        F.col("long").alias("cut"), allowed_edits(F.col("long"), F.col("short"), threshold).alias("edits"))


def longer_names(names: DataFrame, threshold: float) -> DataFrame:
    least = F.ceil(F.col("long") * F.lit(threshold / (2 - threshold)) - _SLACK).cast("int")
    return _whole(names, "long", "short", F.sequence(least, F.col("long")), threshold)


def shorter_names(names: DataFrame, threshold: float) -> DataFrame:
    most = F.floor(F.col("short") * F.lit((2 - threshold) / threshold) + _SLACK).cast("int")
    return _whole(names, "short", "long", F.sequence(F.col("short"), most), threshold)


def _finer(parts: DataFrame, is_cut: bool) -> DataFrame:
    """The parts' keys with one more piece; the longer of the parts beside it is
    what is still to be matched."""
    pieces = parts.withColumn("piece", F.explode(F.sequence(F.lit(0), "edits"))).withColumns({
        "start": F.expr("piece * cut div (edits + 1)").cast("int"),
        "end": F.expr("(piece + 1) * cut div (edits + 1)").cast("int")})
    if is_cut:
        pieces = pieces.withColumn("moved", F.lit(0))
    else:
        # Each edit before the piece moves it by one place; those behind it do
        # so counted from the end.
        pieces = pieces.withColumn("moved", F.explode(F.sequence(-F.col("piece"), "piece", F.lit(2)))).filter(
            "abs(moved - (high - low - cut)) <= edits - piece AND start + moved >= 0 AND end + moved <= high - low")
    text = F.expr("substring(name, low + start + moved + 1, end - start)")
    behind = F.col("cut") - F.col("end") >= F.col("start")
    return pieces.select(
        "name", F.xxhash64("key", "piece", text).alias("key"),
        F.when(behind, F.expr("low + end + moved")).otherwise(F.col("low")).alias("low"),
        F.when(behind, F.col("high")).otherwise(F.expr("low + start + moved")).alias("high"),
        F.when(behind, F.expr("cut - end")).otherwise(F.col("start")).alias("cut"),
        F.when(behind, F.expr("edits - piece")).otherwise(F.col("piece")).alias("edits"))


def meetings(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """(long_name, short_name) for names with a common key; a pair may come up more than once."""
    met = []
    for n in range(1, PIECES + 1):
        longer, shorter = _finer(longer, is_cut=True), _finer(shorter, is_cut=False)
        busy = longer.groupBy("key").count().filter(F.col("count") > BUSY).select("key").checkpoint()
        done = n == PIECES or busy.isEmpty()
        here = longer if done else longer.join(busy, "key", "left_anti")
        met.append(here.select(F.col("name").alias("long_name"), "key").join(
            shorter.select(F.col("name").alias("short_name"), "key"), "key").drop("key"))
        if done:
            break
        longer, shorter = longer.join(busy, "key", "left_semi"), shorter.join(busy, "key", "left_semi")
    return reduce(DataFrame.unionByName, met)


def alike_within(names: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b), a < b, of one column's distinct ``name`` values that may
    reach the ratio, each once."""
    names = _stored(names)
    met = meetings(longer_names(names, threshold), shorter_names(names, threshold)).filter("long_name != short_name")
    return _close(met.select(F.least("long_name", "short_name").alias("a"),
                             F.greatest("long_name", "short_name").alias("b")), threshold)


def alike_between(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of different names, a from ``left`` and b from ``right``, that
    may reach the ratio, each once."""
    left, right = _stored(left), _stored(right)
    longer = meetings(longer_names(left, threshold), shorter_names(right, threshold)).toDF("a", "b")
    shorter = meetings(longer_names(right, threshold), shorter_names(left, threshold)).toDF("b", "a")
    return _close(longer.unionByName(shorter).filter("a != b"), threshold)


def _close(pairs: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs whose edit distance allows the ratio."""
    most = F.floor(F.lit(1 - threshold) * (F.char_length("a") + F.char_length("b")) + _SLACK).cast("int")
    return pairs.distinct().filter(F.levenshtein("a", "b") <= most)
