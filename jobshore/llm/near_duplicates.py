"""Near-duplicate texts by circulant MinHash, with every link confirmed.

A text is the set of its five-word shingles.  Two permutations give all of a
set's signature: the first scatters the shingles, the second, shifted around
the circle by one more place for each coordinate, orders them, and the
coordinate is the smallest place taken.  Texts whose signatures agree in a
band are compared on their whole sets.

Large groups of copies are never paired off.  Equal sets count as one.  In
every band's bucket all members are first compared with the best-connected
member only; what is then still unconnected, though in one bucket, is
compared too, so no link between candidates is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from jobshore.llm.frames import cut
from jobshore.llm.words import BLANKS, Words, mix, slices
from jobshore.operators.matching import connected_components
from jobshore.session import ship_package

SHINGLE = 5
BANDS, BAND_ROWS = 32, 4  # misses a link at similarity 0.75 once in 190,000
COORDINATES = BANDS * BAND_ROWS
PARITY_WORDS = 16  # of 64 bits

_ROLL = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer than five
    words is one shingle, one without words has none."""
    words = Words(column, BLANKS)
    h = words.hashes
    rolled = np.zeros(max(len(h) - SHINGLE + 1, 0), dtype=np.uint64)
    for k in range(SHINGLE):
        rolled = rolled * _ROLL + h[k:k + len(rolled)]
    rolled = mix(rolled)
    for a, b in zip(words.bounds, words.bounds[1:]):
        if b - a >= SHINGLE:
            yield np.unique(rolled[a:b - SHINGLE + 1])
        elif b > a:
            short = np.uint64(b - a)
            for x in h[a:b]:
                short = np.uint64((int(short) * int(_ROLL) + int(x)) & 0xFFFFFFFFFFFFFFFF)
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield np.empty(0, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of a non-empty set, on a circle of 2 ** 32 places."""
    scattered = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).astype(np.uint32)
    smallest = np.full(COORDINATES, 0xFFFFFFFF, dtype=np.uint32)
    shifts = np.arange(COORDINATES, dtype=np.uint32)[:, None]
    for i in range(0, len(scattered), 1024):
        x = scattered[None, i:i + 1024] - shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(smallest, x.min(axis=1), out=smallest)
    return smallest


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each of 1024 remainders, whether an odd number of shingles has it.

    Two sets that differ in d shingles differ in at most d of these bits, so
    the bits can rule a pair out but never lose one.
    """
    counts = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit digest of the set, band keys and parity bits."""
    band = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in slices(batches, "text"):
        n, digests, keys, bits = [], [], [], []
        for s in shingle_sets(batch.column("text")):
            n.append(len(s))
            digests.append((s.sum(dtype=np.uint64), mix(s ^ _ROLL).sum(dtype=np.uint64)))
            if len(s):
                sig = signature(s).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                key = band.copy()
                for k in range(BAND_ROWS):
                    key = mix(key * _ROLL + sig[:, k])
                keys.append(key)
            else:
                keys.append(np.zeros(0, dtype=np.uint64))
            bits.append(parity(s))
        digests = np.array(digests, dtype=np.uint64).view(np.int64)
        every = np.arange(len(bits) + 1, dtype=np.int32) * PARITY_WORDS
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(n, pa.int64()),
            pa.array(digests[:, 0]), pa.array(digests[:, 1]),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64))),
            pa.ListArray.from_arrays(pa.array(every), pa.array(np.concatenate(bits)))],
            names=["id", "n_shingles", "digest_a", "digest_b", "buckets", "parity"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())],
            names=["id", "shingles"])


def _linked(min_percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_u"), batch.column("set_v")):
                a = np.frombuffer(a.as_buffer(), dtype=np.uint64)
                b = np.frombuffer(b.as_buffer(), dtype=np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= min_percent * (len(both) - common))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return check


def _may_match(a: str, b: str, min_percent: int) -> Column:
    """What similar sets fulfil for certain, by their sizes and parity bits."""
    apart = sum((F.bit_count(F.get(f"{a}.parity", F.lit(i)).bitwiseXOR(F.get(f"{b}.parity", F.lit(i))))
                 for i in range(PARITY_WORDS)), F.lit(0))
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return ((100 * F.least(n, m) >= min_percent * F.greatest(n, m))
            & ((100 + min_percent) * apart <= (100 - min_percent) * (n + m)))


def _confirmed(pairs: DataFrame, docs: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (u, v) whose whole shingle sets are similar enough."""
    pairs = cut(pairs.distinct())
    needed = pairs.select(F.col("u").alias("id")).union(pairs.select(F.col("v").alias("id"))).distinct()
    sets = cut(docs.join(needed, "id", "left_semi").mapInArrow(_sets, "id long, shingles binary"))
    with_v = pairs.join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("set_v")), "v")
    both = with_v.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("set_u")), "u")
    return cut(both.select("u", "v", "set_u", "set_v").mapInArrow(_linked(min_percent), "u long, v long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          min_percent: int = 75) -> DataFrame:
    """Returns ``id``, ``n_shingles`` and ``component_id`` for every row.

    Texts are linked when their shingle sets' Jaccard similarity is at least
    ``min_percent`` percent (75 or more); ``component_id`` is the smallest id
    that links lead to.  A row whose text is null or has no words is linked
    with nothing.  A null id can't be linked either: its component is null.
    Rows that share an id are one member.  Other columns aren't read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    features = cut(docs.mapInArrow(
        _features, "id long, n_shingles long, digest_a long, digest_b long, buckets array<long>, parity array<long>"))
    digest = ["digest_a", "digest_b"]
    worded = features.filter("n_shingles > 0 AND id IS NOT NULL")
    classes = cut(worded.groupBy(*digest).agg(F.min("id").alias("first")))  # one for each distinct set
    distinct = features.join(classes.select(*digest, F.col("first").alias("id")), [*digest, "id"], "left_semi")
    sketches = distinct.select("id", "n_shingles", "parity")

    entries = distinct.select("id", F.explode_outer("buckets").alias("bucket"))
    shared = cut(entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1"))
    entries = cut(entries.join(shared, "bucket").distinct())
    reach = entries.groupBy("id").agg(F.sum("members").alias("reach"))
    hubs = cut(entries.join(reach, "id").groupBy("bucket").agg(F.max(F.struct("reach", "id")).alias("hub"))
               .select("bucket", F.col("hub.id").alias("u")))
    stars = entries.join(hubs, "bucket").filter("id != u").select("u", F.col("id").alias("v")).distinct()
    links = _confirmed(
        stars.join(sketches.alias("a"), F.col("u") == F.col("a.id"))
        .join(sketches.alias("b"), F.col("v") == F.col("b.id"))
        .filter(_may_match("a", "b", min_percent)).select("u", "v"), docs, min_percent)
    groups = connected_components(links)

    # Members of one bucket that the hubs left in different groups.
    placed = (entries.select("bucket", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("label", F.coalesce("label", "id")))
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("a"), F.max("label").alias("b")).filter("a < b")
    placed = cut(placed.join(mixed.select("bucket"), "bucket", "left_semi").join(sketches, "id"))
    rest = _confirmed(
        placed.alias("a").join(placed.alias("b"), (F.col("a.bucket") == F.col("b.bucket"))
                               & (F.col("a.label") < F.col("b.label")) & _may_match("a", "b", min_percent))
        .select(F.col("a.id").alias("u"), F.col("b.id").alias("v")), docs, min_percent)
    groups = connected_components(links.union(rest))

    component = cut(classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
                    .select(*digest, F.coalesce("label", "first").alias("component_id")))
    return (features.select("id", "n_shingles", *digest).join(component, digest, "left")
            .select("id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("id")).alias("component_id")))
