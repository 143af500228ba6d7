"""A trie of conversations by their common beginnings.

Conversations that begin alike can share the work on that beginning (a model's
cached state, say).  Turns are hashed in blocks of fixed length.  Conversations are
grouped by the digests of ever more blocks first, so copies become one row early;
single turns are compared only inside blocks where a group's members part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from jobshore.llm.frames import cut
from jobshore.llm.turns import batched, grouped
from jobshore.session import ship_package

BLOCK_TURNS = 4
NODE = ["d1", "d2"]  # a node's digest: that of all turns up to it
PARENT = ["p1", "p2"]


def _blocks(turns: DataFrame, ids: DataFrame, block_turns: int) -> DataFrame:
    """Blocks of each conversation: the digest before (b1, b2) and after (d1, d2)
    them, and the nodes on the way.  A root without text comes before the first turn.

    A digest is the exclusive or of its turns' hashes, which depend on their
    places; two hashes of 64 bits make it safe for any corpus.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("id", F.lit(1).alias("is_turn"), "turn", F.octet_length(text).cast("long").alias("bytes"),
                        *[F.xxhash64(F.lit(k), role, text).alias(f"h{k}") for k in (1, 2)])
    zero = F.lit(0).cast("long")
    roots = ids.select("id", F.lit(0).alias("is_turn"), F.lit(None).cast("long").alias("turn"), zero.alias("bytes"),
                       zero.alias("h1"), zero.alias("h2"))
    by_turn = Window.partitionBy("id").orderBy("is_turn", F.asc_nulls_first("turn"), "h1", "h2")
    placed = rows.unionByName(roots).withColumn("depth", F.row_number().over(by_turn).cast("long") - 1)
    hashed = placed.select("id", "depth", "bytes", F.floor(F.col("depth") / block_turns).alias("block"), *[
        F.when(F.col("depth") > 0, F.xxhash64("depth", f"h{k}")).otherwise(zero).alias(f"h{k}") for k in (1, 2)])
    blocks = hashed.groupBy("id", "block").agg(
        F.array_sort(F.collect_list(F.struct("depth", "bytes", "h1", "h2"))).alias("steps"),
        F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    before = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("id", "block", "steps", "x1", "x2", *[
        F.coalesce(F.bit_xor(f"x{k}").over(before), zero).alias(f"b{k}") for k in (1, 2)])

    def up_to(k: int, n: Column) -> Column:
        return F.aggregate(F.slice("steps", F.lit(1), n), F.col(f"b{k}"), lambda d, s: d.bitwiseXOR(s[f"h{k}"]))

    nodes = F.transform("steps", lambda s, i: F.struct(
        s["depth"].alias("depth"), s["bytes"].alias("bytes"), up_to(1, i + 1).alias("d1"), up_to(2, i + 1).alias("d2"),
        up_to(1, i).alias("p1"), up_to(2, i).alias("p2")))
    return blocks.select("id", "block", "b1", "b2", F.col("b1").bitwiseXOR(F.col("x1")).alias("d1"),
                         F.col("b2").bitwiseXOR(F.col("x2")).alias("d2"), nodes.alias("nodes"))


def _refined(groups: DataFrame, forks: DataFrame, values: dict[str, Column], total: dict[str, Column]) -> DataFrame:
    """Nodes with their totals, from groups of conversations with equal blocks.

    Where only one block follows, its nodes are the group's own; where several
    do, equal nodes of different blocks are merged.
    """
    nodes = groups.join(forks, ["b1", "b2"], "left").withColumn("node", F.explode("nodes")).select(
        F.coalesce("parts", F.lit(False)).alias("parts"), "node.*", *[v.alias(name) for name, v in values.items()])
    fixed = ["depth", "bytes", *PARENT]
    merged = nodes.filter("parts").groupBy(*NODE).agg(
        *[F.first(c).alias(c) for c in fixed], *[t.alias(name) for name, t in total.items()])
    return nodes.filter("NOT parts").select(*NODE, *fixed, *values).unionByName(merged)


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's conversations, which come in order."""
    def digests() -> Iterator[tuple]:
        for node, rows in grouped(batches, keys=2):
            found = sha256()
            for n, (_, _, member) in enumerate(rows):
                found.update(f"{',' * (n > 0)}{member}".encode())
            yield *node, found.hexdigest()
    return batched(digests(), pa.schema([("d1", pa.int64()), ("d2", pa.int64()), ("ends_sha256", pa.string())]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text",
                block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each node: a distinct beginning of conversations.

    ``id`` is the smallest of the conversations that begin so (``n_convs`` of
    them), ``parent_id`` that of the beginning one turn shorter; then its
    ``depth``, ``n_children``, ``n_leaves`` below it (itself if it has no
    children), ``saved_bytes`` (text that its conversations needn't repeat, from
    this turn on) and ``ends_sha256``, a digest of the conversations that end here.

    Turns go by number, null ones first and equal ones by a hash; a null role
    or text is empty, repeated rows are repeated turns, and rows without an id are
    left out.  ``conversations`` adds ids that may have no turns.  An empty input has no nodes.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"),
                        F.col(text).alias("text")).filter("id IS NOT NULL")
    ids = rows.select("id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(id_col).alias("id")).filter("id IS NOT NULL"))
    blocks = cut(_blocks(rows, ids.distinct(), block_turns))

    groups = blocks.groupBy(*NODE).agg(
        F.first("b1").alias("b1"), F.first("b2").alias("b2"), F.first("nodes").alias("nodes"),
        F.count("*").alias("n"), F.min("id").alias("least"))
    forks = cut(groups.groupBy("b1", "b2").count().filter("count > 1").select("b1", "b2", F.lit(True).alias("parts")))
    nodes = cut(_refined(groups, forks, {"n_convs": F.col("n"), "id": F.col("least")},
                         {"n_convs": F.sum("n_convs"), "id": F.min("id")}))
    children = nodes.filter("depth > 0").groupBy(*[F.col(p).alias(d) for p, d in zip(PARENT, NODE)]).agg(
        F.count("*").alias("n_children"))
    nodes = cut(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))

    # A conversation owns the nodes of which it is the smallest member: all of its
    # own from some depth on.  Sums over a subtree are then sums over its
    # members: what each doesn't own is saved, and who owns a leaf counts for it.
    owned = nodes.groupBy("id").agg(F.min("depth").alias("owned_from"),
                                    F.max((F.col("n_children") == 0).cast("long")).alias("leaves"))
    after = Window.partitionBy("id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    saved = F.aggregate("nodes", F.lit(0).cast("long"), lambda total, n: total + F.when(
        n["depth"] < F.coalesce("owned_from", n["depth"] + 1), n["bytes"]).otherwise(0))
    shared = blocks.join(owned, "id", "left").withColumn("saved", saved).select(
        *blocks.columns, "owned_from", F.coalesce("leaves", F.lit(0)).alias("leaves"),
        F.coalesce(F.sum("saved").over(after), F.lit(0)).alias("saved_later"))
    groups = shared.groupBy(*NODE).agg(
        F.first("b1").alias("b1"), F.first("b2").alias("b2"), F.first("nodes").alias("nodes"),
        F.count("*").alias("n"), F.min(F.struct("id", "owned_from")).alias("first"), F.sum("leaves").alias("leaves"),
        F.sum("saved_later").alias("saved_later"))
    # Of a group with equal blocks, only its smallest member can own their nodes.
    here = F.aggregate(F.filter("nodes", lambda n: n["depth"] >= F.col("node.depth")), F.col("saved_later"),
                       lambda total, n: total + n["bytes"] * (F.col("n") - F.when(
                           n["depth"] >= F.col("first.owned_from"), 1).otherwise(0)))
    sums = _refined(groups, forks,
                    {"saved_bytes": here, "n_leaves": F.col("leaves")},
                    {"saved_bytes": F.sum("saved_bytes"), "n_leaves": F.sum("n_leaves")}).select(
        *NODE, "saved_bytes", "n_leaves")

    last = blocks.groupBy("id").agg(F.max_by(F.struct(*NODE), "block").alias("end"))
    ends = last.select("end.*", "id").repartition(*NODE).sortWithinPartitions(*NODE, "id").mapInArrow(
        _digest_members, "d1 long, d2 long, ends_sha256 string")
    parents = nodes.select(*[F.col(d).alias(p) for d, p in zip(NODE, PARENT)], F.col("id").alias("parent_id"),
                           (F.col("depth") + 1).alias("depth"))
    return (nodes.join(sums, NODE).join(ends, NODE, "left").join(parents, [*PARENT, "depth"], "left").select(
        "id", "depth", "parent_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
