"""Entity resolution of the company dimension.

1. Match key: lower-cased name, runs of non letters/digits one space.
2. Fuzzy pairs: rows i < j whose keys reach a Ratcliff-Obershelp ratio of
   ``threshold``, key i against key j.  Work happens on *distinct keys*:
   equal keys score 1, and an index of name pieces (``name_index``) finds every
   other key pair that can reach the threshold without comparing all pairs.
   These are scored in both directions by an Arrow-batched pandas UDF.
3. Clusters: connected components of the match graph over keys, by iterated
   min-label propagation with pointer jumping, checkpointed every round; the
   job fails if it does not converge.
4. Survivors: per cluster the row with the fewest missing fields, then the
   lowest id; the others map to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.similarity import pair_scores
from ..functions.text import match_key, strip_ws
from .name_index import alike_within

DEFAULT_THRESHOLD = 0.85
MISSING_TOKENS = ("inconnu", "none", "nan")


def add_match_key(df: DataFrame, name: str = "nom_entreprise", out: str = "match_key") -> DataFrame:
    return df.withColumn(out, match_key(name))


def missing_score(columns=("nom_entreprise", "taille", "match_key")):
    """How many of ``columns`` are empty, null, ``inconnu``, ``none`` or
    ``nan`` (trimmed, ignoring case)."""
    total = None
    for c in columns:
        v = F.lower(strip_ws(F.col(c)))
        miss = F.when(v.isNull() | (v == "") | v.isin(*MISSING_TOKENS), 1).otherwise(0)
        total = miss if total is None else total + miss
    return total.cast("int")


def key_stats(df: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Per distinct non-empty key: smallest and largest row id and row count."""
    keyed = df.filter(F.col(key_col) != "")
    return keyed.groupBy(key_col).agg(F.min(id_col).alias("min_id"), F.max(id_col).alias("max_id"),
                                      F.count(F.lit(1)).alias("n_rows"))


def candidate_key_pairs(keys: DataFrame, key_col: str, threshold: float) -> DataFrame:
    """Every pair of distinct keys (``k1 < k2``) that can reach the threshold,
    scored both ways: ``r12`` = ratio(k1, k2), ``r21`` = ratio(k2, k1)."""
    from ..session import ship_package
    ship_package(keys.sparkSession)
    pairs = alike_within(keys.select(F.col(key_col).alias("name")), threshold)
    scored = pairs.select(F.col("a").alias("k1"), F.col("b").alias("k2"), pair_scores("a", "b").alias("s"))
    return scored.select("k1", "k2", F.col("s.ab").alias("r12"), F.col("s.ba").alias("r21"))


def _prepared(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return df.select(id_col, name_col, match_key(name_col).alias("match_key"))


def fuzzy_pairs(df: DataFrame, id_col: str = "id_entreprise", name_col: str = "nom_entreprise",
                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(id_a, id_b, score)`` for every pair of rows with ``id_a < id_b``,
    non-empty keys and ratio(key a, key b) >= threshold, best score first.

    The result itself holds every pair of rows sharing a key; clustering
    never builds it (see ``cluster_pairs``)."""
    rows = _prepared(df, id_col, name_col).filter(F.col("match_key") != "")
    keys = key_stats(rows, id_col, "match_key")
    pairs = candidate_key_pairs(keys, "match_key", threshold)
    a = rows.select(F.col(id_col).alias("i1"), F.col("match_key").alias("k1"))
    b = rows.select(F.col(id_col).alias("i2"), F.col("match_key").alias("k2"))
    cross = pairs.join(a, "k1").join(b, "k2")
    oriented = cross.select(F.least("i1", "i2").alias("id_a"), F.greatest("i1", "i2").alias("id_b"),
                            F.when(F.col("i1") < F.col("i2"), F.col("r12")).otherwise(F.col("r21")).alias("score"))
    same = (a.join(b, F.col("k1") == F.col("k2")).filter(F.col("i1") < F.col("i2"))
            .select(F.col("i1").alias("id_a"), F.col("i2").alias("id_b"), F.lit(1.0).alias("score")))
    out = oriented.filter(F.col("score") >= F.lit(threshold)).unionByName(same)
    return out.orderBy(F.col("score").desc(), "id_a", "id_b")


def key_edges(keys: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Edges between key nodes (node id = the key's smallest row id) when
    some row pair across the two keys matches in its own orientation."""
    s1 = keys.select(F.col("match_key").alias("k1"), F.col("min_id").alias("min1"), F.col("max_id").alias("max1"))
    s2 = keys.select(F.col("match_key").alias("k2"), F.col("min_id").alias("min2"), F.col("max_id").alias("max2"))
    j = pairs.join(s1, "k1").join(s2, "k2")
    t = F.lit(threshold)
    linked = ((F.col("r12") >= t) & (F.col("min1") < F.col("max2"))) | \
             ((F.col("r21") >= t) & (F.col("min2") < F.col("max1")))
    return j.filter(linked).select(F.col("min1").alias("u"), F.col("min2").alias("v"))


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, label)``: label = the smallest node of the node's component.

    Min-label propagation along edges plus pointer jumping (a node adopts its
    label's label), until no label changes.  Each round is checkpointed to
    the shared checkpoint folder, and the only value read back is the count
    of changed labels.  Raises if ``max_rounds`` pass without convergence.
    """
    from ..session import checkpoint_dir
    checkpoint_dir(edges.sparkSession)
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    both = both.filter(F.col("u") != F.col("v")).distinct().checkpoint()
    labels = (both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
              .select("node", F.least("node", "m").alias("label"))).checkpoint()
    for _ in range(max_rounds):
        nb = (both.join(labels.withColumnsRenamed({"node": "v", "label": "lv"}), "v")
              .groupBy(F.col("u").alias("node")).agg(F.min("lv").alias("lnb")))
        step = labels.join(nb, "node", "left").select(
            "node", F.least("label", F.coalesce("lnb", "label")).alias("label"), F.col("label").alias("old"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("ll"))
        new = step.join(jump, "label", "left").select(
            "node", F.least("label", F.coalesce("ll", "label")).alias("label"), "old").checkpoint()
        changed = new.filter(F.col("label") != F.col("old")).count()
        labels = new.select("node", "label")
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def cluster_pairs(df: DataFrame, id_col: str = "id_entreprise", name_col: str = "nom_entreprise",
                  threshold: float = DEFAULT_THRESHOLD, max_rounds: int = 64) -> DataFrame:
    """``(id_entreprise, cluster_id, cluster_size)`` for rows in a component
    of two or more rows; cluster_id is the component's smallest id."""
    rows = _prepared(df, id_col, name_col).filter(F.col("match_key") != "")
    keys = key_stats(rows, id_col, "match_key")
    edges = key_edges(keys, candidate_key_pairs(keys, "match_key", threshold), threshold)
    comps = connected_components(edges, max_rounds)
    key_label = (keys.join(comps, keys["min_id"] == comps["node"], "left")
                 .select("match_key", F.coalesce("label", "min_id").alias("cluster_id")))
    members = rows.join(key_label, "match_key").select(F.col(id_col).alias("id_entreprise"), "cluster_id")
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").filter(F.col("cluster_size") >= 2) \
        .select("id_entreprise", "cluster_id", F.col("cluster_size").cast("long"))


def pick_survivors(df: DataFrame, clusters: DataFrame, id_col: str = "id_entreprise") -> DataFrame:
    """Cluster members with their missing score and the survivor flag."""
    scored = (df.withColumn("match_key", match_key("nom_entreprise"))
              .withColumn("nb_inconnu", missing_score()))
    members = clusters.join(scored.select(id_col, "nom_entreprise", "nb_inconnu"), id_col)
    best = members.groupBy("cluster_id").agg(
        F.min(F.struct("nb_inconnu", id_col)).alias("__best"))
    out = members.join(best, "cluster_id")
    return out.withColumn("kept", F.col(id_col) == F.col(f"__best.{id_col}")) \
        .withColumn("kept_id", F.col(f"__best.{id_col}")).drop("__best")


def build_id_mapping(survivors: DataFrame, id_col: str = "id_entreprise") -> DataFrame:
    """``(removed_id, kept_id)`` for every non-survivor."""
    return survivors.filter(~F.col("kept")).select(F.col(id_col).alias("removed_id"), "kept_id")


def cluster_report(survivors: DataFrame) -> DataFrame:
    return survivors.select("cluster_id", "id_entreprise", "nom_entreprise", F.col("nb_inconnu").cast("int"),
                            "kept", "cluster_size")


def drop_merged_rows(dim: DataFrame, mapping: DataFrame, id_col: str = "id_entreprise") -> DataFrame:
    """The dimension without removed ids, columns unchanged."""
    return dim.join(mapping.select(F.col("removed_id").alias(id_col)), id_col, "left_anti")


def remap_foreign_keys(fact: DataFrame, mapping: DataFrame, col: str = "id_entreprise",
                       observation=None) -> DataFrame:
    """Replace removed company keys by their survivor; others pass through.
    An ``Observation`` reports ``replaced``, the number of keys changed."""
    m = mapping.select(F.col("removed_id").alias(col), F.col("kept_id").alias("__kept"))
    out = fact.join(m, col, "left")
    if observation is not None:
        out = out.observe(observation, F.count_if(F.col("__kept").isNotNull()).alias("replaced"))
    return out.withColumn(col, F.coalesce("__kept", col)).drop("__kept").select(*fact.columns)


def dedupe(df: DataFrame, threshold: float = DEFAULT_THRESHOLD, max_rounds: int = 64):
    """(de-duplicated dimension, id mapping, survivors with flags)."""
    clusters = cluster_pairs(df, threshold=threshold, max_rounds=max_rounds)
    survivors = pick_survivors(df, clusters)
    mapping = build_id_mapping(survivors)
    return drop_merged_rows(df, mapping), mapping, survivors
