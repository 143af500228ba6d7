"""Fuzzy pairs and clusters equal a brute-force comparison of all pairs."""

import difflib
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobshore.functions.similarity import ratio
from jobshore.functions.text import match_key
from jobshore.operators import matching as MT


def brute_pairs(rows, t=0.85):
    keyed = sorted((i, k) for i, k in rows if k)
    out = {}
    for (i, a), (j, b) in itertools.combinations(keyed, 2):
        s = difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()
        if s >= t:
            out[(i, j)] = s
    return out


def brute_clusters(rows, pairs):
    near = {i: set() for i, k in rows if k}
    for i, j in pairs:
        near[i].add(j)
        near[j].add(i)
    found = {}
    for start in near:
        group, waiting = {start}, [start]
        while waiting:
            new = near[waiting.pop()] - group
            group |= new
            waiting += new
        if len(group) > 1:
            found[start] = (min(group), len(group))
    return found


def companies(spark, names):
    return spark.createDataFrame([(i + 1, None, n, None) for i, n in enumerate(names)],
                                 "id_entreprise long, id_secteur string, nom_entreprise string, taille string")


def keys_of(spark, df):
    return [(r.id_entreprise, r.k) for r in df.select("id_entreprise", match_key("nom_entreprise").alias("k")).collect()]


NAMES = ["Atos", "ATOS", "Atos.", "La Redoute", "LA REDOUTE", "La  Redoute", "ALTRAD Group", "Altran Group",
         "Groupe Crédit Agricole", "Groupe Crédit Agricole du Maroc", None, "", "  ", "NULL", "diet", "tide",
         "Capgemini", "Capgemini Technology", "Sopra Steria", "Sopra-Steria Group", "x", "xy"]


def test_asymmetric_ratio():
    assert ratio("tide", "diet") == pytest.approx(0.25)
    assert ratio("diet", "tide") == pytest.approx(0.5)


def test_pairs_and_clusters_equal_brute_force(spark):
    df = companies(spark, NAMES)
    rows = keys_of(spark, df)
    expected = brute_pairs(rows)
    got = {(r.id_a, r.id_b): r.score for r in MT.fuzzy_pairs(df).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in expected)
    clusters = {r.id_entreprise: (r.cluster_id, r.cluster_size) for r in MT.cluster_pairs(df).collect()}
    assert clusters == brute_clusters(rows, expected)
    assert ratio("altrad group", "altran group") == pytest.approx(0.9166666, rel=1e-5)


def test_staged_companies_equal_brute_force(spark, sf001):
    from jobshore.sources.lake import Lake
    df = Lake(spark, sf001).stg_companies
    rows = keys_of(spark, df)
    expected = brute_pairs(rows)
    got = {(r.id_a, r.id_b) for r in MT.fuzzy_pairs(df).collect()}
    assert got == set(expected)
    clusters = {r.id_entreprise: (r.cluster_id, r.cluster_size) for r in MT.cluster_pairs(df).collect()}
    assert clusters == brute_clusters(rows, expected)


def test_survivor_and_mapping(spark):
    df = spark.createDataFrame(
        [(49, "1.0", "Atos", "De 1 à 50 employés"), (60, "2.0", "Atos", "Plus de 10 000 employés"),
         (72, None, "Atos", None), (35, None, "La Redoute", "nan"), (216, None, "La Redoute", "TPE"),
         (36, None, "LA REDOUTE", "TPE"), (5, None, "Solo", None)],
        "id_entreprise long, id_secteur string, nom_entreprise string, taille string")
    deduped, mapping, survivors = MT.dedupe(df)
    m = {r.removed_id: r.kept_id for r in mapping.collect()}
    assert m == {60: 49, 72: 49, 35: 36, 216: 36}
    assert {r.id_entreprise for r in deduped.collect()} == {49, 36, 5}
    kept = {r.cluster_id: r.id_entreprise for r in survivors.collect() if r.kept}
    assert kept == {49: 49, 35: 36}
    assert deduped.columns == df.columns


def test_remap_foreign_keys(spark):
    fact = spark.createDataFrame([(1, 60), (2, 49), (3, None), (4, 7)], "id_offre long, id_entreprise long")
    mapping = spark.createDataFrame([(60, 49)], "removed_id long, kept_id long")
    got = sorted(tuple(r) for r in MT.remap_foreign_keys(fact, mapping).collect())
    assert got == [(1, 49), (2, 49), (3, None), (4, 7)]


def test_components_chain(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (10, 11), (5, 4), (4, 3)], "u long, v long")
    got = {r.node: r.label for r in MT.connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10}


def test_components_fail_without_convergence(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "u long, v long")
    with pytest.raises(RuntimeError):
        MT.connected_components(edges, max_rounds=1)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.sampled_from(["abc", "abd", "abcd", "xabc", "bca", "aab", "abcab", "zz", "a b c", "ab-c"]),
                min_size=2, max_size=9))
def test_property_small_inputs(spark, names):
    df = companies(spark, names)
    rows = keys_of(spark, df)
    got = {(r.id_a, r.id_b) for r in MT.fuzzy_pairs(df).collect()}
    assert got == set(brute_pairs(rows))
