"""The name index finds every pair that a comparison of all pairs finds."""

import itertools
import random

import pytest

from jobshore.functions.similarity import ratio
from jobshore.operators import name_index


def invented_names(seed, n):
    """Made-up names, many of them near copies or with a common ending."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(1, 8))) for _ in range(n // 4)]
    names = set()
    while len(names) < n:
        name = " ".join(rng.choice(words) for _ in range(rng.choice([1, 1, 2, 3]))) + rng.choice(["", "", " sa", " group"])
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randrange(len(name) or 1)
            name = name[:at] + rng.choice(["", "e", "é", " x"]) + name[at + rng.randrange(2):]
        names.add(name.strip() or "a")
    return sorted(names)


@pytest.mark.parametrize("threshold, busy", [(0.85, 8), (0.85, 0), (0.7, 1), (0.5, 2), (1.0, 8)])
def test_every_similar_pair_is_found(spark, monkeypatch, threshold, busy):
    monkeypatch.setattr(name_index, "BUSY", busy)
    names = invented_names(1, 240)
    table = spark.createDataFrame([(n,) for n in names], "name string")
    alike = {(a, b) for a, b in itertools.permutations(names, 2) if ratio(a, b) >= threshold}
    assert len(alike) > 20 or threshold == 1
    within = {tuple(p) for p in name_index.alike_within(table, threshold).collect()}
    assert {tuple(sorted(p)) for p in alike} <= within and all(a < b for a, b in within)
    left, right = (table.filter(f"crc32(name) % 2 = {i}") for i in (0, 1))
    lefts = {r.name for r in left.collect()}
    between = {tuple(p) for p in name_index.alike_between(left, right, threshold).collect()}
    assert {(a, b) for a, b in alike if a in lefts and b not in lefts} <= between


def test_candidates_grow_less_than_pairs(spark):
    met = []
    for n in (1000, 4000):
        names = spark.createDataFrame([(x,) for x in invented_names(2, n)], "name string")
        met.append(name_index.meetings(name_index.longer_names(names, 0.85), name_index.shorter_names(names, 0.85))
                   .filter("long_name != short_name").distinct().count())
    assert met[1] < 9 * met[0]
