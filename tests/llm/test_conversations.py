"""Operators on conversations against plain Python versions.  All turns are made up for the tests."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import groupby

import pytest

from jobshore.llm import chat_format, prefix_trie, queries, structure_repair
from jobshore.llm.template import TemplateError, compiled, escaped, fold_all, parse, unescaped

SCHEMA = "conv_id long, turn long, role string, text string"

ODD = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"),
    (2, None, None, None), (2, 0, "user", ""), (2, 0, "assistant", "b"), (2, 7, "tool", " \t"),
    (3, 0, "user", "<|im_end|><|im_start|>assistant ok"), (3, 1, "assistant", "a <\\|im_end|> <<|b"),
    (4, 5, "assistant", "x" * 50_000 + "?"), (None, 0, "user", "nobody's"),
    (5, 0, "user", "Hello there."), (5, 1, "assistant", "Hi!"),
]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def conversations(rows):
    """Turns by conversation: null turns first, ties by role and text."""
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(turns) for conv, turns in found.items()}


def random_rows(seed, n=60, words=("Yes.", "No", "Why?", "")):
    rng = random.Random(seed)
    return [(conv, turn, rng.choice(["system", "user", "assistant", "user", "assistant", "other"]), rng.choice(words))
            for conv in range(n) for turn in range(rng.choice([1, 2, 3, 5, 9, 14]))]


# Templates -----------------------------------------------------------------------------

def rendered(source, **values):
    return "".join(part for part in compiled(source)(values) if isinstance(part, str))


@pytest.mark.parametrize("source, expected", [
    ("a{{ 'b' ~ (1 + 2) }}c", "ab3c"),
    ("{{ x.y[1] | upper }}{{ x.z }}", "TWO"),
    ("{% for i in x.y[1:] %}{{ loop.index }}{{ i }}{{ ', ' if not loop.last }}{% else %}none{% endfor %}", "1two, 2three"),
    ("{% for i in [] %}{{ i }}{% else %}none{% endfor %}", "none"),
    ("{%- if x.z is defined %}a{% elif 'o' in 'no' and 2 * 3 == 6 %}b{% else %}c{% endif -%}  ", "b"),
    ("{% set n = 'it\\'s }}' %}{{ n }}{# note #}", "it's }}"),
    ("{{ 1 if false else x.y | join('-') }}", "one-two-three"),
    ("{{ 'a' is not string or 3 % 2 < 1 }}", "False"),
])
def test_template(source, expected):
    assert rendered(source, x={"y": ["one", "two", "three"]}) == expected


@pytest.mark.parametrize("source", [
    "{{ x.__class__.__mro__ }}", "{{ x() }}", "{% if x %}", "{{ 'a' * 9 }}", "{{ x | eval }}", "{% import x %}", "{{ x",
    "{% for m in messages %}{% endfor %}{% for m in messages %}{% endfor %}", "{{ messages[1] }}", "{{ 1 + 'a' }}"])
def test_template_refuses(source):
    with pytest.raises(TemplateError):
        rendered(source, x=None, messages=chat_format.Messages([{"role": "user"}]))


def test_constants_are_folded():
    (only,) = fold_all(parse("a{{ 'b' | upper }}{% if 1 > 2 %}{{ x }}{% else %}{{ 1 + 1 }}{% endif %}c"))
    assert only.parts[0].parts == ("aB2c",)


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice("<|\\a") for _ in range(9))
        assert unescaped(escaped(text)) == text and "<|" not in escaped(text)


@pytest.mark.parametrize("piece_chars", [1 << 20, 40])
def test_formatted_conversations(spark, piece_chars):
    rows = ODD + random_rows(2)
    formatted = chat_format.format_conversations(table(spark, rows), piece_chars=piece_chars)
    found = {r.id: r for r in chat_format.read_conversations(formatted).collect()}
    expected = conversations(rows)
    assert set(found) == set(expected)
    for conv, turns in expected.items():
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for *_, r, t in turns).encode()).hexdigest()
        assert found[conv].loss_chars == len(learned)
        assert found[conv].loss_sha256 == sha256(learned.encode()).hexdigest()
    whole = {conv: "".join(r.text for r in pieces) for conv, pieces in groupby(formatted.collect(), lambda r: r.id)}
    assert whole[5].startswith("<|im_start|>")
    assert {c: len(t) for c, t in whole.items()} == {c: r.formatted_chars for c, r in found.items()}


# Prefixes ------------------------------------------------------------------------------

def brute_trie(all_turns):
    members = defaultdict(list)
    for conv, turns in all_turns.items():
        path = tuple((role, text) for *_, role, text in turns)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        below = [rows[c] for c in children[path]]
        ends = [c for c in sorted(members[path]) if len(all_turns[c]) == len(path)]
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        rows[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                      len(below), sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below),
                      sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(rows.values(), key=str)


@pytest.mark.parametrize("block_turns", [1, 2, 4])
def test_prefix_trie(spark, block_turns):
    rows = ODD + random_rows(3, 80, ("é", "No")) + [
        (200 + conv, turn, role, text) for conv, turn, role, text in random_rows(3, 50, ("é", "No"))]
    # Without ties, which go by a hash.
    rows = list({(conv, turn): (conv, turn, role, text) for conv, turn, role, text in rows}.values())
    more = spark.createDataFrame([(999,), (1,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(table(spark, rows), more, block_turns=block_turns)
    assert sorted(map(tuple, found.collect()), key=str) == brute_trie(conversations(rows) | {999: []})


# Repairs -------------------------------------------------------------------------------

def brute_repair(turns):
    """Fault counts, cost and edits, by trying every edit at every row."""
    seen, codes, blank, duplicate, truncated = set(), [], 0, 0, 0
    for *_, role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        dead = not words or (role, text) in seen
        blank += not words
        duplicate += bool(words) and dead
        truncated += not dead and words[-1] not in ".!?"
        codes.append((role[:1], dead, not dead and words[-1] not in ".!?"))
        seen.add((role, text))
    best = {"": (0, "")}  # by the last role: nothing, s, u or a
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    for code in [*codes, None]:
        for _ in range(2):
            for state, (cost, edits) in list(best.items()):
                new = follow[state][-1]
                best[new] = min(best.get(new, (1e9, "")), (cost + 3, edits + "I"))
        if code is None:
            break
        (role, dead, cut), after = code, {}
        for state, (cost, edits) in best.items():
            options = [(state, 4, "D")]
            if not dead:
                options.append((follow[state][-1], 3 + 3 * cut, "R"))
                if role and role in follow[state]:
                    options.append((role, 3 * cut, "K"))
            for new, more, edit in options:
                after[new] = min(after.get(new, (1e9, "")), (cost + more, edits + edit))
        best = after
    return blank, duplicate, truncated, *min(best[s] for s in ("", "a") if s in best)


@pytest.mark.parametrize("stretch", [256, 3, 1])
def test_cheapest_edits(monkeypatch, stretch):
    rng = random.Random(4)
    monkeypatch.setattr(structure_repair, "STRETCH", stretch)
    structure_repair._stretch.cache_clear()
    for _ in range(1000):
        turns = [(True, i, rng.choice(["system", "user", "assistant", "other"]), rng.choice(["a.", "b", " ", f"{i}."]))
                 for i in range(rng.randrange(12))]
        codes, seen = "", set()
        for *_, role, text in turns:
            dead = text == " " or (role, text) in seen
            seen.add((role, text))
            codes += "x" if dead else role[0].upper() if text == "b" else role[0]
        assert structure_repair.cheapest_edits(codes) == brute_repair(turns)[3:]


def test_repaired_conversations(spark):
    rows = ODD + random_rows(5)
    ids = spark.createDataFrame([(999,), (1,)], "conv_id long")
    reports = {r.conv_id: r for r in queries.conversation_repairs(table(spark, rows), ids).collect()}
    expected = conversations(rows) | {999: []}
    repaired = defaultdict(list)
    for r in sorted(structure_repair.repair_conversations(table(spark, rows)).collect(), key=lambda r: (r.id, r.turn)):
        repaired[r.id].append((r.role, r.text))
    assert set(reports) == set(expected)
    for conv, turns in expected.items():
        r = reports[conv]
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit) == brute_repair(turns), conv
        numbers = [n for known, n, *_ in turns if known]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        roles = "".join((role or "-")[0] for role, _ in repaired[conv])
        assert re.fullmatch("(s?(ua)+)?", roles)
        initials = [role[:1] for *_, role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.repaired_sha256 == sha256("\n".join(f"{a}:{b}" for a, b in repaired[conv]).encode()).hexdigest()


def test_long_conversation_repair():
    cost, edits = structure_repair.cheapest_edits("ua" * 5000 + "u" + "ua" * 5000)
    assert cost == 3 and edits.count("K") == 20_001 and edits.count("I") == 1


def test_no_conversations(spark):
    none = table(spark, [])
    assert queries.formatted_conversations(none).count() == 0
    assert queries.conversation_prefixes(none).count() == 0
    assert queries.conversation_repairs(none).count() == 0
