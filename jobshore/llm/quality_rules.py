"""Quality labels from rules that vote or abstain.

Each rule looks at a few counts of a text and votes good, votes bad or
abstains.  No rule decides alone: expectation-maximisation over the counts of
all vote patterns estimates how often each rule is right on good and on bad
texts, and a text's quality is its posterior probability of being good.
Everything runs as DataFrame expressions; between the steps only the model's
parameters (two numbers for each rule and the share of good texts) come back.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from jobshore.llm.frames import bound, cut, packed, unpacked

SEPARATORS = "[\\x20\\x09-\\x0D]+"
SEPARATOR_CHARS = " \t\n\x0b\x0c\r"
WINDOW = 8
# A long text repeats most of its words, so vocabulary is measured in stretches of this many.
STRETCH = 500

# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "with", "for", "it",
    "le", "la", "les", "de", "des", "et", "que", "en", "un", "une",
    "der", "die", "das", "und", "ist", "zu", "den", "mit", "ein", "nicht",
    "el", "los", "las", "del", "por", "con", "se", "una", "es", "no",
)


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, good where ``good`` holds, else abstains."""
    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return (F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)
                .cast("tinyint").alias(f"vote_{self.name}"))


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule("word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words",
         "word_chars BETWEEN 4 * n_words AND 7 * n_words"),
    Rule("function_words", "n_function_words = 0 AND n_words >= 20", "n_function_words >= 2"),
    Rule("vocabulary", "n_fresh_words < 0.2 * n_words", "n_fresh_words > 0.4 * n_words"),
    Rule("repeated_words", "n_repeat_words > 0.2 * n_words", "n_repeat_words = 0 AND n_words >= 50"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 AND n_lines >= 5"),
    Rule("line_ends", "n_ended_lines < 0.3 * n_lines", "n_ended_lines > 0.8 * n_lines"),
)

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
           "n_ended_lines", "n_capitals", "n_fresh_words", "n_function_words")


def _matches(text: Column, pattern: str) -> Column:
    """How many characters of the text match a character class."""
    return (F.size(F.split(text, pattern, -1)) - 1).cast("long")


def _covered_words(hashes: Column) -> Column:
    """Words inside a window of ``WINDOW`` words that the text has twice or more.

    ``hashes`` has one hash for each word.  Sorting the windows by their hash
    brings equal ones together; the repeated ones, back in text order, each
    add the words that lie past the end of the one before.
    """
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda x, i: F.struct(F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, WINDOW)]).alias("h"),
                              i.alias("i")))

    def repeated(s: Column) -> Column:
        return F.filter(F.transform(s, lambda x, k: F.when(
            (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])),
            lambda i: i.isNotNull())

    starts = F.sort_array(bound(F.sort_array(windows), repeated))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"),
                              (i + WINDOW).alias("end")),
        lambda a: a["n"])


def _fresh_words(hashes: Column) -> Column:
    """Distinct words of each stretch of ``STRETCH`` words, added up."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(STRETCH))
    return F.aggregate(starts, F.lit(0), lambda n, i: n + F.size(F.array_distinct(F.slice(hashes, i, STRETCH))))


def add_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that the rules read, as long columns named in ``SIGNALS``.

    Words are runs of characters other than white space.  Lines without a word
    don't count.  A null or empty text has zero everywhere.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    frame = packed(docs, body=body, words=F.split(F.btrim(body, F.lit(SEPARATOR_CHARS)), SEPARATORS))
    frame = frame.select(
        "*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(SEPARATOR_CHARS)) != "").alias("lines"))
    # Equal windows have equal first, third, sixth and last words, so texts in
    # which no such four repeat (most of them) are done without whole windows.
    probes = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get("hashes", i + k) for k in (2, 5, WINDOW - 1)]))
    frame = frame.select("*", probes.alias("probes"))
    some = F.element_at("words", 1) != ""
    function_words = F.array(*[F.xxhash64(F.lit(w)) for w in FUNCTION_WORDS])
    return unpacked(
        frame,
        n_words=F.when(some, F.size("words")).otherwise(0).cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=_matches(F.col("body"), "[#*$%&|<>]"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_repeat_words=F.when(F.size(F.array_distinct("probes")) < F.size("probes"),
                              _covered_words(F.col("hashes"))).otherwise(0).cast("long"),
        n_lines=F.size("lines").cast("long"),
        n_ended_lines=F.size(F.filter("lines", lambda x: F.right(F.rtrim(x), F.lit(1)).isin(
            ".", "!", "?", "\"", ":", ";"))).cast("long"),
        n_capitals=_matches(F.col("body"), "[A-Z]"),
        n_fresh_words=F.when(some, _fresh_words(F.col("hashes"))).otherwise(0).cast("long"),
        n_function_words=F.size(F.array_intersect("hashes", function_words)).cast("long"))


@dataclass(frozen=True)
class LabelModel:
    """What the votes say: the share of good texts and, for each rule that
    votes, how often it is right on good texts and on bad texts."""
    good_share: float
    right_on_good: dict[str, float]
    right_on_bad: dict[str, float]

    def probability(self) -> Column:
        """Posterior probability that a text with these votes is good."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for name, right in self.right_on_good.items():
            wrong = self.right_on_bad[name]
            vote = F.col(f"vote_{name}")
            odds = odds + (F.when(vote > 0, math.log(right / (1 - wrong)))
                           .when(vote < 0, math.log((1 - right) / wrong)).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def fit_label_model(votes: DataFrame, rules=RULES, max_steps: int = 50,
                    tolerance: float = 1e-4) -> LabelModel:
    """Estimates the rules' accuracies by expectation-maximisation.

    ``votes`` has a column ``vote_<rule>`` for each rule.  Texts with equal
    votes are counted together, so a step reads at most 3 ** len(rules) rows
    however many texts there are.  Accuracies start at 0.9 and 0.7 and stay
    between 0.5 and 0.999: a rule is never taken to be wrong more often than
    right, which keeps "good" the class that the rules vote for.  Without
    votes the starting values are returned.
    """
    names = [r.name for r in rules]
    patterns = cut(votes.groupBy(*[f"vote_{n}" for n in names]).agg(F.count("*").alias("n")))
    model = LabelModel(0.8, dict.fromkeys(names, 0.9), dict.fromkeys(names, 0.7))
    for _ in range(max_steps):
        good = F.col("n") * F.col("p")
        bad = F.col("n") * (1 - F.col("p"))
        sums = [F.sum("n").alias("n"), F.sum(good).alias("good")]
        for n in names:
            vote = F.col(f"vote_{n}")
            sums += [F.sum(F.when(vote > 0, good)).alias(f"{n}_good_right"),
                     F.sum(F.when(vote != 0, good)).alias(f"{n}_good_all"),
                     F.sum(F.when(vote < 0, bad)).alias(f"{n}_bad_right"),
                     F.sum(F.when(vote != 0, bad)).alias(f"{n}_bad_all")]
        got = patterns.withColumn("p", model.probability()).agg(*sums).first()
        if not got["n"]:
            return model

        def share(right: str, total: str) -> float:
            return min(0.999, max(0.5, ((got[right] or 0.0) + 0.7) / ((got[total] or 0.0) + 1.0)))

        new = LabelModel(
            min(0.999, max(0.001, got["good"] / got["n"])),
            {n: share(f"{n}_good_right", f"{n}_good_all") for n in names},
            {n: share(f"{n}_bad_right", f"{n}_bad_all") for n in names})
        moved = max(abs(new.good_share - model.good_share),
                    *[abs(new.right_on_good[n] - model.right_on_good[n]) for n in names],
                    *[abs(new.right_on_bad[n] - model.right_on_bad[n]) for n in names])
        model = new
        if moved < tolerance:
            break
    return model


def label_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                  rules=RULES) -> DataFrame:
    """Gives each row its signals, votes and ``quality``, the posterior
    probability of being good.

    ``keep`` names the input columns to return (all by default).  A null or
    empty text gets votes like any other; repeated rows are judged alike; an
    empty table gives an empty result.  An input column named like a signal,
    a vote or ``quality`` is replaced.
    """
    signals = add_signals(docs, text)
    own = [*SIGNALS, *[f"vote_{r.name}" for r in rules], "quality"]
    kept = [c for c in (keep if keep is not None else docs.columns) if c.lower() not in own]
    votes = cut(signals.select(*kept, *SIGNALS, *[r.vote() for r in rules]))
    return votes.withColumn("quality", fit_label_model(votes, rules).probability())


def fails_basics() -> Column:
    """Whether a labelled text is very short or mostly repetition."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def is_kept() -> Column:
    """Whether a labelled text is worth keeping: it passes the basic limits
    and is more likely good than not."""
    return ~fails_basics() & (F.col("quality") >= 0.5)
