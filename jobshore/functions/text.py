"""Column expressions for text cleaning.

All rules are built-in regular expressions evaluated inside whole-stage
codegen.  ``(?U)`` makes Java's ``\\s``, ``\\w`` and ``\\d`` Unicode-aware, so
no-break spaces count as white space.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extra words the review keyword job always drops, on top of the French list.
EXTRA_STOP_WORDS = ("telques", "telque", "assez", "être", "chez")

# ASCII punctuation (the 32 characters of Python's string.punctuation) and any digit.
_ASCII_PUNCT_OR_DIGIT = r"(?U)[!-/:-@\[-`{-~]|\d"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim Unicode white space at both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c) -> Column:
    """Make every run of Unicode white space one space, then trim."""
    return strip_ws(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def is_blank(c) -> Column:
    """Null, empty or only Unicode white space."""
    return ~F.coalesce(col_(c), F.lit("")).rlike(r"(?U)\S")


def blank_to_null(c) -> Column:
    c = col_(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def empty_to_null(c) -> Column:
    """'' becomes null (for text that is already trimmed and collapsed)."""
    return F.nullif(col_(c), F.lit(""))


def unquote_once(c) -> Column:
    """Drop a leading and a trailing ``"`` when the text starts and ends with
    one; a lone ``"`` becomes ''."""
    s = F.regexp_replace(col_(c), r'(?s)^"(.*)"$', "$1")
    return F.regexp_replace(s, r'^"$', "")


def clean_offer_text(c) -> Column:
    """Offer title and body rule.

    Null gives ''; trim; one enclosing pair of quotes removed; literal ``\\n``
    and newlines become spaces; a leading run of dashes, bullets and white
    space is removed; commas become spaces; white space is collapsed.
    """
    s = strip_ws(F.coalesce(col_(c), F.lit("")))
    s = unquote_once(s)
    s = F.regexp_replace(s, r"\\n|\n", " ")
    s = F.regexp_replace(s, r"(?U)^[-•\s]+", "")
    s = F.regexp_replace(s, ",", " ")
    return collapse_ws(s)


def review_text_pass(c) -> Column:
    """One pass of the review text rule.

    Every ``"`` deleted; literal ``\\n``/``\\t``, newlines and tabs become
    spaces; one leading run of optional space, dashes (``-``, ``–``, ``—``)
    and optional space removed; commas become spaces; white space collapsed.
    Null gives ''.
    """
    s = F.coalesce(col_(c), F.lit(""))
    s = F.regexp_replace(s, '"', "")
    s = F.regexp_replace(s, r"\\n|\\t|\n|\t", " ")
    s = F.regexp_replace(s, r"(?U)^\s*[-–—]+\s*", "")
    s = F.regexp_replace(s, ",", " ")
    return collapse_ws(s)


def clean_review_text(c) -> Column:
    """The review text rule applied twice, so ``- - a`` gives ``a``."""
    return review_text_pass(review_text_pass(c))


def keywords(c, stop_words: Iterable[str]) -> Column:
    """Meaningful words of a text, space-joined.

    Null, blank or ``NULL`` gives ''.  Otherwise lower-case; ``il y a`` and
    ``l'`` become spaces; ASCII punctuation and digits are deleted (so
    ``d'équipe`` gives ``déquipe``); words in ``stop_words`` are dropped.
    Repeats and word order are kept.
    """
    words = sorted(set(stop_words) | set(EXTRA_STOP_WORDS))
    s = F.regexp_replace(F.coalesce(col_(c), F.lit("")), r"(?U)^\s*NULL\s*$", "")
    s = F.lower(s)
    s = F.regexp_replace(s, r"il y a|l'", " ")
    s = F.regexp_replace(s, _ASCII_PUNCT_OR_DIGIT, "")
    tokens = F.split(s, r"(?U)\s+")
    stop = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    kept = F.filter(tokens, lambda w: (w != "") & ~F.array_contains(stop, w))
    return F.array_join(kept, " ")


def french_stop_words(spark=None) -> list[str]:
    """Spark ML's built-in French stop-word list (the default word list)."""
    from pyspark.ml.feature import StopWordsRemover
    return list(StopWordsRemover.loadDefaultStopWords("french"))


def match_key(c) -> Column:
    """Company match key: lower-case, each run of characters other than
    Unicode letters and digits (underscore included) one space, trimmed.
    Accents are kept; null gives ''."""
    s = F.lower(F.coalesce(col_(c), F.lit("")))
    s = F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")
    return F.trim(s)
