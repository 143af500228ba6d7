"""Numbers inside text: size-band integers, decimals with a comma, id repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, strip_ws

# One to three digits, then groups of a space or NBSP and exactly three digits.
GROUPED_INT = "[0-9]{1,3}(?:[  ][0-9]{3})*"


def grouped_integers(c) -> Column:
    """Integers written in a text, left to right, allowing a space or NBSP as
    thousands separator: ``1 001 à 5 000`` gives [1001, 5000] and the
    ungrouped ``1946`` gives [194, 6].  Null gives an empty list;
    a number beyond a bigint is null."""
    found = F.regexp_extract_all(F.coalesce(col_(c), F.lit("")), F.lit(GROUPED_INT), 0)
    return F.transform(found, lambda x: F.regexp_replace(x, "[  ]", "").try_cast("bigint"))


def parse_decimal(c) -> Column:
    """A number written with a decimal comma or point (optional sign); null
    when the trimmed text is anything else."""
    s = F.regexp_replace(strip_ws(col_(c)), ",", ".")
    return F.when(s.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), s.cast("double"))


def repaired_id_text(c) -> Column:
    """Trimmed key text with one trailing ``.0`` removed (``3.0`` gives ``3``)."""
    return F.regexp_replace(strip_ws(col_(c)), r"\.0$", "")


def repaired_id(c) -> Column:
    """The whole number a float-looking key spells; null for ``nan``, ``3.5``,
    blanks and other text."""
    return repaired_id_text(c).try_cast("bigint")
