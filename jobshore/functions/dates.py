"""Date parsing and calendar labels as built-in column expressions.

ANSI mode is on in Spark 4, so every parse goes through ``try_*`` forms and a
regular-expression guard: bad input gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# French month names, January to December, as the report labels them.
FRENCH_MONTHS = ("janvier", "février", "mars", "avril", "mai", "juin", "juillet",
                 "août", "septembre", "octobre", "novembre", "décembre")

# English month names and the forms accepted for them in review dates.
_EN_MONTHS = ("january", "february", "march", "april", "may", "june", "july",
              "august", "september", "october", "november", "december")
_EN_MONTH_PATTERNS = [f"{m}|{m[:3]}" + ("|sept" if m == "september" else "") for m in _EN_MONTHS]

# French month names with the abbreviations seen in review dates, January first.
_FR_MONTH_PATTERNS = ["janvier|janv", "février|févr|fevrier|fevr", "mars", "avril|avr", "mai",
                      "juin", "juillet|juil", "août|aout", "septembre|sept", "octobre|oct",
                      "novembre|nov", "décembre|déc|decembre|dec"]


def ymd_date(y, m, d) -> Column:
    """A date from year, month and day columns, null when not a real date."""
    text = F.concat_ws("-", F.lpad(y.cast("string"), 4, "0"), F.lpad(m.cast("string"), 2, "0"),
                       F.lpad(d.cast("string"), 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def leading_iso_date(c) -> Column:
    """The ``yyyy-MM-dd`` written at the very start of a text, when it is a
    real date; otherwise null."""
    c = col_(c)
    head = F.substring(c, 1, 10)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_date(head, "yyyy-MM-dd"))


_ISO_TS = (r"^\d{4}-\d{2}-\d{2}"
           r"(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?$")


def iso_timestamp_date(c) -> Column:
    """Date of an ISO-8601 text: ``yyyy-MM-dd`` alone or followed by ``T``,
    ``HH:mm:ss``, an optional fraction and an optional ``Z`` or ``±HH:mm``.
    The written date is kept (no time-zone shift).  Anything else is null."""
    from .text import strip_ws
    s = strip_ws(col_(c))
    return F.when(s.rlike(_ISO_TS), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def day_first_text(d) -> Column:
    """``dd/MM/yyyy`` text of a date column."""
    return F.date_format(d, "dd/MM/yyyy")


def day_first_date(c) -> Column:
    """Trimmed ``d/M/yyyy`` or ``dd/MM/yyyy`` text read day-first; null when it
    is not exactly that or not a real date."""
    from .text import strip_ws
    s = strip_ws(col_(c))
    pat = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    ok = s.rlike(pat)
    day = F.regexp_extract(s, pat, 1)
    month = F.regexp_extract(s, pat, 2)
    year = F.regexp_extract(s, pat, 3)
    return F.when(ok, ymd_date(year, month, day))


def _month_number(text: Column, patterns: list[str]) -> Column:
    expr = None
    for i, p in enumerate(patterns, start=1):
        cond = text.rlike(f"(?iu)^({p})$")
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


_NOT_LETTER_BEFORE = r"(?<![\p{L}])"
_NOT_DIGIT_BEFORE = r"(?<!\d)"
_NOT_DIGIT_AFTER = r"(?!\d)"
_EN = "|".join(_EN_MONTH_PATTERNS)
_FR = "|".join(_FR_MONTH_PATTERNS)
# One alternation, so the left-most date of any form wins.  Groups:
# 1-3 English "Mon d yyyy", 4-6 French "d mois yyyy", 7-9 ISO, 10-12 "a/b/yyyy".
FREE_DATE_PATTERN = (
    "(?iu)"
    f"(?:{_NOT_LETTER_BEFORE}({_EN})\\.?\\s+(\\d{{1,2}})\\s+(\\d{{4}}){_NOT_DIGIT_AFTER})"
    f"|(?:{_NOT_DIGIT_BEFORE}(\\d{{1,2}})\\s+({_FR})\\.?\\s+(\\d{{4}}){_NOT_DIGIT_AFTER})"
    f"|(?:{_NOT_DIGIT_BEFORE}(\\d{{4}})-(\\d{{2}})-(\\d{{2}}){_NOT_DIGIT_AFTER})"
    f"|(?:{_NOT_DIGIT_BEFORE}(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}}){_NOT_DIGIT_AFTER})"
)


def free_text_date(c) -> Column:
    """The first date written in a free text, as a date.

    Forms: English month name or abbreviation, day, year (``Nov 24 2019``);
    day, French month name or abbreviation, year (``24 nov. 2019``);
    ``yyyy-MM-dd``; ``a/b/yyyy`` read month-first when valid, else day-first.
    A date that is not a real calendar date, or lacks a day or year, is null.
    The text is scanned once for the left-most date; its parts are then read
    from that short match.
    """
    found = F.regexp_extract(col_(c), FREE_DATE_PATTERN, 0)
    return _date_of_match(found)


def _date_of_match(m: Column) -> Column:
    g = [F.regexp_extract(m, FREE_DATE_PATTERN, i) for i in range(13)]
    en = ymd_date(g[3], _month_number(g[1], _EN_MONTH_PATTERNS), g[2])
    fr = ymd_date(g[6], _month_number(g[5], _FR_MONTH_PATTERNS), g[4])
    iso = ymd_date(g[7], g[8], g[9])
    slash = F.coalesce(ymd_date(g[12], g[10], g[11]), ymd_date(g[12], g[11], g[10]))
    return (F.when(g[1] != "", en).when(g[4] != "", fr).when(g[7] != "", iso)
            .when(g[10] != "", slash))


def calendar_columns(d) -> dict[str, Column]:
    """Year, quarter and month of a date column."""
    d = col_(d)
    return {"annee": F.year(d), "trimestre": F.quarter(d), "mois": F.month(d)}


def french_month_name(m) -> Column:
    """French lower-case month name of a month number."""
    names = F.array(*[F.lit(n) for n in FRENCH_MONTHS])
    return F.try_element_at(names, col_(m))
