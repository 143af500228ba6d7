"""Review fact cleaning: blank content, text, free-text dates, keywords."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.joins import spread
from ..functions.dates import day_first_date, day_first_text, free_text_date
from ..functions.text import clean_review_text, empty_to_null, keywords, review_text_pass, strip_ws

CONTENT_CANDIDATES = ("contenu_avis", "contenu", "texte", "contenu_avis_fr")
CONTENT_HINTS = ("conten", "avis", "texte")
REVIEW_TEXT_COLUMNS = ("contenu_avis", "avantage", "inconvenient")


def content_column(columns: Sequence[str]) -> str | None:
    """The content column: the first known name present, else the first
    name containing a content hint; None when there is none."""
    for c in CONTENT_CANDIDATES:
        if c in columns:
            return c
    for c in columns:
        if any(h in c.lower() for h in CONTENT_HINTS):
            return c
    return None


def drop_blank_content(df: DataFrame, keep_null: bool = False,
                       observation: Observation | None = None) -> DataFrame:
    """Drop rows whose content is empty or only white space (and null
    content unless ``keep_null``).  ``NULL``, ``{}`` and JSON are content.

    When an ``Observation`` is given it reports ``read``, ``dropped`` and
    ``kept`` once the result has been computed.
    """
    col = content_column(df.columns)
    if col is None:
        return df
    c = F.col(col)
    whitespace_only = c.isNotNull() & ~c.rlike(r"(?U)\S")
    drop = whitespace_only if keep_null else (c.isNull() | whitespace_only)
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("read"),
                        F.count_if(drop).alias("dropped"), F.count_if(~drop).alias("kept"))
    return df.filter(~drop)


def clean_review_text_columns(df: DataFrame, columns: Iterable[str] = REVIEW_TEXT_COLUMNS) -> DataFrame:
    """Review text rule twice on each column; an empty result is null."""
    return spread(df).withColumns({c: empty_to_null(clean_review_text(c)) for c in columns if c in df.columns})


def with_review_dates(df: DataFrame, col: str = "date_publication") -> DataFrame:
    """Replace ``col`` by its day-first date text (or the cleaned text when
    no date is found, null when empty) and add the typed ``date_avis``.
    Cleaning and date finding run in their own projections so each is
    evaluated once per row."""
    df = df.withColumn("__c", review_text_pass(col))
    df = df.withColumn("date_avis", free_text_date(F.col("__c")))
    text = F.when(F.col("date_avis").isNotNull(), day_first_text("date_avis")).otherwise(empty_to_null("__c"))
    return df.withColumn(col, text).drop("__c")


def normalize_review_dates(reviews: DataFrame) -> DataFrame:
    return with_review_dates(spread(reviews.select("id_avis", "date_publication"))).select(
        "id_avis", "date_publication", "date_avis")


def review_keywords(reviews: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    words = list(stop_words)
    return spread(reviews).select("id_avis", keywords("avantage", words).alias("avantage_mots"),
                          keywords("inconvenient", words).alias("inconvenient_mots"))


def is_page_level(c) -> F.Column:
    """A page-level row carries the page's review JSON instead of a review."""
    return strip_ws(F.col(c)).startswith("{")


def clean_reviews(reviews: DataFrame, stop_words: Iterable[str],
                  observation: Observation | None = None) -> DataFrame:
    """Cleaned review fact: blank content dropped (null content kept),
    page-level rows removed, text cleaned twice, dates parsed, pros and cons
    reduced to keywords, empty text null."""
    words = list(stop_words)
    kept = drop_blank_content(spread(reviews), keep_null=True, observation=observation)
    kept = kept.filter(F.col("contenu_avis").isNull() | ~is_page_level("contenu_avis"))
    kept = with_review_dates(kept)
    kept = kept.withColumns({
        "contenu_avis": empty_to_null(clean_review_text("contenu_avis")),
        "inconvenient": empty_to_null(keywords(clean_review_text("inconvenient"), words)),
        "avantage": empty_to_null(keywords(clean_review_text("avantage"), words)),
    })
    return kept.select("id_avis", "id_note", "date_publication", "date_avis", "contenu_avis", "inconvenient",
                       "avantage", "id_entreprise")


def load_typed_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews typed as the report model reads them: day-first dates, failed
    casts null."""
    return reviews.select("id_avis", "id_note", day_first_date("date_publication").alias("date_publication"),
                          "contenu_avis", "inconvenient", "avantage", "id_entreprise")
