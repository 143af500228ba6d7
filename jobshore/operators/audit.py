"""Checks the landing zone's log against the source folder, and follows pages through the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..sources.pages import LANDING_ROUTES, classify, file_name, manifest_pages, route
from .extract import extract_pages
from .reshape import EMPTY_TOKENS, KIND_ATTRIBUTES

# The extracted fields of each kind of page begin with this.
FIELD_PREFIX = {"GLASSDOOR_SOC": "soc_", "LINKEDIN_EMP": "emp_", "GLASSDOOR_AVIS": "avis_"}


def arrivals(log: DataFrame) -> DataFrame:
    """(nom_fichier, object_id, complete, date_ingestion) for each time a file
    arrived: complete if its source and date were logged too."""
    def has(name: str):
        return F.bool_or(F.col("colonne") == name)

    runs = log.groupBy("object_id").agg(
        (has("fichier_source") & has("date_ingestion")).alias("complete"),
        F.max(F.when(F.col("colonne") == "date_ingestion", F.col("valeur"))).alias("date_ingestion"))
    named = log.filter(F.col("colonne") == "fichier_cible").select(
        file_name("valeur").alias("nom_fichier"), "object_id").distinct()
    return named.join(runs, "object_id")


def audit_landing_zone(pages: DataFrame, log: DataFrame, routes=LANDING_ROUTES) -> DataFrame:
    """One row for each file that is to be landed or was: whether the source folder
    (still) has it, how often it arrived, and whether an arrival was cut off.

    No arrival means a file still to be landed, more than one a file landed again.
    """
    source = pages.select(file_name("path").alias("nom_fichier"), route("path", routes).isNotNull().alias("routed"))
    source = source.groupBy("nom_fichier").agg(F.bool_or("routed").alias("routed"))
    landed = arrivals(log).groupBy("nom_fichier").agg(
        F.count(F.lit(1)).alias("nb_arrivees"), (~F.bool_and("complete")).alias("incomplet"))
    both = source.join(landed, "nom_fichier", "full").filter("routed OR nb_arrivees IS NOT NULL")
    return both.select("nom_fichier", F.col("routed").isNotNull().alias("en_source"),
                       F.coalesce("nb_arrivees", F.lit(0)).cast("long").alias("nb_arrivees"),
                       F.coalesce("incomplet", F.lit(False)).alias("incomplet"))


def extraction_gaps(extracted: DataFrame) -> DataFrame:
    """(path, manquants, nb_faits) for each extracted page: the attributes that
    were not found, comma-joined in the curated store's order, and how many facts
    the warehouse gets from it.

    An offer page gives one fact unless it has neither title nor text, a review
    page one for each review, a profile none.
    """
    n_reviews = F.coalesce(F.size("avis_items"), F.lit(0))

    def missing(kind: str, name: str):
        if name == "avis":
            return n_reviews < 1
        value = strip_ws(FIELD_PREFIX[kind] + name)
        return value.isNull() | value.isin(*EMPTY_TOKENS)

    gaps = F.coalesce(*[F.when(F.col("kind") == kind, F.concat_ws(",", *[
        F.when(missing(kind, name), name) for name in names])) for kind, names in KIND_ATTRIBUTES.items()])
    no_offer = missing("LINKEDIN_EMP", "libelle_emploi") & missing("LINKEDIN_EMP", "texte")
    facts = (F.when(F.col("kind") == "LINKEDIN_EMP", F.when(no_offer, 0).otherwise(1))
             .when(F.col("kind") == "GLASSDOOR_AVIS", F.greatest(n_reviews, F.lit(0))).otherwise(0))
    return extracted.select("path", gaps.alias("manquants"), facts.cast("long").alias("nb_faits"))


def trace_pages(pages: DataFrame, log: DataFrame) -> DataFrame:
    """One row for each source page: its kind, how often and when last it landed,
    what its extraction missed and how many facts it gave.

    Only landed pages of a known kind are parsed, each once however often it
    landed; for others ``manquants`` is null and ``nb_faits`` 0.
    """
    landed = arrivals(log).groupBy("nom_fichier").agg(
        F.count(F.lit(1)).alias("nb_arrivees"), F.max("date_ingestion").alias("date_ingestion"))
    known = pages.select("path", "html", classify("path").alias("kind")).filter("kind IS NOT NULL")
    gaps = extraction_gaps(extract_pages(manifest_pages(known, log)))
    traced = pages.select("path", classify("path").alias("type_fichier"), file_name("path").alias("nom_fichier"))
    return traced.join(landed, "nom_fichier", "left").join(gaps, "path", "left").select(
        "path", "type_fichier", F.coalesce("nb_arrivees", F.lit(0)).cast("long").alias("nb_arrivees"),
        "date_ingestion", "manquants", F.coalesce("nb_faits", F.lit(0)).cast("long").alias("nb_faits"))
