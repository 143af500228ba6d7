"""How companies' profiles changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, strip_ws

SHOWN = ("ville", "taille", "secteur")


def profile_history(profiles: DataFrame, pages: DataFrame) -> DataFrame:
    """The versions of each company's profile, with the time from which each was
    shown, that of the next one, and its number of pages.

    A version is a run of neighbouring pages, by time and path, that show the
    same city, size and sector.  A page that arrives late takes its place by its
    time.  Profiles without a company name are left out.
    """
    named = profiles.join(pages.select("path", "modified_at"), "path").select(
        "path", "modified_at", *[blank_to_null(strip_ws(c)).alias(c) for c in ("nom_entreprise", *SHOWN)]).filter(
        "nom_entreprise IS NOT NULL")
    in_time = Window.partitionBy("nom_entreprise").orderBy("modified_at", "path")
    shown = F.struct(*SHOWN)
    changed = F.coalesce(~shown.eqNullSafe(F.lag(shown).over(in_time)), F.lit(True))
    versions = named.withColumn("changed", changed.cast("int")).withColumn(
        "version", F.sum("changed").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    runs = versions.groupBy("nom_entreprise", "version", *SHOWN).agg(
        F.min("modified_at").alias("valide_du"), F.count(F.lit(1)).alias("nb_pages"))
    until = F.lead("valide_du").over(Window.partitionBy("nom_entreprise").orderBy("version"))
    return runs.select("nom_entreprise", "version", *SHOWN, "valide_du", until.alias("valide_au"), "nb_pages")
