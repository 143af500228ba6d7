"""The whole flow from raw pages to report tables.

land new pages -> load the pages the (extended) log lists -> curate them into
the attribute store -> build the warehouse -> clean dimensions and facts ->
merge near-duplicate companies -> company scorecard.  Intermediate tables are
written under ``out`` so each stage reads a materialised input and a rerun
replaces them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.landing import land_pages
from ..operators.reshape import curate_pages, pivot_eav, with_table_order
from ..operators.warehouse import build_warehouse
from ..sources.pages import manifest_pages
from .measures import company_scorecard
from .publish import cleaned_warehouse, write_warehouse


def staged_from_warehouse(wh) -> dict[str, DataFrame]:
    """The built warehouse in the staged tables' shapes, page-level review
    rows included (their content is the raw review JSON, or empty)."""
    reviews = wh.f_avis.select("id_avis", "id_note", "date_publication", "contenu_avis", "inconvenient",
                               "avantage", "id_entreprise")
    pages = wh.f_avis_pages.select(
        "id_avis", F.lit(None).cast("long").alias("id_note"), F.lit(None).cast("string").alias("date_publication"),
        F.coalesce("raw_avis", F.lit("")).alias("contenu_avis"), F.lit(None).cast("string").alias("inconvenient"),
        F.lit(None).cast("string").alias("avantage"), F.lit(None).cast("long").alias("id_entreprise"))
    return {
        "stg_companies": wh.d_entreprise.select("id_entreprise", F.col("id_secteur").cast("string"),
                                                "nom_entreprise", "taille"),
        "stg_sectors": wh.d_secteur,
        "stg_cities": wh.d_ville,
        "stg_job_types": wh.d_type_poste,
        "stg_ratings": wh.d_note,
        "stg_offers": wh.f_offres.select("id_offre", "id_entreprise", "id_ville", "id_type_poste",
                                         "libelle_emploi", "contenu", "date_posted"),
        "stg_reviews": reviews.unionByName(pages),
    }


def pages_to_dashboard(spark: SparkSession, pages: DataFrame, log: DataFrame, out: str,
                       stop_words: Iterable[str], ts=None) -> DataFrame:
    """Run every stage and return the company scorecard of the final warehouse."""
    out = out.rstrip("/")
    land_pages(pages, log, ts, landing_root=f"{out}/landing", log_path=f"{out}/landing_log")
    full_log = log.select("object_id", "colonne", "valeur").unionByName(spark.read.parquet(f"{out}/landing_log"))
    curate_pages(manifest_pages(pages, full_log)).write.mode("overwrite").parquet(f"{out}/curated")
    curated = spark.read.parquet(f"{out}/curated")
    wide = pivot_eav(with_table_order(curated.select("object_id", "type_fichier", "colonne", "valeur")))
    wide.write.mode("overwrite").parquet(f"{out}/wide")
    wh = build_warehouse(spark.read.parquet(f"{out}/wide"))
    built = f"{out}/built"
    for name, df in wh.tables().items():
        df.write.mode("overwrite").parquet(f"{built}/{name}")
    wh_read = type(wh)(**{n: spark.read.parquet(f"{built}/{n}") for n in wh.tables()})
    staged = staged_from_warehouse(wh_read)
    tables = cleaned_warehouse(spark, staged, stop_words, f"{out}/company_id_mapping")
    write_warehouse(tables, f"{out}/warehouse")
    w = {n: spark.read.parquet(f"{out}/warehouse/{n}") for n in ("d_entreprise", "d_secteur", "f_offres",
                                                                  "f_avis", "d_note")}
    companies = w["d_entreprise"].select("id_entreprise", F.col("id_secteur").cast("string"),
                                         "nom_entreprise", "taille")
    return company_scorecard(companies, w["d_secteur"], w["f_offres"], w["f_avis"], w["d_note"])
