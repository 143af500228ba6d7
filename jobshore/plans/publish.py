"""Publishing the cleaned warehouse: five dimensions and two facts written
as typed tables for the report model.

The company id mapping is written once and read back, so the dimension and
both facts are remapped from the same materialised table, and its lineage
(fuzzy matching) is not recomputed per table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cities import clean_cities
from ..operators.companies import clean_companies, ensure_unknown_member
from ..operators.matching import DEFAULT_THRESHOLD, dedupe, drop_merged_rows, remap_foreign_keys
from ..operators.offers import clean_offers
from ..operators.reviews import clean_reviews

TABLES = ("d_entreprise", "d_secteur", "d_ville", "d_type_poste", "d_note", "f_offres", "f_avis")


def cleaned_warehouse(spark: SparkSession, staged: dict[str, DataFrame], stop_words: Iterable[str],
                      mapping_path: str, threshold: float = DEFAULT_THRESHOLD) -> dict[str, DataFrame]:
    """The seven cleaned tables from staged ones (``stg_*`` keys).

    Writes the company id mapping to ``mapping_path`` (overwritten) and
    remaps both facts through it.
    """
    companies = staged["stg_companies"]
    _, mapping, _ = dedupe(companies, threshold)
    mapping.write.mode("overwrite").parquet(mapping_path)
    mapping = spark.read.parquet(mapping_path)
    d_ent = drop_merged_rows(clean_companies(companies), mapping)
    return {
        "d_entreprise": d_ent,
        "d_secteur": ensure_unknown_member(staged["stg_sectors"]),
        "d_ville": clean_cities(staged["stg_cities"]),
        "d_type_poste": staged["stg_job_types"],
        "d_note": staged["stg_ratings"],
        "f_offres": remap_foreign_keys(clean_offers(staged["stg_offers"]), mapping),
        "f_avis": remap_foreign_keys(clean_reviews(staged["stg_reviews"], stop_words), mapping),
    }


def write_warehouse(tables: dict[str, DataFrame], out: str, fmt: str = "parquet") -> DataFrame:
    """Write every table under ``out`` (replacing earlier versions) and return
    ``(table_name, row_count)`` read back from what was written."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in TABLES:
        path = f"{out.rstrip('/')}/{name}"
        writer = tables[name].write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
            back = spark.read.option("header", True).csv(path)
        else:
            writer.parquet(path)
            back = spark.read.parquet(path)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
