"""Adds a newly built batch to an existing warehouse without renumbering it.

Known members keep their keys, new ones are numbered after the highest key,
and new facts point at both.  Facts that the warehouse has already, in all
their texts, company and rating, are not added again, so a batch may be sent
twice.  Texts are compared trimmed, and a blank one equals null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from .keys import assign_ids
from .warehouse import Warehouse

KEYS = {"stg_sectors": "id_secteur", "stg_cities": "id_ville", "stg_job_types": "id_type_poste",
        "stg_ratings": "id_note", "stg_companies": "id_entreprise", "stg_offers": "id_offre", "stg_reviews": "id_avis"}


def _same(frame: DataFrame, name: str) -> Column:
    """The value as it is compared."""
    c = frame[name]
    return F.nullif(strip_ws(c), F.lit("")) if frame.schema[name].dataType.typeName() == "string" else c


def _next_id(table: DataFrame, key: str) -> DataFrame:
    return table.agg((F.coalesce(F.max(key), F.lit(0)) + 1).alias("start"))


def matched_members(table: DataFrame, batch: DataFrame, key: str, value: str) -> DataFrame:
    """The batch's members that have a value, with ``new_key``, their key in the
    warehouse, and ``is_new``.  Of several rows with a value the lowest key counts."""
    known = (table.select(_same(table, value).alias("known_value"), F.col(key).alias("known_key"))
             .groupBy("known_value").agg(F.min("known_key").alias("known_key")))
    members = (batch.withColumn("compared", _same(batch, value)).filter("compared IS NOT NULL")
               .join(known, F.col("compared") == F.col("known_value"), "left").drop("compared", "known_value"))
    old = members.filter("known_key IS NOT NULL").withColumn("new_key", F.col("known_key"))
    new = assign_ids(members.filter("known_key IS NULL"), "new_key", [key], start=_next_id(table, key))
    return old.unionByName(new).withColumn("is_new", F.col("known_key").isNull()).drop("known_key")


def _named(facts: DataFrame, members: DataFrame, key: str, value: str) -> DataFrame:
    """The facts with the value that their key stands for."""
    values = members.select(F.col(key).alias("member_key"), F.col(value).alias(value)).distinct()
    return facts.join(values, F.col(key) == F.col("member_key"), "left").drop("member_key")


def _content(facts: DataFrame, columns: list[str]) -> DataFrame:
    """Adds a digest of the columns, so that joins don't move whole texts."""
    values = F.array(*[F.coalesce(F.concat(F.lit("="), _same(facts, c).cast("string")), F.lit("")) for c in columns])
    return facts.withColumn("content", F.sha2(F.to_json(values), 256))


def new_facts(table: DataFrame, known: DataFrame, batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The batch's facts that no fact of ``known`` (``table`` with its members' values) equals, numbered."""
    seen = _content(known, columns).select("content").distinct()
    fresh = _content(batch, columns).join(seen, "content", "left_anti").withColumnRenamed(key, "batch_key")
    return assign_ids(fresh, key, ["batch_key"], start=_next_id(table, key))


def _rekeyed(facts: DataFrame, members: DataFrame, key: str) -> DataFrame:
    keys = members.select(F.col(key).alias("batch_member"), "new_key")
    return (facts.join(keys, F.col(key) == F.col("batch_member"), "left")
            .withColumn(key, F.col("new_key")).drop("batch_member", "new_key"))


def extend_warehouse(tables: dict[str, DataFrame], batch: Warehouse, out: str) -> DataFrame:
    """Writes the seven extended tables to ``out/tables``.

    Returns per table its rows before, the rows added and the first new id.
    """
    spark = tables["stg_offers"].sparkSession
    added: dict[str, DataFrame] = {}

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    def extend_members(name: str, members: DataFrame, value: str) -> DataFrame:
        key = KEYS[name]
        found = stored(matched_members(tables[name], members, key, value), f"members/{name}")
        added[name] = found.filter("is_new").withColumn(key, F.col("new_key"))
        return found

    sectors = extend_members("stg_sectors", batch.d_secteur, "secteur")
    cities = extend_members("stg_cities", batch.d_ville, "ville")
    levels = extend_members("stg_job_types", batch.d_type_poste, "type_poste")
    ratings = extend_members("stg_ratings", batch.d_note, "note")
    companies = extend_members("stg_companies", _rekeyed(batch.d_entreprise, sectors, "id_secteur"), "nom_entreprise")

    offers = _named(tables["stg_offers"], tables["stg_companies"], "id_entreprise", "nom_entreprise")
    fresh = new_facts(tables["stg_offers"], offers, batch.f_offres, "id_offre",
                      ["nom_entreprise", "libelle_emploi", "contenu", "date_posted"])
    for members, key in ((companies, "id_entreprise"), (cities, "id_ville"), (levels, "id_type_poste")):
        fresh = _rekeyed(fresh, members, key)
    added["stg_offers"] = stored(fresh, "added/stg_offers")

    reviews = _named(_named(tables["stg_reviews"], tables["stg_companies"], "id_entreprise", "nom_entreprise"),
                     tables["stg_ratings"], "id_note", "note")
    fresh = new_facts(tables["stg_reviews"], reviews,
                      batch.f_avis.withColumnRenamed("nom_entreprise_trouve", "nom_entreprise"), "id_avis",
                      ["nom_entreprise", "contenu_avis", "inconvenient", "avantage", "date_publication", "note"])
    for members, key in ((companies, "id_entreprise"), (ratings, "id_note")):
        fresh = _rekeyed(fresh, members, key)
    added["stg_reviews"] = stored(fresh, "added/stg_reviews")

    reports = []
    for name, key in KEYS.items():
        table = tables[name]
        new = added[name].select(*[F.col(f.name).cast(f.dataType) for f in table.schema])
        table.unionByName(new).write.parquet(f"{out}/tables/{name}")
        before = table.agg(F.count(F.lit(1)).alias("nb_avant"))
        # Both sides are a single row.
        reports.append(before.join(new.agg(F.count(F.lit(1)).alias("nb_ajouts"), F.min(key).alias("premier_id")), F.lit(True))
                       .select(F.lit(name).alias("table_name"), "nb_avant", "nb_ajouts", "premier_id"))
    return reduce(DataFrame.unionByName, reports)
