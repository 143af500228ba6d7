"""Checks of the keys between the staged warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import repaired_id
from ..functions.text import is_blank

# Table -> {key column: table whose first column it names}.
KEYS = {
    "stg_offers": {"id_entreprise": "stg_companies", "id_ville": "stg_cities", "id_type_poste": "stg_job_types"},
    "stg_reviews": {"id_entreprise": "stg_companies", "id_note": "stg_ratings"},
    "stg_companies": {"id_secteur": "stg_sectors"},
}


def _missing(table: DataFrame, key: str) -> Column:
    return is_blank(key) if table.schema[key].dataType.simpleString() == "string" else F.col(key).isNull()


def check_keys(lake, quarantine: str) -> DataFrame:
    """Per key column: the table's rows, rows without a key and rows whose key
    no row of the target has.  A key kept as text is read as a whole number;
    other text is an orphan.  Rows with an orphan key are written once each to
    ``quarantine``/<table>, replacing an earlier check's.

    Keys are checked once for each distinct value, so a key that many rows
    share costs no more than another.
    """
    counts = []
    for name, keys in KEYS.items():
        table = lake.table(name)
        for key, target in keys.items():
            known = lake.table(target).select(F.col(key).cast("long").alias("__id")).distinct()
            text = table.schema[key].dataType.simpleString() == "string"
            values = (table.filter(~_missing(table, key)).select(key).distinct()
                      .withColumn("__id", repaired_id(key) if text else F.col(key)))
            orphans = values.join(known, "__id", "left_anti").select(key, F.lit(True).alias(f"__orphan_{key}"))
            table = table.join(orphans, key, "left")
        orphan = {key: F.coalesce(f"__orphan_{key}", F.lit(False)) for key in keys}
        columns = lake.table(name).columns
        (table.filter(reduce(Column.__or__, orphan.values())).select(*columns)
         .write.mode("overwrite").parquet(f"{quarantine}/{name}"))
        counts.append(table.agg(F.count("*").alias("row_count"), F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(key).alias("colonne"),
            F.count_if(_missing(table, key)).alias("nb_nuls"),
            F.count_if(orphan[key]).alias("nb_orphelins")) for key in keys]).alias("__keys"))
            .select("row_count", F.inline("__keys"))
            .select("table_name", "colonne", "row_count", "nb_nuls", "nb_orphelins"))
    return reduce(DataFrame.unionByName, counts)
