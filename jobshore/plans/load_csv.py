"""Loads a warehouse kept as CSV files into typed tables for the report.

Nothing is lost on the way: records with more fields than their header, whose
values can't be told apart any more, go to a quarantine table, and a value that
doesn't fit its column's type stays in ``valeurs_illisibles`` of its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_first_date
from ..functions.numbers import repaired_id
from ..functions.text import strip_ws
from ..sources.csv import scan_csv_strings

UNREADABLE = "valeurs_illisibles"
_EXTRA = "champ_en_trop"


def written_date(c: Column) -> Column:
    """``d/M/yyyy``, or ``yyyy-MM-dd`` alone or with ``T`` and a time behind it."""
    text = strip_ws(c)
    iso = F.when(text.rlike(r"(?s)^\d{4}-\d{2}-\d{2}(T.*)?$"), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    return F.coalesce(day_first_date(text), iso)


def typed(name: str) -> Column | None:
    """The column's value by the warehouse's naming rule; None for text columns."""
    if name.startswith("id_"):
        return repaired_id(F.col(name))
    if name.startswith("date_"):
        return written_date(F.col(name))
    if name == "note":
        return strip_ws(F.col(name)).try_cast("double")
    return None


def load_table(spark: SparkSession, path: str, loaded: str, quarantine: str) -> None:
    """Writes the file's (or folder's) records to the two new Parquet tables."""
    records = scan_csv_strings(spark, path, extra_col=_EXTRA)
    names = records.columns[:-1]
    values = {name: typed(name) for name in names}
    unreadable = [F.when(value.isNull() & (strip_ws(F.col(name)) != ""),
                         F.struct(F.lit(name).alias("colonne"), F.col(name).alias("valeur")))
                  for name, value in values.items() if value is not None]
    columns = [(F.nullif(F.col(name), F.lit("")) if value is None else value).alias(name)
               for name, value in values.items()]
    none = "array<struct<colonne:string,valeur:string>>"
    problems = F.array_compact(F.array(*unreadable)) if unreadable else F.array()
    records.filter(F.col(_EXTRA).isNull()).select(*columns, problems.cast(none).alias(UNREADABLE)).write.parquet(loaded)
    records.filter(F.col(_EXTRA).isNotNull()).write.parquet(quarantine)


def load_warehouse_files(spark: SparkSession, files: dict[str, str], out: str) -> DataFrame:
    """Loads each table's CSV file into ``out/loaded`` and ``out/quarantine``.

    Returns per table the records loaded and set aside, the values loaded and
    those that could not be read, all counted in the tables written.
    """
    reports = []
    for name, path in files.items():
        loaded, quarantine = f"{out}/loaded/{name}", f"{out}/quarantine/{name}"
        load_table(spark, path, loaded, quarantine)
        table = spark.read.parquet(loaded)
        values = [F.count(F.col(c)) for c in table.columns if c != UNREADABLE]
        kept = table.agg(F.count(F.lit(1)).alias("nb_chargees"), reduce(Column.__add__, values).alias("nb_valeurs"),
                         F.coalesce(F.sum(F.size(UNREADABLE)), F.lit(0)).alias("nb_illisibles"))
        aside = spark.read.parquet(quarantine).agg(F.count(F.lit(1)).alias("nb_ecartees"))
        # Both sides are a single row.
        reports.append(kept.join(aside, F.lit(True)).select(
            F.lit(name).alias("table_name"), "nb_chargees", "nb_ecartees", "nb_valeurs", "nb_illisibles"))
    return reduce(DataFrame.unionByName, reports)
