"""Typed access to the lake's tables.

Every table is read with an explicit schema, never an inferred one, so a
column that drifts in type fails at the scan instead of deep in a job.
Tables live as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "web_pages": _schema(("path", S), ("modified_at", TS), ("html", S)),
    "landing_log": _schema(("object_id", L), ("colonne", S), ("valeur", S)),
    "curated_records": _schema(("object_id", L), ("type_fichier", S), ("colonne", S), ("valeur", S)),
    "stg_companies": _schema(("id_entreprise", L), ("id_secteur", S), ("nom_entreprise", S), ("taille", S)),
    "stg_cities": _schema(("id_ville", L), ("ville", S)),
    "stg_sectors": _schema(("id_secteur", L), ("secteur", S)),
    "stg_job_types": _schema(("id_type_poste", L), ("type_poste", S)),
    "stg_ratings": _schema(("id_note", L), ("note", D)),
    "stg_offers": _schema(("id_offre", L), ("id_entreprise", L), ("id_ville", L), ("id_type_poste", L),
                          ("libelle_emploi", S), ("contenu", S), ("date_posted", S)),
    "stg_reviews": _schema(("id_avis", L), ("id_note", L), ("date_publication", S), ("contenu_avis", S),
                           ("inconvenient", S), ("avantage", S), ("id_entreprise", L)),
}

# Tables whose rows do not grow with the lake: a handful of sectors, seniority
# levels and ratings.  They are broadcast only after ``bounded`` confirms it.
FIXED_TABLES = ("stg_sectors", "stg_job_types", "stg_ratings")


class Lake:
    """The tables of one lake root, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
