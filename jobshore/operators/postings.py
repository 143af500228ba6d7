"""Job offers that were posted again under new ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_postings(offers: DataFrame) -> DataFrame:
    """One row for each posting: the smallest id of its offers, how many there
    are, and the first and last date among them.

    ``offers`` are cleaned.  Offers are one posting if titles and bodies are equal
    in lower case; without a title or a body (null or 'NULL') an offer stands
    alone.  Only digests of the texts are shuffled, and counted before they are.
    """
    def text(name: str):
        return F.lower(F.nullif(F.col(name), F.lit("NULL")))

    both = F.concat(F.md5(text("libelle_emploi").cast("binary")), F.md5(text("contenu").cast("binary")))
    posting = F.coalesce(both, F.col("id_offre").cast("string"))
    return (offers.select("id_offre", "posted_on", posting.alias("posting")).groupBy("posting")
            .agg(F.min("id_offre").alias("id_offre"), F.count(F.lit(1)).alias("nb_publications"),
                 F.min("posted_on").alias("premiere_date"), F.max("posted_on").alias("derniere_date"))
            .drop("posting"))
