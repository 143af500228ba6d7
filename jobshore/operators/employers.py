"""Employers and companies of the curated store: who is who, and where.

Job offers name their employer in free text, while company profiles and review
pages come from another site.  Both functions take curated objects, one row each
(``reshape.pivot_eav``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geo
from ..functions.frequent import most_frequent
from ..functions.similarity import pair_scores
from ..functions.text import collapse_ws, match_key
from .name_index import alike_between

OFFER_KIND = "LINKEDIN_EMP"
PROFILE_KIND = "GLASSDOOR_SOC"
COMPANY_KINDS = (PROFILE_KIND, "GLASSDOOR_AVIS")


def match_employers(objects: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Each employer that offers name, with the company whose name it most
    resembles and the number of its offers.

    Names are compared by match key; the ratio must reach ``threshold``.  Of
    equally similar companies one spelled like the employer wins, then the
    first in code-point order.  An employer without a match, or with nothing
    but punctuation in its name, has a null company and score.
    """
    from ..session import ship_package
    ship_package(objects.sparkSession)
    employers = (objects.filter((F.col("type_fichier") == OFFER_KIND) & F.col("entreprise").isNotNull())
                 .groupBy("entreprise").agg(F.count(F.lit(1)).alias("nb_offres"))
                 .withColumn("key", match_key("entreprise")))
    names = (objects.filter(F.col("type_fichier").isin(*COMPANY_KINDS) & F.col("nom_entreprise").isNotNull())
             .select("nom_entreprise").distinct().withColumn("key", match_key("nom_entreprise")).filter("key != ''"))
    companies = names.groupBy("key").agg(F.min("nom_entreprise").alias("company"))

    alike = alike_between(employers.filter("key != ''").select(F.col("key").alias("name")).distinct(),
                          companies.select(F.col("key").alias("name")), threshold)
    scored = alike.select(F.col("a").alias("key"), "b", pair_scores("a", "b").getField("ab").alias("ratio"))
    best = (scored.filter(F.col("ratio") >= threshold).join(companies.withColumnRenamed("key", "b"), "b")
            .groupBy("key").agg(F.min(F.struct((-F.col("ratio")).alias("minus"), "company")).alias("near")))

    same_key = companies.withColumnRenamed("company", "same_key")
    same_name = names.select(F.col("nom_entreprise").alias("entreprise"), F.col("nom_entreprise").alias("same_name"))
    found = employers.join(same_name, "entreprise", "left").join(same_key, "key", "left").join(best, "key", "left")
    return found.select(
        "entreprise", F.coalesce("same_name", "same_key", "near.company").alias("nom_entreprise"),
        F.when(F.col("same_key").isNotNull(), 1.0).otherwise(-F.col("near.minus")).alias("score"), "nb_offres")


def head_offices(objects: DataFrame, postcodes: dict[str, str] | None = None) -> DataFrame:
    """Head office and country of each company: the place that most of its
    profiles give, ties in code-point order, else Inconnu.

    Places are cleaned like the city dimension's, but keep what follows a comma
    in the city ('Fullerton, CA' is 'Fullerton CA').
    """
    named = objects.withColumn("nom_entreprise", F.coalesce("nom_entreprise", "entreprise")).filter(
        "nom_entreprise IS NOT NULL")
    given = (named.filter((F.col("type_fichier") == PROFILE_KIND) & F.col("ville").isNotNull())
             .groupBy("nom_entreprise", F.col("ville").alias("raw")).agg(F.count(F.lit(1)).alias("n")))
    split = geo.with_city_country(given, "raw")
    whole = split.withColumn("ville", geo.canonical_city(collapse_ws(F.translate("ville", ",", " "))))
    city, country = geo.resolve_postcode("ville", "pays", postcodes)
    resolved = whole.select("nom_entreprise", "n", "raw", city.alias("ville"), country.alias("pays"))
    city, country = geo.mask_invalid("raw", "ville", "pays")
    places = resolved.select("nom_entreprise", "n", city.alias("siege_social"), country.alias("pays"))
    best = most_frequent(places, ["nom_entreprise"], ["siege_social", "pays"], count="n", besides=geo.UNKNOWN)
    found = named.select("nom_entreprise").distinct().join(best, "nom_entreprise", "left").fillna(
        geo.UNKNOWN, ["siege_social", "pays"])
    # A profile that gives no known city says nothing of the country either.
    nowhere = F.col("siege_social") == geo.UNKNOWN
    return found.withColumn("pays", F.when(nowhere, geo.UNKNOWN).otherwise(F.col("pays")))
