"""What the job market asks for: skills by year, and professions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKILLS = ("python", "sql", "java", "spark", "kubernetes", "azure", "aws", "anglais")
# Words of a title that say nothing about the profession.
TITLE_WORDS = ("f", "h", "cdi", "cdd", "stage", "stagiaire", "alternance", "junior", "senior", "confirmé")

_BEFORE, _AFTER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"


def terms_in(text: Column, terms: Sequence[str]) -> Column:
    """The distinct terms (in lower case) that a text has as whole words, found in one pass.

    At each word the longest term is found; the terms that it begins with,
    like 'java' in 'java ee', are known beforehand.
    """
    terms = sorted({t.lower() for t in terms}, key=lambda t: (-len(t), t))
    starts = {t: [s for s in terms if re.match(re.escape(s) + r"(?!\w)", t)] for t in terms}
    quoted = "|".join(r"\Q" + t.replace(r"\E", r"\E\\E\Q") + r"\E" for t in terms)
    found = F.regexp_extract_all(F.lower(text), F.lit(f"{_BEFORE}(?=({quoted}){_AFTER})"), F.lit(1))
    known = F.create_map(*[x for t, s in starts.items() for x in (F.lit(t), F.array(*map(F.lit, s)))])
    return F.array_distinct(F.flatten(F.transform(found, lambda t: known[t])))


def skill_demand(offers: DataFrame, skills: Sequence[str] = SKILLS) -> DataFrame:
    """For each skill and year with dated offers: the offers that ask for it, and their share.

    ``offers`` are cleaned.  An offer asks for a skill that its title or body
    has as a whole word, in any case: 'Java/SQL' for both, 'JavaScript' for neither.
    """
    text = F.concat_ws("\n", "libelle_emploi", "contenu")
    dated = offers.filter("posted_on IS NOT NULL").select(F.year("posted_on").alias("annee"),
                                                          terms_in(text, skills).alias("asked"))
    # An empty skill stands for the offer itself, so one pass counts both.
    counts = dated.select("annee", F.explode(F.array_append("asked", F.lit(""))).alias("competence")).groupBy(
        "annee", "competence").agg(F.count(F.lit(1)).alias("nb_offres"))
    by_year = counts.groupBy("annee").agg(F.map_from_entries(F.collect_list(F.struct("competence", "nb_offres"))).alias("n"))
    names = F.array(*[F.lit(s) for s in dict.fromkeys(s.lower() for s in skills)])
    asked = F.coalesce(F.try_element_at("n", F.col("competence")), F.lit(0)).cast("long")
    return by_year.withColumn("competence", F.explode(names)).select(
        "competence", "annee", asked.alias("nb_offres"), (asked / F.col("n")[F.lit("")]).alias("part"))


def profession_demand(offers: DataFrame, left_out: Sequence[str] = TITLE_WORDS) -> DataFrame:
    """Offers and companies for each profession: a title's words in lower case
    and in their order, without those of ``left_out``.

    ``offers`` are cleaned; those without a title (null or 'NULL') don't count.
    Titles of which no word is left share a row with null.
    """
    words = F.regexp_extract_all(F.lower("libelle_emploi"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    dropped = F.array(*[F.lit(w.lower()) for w in left_out]) if left_out else F.array().cast("array<string>")
    profession = F.nullif(F.array_join(F.filter(words, lambda w: ~F.array_contains(dropped, w)), " "), F.lit(""))
    titled = offers.filter("libelle_emploi IS NOT NULL AND libelle_emploi != 'NULL'")
    # By company first: a busy one meets its professions as one row each.
    per_company = titled.groupBy(profession.alias("profession"), "id_entreprise").agg(F.count(F.lit(1)).alias("n"))
    return per_company.groupBy("profession").agg(F.sum("n").alias("nb_offres"),
                                                 F.count("id_entreprise").alias("nb_entreprises"))
