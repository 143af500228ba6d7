"""The tables behind the report's visuals: offer counts along every axis,
year-over-year growth, company totals and slicer values.

Each function takes the model (``OfferModel`` / ``ReviewModel`` from
``star``) plus optional label filters and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import french_month_name, leading_iso_date
from .star import Filters, OfferModel, ReviewModel, apply_filters, company_dimension, filter_members

PLACEHOLDER_COMPANY = "DATALAKE"
IRRELEVANT_JOB_TYPE = "Non pertinent"
UNKNOWN_CATEGORIES = ("Inconnu", "Iconnu")


def _largest_first(df: DataFrame, measure: str, label: str) -> DataFrame:
    return df.orderBy(F.col(measure).desc(), F.col(label).asc_nulls_first())


def total_offers(model: OfferModel, filters: Filters | None = None) -> DataFrame:
    """One row: the number of offers; null for an empty selection."""
    return model.counts([], filters).select(F.col("nb_offres").cast("long"))


def offers_by_city(model: OfferModel, filters: Filters | None = None) -> DataFrame:
    """Offers per city label as stored (the map visual)."""
    return model.counts(["ville"], filters).select("ville", F.col("nb_offres").cast("long"))


def offers_by_period(model: OfferModel, filters: Filters | None = None) -> DataFrame:
    """Dated offers along year > quarter > month > day, all four levels in
    one result (a rollup over the per-day counts)."""
    daily = model.counts(["annee", "trimestre", "mois", "date_offre"], filters, dated_only=True)
    rolled = (daily.rollup("annee", "trimestre", "mois", "date_offre")
              .agg(F.sum("nb_offres").alias("nb_offres"), F.grouping_id().alias("__g")))
    level = (F.when(F.col("__g") == 7, "annee").when(F.col("__g") == 3, "trimestre")
             .when(F.col("__g") == 1, "mois").when(F.col("__g") == 0, "jour"))
    return (rolled.filter(F.col("__g") != 15)
            .select(level.alias("niveau"), "annee", "trimestre", "mois",
                    F.col("date_offre").alias("jour"), F.col("nb_offres").cast("long")))


def offers_by_month_pooled(model: OfferModel, filters: Filters | None = None) -> DataFrame:
    """Dated offers per calendar month, all years pooled, in month order."""
    per_month = model.counts(["mois"], filters, dated_only=True)
    return (per_month.select("mois", french_month_name("mois").alias("nom_mois"),
                             F.col("nb_offres").cast("long"))
            .orderBy("mois"))


def offers_by_job_type(model: OfferModel, filters: Filters | None = None) -> DataFrame:
    """Offers per seniority label without 'Non pertinent', largest first."""
    df = filter_members(model.counts(["type_poste"], filters), "type_poste",
                        exclude=[IRRELEVANT_JOB_TYPE])
    return _largest_first(df.select("type_poste", F.col("nb_offres").cast("long")), "nb_offres", "type_poste")


def offers_by_sector(model: OfferModel, filters: Filters | None = None) -> DataFrame:
    """Offers per sector label reached through the company, largest first."""
    df = model.counts(["secteur"], filters).select("secteur", F.col("nb_offres").cast("long"))
    return _largest_first(df, "nb_offres", "secteur")


def offers_by_company(model: OfferModel, filters: Filters | None = None) -> DataFrame:
    """Offers per company label without the placeholder company, largest
    first, with no limit."""
    df = filter_members(model.counts(["nom_entreprise"], filters), "nom_entreprise",
                        exclude=[PLACEHOLDER_COMPANY])
    return _largest_first(df.select("nom_entreprise", F.col("nb_offres").cast("long")),
                          "nb_offres", "nom_entreprise")


def approx_offers_by_company(model: OfferModel, filters: Filters | None = None,
                             lg_k: int = 14) -> DataFrame:
    """Estimated distinct offers per company label, for offer tables where an
    exact distinct count is too costly.

    Mergeable HLL sketches are built per company key, unioned per label after
    the (now small) dimension join, and estimated.  Small groups stay in the
    sketch's exact list/set modes, so counts below a few hundred are exact.
    """
    per_company = (model.offers.groupBy("id_entreprise")
                   .agg(F.hll_sketch_agg("id_offre", lg_k).alias("__sk")))
    labelled = per_company.join(company_dimension(model.companies, model.sectors, False),
                                "id_entreprise", "left")
    labelled = apply_filters(labelled, filters)
    per_label = labelled.groupBy("nom_entreprise").agg(F.hll_union_agg("__sk").alias("__sk"))
    out = filter_members(per_label, "nom_entreprise", exclude=[PLACEHOLDER_COMPANY])
    return out.select("nom_entreprise", F.hll_sketch_estimate("__sk").cast("double").alias("nb_offres_approx"))


def _year_range(model: OfferModel) -> DataFrame:
    """Every year from the first to the last year with a dated offer."""
    years = model.counts(["annee"], dated_only=True)
    bounds = years.agg(F.min("annee").alias("lo"), F.max("annee").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("annee"))


def _growth(cur, prev):
    return (F.when(prev.isNull(), F.lit(None).cast("double"))
            .when(cur.isNull(), F.lit(-1.0))
            .otherwise((cur - prev) / prev))


def offer_growth_by_year(model: OfferModel, filters: Filters | None = None) -> DataFrame:
    """Offers per year, the calendar year before, and the growth rate.  Gap
    years appear with null counts; the previous year is never the previous
    row."""
    yearly = model.counts(["annee"], filters, dated_only=True)
    prev = yearly.select((F.col("annee") + 1).alias("annee"), F.col("nb_offres").alias("nb_offres_prec"))
    years = F.broadcast(_year_range(model))
    out = years.join(yearly, "annee", "left").join(prev, "annee", "left")
    return (out.select(F.col("annee").cast("int"), F.col("nb_offres").cast("long"),
                       F.col("nb_offres_prec").cast("long"),
                       _growth(F.col("nb_offres"), F.col("nb_offres_prec")).alias("croissance"))
            .orderBy("annee"))


def offer_growth_by_sector_year(model: OfferModel, filters: Filters | None = None) -> DataFrame:
    """Year-over-year offer growth per sector label (null label included).

    Current and shifted counts are stacked and regrouped instead of a full
    outer join, so the null sector label groups like any other."""
    cur = model.counts(["secteur", "annee"], filters, dated_only=True)
    stacked = (cur.select("secteur", "annee", F.col("nb_offres").alias("c"), F.lit(None).cast("long").alias("p"))
               .unionByName(cur.select("secteur", (F.col("annee") + 1).alias("annee"),
                                       F.lit(None).cast("long").alias("c"), F.col("nb_offres").alias("p"))))
    both = stacked.groupBy("secteur", "annee").agg(F.max("c").alias("nb_offres"),
                                                   F.max("p").alias("nb_offres_prec"))
    both = both.join(F.broadcast(_year_range(model)), "annee")
    return both.select("secteur", F.col("annee").cast("int"), F.col("nb_offres").cast("long"),
                       F.col("nb_offres_prec").cast("long"),
                       _growth(F.col("nb_offres"), F.col("nb_offres_prec")).alias("croissance"))


def offers_kpi_by_year(model: OfferModel, annee: int = 2021, filters: Filters | None = None) -> DataFrame:
    """One row: offers in ``annee`` against the year before as the goal.
    The year is picked after the shift, so the goal is not filtered away."""
    yearly = model.counts(["annee"], filters, dated_only=True).filter(F.col("annee").isin(annee, annee - 1))
    row = yearly.agg(F.max(F.when(F.col("annee") == annee, F.col("nb_offres"))).alias("nb_offres"),
                     F.max(F.when(F.col("annee") == annee - 1, F.col("nb_offres"))).alias("objectif"))
    return row.select(F.lit(annee).cast("int").alias("annee"), F.col("nb_offres").cast("long"),
                      F.col("objectif").cast("long"))


def company_offer_details(model: OfferModel, nom: str = "Nexalia Conseil") -> DataFrame:
    """Distinct (title, company, seniority, city, date) of one company's
    offers, sorted by title.  The company dimension is filtered first and
    only matching offers meet the other dimensions."""
    chosen = model.companies.filter(F.col("nom_entreprise") == nom).select("id_entreprise", "nom_entreprise")
    d = leading_iso_date("date_posted")
    offers = model.offers.join(chosen, "id_entreprise").select(
        "libelle_emploi", "nom_entreprise", "id_ville", "id_type_poste", d.alias("date_offre"))
    fact = model._attach(offers, {"ville", "type_poste"})
    return (fact.select("libelle_emploi", "nom_entreprise", "type_poste", "ville", "date_offre")
            .distinct().orderBy(F.col("libelle_emploi").asc_nulls_first(), "type_poste", "ville", "date_offre"))


def offers_by_clean_city(offers: DataFrame, clean_cities: DataFrame) -> DataFrame:
    """Offers per cleaned (city, country), so the many spellings of one place
    merge; offers with a null or orphan city key form the (null, null) row."""
    per_key = offers.groupBy("id_ville").agg(F.count(F.lit(1)).alias("__n"))
    joined = per_key.join(clean_cities.select("id_ville", "ville", "pays"), "id_ville", "left")
    return joined.groupBy("ville", "pays").agg(F.sum("__n").cast("long").alias("nb_offres"))


def company_count(companies: DataFrame, sectors: DataFrame | None = None,
                  filters: Filters | None = None) -> DataFrame:
    """One row: companies in the dimension (ids are unique); null when the
    selection is empty.  Only a sector filter applies."""
    df = companies.filter(F.col("id_entreprise").isNotNull())
    sector_filters = {k: v for k, v in (filters or {}).items() if k == "secteur"}
    if sector_filters:
        df = apply_filters(company_dimension(df, sectors, True), sector_filters)
    n = F.count("id_entreprise")
    return df.agg(F.when(n > 0, n).cast("long").alias("nb_entreprises"))


def companies_by_category(clean: DataFrame) -> DataFrame:
    """Companies per size category without the unknown category (and its
    misspelling), largest first."""
    df = (clean.filter(~F.col("categorie").isin(*UNKNOWN_CATEGORIES) | F.col("categorie").isNull())
          .groupBy("categorie").agg(F.count("id_entreprise").alias("nb_entreprises")))
    return _largest_first(df, "nb_entreprises", "categorie")


def review_count_by_company(model: ReviewModel, filters: Filters | None = None) -> DataFrame:
    """Reviews per company label, null label included."""
    return model.counts(["nom_entreprise"], filters).select("nom_entreprise", F.col("nb_avis").cast("long"))


def avg_rating_by_sector(model: ReviewModel, filters: Filters | None = None) -> DataFrame:
    """Mean of the distinct rating values of each sector's reviews."""
    return model.avg_distinct_rating(["secteur"], filters)


def avg_rating_over_sectors(model: ReviewModel, filters: Filters | None = None) -> DataFrame:
    """One row: the unweighted mean over sectors of their average rating."""
    per_sector = avg_rating_by_sector(model, filters).filter(F.col("secteur").isNotNull())
    return per_sector.agg(F.avg("note_moyenne").alias("note_secteurs"))


def company_attractiveness(offers: OfferModel, reviews: ReviewModel,
                           filters: Filters | None = None) -> DataFrame:
    """Per company label: offers x reviews.  Each fact is counted on its own
    first, then the two small count tables are stacked and regrouped."""
    o = offers.counts(["nom_entreprise"], filters)
    r = reviews.counts(["nom_entreprise"], filters)
    stacked = (o.select("nom_entreprise", F.col("nb_offres").alias("o"), F.lit(None).cast("long").alias("r"))
               .unionByName(r.select("nom_entreprise", F.lit(None).cast("long").alias("o"),
                                     F.col("nb_avis").alias("r"))))
    both = stacked.groupBy("nom_entreprise").agg(F.max("o").alias("nb_offres"), F.max("r").alias("nb_avis"))
    return both.select("nom_entreprise", F.col("nb_offres").cast("long"), F.col("nb_avis").cast("long"),
                       (F.col("nb_avis") * F.col("nb_offres")).cast("long").alias("attractivite"))


def rank_top(words: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words, ties by word (code-point order), ranked."""
    counts = words.groupBy("mot").agg(F.count(F.lit(1)).alias("nb"))
    top = counts.orderBy(F.col("nb").desc(), F.col("mot").asc()).limit(k)
    w = Window.orderBy(F.col("nb").desc(), F.col("mot").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rang"), "mot", F.col("nb").cast("long"))


def top_words(keywords: DataFrame, col: str, k: int = 50, extra_stop_words=()) -> DataFrame:
    """Most frequent tokens of a space-joined keyword column, every
    occurrence counted, after removing ``extra_stop_words``."""
    words = keywords.select(F.explode(F.split(F.col(col), " ")).alias("mot")).filter(F.col("mot") != "")
    extra = [w.lower() for w in extra_stop_words]
    if extra:
        words = words.filter(~F.lower(F.col("mot")).isin(extra))
    return rank_top(words, k)


def offer_growth_by_period(model: OfferModel, filters: Filters | None = None) -> DataFrame:
    """Offers per quarter, month and day against the same period one calendar
    year earlier; ``debut`` is the period's first day.

    A day's counterpart is the same date a year before, 28 February for
    29 February.  Periods in the years from the first to the last dated offer
    appear when they or their counterpart have offers; a missing count is
    null.  Days are counted once, and everything else is made from them.
    """
    days = model.counts(["date_offre"], filters, dated_only=True)
    periods = days.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("niveau"), F.to_date(F.date_trunc(unit, "date_offre")).alias("debut"),
                 F.col("nb_offres").alias("n"))
        for name, unit in (("trimestre", "quarter"), ("mois", "month"), ("jour", "day"))])))
    current = periods.groupBy("niveau", "debut").agg(F.sum("n").alias("n"))
    # The periods whose counterpart this one is: one, none or, for the last
    # day of a February before a leap year, two.
    next_year = F.add_months("debut", 12)
    later = F.filter(F.array(next_year, F.date_add(next_year, 1)),
                     lambda d: (F.add_months(d, -12) == F.col("debut"))
                     & ((F.col("niveau") == "jour") | (F.dayofmonth(d) == 1)))
    none = F.lit(None).cast("long")
    stacked = current.select("niveau", "debut", F.col("n").alias("c"), none.alias("p")).unionByName(
        current.select("niveau", F.explode(later).alias("debut"), none.alias("c"), F.col("n").alias("p")))
    both = stacked.groupBy("niveau", "debut").agg(F.max("c").alias("nb_offres"), F.max("p").alias("nb_offres_prec"))
    years = days.agg(F.min(F.year("date_offre")).alias("__first"), F.max(F.year("date_offre")).alias("__last"))
    return (both.join(F.broadcast(years), F.year("debut").between(F.col("__first"), F.col("__last")))
            .select("niveau", "debut", "nb_offres", "nb_offres_prec",
                    _growth(F.col("nb_offres"), F.col("nb_offres_prec")).alias("croissance")))
