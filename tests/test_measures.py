"""Measures on small hand-built models, with empty groups and orphans."""

import datetime as dt

import pytest
from jobshore.plans import reports as Q
from jobshore.plans.star import OfferModel, ReviewModel


@pytest.fixture()
def model(spark):
    companies = spark.createDataFrame(
        [(1, "3.0", "Acme", "De 1 à 50 employés"), (2, " 3 ", "Beta", None), (3, "nan", "Acme", ""),
         (4, None, None, None)], "id_entreprise long, id_secteur string, nom_entreprise string, taille string")
    sectors = spark.createDataFrame([(3, "Banque"), (4, "Banque")], "id_secteur long, secteur string")
    ratings = spark.createDataFrame([(1, 5.0), (2, 2.0), (3, 4.5), (4, 0.0)], "id_note long, note double")
    reviews = spark.createDataFrame(
        [(1, 1, None, "a", None, None, 1), (2, 1, None, "b", None, None, 1), (3, 2, None, "c", None, None, 1),
         (4, 9, None, "d", None, None, 2), (5, None, None, "e", None, None, 99), (6, 3, None, "f", None, None, None)],
        "id_avis long, id_note long, date_publication string, contenu_avis string, inconvenient string, "
        "avantage string, id_entreprise long")
    years = [2018] * 10 + [2019] * 15 + [2021] * 4
    offers = spark.createDataFrame(
        [(i + 1, 1 if i % 2 else 5, None, None, None, None, f"{y}-03-01T00:00:00.000Z") for i, y in enumerate(years)]
        + [(100, 2, None, None, None, None, "NULL")],
        "id_offre long, id_entreprise long, id_ville long, id_type_poste long, libelle_emploi string, "
        "contenu string, date_posted string")
    return dict(companies=companies, sectors=sectors, ratings=ratings, reviews=reviews, offers=offers)


def test_growth_with_gap_year(spark, model):
    om = OfferModel(model["offers"], model["companies"], model["sectors"])
    got = [(r.annee, r.nb_offres, r.nb_offres_prec, r.croissance) for r in Q.offer_growth_by_year(om).collect()]
    assert got == [(2018, 10, None, None), (2019, 15, 10, 0.5), (2020, None, 15, -1.0), (2021, 4, None, None)]


def test_attractiveness_nulls(spark, model):
    om = OfferModel(model["offers"], model["companies"], model["sectors"])
    rm = ReviewModel(model["reviews"], model["companies"], model["sectors"], model["ratings"])
    got = {r.nom_entreprise: (r.nb_offres, r.nb_avis, r.attractivite) for r in Q.company_attractiveness(om, rm).collect()}
    assert got["Acme"] == (14, 3, 42)
    assert got["Beta"] == (1, 1, 1)
    assert got[None] == (15, 2, 30)


def test_empty_selection_is_null(spark, model):
    om = OfferModel(model["offers"], model["companies"], model["sectors"])
    f = {"nom_entreprise": {"include": ["nobody"]}}
    assert Q.total_offers(om, f).first()[0] is None
    assert Q.total_offers(om).first()[0] == 30


def test_filters_keep_null_on_exclude(spark, model):
    om = OfferModel(model["offers"], model["companies"], model["sectors"])
    got = {r.nom_entreprise for r in Q.offers_by_company(om, {"nom_entreprise": {"exclude": ["ACME"]}}).collect()}
    assert got == {"Beta", None}


def test_kpi_year_after_shift(spark, model):
    om = OfferModel(model["offers"], model["companies"], model["sectors"])
    row = Q.offers_kpi_by_year(om, 2019).first()
    assert (row.annee, row.nb_offres, row.objectif) == (2019, 15, 10)
    row = Q.offers_kpi_by_year(om, 2020).first()
    assert (row.nb_offres, row.objectif) == (None, 15)


def test_period_levels_add_up(spark, model):
    om = OfferModel(model["offers"], model["companies"], model["sectors"])
    rows = Q.offers_by_period(om).collect()
    years = {r.annee: r.nb_offres for r in rows if r.niveau == "annee"}
    days = {}
    for r in rows:
        if r.niveau == "jour":
            days[r.annee] = days.get(r.annee, 0) + r.nb_offres
    assert years == days == {2018: 10, 2019: 15, 2021: 4}
    assert all(r.jour == dt.date(r.annee, 3, 1) for r in rows if r.niveau == "jour")


def test_blank_review_counts(spark, sf001):
    from jobshore import jobs
    kept = jobs.drop_blank_reviews(spark, sf001)
    n = kept.count()
    counts = jobs.BLANK_REVIEW_COUNTS["drop_blank_reviews"].get
    assert counts["kept"] == n and counts["read"] == counts["kept"] + counts["dropped"]


def test_city_cleaning_rejects_missing_id(spark):
    from jobshore.operators.cities import clean_cities
    with pytest.raises(ValueError):
        clean_cities(spark.createDataFrame([("Lyon",)], "ville string"))


def test_scorecard_matches_row_level_computation(spark, sf001):
    from jobshore import jobs
    from jobshore.sources.lake import Lake
    lake = Lake(spark, sf001)
    comp = lake.stg_companies.toPandas()
    sectors = dict(lake.stg_sectors.toPandas()[["id_secteur", "secteur"]].values)
    offers = lake.stg_offers.toPandas().id_entreprise.value_counts()
    reviews = lake.stg_reviews.toPandas().id_entreprise.value_counts()
    ratings = {r.id_entreprise: (r.note, r.etoiles) for r in jobs.company_rating_columns(spark, sf001).collect()}
    bands = {"De 1 à 50 employés": "TPE", "De 51 à 200 employés": "PME", "Entre 201 et 500 employés": "ETI",
             "De 501 à 1 000 employés": "Moyenne entreprise", "De 1 001 à 5 000 employés": "Grande entreprise",
             "De 5 001 à 10 000 employés": "Très grande entreprise", "Plus de 10 000 employés": "Multinationale",
             "Inconnu": "Inconnu"}

    def sector(text):
        t = (text or "").strip()
        t = t[:-2] if t.endswith(".0") else t
        return sectors.get(int(t)) if t.isdigit() else None

    def category(size):
        t = (size or "").strip() or "Inconnu"
        return bands.get(" ".join(t.split()), "Autre")

    got = {r.id_entreprise: tuple(r)[1:] for r in jobs.company_scorecard(spark, sf001).collect()}
    for _, c in comp.iterrows():
        i = int(c.id_entreprise)
        n_off = int(offers.get(i, 0)) or None
        n_rev = int(reviews.get(i, 0)) or None
        assert got[i] == (c.nom_entreprise, sector(c.id_secteur), category(c.taille), n_off, n_rev, *ratings[i]), i
    assert len(got) == len(comp)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approx_offers_close_to_exact(spark, data_dir, sf):
    import os
    from jobshore import jobs
    root = os.path.join(data_dir, sf)
    exact = {r.nom_entreprise: r.nb_offres for r in jobs.offers_by_company(spark, root).collect()}
    approx = {r.nom_entreprise: r.nb_offres_approx for r in jobs.approx_offers_by_company(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_slicer_values(spark, sf001):
    from jobshore import jobs
    rows = jobs.slicer_values(spark, sf001).collect()
    stars = {r.valeur: r.ordre for r in rows if r.slicer == "etoiles"}
    assert all(v == len(k) for k, v in stars.items())
    assert {r.valeur for r in rows if r.slicer == "type_poste"} == {
        r.type_poste for r in jobs.Lake(spark, sf001).stg_job_types.collect()}
    assert all(r.ordre is None for r in rows if r.slicer != "etoiles")
