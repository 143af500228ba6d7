"""City cleaning on the location cases from the shipped data."""

import pytest

from jobshore.operators.cities import clean_cities, detect_city_country, split_city_country

CASES = [
    ("Lyon", "Lyon", "France"),
    ("Altrincham, Angleterre (Royaume-Uni)", "Altrincham", "Royaume-Uni"),
    ("Fullerton, CA (États-Unis)", "Fullerton", "États-Unis"),
    ("Plus de 10 000 employés", "Inconnu", "Inconnu"),
    ("Saint-Maurice, Alsace", "Saint-Maurice", "Alsace"),
    ("Lyon Area, France", "Lyon", "France"),
    ("Lyon 03, FR", "Lyon", "France"),
    ("75009, Paris, Ile-de-France, France", "Paris", "France"),
    ("Oslo (Norvège)", "Oslo", "Norvège"),
    ("Bron, Rhône-Alpes", "Bron", "France"),
    ("13001, Marseille, France", "Inconnu", "Inconnu"),
    ("Inconnu", "Inconnu", "France"),
    ("NULL", "NULL", "France"),
    (None, "Inconnu", "Inconnu"),
    ("   ", "Inconnu", "Inconnu"),
    ('"Paris"', "Paris", "France"),
    ("69230", "Saint-Genis-Laval", "France"),
    ("De 51 à 200 employés", "Inconnu", "Inconnu"),
]


@pytest.fixture()
def cities(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id_ville long, ville string")


def test_clean_cities(cities):
    got = {r.id_ville: (r.ville, r.pays) for r in clean_cities(cities).collect()}
    assert got == {i: (c[1], c[2]) for i, c in enumerate(CASES)}


def test_split_keeps_city_part(cities):
    got = {r.id_ville: (r.ville, r.pays) for r in split_city_country(cities).collect()}
    assert got[2] == ("Fullerton, CA", "États-Unis")
    assert got[6] == ("Lyon 03", "France")
    assert got[13] == (None, None)


def test_country_substrings(spark):
    df = spark.createDataFrame([(1, "Ukraine"), (2, "Le Cap, Afrique du Sud"), (3, "usa"), (4, "Zurich Suisse"),
                                (5, ""), (6, None), (7, "Berlin")], "id_ville long, ville string")
    got = {r.id_ville: r.pays for r in detect_city_country(df).collect()}
    assert got == {1: "Royaume-Uni", 2: "France", 3: "États-Unis", 4: "Suisse", 5: None, 6: None, 7: None}


def test_every_id_kept_on_staged_table(spark, sf001):
    from jobshore.sources.lake import Lake
    raw = Lake(spark, sf001).stg_cities
    rows = clean_cities(raw).collect()
    assert sorted(r.id_ville for r in rows) == sorted(r.id_ville for r in raw.collect())
    assert all(r.ville is not None and r.pays is not None for r in rows)


def test_offers_by_clean_city_matches_row_level_count(spark, sf001):
    from jobshore import jobs
    from jobshore.sources.lake import Lake
    lake = Lake(spark, sf001)
    city = {r.id_ville: (r.ville, r.pays) for r in clean_cities(lake.stg_cities).collect()}
    expected = {}
    for r in lake.stg_offers.select("id_ville").collect():
        label = city.get(r.id_ville, (None, None))
        expected[label] = expected.get(label, 0) + 1
    got = {(r.ville, r.pays): r.nb_offres for r in jobs.offers_by_clean_city(spark, sf001).collect()}
    assert got == expected
