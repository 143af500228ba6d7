"""Employers, postings, demand, audits and histories on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobshore.functions.frequent import most_frequent
from jobshore.functions.html import parse, review_header_fields
from jobshore.operators.audit import audit_landing_zone, extraction_gaps, trace_pages
from jobshore.operators.extract import EXTRACTED
from jobshore.operators.employers import head_offices, match_employers
from jobshore.operators.postings import group_postings
from jobshore.operators.profiles import profile_history
from jobshore.plans.demand import profession_demand, skill_demand, terms_in

OBJECTS = "object_id long, type_fichier string, nom_entreprise string, entreprise string, ville string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_employers_are_matched(spark):
    objects = spark.createDataFrame([
        (1, "LINKEDIN_EMP", None, "Nordal Group", None), (2, "LINKEDIN_EMP", None, "Nordal Group", None),
        (3, "LINKEDIN_EMP", None, "NORDAL-GROUP", None), (4, "LINKEDIN_EMP", None, "Vexa", None),
        (5, "LINKEDIN_EMP", None, "...", None), (6, "LINKEDIN_EMP", None, None, None),
        (7, "LINKEDIN_EMP", None, "Nordal Groupe", None),
        (8, "GLASSDOOR_SOC", "nordal group", None, None), (9, "GLASSDOOR_AVIS", "Nordal Group", None, None),
        (10, "GLASSDOOR_SOC", "Nordal  group", None, None), (11, "GLASSDOOR_AVIS", "...", None, None)], OBJECTS)
    assert rows(match_employers(objects)) == [
        ("...", None, None, 1), ("NORDAL-GROUP", "Nordal  group", 1.0, 1), ("Nordal Group", "Nordal Group", 1.0, 2),
        ("Nordal Groupe", "Nordal  group", 0.96, 1), ("Vexa", None, None, 1)]


def test_head_offices(spark):
    soc = "GLASSDOOR_SOC"
    objects = spark.createDataFrame([
        (1, soc, "A", None, "Fullerton, CA (États-Unis)"), (2, soc, "A", None, "Fullerton, CA  (États-Unis)"),
        (3, soc, "A", None, "Lyon"), (4, soc, "B", None, "Lyon 03, FR"), (5, soc, "B", None, "Oslo (Norvège)"),
        (6, soc, "C", None, "De 1 à 50 employés"), (7, soc, "C", None, "De 1 à 50 employés"), (8, soc, "C", None, "Nice"),
        (9, "LINKEDIN_EMP", None, "D", "Paris"), (10, soc, None, None, "Paris"), (11, soc, "E", None, None),
        (12, soc, "F", None, "Inconnu"), (13, soc, "F", None, "12345")], OBJECTS)
    assert rows(head_offices(objects)) == [
        ("A", "Fullerton CA", "États-Unis"), ("B", "Lyon", "France"), ("C", "Nice", "France"),
        ("D", "Inconnu", "Inconnu"), ("E", "Inconnu", "Inconnu"), ("F", "Inconnu", "Inconnu")]


def test_most_frequent(spark):
    df = spark.createDataFrame([("a", "y", 1), ("a", "x", 1), ("a", None, 1), ("b", "z", 1), ("b", "x", 3), ("b", "z", 1)],
                               "g string, v string, n long")
    assert rows(most_frequent(df, ["g"], ["v"])) == [("a", None), ("b", "z")]
    assert rows(most_frequent(df, ["g"], ["v"], count="n")) == [("a", None), ("b", "x")]


def test_postings(spark):
    day = dt.date(2021, 5, 1)
    offers = spark.createDataFrame([
        (3, "Data Analyst", "Body", day), (1, "DATA ANALYST", "body", None), (2, "Data Analyst", None, day),
        (4, "Data Analyst", None, day), (5, "NULL", "Body", None), (6, "Data Analys", "tBody", day)],
        "id_offre long, libelle_emploi string, contenu string, posted_on date")
    assert rows(group_postings(offers)) == [
        (1, 2, day, day), (2, 1, day, day), (4, 1, day, day), (5, 1, None, None), (6, 1, day, day)]


@pytest.mark.parametrize("text, expected", [
    ("Java/SQL", {"java", "sql"}), ("JavaScript, NoSQL, java8", set()), ("JAVA EE et c++", {"java", "java ee", "c++"}),
    ("éjava java_", {"java"}), ("", set()), ("java ee", {"java", "java ee"})])
def test_terms(spark, text, expected):
    found = spark.range(1).select(terms_in(F.lit(text), ["Java", "sql", "java ee", "C++"])).first()[0]
    assert set(found) == expected and len(found) == len(expected)


def test_demand(spark):
    days = [dt.date(2020, 1, 1), dt.date(2021, 1, 1)]
    offers = spark.createDataFrame([
        (1, "Stage - Data Analyst junior", "java java", days[0]), (1, "DATA ANALYST (H/F)", None, days[0]),
        (None, "CDI", "java", None), (2, None, "SQL", days[1]), (2, "NULL", "JavaScript", days[1])],
        "id_entreprise long, libelle_emploi string, contenu string, posted_on date")
    assert rows(skill_demand(offers, ["java", "SQL"])) == [
        ("java", 2020, 1, 0.5), ("java", 2021, 0, 0.0), ("sql", 2020, 0, 0.0), ("sql", 2021, 1, 0.5)]
    assert rows(profession_demand(offers)) == [("data analyst", 2, 1), (None, 1, 0)]


def test_landing_audit(spark):
    prefix = "0_SOURCE_WEB/"
    pages = spark.createDataFrame([(prefix + n,) for n in (
        "1-INFO-EMP-X.html", "2-INFO-SOC-X.html", "3-AVIS-SOC-X.html", "notes.txt", "logged.txt")], "path string")
    log = spark.createDataFrame([(run, attribute, f"./lake/{name}") for run, name, attributes in (
        (1, "2-INFO-SOC-X.html", "sct"), (2, "2-INFO-SOC-X.html", "sct"), (3, "3-AVIS-SOC-X.html", "sc"),
        (4, "gone.html", "sct"), (5, "logged.txt", "c")) for attribute in [
            {"s": "fichier_source", "c": "fichier_cible", "t": "date_ingestion"}[a] for a in attributes]],
        "object_id long, colonne string, valeur string")
    assert rows(audit_landing_zone(pages, log.unionByName(log))) == [
        ("1-INFO-EMP-X.html", True, 0, False), ("2-INFO-SOC-X.html", True, 2, False),
        ("3-AVIS-SOC-X.html", True, 1, True), ("gone.html", False, 1, False), ("logged.txt", True, 1, True)]


def test_extraction_gaps(spark):
    def page(path, kind, **fields):
        return tuple({"path": path, "kind": kind, **fields}.get(f) for f in EXTRACTED.names)

    review = (0, *[None] * 7)
    pages = spark.createDataFrame([
        page("a", "LINKEDIN_EMP", emp_libelle_emploi="Dev", emp_ville=" nan ", emp_texte="t", emp_date_posted="d"),
        page("b", "LINKEDIN_EMP", emp_libelle_emploi=" ", emp_texte="NULL", emp_entreprise="E"),
        page("c", "GLASSDOOR_AVIS", avis_nom_entreprise="N", avis_items=[review, review]),
        page("d", "GLASSDOOR_AVIS", avis_note_moy_entreprise="4.1", avis_items=[]),
        page("e", "GLASSDOOR_SOC", soc_nom_entreprise="N", soc_ville="V", soc_taille="T", soc_secteur="S")], EXTRACTED)
    assert rows(extraction_gaps(pages)) == [
        ("a", "entreprise,ville,niveau_hierarchique", 1),
        ("b", "libelle_emploi,ville,texte,niveau_hierarchique,date_posted", 0),
        ("c", "note_moy_entreprise", 2), ("d", "nom_entreprise,avis", 0), ("e", "", 0)]


def test_pages_are_traced(spark):
    names = ["1-INFO-SOC-GLASSDOOR-a.html", "2-INFO-EMP-LINKEDIN-b.html", "3-INFO-EMP-LINKEDIN-c.html", "notes.txt"]
    pages = spark.createDataFrame([(f"x/{n}", "<html></html>") for n in names], "path string, html string")
    log = spark.createDataFrame(
        [(i, "fichier_cible", f"y/{n}") for i, n in ((1, names[0]), (2, names[0]), (3, names[1]), (4, names[3]))]
        + [(1, "date_ingestion", "2021"), (2, "date_ingestion", "2022"), (4, "date_ingestion", "2020")],
        "object_id long, colonne string, valeur string")
    traced = {r.path[2:]: tuple(r)[1:] for r in trace_pages(pages, log.unionByName(log)).collect()}
    assert traced == {
        names[0]: ("GLASSDOOR_SOC", 2, "2022", "nom_entreprise,ville,taille,secteur", 0),
        names[1]: ("LINKEDIN_EMP", 1, None,
                   "libelle_emploi,entreprise,ville,texte,niveau_hierarchique,date_posted", 0),
        names[2]: ("LINKEDIN_EMP", 0, None, None, 0), names[3]: (None, 1, "2020", None, 0)}


def test_profile_history(spark):
    shown = [("c", 3, "Lyon"), ("a", 1, "Lyon"), ("b", 2, " Lyon "), ("d", 4, None), ("e", 5, "Lyon"), ("f", 9, "Nice")]
    profiles = spark.createDataFrame([(p, "N" if p != "f" else " ", v, None, "s") for p, _, v in shown],
                                     "path string, nom_entreprise string, ville string, taille string, secteur string")
    at = {n: dt.datetime(2020, 1, n) for _, n, _ in shown}
    pages = spark.createDataFrame([(p, at[n]) for p, n, _ in shown], "path string, modified_at timestamp")
    assert rows(profile_history(profiles, pages)) == [
        ("N", 1, "Lyon", None, "s", at[1], at[4], 3), ("N", 2, None, None, "s", at[4], at[5], 1),
        ("N", 3, "Lyon", None, "s", at[5], None, 1)]


@pytest.mark.parametrize("html, expected", [
    ('<div id="DivisionsDropdownComponent">no</div><span id="DivisionsDropdownComponent"> Yes </span>'
     '<div class="rating">4</div><span class="ratingX">3.5</span>', ("Yes", "3.5")),
    ('<div class="rating">4</div>', (None, None))])
def test_review_page_header(html, expected):
    assert tuple(review_header_fields(parse(html)).values()) == expected


def test_filters_reach_the_reports(spark, sf0001):
    from jobshore import jobs
    view = jobs.offers_star_view(spark, sf0001)
    sector = view.filter("secteur IS NOT NULL").first().secteur
    only = {"secteur": {"include": [sector]}}
    n = view.filter(F.lower("secteur") == sector.lower()).count()
    assert jobs.offers_star_view(spark, sf0001, only).count() == n == jobs.total_offers(spark, sf0001, only).first()[0]
    assert jobs.total_offers(spark, sf0001, {"secteur": {"exclude": [sector]}}).first()[0] == view.count() - n
    assert 0 < jobs.company_count(spark, sf0001, only).first()[0] < jobs.company_count(spark, sf0001).first()[0]
