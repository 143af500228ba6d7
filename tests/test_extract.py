"""HTML extraction on made-up pages with void tags, unclosed tags,
attributes without spaces and missing blocks."""

import json

import pytest

from jobshore.operators import extract as X
from jobshore.operators.reshape import nest_reviews_json
from jobshore.sources.pages import classify_pages, glob_to_regex, scan_pages_by_glob

# Made-up pages for the tests.
OFFER = ('<html><head><script type="application/ld+json">{"datePosted":"2019-11-19T07:33:17.000Z"}</script>'
         '</head><body><h1 class="topcard__title"> DATA ANALYST </h1>'
         '<span class="topcard__flavor"><a href="#">Adsearch</a></span>'
         '<span class="topcard__flavor topcard__flavor--bullet">Limonest, FR</span>'
         '<div class="description__text description__text--rich">Ligne 1<br>Ligne 2<ul><li>a<li>b</ul>'
         '&amp; fin</div><span class="job-criteria__text job-criteria__text--criteria">Premier emploi</span>'
         '<span class="job-criteria__text job-criteria__text--criteria">CDI</span></body></html>')
OFFER_NO_LD = ('<html><body><h1 class="topcard__title extra">T</h1><p>unclosed<div class="x"id="y">'
               '<script type="application/ld+json">[1, 2]</script></body></html>')
OFFER_BAD_LD = '<script type="application/ld+json">{bad</script><script type="application/ld+json">{"datePosted":"x"}</script>'
PROFILE = ('<h1 class=" strong tightAll" data-company="Acme"><span>Acme</span></h1>'
           + "".join(f'<div class="infoEntity"><label>L{i}</label><span class="value">V{i}</span></div>'
                     for i in range(7)))
PROFILE_SHORT = PROFILE.split('<div class="infoEntity">')[0] + "".join(
    f'<div class="infoEntity"><span>V{i}</span></div>' for i in range(3))
REVIEWS = ('<span id="DivisionsDropdownComponent"> Acme SA </span><div class="rating">3,9</div>'
           '<span class="ratingNumber">4.1</span>'
           '<ul><li class="empReview cf"><time class="date subtle small"> Nov 24, 2019 </time>'
           '<span class="value-title" title="4.0"></span><span class="authorJobTitle middle reviewer">Dev</span>'
           '<span class="authorLocation">Lyon</span><p class="mainText mb-0"> "Super" </p>'
           '<div class="mt-md common__EiReviewTextStyles__allowLineBreaks"><p>Avantages</p><p> RTT </p></div>'
           '</li><li class="empReview"><p class="mainText mb-0">court</p>'
           '<div class="mt-md common__EiReviewTextStyles__allowLineBreaks"><p>Avantages</p><p>calme</p></div>'
           '</li></ul>')
REVIEWS_TEXT_RATING = '<p>Note moyenne : 3.7 sur 5</p><p>autre 4.2</p>'


@pytest.fixture()
def pages(spark):
    rows = [("0_SOURCE_WEB/1-INFO-EMP-LINKEDIN-FR-1.html", OFFER),
            ("0_SOURCE_WEB/2-INFO-EMP-LINKEDIN-FR-2.html", OFFER_NO_LD),
            ("0_SOURCE_WEB/3-INFO-EMP-LINKEDIN-FR-3.html", OFFER_BAD_LD),
            ("0_SOURCE_WEB/4-INFO-SOC-GLASSDOOR-FR-4.html", PROFILE),
            ("0_SOURCE_WEB/5-INFO-SOC-GLASSDOOR-FR-5.html", PROFILE_SHORT),
            ("0_SOURCE_WEB/6-AVIS-SOC-GLASSDOOR-FR-6.html", REVIEWS),
            ("0_SOURCE_WEB/7-AVIS-SOC-GLASSDOOR-FR-7.html", REVIEWS_TEXT_RATING),
            ("0_SOURCE_WEB/8-INFO-EMP-APEC-FR-8.html", OFFER),
            ("0_SOURCE_WEB/9-INFO-SOC-GLASSDOOR-FR-9.html.bak", PROFILE),
            ("0_SOURCE_WEB/10-INFO-EMP-LINKEDIN-FR-10.htm", ""),
            ("0_SOURCE_WEB/11-INFO-EMP-LINKEDIN-FR-11.html", "")]
    return spark.createDataFrame(rows, "path string, html string")


def by_path(df):
    return {r.path.split("/")[-1].split("-")[0]: r for r in df.collect()}


def test_offers(pages):
    got = by_path(X.extract_job_offers(pages))
    assert set(got) == {"1", "2", "3", "11"}
    r = got["1"]
    assert (r.libelle_emploi, r.entreprise, r.ville, r.niveau_hierarchique) == (
        " DATA ANALYST ", "Adsearch", "Limonest, FR", "Premier emploi")
    assert r.texte == "Ligne 1Ligne 2ab& fin"
    assert got["2"].libelle_emploi == "T" and got["2"].entreprise is None
    assert got["11"].libelle_emploi is None


def test_posted_dates(pages):
    got = {k: r.date_posted for k, r in by_path(X.extract_posted_dates(pages)).items()}
    assert got == {"1": "2019-11-19T07:33:17.000Z", "2": None, "3": None, "11": None}


def test_profiles(pages):
    got = by_path(X.extract_company_profiles(pages))
    assert (got["4"].nom_entreprise, got["4"].ville, got["4"].taille, got["4"].secteur) == ("Acme", "V1", "V2", "V5")
    assert (got["5"].ville, got["5"].taille, got["5"].secteur) == ("V1", "V2", None)


def test_review_headers(pages):
    got = by_path(X.extract_review_page_headers(pages))
    assert (got["6"].nom_entreprise, got["6"].note_moy_entreprise) == ("Acme SA", "4.1")
    assert (got["7"].nom_entreprise, got["7"].note_moy_entreprise) == (None, "3.7")


def test_reviews_and_nesting(pages):
    items = sorted(X.extract_page_reviews(pages).collect(), key=lambda r: r.position)
    assert [(r.position, r.date_avis, r.note_avis, r.texte_avis, r.avantages, r.inconvenients) for r in items] == [
        (0, "Nov 24, 2019", "4.0", '"Super"', "RTT", None), (1, None, None, "court", "calme", None)]
    extracted = X.extract_pages(pages.filter(pages.path.contains("AVIS")))
    nested = {r.path[-6:]: r.avis for r in nest_reviews_json(extracted).collect()}
    doc = json.loads(nested["6.html"], object_pairs_hook=list)
    assert [k for k, _ in doc] == ["avis_1", "avis_2"]
    assert dict(doc[0][1]) == {"date_avis": "Nov 24, 2019", "note_avis": "4.0", "texte_avis": "Super",
                               "avantages": "RTT", "inconvenients": "NULL"}
    assert [k for k, _ in doc[0][1]] == ["date_avis", "note_avis", "texte_avis", "avantages", "inconvenients"]
    assert nested["7.html"] == "{}"


def test_classify_and_glob(pages):
    kinds = {r.path.split("/")[-1]: r.kind for r in classify_pages(pages).collect()}
    assert kinds["8-INFO-EMP-APEC-FR-8.html"] is None
    assert kinds["9-INFO-SOC-GLASSDOOR-FR-9.html.bak"] is None
    assert kinds["6-AVIS-SOC-GLASSDOOR-FR-6.html"] == "GLASSDOOR_AVIS"
    names = {r.path.split("/")[-1] for r in scan_pages_by_glob(pages, "*INFO-EMP*.html").collect()}
    assert "8-INFO-EMP-APEC-FR-8.html" in names and "10-INFO-EMP-LINKEDIN-FR-10.htm" not in names
    assert glob_to_regex("a?[bc]*.html") == r"(?s)^a.[bc].*\.html$"
    assert {r.path[-7:] for r in scan_pages_by_glob(pages, "?-INFO-SOC-*.htm[l]").collect()} == {"-4.html", "-5.html"}
