"""Jobs without reference SQL, checked against brute force on small inputs."""

import collections
import unicodedata

from pyspark.sql import functions as F

from jobshore import jobs
from jobshore.functions.text import french_stop_words
from jobshore.operators.cities import canonicalize_city, fold_city_accents
from jobshore.operators.extract import extract_pages
from jobshore.operators.reshape import unpivot_to_eav
from jobshore.operators.reviews import clean_reviews
from jobshore.sources.lake import Lake


def test_fold_accents(spark):
    vals = ["Île-de-France", "Écully", "œuvre ø", "ﬁn", None, "Saint-Étienne  (42)"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id_ville long, ville string")
    got = {r.id_ville: r.ville_plie for r in fold_city_accents(df).collect()}
    expected = {i: "".join(c for c in unicodedata.normalize("NFKD", v) if not unicodedata.combining(c)) if v else ""
                for i, v in enumerate(vals)}
    assert got == expected and got[0] == "Ile-de-France" and got[2] == "œuvre ø"


def test_canonical_city(spark):
    vals = ["Fullerton, CA (États-Unis)", "Lyon 03, FR", "Lyon Area, France", "Paris 75", "75009", "Nice AREA", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id_ville long, ville string")
    got = [r.ville for r in canonicalize_city(df).orderBy("id_ville").collect()]
    assert got == ["Fullerton", "Lyon", "Lyon", "Paris", "75009", "Nice", None]


def test_top_words_equal_counter(spark, sf001):
    rows = jobs.review_keywords(spark, sf001).collect()
    for col, job in (("avantage_mots", jobs.top_pro_words), ("inconvenient_mots", jobs.top_con_words)):
        counts = collections.Counter(w for r in rows for w in getattr(r, col).split(" ") if w)
        expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:50]
        got = [(r.mot, r.nb) for r in sorted(job(spark, sf001).collect(), key=lambda r: r.rang)]
        assert got == expected


def test_extra_con_stop_words(spark, sf001):
    base = jobs.top_con_words(spark, sf001).collect()
    top = base[0].mot
    without = jobs.top_con_words(spark, sf001, extra_stop_words=[top.upper()]).collect()
    assert top not in {r.mot for r in without} and len(without) == 50


def test_clean_reviews_rows(spark):
    # Made-up staged reviews: blank, null, page-level JSON and ordinary rows.
    rows = [(1, 5, "Nov 24, 2019", '- "Super", équipe', "- Il y a du stress", "l'esprit d'équipe", 3),
            (2, 4, "hier", "   ", None, None, 3),
            (3, None, None, None, "NULL", "", None),
            (4, None, None, ' {"avis_1": {}} ', None, None, 3),
            (5, 2, "03/04/2019", "NULL", "trop de process", "RTT 100%", 9)]
    df = spark.createDataFrame(rows, "id_avis long, id_note long, date_publication string, contenu_avis string, "
                               "inconvenient string, avantage string, id_entreprise long")
    got = {r.id_avis: r for r in clean_reviews(df, french_stop_words()).collect()}
    assert set(got) == {1, 3, 5}
    assert (got[1].date_publication, got[1].contenu_avis, got[1].inconvenient, got[1].avantage) == (
        "24/11/2019", "Super équipe", "stress", "esprit déquipe")
    assert (got[3].contenu_avis, got[3].inconvenient, got[3].avantage, got[3].date_publication) == (None, None, None, None)
    assert (got[5].date_publication, got[5].contenu_avis, got[5].avantage) == ("04/03/2019", "NULL", "rtt")


def test_unpivot_numbers_kinds_in_order(spark):
    # Made-up pages of the three kinds plus one of no kind.
    pages = spark.createDataFrame([
        ("a/9-INFO-EMP-LINKEDIN-FR-1.html", '<h1 class="topcard__title">T</h1>'),
        ("a/2-AVIS-SOC-GLASSDOOR-FR-2.html", '<span id="DivisionsDropdownComponent">A</span>'),
        ("a/5-INFO-SOC-GLASSDOOR-FR-3.html", '<h1 class="strong tightAll"><span>S</span></h1>'),
        ("a/7-INFO-SOC-GLASSDOOR-FR-4.html", ""), ("a/notes.txt", "x")], "path string, html string")
    eav = unpivot_to_eav(extract_pages(pages)).collect()
    kinds = {}
    for r in eav:
        kinds.setdefault(r.object_id, set()).add(r.type_fichier)
    assert sorted(kinds) == [1, 2, 3, 4]
    assert [next(iter(kinds[i])) for i in (1, 2, 3, 4)] == ["GLASSDOOR_SOC", "GLASSDOOR_SOC", "LINKEDIN_EMP", "GLASSDOOR_AVIS"]
    per_kind = collections.Counter(r.type_fichier for r in eav)
    assert per_kind == {"GLASSDOOR_SOC": 8, "LINKEDIN_EMP": 6, "GLASSDOOR_AVIS": 3}
    avis = [r.valeur for r in eav if r.colonne == "avis"]
    assert avis == ["{}"]


def test_curated_dimensions_equal_pandas(spark, sf001):
    wide = jobs.pivot_curated_records(spark, sf001).toPandas()
    for col, job, key in (("ville", jobs.curated_city_dimension, "id_ville"),
                          ("secteur", jobs.curated_sector_dimension, "id_secteur")):
        got = job(spark, sf001).toPandas()
        assert set(got[col]) == set(wide[col].dropna())
        assert sorted(got[key]) == list(range(1, len(got) + 1))
    note = jobs.curated_rating_dimension(spark, sf001).toPandas()
    assert note.note.is_unique and sorted(note.id_note) == list(range(1, len(note) + 1))


def test_whole_flow_smoke(spark, data_dir, scratch):
    import os
    root = os.path.join(data_dir, "sf0.001")
    card = jobs.pages_to_dashboard(spark, root, out=scratch + "/flow")
    rows = card.collect()
    assert rows and len({r.id_entreprise for r in rows}) == len(rows)
    offers = spark.read.parquet(scratch + "/flow/warehouse/f_offres")
    assert sum(r.nb_offres or 0 for r in rows) <= offers.count()
    log = spark.read.parquet(scratch + "/flow/landing_log")
    assert log.count() % 3 == 0 and Lake(spark, root).landing_log.join(
        log, "object_id").count() == 0


def test_curated_fact_lookups_equal_python(spark, sf001):
    wide = {(r.object_id, r.type_fichier): r for r in jobs.pivot_curated_records(spark, sf001).collect()}
    dim = jobs.curated_company_dimension(spark, sf001).collect()
    notes = {r.note: r.id_note for r in jobs.curated_rating_dimension(spark, sf001).collect()}

    def tiered(name, size, fold):
        if name is not None and size is not None:
            hits = [d.id_entreprise for d in dim if d.nom_entreprise == name and d.taille == size]
            if hits:
                return max(hits)
        if name is None:
            return None
        norm = (lambda s: s.strip().lower()) if fold else (lambda s: s)
        hits = [d.id_entreprise for d in dim if d.nom_entreprise is not None and norm(d.nom_entreprise) == norm(name)]
        return min(hits) if hits else None

    def decimal(s):
        import re
        if s is None:
            return None
        t = s.strip().replace(",", ".")
        return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None

    taille = {oid: r.taille for (oid, _), r in wide.items()}
    for r in jobs.curated_review_facts(spark, sf001).collect():
        review = next(x for x in jobs_reviews(spark, sf001) if (x.object_id, x.position) == (r.object_id, r.position))
        assert r.id_entreprise == tiered(review.nom_entreprise, taille.get(r.object_id), True)
        assert r.note == decimal(review.note_avis) and r.id_note == notes.get(r.note)
    cities = {r.ville: r.id_ville for r in jobs.curated_city_dimension(spark, sf001).collect()}
    for r in jobs.curated_offer_facts(spark, sf001).collect():
        w = next(v for (oid, _), v in wide.items() if oid == r.object_id and (v.libelle_emploi or v.texte))
        assert r.id_entreprise == tiered(w.nom_entreprise or w.entreprise, w.taille, False)
        assert r.id_ville == cities.get(w.ville)


_REVIEWS = {}


def jobs_reviews(spark, root):
    if root not in _REVIEWS:
        _REVIEWS[root] = jobs.explode_curated_reviews(spark, root).collect()
    return _REVIEWS[root]
