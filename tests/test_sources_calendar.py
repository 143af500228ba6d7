"""Calendar dimension, CSV sources and small helpers."""

import datetime as dt
import os

from pyspark.sql import functions as F
from jobshore.functions.joins import lookup_key
from jobshore.operators.conform import fill_defaults
from jobshore.plans.calendar import calendar_dimension
from jobshore.sources.csv import scan_csv_strings, scan_csv_typed


def test_calendar_rows_and_labels(spark):
    cal = calendar_dimension(spark, dt.date(2010, 1, 1), dt.date(2099, 12, 31))
    assert cal.count() == 32871
    row = cal.filter(F.col("Date") == dt.date(2019, 7, 14)).first()
    assert (row["Année"], row["Trimestre"], row["MoisNombre"], row["Jour"], row["DateNombre"]) == (2019, 3, 7, 14, 20190714)
    assert (row["MoisNom"], row["MoisCalendrier"], row["TrimestreCalendrier"]) == ("juillet", "jui 2019", "T3 2019")
    assert (row["JourSemaine"], row["NomJourSemaine"], row["FinSemaine"]) == (6, "dimanche", dt.date(2019, 7, 14))
    monday = cal.filter(F.col("Date") == dt.date(2019, 7, 15)).first()
    assert (monday["JourSemaine"], monday["NomJourSemaine"], monday["FinSemaine"]) == (0, "lundi", dt.date(2019, 7, 21))


def test_offer_calendar_covers_whole_years(spark, sf001):
    from jobshore import jobs
    cal = jobs.offer_calendar(spark, sf001)
    lo, hi, n = cal.agg(F.min("Date"), F.max("Date"), F.count("*")).first()
    assert lo.month == 1 and lo.day == 1 and hi.month == 12 and hi.day == 31
    assert n == (hi - lo).days + 1


def test_csv_strings_and_types(spark, scratch):
    path = os.path.join(scratch, "f.csv")
    # Made-up rows: a short row, a row with an extra field, a quoted newline.
    with open(path, "w", encoding="utf-8") as f:
        f.write(' id_avis ,date_publication,contenu\n1,03/04/2019,NULL\n2,,"a\nb"\n3,11/24/2019\n4,1/2/2020,x,extra\n')
    s = {r.id_avis: r for r in scan_csv_strings(spark, path, drop_long_rows=True).collect()}
    assert set(s) == {"1", "2", "3"}
    assert s["1"].contenu == "NULL" and s["2"].date_publication is None and s["2"].contenu == "a\nb"
    assert s["3"].contenu is None
    t = {r.id_avis: r.date_publication for r in scan_csv_typed(spark, path, {"id_avis": "long", "date_publication": "date"},
                                                                  drop_long_rows=True).collect()}
    assert t == {1: dt.date(2019, 4, 3), 2: None, 3: None}


def test_lookup_and_defaults(spark):
    fact = spark.createDataFrame([(1, "Lyon"), (2, "Nice"), (3, None)], "k long, ville string")
    dim = spark.createDataFrame([(5, "Lyon"), (4, "Lyon"), (7, "Paris")], "id_ville long, ville string")
    got = {r.k: r.id_ville for r in lookup_key(fact, dim, "ville", "id_ville").collect()}
    assert got == {1: 4, 2: None, 3: None}
    df = spark.createDataFrame([(" a ", None), ("", "x")], "taille string, secteur string")
    assert [tuple(r) for r in fill_defaults(df, {"taille": "Inconnu"}).collect()] == [("a", None), ("Inconnu", "x")]


def test_scan_raw_pages_folder(spark, scratch):
    from jobshore.sources.pages import scan_raw_pages
    folder = os.path.join(scratch, "src")
    os.makedirs(os.path.join(folder, "sub"))
    # Made-up page files, one in a sub-folder that must not be read.
    files = {"1-INFO-EMP-LINKEDIN-FR-1.html": "<h1>é</h1>", "2-INFO-SOC-GLASSDOOR-FR-2.html": "",
             "notes.txt": "x", "sub/3-INFO-EMP-LINKEDIN-FR-3.html": "deep"}
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    got = {r.path.split("/")[-1]: r.html for r in scan_raw_pages(spark, folder, "*INFO-*.html").collect()}
    assert got == {"1-INFO-EMP-LINKEDIN-FR-1.html": "<h1>é</h1>", "2-INFO-SOC-GLASSDOOR-FR-2.html": ""}


def test_warehouse_csv_sink(spark, scratch):
    from jobshore.plans.publish import TABLES, write_warehouse
    tables = {n: spark.createDataFrame([(1, "a,b"), (2, None)], "k long, v string") for n in TABLES}
    counts = {r.table_name: r.row_count for r in write_warehouse(tables, scratch + "/wh", fmt="csv").collect()}
    assert counts == {n: 2 for n in TABLES}
    back = spark.read.option("header", True).csv(scratch + "/wh/d_ville").orderBy("k").collect()
    assert [(r.k, r.v) for r in back] == [("1", "a,b"), ("2", None)]


def test_code_page_1252_and_long_row_count(spark, scratch):
    from pyspark.sql import Observation
    path = os.path.join(scratch, "g.csv")
    with open(path, "w", encoding="cp1252") as f:
        f.write("id,texte\n1,“10 €”\n2,a,b\n")
    seen = Observation()
    rows = scan_csv_strings(spark, path, True, encoding="windows-1252", observation=seen).collect()
    assert [tuple(r) for r in rows] == [("1", "“10 €”")]
    assert [r.texte for r in scan_csv_strings(spark, path, encoding="windows-1252").collect()] == ["“10 €”", "a"]
    assert seen.get == {"long_rows": 1}
