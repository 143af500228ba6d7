"""Landing: routes, consecutive ids after the log, and a rerun adds nothing."""

import datetime as dt

from pyspark.sql import functions as F

from jobshore.operators.landing import land_pages, new_landings
from jobshore.sources.pages import manifest_pages

PAGES = "path string, modified_at timestamp, html string"
LOG = "object_id long, colonne string, valeur string"


def test_land_twice_adds_nothing(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    pages = spark.createDataFrame([
        ("0_SOURCE_WEB/1-INFO-EMP-LINKEDIN-FR-1.html", t, "<h1>a</h1>"),
        ("0_SOURCE_WEB/2-INFO-SOC-GLASSDOOR-FR-2.html", t, "b"),
        ("0_SOURCE_WEB/3-AVIS-SOC-GLASSDOOR-FR-3.html", t, ""),
        ("0_SOURCE_WEB/4-INFO-EMP-APEC-FR-4.html", t, "apec routes too"),
        ("0_SOURCE_WEB/5-INFO-EMP-LINKEDIN-FR-5.htm", t, "ignored"),
        ("0_SOURCE_WEB/notes.txt", t, "ignored")], PAGES)
    log = spark.createDataFrame([
        (7, "fichier_source", "./DATALAKE/0_SOURCE_WEB/2-INFO-SOC-GLASSDOOR-FR-2.html"),
        (7, "fichier_cible", "./DATALAKE/1_LANDING_ZONE/GLASSDOOR/SOC/2-INFO-SOC-GLASSDOOR-FR-2.html"),
        (7, "date_ingestion", "2019-01-01 00:00:00")], LOG)
    rows = land_pages(pages, log, "2023-01-01 00:00:00", landing_root=scratch + "/landing",
                      log_path=scratch + "/log").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.object_id, {})[r.colonne] = r.valeur
    assert sorted(by_id) == [8, 9, 10]
    targets = {v["fichier_cible"] for v in by_id.values()}
    assert targets == {"./DATALAKE/1_LANDING_ZONE/LINKEDIN/EMP/1-INFO-EMP-LINKEDIN-FR-1.html",
                       "./DATALAKE/1_LANDING_ZONE/GLASSDOOR/AVI/3-AVIS-SOC-GLASSDOOR-FR-3.html",
                       "./DATALAKE/1_LANDING_ZONE/LINKEDIN/EMP/4-INFO-EMP-APEC-FR-4.html"}
    assert all(v["date_ingestion"] == "2023-01-01 00:00:00" for v in by_id.values())
    landed = spark.read.parquet(scratch + "/landing")
    assert landed.count() == 3 and set(landed.select("site").distinct().toPandas().site) == {"LINKEDIN", "GLASSDOOR"}
    assert landed.filter(F.col("path").endswith("3-AVIS-SOC-GLASSDOOR-FR-3.html")).first().html == ""
    full = log.unionByName(spark.read.parquet(scratch + "/log"))
    assert new_landings(pages, full).count() == 0
    assert manifest_pages(pages, full).count() == 4


def test_empty_log_starts_at_one(spark):
    pages = spark.createDataFrame([("0_SOURCE_WEB/1-INFO-EMP-LINKEDIN-FR-1.html", None, "x")], PAGES)
    log = spark.createDataFrame([], LOG)
    assert [r.object_id for r in new_landings(pages, log).collect()] == [1]
