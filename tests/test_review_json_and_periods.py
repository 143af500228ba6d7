"""Review JSON validity, growth by period, key checks and rerun landings,
each against a plain Python statement of the rule."""

import datetime as dt
import json

from pyspark.sql import functions as F

from jobshore import jobs
from jobshore.functions.numbers import grouped_integers
from jobshore.operators.landing import land_pages
from jobshore.operators.reshape import curate_pages, explode_reviews_json
from jobshore.plans.reports import offer_growth_by_period


def test_only_whole_json_objects_give_reviews(spark):
    one = '{"avis_1": {"texte": "bien"}, "avis_2": 3}'
    texts = [one, f"{one} {one}", one[:-1], "[1]", "{}", "", None, "{'avis_1': {'texte': 'x'}}", '{"a": NaN}']
    wide = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)],
                                 "object_id long, avis string, taille string, nom_entreprise string, entreprise string")

    def members(text):
        try:
            found = json.loads(text or "")
        except ValueError:
            return 0
        return sum(isinstance(v, dict) for v in found.values()) if isinstance(found, dict) else 0

    got = {r[0]: r[1] for r in explode_reviews_json(wide).groupBy("object_id").count().collect()}
    assert got == {i: members(t) for i, t in enumerate(texts) if members(t)}


class Days:
    """A model whose offers are given by day."""

    def __init__(self, counts):
        self.table = counts

    def counts(self, by, filters=None, dated_only=False):
        return self.table


def test_growth_compares_calendar_periods(spark):
    counts = {dt.date(2019, 2, 28): 4, dt.date(2020, 2, 28): 2, dt.date(2020, 2, 29): 6, dt.date(2021, 2, 28): 1,
              dt.date(2021, 5, 3): 7}
    got = offer_growth_by_period(Days(spark.createDataFrame(list(counts.items()), "date_offre date, nb_offres long")))
    rows = {(r.niveau, r.debut): (r.nb_offres, r.nb_offres_prec) for r in got.collect()}
    assert rows[("jour", dt.date(2020, 2, 29))] == (6, 4)
    assert rows[("jour", dt.date(2020, 2, 28))] == (2, 4)
    assert rows[("jour", dt.date(2021, 2, 28))] == (1, 2)
    assert rows[("mois", dt.date(2021, 2, 1))] == (1, 8)
    assert rows[("trimestre", dt.date(2021, 4, 1))] == (7, None)
    assert all(2019 <= d.year <= 2021 for _, d in rows)
    assert len(rows) == 5 + 4 + 4


def test_a_number_beyond_a_bigint_is_null(spark):
    text = "9" * 3 + " 999" * 8
    assert spark.range(1).select(grouped_integers(F.lit(text)).alias("n")).first().n == [None]


def test_each_page_is_parsed_once(spark, sf0001):
    from jobshore.sources.lake import Lake
    plan = curate_pages(Lake(spark, sf0001).web_pages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_landing_again_adds_nothing(spark, sf0001, scratch):
    first = jobs.land_source_pages(spark, sf0001, out=scratch).count()
    pages = spark.read.parquet(f"{scratch}/landing").count()
    assert first == 3 * pages > 0
    assert jobs.land_source_pages(spark, sf0001, out=scratch).count() == 0
    assert spark.read.parquet(f"{scratch}/landing").count() == pages
    assert spark.read.parquet(f"{scratch}/landing_log").count() == first


def test_landing_after_a_crash_before_the_log(spark, sf0001, scratch):
    from jobshore.sources.lake import Lake
    lake = Lake(spark, sf0001)
    land_pages(lake.web_pages, lake.landing_log, landing_root=f"{scratch}/landing")  # stopped before the log
    pages = spark.read.parquet(f"{scratch}/landing").count()
    assert jobs.land_source_pages(spark, sf0001, out=scratch).count() == 3 * pages
    assert spark.read.parquet(f"{scratch}/landing").count() == pages


def test_key_check_and_remap(spark, sf0001, scratch):
    rows = {(r.table_name, r.colonne): r for r in jobs.check_warehouse_keys(spark, sf0001, scratch).collect()}
    assert len(rows) == 6
    companies = {r[0] for r in spark.read.parquet(f"{sf0001}/stg_companies.parquet").select("id_entreprise").collect()}
    keys = [r[0] for r in spark.read.parquet(f"{sf0001}/stg_offers.parquet").select("id_entreprise").collect()]
    got = rows["stg_offers", "id_entreprise"]
    assert (got.row_count, got.nb_nuls, got.nb_orphelins) == (
        len(keys), keys.count(None), sum(k is not None and k not in companies for k in keys))
    remapped = {r.table_name: r for r in jobs.remap_company_keys(spark, sf0001, out=scratch).collect()}
    assert remapped["f_offres"].row_count == len(keys)
    removed = {r.removed_id for r in spark.read.parquet(f"{scratch}/company_id_mapping").collect()}
    assert remapped["f_offres"].nb_remplacements == sum(k in removed for k in keys)
