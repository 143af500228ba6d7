"""Plan checks: no Cartesian products, Python only where it is needed, and
pruned, pushed-down scans."""

import pytest

from jobshore import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["total_offers", "offers_by_city", "offers_by_period", "offers_by_month_pooled", "offers_by_job_type",
           "offers_by_sector", "offers_by_company", "offer_growth_by_year", "offer_growth_by_sector_year",
           "offers_kpi_by_year", "company_offer_details", "company_count", "review_count_by_company",
           "avg_rating_by_sector", "avg_rating_over_sectors", "company_attractiveness", "company_rating_columns",
           "company_scorecard", "weighted_avg_rating_by_company", "rating_stars", "clean_offers", "clean_reviews",
           "top_pro_words", "pivot_curated_records", "explode_curated_reviews", "manifest_pages"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_no_python(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p and "MapInArrow" not in p


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    p = plan(jobs.company_offer_details(spark, sf001))
    assert "EqualTo(nom_entreprise,Nexalia Conseil)" in p
    assert p.count("stg_offers.parquet") == 1
    p = plan(jobs.offers_by_city(spark, sf001))
    assert "libelle_emploi" not in p and "contenu" not in p


def test_python_only_in_parsing_and_scoring(spark, sf001):
    assert "MapInArrow" in plan(jobs.extract_job_offers(spark, sf001))
    assert "ArrowEvalPython" in plan(jobs.fuzzy_company_pairs(spark, sf001))
