"""Each report job against its DuckDB reference statement."""

import math

import duckdb
import pytest

from jobshore import jobs
from jobshore.operators.oracle import SQL as CLEANING_SQL
from jobshore.plans.oracle import SQL as REPORT_SQL
from jobshore.sources.oracle import SQL as PAGE_SQL

SQL = {**PAGE_SQL, **CLEANING_SQL, **REPORT_SQL}

TABLES = ("web_pages", "landing_log", "curated_records", "stg_companies", "stg_cities", "stg_sectors",
          "stg_job_types", "stg_ratings", "stg_offers", "stg_reviews")


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return c


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, con, sf001, name):
    expected = con.execute(SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("name", ["offers_by_company", "offers_by_job_type", "offers_by_sector"])
def test_largest_first(spark, sf001, name):
    counts = [r.nb_offres for r in getattr(jobs, name)(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)
