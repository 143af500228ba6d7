"""Offers per merged company equal offers per company with merged labels."""


from jobshore import jobs
from jobshore.operators.matching import dedupe
from jobshore.sources.lake import Lake


def test_merged_counts_add_up(spark, sf001):
    merged = {r.nom_entreprise: r.nb_offres for r in jobs.offers_by_merged_company(spark, sf001).collect()}
    lake = Lake(spark, sf001)
    _, mapping, _ = dedupe(lake.stg_companies)
    m = {r.removed_id: r.kept_id for r in mapping.collect()}
    names = {r.id_entreprise: r.nom_entreprise for r in lake.stg_companies.collect()}
    expected = {}
    for r in lake.stg_offers.select("id_entreprise").collect():
        key = m.get(r.id_entreprise, r.id_entreprise)
        label = names.get(key)
        if label is not None and label.lower() == "datalake":
            continue
        expected[label] = expected.get(label, 0) + 1
    assert merged == expected
    assert sum(merged.values()) <= lake.stg_offers.count()
