from pyspark.sql import functions as F

from jobshore import jobs
from jobshore.operators.extend import KEYS, extend_warehouse
from jobshore.sources.lake import Lake


def test_known_members_keep_keys_and_a_second_run_adds_nothing(spark, sf0001, scratch):
    lake, batch = Lake(spark, sf0001), jobs._warehouse(spark, sf0001)
    before = {name: lake.table(name) for name in KEYS}
    rows = {r.table_name: r for r in extend_warehouse(before, batch, scratch + "/a").collect()}
    after = {name: spark.read.parquet(f"{scratch}/a/tables/{name}") for name in KEYS}
    for name, key in KEYS.items():
        old, new, r = before[name], after[name], rows[name]
        assert old.exceptAll(new).isEmpty() and new.count() == r.nb_avant + r.nb_ajouts
        ids = sorted(x[0] for x in new.exceptAll(old).select(key).collect())
        assert ids == list(range(r.premier_id or 0, (r.premier_id or 0) + r.nb_ajouts))
        assert r.premier_id in (None, old.agg(F.max(key)).first()[0] + 1)

    # New offers name the company that the batch gave them.
    names = {r.id_entreprise: r.nom_entreprise.strip() for r in after["stg_companies"].collect() if r.nom_entreprise}
    given = {(r.libelle_emploi, r.contenu, r.nom_entreprise) for r in batch.f_offres.collect()}
    added = after["stg_offers"].exceptAll(before["stg_offers"]).collect()
    assert added and all((r.libelle_emploi, r.contenu, names.get(r.id_entreprise)) in given for r in added)

    again = extend_warehouse(after, batch, scratch + "/b").collect()
    assert len(again) == 7 and all((r.nb_ajouts, r.premier_id) == (0, None) for r in again)
