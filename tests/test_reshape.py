"""Curated store: pivot, review JSON, warehouse keys and the text export."""

from pyspark.sql import functions as F

from jobshore.operators.reshape import explode_reviews_json, pivot_eav, scan_eav_text, write_eav_text

EAV = "object_id long, type_fichier string, colonne string, valeur string"


def test_pivot_joins_repeats_in_order(spark):
    rows = [(1, "K", "ville", " a "), (1, "K", "ville", "None"), (1, "K", "ville", "b"), (1, "K", "ville", "b"),
            (1, "K", "taille", "NULL"), (2, "K", "autre", "x"), (1, "J", "ville", "c")]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], EAV + ", __row long").withColumn("__file", F.lit("f"))
    got = {(r.object_id, r.type_fichier): (r.ville, r.taille) for r in pivot_eav(df).collect()}
    assert got == {(1, "K"): ("a b b", None), (2, "K"): (None, None), (1, "J"): ("c", None)}


def test_explode_reviews(spark):
    avis = ('{"avis_1":{"note":"4,0","texte":"","texte_avis":"ok"},"x":3,"avis_2":{"date_avis":"NULL","date":"d"},'
            '"avis_10":{"inconvienet":"c"}}')
    wide = spark.createDataFrame([(1, "A", "Acme", None, None, avis), (2, "A", None, "E", None, "{bad"),
                                  (3, "A", None, None, None, "[1]"), (4, "A", None, None, None, "{}")],
                                 "object_id long, type_fichier string, nom_entreprise string, entreprise string, "
                                 "taille string, avis string")
    got = [(r.object_id, r.position, r.entry_key, r.note_avis, r.texte_avis, r.date_avis, r.inconvenient,
            r.nom_entreprise) for r in explode_reviews_json(wide).orderBy("object_id", "position").collect()]
    assert got == [(1, 0, "avis_1", "4,0", "ok", None, None, "Acme"), (1, 1, "avis_2", None, None, None, None, "Acme"),
                   (1, 2, "avis_10", None, None, None, "c", "Acme")]


def test_text_export_round_trip(spark, scratch):
    # Made-up values with separators, escapes, blank and null cells.
    rows = [(1, "K", "a", "x;y\nz\\n"), (1, "K", "a", "x;y\nz\\n"), (2, "K;", "b\\", None), (3, "K", "c", ""),
            (4, "K", "d", "\\N"), (5, "K", "e", "é ⭐ \r fin\\"), (None, "K", "f", ";;;")]
    df = spark.createDataFrame(rows, EAV).repartition(3)
    write_eav_text(df, scratch + "/eav")
    back = scan_eav_text(spark, scratch + "/eav")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_curated_store_round_trip(spark, sf001, scratch):
    from jobshore.sources.lake import Lake
    src = Lake(spark, sf001).curated_records
    write_eav_text(src, scratch + "/eav")
    assert scan_eav_text(spark, scratch + "/eav").exceptAll(src).count() == 0
    assert src.exceptAll(scan_eav_text(spark, scratch + "/eav")).count() == 0


def test_explode_skips_text_that_only_looks_like_an_object(spark):
    wide = spark.createDataFrame([(1, "A", "Acme", None, None, '{"avis_1":"{broken","avis_2":{"note":"3"}}')],
                                 "object_id long, type_fichier string, nom_entreprise string, entreprise string, "
                                 "taille string, avis string")
    got = [(r.position, r.entry_key, r.note_avis) for r in explode_reviews_json(wide).collect()]
    assert got == [(0, "avis_2", "3")]


def test_short_text_lines_are_padded(spark, scratch):
    # Made-up damaged lines.
    lines = ["1;EMP;ville;Lyon;69", "2;EMP;ville", "3;EMP", "4", "x;EMP;ville;", ""]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(scratch + "/short")
    assert {tuple(r) for r in scan_eav_text(spark, scratch + "/short").collect()} == {
        (1, "EMP", "ville", "Lyon;69"), (2, "EMP", "ville", None), (3, "EMP", None, None),
        (4, None, None, None), (None, "EMP", "ville", "")}
