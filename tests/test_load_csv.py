import datetime
import os

from jobshore.plans.load_csv import load_warehouse_files


def test_damaged_records_and_values_are_kept_aside(spark, scratch):
    path = os.path.join(scratch, "offers.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:  # made up for the test
        f.write('id_offre,note,date_posted,contenu\n'
                '1.0, 4.5 ,3/2/2020,"two\r\nlines, ""quoted"" "\n'
                '2,x,2020-02-30,\n'
                '3,,2021-12-31T10:00:00Z, kept as it is \n'
                '4,1,1/1/2020,cut,here\n'
                '5.5,  ,2020-1-1\n')
    rows = load_warehouse_files(spark, {"offers": path}, scratch + "/out").collect()
    assert [tuple(r) for r in rows] == [("offers", 4, 1, 8, 4)]
    got = spark.read.parquet(scratch + "/out/loaded/offers").collect()
    assert [tuple(r)[:4] for r in got] == [
        (1, 4.5, datetime.date(2020, 2, 3), 'two\r\nlines, "quoted" '),
        (2, None, None, None),
        (3, None, datetime.date(2021, 12, 31), " kept as it is "),
        (None, None, None, None)]
    assert [tuple(v) for v in got[1].valeurs_illisibles] == [("note", "x"), ("date_posted", "2020-02-30")]
    aside = spark.read.parquet(scratch + "/out/quarantine/offers").collect()
    assert [tuple(r) for r in aside] == [("4", "1", "1/1/2020", "cut", "here")]


def test_a_file_with_a_header_only(spark, scratch):
    path = os.path.join(scratch, "cities.csv")
    with open(path, "w") as f:
        f.write("id_ville,ville\n")
    rows = load_warehouse_files(spark, {"cities": path}, scratch + "/out").collect()
    assert [tuple(r) for r in rows] == [("cities", 0, 0, 0, 0)]
