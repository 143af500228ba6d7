"""Column rules on hand-written cases, including the odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobshore.functions import dates as D
from jobshore.functions import numbers as N
from jobshore.functions import text as X


def one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


def test_offer_text(spark):
    got = one(spark, X.clean_offer_text, ['"• Python, SQL\\nSpark"', None, '"', '  - •  a,b\nc  '])
    assert got == ["Python SQL Spark", "", "", "a b c"]


def test_review_text_twice(spark):
    got = one(spark, X.clean_review_text, ['- - Bon, "calme"', "– - a", None, "x\\ty\tz", " - a"])
    assert got == ["Bon calme", "a", "", "x y z", "a"]


def test_keywords(spark):
    words = X.french_stop_words()
    got = one(spark, lambda c: X.keywords(c, words),
              ["Il y a l'esprit d'équipe chez nous, 100%", "NULL", "  ", None, "Bonne ambiance… ’top’"])
    assert got == ["esprit déquipe", "", "", "", "bonne ambiance… ’top’"]


def test_free_dates(spark):
    vals = ["Nov 24, 2019", "03/04/2019", "24/11/2019", "hier", "24 nov. 2019", "le 5 mars 2021 - x",
            "2019-02-30", "Feb 29 2020", "11/24/2019", "Sept 3 2018", "3 févr. 2020"]
    got = one(spark, lambda c: D.free_text_date(X.review_text_pass(c)), vals)
    assert got == [dt.date(2019, 11, 24), dt.date(2019, 3, 4), dt.date(2019, 11, 24), None,
                   dt.date(2019, 11, 24), dt.date(2021, 3, 5), None, dt.date(2020, 2, 29),
                   dt.date(2019, 11, 24), dt.date(2018, 9, 3), dt.date(2020, 2, 3)]


def test_day_first_typed(spark):
    got = one(spark, D.day_first_date, ["03/04/2019", "11/24/2019", " 1/2/2020 ", "NULL", None, "2019-01-01"])
    assert got == [dt.date(2019, 4, 3), None, dt.date(2020, 2, 1), None, None, None]


def test_iso_timestamps(spark):
    vals = ["2019-11-19T07:33:17.000Z", "2019-11-19", "2022-04-13T04:16:16+01:00", "2019-02-30", "NULL",
            "2019-11-19 07:33", " 2020-01-05T00:00:00Z "]
    got = one(spark, D.iso_timestamp_date, vals)
    assert got == [dt.date(2019, 11, 19), dt.date(2019, 11, 19), dt.date(2022, 4, 13), None, None, None,
                   dt.date(2020, 1, 5)]


def test_decimal_and_ids(spark):
    assert one(spark, N.parse_decimal, ["4,5", "NULL", " 3.9 ", "1e3", "-2"]) == [4.5, None, 3.9, None, -2.0]
    assert one(spark, N.repaired_id, ["3.0", " 7.0 ", "nan", "3.5", "42", "", None]) == [3, 7, None, None, 42, None, None]


def test_size_numbers(spark):
    got = one(spark, N.grouped_integers, ["1 001 à 5 000", "1946", "10 000", None, "aucun"])
    assert got == [[1001, 5000], [194, 6], [10000], [], []]


def test_match_key(spark):
    got = one(spark, X.match_key, ["LA REDOUTE", "Atos_SE.", None, "  Crédit-Agricole  ", "ALTRAN Group"])
    assert got == ["la redoute", "atos se", "", "crédit agricole", "altran group"]
