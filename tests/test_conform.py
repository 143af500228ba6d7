"""Column guards: required columns, positional renames, blanks and presence."""

import pytest

from jobshore.operators.conform import conform_columns, filter_any_present, require_columns, standardize_missing


def test_require_and_conform(spark):
    df = spark.createDataFrame([(1, "Lyon")], "a long, b string")
    with pytest.raises(ValueError):
        require_columns(df, ["id_ville"])
    out = conform_columns(df, ["id_ville", "ville", "pays"], key="id_ville")
    assert out.columns == ["id_ville", "ville", "pays"] and out.first().pays is None
    with pytest.raises(ValueError):
        conform_columns(spark.createDataFrame([("x",)], "v string"), ["id_ville", "ville"], key="id_ville")


def test_standardize_and_presence(spark):
    df = spark.createDataFrame([(1, " ", "x"), (2, None, None), (3, " ", "")], "id long, a string, b string")
    std = standardize_missing(df, keep=["b"])
    assert [tuple(r) for r in std.orderBy("id").collect()] == [(1, None, "x"), (2, None, None), (3, None, "")]
    assert [r.id for r in filter_any_present(std, ["a", "b"]).orderBy("id").collect()] == [1, 3]
