"""Ratcliff-Obershelp similarity, the per-pair scorer of the fuzzy join.

The ratio is 2M / (|a| + |b|), M the characters of the matching blocks found
by taking the longest common block (earliest in ``a``, then in ``b``) and
recursing on both sides.  This is exactly ``difflib.SequenceMatcher`` with
no junk heuristics.  The ratio is not symmetric, so both directions are
returned.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_SCORES = T.StructType([T.StructField("ab", T.DoubleType()), T.StructField("ba", T.DoubleType())])


def ratio(a: str, b: str) -> float:
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


@F.pandas_udf(PAIR_SCORES)
def pair_scores(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    ab = [ratio(x, y) for x, y in zip(a, b)]
    ba = [ratio(y, x) for x, y in zip(a, b)]
    return pd.DataFrame({"ab": ab, "ba": ba})
