"""CSV sources: tolerant all-string reads and typed reads for the report
model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import day_first_date
from ..functions.text import strip_ws

_EXTRA = "__extra_field"
# Spark doesn't read code page 1252.  It is ISO-8859-1 but for the bytes 0x80
# to 0x9F, whose characters are put in afterwards.
CODE_PAGE_1252 = ("windows-1252", "cp1252")
_BYTES = [b for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", "ignore")]
_FROM, _TO = "".join(map(chr, _BYTES)), bytes(_BYTES).decode("cp1252")


def scan_csv_strings(spark: SparkSession, path: str, drop_long_rows: bool = False,
                     sep: str = ",", encoding: str = "UTF-8", observation=None,
                     extra_col: str | None = None) -> DataFrame:
    """Every column as text, headers trimmed, ``NULL`` kept as text, empty
    fields null.  Short rows are padded with nulls.  Rows with more fields than
    the header keep the header's, or are dropped when ``drop_long_rows``; an
    ``Observation`` counts them as ``long_rows``, and ``extra_col`` names a last
    column that holds their first field too many (null in other rows)."""
    recode = encoding.lower() in CODE_PAGE_1252
    enc = "ISO-8859-1" if recode else encoding
    opts = {"header": "true", "multiLine": "true", "escape": '"', "sep": sep, "encoding": enc}
    header = spark.read.options(**opts).csv(path).columns
    names = [h.strip() for h in header]
    schema = T.StructType([T.StructField(f"__c{i}", T.StringType()) for i in range(len(names))]
                          + [T.StructField(_EXTRA, T.StringType())])
    df = spark.read.options(**opts, mode="PERMISSIVE").schema(schema).csv(path)
    if observation is not None:
        df = df.observe(observation, F.count_if(F.col(_EXTRA).isNotNull()).alias("long_rows"))
    if drop_long_rows:
        df = df.filter(F.col(_EXTRA).isNull())
    if recode:
        names = [n.translate(str.maketrans(_FROM, _TO)) for n in names]

    def value(i: int):
        return F.translate(f"__c{i}", _FROM, _TO) if recode else F.col(f"__c{i}")

    extra = [F.col(_EXTRA).alias(extra_col)] if extra_col else []
    return df.select([value(i).alias(n) for i, n in enumerate(names)] + extra)


def scan_csv_typed(spark: SparkSession, path: str, types: dict[str, str], sep: str = ",",
                   encoding: str = "UTF-8", observation=None, drop_long_rows: bool = False) -> DataFrame:
    """Typed read: ``long``, ``double``, ``string`` or ``date`` (day-first
    ``d/M/yyyy``) per column; failed casts become null."""
    df = scan_csv_strings(spark, path, drop_long_rows, sep, encoding, observation)
    cols = []
    for name in df.columns:
        kind = types.get(name, "string")
        c = F.col(name)
        if kind == "date":
            cols.append(day_first_date(c).alias(name))
        elif kind in ("long", "bigint", "int", "double"):
            cols.append(strip_ws(c).try_cast(kind).alias(name))
        else:
            cols.append(c)
    return df.select(*cols)
