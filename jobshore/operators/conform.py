"""Schema guards and null handling shared by the cleaning jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, is_blank


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Reject input that lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def conform_columns(df: DataFrame, columns: Sequence[str], key: str | None = None,
                    types: dict[str, str] | None = None) -> DataFrame:
    """Return exactly ``columns`` in order.

    When the key header is absent but the input has enough columns, the
    leading columns are renamed by position; missing columns are added as
    nulls; input without the key is rejected.
    """
    types = types or {}
    if key is not None and key not in df.columns:
        if len(df.columns) >= 2:
            renames = dict(zip(df.columns, columns))
            df = df.select([F.col(c).alias(renames.get(c, c)) for c in df.columns])
        if key not in df.columns:
            raise ValueError(f"input lacks the key column {key}")
    cols = [F.col(c) if c in df.columns else F.lit(None).cast(types.get(c, "string")).alias(c)
            for c in columns]
    return df.select(*cols)


def standardize_missing(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Blank text cells (null, empty, white space) become real nulls in every
    string column except ``keep``."""
    keep = set(keep)
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select([blank_to_null(c).alias(c) if c in string_cols and c not in keep else F.col(c)
                      for c in df.columns])


def filter_any_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where at least one of ``columns`` is non-null."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    return df.filter(cond) if cond is not None else df


def all_blank(columns: Iterable[str]):
    cond = None
    for c in columns:
        cond = is_blank(c) if cond is None else cond & is_blank(c)
    return cond


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Blank cells (null, empty, white space) of each listed column take its
    default; other values are trimmed."""
    from ..functions.text import strip_ws
    return df.withColumns({c: F.when(is_blank(c), F.lit(v)).otherwise(strip_ws(c)) for c, v in defaults.items()})
