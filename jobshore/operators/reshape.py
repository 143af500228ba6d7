"""Reshaping between extracted records, the curated attribute store and wide
object rows, plus the review JSON carried in one attribute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from .extract import extract_pages
from ..sources.pages import classify
from .keys import assign_ids

# Attributes per page kind, in the order the curated store lists them.
KIND_ATTRIBUTES = {
    "GLASSDOOR_SOC": ("nom_entreprise", "ville", "taille", "secteur"),
    "LINKEDIN_EMP": ("libelle_emploi", "entreprise", "ville", "texte", "niveau_hierarchique", "date_posted"),
    "GLASSDOOR_AVIS": ("nom_entreprise", "note_moy_entreprise", "avis"),
}
KIND_ORDER = ("GLASSDOOR_SOC", "LINKEDIN_EMP", "GLASSDOOR_AVIS")
# Wide columns of a pivoted object.
WIDE_ATTRIBUTES = ("nom_entreprise", "entreprise", "ville", "taille", "secteur", "libelle_emploi",
                   "texte", "niveau_hierarchique", "date_posted", "note_moy_entreprise", "avis")
# Values the pivot treats as empty (after trimming).
EMPTY_TOKENS = ("", "None", "nan", "NULL")
# Review JSON fields, in output order.
NESTED_REVIEW_FIELDS = ("date_avis", "note_avis", "texte_avis", "avantages", "inconvenients")
# Exploded review field -> JSON keys tried in order (first non-empty wins).
REVIEW_FIELD_KEYS = {
    "date_avis": ("date_avis", "date"),
    "note_avis": ("note_avis", "note"),
    "texte_avis": ("texte_avis", "texte"),
    "avantage": ("avantages", "avantage"),
    "inconvenient": ("inconvenients", "inconvenient", "inconvienet"),
}


def reviews_json(extracted: DataFrame) -> Column:
    """A page's reviews as one JSON object ``avis_1 … avis_n`` in position
    order; ``"`` removed from values, null fields ``NULL``, author fields left
    out, ``{}`` without reviews."""
    def clean(v: Column) -> Column:
        return F.coalesce(F.regexp_replace(v, '"', ""), F.lit("NULL"))

    entries = F.transform(
        F.coalesce(F.col("avis_items"), F.array().cast(extracted.schema["avis_items"].dataType)),
        lambda x: F.struct(F.concat(F.lit("avis_"), (x["position"] + 1).cast("string")).alias("key"),
                           F.struct(*[clean(x[f]).alias(f) for f in NESTED_REVIEW_FIELDS]).alias("value")))
    return F.to_json(F.map_from_entries(entries))


def nest_reviews_json(extracted: DataFrame) -> DataFrame:
    """``(path, avis)`` per review page (see ``reviews_json``)."""
    return extracted.select("path", reviews_json(extracted).alias("avis"))


def number_pages(pages: DataFrame) -> DataFrame:
    """``(path, object_id)`` for pages of a known kind: profiles first, then
    offers, then review pages.  Reads no page content."""
    rank = F.when(F.col("kind") == KIND_ORDER[0], 0).when(F.col("kind") == KIND_ORDER[1], 1).otherwise(2)
    known = pages.filter(F.col("kind").isin(*KIND_ORDER)).select("path", rank.alias("__page_rank"))
    return assign_ids(known, "object_id", ["path"], group_rank="__page_rank").select("path", "object_id")


def unpivot_to_eav(extracted: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The curated attribute store ``(object_id, type_fichier, colonne,
    valeur, path)`` from extracted pages: one object per page of a known
    kind.  ``ids`` are the pages' numbers (``number_pages``); with ids made
    from the pages themselves, not from ``extracted``, each page is parsed
    once."""
    pages = extracted.filter(F.col("kind").isin(*KIND_ORDER)).withColumn("avis", reviews_json(extracted))
    numbered = pages.join(ids if ids is not None else number_pages(extracted), "path")
    source = {"GLASSDOOR_SOC": lambda a: F.col(f"soc_{a}"),
              "LINKEDIN_EMP": lambda a: F.col(f"emp_{a}"),
              "GLASSDOOR_AVIS": lambda a: F.col("avis") if a == "avis" else F.col(f"avis_{a}")}
    arrays = None
    for kind, attrs in KIND_ATTRIBUTES.items():
        arr = F.array(*[F.struct(F.lit(a).alias("colonne"), source[kind](a).alias("valeur")) for a in attrs])
        arrays = F.when(F.col("kind") == kind, arr) if arrays is None else arrays.when(F.col("kind") == kind, arr)
    rows = numbered.select("object_id", F.col("kind").alias("type_fichier"), "path",
                           F.inline(arrays))
    return rows.select("object_id", "type_fichier", "colonne", "valeur", "path")


def curate_pages(pages: DataFrame) -> DataFrame:
    """Landed pages to the curated attribute store (extraction + unpivot)."""
    pages = pages.select("path", classify("path").alias("kind"), "html").filter(F.col("kind").isin(*KIND_ORDER))
    return unpivot_to_eav(extract_pages(pages), number_pages(pages))


def with_table_order(eav: DataFrame) -> DataFrame:
    """Add ``__pos``, the row's place in the stored table (file, then row
    within the file), read from the scan's metadata columns."""
    return eav.select("*", F.col("_metadata.file_path").alias("__file"),
                      F.col("_metadata.row_index").alias("__row"))


def pivot_eav(eav: DataFrame, attributes=WIDE_ATTRIBUTES) -> DataFrame:
    """One wide row per (object, kind).

    Each attribute joins its trimmed non-empty values with one space in table
    order (``__file``/``__row`` when present); null, '', ``None``, ``nan`` and
    ``NULL`` are empty; no value gives null.  Other attributes are ignored.
    """
    v = strip_ws("valeur")
    keep = v.isNotNull() & ~v.isin(*EMPTY_TOKENS)
    order = "__file, __row" if "__row" in eav.columns else "object_id"
    df = eav.withColumn("__v", F.when(keep, v))
    aggs = [F.expr(f"listagg(CASE WHEN colonne = '{a}' THEN __v END, ' ') WITHIN GROUP (ORDER BY {order})")
            .alias(a) for a in attributes]
    return df.groupBy("object_id", "type_fichier").agg(*aggs)


def _nonempty(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != ""), c)


def explode_reviews_json(wide: DataFrame) -> DataFrame:
    """One row per review held in an object's ``avis`` JSON.

    Members whose value is an object count, in document order, with their
    position among those members and their key; other members are skipped;
    missing, invalid or non-object JSON gives no rows.  Each field takes the
    first non-empty value among its accepted keys; ``NULL`` becomes null.
    """
    # As the only element of an array, text that goes on after a first object
    # (an ``avis`` stored twice) is told apart from one whole object.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    whole = F.size(F.from_json(F.concat(F.lit("["), "avis", F.lit("]")), "array<string>", strict)) == 1
    doc = F.when(whole, F.from_json(F.col("avis"), "map<string,string>", strict))
    # Each member is parsed once; it counts when its text is a JSON object.
    parsed = F.transform(F.map_entries(doc), lambda e: F.struct(
        e["key"].alias("key"), e["value"].alias("value"),
        F.from_json(e["value"], "map<string,string>").alias("fields")))
    members = F.filter(parsed, lambda e: strip_ws(e["value"]).startswith("{") & e["fields"].isNotNull())
    exploded = wide.select("object_id", "avis", "taille",
                           F.coalesce("nom_entreprise", "entreprise").alias("nom_entreprise"),
                           F.posexplode(members).alias("position", "entry"))
    inner = F.col("entry.fields")

    def field(keys):
        v = F.coalesce(*[_nonempty(F.try_element_at(inner, F.lit(k))) for k in keys])
        return F.when(v != "NULL", v)

    return exploded.select("object_id", F.col("position").cast("int"), F.col("entry.key").alias("entry_key"),
                           *[field(keys).alias(name) for name, keys in REVIEW_FIELD_KEYS.items()],
                           "nom_entreprise", "taille")


# -- semicolon text export ----------------------------------------------------

EAV_COLUMNS = ("object_id", "type_fichier", "colonne", "valeur")
EAV_HEADER = ";".join(EAV_COLUMNS)
_FIELD = r"((?:[^\\;]|\\.)*)"
_LINE = rf"(?s)^{_FIELD};{_FIELD};{_FIELD};(.*)$"


def _escape(c: Column) -> Column:
    s = F.regexp_replace(c.cast("string"), r"\\", r"\\\\")
    s = F.regexp_replace(s, ";", r"\\;")
    s = F.regexp_replace(s, "\r", r"\\r")
    s = F.regexp_replace(s, "\n", r"\\n")
    return F.coalesce(s, F.lit("\\N"))


def _unescape(c: Column) -> Column:
    parts = F.split(c, r"\\\\")
    parts = F.transform(parts, lambda p: F.regexp_replace(F.regexp_replace(F.regexp_replace(
        p, r"\\;", ";"), r"\\r", "\r"), r"\\n", "\n"))
    return F.when(c == "\\N", F.lit(None).cast("string")).otherwise(F.array_join(parts, "\\"))


def write_eav_text(eav: DataFrame, out: str) -> None:
    """Write ``object_id;type_fichier;colonne;valeur`` lines after a header
    line (one per file); backslash, ``;``, CR and LF escaped with a
    backslash, null as ``\\N``."""
    line = F.concat_ws(";", *[_escape(F.col(c)) for c in EAV_COLUMNS]).alias(EAV_HEADER)
    (eav.select(line).write.mode("overwrite")
     .option("header", True).option("sep", "\u0001").option("quote", "").option("escape", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out))


def scan_eav_text(spark, path: str) -> DataFrame:
    """Read an export back: header and empty lines skipped, each line split
    at its first three unescaped ``;``, escapes undone.  Fields that a short
    line lacks, and an id that is no number, are null."""
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.filter((F.col("value") != EAV_HEADER) & (F.col("value") != ""))
    whole = F.col("value").rlike(_LINE)
    padded = F.when(whole, F.col("value")).otherwise(F.concat("value", F.lit(r";\N;\N;\N")))
    parts = [F.regexp_extract(padded, _LINE, i) for i in range(1, 5)]
    return lines.select(_unescape(parts[0]).try_cast("long").alias("object_id"),
                        _unescape(parts[1]).alias("type_fichier"),
                        _unescape(parts[2]).alias("colonne"),
                        F.when(whole, _unescape(parts[3])).alias("valeur"))
