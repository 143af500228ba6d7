"""Record extraction from HTML pages.

Pages are parsed once each, on executors, by ``mapInArrow``: Arrow batches
of ``(path, kind, html)`` in, one fixed-schema row of fields per page out.
Only the fields of the page's kind are extracted.  Filter and project the
page table *before* calling these jobs: Catalyst cannot push predicates
through the Python step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.pages import KIND_GLOBS, classify, name_matches

S = T.StringType()

REVIEW_ITEM = T.StructType([
    T.StructField("position", T.IntegerType()),
    *[T.StructField(n, S) for n in ("date_avis", "note_avis", "auteur_poste", "auteur_lieu",
                                    "texte_avis", "avantages", "inconvenients")],
])
OFFER_FIELDS = ("libelle_emploi", "entreprise", "ville", "texte", "niveau_hierarchique", "date_posted")
PROFILE_FIELDS = ("nom_entreprise", "ville", "taille", "secteur")
HEADER_FIELDS = ("nom_entreprise", "note_moy_entreprise")

EXTRACTED = T.StructType(
    [T.StructField("path", S), T.StructField("kind", S)]
    + [T.StructField(f"emp_{n}", S) for n in OFFER_FIELDS]
    + [T.StructField(f"soc_{n}", S) for n in PROFILE_FIELDS]
    + [T.StructField(f"avis_{n}", S) for n in HEADER_FIELDS]
    + [T.StructField("avis_items", T.ArrayType(REVIEW_ITEM))]
)


_SLICE_ROWS = 64


def _extract_batches(batches):
    import pyarrow as pa

    from jobshore.functions import html as H

    names = [f.name for f in EXTRACTED.fields]
    item_type = pa.list_(pa.struct([("position", pa.int32())] + [
        (f.name, pa.string()) for f in REVIEW_ITEM.fields[1:]]))
    for whole in batches:
        # Convert a few rows at a time so Python holds only a slice of the
        # pages, however large Arrow's batch is.
        for offset in range(0, whole.num_rows, _SLICE_ROWS):
            batch = whole.slice(offset, _SLICE_ROWS)
            cols = {n: [] for n in names}
            paths = batch.column("path").to_pylist()
            kinds = batch.column("kind").to_pylist()
            htmls = batch.column("html").to_pylist()
            for path, kind, html in zip(paths, kinds, htmls):
                row = dict.fromkeys(names)
                row["path"], row["kind"] = path, kind
                if kind is not None:
                    root = H.parse(html)
                    if kind == "LINKEDIN_EMP":
                        for k, v in H.offer_fields(root).items():
                            row[f"emp_{k}"] = v
                        row["emp_date_posted"] = H.json_ld_value(root, "datePosted")
                    elif kind == "GLASSDOOR_SOC":
                        for k, v in H.profile_fields(root).items():
                            row[f"soc_{k}"] = v
                    elif kind == "GLASSDOOR_AVIS":
                        for k, v in H.review_header_fields(root).items():
                            row[f"avis_{k}"] = v
                        row["avis_items"] = H.review_items(root)
                for n in names:
                    cols[n].append(row[n])
            arrays = [pa.array(cols[n], type=item_type if n == "avis_items" else pa.string()) for n in names]
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Parse every page of a ``(path, html[, kind])`` table once; pages
    without a kind pass through with null fields."""
    from ..session import ship_package
    ship_package(pages.sparkSession)
    if "kind" not in pages.columns:
        pages = pages.withColumn("kind", classify("path"))
    from ..functions.joins import spread
    return spread(pages.select("path", "kind", "html")).mapInArrow(_extract_batches, EXTRACTED)


def _of_kind(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter(name_matches(KIND_GLOBS[kind])).select("path", "html", F.lit(kind).alias("kind"))


def extract_job_offers(pages: DataFrame) -> DataFrame:
    """Title, company, city, body and seniority of every job-offer page."""
    ex = extract_pages(_of_kind(pages, "LINKEDIN_EMP"))
    return ex.select("path", *[F.col(f"emp_{n}").alias(n) for n in OFFER_FIELDS[:-1]])


def extract_posted_dates(pages: DataFrame) -> DataFrame:
    """Posting time from each offer page's structured-data block."""
    ex = extract_pages(_of_kind(pages, "LINKEDIN_EMP"))
    return ex.select("path", F.col("emp_date_posted").alias("date_posted"))


def extract_company_profiles(pages: DataFrame) -> DataFrame:
    """Name, city, size band and sector of every company-profile page."""
    ex = extract_pages(_of_kind(pages, "GLASSDOOR_SOC"))
    return ex.select("path", *[F.col(f"soc_{n}").alias(n) for n in PROFILE_FIELDS])


def extract_review_page_headers(pages: DataFrame) -> DataFrame:
    """Company name and overall rating shown on every review page."""
    ex = extract_pages(_of_kind(pages, "GLASSDOOR_AVIS"))
    return ex.select("path", *[F.col(f"avis_{n}").alias(n) for n in HEADER_FIELDS])


def review_rows(extracted: DataFrame) -> DataFrame:
    """One row per extracted review item, with the page path."""
    return (extracted.filter(F.col("kind") == "GLASSDOOR_AVIS")
            .select("path", F.explode("avis_items").alias("r")).select("path", "r.*"))


def extract_page_reviews(pages: DataFrame) -> DataFrame:
    """Every employee review listed on review pages."""
    return review_rows(extract_pages(_of_kind(pages, "GLASSDOOR_AVIS")))
