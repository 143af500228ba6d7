"""The report model: two facts sharing company and calendar dimensions.

Labels come by key: company name and, through the company's repaired sector
key, sector label; city label; seniority label; and the calendar parts of the
offer date.  A null or orphan key gives a null label and groups are labels,
not ids.  Filters follow the model's relationships: city and seniority
filters reach offers only, company and sector filters reach both facts.

Counts are additive because fact ids are unique, so grouped counts are
computed *before* the dimension joins: the fact is reduced map-side to one
row per foreign-key combination, and only that reduced table meets the
dimensions.  A hot company (a tenth of all offers) collapses to one partial
row per task instead of skewing a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import leading_iso_date
from ..functions.numbers import repaired_id

# Label columns of the model and the fact key each one hangs from.
COMPANY_LABELS = ("nom_entreprise", "secteur")
CALENDAR = ("date_offre", "annee", "trimestre", "mois")

Filters = Mapping[str, Mapping[str, Iterable[str]]]


def filter_members(df: DataFrame, col: str, include: Iterable[str] | None = None,
                   exclude: Iterable[str] | None = None) -> DataFrame:
    """Keep rows whose label is in ``include``, and drop rows whose label is
    in ``exclude`` (null labels are never excluded).  Case-insensitive."""
    c = F.lower(F.col(col))
    if include is not None:
        df = df.filter(c.isin([v.lower() for v in include]))
    if exclude is not None:
        ex = [v.lower() for v in exclude]
        df = df.filter(F.col(col).isNull() | ~c.isin(ex))
    return df


def apply_filters(df: DataFrame, filters: Filters | None) -> DataFrame:
    for col, spec in (filters or {}).items():
        df = filter_members(df, col, spec.get("include"), spec.get("exclude"))
    return df


def company_dimension(companies: DataFrame, sectors: DataFrame | None, need_sector: bool,
                      extra=()) -> DataFrame:
    """``(id_entreprise, nom_entreprise[, secteur], *extra)`` with the sector
    label reached through the company's repaired sector key; ``extra`` are
    further columns computed from the company row."""
    dim = companies.select("id_entreprise", "nom_entreprise", *extra,
                           repaired_id("id_secteur").alias("__sector_key"))
    if need_sector:
        sec = sectors.select(F.col("id_secteur").alias("__sector_key"), "secteur")
        dim = dim.join(sec, "__sector_key", "left")
    return dim.drop("__sector_key")


@dataclass
class OfferModel:
    """Offers with their company, sector, city, seniority and calendar labels."""

    offers: DataFrame
    companies: DataFrame | None = None
    sectors: DataFrame | None = None
    cities: DataFrame | None = None
    job_types: DataFrame | None = None

    def _fact(self) -> DataFrame:
        d = leading_iso_date("date_posted")
        return self.offers.select("id_offre", "id_entreprise", "id_ville", "id_type_poste",
                                  d.alias("date_offre"), F.year(d).alias("annee"),
                                  F.quarter(d).alias("trimestre"), F.month(d).alias("mois"))

    def _attach(self, df: DataFrame, needed: set[str]) -> DataFrame:
        if needed & set(COMPANY_LABELS):
            dim = company_dimension(self.companies, self.sectors, "secteur" in needed)
            df = df.join(dim, "id_entreprise", "left")
        if "ville" in needed:
            df = df.join(self.cities.select("id_ville", "ville"), "id_ville", "left")
        if "type_poste" in needed:
            df = df.join(self.job_types.select("id_type_poste", "type_poste"),
                         "id_type_poste", "left")
        return df

    @staticmethod
    def _keys(needed: set[str]) -> list[str]:
        keys = []
        if needed & set(COMPANY_LABELS):
            keys.append("id_entreprise")
        if "ville" in needed:
            keys.append("id_ville")
        if "type_poste" in needed:
            keys.append("id_type_poste")
        keys += [c for c in CALENDAR if c in needed]
        return keys

    def view(self, filters: Filters | None = None) -> DataFrame:
        """One row per offer with every label (never more rows than offers)."""
        needed = set(COMPANY_LABELS) | {"ville", "type_poste"}
        df = self._attach(self._fact(), needed)
        df = apply_filters(df, filters)
        return df.select("id_offre", "nom_entreprise", "secteur", "ville", "type_poste",
                         *CALENDAR)

    def counts(self, by: Sequence[str], filters: Filters | None = None,
               dated_only: bool = False, out: str = "nb_offres") -> DataFrame:
        """Offer counts grouped by labels and calendar parts, after filters."""
        needed = set(by) | set((filters or {}).keys())
        keys = self._keys(needed)
        fact = self._fact()
        if dated_only:
            fact = fact.filter(F.col("date_offre").isNotNull())
        reduced = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
        labelled = apply_filters(self._attach(reduced, needed), filters)
        return labelled.groupBy(*by).agg(F.sum("__n").alias(out))


@dataclass
class ReviewModel:
    """Reviews with their rating value and company and sector labels."""

    reviews: DataFrame
    companies: DataFrame | None = None
    sectors: DataFrame | None = None
    ratings: DataFrame | None = None

    def _company_filtered(self, df: DataFrame, by: Sequence[str], filters: Filters | None) -> DataFrame:
        # City and seniority filters never reach reviews.
        company_filters = {k: v for k, v in (filters or {}).items() if k in COMPANY_LABELS}
        needed = (set(by) | set(company_filters)) & set(COMPANY_LABELS)
        if needed:
            dim = company_dimension(self.companies, self.sectors, "secteur" in needed)
            df = df.join(dim, "id_entreprise", "left")
        return apply_filters(df, company_filters)

    def counts(self, by: Sequence[str], filters: Filters | None = None, out: str = "nb_avis") -> DataFrame:
        reduced = self.reviews.groupBy("id_entreprise").agg(F.count(F.lit(1)).alias("__n"))
        return self._company_filtered(reduced, by, filters).groupBy(*by).agg(F.sum("__n").alias(out))

    def distinct_ratings(self, by: Sequence[str], filters: Filters | None = None) -> DataFrame:
        """``by`` plus each distinct rating value reached by the selected reviews."""
        pairs = self.reviews.filter(F.col("id_note").isNotNull()).select("id_entreprise", "id_note").distinct()
        rated = pairs.join(self.ratings.select("id_note", "note"), "id_note")
        return self._company_filtered(rated, by, filters).select(*by, "note").distinct()

    def avg_distinct_rating(self, by: Sequence[str], filters: Filters | None = None,
                            out: str = "note_moyenne") -> DataFrame:
        """Mean of the distinct rating values per group: reviews rated 5, 5
        and 2 give 3.5.  Groups without a rated review are left out."""
        return self.distinct_ratings(by, filters).groupBy(*by).agg(F.avg("note").alias(out))
