"""City dimension cleaning: split city and country, canonicalise names,
resolve postcodes and mask non-places.  Every id is kept; nothing merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geo
from .conform import conform_columns, require_columns


def fold_city_accents(cities: DataFrame) -> DataFrame:
    return cities.select("id_ville", geo.fold_accents("ville").alias("ville_plie"))


def detect_city_country(cities: DataFrame) -> DataFrame:
    return cities.select("id_ville", geo.detect_country("ville").alias("pays"))


def split_city_country(cities: DataFrame) -> DataFrame:
    """``(id_ville, ville, pays)`` with the raw location split in two."""
    return geo.with_city_country(cities.select("id_ville", F.col("ville").alias("__raw")), "__raw") \
        .select("id_ville", "ville", "pays")


def canonicalize_city(cities: DataFrame) -> DataFrame:
    split = split_city_country(cities)
    return split.select("id_ville", geo.canonical_city("ville").alias("ville"))


def _resolved(cities: DataFrame, postcodes=None) -> DataFrame:
    split = geo.with_city_country(cities.select("id_ville", F.col("ville").alias("__raw")), "__raw")
    city, country = geo.resolve_postcode(geo.canonical_city("ville"), F.col("pays"), postcodes)
    return split.select("id_ville", "__raw", city.alias("ville"), country.alias("pays"))


def resolve_city_postcodes(cities: DataFrame, postcodes: dict[str, str] | None = None) -> DataFrame:
    return _resolved(cities, postcodes).select("id_ville", "ville", "pays")


def clean_cities(cities: DataFrame, postcodes: dict[str, str] | None = None) -> DataFrame:
    """The cleaned city dimension ``(id_ville, ville, pays)``.

    Steps in order: split city and country, canonicalise the city, resolve
    five-digit postcodes, then mask texts that are not places (size bands,
    blanks) as Inconnu and default a blank country to France.
    """
    require_columns(cities, ["id_ville"], "city table")
    cities = conform_columns(cities, ["id_ville", "ville"], key="id_ville", types={"id_ville": "long"})
    res = _resolved(cities, postcodes)
    city, country = geo.mask_invalid("__raw", "ville", "pays")
    return res.select("id_ville", city.alias("ville"), country.alias("pays"))


mask_invalid_cities = clean_cities
