"""Runnable jobs: each reads the lake tables under ``root`` and returns the
result DataFrame.  These are the entry points a scheduler or notebook calls;
the DataFrame operators they compose live in ``operators``, ``plans`` and
``streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.text import french_stop_words
from .operators import cities as C
from .operators import companies as K
from .operators import offers as O
from .operators import reviews as R
from .plans import measures as M
from .plans import reports as Q
from .plans.star import Filters, OfferModel, ReviewModel
from .sources.lake import Lake


def _written(spark, table: DataFrame, out: str | None, name: str) -> DataFrame:
    """Writes a table under ``out`` (by default a new folder beside the
    checkpoints), replacing an earlier version, and returns it as written."""
    from .session import work_dir
    path = f"{out or work_dir(spark, 'tables')}/{name}"
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def offer_model(spark: SparkSession, root: str) -> OfferModel:
    lake = Lake(spark, root)
    return OfferModel(lake.stg_offers, lake.stg_companies, lake.stg_sectors, lake.stg_cities,
                      lake.stg_job_types)


def review_model(spark: SparkSession, root: str) -> ReviewModel:
    lake = Lake(spark, root)
    return ReviewModel(lake.stg_reviews, lake.stg_companies, lake.stg_sectors, lake.stg_ratings)


# Report queries on the staged warehouse -------------------------------------------------

# ``filters`` maps label columns to the labels kept and left out, as slicers do:
# {"secteur": {"include": ["Banque"]}, "ville": {"exclude": ["Paris"]}}

def offers_star_view(spark, root, filters: Filters | None = None) -> DataFrame:
    """Every offer with its company, sector, city, seniority and calendar labels."""
    return offer_model(spark, root).view(filters)


def total_offers(spark, root, filters: Filters | None = None) -> DataFrame:
    """The number of offers (null for an empty selection)."""
    return Q.total_offers(offer_model(spark, root), filters)


def offers_by_city(spark, root, filters: Filters | None = None) -> DataFrame:
    """Offers per city label as stored, for the report's map."""
    return Q.offers_by_city(offer_model(spark, root), filters)


def offers_by_period(spark, root, filters: Filters | None = None) -> DataFrame:
    """Offers along year, quarter, month and day in one result."""
    return Q.offers_by_period(offer_model(spark, root), filters)


def offers_by_month_pooled(spark, root, filters: Filters | None = None) -> DataFrame:
    """Offers per calendar month with all years pooled, in month order."""
    return Q.offers_by_month_pooled(offer_model(spark, root), filters)


def offers_by_job_type(spark, root, filters: Filters | None = None) -> DataFrame:
    """Offers per seniority level without 'Non pertinent', largest first."""
    return Q.offers_by_job_type(offer_model(spark, root), filters)


def offers_by_sector(spark, root, filters: Filters | None = None) -> DataFrame:
    """Offers per sector reached through each offer's company, largest first."""
    return Q.offers_by_sector(offer_model(spark, root), filters)


def offers_by_company(spark, root, filters: Filters | None = None) -> DataFrame:
    """Offers per company name without the placeholder company, largest first."""
    return Q.offers_by_company(offer_model(spark, root), filters)


def approx_offers_by_company(spark, root, filters: Filters | None = None) -> DataFrame:
    """Estimated distinct offers per company name from mergeable sketches."""
    return Q.approx_offers_by_company(offer_model(spark, root), filters)


def offer_growth_by_year(spark, root, filters: Filters | None = None) -> DataFrame:
    """Offers per year, the previous calendar year and the growth rate."""
    return Q.offer_growth_by_year(offer_model(spark, root), filters)


def offer_growth_by_sector_year(spark, root, filters: Filters | None = None) -> DataFrame:
    """Year-over-year offer growth per sector."""
    return Q.offer_growth_by_sector_year(offer_model(spark, root), filters)


def offers_kpi_by_year(spark, root, annee: int = 2021) -> DataFrame:
    """Offers of one year against the previous year's offers as the goal."""
    return Q.offers_kpi_by_year(offer_model(spark, root), annee)


def company_offer_details(spark, root, nom: str = "Nexalia Conseil") -> DataFrame:
    """The distinct offers of one company, sorted by title."""
    return Q.company_offer_details(offer_model(spark, root), nom)


def offers_by_clean_city(spark, root) -> DataFrame:
    """Offers per cleaned (city, country): offers are counted per city key
    first, then the small count table meets the cleaned city dimension."""
    lake = Lake(spark, root)
    return Q.offers_by_clean_city(lake.stg_offers, C.clean_cities(lake.stg_cities))


def company_count(spark, root, filters: Filters | None = None) -> DataFrame:
    """The number of companies in the company dimension, or of those in chosen sectors."""
    lake = Lake(spark, root)
    return Q.company_count(lake.stg_companies, lake.stg_sectors, filters)


def companies_by_category(spark, root) -> DataFrame:
    """Companies per size category without the unknown category, largest first."""
    return Q.companies_by_category(K.clean_companies(Lake(spark, root).stg_companies))


def review_count_by_company(spark, root, filters: Filters | None = None) -> DataFrame:
    """Reviews per company name."""
    return Q.review_count_by_company(review_model(spark, root), filters)


def avg_rating_by_sector(spark, root, filters: Filters | None = None) -> DataFrame:
    """Mean of the distinct rating values of each sector's reviews."""
    return Q.avg_rating_by_sector(review_model(spark, root), filters)


def avg_rating_over_sectors(spark, root, filters: Filters | None = None) -> DataFrame:
    """Unweighted mean over sectors of their average rating."""
    return Q.avg_rating_over_sectors(review_model(spark, root), filters)


def company_attractiveness(spark, root) -> DataFrame:
    """Per company name, offers times reviews."""
    return Q.company_attractiveness(offer_model(spark, root), review_model(spark, root))


def company_rating_columns(spark, root) -> DataFrame:
    """Per company: own and sector distinct-rating means, imputed rating, stars."""
    lake = Lake(spark, root)
    return M.company_rating_columns(lake.stg_companies, lake.stg_reviews, lake.stg_ratings)


def company_scorecard(spark, root) -> DataFrame:
    """One summary row per company: sector, category, offers, reviews, rating, stars."""
    lake = Lake(spark, root)
    return M.company_scorecard(lake.stg_companies, lake.stg_sectors, lake.stg_offers, lake.stg_reviews,
                               lake.stg_ratings)


def weighted_avg_rating_by_company(spark, root) -> DataFrame:
    """Per company key, the review-weighted mean rating."""
    lake = Lake(spark, root)
    return M.weighted_avg_rating_by_company(lake.stg_reviews, lake.stg_ratings)


def rating_stars(spark, root) -> DataFrame:
    """Each rating with its rounded value and star label."""
    return M.rating_stars(Lake(spark, root).stg_ratings)


def slicer_values(spark, root) -> DataFrame:
    """The values of the report's sector, seniority and star slicers."""
    lake = Lake(spark, root)
    return M.slicer_values(lake.stg_sectors, lake.stg_job_types, company_rating_columns(spark, root))


# Review text jobs ---------------------------------------------------------------------

# Row counts (read, dropped, kept) of the last blank-review filter, filled in
# once its result has been computed.
BLANK_REVIEW_COUNTS: dict[str, "Observation"] = {}


def _observation(name: str):
    from pyspark.sql import Observation
    obs = Observation(name)
    BLANK_REVIEW_COUNTS[name] = obs
    return obs


def drop_blank_reviews(spark, root, keep_null: bool = False) -> DataFrame:
    """Staged reviews without blank content; counts in
    ``BLANK_REVIEW_COUNTS['drop_blank_reviews'].get`` after computing it."""
    return R.drop_blank_content(Lake(spark, root).stg_reviews, keep_null=keep_null,
                                observation=_observation("drop_blank_reviews"))


def clean_review_text(spark, root) -> DataFrame:
    """Review text, pros and cons after the review text rule (applied twice)."""
    df = R.clean_review_text_columns(Lake(spark, root).stg_reviews)
    return df.select("id_avis", "contenu_avis", "avantage", "inconvenient")


def normalize_review_dates(spark, root) -> DataFrame:
    """The date found in each review's free-text date, written day-first."""
    return R.normalize_review_dates(Lake(spark, root).stg_reviews)


def review_keywords(spark, root) -> DataFrame:
    """Pros and cons reduced to meaningful French words."""
    return R.review_keywords(Lake(spark, root).stg_reviews, french_stop_words())


def top_pro_words(spark, root) -> DataFrame:
    """The 50 most frequent words in pros."""
    return Q.top_words(review_keywords(spark, root), "avantage_mots")


def top_con_words(spark, root, extra_stop_words=()) -> DataFrame:
    """The 50 most frequent words in cons, after an optional extra stop-word list."""
    return Q.top_words(review_keywords(spark, root), "inconvenient_mots", extra_stop_words=extra_stop_words)


def clean_reviews(spark, root, out: str | None = None) -> DataFrame:
    """The cleaned review fact, written as ``f_avis`` (counts in ``BLANK_REVIEW_COUNTS['clean_reviews']``)."""
    return _written(spark, R.clean_reviews(Lake(spark, root).stg_reviews, french_stop_words(),
                                           observation=_observation("clean_reviews")), out, "f_avis")


def load_typed_reviews(spark, root) -> DataFrame:
    """Staged reviews typed as the report model reads them."""
    return R.load_typed_reviews(Lake(spark, root).stg_reviews)


# Dimension cleaning jobs ----------------------------------------------------------------

def clean_companies(spark, root, out: str | None = None) -> DataFrame:
    """The cleaned company dimension with repaired sector keys and size
    categories, written as ``d_entreprise``; ``d_secteur`` is written beside
    it with the unknown sector those keys may name."""
    from .session import work_dir
    lake, out = Lake(spark, root), out or work_dir(spark, "tables")
    _written(spark, K.ensure_unknown_member(lake.stg_sectors), out, "d_secteur")
    return _written(spark, K.clean_companies(lake.stg_companies), out, "d_entreprise")


def size_category_by_rule(spark, root) -> DataFrame:
    """Size category of each company from the numbers in its size text."""
    df = Lake(spark, root).stg_companies
    return df.select("id_entreprise", "taille", K.size_category_by_rule(F.col("taille")).alias("categorie"))


def size_numbers(spark, root) -> DataFrame:
    """The whole numbers written in each company's size text."""
    from .functions.numbers import grouped_integers
    df = Lake(spark, root).stg_companies
    return df.select("id_entreprise", "taille", grouped_integers("taille").alias("nombres"))


def clean_offers(spark, root, out: str | None = None) -> DataFrame:
    """The cleaned offer fact with day-first posting dates, written as ``f_offres``."""
    return _written(spark, O.clean_offers(Lake(spark, root).stg_offers), out, "f_offres")


def fold_city_accents(spark, root) -> DataFrame:
    """City texts without accents (compatibility decomposition)."""
    return C.fold_city_accents(Lake(spark, root).stg_cities)


def detect_city_country(spark, root) -> DataFrame:
    """The country named in each location text."""
    return C.detect_city_country(Lake(spark, root).stg_cities)


def split_city_country(spark, root) -> DataFrame:
    """Each location split into a city part and a country."""
    return C.split_city_country(Lake(spark, root).stg_cities)


def canonicalize_city(spark, root) -> DataFrame:
    """Plain city names: first comma part, no district number, no 'Area'."""
    return C.canonicalize_city(Lake(spark, root).stg_cities)


def resolve_city_postcodes(spark, root) -> DataFrame:
    """Cities given as postcodes replaced by their name or marked unknown."""
    return C.resolve_city_postcodes(Lake(spark, root).stg_cities)


def mask_invalid_cities(spark, root, out: str | None = None) -> DataFrame:
    """The cleaned city dimension, non-places marked unknown; written as ``d_ville``."""
    return _written(spark, C.clean_cities(Lake(spark, root).stg_cities), out, "d_ville")


def clean_cities(spark, root, out: str | None = None) -> DataFrame:
    """The cleaned city dimension (id_ville, ville, pays), every id kept; written as ``d_ville``."""
    return _written(spark, C.clean_cities(Lake(spark, root).stg_cities), out, "d_ville")


# Pages, landing and the curated store ----------------------------------------------------

def _extract_kind(spark, root, kind):
    from .operators import extract as X
    pages = Lake(spark, root).web_pages
    return {"emp": X.extract_job_offers, "dates": X.extract_posted_dates, "soc": X.extract_company_profiles,
            "head": X.extract_review_page_headers, "items": X.extract_page_reviews}[kind](pages)


def scan_pages_by_glob(spark, root, glob: str = "*INFO-EMP*.html") -> DataFrame:
    """The pages whose file name matches a glob."""
    from .sources.pages import scan_pages_by_glob as scan
    return scan(Lake(spark, root).web_pages, glob)


def classify_pages(spark, root) -> DataFrame:
    """The kind of each page from its file name."""
    from .sources.pages import classify_pages as classify
    return classify(Lake(spark, root).web_pages)


def manifest_pages(spark, root) -> DataFrame:
    """The pages the lineage log lists as landed, each once."""
    from .sources.pages import manifest_pages as manifest
    lake = Lake(spark, root)
    return manifest(lake.web_pages, lake.landing_log).select("path", "html")


def extract_job_offers(spark, root) -> DataFrame:
    """Title, company, city, body and seniority of every offer page."""
    return _extract_kind(spark, root, "emp")


def extract_posted_dates(spark, root) -> DataFrame:
    """Posting time of every offer page from its JSON-LD block."""
    return _extract_kind(spark, root, "dates")


def extract_company_profiles(spark, root) -> DataFrame:
    """Name, city, size and sector of every company-profile page."""
    return _extract_kind(spark, root, "soc")


def extract_review_page_headers(spark, root) -> DataFrame:
    """Company name and overall rating of every review page."""
    return _extract_kind(spark, root, "head")


def extract_page_reviews(spark, root) -> DataFrame:
    """Every review listed on review pages."""
    return _extract_kind(spark, root, "items")


def nest_page_reviews(spark, root) -> DataFrame:
    """Each review page's reviews as one JSON object."""
    from .operators import extract as X
    from .operators.reshape import nest_reviews_json
    pages = X._of_kind(Lake(spark, root).web_pages, "GLASSDOOR_AVIS")
    return nest_reviews_json(X.extract_pages(pages))


def unpivot_page_records(spark, root, out: str | None = None) -> DataFrame:
    """Landed pages as curated attribute rows, with their page path; written
    as ``curated``."""
    from .operators.reshape import curate_pages
    from .sources.pages import manifest_pages as manifest
    lake = Lake(spark, root)
    return _written(spark, curate_pages(manifest(lake.web_pages, lake.landing_log)), out, "curated")


def curate_landed_pages(spark, root) -> DataFrame:
    """Landed pages as curated attribute rows."""
    return unpivot_page_records(spark, root).drop("path")


def curated_text_roundtrip(spark, root) -> DataFrame:
    """The curated store exported as escaped semicolon text and read back."""
    from .operators.reshape import scan_eav_text, write_eav_text
    from .session import work_dir
    out = work_dir(spark, "curated_text")
    write_eav_text(Lake(spark, root).curated_records, out)
    return scan_eav_text(spark, out)


def _wide(spark, root, attributes=None) -> DataFrame:
    """Curated objects, one row each; with ``attributes``, only those that have one of them."""
    from .operators.reshape import WIDE_ATTRIBUTES, pivot_eav, with_table_order
    records = with_table_order(Lake(spark, root).curated_records)
    if attributes is not None:
        records = records.filter(records.colonne.isin(*attributes))
    return pivot_eav(records, attributes or WIDE_ATTRIBUTES)


def pivot_curated_records(spark, root) -> DataFrame:
    """One wide row per curated object."""
    from .operators.reshape import WIDE_ATTRIBUTES
    return _wide(spark, root).select("object_id", "type_fichier", *WIDE_ATTRIBUTES)


def explode_curated_reviews(spark, root) -> DataFrame:
    """One row per review held in the curated store's review JSON."""
    from .operators.reshape import explode_reviews_json
    return explode_reviews_json(_wide(spark, root)).drop("taille")


def _warehouse(spark, root):
    from .operators.warehouse import build_warehouse as build
    # Many tables come from the pivot, so it is computed once.
    return build(_written(spark, _wide(spark, root), None, "objects"))


def curated_city_dimension(spark, root) -> DataFrame:
    """The city dimension built from the curated store."""
    from .operators.warehouse import build_dimension
    return build_dimension(_wide(spark, root), "ville", "id_ville")


def curated_sector_dimension(spark, root) -> DataFrame:
    """The sector dimension built from the curated store."""
    from .operators.warehouse import build_dimension
    return build_dimension(_wide(spark, root), "secteur", "id_secteur")


def curated_job_type_dimension(spark, root) -> DataFrame:
    """The seniority dimension built from the curated store."""
    from .operators.warehouse import build_job_type_dimension
    return build_job_type_dimension(_wide(spark, root))


def curated_rating_dimension(spark, root) -> DataFrame:
    """The rating dimension built from the curated store."""
    from .operators.reshape import explode_reviews_json
    from .operators.warehouse import build_rating_dimension
    wide = _wide(spark, root)
    return build_rating_dimension(wide, explode_reviews_json(wide))


def curated_company_dimension(spark, root) -> DataFrame:
    """The company dimension built from the curated store."""
    from .operators.warehouse import build_company_dimension, build_dimension
    wide = _wide(spark, root)
    return build_company_dimension(wide, build_dimension(wide, "secteur", "id_secteur"))


def curated_offer_facts(spark, root) -> DataFrame:
    """The offer fact built from the curated store."""
    return _warehouse(spark, root).f_offres


def curated_review_facts(spark, root) -> DataFrame:
    """The review fact built from the curated store's reviews."""
    return _warehouse(spark, root).f_avis


def curated_page_rating_facts(spark, root) -> DataFrame:
    """One page-level review row per review page with its overall rating."""
    return _warehouse(spark, root).f_avis_pages.drop("id_avis")


def build_warehouse(spark, root) -> DataFrame:
    """Row counts of the warehouse tables built from the curated store."""
    tables = _warehouse(spark, root).tables()
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def extend_warehouse(spark, root) -> DataFrame:
    """The batch of the curated store added to the staged warehouse, known members keeping their keys."""
    from .operators.extend import KEYS, extend_warehouse as extend
    from .session import work_dir
    lake = Lake(spark, root)
    return extend({name: lake.table(name) for name in KEYS}, _warehouse(spark, root), work_dir(spark, "extended"))


# Company matching ------------------------------------------------------------------------

def fuzzy_company_pairs(spark, root, threshold: float = 0.85) -> DataFrame:
    """Pairs of companies whose normalised names are at least 85% similar."""
    from .operators.matching import fuzzy_pairs
    return fuzzy_pairs(Lake(spark, root).stg_companies, threshold=threshold)


def company_clusters(spark, root, threshold: float = 0.85) -> DataFrame:
    """Clusters of likely duplicate companies."""
    from .operators.matching import cluster_pairs
    return cluster_pairs(Lake(spark, root).stg_companies, threshold=threshold)


def company_id_mapping(spark, root, threshold: float = 0.85, out: str | None = None) -> DataFrame:
    """For each removed duplicate company, the id kept in its place; written
    as ``company_id_mapping``."""
    from .operators.matching import dedupe
    return _written(spark, dedupe(Lake(spark, root).stg_companies, threshold)[1], out, "company_id_mapping")


def company_cluster_report(spark, root, threshold: float = 0.85) -> DataFrame:
    """Members of every duplicate cluster, for review by a person."""
    from .operators.matching import cluster_report, dedupe
    return cluster_report(dedupe(Lake(spark, root).stg_companies, threshold)[2])


def dedupe_companies(spark, root, threshold: float = 0.85, out: str | None = None) -> DataFrame:
    """The company dimension without merged duplicates, written as
    ``d_entreprise`` beside the id mapping and both facts on the kept ids."""
    from .operators.matching import drop_merged_rows
    from .session import work_dir
    out = out or work_dir(spark, "tables")
    remap_company_keys(spark, root, threshold, out)
    mapping = spark.read.parquet(f"{out}/company_id_mapping")
    return _written(spark, drop_merged_rows(Lake(spark, root).stg_companies, mapping), out, "d_entreprise")


def remap_company_keys(spark, root, threshold: float = 0.85, out: str | None = None) -> DataFrame:
    """Both facts pointed at the companies kept by duplicate matching, written
    as ``f_offres`` and ``f_avis``; returns their rows and replaced keys."""
    from pyspark.sql import Observation

    from .operators.matching import remap_foreign_keys
    from .session import work_dir
    lake, out = Lake(spark, root), out or work_dir(spark, "tables")
    mapping = company_id_mapping(spark, root, threshold, out)
    rows = []
    for name, fact in (("f_offres", lake.stg_offers), ("f_avis", lake.stg_reviews)):
        seen = Observation()
        written = _written(spark, remap_foreign_keys(fact, mapping, observation=seen), out, name)
        rows.append((name, written.count(), seen.get["replaced"]))
    return spark.createDataFrame(rows, "table_name string, row_count long, nb_remplacements long")


def check_warehouse_keys(spark, root, out: str | None = None) -> DataFrame:
    """Missing and orphan keys between the staged tables; rows with an orphan
    key are written to ``quarantine/<table>``."""
    from .operators.integrity import check_keys
    from .session import work_dir
    return check_keys(Lake(spark, root), f"{out or work_dir(spark, 'tables')}/quarantine")


def offer_growth_by_period(spark, root) -> DataFrame:
    """Offers by quarter, month and day against the same period a year earlier."""
    return Q.offer_growth_by_period(offer_model(spark, root))


# Landing and publishing ------------------------------------------------------------------

def land_source_pages(spark, root, ts: str = "2023-01-01 00:00:00", out: str | None = None) -> DataFrame:
    """Lineage rows appended for the new routed pages; pages are copied to
    ``out``/landing and the rows appended to ``out``/landing_log."""
    from .operators.landing import land_pages
    from .session import work_dir
    lake = Lake(spark, root)
    out = out or work_dir(spark, "landing")
    rows = land_pages(lake.web_pages, lake.landing_log, ts, landing_root=f"{out}/landing",
                      log_path=f"{out}/landing_log")
    return rows


def publish_warehouse(spark, root, out: str | None = None) -> DataFrame:
    """Row counts of the seven cleaned warehouse tables written under ``out``."""
    from .plans.publish import cleaned_warehouse, write_warehouse
    from .session import work_dir
    lake = Lake(spark, root)
    out = out or work_dir(spark, "warehouse")
    staged = {n: lake.table(n) for n in ("stg_companies", "stg_sectors", "stg_cities", "stg_job_types",
                                         "stg_ratings", "stg_offers", "stg_reviews")}
    tables = cleaned_warehouse(spark, staged, french_stop_words(), f"{out}/company_id_mapping")
    return write_warehouse(tables, out)


def pages_to_dashboard(spark, root, out: str | None = None, ts: str = "2023-01-01 00:00:00") -> DataFrame:
    """Raw pages to the report's company scorecard, every stage written under ``out``."""
    from .plans.flow import pages_to_dashboard as flow
    from .session import work_dir
    lake = Lake(spark, root)
    return flow(spark, lake.web_pages, lake.landing_log, out or work_dir(spark, "dashboard"),
                french_stop_words(), ts)


def offers_by_merged_company(spark, root, threshold: float = 0.85) -> DataFrame:
    """Offers per company name after near-duplicate companies are merged:
    offer company keys are remapped to each cluster's survivor and labels
    come from the de-duplicated dimension (placeholder company excluded)."""
    from .operators.matching import dedupe, remap_foreign_keys
    lake = Lake(spark, root)
    deduped, mapping, _ = dedupe(lake.stg_companies, threshold)
    offers = remap_foreign_keys(lake.stg_offers, mapping)
    return Q.offers_by_company(OfferModel(offers, deduped, lake.stg_sectors))


def offer_calendar(spark, root) -> DataFrame:
    """The report's daily calendar over the years that have dated offers."""

    from .functions.dates import leading_iso_date
    from .plans.calendar import calendar_for_dates
    offers = Lake(spark, root).stg_offers.select(leading_iso_date("date_posted").alias("d"))
    return calendar_for_dates(offers.filter(F.col("d").isNotNull()), "d")


def reviews_by_star_rating(spark, root) -> DataFrame:
    """Reviews per company name and star label."""
    lake = Lake(spark, root)
    return M.reviews_by_star_rating(lake.stg_reviews, lake.stg_ratings, lake.stg_companies)


# Employers, postings and demand ---------------------------------------------------------

def match_employers_across_sources(spark, root, threshold: float = 0.85) -> DataFrame:
    """Each employer named in job offers with the company it most resembles."""
    from .operators.employers import match_employers
    return match_employers(_wide(spark, root, ("entreprise", "nom_entreprise")), threshold)


def company_head_offices(spark, root) -> DataFrame:
    """Head office and country of every company, from its profile pages."""
    from .operators.employers import head_offices
    return head_offices(_wide(spark, root, ("entreprise", "nom_entreprise", "ville")))


def dedupe_job_offers(spark, root, out: str | None = None) -> DataFrame:
    """One row per posting, with how often it was published and from when to
    when; ``f_offres`` is written with the kept offers only."""
    from .operators.postings import group_postings
    from .session import work_dir
    out = out or work_dir(spark, "tables")
    cleaned = clean_offers(spark, root, f"{out}/cleaned")
    postings = _written(spark, group_postings(cleaned), out, "postings")
    _written(spark, cleaned.join(postings.select("id_offre"), "id_offre", "left_semi"), out, "f_offres")
    return postings


def skill_demand_by_year(spark, root, skills=None) -> DataFrame:
    """Offers that ask for each skill per year, and their share of that year's offers."""
    from .plans.demand import SKILLS, skill_demand
    return skill_demand(O.clean_offers(Lake(spark, root).stg_offers), skills or SKILLS)


def profession_demand(spark, root, left_out=None) -> DataFrame:
    """Offers and companies per profession, the many wordings of a title merged."""
    from .plans import demand
    return demand.profession_demand(O.clean_offers(Lake(spark, root).stg_offers),
                                    demand.TITLE_WORDS if left_out is None else left_out)


def company_rating_trend(spark, root) -> DataFrame:
    """Each company's reviews and mean rating by year, with the change from the year before."""
    lake = Lake(spark, root)
    # Each way in which a date is written is read once.  Reading dates and finding
    # distinct texts are too much code for one stage; partitioning parts them.
    texts = lake.stg_reviews.select("date_publication", F.col("date_publication").alias("text")).distinct().repartition(
        "date_publication")
    dates = R.with_review_dates(texts, "text").select("date_publication", "date_avis")
    return M.company_rating_trend(lake.stg_reviews.join(dates, "date_publication"), lake.stg_ratings,
                                  lake.stg_companies)


def audit_landing_zone(spark, root) -> DataFrame:
    """Files never landed, landed again, gone from the source or cut off while landing."""
    from .operators.audit import audit_landing_zone as audit
    lake = Lake(spark, root)
    return audit(lake.web_pages, lake.landing_log)


def trace_page_lineage(spark, root) -> DataFrame:
    """Every source page: when it landed, what its extraction missed and the facts it gave."""
    from .operators.audit import trace_pages
    lake = Lake(spark, root)
    return trace_pages(lake.web_pages, lake.landing_log)


def company_profile_history(spark, root) -> DataFrame:
    """The versions of each company's profile, and from when to when they were shown."""
    from .operators.profiles import profile_history
    return profile_history(extract_company_profiles(spark, root), Lake(spark, root).web_pages)
