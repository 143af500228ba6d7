"""Reference SQL for the report queries, in DuckDB's dialect, over the lake
tables registered as views under their names.  Each statement restates what
its job returns without the job's plan (no pre-aggregation, plain joins), so
tests can compare the two."""

from ..operators.oracle import CLEAN_COMPANIES_SQL

# Offers with every label: company, sector through the repaired sector key,
# city, seniority and the date written at the start of date_posted.
OFFER_STAR = """
WITH o AS (
  SELECT id_offre, id_entreprise, id_ville, id_type_poste, libelle_emploi,
         CASE WHEN regexp_matches(date_posted, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(date_posted, 1, 10), '%Y-%m-%d') AS DATE) END AS date_offre
  FROM stg_offers),
c AS (
  SELECT id_entreprise, nom_entreprise,
         TRY_CAST(regexp_replace(trim(id_secteur), '\\.0$', '') AS BIGINT) AS sector_key
  FROM stg_companies)
SELECT o.id_offre, c.nom_entreprise, s.secteur, v.ville, j.type_poste, o.date_offre,
       CAST(year(o.date_offre) AS INTEGER) AS annee, CAST(quarter(o.date_offre) AS INTEGER) AS trimestre,
       CAST(month(o.date_offre) AS INTEGER) AS mois, o.libelle_emploi, o.id_entreprise, c.sector_key
FROM o
LEFT JOIN c ON o.id_entreprise = c.id_entreprise
LEFT JOIN stg_sectors s ON s.id_secteur = c.sector_key
LEFT JOIN stg_cities v ON v.id_ville = o.id_ville
LEFT JOIN stg_job_types j ON j.id_type_poste = o.id_type_poste
"""

REVIEW_STAR = """
WITH c AS (
  SELECT id_entreprise, nom_entreprise,
         TRY_CAST(regexp_replace(trim(id_secteur), '\\.0$', '') AS BIGINT) AS sector_key
  FROM stg_companies)
SELECT r.id_avis, r.id_entreprise, c.nom_entreprise, s.secteur, n.note
FROM stg_reviews r
LEFT JOIN c ON r.id_entreprise = c.id_entreprise
LEFT JOIN stg_sectors s ON s.id_secteur = c.sector_key
LEFT JOIN stg_ratings n ON n.id_note = r.id_note
"""

YEARLY = f"""
WITH star AS ({OFFER_STAR}),
y AS (SELECT annee, COUNT(DISTINCT id_offre) AS n FROM star WHERE date_offre IS NOT NULL GROUP BY annee),
years AS (SELECT CAST(range AS INTEGER) AS annee
          FROM range((SELECT MIN(annee) FROM y), (SELECT MAX(annee) FROM y) + 1))
"""

COMPANY_RATINGS = """
WITH c AS (
  SELECT id_entreprise,
         NULLIF(trim(regexp_replace(trim(coalesce(id_secteur, '')), '\\.0$', '')), '') AS sk
  FROM stg_companies),
rated AS (
  SELECT r.id_entreprise, n.note FROM stg_reviews r JOIN stg_ratings n ON n.id_note = r.id_note),
pc AS (SELECT id_entreprise, AVG(note) AS note_entreprise
       FROM (SELECT DISTINCT id_entreprise, note FROM rated) GROUP BY id_entreprise),
ps AS (SELECT c.sk, AVG(d.note) AS note_secteur
       FROM (SELECT DISTINCT c.sk, r.note FROM rated r JOIN c ON c.id_entreprise = r.id_entreprise
             WHERE c.sk IS NOT NULL) d JOIN (SELECT DISTINCT sk FROM c) c ON c.sk = d.sk GROUP BY c.sk),
res AS (
  SELECT c.id_entreprise, pc.note_entreprise, ps.note_secteur,
         coalesce(pc.note_entreprise, ps.note_secteur) AS note
  FROM c LEFT JOIN pc ON pc.id_entreprise = c.id_entreprise LEFT JOIN ps ON ps.sk = c.sk)
SELECT id_entreprise, note_entreprise, note_secteur, note,
       CASE WHEN round(note) BETWEEN 1 AND 5 THEN repeat('⭐', CAST(round(note) AS INTEGER)) ELSE '' END AS etoiles
FROM res
"""

OFFERS_STAR_VIEW_SQL = f"""
        SELECT id_offre, nom_entreprise, secteur, ville, type_poste, date_offre, annee, trimestre, mois
        FROM ({OFFER_STAR})"""

TOTAL_OFFERS_SQL = f"""
        SELECT CAST(NULLIF(COUNT(DISTINCT id_offre), 0) AS BIGINT) AS nb_offres FROM ({OFFER_STAR})"""

OFFERS_BY_CITY_SQL = f"""
        SELECT ville, COUNT(DISTINCT id_offre) AS nb_offres FROM ({OFFER_STAR}) GROUP BY ville"""

OFFERS_BY_JOB_TYPE_SQL = f"""
        SELECT type_poste, COUNT(DISTINCT id_offre) AS nb_offres FROM ({OFFER_STAR})
        WHERE type_poste IS NULL OR lower(type_poste) <> 'non pertinent'
        GROUP BY type_poste ORDER BY nb_offres DESC, type_poste NULLS FIRST"""

OFFERS_BY_SECTOR_SQL = f"""
        SELECT secteur, COUNT(DISTINCT id_offre) AS nb_offres FROM ({OFFER_STAR})
        GROUP BY secteur ORDER BY nb_offres DESC, secteur NULLS FIRST"""

OFFERS_BY_COMPANY_SQL = f"""
        SELECT nom_entreprise, COUNT(DISTINCT id_offre) AS nb_offres FROM ({OFFER_STAR})
        WHERE nom_entreprise IS NULL OR lower(nom_entreprise) <> 'datalake'
        GROUP BY nom_entreprise ORDER BY nb_offres DESC, nom_entreprise NULLS FIRST"""

OFFERS_BY_MONTH_POOLED_SQL = f"""
        SELECT mois, (['janvier','février','mars','avril','mai','juin','juillet','août','septembre',
                       'octobre','novembre','décembre'])[mois] AS nom_mois,
               COUNT(DISTINCT id_offre) AS nb_offres
        FROM ({OFFER_STAR}) WHERE date_offre IS NOT NULL GROUP BY mois ORDER BY mois"""

OFFERS_BY_PERIOD_SQL = f"""
        WITH star AS ({OFFER_STAR})
        SELECT 'annee' AS niveau, annee, NULL::INTEGER AS trimestre, NULL::INTEGER AS mois, NULL::DATE AS jour,
               COUNT(DISTINCT id_offre) AS nb_offres FROM star WHERE date_offre IS NOT NULL GROUP BY annee
        UNION ALL
        SELECT 'trimestre', annee, trimestre, NULL, NULL, COUNT(DISTINCT id_offre)
        FROM star WHERE date_offre IS NOT NULL GROUP BY annee, trimestre
        UNION ALL
        SELECT 'mois', annee, trimestre, mois, NULL, COUNT(DISTINCT id_offre)
        FROM star WHERE date_offre IS NOT NULL GROUP BY annee, trimestre, mois
        UNION ALL
        SELECT 'jour', annee, trimestre, mois, date_offre, COUNT(DISTINCT id_offre)
        FROM star WHERE date_offre IS NOT NULL GROUP BY annee, trimestre, mois, date_offre"""

OFFER_GROWTH_BY_YEAR_SQL = f"""
        {YEARLY}
        SELECT years.annee, cur.n AS nb_offres, prev.n AS nb_offres_prec,
               CASE WHEN prev.n IS NULL THEN NULL WHEN cur.n IS NULL THEN -1.0
                    ELSE (cur.n - prev.n) / prev.n END AS croissance
        FROM years LEFT JOIN y cur ON cur.annee = years.annee LEFT JOIN y prev ON prev.annee = years.annee - 1
        ORDER BY years.annee"""

OFFER_GROWTH_BY_SECTOR_YEAR_SQL = f"""
        {YEARLY},
        sy AS (SELECT secteur, annee, COUNT(DISTINCT id_offre) AS n FROM star
               WHERE date_offre IS NOT NULL GROUP BY secteur, annee),
        sectors AS (SELECT DISTINCT secteur FROM sy),
        grid AS (SELECT s.secteur, years.annee FROM sectors s, years)
        SELECT g.secteur, g.annee, cur.n AS nb_offres, prev.n AS nb_offres_prec,
               CASE WHEN prev.n IS NULL THEN NULL WHEN cur.n IS NULL THEN -1.0
                    ELSE (cur.n - prev.n) / prev.n END AS croissance
        FROM grid g
        LEFT JOIN sy cur ON cur.secteur IS NOT DISTINCT FROM g.secteur AND cur.annee = g.annee
        LEFT JOIN sy prev ON prev.secteur IS NOT DISTINCT FROM g.secteur AND prev.annee = g.annee - 1
        WHERE cur.n IS NOT NULL OR prev.n IS NOT NULL"""

OFFERS_KPI_BY_YEAR_SQL = f"""
        WITH star AS ({OFFER_STAR})
        SELECT 2021 AS annee,
               CAST(NULLIF(COUNT(DISTINCT CASE WHEN annee = 2021 THEN id_offre END), 0) AS BIGINT) AS nb_offres,
               CAST(NULLIF(COUNT(DISTINCT CASE WHEN annee = 2020 THEN id_offre END), 0) AS BIGINT) AS objectif
        FROM star"""

COMPANY_OFFER_DETAILS_SQL = f"""
        SELECT DISTINCT libelle_emploi, nom_entreprise, type_poste, ville, date_offre
        FROM ({OFFER_STAR}) WHERE nom_entreprise = 'Nexalia Conseil'
        ORDER BY libelle_emploi NULLS FIRST"""

COMPANY_COUNT_SQL = """
        SELECT CAST(NULLIF(COUNT(DISTINCT id_entreprise), 0) AS BIGINT) AS nb_entreprises FROM stg_companies"""

REVIEW_COUNT_BY_COMPANY_SQL = f"""
        SELECT nom_entreprise, COUNT(DISTINCT id_avis) AS nb_avis FROM ({REVIEW_STAR}) GROUP BY nom_entreprise"""

AVG_RATING_BY_SECTOR_SQL = f"""
        SELECT secteur, AVG(note) AS note_moyenne
        FROM (SELECT DISTINCT secteur, note FROM ({REVIEW_STAR}) WHERE note IS NOT NULL) GROUP BY secteur"""

AVG_RATING_OVER_SECTORS_SQL = f"""
        SELECT AVG(note_moyenne) AS note_secteurs FROM (
          SELECT secteur, AVG(note) AS note_moyenne
          FROM (SELECT DISTINCT secteur, note FROM ({REVIEW_STAR}) WHERE note IS NOT NULL)
          WHERE secteur IS NOT NULL GROUP BY secteur)"""

COMPANY_ATTRACTIVENESS_SQL = f"""
        WITH o AS (SELECT nom_entreprise, COUNT(DISTINCT id_offre) AS n FROM ({OFFER_STAR}) GROUP BY nom_entreprise),
             r AS (SELECT nom_entreprise, COUNT(DISTINCT id_avis) AS n FROM ({REVIEW_STAR}) GROUP BY nom_entreprise),
             names AS (SELECT nom_entreprise FROM o UNION SELECT nom_entreprise FROM r)
        SELECT names.nom_entreprise, o.n AS nb_offres, r.n AS nb_avis, o.n * r.n AS attractivite
        FROM names LEFT JOIN o ON o.nom_entreprise IS NOT DISTINCT FROM names.nom_entreprise
                   LEFT JOIN r ON r.nom_entreprise IS NOT DISTINCT FROM names.nom_entreprise"""

WEIGHTED_AVG_RATING_BY_COMPANY_SQL = """
        SELECT r.id_entreprise, COUNT(*) AS nb_avis_notes, AVG(n.note) AS note_ponderee
        FROM stg_reviews r JOIN stg_ratings n ON n.id_note = r.id_note
        WHERE r.id_entreprise IS NOT NULL GROUP BY r.id_entreprise"""

RATING_STARS_SQL = """
        SELECT id_note, note, CAST(round_even(note, 0) AS BIGINT) AS arrondi_note,
               repeat('⭐', GREATEST(CAST(round_even(note, 0) AS INTEGER), 1)) AS etoile
        FROM stg_ratings ORDER BY arrondi_note, id_note"""

COMPANY_RATING_COLUMNS_SQL = COMPANY_RATINGS

COMPANIES_BY_CATEGORY_SQL = f"""
        SELECT categorie, COUNT(DISTINCT id_entreprise) AS nb_entreprises FROM ({CLEAN_COMPANIES_SQL})
        WHERE categorie NOT IN ('Inconnu', 'Iconnu') GROUP BY categorie
        ORDER BY nb_entreprises DESC, categorie"""

REVIEWS_BY_STAR_RATING_SQL = """
    SELECT c.nom_entreprise, CAST(round_even(n.note, 0) AS BIGINT) AS arrondi_note,
           repeat('⭐', GREATEST(CAST(round_even(n.note, 0) AS INTEGER), 1)) AS etoile, COUNT(*) AS nb_avis
    FROM stg_reviews r JOIN stg_ratings n ON n.id_note = r.id_note
    LEFT JOIN stg_companies c ON c.id_entreprise = r.id_entreprise
    GROUP BY 1, 2, 3"""

SQL: dict[str, str] = {
    "offers_star_view": OFFERS_STAR_VIEW_SQL,
    "total_offers": TOTAL_OFFERS_SQL,
    "offers_by_city": OFFERS_BY_CITY_SQL,
    "offers_by_job_type": OFFERS_BY_JOB_TYPE_SQL,
    "offers_by_sector": OFFERS_BY_SECTOR_SQL,
    "offers_by_company": OFFERS_BY_COMPANY_SQL,
    "offers_by_month_pooled": OFFERS_BY_MONTH_POOLED_SQL,
    "offers_by_period": OFFERS_BY_PERIOD_SQL,
    "offer_growth_by_year": OFFER_GROWTH_BY_YEAR_SQL,
    "offer_growth_by_sector_year": OFFER_GROWTH_BY_SECTOR_YEAR_SQL,
    "offers_kpi_by_year": OFFERS_KPI_BY_YEAR_SQL,
    "company_offer_details": COMPANY_OFFER_DETAILS_SQL,
    "company_count": COMPANY_COUNT_SQL,
    "review_count_by_company": REVIEW_COUNT_BY_COMPANY_SQL,
    "avg_rating_by_sector": AVG_RATING_BY_SECTOR_SQL,
    "avg_rating_over_sectors": AVG_RATING_OVER_SECTORS_SQL,
    "company_attractiveness": COMPANY_ATTRACTIVENESS_SQL,
    "weighted_avg_rating_by_company": WEIGHTED_AVG_RATING_BY_COMPANY_SQL,
    "rating_stars": RATING_STARS_SQL,
    "company_rating_columns": COMPANY_RATING_COLUMNS_SQL,
    "companies_by_category": COMPANIES_BY_CATEGORY_SQL,
    "reviews_by_star_rating": REVIEWS_BY_STAR_RATING_SQL,
}
