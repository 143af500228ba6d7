"""Reference SQL (DuckDB) for the page queries, over the tables registered as
views under their names; tests compare each job with its statement."""

CLASSIFY_PAGES_SQL = """
        SELECT path, CASE
          WHEN regexp_full_match(regexp_extract(path, '[^/]*$'), '.*INFO-SOC-GLASSDOOR.*\\.html') THEN 'GLASSDOOR_SOC'
          WHEN regexp_full_match(regexp_extract(path, '[^/]*$'), '.*AVIS-SOC-GLASSDOOR.*\\.html') THEN 'GLASSDOOR_AVIS'
          WHEN regexp_full_match(regexp_extract(path, '[^/]*$'), '.*INFO-EMP-LINKEDIN.*\\.html') THEN 'LINKEDIN_EMP'
        END AS kind FROM web_pages"""

MANIFEST_PAGES_SQL = """
        SELECT path, html FROM web_pages
        WHERE regexp_extract(path, '[^/]*$') IN (
          SELECT regexp_extract(valeur, '[^/]*$') FROM landing_log WHERE colonne = 'fichier_cible')"""

SCAN_PAGES_BY_GLOB_SQL = """
        SELECT path, html FROM web_pages
        WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '.*INFO-EMP.*\\.html')"""


SQL: dict[str, str] = {
    "classify_pages": CLASSIFY_PAGES_SQL,
    "manifest_pages": MANIFEST_PAGES_SQL,
    "scan_pages_by_glob": SCAN_PAGES_BY_GLOB_SQL,
}
