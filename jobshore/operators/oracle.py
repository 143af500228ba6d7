"""Reference SQL (DuckDB) for the cleaning queries, over the tables
registered as views under their names; tests compare each job with its
statement."""

# Unicode white space as Java's White_Space property defines it (RE2's \s is ASCII).
WS = r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _collapse(x: str) -> str:
    return _strip(f"regexp_replace({x}, '{WS}+', ' ', 'g')")


_SIZE_CASE = """CASE {x}
  WHEN 'De 1 à 50 employés' THEN 'TPE' WHEN 'De 51 à 200 employés' THEN 'PME'
  WHEN 'Entre 201 et 500 employés' THEN 'ETI' WHEN 'De 501 à 1 000 employés' THEN 'Moyenne entreprise'
  WHEN 'De 1 001 à 5 000 employés' THEN 'Grande entreprise'
  WHEN 'De 5 001 à 10 000 employés' THEN 'Très grande entreprise'
  WHEN 'Plus de 10 000 employés' THEN 'Multinationale' WHEN 'Inconnu' THEN 'Inconnu' ELSE 'Autre' END"""

CLEAN_COMPANIES_SQL = f"""
WITH c AS (
  SELECT id_entreprise, nom_entreprise,
         regexp_replace({_strip("coalesce(id_secteur, '')")}, '\\.0$', '') AS sk,
         {_strip("coalesce(taille, '')")} AS t,
         {_strip("coalesce(nom_entreprise, '')")} AS n,
         {_strip("coalesce(id_secteur, '')")} AS s0
  FROM stg_companies)
SELECT id_entreprise,
       CASE WHEN sk = '' THEN 42 ELSE TRY_CAST(sk AS BIGINT) END AS id_secteur,
       nom_entreprise,
       CASE WHEN t = '' THEN 'Inconnu' ELSE t END AS taille,
       {_SIZE_CASE.format(x=_collapse("CASE WHEN t = '' THEN 'Inconnu' ELSE t END"))} AS categorie
FROM c WHERE NOT (n = '' AND t = '' AND s0 = '')
"""

SIZE_NUMBERS_SQL = """
SELECT id_entreprise, taille,
       list_transform(regexp_extract_all(coalesce(taille, ''), '[0-9]{1,3}(?:[ \\x{00A0}][0-9]{3})*'),
                      lambda x: CAST(regexp_replace(x, '[ \\x{00A0}]', '', 'g') AS BIGINT)) AS nombres
FROM stg_companies
"""

SIZE_CATEGORY_BY_RULE_SQL = f"""
WITH m AS (SELECT id_entreprise, taille, lower(coalesce(taille, '')) AS t, nombres FROM ({SIZE_NUMBERS_SQL}))
SELECT id_entreprise, taille, CASE
  WHEN {_strip("t")} IN ('', 'inconnu') THEN 'Inconnu'
  WHEN t LIKE '%plus de%' THEN 'Grande entreprise'
  WHEN len(nombres) = 0 AND (t LIKE '%petite%' OR t LIKE '%pm%' OR t LIKE '%tpe%') THEN 'PME'
  WHEN len(nombres) = 0 THEN 'Autre'
  WHEN list_max(nombres) >= 1000 THEN 'Grande entreprise'
  WHEN list_max(nombres) >= 1 THEN 'PME'
  ELSE 'Autre' END AS categorie
FROM m
"""

LOAD_TYPED_REVIEWS_SQL = f"""
        SELECT id_avis, id_note,
               CASE WHEN regexp_matches({_strip("date_publication")}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
                    THEN CAST(try_strptime({_strip("date_publication")}, '%d/%m/%Y') AS DATE) END AS date_publication,
               contenu_avis, inconvenient, avantage, id_entreprise
        FROM stg_reviews"""

DROP_BLANK_REVIEWS_SQL = """
        SELECT * FROM stg_reviews
        WHERE contenu_avis IS NOT NULL AND regexp_matches(contenu_avis, '[^\\s\\x{00A0}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{1680}\\x{0085}]')"""


def _offer_text(x: str) -> str:
    t = _strip(f"coalesce({x}, '')")
    t = f"""regexp_replace(regexp_replace({t}, '^"(.*)"$', '\\1', 's'), '^"$', '')"""
    t = f"replace(replace({t}, '\\n', ' '), chr(10), ' ')"
    t = f"regexp_replace({t}, '^(?:[-•]|{WS})+', '')"
    t = f"replace({t}, ',', ' ')"
    return f"NULLIF({_collapse(t)}, '')"


def _review_pass(t: str) -> str:
    t = f"""replace(coalesce({t}, ''), '"', '')"""
    t = f"replace(replace(replace(replace({t}, '\\n', ' '), '\\t', ' '), chr(10), ' '), chr(9), ' ')"
    t = f"regexp_replace({t}, '^{WS}*[-–—]+{WS}*', '')"
    t = f"replace({t}, ',', ' ')"
    return _collapse(t)


_ISO = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}"
        "(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?$")
_POSTED = (f"CASE WHEN regexp_matches({_strip('date_posted')}, '{_ISO}') "
           f"THEN CAST(try_strptime(substr({_strip('date_posted')}, 1, 10), '%Y-%m-%d') AS DATE) END")

CLEAN_OFFERS_SQL = f"""
        SELECT id_offre, id_entreprise, id_ville, id_type_poste, {_offer_text('libelle_emploi')} AS libelle_emploi,
               {_offer_text('contenu')} AS contenu, strftime({_POSTED}, '%d/%m/%Y') AS date_posted,
               {_POSTED} AS posted_on
        FROM stg_offers"""

CLEAN_REVIEW_TEXT_SQL = f"""
        SELECT id_avis, NULLIF({_review_pass(_review_pass('contenu_avis'))}, '') AS contenu_avis,
               NULLIF({_review_pass(_review_pass('avantage'))}, '') AS avantage,
               NULLIF({_review_pass(_review_pass('inconvenient'))}, '') AS inconvenient
        FROM stg_reviews"""

SQL: dict[str, str] = {
    "clean_companies": CLEAN_COMPANIES_SQL,
    "size_numbers": SIZE_NUMBERS_SQL,
    "size_category_by_rule": SIZE_CATEGORY_BY_RULE_SQL,
    "load_typed_reviews": LOAD_TYPED_REVIEWS_SQL,
    "drop_blank_reviews": DROP_BLANK_REVIEWS_SQL,
    "clean_offers": CLEAN_OFFERS_SQL,
    "clean_review_text": CLEAN_REVIEW_TEXT_SQL,
}
