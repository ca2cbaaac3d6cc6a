"""Publication catalogue jobs over the flat publication list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlens.operators import catalog as cat
from fieldlens.sources import read_table
from fieldlens.sources.writers import write_json


def _pubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "publications")


def catalog_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theme of every distinct publication record."""
    return cat.classify_theme(cat.distinct_records(_pubs(spark, data_dir))).select("pubid", "theme")


def catalog_curate(spark: SparkSession, data_dir: str, current_year: int = 2026,
                   k: int = 120) -> DataFrame:
    """The ``k`` most cited distinct papers, cleaned, weighted and themed."""
    return cat.curate(_pubs(spark, data_dir), current_year, k)["curated"]


def catalog_theme_counts(spark: SparkSession, data_dir: str, current_year: int = 2026,
                         k: int = 120) -> DataFrame:
    """Curated rows per theme."""
    return cat.theme_counts(catalog_curate(spark, data_dir, current_year, k))


def catalog_funnel_counts(spark: SparkSession, data_dir: str, current_year: int = 2026,
                          k: int = 120) -> DataFrame:
    """Rows at each stage of curation."""
    return cat.funnel_counts(_pubs(spark, data_dir), current_year, k)


def catalog_top_raw(spark: SparkSession, data_dir: str, k: int = 9) -> DataFrame:
    """The most cited raw records."""
    return cat.top_raw(_pubs(spark, data_dir), k)


def catalog_featured_by_theme(spark: SparkSession, data_dir: str, current_year: int = 2026,
                              k: int = 120) -> DataFrame:
    """Rank of each curated paper in its theme, and the featured paper."""
    return cat.featured_by_theme(catalog_curate(spark, data_dir, current_year, k))


def record_labels(spark: SparkSession, data_dir: str,
                  link: str = "https://profile.example.org/view/{pubid}") -> DataFrame:
    """Display label, shortened title and profile link of every publication record."""
    return cat.record_labels(_pubs(spark, data_dir), link)


def write_catalog(spark: SparkSession, data_dir: str, out_dir: str, current_year: int = 2026,
                  k: int = 120) -> None:
    """Write the curated catalogue with its theme and funnel counts beside it."""
    curated = catalog_curate(spark, data_dir, current_year, k).persist()
    write_json(curated, f"{out_dir}/catalog")
    write_json(cat.theme_counts(curated), f"{out_dir}/theme_counts")
    write_json(catalog_funnel_counts(spark, data_dir, current_year, k), f"{out_dir}/funnel_counts")
    curated.unpersist()


# ---------------------------------------------------------------- DuckDB oracles

RECORD_LABELS_SQL = """
WITH one AS (SELECT pubid, min({'t': coalesce(title, ''), 'title': title, 'year': year}) AS p
             FROM publications GROUP BY pubid),
r AS (SELECT pubid, p.title AS title,
             CASE WHEN regexp_matches(trim(p.year), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
                  THEN CAST(trunc(CAST(trim(p.year) AS DOUBLE)) AS INTEGER) END AS year FROM one)
SELECT pubid, year, title || coalesce(' (' || year || ')', '') AS label,
       CASE WHEN length(title) > 44 THEN substr(title, 1, 41) || '...' ELSE title END AS short_title,
       'https://profile.example.org/view/' || pubid AS link
FROM r"""

def _theme_case(text: str) -> str:
    parts = []
    for label, kws in cat.THEME_RULES:
        cond = " OR ".join(f"contains({text}, '{kw}')" for kw in kws)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE '{cat.THEME_DEFAULT}' END"


_TEXT = "lower(coalesce(title, '') || ' ' || coalesce(journal, ''))"
_ABSTRACT_RE = r"(?i)\b(" + "|".join(cat.ABSTRACT_TERMS) + r")\b"


def _lenient_int(c: str) -> str:
    d = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return (f"CASE WHEN isnan({d}) OR isinf({d}) OR abs({d}) >= 2147483648 THEN NULL "
            f"ELSE CAST(trunc({d}) AS INTEGER) END")


CATALOG_THEMES_SQL = f"""
WITH d AS (SELECT pubid, min((title, journal)) AS p FROM publications GROUP BY pubid)
SELECT pubid, {_theme_case("lower(coalesce(p[1], '') || ' ' || coalesce(p[2], ''))")} AS theme
FROM d"""

_CURATE_CTE = f"""
typed AS (SELECT pubid, title, journal, coalesce({_lenient_int('year')}, 2026) AS year,
                 coalesce({_lenient_int('cites')}, 0) AS cites FROM publications),
keyed AS (SELECT *, trim(regexp_replace(lower(title), '[^a-z0-9]+', ' ', 'g')) AS title_key
          FROM typed WHERE title IS NOT NULL),
dd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title_key
        ORDER BY cites DESC, year DESC, pubid, title, coalesce(journal, '')) AS rn FROM keyed)
       WHERE rn = 1),
kept AS (SELECT * FROM dd WHERE NOT regexp_matches(
          coalesce(title, '') || ' ' || coalesce(journal, ''), '{_ABSTRACT_RE}')),
w AS (SELECT *, ln(1 + cites) + greatest(0, year - 2015) / 13.0 AS weight FROM kept),
ext AS (SELECT min(weight) AS lo, max(weight) AS hi FROM w),
curated AS (
  SELECT pubid, title, journal, year, cites, {_theme_case(_TEXT)} AS theme, weight,
         CASE WHEN hi > lo THEN 0.56 + (weight - lo) / (hi - lo) * 0.3 ELSE 0.71 END AS scaled,
         CAST(row_number() OVER (ORDER BY cites DESC, year DESC, pubid) AS INTEGER) AS rank
  FROM w, ext ORDER BY cites DESC, year DESC, pubid LIMIT 120)
"""

CATALOG_CURATE_SQL = "WITH " + _CURATE_CTE + """
SELECT pubid, title, journal, year, cites, theme, weight, scaled, rank FROM curated"""

CATALOG_THEME_COUNTS_SQL = "WITH " + _CURATE_CTE + """,
c AS (SELECT theme, count(*) AS n FROM curated GROUP BY theme)
SELECT theme, n, theme || ' (' || n || ')' AS label,
       CAST(row_number() OVER (ORDER BY n DESC, theme) AS INTEGER) AS rank FROM c"""

CATALOG_FUNNEL_COUNTS_SQL = "WITH " + _CURATE_CTE + """
SELECT (SELECT count(*) FROM publications) AS raw,
       (SELECT count(DISTINCT title_key) FROM keyed) AS distinct_titles,
       (SELECT count(*) FROM kept) AS filtered,
       (SELECT count(*) FROM curated) AS shown"""

CATALOG_TOP_RAW_SQL = f"""
WITH t AS (SELECT pubid, title, {_lenient_int('cites')} AS cites, {_lenient_int('year')} AS year
           FROM publications)
SELECT pubid, title, cites, year,
       CAST(row_number() OVER (ORDER BY cites DESC NULLS LAST, year DESC NULLS LAST, pubid,
                                        title NULLS LAST) AS INTEGER) AS rank
FROM t ORDER BY rank LIMIT 9"""

CATALOG_FEATURED_BY_THEME_SQL = "WITH " + _CURATE_CTE + """
SELECT pubid, theme,
       CAST(row_number() OVER (PARTITION BY theme ORDER BY weight DESC, cites DESC, year DESC,
                                                        pubid) AS INTEGER) AS rank_in_theme,
       row_number() OVER (ORDER BY weight DESC, cites DESC, year DESC, pubid) = 1 AS featured
FROM curated"""
