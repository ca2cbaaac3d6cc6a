"""Publication catalogue curation: lenient typing, deduplication by title,
dropping conference abstracts, research themes, relevance weights and ranks.

The catalogue is one row per publication record.  Deduplication is a
grouped aggregate on the title key (partial aggregation on the map side),
never a window over the whole table; the top-k steps are a sort with a
limit, which Spark runs as a per-partition top-k followed by a merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions import first_matching_rule, lenient_int, title_key, whole_word_pattern

# Research themes, tried in order; a keyword matches as a plain substring of
# the lower-cased title and journal (so 'ai' also matches 'pain').
THEME_RULES: list[tuple[str, list[str]]] = [
    ("Diarrhea & Infectious Disease", ["diarrhea", "diarrhoea", "etiology", "enteric",
                                       "pediatric", "children", "gems"]),
    ("Statistical Methods", ["n-mixture", "asymptotic", "statistical", "bayesian",
                             "spatially explicit", "prevalence"]),
    ("AI & Clinical Prediction", ["machine learning", "ai", "predict", "clinical decision",
                                  "telemedicine", "model"]),
    ("COVID & Public Health", ["covid", "sars", "pandemic", "outpatient", "testing"]),
    ("AMR & Stewardship", ["antibiotic", "resistance", "enterobacterales", "stewardship",
                           "urinary tract"]),
    ("Surgery & Ophthalmology", ["cataract", "phacoemulsification", "corneal", "ophthalm"]),
]
THEME_DEFAULT = "Other Applied Research"

# Words marking a conference abstract rather than a paper (whole words, any case).
ABSTRACT_TERMS = ["abstract", "conference", "proceedings", "symposium", "workshop",
                  "annual meeting", "poster"]

SCALE_LOW, SCALE_HIGH, SCALE_FLAT = 0.56, 0.86, 0.71


def theme_text(title: Column, journal: Column) -> Column:
    """Lower-cased title and journal joined by one space, nulls as ''."""
    return F.lower(F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(journal, F.lit(""))))


def classify_theme(df: DataFrame, rules=THEME_RULES, default: str = THEME_DEFAULT,
                   title: str = "title", journal: str = "journal") -> DataFrame:
    """Adds ``theme``: the first rule with a keyword in the title and journal."""
    return df.withColumn("theme", first_matching_rule(
        theme_text(F.col(title), F.col(journal)), rules, default))


def distinct_records(pubs: DataFrame) -> DataFrame:
    """One row per pubid; differing copies resolve to the smallest (title, journal)."""
    return (pubs.groupBy("pubid")
            .agg(F.min(F.struct("title", "journal")).alias("p"))
            .select("pubid", "p.title", "p.journal"))


def typed_records(pubs: DataFrame) -> DataFrame:
    """Records with ``year`` and ``cites`` read leniently; unreadable text is null."""
    return pubs.select("pubid", "title", "journal",
                       lenient_int(F.col("year")).alias("year"),
                       lenient_int(F.col("cites")).alias("cites"))


def impute(df: DataFrame, current_year: int) -> DataFrame:
    """Missing year becomes ``current_year``, missing cites 0."""
    return (df.withColumn("year", F.coalesce(F.col("year"), F.lit(current_year)))
            .withColumn("cites", F.coalesce(F.col("cites"), F.lit(0))))


def dedupe_titles(df: DataFrame) -> DataFrame:
    """One row per title key (null titles dropped): most cites, then latest, then pubid.

    Also returns ``copies``, the number of records sharing the key.
    """
    keyed = df.filter(F.col("title").isNotNull()).withColumn("title_key", title_key(F.col("title")))
    order = F.struct(-F.col("cites"), -F.col("year"), F.col("pubid"), F.col("title"),
                     F.coalesce(F.col("journal"), F.lit("")))
    return (keyed.groupBy("title_key")
            .agg(F.min_by(F.struct("pubid", "title", "journal", "year", "cites"), order).alias("r"),
                 F.count("*").alias("copies"))
            .select("title_key", "r.*", "copies"))


def is_abstract(title: Column, journal: Column, terms: Sequence[str] = ABSTRACT_TERMS) -> Column:
    """Title plus ' ' plus journal holds a conference term as a whole word."""
    text = F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(journal, F.lit("")))
    return text.rlike(whole_word_pattern(terms))


def relevance_weight(cites: Column, year: Column, since: int = 2015) -> Column:
    """ln(1 + cites) + max(0, year - since) / 13."""
    return F.log1p(cites.cast("double")) + F.greatest(F.lit(0), year - since).cast("double") / 13.0


def min_max_scaled(df: DataFrame, column: str, low: float = SCALE_LOW, high: float = SCALE_HIGH,
                   flat: float = SCALE_FLAT, name: str = "scaled") -> DataFrame:
    """``column`` mapped linearly onto [low, high]; ``flat`` when it has one value or none.

    The extremes are scalar subqueries: one global aggregate, its result
    used as a constant by every task.
    """
    lo = df.select(F.min(column)).scalar()
    hi = df.select(F.max(column)).scalar()
    span = hi - lo
    scaled = (F.when(span > 0, low + (F.col(column) - lo) / span * (high - low))
              .otherwise(F.lit(flat)))
    return df.withColumn(name, scaled)


def ranked_top(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    The limit runs first (a distributed top-k); only the ``k`` kept rows are
    then numbered in one small partition.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def curate_order() -> list[Column]:
    """Catalogue order: most cited, then latest, then pubid."""
    return [F.desc("cites"), F.desc("year"), F.asc("pubid")]


def curate(pubs: DataFrame, current_year: int = 2026, k: int = 120) -> dict[str, DataFrame]:
    """The curation steps; ``kept`` is every row that passes, ``curated`` its top ``k``."""
    deduped = dedupe_titles(impute(typed_records(pubs), current_year))
    flagged = deduped.withColumn("abstract", is_abstract(F.col("title"), F.col("journal")))
    kept = flagged.filter(~F.col("abstract")).drop("abstract")
    weighted = kept.withColumn("weight", relevance_weight(F.col("cites"), F.col("year")))
    scaled = min_max_scaled(weighted, "weight")
    top = ranked_top(scaled, curate_order(), k)
    curated = classify_theme(top).select("pubid", "title", "journal", "year", "cites", "theme",
                                         "weight", "scaled", "rank")
    return {"deduped": flagged, "kept": kept, "curated": curated}


def theme_counts(curated: DataFrame) -> DataFrame:
    """Rows per theme with a display label and a rank by count, then theme."""
    counts = curated.groupBy("theme").agg(F.count("*").alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc("theme"))
    return (counts.withColumn("label", F.format_string("%s (%d)", F.col("theme"), F.col("n")))
            .withColumn("rank", F.row_number().over(w)))


def funnel_counts(pubs: DataFrame, current_year: int = 2026, k: int = 120) -> DataFrame:
    """raw, distinct_titles, filtered and shown in one aggregate over the title groups."""
    typed = impute(typed_records(pubs), current_year)
    deduped = dedupe_titles(typed)
    flagged = deduped.withColumn("abstract", is_abstract(F.col("title"), F.col("journal")))
    null_titles = typed.filter(F.col("title").isNull()).agg(F.count("*").alias("n"))
    groups = flagged.agg(F.sum("copies").alias("titled"),
                         F.count("*").alias("distinct_titles"),
                         F.count_if(~F.col("abstract")).alias("filtered"))
    return (groups.join(null_titles, how="inner")
            .select((F.coalesce(F.col("titled"), F.lit(0)) + F.col("n")).cast("long").alias("raw"),
                    F.col("distinct_titles").cast("long"),
                    F.col("filtered").cast("long"),
                    F.least(F.col("filtered"), F.lit(k)).cast("long").alias("shown")))


def top_raw(pubs: DataFrame, k: int = 9) -> DataFrame:
    """The ``k`` most cited raw records, nulls last, with rank."""
    typed = typed_records(pubs)
    order = [F.desc_nulls_last("cites"), F.desc_nulls_last("year"), F.asc("pubid"),
             F.asc_nulls_last("title")]
    return ranked_top(typed, order, k).select("pubid", "title", "cites", "year", "rank")


def record_labels(pubs: DataFrame, link: str, longest: int = 44) -> DataFrame:
    """Label, short title and profile link of every distinct record.

    Titles of more than ``longest`` characters end in "..." in ``short_title``.  ``link``
    holds ``{pubid}`` where the record's id goes.  Differing copies resolve to one of them.
    """
    one = pubs.groupBy("pubid").agg(F.min(F.struct("title", "year")).alias("p")).select(
        "pubid", "p.title", lenient_int(F.col("p.year")).alias("year"))
    title, year = F.col("title"), F.col("year")
    cut = F.concat(F.substring(title, 1, longest - 3), F.lit("..."))
    return one.select(
        "pubid", "year",
        F.when(year.isNull(), title).otherwise(
            F.concat(title, F.lit(" ("), year.cast("string"), F.lit(")"))).alias("label"),
        F.when(F.length(title) > longest, cut).otherwise(title).alias("short_title"),
        F.replace(F.lit(link), F.lit("{pubid}"), F.col("pubid")).alias("link"))


def featured_by_theme(curated: DataFrame) -> DataFrame:
    """Rank within theme by weight, cites, year, pubid; the overall first is featured."""
    order = [F.desc("weight"), F.desc("cites"), F.desc("year"), F.asc("pubid")]
    return (curated
            .withColumn("rank_in_theme", F.row_number().over(
                Window.partitionBy("theme").orderBy(*order)))
            .withColumn("featured", F.row_number().over(Window.orderBy(*order)) == 1)
            .select("pubid", "theme", "rank_in_theme", "featured"))
