import pytest
from pyspark.sql import functions as F

from fieldlens.operators import catalog as cat
from fieldlens.plans import catalog as plans
from fieldlens.sources.schemas import PUBLICATIONS
from tests.oracle import assert_same


def _pubs(spark, rows):
    return spark.createDataFrame(rows, PUBLICATIONS)


def test_lenient_numbers_and_dedupe(spark):
    pubs = _pubs(spark, [
        ("p1", "Bayesian  Models!", "A", None, "J", "2021.0", "12*"),
        ("p2", "bayesian models", "A", None, "J", "2019", "12.9"),
        ("p3", "A Conference abstract", "A", None, "Proc", "2020", "50"),
        ("p4", None, "A", None, "J", "2020", "99"),
        ("p5", "Pain relief", "A", None, None, "NA", "n/a"),
    ])
    out = {r.pubid: r for r in cat.curate(pubs, current_year=2026, k=10)["curated"].collect()}
    assert set(out) == {"p2", "p5"}
    assert (out["p2"].year, out["p2"].cites) == (2019, 12)
    assert (out["p5"].year, out["p5"].cites) == (2026, 0)
    # 'ai' inside 'pain' is a bare-substring hit.
    assert out["p5"].theme == "AI & Clinical Prediction"
    assert out["p2"].theme == "Statistical Methods"
    assert sorted(r.scaled for r in out.values()) == [0.56, 0.86]
    funnel = cat.funnel_counts(pubs, 2026, 1).first()
    assert tuple(funnel) == (5, 3, 2, 1)


def test_single_weight_scales_flat(spark):
    pubs = _pubs(spark, [("p1", "One", None, None, None, "2020", "3")])
    assert cat.curate(pubs)["curated"].first().scaled == 0.71


@pytest.mark.parametrize("name", ["catalog_themes", "catalog_curate", "catalog_theme_counts",
                                  "catalog_funnel_counts", "catalog_top_raw",
                                  "catalog_featured_by_theme", "record_labels"])
def test_against_sql(spark, sf001, name):
    query = getattr(plans, name)
    assert assert_same(query(spark, sf001), sf001, getattr(plans, name.upper() + "_SQL")) > 0


def test_odd_rows(spark, odd_dir):
    curated = plans.catalog_curate(spark, odd_dir)
    assert curated.filter(F.col("title").isNull()).count() == 0
    assert curated.select("pubid").distinct().count() == curated.count()
    featured = plans.catalog_featured_by_theme(spark, odd_dir)
    assert featured.filter("featured").count() == (1 if curated.count() else 0)


def test_record_labels(spark):
    long = "\u00e9" * 45
    pubs = spark.createDataFrame(
        [("p1", "Rural care", "2021.0"), ("p1", "Rural care", "2021.0"), ("p2", long, "n/a"),
         ("p3", None, "2020"), ("p4", "x" * 44, None)], "pubid string, title string, year string")
    got = {r.pubid: tuple(r)[1:] for r in cat.record_labels(pubs, "/view/{pubid}").collect()}
    assert got == {"p1": (2021, "Rural care (2021)", "Rural care", "/view/p1"),
                   "p2": (None, long, "\u00e9" * 41 + "...", "/view/p2"),
                   "p3": (2020, None, None, "/view/p3"), "p4": (None, "x" * 44, "x" * 44, "/view/p4")}


def test_written_catalog_reads_back(spark, sf001, tmp_path):
    plans.write_catalog(spark, sf001, str(tmp_path / "out"))
    written = spark.read.json(str(tmp_path / "out" / "catalog"))
    want = plans.catalog_curate(spark, sf001)
    assert sorted(written.select(want.columns).collect()) == sorted(
        want.withColumns({c: F.col(c).cast("long") for c in ("year", "cites", "rank")}).collect())
