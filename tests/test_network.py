import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fieldlens.operators import network as net
from fieldlens.plans import network as plans
from tests.oracle import assert_same

EGO = "E"


def _works(spark, author_lists):
    """Made-up works: each entry is one article listing the given author ids."""
    rows = []
    for i, authors in enumerate(author_lists):
        auths = [((a, f"Person {a}"), f"Person {a}") for a in authors]
        rows.append((f"https://id.example.org/W{i}", None, f"Title {i}", 2020, 1.0, "article",
                     (("Venue",),), auths))
    from fieldlens.sources.schemas import WORKS
    return spark.createDataFrame(rows, WORKS)


def test_worked_network(spark):
    works = _works(spark, [["E", "A", "B"], ["E", "A", "B", "C"], ["E", "A", "C"], ["E", "D"],
                           ["E", "D", "Z"]])
    n = net.works_network(spark, works, [EGO], min_shared=2)
    links = {(r.source, r.target): r.weight for r in n["links"].collect()}
    assert links == {("A", "B"): 2, ("A", "C"): 2, ("B", "C"): 1}
    nodes = {r.key: (r.papers, r.degree, r.weighted_degree, r.radius_score)
             for r in net.works_nodes(n).collect()}
    assert nodes == {"A": (3, 2, 4, 7), "B": (2, 2, 3, 5), "C": (2, 2, 3, 5), "D": (2, 0, 0, 2)}


def test_large_work_is_chunked_without_changing_weights(spark):
    big = [f"P{i:03d}" for i in range(40)]
    works = _works(spark, [["E"] + big, ["E"] + big[:10], ["E"] + big[5:15]])
    n = net.works_network(spark, works, [EGO], min_shared=1)
    membership = n["membership"]
    plain = net.link_weights(membership, chunk_rows=10_000)
    chunked = net.link_weights(membership, chunk_rows=7)
    assert sorted(plain.collect()) == sorted(chunked.collect())
    assert plain.count() == 40 * 39 // 2


def test_only_large_works_are_dealt_out_in_chunks(spark):
    lists = [[f"P{i:02d}" for i in range(first, last)] for first, last in ((0, 12), (5, 9), (6, 7), (3, 7))]
    rows = [("", f"W{i}", key) for i, people in enumerate(lists) for key in people] + [("", None, "P00"), ("", None, "P01")]
    links = net.link_weights(spark.createDataFrame(rows, "ego string, work_id string, key string"), chunk_rows=4)
    want = Counter(pair for people in lists for pair in combinations(people, 2))
    assert {(r.source, r.target): r.weight for r in links.collect()} == want
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if " Join " in line or "Join Inner" in line]
    assert sorted("chunk" in line for line in joins) == [False, True]


def test_weighted_degree_law(spark, sf001):
    nodes = plans.coauthor_nodes(spark, sf001)
    links = plans.coauthor_links(spark, sf001)
    wd = nodes.agg(F.sum("weighted_degree")).first()[0]
    w = links.agg(F.sum("weight")).first()[0]
    assert wd == 2 * w


@pytest.mark.parametrize("query,sql", [
    (plans.coauthor_links, plans.COAUTHOR_LINKS_SQL),
    (plans.coauthor_nodes, plans.COAUTHOR_NODES_SQL),
    (plans.whole_graph_links, plans.WHOLE_GRAPH_LINKS_SQL),
    (plans.author_canonical_names, plans.AUTHOR_CANONICAL_NAMES_SQL),
    (plans.network_run_counts, plans.NETWORK_RUN_COUNTS_SQL),
    (plans.works_ingest, plans.WORKS_INGEST_SQL),
    (plans.text_coauthor_links, plans.TEXT_COAUTHOR_LINKS_SQL),
    (plans.text_coauthor_nodes, plans.TEXT_COAUTHOR_NODES_SQL),
    (plans.visible_links, plans.VISIBLE_LINKS_SQL),
    (plans.ego_neighborhood, plans.EGO_NEIGHBORHOOD_SQL),
    (plans.nearest_coauthors, plans.NEAREST_COAUTHORS_SQL),
    (plans.node_tiers, plans.NODE_TIERS_SQL),
    (plans.node_display_scale, plans.NODE_DISPLAY_SCALE_SQL),
    (plans.network_drawing, plans.NETWORK_DRAWING_SQL),
    (plans.coauthor_node_profiles, plans.COAUTHOR_NODE_PROFILES_SQL),
    (plans.multi_ego_links, plans.MULTI_EGO_LINKS_SQL),
])
def test_against_sql(spark, sf001, query, sql):
    assert assert_same(query(spark, sf001), sf001, sql) > 0


def test_multi_ego_matches_single(spark, sf001):
    many = plans.multi_ego_links(spark, sf001, egos=[net.DEFAULT_EGO,
                                                     "https://id.example.org/A000000000003"])
    one = plans.coauthor_links(spark, sf001, ego="https://id.example.org/A000000000003")
    got = sorted(tuple(r)[1:] for r in many.filter(
        F.col("ego") == "https://id.example.org/A000000000003").collect())
    assert got == sorted(tuple(r) for r in one.collect())


def test_profiles_and_display(spark, sf001):
    prof = plans.coauthor_node_profiles(spark, sf001)
    nodes = plans.coauthor_nodes(spark, sf001)
    assert prof.count() == nodes.count()
    assert prof.filter(F.size("top_works") > 8).count() == 0
    scale = plans.node_display_scale(spark, sf001).collect()
    assert all(0.0 <= r.s <= 1.0 for r in scale)
    tiers = plans.node_tiers(spark, sf001).collect()
    assert sorted(r.position for r in tiers) == list(range(1, len(tiers) + 1))
    near = plans.nearest_coauthors(spark, sf001)
    assert near.filter(F.col("rank") > 10).count() == 0
    hood = plans.ego_neighborhood(spark, sf001)
    assert hood.filter("seed").count() == 3
    vis = plans.visible_links(spark, sf001)
    assert vis.filter(F.col("weight") < 4).count() == 0


def test_ego_work_selection_keeps_the_chosen_copy(spark):
    # Made-up works: W0 and W2 have two differing stored copies, only one of
    # which lists the ego; the selection must not change which copy is used.
    from fieldlens.sources.schemas import WORKS

    def work(i, authors, cites):
        auths = [((a, f"Person {a}"), f"Person {a}") for a in authors]
        return (f"https://id.example.org/W{i}", None, f"Title {i}", 2020, cites, "article",
                (("Venue",),), auths)

    rows = [work(0, ["E", "A", "B"], 1.0), work(0, ["A", "B", "C"], 2.0),
            work(1, ["E", "A", "B", "C"], 1.0), work(2, ["E", "A", "C"], 1.0),
            work(2, ["E", "B", "C"], 5.0), work(3, ["A", "B"], 1.0)]
    works = spark.createDataFrame(rows, WORKS)
    got = net.works_network(spark, works, [EGO], min_shared=1)

    dw = net.distinct_works(works)
    flat, mentions = net.flatten_works(dw), net.explode_authorships(dw)
    scope = net.ego_scope(flat, mentions, net.ego_frame(spark, [EGO]))
    sm = net.scope_mentions(scope, mentions)
    want = net.link_weights(net.restrict_to_members(sm, net.frequent_members(sm, 1)))
    assert sorted(got["links"].collect()) == sorted(want.collect())



def test_sorted_positions_equal_window_rank(spark):
    # Made-up node rows: two keys, one holding most rows, with ties on the
    # leading order columns and a null name.
    import random
    from pyspark.sql import Window

    from fieldlens.operators.ranking import sorted_positions
    rnd = random.Random(3)
    rows = [("big" if i % 7 else "small", f"k{i:04d}", rnd.choice(["Ann", "Bo", None]),
             rnd.randint(4, 6), rnd.randint(0, 3)) for i in range(700)]
    df = spark.createDataFrame(rows, "ego string, key string, name string, papers long, wd long")
    order = [F.desc("papers"), F.desc("wd"), F.asc("name"), F.asc("key")]
    want = {(r.ego, r.key): r.p for r in df.withColumn(
        "p", F.row_number().over(Window.partitionBy("ego").orderBy(*order))).collect()}
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    try:
        for coalesce in ("true", "false"):
            # Without coalescing the sort keeps all its partitions, so the
            # offsets of earlier partitions are exercised.
            spark.conf.set(key, coalesce)
            got = {(r.ego, r.key): r.position
                   for r in sorted_positions(df.repartition(5), ["ego"], order).collect()}
            assert got == want
    finally:
        spark.conf.set(key, before)


def test_whole_graph_nodes_ranked_like_windows(spark, sf001):
    from fieldlens.sources import read_table
    n = net.works_network(spark, read_table(spark, sf001, "works"), None, 4)
    nodes = net.works_nodes(n)
    names = net.canonical_names(
        n["scope_mentions"].join(n["members"].select("ego", "key"), ["ego", "key"], "left_semi"),
        ["ego", "key"])
    windowed = net.build_nodes(n["members"], names, n["links"], one_graph=False)
    assert sorted(nodes.collect()) == sorted(windowed.collect())
    assert nodes.count() > 0


def test_copies_of_works_carry_only_the_columns_in_use(spark):
    works = net.distinct_works(_works(spark, [["A", "B"]]))
    plan = works.select("id", "type")._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"max_by\((\w+)", plan) == ["type"]


def test_whole_graph_on_odd_works(spark):
    from fieldlens.sources.schemas import WORKS

    # Made-up works: one stored twice, one person named three ways and twice in one work,
    # authors without an id, a name or any entry, and a work without authors.
    ann, bo = (("A", "Ann Li"), "raw"), (("B", None), "Bo  Yu")
    lists = [[ann, bo], [ann, (("A", "A. Li"), None), bo], [(("A", "A. Li"), None), (("A", None), "Ann Li"), None],
             [ann, ((None, None), "Cy Oz"), (("", "Cy Öz"), "raw"), (("D", " "), "raw"), (None, None)], None]
    rows = [(f"https://id.example.org/W{i}", None, f"Title {i}", None, None, "article", None, authors)
            for i, authors in enumerate(lists)]
    works = spark.createDataFrame([*rows, rows[1]], WORKS)
    n = net.works_network(spark, works, None, min_shared=1)
    nodes = {r.key: (r.name, r.papers, r.degree, r.weighted_degree) for r in net.works_nodes(n).collect()}
    assert nodes == {"A": ("Ann Li", 4, 3, 4), "B": ("Bo Yu", 2, 1, 2), "cyoz": ("Cy Oz", 1, 2, 2),
                     "cyz": ("Cy Öz", 1, 2, 2)}
    links = net.works_network(spark, works, None, min_shared=1, names=False)["links"]
    assert sorted(links.collect()) == sorted(n["links"].collect())
    assert sum(r.weight for r in links.collect()) == 5


def test_whole_graph_nodes_agree_with_links(spark, sf001):
    nodes = {r.key: r for r in plans.whole_graph_nodes(spark, sf001).collect()}
    links = plans.whole_graph_links(spark, sf001).collect()
    degree, weight = {}, {}
    for link in links:
        for key in (link.source, link.target):
            degree[key] = degree.get(key, 0) + 1
            weight[key] = weight.get(key, 0) + link.weight
    assert degree.keys() <= nodes.keys()
    assert sorted(r["rank"] for r in nodes.values()) == list(range(1, len(nodes) + 1))
    for key, r in nodes.items():
        assert r.papers >= 4 and r.radius_score == r.papers + r.weighted_degree
        assert (r.degree, r.weighted_degree) == (degree.get(key, 0), weight.get(key, 0))
        assert r.years == ("n.d." if r.first_year is None else str(r.first_year)
                           if r.first_year == r.last_year else f"{r.first_year}-{r.last_year}")


def _distances(spark, works, ego):
    mentions = net.valid_mentions(net.explode_authorships(works))
    membership = mentions.select("work_id", "key").distinct()
    steps = net.collaboration_steps(membership, ego)
    near = {r.key: r.bridges for r in net.bridges(membership, steps, chunk_rows=3).collect()}
    return {r.key: (r.steps, near.get(r.key, 0)) for r in steps.collect()}


def test_collaboration_distance(spark):
    works = _works(spark, [["E", "A", "B"], ["A", "C"], ["B", "C"], ["D", "F"]])
    assert _distances(spark, works, "E") == {"E": (0, 0), "A": (1, 1), "B": (1, 1), "C": (2, 2)}
    assert _distances(spark, works, "nobody") == {}


def test_collaboration_distance_matches_a_plain_search(spark):
    rng = random.Random(5)
    lists = [rng.sample([f"P{i}" for i in range(40)], rng.choice([1, 2, 2, 3, 6])) for _ in range(35)]
    linked = {}
    for people in lists:
        for a in people:
            linked.setdefault(a, set()).update(set(people) - {a})
    ego = lists[0][0]
    steps, queue = {ego: 0}, [ego]
    for a in queue:
        for b in sorted(linked[a] - set(steps)):
            steps[b] = steps[a] + 1
            queue.append(b)
    want = {a: (n, sum(steps[b] == n - 1 for b in linked[a])) for a, n in steps.items()}
    assert max(steps.values()) > 2
    assert _distances(spark, _works(spark, lists), ego) == want


def test_written_network_reads_back(spark, sf001, tmp_path):
    plans.write_network(spark, sf001, str(tmp_path / "out"))
    links = spark.read.json(str(tmp_path / "out" / "links")).select("source", "target", "weight")
    assert sorted(links.collect()) == sorted(plans.coauthor_links(spark, sf001).collect())
    nodes = spark.read.json(str(tmp_path / "out" / "nodes")).select("key", "papers")
    assert sorted(nodes.collect()) == sorted(
        plans.coauthor_nodes(spark, sf001).select("key", "papers").collect())
