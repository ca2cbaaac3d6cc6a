"""Co-authorship network jobs over the nested works dump and the flat
publication list.  Each job takes the folder holding the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import network as net
from fieldlens.session import cut_lineage
from fieldlens.sources import read_table
from fieldlens.sources.writers import write_json

# The default set of egos for building many networks at once.
DEFAULT_EGOS = tuple(f"https://id.example.org/A0000{i:08d}" for i in range(31))

NODE_COLUMNS = ["key", "name", "papers", "degree", "weighted_degree", "radius_score", "rank"]


def _works(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "works")


def _ego_net(spark, data_dir, ego, min_shared):
    return net.works_network(spark, _works(spark, data_dir), [ego], min_shared)


def works_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat, typed row per distinct work, with the ``included`` flag."""
    return net.flatten_works(net.distinct_works(_works(spark, data_dir)))


def ingest_works(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the flat works table and the mentions of included works as Parquet."""
    dw = net.distinct_works(_works(spark, data_dir))
    flat = net.flatten_works(dw)
    flat.write.mode("overwrite").parquet(f"{out_dir}/works")
    mentions = (net.explode_authorships(dw)
                .join(flat.filter("included").select("work_id"), "work_id", "left_semi"))
    mentions.write.mode("overwrite").parquet(f"{out_dir}/mentions")


def coauthor_links(spark: SparkSession, data_dir: str, ego: str = net.DEFAULT_EGO,
                   min_shared: int = 4) -> DataFrame:
    """Weighted links among the ego's frequent collaborators."""
    return _ego_net(spark, data_dir, ego, min_shared)["links"].select("source", "target", "weight")


def coauthor_nodes(spark: SparkSession, data_dir: str, ego: str = net.DEFAULT_EGO,
                   min_shared: int = 4) -> DataFrame:
    """Node table of the ego network."""
    return net.works_nodes(_ego_net(spark, data_dir, ego, min_shared)).select(NODE_COLUMNS)


def coauthor_node_profiles(spark: SparkSession, data_dir: str, ego: str = net.DEFAULT_EGO,
                           min_shared: int = 4) -> DataFrame:
    """Citations, active years, top eight works and area of each collaborator."""
    n = _ego_net(spark, data_dir, ego, min_shared)
    return net.member_profiles(n["membership"], n["flat"]).drop("ego")


def whole_graph_links(spark: SparkSession, data_dir: str, min_shared: int = 4) -> DataFrame:
    """Links over every included work, no ego removed."""
    n = net.works_network(spark, _works(spark, data_dir), None, min_shared, names=False)
    return n["links"].select("source", "target", "weight")


def whole_graph_nodes(spark: SparkSession, data_dir: str, min_shared: int = 4) -> DataFrame:
    """Every member of the whole co-authorship graph, with or without links: degrees,
    rank, citations, active years and research area."""
    n = net.works_network(spark, _works(spark, data_dir), None, min_shared)
    profiles = net.member_profiles(n["membership"], n["flat"])
    years = (F.when(F.col("first_year") == F.col("last_year"), F.col("first_year").cast("string"))
             .otherwise(F.concat("first_year", F.lit("-"), "last_year")))
    return net.works_nodes(n).join(profiles, ["ego", "key"]).select(
        "key", "name", "papers", "degree", "weighted_degree", "radius_score", "rank", "total_cites",
        "first_year", "last_year", F.coalesce(years, F.lit("n.d.")).alias("years"), "area")


def multi_ego_links(spark: SparkSession, data_dir: str, egos: Sequence[str] = DEFAULT_EGOS,
                    min_shared: int = 4) -> DataFrame:
    """The ego networks of many egos in one plan, tagged with the ego."""
    n = net.works_network(spark, _works(spark, data_dir), list(egos), min_shared)
    return n["links"].select("ego", "source", "target", "weight")


def author_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display spelling per person key over all works, with counts."""
    dw = net.distinct_works(_works(spark, data_dir))
    m = net.valid_mentions(net.explode_authorships(dw))
    names = net.canonical_names(m.withColumn("ego", F.lit("")), ["ego", "key"]).drop("ego")
    counts = m.groupBy("key").agg(F.count("*").alias("mentions"),
                                  F.countDistinct("work_id").alias("works"))
    return names.join(counts, "key").select("key", "name", "mentions", "works")


def collaboration_distance(spark: SparkSession, data_dir: str,
                           ego: str = net.DEFAULT_EGO) -> DataFrame:
    """Co-authorship steps from every person to the ego, and how many people lead nearer."""
    dw = net.distinct_works(_works(spark, data_dir))
    included = net.flatten_works(dw).where("included").select("work_id")
    mentions = net.valid_mentions(net.explode_authorships(dw))
    membership = cut_lineage(mentions.select("work_id", "key").distinct()
                             .join(included, "work_id", "left_semi"))
    steps = net.collaboration_steps(membership, ego)
    names = author_canonical_names(spark, data_dir).select("key", "name")
    return (membership.select("key").distinct().join(names, "key", "left").join(steps, "key", "left")
            .join(net.bridges(membership, steps), "key", "left")
            .select("key", "name", "steps", F.coalesce("bridges", F.lit(0)).alias("bridges")))


def network_run_counts(spark: SparkSession, data_dir: str, ego: str = net.DEFAULT_EGO,
                       min_shared: int = 4) -> DataFrame:
    """Funnel counts of one ego network build."""
    n = _ego_net(spark, data_dir, ego, min_shared)
    listing = (n["mentions"].filter(F.col("author_id") == ego).select("work_id").distinct()
               .join(n["flat"].select("work_id", "included"), "work_id"))
    works = listing.agg(F.count("*").alias("works"),
                        F.count_if(F.col("included")).alias("included_works"))
    return works.select(
        "works", "included_works",
        n["scope_mentions"].select(F.count("*")).scalar().alias("mentions"),
        n["members"].select(F.count("*")).scalar().alias("nodes"),
        n["links"].select(F.count("*")).scalar().alias("links"))


def write_network(spark: SparkSession, data_dir: str, out_dir: str,
                  ego: str = net.DEFAULT_EGO, min_shared: int = 4) -> None:
    """Write nodes, links and run counts of an ego network as JSON with explicit nulls."""
    n = _ego_net(spark, data_dir, ego, min_shared)
    nodes = net.works_nodes(n).join(net.member_profiles(n["membership"], n["flat"]),
                                    ["ego", "key"], "left")
    write_json(nodes.drop("ego"), f"{out_dir}/nodes")
    write_json(n["links"].drop("ego"), f"{out_dir}/links")
    write_json(network_run_counts(spark, data_dir, ego, min_shared), f"{out_dir}/run_counts")


def text_coauthor_links(spark: SparkSession, data_dir: str,
                        ego_keys: Sequence[str] = net.DEFAULT_TEXT_EGO_KEYS,
                        k: int = 20) -> DataFrame:
    """Links among the ego's ``k`` most frequent co-authors from author strings."""
    pubs = read_table(spark, data_dir, "publications")
    return net.text_network(pubs, ego_keys, k)["links"].select("source", "target", "weight")


def text_coauthor_nodes(spark: SparkSession, data_dir: str,
                        ego_keys: Sequence[str] = net.DEFAULT_TEXT_EGO_KEYS,
                        k: int = 20) -> DataFrame:
    """Node table of the text-based network."""
    pubs = read_table(spark, data_dir, "publications")
    return net.text_network(pubs, ego_keys, k)["nodes"].select(NODE_COLUMNS)


def visible_links(spark: SparkSession, data_dir: str, min_weight: int = 4,
                  active: str | None = None, ego: str = net.DEFAULT_EGO) -> DataFrame:
    """Links shown by default: strong ones plus those of the active node."""
    n = _ego_net(spark, data_dir, ego, 4)
    return (net.visible_links(n["links"], net.works_nodes(n), min_weight, active)
            .select("source", "target", "weight"))


def network_drawing(spark: SparkSession, data_dir: str, min_weight: int = 4,
                    active: str | None = None, ego: str = net.DEFAULT_EGO) -> DataFrame:
    """The visible links with their width, and name, size, tier and area of both people."""
    n = _ego_net(spark, data_dir, ego, 4)
    nodes = cut_lineage(net.works_nodes(n))
    shown = net.visible_links(n["links"], nodes, min_weight, active)
    return net.drawn_links(shown, n["links"], nodes, net.member_profiles(n["membership"], n["flat"])).drop("ego")


def ego_neighborhood(spark: SparkSession, data_dir: str, seeds: Sequence[str] | None = None,
                     ego: str = net.DEFAULT_EGO) -> DataFrame:
    """Seeds (default: the top three nodes) and their one-hop neighbours."""
    n = _ego_net(spark, data_dir, ego, 4)
    nodes = net.works_nodes(n)
    if seeds is None:
        seed_df = nodes.filter(F.col("rank") <= 3).select("ego", "key")
    else:
        seed_df = spark.createDataFrame([(ego, s) for s in seeds], "ego string, key string")
    return net.neighborhood(n["links"], nodes, seed_df).select("key", "seed", "linked_seeds")


def nearest_coauthors(spark: SparkSession, data_dir: str, k: int = 10,
                      ego: str = net.DEFAULT_EGO) -> DataFrame:
    """The ``k`` strongest co-authors of every node."""
    n = _ego_net(spark, data_dir, ego, 4)
    return net.nearest_neighbors(n["links"], net.works_nodes(n), k).drop("ego")


def node_tiers(spark: SparkSession, data_dir: str, ego: str = net.DEFAULT_EGO) -> DataFrame:
    """Layout tiers of the nodes by radius score."""
    return net.node_tiers(net.works_nodes(_ego_net(spark, data_dir, ego, 4))).drop("ego")


def node_display_scale(spark: SparkSession, data_dir: str,
                       ego: str = net.DEFAULT_EGO) -> DataFrame:
    """Size scale of each node from its paper count."""
    return net.node_scale(net.works_nodes(_ego_net(spark, data_dir, ego, 4))).drop("ego")


# ---------------------------------------------------------------- DuckDB oracles

_WS = r"[\s\p{Z}\x{85}]+"

# Distinct works, their flat columns and every valid mention with its key.
WORKS_MENTIONS_CTE = rf"""
w AS (SELECT DISTINCT ON (id) * FROM works ORDER BY id),
flat AS (
  SELECT regexp_extract(id, '([^/]*)$', 1) AS work_id,
         coalesce(display_name, '') AS title,
         publication_year AS year,
         coalesce(cited_by_count, 0.0) AS cites,
         coalesce(type, '') AS type,
         coalesce(primary_location.source.display_name, '') AS journal,
         CASE WHEN doi IS NOT NULL AND doi <> '' THEN doi ELSE id END AS url,
         coalesce(type, '') = 'article'
           AND NOT starts_with(lower(coalesce(display_name, '')), 'author response:') AS included
  FROM w),
raw AS (
  SELECT regexp_extract(id, '([^/]*)$', 1) AS work_id, a.author.id AS author_id,
         trim(regexp_replace(coalesce(a.author.display_name, a.raw_author_name),
                             '{_WS}', ' ', 'g')) AS name
  FROM (SELECT id, unnest(authorships) AS a FROM w)),
mk AS (
  SELECT work_id, author_id, name,
         CASE WHEN author_id IS NOT NULL AND author_id <> '' THEN author_id
              ELSE regexp_replace(lower(name), '[^a-z]', '', 'g') END AS key
  FROM raw)
"""


def _ego_cte(ego: str, min_shared: int) -> str:
    return WORKS_MENTIONS_CTE + f""",
scope AS (SELECT DISTINCT work_id FROM mk WHERE author_id = '{ego}'
          AND work_id IN (SELECT work_id FROM flat WHERE included)),
sm AS (SELECT work_id, key, name FROM mk
       WHERE work_id IN (SELECT work_id FROM scope) AND name <> '' AND key <> ''
         AND key <> '{ego}'),
members AS (SELECT key, count(DISTINCT work_id) AS papers FROM sm GROUP BY key
            HAVING count(DISTINCT work_id) >= {min_shared}),
mem AS (SELECT DISTINCT work_id, key FROM sm WHERE key IN (SELECT key FROM members)),
links AS (SELECT a.key AS source, b.key AS target, count(*) AS weight
          FROM mem a JOIN mem b ON a.work_id = b.work_id AND a.key < b.key GROUP BY 1, 2)
"""


COAUTHOR_LINKS_SQL = "WITH " + _ego_cte(net.DEFAULT_EGO, 4) + """
SELECT source, target, weight FROM links"""

def _ego_nodes_cte(ego: str, min_shared: int) -> str:
    return _ego_cte(ego, min_shared) + """,
sym AS (SELECT source AS key, target AS other, weight FROM links
        UNION ALL SELECT target, source, weight FROM links),
deg AS (SELECT key, count(*) AS degree, sum(weight) AS wd FROM sym GROUP BY key),
nc AS (SELECT key, name, count(*) AS n FROM sm WHERE key IN (SELECT key FROM members)
       GROUP BY key, name),
names AS (SELECT key, arg_min(name, (-n, -length(name), name)) AS name FROM nc GROUP BY key),
nodes0 AS (
  SELECT m.key, names.name, m.papers, coalesce(deg.degree, 0) AS degree,
         coalesce(deg.wd, 0) AS weighted_degree, m.papers + coalesce(deg.wd, 0) AS radius_score
  FROM members m LEFT JOIN names USING (key) LEFT JOIN deg USING (key)),
nodes AS (
  SELECT *, row_number() OVER (ORDER BY papers DESC, weighted_degree DESC, name, key) AS rank
  FROM nodes0)
"""


COAUTHOR_NODES_SQL = "WITH " + _ego_nodes_cte(net.DEFAULT_EGO, 4) + """
SELECT key, name, papers, degree, weighted_degree, radius_score, rank FROM nodes"""

# Strong links (weight >= 4) of the default ego network; no active node.
VISIBLE_LINKS_SQL = "WITH " + _ego_nodes_cte(net.DEFAULT_EGO, 4) + """
SELECT source, target, weight FROM links
WHERE weight >= 4 AND source IN (SELECT key FROM nodes) AND target IN (SELECT key FROM nodes)"""

# The top three nodes and every node linked to one of them.
EGO_NEIGHBORHOOD_SQL = "WITH " + _ego_nodes_cte(net.DEFAULT_EGO, 4) + """,
seeds AS (SELECT key FROM nodes WHERE rank <= 3),
touch AS (SELECT key, count(DISTINCT other) AS linked_seeds FROM sym
          WHERE other IN (SELECT key FROM seeds) AND key <> other GROUP BY key),
keys AS (SELECT key FROM seeds UNION SELECT key FROM touch)
SELECT keys.key, keys.key IN (SELECT key FROM seeds) AS seed,
       coalesce(touch.linked_seeds, 0) AS linked_seeds
FROM keys LEFT JOIN touch USING (key)"""

NEAREST_COAUTHORS_SQL = "WITH " + _ego_nodes_cte(net.DEFAULT_EGO, 4) + """,
ranked AS (
  SELECT sym.key, sym.other AS neighbor, nodes.name AS neighbor_name, sym.weight,
         row_number() OVER (PARTITION BY sym.key
                            ORDER BY sym.weight DESC, nodes.name, sym.other) AS rank
  FROM sym LEFT JOIN nodes ON nodes.key = sym.other)
SELECT key, neighbor, neighbor_name, weight, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10"""

NODE_TIERS_SQL = "WITH " + _ego_nodes_cte(net.DEFAULT_EGO, 4) + """,
pos AS (
  SELECT key, row_number() OVER (ORDER BY radius_score DESC, papers DESC,
                                 weighted_degree DESC, name, key) AS position,
         count(*) OVER () AS n
  FROM nodes)
SELECT key, CAST(position AS INTEGER) AS position,
       CAST(CASE WHEN n > 24 THEN (CASE WHEN position <= 6 THEN 1 WHEN position <= 16 THEN 2
                                        ELSE 3 END)
                 ELSE (CASE WHEN position <= 8 THEN 1 ELSE 2 END) END AS INTEGER) AS tier
FROM pos"""

NODE_DISPLAY_SCALE_SQL = "WITH " + _ego_nodes_cte(net.DEFAULT_EGO, 4) + """,
ext AS (SELECT min(papers) AS lo, max(papers) AS hi FROM nodes),
sc AS (SELECT key, (papers - lo) / greatest(1, hi - lo)::DOUBLE AS s FROM nodes, ext)
SELECT key, s, 12 + 38 * pow(s, 0.72) AS radius, 9.5 + 6.4 * pow(s, 0.72) AS label_size
FROM sc"""

_AREA_CASE = "CASE " + " ".join(
    "WHEN " + " OR ".join(f"contains(txt, '{kw}')" for kw in kws) + f" THEN '{area}'"
    for area, kws in net.AREA_RULES) + f" ELSE '{net.AREA_DEFAULT}' END"

COAUTHOR_NODE_PROFILES_SQL = "WITH " + _ego_cte(net.DEFAULT_EGO, 4) + f""",
mw AS (SELECT mem.key, flat.work_id, flat.title, flat.year, flat.cites, flat.journal, flat.url
       FROM mem JOIN flat USING (work_id)),
stats AS (SELECT key, sum(coalesce(cites, 0)) AS total_cites, min(year) AS first_year,
                 max(year) AS last_year FROM mw GROUP BY key),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY cites DESC NULLS LAST,
                                        year DESC NULLS LAST, title, work_id) AS r FROM mw),
top AS (SELECT key, list({{'work_id': work_id, 'title': title, 'year': year, 'cites': cites,
                          'journal': journal, 'url': url}} ORDER BY r) AS top_works,
               lower(string_agg(concat_ws(' ', title, journal), ' ' ORDER BY r)) AS txt
        FROM ranked WHERE r <= 8 GROUP BY key)
SELECT key, total_cites, first_year, last_year, top_works, {_AREA_CASE} AS area
FROM stats JOIN top USING (key)"""

_EGO_VALUES = ", ".join(f"('{e}')" for e in DEFAULT_EGOS)

# Every default ego's network: the single-ego plan repeated per ego.
MULTI_EGO_LINKS_SQL = "WITH " + WORKS_MENTIONS_CTE + f""",
egos AS (SELECT * FROM (VALUES {_EGO_VALUES}) t(ego)),
scope AS (SELECT DISTINCT egos.ego, mk.work_id FROM mk JOIN egos ON mk.author_id = egos.ego
          WHERE mk.work_id IN (SELECT work_id FROM flat WHERE included)),
sm AS (SELECT scope.ego, mk.work_id, mk.key FROM mk JOIN scope USING (work_id)
       WHERE mk.name <> '' AND mk.key <> '' AND mk.key <> scope.ego),
members AS (SELECT ego, key FROM sm GROUP BY ego, key HAVING count(DISTINCT work_id) >= 4),
mem AS (SELECT DISTINCT ego, work_id, key FROM sm SEMI JOIN members USING (ego, key))
SELECT a.ego, a.key AS source, b.key AS target, count(*) AS weight
FROM mem a JOIN mem b ON a.ego = b.ego AND a.work_id = b.work_id AND a.key < b.key
GROUP BY 1, 2, 3"""

WHOLE_GRAPH_LINKS_SQL = "WITH " + WORKS_MENTIONS_CTE + """,
sm AS (SELECT work_id, key FROM mk WHERE work_id IN (SELECT work_id FROM flat WHERE included)
       AND name <> '' AND key <> ''),
members AS (SELECT key FROM sm GROUP BY key HAVING count(DISTINCT work_id) >= 4),
mem AS (SELECT DISTINCT work_id, key FROM sm WHERE key IN (SELECT key FROM members))
SELECT a.key AS source, b.key AS target, count(*) AS weight
FROM mem a JOIN mem b ON a.work_id = b.work_id AND a.key < b.key GROUP BY 1, 2"""

AUTHOR_CANONICAL_NAMES_SQL = "WITH " + WORKS_MENTIONS_CTE + """,
v AS (SELECT * FROM mk WHERE name <> '' AND key <> ''),
nc AS (SELECT key, name, count(*) AS n FROM v GROUP BY key, name),
names AS (SELECT key, arg_min(name, (-n, -length(name), name)) AS name FROM nc GROUP BY key)
SELECT key, names.name, count(*) AS mentions, count(DISTINCT work_id) AS works
FROM v JOIN names USING (key) GROUP BY key, names.name"""

NETWORK_RUN_COUNTS_SQL = "WITH " + _ego_cte(net.DEFAULT_EGO, 4) + f""",
listing AS (SELECT DISTINCT work_id FROM mk WHERE author_id = '{net.DEFAULT_EGO}')
SELECT (SELECT count(*) FROM listing) AS works,
       (SELECT count(*) FROM listing JOIN flat USING (work_id) WHERE included) AS included_works,
       (SELECT count(*) FROM sm) AS mentions,
       (SELECT count(*) FROM members) AS nodes,
       (SELECT count(*) FROM links) AS links"""

WORKS_INGEST_SQL = "WITH " + WORKS_MENTIONS_CTE + """
SELECT work_id, title, year, cites, type, journal, url, included FROM flat"""

_TEXT_EGO_KEYS = ", ".join(f"'{k}'" for k in net.DEFAULT_TEXT_EGO_KEYS)

TEXT_NETWORK_CTE = f"""
p AS (SELECT DISTINCT ON (pubid) * FROM publications ORDER BY pubid),
fullp AS (SELECT pubid, list_filter(list_transform(string_split(coalesce(full_authors, ''), ','),
                 lambda x: trim(x)), lambda x: x <> '' AND x <> '...') AS fl,
                 list_filter(list_transform(string_split(coalesce(author, ''), ','),
                 lambda x: trim(x)), lambda x: x <> '' AND x <> '...') AS sl FROM p),
names AS (SELECT pubid, unnest(CASE WHEN len(fl) > 0 THEN fl ELSE sl END) AS name FROM fullp),
sm AS (SELECT pubid, name, regexp_replace(lower(name), '[^a-z]', '', 'g') AS key FROM names),
v AS (SELECT * FROM sm WHERE key <> '' AND key NOT IN ({_TEXT_EGO_KEYS})),
members AS (SELECT key, count(DISTINCT pubid) AS papers FROM v GROUP BY key
            ORDER BY papers DESC, key LIMIT 20),
mem AS (SELECT DISTINCT pubid, key FROM v WHERE key IN (SELECT key FROM members)),
links AS (SELECT a.key AS source, b.key AS target, count(*) AS weight
          FROM mem a JOIN mem b ON a.pubid = b.pubid AND a.key < b.key GROUP BY 1, 2)
"""

TEXT_COAUTHOR_LINKS_SQL = "WITH " + TEXT_NETWORK_CTE + "SELECT source, target, weight FROM links"

TEXT_COAUTHOR_NODES_SQL = "WITH " + TEXT_NETWORK_CTE + """,
sym AS (SELECT source AS key, target AS other, weight FROM links
        UNION ALL SELECT target, source, weight FROM links),
deg AS (SELECT key, count(*) AS degree, sum(weight) AS wd FROM sym GROUP BY key),
nc AS (SELECT key, name, count(*) AS n FROM v WHERE key IN (SELECT key FROM members)
       GROUP BY key, name),
nm AS (SELECT key, arg_min(name, (-n, -length(name), name)) AS name FROM nc GROUP BY key),
nodes AS (
  SELECT m.key, nm.name, m.papers, coalesce(deg.degree, 0) AS degree,
         coalesce(deg.wd, 0) AS weighted_degree, m.papers + coalesce(deg.wd, 0) AS radius_score
  FROM members m LEFT JOIN nm USING (key) LEFT JOIN deg USING (key))
SELECT key, name, papers, degree, weighted_degree, radius_score,
       row_number() OVER (ORDER BY papers DESC, weighted_degree DESC, name, key) AS rank
FROM nodes"""

NETWORK_DRAWING_SQL = f"""
WITH people AS (SELECT key, name, radius, tier, area
                FROM ({COAUTHOR_NODES_SQL}) JOIN (SELECT key, radius FROM ({NODE_DISPLAY_SCALE_SQL})) USING (key)
                JOIN (SELECT key, tier FROM ({NODE_TIERS_SQL})) USING (key)
                JOIN (SELECT key, area FROM ({COAUTHOR_NODE_PROFILES_SQL})) USING (key))
SELECT v.source, v.target, v.weight,
       0.65 + 3.2 * v.weight / (SELECT max(weight) FROM ({COAUTHOR_LINKS_SQL})) AS width,
       a.name AS source_name, b.name AS target_name, a.radius AS source_radius, b.radius AS target_radius,
       a.tier AS source_tier, b.tier AS target_tier, a.area AS source_area, b.area AS target_area
FROM ({VISIBLE_LINKS_SQL}) v JOIN people a ON a.key = v.source JOIN people b ON b.key = v.target"""
