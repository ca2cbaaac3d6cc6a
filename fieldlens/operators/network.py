"""Co-occurrence networks: people who share works, how often and on what.

A network is two DataFrames.  ``links`` holds one row per unordered pair of
members with ``source < target`` (binary order) and ``weight``, the number of
distinct works they share.  ``nodes`` holds one row per member.  Every table
carries an ``ego`` column, so one plan builds the networks of many egos at
once; the whole-corpus network uses the empty string as its ego.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.functions import first_matching_rule, person_key, squish, strip_url_prefix
from fieldlens.operators.ranking import sorted_positions
from fieldlens.session import cut_lineage

# Default ego of the works-based network.
DEFAULT_EGO = "https://id.example.org/A000000000000"
# Default ego name keys of the text-based network.
DEFAULT_TEXT_EGO_KEYS = ("kbridan", "kjbridan", "kabridan", "kapeloskbridan")

# Research-area rules for collaborators, tried in order on lower-cased text;
# keywords match as plain substrings.
AREA_RULES: list[tuple[str, list[str]]] = [
    ("Ophthalmology", ["glaucoma", "ophthalmol", "cataract", "corneal", "intraocular",
                       "visual field"]),
    ("Reproductive Health", ["contracep", "mifepristone", "miscarriage"]),
    ("VA & Health Services", ["veteran", "caregiver", "geriatrics", "women & aging",
                              "antibiotic resistance", "urinary tract"]),
    ("Global Health & Infectious Disease", ["diarrh", "vibrio", "bangladesh", "mali",
                                            "global health", "travel medicine",
                                            "rickettsioses", "village doctors",
                                            "serosurveillance"]),
    ("Public Health & Surveillance", ["covid", "public health", "surveillance"]),
]
AREA_DEFAULT = "Other Collaborations"

# Works with more retained members than this are split into chunks before
# pairing, so that one very large work is paired by many tasks.
PAIR_CHUNK_ROWS = 1024


# ---------------------------------------------------------------- works input

def distinct_works(works: DataFrame) -> DataFrame:
    """One copy per work id; among differing copies a fixed one (by row hash).

    Every column is picked by the same hash but on its own, so a column that no later
    step reads is never shuffled.  Raw author names stay only where they stand in for a
    missing display name.
    """
    pick = F.xxhash64(*works.columns)
    authorships = F.transform("authorships", lambda a: F.struct(
        a["author"].alias("author"),
        F.when(a["author"]["display_name"].isNull(), a["raw_author_name"]).alias("raw_author_name")))
    columns = {c: F.col(c) for c in works.columns if c != "id"} | {"authorships": authorships}
    return works.groupBy("id").agg(*[F.max_by(v, pick).alias(c) for c, v in columns.items()])


def flatten_works(works: DataFrame) -> DataFrame:
    """Flat typed row per work, with ``included`` marking articles that enter networks."""
    title = F.coalesce(F.col("display_name"), F.lit(""))
    doi = F.col("doi")
    return works.select(
        strip_url_prefix(F.col("id")).alias("work_id"),
        title.alias("title"),
        F.col("publication_year").cast("int").alias("year"),
        F.coalesce(F.col("cited_by_count"), F.lit(0.0)).alias("cites"),
        F.coalesce(F.col("type"), F.lit("")).alias("type"),
        F.coalesce(F.col("primary_location.source.display_name"), F.lit("")).alias("journal"),
        F.when(doi.isNotNull() & (doi != ""), doi).otherwise(F.col("id")).alias("url"),
        ((F.coalesce(F.col("type"), F.lit("")) == "article")
         & ~F.lower(title).startswith("author response:")).alias("included"),
    )


def explode_authorships(works: DataFrame) -> DataFrame:
    """One row per authorship: work, position, raw author id, resolved name and key.

    The name is the display name when present (an empty one stays empty),
    else the raw name, with white space squished.  The key is the author id
    when non-empty, else the name reduced to a-z.
    """
    a = F.col("a")
    name = squish(F.coalesce(a["author"]["display_name"], a["raw_author_name"]))
    author_id = a["author"]["id"]
    return (works.select(strip_url_prefix(F.col("id")).alias("work_id"),
                         F.posexplode("authorships").alias("pos", "a"))
            .select("work_id", "pos",
                    author_id.alias("author_id"),
                    name.alias("name"))
            .withColumn("key", F.when(F.col("author_id").isNotNull() & (F.col("author_id") != ""),
                                      F.col("author_id")).otherwise(person_key(F.col("name")))))


def valid_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions with a non-empty name and key."""
    return mentions.filter((F.col("name") != "") & (F.col("key") != ""))


# ---------------------------------------------------------------- scope

def ego_frame(spark: SparkSession, egos: Sequence[str]) -> DataFrame:
    """The caller's list of egos as a frame; its size is the length of that list."""
    return spark.createDataFrame([(e,) for e in egos], "ego string")


def works_listing(works: DataFrame, egos: DataFrame) -> DataFrame:
    """All stored copies of every work that lists one of ``egos`` in any copy.

    Run before copies are reduced to one per work: the corpus is scanned
    once for ids and author ids only, then once more with a broadcast semi
    join, so only the egos' works reach the shuffle that picks one copy per
    work.  Keeping every copy of a candidate work leaves that choice, and so
    the result, the same as over the whole table.
    """
    ids = (works.select("id", F.explode("authorships.author.id").alias("author_id"))
           .join(F.broadcast(egos), F.col("author_id") == F.col("ego"), "left_semi")
           .select("id").distinct())
    return works.join(ids, "id", "left_semi")


def ego_scope(flat: DataFrame, mentions: DataFrame, egos: DataFrame | None) -> DataFrame:
    """(ego, work_id) for every included work listing the ego as an author id.

    With ``egos`` None the scope is every included work under the ego ''.
    """
    included = flat.filter("included").select("work_id")
    if egos is None:
        return included.select(F.lit("").alias("ego"), "work_id")
    listing = (mentions.select("work_id", "author_id")
               .join(F.broadcast(egos), F.col("author_id") == F.col("ego"))
               .select("ego", "work_id").distinct())
    return listing.join(included, "work_id", "left_semi")


def scope_mentions(scope: DataFrame, mentions: DataFrame) -> DataFrame:
    """Valid mentions of scope works, the ego's own mentions dropped."""
    return (valid_mentions(mentions).join(scope, "work_id")
            .filter(F.col("key") != F.col("ego"))
            .select("ego", "work_id", "pos", "key", "name"))


def frequent_members(mentions: DataFrame, min_shared: int = 4) -> DataFrame:
    """(ego, key, papers) for people with at least ``min_shared`` distinct scope works."""
    return (mentions.select("ego", "key", "work_id").distinct()
            .groupBy("ego", "key").agg(F.count("*").alias("papers"))
            .filter(F.col("papers") >= min_shared))


def top_members(mentions: DataFrame, k: int = 20) -> DataFrame:
    """(ego, key, papers) for the ``k`` people with most distinct works, ties by key.

    A distributed top-k (per-partition top k, then a merge): the mentions of
    a single ego never meet in one task.
    """
    per = (mentions.select("ego", "key", "work_id").distinct()
           .groupBy("ego", "key").agg(F.count("*").alias("papers")))
    return per.orderBy(F.desc("papers"), F.asc("key")).limit(k)


def restrict_to_members(mentions: DataFrame, members: DataFrame, names: bool = False) -> DataFrame:
    """Distinct (ego, work_id, key) of members; with ``names`` also every name the work gives them."""
    per_work = mentions.select("ego", "work_id", "key").distinct()
    if names:
        per_work = mentions.groupBy("ego", "work_id", "key").agg(F.collect_list("name").alias("names"))
    return per_work.join(members.select("ego", "key"), ["ego", "key"], "left_semi")


# ---------------------------------------------------------------- pairs and links

def _chunked(membership: DataFrame, chunk_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of the pairing self-join, large works split into chunks.

    A work with n members gets ceil(n / chunk_rows) chunks.  The left side puts
    each member in one chunk by hash; the right side repeats each member in
    every chunk, so each pair still meets exactly once.
    """
    size = F.count("*").over(Window.partitionBy("ego", "work_id"))
    tagged = membership.withColumn("chunks", F.ceil(size / F.lit(chunk_rows)).cast("int"))
    left = tagged.withColumn("chunk", F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int"))
    right = tagged.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return left.drop("chunks"), right.drop("chunks")


def _pairs(left: DataFrame, right: DataFrame, meet: list[str]) -> DataFrame:
    """(ego, source, target) for every pair of people whose ``meet`` columns agree."""
    a = left.select(*meet, F.col("key").alias("source"))
    b = right.select(*meet, F.col("key").alias("target"))
    return a.join(b, meet).filter(F.col("source") < F.col("target")).select("ego", "source", "target")


def link_weights(membership: DataFrame, chunk_rows: int = PAIR_CHUNK_ROWS) -> DataFrame:
    """(ego, source, target, weight): distinct shared works per unordered member pair.

    Works of usual size are paired where their members were counted; only the large
    ones are dealt out again in chunks.
    """
    size = F.count("*").over(Window.partitionBy("ego", "work_id"))
    sized = membership.select("ego", "work_id", "key", size.alias("n"))
    usual, large = sized.filter(F.col("n") <= chunk_rows), sized.filter(F.col("n") > chunk_rows)
    left, right = _chunked(large, chunk_rows)
    pairs = _pairs(usual, usual, ["ego", "work_id"]).union(_pairs(left, right, ["ego", "work_id", "chunk"]))
    return pairs.groupBy("ego", "source", "target").agg(F.count("*").alias("weight"))


def symmetrize(links: DataFrame) -> DataFrame:
    """Both directions of every link: (ego, key, other, weight)."""
    return links.select(
        "ego",
        F.inline(F.array(
            F.struct(F.col("source").alias("key"), F.col("target").alias("other"),
                     F.col("weight").alias("weight")),
            F.struct(F.col("target").alias("key"), F.col("source").alias("other"),
                     F.col("weight").alias("weight")))))


def degrees(links: DataFrame) -> DataFrame:
    """(ego, key, degree, weighted_degree) over the links."""
    return (symmetrize(links).groupBy("ego", "key")
            .agg(F.count("*").alias("degree"), F.sum("weight").alias("weighted_degree")))


def canonical_names(mentions: DataFrame, keys: list[str]) -> DataFrame:
    """Most frequent spelling per key (every mention counts); longer, then smaller wins a tie."""
    counted = mentions.groupBy(*keys, "name").agg(F.count("*").alias("n"))
    rank = F.struct(-F.col("n"), -F.length("name"), F.col("name"))
    return counted.groupBy(*keys).agg(F.min_by("name", rank).alias("name"))


def build_nodes(members: DataFrame, names: DataFrame, links: DataFrame,
                one_graph: bool = False) -> DataFrame:
    """Members with name, papers, degree, weighted degree, radius score and rank.

    ``one_graph`` marks a single network over the whole corpus: its rank then
    comes from one distributed sort instead of a window over its only key.
    """
    deg = degrees(links)
    nodes = (members.join(names, ["ego", "key"], "left")
             .join(deg, ["ego", "key"], "left")
             .withColumn("degree", F.coalesce(F.col("degree"), F.lit(0)).cast("long"))
             .withColumn("weighted_degree",
                         F.coalesce(F.col("weighted_degree"), F.lit(0)).cast("long"))
             .withColumn("papers", F.col("papers").cast("long"))
             .withColumn("radius_score", F.col("papers") + F.col("weighted_degree")))
    order = [F.desc("papers"), F.desc("weighted_degree"), F.asc("name"), F.asc("key")]
    if one_graph:
        ranked = sorted_positions(nodes, ["ego"], order, "rank")
    else:
        ranked = nodes.withColumn("rank", F.row_number().over(
            Window.partitionBy("ego").orderBy(*order)))
    return ranked.select("ego", "key", "name", "papers", "degree", "weighted_degree",
                         "radius_score", "rank")


# ---------------------------------------------------------------- distances

def collaboration_steps(membership: DataFrame, ego: str) -> DataFrame:
    """(key, steps) for everyone whom a chain of shared works links to ``ego``.

    A breadth-first search that alternates between people and their works, so no pairs
    are formed; it takes one turn for each step of the longest distance.
    """
    newest = cut_lineage(membership.where(F.col("key") == ego).select(
        "key", F.lit(0).alias("steps")).distinct())
    reached, steps = newest, 0
    while not newest.isEmpty():
        steps += 1
        works = membership.join(newest, "key", "left_semi").select("work_id").distinct()
        people = membership.join(works, "work_id", "left_semi").select("key").distinct()
        newest = cut_lineage(people.join(reached, "key", "left_anti").withColumn("steps", F.lit(steps)))
        reached = reached.union(newest)
    return reached


def bridges(membership: DataFrame, steps: DataFrame,
            chunk_rows: int = PAIR_CHUNK_ROWS) -> DataFrame:
    """(key, bridges): distinct people that share a work with the key and are one step nearer."""
    placed = membership.join(steps, "key").withColumn("ego", F.lit(""))
    far, near = _chunked(placed, chunk_rows)
    near = near.select("work_id", "chunk", F.col("key").alias("other"), (F.col("steps") + 1).alias("steps"))
    return (far.join(near, ["work_id", "chunk", "steps"]).select("key", "other").distinct()
            .groupBy("key").agg(F.count("*").alias("bridges")))


# ---------------------------------------------------------------- node profiles

def member_profiles(membership: DataFrame, flat: DataFrame, k: int = 8,
                    rules=AREA_RULES, default: str = AREA_DEFAULT) -> DataFrame:
    """Citations, active years, top ``k`` works and research area per member."""
    works = flat.select("work_id", "title", "year", "cites", "journal", "url")
    mw = membership.join(works, "work_id")
    stats = mw.groupBy("ego", "key").agg(
        F.sum(F.coalesce(F.col("cites"), F.lit(0.0))).alias("total_cites"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    w = Window.partitionBy("ego", "key").orderBy(
        F.desc_nulls_last("cites"), F.desc_nulls_last("year"), F.asc("title"), F.asc("work_id"))
    top = (mw.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
           .groupBy("ego", "key")
           .agg(F.array_sort(F.collect_list(F.struct(
               F.col("_r"),
               F.struct("work_id", "title", "year", "cites", "journal", "url").alias("w"))))
               .alias("_top"))
           .select("ego", "key", F.transform("_top", lambda x: x["w"]).alias("top_works")))
    text = F.lower(F.array_join(
        F.transform("top_works", lambda x: F.concat_ws(" ", x["title"], x["journal"])), " "))
    return (stats.join(top, ["ego", "key"])
            .withColumn("area", first_matching_rule(text, rules, default))
            .select("ego", "key", "total_cites", "first_year", "last_year", "top_works", "area"))


# ---------------------------------------------------------------- pipelines

def works_network(spark: SparkSession, works: DataFrame, egos: Sequence[str] | None,
                  min_shared: int = 4, names: bool = True) -> dict[str, DataFrame]:
    """Every intermediate of the works-based network, for one or many egos.

    ``egos`` None builds the whole-corpus network with no ego removed.  Links alone need
    no names; without ``names`` the whole-corpus network doesn't carry them along.
    """
    ego_df = None if egos is None else ego_frame(spark, list(egos))
    if ego_df is not None:
        works = works_listing(works, ego_df)
    dw = distinct_works(works)
    flat = flatten_works(dw)
    mentions = explode_authorships(dw)
    scope = ego_scope(flat, mentions, ego_df)
    sm = scope_mentions(scope, mentions)
    if ego_df is not None:
        # An ego network is small and every later step (members, links,
        # names, views) reads its mentions and links: write them once to the
        # shared checkpoint folder and cut the lineage there.
        sm = cut_lineage(sm)
    members = frequent_members(sm, min_shared)
    if ego_df is None:
        # The whole corpus: pairs, names and paper counts all come from the
        # members' mentions; write these once instead of re-running the scan
        # and the shuffles behind them.
        membership = cut_lineage(restrict_to_members(sm, members, names))
        members = membership.groupBy("ego", "key").agg(F.count("*").alias("papers"))
    else:
        membership = restrict_to_members(sm, members)
    links = link_weights(membership)
    if ego_df is not None:
        links = cut_lineage(links)
    return {"flat": flat, "mentions": mentions, "scope": scope, "scope_mentions": sm,
            "members": members, "membership": membership, "links": links,
            "whole": ego_df is None}


def works_nodes(net: dict[str, DataFrame]) -> DataFrame:
    """Node table of a network that ``works_network`` built with names."""
    if net["whole"]:
        mentions = net["membership"].select("ego", "key", F.explode("names").alias("name"))
    else:
        mentions = net["scope_mentions"].join(net["members"].select("ego", "key"), ["ego", "key"],
                                              "left_semi")
    names = canonical_names(mentions, ["ego", "key"])
    return build_nodes(net["members"], names, net["links"], one_graph=net["whole"])


def text_mentions(pubs: DataFrame, ego_keys: Sequence[str]) -> DataFrame:
    """(ego='', work_id=pubid, pos, key, name) from comma-separated author lists.

    The full list is used when it yields a name, else the short list; blank
    parts and '...' are dropped; keys are names reduced to a-z.
    """
    def names_of(c):
        parts = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda s: F.trim(s))
        return F.filter(parts, lambda s: (s != "") & (s != "..."))

    pick = F.xxhash64(F.coalesce(F.col("author"), F.lit("")), F.coalesce(F.col("full_authors"), F.lit("")))
    one = pubs.groupBy("pubid").agg(F.max_by(F.struct("author", "full_authors"), pick).alias("p"))
    full = names_of(F.col("p.full_authors"))
    short = names_of(F.col("p.author"))
    chosen = F.when(F.size(full) > 0, full).otherwise(short)
    m = (one.select(F.col("pubid").alias("work_id"), F.posexplode(chosen).alias("pos", "name"))
         .withColumn("key", person_key(F.col("name")))
         .filter((F.col("key") != "") & ~F.col("key").isin(list(ego_keys)))
         .withColumn("ego", F.lit("")))
    return m.select("ego", "work_id", "pos", "key", "name")


def text_network(pubs: DataFrame, ego_keys: Sequence[str] = DEFAULT_TEXT_EGO_KEYS,
                 k: int = 20) -> dict[str, DataFrame]:
    """The text-based network among the ``k`` most frequent co-authors."""
    sm = text_mentions(pubs, ego_keys)
    members = F.broadcast(top_members(sm, k))
    membership = restrict_to_members(sm, members)
    links = link_weights(membership)
    names = canonical_names(sm.join(members.select("ego", "key"), ["ego", "key"], "left_semi"),
                            ["ego", "key"])
    nodes = build_nodes(members, names, links)
    return {"scope_mentions": sm, "members": members, "links": links, "nodes": nodes}


def visible_links(links: DataFrame, nodes: DataFrame, min_weight: int = 4,
                  active: str | None = None) -> DataFrame:
    """Links with weight >= ``min_weight`` or touching ``active``; both ends are nodes."""
    keep = F.col("weight") >= min_weight
    if active is not None:
        keep = keep | (F.col("source") == active) | (F.col("target") == active)
    ends = nodes.select("ego", "key")
    return (links.filter(keep)
            .join(ends.withColumnRenamed("key", "source"), ["ego", "source"], "left_semi")
            .join(ends.withColumnRenamed("key", "target"), ["ego", "target"], "left_semi"))


def neighborhood(links: DataFrame, nodes: DataFrame, seeds: DataFrame) -> DataFrame:
    """Seeds that are nodes plus their one-hop neighbours: (ego, key, seed, linked_seeds)."""
    s = seeds.join(nodes.select("ego", "key"), ["ego", "key"], "left_semi")
    sym = symmetrize(links)
    touching = (sym.join(s.withColumnRenamed("key", "other"), ["ego", "other"], "left_semi")
                .filter(F.col("key") != F.col("other"))
                .groupBy("ego", "key").agg(F.countDistinct("other").alias("linked_seeds")))
    flagged = s.select("ego", "key", F.lit(True).alias("seed"))
    return (flagged.join(touching, ["ego", "key"], "full")
            .select("ego", "key", F.coalesce(F.col("seed"), F.lit(False)).alias("seed"),
                    F.coalesce(F.col("linked_seeds"), F.lit(0)).cast("long").alias("linked_seeds")))


def nearest_neighbors(links: DataFrame, nodes: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` neighbours per node by weight desc, neighbour name, neighbour key."""
    names = nodes.select("ego", F.col("key").alias("other"), F.col("name").alias("neighbor_name"))
    sym = symmetrize(links).join(names, ["ego", "other"], "left")
    w = Window.partitionBy("ego", "key").orderBy(F.desc("weight"), F.asc("neighbor_name"),
                                                 F.asc("other"))
    return (sym.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("ego", "key", F.col("other").alias("neighbor"), "neighbor_name",
                    "weight", "rank"))


def node_tiers(nodes: DataFrame) -> DataFrame:
    """Layout position by radius score and tier: 6/10/rest above 24 nodes, else 8/rest."""
    w = Window.partitionBy("ego").orderBy(F.desc("radius_score"), F.desc("papers"),
                                          F.desc("weighted_degree"), F.asc("name"), F.asc("key"))
    count = F.count("*").over(Window.partitionBy("ego"))
    pos = F.col("position")
    tier = (F.when(F.col("_n") > 24,
                   F.when(pos <= 6, 1).when(pos <= 16, 2).otherwise(3))
            .otherwise(F.when(pos <= 8, 1).otherwise(2)))
    return (nodes.withColumn("position", F.row_number().over(w)).withColumn("_n", count)
            .select("ego", "key", "position", tier.cast("int").alias("tier")))


def node_scale(nodes: DataFrame) -> DataFrame:
    """Size scale from paper counts: s in [0, 1], radius and label size."""
    ext = nodes.groupBy("ego").agg(F.min("papers").alias("_lo"), F.max("papers").alias("_hi"))
    s = (F.col("papers") - F.col("_lo")) / F.greatest(F.lit(1), F.col("_hi") - F.col("_lo"))
    return (nodes.join(F.broadcast(ext), "ego")
            .withColumn("s", s.cast("double"))
            .select("ego", "key", "s",
                    (12.0 + 38.0 * F.pow(F.col("s"), 0.72)).alias("radius"),
                    (9.5 + 6.4 * F.pow(F.col("s"), 0.72)).alias("label_size")))


def drawn_links(shown: DataFrame, links: DataFrame, nodes: DataFrame, profiles: DataFrame) -> DataFrame:
    """``shown`` links with their width and how both people are drawn.

    Widths grow with the weight, relative to the heaviest of all ``links``; sizes and tiers
    come from the whole network, so they don't change with the links shown.
    """
    heaviest = links.groupBy("ego").agg(F.max("weight").alias("_top"))
    people = (nodes.select("ego", "key", "name").join(node_scale(nodes).select("ego", "key", "radius"), ["ego", "key"])
              .join(node_tiers(nodes).select("ego", "key", "tier"), ["ego", "key"])
              .join(profiles.select("ego", "key", "area"), ["ego", "key"], "left"))
    drawn = ("name", "radius", "tier", "area")
    for end in ("source", "target"):
        shown = shown.join(people.select("ego", F.col("key").alias(end), *[
            F.col(c).alias(f"{end}_{c}") for c in drawn]), ["ego", end])
    width = 0.65 + 3.2 * F.col("weight") / F.col("_top")
    return shown.join(heaviest, "ego").select(
        "ego", "source", "target", "weight", width.alias("width"),
        *[f"{end}_{c}" for c in drawn for end in ("source", "target")])
