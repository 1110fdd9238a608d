"""Graph metrics for partners: people credited together on several titles.

People in exactly the same crews have the same partners, so they are collapsed into one team node.
Counts within a team are computed in closed form.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    get,
    lit,
    posexplode,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from reelbook.network.crews import memberships, team_size, teams
from reelbook.operators.components import add_reverse_edges
from reelbook.operators.pairs import recurring_pairs
from reelbook.operators.repeated_join import RepeatedJoin
from reelbook.operators.sizing import can_broadcast
from reelbook.operators.skew import HotKeys
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize, save

logger = logging.getLogger(__name__)

MIN_SHARED_TITLES = 2


def build_collaboration_graph(
    catalogue: Catalogue, min_titles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``team`` of each ``nconst`` with enough titles, and the team edges ``a``, ``b``.

    Each team member is a partner of every other member and of everyone in an adjacent team.
    """
    crews = memberships(catalogue.crew)
    people = teams(crews).filter(col("titles") >= min_titles)
    teams_by_crew = materialize(
        HotKeys(people, ["node"], weight="crews")
        .join(crews, people)
        .groupBy("group", "weight")
        .agg(collect_set("team").alias("teams"))
    )
    edges = recurring_pairs(
        teams_by_crew, col("teams"), min_count=min_titles, count=col("weight")
    )
    return people.select(col("node").alias("nconst"), "team"), materialize(
        edges.select("a", "b")
    )


def collaboration_core(
    catalogue: Catalogue, min_partners: int = 5, min_titles: int = MIN_SHARED_TITLES
) -> DataFrame:
    """Return the k-core: the largest subgraph where everyone has ``min_partners`` or more partners.

    People with too few partners are removed iteratively. The edge table is never rewritten; each
    iteration only subtracts the removed people from the partner counts of those who remain.
    """
    people, team_edges = build_collaboration_graph(catalogue, min_titles)
    edges = add_reverse_edges(team_edges)
    below_min_partners = col("core_partners") < min_partners
    counts = _count_collaborators(people, team_edges).select(
        "team",
        col("partners").alias("core_partners"),
        col("partners").alias("all_partners"),
    )
    core = save(counts, leaving=count_if(below_min_partners))
    with RepeatedJoin(edges, HotKeys(edges, ["a"])) as edges_by_team:
        while core.measures["leaving"]:
            logger.info(
                "%d of %d teams leave the core", core.measures["leaving"], core.count
            )
            removed_teams = core.rows.filter(below_min_partners).select(
                col("team").alias("a")
            )
            lost_partners = (
                edges_by_team.join(removed_teams, "left_semi")
                .groupBy(col("b").alias("team"))
                .agg(F.sum(team_size("a")).alias("lost"))
            )
            remaining = (
                core.rows.filter(~below_min_partners)
                .join(lost_partners, "team", "left")
                .withColumn("core_partners", col("core_partners") - zeroifnull("lost"))
            )
            next_core = save(
                remaining.drop("lost"), leaving=count_if(below_min_partners)
            )
            core.discard()
            core = next_core
    return people.join(core.rows, "team").drop("team")


def collaboration_triangles(
    catalogue: Catalogue, min_titles: int = MIN_SHARED_TITLES
) -> DataFrame:
    """Return each person's triangle count and local clustering coefficient.

    Each edge is oriented towards the higher-degree team, which bounds out-degree by the square
    root of twice the edge count. Each triangle of teams is then found once, by intersecting the
    adjacency lists of an edge's endpoints.
    """
    people, edges = build_collaboration_graph(catalogue, min_titles)
    counts = save(_count_collaborators(people, edges), most=F.max("links"))
    hot_keys = HotKeys(
        counts.rows, ["team"], weight="links", largest=counts.measures["most"]
    )

    def join_on_endpoints(edges_df: DataFrame, team_lookup: DataFrame) -> DataFrame:
        for endpoint in ("a", "b"):
            edges_df = hot_keys.join(
                edges_df, team_lookup.toDF(endpoint, f"of_{endpoint}"), on=[endpoint]
            )
        return edges_df

    should_reverse = col("of_a") > col("of_b")
    oriented_edges = materialize(
        join_on_endpoints(edges, counts.rows.select("team", "links")).select(
            when(should_reverse, col("b")).otherwise(col("a")).alias("a"),
            when(should_reverse, col("a")).otherwise(col("b")).alias("b"),
        )
    )
    adjacency_lists = oriented_edges.groupBy("a").agg(collect_list("b"))
    if can_broadcast(oriented_edges):
        # Few edges can form many triangles, and a broadcast join has no shuffle to spread the work.
        oriented_edges = oriented_edges.repartition(
            oriented_edges.sparkSession.sparkContext.defaultParallelism, "a", "b"
        )

    # In a triangle of teams, a member's triangle count is the product of the other two team sizes.
    size_a, size_b = team_size("a"), team_size("b")
    common_partner_count = aggregate(
        "thirds", lit(0).cast("long"), lambda acc, team: acc + team_size(team)
    )
    vertices = posexplode(concat(array("a", "b"), "thirds")).alias("position", "team")
    endpoint_triangles = array(
        size_b * col("third_people"), size_a * col("third_people")
    )
    cross_team_triangles = (
        join_on_endpoints(oriented_edges, adjacency_lists)
        .select("a", "b", array_intersect("of_a", "of_b").alias("thirds"))
        .withColumn("third_people", common_partner_count)
        .select("a", "b", "third_people", vertices)
        .groupBy("team")
        .agg(
            F.sum(coalesce(get(endpoint_triangles, "position"), size_a * size_b)).alias(
                "across"
            )
        )
    )
    num_teammates = team_size("team") - 1
    teammate_triangles = _count_pairs(num_teammates) + num_teammates * (
        col("partners") - num_teammates
    )
    triangles = teammate_triangles + col("pairs_in_other_teams") + zeroifnull("across")
    return (
        counts.rows.filter("partners > 0")
        .join(cross_team_triangles, "team", "left")
        .join(people, "team")
        .select("nconst", "partners", triangles.alias("triangles"))
        .withColumn(
            "clustering", try_divide("triangles", _count_pairs(col("partners")))
        )
    )


def _count_collaborators(people: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each team's ``links``, ``partners`` per member, and pairs within adjacent teams."""
    neighbour_counts = (
        add_reverse_edges(edges)
        .groupBy(col("a").alias("team"))
        .agg(
            F.count("*").alias("links"),
            F.sum(team_size("b")).alias("partners"),
            F.sum(_count_pairs(team_size("b"))).alias("pairs_in_other_teams"),
        )
    )
    return (
        people.select("team")
        .distinct()
        .join(neighbour_counts, "team", "left")
        .fillna(0, neighbour_counts.columns[1:])
        .withColumn("partners", col("partners") + team_size("team") - 1)
    )


def _count_pairs(count: Column) -> Column:
    return shiftright(count * (count - 1), 1)
