"""Shortest-path distances and centrality scores in the collaboration graph."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, sqrt, when

from reelbook.network.crews import memberships
from reelbook.operators.linear_system import solve_sparse_system
from reelbook.operators.repeated_join import RepeatedJoin
from reelbook.operators.skew import HotKeys
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize, read_as_single_scan, save

logger = logging.getLogger(__name__)


def collaboration_distance(
    catalogue: Catalogue, source_id: str | None = None
) -> DataFrame:
    """Return each person's minimum ``hops`` from a source via shared titles; null if unreachable.

    The source defaults to the most credited person. The breadth-first search writes each person
    once. A level's neighbours are at most one level back, so only the last two levels are checked
    for visited nodes.
    """
    members = memberships(catalogue.crew)
    people = materialize(_count_titles_per_person(members))
    if source_id is None:
        most_credited = people.orderBy(desc("titles"), "node").first()
        source_id = most_credited.node if most_credited else None
    source = lit(source_id).cast("string")

    edges = members.filter(col("size") > 1).select("group", "node")
    levels = [
        save(people.filter(col("node") == source).select("node", lit(0).alias("hops")))
    ]
    with (
        RepeatedJoin(
            edges, HotKeys(people, ["node"], weight="titles")
        ) as edges_by_person,
        RepeatedJoin(edges, HotKeys(edges, ["group"])) as edges_by_crew,
    ):
        while levels[-1].count:
            logger.info("%d people are %d hops away", levels[-1].count, len(levels) - 1)
            frontier_edges = edges_by_person.join(
                levels[-1].rows.select("node"), "left_semi"
            )
            collaborators = edges_by_crew.join(
                frontier_edges.select("group").distinct(), "left_semi"
            )
            neighbours = collaborators.select("node").distinct()
            unvisited = neighbours.join(
                read_as_single_scan(levels[-2:]), "node", "left_anti"
            )
            levels.append(save(unvisited.withColumn("hops", lit(len(levels)))))
    return people.join(read_as_single_scan(levels), "node", "left").select(
        col("node").alias("nconst"), source.alias("source_id"), "hops"
    )


def crew_influence(
    catalogue: Catalogue, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute PageRank on the bipartite person-title graph, with every score within ``tolerance``.

    Scores average 1. Solving for score per title makes the system symmetric. Its inverse is
    non-negative, so the residuals give two bounds on each score's relative error: one relative to
    the base score, the other to each person's title count and the minimum solution value.
    """
    members = memberships(catalogue.crew)
    weight = sqrt(damping * col("weight") / col("size")).alias("weight")
    base_score = 1 - damping
    nodes = _count_titles_per_person(members).withColumns(
        {"diagonal": col("titles"), "solution": lit(0.0), "residual": lit(base_score)}
    )
    max_abs_error = F.max(F.abs("residual") / col("titles")) / base_score
    solution_lower_bound = F.min("solution") - max_abs_error
    error_bound = least(
        F.max(F.abs("residual")) / base_score,
        when(solution_lower_bound > 0, max_abs_error / solution_lower_bound).otherwise(
            math.inf
        ),
    )
    solved = solve_sparse_system(
        members.select("node", "group", weight), nodes, error_bound, tolerance
    )
    score = col("solution") * col("titles")
    return solved.select(col("node").alias("nconst"), "titles", score.alias("score"))


def _count_titles_per_person(members: DataFrame) -> DataFrame:
    return members.groupBy("node").agg(F.sum("weight").alias("titles"))
