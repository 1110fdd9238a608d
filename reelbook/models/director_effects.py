"""Director ratings adjusted for the effects of title type and decade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    lit,
    sqrt,
    zeroifnull,
)

from reelbook.functions.ratings import mean_rating_from_tenths, rating_tenths
from reelbook.operators.linear_system import solve_sparse_system
from reelbook.operators.skew import join_group_aggregates
from reelbook.plans.credits import explode_by_person
from reelbook.plans.titles import rated_titles
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize, save


def adjusted_director_ratings(
    catalogue: Catalogue, l2_penalty: float = 5.0, tolerance: float = 5e-5
) -> DataFrame:
    """Compute each director's ``adjusted_rating``: the overall mean plus the director effect.

    A rating is modelled as mean + director effect + cohort effect, where a cohort is a (title type,
    decade) pair. The model is fitted by ridge regression, with ``l2_penalty`` weighting the sum of
    all squared effects. Cohort effects are eliminated from the normal equations, and director
    effects are solved iteratively until every adjusted rating is within the relative ``tolerance``.
    """
    rated = rated_titles(
        catalogue.titles.filter(isnotnull("title_type")), catalogue.ratings
    )
    cohort = concat_ws(" ", "decade", "title_type")
    director_cohorts = save(
        explode_by_person(rated.join(catalogue.crew, "tconst"), ["director"])
        .groupBy(col("nconst").alias("node"), cohort.alias("group"))
        .agg(count("*").alias("titles"), F.sum(rating_tenths()).alias("tenths")),
        mean=zeroifnull(mean_rating_from_tenths(F.sum("tenths"), F.sum("titles"))),
    )
    mean = director_cohorts.measures["mean"]
    n_titles = col("titles")
    centred_sum = F.sum("tenths") / 10 - mean * F.sum(n_titles)
    regularized_count = F.sum(n_titles) + l2_penalty
    edges = materialize(
        join_group_aggregates(
            director_cohorts.rows,
            ["group"],
            regularized_count.alias("mass"),
            (centred_sum / regularized_count).alias("cohort_excess"),
        ).withColumn("weight", n_titles / sqrt("mass"))
    )
    directors = edges.groupBy("node").agg(
        F.sum(n_titles).alias("titles"),
        regularized_count.alias("diagonal"),
        lit(0.0).alias("solution"),
        (centred_sum - F.sum(n_titles * col("cohort_excess"))).alias("residual"),
        (l2_penalty * (1 + F.sum(n_titles / col("mass")))).alias("row_sum"),
    )
    # The matrix has non-positive off-diagonal entries and positive row sums, so the error of each
    # effect is bounded by the maximum ratio of absolute residual to row sum.
    min_rating = greatest(F.min(F.abs(mean + col("solution"))), lit(1e-3))
    error_bound = F.max(F.abs("residual") / col("row_sum")) / min_rating
    entries = edges.select("node", "group", "weight")
    solution = solve_sparse_system(entries, directors, error_bound, tolerance)
    return solution.select(
        col("node").alias("nconst"),
        "titles",
        (mean + col("solution")).alias("adjusted_rating"),
    )
