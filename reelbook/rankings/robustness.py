"""Sensitivity of the headline rankings to thresholds and individual titles."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc_nulls_last,
    explode,
    inline,
    lit,
    struct,
    when,
)

from reelbook import defaults
from reelbook.functions.fields import RATING
from reelbook.functions.lists import split_list
from reelbook.functions.ratings import (
    AcclaimThresholds,
    weighted_rating_from_points,
    mean_rating,
    rating_points,
)
from reelbook.operators.ranking import top_k_per_group
from reelbook.operators.sizing import join_filtered_subset
from reelbook.plans.credits import filter_named_people
from reelbook.plans.titles import explode_genres, rated_titles
from reelbook.rankings.crew import ranking_order
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize

# The default thresholds and nearby values. Rating thresholds are exclusive: > 8.4 means >= 8.5.
VOTE_THRESHOLDS = (1_000, 10_000, 100_000)
RATING_THRESHOLDS = (Decimal("8.0"), Decimal("8.4"), Decimal("8.5"), Decimal("9.0"))


def top_directors_by_threshold(
    catalogue: Catalogue,
    vote_thresholds: Sequence[int] = VOTE_THRESHOLDS,
    rating_thresholds: Sequence[Decimal] = RATING_THRESHOLDS,
    min_films: int = defaults.MIN_FILMS,
    places: int = defaults.CREW_TOP_N,
) -> DataFrame:
    """Rank directors for each pair of vote and rating thresholds in one pass over the tables."""
    threshold_grid = {
        AcclaimThresholds(votes, rating)
        for votes in vote_thresholds
        for rating in rating_thresholds
    }
    min_thresholds = AcclaimThresholds(min(vote_thresholds), min(rating_thresholds))
    thresholds_met = array_compact(array(*map(_thresholds_if_met, threshold_grid)))
    group_keys = ["min_votes", "rating_above"]
    eligible = (
        join_filtered_subset(
            catalogue.crew, catalogue.ratings.filter(min_thresholds.reached()), "tconst"
        )
        .select("average_rating", "directors", inline(thresholds_met))
        .withColumn("nconst", explode(split_list("directors")))
        .groupBy(*group_keys, "nconst")
        .agg(count("*").alias("film_count"), mean_rating().alias("avg_rating"))
        .filter(col("film_count") >= min_films)
    )
    with_names = join_filtered_subset(
        filter_named_people(catalogue.people), eligible, "nconst"
    )
    ranked = top_k_per_group(
        with_names, group_keys, ranking_order("avg_rating"), places
    )
    return ranked.select(
        *group_keys, "place", "nconst", "primary_name", "film_count", "avg_rating"
    )


def top_genres_without_hits(
    catalogue: Catalogue,
    min_titles: int = defaults.MIN_GENRE_TITLES,
    places: int = defaults.GENRES_PER_DECADE,
) -> DataFrame:
    """Return each decade's top genres with and without each genre's most voted title (``hit``).

    A single title can dominate a genre's vote-weighted rating. A rank is null if the genre makes
    the top ``places`` only in the other ranking.
    """
    votes = col("num_votes").cast("long")
    votes_desc_key = struct(
        -votes, "tconst", "num_votes", rating_points().alias("points")
    )
    remaining_points = col("points") - col("hit.points")
    remaining_votes = col("votes") - col("hit.num_votes")
    genre_ratings = materialize(
        explode_genres(rated_titles(catalogue.titles, catalogue.ratings))
        .groupBy("decade", "genre")
        .agg(
            count("*").alias("titles"),
            F.sum(votes).alias("votes"),
            F.sum(rating_points()).alias("points"),
            F.min(votes_desc_key).alias("hit"),
        )
        .filter(col("titles") >= min_titles)
        .select(
            "decade",
            "genre",
            col("hit.tconst").alias("hit_tconst"),
            weighted_rating_from_points(col("points"), col("votes")).alias(
                "weighted_avg"
            ),
            weighted_rating_from_points(remaining_points, remaining_votes).alias(
                "avg_without_hit"
            ),
        )
    )

    def rank_genres_by(score_col: str, rank_col: str) -> DataFrame:
        ranked = top_k_per_group(
            genre_ratings, ["decade"], [desc_nulls_last(score_col), "genre"], places
        )
        return ranked.select("decade", "genre", col("place").alias(rank_col))

    ranks = rank_genres_by("weighted_avg", "place").join(
        rank_genres_by("avg_without_hit", "place_without_hit"),
        ["decade", "genre"],
        "full",
    )
    return genre_ratings.join(ranks, ["decade", "genre"])


def _thresholds_if_met(acclaim: AcclaimThresholds) -> Column:
    thresholds = struct(
        lit(acclaim.min_votes).alias("min_votes"),
        lit(acclaim.rating_above).cast(RATING).alias("rating_above"),
    )
    return when(acclaim.reached(), thresholds)
