"""Rating and vote statistics by genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, least, zeroifnull

from reelbook.defaults import MIN_GENRE_TITLES
from reelbook.functions.lists import has_items
from reelbook.functions.ratings import weighted_rating_from_points, rating_points
from reelbook.operators.ordering import with_running_totals
from reelbook.plans.titles import (
    explode_genres,
    explode_genres_with_overall,
    filter_by_start_year,
    rated_titles,
    aggregate_by_genre,
)
from reelbook.sources.catalogue import Catalogue


def genre_rating_trend(
    catalogue: Catalogue, window_years: int = 5, min_titles: int = MIN_GENRE_TITLES
) -> DataFrame:
    """Compute each genre's vote-weighted rating over a rolling window of calendar years."""
    yearly_totals = aggregate_by_genre(
        rated_titles(catalogue.titles, catalogue.ratings),
        ["start_year"],
        titles=count("*"),
        votes=F.sum("num_votes"),
        points=F.sum(rating_points()),
    )
    window = (
        Window.partitionBy("genre")
        .orderBy("start_year")
        .rangeBetween(1 - window_years, 0)
    )
    return yearly_totals.select(
        "genre",
        "start_year",
        F.sum("titles").over(window).alias("title_count"),
        weighted_rating_from_points(
            F.sum("points").over(window), F.sum("votes").over(window)
        ).alias("weighted_avg"),
    ).filter(col("title_count") >= min_titles)


def rating_cube(catalogue: Catalogue) -> DataFrame:
    """Aggregate title counts, votes and weighted rating for every subset of type, decade and genre.

    A null dimension marks a subtotal. A plain cube would count a title once per genre in the
    subtotals, so the all-genres groups are computed from a separate overall row. Titles are
    pre-aggregated by genre list before the explode and grouping-set expansion.
    """
    titles = filter_by_start_year(catalogue.titles).filter(
        isnotnull("title_type") & has_items("genres")
    )
    by_genre_list = (
        titles.join(catalogue.ratings, "tconst", "left")
        .groupBy("title_type", "decade", "genres")
        .agg(
            count("*").alias("titles"),
            count("num_votes").alias("rated_titles"),
            F.sum("num_votes").alias("votes"),
            F.sum(rating_points()).alias("points"),
        )
    )
    grouping_sets = [["title_type", "decade"], ["title_type"], ["decade"], []]
    return (
        explode_genres_with_overall(by_genre_list)
        .groupingSets(
            [[*keys, "genre"] for keys in grouping_sets],
            "title_type",
            "decade",
            "genre",
        )
        .agg(
            F.sum("titles").alias("titles"),
            F.sum("rated_titles").alias("rated_titles"),
            zeroifnull(F.sum("votes")).alias("total_votes"),
            weighted_rating_from_points(F.sum("points"), F.sum("votes")).alias(
                "weighted_avg"
            ),
        )
    )


def vote_concentration(
    catalogue: Catalogue, min_titles: int = MIN_GENRE_TITLES
) -> DataFrame:
    """Compute the Gini index and the fewest titles covering half the votes, per decade and genre.

    Both use running totals over a histogram of vote counts. In the sum of pairwise differences, a
    title's votes are added once per title with fewer votes and subtracted once per title with more.
    """
    ratings_with_votes = catalogue.ratings.filter(col("num_votes") > 0)
    histogram = (
        explode_genres(rated_titles(catalogue.titles, ratings_with_votes))
        .groupBy("decade", "genre", "num_votes")
        .agg(count("*").alias("titles"), F.sum("num_votes").alias("votes"))
    )
    titles_below = col("titles_so_far") - col("titles")
    titles_above = col("titles_total") - col("titles_so_far")
    differences = col("votes").cast("decimal(19,0)") * (
        titles_below - titles_above
    ).cast("decimal(18,0)")
    # Votes still needed to reach half after all higher bins, and this bin's titles that cover them.
    votes_needed = "greatest(votes_so_far - votes_total div 2, 0)"
    titles_needed = least(
        "titles", expr(f"({votes_needed} + num_votes - 1) div num_votes")
    )
    gini_denominator = col("title_count").cast("double") * col("total_votes")
    return (
        with_running_totals(
            histogram, ["decade", "genre"], "num_votes", ["titles", "votes"]
        )
        .groupBy("decade", "genre")
        .agg(
            F.sum("titles").alias("title_count"),
            F.sum("votes").alias("total_votes"),
            F.sum(titles_needed).alias("titles_for_half"),
            F.sum(differences).cast("double").alias("differences"),
        )
        .filter(col("title_count") >= min_titles)
        .withColumn("gini", col("differences") / gini_denominator)
        .drop("differences")
    )
