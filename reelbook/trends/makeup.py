"""Genre composition: runtime statistics and genre co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from reelbook.defaults import MIN_GENRE_TITLES
from reelbook.functions.lists import distinct_items, has_items
from reelbook.functions.ratings import weighted_rating_from_points, rating_points
from reelbook.operators.pairs import recurring_pairs
from reelbook.operators.statistics import summary_statistics
from reelbook.plans.titles import explode_genres
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import save


def runtime_statistics(catalogue: Catalogue) -> DataFrame:
    """Compute mean, exact median and standard deviations of runtime per title type and genre."""
    genre_titles = explode_genres(catalogue.titles.filter(col("runtime_minutes") > 0))
    return summary_statistics(
        genre_titles, ["title_type", "genre"], "runtime_minutes"
    ).withColumnsRenamed(
        {"count": "titles", "mean": "mean_minutes", "median": "median_minutes"}
    )


def genre_pairs(catalogue: Catalogue, min_titles: int = MIN_GENRE_TITLES) -> DataFrame:
    """Return co-occurring genre pairs with their title count, lift and weighted rating.

    Titles are pre-aggregated by genre list, so pairs are generated only once per distinct list.
    """
    by_genre_list = save(
        catalogue.titles.filter(has_items("genres"))
        .join(catalogue.ratings, "tconst", "left")
        .groupBy("genres")
        .agg(
            count("*").alias("titles"),
            F.sum("num_votes").alias("votes"),
            F.sum(rating_points()).alias("points"),
        ),
        all_titles=zeroifnull(F.sum("titles")),
    )
    pairs = recurring_pairs(
        by_genre_list.rows,
        distinct_items("genres"),
        min_count=min_titles,
        count=col("titles"),
        sums={"votes": col("votes"), "points": col("points")},
    )
    genre_counts = (
        explode_genres(by_genre_list.rows)
        .groupBy("genre")
        .agg(F.sum("titles").cast("double"))
    )
    lift = (
        col("count")
        / col("titles_a")
        * (by_genre_list.measures["all_titles"] / col("titles_b"))
    )
    return (
        pairs.join(genre_counts.toDF("a", "titles_a"), "a")
        .join(genre_counts.toDF("b", "titles_b"), "b")
        .select(
            col("a").alias("genre_a"),
            col("b").alias("genre_b"),
            col("count").alias("titles"),
            lift.alias("lift"),
            weighted_rating_from_points(col("points"), col("votes")).alias(
                "weighted_avg"
            ),
        )
    )
