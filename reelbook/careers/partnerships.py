"""Recurring director-writer collaborations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, zeroifnull

from reelbook.functions.lists import distinct_items
from reelbook.functions.ratings import is_rated, mean_rating_from_tenths, rating_tenths
from reelbook.operators.pairs import recurring_pairs
from reelbook.operators.skew import salted_join
from reelbook.plans.credits import explode_by_person
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize


def director_writer_partnerships(
    catalogue: Catalogue, min_titles: int = 3
) -> DataFrame:
    """Find director-writer pairs that share at least ``min_titles`` titles.

    Each row includes the director's mean rating with and without that writer.
    """
    crew_with_directors = catalogue.crew.filter(isnotnull("directors"))
    crew = materialize(crew_with_directors.join(catalogue.ratings, "tconst", "left"))
    pairs = recurring_pairs(
        crew,
        distinct_items("directors"),
        distinct_items("writers"),
        min_count=min_titles,
        sums={
            "rated_titles": is_rated().cast("long"),
            "tenths": zeroifnull(rating_tenths()),
        },
    ).withColumnsRenamed({"a": "director_id", "b": "writer_id", "count": "titles"})
    director_totals = (
        explode_by_person(crew.filter(is_rated()), ["director"])
        .groupBy(col("nconst").alias("director_id"))
        .agg(count("*").alias("all_rated"), F.sum(rating_tenths()).alias("all_tenths"))
    )
    tenths = col("tenths")
    rated = col("rated_titles")
    avg_apart = mean_rating_from_tenths(
        col("all_tenths") - tenths, col("all_rated") - rated
    )
    return salted_join(
        materialize(pairs), director_totals, ["director_id"], "left"
    ).select(
        "director_id",
        "writer_id",
        "titles",
        "rated_titles",
        mean_rating_from_tenths(tenths, rated).alias("avg_together"),
        avg_apart.alias("avg_apart"),
    )
