"""Transformations that filter titles and add their genres, decades and ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit

from reelbook.defaults import FEATURE_TYPES, PLAUSIBLE_YEARS
from reelbook.functions.lists import distinct_items
from reelbook.functions.years import Period, decade
from reelbook.operators.combine import sum_by


def explode_genres(titles: DataFrame) -> DataFrame:
    """Explode ``genres`` to one row per distinct ``genre``.

    Apply this after joins on the title id, so that they shuffle one row per title.
    """
    return titles.withColumn("genre", explode(distinct_items("genres")))


def explode_genres_with_overall(titles: DataFrame) -> DataFrame:
    """Explode like ``explode_genres``, adding a null ``genre`` row for the all-genres rollup."""
    overall = array(lit(None).cast("string"))
    return titles.withColumn(
        "genre", explode(concat(distinct_items("genres"), overall))
    )


def aggregate_by_genre(
    titles: DataFrame, keys: Sequence[str], /, **metrics: Column
) -> DataFrame:
    """Compute additive ``metrics`` (counts and sums) grouped by ``keys`` and ``genre``.

    Pre-aggregates by genre list before exploding. There are far fewer distinct lists than titles,
    so this avoids nearly all the string splitting.
    """
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    pre_agg_df = titles.groupBy(*keys, "genres").agg(*agg_exprs)
    return sum_by(explode_genres(pre_agg_df).drop("genres"), [*keys, "genre"])


def filter_by_type(
    titles: DataFrame, title_types: Sequence[str] = FEATURE_TYPES
) -> DataFrame:
    """Filter titles to the given types, by default movies and series."""
    return titles.filter(col("title_type").isin(*title_types))


def filter_by_start_year(
    titles: DataFrame, years: Period = PLAUSIBLE_YEARS
) -> DataFrame:
    """Filter to titles with a start year within ``years`` and add a ``decade`` column."""
    return titles.filter(years.holds("start_year")).withColumn(
        "decade", decade("start_year")
    )


def rated_titles(
    titles: DataFrame, ratings: DataFrame, years: Period = PLAUSIBLE_YEARS
) -> DataFrame:
    """Return rated titles that start within ``years``, with their ``decade`` and rating."""
    return filter_by_start_year(titles, years).join(ratings, "tconst")
