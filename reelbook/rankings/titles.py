"""Rankings and percentiles of individual titles within their peer groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, isnotnull, struct

from reelbook import defaults
from reelbook.operators.ordering import with_running_totals
from reelbook.operators.ranking import top_k_per_group
from reelbook.operators.skew import HotKeys
from reelbook.plans.titles import explode_genres, rated_titles
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize, save


def top_titles_by_genre(
    catalogue: Catalogue,
    min_votes: int = defaults.ACCLAIM_THRESHOLDS.min_votes,
    places: int = 10,
) -> DataFrame:
    """Return the top-rated titles with at least ``min_votes`` votes per title type and genre."""
    eligible_ratings = catalogue.ratings.filter(col("num_votes") >= min_votes)
    titles = catalogue.titles.filter(isnotnull("title_type")).join(
        eligible_ratings, "tconst"
    )
    order = [desc("average_rating"), desc("num_votes"), asc("tconst")]
    top_titles = top_k_per_group(
        explode_genres(titles), ["title_type", "genre"], order, places
    )
    return top_titles.select(
        "title_type",
        "genre",
        "place",
        "tconst",
        "primary_title",
        "average_rating",
        "num_votes",
    )


def rating_percentiles(catalogue: Catalogue) -> DataFrame:
    """Return each rated title's rating and vote percentiles within its title type and decade.

    A percentile is the fraction of the cohort with an equal or lower value. It is computed from
    counts per distinct value and joined back, which avoids sorting all the titles of a cohort.
    """
    cohort = struct("title_type", "decade").alias("cohort")
    rated = rated_titles(catalogue.titles, catalogue.ratings)
    titles = materialize(rated.select("tconst", cohort, "average_rating", "num_votes"))
    ranked = _with_percentile(
        titles, titles, "average_rating", "rating_percentile"
    ).drop("peers")
    ranked = _with_percentile(ranked, titles, "num_votes", "votes_percentile")
    return ranked.select(
        "tconst", "cohort.*", "peers", "rating_percentile", "votes_percentile"
    )


def _with_percentile(
    df: DataFrame, titles: DataFrame, value_col: str, out_col: str
) -> DataFrame:
    keys = ["cohort", value_col]
    histogram = save(
        titles.groupBy(*keys).agg(count("*").alias("titles")), most=F.max("titles")
    )
    percentiles = with_running_totals(
        histogram.rows, ["cohort"], value_col, ["titles"]
    ).select(
        *keys,
        col("titles_total").alias("peers"),
        (col("titles_so_far") / col("titles_total")).alias(out_col),
    )
    hot_keys = HotKeys(
        histogram.rows, keys, weight="titles", largest=histogram.measures["most"]
    )
    return hot_keys.join(df, percentiles)
