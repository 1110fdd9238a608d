"""Genre prediction for titles with missing genres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, log, struct, when

from reelbook.functions.lists import has_items
from reelbook.models import SPLIT_YEAR
from reelbook.models.traits import explode_title_features
from reelbook.operators.skew import salted_join
from reelbook.plans.titles import explode_genres
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import MaterializedTable, materialize, save

_FEATURE_KINDS = ("word", "director", "writer", "type")

# Additive smoothing: each feature gets the first pseudocount distributed by genre prior, plus the
# second for every genre.
_PRIOR_PSEUDOCOUNT = 40
_UNIFORM_PSEUDOCOUNT = 0.5


def predict_missing_genres(
    catalogue: Catalogue, split_year: int = SPLIT_YEAR
) -> DataFrame:
    """Predict the most likely genre for titles without one and titles from ``split_year`` on.

    The later titles are held out so that predictions can be evaluated against their actual genres.
    The model is naive Bayes, stored as a table with one row per observed (feature, genre) pair.
    """
    titles = catalogue.titles.join(catalogue.crew, "tconst", "left")
    has_genres = has_items("genres")
    is_train = has_genres & (isnull("start_year") | (col("start_year") < split_year))
    genre_counts = save(
        explode_genres(catalogue.titles.filter(is_train))
        .groupBy("genre")
        .agg(count("*").alias("size")),
        mentions=F.sum("size"),
        commonest=F.max(struct("size", "genre")),
    )
    targets = catalogue.titles.filter(~is_train).select(
        "tconst", has_genres.alias("has_genres")
    )
    if not genre_counts.count:
        return targets.withColumn("predicted_genre", lit(None).cast("string"))

    top_genres = _best_genres(
        titles.filter(~is_train),
        _fit_feature_weights(titles.filter(is_train), genre_counts),
    )
    # Genres with no supporting features score only their prior, so only the most common can win.
    most_common = genre_counts.measures["commonest"]
    beats_baseline = col("best.score") > _fixed_point_log(lit(most_common.size))
    genre = when(beats_baseline, col("best.genre")).otherwise(most_common.genre)
    return (
        targets.join(top_genres, "tconst", "left")
        .withColumn("predicted_genre", genre)
        .drop("best")
    )


def _fit_feature_weights(
    titles: DataFrame, genre_counts: MaterializedTable
) -> DataFrame:
    """Compute each feature's contribution to the log-likelihood of each co-occurring genre."""
    observations = explode_genres(
        explode_title_features(titles, _FEATURE_KINDS, "genres")
    )
    cooccurrences = observations.groupBy("kind", "trait", "genre").count()
    pseudocount = (
        col("size") / genre_counts.measures["mentions"] * _PRIOR_PSEUDOCOUNT
        + _UNIFORM_PSEUDOCOUNT
    )
    weight = _fixed_point_log(1 + col("count") / pseudocount).alias("evidence")
    with_genre_counts = salted_join(cooccurrences, genre_counts.rows, ["genre"])
    return materialize(
        with_genre_counts.select("kind", "trait", "genre", "size", weight)
    )


def _best_genres(titles: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each title's ``best`` genre and score among genres co-occurring with its features."""
    score = _fixed_point_log(col("size")) + F.sum("evidence")
    return (
        salted_join(
            explode_title_features(titles, _FEATURE_KINDS), weights, ["kind", "trait"]
        )
        .repartition("tconst")
        .groupBy("tconst", "genre", "size")
        .agg(score.alias("score"))
        .groupBy("tconst")
        .agg(F.max(struct("score", "genre")).alias("best"))
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log scaled by 1e6 as an integer, so that sums are order-independent."""
    return (log(value) * 1e6).cast("long")
