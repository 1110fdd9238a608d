"""Predict the rating and the probability of acclaim for new titles."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from reelbook.defaults import ACCLAIM_THRESHOLDS
from reelbook.models import SPLIT_YEAR
from reelbook.models.title_model import TitleModel
from reelbook.operators.ordering import with_running_totals
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize
from reelbook.storage.snapshots import Snapshot, publishing

_REG_PARAM = 0.001

# Round predictions to this many decimals to mask floating-point noise from summation order.
_DECIMALS = 6


def score_ratings(model: TitleModel | None, titles: DataFrame) -> DataFrame:
    """Return ``predicted_rating`` for titles joined to their crew; null if there is no model."""
    if model is None:
        return titles.select(
            "tconst", lit(None).cast("double").alias("predicted_rating")
        )
    rating = F.round(least(greatest("score", lit(1.0)), lit(10.0)), _DECIMALS)
    return model.score(titles).select("tconst", rating.alias("predicted_rating"))


def score_acclaim(model: TitleModel | None, titles: DataFrame) -> DataFrame:
    """Return the ``chance`` of acclaim for titles joined to their crew; 0 if there is no model."""
    if model is None:
        return titles.select("tconst", lit(0.0).alias("chance"))
    probability = 1 / (1 + exp(-col("score")))
    return model.score(titles).select(
        "tconst", F.round(probability, _DECIMALS).alias("chance")
    )


def predict_ratings(
    spark: SparkSession,
    catalogue: Catalogue,
    model_dir: str | None,
    split_year: int = SPLIT_YEAR,
) -> DataFrame:
    """Train on titles before ``split_year`` and predict ratings from that year onwards.

    Publishes the model, the predictions, and an ``assessment`` that compares the model's RMSE with
    a baseline that always predicts the mean.
    """
    train_df, test_df = _train_test_split(catalogue, split_year)
    labelled_df = train_df.filter(isnotnull("average_rating")).withColumn(
        "label", col("average_rating").cast("decimal(8,1)")
    )
    model = TitleModel.fit(
        labelled_df, LinearRegression(regParam=_REG_PARAM, solver="normal")
    )
    actual = test_df.select("tconst", col("average_rating").alias("actual_rating"))

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("actual_rating")) ** 2))

    with publishing(spark, model_dir) as snapshot:
        predictions = _write(
            snapshot, model, actual.join(score_ratings(model, test_df), "tconst")
        )
        metrics = predictions.select(
            count("actual_rating").alias("rated_titles"),
            rmse(col("predicted_rating")).alias("model_rmse"),
            rmse(lit(model and model.mean).cast("double")).alias("baseline_rmse"),
        )
        snapshot.write("assessment", metrics)
    return predictions


def predict_acclaim(
    spark: SparkSession,
    catalogue: Catalogue,
    model_dir: str | None,
    split_year: int = SPLIT_YEAR,
) -> DataFrame:
    """Train on titles before ``split_year`` and predict acclaim probability from that year onwards.

    Publishes the model, the predictions, and an ``assessment`` with the area under the ROC curve.
    """
    train_df, test_df = _train_test_split(catalogue, split_year)
    labelled_df = train_df.withColumn(
        "label", ACCLAIM_THRESHOLDS.reached().cast("long")
    )
    estimator = LogisticRegression(regParam=_REG_PARAM, family="binomial")
    model = TitleModel.fit(labelled_df, estimator)
    actual = test_df.select("tconst", ACCLAIM_THRESHOLDS.reached().alias("acclaimed"))
    with publishing(spark, model_dir) as snapshot:
        predictions = _write(
            snapshot, model, actual.join(score_acclaim(model, test_df), "tconst")
        )
        snapshot.write("assessment", _compute_auc(predictions))
    return predictions


def _train_test_split(
    catalogue: Catalogue, split_year: int
) -> tuple[DataFrame, DataFrame]:
    titles = catalogue.titles.join(catalogue.crew, "tconst", "left")
    titles = titles.join(catalogue.ratings, "tconst", "left")
    is_train = col("start_year") < split_year
    return titles.filter(is_train), materialize(titles.filter(~is_train))


def _write(
    snapshot: Snapshot, model: TitleModel | None, predictions: DataFrame
) -> DataFrame:
    model_tables = model.tables() if model else {}
    return snapshot.write_all({**model_tables, "predictions": predictions})[
        "predictions"
    ]


def _compute_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, the share of positive-negative pairs ranked correctly; ties count half."""
    histogram = predictions.groupBy(
        F.round(col("chance") * 10**_DECIMALS).cast("int").alias("level")
    ).agg(
        count_if("acclaimed").alias("hits"), count_if(~col("acclaimed")).alias("misses")
    )
    negatives_below = col("misses_so_far") - col("misses") / 2
    pair_count = F.sum("hits").cast("double") * F.sum("misses")
    return with_running_totals(histogram, [], "level", ["misses"]).select(
        zeroifnull(F.sum("hits")).alias("acclaimed_titles"),
        zeroifnull(F.sum("misses")).alias("other_titles"),
        try_divide(F.sum(col("hits") * negatives_below), pair_count).alias(
            "area_under_roc"
        ),
    )
