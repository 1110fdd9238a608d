"""A linear model that predicts a title's outcome from target-encoded features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    when,
    zeroifnull,
)

from reelbook.models.traits import explode_title_features
from reelbook.operators.skew import salted_join
from reelbook.storage.scratch import materialize, save
from reelbook.storage.snapshots import read_published
from reelbook.storage.versions import resolve_current_dir

_FEATURE_STATS_TABLE = "trait_records"
_COEFFICIENTS_TABLE = "coefficients"

_CREW_FEATURE_TYPES = ("director", "writer")
_FEATURE_TYPES = (*_CREW_FEATURE_TYPES, "genre", "type")

# Smooth each target encoding towards the global mean with this many pseudo-observations.
_PRIOR_WEIGHT = 3


@dataclass(frozen=True)
class TitleModel:
    """A linear model over target encodings averaged per title and feature type.

    ``records`` holds the label statistics for each feature value. It remains a DataFrame that is
    joined in, so the size of the linear model does not grow with the number of people.
    """

    records: DataFrame
    mean: float
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls, titles: DataFrame, estimator: LinearRegression | LogisticRegression
    ) -> TitleModel | None:
        """Fit on titles with crew columns and an exact numeric ``label``; return None if empty."""
        columns = [
            "tconst",
            "title_type",
            "genres",
            "runtime_minutes",
            "directors",
            "writers",
        ]
        training = save(titles.select(*columns, "label"), total=F.sum("label"))
        if not training.count:
            return None
        mean = float(training.measures["total"]) / training.count
        feature_stats = materialize(
            explode_title_features(training.rows, _FEATURE_TYPES, "label")
            .groupBy("kind", "trait")
            .agg(
                count("*").alias("titles"), F.sum("label").cast("double").alias("total")
            )
        )
        features = materialize(
            _build_features(training.rows, feature_stats, mean).drop("tconst")
        )
        feature_cols = features.drop("label").columns
        vectors = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(features)
        fitted = estimator.fit(vectors)
        coefficients = dict(zip(feature_cols, map(float, fitted.coefficients)))
        return cls(feature_stats, mean, fitted.intercept, coefficients)

    def score(self, titles: DataFrame) -> DataFrame:
        """Return ``tconst`` and the linear ``score`` for new titles joined to their crew."""
        unlabelled = titles.withColumn("label", lit(None).cast("double"))
        terms = (
            col(name) * coefficient for name, coefficient in self.coefficients.items()
        )
        score = sum(terms, lit(self.intercept)).alias("score")
        return _build_features(unlabelled, self.records, self.mean).select(
            "tconst", score
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the model as DataFrames to publish, keyed by table name."""
        params = {"mean": self.mean, "intercept": self.intercept, **self.coefficients}
        columns = [lit(value).alias(name) for name, value in params.items()]
        one_row = self.records.sparkSession.range(0, 1, 1, 1)
        return {
            _FEATURE_STATS_TABLE: self.records,
            _COEFFICIENTS_TABLE: one_row.select(*columns),
        }

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TitleModel:
        """Load the latest published model from ``model_dir``."""
        version_dir = resolve_current_dir(spark, model_dir)
        params = (
            read_published(spark, version_dir, _COEFFICIENTS_TABLE).first().asDict()
        )
        feature_stats = read_published(spark, version_dir, _FEATURE_STATS_TABLE)
        return cls(feature_stats, params.pop("mean"), params.pop("intercept"), params)


def _build_features(
    titles: DataFrame, feature_stats: DataFrame, mean: float
) -> DataFrame:
    """Build per-title features: lift over the mean by feature type, crew experience and runtime.

    Crew features use leave-one-out encoding, so a training title is treated like an unseen one.
    Type and genre features do not, because leave-one-out would leak the label there.
    """

    def average_for_type(value: Column, feature_type: str) -> Column:
        return zeroifnull(avg(when(col("kind") == feature_type, value)))

    label = col("label").cast("double")
    runtime = F.max("runtime_minutes")
    own_label = when(col("kind").isin(*_CREW_FEATURE_TYPES), label)
    num_titles = zeroifnull("titles") - own_label.isNotNull().cast("int")
    lift = (zeroifnull("total") - zeroifnull(own_label) - num_titles * mean) / (
        num_titles + _PRIOR_WEIGHT
    )
    title_features = explode_title_features(
        titles, _FEATURE_TYPES, "label", "runtime_minutes"
    )
    return (
        salted_join(title_features, feature_stats, ["kind", "trait"], "left")
        .groupBy("tconst")
        .agg(
            F.max(label).alias("label"),
            *(
                average_for_type(lift, kind).alias(f"{kind}_lift")
                for kind in _FEATURE_TYPES
            ),
            *(
                average_for_type(log1p(num_titles), kind).alias(f"{kind}_experience")
                for kind in _CREW_FEATURE_TYPES
            ),
            log1p(greatest(runtime, lit(0))).alias("log_runtime"),
            runtime.isNull().cast("double").alias("runtime_unknown"),
        )
    )
