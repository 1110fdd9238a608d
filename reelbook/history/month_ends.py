"""Month-end snapshots of ratings and genre rankings.

Each title's latest update per month is forward-filled until its next update. Only months with at
least one published update are included.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    size,
    sort_array,
    to_date,
    trunc,
)

from reelbook.functions.ratings import is_rated
from reelbook.operators.combine import latest_by, sum_by
from reelbook.rankings.genres import genre_decade_totals, rank_decade_totals
from reelbook.sources.catalogue import Catalogue

_VALUE_COLUMNS = ["average_rating", "num_votes"]

# A state is valid for the half-open range of month indexes [first_no, until_no).
_SPAN_COLUMNS = ["first_no", "until_no"]


def month_end_ratings(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every rated title's rating and vote count as of each month end."""
    months = _published_months(updates)
    return _rating_states(ratings, updates, months).select(
        _explode_months(months), "tconst", *_VALUE_COLUMNS
    )


def month_end_top_genres(catalogue: Catalogue, updates: DataFrame) -> DataFrame:
    """Return each decade's top genres as of each month end.

    States are pre-aggregated by validity range, so only the totals are exploded by month.
    """
    months = _published_months(updates)
    states = _rating_states(catalogue.ratings, updates, months)
    by_span = genre_decade_totals(catalogue.titles, states, within=_SPAN_COLUMNS)
    by_month = by_span.select(_explode_months(months), "*").drop(*_SPAN_COLUMNS)
    totals = sum_by(by_month, ["month_start", "decade", "genre"])
    return rank_decade_totals(totals, within=["month_start"])


def _published_month_start() -> Column:
    return trunc(to_date("published_at"), "month")


def _published_months(updates: DataFrame) -> Column:
    """Collect the feed's month start dates into a sorted array literal (at most 12 per year)."""
    rows = (
        updates.select(_published_month_start().cast("string").alias("month"))
        .distinct()
        .collect()
    )
    return sort_array(lit([row.month for row in rows]).cast("array<date>"))


def _rating_states(ratings: DataFrame, updates: DataFrame, months: Column) -> DataFrame:
    month_no = (
        array_position(months, _published_month_start()).cast("int").alias("month_no")
    )
    latest_per_month = latest_by(
        updates.select(
            "tconst", month_no, "published_at", "update_id", *_VALUE_COLUMNS
        ),
        keys=["tconst", "month_no"],
        order=["published_at", "update_id"],
    )
    baseline = ratings.select("tconst", lit(0).alias("month_no"), *_VALUE_COLUMNS)
    next_month_no = lead("month_no").over(
        Window.partitionBy("tconst").orderBy("month_no")
    )
    return (
        baseline.unionByName(latest_per_month.select(*baseline.columns))
        .withColumn("first_no", greatest("month_no", lit(1)))
        .withColumn("until_no", coalesce(next_month_no, size(months) + 1))
        .filter(is_rated())
    )


def _explode_months(months: Column) -> Column:
    months_in_span = F.slice(months, col("first_no"), col("until_no") - col("first_no"))
    return explode(months_in_span).alias("month_start")
