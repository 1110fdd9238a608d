"""Exact arithmetic on the ``average_rating`` and ``num_votes`` columns.

Ratings are summed as integer tenths or as decimals and divided once. Means are therefore
independent of partitioning, and mathematically equal means compare as equal.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide


@dataclass(frozen=True)
class AcclaimThresholds:
    """Vote count and rating thresholds for a title to qualify as acclaimed."""

    min_votes: int
    rating_above: Decimal | float

    def reached(self) -> Column:
        """Return whether the row meets both thresholds; false if its rating or votes are null."""
        has_enough_votes = col("num_votes") >= self.min_votes
        has_high_rating = col("average_rating") > Decimal(str(self.rating_above))
        return is_rated() & has_enough_votes & has_high_rating


def is_rated() -> Column:
    """Return whether rating and votes are non-null. An update missing either is a withdrawal."""
    return col("average_rating").isNotNull() & col("num_votes").isNotNull()


def rating_tenths() -> Column:
    """Return the rating in integer tenths, e.g. 86 for 8.6."""
    return (col("average_rating") * 10).cast("long")


def rating_points() -> Column:
    """Return rating times votes, as a decimal whose sum supports 23 integer digits."""
    return col("average_rating") * col("num_votes")


def mean_rating_from_tenths(total_tenths: Column, count: Column) -> Column:
    """Compute the mean rating from a ``rating_tenths`` sum and count; null if the count is 0."""
    return try_divide(total_tenths, count * 10)


def weighted_rating_from_points(total_points: Column, total_votes: Column) -> Column:
    """Compute the weighted rating from sums of ``rating_points`` and votes; null for no votes."""
    decimal_rating = try_divide(total_points.cast("decimal(24,1)"), total_votes)
    return decimal_rating.cast("double")


def mean_rating() -> Column:
    """Return an aggregate expression for the unweighted mean of non-null ratings."""
    return mean_rating_from_tenths(F.sum(rating_tenths()), F.count("average_rating"))
