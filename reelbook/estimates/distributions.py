"""Approximate vote count quantiles and most frequent contributors (heavy hitters)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from reelbook.defaults import CREW_PERIODS
from reelbook.functions.years import Period
from reelbook.plans.credits import get_dated_credits
from reelbook.sources.catalogue import Catalogue

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def vote_quantiles(
    catalogue: Catalogue, percents: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Compute approximate vote count percentiles per title type, for choosing vote thresholds."""
    fractions = [percent / 100 for percent in percents]
    by_type = (
        catalogue.titles.join(catalogue.ratings, "tconst")
        .groupBy("title_type")
        .agg(
            count("*").alias("titles"),
            percentile_approx("num_votes", fractions, _QUANTILE_ACCURACY).alias(
                "votes"
            ),
        )
        .withColumn("pct", lit(list(percents)))
    )
    quantiles = by_type.select(
        "title_type", "titles", inline(arrays_zip("pct", "votes"))
    )
    return quantiles.select("title_type", "pct", "titles", "votes")


def find_frequent_contributors(
    catalogue: Catalogue, periods: Sequence[Period] = CREW_PERIODS, k: int = 1000
) -> DataFrame:
    """Find the people who account for at least ``1 / k`` of the credits in the given periods.

    A single pass builds a frequent-items sketch with ``10 * k`` counters and counts all credits;
    no per-person counts are stored or shuffled outside the sketch. The sketch never undercounts,
    and overcounts by less than half the threshold. The result therefore includes everyone who
    meets the threshold and nobody below half of it.
    """
    frequent_items = call_function("approx_top_k", "nconst", lit(2 * k), lit(10 * k))
    return (
        get_dated_credits(catalogue, periods)
        .agg(count("*").alias("credits"), frequent_items.alias("frequent"))
        .select("credits", inline("frequent").alias("nconst", "contributions"))
        .filter(col("contributions") * k >= col("credits"))
        .drop("credits")
    )
