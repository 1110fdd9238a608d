"""Cohort analyses of director and writer turnover, retention and age."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    try_subtract,
)

from reelbook.careers.individuals import aggregate_titles_per_year
from reelbook.defaults import CREW_PERIODS, PLAUSIBLE_YEARS
from reelbook.functions.ratings import mean_rating_from_tenths, rating_tenths
from reelbook.functions.years import Period, bucket, decade
from reelbook.plans.credits import explode_by_person, get_dated_credits
from reelbook.plans.titles import filter_by_start_year
from reelbook.sources.catalogue import Catalogue

MAX_AGE = 119


def crew_period_overlap(
    catalogue: Catalogue, periods: Sequence[Period] = CREW_PERIODS
) -> DataFrame:
    """Count people and their credits for each combination of active periods."""
    active_flags = [
        bool_or(period.holds("start_year")).alias(period.label) for period in periods
    ]
    return (
        get_dated_credits(catalogue, periods)
        .groupBy("nconst")
        .agg(count("*").alias("titles"), *active_flags)
        .groupBy(*(period.label for period in periods))
        .agg(count("*").alias("people"), F.sum("titles").alias("contributions"))
    )


def debut_cohort_retention(
    catalogue: Catalogue, years: Period = PLAUSIBLE_YEARS
) -> DataFrame:
    """Compute retention for each debut-year cohort by years since debut."""
    debut_year = F.min("start_year").over(Window.partitionBy("nconst"))
    # Everyone is active in their debut year, so the maximum active count is the cohort size.
    cohort_size = F.max("active_people").over(Window.partitionBy("debut_year"))
    return (
        aggregate_titles_per_year(get_dated_credits(catalogue, [years]))
        .withColumn("debut_year", debut_year)
        .groupBy(
            "debut_year", (col("start_year") - col("debut_year")).alias("years_since")
        )
        .agg(count("*").alias("active_people"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_people") / col("cohort_size"))
    )


def director_age_profile(catalogue: Catalogue, band_years: int = 10) -> DataFrame:
    """Aggregate credits, distinct directors and mean rating by decade and age band at release."""
    crew = (
        filter_by_start_year(catalogue.titles)
        .join(catalogue.crew, "tconst")
        .join(catalogue.ratings, "tconst", "left")
    )
    yearly_totals = (
        explode_by_person(crew, ["director"])
        .groupBy("nconst", "start_year")
        .agg(
            count("*").alias("credits"),
            count("average_rating").alias("rated"),
            F.sum(rating_tenths()).alias("tenths"),
        )
    )
    age = try_subtract("start_year", "birth_year")
    return (
        yearly_totals.join(catalogue.people.filter(isnotnull("birth_year")), "nconst")
        .filter(age.between(0, MAX_AGE))
        .groupBy(
            decade("start_year").alias("decade"),
            bucket(age, band_years).alias("age_band"),
        )
        .agg(
            F.sum("credits").alias("credits"),
            count_distinct("nconst").alias("directors"),
            mean_rating_from_tenths(F.sum("tenths"), F.sum("rated")).alias(
                "avg_rating"
            ),
        )
    )
