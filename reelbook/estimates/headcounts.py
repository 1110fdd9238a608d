"""Approximate distinct counts of people using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
)

from reelbook.defaults import PLAUSIBLE_YEARS
from reelbook.functions.years import Period
from reelbook.plans.credits import crew_members, get_dated_credits
from reelbook.plans.titles import explode_genres, filter_by_start_year
from reelbook.sources.catalogue import Catalogue

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def crew_by_genre_decade(
    catalogue: Catalogue, years: Period = PLAUSIBLE_YEARS
) -> DataFrame:
    """Count credited titles (exact) and distinct people (approximate) per decade and genre."""
    crews = filter_by_start_year(catalogue.titles, years).join(catalogue.crew, "tconst")
    credits = explode_genres(crews.withColumn("members", crew_members())).select(
        "decade", "genre", posexplode("members").alias("position", "nconst")
    )
    return credits.groupBy("decade", "genre").agg(
        count_if(col("position") == 0).alias("titles"),
        hll_sketch_estimate(_crew_hll_sketch()).alias("people"),
    )


def yearly_crew_sketches(
    catalogue: Catalogue, years: Period = PLAUSIBLE_YEARS
) -> DataFrame:
    """Build one HLL ``sketch`` of credited people for each ``start_year`` that has credits."""
    credits = get_dated_credits(catalogue, [years])
    return credits.groupBy("start_year").agg(_crew_hll_sketch().alias("sketch"))


def active_crew_by_span(
    sketches: DataFrame, years: Period = PLAUSIBLE_YEARS
) -> DataFrame:
    """Estimate the distinct people in every year range that starts and ends in an active year.

    Reads only ``yearly_crew_sketches``, so the cost depends only on the number of years.
    """
    from_year = explode(sequence(lit(years.first), "start_year"))
    span_window = Window.partitionBy("from_year").orderBy("to_year")
    return (
        sketches.filter(years.holds("start_year"))
        .select(
            from_year.alias("from_year"), col("start_year").alias("to_year"), "sketch"
        )
        .withColumn(
            "people", hll_sketch_estimate(hll_union_agg("sketch").over(span_window))
        )
        .withColumn("first_active_year", F.min("to_year").over(span_window))
        .filter(col("first_active_year") == col("from_year"))
        .select("from_year", "to_year", "people")
    )


def _crew_hll_sketch() -> Column:
    return hll_sketch_agg("nconst", _HLL_LG_CONFIG_K)
