"""Title counts per genre, by period and by year.

Titles are pre-aggregated by genre and year. All window functions run over those counts, so a
genre contributes at most one row per year to a window partition, regardless of its size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from reelbook import defaults
from reelbook.functions.lists import has_items
from reelbook.functions.years import Period
from reelbook.plans.titles import (
    explode_genres,
    explode_genres_with_overall,
    filter_by_start_year,
    filter_by_type,
    aggregate_by_genre,
)
from reelbook.sources.catalogue import Catalogue

TRAINING_YEARS = Period(1990, 2020)
FORECAST_YEARS = Period(2021, 2025)


def genre_counts_by_period(
    catalogue: Catalogue,
    earlier: Period = defaults.EARLIER_PERIOD,
    later: Period = defaults.LATER_PERIOD,
) -> DataFrame:
    """Count titles per type and genre, with columns for each period and the surrounding years."""
    if earlier.last >= later.first:
        raise ValueError("the earlier period must end before the later one starts")
    year = col("start_year")
    periods = [earlier, later]
    if earlier.last + 1 < later.first:
        periods.insert(1, Period(earlier.last + 1, later.first - 1))
    conditions = {
        f"before_{earlier.first}": year < earlier.first,
        **{period.label: period.holds("start_year") for period in periods},
        f"after_{later.last}": year > later.last,
        "undated": year.isNull(),
    }
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    growth = col(later.label) - col(earlier.label)
    return aggregate_by_genre(catalogue.titles, ["title_type"], **counts).withColumn(
        "growth", growth
    )


def genre_share_by_year(
    catalogue: Catalogue,
    types: Sequence[str] = defaults.FEATURE_TYPES,
    years: Period = defaults.PLAUSIBLE_YEARS,
) -> DataFrame:
    """Compute each genre's yearly title count, share of all titles and year-over-year growth."""
    titles = filter_by_start_year(
        filter_by_type(catalogue.titles, types), years
    ).filter(has_items("genres"))
    counts = (
        explode_genres_with_overall(titles)
        .groupBy("start_year", "genre")
        .agg(count("*").alias("titles"))
    )
    overall_count = when(isnull("genre"), col("titles"))
    year_total = F.max(overall_count).over(Window.partitionBy("start_year"))
    previous_year = (
        Window.partitionBy("genre").orderBy("start_year").rangeBetween(-1, -1)
    )
    return (
        counts.withColumn("year_share", col("titles") / year_total)
        .filter(isnotnull("genre"))
        .withColumn(
            "growth", col("titles") - zeroifnull(F.sum("titles").over(previous_year))
        )
    )


def series_on_air(
    catalogue: Catalogue, years: Period = defaults.PLAUSIBLE_YEARS
) -> DataFrame:
    """Count running and new series per genre and year.

    A series with a null end year runs through the end of ``years``; one whose end year precedes
    its start year is counted in its start year only.
    """
    last_year = greatest("start_year", least("end_year", lit(years.last)))
    counts_by_range = (
        explode_genres(
            filter_by_start_year(filter_by_type(catalogue.titles, ["tvSeries"]), years)
        )
        .groupBy("genre", "start_year", last_year.alias("last_year"))
        .agg(count("*").alias("series"))
    )
    new_series = when(col("air_year") == col("start_year"), col("series")).otherwise(0)
    return (
        counts_by_range.withColumn(
            "air_year", explode(sequence("start_year", "last_year"))
        )
        .groupBy("genre", "air_year")
        .agg(
            F.sum("series").alias("running_series"),
            F.sum(new_series).alias("new_series"),
        )
    )


def genre_volume_forecast(
    catalogue: Catalogue,
    types: Sequence[str] = defaults.FEATURE_TYPES,
    training: Period = TRAINING_YEARS,
    forecast: Period = FORECAST_YEARS,
) -> DataFrame:
    """Forecast each genre's yearly title count with a least-squares linear regression.

    Years are centred on the midpoint of ``training`` and measured in half-years. The fit then needs
    only two integer sums, to which years without titles contribute nothing, and a flat trend gets
    a slope of exactly zero.
    """
    if len(training.years) < 2:
        raise ValueError("a line needs at least two years to be fitted to")
    twice_midpoint = training.first + training.last
    sum_of_squares = sum((2 * year - twice_midpoint) ** 2 for year in training.years)
    year = col("start_year")
    is_training = training.holds("start_year")
    actual_counts = [
        struct(
            lit(target_year).alias("forecast_year"),
            count_if(year == target_year).alias("actual"),
        )
        for target_year in forecast.years
    ]
    sums = (
        explode_genres(
            filter_by_type(catalogue.titles, types).filter(
                is_training | forecast.holds("start_year")
            )
        )
        .groupBy("genre")
        .agg(
            count_if(is_training).alias("titles"),
            F.sum(when(is_training, 2 * year - twice_midpoint)).alias("moment"),
            array(*actual_counts).alias("actual_by_year"),
        )
        .filter(col("titles") > 0)
    )
    offset = 2 * col("forecast_year") - twice_midpoint
    prediction = (
        col("titles") / len(training.years) + col("moment") * offset / sum_of_squares
    )
    return sums.select("*", inline("actual_by_year")).select(
        "genre",
        "forecast_year",
        (2 * col("moment") / sum_of_squares).alias("slope"),
        greatest(prediction, lit(0.0)).alias("forecast_titles"),
        col("actual").alias("actual_titles"),
    )
