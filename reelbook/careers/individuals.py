"""Per-person career metrics over time.

Credits are pre-aggregated by person and year before applying window functions, so each window
partition has at most one row per year, even for the most credited person.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lag,
    sort_array,
    when,
    zeroifnull,
)

from reelbook.defaults import ACCLAIM_THRESHOLDS, PLAUSIBLE_YEARS
from reelbook.functions.ratings import (
    AcclaimThresholds,
    mean_rating_from_tenths,
    rating_tenths,
)
from reelbook.functions.years import Period
from reelbook.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions
from reelbook.plans.credits import (
    join_person_names,
    explode_by_person,
    get_dated_credits,
)
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize, save

_PERSON_YEAR = ["nconst", "start_year"]


def aggregate_titles_per_year(credits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the ``titles`` count and any ``extra_aggs`` per person and credited year."""
    return credits.groupBy(*_PERSON_YEAR).agg(count("*").alias("titles"), *extra_aggs)


def filmographies(catalogue: Catalogue) -> DataFrame:
    """Return each named person's title IDs per year, with a running total of their titles.

    The ID lists, running totals and name join share one shuffle by person. Hot keys are handled
    separately, so a task never holds more than one year (one output row) of their title IDs.
    """
    title_ids = sort_array(collect_list("tconst")).alias("title_ids")
    running_total = F.sum("titles").over(
        Window.partitionBy("nconst").orderBy("start_year")
    )
    # AQE would coalesce partitions by shuffle size, which is far below the lists' in-memory size.
    partitions = get_shuffle_partitions(catalogue.crew.sparkSession)

    def aggregate_by_person(credits: DataFrame, people: DataFrame) -> DataFrame:
        yearly = aggregate_titles_per_year(
            credits.repartition(partitions, "nconst"), title_ids
        )
        return join_person_names(
            yearly.withColumn("titles_so_far", running_total), people
        )

    def aggregate_hot_keys(credits: DataFrame, people: DataFrame) -> DataFrame:
        totals = aggregate_titles_per_year(credits).withColumn(
            "titles_so_far", running_total
        )
        lists = (
            credits.repartition(partitions, *_PERSON_YEAR)
            .groupBy(*_PERSON_YEAR)
            .agg(title_ids)
        )
        return join_person_names(totals, people).join(lists, _PERSON_YEAR)

    credits, people = get_dated_credits(catalogue), catalogue.people
    if hot_keys := find_hot_keys(explode_by_person(catalogue.crew), "nconst"):
        credits, is_hot = materialize(credits), col("nconst").isin(hot_keys)
        hot_rows = aggregate_hot_keys(
            materialize(credits.filter(is_hot)), people.filter(is_hot)
        )
        result = aggregate_by_person(credits.filter(~is_hot), people).unionByName(
            hot_rows
        )
    else:
        result = aggregate_by_person(credits, people)
    return result.select(
        "nconst", "primary_name", "start_year", "title_ids", "titles_so_far"
    )


def career_summary(catalogue: Catalogue, years: Period = PLAUSIBLE_YEARS) -> DataFrame:
    """Return each person's first and last year, longest active streak and longest gap."""
    year = col("start_year")
    career_window = Window.partitionBy("nconst").orderBy("start_year")
    streak_start = F.max(when(~col("break_before").eqNullSafe(0), year)).over(
        career_window
    )
    return (
        aggregate_titles_per_year(get_dated_credits(catalogue, [years]))
        .withColumn("break_before", year - lag(year).over(career_window) - 1)
        .withColumn("streak", year - streak_start + 1)
        .groupBy("nconst")
        .agg(
            F.sum("titles").alias("titles"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            count("*").cast("int").alias("active_years"),
            F.max("streak").alias("longest_streak"),
            zeroifnull(F.max("break_before")).alias("longest_break"),
        )
    )


def director_track_record(
    catalogue: Catalogue, thresholds: AcclaimThresholds = ACCLAIM_THRESHOLDS
) -> DataFrame:
    """For each dated title and director, compute the director's stats over strictly prior years.

    The title's own year and later years are excluded to avoid leakage in model features.
    """
    titles = catalogue.titles.select("tconst", "start_year").filter(
        isnotnull("start_year")
    )
    crew = titles.join(catalogue.crew, "tconst").join(
        catalogue.ratings, "tconst", "left"
    )
    credits = materialize(explode_by_person(crew, ["director"]))
    yearly_totals = credits.groupBy(*_PERSON_YEAR).agg(
        count("*").alias("titles"),
        count_if(thresholds.reached()).alias("acclaimed"),
        count("average_rating").alias("rated"),
        F.sum(rating_tenths()).alias("tenths"),
    )
    career_window = Window.partitionBy("nconst").orderBy("start_year")
    prior_years = career_window.rowsBetween(Window.unboundedPreceding, -1)
    year = col("start_year").cast("long")
    feature_columns = {
        "earlier_titles": zeroifnull(F.sum("titles").over(prior_years)),
        "earlier_acclaimed": zeroifnull(F.sum("acclaimed").over(prior_years)),
        "earlier_avg": mean_rating_from_tenths(
            F.sum("tenths").over(prior_years), F.sum("rated").over(prior_years)
        ),
        "years_since_last": year - lag(year).over(career_window),
    }
    stats = save(yearly_totals.withColumns(feature_columns), most=F.max("titles"))
    hot_keys = HotKeys(
        stats.rows, _PERSON_YEAR, weight="titles", largest=stats.measures["most"]
    )
    joined = hot_keys.join(credits.select("tconst", *_PERSON_YEAR), stats.rows)
    return joined.select("tconst", *_PERSON_YEAR, *feature_columns)
