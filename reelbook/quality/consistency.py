"""Checks for referential integrity, invalid values and cross-table consistency."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from reelbook.defaults import PLAUSIBLE_YEARS
from reelbook.functions.lists import distinct_items, has_items
from reelbook.functions.years import Period
from reelbook.operators.combine import union_all
from reelbook.plans.credits import (
    explode_by_person,
    explode_by_role_and_person,
    get_dated_credits,
)
from reelbook.sources.catalogue import Catalogue

_COVERAGE_COLUMNS = ("no_year", "out_of_range", "no_genre", "unrated", "usable")


def dangling_references(catalogue: Catalogue) -> DataFrame:
    """Return ids missing from their parent table, with the number of rows referencing each.

    The analyses use inner joins, which silently drop these ids.
    """
    known_for = explode(distinct_items("known_for_titles"))
    title_refs_df = (
        catalogue.ratings.select(lit("rating_title"), "tconst")
        .union(catalogue.crew.select(lit("crew_title"), "tconst"))
        .union(catalogue.people.select(lit("known_for"), known_for))
    )
    person_refs_df = explode_by_role_and_person(catalogue.crew).select(
        "crew_role", "nconst"
    )
    return _find_unmatched_references(
        title_refs_df, catalogue.titles.select("tconst")
    ).union(
        _find_unmatched_references(person_refs_df, catalogue.people.select("nconst"))
    )


def implausible_values(catalogue: Catalogue) -> DataFrame:
    """Return one row per rule violation in titles, ratings and people. Nulls are not violations."""
    title_rules = {
        "adult_flag": ~col("is_adult").isin(0, 1),
        "ends_before_start": col("end_year") < col("start_year"),
        "no_runtime": col("runtime_minutes") <= 0,
    }
    rating_rules = {
        "rating_range": ~col("average_rating").between(1, 10),
        "no_votes": col("num_votes") <= 0,
    }
    person_rules = {
        "dies_before_birth": col("death_year") < col("birth_year"),
        "credited_before_birth": col("debut_year") < col("birth_year"),
    }
    debuts_df = (
        get_dated_credits(catalogue)
        .groupBy("nconst")
        .agg(F.min("start_year").alias("debut_year"))
    )
    people = catalogue.people.filter(isnotnull("birth_year")).join(
        debuts_df, "nconst", "left"
    )
    return union_all(
        [
            _find_rule_violations(catalogue.titles, "tconst", title_rules),
            _find_rule_violations(catalogue.ratings, "tconst", rating_rules),
            _find_rule_violations(people, "nconst", person_rules),
        ]
    )


def ranking_coverage(
    catalogue: Catalogue, years: Period = PLAUSIBLE_YEARS
) -> DataFrame:
    """Count titles eligible for the decade ranking, and exclusions by reason, per title type."""
    exclusion_reason = (
        when(isnull("start_year"), "no_year")
        .when(~years.holds("start_year"), "out_of_range")
        .when(~has_items("genres"), "no_genre")
    )
    titles = catalogue.titles.select(
        "tconst", "title_type", exclusion_reason.alias("obstacle")
    )
    rated_df = catalogue.ratings.select("tconst", lit("usable").alias("if_rated"))
    status = coalesce("obstacle", "if_rated", lit("unrated"))
    status_counts = [count_if(status == name).alias(name) for name in _COVERAGE_COLUMNS]
    return (
        titles.join(rated_df, "tconst", "left")
        .groupBy("title_type")
        .agg(count("*").alias("titles"), *status_counts)
    )


def known_for_check(catalogue: Catalogue) -> DataFrame:
    """Compare each credited person's known-for titles against their crew credits."""
    known_for = distinct_items("known_for_titles")
    known_for_df = catalogue.people.select(
        "nconst", explode(known_for).alias("tconst"), lit(True).alias("is_listed")
    )
    credits_df = explode_by_person(
        catalogue.crew.join(catalogue.ratings, "tconst", "left")
    )
    sort_key = struct(-col("num_votes").cast("long"), "tconst")
    credit_stats_df = (
        credits_df.join(known_for_df, ["nconst", "tconst"], "left")
        .groupBy("nconst")
        .agg(
            count("is_listed").alias("confirmed_titles"),
            F.min(when(isnotnull("num_votes"), sort_key))["tconst"].alias("top_title"),
        )
    )
    return catalogue.people.join(credit_stats_df, "nconst").select(
        "nconst",
        size(known_for).cast("long").alias("listed_titles"),
        "confirmed_titles",
        "top_title",
        array_contains(known_for, col("top_title")).alias("top_is_listed"),
    )


def _find_unmatched_references(
    refs_df: DataFrame, valid_ids_df: DataFrame
) -> DataFrame:
    """Count unmatched references per link and id, aggregating before the join to avoid skew."""
    return (
        refs_df.toDF("link_name", "missing_id")
        .groupBy("link_name", "missing_id")
        .agg(count("*").alias("source_rows"))
        .join(
            valid_ids_df.toDF("known_id"),
            col("missing_id") == col("known_id"),
            "left_anti",
        )
    )


def _find_rule_violations(
    df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.select(
        explode(violations).alias("rule_name"), col(key).alias("row_id")
    ).filter(isnotnull("rule_name"))
