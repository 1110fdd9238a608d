"""Diffs between a release and the stored tables, for editors to review before merging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from reelbook.functions.lists import distinct_items
from reelbook.plans.credits import ROLE_COLUMNS
from reelbook.releases.merging import compare_with_release
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import CREW, TITLES
from reelbook.sources.release import Release


def title_diff(catalogue: Catalogue, release: Release) -> DataFrame:
    """Return the ``added``, ``missing`` and ``changed`` titles, with the columns that changed."""
    is_updated = col("outcome") == "updated"
    change_type = (
        when(is_updated, "changed")
        .when(col("outcome") == "inserted", "added")
        .otherwise("missing")
    )
    changed_columns = [
        when(is_updated & ~col(f"before.{name}").eqNullSafe(col(f"after.{name}")), name)
        for name in TITLES.columns[1:]
    ]
    return (
        compare_with_release(catalogue, release, TITLES)
        .filter(col("outcome") != "unchanged")
        .select(
            "tconst",
            change_type.alias("change_type"),
            array_compact(array(*changed_columns)).alias("changed_columns"),
        )
    )


def credit_diff(catalogue: Catalogue, release: Release) -> DataFrame:
    """Return ``added`` and ``removed`` credits for stored titles with a usable release record."""
    changes = []
    for role, column in ROLE_COLUMNS.items():
        before = distinct_items(f"before.{column}")
        after = distinct_items(f"after.{column}")
        for change_type, left, right in (
            ("added", after, before),
            ("removed", before, after),
        ):
            changes.append(
                struct(
                    lit(role).alias("crew_role"),
                    lit(change_type).alias("change_type"),
                    array_except(left, right).alias("people"),
                )
            )
    return (
        compare_with_release(catalogue, release, CREW)
        .filter(col("outcome") == "updated")
        .select("tconst", inline(array(*changes)))
        .select("tconst", "crew_role", explode("people").alias("nconst"), "change_type")
    )
