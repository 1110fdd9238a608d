"""Transformations that link people to the titles they are credited on.

Join crew to titles before exploding into credits: title ids are unique, so that join can't be
skewed. For the same reason, join to people only after aggregating by person.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from reelbook.functions.lists import SEPARATOR, distinct_items
from reelbook.functions.years import Period, in_any_period
from reelbook.sources.catalogue import Catalogue

# Maps each role to the crew column that lists its person ids.
ROLE_COLUMNS = {"director": "directors", "writer": "writers"}
ROLES = tuple(ROLE_COLUMNS)


def crew_members(roles: Sequence[str] = ROLES) -> Column:
    """Return an array of the distinct person ids that a crew row lists in any of ``roles``."""
    return distinct_items(*(ROLE_COLUMNS[role] for role in roles))


def explode_by_person(crew: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Explode each crew row to one row per distinct ``nconst`` credited in any of ``roles``."""
    return crew.withColumn("nconst", explode(crew_members(roles))).drop(
        *ROLE_COLUMNS.values()
    )


def explode_by_role_and_person(crew: DataFrame) -> DataFrame:
    """Explode each crew row by ``crew_role`` and ``nconst``, with the id's list ``position``."""
    role_structs = [
        struct(lit(role).alias("crew_role"), col(role_col).alias("_people"))
        for role, role_col in ROLE_COLUMNS.items()
    ]
    return (
        crew.select("*", inline(array(*role_structs)))
        .select("*", posexplode(distinct_items("_people")).alias("position", "nconst"))
        .drop("_people", *ROLE_COLUMNS.values())
    )


def get_dated_credits(
    catalogue: Catalogue, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Return credits (``tconst``, ``nconst``) with a ``start_year``, optionally in ``periods``."""
    titles = catalogue.titles.select("tconst", "start_year").filter(
        isnotnull("start_year")
    )
    if periods is not None:
        titles = titles.filter(in_any_period("start_year", periods))
    # Roles don't matter here, so merge writers into the directors column to reduce shuffle size.
    role_cols = list(ROLE_COLUMNS.values())
    all_crew_ids = concat_ws(SEPARATOR, *role_cols).alias(ROLE_COLUMNS["director"])
    crew = catalogue.crew.dropna(how="all", subset=role_cols).select(
        "tconst", all_crew_ids
    )
    return explode_by_person(titles.join(crew, "tconst"), ["director"])


def filter_named_people(people: DataFrame) -> DataFrame:
    """Return ``nconst`` and ``primary_name`` for people with a non-null name."""
    return people.select("nconst", "primary_name").filter(
        col("primary_name").isNotNull()
    )


def join_person_names(df: DataFrame, people: DataFrame) -> DataFrame:
    """Add ``primary_name`` after ``nconst``, dropping rows with an unmatched id or a null name."""
    other_cols = [name for name in df.columns if name != "nconst"]
    return df.join(filter_named_people(people), "nconst").select(
        "nconst", "primary_name", *other_cols
    )
