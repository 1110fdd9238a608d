"""Bridge tables that normalize the catalogue's list columns to one row per item."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
)

from reelbook.functions.lists import distinct_items
from reelbook.operators.skew import salted_join
from reelbook.plans.credits import ROLE_COLUMNS, filter_named_people
from reelbook.sources.catalogue import Catalogue


def title_genre_bridge(catalogue: Catalogue) -> DataFrame:
    """Return one row per title and genre, numbered in order of first occurrence."""
    titles = catalogue.titles.select("tconst", distinct_items("genres").alias("genres"))
    exploded_df = titles.withColumn("genre_count", size("genres")).select(
        "tconst", "genre_count", posexplode_outer("genres").alias("position", "genre")
    )
    return exploded_df.filter(isnotnull("genre")).select(
        "tconst", "genre", (col("position") + 1).alias("genre_no"), "genre_count"
    )


def crew_credit_bridge(catalogue: Catalogue) -> DataFrame:
    """Return one row per title and credited person, with role flags and the name if known."""
    directors = col("directors")
    writers = col("writers")
    ids_by_role_flags = {
        (True, False): array_except(directors, writers),
        (True, True): array_intersect(directors, writers),
        (False, True): array_except(writers, directors),
    }
    role_structs = [
        struct(
            person_ids.alias("people"),
            lit(is_director).alias("is_director"),
            lit(is_writer).alias("is_writer"),
        )
        for (is_director, is_writer), person_ids in ids_by_role_flags.items()
    ]
    credits_df = (
        catalogue.crew.withColumns(
            {name: distinct_items(name) for name in ROLE_COLUMNS.values()}
        )
        .select("tconst", inline(array(*role_structs)))
        .select("tconst", explode("people").alias("nconst"), "is_director", "is_writer")
    )
    named_credits_df = salted_join(
        credits_df, filter_named_people(catalogue.people), ["nconst"], "left"
    )
    return named_credits_df.select(*credits_df.columns, "primary_name")
