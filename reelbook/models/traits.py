"""Extract categorical title features: type, genres, crew and title words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from reelbook.functions.lists import distinct_items, join_list
from reelbook.functions.names import distinct_words
from reelbook.plans.credits import crew_members


def explode_title_features(
    titles: DataFrame, feature_types: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Explode titles joined to their crew into one row per ``tconst``, ``kind`` and ``trait``."""
    feature_structs = [
        struct(lit(kind).alias("kind"), _get_feature_values(kind).alias("traits"))
        for kind in feature_types
    ]
    return titles.select(
        "tconst", *passthrough_cols, inline(array(*feature_structs))
    ).select("tconst", *passthrough_cols, "kind", explode("traits").alias("trait"))


def _get_feature_values(feature_type: str) -> Column:
    match feature_type:
        case "type":
            # A null type is its own category, so every title has at least one feature.
            return array(coalesce("title_type", lit("")))
        case "genre":
            return distinct_items("genres")
        case "genre_mix":
            genres = sort_array(distinct_items("genres"))
            return when(size(genres) > 1, array(join_list(genres)))
        case "director":
            return distinct_items("directors")
        case "writer":
            return distinct_items("writers")
        case "person":
            return crew_members()
        case "word":
            return distinct_words("primary_title", "original_title")
    raise ValueError(f"unknown kind of trait: {feature_type}")
