"""Detect titles recorded under multiple ids, which are double-counted in every ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, sort_array, trim

from reelbook.functions.lists import distinct_items, has_items, join_list
from reelbook.functions.names import plain_name
from reelbook.operators.skew import join_group_aggregates
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize

_DEDUP_KEYS = ["plain_name", "title_type", "start_year", "directors"]


def duplicate_titles(catalogue: Catalogue) -> DataFrame:
    """Find titles with the same name, type, year and directors, and the canonical id for each.

    Matching ignores case and whitespace in the name, and the order of the directors.
    """
    titles = (
        catalogue.titles.filter(trim("primary_title") != "")
        .filter(isnotnull("title_type") & isnotnull("start_year"))
        .withColumn("plain_name", plain_name("primary_title"))
    )
    title_directors = catalogue.crew.filter(has_items("directors")).select(
        "tconst", join_list(sort_array(distinct_items("directors"))).alias("directors")
    )
    return join_group_aggregates(
        materialize(
            titles.join(title_directors, "tconst").select("tconst", *_DEDUP_KEYS)
        ),
        _DEDUP_KEYS,
        F.min("tconst").alias("kept_tconst"),
        count("*").alias("group_size"),
        having=col("group_size") > 1,
    ).drop(*_DEDUP_KEYS)
