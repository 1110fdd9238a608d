"""Clean the catalogue by deduplicating titles and removing dangling references."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from reelbook.functions.lists import distinct_items, join_list
from reelbook.operators.combine import union_all
from reelbook.operators.sizing import join_filtered_subset
from reelbook.operators.skew import salted_join
from reelbook.plans.credits import ROLE_COLUMNS
from reelbook.publishing.export import format_release_line
from reelbook.quality.title_duplicates import duplicate_titles
from reelbook.releases.quarantine import QUARANTINE_TABLE
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import CREW, LAYOUTS, PEOPLE, RATINGS, TITLES, TableLayout
from reelbook.storage.scratch import materialize
from reelbook.storage.snapshots import publishing

MERGED_TITLES_TABLE = "folded_titles"

_CREW_LIST_COLUMNS = list(ROLE_COLUMNS.values())
_KNOWN_FOR_COLUMN = "known_for_titles"


def publish_clean_catalogue(
    spark: SparkSession, catalogue: Catalogue, output_dir: str | None
) -> DataFrame:
    """Publish the cleaned tables and return their rows formatted as release lines.

    Duplicate titles are merged into a canonical id (the smallest), which gets their most-voted
    rating and combined crew. References are remapped to that id. Empty, duplicate and unknown list
    items are removed, as are rows for unknown titles. The snapshot also includes the id mapping
    (``folded_titles``) and the orphan rows and dangling references (``quarantine``).
    """
    duplicates_df = materialize(
        duplicate_titles(catalogue).filter("tconst != kept_tconst")
    )
    id_mapping_df = materialize(
        join_filtered_subset(
            catalogue.titles.select("tconst"), duplicates_df, "tconst", "left"
        ).select("tconst", coalesce("kept_tconst", "tconst").alias("kept"))
    )
    ratings, crew = (
        materialize(df.join(id_mapping_df, "tconst", "left"))
        for df in (catalogue.ratings, catalogue.crew)
    )
    valid_crew_df = crew.filter(isnotnull("kept"))
    people = catalogue.people.withColumn("kept", col("nconst"))
    credits_df = _resolve_list_references(
        valid_crew_df, CREW, _CREW_LIST_COLUMNS, people.select("nconst", "kept")
    )
    known_for_df = _resolve_list_references(
        people, PEOPLE, [_KNOWN_FOR_COLUMN], id_mapping_df
    )
    tables = {
        TITLES.table: join_filtered_subset(
            catalogue.titles, duplicates_df, "tconst", "left_anti"
        ),
        RATINGS.table: _select_most_voted_ratings(ratings),
        CREW.table: _rebuild_list_columns(
            valid_crew_df.select("kept").distinct(),
            credits_df,
            CREW,
            _CREW_LIST_COLUMNS,
        ),
        PEOPLE.table: _rebuild_list_columns(
            people.drop(_KNOWN_FOR_COLUMN), known_for_df, PEOPLE, [_KNOWN_FOR_COLUMN]
        ),
        MERGED_TITLES_TABLE: duplicates_df.select("tconst", "kept_tconst"),
        QUARANTINE_TABLE: union_all(
            [
                _find_orphan_rows(ratings, RATINGS),
                _find_orphan_rows(crew, CREW),
                _find_dangling_references(credits_df, CREW),
                _find_dangling_references(known_for_df, PEOPLE),
            ]
        ),
    }
    with publishing(spark, output_dir) as snapshot:
        written_tables = snapshot.write_all(tables)
    return union_all(
        written_tables[layout.table].select(
            *_lineage_columns(layout), format_release_line(layout).alias("raw_line")
        )
        for layout in LAYOUTS
    )


def _select_most_voted_ratings(ratings: DataFrame) -> DataFrame:
    sort_key = struct(-col("num_votes").cast("long"), *RATINGS.columns)
    return (
        ratings.filter(isnotnull("kept"))
        .groupBy(col("kept"))
        .agg(F.min(sort_key).alias("best"))
        .select(col("kept").alias("tconst"), "best.average_rating", "best.num_votes")
    )


def _resolve_list_references(
    df: DataFrame, layout: TableLayout, list_cols: list[str], id_mapping_df: DataFrame
) -> DataFrame:
    """Explode ``list_cols`` and map each ``item`` to its ``target`` id, or null if unmatched."""
    list_structs = [
        struct(lit(name).alias("list"), distinct_items(name).alias("all"))
        for name in list_cols
    ]
    items_df = df.select(layout.key, "kept", inline(array(*list_structs))).select(
        layout.key, "kept", "list", posexplode("all").alias("position", "item")
    )
    return materialize(
        salted_join(items_df, id_mapping_df.toDF("item", "target"), ["item"], "left")
    )


def _rebuild_list_columns(
    df: DataFrame, items_df: DataFrame, layout: TableLayout, list_cols: list[str]
) -> DataFrame:
    """Re-key rows by ``kept`` and rebuild lists from resolved ids in order of first occurrence."""

    def build_list_column(name: str) -> Column:
        references = collect_list(when(col("list") == name, struct("first", "target")))
        return nullif(join_list(sort_array(references)["target"]), lit("")).alias(name)

    lists_df = (
        items_df.filter(isnotnull("target"))
        .groupBy("kept", "list", "target")
        .agg(F.min(struct(layout.key, "position")).alias("first"))
        .groupBy("kept")
        .agg(*map(build_list_column, list_cols))
    )
    joined_df = df.join(lists_df, "kept", "left").withColumn(layout.key, col("kept"))
    return joined_df.select(*layout.columns)


def _find_orphan_rows(df: DataFrame, layout: TableLayout) -> DataFrame:
    return df.filter(isnull("kept")).select(
        *_lineage_columns(layout),
        lit("tconst").alias("column_name"),
        col("tconst").alias("unknown_id"),
        format_release_line(layout).alias("raw_line"),
    )


def _find_dangling_references(items_df: DataFrame, layout: TableLayout) -> DataFrame:
    return items_df.filter(isnull("target")).select(
        *_lineage_columns(layout),
        col("list").alias("column_name"),
        col("item").alias("unknown_id"),
        lit(None).cast("string").alias("raw_line"),
    )


def _lineage_columns(layout: TableLayout) -> list[Column]:
    return [lit(layout.table).alias("table_name"), col(layout.key).alias("row_id")]
