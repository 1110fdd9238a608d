"""Denormalized title profiles, partitioned by decade with support for partition overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from reelbook.functions.lists import distinct_items
from reelbook.functions.years import decade
from reelbook.operators.combine import union_all
from reelbook.operators.skew import salted_join
from reelbook.plans.credits import (
    ROLES,
    explode_by_role_and_person,
    filter_named_people,
)
from reelbook.sources.catalogue import Catalogue
from reelbook.storage import files
from reelbook.storage.versions import VersionStore

_COLUMN_TYPES = {
    "tconst": "string",
    "title_type": "string",
    "primary_title": "string",
    "start_year": "int",
    "decade": "int",
    "average_rating": "decimal(3,1)",
    "num_votes": "int",
    "genres": "array<string>",
    "director_names": "array<string>",
    "writer_names": "array<string>",
}

# Spark's partition value for nulls. This partition holds the titles with no start year.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_title_profiles(
    catalogue: Catalogue, decades: Sequence[int | None] | None = None
) -> DataFrame:
    """Return titles with their rating, genres and crew names, optionally limited to ``decades``."""
    titles = catalogue.titles.withColumns(
        {"decade": decade("start_year"), "genres": distinct_items("genres")}
    )
    crew = catalogue.crew
    if decades is not None:
        partition_value = coalesce(col("decade").cast("string"), lit(_NULL_PARTITION))
        titles = titles.filter(partition_value.isin(_format_partition_values(decades)))
        crew = crew.join(titles, "tconst", "left_semi")
    empty_array = array().cast("array<string>")
    return (
        titles.join(catalogue.ratings, "tconst", "left")
        .join(_collect_crew_names(crew, catalogue.people), "tconst", "left")
        .withColumns(
            {f"{role}_names": coalesce(f"{role}_names", empty_array) for role in ROLES}
        )
        .select(*_COLUMN_TYPES)
    )


def publish_profiles(
    spark: SparkSession,
    catalogue: Catalogue,
    profiles_dir: str,
    decades: Sequence[int | None] | None = None,
) -> None:
    """Publish all partitions, or only ``decades``, where a None entry selects undated titles."""
    version_store = VersionStore(spark, profiles_dir)
    step = version_store.next_step()
    with version_store.writing(0 if decades is None else step, step) as version_dir:
        build_title_profiles(catalogue, decades).write.partitionBy("decade").parquet(
            version_dir
        )
        # A decade with no titles left needs an empty partition to supersede its previous version.
        for value in _format_partition_values(decades or ()):
            files.make_folder(spark, files.child(version_dir, f"decade={value}"))


def read_profiles(spark: SparkSession, profiles_dir: str) -> DataFrame:
    """Read the published profiles, using the latest version of each decade partition."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _COLUMN_TYPES.items()
    )
    dfs, seen = [], set()
    for version in reversed(VersionStore(spark, profiles_dir).live()):
        partitions = {
            n for n in files.list_names(spark, version.path) if n.startswith("decade=")
        }
        partition_dirs = [
            files.child(version.path, name) for name in sorted(partitions - seen)
        ]
        if partition_dirs or not dfs:
            reader = spark.read.schema(schema).option("basePath", version.path)
            dfs.append(reader.parquet(*partition_dirs))
        seen |= partitions
    if not dfs:
        raise FileNotFoundError(
            f"no title profiles have been published in {profiles_dir}"
        )
    return union_all(dfs).select(*_COLUMN_TYPES)


def _collect_crew_names(crew: DataFrame, people: DataFrame) -> DataFrame:
    """Collect each title's crew names by role. Group size is bounded by the source crew row."""
    named_credits_df = salted_join(
        explode_by_role_and_person(crew), filter_named_people(people), ["nconst"]
    )
    indexed_name = struct("position", "primary_name")
    name_arrays = [
        sort_array(collect_list(when(col("crew_role") == role, indexed_name)))
        .getField("primary_name")
        .alias(f"{role}_names")
        for role in ROLES
    ]
    return named_credits_df.groupBy("tconst").agg(*name_arrays)


def _format_partition_values(decades: Sequence[int | None]) -> list[str]:
    return [_NULL_PARTITION if value is None else str(value) for value in decades]
