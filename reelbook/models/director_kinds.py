"""K-means clustering of directors by genre profile."""

import math
from dataclasses import replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from reelbook.functions.lists import has_items
from reelbook.operators.ordering import with_row_number
from reelbook.operators.skew import salted_join
from reelbook.plans.credits import explode_by_person
from reelbook.plans.titles import explode_genres_with_overall
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import MaterializedTable, materialize, save

_DIRECTORS_PER_PARTITION = 50_000
_SEED = 1
_SPARSE_VECTOR_TYPE = 0


def genre_profiles(catalogue: Catalogue, min_titles: int = 5) -> DataFrame:
    """Return the ``share`` of titles per ``genre`` for directors with at least ``min_titles``."""
    title_crews = catalogue.titles.filter(has_items("genres")).join(
        catalogue.crew, "tconst"
    )
    counts = (
        explode_genres_with_overall(explode_by_person(title_crews, ["director"]))
        .groupBy("nconst", "genre")
        .count()
    )
    return materialize(
        counts.withColumn("titles", F.max("count").over(Window.partitionBy("nconst")))
        .filter(isnotnull("genre") & (col("titles") >= min_titles))
        .select(
            "nconst", "titles", "genre", (col("count") / col("titles")).alias("share")
        )
    )


def cluster_directors(profiles: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Assign a k-means ``cluster_no`` to each director in the output of ``genre_profiles``."""
    vectors = _vectorize_profiles(profiles)
    if not vectors.count:
        return vectors.rows.select("nconst", "titles", lit(0).alias("cluster_no"))
    # Initial centroids are sampled per partition, so partitioning and order must be deterministic.
    n_partitions = math.ceil(vectors.count / _DIRECTORS_PER_PARTITION)
    sorted_vectors = vectors.rows.repartition(
        n_partitions, "nconst"
    ).sortWithinPartitions("nconst")
    # The block solver fails if there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=n_clusters,
        seed=_SEED,
        maxIter=100,
        tol=1e-3,
        solver="row",
        predictionCol="cluster_no",
    )
    return k_means.fit(sorted_vectors).transform(vectors.rows).drop("features")


def describe_clusters(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each cluster's number of ``directors`` and its centroid, as one row per genre."""
    cluster_sizes = assignments.groupBy("cluster_no").agg(count("*").alias("directors"))
    mean_share = (col("shares") / col("directors")).alias("mean_share")
    return (
        profiles.join(assignments, "nconst")
        .groupBy("cluster_no", "genre")
        .agg(F.sum("share").alias("shares"))
        .join(cluster_sizes, "cluster_no")
        .select("cluster_no", "directors", "genre", mean_share)
    )


def _vectorize_profiles(profiles: DataFrame) -> MaterializedTable:
    """Encode each director's shares as a sparse ``features`` vector, one dimension per genre."""
    genre_counts = save(profiles.groupBy("genre").count())
    genre_indices = with_row_number(
        genre_counts.rows, [desc("count"), "genre"], "number"
    ).select("genre", (col("number") - 1).cast("int").alias("place"))
    entries = sort_array(collect_list(struct("place", "share")))
    # No built-in function creates a sparse vector, so write its Parquet layout and read it back.
    vector_struct = struct(
        lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        lit(genre_counts.count).alias("size"),
        entries["place"].alias("indices"),
        entries["share"].alias("values"),
    )
    table = save(
        salted_join(profiles, materialize(genre_indices), ["genre"])
        .groupBy("nconst", "titles")
        .agg(vector_struct.alias("features"))
    )
    schema = table.rows.drop("features").schema.add("features", VectorUDT())
    return replace(
        table, rows=profiles.sparkSession.read.schema(schema).parquet(table.path)
    )
