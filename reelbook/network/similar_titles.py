"""Find titles with similar crews."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    sha2,
    size,
    sort_array,
    unhex,
)

from reelbook.functions.lists import join_list, split_list
from reelbook.operators.similarity import find_similar_sets
from reelbook.operators.skew import salted_many_to_many_join
from reelbook.plans.credits import crew_members
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize


def similar_titles_by_crew(
    catalogue: Catalogue, min_similarity: float = 0.6, min_people: int = 3
) -> DataFrame:
    """Return all title pairs whose crews have a Jaccard similarity of at least ``min_similarity``.

    Identical crews are deduplicated before comparison. They are joined back to their titles only
    at the end, where each generated pair is a row of the result.
    """
    members = sort_array(crew_members())
    crew_id = unhex(sha2(join_list(members), 256))
    titles = materialize(
        catalogue.crew.filter(size(crew_members()) >= min_people).select(
            "tconst", crew_id.alias("id"), join_list(members).alias("members")
        )
    )
    crews = (
        titles.groupBy("id", "members")
        .count()
        .withColumn("items", split_list("members"))
    )
    self_pairs = crews.filter(col("count") > 1).select(
        "id", "id", size("items"), lit(1.0)
    )
    similar_crews = find_similar_sets(
        crews.select("id", "items"), Fraction(str(min_similarity))
    )

    pairs = materialize(similar_crews.union(self_pairs))
    for side in ("a", "b"):
        side_titles = titles.select("id", "tconst").toDF(f"id_{side}", f"title_{side}")
        pairs = salted_many_to_many_join(pairs, side_titles, [f"id_{side}"])
    return pairs.filter("id_a != id_b OR title_a < title_b").select(
        least("title_a", "title_b").alias("tconst_a"),
        greatest("title_a", "title_b").alias("tconst_b"),
        col("shared").alias("shared_people"),
        "similarity",
    )
