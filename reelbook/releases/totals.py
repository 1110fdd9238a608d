"""Stored totals for the decade ranking, updated incrementally from each new ratings file.

A snapshot holds the totals and the ratings they were computed from. Each new file is compared with
those ratings, and only the titles that changed are joined to their genres.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from reelbook.operators.combine import sum_by
from reelbook.rankings.genres import genre_decade_totals, with_weighted_avg
from reelbook.releases.merging import compare_with_release, apply_ratings_upsert
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import RATINGS
from reelbook.sources.release import Release
from reelbook.storage.scratch import save
from reelbook.storage.snapshots import publishing, read_published

TOTALS_TABLE = "genre_decade_totals"
_GROUP_KEYS = ["decade", "genre"]


def initialize_totals(
    spark: SparkSession, catalogue: Catalogue, totals_dir: str
) -> None:
    """Compute and publish the initial totals from the catalogue's ratings."""
    totals = with_weighted_avg(genre_decade_totals(catalogue.titles, catalogue.ratings))
    totals = totals.withColumn("previous_avg", col("weighted_avg"))
    with publishing(spark, totals_dir) as snapshot:
        snapshot.write_all({TOTALS_TABLE: totals, RATINGS.table: catalogue.ratings})


def apply_ratings_file(
    titles: DataFrame, release: Release, totals_dir: str
) -> DataFrame:
    """Apply the file's inserts and updates to the stored totals, and return the result.

    ``titles`` must match those used to initialize the totals. ``previous_avg`` is a group's rating
    before the last file that changed anything, so applying a file is idempotent.
    """
    spark = release.spark
    stored = read_published(spark, totals_dir, TOTALS_TABLE)
    is_changed = col("outcome").isin("inserted", "updated")
    diff = save(
        compare_with_release(Catalogue.read(spark, totals_dir), release, RATINGS),
        changes=count_if(is_changed),
    )
    if not diff.measures["changes"]:
        return stored

    changes = diff.rows.filter(is_changed)
    additions = changes.select("tconst", "after.*", lit(1).alias("sign"))
    retractions = changes.dropna(subset="before").select("tconst", "before.*", lit(-1))
    delta = genre_decade_totals(titles, additions.union(retractions))
    totals = with_weighted_avg(
        sum_by(stored.select(*delta.columns).union(delta), _GROUP_KEYS)
    )
    previous = stored.select(*_GROUP_KEYS, col("weighted_avg").alias("previous_avg"))
    tables = {
        TOTALS_TABLE: totals.join(previous, _GROUP_KEYS, "left"),
        RATINGS.table: apply_ratings_upsert(diff.rows).drop("outcome"),
    }
    with publishing(spark, totals_dir) as snapshot:
        return snapshot.write_all(tables)[TOTALS_TABLE]
