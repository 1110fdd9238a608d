"""A small, referentially consistent sample of the catalogue for test runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelbook.operators.combine import union_all
from reelbook.plans.credits import explode_by_person
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import CREW, LAYOUTS, PEOPLE, RATINGS, TITLES
from reelbook.storage.snapshots import publishing

_NUM_HASH_BUCKETS = 1_000_000


def sample_catalogue(catalogue: Catalogue, share: float = 0.1) -> Catalogue:
    """Sample a fraction of the titles, keeping only their ratings, crew rows and credited people.

    Sampling is by hash of the title id, so it is deterministic across reruns and releases, and a
    larger sample is a superset of every smaller one.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, not {share}")
    is_sampled = pmod(xxhash64("tconst"), lit(_NUM_HASH_BUCKETS)) < round(
        share * _NUM_HASH_BUCKETS
    )
    titles = catalogue.titles.filter(is_sampled)
    # Filter both sides before joining so that only sampled rows are shuffled.
    ratings = catalogue.ratings.filter(is_sampled).join(titles, "tconst", "left_semi")
    crew = catalogue.crew.filter(is_sampled).join(titles, "tconst", "left_semi")
    credited_ids_df = explode_by_person(crew).select("nconst").distinct()
    people = catalogue.people.join(credited_ids_df, "nconst", "left_semi")
    return Catalogue.of({TITLES: titles, RATINGS: ratings, CREW: crew, PEOPLE: people})


def publish_sample(
    spark: SparkSession,
    catalogue: Catalogue,
    output_dir: str | None,
    share: float = 0.1,
) -> DataFrame:
    """Publish the four sampled tables and return the table name and id of every row written."""
    sample = sample_catalogue(catalogue, share)
    with publishing(spark, output_dir) as snapshot:
        written_tables = snapshot.write_all(
            {layout.table: sample.table(layout) for layout in LAYOUTS}
        )
    return union_all(
        written_tables[layout.table].select(
            lit(layout.table).alias("table_name"), col(layout.key).alias("row_id")
        )
        for layout in LAYOUTS
    )
