"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and encode a corpus.

Every stage takes a session, the previous stage's output, and the data directory containing the
auxiliary tables. All stages except the last preserve the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelbook.llm import decontamination, language, queries, simhash, toxicity
from reelbook.session import session_builder
from reelbook.storage.scratch import save, scratch_scope
from reelbook.storage.snapshots import publish


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5."""
    model = queries.train_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the corpus's language profiles."""
    return language.filter_by_language(docs, queries.train_language_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs, with digests of the IDs and of the decoded text."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each intermediate result is written as Parquet to the shared checkpoint directory and read
    back, then deleted once the next stage has written its own checkpoint.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoint = None
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        previous_checkpoint = checkpoint
        checkpoint = save(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous_checkpoint:
            previous_checkpoint.discard()
    return final_stage(spark, docs, sf_dir)


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline, and publish its result as the table ``encoded_documents``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="the folder to publish in")
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    with scratch_scope(spark):
        publish("encoded_documents", run(spark, args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
