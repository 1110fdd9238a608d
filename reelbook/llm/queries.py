"""Queries that run the corpus operators with standard settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from reelbook.llm import (
    chunked_bpe,
    decontamination,
    quality,
    simhash,
    url_filter,
    vector_search,
)
from reelbook.llm.language import LanguageProfiles
from reelbook.llm.rows import fold
from reelbook.llm.token_shards import write_token_shards
from reelbook.llm.toxicity import ToxicityModel
from reelbook.llm.url_filter import ALLOW, BLOCK, SiteRule
from reelbook.llm.warc import write_archive
from reelbook.storage.snapshots import table_path

END_OF_DOCUMENT = 2

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def warc_bundles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC bundles, then read back the record metadata."""
    records = write_archive(read_table(spark, data_dir, "pages"), output_dir).records()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards, then read back their offsets, lengths and checksums."""
    docs = read_table(spark, data_dir, "documents")
    stored = write_token_shards(docs, END_OF_DOCUMENT, output_dir).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 embeddings by inner product for each vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantize("embedding", 256).alias("vector")
    )
    return vector_search.top_k_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_profiles(docs).identify(spark, "text")
    return docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to rules mined from weak labels."""
    pages = read_table(spark, data_dir, "pages")
    mined_rules = url_filter.mine_block_rules(url_filter.label_urls(pages, SITE_RULES))
    return url_filter.classify_urls(pages, SITE_RULES, mined_rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", model.score(spark, "text").alias("score"))
    return _select_predictions(scored, _is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    held_out = fold("doc_id", 3) == 1
    doc_features = quality.extract_quality_features(
        read_table(spark, data_dir, "documents")
    )
    model = quality.fit_quality_model(
        doc_features, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(quality.score_quality(doc_features, model), held_out)


def train_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train language profiles on ``docs``, excluding the held-out fifth."""
    return LanguageProfiles.learn(docs.filter(~_is_held_out()))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out fifth of ``labels``."""
    return ToxicityModel.learn(docs, labels.filter(~_is_held_out()))


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode documents as packed ``token_ids``, with SHA-256 digests of ids and decoded text."""
    return chunked_bpe.encode_documents(docs, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    return fold("doc_id", 5) == 0


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
