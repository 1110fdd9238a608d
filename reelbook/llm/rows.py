"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    translate,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid conflicts with other columns."""
    return docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    # Match the stored key type, so that joining to stored keys needs no cast or extra shuffle.
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    copy_index = explode(sequence(lit(1), col(count_col)))
    return df.withColumn(count_col, copy_index).drop(count_col)


def fold(doc_id: Column | str, n_folds: int) -> Column:
    """Assign a fold as the id string's CRC-32 modulo ``n_folds``. A null id is treated as empty."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return crc32(coalesce(doc_id.cast("string"), lit("")).cast("binary")) % n_folds


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    binarized = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
    )
    return binarized.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
