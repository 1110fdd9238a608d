"""Synthetic texts and small tables for the corpus operator tests."""

import os
import random
from collections.abc import Callable
from pathlib import Path

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from reelbook.definitions import load_sql_definition
from tests.support import assert_same_rows, frame, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "words",
    "position",
    "fingerprint",
    "score",
    "label",
    "copies",
    "tokens",
    "document",
    "chunk",
    "payload",
    "host",
    "verdict",
    "shard",
    "inputs",
    "_part",
    "a.b",
)

# Synthetic cases: unusual whitespace, combining marks, non-Latin scripts, special tokens, no words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "It's 12:30, isn't it?! We'll see...",
    "Café ́alone ÉTÉ İstanbul ΟΔΟΣ straße",
    "no break wide\u0085next\x1cfield\x0bvertical\x00null​zero",
    "日本語の文章" * 300,
    "\U0001f600\U0001f680 \U00020000 emoji " * 80,
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> " * 40,
    "a" * 5000,
    "1234567890 " * 200,
]


def for_any_texts(test: Callable) -> Callable:
    """Run a property-based test on ``texts`` lists that mix plain words with arbitrary Unicode."""
    fragments = st.one_of(
        st.sampled_from(["ba", "Ko", "'s", "ooo", "<|endoftext|>", *" \n\t.-013$@!*"]),
        st.characters(categories=["No", "Nl", "Mn", "Zs", "Cc", "Lt"]),
        st.characters(codec="utf-8"),
    )
    texts = st.lists(
        st.lists(fragments, max_size=60).map("".join), min_size=1, max_size=4
    )
    return settings(deadline=None, derandomize=True, database=None)(
        given(texts=texts)(test)
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ko mi tu re sha len dor vi po"
) -> str:
    """Generate deterministic text of synthetic words with punctuation and line breaks."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_documents() -> list[tuple]:
    """Build rows with edge-case and very long texts, null and duplicate ids, and a duplicate row."""
    rows = [*enumerate(EDGE_CASE_TEXTS, 1000), (2000, generate_text(2000, 60_000))]
    rows += [
        (None, generate_text(1, 30)),
        (None, None),
        (2001, generate_text(2, 40)),
        (2001, generate_text(3, 40)),
    ]
    return [
        *rows,
        (2002, generate_text(4, 300)),
        (2002, generate_text(4, 300)),
        (-7, generate_text(5, 12)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that conflict with internal names."""
    return with_conflicting_columns(frame(spark, schema, rows).repartition(3))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return b"".join(token.to_bytes(4, "little") for token in ids)


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that schema and rows match the DuckDB result of the corpus SQL definition ``name``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(
                str(Path(data_dir) / f"{table}.parquet")
            ).create_view(table)
        expected = connection.sql(load_sql_definition(name)).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, collect_tuples(expected))
