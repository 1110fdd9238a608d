"""Tests that each corpus pipeline stage removes exactly the documents it targets."""

import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from reelbook.llm.queries import read_table
from reelbook.storage.scratch import materialize
from reelbook.storage.snapshots import read_published
from tests.llm.support import (
    reference_token_ids,
    pack_token_ids,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import to_arrow_table, assert_same_rows, collect_tuples

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}

CLEAN_DOCS = [(n, generate_text(n, 30 + n), "aa") for n in range(100)]
CLEAN_DOCS += [
    (None, generate_text(500, 40), None),
    (7, generate_text(501, 40), "aa"),
    (150, generate_text(502, 60_000), "aa"),
]
# The insults are synthetic test data.
TOXIC_DOCS = [
    (n, f"{generate_text(n, 40)} idiot {generate_text(-n, 9)} loser", "aa")
    for n in range(200, 230)
]
TOXIC_DOCS += [(230, f"{generate_text(230, 40)} 1d10t bako l o s e r", "aa")]
NO_LANGUAGE_DOCS = [
    (300, None, "aa"),
    (301, "", None),
    (302, "12 + 3", "aa"),
    (303, "語" * 50, None),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[3],
    (400, CLEAN_DOCS[4][1].upper(), "aa"),
    (401, f"{CLEAN_DOCS[-1][1]} bako", None),
]
CONTAMINATED_DOCS = [
    (
        500,
        f"{generate_text(600, 40)} {generate_text(601, 25)} {generate_text(602, 5)}",
        "aa",
    )
]


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        table = to_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_synthetic_corpus(folder):
    return write_corpus(
        folder,
        documents=CLEAN_DOCS
        + TOXIC_DOCS
        + NO_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS,
        labels=[(n, 0) for n in range(100)]
        + [(n, 1) for n in range(200, 225)]
        + [(None, None)],
        benchmark=[(1, generate_text(601, 25)), (None, None)],
    )


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    folder = write_synthetic_corpus(tmp_path)
    docs = with_conflicting_columns(read_table(spark, folder, "documents"))
    remaining_by_stage = [
        NO_LANGUAGE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CONTAMINATED_DOCS,
        [],
    ]
    for (_, stage), remaining_bad_docs in zip(
        corpus_pipeline.STAGES, remaining_by_stage
    ):
        filtered_docs = materialize(stage(spark, docs, folder))
        assert filtered_docs.dtypes == docs.dtypes
        assert_same_rows(
            filtered_docs.select("doc_id", "text", "lang"),
            CLEAN_DOCS + remaining_bad_docs,
        )
        docs = filtered_docs


def test_end_to_end_run_encodes_clean_documents(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    corpus_pipeline.main([write_synthetic_corpus(tmp_path), str(tmp_path / "out")])
    encoded = read_published(spark, tmp_path / "out", "encoded_documents")
    expected = [
        (doc_id, pack_token_ids(reference_token_ids(tokenizer, text)))
        for doc_id, text, _ in CLEAN_DOCS
    ]
    assert_same_rows(encoded.select("doc_id", "token_ids"), expected)


def test_empty_tables(spark, tmp_path):
    assert collect_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
