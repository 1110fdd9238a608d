"""Tests that chunked BPE encoding produces exactly the reference tokenizer's token ids."""

import hashlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from reelbook.llm import queries
from reelbook.llm.chunked_bpe import decode_documents, encode_documents
from reelbook.llm.chunking import Chunker, merge_chunk_encodings
from reelbook.llm.tokenizer import ColumnTokenizer
from reelbook.llm.word_memo import WordCache
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_documents,
    pack_token_ids,
    generate_text,
    tokenizer_file,
)
from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    read_rows,
    collect_tuples,
)

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    " ",
    "the",
    "ing",
    "'s",
    "'",
    "A",
    "7",
    "!",
    "é",
    "́",
    "Σ",
    "語",
    "\U0001f600",
    "<|endoftext|>",
]


@cache
def tokenizers_of(name):
    return Tokenizer.from_file(tokenizer_file(name)), ColumnTokenizer(
        tokenizer_file(name)
    )


def encode_in_chunks(text, chunker, encode):
    chunks = chunker.split(text.encode())
    assert b"".join(chunks) == text.encode()
    return merge_chunk_encodings([chunks], [encode(chunks)], encode)[0]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=30, max_size=150).map("".join)
    | st.text()
)
def test_merged_chunks_match_full_text_encoding(name, text):
    reference, tokenizer = tokenizers_of(name)

    def encode(texts):
        return tokenizer.encode(pa.array(texts, pa.string())).to_pylist()

    assert encode_in_chunks(text, Chunker(20, 40), encode) == pack_token_ids(
        reference_token_ids(reference, text)
    )


def test_all_latin1_character_pairs_match_reference():
    reference, tokenizer = tokenizers_of(VOCABULARIES[0])
    characters = list(map(chr, range(256)))
    texts = [" ".join(f"{a}{b} x{a}{b}." for b in characters) for a in characters]
    expected = [pack_token_ids(reference_token_ids(reference, text)) for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_case_and_trailing_punctuation_do_not_cause_cache_misses(monkeypatch):
    reference = tokenizers_of(VOCABULARIES[0])[0]
    tokenizer = ColumnTokenizer(tokenizer_file(VOCABULARIES[0]))
    cache_misses = []
    encode = tokenizer._encode_words
    monkeypatch.setattr(
        tokenizer,
        "_encode_words",
        lambda words: cache_misses.extend(words) or encode(words),
    )
    text = "Reel reel, REEL. reel"
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        pack_token_ids(reference_token_ids(reference, text))
    ]
    assert [word for word in cache_misses if "reel" in word.lower()] == ["reel"]


def test_boundary_windows_expand_when_tokens_span_words():
    merges = [("a", " "), ("a ", "a "), ("a a ", "a a "), ("b", " "), ("b ", "a a ")]
    tokens = [*"abcd ", *("".join(pair) for pair in merges)]
    reference = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    calls = []

    def encode(texts):
        calls.append(texts)
        return [
            pack_token_ids(reference_token_ids(reference, text.decode()))
            for text in texts
        ]

    for seed in range(40):
        text = " ".join(
            word[0] for word in generate_text(seed, 300, "a a a a a a b c d").split()
        )
        assert encode_in_chunks(text, Chunker(60, 70), encode) == pack_token_ids(
            reference_token_ids(reference, text)
        )
    assert len(calls) > 2 * 40


def test_chunk_boundaries_are_stable_when_text_is_shifted():
    passage = generate_text(1, 3000)
    original, shifted = (
        set(Chunker().split(text.encode())) for text in (passage, f"Intro {passage}")
    )
    assert len(original) > 10 and len(original - shifted) <= 2


def test_word_cache_is_correct_after_eviction():
    word_cache = WordCache(" ", capacity=5)
    for seed in range(3):
        text = " ".join(generate_text(seed, 50).split())
        actual = word_cache(
            pa.array(["skipped", text, ""])[1:], lambda words: map(str.upper, words)
        )
        assert actual.to_pylist() == [text.upper(), ""]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encodes_edge_cases_and_reuses_shared_chunks(spark, as_if_large, name):
    passage = generate_text(77, 1500)
    reference = tokenizers_of(name)[0]
    rows = make_edge_case_documents() + [
        (n, f"{generate_text(n, n)} {passage} {generate_text(-n, 9)}")
        for n in range(30)
    ]
    encoded = encode_documents(
        documents(spark, rows), tokenizer_file(name), with_decoded=True
    )
    actual = encoded.collect()
    expected = [(doc_id, reference_token_ids(reference, text)) for doc_id, text in rows]
    assert Counter(
        (r.doc_id, r.token_ids, r.n_tokens, r.decoded) for r in actual
    ) == Counter(
        (n, pack_token_ids(ids), len(ids), reference.decode(ids, False))
        for n, ids in expected
    )
    assert all(
        r.n_reused >= r.n_chunks - 4 > 0 for r in actual if r.doc_id in range(30)
    )
    assert all(r.n_reused == 0 for r in actual if r.doc_id == 2000)
    assert "ReusedExchange [document" in physical_plan(encoded)


def test_decode_handles_unknown_null_and_empty_token_ids(spark):
    reference = tokenizers_of(VOCABULARIES[0])[0]
    rows = [(1, pack_token_ids([49406, 320, 70_000, 49407])), (2, None), (None, b"")]
    decoded = decode_documents(frame(spark, "doc_id long, token_ids binary", rows))
    expected_text = reference.decode([49406, 320, 49407], skip_special_tokens=False)
    assert_same_rows(decoded, [(1, expected_text), (2, ""), (None, "")])


def test_empty_input(spark):
    assert collect_tuples(encode_documents(documents(spark, []))) == []


def test_bpe_round_trip_query_matches_reference(spark, typical_dir):
    reference = tokenizers_of(VOCABULARIES[0])[0]
    expected = []
    for row in read_rows(typical_dir, "documents"):
        ids = reference_token_ids(reference, row["text"])
        contents = (
            pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, typical_dir), expected)
