"""A wrapper around the ``tokenizers`` library that encodes and decodes whole Arrow columns.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers.
"""

import json
import os
import re
from functools import cached_property
from itertools import chain, compress
from operator import not_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from reelbook.llm.arrays import lengths_to_offsets, pack, unpack
from reelbook.llm.word_memo import WordCache, map_words

DEFAULT_FILE = "word_bpe_49k.json"

# The split pattern for BPE vocabularies with an end-of-word suffix. It never matches whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORDWISE_NORMALIZERS = [
    *({"type": kind} for kind in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# A plain word is Latin-1 letters followed by common punctuation: two pieces (pre-tokens) that can
# be preprocessed character by character.
_LETTER = r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]"
_PUNCTUATION = r'[!"#$%&()*,.:;?]'
_PLAIN_WORD = re.compile(f"(?P<letters>{_LETTER}*)(?P<signs>{_PUNCTUATION}*)")
_PLAIN_PIECE = re.compile(f"{_LETTER}+|{_PUNCTUATION}+")

_TEXTS_PER_CALL = 2048
_PIECES_PER_CALL = 256

# A plain piece cannot contain this suffix, so only its last token can end with it.
_WORD_END = "</w>"


def default_tokenizer_path() -> str:
    """Return the path of the default end-of-word BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class ColumnTokenizer:
    """Produces the same ids as ``tokenizers``, without special tokens, truncation or padding.

    It stores the tokenizer file's contents, so it can be broadcast to executors that lack the file.
    If the configuration guarantees that words are tokenized independently, each distinct word is
    encoded once and the results are kept in a bounded per-worker cache.
    """

    def __init__(self, path: str | None = None) -> None:
        self._definition = Path(path or default_tokenizer_path()).read_text(
            encoding="utf-8"
        )
        self._by_word = _encodes_words_independently(json.loads(self._definition))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_by_word": self._by_word}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. ``texts`` must not contain nulls."""
        if self._by_word:
            return map_words(texts, self._encode_distinct, pa.scalar(b""))
        return self._ask_library(texts.to_pylist())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed ids, keeping special tokens and skipping unknown ids."""
        ids, offsets = unpack(packed_ids)
        if self._library.decoder is None and ids.max(initial=0) < len(self._tokens):
            # Without a decoder the library joins the tokens with spaces, which Arrow does faster.
            tokens = pa.LargeListArray.from_arrays(offsets, self._tokens.take(ids))
            return pc.binary_join(tokens, " ")
        rows = (ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:]))
        texts = [self._library.decode(row, skip_special_tokens=False) for row in rows]
        return pa.array(texts, pa.string())

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token strings indexed by id, up to the first unassigned id."""
        tokens = [
            *map(self._library.id_to_token, range(self._library.get_vocab_size())),
            None,
        ]
        return pa.array(tokens[: tokens.index(None)], pa.string())

    @cached_property
    def _wordwise(self) -> WordCache:
        return WordCache(b"")

    @cached_property
    def _prepared_characters(self) -> list[str]:
        """A translation table from each Latin-1 character to its normalized, pre-tokenized form."""
        normalize = getattr(self._library.normalizer, "normalize_str", str)
        split = self._library.pre_tokenizer.pre_tokenize_str
        return [
            "".join(piece for piece, _ in split(normalize(chr(code))))
            for code in range(256)
        ]

    @cached_property
    def _bare_model(self) -> Tokenizer:
        """A model-only tokenizer for space-separated pieces that are already preprocessed."""
        tokenizer = Tokenizer(self._library.model)
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        return tokenizer

    @cached_property
    def _is_word_end(self) -> np.ndarray:
        """A boolean mask of the token ids that have the end-of-word suffix."""
        vocab = self._bare_model.get_vocab()
        mask = np.zeros(max(vocab.values(), default=0) + 1, bool)
        mask[
            [token_id for token, token_id in vocab.items() if token.endswith(_WORD_END)]
        ] = True
        return mask

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids, using the word cache.

        Plain words are looked up by piece, so trailing punctuation doesn't cause a cache miss.
        Neither does ASCII capitalization, if the normalizer lowercases its input anyway.
        """
        letters, punctuation = pc.extract_regex(
            words, f"^{_PLAIN_WORD.pattern}$"
        ).flatten()
        if "A".translate(self._prepared_characters) == "a":
            letters = pc.ascii_lower(letters)
        pieces = [pc.coalesce(letters, words), punctuation.fill_null("")]
        ids = [self._wordwise(piece, self._encode_words) for piece in pieces]
        return pc.binary_join_element_wise(*ids, b"")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word as packed token ids.

        Normalization and pre-tokenization dominate the library's runtime. Plain pieces can skip
        both, so they are passed directly to the model.
        """
        is_plain = list(map(bool, map(_PLAIN_PIECE.fullmatch, words)))
        other_ids = self._ask_library(list(compress(words, map(not_, is_plain))))
        plain_ids = self._ask_model(list(compress(words, is_plain)))
        result_iters = [
            iter(ids.to_numpy(zero_copy_only=False)) for ids in (other_ids, plain_ids)
        ]
        return [next(result_iters[flag]) for flag in is_plain]

    def _ask_model(self, pieces: list[str]) -> pa.Array:
        """Encode plain pieces in batches, then split the ids at end-of-word tokens."""
        char_map = self._prepared_characters.copy()
        all_ids = []
        char_map[ord(" ")] = " "
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            text = " ".join(pieces[start : start + _PIECES_PER_CALL]).translate(
                char_map
            )
            all_ids += self._bare_model.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        ids = np.array(all_ids, np.uint32)
        end_offsets = np.flatnonzero(self._is_word_end[ids]) + 1
        if len(end_offsets) != len(pieces):
            return self._ask_library(pieces)
        return pack(ids, np.append(0, end_offsets))

    def _ask_library(self, texts: list[str]) -> pa.Array:
        rows = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encodings = self._library.encode_batch_fast(batch, add_special_tokens=False)
            rows += [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return pack(
            np.fromiter(chain.from_iterable(rows), np.uint32, offsets[-1]), offsets
        )


def _encodes_words_independently(config: dict) -> bool:
    """Check whether encoding space-separated words one by one always matches encoding the text."""
    normalizers = _steps(config.get("normalizer"), "normalizers")
    added = [token["content"] for token in config.get("added_tokens", [])]
    return (
        _steps(config.get("pre_tokenizer"), "pretokenizers") == _WORD_SPLITTER
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and all(
            token.split() == [token] and not _PLAIN_WORD.fullmatch(token)
            for token in added
        )
    )


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
