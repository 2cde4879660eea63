"""Batch tokenization using a `tokenizers` definition file.

A tokenizer that drops whitespace, lowercases and splits at the end of each run of letters gives a word the same
ids in any context. For such tokenizers, each worker encodes every distinct word once and assembles texts from
its cache, which is about ten times faster. They are detected from their definition; all other tokenizers
encode whole texts.
"""

import json
import os
import re
import string
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from tastegrid.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    slices_by_size,
    split_words,
    text_sizes,
    text_slices,
)

# The dtype of token ids in binary columns. Read them with `numpy.frombuffer(ids, ID_TYPE)`.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 64 * 2**20

# Batch sizes, in bytes of text, for distinct word lookups, output assembly and tokenizer calls.
_LOOKED_UP_BYTES = 9 * 2**20
_ASSEMBLED_BYTES = 2**19
_ENCODED_BYTES = 2**17

# Latin-1 letters. They are unchanged by NFC normalisation, and each has a single lowercase form.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# The normaliser and pre-tokenizer config under which a word's ids are known to be independent of context.
_WORDWISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# An added token matching this pattern never spans words or occurs in a word of only letters and trailing punctuation.
_HARMLESS_TOKEN = re.compile(r"[<\[]\S*[a-z]\S*[>\]]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: str) -> Column:
    """Prepare a text column for `Encoder` by filling nulls with empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(text, lit(""))).alias(text)


class EncodedTexts(NamedTuple):
    """The concatenated token `ids` for a slice of `rows`, with each text's offsets in `bounds`."""

    rows: slice
    ids: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Encodes whole texts without special tokens and appends `end_id`. Only the driver needs the tokenizer file."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        self._end_id = end_id
        # Workers reuse a broadcast value across tasks, so the word cache stored in it persists too.
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> Iterator[EncodedTexts]:
        """Encode all `texts` in order, yielding one slice at a time."""
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = _CachingTokenizer(state["definition"])
        for batch in text_slices(texts, _LOOKED_UP_BYTES):
            for chunk, ids, offsets in state["tokenizer"].encode(texts[batch]):
                rows = slice(batch.start + chunk.start, batch.start + chunk.stop)
                yield EncodedTexts(
                    rows,
                    np.insert(ids, offsets[1:], self._end_id),
                    offsets + np.arange(len(offsets)),
                )


class _WordCache:
    """A cache of token ids by word. When full, it evicts the newest entries, which tend to be the rarer words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding and caching any misses."""
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        encoded = words.cast(pa.string()).dictionary_encode()
        dictionary_indices = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        ).to_numpy()
        new_words = encoded.dictionary.filter(cache_indices < 0)
        new_ids = [
            self._encode(new_words[chunk])
            for chunk in slices_by_size(text_sizes(new_words), _ENCODED_BYTES)
        ]
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices[encoded.indices.to_numpy()])

    def _encode(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(
            np.array(encoding.ids, ID_TYPE), lengths_to_offsets(lengths)
        )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check whether a tokenizer has the one configuration known to encode words independently of context."""
    return (
        all(
            definition.get(step) == expected
            for step, expected in _WORDWISE_STEPS.items()
        )
        and all(
            _HARMLESS_TOKEN.fullmatch(token["content"])
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


def _strip_preprocessing(tokenizer: Tokenizer) -> Tokenizer:
    """Return the tokenizer without normalisation and splitting, which are no-ops on a run of lowercase letters."""
    stripped = Tokenizer(tokenizer.model)
    stripped.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return stripped


class _CachingTokenizer:
    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain, self._other = _WordCache(
            _strip_preprocessing(self._tokenizer)
        ), _WordCache(self._tokenizer)
        self._by_word = _supports_per_word_encoding(json.loads(definition))

    def encode(self, texts: pa.Array) -> Iterator[EncodedTexts]:
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> Iterator[EncodedTexts]:
        for rows in slices_by_size(text_sizes(texts), _ENCODED_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
            yield EncodedTexts(
                rows, np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))
            )

    def _encode_by_word(self, texts: pa.Array) -> Iterator[EncodedTexts]:
        words, all_word_offsets = split_words(texts)
        ids_by_word = self._ids_of(words.dictionary)
        for rows in slices_by_size(text_sizes(texts), _ASSEMBLED_BYTES):
            word_offsets = all_word_offsets[rows.start : rows.stop + 1]
            _, byte_offsets, content = ids_by_word.take(
                words.indices[word_offsets[0] : word_offsets[-1]]
            ).buffers()
            token_offsets = (
                np.frombuffer(byte_offsets, np.int64)[word_offsets - word_offsets[0]]
                // ID_TYPE.itemsize
            )
            yield EncodedTexts(
                rows,
                np.frombuffer(content or b"", ID_TYPE, token_offsets[-1]),
                token_offsets,
            )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up lowercased letters and trailing punctuation separately, so "Word" and "word," share a cache entry."""
        trimmed = pc.ascii_rtrim(words, string.punctuation)
        is_alphabetic = pc.match_substring_regex(trimmed, f"^[{_LETTERS}]+$")
        letters = pc.if_else(is_alphabetic, pc.utf8_lower(trimmed), "")
        remainder = pc.if_else(is_alphabetic, pc.utf8_ltrim(words, _LETTERS), words)
        separator = pa.scalar(b"", pa.large_binary())
        return pc.binary_join_element_wise(
            self._plain.ids_of(letters), self._other.ids_of(remainder), separator
        )
