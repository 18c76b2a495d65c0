"""Encode text using a ``tokenizers`` file. Token ids are serialized as binary arrays of little-endian uint32."""

import json
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillscope.llm.arrays import lengths_to_bounds, to_byte_buffers, ranges
from tillscope.llm.tasks import slices_by_size
from tillscope.llm.words import Words, is_between, is_space

TOKEN_TYPE = np.dtype("<u4")

# A worker clears its cache once the cached words and their token ids exceed this size.
MAX_CACHE_BYTES = 48 * 2**20

# Keep batches small: the tokenizer uses several hundred bytes of memory per byte of input.
_TOKENIZER_BATCH_BYTES = 2**14

# Settings of a tokenizer that ignores case and whitespace, and never merges a letter with following punctuation.
_WORDWISE_SETTINGS = {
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

# Characters with a UTF-8 lead byte below this value never combine with the preceding character.
_FIRST_COMBINING_BYTE = 0xCC


class _TextEncoder:
    """Passes full texts to the tokenizer, returning a flat array of token ids and each text's offsets into it."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, TOKEN_TYPE)], []
        for row_slice in slices_by_size(
            pc.binary_length(texts).to_numpy(), _TOKENIZER_BATCH_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    TOKEN_TYPE,
                )
            )
            lengths.extend(map(len, encodings))
        return np.concatenate(ids), lengths_to_bounds(np.array(lengths, np.int64))


class _CachedWordEncoder(_TextEncoder):
    """Produces the same ids as ``_TextEncoder`` about ten times faster by tokenizing only uncached words."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = super().encode(self._words)

    def _split(self, texts: pa.Array) -> Words:
        """Split on whitespace. Also lowercase and split before punctuation where this cannot change the token ids."""
        data, text_bounds = to_byte_buffers(texts)
        has_no_added_tokens = np.ones(len(texts), bool)
        lowered = data.tobytes().lower()
        for token in filter(
            lambda content: content.encode().lower() in lowered, self._added
        ):
            has_no_added_tokens &= ~pc.match_substring(
                texts, token, ignore_case=True
            ).to_numpy(zero_copy_only=False)
        next_bytes = np.roll(data, -1)
        is_letter = np.repeat(has_no_added_tokens, np.diff(text_bounds)) & is_between(
            data | 0x20, "a", "z"
        )
        case_folded = data | (
            is_letter & (next_bytes < _FIRST_COMBINING_BYTE)
        ) * np.uint8(0x20)
        breaks = np.flatnonzero(is_letter & is_between(next_bytes, "!", "@")) + 1
        return Words.from_runs(case_folded, text_bounds, ~is_space(data), breaks)

    def _places(self, vocabulary: pa.Array) -> np.ndarray:
        """Add any uncached words to the cache and return each word's cache index."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget()
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, bounds = super().encode(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + bounds[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = self._split(texts)
        codes, vocabulary = words.coded()
        cache_indices = self._places(vocabulary)
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[codes]
        return (
            self._ids[ranges(starts[codes], lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )


def _supports_wordwise_encoding(settings: dict) -> bool:
    has_simple_added_tokens = all(
        not (token["normalized"] or token["single_word"])
        and token["content"].split() == [token["content"]]
        for token in settings["added_tokens"]
    )
    settings_match = all(
        settings[name] == value for name, value in _WORDWISE_SETTINGS.items()
    )
    return (
        settings_match
        and has_simple_added_tokens
        and not settings["model"].get("dropout")
    )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> _TextEncoder:
    return (
        _CachedWordEncoder
        if _supports_wordwise_encoding(json.loads(definition))
        else _TextEncoder
    )(definition)


@dataclass(frozen=True)
class DocumentEncoder:
    """Tokenizes texts in Spark tasks. Appends ``end_id`` to each text and adds no other special tokens."""

    definition: Broadcast
    end_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, tokenizer_file: str, end_id: int
    ) -> "DocumentEncoder":
        """Create an encoder from a tokenizer JSON file, broadcasting it so executors need no local copy."""
        return cls(
            spark.sparkContext.broadcast(
                Path(tokenizer_file).read_text(encoding="utf-8")
            ),
            end_id,
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts and each text's offsets into it."""
        ids, bounds = _load_encoder(self.definition.value).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))
