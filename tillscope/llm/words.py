"""Column expressions for text normalization, and vectorized word tokenization for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    trim,
    xxhash64,
)

from tillscope.llm.arrays import (
    lengths_to_bounds,
    to_byte_buffers,
    parent_indices,
    ranges,
    to_binary,
)

# 2^64 divided by the golden ratio, the standard multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_fingerprint(text: Column | str = "text") -> Column:
    """Hash the sanitized text to distinguish rows that share a document ID."""
    return xxhash64(sanitize_text(text))


def row_key() -> Column:
    """Build the join ``key``, a struct of ``doc_id`` and ``version`` that matches even when the ID is null."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_fingerprint().alias("version"),
    ).alias("key")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to single spaces and trim the result."""
    return trim(regexp_replace(sanitize_text(text), r"[\x09-\x0D]\s*| \s+", " "))


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive character range from ``low`` to ``high``."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are not whitespace, common punctuation or symbols."""
    mask = (
        is_between(data | 0x20, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
    )
    # Exclude Latin-1 symbols (C2), general punctuation and symbols (E2), and ideographic punctuation (E3 80).
    e3_starts = np.flatnonzero(data == 0xE3)
    three_byte_starts = np.concatenate(
        [np.flatnonzero(data == 0xE2), e3_starts[data[e3_starts + 1] == 0x80]]
    )
    mask[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    mask[three_byte_starts[:, None] + np.arange(3)] = False
    return mask


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``ngram_size`` consecutive hashes."""
    n_windows = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(ngram_size):
        combined += hashes[offset : offset + n_windows]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts, stored as byte ranges. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        data, text_bounds = to_byte_buffers(texts)
        return cls.from_runs(data, text_bounds, ~is_space(data))

    @classmethod
    def from_runs(
        cls,
        data: np.ndarray,
        text_bounds: np.ndarray,
        word_mask: np.ndarray,
        breaks: np.ndarray | None = None,
    ) -> "Words":
        """Build words from contiguous runs in ``word_mask``, also splitting before each byte offset in ``breaks``."""
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = word_mask[1:] & word_mask[:-1]
        continues[text_bounds] = False
        if breaks is not None:
            continues[breaks] = False
        starts = np.flatnonzero(word_mask & ~continues[:-1])
        ends = np.flatnonzero(word_mask & ~continues[1:]) + 1
        return cls(
            data,
            text_bounds,
            word_mask,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the batch vocabulary."""
        encoded = to_binary(
            self.data[self.inside], lengths_to_bounds(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.large_string())

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        codes, vocabulary = self.coded()
        return hash_strings(vocabulary)[codes]

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the words in each index range, joined by single spaces. Ranges must be non-empty."""
        lengths = self.ends - self.starts
        joined = np.insert(
            self.data[self.inside], np.cumsum(lengths), ord(" ")
        ).tobytes()
        offsets = lengths_to_bounds(lengths + 1)
        spans = zip(
            memoryview(offsets[start_indices]),
            memoryview(offsets[end_indices] - 1),
            strict=True,
        )
        return (joined[start:end] for start, end in spans)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each n-gram. N-grams do not cross text boundaries."""
        counts = np.maximum(np.diff(self.bounds) - ngram_size + 1, 0)
        return parent_indices(lengths_to_bounds(counts)), ranges(
            self.bounds[:-1], counts
        )
