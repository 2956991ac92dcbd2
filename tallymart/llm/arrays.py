"""NumPy helpers for blocks of texts: tokenization, hashing and ragged arrays."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Word separator bytes. Non-ASCII bytes are always treated as part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LETTERS = string.ascii_letters.encode()


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of a block of texts."""

    codes: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array  # distinct words, as bytes
    bounds: np.ndarray  # text i contains words bounds[i] : bounds[i + 1]
    starts: np.ndarray  # byte offset of each word within the block
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def _byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = True, marks: bytes = b""
) -> TokenizedTexts:
    """Tokenize texts on runs of ``separators``, lowercasing ASCII letters if ``lower`` is true.

    A byte in ``marks`` starts a new word when it follows an ASCII letter.
    """
    data, text_offsets = text_bytes(texts)
    in_word = ~_byte_mask(data, separators)
    # same_word[i] is true if bytes i - 1 and i belong to the same word.
    same_word = np.zeros(len(data) + 1, bool)
    same_word[1:-1] = in_word[1:] & in_word[:-1]
    same_word[text_offsets] = False
    if marks:
        same_word[1:-1] &= ~(
            _byte_mask(data, marks)[1:] & _byte_mask(data, _LETTERS)[:-1]
        )
    starts = np.flatnonzero(in_word > same_word[:-1])
    ends = np.flatnonzero(in_word > same_word[1:]) + 1

    word_bytes = (data.lower() if lower else data).translate(None, separators)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(word_bytes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, word_offsets, starts, ends
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a ragged array with the given segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array from list sizes and flattened values."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
