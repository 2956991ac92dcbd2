"""Encode blocks of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallymart.llm import arrays

# Covers all ASCII whitespace and the punctuation below, next to letters, digits and symbols.
_PROBE_TEXT = "It 's a  Test, e.g. , of\t1.5 2\n\n3 spaces...\r\n. !\vé,\fNew York.' it's, so,,no "
_PUNCTUATION = b".,"

# A task clears its word cache above this size to bound memory use and lookup cost.
_MAX_CACHED_WORDS = 800_000
_WORD_BATCH_SIZE = 2000


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read the contents of a tokenizer file from a Spark-readable URI or a local path."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first().value
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Produces the same ids as whole-text tokenization, with ``end_id`` appended to each text.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a word's ids do not depend on
    context. Each distinct word is then tokenized once per task and cached, which is about ten
    times faster. Other tokenizers fall back to whole-text tokenization.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark allocates one core per task, so extra tokenizer threads would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._word_ends[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._forget()
        self.by_words = bool(suffix) and self._passes_probe()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and a flat array of all token ids."""
        if self.by_words:
            sizes, ids = self._tokenize_by_words(texts)
        else:
            raw = texts.cast(pa.large_binary()).to_pylist()
            sizes, ids = self._tokenize([text.decode(errors="replace") for text in raw])
        return sizes + 1, np.insert(ids, np.cumsum(sizes), self._end_id)

    def _passes_probe(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        expected = self._tokenize([probe])
        actual = self._tokenize_by_words(pa.array([probe]))
        return np.array_equal(expected[1], actual[1])

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._bounds, self._ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(map(len, ids), np.int64), np.fromiter(chain(*ids), np.uint32)

    def _tokenize_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words. For speed, an all-alphabetic batch is joined, then split at word ends."""
        if all(map(str.isalpha, words)):
            ids = self._tokenize([" ".join(words)])[1]
            ends = np.flatnonzero(self._word_ends[ids])
            if len(ends) == len(words):
                return np.diff(ends, prepend=-1), ids
        return self._tokenize(words)

    def _learn(self, new_words: pa.Array) -> np.ndarray:
        """Tokenize and cache distinct new words, and return their cache indices."""
        raw = new_words.to_numpy(zero_copy_only=False)
        words = np.array([word.decode(errors="replace") for word in raw], object)
        order = np.argsort(~np.fromiter(map(str.isalpha, words), bool), kind="stable")
        batches = np.array_split(words[order], len(words) // _WORD_BATCH_SIZE + 1)
        sizes, ids = zip(*(self._tokenize_words(batch.tolist()) for batch in batches))
        cache_indices = len(self._known) + np.argsort(order)
        self._known = pa.concat_arrays([self._known, new_words.take(order)])
        self._bounds = np.append(
            self._bounds, self._bounds[-1] + np.concatenate(sizes).cumsum()
        )
        self._ids = np.concatenate([self._ids, *ids])
        return cache_indices

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, adding any that are not yet cached."""
        if len(self._known) > _MAX_CACHED_WORDS:
            self._forget()
        vocab_indices = pc.index_in(self._known, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices[vocab_indices[hits]] = hits
        if (is_miss := cache_indices < 0).any():
            cache_indices[is_miss] = self._learn(vocabulary.filter(is_miss))
        return cache_indices

    def _tokenize_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = arrays.split_words(
            texts, arrays.WHITE_SPACE, lower=False, marks=_PUNCTUATION
        )
        cache_indices = self._entries(words.vocabulary)
        starts = self._bounds[cache_indices]
        sizes = (self._bounds[cache_indices + 1] - starts)[words.codes]
        ids = self._ids[arrays.concat_ranges(starts[words.codes], sizes)]
        return np.diff(arrays.sizes_to_offsets(sizes)[words.bounds]), ids
