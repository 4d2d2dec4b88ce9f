"""Word tokenization for Spark columns and Arrow batches."""

import re
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

# Supported word patterns: runs of anything except ASCII whitespace, and runs of lowercase ASCII
# letters, digits and non-ASCII characters.
WHITESPACE_WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def find_all(text: Column, pattern: str) -> Column:
    """Return an array of all matches of ``pattern``. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The word ids of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def by_text(self, vocab_values: np.ndarray) -> list[np.ndarray]:
        """Look up each word id in ``vocab_values`` and return one array per text."""
        return np.split(vocab_values[self.ids], self.bounds[1:])[:-1]


def split_words(texts: pa.Array, pattern: str) -> TokenizedTexts:
    """Tokenize like ``find_all(lower_ascii(text), pattern)``, for either supported word pattern."""
    translation_table = bytes(
        byte if re.fullmatch(pattern, chr(byte)) else ord(" ")
        for byte in bytes(range(256)).lower()
    )
    normalized = [
        (raw or b"").translate(translation_table).strip() or None
        for raw in texts.cast(pa.binary()).to_pylist()
    ]
    word_lists = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    words = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.binary()).to_pylist()
    return np.array(
        [xxhash.xxh3_64_intdigest(word, seed) for word in word_bytes], np.uint64
    )
