"""Word tokenisation on ASCII whitespace, and 64-bit hashing of word n-grams."""

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 if the text is null."""
    return zeroifnull(regexp_count(text, lit(WORD))).cast("bigint")


def hash_words(text: bytes) -> np.ndarray:
    """Return the hash of each word, in order."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` words. Shorter input gives an empty array."""
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    window_hashes = word_hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= np.uint64(MULTIPLIER)
        window_hashes += word_hashes[offset : offset + n_windows]
    return window_hashes


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of ``shingle_size``-word shingles, with A-Z lowercased.

    A shorter text forms a single shingle, and a text without words has none.
    """
    word_hashes = hash_words(text.lower())
    hashes = np.sort(hash_windows(word_hashes, min(shingle_size, len(word_hashes))))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
