"""Vectorised CRC-32C for batches of byte strings, implemented in NumPy.

A CRC is a polynomial remainder, so it can be evaluated by Horner's rule in any grouping, and leading zeros do
not change it. Each message is split into groups of words, and all groups across all messages are reduced to one
word each in a vectorised pass. This repeats until one word remains per message.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

# The Castagnoli polynomial in reflected (bit-reversed) form.
_POLYNOMIAL = np.uint32(0x82F63B78)
_WORD_BYTES = 4
_GROUP_WORDS = 16


@cache
def _shift_tables(level: int) -> np.ndarray:
    """Build lookup tables of ``_shift`` results for words with one byte set, indexed by ``[position, value]``."""
    words = (
        (np.arange(256) << 8 * np.arange(_WORD_BYTES)[:, None]).astype("<u4").ravel()
    )
    if level:
        for _ in range(_GROUP_WORDS):
            words = _shift(words, level - 1)
    else:
        for _ in range(8 * _WORD_BYTES):
            words = words >> 1 ^ (words & 1) * _POLYNOMIAL
    return words.reshape(_WORD_BYTES, -1)


def _shift(words: np.ndarray, level: int) -> np.ndarray:
    """Return the CRC remainder of each word followed by ``_GROUP_WORDS ** level`` zero words."""
    shifted = np.zeros_like(words)
    for table, byte_values in zip(
        _shift_tables(level), words.view(np.uint8).reshape(-1, _WORD_BYTES).T
    ):
        shifted ^= table.take(byte_values)
    return shifted


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the unsigned 32-bit CRC-32C checksum of each message."""
    lengths = np.array([len(message) + _WORD_BYTES for message in messages], np.int64)
    word_counts = -(-lengths // _WORD_BYTES)
    aligned = (
        bytes(-len(message) % _WORD_BYTES) + message + bytes(_WORD_BYTES)
        for message in messages
    )
    data = np.frombuffer(bytearray().join(aligned), np.uint8)
    # The standard appends a zero word, and inverts both the first 32 bits and the remainder.
    data[
        (_WORD_BYTES * word_counts.cumsum() - lengths)[:, None] + np.arange(_WORD_BYTES)
    ] ^= 0xFF
    words, level = data.view("<u4"), 0
    while len(words) > len(messages):
        padded = np.insert(
            words,
            np.repeat(word_counts.cumsum() - word_counts, -word_counts % _GROUP_WORDS),
            0,
        )
        words, *remaining = padded.reshape(-1, _GROUP_WORDS).T.copy()
        for next_words in remaining:
            words = _shift(words, level) ^ next_words
        word_counts = -(-word_counts // _GROUP_WORDS)
        level = level + 1
    return ~words
