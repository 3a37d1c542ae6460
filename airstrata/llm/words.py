"""Vectorized word splitting and hashing for batches of texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airstrata.llm.arrays import weighted_chunk_bounds, mix64, segment_positions

# Lookup table of word bytes: everything except ASCII whitespace.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
# Lookup table of word bytes when ASCII punctuation is also a delimiter.
NOT_SPACE_OR_PUNCTUATION = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)

_LANE_BYTES = 8


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``target_bytes`` of ``text``, plus one extra row."""
    for batch in batches:
        for start, end in pairwise(
            weighted_chunk_bounds(
                pc.binary_length(batch["text"]).to_numpy(), target_bytes
            )
        ):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains the words
    from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split UTF-8 texts into words: runs of bytes flagged in the ``word_bytes`` lookup table."""
        data = b" ".join([b"", *texts, b" " * _LANE_BYTES])
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words from index ``start`` to ``end`` (exclusive)."""
        return [
            self.data[a:b]
            for a, b in zip(
                self.starts[start:end].tolist(), self.ends[start:end].tolist()
            )
        ]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )

        def hash_lanes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = (ends - starts).view(np.uint64)
            return mix64(
                (lanes[starts] << 64 - 8 * np.minimum(remaining_bytes, _LANE_BYTES))
                + mix64(remaining_bytes)
            )

        hashes = hash_lanes(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > _LANE_BYTES)
        extra_lane_counts = (
            self.ends[long_words] - self.starts[long_words] - 1
        ) // _LANE_BYTES
        word_indices = np.repeat(long_words, extra_lane_counts)
        extra_lane_starts = self.starts[word_indices] + _LANE_BYTES * (
            segment_positions(extra_lane_counts) + 1
        )
        np.add.at(
            hashes, word_indices, hash_lanes(extra_lane_starts, self.ends[word_indices])
        )
        return hashes
