"""Locality-sensitive hashing for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit that depends on the step and the symbol decides whether to advance. Walks over
similar sequences realign after an edit, so a small edit distance gives a small Hamming distance between the
outputs, and hashes built from a few sampled output positions are likely to collide.
"""

from dataclasses import dataclass

import numpy as np

# Symbol emitted after the end of a sequence. The walk never advances past it.
PADDING = 0
# Number of output positions sampled per hash.
_SAMPLED_POSITIONS = 3
_TRIALS = 256
_REPETITIONS_PER_BATCH = 16
_MAX_REPETITIONS = 4096


def _random_odd_integers(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(0, 2**64, shape, np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class Hasher:
    """CGK hasher for fixed-length sequences. Each repetition has an independent walk and sampled positions.

    A symbol is multiplied by ``coins[step, repetition]``, and the walk advances if the product's top bit is set.
    ``weights[step, repetition]`` is the hash multiplier for a sampled position, and 0 for all other positions.
    """

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, length: int, repetitions: int, rng: np.random.Generator) -> "Hasher":
        """Create a random hasher. Walks run for ``2 * length`` steps, since a symbol takes two on average."""
        steps = 2 * length
        sample_mask = (
            rng.random((steps, repetitions)).argsort(axis=0) < _SAMPLED_POSITIONS
        )
        return cls(
            _random_odd_integers(rng, steps, repetitions),
            _random_odd_integers(rng, steps, repetitions) * sample_mask,
        )

    @classmethod
    def for_recall(
        cls, length: int, num_edits: int, recall: float, seed: int
    ) -> "Hasher":
        """Create a hasher with enough repetitions to reach ``recall`` on sequences with ``num_edits`` random edits.

        A sequence counts as recalled if at least one of its hashes is unchanged. The theoretical bounds are too
        loose to determine the repetition count, so it is calibrated on trial sequences.
        """
        rng = np.random.default_rng([seed, length])
        if not num_edits:
            return cls.draw(length, 1, rng)
        originals = _random_odd_integers(rng, _TRIALS, length)
        edited = _apply_random_edits(originals, num_edits, rng)
        hashers = []
        while not hashers or len(originals) > (1 - recall) * _TRIALS:
            if len(hashers) * _REPETITIONS_PER_BATCH >= _MAX_REPETITIONS:
                raise ValueError(
                    f"recall {recall} is out of reach with {num_edits} edits in {length} symbols"
                )
            hashers.append(cls.draw(length, _REPETITIONS_PER_BATCH, rng))
            unmatched = (
                hashers[-1].hashes(originals) != hashers[-1].hashes(edited)
            ).all(axis=1)
            originals = originals[unmatched]
            edited = edited[unmatched]
        return cls(
            np.hstack([hasher.coins for hasher in hashers]),
            np.hstack([hasher.weights for hasher in hashers]),
        )

    @property
    def repetitions(self) -> int:
        """The number of hashes per sequence."""
        return self.coins.shape[1]

    def hashes(self, sequences: np.ndarray) -> np.ndarray:
        """Hash rows of unsigned 64-bit symbols into an array indexed by ``[sequence, repetition]``."""
        padded = np.pad(sequences, ((0, 0), (0, 1)), constant_values=PADDING)
        cursors = np.repeat(
            np.arange(len(padded))[:, None] * padded.shape[1], self.repetitions, axis=1
        )
        hashes = np.tile(self.coins[0], (len(padded), 1))
        for coins, weights in zip(self.coins, self.weights):
            symbols = padded.take(cursors)
            hashes += symbols * weights
            cursors += (symbols * coins).view(np.int64) < 0
        return hashes


def _apply_random_edits(
    sequences: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return copies with random insertions, substitutions and deletions, truncated or padded to the same length."""
    num_sequences, length = sequences.shape
    rows = np.arange(num_sequences)[:, None]
    columns = np.arange(length)
    for _ in range(num_edits):
        edit_position = rng.integers(0, length, (num_sequences, 1))
        shift = rng.integers(-1, 2, (num_sequences, 1))
        source_indices = np.where(columns < edit_position, columns, columns + shift)
        source_indices = np.where(
            (columns == edit_position) & (shift < 1), length, source_indices
        )
        sequences = np.hstack([sequences, _random_odd_integers(rng, num_sequences, 1)])[
            rows, source_indices
        ]
    return sequences
