"""NumPy helpers for tasks, and sums of arrays over all partitions of a table."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

_CHUNK_BYTES = 64 << 10
_MAX_CHUNKS = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """``0, 1, ..., count - 1`` for each count, end to end."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, end to end."""
    return np.repeat(starts, counts) + segment_positions(counts)


def weighted_chunk_bounds(weights: np.ndarray, size: int) -> list[int]:
    """Bounds of consecutive runs of items, each of which weighs at most ``size`` and one item more."""
    run = (np.cumsum(weights) - weights) // size
    return [*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(weights)]


def is_run_start(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return first


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending. Sorting is several times faster than the hashing in ``np.unique``."""
    ordered = np.sort(values, axis=None)
    return ordered[is_run_start(ordered)]


def sum_over_partitions(
    rows: DataFrame,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """The array that results when ``add(total, batch)`` is called for all rows, starting from zeros.

    Every task fills an array of its own and cuts it into pieces, and each piece is summed by another task.
    So only one copy of the array is collected, however many partitions there are.
    """
    result = np.zeros(shape, dtype)
    pieces = min(
        math.ceil(result.nbytes / _CHUNK_BYTES),
        rows.sparkSession.sparkContext.defaultParallelism,
        _MAX_CHUNKS,
    )

    def packed(number: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "piece": pa.array([number], pa.int32()),
                "values": [zstandard.compress(values, 1)],
            }
        )

    def unpacked(values: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(values), dtype)

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            add(total, batch)
        for number, values in enumerate(np.array_split(total.ravel(), pieces)):
            if values.any():
                yield packed(number, values)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for number, values in zip(batch["piece"].to_pylist(), batch["values"]):
                totals[number] = totals.get(number, 0) + unpacked(values.as_py())
        return (packed(number, values) for number, values in totals.items())

    schema = "piece int, values binary"
    targets = np.array_split(result.ravel(), pieces)
    dealt = rows.mapInArrow(summarize, schema).repartitionById(pieces, "piece")
    for number, values in dealt.mapInArrow(merge, schema).collect():
        targets[number][:] = unpacked(values)
    return result
