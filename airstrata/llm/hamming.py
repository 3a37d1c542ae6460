"""Hamming-distance similarity search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, so that the thresholds sum
to ``distance - m + 1``. Two fingerprints within ``distance`` are then within the threshold on at least one
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation is exact, so each
fingerprint uses the one with the fewest estimated candidates and skips partitions where its value is frequent.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate
from airstrata.llm.arrays import (
    weighted_chunk_bounds,
    is_run_start,
    concat_ranges,
    sum_over_partitions,
)
from airstrata.llm.components import contract_to_stars
from airstrata.operators.joins import join_lookup, measure

BITS = 64
# Maximum bits per histogram. Wider partitions are split into blocks that are assumed to be independent.
_BLOCK_BITS = 16
# Cost of shuffling one probe, measured in comparisons.
_PROBE_COST = 32
_ROWS_PER_BATCH = 1 << 20


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def _project_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    return np.cumsum([float(math.comb(width, flips)) for flips in range(distance + 1)])


def _hamming_ball_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    flips = (
        positions
        for count in range(radius + 1)
        for positions in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in flips], np.uint64
    ).view(np.int64)


def group_bits(
    cooccurrence: np.ndarray, count: int, partitions: int
) -> list[np.ndarray]:
    """Greedily group the most correlated bits into evenly sized partitions.

    ``cooccurrence[i, j]`` is the number of the ``count`` fingerprints with both bits set. Grouping correlated
    bits confines skew to a few partitions, which the threshold allocation can then avoid.
    """
    mean = cooccurrence.diagonal() / count
    stddev = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(cooccurrence / count - np.outer(mean, mean)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, partitions)):
        group = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the minimum-cost exact thresholds ``[partition, query]`` and their cost by dynamic programming.

    ``costs[partition, query, t]`` is the cost of threshold ``t``, from 0 to the distance; -1 has zero cost.
    Each threshold uses ``t + 1`` of a budget of ``distance + 1``, which must be fully allocated.
    """
    num_partitions, num_queries, budget = costs.shape
    min_costs = np.full((budget + 1, num_queries), np.inf)
    min_costs[0] = 0
    allocations = np.zeros((num_partitions, budget + 1, num_queries), int)
    for partition in range(num_partitions):
        partition_costs = np.vstack([np.zeros(num_queries), costs[partition].T])
        for total in range(budget, 0, -1):
            options = partition_costs[: total + 1] + min_costs[total::-1]
            allocations[partition, total], min_costs[total] = options.argmin(
                axis=0
            ), options.min(axis=0)
    thresholds = np.empty((num_partitions, num_queries), int)
    remaining = np.full(num_queries, budget)
    for partition in reversed(range(num_partitions)):
        thresholds[partition] = (
            allocations[partition, remaining, np.arange(num_queries)] - 1
        )
        remaining -= thresholds[partition] + 1
    return thresholds, min_costs[budget]


def partition_count(count: int, distance: int) -> int:
    """Return the minimum-cost number of bit partitions for ``count`` random fingerprints.

    Larger inputs get fewer, wider partitions.
    """

    def estimate_cost(partitions: int) -> float:
        widths = map(len, np.array_split(np.arange(BITS), partitions))
        costs = [
            [_hamming_ball_sizes(width, distance) * (_PROBE_COST + count / 2**width)]
            for width in widths
        ]
        return allocate_thresholds(np.array(costs))[1][0]

    return min(range(1, distance + 2), key=estimate_cost)


@dataclass(frozen=True)
class Partition:
    """A group of bit ``positions``, split into ``blocks``. Each block has a frequency table ``[value, d]``:
    the fraction of fingerprints that differ from that value in exactly ``d`` of the block's bits.
    """

    positions: np.ndarray
    blocks: Sequence[tuple[np.ndarray, np.ndarray]]

    def share_within(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the fraction of fingerprints that are candidates, indexed by ``[query, threshold]``."""
        pmf, *block_pmfs = (
            frequencies[_project_bits(bits, positions)].astype(float)
            for positions, frequencies in self.blocks
        )
        for block_pmf in block_pmfs:
            pmf = np.stack(
                [
                    (pmf[:, : d + 1] * block_pmf[:, d::-1]).sum(axis=1)
                    for d in range(block_pmf.shape[1])
                ],
                1,
            )
        return pmf.cumsum(axis=1)


def _frequencies_by_distance(
    frequencies: np.ndarray, width: int, distance: int
) -> np.ndarray:
    table = np.zeros((1 << width, distance + 1), np.float32)
    table[:, 0] = frequencies[: len(table)]
    for bit in range(width):
        table[:, 1:] += table[np.arange(len(table)) ^ 1 << bit, :-1]
    return table


def learn_partitions(
    fingerprints: DataFrame, count: int, distance: int, partitions: int
) -> list[Partition]:
    """Build the bit partitions and their value histograms in two passes over all ``count`` fingerprints."""

    def accumulate_cooccurrence(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = _unpack_bits(batch["fingerprint"].to_numpy()).astype(float)
        acc += bits.T @ bits

    groups = group_bits(
        sum_over_partitions(fingerprints, accumulate_cooccurrence, (BITS, BITS)),
        count,
        partitions,
    )
    blocks = [
        np.array_split(group, math.ceil(len(group) / _BLOCK_BITS)) for group in groups
    ]

    def accumulate_histograms(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = _unpack_bits(batch["fingerprint"].to_numpy())
        for histograms, group_blocks in zip(acc, blocks):
            for histogram, positions in zip(histograms, group_blocks):
                histogram += np.bincount(
                    _project_bits(bits, positions), minlength=len(histogram)
                )

    frequencies = (
        sum_over_partitions(
            fingerprints,
            accumulate_histograms,
            (partitions, len(blocks[0]), 1 << _BLOCK_BITS),
        )
        / count
    )
    return [
        Partition(
            group,
            [
                (block, _frequencies_by_distance(row, len(block), distance))
                for block, row in zip(group_blocks, rows)
            ],
        )
        for group, group_blocks, rows in zip(groups, blocks, frequencies)
    ]


def choose_thresholds(
    fingerprints: np.ndarray, partitions: Sequence[Partition], count: int
) -> np.ndarray:
    """Return the thresholds ``[partition, fingerprint]`` that minimise the estimated probe and candidate cost."""
    bits, costs = _unpack_bits(fingerprints), []
    for partition in partitions:
        candidates = count * partition.share_within(bits)
        costs.append(
            candidates
            + _PROBE_COST
            * _hamming_ball_sizes(len(partition.positions), candidates.shape[1] - 1)
        )
    return allocate_thresholds(np.array(costs))[0]


def _build_bucket_entries(
    fingerprints: DataFrame, partitions: Sequence[Partition], count: int
) -> DataFrame:
    """For each fingerprint and partition, emit a member row for its bucket and probes for buckets within threshold."""

    def make_entries(
        partition_id: int, values: np.ndarray, is_probe: bool, hashes: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            np.full(len(values), partition_id, np.int32),
            values,
            np.full(len(values), is_probe),
            hashes,
        ]
        return pa.record_batch(columns, ["part", "value", "probe", "fingerprint"])

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["fingerprint"].to_numpy()
            bits = _unpack_bits(hashes)
            thresholds = choose_thresholds(hashes, partitions, count)
            for partition_id, (partition, radii) in enumerate(
                zip(partitions, thresholds)
            ):
                values = _project_bits(bits, partition.positions)
                yield make_entries(partition_id, values, False, hashes)
                for radius in np.unique(radii[radii >= 0]):
                    masks = _hamming_ball_masks(len(partition.positions), radius)
                    query_indices = np.flatnonzero(radii == radius)
                    for chunk in np.array_split(
                        query_indices,
                        math.ceil(len(query_indices) * len(masks) / _ROWS_PER_BATCH),
                    ):
                        yield make_entries(
                            partition_id,
                            (values[chunk, None] ^ masks).ravel(),
                            True,
                            hashes[chunk].repeat(len(masks)),
                        )

    return fingerprints.mapInArrow(
        expand_batches, "part int, value bigint, probe boolean, fingerprint bigint"
    )


def _tile_buckets(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Salt skewed buckets into member and probe slices, with one tile per (probe slice, member slice) pair."""
    slice_counts = aggregate(
        entries,
        ["part", "value"],
        f"ceil(count_if(NOT probe) / {tile_rows}) AS member_slices",
        f"ceil(count_if(probe) / {tile_rows}) AS probe_slices",
    )
    skewed_buckets = measure(
        slice_counts.where("member_slices > 1 OR probe_slices > 1")
    )
    joined = join_lookup(entries, skewed_buckets, ["part", "value"], "left").fillna(
        1, ["member_slices", "probe_slices"]
    )
    salted = joined.where("member_slices > 0 AND probe_slices > 0").selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), if(probe, probe_slices, member_slices)) AS own",
        "explode(sequence(0L, if(probe, member_slices, probe_slices) - 1)) AS other",
    )
    tile_expr = "xxhash64(part, value, if(probe, own, other), if(probe, other, own))"
    return salted.selectExpr(f"{tile_expr} AS tile", "probe", "fingerprint")


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending


def _verify_candidates(
    batch: pa.RecordBatch, distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the larger member fingerprints in its tile, which follow it in sort order."""
    fingerprints = batch["fingerprint"].to_numpy()
    is_probe = batch["probe"].to_numpy(zero_copy_only=False)
    is_tile_start = is_run_start(batch["tile"].to_numpy())
    last_in_tile = (
        np.append(np.flatnonzero(is_tile_start)[1:], len(is_tile_start))[
            np.cumsum(is_tile_start) - 1
        ]
        - 1
    )
    member_cumsum = np.cumsum(~is_probe)
    probes = fingerprints[is_probe]
    members = fingerprints[~is_probe]
    starts = member_cumsum[is_probe]
    counts = (member_cumsum[last_in_tile] - member_cumsum)[is_probe]
    for start, end in pairwise(weighted_chunk_bounds(counts, _ROWS_PER_BATCH)):
        chunk = slice(start, end)
        a = probes[chunk].repeat(counts[chunk])
        b = members[concat_ranges(starts[chunk], counts[chunk])]
        is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
        yield pa.record_batch(
            list(contract_to_stars(a[is_match], b[is_match])), ["a", "b"]
        )


def find_hamming_edges(
    fingerprints: DataFrame,
    count: int,
    distance: int,
    *,
    partitions: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within ``distance`` bits.

    ``fingerprints`` is a materialised DataFrame of ``count`` distinct bigint values in the column ``fingerprint``.
    Candidates are verified in tiles of at most about ``tile_rows`` by ``tile_rows`` and reduced locally to a
    forest, so candidate pairs are never shuffled. ``partitions`` and ``tile_rows`` affect only performance.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    if count < 2:
        return fingerprints.selectExpr("fingerprint AS a", "fingerprint AS b")
    bit_partitions = learn_partitions(
        fingerprints, count, distance, partitions or partition_count(count, distance)
    )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            yield from _verify_candidates(batch, distance)

    tiles = _tile_buckets(
        _build_bucket_entries(fingerprints, bit_partitions, count), tile_rows
    ).repartition("tile")
    return tiles.sortWithinPartitions("tile", "fingerprint", "probe").mapInArrow(
        verify_batches, "a bigint, b bigint"
    )
