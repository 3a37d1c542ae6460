"""Benchmark decontamination: find documents that contain an exact or approximate match of a benchmark item.

A sliding window of each item length starts at every word of a document. Windows are hashed as in ``cgk``, hash
collisions produce candidate items, and candidates are verified by exact edit distance. A lossless prefilter
skips windows that share too few bigrams with the benchmark to match any item.

CGK random walks diverge as edits accumulate, so items longer than 64 words are hashed in evenly sized chunks.
At least one chunk has no more than its proportional share of the edits, and verification still uses the whole item.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate
from airstrata.llm.arrays import (
    distinct,
    is_run_start,
    mix64,
    segment_positions,
    concat_ranges,
)
from airstrata.llm.cgk import PADDING, Hasher
from airstrata.llm.documents import (
    KEY,
    select_and_cast,
    select_texts,
    exclude_documents,
)
from airstrata.llm.words import NOT_SPACE_OR_PUNCTUATION, Words, slice_text_batches
from airstrata.operators.joins import join_lookup, measure
from airstrata.storage.checkpoints import checkpoint, checkpoint_with_metrics

_SLICE_BYTES = 2 << 20
_CELLS_PER_BATCH = 1 << 18
# Per-item overhead for hashes and metadata, counted towards the block size.
_ITEM_BYTES = 128
_PIECE_WORDS = 64
_SLOTS_PER_BIGRAM = 4
_LENGTH_CLASSES = 32


def _tokenize_normalized(texts: Iterable[bytes]) -> Words:
    return Words.of(
        [text.decode(errors="replace").casefold().encode() for text in texts],
        NOT_SPACE_OR_PUNCTUATION,
    )


def _allowed_edits(lengths: np.ndarray | int, max_edit_share: float) -> np.ndarray:
    return np.floor(max_edit_share * lengths + 1e-9).astype(int)


def _bigram_slots(word_hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Return the hash table slot of each consecutive bigram. ``num_slots`` must be a power of two."""
    return (
        mix64(word_hashes[:-1] * np.uint64(3) + word_hashes[1:])
        & np.uint64(num_slots - 1)
    ).view(np.int64)


def substring_edit_distance(pattern: Sequence[bytes], passage: Iterable[bytes]) -> int:
    """Return the minimum word-level edit distance from ``pattern`` to any substring of ``passage`` (Myers, 1999)."""
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in passage:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
    return min_distance


@dataclass(frozen=True)
class _LengthTable:
    """Lookup table from sorted ``hashes`` to item indices, for items or chunks of a single length."""

    length: int
    edits: int
    hasher: Hasher
    hashes: np.ndarray
    items: np.ndarray

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (item, window) index pairs that share a hash."""
        hashes = self.hasher.hashes(windows).ravel()
        starts = np.searchsorted(self.hashes, hashes)
        hits = np.flatnonzero(self.hashes.take(starts, mode="clip") == hashes)
        counts = np.searchsorted(self.hashes, hashes[hits], side="right") - starts[hits]
        rows = np.repeat(hits // self.hasher.repetitions, counts)
        return np.divmod(
            distinct(
                self.items[concat_ranges(starts[hits], counts)] * len(windows) + rows
            ),
            len(windows),
        )


def _length_class_bit(table: _LengthTable) -> int:
    return 1 << table.length % _LENGTH_CLASSES


class _UnmatchedBigramCounts:
    """Prefix counts of the bigrams that do not occur in any benchmark item."""

    def __init__(self, is_unmatched: np.ndarray) -> None:
        self._size = len(is_unmatched)
        self._before = np.cumulative_sum(
            np.append(is_unmatched, np.ones(_PIECE_WORDS, bool)),
            dtype=np.int32,
            include_initial=True,
        )

    def few_from(self, table: _LengthTable) -> np.ndarray:
        """Return the start offsets of windows with at most two unmatched bigrams per edit allowed by ``table``."""
        window_counts = (
            self._before[table.length - 1 :][: self._size] - self._before[: self._size]
        )
        return np.flatnonzero(window_counts <= 2 * table.edits)


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self, texts: Sequence[bytes], max_edit_share: float, recall: float, seed: int
    ) -> None:
        self.words = _tokenize_normalized(texts)
        word_hashes = self.words.hashes()
        lengths = np.diff(self.words.bounds)
        self.lengths = lengths
        self.edits = _allowed_edits(lengths, max_edit_share)
        chunk_counts = -(-lengths // _PIECE_WORDS)
        items = np.repeat(np.arange(len(lengths)), chunk_counts)
        starts, ends = (
            self.words.bounds[items]
            + (segment_positions(chunk_counts) + offset)
            * lengths[items]
            // chunk_counts[items]
            for offset in (0, 1)
        )
        # Each bigram slot holds a bitmask of the length classes that have a bigram in that slot.
        self.pairs = np.zeros(
            1 << max(18, (_SLOTS_PER_BIGRAM * len(word_hashes)).bit_length()), np.uint32
        )
        slots = _bigram_slots(word_hashes, len(self.pairs))
        self.tables = []
        for length in distinct(ends - starts).tolist():
            has_length = ends - starts == length
            edits = int(_allowed_edits(length, max_edit_share))
            positions = starts[has_length, None] + np.arange(length)
            hasher = Hasher.for_recall(length, edits, recall, seed)
            hashes = hasher.hashes(word_hashes[positions]).ravel()
            order = hashes.argsort(kind="stable")
            hashes = hashes[order]
            item_indices = items[has_length][order // hasher.repetitions]
            is_distinct = is_run_start(hashes) | is_run_start(item_indices)
            self.tables.append(
                _LengthTable(
                    length,
                    edits,
                    hasher,
                    hashes[is_distinct],
                    item_indices[is_distinct],
                )
            )
            self.pairs[slots[positions[:, :-1]]] |= _length_class_bit(self.tables[-1])

    def search(self, texts: Sequence[bytes]) -> dict[tuple[int, int], int]:
        """Return the edit distance of each match, keyed by (text index, item index)."""
        words, matches = _tokenize_normalized(texts), {}
        items, starts = self._candidates(words)
        # Expand each candidate window to a span covering any match that overlaps it, then merge overlapping spans.
        text_indices = words.text_of(starts)
        max_lengths = self.lengths[items] + self.edits[items]
        span_starts = np.maximum(starts - max_lengths, words.bounds[text_indices])
        span_ends = np.minimum(
            starts + np.minimum(max_lengths, _PIECE_WORDS) + max_lengths,
            words.bounds[text_indices + 1],
        )
        is_new_span = is_run_start(items) | (span_starts >= np.roll(span_ends, 1))
        for text_index, item, start, end in zip(
            text_indices[is_new_span],
            items[is_new_span],
            span_starts[is_new_span],
            span_ends[np.roll(is_new_span, -1)],
        ):
            if end - start >= self.lengths[item] - self.edits[item]:
                item_words = self.words.between(*self.words.bounds[item : item + 2])
                distance = substring_edit_distance(
                    item_words, words.between(start, end)
                )
                if distance <= matches.get((text_index, item), self.edits[item]):
                    matches[text_index, item] = distance
        return matches

    def _candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (item index, window start) pairs that share a hash."""
        word_hashes = words.hashes()
        pairs = [np.zeros(0, np.int64)]
        for table, starts in self._plausible_windows(word_hashes):
            positions = starts[:, None] + np.arange(table.length)
            in_bounds = positions < words.bounds[words.text_of(starts) + 1, None]
            items, rows = table.collisions(
                np.where(in_bounds, word_hashes.take(positions, mode="clip"), PADDING)
            )
            pairs.append(items * len(words) + starts[rows])
        return np.divmod(distinct(np.concatenate(pairs)), len(words))

    def _plausible_windows(
        self, word_hashes: np.ndarray
    ) -> Iterator[tuple[_LengthTable, np.ndarray]]:
        """Yield, per length table, the starts of windows with at most two unmatched bigrams per allowed edit.

        A first pass against the bigrams of all items prunes most of the text. The rest is filtered per length class.
        """
        class_masks = self.pairs[
            _bigram_slots(np.append(word_hashes, np.uint64(PADDING)), len(self.pairs))
        ]
        unmatched = _UnmatchedBigramCounts(class_masks == 0)
        window_ends = np.zeros(len(word_hashes), np.int64)
        for _, (shortest, *longer) in groupby(self.tables, lambda table: table.edits):
            starts = unmatched.few_from(shortest)
            window_ends[starts] = starts + max(
                table.length for table in [shortest, *longer]
            )
        candidate_positions = np.flatnonzero(
            np.maximum.accumulate(window_ends) > np.arange(len(window_ends))
        )
        class_masks = class_masks[candidate_positions]
        for bit, tables in groupby(
            sorted(self.tables, key=_length_class_bit), _length_class_bit
        ):
            unmatched = _UnmatchedBigramCounts(class_masks & bit == 0)
            for table in tables:
                starts, batch_size = (
                    candidate_positions[unmatched.few_from(table)],
                    _CELLS_PER_BATCH // (table.length + table.hasher.repetitions) + 1,
                )
                yield from (
                    (table, starts[offset : offset + batch_size])
                    for offset in range(0, len(starts), batch_size)
                )


def _search_benchmark_items(
    docs: DataFrame, items: DataFrame, max_edit_share: float, recall: float, seed: int
) -> DataFrame:
    item_rows = items.collect()
    item_ids = pa.array([item.item_id for item in item_rows], pa.int64())
    index = _BenchmarkIndex(
        [item.text for item in item_rows], max_edit_share, recall, seed
    )

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            if distances := index.search(batch["text"].to_pylist()):
                row_indices, item_indices = np.array(list(distances)).T
                matches = (
                    batch.select(KEY)
                    .take(row_indices)
                    .append_column("item_id", item_ids.take(item_indices))
                )
                yield matches.append_column(
                    "edits", pa.array(distances.values(), pa.int32())
                )

    return select_texts(docs, "binary").mapInArrow(
        search_batches, "doc_id bigint, text_hash bigint, item_id bigint, edits int"
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_edit_share: float = 0.2,
    recall: float = 0.95,
    seed: int = 42,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id`` and ``edits`` for each benchmark item found in a document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Texts are compared word by word, ignoring case and
    ASCII punctuation. An item matches if inserting, deleting or replacing at most ``max_edit_share`` of its words
    yields a span of the document. Exact matches are always found, matches at the edit limit are found with a
    probability of about ``recall`` or higher, and there are no false positives. The benchmark is measured and
    sent to the tasks in blocks of about ``block_bytes``, with one document scan per block. Document texts are
    never shuffled.

    Null texts and texts without words, on either side, never match. Long texts are not truncated. Null ids
    are reported as null, and duplicate rows on either side are reported once. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if not 0 <= max_edit_share < 0.5 or not 0 < recall < 1:
        raise ValueError(
            "max_edit_share must be from 0 to under 0.5, and recall between 0 and 1"
        )
    items = (
        select_and_cast(benchmark, item_id="bigint", text="string")
        .where("text != ''")
        .distinct()
    )
    items, metrics = checkpoint_with_metrics(
        items.selectExpr("item_id", "binary(text) AS text"),
        size=f"coalesce(sum(length(text) + {_ITEM_BYTES}), 1)",
    )
    num_blocks = math.ceil(metrics["size"] / block_bytes)
    blocks = (
        items.where(f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}")
        for block_id in range(num_blocks)
    )
    matches = [
        checkpoint(_search_benchmark_items(docs, block, max_edit_share, recall, seed))
        for block in blocks
    ]
    return aggregate(
        reduce(DataFrame.union, matches), [*KEY, "item_id"], "min(edits) AS edits"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``contaminated`` and the match count ``n_items`` for every row, plus the
    ``item_id`` and ``edits`` of the closest match (lowest id on ties, null if none). See ``find_benchmark_matches``.
    """
    matches = find_benchmark_matches(docs, benchmark, **options)
    summary = measure(
        aggregate(
            matches,
            KEY,
            "count(1) AS n_items",
            "min(struct(edits, item_id)) AS closest",
        )
    )
    return join_lookup(
        select_texts(docs).select(*KEY), summary, KEY, "left"
    ).selectExpr(
        *KEY,
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "closest.edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_matches``, preserving all columns."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, **options))
