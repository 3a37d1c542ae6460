"""Substring deduplication across documents, using a count-min sketch as a prefilter.

Most word windows are unique, and grouping all of them would shuffle many times the corpus size. A count-min
sketch (Cormode and Muthukrishnan, 2005) therefore counts them first, at four to eight bytes each. It never
underestimates, so a window with a count of one is unique. Only the rest are grouped, by their SHA-256 digest.

Documents are hash-partitioned into *blocks* and window hashes into *shards*. Both have a fixed size and grow in
number with the corpus, so the sketch never saturates, and it is neither collected nor broadcast:

1. Each block builds a local sparse sketch and sends every shard its partial sketch.
2. Each shard merges the partial sketches and tells every block which of its counters reached two.
3. Each block groups its candidate windows and sends one claim per distinct window, with its lowest document id.
4. Each shard groups the claims by digest and flags as duplicates those that also occur with a lower document id.
5. Each block removes the words covered by its duplicate windows.

A block sends each distinct window only once, so even a passage shared by every document does not cause skew.
All data from one block to one shard is packed into a single row. These rows shrink as the shard count grows,
down to a single window, so they are built and parsed with vectorized column operations.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from airstrata.llm.arrays import is_run_start, mix64, concat_ranges
from airstrata.llm.documents import deduplicate_texts
from airstrata.llm.words import Words

_SKETCH_ROWS = 2
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_MIN_BLOCK_BYTES = 64 << 10
_INT64_MAX = np.iinfo(np.int64).max
# Replaces the first-occurrence position of a window already known to be a duplicate within its own block.
_DUPLICATE_SENTINEL = -1
_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# A counter index plus one flag bit must fit in the two 15-bit units of ``_encode_varints``.
_MAX_BLOCK_BYTES = 64 << 20

# A message between a block and a shard. A ``memo`` carries state that a block forwards to itself for step 5.
_MESSAGE_SCHEMA = "block int, shard int, memo boolean, content binary"
_CLAIM_DTYPE = np.dtype([("digest", "V16"), ("doc_id", "<i8")])
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>, text binary"""


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array whose value ``i`` holds ``lengths[i]`` items."""
    offsets = np.cumulative_sum(
        lengths * data.itemsize, dtype=np.int32, include_initial=True
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())],
    )


def _run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(
        np.flatnonzero(is_run_start(sorted_values)), append=len(sorted_values)
    )


def _build_requests(
    block_id: int, shard_ids: np.ndarray, items: np.ndarray, memo: bool = False
) -> pa.Table:
    """Pack a block's ``items`` into one message per shard. ``shard_ids`` must be sorted."""
    is_first = is_run_start(shard_ids)
    payloads = _to_binary_array(items, _run_lengths(shard_ids))
    keys = {
        "block": np.full(len(payloads), block_id, np.int32),
        "shard": shard_ids[is_first].astype(np.int32),
    }
    return pa.table(keys | {"memo": np.full(len(payloads), memo), "content": payloads})


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated items of all messages and the item count of each message."""
    payloads = messages["content"].combine_chunks()
    data = pc.binary_join(pa.ListArray.from_arrays([0, len(payloads)], payloads), b"")[
        0
    ].as_py()
    return (
        np.frombuffer(data, dtype),
        pc.binary_length(payloads).to_numpy() // np.dtype(dtype).itemsize,
    )


def _byte_aligned_bit_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit positions and byte lengths for runs of ``counts`` bits, each aligned to a byte boundary."""
    byte_lengths = (counts + 7) // 8
    return (
        concat_ranges(8 * (np.cumsum(byte_lengths) - byte_lengths), counts),
        byte_lengths,
    )


def _build_responses(
    messages: pa.Table, counts: np.ndarray, flags: np.ndarray
) -> pa.Table:
    """Build bitmap responses to messages of ``counts`` items each, with one bit per item."""
    bit_positions, byte_lengths = _byte_aligned_bit_positions(counts)
    bits = np.zeros(8 * byte_lengths.sum(), bool)
    bits[bit_positions] = flags
    return messages.drop_columns("content").append_column(
        "content", _to_binary_array(np.packbits(bits), byte_lengths)
    )


def _unpack_response_flags(replies: pa.Table, shard_ids: np.ndarray) -> np.ndarray:
    """Return the response flag for each item that a block sent to the sorted ``shard_ids``."""
    packed, _ = _unpack_messages(replies.sort_by("shard"), "u1")
    return np.unpackbits(packed).view(bool)[
        _byte_aligned_bit_positions(_run_lengths(shard_ids))[0]
    ]


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values of up to 30 bits as one or two 16-bit units each, using the top bit as a continuation flag.

    Returns the units and the number of units per value.
    """
    has_continuation = values >= 1 << 15
    units = np.stack(
        [values & 0x7FFF | has_continuation << 15, values >> 15],
        axis=1,
        dtype="<u2",
        casting="unsafe",
    )
    return (
        units[np.stack([np.ones_like(has_continuation), has_continuation], axis=1)],
        1 + has_continuation,
    )


def _decode_varints(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_encode_varints``. Return the values and a mask of the units that start one."""
    has_continuation = units >= 1 << 15
    is_start = ~np.roll(has_continuation, 1)
    return (
        units & 0x7FFF | (np.roll(units, -1) * has_continuation).astype(np.int32) << 15
    )[is_start], is_start


def _min_by_digest(digests: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each value, the minimum of all values with the same 16-byte digest."""
    keys = pa.Array.from_buffers(
        pa.binary(16), len(values), [None, pa.py_buffer(digests.tobytes())]
    )
    group_ids = keys.dictionary_encode().indices.to_numpy()
    group_mins = np.full(len(values), _INT64_MAX)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def _sort_documents(docs: pa.Table) -> pa.Table:
    """Sort a block's documents deterministically, so that a window is identified by its word offset in the block."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


@dataclass(frozen=True)
class Sketch:
    """Sharded count-min sketch for steps 1 to 3. Each shard has ``_SKETCH_ROWS`` rows of ``width`` counters."""

    window: int
    shards: int
    width: int

    @property
    def size(self) -> int:
        """Number of counters per shard."""
        return _SKETCH_ROWS * self.width

    def counters(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start offset and its global counter indices, shaped ``[row, window]``."""
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - self.window + 1, 0)
        )
        powers, inverse_powers = (
            np.full(
                len(words), pow(_ROLLING_HASH_BASE, sign, 1 << 64), np.uint64
            ).cumprod()
            for sign in (1, -1)
        )
        prefix_sums = np.cumulative_sum(words.hashes() * powers, include_initial=True)
        hashes = mix64(
            (prefix_sums[starts + self.window] - prefix_sums[starts])
            * inverse_powers[starts]
        )
        rows = np.arange(_SKETCH_ROWS, dtype=np.uint64)[:, None]
        return starts, (
            hashes % self.shards * self.size
            + rows * self.width
            + mix64(hashes + rows) % self.width
        ).view(np.int64)

    def build(self, docs: pa.Table) -> pa.Table:
        """Build a block's sparse sketch: delta-encoded counter indices, each with a flag for a count above one."""
        _, counters = self.counters(Words.of(docs["text"].to_pylist()))
        sorted_counters = np.sort(counters, axis=None)
        is_first = is_run_start(sorted_counters)
        shard_ids, indices = np.divmod(sorted_counters[is_first], self.size)
        deltas = np.where(is_run_start(shard_ids), indices, np.diff(indices, prepend=0))
        units, lengths = _encode_varints(2 * deltas + ~np.roll(is_first, -1)[is_first])
        return _build_requests(
            docs["block"][0].as_py(), shard_ids.repeat(lengths), units
        )

    def merge(self, partial_sketches: pa.Table) -> pa.Table:
        """Merge one shard's partial sketches and tell each block which of its counters reached two."""
        units, lengths = _unpack_messages(partial_sketches, "<u2")
        values, is_start = _decode_varints(units)
        counts = np.add.reduceat(is_start, np.cumsum(lengths) - lengths)
        indices = np.cumulative_sum(values >> 1, dtype=np.int64, include_initial=True)
        indices = indices[1:] - indices[np.cumsum(counts) - counts].repeat(counts)
        sketch = np.zeros(self.size, np.uint32)
        np.add.at(sketch, indices, 1 + values.view(np.uint32) % 2)
        return _build_responses(partial_sketches, counts, sketch[indices] > 1)

    def suspects(
        self, words: Words, estimates: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and shard of each candidate duplicate: a window whose counters all reached two."""
        starts, counters = self.counters(words)
        unique_counters, inverse_indices = np.unique(counters, return_inverse=True)
        is_candidate = _unpack_response_flags(estimates, unique_counters // self.size)[
            inverse_indices
        ].all(axis=0)
        return starts[is_candidate], counters[0, is_candidate] // self.size

    def claim(self, docs: pa.Table, estimates: pa.Table) -> pa.Table:
        """Emit a claim for the first occurrence of each distinct candidate, plus a memo listing all candidates."""
        docs, block_id = _sort_documents(docs), docs["block"][0].as_py()
        normalized_texts = (
            text.translate(_TO_SPACES) for text in docs["text"].to_pylist()
        )
        words = Words.of(
            [
                b" ".join(text.split()) if b"  " in text else text
                for text in normalized_texts
            ]
        )
        starts, shard_ids = self.suspects(words, estimates)
        byte_ranges = zip(
            words.starts[starts].tolist(), words.ends[starts + self.window - 1].tolist()
        )
        doc_ids = (
            docs["doc_id"]
            .fill_null(_INT64_MAX)
            .to_numpy()
            .repeat(np.diff(words.bounds))
        )
        claims = np.empty(len(starts), _CLAIM_DTYPE)
        claims["digest"] = np.fromiter(
            (hashlib.sha256(words.data[a:b]).digest()[:16] for a, b in byte_ranges),
            "V16",
        )
        claims["doc_id"] = doc_ids[starts]

        first_occurrences = _min_by_digest(claims["digest"], starts)
        first_occurrences[doc_ids[first_occurrences] < doc_ids[starts]] = (
            _DUPLICATE_SENTINEL
        )
        claim_indices = _claimed_window_starts(starts, shard_ids, first_occurrences)
        deltas = np.diff([starts, shard_ids, first_occurrences], prepend=0).astype(
            "<i4"
        )
        memo = np.frombuffer(zstandard.compress(deltas.tobytes(), 1), np.uint8)
        memo_shard_ids = np.full(len(memo), block_id % self.shards)
        return pa.concat_tables(
            [
                _build_requests(
                    block_id, shard_ids[claim_indices], claims[claim_indices]
                ),
                _build_requests(block_id, memo_shard_ids, memo, memo=True),
            ]
        )


def _claimed_window_starts(
    starts: np.ndarray, shard_ids: np.ndarray, first_occurrences: np.ndarray
) -> np.ndarray:
    """Return the indices of the candidates that are first occurrences, ordered by shard like their claims."""
    indices = np.flatnonzero(first_occurrences == starts)
    return indices[np.argsort(shard_ids[indices], kind="stable")]


def _resolve_claims(messages: pa.Table) -> pa.Table:
    """Flag a shard's claims whose digest also occurs with a lower document id (step 4). Memos pass through."""
    requests = messages.filter(~pc.field("memo"))
    claims, counts = _unpack_messages(requests, _CLAIM_DTYPE)
    is_duplicate = claims["doc_id"] > _min_by_digest(claims["digest"], claims["doc_id"])
    return pa.concat_tables(
        [
            _build_responses(requests, counts, is_duplicate),
            messages.filter(pc.field("memo")),
        ]
    )


def _duplicate_window_starts(replies: pa.Table, word_count: int) -> np.ndarray:
    """Return the start offsets of a block's duplicate windows in ascending order."""
    (memo,) = replies.filter(pc.field("memo"))["content"].to_pylist()
    starts, shard_ids, first_occurrences = (
        np.frombuffer(zstandard.decompress(memo), "<i4").reshape(3, -1).cumsum(axis=1)
    )
    claim_indices = _claimed_window_starts(starts, shard_ids, first_occurrences)
    is_duplicate = np.append(np.zeros(word_count, bool), True)
    is_duplicate[starts[claim_indices]] = _unpack_response_flags(
        replies.filter(~pc.field("memo")), shard_ids[claim_indices]
    )
    return starts[is_duplicate[first_occurrences]]


def _remove_duplicate_windows(
    docs: pa.Table, replies: pa.Table, window: int
) -> pa.Table:
    """Remove the words covered by duplicate windows from a block's documents (step 5)."""
    docs = _sort_documents(docs)
    texts = docs["text"].to_pylist()
    words = Words.of(texts)
    starts = _duplicate_window_starts(replies, len(words))
    doc_indices = words.text_of(starts)
    is_span_start = is_run_start(doc_indices) | (np.diff(starts, prepend=0) > window)

    spans = [[] for _ in texts]
    for doc_index, start, end in zip(
        doc_indices[is_span_start],
        starts[is_span_start].tolist(),
        (starts[np.roll(is_span_start, -1)] + window).tolist(),
    ):
        spans[doc_index].append((start, end))
    for doc_index in doc_indices[is_run_start(doc_indices)]:
        bounds = [
            words.bounds[doc_index],
            *(bound for span in spans[doc_index] for bound in span),
            words.bounds[doc_index + 1],
        ]
        retained_spans = (
            (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
        )
        texts[doc_index] = b" ".join(
            words.data[words.starts[start] : words.ends[end - 1]]
            for start, end in retained_spans
        )
    removed_spans = [
        [(start - offset, end - offset) for start, end in doc_spans]
        for doc_spans, offset in zip(spans, words.bounds.tolist())
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": [
                sum(end - start for start, end in doc_spans) for doc_spans in spans
            ],
            "removed": pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
            "text": texts,
        }
    )


def remove_repeated_passages(
    docs: DataFrame, *, window_words: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a lower id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as zero-based word offsets, and the remaining
    ``text``. A text with no duplicates is unchanged; otherwise its retained spans are joined by a single space. Words
    are compared verbatim, and windows are matched against the original input. ``block_bytes`` only affects performance.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Long texts are not truncated.
    Repeats within a document are kept. Rows with the same id and text are deduplicated, and rows that share an id
    never remove passages from each other. Null ids sort last. Other columns are ignored, and empty input returns
    no rows.
    """
    if window_words < 1 or not 0 < block_bytes <= _MAX_BLOCK_BYTES:
        raise ValueError(
            f"a window has at least one word, and a block 1 to {_MAX_BLOCK_BYTES} bytes"
        )
    deduped_df = deduplicate_texts(docs)
    (total_bytes,) = deduped_df.selectExpr(
        "coalesce(sum(length(text) + 16), 1)"
    ).first()
    min_tasks = min(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        total_bytes // _MIN_BLOCK_BYTES,
    )
    block_count, shard_count = (
        max(math.ceil(total_bytes / target_bytes), min_tasks)
        for target_bytes in (block_bytes, 2 * block_bytes)
    )
    # One counter per byte of text keeps each sketch row sparse.
    sketch = Sketch(
        window_words, shard_count, width=math.ceil(total_bytes / shard_count)
    )

    def group_by_block() -> GroupedData:
        """Group documents by block. Each call creates fresh column references, but all reuse one shuffle."""
        block_expr = f"int(pmod(xxhash64(doc_id, text), {block_count})) AS block"
        return deduped_df.selectExpr(block_expr, "doc_id", "text").groupBy("block")

    def cogroup_with_blocks(
        replies: DataFrame, step: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            group_by_block()
            .cogroup(replies.groupBy("block"))
            .applyInArrow(
                lambda block, block_replies: step(block, block_replies), schema
            )
        )

    partial_sketches_df = group_by_block().applyInArrow(
        lambda block: sketch.build(block), _MESSAGE_SCHEMA
    )
    estimates_df = partial_sketches_df.groupBy("shard").applyInArrow(
        lambda shard: sketch.merge(shard), _MESSAGE_SCHEMA
    )
    duplicate_flags_df = (
        cogroup_with_blocks(estimates_df, sketch.claim, _MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_resolve_claims, _MESSAGE_SCHEMA)
    )
    result_df = cogroup_with_blocks(
        duplicate_flags_df,
        partial(_remove_duplicate_windows, window=window_words),
        _RESULT_SCHEMA,
    )
    return result_df.withColumn("text", result_df["text"].cast("string"))
