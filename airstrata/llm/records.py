"""Store token ids as length-delimited binary records, with an offset index for random access.

An output folder contains ``shards/*.rec``, the Parquet table ``index`` and ``settings.json``. All numbers are
little-endian. Each shard is a TFRecord file whose payloads are raw token ids::

    uint64 length | uint32 masked CRC-32C of the length | ids | uint32 masked CRC-32C of the ids

Each task attempt writes a uniquely named shard, and only attempts that Spark commits are indexed. Executor
loss can therefore leave an orphaned file, but never a missing, partial or duplicate record.
Readers that bypass the index should get the file names from ``list_shards``.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.sql import aggregate
from airstrata.llm.arrays import weighted_chunk_bounds
from airstrata.llm.checksums import crc32c
from airstrata.llm.documents import select_texts
from airstrata.llm.tokenizing import Encoder, token_id_dtype
from airstrata.llm.words import slice_text_batches
from airstrata.operators.joins import join_lookup, measure
from airstrata.storage.checkpoints import checkpoint
from airstrata.storage.folders import Location

INDEX_SCHEMA = "record bigint, doc_id bigint, start bigint, shard string, offset bigint, length bigint"

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
# Added to the rotated CRC, as in TFRecord, so that checksums stay reliable for data with embedded CRCs.
_MASK_DELTA = np.uint32(0xA282EAD8)
_SLICE_BYTES = 2 << 20
_READ_BYTES = 4 << 20


def _append_checksums(fields: Sequence[bytes]) -> Iterator[bytes]:
    """Append a masked CRC-32C checksum to each field."""
    checksums = crc32c(fields)
    masked = ((checksums >> 15 | checksums << 17) + _MASK_DELTA).tolist()
    return (
        field + checksum.to_bytes(_CHECKSUM_BYTES, "little")
        for field, checksum in zip(fields, masked)
    )


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Frame each payload as a TFRecord with a length header and checksums."""
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    return [
        header + body
        for header, body in zip(_append_checksums(lengths), _append_checksums(payloads))
    ]


def unframe_records(records: Sequence[bytes]) -> list[bytes]:
    """Extract the payload of each record. Raises ``ValueError`` if any length or checksum is invalid."""
    payloads = [
        record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES] for record in records
    ]
    if frame_records(payloads) != list(records):
        raise ValueError("damaged record: its length or a checksum is wrong")
    return payloads


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shards(
    sorted_df: DataFrame, folder: str, settings: dict, end_id: int
) -> DataFrame:
    """Write each partition as one shard and return one row per record, with shard-relative positions."""
    # Broadcast values live as long as the Python worker, so an encoder cached in one is reused across tasks.
    worker_cache = sorted_df.sparkSession.sparkContext.broadcast({"settings": settings})
    eos = np.array(end_id, settings["dtype"]).tobytes()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches, _SLICE_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        if "encoder" not in worker_cache.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_cache.value["encoder"] = Encoder(**worker_cache.value["settings"])
        fs, root = _resolve_filesystem(folder)
        fs.create_dir(root)
        shard = f"part-{first_batch['part'][0].as_py():08}-{uuid.uuid4().hex}.rec"
        totals = np.zeros((3, 1), np.int64)
        with fs.open_output_stream(f"{root}/{shard}") as stream:
            for batch in chain([first_batch], slices):
                payloads = [
                    ids + eos
                    for ids in worker_cache.value["encoder"].encode(
                        batch["text"].to_pylist()
                    )
                ]
                records = frame_records(payloads)
                stream.write(b"".join(records))
                sizes = np.array(
                    [
                        (1, len(ids) // len(eos), len(record))
                        for ids, record in zip(payloads, records)
                    ]
                ).T
                record, start, offset = totals + sizes.cumsum(axis=1) - sizes
                totals += sizes.sum(axis=1, keepdims=True)
                yield pa.record_batch(
                    [
                        batch["part"],
                        record,
                        batch["doc_id"],
                        start,
                        [shard] * len(batch),
                        offset,
                        sizes[2],
                        sizes[1],
                    ],
                    [
                        "part",
                        "record",
                        "doc_id",
                        "start",
                        "shard",
                        "offset",
                        "length",
                        "n_tokens",
                    ],
                )

    partitioned_df = sorted_df.selectExpr(
        "spark_partition_id() AS part", "doc_id", "text"
    )
    return checkpoint(
        partitioned_df.mapInArrow(
            write_partition, f"part int, {INDEX_SCHEMA}, n_tokens bigint"
        )
    )


def write_records(
    docs: DataFrame,
    output: str,
    tokenizer: str | os.PathLike,
    *,
    end_id: int = 0,
    plain_specials: bool = False,
    shards: int | None = None,
) -> None:
    """Encode each row's text with the ``tokenizer`` file, append ``end_id``, and write it as one record.

    Records are sorted by ascending ``doc_id`` within and across shards. ``shards`` sets the shard count and
    defaults to the number of shuffle partitions Spark chooses. The index stores each record's number, ``doc_id``,
    ``start`` (its global token offset) and location. ``output`` must be a new folder that PyArrow can access
    from every executor. With ``plain_specials``, special tokens in the input are encoded as ordinary text.

    Null and empty texts produce only ``end_id``, and long texts are not truncated. Duplicate rows each get a
    record. Null ids sort last, and ties are broken by text hash. Other columns are ignored, and empty input
    produces an empty index and no shards.
    """
    folder = Location(docs.sparkSession, output)
    if (folder / "index").exists():
        raise FileExistsError(
            f"{output} already holds records; choose a new output folder"
        )
    definition = Path(tokenizer).read_text(encoding="utf-8")
    dtype = token_id_dtype(definition) if end_id < 1 << 16 else "<u4"
    folder.claim(dtype=dtype, end_id=end_id, tokenizer=Path(tokenizer).name)
    # Salt with the source partition id so that identical rows can be spread across shards.
    df = select_texts(docs, "binary").selectExpr("*", "spark_partition_id() AS origin")
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_df = df.repartitionByRange(
        *([shards] if shards else []), *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    settings = {
        "definition": definition,
        "dtype": dtype,
        "plain_specials": plain_specials,
    }
    local_index = _write_shards(sorted_df, (folder / "shards").uri, settings, end_id)

    totals = aggregate(
        local_index, ["part"], "count(1) AS records", "sum(n_tokens) AS tokens"
    )
    offset_exprs = (
        f"sum({name}) OVER (ORDER BY part) - {name} AS {name}_before"
        for name in ("records", "tokens")
    )
    index = join_lookup(
        local_index, measure(totals.selectExpr("part", *offset_exprs)), ["part"]
    ).selectExpr(
        "records_before + record AS record",
        "doc_id",
        "tokens_before + start AS start",
        "shard",
        "offset",
        "length",
    )
    (folder / "index").write_table(index)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the offset index from a records folder. See ``INDEX_SCHEMA`` for its columns."""
    return (Location(spark, folder) / "index").read_table(INDEX_SCHEMA)


def list_shards(index: DataFrame) -> DataFrame:
    """List the indexed shards in record order: ``shard``, ``first_record``, ``n_records`` and ``n_bytes``."""
    agg_exprs = (
        "min(record) AS first_record",
        "count(1) AS n_records",
        "sum(length) AS n_bytes",
    )
    return aggregate(index, ["shard"], *agg_exprs).orderBy("first_record")


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Return the index in a pseudorandom order determined only by ``seed``. The stored records are not moved."""
    return index.orderBy(F.xxhash64(F.lit(seed), "record"), "record")


def _read_byte_ranges(
    file: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """Read byte ranges at ascending offsets, coalescing adjacent ranges to reduce object store requests."""
    ends = offsets + lengths
    for lo, hi in pairwise(
        [0, *(np.flatnonzero(offsets[1:] != ends[:-1]) + 1), len(offsets)]
    ):
        bounds = (np.append(offsets[lo:hi], ends[hi - 1]) - offsets[lo]).tolist()
        data = file.read_at(bounds[-1], int(offsets[lo]))
        yield from (data[start:end] for start, end in pairwise(bounds))


def fetch_records(
    fs: pyarrow.fs.FileSystem, root: str, index: pa.RecordBatch
) -> list[bytes]:
    """Fetch the framed records for the given index rows from the shards in ``root``, preserving row order."""
    shards = index["shard"].to_pylist()
    offsets = index["offset"].to_numpy()
    lengths = index["length"].to_numpy()
    read_order = sorted(range(len(index)), key=lambda row: (shards[row], offsets[row]))
    records = {}
    for shard, group in groupby(read_order, lambda row: shards[row]):
        rows = list(group)
        with fs.open_input_file(f"{root}/{shard}") as file:
            records.update(
                zip(rows, _read_byte_ranges(file, offsets[rows], lengths[rows]))
            )
    return [records[row] for row in range(len(index))]


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index rows in row order, validating lengths and checksums.

    Returns ``record``, ``doc_id``, ``start``, ``n_tokens`` and ``ids``, a binary column of token ids packed as
    little-endian uint32. A corrupt record fails the job.
    """
    location = Location(index.sparkSession, folder)
    shards_uri = (location / "shards").uri
    dtype = (location / "settings.json").read_json()["dtype"]

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(shards_uri)
        for batch in batches:
            for start, end in pairwise(
                weighted_chunk_bounds(batch["length"].to_numpy(), _READ_BYTES)
            ):
                chunk = batch.slice(start, end - start)
                ids = [
                    np.frombuffer(payload, dtype)
                    for payload in unframe_records(fetch_records(fs, root, chunk))
                ]
                result = chunk.select(["record", "doc_id", "start"]).append_column(
                    "n_tokens", pa.array(map(len, ids))
                )
                yield result.append_column(
                    "ids", pa.array([values.astype("<u4").tobytes() for values in ids])
                )

    return index.mapInArrow(
        read_partition,
        "record bigint, doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def list_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records and return ``doc_id``, ``start``, ``n_tokens``, the CRC-32 of ``ids``, and ``record``."""
    records_df = read_records(read_index(spark, folder), folder)
    return records_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "record"
    )
