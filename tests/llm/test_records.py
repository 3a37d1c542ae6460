"""Tests for token records: token IDs against the tokenizer, and shard files against a reference reader."""

import io
import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airstrata.llm import queries, records
from airstrata.llm.checksums import crc32c
from airstrata.llm.tokenizing import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, collect_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_BPE_PATH = TOKENIZER_DIR / queries.TOKENIZER_FILE
TOKENIZER = Tokenizer.from_file(str(BYTE_BPE_PATH))
ENCODER = Encoder(
    BYTE_BPE_PATH.read_text(encoding="utf-8"),
    "<u2",
    plain_specials=False,
    remembered_words=50,
)
TEXT_FRAGMENTS = [
    *" \n\t\r.,!?'sa1éà漢😀\x00\x1c\x85\u00a0\u2009\u3000",
    "  ",
    "\n\n",
    "'ll",
    "word",
    "<|endoftext|>",
]


def reference_token_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def java_crc32c(spark, data):
    checksum = getattr(spark._jvm, "java.util.zip.CRC32C")()
    checksum.update(data, 0, len(data))
    return checksum.getValue()


def read_records_sequentially(spark, records_dir):
    """Yield each record's token IDs by scanning the shards sequentially, without using the index."""

    def masked_crc32c(data):
        checksum = java_crc32c(spark, data)
        return (checksum // 2**15 + checksum % 2**15 * 2**17 + 0xA282EAD8) % 2**32

    for shard in sorted((records_dir / "shards").glob("*.rec")):
        with shard.open("rb") as file:
            while header := file.read(12):
                length, checksum = struct.unpack("<QI", header)
                payload = file.read(length)
                assert (checksum, *struct.unpack("<I", file.read(4))) == (
                    masked_crc32c(header[:8]),
                    masked_crc32c(payload),
                )
                yield np.frombuffer(payload, "<u2").tolist()


def read_all_records(spark, records_dir):
    return records.read_records(
        records.read_index(spark, str(records_dir)), str(records_dir)
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_with_word_cache_matches_tokenizer(texts):
    encoded = ENCODER.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == [
        reference_token_ids(text)[:-1] for text in texts
    ]


def test_supports_other_tokenizers_and_special_tokens_as_plain_text():
    word_bpe_path = TOKENIZER_DIR / "word_bpe_49k.json"
    text = "Some Words, and <|endoftext|> more"
    (ids,) = Encoder(
        word_bpe_path.read_text(encoding="utf-8"), "<u4", plain_specials=False
    ).encode([text.encode()])
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == Tokenizer.from_file(str(word_bpe_path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    (ids,) = Encoder(
        BYTE_BPE_PATH.read_text(encoding="utf-8"), "<u2", plain_specials=True
    ).encode([text.encode()])
    assert (
        TOKENIZER.decode(np.frombuffer(ids, "<u2").tolist(), skip_special_tokens=True)
        == text
    )


def test_job_writes_every_document_in_order(spark, medium_data, tmp_path):
    doc_ids, token_ids = zip(
        *(
            (i, reference_token_ids(text))
            for i, text in sorted(read_rows(medium_data, "documents", "doc_id", "text"))
        )
    )
    checksums = (zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
        range(len(token_ids)),
    )
    assert_same_rows(queries.token_records(spark, medium_data, str(tmp_path)), expected)
    assert tuple(read_records_sequentially(spark, tmp_path)) == token_ids


def test_round_trips_edge_cases_and_duplicates_spanning_shards(
    spark, tmp_path, either_limits
):
    rows = EDGE_CASE_ROWS + [(10, "copy")] * 30
    records_dir = tmp_path / "with space é"
    records.write_records(
        with_conflicting_columns(make_docs_df(spark, rows)),
        str(records_dir),
        BYTE_BPE_PATH,
        shards=6,
    )
    actual = read_all_records(spark, records_dir).orderBy("record").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    assert [row.record for row in actual] == list(range(len(rows)))
    assert [row.doc_id for row in actual] == sorted(
        i for i, _ in rows if i is not None
    ) + [None] * 3
    assert [row.start for row in actual] == list(
        accumulate(map(len, token_ids), initial=0)
    )[:-1]
    assert_same_rows(
        [(row.doc_id, str(ids)) for row, ids in zip(actual, token_ids)],
        [(i, str(reference_token_ids(text))) for i, text in rows],
    )
    assert list(read_records_sequentially(spark, records_dir)) == token_ids
    assert (
        records.read_index(spark, str(records_dir))
        .where("doc_id = 10")
        .select("shard")
        .distinct()
        .count()
        > 1
    )


def test_shuffled_reads_ignore_orphan_files_and_detect_corruption(spark, tmp_path):
    docs_df = make_docs_df(spark, [(n, generate_text(n, 20)) for n in range(50)])
    records.write_records(docs_df, str(tmp_path), BYTE_BPE_PATH, shards=3)
    shard, *other_shards = sorted((tmp_path / "shards").glob("*.rec"))
    (tmp_path / "shards" / "part-00000000-lost.rec").write_bytes(
        shard.read_bytes()[:30]
    )
    shuffled_rows = collect_rows(
        records.read_records(
            records.shuffle_index(records.read_index(spark, str(tmp_path)), seed=1),
            str(tmp_path),
        )
    )
    assert (
        shuffled_rows
        != sorted(shuffled_rows)
        == sorted(collect_rows(read_all_records(spark, tmp_path)))
    )
    manifest = records.list_shards(records.read_index(spark, str(tmp_path))).collect()
    assert [(row.shard, row.n_bytes) for row in manifest] == [
        (path.name, path.stat().st_size) for path in [shard, *other_shards]
    ]
    assert [*(row.first_record for row in manifest), 50] == list(
        accumulate((row.n_records for row in manifest), initial=0)
    )
    with pytest.raises(FileExistsError):
        records.write_records(docs_df, str(tmp_path), BYTE_BPE_PATH)
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="damaged record"):
        read_all_records(spark, tmp_path).collect()


def test_detects_bit_flip_in_any_record_byte():
    intact_record, record = records.frame_records([b"", b"payload"])
    assert records.unframe_records([intact_record, record]) == [b"", b"payload"]
    for offset in range(len(record)):
        with pytest.raises(ValueError, match="damaged"):
            records.unframe_records(
                [
                    intact_record,
                    record[:offset]
                    + bytes([record[offset] ^ 1])
                    + record[offset + 1 :],
                ]
            )


def test_crc32c_matches_standard_vectors_and_java(spark):
    # The standard CRC-32C check value and two test vectors from RFC 3720.
    assert crc32c([b"123456789", bytes(32), bytes(range(32))]).tolist() == [
        0xE3069283,
        0x8A9136AA,
        0x46DD794E,
    ]
    assert crc32c([]).tolist() == []
    rng = np.random.default_rng(1)
    messages = [
        rng.bytes(length)
        for length in [*range(70), 1019, 1020, 1021, 16_380, 16_381, 0, 5_000_003, 1]
    ]
    expected = [java_crc32c(spark, message) for message in messages]
    assert (
        crc32c(messages).tolist()
        == [crc32c([message])[0] for message in messages]
        == expected
    )


@pytest.mark.parametrize(
    ("wanted", "expected_reads"),
    [([0, 1, 2, 3], [8]), ([3, 0, 1], [4, 2]), ([2, 2], [2, 2])],
)
def test_contiguous_records_are_fetched_in_one_read(wanted, expected_reads):
    stored_records = [b"aa", b"bb", b"cc", b"dd"]
    read_sizes = []

    class ReadTrackingFile(io.BytesIO):
        def read(self, size):
            read_sizes.append(size)
            return super().read(size)

    filesystem = SimpleNamespace(
        open_input_file=lambda path: pa.PythonFile(
            ReadTrackingFile(b"".join(stored_records)), "r"
        )
    )
    index = pa.RecordBatch.from_pylist(
        [{"shard": "only", "offset": 2 * n, "length": 2} for n in wanted]
    )
    assert records.fetch_records(filesystem, "root", index) == [
        stored_records[n] for n in wanted
    ]
    assert read_sizes == expected_reads


def test_empty_input_returns_empty_index(spark):
    assert queries.export_tokens(make_docs_df(spark, [])).count() == 0
