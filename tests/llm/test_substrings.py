"""Tests for repeated passage removal against brute-force and SQL references, and for the sketch in isolation."""

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airstrata.llm import queries, queries_sql, substrings
from airstrata.llm.substrings import remove_repeated_passages
from airstrata.llm.words import Words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_tables,
)
from tests.tables import assert_same_rows


def reference_substring_removal(rows, window):
    docs = [
        (doc_id, split_words(text))
        for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}
    ]
    owner = {}
    rank = {doc_id: np.inf if doc_id is None else doc_id for doc_id, _ in docs}
    for doc_id, words in sorted(docs, key=lambda doc: rank[doc[0]]):
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            i
            for i in starts
            if owner.setdefault(tuple(words[i : i + window]), rank[doc_id])
            < rank[doc_id]
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(window)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(docs_df, rows, window, **options):
    actual = remove_repeated_passages(docs_df, window_words=window, **options).collect()
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in actual
    )
    assert_same_rows(
        [(*row[:3], " ".join(split_words(row.text))) for row in actual],
        reference_substring_removal(rows, window),
    )


def assert_query_matches_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.REPEATED_PASSAGES).to_arrow_table()
    result_df = queries.repeated_passages(spark, data_dir)
    assert (
        result_df.columns == expected.column_names
        and pc.sum(expected["n_removed"]).as_py() > 0
    )
    assert_same_rows(result_df, expected)


def test_repeated_passages_matches_sql(spark, medium_data):
    assert_query_matches_sql(spark, medium_data)


def test_repeated_passages_requires_fifty_matching_words_ignoring_whitespace(
    spark, tmp_path
):
    words = generate_text("passage", 60).split()
    texts = [
        " ".join(words),
        "\t a\n\n" + " \r\n".join(words[:50]) + "\vb ",
        " ".join(words[:49]),
        " ".join(words).upper(),
        None,
    ]
    assert_query_matches_sql(
        spark,
        write_tables(
            tmp_path,
            documents=[(n, text, None, None, None) for n, text in enumerate(texts)],
        ),
    )


@pytest.mark.parametrize(("window", "block_bytes"), [(1, 4 << 20), (6, 300), (9, 2000)])
def test_highly_repetitive_texts_match_brute_force(spark, window, block_bytes):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["a", "b", "a_long_word_é"], k=rng.randrange(60))))
        for n in rng.sample(range(999), 80)
    ]
    rows += [(1000 + n, "b " * 40) for n in range(40)]
    assert_matches_brute_force(
        make_docs_df(spark, rows), rows, window, block_bytes=block_bytes
    )


def test_edge_case_rows_match_brute_force(spark, either_limits):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"new {LONG_TEXT[-900:]}"),
        (9, generate_text("one id") + " more"),
        (21, f"{generate_text('own')} {generate_text('own')}"),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(make_docs_df(spark, rows)),
        rows,
        50,
        block_bytes=50_000,
    )


def test_retained_spans_preserve_whitespace(spark):
    docs_df = make_docs_df(spark, [(1, " a b c\n"), (2, "x\ny a  b c z\tw a b c")])
    actual = (
        remove_repeated_passages(docs_df, window_words=3).orderBy("doc_id").collect()
    )
    assert [(row.text, list(map(tuple, row.removed))) for row in actual] == [
        (" a b c\n", []),
        ("x\ny z\tw", [(2, 5), (7, 10)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).count() == 0


def test_plan_has_single_scan_and_no_broadcast(spark, small_data):
    result_df = queries.repeated_passages(spark, small_data)
    result_df.collect()
    final_plan = get_executed_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "Broadcast" not in final_plan


@pytest.mark.parametrize(
    ("width", "most_false"), [(3, 1.0), (20_000, 0.03), (5_000_000, 0.001)]
)
def test_merged_sketches_have_no_false_negatives_and_bounded_false_positives(
    width, most_false
):
    sketch = substrings.Sketch(window=5, shards=3, width=width)
    text_blocks = [
        [generate_text(f"{block} {n}", 200).encode() for n in range(10)]
        + [generate_text(block // 2).encode()]
        for block in range(3)
    ]
    partial_sketches = pa.concat_tables(
        sketch.build(pa.table({"block": [n] * len(texts), "text": texts}))
        for n, texts in enumerate(text_blocks)
    )
    estimates = pa.concat_tables(
        sketch.merge(partial_sketches.filter(pc.field("shard") == shard))
        for shard in range(3)
    )
    tokenized = [text.split() for texts in text_blocks for text in texts]
    counts = Counter(
        tuple(words[i : i + 5]) for words in tokenized for i in range(len(words) - 4)
    )
    candidates = Counter()
    for block, words in enumerate(map(Words.of, text_blocks)):
        starts, _ = sketch.suspects(words, estimates.filter(pc.field("block") == block))
        candidates.update(tuple(words.between(start, start + 5)) for start in starts)
    assert all(
        candidates[window] == count for window, count in counts.items() if count > 1
    )
    assert sum(counts[window] == 1 for window in candidates) <= most_false * len(counts)


@given(
    st.lists(
        st.lists(
            st.sampled_from([b" ", b"\n", b"\x00", b"a", b"abcdefgh", b"\xc3\xa9"]),
            max_size=30,
        ).map(b"".join)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(texts)
    assert [words.between(*words.bounds[n : n + 2]) for n in range(len(texts))] == [
        text.split() for text in texts
    ]
    tokens = words.between(0, len(words))
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))
