"""Tests for benchmark matching, checked against a reference edit distance over all item-document pairs."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airstrata.llm import queries
from airstrata.llm.cgk import Hasher
from airstrata.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
    substring_edit_distance,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    apply_random_edits,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, collect_rows


def make_items_df(spark, rows):
    return make_docs_df(spark, rows, "item_id bigint, text string")


def normalize_words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.casefold())


def reference_edit_distance(item, passage):
    dp_row = np.zeros(len(passage) + 1, int)
    offsets = np.arange(len(passage) + 1)
    passage = np.array(passage, object)
    for prefix_length, word in enumerate(item, start=1):
        dp_row = np.concatenate(
            [
                [prefix_length],
                np.minimum(dp_row[1:] + 1, dp_row[:-1] + (passage != word)),
            ]
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return dp_row.min()


@given(
    st.lists(st.sampled_from("abc"), min_size=1, max_size=80),
    st.lists(st.sampled_from("abcd"), max_size=90),
)
def test_bit_parallel_edit_distance_matches_reference(item, passage):
    assert substring_edit_distance(item, passage) == reference_edit_distance(
        item, passage
    )


def test_hashes_match_sampled_reference_cgk_embedding():
    rng = np.random.default_rng(1)
    hasher = Hasher.draw(9, 5, rng)
    sequence = rng.integers(1, 2**64, 9, np.uint64)
    for repetition, actual in enumerate(hasher.hashes(sequence[None])[0].tolist()):
        remaining, embedding = [*sequence.tolist(), 0], []
        for multiplier in hasher.coins[:, repetition].tolist():
            embedding.append(remaining[0])
            remaining = remaining[remaining[0] * multiplier >> 63 & 1 :]
        weighted_sum = sum(
            symbol * weight
            for symbol, weight in zip(embedding, hasher.weights[:, repetition].tolist())
        )
        assert actual == (weighted_sum + int(hasher.coins[0, repetition])) % 2**64


def test_higher_recall_requires_more_repetitions():
    assert (
        Hasher.for_recall(40, 8, 0.5, seed=1).repetitions
        < Hasher.for_recall(40, 8, 0.995, seed=1).repetitions
    )


@pytest.mark.parametrize("block_bytes", [4 << 20, 2000])
def test_fuzzy_matching_meets_target_recall_with_exact_distances(spark, block_bytes):
    items = {n: generate_text(f"item {n}", 10 + 4 * n) for n in range(12)}
    rows = []
    for doc_id in range(360):
        item = items[doc_id % 12]
        max_edits = len(item.split()) // 5
        edited_item = apply_random_edits(
            item, [0, 1, max_edits, max_edits, max_edits + 3][doc_id % 5], doc_id
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 7 * 5)} {edited_item.upper()} {generate_text(-doc_id, doc_id % 3 * 9)}",
            )
        )
    distances = (
        (
            i,
            n,
            reference_edit_distance(normalize_words(items[n]), normalize_words(text)),
        )
        for i, text in rows
        for n in items
    )
    expected = {
        (i, n, edits)
        for i, n, edits in distances
        if edits <= len(items[n].split()) // 5
    }
    matches_df = find_benchmark_matches(
        make_docs_df(spark, rows),
        make_items_df(spark, items.items()),
        block_bytes=block_bytes,
    )
    actual = set(collect_rows(matches_df.drop("text_hash")))
    boundary_matches = {
        (i, n, edits) for i, n, edits in expected if edits == len(items[n].split()) // 5
    }
    assert {match for match in expected if match[2] == 0} <= actual <= expected
    assert len(actual & boundary_matches) >= 0.95 * len(boundary_matches) > 50


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, medium_data):
    items = [
        " ".join(normalize_words(text))
        for (text,) in read_rows(medium_data, "benchmark", "text")
    ]
    docs = [
        (i, " ".join(normalize_words(text)))
        for i, text in read_rows(medium_data, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, medium_data).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, either_limits):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Alone"),
        (5, suffix),
        (5, suffix),
        (6, suffix),
        (None, generate_text("two texts")),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    benchmark_df = with_conflicting_columns(make_items_df(spark, items))
    flagged_df = flag_contaminated(docs_df, benchmark_df).drop("text_hash")
    assert flagged_df.count() == len(EDGE_CASE_ROWS)
    assert_same_rows(
        flagged_df.where("contaminated"),
        [(4, True, 1, 4, 0), (6, True, 2, 5, 0), (9, True, 1, None, 0)],
    )
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in ("alone", LONG_TEXT, generate_text("two texts"))
    ]
    assert_same_rows(
        [row[:2] for row in drop_contaminated(docs_df, benchmark_df).collect()],
        clean_rows,
    )


def test_long_items_are_matched_on_full_item_edit_distance(spark):
    item = generate_text("long item", 400)
    rows = [
        (n, f"{generate_text(n)} {apply_random_edits(item, 80, n)} {generate_text(-n)}")
        for n in range(20)
    ]
    expected = [
        (n, 1, reference_edit_distance(normalize_words(item), normalize_words(text)))
        for n, text in rows
    ]
    rows += [
        (20, item[: len(item) // 2]),
        (21, " ".join(item.split()[80:])),
        (22, apply_random_edits(LONG_TEXT, 1, 1)),
    ]
    matches_df = find_benchmark_matches(
        make_docs_df(spark, rows), make_items_df(spark, [(1, item), (2, LONG_TEXT)])
    )
    assert_same_rows(matches_df.drop("text_hash"), [*expected, (21, 1, 80), (22, 2, 1)])


def test_matches_do_not_cross_document_boundaries(spark):
    words = generate_text("split", 30).split()
    docs_df = (
        make_docs_df(spark, [(1, " ".join(words[:15])), (2, " ".join(words[15:]))])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert (
        find_benchmark_matches(
            docs_df, make_items_df(spark, [(1, " ".join(words))])
        ).count()
        == 0
    )


def test_handles_empty_tables(spark):
    assert drop_contaminated(
        make_docs_df(spark, EDGE_CASE_ROWS), make_items_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        flag_contaminated(
            make_docs_df(spark, []), make_items_df(spark, [(1, "a b")])
        ).count()
        == 0
    )
