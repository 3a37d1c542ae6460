"""Tests for SimHash grouping, Hamming search and connected components against brute-force references."""

import random
import string
from itertools import product

import numpy as np
import pytest
import xxhash

from airstrata.llm import hamming, queries
from airstrata.llm.components import connected_components
from airstrata.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    apply_random_edits,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.tables import assert_same_rows, make_df, collect_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_edges(values, max_distance):
    return [
        (a, b)
        for a, b in product(values, values)
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_roots(
        fingerprints, reference_edges(set(fingerprints), 3)
    )
    ids_by_root = {
        root: [
            i
            for (i, _), fp in zip(rows, fingerprints)
            if roots[fp] == root and i is not None
        ]
        for root in roots.values()
    }
    return [
        (doc_id, fp, min(ids_by_root[roots[fp]], default=None))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_skewed_fingerprints():
    """Generate fingerprints from random bit-flip walks, a third of which share their low 24 bits."""
    rng, fingerprints = random.Random(1), set()
    for walk in range(90):
        value, min_bit = (
            (rng.getrandbits(40) << 24, 24)
            if walk % 3 == 0
            else (rng.getrandbits(64), 0)
        )
        for _ in range(6):
            fingerprints.add(to_signed_int64(value))
            value ^= sum(
                1 << bit for bit in rng.sample(range(min_bit, 64), rng.randint(1, 5))
            )
    return sorted(fingerprints)


def test_job_matches_reference(spark, medium_data):
    expected = [
        (i, f"{fp:016x}", component_id)
        for i, fp, component_id in reference_groups(
            read_rows(medium_data, "documents", "doc_id", "text")
        )
    ]
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(
        queries.near_duplicates(spark, medium_data).drop("group_size"), expected
    )


def test_handles_edge_cases_and_large_near_duplicate_group(spark, either_limits):
    rows = EDGE_CASE_ROWS + [
        (100 + n, apply_random_edits(generate_text("base", 600), n % 4, n))
        for n in range(60)
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_docs_df(spark, rows))
    )
    expected = [
        (doc_id, to_signed_int64(fp), component_id)
        for doc_id, fp, component_id in reference_groups(rows)
    ]
    assert_same_rows(
        groups_df.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    dropped_rows = [
        (2, ""),
        (3, " \t\r\n\v\f"),
        (None, None),
        (None, generate_text("twice")),
    ]
    assert_same_rows(
        [row[:2] for row in deduplicated_df.collect()],
        set(EDGE_CASE_ROWS) - set(dropped_rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_rows"),
    [(3, None, 8), (3, 2, 1024), (4, 3, 20), (2, 8, 30), (0, None, 5)],
)
def test_hamming_edges_yield_same_components_as_all_pairs_search(
    spark, distance, partitions, tile_rows
):
    fingerprints = make_skewed_fingerprints()
    df = make_df(spark, zip(fingerprints), "fingerprint bigint").repartition(3)
    edges = collect_rows(
        hamming.find_hamming_edges(
            df, len(fingerprints), distance, partitions=partitions, tile_rows=tile_rows
        )
    )
    assert reference_component_roots(fingerprints, edges) == reference_component_roots(
        fingerprints, reference_edges(fingerprints, distance)
    )


def test_allocation_finds_minimum_cost_exact_thresholds():
    costs = np.random.default_rng(1).exponential(size=(3, 40, 4)).cumsum(axis=2)
    thresholds, total_costs = hamming.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    for query, allocation in enumerate(thresholds.T):
        valid_choices = (
            choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 1
        )
        cost_by_choice = {
            choice: sum(
                costs[part, query, t] for part, t in enumerate(choice) if t >= 0
            )
            for choice in valid_choices
        }
        assert (
            cost_by_choice[tuple(allocation)]
            == pytest.approx(min(cost_by_choice.values()))
            == pytest.approx(total_costs[query])
        )


def test_correlated_bits_share_a_partition_skipped_by_hot_bucket_fingerprints(spark):
    rng = random.Random(2)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    fingerprints = [
        to_signed_int64(rng.getrandbits(64) | correlated_mask * (n % 2))
        for n in range(4000)
    ]
    partitions = hamming.learn_partitions(
        make_df(spark, zip(fingerprints), "fingerprint bigint"), len(fingerprints), 3, 4
    )
    assert sorted(partitions[0].positions) == list(range(0, 64, 4))
    thresholds = hamming.choose_thresholds(
        np.array(fingerprints), partitions, len(fingerprints)
    )
    assert (thresholds[0, 1::2] == -1).all() and (
        thresholds.max(axis=0)[1::2] == 1
    ).all()
    assert (thresholds[:, ::2] == 0).all()


def test_bit_partition_count_decreases_with_fingerprint_count():
    assert [hamming.partition_count(count, 3) for count in (10**5, 10**10)] == [4, 2]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 500)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
