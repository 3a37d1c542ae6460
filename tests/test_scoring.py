"""Tests for the adjusted Rand index (ARI) and greedy cluster-to-class matching."""

import random
from fractions import Fraction

from airstrata.functions.calendar import SEASONS
from airstrata.operators import scoring
from tests import brute_force
from tests.tables import assert_same_rows, make_df

CONTINGENCY_SCHEMA = "name string, cluster int, truth int, n bigint"
# Cluster 2 fits class 3 best, but cluster 1 is matched first. Cluster 3 is tied and cluster 4 is empty.
GREEDY_CASE = [(1, 1, 2), (1, 3, 3), (2, 3, 5), (3, 2, 1), (3, 4, 1)]


def test_ari_matches_brute_force(spark):
    rng = random.Random(4)
    cases = {
        "renamed": ([1, 1, 2, 2], [2, 2, 1, 1]),
        "opposed": ([1, 1, 2, 2], [1, 2, 1, 2]),
        "split": ([1, 1, 1, 1], [1, 2, 3, 4]),
        "uniform": ([1, 1, 1], [1, 1, 1]),
        "single": ([1], [2]),
        "with nulls": (
            rng.choices([None, 1, 2, 3], k=80),
            rng.choices([None, 1, 2], k=80),
        ),
    }
    df = make_df(
        spark,
        [
            (name, *pair, 1)
            for name, labelings in cases.items()
            for pair in zip(*labelings)
        ],
        CONTINGENCY_SCHEMA,
    )
    expected = [
        (name, brute_force.adjusted_rand_index(*labelings))
        for name, labelings in cases.items()
    ]
    for label_cols in (("cluster", "truth"), ("truth", "cluster")):
        scores_df = scoring.adjusted_rand_index(
            scoring.count_cells(df, ["name"], *label_cols), ["name"], *label_cols
        )
        assert_same_rows(scores_df.select("name", "ari"), expected)
        assert_same_rows(
            scoring.with_ari(scoring.collect_cells(df, ["name"], *label_cols)).select(
                "name", "ari"
            ),
            expected,
        )


def test_ari_is_accurate_for_trillions_of_rows(spark):
    counts = {(1, 1): 3 * 10**12 + 1, (1, 2): 10**12, (2, 1): 7, (2, 2): 2 * 10**12}

    def count_pairs(key):
        totals = {
            key(cell): sum(n for other, n in counts.items() if key(other) == key(cell))
            for cell in counts
        }
        return sum(n * (n - 1) // 2 for n in totals.values())

    total, same_cell, same_cluster, same_class = map(
        count_pairs, (len, tuple, lambda cell: cell[0], lambda cell: cell[1])
    )
    exact_ari = Fraction(
        2 * (total * same_cell - same_cluster * same_class),
        total * (same_cluster + same_class) - 2 * same_cluster * same_class,
    )
    cells_df = make_df(
        spark, [("all", *cell, n) for cell, n in counts.items()], CONTINGENCY_SCHEMA
    )
    assert_same_rows(
        scoring.adjusted_rand_index(cells_df, [], "cluster", "truth").select("ari"),
        [(float(exact_ari),)],
    )
    contingency_df = scoring.collect_cells(cells_df, [], "cluster", "truth", weight="n")
    assert_same_rows(
        scoring.with_ari(contingency_df).select("ari"), [(float(exact_ari),)]
    )


def test_greedy_matching_includes_empty_clusters(spark):
    cells = [("greedy", *cell) for cell in GREEDY_CASE] + [
        ("gap", 2, 1, 4),
        ("gap", None, 2, 4),
        ("none", None, 1, 3),
    ]
    contingency_df = scoring.collect_cells(
        make_df(spark, cells, CONTINGENCY_SCHEMA),
        ["name"],
        "cluster",
        "truth",
        weight="n",
    )
    scores_df = scoring.score_clusters(contingency_df, SEASONS)
    assert_same_rows(
        scores_df.select(
            "name", "points", "clusters", "unassigned", "correct", "ari", "choices"
        ),
        [
            ("greedy", 12, 3, 0, 4, 105 / 347, [3, 1, 2, 4]),
            ("gap", 8, 1, 4, 0, 1.0, [1, 2, 3, 4]),
            ("none", 3, 0, 3, 0, 1.0, [1, 2, 3, 4]),
        ],
    )


def test_arbitrary_labels_are_aligned_one_to_one(spark, either_limits):
    labels = {1: -8, 2: 0, 3: 40}
    pairs = [
        (labels[cluster], truth) for cluster, truth, n in GREEDY_CASE for _ in range(n)
    ]
    pairs += [(41, 1), (500, 3), (900, 3), (None, 2)]
    aligned_df = scoring.align_labels(
        make_df(spark, pairs, "label int, truth int"), [], "label", "truth", SEASONS
    )
    expected = {-8: 3, 0: 1, 40: 2, 41: 4, 500: 5, 900: 6, None: None}
    assert_same_rows(
        aligned_df, [(label, truth, expected[label]) for label, truth in pairs]
    )
