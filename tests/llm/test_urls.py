"""Tests for URL parsing, rules and boosted trees. All URLs are synthetic."""

import random

import pytest

from airstrata.llm import queries
from airstrata.llm.boosting import fit_boosted_trees
from airstrata.llm.urls import fit_url_model, classify_urls, url_features
from tests.llm.corpus import (
    make_docs_df,
    get_executed_plan,
    read_rows,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, make_df, collect_rows

PAGES_SCHEMA = "page_id bigint, url string"
CASES = [
    ("https://a.NET/x", "a.net", "/x", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?q=/x", "a.net", "", None, "allow"),
    ("http://internet/x", "internet", "/x", None, "allow"),
    ("http://a.net:80/x", "a.net:80", "/x", None, "allow"),
    (
        "http://www.example.net/en/1#a?b",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    (
        "http://example.com/de/?u=http://b.org/fr/",
        "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("x#://É.Org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", "allow"),
    ("http://a.net/" + "é" * 100_000, "a.net", "/" + "é" * 100_000, "net/", "block"),
    ("http:///x", "", "/x", None, "allow"),
    ("a.net/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_untrained_model(spark):
    return fit_url_model(
        with_conflicting_columns(
            make_df(spark, [(None, 1), ("http://a.b/", None)], "url string, label int")
        )
    )


def test_url_parsing_and_rules_match_hand_computed_values(spark, either_limits):
    indexed_cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = with_conflicting_columns(
        make_docs_df(spark, [(n, case[0]) for n, case in indexed_cases], PAGES_SCHEMA)
    )
    assert_same_rows(
        classify_urls(pages_df, make_untrained_model(spark), queries.URL_RULES),
        [(n, *case[1:], 0.5) for n, case in indexed_cases],
    )


def test_empty_input_returns_no_rows_and_invalid_rule_raises(spark):
    pages_df = make_docs_df(spark, [], PAGES_SCHEMA)
    model = make_untrained_model(spark)
    assert classify_urls(pages_df, model, {}).count() == 0
    with pytest.raises(ValueError, match="neither"):
        classify_urls(pages_df, model, {"org/": "deny"})


def test_url_features_match_hand_computed_values(spark):
    labeled_df = make_df(
        spark, [("x://a.cc", 1), *[("x://a.dd", 0)] * 3], "url string, label int"
    )
    pages_df = make_df(spark, [(1, "x://a-1.cc/b/?a&b")], PAGES_SCHEMA)
    actual = url_features(pages_df, fit_url_model(labeled_df).suffixes).first().asDict()
    expected = {
        "url_length": 33,
        "host_length": 6,
        "host_depth": 2,
        "host_hyphens": 1,
        "host_digit_ratio": 5,
    }
    expected |= {
        "path_depth": 1,
        "digit_ratio": 1,
        "entropy": 26,
        "parameters": 2,
        "suffix_rarity": 8,
        "suffix_block_rate": 66,
    }
    assert {name: actual[name] for name in expected} == expected


def test_boosted_trees_learn_feature_interaction_regardless_of_partitioning(spark):
    rows = [(a, b, int((a > 5) != (b > 2))) for a in range(10) for b in range(10)] * 5
    train_df = make_df(spark, rows, "a int, b int, label int")
    model = fit_boosted_trees(train_df, ["a", "b"], trees=3, depth=2)
    assert train_df.where(f"int({model.probability} > 0.5) != label").count() == 0
    assert model == fit_boosted_trees(
        train_df.repartition(7), ["a", "b"], trees=3, depth=2
    )


def test_model_generalizes_to_unseen_hosts(spark):
    rng = random.Random(1)

    def generate_url(kind):
        name = "".join(rng.choices("aeiklmnost", k=rng.randint(4, 9)))
        suffix = rng.choice(["org", "com"])
        name = f"{rng.getrandbits(60):x}" if kind == 0 else name
        suffix = "zzz" if kind == 1 else suffix
        query = "?" + "&".join(
            f"k={rng.randrange(9)}"
            for _ in range(rng.randint(5, 8) if kind == 2 else 1)
        )
        return f"https://{name}.{suffix}/{rng.randrange(999)}{query}"

    model = fit_url_model(
        make_df(
            spark,
            [(generate_url(n % 9), int(n % 9 < 3)) for n in range(900)],
            "url string, label int",
        ),
        trees=4,
    )
    classified_df = classify_urls(
        make_df(spark, [(n, generate_url(n % 9)) for n in range(450)], PAGES_SCHEMA),
        model,
        {},
    )
    assert (
        classified_df.where("(verdict = 'block') = (page_id % 9 < 3)").count()
        >= 0.98 * 450
    )
    assert "Python" not in get_executed_plan(
        classified_df
    ) and "InArrow" not in get_executed_plan(classified_df)


def test_url_verdicts_classifies_every_page_and_blocks_unwanted_hosts(
    spark, medium_data
):
    classified_df = queries.url_verdicts(spark, medium_data)
    assert_same_rows(
        classified_df.select("page_id"), read_rows(medium_data, "pages", "page_id")
    )
    unmatched_rows = collect_rows(
        classified_df.where("rule IS NULL").select("host", "verdict")
    )
    is_unwanted = [
        bool(set(host.replace("-", ".").split(".")) & set(queries.UNWANTED_HOST_WORDS))
        for host, _ in unmatched_rows
    ]
    assert (
        any(is_unwanted)
        and [verdict == "block" for _, verdict in unmatched_rows] == is_unwanted
    )
