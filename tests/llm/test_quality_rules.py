"""Tests for the quality rules: text statistics, the label model and filtering decisions."""

import random
from collections import Counter
from itertools import product

import pytest

from airstrata.llm import quality_rules, queries
from airstrata.llm.quality_rules import (
    RULES,
    Rule,
    drop_low_quality,
    fit_label_model,
    judge_quality,
    text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    get_executed_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.tables import assert_same_rows, collect_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_job_matches_reference_counts_and_agrees_with_labels(spark, medium_data):
    verdicts_df = queries.quality_verdicts(spark, medium_data)
    assert_same_rows(
        verdicts_df.select(*BASE_COLUMNS),
        [
            reference_counts(*row)
            for row in read_rows(medium_data, "documents", "doc_id", "text")
        ],
    )
    assert verdicts_df.where("base_failed AND kept").count() == 0
    predictions = dict(
        collect_rows(verdicts_df.where("NOT base_failed").select("doc_id", "kept"))
    )
    confusion_matrix = Counter(
        (label, predictions[i])
        for i, label in read_rows(medium_data, "labels", "doc_id", "quality")
        if i in predictions
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False] > 0


def test_edge_case_counts_match_reference(spark):
    texts = [
        "a a a a a a",
        "a b c d e x a b c d e",
        "a b c d e",
        "x\nx\r\nx\n \n \n\nx",
        "#*$%&|<> é😀",
        "a b c d e " * 3,
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, start=20))
    assert_same_rows(
        judge_quality(with_conflicting_columns(make_docs_df(spark, rows))).select(
            *BASE_COLUMNS
        ),
        [reference_counts(*row) for row in rows],
    )


def test_only_ascii_whitespace_separates_words(spark):
    rows = [
        (code, f"a{chr(code)}b")
        for code in [*range(256), 0x1680, 0x2003, 0x2028, 0x2029, 0x3000, 0xFEFF]
    ]
    separators_df = (
        text_statistics(make_docs_df(spark, rows)).where("n_words = 2").select("doc_id")
    )
    assert_same_rows(separators_df, [(code,) for code in b" \t\n\v\f\r"])


def test_filter_keeps_clean_rows_regardless_of_id(spark, either_limits):
    # Synthetic, deliberately corrupted text, added once with a clean row's ID and once with a null ID.
    corrupted_text = generate_text("junk").replace(" ", "### ")
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark, [*EDGE_CASE_ROWS, (8, corrupted_text), (None, corrupted_text)]
        )
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        [row[:2] for row in filtered_df.collect()],
        [row for row in EDGE_CASE_ROWS if len(split_words(row[1])) > 100],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(make_docs_df(spark, [])).count() == 0


def test_accuracies_are_recovered_without_labels():
    accuracy_on_good = [0.99, 0.9, 0.7, 0.95]
    accuracy_on_bad = [0.6, 0.9, 0.8, 0.4]
    rng = random.Random(1)
    vote_patterns = Counter()
    for _ in range(40_000):
        label, accuracies = (
            (1, accuracy_on_good) if rng.random() < 0.7 else (-1, accuracy_on_bad)
        )
        vote_patterns[
            tuple(
                (rng.random() < 0.8) * (label if rng.random() < accuracy else -label)
                for accuracy in accuracies
            )
        ] += 1
    model = fit_label_model(vote_patterns, 4)
    assert [
        model.good_share,
        *model.accuracy_on_good,
        *model.accuracy_on_bad,
    ] == pytest.approx([0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.03)


def test_unreliable_rule_alone_does_not_reject_documents(spark, medium_data):
    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    noisy_rule = Rule("coin", "word_chars % 2 = 0", "word_chars % 2 = 1")
    flagged_df = judge_quality(docs_df, rules=[*RULES, noisy_rule]).where(
        "objections = 'coin' AND NOT base_failed"
    )
    assert flagged_df.count() > 300 and flagged_df.where("NOT kept").count() == 0


def test_statistics_plan_has_no_python_udf_or_shuffle(spark, small_data):
    plan = get_executed_plan(
        text_statistics(spark.read.parquet(f"{small_data}/documents.parquet"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert plan.count(r"\S+, 0)") == 1


@pytest.mark.parametrize("colliding", [False, True])
def test_repeated_ngram_counts_are_exact_despite_hash_collisions(
    spark, monkeypatch, colliding
):
    original_with_hashes = quality_rules._with_window_hashes
    zero_hashes_expr = "transform(hashes, hash -> 0L) AS hashes"
    if colliding:
        monkeypatch.setattr(
            quality_rules,
            "_with_window_hashes",
            lambda df: original_with_hashes(df).selectExpr(
                "* EXCEPT (hashes)", zero_hashes_expr
            ),
        )
    sequences = [
        words for length in range(12) for words in product("ab", repeat=length)
    ]
    expected = []
    for doc_id, words in enumerate(sequences):
        ngrams = [words[start : start + 5] for start in range(len(words) - 4)]
        repeated_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngrams.count(ngram) > 1
            for n in range(5)
        }
        expected.append((doc_id, len(repeated_positions)))
    stats_df = quality_rules.text_statistics(
        make_docs_df(spark, list(enumerate(map(" ".join, sequences))))
    )
    assert_same_rows(stats_df.select("doc_id", "n_repeat_words"), expected)
