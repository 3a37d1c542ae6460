"""Weakly supervised quality filtering in pure Spark SQL.

Each rule votes for or against a document, or abstains. Expectation-maximisation estimates each rule's accuracy
on good and bad documents from the agreement between rules (Dawid and Skene, 1979), without labels.
Documents are filtered on their posterior probability of being good, so a single negative vote from an
unreliable rule does not reject a document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate, double, text
from airstrata.llm.documents import KEY, WORD_PATTERN, select_texts, exclude_documents
from airstrata.storage.checkpoints import checkpoint

_WINDOW_WORDS = 5
# Enough bits to hold any array index.
_POSITION_BITS = 31
_ENDS_SENTENCE_SQL = r"""contains('.!?"”»。', right(rtrim(' \t\r', line), 1))"""
# Hard filter: documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Caps the vote pattern table, the only data collected to the driver, at 3 ** 12 rows.
_MAX_RULES = 12
# Priors: the fraction of good documents, rule accuracy on good and on bad documents (low on bad ones because
# each rule detects only one kind of defect), and the prior strength as a pseudo-count of documents.
_PRIOR_GOOD = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
_PRIOR_WEIGHT = 10
_MOST_ITERATIONS, _TOLERANCE = 500, 1e-8


@dataclass(frozen=True)
class Rule:
    """A labelling rule defined by two SQL predicates over ``text_statistics``. Abstains if neither holds."""

    name: str
    bad: str
    good: str

    @property
    def vote(self) -> str:
        """SQL expression for the vote: -1 (bad), 0 (abstain) or 1 (good)."""
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


RULES = (
    Rule("symbols", "n_symbols > 2 + 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "plain_characters",
        "n_marks > 5 + 0.2 * word_chars",
        "n_marks < 0.08 * word_chars",
    ),
    Rule(
        "real_words",
        "n_mark_words > 2 + 0.1 * n_words",
        "n_mark_words < 0.02 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
    Rule(
        "capitals",
        "n_capitals > 10 + 0.5 * word_chars",
        "n_capitals < 0.2 * word_chars",
    ),
    Rule(
        "sentence_ends",
        "n_closed_lines + 5 < 0.2 * n_lines",
        "n_closed_lines = n_lines",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 1 + 0.3 * n_lines",
        "n_lines > 2 AND n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_words >= 50 AND n_repeat_words < 0.05 * n_words",
    ),
    Rule(
        "stutter", "n_echo_words > 2 + 0.2 * n_words", "n_echo_words < 0.05 * n_words"
    ),
    Rule(
        "vocabulary",
        "n_distinct_words <= least(0.5 * n_words, 6 * sqrt(n_words))",
        "n_distinct_words > 0.6 * n_words",
    ),
)


def _char_count_sql(characters: str) -> str:
    """Build a SQL expression that counts occurrences of the given ASCII characters in ``text``."""
    return f"bigint(octet_length(text) - octet_length(regexp_replace(text, r'[{characters}]+', '')))"


def _with_window_hashes(rows: DataFrame) -> DataFrame:
    """Add ``hashes``, one per sliding window of ``words``. Each pass combines the hashes of two shorter windows."""
    rows = rows.selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
    width = 1
    while step := min(width, _WINDOW_WORDS - width):
        left, right = (
            f"slice(hashes, {1 + offset}, greatest(size(hashes) - {step}, 0))"
            for offset in (0, step)
        )
        combined_sql = f"zip_with({left}, {right}, (early, late) -> early ^ shiftleft(late, {width}))"
        rows = rows.selectExpr("* EXCEPT (hashes)", f"{combined_sql} AS hashes")
        width = width + step
    return rows


def _with_repeated_windows(rows: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of windows that occur more than once in ``words``.

    Most texts take a fast path, since distinct hashes imply distinct windows. For the rest, sort integer keys
    that pack a partial hash (high bits) and a position (low bits), then compare the actual words only for
    windows whose partial hashes match.
    """
    keys_sql = f"sort_array(transform(hashes, (hash, i) -> coalesce(shiftleft(hash, {_POSITION_BITS}) | i, 0)))"
    keyed_df = _with_window_hashes(rows).selectExpr(
        "*",
        f"if(size(array_distinct(hashes)) = size(hashes), array(), {keys_sql}) AS keys",
    )
    same_hash = " OR ".join(
        f"shiftright(key ^ get(keys, n {sign} 1), {_POSITION_BITS}) = 0"
        for sign in "-+"
    )
    starts_sql = f"transform(filter(keys, (key, n) -> {same_hash}), key -> int(key & {(1 << _POSITION_BITS) - 1}))"
    window_sql = (
        f"struct(concat_ws(' ', slice(words, i + 1, {_WINDOW_WORDS})) AS phrase, i)"
    )
    candidates = keyed_df.selectExpr(
        "*", f"sort_array(transform({starts_sql}, i -> {window_sql})) AS windows"
    )
    same_phrase = " OR ".join(
        f"own.phrase = get(windows, n {sign} 1).phrase" for sign in "-+"
    )
    return candidates.selectExpr(
        *rows.columns,
        f"sort_array(filter(windows, (own, n) -> {same_phrase}).i) AS repeats",
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the per-document counts used by the quality rules.

    Returns ``doc_id``, ``text_hash`` and the following columns, all bigint:

    - ``n_words``: words
    - ``word_chars``: code points in words
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_marks``: ASCII punctuation characters
    - ``n_capitals``: uppercase letters A to Z
    - ``n_mark_words``: punctuation-only words
    - ``n_distinct_words``: distinct words
    - ``n_echo_words``: words equal to the previous word
    - ``n_repeat_words``: words covered by a five-word window that occurs more than once
    - ``n_lines``: lines with at least one word
    - ``n_dup_lines``: lines that duplicate an earlier line
    - ``n_closed_lines``: lines with sentence-ending punctuation
    """
    tokenized_df = select_texts(docs).selectExpr(
        "*",
        f"regexp_extract_all(text, {WORD_PATTERN}, 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN}) AS lines",
    )
    coverage_sql = (
        f"transform(repeats, (i, n) -> least(get(repeats, n + 1) - i, {_WINDOW_WORDS}))"
    )
    return _with_repeated_windows(tokenized_df).selectExpr(
        *KEY,
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        f"{_char_count_sql('#*$%&|<>')} AS n_symbols",
        rf"{_char_count_sql(r'\p{Punct}')} AS n_marks",
        f"{_char_count_sql('A-Z')} AS n_capitals",
        r"bigint(regexp_count(text, r'\p{Punct}(?<!\S.)\p{Punct}*+(?!\S)')) AS n_mark_words",
        "bigint(size(array_distinct(words))) AS n_distinct_words",
        "bigint(size(filter(words, (word, i) -> word = get(words, i - 1)))) AS n_echo_words",
        f"aggregate({coverage_sql}, 0L, (total, count) -> total + count) AS n_repeat_words",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint(size(filter(lines, line -> {_ENDS_SENTENCE_SQL}))) AS n_closed_lines",
    )


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad ones, excluding abstentions."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @property
    def prior(self) -> float:
        """Prior log odds that a document is good, which is its score when all rules abstain."""
        return math.log(self.good_share / (1 - self.good_share))

    @property
    def weights(self) -> list[dict[int, float]]:
        """Log-odds contribution of each vote, per rule. Rules that are worse than chance get zero weight."""
        return [
            {
                1: max(math.log(on_good / (1 - on_bad)), 0),
                0: 0,
                -1: min(math.log((1 - on_good) / on_bad), 0),
            }
            for on_good, on_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rules: int
) -> LabelModel:
    """Fit a label model by expectation-maximisation, given the document count for each vote pattern."""

    def smooth_rate(count: float, total: float, prior: float) -> float:
        return (count + _PRIOR_WEIGHT * prior) / (total + _PRIOR_WEIGHT)

    def fit_accuracies(
        class_counts: Mapping[tuple[int, ...], float], correct_vote: int, prior: float
    ) -> list[float]:
        vote_counts = [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(rules)]
        for votes, count in class_counts.items():
            for counts, vote in zip(vote_counts, votes):
                counts[vote] += count
        return [
            smooth_rate(counts[correct_vote], counts[-1] + counts[1], prior)
            for counts in vote_counts
        ]

    model = LabelModel(_PRIOR_GOOD, [_PRIOR_ON_GOOD] * rules, [_PRIOR_ON_BAD] * rules)
    total = sum(pattern_counts.values())
    n_good = dict.fromkeys(sorted(pattern_counts), 0.0)
    for _ in range(_MOST_ITERATIONS):
        weights, delta = model.weights, 0.0
        for votes, previous in n_good.items():
            log_odds = model.prior + sum(
                weight[vote] for weight, vote in zip(weights, votes)
            )
            n_good[votes] = pattern_counts[votes] / (1 + math.exp(-log_odds))
            delta += abs(n_good[votes] - previous)
        n_bad = {
            votes: pattern_counts[votes] - count for votes, count in n_good.items()
        }
        share = smooth_rate(sum(n_good.values()), total, _PRIOR_GOOD)
        model = LabelModel(
            share,
            fit_accuracies(n_good, 1, _PRIOR_ON_GOOD),
            fit_accuracies(n_bad, -1, _PRIOR_ON_BAD),
        )
        if delta <= _TOLERANCE * total:
            break
    return model


def learn_accuracies(stats_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model to the votes on all rows of ``text_statistics``, using a single aggregation."""
    if not 1 <= len(rules) <= _MAX_RULES:
        raise ValueError(f"give 1 to {_MAX_RULES} rules")
    votes_df = stats_df.selectExpr(
        *(f"{rule.vote} AS vote{i}" for i, rule in enumerate(rules))
    )
    pattern_rows = aggregate(votes_df, votes_df.columns, "count(1)").collect()
    return fit_label_model(
        {tuple(row[:-1]): row[-1] for row in pattern_rows}, len(rules)
    )


def judge_quality(
    docs: DataFrame, *, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Score each document and flag whether it passes the quality filter.

    Returns the ``text_statistics`` columns plus ``base_failed``, ``objections`` (the rules that voted against
    the document), the posterior ``quality_probability``, and ``kept`` (true if the document passes the base
    filter and its probability is at least ``threshold``).

    Null, empty and blank texts have no words and fail the base filter. Long texts are not truncated. Every row,
    including duplicates and rows with null ids, is scored on its own text and contributes to the fit, so
    identical texts get identical results. Other columns are ignored, and empty input returns no rows.
    """
    stats_df = checkpoint(text_statistics(docs))
    model = learn_accuracies(stats_df, rules)
    log_odds_terms = (
        f"CASE {rule.vote} WHEN 1 THEN {double(weight[1])} WHEN -1 THEN {double(weight[-1])} ELSE 0 END"
        for rule, weight in zip(rules, model.weights)
    )
    failed_rules_sql = ", ".join(
        f"if({rule.bad}, {text(rule.name)}, NULL)" for rule in rules
    )
    scored_df = stats_df.selectExpr(
        "*",
        f"{BASE_FAILURE} AS base_failed",
        f"concat_ws(',', {failed_rules_sql}) AS objections",
        f"1 / (1 + exp(-({' + '.join([double(model.prior), *log_odds_terms])}))) AS quality_probability",
    )
    return scored_df.selectExpr(
        "*", f"NOT base_failed AND quality_probability >= {double(threshold)} AS kept"
    )


def drop_low_quality(
    docs: DataFrame, *, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Drop the documents rejected by ``judge_quality``, preserving all input columns."""
    return exclude_documents(
        docs, judge_quality(docs, rules=rules, threshold=threshold).where("NOT kept")
    )
