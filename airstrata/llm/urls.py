"""URL-based page filtering in pure Spark SQL.

Hand-written allow and block rules take precedence. Other URLs are classified by gradient-boosted trees on
lexical features, which also catches hosts that are not yet on any blocklist.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate, array, double, text
from airstrata.llm.boosting import BINS, BoostedTrees, fit_boosted_trees
from airstrata.llm.documents import select_and_cast
from airstrata.operators.joins import Lookup, join_lookup, measure
from airstrata.storage.checkpoints import checkpoint

_HOST_AND_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
_CHAR_FREQUENCY_SQL = "(1 - length(replace(url, character)) / length(url))"

# Each feature is scaled so that its integer part has enough resolution for tree splits.
_FEATURES = {
    "url_length": "8 * log2(1 + length(url))",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "host_digit_ratio": "32 * regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "32 * regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"""8 * aggregate(array_remove(array_distinct(split(url, '')), ''), 0D,
        (bits, character) -> bits - {_CHAR_FREQUENCY_SQL} * log2({_CHAR_FREQUENCY_SQL}))""",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    "suffix_rarity": "-4 * log2(coalesce(suffix_share, 1e-12))",
    "suffix_block_rate": "100 * coalesce(suffix_blocked, 0.5)",
}


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``suffix`` (the top-level domain). A null ``url`` becomes an empty string."""
    filled_df = df.fillna("", ["url"])
    host_expr = f"translate(regexp_extract(url, {_HOST_AND_PATH_PATTERN}, 1), '{ascii_uppercase}', '{ascii_lowercase}')"
    parsed_df = filled_df.selectExpr(
        "*",
        f"{host_expr} AS host",
        f"regexp_extract(url, {_HOST_AND_PATH_PATTERN}, 2) AS path",
    )
    return parsed_df.selectExpr("*", "substring_index(host, '.', -1) AS suffix")


def url_features(df: DataFrame, suffix_stats: Lookup) -> DataFrame:
    """Add the components of ``url`` and its binned lexical features, using the ``suffix_stats`` lookup."""
    bin_exprs = (
        f"int(least(floor({expr}), {BINS - 1})) AS {name}"
        for name, expr in _FEATURES.items()
    )
    return join_lookup(
        _with_url_parts(df), suffix_stats, ["suffix"], "left"
    ).selectExpr("*", *bin_exprs)


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus each host suffix's relative frequency and block rate in the training data."""

    trees: BoostedTrees
    suffixes: Lookup


def label_by_host_words(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Generate weak training labels: each ``url`` gets ``label`` 1 if any word in its host is in ``keywords``."""
    parsed_df = _with_url_parts(
        select_and_cast(pages, url="string").where("url IS NOT NULL")
    )
    return parsed_df.selectExpr(
        "url",
        f"int(arrays_overlap(split(host, '[^a-z]+'), {array(map(text, keywords))})) AS label",
    )


def fit_url_model(labelled_df: DataFrame, **options: float) -> UrlModel:
    """Train on all rows with a ``url`` and a ``label`` of 1 (block) or 0 (allow). Other rows are ignored.

    URLs are not deduplicated. ``options`` are passed to ``fit_boosted_trees``.
    """
    examples_df = checkpoint(
        select_and_cast(labelled_df, url="string", label="int").where(
            "url IS NOT NULL AND label IN (0, 1)"
        )
    )
    suffix_stats = measure(
        aggregate(
            _with_url_parts(examples_df),
            ["suffix"],
            f"count(1) / {max(examples_df.count(), 1)} AS suffix_share",
            "(sum(label) + 1) / (count(1) + 2) AS suffix_blocked",
        )
    )
    return UrlModel(
        fit_boosted_trees(
            url_features(examples_df, suffix_stats), list(_FEATURES), **options
        ),
        suffix_stats,
    )


def _longest_matching_rule_sql(rules: Mapping[str, str]) -> str:
    """Build SQL for a struct of the longest matching ``rule`` and its ``verdict``, or null if none matches."""
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        if rules[rule] not in ("allow", "block"):
            raise ValueError(f"the verdict of {rule} is neither allow nor block")
        host, slash, path = rule.partition("/")
        condition = f"endswith('.' || host, {text('.' + host.lower())}) AND startswith(path, {text(slash + path)})"
        cases.append(
            f"if({condition}, struct({text(rule)} AS rule, '{rules[rule]}' AS verdict), NULL)"
        )
    return f"coalesce({', '.join([*cases, 'CAST(NULL AS struct<rule: string, verdict: string>)'])})"


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str],
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` per row.

    ``rules`` maps a small set of patterns like ``example.org/forum/`` to allow or block. A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest match wins, with ties going to the
    longer host. If no rule matches, a page is blocked when its probability exceeds ``threshold``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path continues
    to ``?`` or ``#``. Both are empty for a null URL or one without ``://``, which falls back to the model. Long URLs
    are not truncated. Duplicate rows and rows with a null id are preserved. A model trained on no labels predicts
    0.5. Other columns are ignored, and empty input returns no rows.
    """
    features_df = url_features(
        select_and_cast(pages, page_id="bigint", url="string"), model.suffixes
    )
    scored_df = features_df.selectExpr(
        "page_id",
        "host",
        "path",
        f"{_longest_matching_rule_sql(rules)} AS fit",
        f"{model.trees.probability} AS block_probability",
    )
    verdict_expr = f"coalesce(fit.verdict, if(block_probability > {double(threshold)}, 'block', 'allow')) AS verdict"
    return scored_df.selectExpr(
        "page_id", "host", "path", "fit.rule", verdict_expr, "block_probability"
    )
