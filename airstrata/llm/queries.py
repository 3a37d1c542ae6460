"""Jobs that each run one operator, with production settings, on a full table in a data directory."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airstrata.llm import records
from airstrata.llm.chats import format_chats
from airstrata.llm.decontamination import flag_contaminated
from airstrata.llm.mixing import cyclic_weights, named_weights, plan_mix
from airstrata.llm.quality_classifier import score_quality
from airstrata.llm.quality_rules import judge_quality
from airstrata.llm.simhash import near_duplicate_groups
from airstrata.llm.substrings import remove_repeated_passages
from airstrata.llm.tables import read_table
from airstrata.llm.toxicity import score_toxicity
from airstrata.llm.urls import fit_url_model, classify_urls, label_by_host_words
from airstrata.storage.folders import output_folder

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# Hostname keywords that indicate gambling, adult, drug or advertising spam. Used to label URLs for training.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
TOKENIZER_FILE = "byte_bpe_50k.json"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the SimHash of their 3-word shingles.

    Fingerprints within Hamming distance 3 are linked. Each connected component is identified by its smallest id.
    """
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(f"NOT ({held_out})")
        .selectExpr("doc_id", f"{column} AS label")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a calibrated quality score for each document, holding out 25% of documents from training."""
    held_out = "crc32(string(doc_id)) % 4 = 2"
    scores = score_quality(
        read_table(spark, data_dir, "documents"),
        _load_training_labels(spark, data_dir, "quality", held_out),
    )
    return scores.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "int(score >= 0.7) AS predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the weighted quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = judge_quality(read_table(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    labelled: str | None = None,
    rules: Mapping[str, str] = URL_RULES,
) -> DataFrame:
    """Allow or block each page using ``rules``, falling back to a tree-based URL classifier.

    The classifier is trained on the Parquet table at ``labelled``, with columns ``url`` and ``label`` (1 to block,
    0 to allow). If no table is given, it is trained on the pages themselves, labelled using ``UNWANTED_HOST_WORDS``.
    """
    pages = read_table(spark, data_dir, "pages")
    training_df = (
        spark.read.parquet(labelled)
        if labelled
        else label_by_host_words(pages, UNWANTED_HOST_WORDS)
    )
    return classify_urls(pages, fit_url_model(training_df), rules)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping duplicates and prefixes of other conversations."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited, and identify the item."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.drop("text_hash")


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Write ``docs`` as token records, then read them back and return a summary row per record.

    ``output`` defaults to a new folder under ``spark.checkpoint.dir``. ``tokenizer`` defaults to
    ``TOKENIZER_FILE`` in the folder given by the ``TOKENIZER_DIR`` environment variable.
    """
    folder = output_folder(docs.sparkSession, output, "token_records").path
    records.write_records(
        docs,
        folder,
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id=0,
    )
    return records.list_records(docs.sparkSession, folder)


def token_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as checksummed token records, ordered by ``doc_id``, and list the written records."""
    return export_tokens(read_table(spark, data_dir, "documents"), output, tokenizer)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a toxicity probability for each document, holding out 20% of documents from training."""
    held_out = "crc32(string(doc_id)) % 5 = 0"
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"),
        _load_training_labels(spark, data_dir, "toxic", held_out),
    )
    return scores.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in earlier documents.

    Returns each document's total and removed word counts, and the SHA-256 of its remaining text with
    whitespace normalised.
    """
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=50
    )
    normalised_sql = r"trim(regexp_replace(text, r'\s{2,}|[\x09-\x0D]', ' '))"
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalised_sql}, 256) AS kept_sha256"
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] | None = None,
    share: float = 1.0,
    max_repeats: float = 3,
) -> DataFrame:
    """Compute how many words to take from each document for a weighted mix of sources.

    The total budget is ``share`` of all words. Source weights cycle through 1, 2 and 3 unless ``weights`` is
    given. Each source contributes at most ``max_repeats`` times its size.
    """
    weight_fn = SOURCE_WEIGHTS if weights is None else named_weights(weights)
    plan = plan_mix(
        read_table(spark, data_dir, "documents"),
        weight_fn,
        share=share,
        max_repeats=max_repeats,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
