"""From raw documents to token records: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last return whole rows of ``docs``, preserving extra columns regardless
of name, as well as nulls in ``lang`` and ``n_chars``. Text is never truncated, and empty input gives empty output.

    spark-submit --py-files airstrata.zip corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from airstrata.llm.decontamination import drop_contaminated
from airstrata.llm.mixing import mix_sources
from airstrata.llm.quality_rules import drop_low_quality
from airstrata.llm.queries import SOURCE_WEIGHTS, export_tokens
from airstrata.llm.records import list_records
from airstrata.llm.simhash import drop_near_duplicates
from airstrata.llm.tables import read_table
from airstrata.session import application_session
from airstrata.storage.folders import Location, resumable_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Keep duplicates and null IDs."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match the source weights. Treat null as its own source and drop empty texts."""
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_repeats=3)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write a record of token IDs for each row, including duplicates and empty texts, and list the stored records.

    If an interrupted run already completed the export to ``output``, list its records without rewriting them.
    """
    if output is not None and (Location(spark, output) / "index").exists():
        return list_records(spark, output)
    return export_tokens(docs, output)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    Each result is written as Parquet under its stage's name and read back for the next stage. Token records go to
    the sibling ``records`` directory. A rerun with the same ``output`` resumes after the last completed stage.
    """
    folder = resumable_folder(spark, output, "corpus_pipeline", tables=sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (folder / name).exists():
            options = (
                {"output": (folder / "records").path} if stage is write_tokens else {}
            )
            (folder / name).write_table(stage(spark, docs, sf_dir, **options))
        docs = (folder / name).read_table()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' tables and the token records"
    )
    arguments = parser.parse_args()
    run(application_session(), arguments.tables, arguments.output)
