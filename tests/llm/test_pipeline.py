"""End-to-end tests for the corpus pipeline, and edge case tests for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from airstrata.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.tables import assert_same_rows

BENCHMARK_ITEM = generate_text("item", 30)


def test_stages_consume_upstream_output_and_rerun_resumes(spark, tmp_path):
    texts = {n: generate_text(n, 400) for n in range(40)}
    # Synthetic texts that are deliberately corrupted, duplicated or contaminated.
    texts |= {
        40: None,
        41: texts[0].replace(" ", " | "),
        42: texts[1],
        43: texts[2].replace(" ", "  ", 5),
    }
    texts |= {
        44: f"{generate_text(44)} {BENCHMARK_ITEM}",
        45: f"{apply_random_edits(BENCHMARK_ITEM, 2, 1)} {generate_text(45)}",
    }
    documents = [
        (n, text, "xx", "few" if n < 10 else "big", len(text or ""))
        for n, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path, documents=documents, benchmark=[(1, BENCHMARK_ITEM)]
    )
    output_dir = tmp_path / "out"
    result = corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()

    stage_dfs = [
        spark.read.parquet(str(output_dir / name)) for name, _ in corpus_pipeline.STAGES
    ]
    filtered, deduplicated, decontaminated, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert all(set(map(tuple, df.collect())) <= set(documents) for df in stage_dfs[:-1])
    assert filtered == Counter([*range(40), 42, 43, 44, 45])
    assert deduplicated == Counter([*range(40), 44, 45])
    assert decontaminated == Counter(range(40))
    assert (
        all(mixed[n] in ((2, 3) if n < 10 else (0, 1)) for n in range(40))
        and abs(mixed.total() - 40) <= 1
    )
    assert encoded == mixed

    shards = sorted((output_dir / "records" / "shards").iterdir())
    assert_same_rows(corpus_pipeline.run(spark, data_dir, str(output_dir)), result)
    assert_same_rows(
        corpus_pipeline.write_tokens(
            spark, stage_dfs[-2], data_dir, str(output_dir / "records")
        ),
        result,
    )
    assert shards == sorted((output_dir / "records" / "shards").iterdir())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, tmp_path, name, stage):
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark,
            [(*row, None, None, None) for row in EDGE_CASE_ROWS],
            SCHEMAS["documents"],
        )
    )
    result_df = stage(
        spark,
        docs_df,
        write_tables(tmp_path, benchmark=[(1, generate_text("no id")), (None, None)]),
    )
    expected_counts = {
        "quality_rules": 8,
        "simhash_near_dedup": 10,
        "benchmark_decontamination": 14,
        "source_mixing": 11,
    }
    assert result_df.count() == expected_counts.get(name, len(EDGE_CASE_ROWS))
    assert name not in expected_counts or result_df.columns == docs_df.columns


def test_empty_corpus_returns_no_records(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=[], benchmark=[])
        ).count()
        == 0
    )
