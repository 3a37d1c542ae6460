"""Tests for the corpus job CLI."""

import pytest

from airstrata.llm.__main__ import main
from tests.llm.corpus import generate_text, write_tables
from tests.tables import assert_same_rows, make_df


def test_writes_output_to_directory_named_after_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=[(n, generate_text(n // 2), None, None, None) for n in range(3)],
    )
    main(["near_duplicates", data_dir, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out" / "near_duplicates"))
    assert_same_rows(
        output_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2)]
    )


def test_url_verdicts_use_custom_labels_and_rules(spark, tmp_path):
    # The URLs are synthetic.
    urls = ["https://shop.test/a", "https://90817.test/a", "https://90817.test/help/a"]
    data_dir = write_tables(
        tmp_path, pages=[(n, url, None) for n, url in enumerate(urls)]
    )
    labels_path = str(tmp_path / "labelled")
    output_dir = tmp_path / "out"
    examples = [("https://news.test/b", 0), ("https://35246.test/b", 1)] * 5
    rules = '{"test/help/": "allow"}'
    make_df(spark, examples, "url string, label int").write.parquet(labels_path)
    main(
        [
            "url_verdicts",
            data_dir,
            "--labelled",
            labels_path,
            "--rules",
            rules,
            "--output",
            str(output_dir),
        ]
    )
    output_df = spark.read.parquet(str(output_dir / "url_verdicts")).select(
        "page_id", "rule", "verdict"
    )
    assert_same_rows(
        output_df, [(0, None, "allow"), (1, None, "block"), (2, "test/help/", "allow")]
    )


def test_source_mix_uses_custom_weights(spark, tmp_path):
    sources = ["books", "web", "web", "forum"]
    data_dir = write_tables(
        tmp_path,
        documents=[
            (n, generate_text(n), None, source, None)
            for n, source in enumerate(sources)
        ],
    )
    main(
        [
            "source_mix",
            data_dir,
            "--weights",
            '{"books": 1, "web": 1}',
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out" / "source_mix"))
    assert_same_rows(
        output_df.select("doc_id", "copies"), [(0, 2), (1, 1), (2, 1), (3, 0)]
    )


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "token_records" in capsys.readouterr().out
