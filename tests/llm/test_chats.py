"""Tests for conversation snapshot deduplication and chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

from airstrata.llm import queries
from airstrata.llm.chats import ChatTemplate, format_chats, find_maximal_conversations
from airstrata.llm.tables import SCHEMAS
from tests.llm.corpus import (
    LONG_TEXT,
    make_docs_df,
    read_rows,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows

SIMPLE_TEMPLATE = ChatTemplate("[", "]", ";")


def make_turns_df(spark, rows):
    return make_docs_df(spark, rows, SCHEMAS["conversations"])


def reference_maximal_conversations(rows):
    """Map each turn sequence that is not a proper prefix of another to its conversation IDs."""
    turns_by_id = defaultdict(list)
    ids_by_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        turns_by_id[conv_id].append((role, text))
    for conv_id, turns in turns_by_id.items():
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in turns_by_id.values()
        ):
            ids_by_turns[tuple(turns)].append(conv_id)
    return ids_by_turns


def test_keeps_only_maximal_conversations(spark, either_limits):
    rng, rows = random.Random(1), []
    for conv_id in range(150):
        first_turn = rng.randrange(5)
        for turn in range(rng.randint(1, 6)):
            rows.append(
                (
                    conv_id,
                    first_turn + 2 * turn,
                    rng.choice(["user", "assistant"]),
                    rng.choice("ab") if turn else "hello",
                )
            )
    expected = [
        (min(ids), len(turns), len(ids))
        for turns, ids in reference_maximal_conversations(rows).items()
    ]
    assert len(expected) < 100
    assert_same_rows(
        find_maximal_conversations(make_turns_df(spark, rows + rows[:40])), expected
    )


def test_only_ordered_prefixes_count_as_snapshots(spark):
    texts_by_id = {1: "abc", 2: "ab", 3: "ba", 4: "bc", 5: "aa", 6: "abc"}
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in texts_by_id.items()
        for turn, text in enumerate(texts)
    ]
    assert_same_rows(
        find_maximal_conversations(make_turns_df(spark, rows)),
        [(1, 3, 2), (3, 2, 1), (4, 2, 1), (5, 2, 1)],
    )


def test_job_renders_conversations_with_assistant_spans(spark, medium_data):
    expected = reference_maximal_conversations(
        read_rows(medium_data, "conversations", "conv_id", "turn", "role", "text")
    )
    actual = {
        row.conv_id: row
        for row in queries.formatted_chats(spark, medium_data).collect()
    }
    assert len(actual) == len(expected)
    for turns, ids in expected.items():
        row = actual[min(ids)]
        assert row.text == "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        responses = [
            f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.trained_spans] == responses


def test_formats_edge_case_turns(spark, either_limits):
    rows = [
        (1, None, "assistant", "last😀"),
        (1, 5, None, None),
        (1, 5, "assistant", "tie"),
        (1, 5, "assistant", "tie"),
        (None, 0, "user", ""),
        (2, 0, "assistant", LONG_TEXT),
    ]
    actual = format_chats(
        with_conflicting_columns(make_turns_df(spark, rows)), SIMPLE_TEMPLATE
    ).collect()
    assert {
        row.conv_id: (row.n_turns, row.text, list(map(tuple, row.trained_spans)))
        for row in actual
    } == {
        1: (3, "[assistant]tie;[unknown];[assistant]last😀;", [(11, 15), (36, 42)]),
        None: (1, "[user];", []),
        2: (1, f"[assistant]{LONG_TEXT};", [(11, 12 + len(LONG_TEXT))]),
    }


def test_long_conversation_is_split_into_parts_losslessly(spark):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, count in ((1, 249), (2, 250))
        for turn in range(count)
    ]
    parts = (
        format_chats(make_turns_df(spark, rows), SIMPLE_TEMPLATE, part_turns=100)
        .orderBy("part")
        .collect()
    )
    assert [(row.conv_id, row.part) for row in parts] == [(2, 0), (2, 1), (2, 2)]
    assert "".join(row.text for row in parts) == "".join(
        f"[user]{turn};" for turn in range(250)
    )


def test_deduplicates_single_part_and_multipart_snapshots(spark):
    lengths = {1: 3, 2: 4, 3: 5, 4: 9, None: 9}
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, count in lengths.items()
        for turn in range(count)
    ]
    divergent_rows = [(5, turn, "user", str(turn or "other")) for turn in range(8)]
    duplicate_rows = [(6, 0, "user", "again")] * 50
    chats_df = format_chats(
        make_turns_df(spark, rows + divergent_rows + duplicate_rows),
        SIMPLE_TEMPLATE,
        part_turns=4,
    )
    expected = [
        (4, 9, 2, 0),
        (4, 9, 2, 1),
        (4, 9, 2, 2),
        (5, 8, 1, 0),
        (5, 8, 1, 1),
        (6, 1, 1, 0),
    ]
    assert_same_rows(
        chats_df.select("conv_id", "n_turns", "n_copies", "part"), expected
    )


def test_hashing_and_rendering_reuse_one_text_shuffle(spark, small_data, capsys):
    chats_df = queries.formatted_chats(spark, small_data)
    chats_df.collect()
    chats_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet") == 1


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_turns_df(spark, [])).count() == 0
