"""Deduplicate logged conversations by prefix and render them as training text.

Services often log a full snapshot of a conversation after every turn. A rolling hash over the turns fingerprints
every prefix of every conversation. A conversation whose final fingerprint matches a proper prefix of another
is a superseded snapshot and is dropped.

Turns are shuffled once, into *parts* with a bounded number of turns, and both hashing and rendering reuse that
shuffle. A typical conversation fits in one part. Only longer ones need a distributed sort to be split first.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, nulls
last, with ties broken by role and a hash of the text. Only the relative order matters. Duplicate rows count
once. A null role defaults to ``unknown``, null text defaults to an empty string, and rows with a null ``conv_id``
form one conversation. Text is never truncated. Other columns are ignored, and empty input returns no rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.sql import aggregate, text
from airstrata.llm.documents import select_and_cast
from airstrata.operators.joins import Lookup, join_lookup, measure
from airstrata.operators.ordering import add_row_number, add_running_total

_TURNS_PER_PART = 1024
_TURN_ORDER = ("turn IS NULL", "turn", "role", "high", "low")
# Identifies a part. The struct is never null, so an equi-join on it keeps null IDs and needs no extra shuffle.
_PARTITION_KEY_SQL = "struct(conv_id, part) AS unit"
# A turn's term in the rolling hash: 94 bits from its content and position, so billions sum without overflow.
_HASH_TERM_SQL = "CAST(xxhash64(position, high) AS decimal(19, 0)) * 1073741824 + pmod(xxhash64(position, low), 1073741824)"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``before_role + role + before_text + text + after_text``."""

    before_role: str
    before_text: str
    after_text: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def _add_turn_hashes(turns_df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of role and text as the ``high`` and ``low`` columns."""
    return turns_df.selectExpr(
        "*", "xxhash64(1, role, text) AS high", "xxhash64(2, role, text) AS low"
    )


def _split_conversations(
    turns_df: DataFrame, part_turns: int
) -> tuple[DataFrame, Lookup]:
    """Return the distinct turns with their ``part``, and a lookup of the rolling hash preceding each ``unit``."""
    numbered_df = add_row_number(
        _add_turn_hashes(turns_df.distinct()),
        ["conv_id"],
        list(map(F.expr, _TURN_ORDER)),
        "position",
    )
    split_df = numbered_df.selectExpr("*", f"(position - 1) DIV {part_turns} AS part")
    part_hashes_df = aggregate(
        split_df, ["conv_id", "part"], f"sum({_HASH_TERM_SQL}) AS own"
    )
    cumulative_df = add_running_total(
        part_hashes_df, ["conv_id"], ["part"], "own", "through"
    )
    return split_df.select(*turns_df.columns, "part"), measure(
        cumulative_df.selectExpr(_PARTITION_KEY_SQL, "through - own AS earlier")
    )


def _partition_turns(
    conversations_df: DataFrame, part_turns: int
) -> tuple[DataFrame, Lookup]:
    """Return the hashed turns partitioned by ``unit``, and the per-part hash offsets for long conversations."""
    typed_df = select_and_cast(
        conversations_df, conv_id="bigint", turn="bigint", role="string", text="string"
    )
    turns_df = typed_df.fillna({"role": "unknown", "text": ""})
    turn_counts_df = aggregate(turns_df, ["conv_id"], "count(1) AS n")
    oversized_ids = measure(turn_counts_df.where(f"n > {part_turns}").select("conv_id"))
    short_df, long_df = (
        join_lookup(turns_df, oversized_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    split_df, hash_offsets = _split_conversations(long_df, part_turns)
    keyed_df = (
        short_df.selectExpr("*", "0L AS part")
        .unionByName(split_df)
        .selectExpr(_PARTITION_KEY_SQL, "turn", "role", "text")
    )
    return _add_turn_hashes(keyed_df.repartition("unit")), hash_offsets


def _compute_prefix_hashes(
    turns_df: DataFrame, hash_offsets: Lookup, part_turns: int
) -> DataFrame:
    """Return each distinct turn's ``conv_id``, 1-based ``position`` and prefix hashes ``before`` and ``through`` it."""
    window_sql = f"OVER (PARTITION BY unit ORDER BY {', '.join(_TURN_ORDER)} ROWS UNBOUNDED PRECEDING)"
    distinct_df = turns_df.drop("text").distinct()
    numbered_df = distinct_df.selectExpr(
        "*", f"unit.part * {part_turns} + row_number() {window_sql} AS position"
    )
    cumulative_df = numbered_df.selectExpr(
        "unit",
        "position",
        f"{_HASH_TERM_SQL} AS term",
        f"sum({_HASH_TERM_SQL}) {window_sql} AS own",
    )
    return join_lookup(cumulative_df, hash_offsets, ["unit"], "left").selectExpr(
        "unit.conv_id",
        "position",
        "coalesce(earlier, 0) + own AS through",
        "through - term AS before",
    )


def _filter_maximal_prefixes(prefixes_df: DataFrame) -> DataFrame:
    final_hashes_df = aggregate(
        prefixes_df,
        ["conv_id"],
        "max(position) AS n_turns",
        "max_by(through, position) AS prefix",
    )
    deduped_df = aggregate(
        final_hashes_df,
        ["prefix"],
        "min(conv_id) AS conv_id",
        "max(n_turns) AS n_turns",
        "count(1) AS n_copies",
    )
    proper_prefixes_df = (
        prefixes_df.where("position > 1").selectExpr("before AS prefix").distinct()
    )
    return deduped_df.join(
        proper_prefixes_df.hint("merge"), "prefix", "left_anti"
    ).drop("prefix")


def find_maximal_conversations(conversations_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for each conversation that is not a prefix of a longer one.

    Conversations with identical roles and text are deduplicated to the smallest ID and counted in ``n_copies``.
    """
    return _filter_maximal_prefixes(
        _compute_prefix_hashes(
            *_partition_turns(conversations_df, _TURNS_PER_PART), _TURNS_PER_PART
        )
    )


def format_chats(
    conversations_df: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    trained_role: str = "assistant",
    part_turns: int = _TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations that ``find_maximal_conversations`` selects. See the module docstring for edge cases.

    Returns ``conv_id``, ``n_turns``, ``n_copies``, ``part``, ``text`` and ``trained_spans``. Each span covers the text
    and end-of-turn marker of a ``trained_role`` turn, as 0-based code point offsets ``[start, end)``. A conversation
    produces one row with ``part`` 0 unless it exceeds ``part_turns`` turns. Longer ones are split into parts whose
    texts concatenate to the full conversation, so no task has to hold an unbounded number of turns.
    """
    if part_turns < 1:
        raise ValueError("a part has at least one turn")
    turns_df, hash_offsets = _partition_turns(conversations_df, part_turns)
    maximal_df = _filter_maximal_prefixes(
        _compute_prefix_hashes(turns_df, hash_offsets, part_turns)
    )
    maximal_parts_df = maximal_df.selectExpr(
        "*", f"explode(sequence(0, (n_turns - 1) DIV {part_turns})) AS part"
    )
    rendered_df = turns_df.join(
        maximal_parts_df.selectExpr(_PARTITION_KEY_SQL, "n_turns", "n_copies").hint(
            "merge"
        ),
        "unit",
    ).selectExpr(
        "*",
        f"concat({text(template.before_role)}, role, {text(template.before_text)}) AS head",
        f"concat(text, {text(template.after_text)}) AS body",
        f"role = {text(trained_role)} AS trained",
    )
    turn_sql = f"struct({', '.join(_TURN_ORDER)}, head, body, trained)"
    parts_df = aggregate(
        rendered_df,
        ["unit", "n_turns", "n_copies"],
        f"sort_array(collect_set({turn_sql})) AS turns",
    )
    end_offsets_sql = "(ends, own) -> array_append(ends, element_at(ends, -1) + length(own.head) + length(own.body))"
    spans_sql = """ends -> array_compact(transform(turns, (own, n) ->
        if(own.trained, struct(ends[n] + length(own.head) AS start, ends[n + 1] AS end), NULL)))"""
    return parts_df.selectExpr(
        "unit.conv_id",
        "n_turns",
        "n_copies",
        "unit.part",
        "array_join(transform(turns, own -> own.head || own.body), '') AS text",
        f"aggregate(turns, array(0L), {end_offsets_sql}, {spans_sql}) AS trained_spans",
    )
