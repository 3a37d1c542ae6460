"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from airstrata.llm.tables import SCHEMAS
from airstrata.sources.tables import table_path
from tests.tables import make_arrow_table, make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash row c0 c1 fingerprint first size words label score kept weight copies wanted present block part "
    "position host rule TEXT"
).split()

_SYLLABLES = "ka lo mi ter sun é ba rö vil ne ost pra du shi wen gal fo ry".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=120):
    """Generate synthetic words with random sentence and line breaks."""
    rng, words = random.Random(seed), []
    for position in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        words.append(
            word
            + (
                "."
                if position == num_words - 1
                else rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0]
            )
        )
    return "".join(words)


def apply_random_edits(text, num_edits, seed):
    """Apply ``num_edits`` random word insertions, substitutions or deletions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 1), (1, 0)]
        )
        words[position : position + num_removed] = [f"new{i}"] * num_added
    return " ".join(words)


LONG_TEXT = generate_text("long", 30_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "alone"),
    (5, "ÀÉ Straße\u00a0joined\u2028too\x1cand\x85more \x00 😀 <|endoftext|> it's"),
    (6, LONG_TEXT),
    (7, "x" * 100_000),
    (8, generate_text("twice")),
    (8, generate_text("twice")),
    (9, generate_text("one id")),
    (9, generate_text("two texts")),
    (None, generate_text("no id")),
    (None, generate_text("twice")),
    (None, None),
    (-(2**63), generate_text("lowest id")),
]


def make_docs_df(spark, rows, schema="doc_id bigint, text string"):
    return make_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df):
    """Add columns whose names collide with internal columns, contain special characters or are duplicated."""
    extra_cols = [name for name in CONFLICTING_COLUMNS if name not in df.columns] + [
        "a.b",
        "`",
        "row",
    ]
    return df.selectExpr(
        "*", *(f"'extra' AS e{n}" for n in range(len(extra_cols)))
    ).toDF(*df.columns, *extra_cols)


def read_rows(data_dir, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(data_dir, name), columns=list(columns)
        ).to_pylist()
    ]


def write_tables(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, SCHEMAS[name]), table_path(folder, name))
    return str(folder)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
