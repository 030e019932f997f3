"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\xa0break\N{LINE SEPARATOR}here \x1c nul\x00 é😀 e\N{COMBINING ACUTE ACCENT} \N{COMBINING TILDE} ΣΊΣΥΦΟΣ İ",
    "\n\n# a | b <c> & 5% $ *\n\n# a | b <c> & 5% $ *\r\n# a | b <c> & 5% $ *\n",
    "x" * 5000,
]

# Column names that the operators use internally, or that could be mistaken for internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "size",
    "block",
    "label",
    "start",
    "lines",
    "spans",
    "draw",
    "count",
    "c0",
    "a.b",
)


def words(text):
    """Split text on ASCII whitespace, as a reference implementation of word tokenization."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(seed, num_words, vocabulary=100_000):
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words with a seed-specific token."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}"
    return " ".join(tokens)


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from `(doc_id, text)` pairs."""
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def documents(spark, rows):
    """Create a DataFrame with the full documents schema from `(doc_id, text, source)` tuples."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in rows
        ],
    )


def add_conflicting_columns(df, *output_cols):
    """Add columns whose names collide with internal columns and the given output columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in (*CONFLICTING_COLUMNS, *output_cols)
            if name not in df.columns
        }
    )


def assert_extra_columns_preserved(rows):
    """Assert that the extra columns were passed through unchanged."""
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
