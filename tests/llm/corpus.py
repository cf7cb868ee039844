"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def generate_text(seed, num_words):
    """Generate sentences of random words, distinct for each seed."""
    rng = random.Random(str(seed))

    def generate_word(index):
        letters = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 8))
        )
        return f"{letters}." if index % 8 == 7 or index == num_words - 1 else letters

    return " ".join(map(generate_word, range(num_words)))


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark, texts):
    """Create a documents DataFrame from a dict of texts keyed by ID, or from a list of texts."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, DOCUMENTS_SCHEMA, *rows)


DUPLICATE_TEXT = generate_text("repeated", 60)
LONG_TEXT = generate_text("long", 60_000)
# Covers nulls in each column, empty and very long texts, a duplicate row, and two texts with the same ID.
EDGE_CASE_ROWS = [
    (1, DUPLICATE_TEXT),
    (1, DUPLICATE_TEXT),
    (2, DUPLICATE_TEXT),
    (2, generate_text("other", 60)),
    (3, None),
    (4, ""),
    (5, " \n\t"),
    (6, LONG_TEXT),
    (None, DUPLICATE_TEXT),
    (None, None),
]
COLLIDING_COLUMNS = (
    "variant",
    "row",
    "first",
    "spans",
    "removed",
    "words",
    "node",
    "start",
    "text.x",
)


def make_edge_case_documents_df(spark, *extra_colliding_columns):
    """Create a DataFrame of ``EDGE_CASE_ROWS`` plus columns whose names collide with the operators' own."""
    column_names = (*COLLIDING_COLUMNS, *extra_colliding_columns)
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in column_names)]
    )
    return make_df(spark, schema, *((*row, *column_names) for row in EDGE_CASE_ROWS))


def assert_preserves_extra_columns(rows):
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
