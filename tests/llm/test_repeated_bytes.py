import hashlib
import random
from collections import Counter
from unittest.mock import patch

import pytest

from ratewright.llm import queries, repeated_bytes, suffix_array, workspace
from ratewright.llm.repeated_bytes import remove_repeated_bytes
from ratewright.llm.workspace import Workspace
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    assert_preserves_extra_columns,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, make_df, read_stored_rows


@pytest.fixture
def many_ranges(monkeypatch):
    monkeypatch.setattr(suffix_array, "_BLOCK_BYTES", 3000)
    monkeypatch.setattr(suffix_array, "_SUFFIXES_PER_RANGE", 800)


@pytest.mark.parametrize("length", [4, 7, 12, 61])
def test_suffix_array_finds_exactly_the_duplicate_spans(spark, many_ranges, length):
    rng = random.Random(length)
    weights = [length**2, 9, 9]
    strings = {
        bytes(rng.choices(b"\0a\xff", weights, k=rng.randint(1, 400)))
        for _ in range(90)
    }
    doc_id_by_text = {text: rng.randint(-5, 40) for text in sorted(strings)}
    min_doc_id_by_ngram = {}
    for text in sorted(doc_id_by_text, key=doc_id_by_text.get, reverse=True):
        min_doc_id_by_ngram |= dict.fromkeys(
            brute_force.ngram_set(text, length), doc_id_by_text[text]
        )
    expected = [
        (variant, offset)
        for variant, (text, doc_id) in enumerate(doc_id_by_text.items())
        for offset in range(len(text) - length + 1)
        if min_doc_id_by_ngram[text[offset : offset + length]] < doc_id
    ]
    with Workspace() as ws:
        rows = (
            (variant, *entry) for variant, entry in enumerate(doc_id_by_text.items())
        )
        strings_df = make_df(spark, "variant long, text binary, doc_id long", *rows)
        spans = suffix_array.find_repeated_spans(
            ws, ws.store(strings_df, "strings"), length
        ).collect()
    starts = [
        (row.variant, offset)
        for row in spans
        for offset in range(row.start, row.stop - length + 1)
    ]
    assert expected and sorted(starts) == sorted(expected)


def test_byte_dedup_matches_brute_force(spark, many_ranges):
    base_text = generate_text("base", 400)
    passage = "".join(random.Random(1).choices("abcdefgh", k=50))
    texts = [
        *(replace_random_words(base_text, seed, seed % 9) for seed in range(25)),
        *(
            f"{passage}1",
            f"2{passage}",
            f"3{passage[:49]}4",
            passage[:25],
            passage[25:],
        ),
        *(
            "z" * 9000,
            "z" * 50,
            "z" * 49,
            "ab" * 3000,
            "ba" * 40,
            "é" * 26,
            "è" + "é" * 25,
        ),
        *(
            generate_text("twice", 20) * 2,
            passage + base_text[:50],
            "\0" * 60,
            "\0" * 55,
        ),
    ]
    random.Random(2).shuffle(texts)
    rows = remove_repeated_bytes(make_documents_df(spark, texts)).collect()
    actual = {
        row.doc_id: (bytes(row.kept_bytes), row.n_removed, row.n_spans) for row in rows
    }
    assert actual == brute_force.remove_duplicate_byte_spans(dict(enumerate(texts)), 50)


def test_multi_pass_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "_LEAST_PASS_BYTES", 1)
    monkeypatch.setattr(repeated_bytes, "_BYTES_PER_SUFFIX", 2)
    base_text = generate_text("base", 400)
    texts = [
        *(replace_random_words(base_text, seed, 8) for seed in range(4)),
        "z" * 300,
        "y" + "z" * 99,
        "short",
    ]
    with patch.object(workspace, "_store", wraps=workspace._store) as store_spy:
        rows = remove_repeated_bytes(make_documents_df(spark, texts)).collect()
    actual = {
        row.doc_id: (bytes(row.kept_bytes), row.n_removed, row.n_spans) for row in rows
    }
    assert actual == brute_force.remove_duplicate_byte_spans(dict(enumerate(texts)), 50)
    write_counts = Counter(call.args[1].name for call in store_spy.call_args_list)
    multi_pass_tables = {
        name.partition("-")[0] for name, count in write_counts.items() if count > 1
    }
    assert multi_pass_tables == {
        "suspects",
        "passages",
        "texts",
        "names",
        "blocks",
        "found",
    }


def test_query_matches_brute_force(spark, small):
    texts = {row[0]: row[1] for row in read_stored_rows(small, "documents")}
    expected = [
        (
            doc_id,
            len(retained) + n_removed,
            n_removed,
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (
            retained,
            n_removed,
            n_spans,
        ) in brute_force.remove_duplicate_byte_spans(texts, 50).items()
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, small), expected)


def test_edge_case_rows(spark):
    rows = remove_repeated_bytes(
        make_edge_case_documents_df(spark, "kept_bytes", "n_spans")
    ).collect()
    expected = [
        (
            (2, b"", 1)
            if (doc_id, text) == (2, DUPLICATE_TEXT)
            else (doc_id, (text or "").encode(), 0)
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(row.doc_id, bytes(row.kept_bytes), row.n_spans) for row in rows], expected
    )
    assert_preserves_extra_columns(rows)


def test_empty_input(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []
