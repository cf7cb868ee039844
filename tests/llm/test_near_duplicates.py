import numpy as np
import pytest

from ratewright.llm import queries, similar_texts
from ratewright.llm.arrays import mix64
from ratewright.llm.minhash import LshBanding, Shingles
from ratewright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, read_stored_rows


def expected_groups(texts, threshold):
    shingle_sets = {
        doc_id: brute_force.word_shingles(text) for doc_id, text in texts.items()
    }
    cluster_ids = brute_force.cluster_by_similarity(shingle_sets, threshold)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    num_pairs, overlap = 300, size * 3 // 4
    starts = np.repeat(np.arange(num_pairs) * 2 * size, 2) + np.tile(
        [0, size - overlap], num_pairs
    )
    hashes = mix64((starts[:, None] + np.arange(1, size + 1)).astype(np.uint64).ravel())
    signatures = LshBanding(32, 6).signatures(
        Shingles(hashes, np.full(2 * num_pairs, size))
    )
    assert np.isin(signatures[0], hashes[:size]).all()
    match_rate = (signatures[::2] == signatures[1::2]).mean()
    assert match_rate == pytest.approx(overlap / (2 * size - overlap), abs=0.015)


def test_groups_match_brute_force_when_star_edges_are_insufficient(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "_SHINGLES_PER_BLOCK", 2000)
    base_text = generate_text("base", 200)
    variants = [
        replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(120)
    ]
    chain = [generate_text("chain", 300)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], seed, 3))
    words = generate_text("threshold", 24).split()
    at_threshold = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    short_texts = [
        "Two Words",
        "two\t words\n",
        "words two",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 99,
        "x " * 5,
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                base_text,
                base_text,
                *chain,
                *at_threshold,
                *short_texts,
                "",
                " ",
                None,
            ]
        )
    )
    groups_df = near_duplicate_groups(make_documents_df(spark, texts), threshold=0.85)
    assert_same_rows(groups_df, expected_groups(texts, 0.85))


def test_query_matches_brute_force(spark, small):
    texts = {row[0]: row[1] for row in read_stored_rows(small, "documents")}
    assert_same_rows(queries.minhash_dedup(spark, small), expected_groups(texts, 0.85))


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    rows = drop_near_duplicates(make_edge_case_documents_df(spark)).collect()
    assert_same_rows(
        [row[:2] for row in rows], [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:]]
    )
    assert_preserves_extra_columns(rows)


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
