from collections import defaultdict
from unittest.mock import patch

import pytest

from ratewright.llm import queries
from ratewright.llm.token_ledger import ENTRIES_SCHEMA, TokenLedger, token_counts
from ratewright.operators.frames import create_local_df
from ratewright.sinks.versions import ConcurrentWriteError, VersionLog
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents_df
from tests.support import assert_same_rows, dying_in, make_df, read_stored_rows


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def counts(spark, *rows):
    """Build ledger entries from (doc_id, source, lang, tokenizer, tokens), at 4 bytes per token."""
    return create_local_df(
        spark, [(*row[:4], 1, row[4], 4 * row[4]) for row in rows], ENTRIES_SCHEMA
    )


def ids(spark, *doc_ids):
    return make_df(spark, "doc_id long", *zip(doc_ids))


def expected_token_counts(reference_tokenizer, tokenizer, rows):
    groups = defaultdict(list)
    for text, source, lang in rows:
        n_tokens = len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        groups[source, lang, tokenizer.version].append(
            (1, n_tokens, len((text or "").encode()))
        )
    return [(*key, *map(sum, zip(*metrics))) for key, metrics in groups.items()]


def test_totals_reflect_inserts_updates_and_deletes(spark, ledger):
    v1_rows = [
        (1, "web", "en", "v1", 10),
        (2, "web", "en", "v1", 20),
        (3, "code", None, "v1", 5),
    ]
    v2_rows = [(1, "web", "en", "v2", 9), (2, "web", "en", "v2", 7)]
    ledger.commit("crawl", counts(spark, *v1_rows, *v2_rows))
    updates_df = counts(spark, (1, "web", "de", "v1", 12), (3, "code", None, "v1", 6))
    ledger.commit("clean-up", updates_df, ids(spark, 2, 2, 3, 99, None))
    assert_same_rows(
        ledger.totals(),
        [
            ("web", "de", "v1", 1, 12, 48),
            ("web", "en", "v2", 1, 9, 36),
            ("code", None, "v1", 1, 6, 24),
        ],
    )
    ledger.commit("take-down", deleted=ids(spark, 1, 2))
    assert_same_rows(ledger.rollup(), [("v1", 1, 6, 24)])


def test_commit_is_idempotent_across_retries(spark, ledger):
    batch_df = counts(spark, (None, "web", "en", "v1", 10))
    with dying_in(VersionLog, "add"):
        ledger.commit("crawl", batch_df)
    assert ledger.totals().collect() == []
    assert [ledger.commit("crawl", batch_df), ledger.commit("nothing")] == [True, True]
    assert not ledger.commit("crawl", batch_df)
    assert_same_rows(ledger.rollup("lang"), [("v1", "en", 1, 10, 40)])


def test_second_concurrent_commit_is_rejected(spark, ledger):
    ledger.commit("one", counts(spark, (1, "web", "en", "v1", 10)))
    with patch.object(VersionLog, "count", return_value=0), pytest.raises(
        ConcurrentWriteError
    ):
        ledger.commit("other", counts(spark, (2, "web", "en", "v1", 20)))
    assert_same_rows(ledger.rollup(), [("v1", 1, 10, 40)])


def test_totals_include_all_edge_case_rows(spark, ledger, tokenizer, standard):
    docs_df = make_edge_case_documents_df(spark, "source", "lang", "n_tokens")
    ledger.commit("odd", token_counts(docs_df, tokenizer))
    rows = [(text, "source", "lang") for _, text in EDGE_CASE_ROWS]
    assert_same_rows(ledger.totals(), expected_token_counts(standard, tokenizer, rows))


def test_token_totals_query_matches_reference_counts(spark, small, tokenizer, standard):
    rows = [
        (text, source, lang)
        for _, text, lang, source, _ in read_stored_rows(small, "documents")
    ]
    assert_same_rows(
        queries.token_totals(spark, small),
        expected_token_counts(standard, tokenizer, rows),
    )
