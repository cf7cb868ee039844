import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import queries
from ratewright.llm.bpe import Tokenizer
from ratewright.llm.tokenization import decode_documents, encode_documents, round_trip
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    make_edge_case_documents_df,
)
from tests.support import assert_same_rows, read_stored_rows

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\x1c",
        "\x85",
        " ",
        "a",
        "aa",
        "=",
        "0",
        "'s",
        "'",
        " the",
        "é",
        "😀",
    ]
    + ["<|endoftext|>", "<|", "\0"]
) | st.text(st.characters(exclude_categories=["Cn", "Cs"]), max_size=5)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=5))
def test_encode_matches_reference_tokenizer(tokenizer, standard, texts):
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [standard.encode(text, add_special_tokens=False).ids for text in texts]
    assert token_ids.to_pylist() == expected
    assert tokenizer.decode(token_ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    tokenizer, standard, token_ids
):
    decoded = tokenizer.decode(pa.array([token_ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        standard.decode(token_ids, skip_special_tokens=False)
    ]


def test_encodes_very_long_words(tokenizer, standard):
    texts = [fragment * 50_001 for fragment in ("a", "-", "ab", " ", "0")]
    expected = [standard.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_load_rejects_non_byte_level_tokenizer(vocabularies):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.load(vocabularies / "word_bpe_49k.json")


def test_bpe_round_trip_query_matches_reference_tokenizer(spark, small, standard):
    expected = []
    for doc_id, text, *_ in read_stored_rows(small, "documents"):
        token_ids = standard.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            standard.decode(token_ids, False).encode(),
        )
        digests = (hashlib.sha256(data).hexdigest() for data in payloads)
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, small), expected)


def test_round_trip_preserves_edge_case_rows(spark, tokenizer):
    encoded_df = encode_documents(
        make_edge_case_documents_df(spark, "TOKEN_IDS"), tokenizer, verify=True
    )
    decoded_rows = decode_documents(encoded_df, tokenizer).collect()
    expected = [(doc_id, text or "", True) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        [(row.doc_id, row.text, row.round_trips) for row in decoded_rows], expected
    )
    assert_preserves_extra_columns(decoded_rows)


def test_round_trip_handles_empty_input(spark, tokenizer):
    assert round_trip(make_documents_df(spark, []), tokenizer).collect() == []
