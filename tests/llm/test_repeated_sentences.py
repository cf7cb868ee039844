import random

from ratewright.llm import queries
from ratewright.llm.repeated_sentences import remove_repeated_sentences, sentence_bounds
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows


def remove_duplicate_sentences(corpus):
    """Remove duplicate sentence spans by brute force. Each document is a list of sentences."""
    seen = set()
    for sentences in corpus:
        removed_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, min(start + 3, len(sentences)) + 1):
                span = b" ".join(
                    "".join(sentences[start:stop]).encode().lower().split()
                )
                if stop - start == 3 or len(span) >= 200:
                    removed_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        yield "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    sentences = ["Pi is 3.14.  ", '"Really?" ', "A title\n\n", "はい。", "no stop"]
    text = (" " + "".join(sentences)).encode()
    bounds = sentence_bounds(text)
    assert [
        text[start:stop].decode() for start, stop in zip(bounds, bounds[1:])
    ] == sentences
    assert sentence_bounds(b"") == [0]


def test_sentence_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    word_counts = [1, 1, 2, 4, 6, 7, 7, 25, 40]
    sentence_pool = [
        generate_text(seed, num_words).replace(". ", ", ")
        for seed, num_words in enumerate(word_counts)
    ]
    sentence_pool.append(sentence_pool[-1].replace("a", "A"))
    corpus = [
        [
            sentence + rng.choice([" ", "\n", "  "])
            for sentence in rng.choices(sentence_pool, k=num_sentences)
        ]
        for num_sentences in [*range(1, 25), 200]
    ]
    rows = remove_repeated_sentences(
        make_documents_df(spark, list(map("".join, corpus)))
    ).collect()
    assert [row.text for row in sorted(rows)] == list(
        remove_duplicate_sentences(corpus)
    )
    assert sum(row.n_spans for row in rows) > 20
    for row in rows:
        assert row.n_removed == len("".join(corpus[row.doc_id]).encode()) - len(
            row.text.encode()
        )


def test_query_removes_duplicate_three_sentence_spans_regardless_of_length(
    spark, tmp_path
):
    footer = "Like. Share. Follow. "
    a, b, c, d = (f"{generate_text(seed, 24)} " for seed in range(4))
    docs_df = make_documents_df(spark, [a + footer, b + footer + c, d + footer])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.sentence_span_dedup(spark, str(tmp_path)).select(
        "text", "has_repeats"
    )
    assert_same_rows(result_df, [(a + footer, False), (b + c, True), (d, True)])


def test_fully_removes_duplicate_documents_and_passages_with_long_sentence(spark):
    opening, long_sentence, closing = (
        f"{generate_text(n, n).replace('. ', ', ')} " for n in (7, 60, 2)
    )
    passage = opening + long_sentence + closing
    a, b, c, d = (f"{generate_text(seed, 24)} " for seed in "abcd")
    texts = [
        passage,
        passage,
        f" \n{passage}",
        a + passage + b,
        c + long_sentence + closing + d,
    ]
    rows = sorted(remove_repeated_sentences(make_documents_df(spark, texts)).collect())
    assert [row.text for row in rows] == [passage, "", "", a + b, c + d]
    assert rows[1].n_removed == len(passage.encode())


def test_edge_case_rows(spark):
    rows = remove_repeated_sentences(
        make_edge_case_documents_df(spark, "kept", "n_spans")
    ).collect()
    expected = [
        (2, "", 1) if row == EDGE_CASE_ROWS[2] else (*row, 0) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows([(*row[:2], row.n_spans) for row in rows], expected)
    assert_preserves_extra_columns(rows)


def test_empty_input(spark):
    assert remove_repeated_sentences(make_documents_df(spark, [])).collect() == []
