import math
import random
import re
from collections import Counter
from unittest.mock import patch

import pytest

from ratewright.llm import workspace
from ratewright.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    flag_contamination,
    build_hamming_index,
    join_within_hamming_radius,
)
from tests.llm.brute_force import ngram_set
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    assert_preserves_extra_columns,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, make_df

ITEMS_SCHEMA = "item_id long, text string"


def best_similarities(texts, items):
    """Yield each item's highest weighted Jaccard similarity to any window of each text, by brute force."""

    def count_shingles(words, width):
        return Counter(
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        )

    def total_weight(shingles):
        return sum(
            math.ceil(100 / math.sqrt(item_counts[shingle] or 1))
            for shingle in shingles.elements()
        )

    items, texts = (
        [re.findall(r"\w+", text.lower()) for text in corpus]
        for corpus in (items, texts)
    )
    item_counts = Counter(
        shingle for item in items for shingle in count_shingles(item, min(len(item), 5))
    )
    for item_id, item in enumerate(items):
        width = min(len(item), 5)
        item_shingles = count_shingles(item, width)
        for doc_id, words in enumerate(texts):
            starts = range(max(len(words) - len(item), 0) + 1)
            windows = (
                count_shingles(words[start : start + len(item)], width)
                for start in starts
            )
            best = max(
                total_weight(item_shingles & window)
                / total_weight(item_shingles | window)
                for window in windows
            )
            yield doc_id, item_id, best


def expected_excerpt_matches(texts, items):
    """Yield (doc_id, item_id) for each text containing an excerpt of a single-line item, by brute force."""
    items, texts = (
        [tuple(re.findall(r"\w+", text.lower())) for text in corpus]
        for corpus in (items, texts)
    )
    item_counts = Counter(shingle for item in items for shingle in ngram_set(item, 5))
    for item_id, item in enumerate(items):
        width = min(max(len(item) // 2, 8), 13)
        for excerpt in ngram_set(item, width) if len(item) >= width else ():
            if (
                2 * sum(item_counts[excerpt[i : i + 5]] > 1 for i in range(width - 4))
                <= width - 4
            ):
                yield from (
                    (doc_id, item_id)
                    for doc_id, doc in enumerate(texts)
                    if excerpt in ngram_set(doc, width)
                )


def test_contamination_matches_brute_force_without_python_udfs(spark):
    instruction = generate_text("instruction", 12)
    items = [
        generate_text(f"item {num_words}", num_words)
        for num_words in (2, 5, 14, 60, 120)
    ]
    items += [f"{instruction} {generate_text(f'question {n}', 20)}" for n in range(4)]
    items.append("la di da " * 10)
    injected = [
        *items,
        *(
            replace_random_words(item, seed, 1)
            for item in items[2:6]
            for seed in range(3)
        ),
    ]
    injected += [
        instruction,
        items[3].title().replace(" ", " ,\n"),
        items[4][:300],
        items[-1] * 3,
    ]
    texts = [
        f"{generate_text(n, n % 3 * 9)} {text} {generate_text(-n, n % 2 * 9)}"
        for n, text in enumerate(injected)
    ]
    texts += [
        items[3].rsplit(" ", 4)[0],
        f"{items[2]} {items[3]}",
        generate_text("clean", 200),
    ]

    benchmark_df = make_df(spark, ITEMS_SCHEMA, *enumerate(items))
    with patch.object(workspace, "_store", wraps=workspace._store) as store_spy:
        matches_df = find_contamination(make_documents_df(spark, texts), benchmark_df)
    expected = [match for match in best_similarities(texts, items) if match[2] >= 0.8]
    assert any(similarity < 0.9 for *_, similarity in expected)
    partial_matches = set(expected_excerpt_matches(texts, items)) - {
        match[:2] for match in expected
    }
    assert partial_matches
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "similarity", "partial"),
        [
            *((*match, False) for match in expected),
            *((*pair, 1.0, True) for pair in partial_matches),
        ],
    )
    for call in store_spy.call_args_list:
        plan = call.args[0]._jdf.queryExecution().analyzed().toString()
        assert not re.search("Python|Pandas|MapInArrow|GroupsInArrow|Cross", plan)


def test_detects_short_item_with_changed_word_or_missing_lines(spark):
    short_item = generate_text("short", 16)
    instruction = generate_text("instruction", 20)
    a = generate_text("a", 6)
    b = generate_text("b", 3)
    c = generate_text("c", 6)
    line = generate_text("line", 9)
    items = [
        short_item,
        f"{a}\n{b}\n{c}",
        f"{generate_text('d', 20)}\n{line}\n{generate_text('e', 20)}",
    ]
    items += [f"{instruction}\n{generate_text(f'question {n}', 20)}" for n in range(2)]
    words = short_item.split()
    contaminated = [
        (" ".join([*words[:i], "changed", *words[i + 1 :]]), 0) for i in range(16)
    ]
    contaminated += [(f"{a}\n{c}", 1), (line, 2)]
    injected = [*(text for text, _ in contaminated), a, instruction]
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_text('f', 9)} {text} {generate_text('g', 9)}"
            for text in injected
        ],
    )
    matches_df = find_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, *enumerate(items))
    )
    expected = [(doc_id, item_id) for doc_id, (_, item_id) in enumerate(contaminated)]
    assert_same_rows(matches_df.select("doc_id", "item_id"), expected)


@pytest.mark.parametrize(("radius", "blocks"), [(17, 6), (3, 4)])
def test_hamming_index_finds_all_fingerprints_within_radius(spark, radius, blocks):
    rng = random.Random(radius)
    config = ContaminationConfig(radius=radius, blocks=blocks)

    def flip_bits(bits):
        value = 0xF0E1D2C3B4A59687 ^ sum(1 << bit for bit in bits)
        return value - (value >> 63 << 64)

    patterns = [rng.sample(range(64), n % (radius + 4)) for n in range(2000)]
    patterns.append([64 * n // radius for n in range(radius)])
    schema = "passage long, length int, fingerprint long"
    probes_df = make_df(
        spark, schema, *((n, 9, flip_bits(bits)) for n, bits in enumerate(patterns))
    )
    index = build_hamming_index(make_df(spark, schema, (0, 9, flip_bits([]))), config)
    expected = [
        (n, len(bits)) for n, bits in enumerate(patterns) if len(bits) <= radius
    ]
    assert_same_rows(
        join_within_hamming_radius(probes_df, index, config).select(
            "passage", "distance"
        ),
        expected,
    )


def test_edge_case_rows_with_benchmark_too_large_to_broadcast(spark):
    last_words = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (None, DUPLICATE_TEXT),
        (1, last_words),
        (1, last_words),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    docs_df = make_edge_case_documents_df(spark, "similarity")
    config = ContaminationConfig(max_broadcast_rows=0)
    rows = flag_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, *items), config
    ).collect()
    expected = [
        (doc_id, bool(doc_id) and text in (DUPLICATE_TEXT, LONG_TEXT))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, row.contaminated) for row in rows], expected)
    assert all(row.similarity == row.n_items == row.contaminated for row in rows)
    assert_preserves_extra_columns(rows)


@pytest.mark.parametrize(
    ("texts", "items"), [([], [DUPLICATE_TEXT]), ([DUPLICATE_TEXT], [])]
)
def test_empty_tables(spark, texts, items):
    clean_df = drop_contaminated(
        make_documents_df(spark, texts), make_df(spark, ITEMS_SCHEMA, *enumerate(items))
    )
    assert_same_rows(clean_df, list(enumerate(texts)))
