import random

from ratewright.llm import similar_texts
from ratewright.llm.repeated_lines import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    notice = generate_text("notice", 50)
    line_pool = [replace_random_words(notice, seed, seed % 7) for seed in range(80)]
    line_pool += [
        "Home",
        "  HOME\r",
        "Hom",
        "",
        " ",
        "日本語",
        "日本語",
        "日本人",
        *[generate_text("footer", 9)] * 30,
    ]
    texts = {
        doc_id: "\n".join(
            [
                *rng.choices(line_pool, k=3),
                generate_text(doc_id, 20),
                *rng.choices(line_pool, k=2),
            ]
        )
        for doc_id in range(-10, 50)
    }
    rows = remove_repeated_lines(make_documents_df(spark, texts)).collect()
    assert {row.doc_id: row.text for row in rows} == brute_force.remove_duplicate_lines(
        texts
    )
    assert all(row.n_removed_lines == 5 - row.text.count("\n") for row in rows)


def test_sketches_are_deleted_before_lines_are_compared(spark, tmp_path, monkeypatch):
    tables_on_disk = set()
    original_stars = similar_texts._stars

    def stars_spy(members_df):
        tables_on_disk.update(
            table_dir.name.partition("-")[0] for table_dir in tmp_path.glob("*/*")
        )
        return original_stars(members_df)

    monkeypatch.setattr(similar_texts, "_stars", stars_spy)
    monkeypatch.setattr(similar_texts, "_BAND_KEYS_IN_ONE_PASS", 0)
    monkeypatch.setattr("ratewright.scratch.shared_root", lambda _: str(tmp_path))
    texts = {
        n: f"{replace_random_words(generate_text('notice', 50), n, n % 3)}\n{generate_text(n, 20)}"
        for n in range(12)
    }
    rows = remove_repeated_lines(make_documents_df(spark, texts)).collect()
    assert {row.doc_id: row.text for row in rows} == brute_force.remove_duplicate_lines(
        texts
    )
    assert tables_on_disk == {"copies", "members", "nodes", "texts"}


def test_edge_case_rows(spark):
    rows = remove_repeated_lines(
        make_edge_case_documents_df(spark, "n_removed_lines")
    ).collect()
    expected = [
        (2, "", 1) if row == EDGE_CASE_ROWS[2] else (*row, 0) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows([(*row[:2], row.n_removed_lines) for row in rows], expected)
    assert_preserves_extra_columns(rows)


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
