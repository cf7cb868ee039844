import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    generate_text,
)
from tests.support import assert_same_rows

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    | dict.fromkeys(["lang", "source", *COLLIDING_COLUMNS], pa.string()),
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_tables(output_dir, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_applies_every_stage_with_edge_case_rows(spark, tmp_path, standard):
    footer = generate_text("footer", 12)
    item = generate_text("item", 30)
    article = generate_text("article", 120)
    clean_docs = {n: generate_text(n, 40) for n in range(10, 40)}
    # "Snarl" is a synthetic placeholder for an insult.
    toxic_docs = {n: f"{generate_text(n, 40)} Snarl!" for n in range(40, 52)}
    other_docs = {
        60: f"{generate_text(60, 40)}\n{footer}",
        61: f"{generate_text(61, 40)}\n{footer}",
        62: article,
        63: article.replace(". ", ".\n"),
        64: f"{generate_text(64, 90)} {item}",
        65: toxic_docs[51].removesuffix(" Snarl!"),
    }
    input_rows = [*(clean_docs | toxic_docs | other_docs).items(), *EDGE_CASE_ROWS]
    data_dir = write_tables(
        tmp_path,
        documents=[
            (n, text, len(text or "") or None, None, None, *COLLIDING_COLUMNS)
            for n, text in input_rows
        ],
        labels=[(n, int(n in toxic_docs)) for n in range(10, 50)],
        benchmark=[(0, item)],
    )
    output_rows = corpus_pipeline.run(spark, data_dir).collect()

    retained_docs = (
        clean_docs
        | {n: other_docs[n] for n in (60, 62, 65)}
        | {61: generate_text(61, 40)}
    )
    expected = [*retained_docs.items(), EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:]]
    assert_same_rows(
        [
            (row.doc_id, standard.decode(row.token_ids), row.n_chars or 0)
            for row in output_rows
        ],
        [(doc_id, text or "", len(text or "")) for doc_id, text in expected],
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in output_rows
    )
    assert_preserves_extra_columns(output_rows)


@pytest.mark.usefixtures("vocabularies")
def test_drops_contaminated_document_when_item_contains_duplicate_line(spark, tmp_path):
    duplicate_line = generate_text("repeated line", 4)
    item = f"{generate_text('question', 14)}\n{duplicate_line}\n{generate_text('answer', 14)}"
    texts = [
        f"{generate_text(0, 40)}\n{duplicate_line}",
        f"{generate_text(1, 40)} {item} {generate_text(2, 40)}",
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[(n, text, len(text)) for n, text in enumerate(texts)],
        benchmark=[(0, item)],
    )
    assert [row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()] == [0]


@pytest.mark.usefixtures("vocabularies")
def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
