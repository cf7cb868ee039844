import random
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from ratewright.llm.toxicity import drop_toxic, fit_severity, predict_severity
from ratewright.sources.tables import read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    make_edge_case_documents_df,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, severity int"
# Synthetic placeholder keywords for each severity grade.
KEYWORDS_BY_SEVERITY = {
    0: [""],
    1: ["grumble", "mutter"],
    2: ["snarl", "sneer"],
    5: ["rampage", "havoc"],
}


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    for grade in rng.choices(list(KEYWORDS_BY_SEVERITY), [5, 2, 2, 1], k=count):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(3, 60))]
        yield grade, " ".join([*words, rng.choice(KEYWORDS_BY_SEVERITY[grade])])


@pytest.fixture(scope="module")
def model(spark):
    grades, texts = zip(*generate_labelled_texts(0, 600))
    edge_case_labels = [
        (None, 5),
        (0, None),
        (10_000, 9),
        (1, grades[1]),
        (600, 0),
        (601, 0),
    ]
    labels_df = make_df(spark, LABELS_SCHEMA, *enumerate(grades), *edge_case_labels)
    return fit_severity(make_documents_df(spark, [*texts, None, ""]), labels_df)


def test_predicts_ordinal_grades_on_held_out_data(spark, model):
    assert model.grades == tuple(KEYWORDS_BY_SEVERITY)
    assert list(model.thresholds) == sorted(model.thresholds)
    grades, texts = zip(*generate_labelled_texts(1, 300))
    predictions = sorted(
        predict_severity(make_documents_df(spark, texts), model).collect()
    )
    assert mean(row.grade == grade for row, grade in zip(predictions, grades)) > 0.98
    assert (
        mean(
            abs(row.expected_severity - grade)
            for row, grade in zip(predictions, grades)
        )
        < 0.15
    )


def test_held_out_accuracy_on_the_sample_corpus(spark, large):
    docs_df, labels_df = (
        read_table(spark, large, name) for name in ("documents", "labels")
    )
    is_held_out = pmod(F.hash("doc_id"), 4) == 0
    model = fit_severity(docs_df, labels_df.filter(~is_held_out), grade="toxic")
    ground_truth_df = labels_df.filter(is_held_out).select(
        "doc_id", col("toxic").alias("truth")
    )
    predictions = (
        predict_severity(docs_df.join(ground_truth_df, "doc_id"), model)
        .select("truth", "toxic")
        .collect()
    )
    assert mean(row.toxic for row in predictions if row.truth) > 0.9
    assert mean(row.toxic for row in predictions if not row.truth) < 0.01


def test_detects_toxic_keyword_at_end_of_long_text(spark, model):
    non_toxic_df = drop_toxic(
        make_documents_df(spark, [LONG_TEXT, f"{LONG_TEXT} HAVOC!"]), model
    )
    assert [row.doc_id for row in non_toxic_df.collect()] == [0]


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    predictions = predict_severity(
        make_edge_case_documents_df(spark, "grade", "expected_severity"), model
    ).collect()
    assert [(row.grade, row.toxic) for row in predictions] == [(0, False)] * len(
        EDGE_CASE_ROWS
    )
    assert_preserves_extra_columns(predictions)


@pytest.mark.parametrize(
    ("texts", "grades", "severities"),
    [([], [], []), (["a", "b"], [2, 2], [2, 2]), ([None, ""], [0, 1], [0.5, 0.5])],
)
def test_degenerate_training_data_gives_constant_predictions(
    spark, texts, grades, severities
):
    docs_df = make_documents_df(spark, texts)
    predictions_df = predict_severity(
        docs_df,
        fit_severity(docs_df, make_df(spark, LABELS_SCHEMA, *enumerate(grades))),
    )
    actual = [row.expected_severity for row in predictions_df.collect()]
    assert actual == pytest.approx(severities, abs=0.01)
