"""The low-quality texts are deliberately corrupted for these tests."""

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm.examples import sample_labelled_examples
from shelfline.llm.quality import (
    QualityModel,
    fit_quality,
    score_quality,
    hash_features,
)
from shelfline.session import literal_frame
from shelfline.sources.scratch import Scratch
from tests.llm.support import (
    assert_columns_unchanged,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"


def make_graded_text(seed: int, grade: int) -> str:
    """Generate text of a given grade, from 3 (clean) to 0 (every word uppercased, with "!!")."""
    words = generate_text(seed, 90).split()
    return " ".join(
        word if n % 3 < grade else f"{word.upper()}!!" for n, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_graded_text(n, n % 4)) for n in range(240)] + [
        (300, None),
        (None, "text"),
    ]
    ratings = [(n, n % 4) for n in range(240)] + [
        (300, 0),
        (None, 1),
        (1, None),
        (2, 9),
        (0, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "grade", "id", "buckets")
    return fit_quality(docs, literal_frame(spark, ratings, RATINGS_SCHEMA), grades=4)


def test_gradient_matches_finite_differences():
    texts = pa.array(["a b a b", "C!! d", "", "e 12 é"])
    grades = pa.array([2, 0, 1, 3])

    def evaluate(params: np.ndarray) -> np.ndarray:
        model = QualityModel(params[:8], params[8:])
        return model.loss_and_gradient(grades, *hash_features(texts, 8))

    params = np.append(np.random.default_rng(1).normal(size=8), [-1, 0.2, 2])
    steps = 1e-6 * np.eye(len(params))
    numerical_gradient = [
        (evaluate(params + step)[0] - evaluate(params - step)[0]) / 2e-6
        for step in steps
    ]
    assert evaluate(params)[1:] == pytest.approx(numerical_gradient, abs=1e-6)


def test_predicts_grade_and_tail_probability_for_unseen_texts(spark, model):
    docs = documents(
        spark, [(n, make_graded_text(n, n % 4)) for n in range(1000, 1080)]
    )
    scored = score_quality(docs, model, min_grade=2).collect()
    assert (np.diff(model.thresholds) > 0).all()
    assert all(round(row.expected_grade) == row.doc_id % 4 for row in scored)
    assert all((row.tail_probability > 0.5) == (row.doc_id % 4 >= 2) for row in scored)


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    mostly_corrupted_text = (
        f"{make_graded_text(1, 3)} " * 20 + f"{make_graded_text(2, 0)} " * 3000
    )
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (4, mostly_corrupted_text),
        *[(5, make_graded_text(5, 3))] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "expected_grade", "_computed"
    )
    scored = score_quality(docs, model, min_grade=1)
    assert scored.count() == len(rows)
    scored = collect_by_id(scored)
    empty_text_scores = {
        (scored[n].expected_grade, scored[n].tail_probability) for n in (1, 2, None)
    }
    assert empty_text_scores == {(0, 0)}
    assert scored[4].expected_grade < 1 < 2.5 < scored[5].expected_grade
    assert_columns_unchanged(scored.values(), "_computed")


def test_sample_is_bounded_and_independent_of_row_order(spark):
    rows = [(n % 50, f"text {n}") for n in range(500)]
    ratings = literal_frame(
        spark, [(n, grade) for n in range(900) for grade in (0, 2)], RATINGS_SCHEMA
    )

    def collect_sample(input_rows: list) -> list:
        docs = documents(spark, input_rows)
        sample_df = sample_labelled_examples(
            docs, ratings, "grade", 3, 20, Scratch(spark), "doc_id", "text"
        )
        return sorted(sample_df.collect())

    sampled_rows = collect_sample(rows)
    assert sampled_rows == collect_sample(rows[::-1])
    assert [row.label for row in sampled_rows] == [1] * 20
