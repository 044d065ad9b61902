import numpy as np
import pytest
from pyspark.sql import functions as F

from rubricate.llm.optimize import minimize
from rubricate.llm.quality_model import feature_matrix, fit
from tests.llm.corpora import (
    make_edge_case_rows,
    make_edge_case_df,
    generate_text,
    table,
)

GRADES = [1, 2, 5]


def generate_graded_text(doc_id: int) -> str:
    """Generate synthetic text in which lower grades contain more spam tokens."""
    words = generate_text(doc_id, 120).split()
    for i in range(0, len(words), [4, 20, 1000][doc_id % 3])[1:]:
        words[i] = f"bargain{i % 7} $$$"
    return " ".join(words)


def ratings(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, grade INT")


def predictions(docs, model, min_grade):
    scored_df = docs.select("doc_id", model.predict(F.col("text"), min_grade)).orderBy(
        "doc_id"
    )
    return [prediction for _, prediction in scored_df.collect()]


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 10_000.0])
    solution = minimize(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3)
    )
    assert solution == pytest.approx([2, 2, 2], abs=1e-4)


def test_minimize_raises_when_not_converged():
    with pytest.raises(ArithmeticError):
        minimize(lambda x: (x.sum(), np.ones(2)), np.zeros(2), max_steps=20)


def test_fit_matches_dense_reference_implementation(spark):
    texts = [" ".join(generate_graded_text(n).split()[:5]) for n in range(12)]
    labels = np.array([n % 3 for n in range(12)])
    row_idx, col_idx, values = feature_matrix(texts)
    active_features, col_idx = np.unique(col_idx, return_inverse=True)
    dense = np.zeros((len(texts), len(active_features)))
    dense[row_idx, col_idx] = values
    counts = np.array([(dense[labels == label] > 0).sum(axis=0) for label in range(3)])
    feature_scales = (counts.max(axis=0) - counts.mean(axis=0)) / np.sqrt(
        counts.sum(axis=0) * 2 / 9 + 1
    )
    feature_scales *= feature_scales / feature_scales.max()

    def tail_probabilities(params):
        thresholds = np.array(
            [-np.inf, params[0], params[0] + np.exp(params[1]), np.inf]
        )
        return 1 / (
            1 + np.exp(thresholds - (dense @ (params[2:] * feature_scales))[:, None])
        )

    def loss(params):
        likelihoods = -np.diff(tail_probabilities(params))[
            np.arange(len(texts)), labels
        ]
        return 0.1 * params[2:] @ params[2:] - np.log(likelihoods).sum()

    def loss_and_gradient(params):
        deltas = 1e-6 * np.eye(len(params))
        return loss(params), np.array(
            [(loss(params + d) - loss(params - d)) / 2e-6 for d in deltas]
        )

    expected = tail_probabilities(
        minimize(loss_and_gradient, np.zeros(2 + len(active_features)))
    )
    docs = table(spark, list(enumerate(texts)))
    model = fit(docs, ratings(spark, list(enumerate(labels.tolist()))), tolerance=1e-9)
    predicted_grades, top_grade_probs = np.array(predictions(docs, model, 2)).T
    assert top_grade_probs == pytest.approx(expected[:, 2], abs=1e-3)
    assert predicted_grades == pytest.approx(expected[:, 1:].sum(axis=1), abs=1e-3)


def test_rating_applies_to_last_text_for_duplicate_doc_id(spark):
    rows = [(1, "apple"), (1, "zebra"), (2, "stone")]
    ratings_df = ratings(spark, [(1, 1), (2, 0)])
    models = [
        fit(table(spark, train_rows), ratings_df) for train_rows in (rows, rows[1:])
    ]
    assert (models[0].weights == models[1].weights).all()


def test_predicts_grades_for_held_out_documents(spark):
    docs = table(spark, [(n, generate_graded_text(n)) for n in range(360)])
    model = fit(
        docs, ratings(spark, [(n, GRADES[n % 3]) for n in range(300)]), max_rows=200
    )
    assert model.thresholds[0] < model.thresholds[1]
    held_out = docs.where("doc_id >= 300")
    predicted_grades, top_grade_probs = np.array(predictions(held_out, model, 5)).T
    assert np.abs(predicted_grades - GRADES * 20).mean() < 0.2
    assert (top_grade_probs >= 0.5).tolist() == [False, False, True] * 20
    tail_probs = [
        np.array(predictions(held_out, model, grade))[:, 1] for grade in (1, 2, 6)
    ]
    assert (
        (tail_probs[0] == 1).all()
        and (tail_probs[1] >= top_grade_probs).all()
        and (tail_probs[2] == 0).all()
    )


def test_learns_from_many_rare_features(spark):
    # Synthetic features: 1,200 short words, each appearing in three documents of the same grade.
    docs = table(spark, [(n, f"the {'qz'[n % 2]}{n // 6}") for n in range(3600)])
    model = fit(docs, ratings(spark, [(n, n % 2) for n in range(3600)]))
    predicted_labels = [
        prediction.tail_probability >= 0.5 for prediction in predictions(docs, model, 1)
    ]
    assert predicted_labels == [False, True] * 1800


def test_handles_edge_case_rows_and_ratings(spark):
    docs = make_edge_case_df(spark)
    rating_rows = [
        (0, 1),
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (10, 0),
        (14, 1),
        (16, 1),
        (99, 0),
    ]
    actual = predictions(docs, fit(docs, ratings(spark, rating_rows)), 1)
    assert len(actual) == len(make_edge_case_rows())
    assert all(0 <= prediction.tail_probability <= 1 for prediction in actual)
    assert sum(tuple(prediction) == (0.0, 0.0) for prediction in actual) == 4


@pytest.mark.parametrize(("rated", "expected"), [([], None), ([(1, 4)], (4.0, 1.0))])
def test_handles_fewer_than_two_distinct_grades(spark, rated, expected):
    docs = table(spark, [(1, generate_text(1, 30))])
    assert predictions(docs, fit(docs, ratings(spark, rated)), 3) == [expected]
