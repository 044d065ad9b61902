"""Tests for prediction, clustering and topic models: holdout quality and label leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rubricate.analytics.grades import grader_shares
from rubricate.models import styles, topics
from rubricate.models.comment_points import predict_implied_points
from rubricate.models.completion import predict_completion_probabilities
from rubricate.models.evaluation import is_held_out
from rubricate.models.grader_score import suggest_grades
from rubricate.operators.reviews import compute_score_shares
from rubricate.plans import feedback, raters
from rubricate.sources.tables import Tables
from rubricate.storage.scratch import materialize
from tests.builders import make_assessment, page, make_course_tables, values
from tests.comparison import assert_same_rows


def test_suggested_grades_beat_both_baselines_without_label_leakage(
    spark, medium_dir, tmp_path
):
    tables = Tables.read(spark, medium_dir)
    ratings_df = materialize(compute_score_shares(tables))
    labels_df = grader_shares(tables.submissions, tables.assignments)
    predictions_df = suggest_grades(ratings_df, tables.submissions, labels_df).record(
        f"{tmp_path}/metrics"
    )
    [metrics] = spark.read.json(f"{tmp_path}/metrics").collect()
    assert metrics.held_out_rows >= 200
    assert metrics.model_rmse < 0.9 * min(
        metrics.peer_share_rmse, metrics.mean_label_rmse
    )

    train_only = suggest_grades(
        ratings_df, tables.submissions, labels_df.where(~is_held_out("asset_id"))
    )
    assert_same_rows(
        *(
            df.drop("grader_share").toArrow()
            for df in (predictions_df, train_only.predictions)
        )
    )


def test_completion_model_meets_holdout_auc_threshold(spark, medium_dir):
    tables = Tables.read(spark, medium_dir)
    result = predict_completion_probabilities(tables.peer_reviews, tables.assignments)
    holdout_pdf = result.predictions.where("held_out").toPandas()
    positives, negatives = (
        holdout_pdf.probability[holdout_pdf.completed == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
    assert auc > 0.65
    assert result.metrics.first().auc == pytest.approx(auc, abs=1e-3)


def test_held_out_state_does_not_leak_into_its_own_prediction(spark, small_dir):
    tables = Tables.read(spark, small_dir)
    before_df = predict_completion_probabilities(
        tables.peer_reviews, tables.assignments
    ).predictions
    last_per_assessor_df = (
        before_df.where("held_out")
        .groupBy("assessor_id")
        .agg(F.max("seq").alias("seq"))
    )
    is_selected = F.col("seq").isin(
        [seq for (seq,) in values(last_per_assessor_df, "seq")]
    )
    state = F.col("workflow_state")
    flipped_state = (
        F.when(~is_selected, state)
        .when(state == "completed", "assigned")
        .otherwise("completed")
    )
    reviews_df = tables.peer_reviews.withColumn("workflow_state", flipped_state)
    after_df = predict_completion_probabilities(
        reviews_df, tables.assignments
    ).predictions
    assert_same_rows(
        *(
            df.where(is_selected).drop("completed").toArrow()
            for df in (before_df, after_df)
        )
    )


def test_comments_predict_held_out_points(spark, medium_dir):
    tables = Tables.read(spark, medium_dir)
    metrics = predict_implied_points(
        tables.assessment_pages, tables.rubrics
    ).metrics.first()
    assert metrics.held_out_rows >= 500
    assert metrics.model_rmse < 0.87 * metrics.mean_label_rmse


def test_held_out_points_that_contradict_their_comment_are_flagged(spark, make_dir):
    def build_assessment(assessee_id: int) -> dict:
        points = 0.0 if assessee_id % 5 == 0 else 4.0
        return make_assessment(
            1, assessee_id, 0.0, ("a", points, "Superb!"), ("b", 0.0, "far too thin")
        )

    input_dir = make_dir(
        **make_course_tables(assessment_pages=[page(*map(build_assessment, range(20)))])
    )
    result_pdf = feedback.predict_points_from_comment(spark, input_dir).toPandas()
    assert list(result_pdf.contradicts) == list(
        result_pdf.held_out & (result_pdf.item_pos == 0)
    )
    assert result_pdf.predicted_share[result_pdf.item_pos == 0].min() > 0.95


def test_style_clusters_are_compact_and_converged(spark, medium_dir):
    reviewers_pdf = raters.reviewer_style_clusters(spark, medium_dir).toPandas()
    features = reviewers_pdf[styles.FEATURES].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(reviewers_pdf.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [features[reviewers_pdf.cluster_id == k].mean(axis=0) for k in range(4)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == reviewers_pdf.cluster_id).mean() >= 0.97
    assert (
        sq_distances[reviewers_pdf.index, reviewers_pdf.cluster_id].sum()
        <= 0.6 * (features**2).sum()
    )


def collect_themes(spark, comments: list[tuple]) -> list:
    schema = "course_id LONG, assignment_id LONG, criterion_id STRING, share DOUBLE, text STRING"
    return topics.extract_topics(spark.createDataFrame(comments, schema)).collect()


def test_every_course_keeps_its_topic_with_large_vocabulary(spark):
    # Synthetic comments: each course has two unique nouns, and the last course uses them least.
    def make_nouns(course_id: int) -> list[str]:
        suffix = str(course_id).translate(str.maketrans("0123456789", "abcdefghij"))
        return [f"x{suffix}", f"y{suffix}"]

    comments = [
        (course_id, 1, "a", 0.5, " and ".join(make_nouns(course_id)) + "!" * i)
        for course_id in range(2001)
        for i in range(3 if course_id == 2000 else 5)
    ]
    actual = [
        (row.course_id, sorted(row.top_terms))
        for row in collect_themes(spark, comments)
    ]
    assert sorted(actual) == [
        (course_id, make_nouns(course_id)) for course_id in range(2001)
    ]


def test_topic_propagates_along_long_chain_of_shared_terms(spark):
    # Synthetic comments: each assignment shares a noun with the next, which uses it slightly less.
    nouns = [f"noun{letter}" for letter in "abcdefgh"]
    comments = [
        (1, assignment_id, "a", 0.5, nouns[assignment_id + offset] + "!" * i)
        for assignment_id in range(7)
        for offset in range(2)
        for i in range(40 - 2 * assignment_id - offset)
    ]
    topic_rows = collect_themes(spark, comments)
    assert [sorted(row.top_terms) for row in topic_rows] == [nouns] * 7
    assert len({row.topic_id for row in topic_rows}) == 1


def test_empty_input_yields_no_topics(spark):
    assert collect_themes(spark, []) == []


def test_single_small_course_yields_a_topic(spark):
    comments = [
        (1, 1, "a", 0.5, text) for text in ("Weak thesis", "Thesis unclear", "Nice")
    ]
    [topic] = collect_themes(spark, comments)
    assert (topic.top_terms, topic.mentions) == (["thesis"], 2)


def test_recovers_known_topics_and_their_mean_score_shares(spark):
    # Synthetic comments: each criterion has its own nouns, and all share the same adjectives.
    nouns_by_criterion = {
        "a": ["thesis", "claim", "argument"],
        "b": ["chart", "legend", "axis"],
    }
    choice = random.Random(0).choice
    comments = [
        (
            1,
            assignment_id,
            criterion_id,
            share,
            f"The {choice(nouns)} is {choice(['ok', 'odd'])}",
        )
        for assignment_id in range(8)
        for (criterion_id, nouns), share in zip(
            nouns_by_criterion.items(), (0.25, 0.75)
        )
        for _ in range(20)
    ] + [(1, assignment_id, None, None, "Is ok") for assignment_id in range(8)] * 30
    topic_rows = collect_themes(spark, comments)
    assert len(topic_rows) == 16
    assert {
        (frozenset(row.top_terms), row.weight, row.mean_share) for row in topic_rows
    } == {
        (frozenset(nouns_by_criterion["a"]), 0.5, 0.25),
        (frozenset(nouns_by_criterion["b"]), 0.5, 0.75),
    }
