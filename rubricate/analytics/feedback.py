"""Written feedback analytics: word counts, per-student feedback and boilerplate detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.numbers import SLACK
from rubricate.functions.rows import collect_in_order
from rubricate.functions.text import has_content, normalize, word_count
from rubricate.keys import ASSESSMENT_ORDER, ASSIGNMENT, MATCH, MATCH_ORDER, TASK
from rubricate.operators.assessments import explode_assessments, matchable_assessments
from rubricate.operators.comments import explode_comments
from rubricate.operators.ordered import number_rows
from rubricate.operators.reviews import with_assessments, with_rubric
from rubricate.operators.skew import last_per_key, lookup
from rubricate.reports.detail import detail_rows
from rubricate.reports.overview import RECIPIENT_KEYS
from rubricate.sources.tables import Tables
from rubricate.storage.scratch import materialize


def effort(tables: Tables) -> DataFrame:
    """Count words in each reviewer's latest assessments and submission comments, per assignment.

    Words are counted at scan time to avoid shuffling text.
    """
    assessments = matchable_assessments(tables.assessment_pages, items=True).select(
        *MATCH, *ASSESSMENT_ORDER, word_count("items.comments").alias("rubric_words")
    )
    comment_word_counts = (
        explode_comments(tables.submissions)
        .groupBy(
            F.col("submission_id").alias("asset_id"),
            F.col("author_id").alias("assessor_id"),
        )
        .agg(F.sum(word_count("comment_text")).alias("comment_words"))
    )
    tasks = (
        tables.peer_reviews.where(F.isnotnull("assessor_id")).select(*TASK).distinct()
    )
    tasks = with_rubric(tasks, tables)
    tasks = with_assessments(tasks, last_per_key(assessments, MATCH, ASSESSMENT_ORDER))
    has_feedback = F.col("rubric_words") + F.col("comment_words") > 0
    return (
        lookup(tasks, comment_word_counts, ["assessor_id", "asset_id"])
        .fillna(0, ["rubric_words", "comment_words"])
        .groupBy(*ASSIGNMENT, "assessor_id")
        .agg(
            F.count("*").alias("tasks"),
            F.count_if(has_feedback).alias("tasks_with_feedback"),
            F.sum("rubric_words").alias("rubric_words"),
            F.sum("comment_words").alias("comment_words"),
        )
    )


def review_texts(tables: Tables) -> DataFrame:
    """Return detail rows with ``texts``: non-blank criterion comments, then submission comments."""
    comment_arrays = F.array_compact(
        F.array("criterion_comments", "submission_comments")
    )
    return detail_rows(tables, comments=True).withColumn(
        "texts", F.filter(F.flatten(comment_arrays), has_content)
    )


def sheets(tables: Tables) -> DataFrame:
    """Build a feedback sheet of all comments received, per student and assignment.

    Each line has the form ``Review 2: <text>``; reviewer names are omitted.
    """
    received = review_texts(tables).where(F.isnotnull("user_id"))
    received = materialize(received.select(*RECIPIENT_KEYS, *MATCH_ORDER, "texts"))
    lines = F.transform(
        "texts", lambda text: F.format_string("Review %d: %s", "number", text)
    )
    return (
        number_rows(received, RECIPIENT_KEYS, MATCH_ORDER, "number")
        .where(F.size("texts") > 0)
        .withColumn("lines", lines)
        .groupBy(*RECIPIENT_KEYS)
        .agg(
            F.sum(F.size("lines")).alias("entries"),
            F.array_join(F.flatten(collect_in_order("lines", "number")), "\n").alias(
                "sheet"
            ),
        )
    )


def pasted(
    pages: DataFrame,
    submissions: DataFrame,
    min_length: int = 20,
    min_submissions: int = 3,
) -> DataFrame:
    """Find rubric or thread comments that an author reused across submissions in a course."""
    rubric_comments = explode_assessments(pages, items=True).select(
        "course_id",
        F.col("assessor_id").alias("author_id"),
        F.col("artifact_id").alias("submission_id"),
        F.explode("items.comments").alias("comment_text"),
    )
    thread_comments = explode_comments(submissions).where(
        F.col("author_id") != F.col("user_id")
    )
    return (
        rubric_comments.unionByName(thread_comments.select(*rubric_comments.columns))
        .dropna()
        .withColumn("comment_text", normalize("comment_text"))
        .where(F.length("comment_text") >= min_length)
        .groupBy("course_id", "author_id", "comment_text")
        .agg(
            F.count_distinct("submission_id").alias("submissions"),
            F.count("*").alias("uses"),
        )
        .where(F.col("submissions") >= min_submissions)
    )


def stock_phrases(pages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find normalized texts that each account for at least ``min_share`` of all rubric comments.

    A frequent-items sketch of 2 / ``min_share`` hashes finds candidates with no false negatives. A
    second scan counts only those candidates, so the long tail of rare comments is never shuffled.
    """
    texts = (
        explode_assessments(pages, items=True)
        .select(F.explode("items.comments").alias("text"))
        .where(has_content(F.col("text")))
        .select(normalize("text").alias("comment_text"))
    )
    text_hash = F.xxhash64("comment_text")
    [candidate_hashes] = (
        texts.select(text_hash.alias("digest"))
        .freqItems(["digest"], min_share / 2)
        .first()
    )
    candidate_text = F.when(text_hash.isin(candidate_hashes), F.col("comment_text"))
    # Grouping yields one row per candidate plus one for all other texts, which bounds collect_list.
    return (
        texts.groupBy(candidate_text.alias("comment_text"))
        .agg(F.count("*").alias("uses"))
        .agg(
            F.collect_list(F.struct("comment_text", "uses")).alias("counts"),
            F.sum("uses").alias("total_comments"),
        )
        .select(F.inline("counts"), "total_comments")
        .where(F.isnotnull("comment_text"))
        .where(F.col("uses") >= min_share * F.col("total_comments") - SLACK)
    )
