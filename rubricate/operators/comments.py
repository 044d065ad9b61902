"""Flatten and group submission comment threads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.functions.rows import let
from rubricate.keys import ASSIGNMENT, TASK
from rubricate.operators.skew import lookup, disable_broadcast


def explode_comments(submissions: DataFrame) -> DataFrame:
    """Return one row per comment, with its submission, submission owner and thread position."""
    exploded = submissions.select(
        "id", *ASSIGNMENT, "user_id", F.posexplode("submission_comments")
    )
    return exploded.select(
        F.col("id").alias("submission_id"),
        F.col("pos").cast("long").alias("comment_pos"),
        *ASSIGNMENT,
        "user_id",
        "col.author_id",
        "col.author_name",
        F.col("col.comment").alias("comment_text"),
    )


def group_comments_by_author(submissions: DataFrame) -> DataFrame:
    """Collect ``comments`` per submission and non-null author, oldest first.

    Null and duplicate comment texts are preserved.
    """

    def with_position(comment: Column, pos: Column) -> Column:
        return F.struct(
            comment["author_id"].alias("author"), pos, comment["comment"].alias("text")
        )

    indexed = F.transform("submission_comments", with_position)
    # Each thread is stored in a single row, so grouping with array functions avoids a shuffle.
    sorted_comments = F.sort_array(
        F.filter(indexed, lambda comment: comment["author"].isNotNull())
    )
    id_cols = [F.col("id").alias("submission_id"), *ASSIGNMENT, "user_id"]
    return submissions.select(
        *id_cols, F.inline(let(sorted_comments, _group_consecutive_by_author))
    )


def group_comments_by_review(submissions: DataFrame) -> DataFrame:
    """The ``comment_lists`` as ``submission_comments``, keyed like their reviews."""
    return group_comments_by_author(submissions).withColumnsRenamed(
        {
            "submission_id": "asset_id",
            "author_id": "assessor_id",
            "comments": "submission_comments",
        }
    )


def with_submission_comments(reviews: DataFrame, submissions: DataFrame) -> DataFrame:
    """Add ``submission_comments``: what the assessor wrote on the reviewed work, or null."""
    return lookup(
        reviews,
        disable_broadcast(group_comments_by_review(submissions)),
        [*TASK, "user_id"],
    )


def _group_consecutive_by_author(thread: Column) -> Column:
    def mark_group_start(comment: Column, pos: Column) -> Column:
        return F.when(
            ~comment["author"].eqNullSafe(F.get(thread, pos - 1)["author"]), pos
        )

    def split_into_groups(starts: Column) -> Column:
        def build_group(start: Column, group_idx: Column) -> Column:
            length = F.coalesce(F.get(starts, group_idx + 1), F.size(thread)) - start
            texts = F.slice(thread, start + 1, length)["text"]
            return F.struct(
                thread[start]["author"].alias("author_id"), texts.alias("comments")
            )

        return F.transform(starts, build_group)

    return let(
        F.filter(F.transform(thread, mark_group_start), F.isnotnull), split_into_groups
    )
