"""Jobs that load raw responses into typed Parquet tables and quarantine invalid fetches."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.execution import concurrently
from rubricate.functions.numbers import nan_to_null
from rubricate.keys import ASSIGNMENT, RUBRIC
from rubricate.operators.assessments import assessment_counts, explode_assessments
from rubricate.operators.assignments import (
    build_assignment_catalog,
    explode_criteria,
    select_rubric_attributes,
)
from rubricate.operators.ordered import number_rows
from rubricate.operators.skew import lookup
from rubricate.sources.responses import (
    get_current_responses,
    parse_tables,
    filter_invalid_fetches,
)
from rubricate.sources.schemas import PERSON_ATTRIBUTES
from rubricate.sources.tables import Tables
from rubricate.storage.course_ranges import write_by_course
from rubricate.storage.scratch import ScratchDirectory


class PageIngestor:
    """Loads ``fetches`` (api_pages rows) into new tables under ``folder``, organized by course.

    Each public method writes its table, quarantines its endpoints' invalid fetches in
    ``quarantine/<table>``, and returns the table read back from storage. Existing tables are never
    overwritten. Listings get a 1-based ``row_no`` in the order the platform returned the records.
    """

    def __init__(self, fetches: DataFrame, folder: str):
        self.spark = fetches.sparkSession
        self.fetches = fetches
        self.folder = folder

    def peer_reviews(self) -> DataFrame:
        """Ingest the review tasks for every assignment."""
        reviews_df = parse_tables(
            self._screen("peer_reviews", "peer_reviews")
        ).peer_reviews
        return self._store_listings("peer_reviews", reviews_df, ASSIGNMENT)

    def roster(self) -> DataFrame:
        """Ingest the students of every course, leaving their attributes unchanged."""
        users_df = parse_tables(self._screen("roster", "users")).course_users
        roster_df = users_df.select(
            "seq", "course_id", F.col("id").alias("user_id"), *PERSON_ATTRIBUTES
        )
        return self._store_listings("roster", roster_df, ["course_id"])

    def submissions(self) -> DataFrame:
        """Ingest the submissions for every assignment, with comment authors and texts as arrays."""
        parsed_df = parse_tables(self._screen("submissions", "submissions")).submissions
        submissions_df = parsed_df.select(
            "seq",
            *ASSIGNMENT,
            F.col("id").alias("submission_id"),
            "user_id",
            F.col("submitter.name").alias("user_name"),
            nan_to_null("score").alias("score"),
            "workflow_state",
            F.coalesce("submission_comments.author_id", F.array()).alias(
                "comment_authors"
            ),
            F.coalesce("submission_comments.comment", F.array()).alias("comment_texts"),
        )
        return self._store_listings("submissions", submissions_df, ASSIGNMENT)

    def assignments(self) -> DataFrame:
        """Ingest the assignment catalog: names, rubric reference and rubric summary statistics."""
        with self._parsed("assignments", "course", "assignment", "rubric") as tables:
            rubrics_df = select_rubric_attributes(tables.rubrics).withColumn(
                "found", F.lit(1)
            )
            rubrics_df = rubrics_df.join(
                assessment_counts(tables.assessment_pages), RUBRIC, "left"
            )
            assignments_df = build_assignment_catalog(
                tables.assignments, tables.courses
            )
            catalog_df = lookup(assignments_df, rubrics_df, RUBRIC).select(
                *assignments_df.columns,
                F.isnotnull("found").alias("has_rubric"),
                "points_possible",
                F.array_size("criteria").cast("long").alias("criteria_count"),
                "assessment_count",
            )
            return self._store("assignments", catalog_df)

    def rubrics(self) -> DataFrame:
        """Write ``criteria``, ``assessments`` and ``items``, and return each assessment's items.

        An item is ``invalid`` if its points are missing or not a number. An assessment with no
        items is returned as a single row with item_pos -1.
        """
        assessment_keys = ["fetch_id", "assessment_pos"]
        assessment_columns = ["assessor_id", "artifact_id", "score"]
        item_columns = ["points", "comments", "invalid"]
        with self._parsed("rubrics", "rubric") as tables:
            parsed_df = explode_assessments(tables.assessment_pages, items=True)
            parsed_df = parsed_df.withColumnRenamed("page_id", "fetch_id")
            exploded_df = parsed_df.select(
                *RUBRIC, *assessment_keys, F.posexplode("items")
            ).select(
                *RUBRIC,
                *assessment_keys,
                F.col("pos").cast("long").alias("item_pos"),
                "col.criterion_id",
                nan_to_null("col.points").alias("points"),
                "col.comments",
                F.isnull("col.points").alias("invalid"),
            )
            writes = [
                partial(self._store, "criteria", explode_criteria(tables.rubrics)),
                partial(
                    self._store,
                    "assessments",
                    parsed_df.select(*RUBRIC, *assessment_keys, *assessment_columns),
                ),
                partial(self._store, "items", exploded_df),
            ]
            _, assessments_df, items_df = concurrently(self.spark, writes)
        return (
            assessments_df.join(items_df.drop(*RUBRIC), assessment_keys, "left")
            .select(
                *RUBRIC,
                "assessment_pos",
                "item_pos",
                *assessment_columns,
                "criterion_id",
                *item_columns,
            )
            .fillna({"item_pos": -1, "invalid": False})
        )

    def _screen(self, table_name: str, *endpoints: str) -> DataFrame:
        """Quarantine the endpoints' invalid fetches and return their latest valid responses."""
        fetches_df = self.fetches.where(F.col("endpoint").isin(*endpoints))
        filter_invalid_fetches(fetches_df).write.parquet(
            f"{self.folder}/quarantine/{table_name}"
        )
        return get_current_responses(fetches_df)

    @contextmanager
    def _parsed(self, table_name: str, *endpoints: str) -> Iterator[Tables]:
        """Validate and materialize the responses once, and yield parsed tables for repeated reads."""
        with ScratchDirectory(self.spark) as scratch:
            yield parse_tables(scratch.keep(self._screen(table_name, *endpoints)))

    def _store_listings(
        self, table_name: str, df: DataFrame, listing_keys: list[str]
    ) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in ("seq", *listing_keys)
        ]
        with ScratchDirectory(self.spark) as scratch:
            numbered_df = number_rows(scratch.keep(df), listing_keys, ["seq"], "row_no")
            return self._store(
                table_name, numbered_df.select(*listing_keys, "row_no", *value_columns)
            )

    def _store(self, table_name: str, df: DataFrame) -> DataFrame:
        return write_by_course(df, f"{self.folder}/{table_name}")
