"""A report directory that is updated incrementally from the change feed.

Unlike dated runs, which create a new directory each time, paths are stable so links stay valid::

    reports/course_id=<id>/assignment_id=<id>/   current detail and overview reports
    status/                                      validation faults and feed state per assignment
    superseded/<refresh>/                        reports archived by a refresh, for a retention job

A refresh writes new reports to a staging directory, swaps them in per assignment, and commits the
status last, so an interrupted refresh is safe to retry. Reports are never deleted.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.keys import ASSIGNMENT
from rubricate.operators.events import get_current_tasks, find_stale_exports
from rubricate.operators.ordered import number_rows
from rubricate.operators.skew import lookup
from rubricate.reports.run import (
    REPORTS_FOLDER,
    RunOptions,
    file_reports,
    move_assignments,
)
from rubricate.reports.validation import precondition_faults
from rubricate.reports.wide import scored_layouts
from rubricate.sources.tables import Tables
from rubricate.storage.csv_files import read_reports
from rubricate.storage.folders import Folder
from rubricate.storage.scratch import ScratchDirectory, materialize
from rubricate.storage.stored_tables import KeyedTable

_FEED_COLUMNS = ["exported_at", "new_events", "last_change"]


class IncrementalReports:
    """Maintains default reports for valid assignments under ``folder``. Single writer only."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.reports_folder = f"{folder}/{REPORTS_FOLDER}"
        self.status = KeyedTable(
            spark,
            f"{folder}/status",
            "course_id BIGINT, assignment_id BIGINT, faults ARRAY<STRING>, "
            "feed STRUCT<exported_at: TIMESTAMP, new_events: BIGINT, last_change: TIMESTAMP>",
            ASSIGNMENT,
        )

    def initialize(self, tables: Tables, scored: DataFrame | None = None) -> None:
        """Write the initial reports from the export snapshot. No-op if already initialized."""
        if self.status.commits():
            return
        keys_df = tables.assignments.select(
            "course_id", F.col("id").alias("assignment_id")
        ).dropna()
        with ScratchDirectory(self.spark) as scratch:
            status_df = scratch.keep(
                _with_faults(keys_df.distinct(), precondition_faults(tables))
            )
            refresh_id = self._write(tables, status_df, scored)
            reports_dir = Folder(self.spark, self.reports_folder)
            if reports_dir.exists():
                reports_dir.rename(f"{self.folder}/superseded/{refresh_id}")
            self._incoming(refresh_id).rename(self.reports_folder)
            self.status.initialize(status_df.withColumn("feed", F.lit(None)))

    def refresh(self, tables: Tables) -> DataFrame:
        """Revalidate assignments with unprocessed events and regenerate their reports.

        ``tables`` must contain the export and the full change feed since that export. Returns the
        ``action`` (kept, replaced, added or removed) for every assignment that has reports before
        or after the refresh.
        """
        with ScratchDirectory(self.spark) as scratch:
            # The first refresh writes twice. Events don't affect score columns, so reuse layouts.
            scored = (
                None if self.status.commits() else scratch.keep(scored_layouts(tables))
            )
            self.initialize(tables, scored)
            old_status_df = self.status.read()
            stale_df = find_stale_exports(tables.peer_reviews, tables.review_events)
            stale_df = stale_df.select(
                *ASSIGNMENT, F.struct(*_FEED_COLUMNS).alias("feed")
            ).dropna()
            pending_df = scratch.keep(
                stale_df.join(old_status_df, stale_df.columns, "left_anti")
            )
            if pending_df.isEmpty():
                return _plan_refresh_actions(old_status_df, old_status_df.limit(0))
            current_tables = tables.replacing(
                peer_reviews=_current_reviews(tables, pending_df, scratch)
            )
            new_status_df = scratch.keep(
                _with_faults(
                    pending_df, precondition_faults(current_tables, pending_df)
                )
            )
            actions_df = materialize(
                _plan_refresh_actions(old_status_df, new_status_df)
            )

            refresh_id = self._write(current_tables, new_status_df, scored)
            staging_dir = self._incoming(refresh_id)
            move_assignments(
                new_status_df,
                (self.reports_folder, f"{self.folder}/superseded/{refresh_id}"),
                (staging_dir.path, self.reports_folder),
            )
            staging_dir.remove()
            self.status.upsert(new_status_df, self.status.next_version())
        return actions_df

    def records(self) -> DataFrame:
        """Read the records of all current reports."""
        return read_reports(self.spark, self.reports_folder)

    def _write(
        self, tables: Tables, status_df: DataFrame, scored: DataFrame | None
    ) -> str:
        """Write valid assignments' reports to a new staging directory and return the refresh ID."""
        refresh_id = f"{self.status.next_version():05d}-{uuid.uuid4().hex[:8]}"
        file_reports(
            tables,
            _filter_valid_assignments(status_df),
            RunOptions(),
            self._incoming(refresh_id).path,
            scored,
        )
        return refresh_id

    def _incoming(self, refresh_id: str) -> Folder:
        return Folder(self.spark, f"{self.folder}/incoming-{refresh_id}")


def _current_reviews(
    tables: Tables, pending_df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return pending assignments' review tasks: exported ones in order, then new ones by ID."""
    reviews_df, events_df = (
        lookup(df, pending_df, ASSIGNMENT, "left_semi")
        for df in (tables.peer_reviews, tables.review_events)
    )
    tasks_df = scratch.keep(
        get_current_tasks(reviews_df, events_df).withColumn("is_new", F.isnull("seq"))
    )
    numbered_df = number_rows(
        tasks_df, ASSIGNMENT, ["is_new", "seq", "assessor_id", "asset_id"], "place"
    )
    return scratch.keep(
        numbered_df.drop("is_new", "seq").withColumnRenamed("place", "seq")
    )


def _with_faults(assignments_df: DataFrame, faults_df: DataFrame) -> DataFrame:
    fault_lists_df = faults_df.groupBy(*ASSIGNMENT).agg(
        F.sort_array(F.collect_set("fault")).alias("faults")
    )
    status_df = assignments_df.join(fault_lists_df, ASSIGNMENT, "full")
    return status_df.withColumn("faults", F.coalesce("faults", F.array()))


def _filter_valid_assignments(status_df: DataFrame) -> DataFrame:
    return status_df.where(F.size("faults") == 0).select(*ASSIGNMENT)


def _plan_refresh_actions(
    old_status_df: DataFrame, new_status_df: DataFrame
) -> DataFrame:
    existing_df = _filter_valid_assignments(old_status_df).withColumn(
        "had", F.lit(True)
    )
    updates_df = new_status_df.select(*ASSIGNMENT, (F.size("faults") == 0).alias("has"))
    action = (
        F.when(F.isnull("has"), "kept")
        .when(F.col("had") & F.col("has"), "replaced")
        .when(F.col("had"), "removed")
        .when(F.col("has"), "added")
    )
    return (
        existing_df.join(updates_df, ASSIGNMENT, "full")
        .select(*ASSIGNMENT, action.alias("action"))
        .dropna()
    )
