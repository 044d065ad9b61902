"""Rubric assessment streams: anomalous score alerts and incrementally updated peer grades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.analytics.score_checks import score_alerts
from rubricate.functions.numbers import is_finite
from rubricate.keys import ASSESSMENT_ORDER, MATCH, MATCH_ORDER, SUBMISSION
from rubricate.operators.assessments import matchable_assessments
from rubricate.operators.reviews import reviews_with_rubric
from rubricate.operators.skew import last_per_key
from rubricate.sources.tables import Tables
from rubricate.storage.scratch import ScratchDirectory
from rubricate.storage.stored_tables import AppendTable, KeyedTable, RangePartitioner
from rubricate.streaming.job import StreamJob

_PAGE_PARTITIONER = RangePartitioner("page_id", 1 << 14)
_SUBMISSION_PARTITIONER = RangePartitioner("asset_id", 1 << 18)


class ScoreAlerts(StreamJob):
    """Alerts on zero, missing, excessive and invalid scores, each stored exactly once."""

    source = "assessment_pages"

    def __init__(self, spark: SparkSession, base_dir: str, tables: Tables):
        super().__init__(spark, base_dir)
        self.tables = tables
        self.alerts = KeyedTable(
            spark,
            f"{base_dir}/alerts",
            "page_id BIGINT, assessment_pos BIGINT, alert STRING, course_id BIGINT, "
            "rubric_id BIGINT, assessor_id BIGINT, artifact_id BIGINT, score DOUBLE",
            [*ASSESSMENT_ORDER, "alert"],
            _PAGE_PARTITIONER,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return score_alerts(stream_df, self.tables.rubrics)

    def apply(self, changes_df: DataFrame, version: int) -> None:
        self.alerts.upsert(changes_df, version)

    def result(self) -> DataFrame:
        return self.alerts.read()


class PeerGrades(StreamJob):
    """Aggregates each submission's ratings, using the latest assessment from each reviewer.

    "Latest" follows assessment order, not arrival order, so each batch's latest match per reviewer
    and submission is stored and the affected submissions are regraded. Reviews are joined to their
    rubrics once and partitioned by submission, so a batch reads only the partitions it needs.
    """

    source = "assessment_pages"

    def __init__(self, spark: SparkSession, base_dir: str, tables: Tables):
        super().__init__(spark, base_dir)
        self.tables = tables
        key_schema = "course_id BIGINT, assignment_id BIGINT, asset_id BIGINT"
        self._reviews: DataFrame | None = None
        self.matches = AppendTable(
            spark,
            f"{base_dir}/matches",
            f"{key_schema}, assessor_id BIGINT, seq BIGINT, page_id BIGINT, assessment_pos BIGINT, "
            "score DOUBLE",
            _SUBMISSION_PARTITIONER,
        )
        self.grades = KeyedTable(
            spark,
            f"{base_dir}/grades",
            f"{key_schema}, ratings BIGINT, mean_score DOUBLE, low_score DOUBLE, high_score DOUBLE",
            SUBMISSION,
            _SUBMISSION_PARTITIONER,
        )

    def prepare(self) -> None:
        if self._reviews is None:
            reviews_df = reviews_with_rubric(self.tables).select(
                *MATCH, "seq", "assignment_id"
            )
            latest_df = last_per_key(reviews_df.dropna(subset=MATCH), MATCH, ["seq"])
            partitioned_df = latest_df.withColumn(
                "range", _SUBMISSION_PARTITIONER.number()
            ).hint("rebalance", "range")
            self._reviews = ScratchDirectory(self.spark).keep(partitioned_df, "range")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return matchable_assessments(stream_df)

    def apply(self, changes_df: DataFrame, version: int) -> None:
        with self.stored(
            last_per_key(changes_df, MATCH, ASSESSMENT_ORDER)
        ) as assessments_df:
            partition_ids = _SUBMISSION_PARTITIONER.numbers_in(assessments_df)
            reviews_df = self._reviews.where(F.col("range").isin(partition_ids))
            new_matches_df = self.matches.append(
                assessments_df.join(reviews_df, MATCH), version
            )
        affected_keys_df = new_matches_df.select("asset_id")
        matches_df = self.matches.read(only=affected_keys_df)
        grades_df = (
            last_per_key(matches_df, ["assessor_id", "asset_id"], MATCH_ORDER)
            .where(is_finite("score"))
            .groupBy(*SUBMISSION)
            .agg(
                F.count("*").alias("ratings"),
                F.avg("score").alias("mean_score"),
                F.min("score").alias("low_score"),
                F.max("score").alias("high_score"),
            )
        )
        self.grades.replace_groups(affected_keys_df, grades_df, version)

    def result(self) -> DataFrame:
        return self.grades.read()
