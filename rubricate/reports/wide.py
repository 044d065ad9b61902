"""Wide-format reports for instructors, with one column per criterion or received score.

Columns vary by assignment, so each wide row is stored as a ``cells`` array. This allows a single
schema and a single Spark job to handle any number of assignments.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.execution import concurrently
from rubricate.functions.cells import (
    comment_label,
    list_cell,
    points_label,
    printed,
    review_label,
    total_label,
)
from rubricate.functions.numbers import plain_decimal
from rubricate.keys import ASSIGNMENT, CRITERION, MATCH_ORDER, RUBRIC
from rubricate.operators.assignments import explode_criteria, select_rubric_attributes
from rubricate.operators.matching import SkewAwareMatcher
from rubricate.operators.reviews import assessed_assignments
from rubricate.operators.skew import lookup
from rubricate.reports.detail import REVIEW_COLUMNS, detail_rows
from rubricate.reports.given_score import given_score_rows
from rubricate.reports.overview import overview, overview_join_keys
from rubricate.sources.tables import Tables
from rubricate.storage.csv_files import RECORD_COUNT, CsvReport
from rubricate.storage.scratch import materialize

# File names and fixed headers. Instructors' spreadsheets depend on these exact strings.
DETAIL_REPORT = "peer_review_assessments"
OVERVIEW_REPORT = "peer_review_overview"
GIVEN_SCORE_REPORT = "peer_review_given_score"
DETAIL_HEADERS = ["user_id", "assessor_id", "State", "Assessor", "Assessee"]
COMMENTS_HEADER = "Submission Comments"
OVERVIEW_HEADERS = [
    "user_id",
    "Name",
    "Num Assigned Peer Reviews",
    "Num Completed Peer Reviews",
]
GIVEN_SCORE_HEADERS = ["user_id", "Name", "Score", "GradingWorkflowState"]


def rubric_columns(tables: Tables) -> DataFrame:
    """Return the ``criteria`` that become report columns for each rubric.

    Includes rubrics that are only referenced by assessments. Defined criteria come first, scored or
    not, so headers are stable across runs. Criterion IDs that appear in assessments but not in the
    rubric are appended in sorted order, so no points are dropped.
    """
    criterion_ids = F.flatten(F.array_compact("assessments.data"))["criterion_id"]
    referenced_df = tables.assessment_pages_without_comments.select(
        *RUBRIC, F.explode(F.array_distinct(criterion_ids)).alias("criterion_id")
    )
    unknown_ids_df = (
        lookup(referenced_df, explode_criteria(tables.rubrics), CRITERION, "left_anti")
        .groupBy(*RUBRIC)
        .agg(F.sort_array(F.collect_set("criterion_id")).alias("unknown_ids"))
    )

    def build_spec(
        criterion_id: Column, description: Column, max_points: Column, header: Column
    ) -> Column:
        return F.struct(
            criterion_id.alias("id"),
            printed(description).alias("description"),
            max_points.cast("double").alias("max_points"),
            header.alias("points_header"),
            comment_label(description).alias("comment_header"),
        )

    def build_known_spec(criterion: Column) -> Column:
        attributes = criterion["description"], criterion["points"]
        return build_spec(criterion["id"], *attributes, points_label(*attributes))

    criteria = _concat_arrays(
        F.transform("criteria", build_known_spec),
        F.transform("unknown_ids", lambda id_: build_spec(id_, id_, F.lit(None), id_)),
    )
    rubrics_df = select_rubric_attributes(tables.rubrics).join(
        unknown_ids_df, RUBRIC, "full"
    )
    return rubrics_df.select(*RUBRIC, criteria.alias("criteria"))


def scored_layouts(tables: Tables) -> DataFrame:
    """Return the ``rubric_columns`` for each assignment with scores, regardless of its reviews."""
    return lookup(
        assessed_assignments(tables).drop("criteria"), rubric_columns(tables), RUBRIC
    )


def detail_layouts(
    tables: Tables, scope_df: DataFrame | None = None, scored: DataFrame | None = None
) -> DataFrame:
    """Return each assignment's ``rubric_columns``, or nulls if it has no scores.

    Returns one row per assignment in ``scope_df``, which defaults to all assignments with reviews.
    Pass a materialized ``scored_layouts`` result as ``scored`` to avoid recomputing it.
    """
    if scope_df is None:
        scope_df = tables.peer_reviews.select(*ASSIGNMENT).distinct()
    if scored is None:
        scored = scored_layouts(tables)
    return scope_df.select(*ASSIGNMENT).join(scored, ASSIGNMENT, "left")


def detail_columns(tables: Tables, *, comments: bool = True) -> DataFrame:
    """Return column_no, header and criterion_id for each column of each wide detail report."""
    ids = F.col("criteria.id")
    criterion_ids = F.concat(ids, ids) if comments else ids
    headers = F.posexplode(_detail_headers(comments))
    exploded_df = detail_layouts(tables).select(
        *ASSIGNMENT, criterion_ids.alias("ids"), headers
    )
    return exploded_df.select(
        *ASSIGNMENT,
        (F.col("pos") + 1).cast("long").alias("column_no"),
        F.col("col").alias("header"),
        F.get("ids", F.col("pos") - len(DETAIL_HEADERS) - 1).alias("criterion_id"),
    )


class MatchedReviews:
    """A materialized join of reviews and assessments, shared by the detail and overview reports.

    ``with_overview`` detects the overview's hot keys in the same pass as this join's hot keys.
    """

    def __init__(
        self,
        tables: Tables,
        scope_df: DataFrame | None,
        comments: bool,
        *,
        scored: DataFrame | None = None,
        with_overview: bool = False,
    ):
        self.tables = tables
        self.covered = scope_df
        self.comments = comments
        extra_join_keys = (
            overview_join_keys(tables, tables.peer_reviews) if with_overview else []
        )
        steps = [
            lambda: materialize(detail_layouts(tables, scope_df, scored)),
            lambda: SkewAwareMatcher.of(tables, *extra_join_keys),
        ]
        self.layouts, matcher = concurrently(tables.peer_reviews.sparkSession, steps)
        # Hot keys found in the reviews also apply to the matches, unless assessments are skewed.
        self._spreads = matcher.of_others if matcher.of_assessments.is_even else ()
        detail_df = detail_rows(
            tables, comments=comments, layouts=self.layouts, matcher=matcher
        )
        # Prune to the report's columns, since each materialized column goes through every shuffle.
        output_columns = [
            *MATCH_ORDER,
            *REVIEW_COLUMNS,
            "total_score",
            "criterion_points",
        ]
        if comments:
            output_columns += ["criterion_comments", "submission_comments"]
        criterion_count = F.array_size("criterion_ids").alias("criterion_count")
        self.rows = materialize(detail_df.select(*output_columns, criterion_count))

    def detail(self) -> CsvReport:
        """Build the same report as ``wide_detail`` from the materialized join."""
        return _build_detail_report(self.layouts, self.rows, self.comments)

    def overview(self) -> CsvReport:
        """Build the same report as ``wide_overview`` from the materialized join."""
        scorable_df = self.rows.where(F.isnotnull("criterion_count"))
        matches_df = scorable_df.withColumnRenamed("total_score", "score")
        overview_df = overview(
            self.tables, self.covered, matches=matches_df, spreads=self._spreads
        )
        return _build_overview_report(materialize(overview_df))


def wide_detail(
    tables: Tables, scope_df: DataFrame | None = None, *, comments: bool = False
) -> CsvReport:
    """Build the detail report in listing order for ``scope_df`` (default: all with reviews)."""
    return MatchedReviews(tables, scope_df, comments).detail()


def wide_overview(
    tables: Tables, scope_df: DataFrame | None = None, *, skip_unscored: bool = False
) -> CsvReport:
    """Build each assignment's ``overview`` in roster order, sized to its longest score list."""
    return _build_overview_report(
        materialize(overview(tables, scope_df, skip_unscored=skip_unscored))
    )


def wide_given_scores(tables: Tables, scope_df: DataFrame | None = None) -> CsvReport:
    """Build the given-score report for ``scope_df`` (default: all assignments with submissions)."""
    scores_df = given_score_rows(tables.submissions)
    if scope_df is None:
        scope_df = scores_df.select(*ASSIGNMENT).distinct()
    else:
        scores_df = lookup(scores_df, scope_df, ASSIGNMENT, "left_semi")
    headers_df = scope_df.select(*ASSIGNMENT, F.lit(GIVEN_SCORE_HEADERS).alias("cells"))
    cells = _to_string_array(
        "user_id", "name", plain_decimal("score"), "grading_workflow_state"
    )
    return CsvReport(
        GIVEN_SCORE_REPORT,
        headers_df,
        _to_csv_records(scores_df, ["seq", "submission_id"], cells),
    )


def report_to_dataframe(report: CsvReport) -> DataFrame:
    """Convert a single-assignment report to a sorted DataFrame with one string column per header.

    Intended for inspection in a notebook. Build the report from ``Tables.for_assignment``.
    Duplicate headers are suffixed with their column number.
    """
    header_rows = report.headers.select("cells").take(2)
    if len(header_rows) != 1:
        raise ValueError("the report must cover exactly one assignment")
    column_names = deduplicate_headers(header_rows[0].cells)
    cells = [F.get("cells", index) for index in range(len(column_names))]
    return report.records.orderBy("position").select(*cells).toDF(*column_names)


def deduplicate_headers(
    headers: list[str], normalize: Callable[[str], str] = str
) -> list[str]:
    """Append the column number to duplicate headers, comparing them after ``normalize``."""
    names_by_key: dict[str, str] = {}
    for column_no, name in enumerate(headers, 1):
        while normalize(name) in names_by_key:
            name = f"{name} [{column_no}]"
        names_by_key[normalize(name)] = name
    return list(names_by_key.values())


def _build_detail_report(
    layouts_df: DataFrame, detail_df: DataFrame, comments: bool
) -> CsvReport:
    review_cells = _to_string_array(
        "user_id", "assessor_id", "state", "assessor", "assessee"
    )
    null_cells = F.array_repeat(F.lit(None).cast("string"), F.col("criterion_count"))
    total = F.when(
        F.isnotnull("criterion_count"), F.array(plain_decimal("total_score"))
    )
    parts = [
        review_cells,
        total,
        F.coalesce(F.transform("criterion_points", plain_decimal), null_cells),
    ]
    if comments:
        parts.append(F.coalesce("criterion_comments", null_cells))
        parts.append(F.array(list_cell("submission_comments")))
    headers_df = layouts_df.select(
        *ASSIGNMENT, _detail_headers(comments).alias("cells")
    )
    return CsvReport(
        DETAIL_REPORT,
        headers_df,
        _to_csv_records(detail_df, MATCH_ORDER, _concat_arrays(*parts)),
    )


def _build_overview_report(overview_df: DataFrame) -> CsvReport:
    width = F.max(F.size("received_scores")).alias("width")
    sizes_df = overview_df.groupBy(*ASSIGNMENT).agg(
        width, F.count("*").alias(RECORD_COUNT)
    )
    placeholders = F.array_repeat(F.lit(0), F.col("width"))
    labels = F.transform(placeholders, lambda _, index: review_label(index + 1))
    header = F.concat(F.lit(OVERVIEW_HEADERS), labels).alias("cells")
    headers_df = sizes_df.select(*ASSIGNMENT, header, RECORD_COUNT)
    scores = F.transform("received_scores", plain_decimal)
    cells = F.concat(
        _to_string_array("user_id", "name", "num_assigned", "num_completed"), scores
    )
    return CsvReport(
        OVERVIEW_REPORT, headers_df, _to_csv_records(overview_df, ["roster_seq"], cells)
    )


def _detail_headers(comments: bool) -> Column:
    total = F.when(
        F.isnotnull("criteria"), F.array(total_label(F.col("points_possible")))
    )
    parts = [F.lit(DETAIL_HEADERS), total, F.col("criteria.points_header")]
    if comments:
        parts += [F.col("criteria.comment_header"), F.lit([COMMENTS_HEADER])]
    return _concat_arrays(*parts)


def _to_csv_records(df: DataFrame, sort_columns: list[str], cells: Column) -> DataFrame:
    return df.select(
        *ASSIGNMENT, F.array(*sort_columns).alias("position"), cells.alias("cells")
    )


def _to_string_array(*values: Column | str) -> Column:
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    return F.array(*[column.cast("string") for column in columns])


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate array columns, skipping null arrays."""
    return F.flatten(F.array_compact(F.array(*arrays)))
