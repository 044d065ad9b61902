"""Builders for test input rows. All names and text are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rubricate.sources.schemas import TABLES

COURSE, ASSIGNMENT, RUBRIC = 1, 10, 100
BASE_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def make_timestamp(**offset: float) -> datetime:
    return BASE_TIME + timedelta(**offset)


def get_submission_id(person: int | None) -> int:
    """Return the submission id for the given user id."""
    return 900 + (person or 0)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write a Parquet file. Missing fields are null, but seq defaults to the 1-based row number."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table]))
    numbered_rows = [{"seq": seq, **row} for seq, row in enumerate(rows, 1)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def assignment(**fields) -> dict:
    row = {"id": ASSIGNMENT, "course_id": COURSE, "name": "Essay"}
    return {**row, "rubric_settings": {"id": RUBRIC}, **fields}


def rubric(*criteria: tuple, **fields) -> dict:
    """Build a rubric from (id, description, points) criteria."""
    data = [
        dict(zip(("id", "description", "points"), criterion)) for criterion in criteria
    ]
    return {
        "id": RUBRIC,
        "course_id": COURSE,
        "points_possible": 10.0,
        "data": data,
        **fields,
    }


def student(person: int, **fields) -> dict:
    row = {"course_id": COURSE, "id": person, "name": f"Student {person}"}
    return {**row, "enrollment_type": "student", **fields}


def review(
    assessor: int | None, assessee: int | None, state="completed", **fields
) -> dict:
    ids = {
        "course_id": COURSE,
        "assignment_id": ASSIGNMENT,
        "asset_id": get_submission_id(assessee),
    }
    user_ids = {"assessor_id": assessor, "user_id": assessee}
    return {
        **ids,
        **user_ids,
        "workflow_state": state,
        "fetched_at": BASE_TIME,
        **fields,
    }


def make_assessment(
    assessor: int | None, assessee: int, score: float | None, *items: tuple
) -> dict:
    """Build an assessment from (criterion_id, points) or (criterion_id, points, comments) items."""
    data = [dict(zip(("criterion_id", "points", "comments"), item)) for item in items]
    return {
        "assessor_id": assessor,
        "artifact_id": get_submission_id(assessee),
        "score": score,
        "data": data,
    }


def page(*assessments: dict, **fields) -> dict:
    ids = {"page_id": 1, "course_id": COURSE, "rubric_id": RUBRIC}
    return {**ids, "assessments": list(assessments), **fields}


def submission(owner_id: int, *comments: tuple, **fields) -> dict:
    """Build a submission with comments given as (author_id, comment) tuples."""
    ids = {
        "id": get_submission_id(owner_id),
        "course_id": COURSE,
        "assignment_id": ASSIGNMENT,
        "user_id": owner_id,
    }
    comment_rows = [
        {"author_id": author_id, "comment": text} for author_id, text in comments
    ]
    return {
        **ids,
        "workflow_state": "submitted",
        "submission_comments": comment_rows,
        **fields,
    }


def event(
    event_id: int, state: str, timestamp: datetime, assessor=1, assessee=2, **fields
) -> dict:
    event_fields = {"event_id": event_id, "event_time": timestamp, "sent_at": timestamp}
    return review(assessor, assessee, state, **{**event_fields, **fields})


def make_fetch(fetch_id: int, endpoint: str, body: str | None, **fields) -> dict:
    row = {
        "fetch_id": fetch_id,
        "endpoint": endpoint,
        "course_id": COURSE,
        "page_no": 1,
    }
    if endpoint in ("assignment", "peer_reviews", "submissions"):
        row["assignment_id"] = ASSIGNMENT
    if endpoint == "rubric":
        row["rubric_id"] = RUBRIC
    return {**row, "status": 200, "fetched_at": BASE_TIME, "body": body, **fields}


def make_course_tables(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build a course with four students and one assignment with a rubric, plus ``overrides``."""
    return {
        "courses": [{"id": COURSE, "name": "Writing"}],
        "assignments": [assignment()],
        "rubrics": [rubric(("a", "Thesis", 4.0), ("b", "Style", 6.0))],
        "assessment_pages": [page()],
        "course_users": [student(user_id) for user_id in (1, 2, 3, 4)],
        "peer_reviews": [review(1, 2)],
        **overrides,
    }
