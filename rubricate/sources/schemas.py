"""Schemas of the exported tables. The first column of each is a non-null id."""

CRITERIA_TYPE = "ARRAY<STRUCT<id: STRING, description: STRING, points: DOUBLE>>"
COMMENTS_TYPE = "ARRAY<STRUCT<author_id: BIGINT, author_name: STRING, comment: STRING>>"
PERSON_ATTRIBUTES = [
    "name",
    "short_name",
    "sortable_name",
    "login_id",
    "sis_user_id",
    "created_at",
]


def assessments_type(item_fields: str) -> str:
    """Return the DDL type of an assessments array with ``item_fields`` in each criterion item."""
    items_type = f"ARRAY<STRUCT<criterion_id: STRING, {item_fields}>>"
    return f"ARRAY<STRUCT<assessor_id: BIGINT, artifact_id: BIGINT, score: DOUBLE, data: {items_type}>>"


def _assessment_pages_schema(item_fields: str) -> str:
    id_fields = "page_id BIGINT, course_id BIGINT, rubric_id BIGINT"
    return f"{id_fields}, assessments {assessments_type(item_fields)}"


TABLES = {
    "courses": "id BIGINT, name STRING",
    "assignments": (
        "id BIGINT, course_id BIGINT, name STRING, rubric_settings STRUCT<id: BIGINT>, "
        "points_possible DOUBLE, due_at TIMESTAMP"
    ),
    "rubrics": f"id BIGINT, course_id BIGINT, points_possible DOUBLE, data {CRITERIA_TYPE}",
    "assessment_pages": _assessment_pages_schema("points: DOUBLE, comments: STRING"),
    "course_users": (
        "seq BIGINT, course_id BIGINT, id BIGINT, "
        + "".join(f"{attribute} STRING, " for attribute in PERSON_ATTRIBUTES)
        + "enrollment_type STRING"
    ),
    "peer_reviews": (
        "seq BIGINT, course_id BIGINT, assignment_id BIGINT, user_id BIGINT, assessor_id BIGINT, "
        "asset_id BIGINT, workflow_state STRING, fetched_at TIMESTAMP"
    ),
    "submissions": (
        "id BIGINT, course_id BIGINT, assignment_id BIGINT, user_id BIGINT, score DOUBLE, "
        f"workflow_state STRING, submitter STRUCT<name: STRING>, submission_comments {COMMENTS_TYPE}, "
        "seq BIGINT"
    ),
    "review_events": (
        "event_id BIGINT, course_id BIGINT, assignment_id BIGINT, user_id BIGINT, "
        "assessor_id BIGINT, asset_id BIGINT, workflow_state STRING, event_time TIMESTAMP, "
        "sent_at TIMESTAMP"
    ),
    "api_pages": (
        "fetch_id BIGINT, endpoint STRING, course_id BIGINT, assignment_id BIGINT, "
        "rubric_id BIGINT, page_no INT, status INT, fetched_at TIMESTAMP, body STRING"
    ),
}

# Spark cannot prune a field nested two arrays deep, so skipping comments needs a narrower schema.
ASSESSMENT_PAGES_WITHOUT_COMMENTS = _assessment_pages_schema("points: DOUBLE")
