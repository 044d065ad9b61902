"""Tests for typed wide tables, one per criterion layout."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rubricate.reports.layouts import LayoutTables
from rubricate.sources.tables import Tables
from tests.builders import (
    make_assessment,
    assignment,
    page,
    review,
    rubric,
    make_course_tables,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> LayoutTables:
    """Assignments 1 and 2 share a layout across courses, 3 has its own, and 4 has no rubric."""
    course_by_assignment = {1: 1, 2: 2, 3: 1, 4: 1}
    tables = make_course_tables(
        assignments=[
            assignment(id=n, course_id=course, rubric_settings={"id": n})
            for n, course in course_by_assignment.items()
        ],
        rubrics=[
            rubric(("a", "Style", 4.0), ("b", "Style", 6.0), id=1),
            rubric(("y", "Style", 1.0), ("x", "Style", 2.0), id=2, course_id=2),
            rubric(("a", "state", 4.0), ("b", None, None), id=3),
        ],
        assessment_pages=[
            page(
                make_assessment(1, 2, 9.0, ("b", 1.0), ("a", 4.0), ("b", 5.0)),
                rubric_id=1,
            ),
            page(
                make_assessment(1, 2, 2.0, ("x", 2.0)),
                page_id=2,
                rubric_id=2,
                course_id=2,
            ),
            page(
                make_assessment(1, 2, 3.0, ("a", float("nan")), ("z.`", 3.0)),
                page_id=3,
                rubric_id=3,
            ),
        ],
        peer_reviews=[
            *(
                review(1, 2, course_id=course, assignment_id=n)
                for n, course in course_by_assignment.items()
            ),
            review(3, 2, assignment_id=1),
        ],
    )
    source_dir = write_tables(tmp_path_factory.mktemp("export"), **tables)
    return LayoutTables.write(
        Tables.read(spark, source_dir), str(tmp_path_factory.mktemp("layouts"))
    )


def test_assignments_with_equal_descriptions_share_a_table(written):
    layout_df = written.table(1)
    assert layout_df.dtypes[-2:] == [("Style", "double"), ("Style [13]", "double")]
    assert values(
        layout_df, "seq", "assessor", "total_score", "Style", "Style [13]"
    ) == [
        (1, "Student 1", 9.0, 4.0, 5.0),
        (2, "User Not Found", 2.0, None, 2.0),
        (5, "Student 3", None, None, None),
    ]
    assert written.table(3).columns[-3:] == ["state [12]", "None", "z.`"]
    with pytest.raises(KeyError):
        written.table(2)


def test_catalogue_matches_parquet_schemas_read_by_pyarrow(written):
    entries = {row.assignment_id: row for row in written.catalogue.collect()}
    assert [entries[n].layout_id for n in (1, 2, 3, 4)] == [1, 1, 3, 4]
    assert entries[2].columns == [
        ("points_1", "y", "Style", 1.0),
        ("points_2", "x", "Style", 2.0),
    ]
    for entry in entries.values():
        schema = pq.read_table(
            f"{written.folder}/{entry.table}", partitioning=None
        ).schema
        criterion_fields = list(zip(schema.names, schema.types))[
            schema.names.index("points_possible") + 1 :
        ]
        assert criterion_fields == [
            (column.name, pa.float64()) for column in entry.columns
        ]


def test_reads_all_layouts_as_array_columns(written):
    assert values(written.rows(), "seq", "layout", "points")[2:] == [
        (3, ["state", "None", "z.`"], [None, None, 3.0]),
        (4, [], []),
        (5, ["Style", "Style"], [None, None]),
    ]
