"""Expressions that render report headers, cells and whole CSV records, and read them back."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rubricate.functions.numbers import plain_decimal

_MISSING = "None"
_CSV_RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'


def points_label(description: Column, points: Column) -> Column:
    """A score column's header, such as ``Evidence (25.0)``."""
    return F.format_string(
        "%s (%s)", printed(description), printed(plain_decimal(points))
    )


def total_label(points_possible: Column) -> Column:
    """The total's header, such as ``Total Score (45.0)``."""
    return points_label(F.lit("Total Score"), points_possible)


def comment_label(description: Column) -> Column:
    """A comment column's header, such as ``Evidence comment``."""
    return F.concat(printed(description), F.lit(" comment"))


def review_label(number: Column) -> Column:
    """A received score's header, such as ``Review: 3``."""
    return F.concat(F.lit("Review: "), number.cast("string"))


def run_label(
    course_name: Column, assignment_name: Column, run_time: datetime
) -> Column:
    """The name people know a set of reports by: ``Biology/2025-01-15 09 30 00 Essay``."""
    stamp = F.lit(f"/{run_time:%Y-%m-%d %H %M %S} ")
    return F.concat(printed(course_name), stamp, printed(assignment_name))


def list_cell(texts: Column | str) -> Column:
    """A list of texts as one cell: a compact JSON array that parses back to the list."""
    return F.to_json(texts)


def csv_record(cells: Column) -> Column:
    """A list of texts as one RFC 4180 record, without a line end. Null cells are left empty."""
    special = F.lit(r'[",\r\n]')

    def field(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(F.rlike(cell, special), quoted).otherwise(cell)

    needs_quotes = F.rlike(F.concat_ws("", cells), special)
    return F.array_join(
        F.when(needs_quotes, F.transform(cells, field)).otherwise(cells), ",", ""
    )


def csv_records(text: Column) -> Column:
    """The records of an RFC 4180 text, without their line ends. Blank lines are skipped."""
    return F.regexp_extract_all(text, F.lit(_CSV_RECORD), 0)


def csv_header(text: Column) -> Column:
    """The first of the ``csv_records``, without splitting the rest; empty if there is none."""
    return F.regexp_extract(text, _CSV_RECORD, 0)


def csv_cells(record: Column) -> Column:
    """The texts in one RFC 4180 record: the inverse of ``csv_record``, but nulls are empty."""

    def unquoted(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    field = F.lit(r'((?:[^",]++|"[^"]*+")*+),')
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), field)
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(fields, unquoted)).otherwise(
        F.split(record, ",")
    )


def printed(text: Column) -> Column:
    """A text as it appears in a label, where a missing one reads ``None``."""
    return F.coalesce(text, F.lit(_MISSING))
