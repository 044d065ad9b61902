"""Deterministic row ordering for exports that have no sequence column.

Row order determines which enrollment supplies a user's name and which score is ``Review: 1``. When
the platform's listing order is unavailable, each table is sorted by its key and numbered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.keys import ASSIGNMENT
from rubricate.operators.ordered import number_rows

# Fallback sort keys for each table with a ``seq`` column, used when the export omits it.
SORT_KEYS = {
    "course_users": ["course_id", "id", "name", "enrollment_type"],
    "peer_reviews": [
        *ASSIGNMENT,
        "assessor_id",
        "asset_id",
        "user_id",
        "workflow_state",
    ],
    "submissions": [*ASSIGNMENT, "id"],
}


def add_sequence_column(
    df: DataFrame, sort_keys: Sequence[str], output_column: str = "seq"
) -> DataFrame:
    """Set ``output_column`` to a 1-based row number, ordered by ``sort_keys`` with nulls last.

    The remaining columns break ties, so the result is independent of the order and partitioning of
    ``df``, which should be a scan or a materialized table. Duplicate rows get distinct numbers.
    """
    null_flags = {f"_lacks_{key}": F.isnull(key) for key in sort_keys}
    sort_columns = [column for key in sort_keys for column in (f"_lacks_{key}", key)]
    sort_columns += [column for column in df.columns if column not in sort_keys]
    # _copy only breaks ties between duplicate rows, so any number of them can be split across tasks.
    temp_columns = {
        **null_flags,
        "_table": F.lit(0),
        "_copy": F.monotonically_increasing_id(),
    }
    numbered_df = number_rows(
        df.withColumns(temp_columns), ["_table"], [*sort_columns, "_copy"], "_place"
    )
    return numbered_df.withColumn(output_column, F.col("_place")).drop(
        "_place", *temp_columns
    )
