"""Read a learning platform's exported tables with explicit schemas."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.sources import schemas
from rubricate.sources.choices import Choice, is_selected
from rubricate.sources.order import SORT_KEYS, add_sequence_column
from rubricate.storage.course_ranges import (
    COURSE_RANGE,
    prune_course_partitions,
    write_by_course,
)
from rubricate.storage.scratch import materialize

FORMATS = ("parquet", "json")

_PAGES_WITHOUT_COMMENTS = "assessment_pages_without_comments"
_ASSIGNMENT_ID_COLUMNS = {
    "assignments": "id",
    "peer_reviews": "assignment_id",
    "submissions": "assignment_id",
    "review_events": "assignment_id",
}


def read_table(
    spark: SparkSession, path: str, schema: str, file_format: str
) -> DataFrame:
    """Read Parquet or JSON Lines. Columns missing from the files are null.

    In JSON, a type mismatch, such as points given as text, nulls only the affected field.
    A line that cannot be parsed, or has no id, fails the job instead of producing an empty row.
    """
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(path)
    if file_format != "json":
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    lines_df = spark.read.text(path).where(F.col("value").rlike(r"\S"))
    record = F.from_json("value", schema)
    id_column = schema.removeprefix("seq BIGINT, ").split()[0]
    parse_error = F.raise_error(
        F.lit(f"{path} has a line that is not JSON or lacks {id_column}")
    )
    return lines_df.select(
        F.inline(
            F.array(F.when(record[id_column].isNull(), parse_error).otherwise(record))
        )
    )


def write_input_table(df: DataFrame, input_dir: str, name: str) -> None:
    """Write a table to an input directory, partitioned by course range for partition pruning."""
    write_by_course(df, f"{input_dir}/{name}.parquet", _course_id_column(name))


class Tables:
    """A set of input tables. Each is loaded lazily, so unused tables need not exist."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._scan = cache(loader)
        self.load = cache(lambda name: self._scan(name).drop(COURSE_RANGE))

    @classmethod
    def read(
        cls, spark: SparkSession, source: "Source", file_format: str = "parquet"
    ) -> Self:
        """Read the tables at ``<source>/<table>.<file_format>``, each a file or a directory.

        A missing ``seq`` column is generated in ``SORT_KEYS`` order. If ``source`` is already a
        ``Tables`` instance it is returned unchanged, so jobs can accept either.
        """
        if isinstance(source, cls):
            return source

        def load(name: str) -> DataFrame:
            if name == _PAGES_WITHOUT_COMMENTS:
                name = "assessment_pages"
                schema = schemas.ASSESSMENT_PAGES_WITHOUT_COMMENTS
            else:
                schema = schemas.TABLES[name]
            df = read_table(
                spark, f"{source}/{name}.{file_format}", schema, file_format
            )
            if name in SORT_KEYS and _lacks_seq_column(df, file_format):
                return materialize(add_sequence_column(df, SORT_KEYS[name]))
            return df

        return cls(load)

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Self:
        """Create an instance from DataFrames, keyed by table name, matching ``schemas.TABLES``."""
        aliases = {_PAGES_WITHOUT_COMMENTS: "assessment_pages"}
        return cls(lambda name: dataframes[aliases.get(name, name)])

    @property
    def courses(self) -> DataFrame:
        return self.load("courses")

    @property
    def assignments(self) -> DataFrame:
        return self.load("assignments")

    @property
    def rubrics(self) -> DataFrame:
        return self.load("rubrics")

    @property
    def assessment_pages(self) -> DataFrame:
        return self.load("assessment_pages")

    @property
    def assessment_pages_without_comments(self) -> DataFrame:
        """Assessment pages for jobs that only need points; comments make up most of the data."""
        return self.load(_PAGES_WITHOUT_COMMENTS)

    @property
    def course_users(self) -> DataFrame:
        return self.load("course_users")

    @property
    def peer_reviews(self) -> DataFrame:
        return self.load("peer_reviews")

    @property
    def submissions(self) -> DataFrame:
        return self.load("submissions")

    @property
    def review_events(self) -> DataFrame:
        return self.load("review_events")

    @property
    def api_pages(self) -> DataFrame:
        return self.load("api_pages")

    def for_courses(self, first_id: int, last_id: int) -> "Tables":
        """Filter to an inclusive range of course ids. The filter is pushed down to every scan."""

        def load(name: str) -> DataFrame:
            df = prune_course_partitions(self._scan(name), [(first_id, last_id)])
            return df.where(F.col(_course_id_column(name)).between(first_id, last_id))

        return Tables(load)

    def for_choices(self, selections: Sequence[Choice]) -> "Tables":
        """Filter to the selected assignments, keeping all enrolments and rubrics of their courses.

        Filters are pushed down to the scans, and overlapping selections do not duplicate rows.
        """

        def load(name: str) -> DataFrame:
            df = prune_course_partitions(
                self._scan(name),
                [(course_id, course_id) for course_id, _ in selections],
            )
            assignment_id = (
                F.col(_ASSIGNMENT_ID_COLUMNS[name])
                if name in _ASSIGNMENT_ID_COLUMNS
                else None
            )
            return df.where(
                is_selected(selections, F.col(_course_id_column(name)), assignment_id)
            )

        return Tables(load)

    def for_assignment(self, course_id: int, assignment_id: int) -> "Tables":
        """Filter to a single assignment and its course."""
        return self.for_choices([Choice(course_id, assignment_id)])

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self._scan(name)
        )


def _lacks_seq_column(df: DataFrame, file_format: str) -> bool:
    """Check whether the source lacks ``seq``. For Parquet, read one footer to avoid a Spark job."""
    if file_format != "parquet":
        return df.select("seq").first() == (None,)
    input_files = df._jdf.inputFiles()
    if COURSE_RANGE in df.columns or len(input_files) == 0:
        return False
    jvm = df.sparkSession._jvm
    session_state = df.sparkSession._jsparkSession.sessionState()
    first_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(input_files[0])
    )
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(session_state.newHadoopConf(), first_path)
    return not footer.getFileMetaData().getSchema().containsField("seq")


def _course_id_column(table_name: str) -> str:
    return "id" if table_name == "courses" else "course_id"


# A job's input: a directory of Parquet tables, or an existing Tables instance.
Source = str | Tables
