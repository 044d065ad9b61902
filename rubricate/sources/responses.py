"""Validate raw JSON responses (the api_pages table) and parse the records they contain.

A fetch is *valid* if its status is 200 and its body is a single complete JSON value of the type
its endpoint returns. A page's *current* response is its valid fetch with the highest fetch_id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.keys import ASSIGNMENT, LISTING, PAGE, RUBRIC
from rubricate.operators.assessments import FIRST_POSITION
from rubricate.operators.skew import last_per_key
from rubricate.session import shuffle_partitions
from rubricate.sources import schemas
from rubricate.sources.tables import Tables
from rubricate.storage.scratch import ScratchDirectory

FAILED = "failed"
MALFORMED = "malformed"
QUARANTINE_SCHEMA = f"{schemas.TABLES['api_pages']}, problem STRING"

_PERSON_FIELDS = ", ".join(
    f"{attribute}: STRING" for attribute in schemas.PERSON_ATTRIBUTES
)
_RUBRIC_FIELDS = f"id: BIGINT, points_possible: DOUBLE, data: {schemas.CRITERIA_TYPE}"
BODY_TYPES = {
    "course": "STRUCT<id: BIGINT, name: STRING>",
    "assignment": "STRUCT<id: BIGINT, name: STRING, rubric_settings: STRUCT<id: BIGINT>>",
    # Parse points as VARIANT to preserve the JSON type: 5 and "5" must stay distinguishable.
    "rubric": (
        f"STRUCT<{_RUBRIC_FIELDS}, "
        f"assessments: {schemas.assessments_type('points: VARIANT, comments: STRING')}>"
    ),
    "users": f"ARRAY<STRUCT<id: BIGINT, {_PERSON_FIELDS}>>",
    "peer_reviews": (
        "ARRAY<STRUCT<user_id: BIGINT, assessor_id: BIGINT, asset_id: BIGINT, "
        "workflow_state: STRING>>"
    ),
    "submissions": (
        "ARRAY<STRUCT<id: BIGINT, user_id: BIGINT, score: DOUBLE, workflow_state: STRING, "
        f"user: STRUCT<name: STRING>, submission_comments: {schemas.COMMENTS_TYPE}>>"
    ),
}
LIST_ENDPOINTS = [
    name for name, body_type in BODY_TYPES.items() if body_type.startswith("ARRAY")
]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_PROBLEM_COLUMN = "_problem"
_ASSESSMENTS_PER_SLICE = 200
_LARGE_BODY_BYTES = 1 << 20


def classify_fetch_problem() -> Column:
    """Classify a fetch as ``failed`` or ``malformed``, or return null if it is valid."""
    expected_first_char = F.when(F.col("endpoint").isin(LIST_ENDPOINTS), "[").otherwise(
        "{"
    )
    has_expected_type = (
        F.regexp_extract("body", r"^[ \t\r\n]*+(.)", 1) == expected_first_char
    )
    return (
        F.when(~F.col("status").eqNullSafe(200), FAILED)
        .when(has_expected_type & _is_single_json_value(F.col("body")), None)
        .otherwise(MALFORMED)
    )


def record_count() -> Column:
    """Return the number of records in a valid body: the array length, or 1 for an object."""
    length = F.array_size(F.from_json("body", "ARRAY<STRING>", _STRICT_JSON_OPTIONS))
    return (
        F.when(F.col("endpoint").isin(LIST_ENDPOINTS), length).otherwise(1).cast("long")
    )


def validate_and_store_fetches(
    fetches_df: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Validate each body once and materialize the results for the functions below to reuse.

    Returns two DataFrames: all fetches, and only those of known endpoints. Filtering the second
    by endpoint prunes the other endpoints' partitions.
    """
    known_endpoint = F.when(F.col("endpoint").isin(*BODY_TYPES), F.col("endpoint"))
    validated_df = fetches_df.withColumns(
        {_PROBLEM_COLUMN: classify_fetch_problem(), "known": known_endpoint}
    )
    stored_df = scratch.keep(validated_df, "known")
    known_df = stored_df.where(F.isnotnull("known")).withColumn(
        "endpoint", F.col("known")
    )
    return stored_df.drop("known"), known_df.drop("known")


def filter_invalid_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return the fetches to quarantine, with all original columns plus ``problem``."""
    validated_df = fetches_df.withColumn(
        "problem", _get_or_classify_problem(fetches_df)
    ).drop(_PROBLEM_COLUMN)
    return validated_df.where(F.isnotnull("problem"))


def get_current_responses(fetches_df: DataFrame) -> DataFrame:
    """Return the latest valid fetch for each page that has one."""
    valid_df = fetches_df.where(_get_or_classify_problem(fetches_df).isNull()).drop(
        _PROBLEM_COLUMN
    )
    return last_per_key(valid_df, PAGE, ["fetch_id"])


def audit_listings(fetches_df: DataFrame) -> DataFrame:
    """Return each listing's fetch and error counts, and its pages that lack a valid response."""
    problem = F.col("problem")
    page_stats_df = (
        fetches_df.select(
            *LISTING,
            F.col("page_no").cast("long"),
            _get_or_classify_problem(fetches_df).alias("problem"),
        )
        .groupBy(*PAGE)
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(problem == FAILED).alias(FAILED),
            F.count_if(problem == MALFORMED).alias(MALFORMED),
            F.bool_or(problem.isNull()).alias("usable"),
        )
    )
    return _find_missing_pages(page_stats_df).withColumn(
        "complete", F.size("missing_pages") == 0
    )


def parse_tables(responses_df: DataFrame) -> Tables:
    """Parse current responses into the exported table schemas, so the same reports run on both.

    Course, assignment and rubric ids come from the request; the id in the body is ``stated_id``.
    ``seq`` orders a listing's records by page and then by position, and is not contiguous. Rubric
    assessments are split into slices, and slices of large responses are spread across all tasks.
    """
    stated_id = "body.id AS stated_id"
    is_large = F.octet_length("body") > _LARGE_BODY_BYTES
    num_partitions = shuffle_partitions(responses_df.sparkSession)
    large_slices_df = _slice_assessments(responses_df.where(is_large)).repartition(
        num_partitions, *RUBRIC, FIRST_POSITION
    )
    slices_df = _slice_assessments(responses_df.where(~is_large)).union(large_slices_df)
    return Tables.of(
        courses=_parsed(responses_df, "course").selectExpr(
            "course_id AS id", "body.name", stated_id
        ),
        assignments=_parsed(responses_df, "assignment").selectExpr(
            "assignment_id AS id",
            "course_id",
            "body.name",
            "body.rubric_settings",
            stated_id,
        ),
        rubrics=_parsed(responses_df, "rubric", f"STRUCT<{_RUBRIC_FIELDS}>").selectExpr(
            "rubric_id AS id",
            "course_id",
            "body.points_possible",
            "body.data",
            stated_id,
        ),
        assessment_pages=slices_df.withColumn(
            "assessments", F.transform("assessments", _with_numeric_points)
        ),
        course_users=_explode_records(responses_df, "users", ["course_id"]).withColumn(
            "enrollment_type", F.lit("student")
        ),
        peer_reviews=_explode_records(responses_df, "peer_reviews", ASSIGNMENT),
        submissions=_explode_records(
            responses_df, "submissions", ASSIGNMENT
        ).withColumnRenamed("user", "submitter"),
    )


def _get_or_classify_problem(fetches_df: DataFrame) -> Column:
    return (
        F.col(_PROBLEM_COLUMN)
        if _PROBLEM_COLUMN in fetches_df.columns
        else classify_fetch_problem()
    )


def _is_single_json_value(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON value.

    Spark's parser stops after the first value, so append a sentinel to detect trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    values = F.from_json(wrapped, "ARRAY<STRING>", _STRICT_JSON_OPTIONS)
    return F.slice(values, 2, 2) == F.array(sentinel)


def _find_missing_pages(page_stats_df: DataFrame) -> DataFrame:
    """Sum the per-page counts for each listing and list the gaps between valid pages.

    This is a gaps-and-islands problem. Each valid page emits its own number and the next one.
    Numbers emitted only once are the boundaries of runs of valid pages, so a listing of any length
    is reduced to two numbers per gap.
    """
    page_no = F.col("page_no")
    count_columns = ["fetches", FAILED, MALFORMED]
    is_page_start = F.col("edge") == page_no
    boundaries_df = (
        page_stats_df.withColumn("edge", F.explode(F.array(page_no, page_no + 1)))
        .groupBy(*LISTING, "edge")
        .agg(
            *[
                F.sum(F.when(is_page_start, F.col(name))).alias(name)
                for name in count_columns
            ],
            F.max(page_no).alias("last_page"),
            F.count_if(F.col("usable") & (page_no >= 1)).alias("marks"),
        )
    )
    listings_df = boundaries_df.groupBy(*LISTING).agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.max("last_page").alias("last_page"),
        F.sort_array(F.collect_list(F.when(F.col("marks") == 1, F.col("edge")))).alias(
            "edges"
        ),
    )

    def expand_gap(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("edges", index), F.col("last_page") + 1)
        return F.when((index % 2 == 0) & (start < end), F.sequence(start, end - 1))

    gaps = F.transform(F.array_prepend("edges", F.lit(1).cast("long")), expand_gap)
    return listings_df.withColumn(
        "missing_pages", F.flatten(F.array_compact(gaps))
    ).drop("edges")


def _parsed(
    responses_df: DataFrame, endpoint: str, body_type: str | None = None
) -> DataFrame:
    """Parse ``body`` for one endpoint's responses. The explode makes Spark parse it only once."""
    body = F.from_json("body", body_type or BODY_TYPES[endpoint], _STRICT_JSON_OPTIONS)
    return responses_df.where(F.col("endpoint") == endpoint).withColumn(
        "body", F.explode(F.array(body))
    )


def _slice_assessments(responses_df: DataFrame) -> DataFrame:
    """Split each rubric's assessments into slices, leaving points as VARIANT.

    An empty or missing array produces one slice.
    """
    last_index = F.greatest(F.array_size("body.assessments") - 1, F.lit(0))

    def build_slice(offset: Column) -> Column:
        assessments = F.slice("body.assessments", offset + 1, _ASSESSMENTS_PER_SLICE)
        return F.struct(offset.alias(FIRST_POSITION), assessments.alias("assessments"))

    slices = F.transform(
        F.sequence(F.lit(0), last_index, F.lit(_ASSESSMENTS_PER_SLICE)), build_slice
    )
    page_id = F.col("fetch_id").alias("page_id")
    return _parsed(responses_df, "rubric").select(page_id, *RUBRIC, F.inline(slices))


def _explode_records(
    responses_df: DataFrame, endpoint: str, key_columns: list[str]
) -> DataFrame:
    exploded_df = _parsed(responses_df, endpoint).select(
        *key_columns, "page_no", F.posexplode("body")
    )
    seq = F.shiftleft(F.col("page_no").cast("long"), 32) + F.col("pos")
    return exploded_df.select(seq.alias("seq"), *key_columns, "col.*")


def _with_numeric_points(assessment: Column) -> Column:
    def cast_points(item: Column) -> Column:
        is_number = F.schema_of_variant(item["points"]).rlike(
            "^(BIGINT|DECIMAL|DOUBLE)"
        )
        return item.withField(
            "points", F.when(is_number, item["points"].cast("double"))
        )

    return assessment.withField("data", F.transform(assessment["data"], cast_points))
