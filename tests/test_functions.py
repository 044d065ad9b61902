"""Test column expressions against plain Python equivalents."""

import csv
import io
import json
import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rubricate.functions import cells, numbers, text, times

# Each example runs a Spark job, so use a few examples with many values each.
fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)
edge_case_texts = st.none() | st.text(
    st.sampled_from(',"\r\n\\ \t\x1f\x7fa🙂 '), max_size=6
)


def evaluate(spark, expression, inputs: list, input_type: str) -> list:
    df = spark.createDataFrame(
        list(enumerate(inputs)), f"place INT, value {input_type}"
    )
    results = df.select("place", expression(F.col("value"))).collect()
    return [result for _, result in sorted(results)]


def test_plain_decimal_formats_special_values(spark):
    inputs = [35.0, -0.0, 1e7, 2e23, 1.25e-5, math.inf, -math.inf, math.nan, None]
    expected = [
        "35.0",
        "-0.0",
        "10000000.0",
        f"2{'0' * 23}.0",
        "0.0000125",
        "inf",
        "-inf",
    ]
    assert evaluate(spark, numbers.plain_decimal, inputs, "DOUBLE") == [
        *expected,
        None,
        None,
    ]


@fast_settings
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=100))
def test_plain_decimal_is_shortest_round_trip_representation(spark, inputs):
    for number, formatted in zip(
        inputs, evaluate(spark, numbers.plain_decimal, inputs, "DOUBLE")
    ):
        shortest = f"{Decimal(repr(number)):f}"
        assert float(formatted) == number
        assert len(formatted) == len(shortest if "." in shortest else f"{shortest}.0")


@fast_settings
@given(st.lists(st.lists(edge_case_texts, min_size=2, max_size=4), min_size=40))
def test_csv_record_round_trips_through_stdlib_reader(spark, records):
    lines = evaluate(spark, cells.csv_record, records, "ARRAY<STRING>")
    parsed = csv.reader(io.StringIO("\n".join(lines), newline=""), strict=True)
    assert list(parsed) == [[cell or "" for cell in record] for record in records]


@fast_settings
@given(st.lists(st.lists(edge_case_texts, min_size=2, max_size=4), min_size=40))
def test_parses_stdlib_csv_writer_output(spark, records):
    def parse(csv_text):
        return F.transform(cells.csv_records(csv_text), cells.csv_cells)

    csv.writer(buffer := io.StringIO(newline="")).writerows(records)
    [parsed] = evaluate(spark, parse, [buffer.getvalue()], "STRING")
    assert parsed == [[cell or "" for cell in record] for record in records]


def test_list_cell_escapes_only_what_json_requires(spark):
    texts = ['a"\\/', None, "\n\t\x1f\x7f", "é🙂 "]
    [cell] = evaluate(spark, cells.list_cell, [texts], "ARRAY<STRING>")
    assert cell == '["a\\"\\\\/",null,"\\n\\t\\u001F\x7f","é🙂 "]'
    assert json.loads(cell) == texts


def test_share_requires_finite_points_and_positive_maximum(spark):
    pairs = [
        (3.0, 4.0),
        (3.0, 0.0),
        (3.0, -1.0),
        (math.nan, 4.0),
        (3.0, math.inf),
        (None, 4.0),
    ]
    shares = evaluate(
        spark, lambda pair: numbers.share_of(pair[0], pair[1]), pairs, "ARRAY<DOUBLE>"
    )
    assert shares == [0.75, None, None, None, None, None]


def test_only_space_tab_cr_and_lf_count_as_whitespace(spark):
    inputs = [None, " \t\r\n", " ", " TRÈS \r\n bien　! "]
    assert evaluate(spark, text.has_content, inputs, "STRING") == [
        False,
        False,
        True,
        True,
    ]
    assert evaluate(spark, text.word_count, inputs, "STRING") == [0, 0, 1, 2]
    normalized = [None, "", " ", "très bien　!"]
    assert evaluate(spark, text.normalize, inputs, "STRING") == normalized


def test_time_functions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    before_dst_transition = datetime(2024, 3, 10, 0, 45, tzinfo=UTC)

    def build_time_struct(timestamp):
        return F.struct(
            times.utc_date(timestamp),
            times.micros_between(
                times.period_start(timestamp, timedelta(hours=1)), timestamp
            ),
            times.micros_between(
                timestamp, times.later_by(timestamp, timedelta(days=1))
            ),
        )

    [result] = evaluate(spark, build_time_struct, [before_dst_transition], "TIMESTAMP")
    assert tuple(result) == (date(2024, 3, 10), 45 * 60 * 10**6, 86_400 * 10**6)
