"""Test the filter audit against reference SQL and against applying the filters sequentially."""

import itertools
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from rubricate.llm import jobs
from rubricate.llm.filter_audit import (
    Copies,
    audit_filters,
    audit_orders,
    mask_cells,
    standard_filters,
)
from tests.llm.corpora import sort_rows, make_edge_case_df, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def run_reference_sql(docs_df, labels_df) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        connection.register("labels", labels_df.toArrow())
        return sort_rows(connection.sql(jobs.FILTER_INTERACTIONS_SQL).fetchall())


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    docs_df, labels_df = (
        jobs.read(spark, medium_dir, name) for name in ("documents", "labels")
    )
    audit_df = jobs.filter_interactions(spark, medium_dir)
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert sort_rows(audit_df) == run_reference_sql(docs_df, labels_df)


def test_edge_case_rows_match_reference_sql(spark):
    label_rows = [
        (1, 1, 0),
        (1, 0, 1),
        (1, 1, 0),
        (10, None, 1),
        (16, 1, None),
        (None, 1, 1),
    ]
    docs_df = make_edge_case_df(spark)
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    audit_df = audit_filters(
        docs_df, standard_filters(F.col("text")), labels_df, F.col("lang")
    )
    assert audit_df.count() == 2 * 120 * 5
    assert sort_rows(audit_df) == run_reference_sql(docs_df, labels_df)


def test_standard_filters_at_threshold_boundaries(spark):
    distinct_words = [f"w{n}" for n in range(200)]
    cases = {
        " ".join(distinct_words): 0,
        "\n".join(distinct_words[1:]): 1,
        " ".join(distinct_words[:100] * 2): 0,
        " ".join(distinct_words[:100] * 2 + ["w0"]): 2,
        "ABC" + "É" * 97: 1,
        "ABC" + "É" * 96: 1 + 4,
        "a|b": 1 + 8,
    }
    rows = [(doc_id, text, text) for doc_id, text in enumerate(cases)]
    rows += [
        (20, None, "null"),
        (20, "", "tied"),
        (21, "", "later"),
        (None, "a|b", "no id"),
    ]
    filters = standard_filters(F.col("text"))
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    mask_counts_df = mask_cells(table(spark, rows), filters, labels_df, F.col("lang"))
    expected = cases | {"null": 1, "tied": 1, "later": 1 + 16, "no id": 1 + 8 + 16}
    assert dict(mask_counts_df.select("part", "mask").collect()) == expected


def test_custom_filter_audit_matches_sequential_filtering(spark):
    rng = random.Random(0)
    rows = [(n, rng.choice("uvwxyz") * rng.randint(1, 9), "aa") for n in range(150)]
    first_ids = {text: n for n, text, _ in reversed(rows)}
    failed_ids = {
        "x": {n for n, text, _ in rows if len(text) < 4},
        "'": {n for n, text, _ in rows if n > first_ids[text]},
        "z": {n for n, _, _ in rows if n % 3 == 0},
    }
    filters = {
        "x": F.length("text") < 4,
        "'": Copies(F.col("text")),
        "z": F.when(F.col("doc_id") % 3 == 0, True),
    }
    labels_df = spark.createDataFrame(
        [(n, n % 2, int(n < 9)) for n in range(100)], LABELS_SCHEMA
    )

    expected, total_removed = [], Counter()
    for order in itertools.permutations(failed_ids):
        remaining = set(range(150))
        for step, name in enumerate(order, 1):
            removed = remaining & failed_ids[name]
            remaining = remaining - failed_ids[name]
            exclusive = failed_ids[name].difference(
                *(failed_ids[other] for other in failed_ids if other != name)
            )
            removed_by_label = removed & set(range(1, 100, 2)), removed & set(range(9))
            counts = map(
                len,
                (
                    remaining,
                    removed,
                    failed_ids[name] - removed,
                    exclusive,
                    *removed_by_label,
                ),
            )
            expected.append(("aa", "".join(order), step, *counts))
            total_removed[name] += len(removed)
    audit_df = audit_filters(table(spark, rows), filters, labels_df, F.col("lang"))
    assert sort_rows(audit_df) == sort_rows(
        (*row, total_removed[row[1][row[2] - 1]]) for row in expected
    )


def test_many_groups_do_not_hit_cte_recursion_row_limit(spark, configure):
    configure({"spark.sql.cteRecursionRowLimit": 100})
    count_exprs = ["2L AS documents", "1L AS good", "0L AS toxic"]
    mask_counts_df = spark.range(50).selectExpr(
        "string(id) AS part", "int(id % 8) AS mask", *count_exprs
    )
    assert audit_orders(mask_counts_df, "ABC").count() == 50 * 6 * 3


@pytest.mark.parametrize("letters", [[], ["AB"], list("ABCDEFGHI")])
def test_rejects_invalid_filter_count_or_multi_character_names(spark, letters):
    with pytest.raises(ValueError):
        audit_orders(spark.range(0), letters)
