"""Audit what each filter in a cleaning pipeline removes, for every possible filter order.

The corpus is scanned once. Each document gets a bitmask with one bit set per failed filter, and
documents with the same mask are aggregated into one *cell*. All orders are then evaluated on the
cells alone, using a recursive CTE that extends each filter prefix with every unused filter and
tracks the bits applied so far. Auditing 120 orders takes no more corpus scans than auditing one.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubricate.llm.texts import WORD
from rubricate.operators.skew import lookup
from rubricate.storage.scratch import ScratchDirectory, materialize

# The number of orders grows factorially: eight filters already have 40,320.
MAX_FILTERS = 8

_LAST_ID = 2**63 - 1
_FAILS_HERE = "c.mask & (applied | bit) = bit"
# Per-step metrics: name -> (cell count to sum, predicate that selects the cells).
_FIGURES = {
    "kept": ("documents", "c.mask & (applied | bit) = 0"),
    "removed": ("documents", _FAILS_HERE),
    "redundant": ("documents", "c.mask & bit != 0 AND c.mask & applied != 0"),
    "unique_fails": ("documents", "c.mask = bit"),
    "good_lost": ("good", _FAILS_HERE),
    "toxic_lost": ("toxic", _FAILS_HERE),
}
_SUMS = ", ".join(
    f"aggregate(cells, 0L, (total, c) -> total + if({predicate}, c.{count_field}, 0))"
    for count_field, predicate in _FIGURES.values()
)
# LIMIT ALL disables Spark's recursive CTE row limit; the recursion ends once all filters are used.
_PREFIXES = f"""
    WITH RECURSIVE prefixes (part, prefix, applied, {", ".join(_FIGURES)}) AS (
        SELECT part, '', 0, {", ".join("0L" for _ in _FIGURES)} FROM {{parts}}
        UNION ALL
        SELECT part, prefix || letter, applied | bit, {_SUMS}
        FROM prefixes JOIN {{parts}} USING (part)
        LATERAL VIEW inline(filters) AS letter, bit
        WHERE applied & bit = 0
    )
    SELECT * FROM prefixes LIMIT ALL
"""


class Copies(NamedTuple):
    """Deduplication filter: a row fails if one with a smaller ``doc_id`` has the same ``key``."""

    key: Column


# Maps each one-letter filter name to its failure condition or to a deduplication filter.
Filters = Mapping[str, Column | Copies]


def standard_filters(text: Column) -> Filters:
    """Return the default filters, treating null text as empty.

    They reject text that is too short (A), repetitive (B), uppercase-heavy (C), contains markup (D)
    or is a duplicate (E).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    uppercase_count = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "A": F.size(words) < 200,
        "B": 2 * F.size(F.array_distinct(words)) < F.size(words),
        "C": 100 * uppercase_count > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": Copies(text),
    }


def audit_filters(
    docs: DataFrame, filters: Filters, labels: DataFrame, part: Column
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and ``step``, including zero counts.

    The metrics count rows within the part: ``kept`` rows remain after the step, ``removed`` rows
    are dropped by it, ``redundant`` rows fail its filter but were dropped earlier, and
    ``unique_fails`` rows fail only its filter. ``good_lost`` and ``toxic_lost`` count the removed
    rows flagged with a 1 in ``labels`` (``doc_id``, ``quality``, ``toxic``). ``shapley`` sums the
    filter's removals over all orders; divide it by the number of orders to get the Shapley value.

    A null part becomes the empty string, and a null condition passes. Repeated rows are all
    counted. Rows tied on the smallest id are not duplicates of each other, and null ids sort last.
    A label applies if any row for that id has it. Texts are never truncated or shuffled. Other
    columns are ignored, and empty input has no parts and so produces no rows.
    """
    return audit_orders(mask_cells(docs, filters, labels, part), list(filters))


def mask_cells(
    docs: DataFrame, filters: Filters, labels: DataFrame, part: Column
) -> DataFrame:
    """Count all ``documents``, and the ``good`` and ``toxic`` ones, per ``part`` and ``mask``.

    The first filter uses the least significant bit. Duplicates are detected globally, across parts.
    """
    _check_names(list(filters))
    rules = {1 << i: rule for i, rule in enumerate(filters.values())}
    keys = {bit: rule.key for bit, rule in rules.items() if isinstance(rule, Copies)}
    row_bits = [
        F.when(rule, bit).otherwise(0) for bit, rule in rules.items() if bit not in keys
    ]
    evaluated = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        sum(row_bits, F.lit(0)).alias("mask"),
        *(
            F.unhex(F.sha2(key, 256)).alias(f"digest_{bit}")
            for bit, key in keys.items()
        ),
    )
    label_flags = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        masked = evaluated = scratch.keep(evaluated)
        for bit in keys:
            # Including the id in the join key spreads large duplicate groups out, avoiding skew.
            digest = f"digest_{bit}"
            first_ids = evaluated.groupBy(digest).agg(F.min("doc_id").alias("doc_id"))
            masked = lookup(
                masked, first_ids.withColumn("first", F.lit(True)), [digest, "doc_id"]
            )
            duplicate_bit = F.when(
                F.isnull("first") & F.isnotnull(digest), bit
            ).otherwise(0)
            masked = masked.withColumn("mask", F.col("mask") + duplicate_bit).drop(
                digest, "first"
            )
        label_counts = [F.count_if(name).alias(name) for name in ("good", "toxic")]
        cells = lookup(masked, label_flags, ["doc_id"]).groupBy("part", "mask")
        return materialize(cells.agg(F.count("*").alias("documents"), *label_counts))


def audit_orders(cells: DataFrame, filter_names: Sequence[str]) -> DataFrame:
    """Compute the ``audit_filters`` result from the ``mask_cells`` output for the named filters."""
    _check_names(filter_names)
    filters = [
        F.struct(F.lit(name), F.lit(1 << i)) for i, name in enumerate(filter_names)
    ]
    # The collected list is bounded: a part has at most one cell per mask, regardless of its size.
    cell_list = F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias(
        "cells"
    )
    with ScratchDirectory(cells.sparkSession) as scratch:
        parts = scratch.keep(
            cells.groupBy("part").agg(cell_list, F.array(*filters).alias("filters"))
        )
        prefixes = materialize(cells.sparkSession.sql(_PREFIXES, parts=parts))

    step = F.explode(F.sequence(F.lit(1), F.lit(len(filter_names)))).alias("step")
    filter_window = Window.partitionBy("part", F.right("prefix", F.lit(1)))
    return (
        prefixes.where(F.length("prefix") == len(filter_names))
        .select("part", F.col("prefix").alias("filter_order"), step)
        .withColumn("prefix", F.left("filter_order", "step"))
        .join(prefixes, ["part", "prefix"])
        .withColumn("shapley", F.sum("removed").over(filter_window))
        .select("part", "filter_order", "step", *_FIGURES, "shapley")
    )


def _check_names(filter_names: Sequence[str]) -> None:
    if not 0 < len(filter_names) <= MAX_FILTERS or any(
        len(name) != 1 for name in filter_names
    ):
        raise ValueError(
            f"give 1 to {MAX_FILTERS} filters, each named by one character"
        )
