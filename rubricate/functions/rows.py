"""Small expressions for states, counts, findings and ordered lists."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_state(*states: str) -> Column:
    """True if workflow_state is exactly one of ``states``; false, never null, otherwise."""
    state = F.col("workflow_state")
    return state.isNotNull() & state.isin(*states)


def or_zero(name: str) -> Column:
    """A count that an outer join may have left null, under the same name."""
    return F.coalesce(name, F.lit(0)).alias(name)


def each_finding(**tests: Column) -> Column:
    """Generator: one row for each test that holds, carrying the test's name."""
    findings = F.array(*[F.when(test, name) for name, test in tests.items()])
    return F.explode(F.array_compact(findings))


def collect_in_order(name: str, *order: Column | str) -> Column:
    """Aggregate: column ``name`` as a list sorted by ``order``, with nulls and repeats kept.

    Meant for results in which the list is itself one cell; the group must fit in that cell.
    """
    return F.sort_array(F.collect_list(F.struct(*order, name)))[name]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inside a lambda Spark would do so for every element."""
    return F.transform(F.array(value), body)[0]
