"""Mix sources to target weights using weighted sampling without replacement.

A source smaller than its target is first repeated for as many full epochs as fit. The remainder is
sampled with the method of Efraimidis and Spirakis (2006): each document gets an exponentially
distributed key divided by its quality, and documents are selected in key order until their
cumulative word count reaches the budget.

The cumulative sum is computed in two stages so that no task sorts an entire source: narrow key
ranges are aggregated before the shuffle, and only the range that exhausts the budget is sorted. The
result is one cutoff key per source, which is applied to the documents as they are read.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubricate.llm.texts import word_count
from rubricate.operators.ordered import OrderedGroups, number_rows
from rubricate.operators.skew import lookup
from rubricate.session import shuffle_partitions
from rubricate.storage.scratch import ScratchDirectory, materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weigh = Callable[[DataFrame], DataFrame]

_LEAST_QUALITY = 1e-6
_SOURCE_ORDER = ["unnamed", "pool"]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weigh:
    """Assign source weights by name. Unlisted sources and the null source get ``default``."""
    names = F.array(*map(F.lit, weights)).cast("ARRAY<STRING>")
    values = F.array(*map(F.lit, weights.values())).cast("ARRAY<DOUBLE>")
    weight = F.try_element_at(F.map_from_arrays(names, values), "source")
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weigh:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed_df = sources.withColumns({"all": F.lit(0), "unnamed": F.isnull("source")})
        numbered_df = (
            OrderedGroups.of(keyed_df, ["all"], _SOURCE_ORDER).number("turn").rows()
        )
        weights = F.array(*(F.lit(float(weight)) for weight in cycle))
        index = ((F.col("turn") - 1) % len(cycle)).cast("int")
        return numbered_df.select(*sources.columns, weights[index].alias("weight"))

    return add_weights


def symbol_free_share(text: Column) -> Column:
    """Return a heuristic quality weight: 1 for plain prose, lower as markup density increases."""
    symbol_count = F.regexp_count(text, F.lit(r"[#*$%&|<>{}\\!]"))
    return 1 / (1 + 100 * F.try_divide(symbol_count, F.octet_length(text)))


def plan_mix(
    docs: DataFrame,
    weight_fn: Weigh,
    quality: Column,
    total_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each input ``row`` with its ``size``, ``source_size``, ``target`` and ``copies``.

    Reads ``doc_id``, ``text`` and ``source``; sizes are word counts. ``total_share`` of all words
    is allocated to the sources by weight. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed by weight to sources with spare capacity. The document at
    a source's cutoff is included if that brings the total closer to the target. The result is
    deterministic for the same rows and ``seed``.

    Null is treated as a separate source. Texts that are null or contain no words get zero copies.
    Rows with a null, NaN or non-positive ``quality`` are sampled last. Rows with the same id, text
    and quality share a sampling key; if the cutoff falls on that key, only as many as the budget
    needs are selected. Documents of any length are never truncated, and empty input produces an
    empty mix.
    """
    size, key = F.col("size"), F.col("key")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    weight = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_LEAST_QUALITY)
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("pool"),
        word_count(F.col("text")).alias("size"),
        (F.log(-F.log(uniform)) - F.log(weight)).alias("key"),
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        keys_df = scratch.keep(keyed_df.drop("row"))
        sizes_df = keys_df.groupBy("pool").agg(F.sum("size").alias("source_size"))
        sources = weight_fn(
            scratch.keep(sizes_df.withColumn("source", F.col("pool.source")))
        )
        budgets = scratch.keep(_budgets(sources, total_share, max_epochs, scratch))
        cutoffs = materialize(
            budgets.join(_last_keys(keys_df, budgets, scratch), "pool", "left")
        )
    plan_df = _number_ties(lookup(keyed_df, cutoffs, ["pool"]), cutoffs)
    cutoff_key = F.col("last_key")
    within_quota = F.col("turn") <= F.col("last_taken")
    is_sampled = F.coalesce(
        (key < cutoff_key) | ((key == cutoff_key) & within_quota), F.lit(False)
    )
    copies = F.when(size > 0, F.col("epochs") + is_sampled.cast("long")).otherwise(0)
    return plan_df.select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def mix(
    docs: DataFrame, weight_fn: Weigh, quality: Column, **options: float
) -> DataFrame:
    """Expand the result of ``plan_mix`` to one row per copy, with a 1-based ``epoch`` column.

    An existing ``epoch`` column is overwritten.
    """
    plan_df = plan_mix(docs, weight_fn, quality, **options)
    # Use a generator instead of a filter, which would evaluate every word count a second time.
    copy_indices = F.posexplode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    row_with_epoch = F.col("row").withField("epoch", F.col("pos") + 1)
    return (
        plan_df.select("row", copy_indices)
        .select(row_with_epoch.alias("row"))
        .select("row.*")
    )


def _budgets(
    sources: DataFrame, total_share: float, max_epochs: float, scratch: ScratchDirectory
) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and remaining word ``budget``.

    Sources saturate in order of capacity divided by weight. Assuming that all sources before a
    given one are saturated yields a lower bound on the words per unit of weight, and the largest
    such bound is exact.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = size * float(max_epochs)
    keyed_df = sources.withColumns(
        {"all": F.lit(0), "full_at": F.try_divide(capacity, weight)}
    )
    usable_capacity = F.when(weight > 0, capacity).otherwise(0.0)
    cumulative_df = (
        OrderedGroups.of(scratch.keep(keyed_df), ["all"], ["full_at", "pool"])
        .sum_before("full_words", usable_capacity)
        .sum_before("full_weight", weight)
        .total("all_words", size)
        .total("all_weight", weight)
        .rows()
    )
    remaining_words = F.col("all_words") * float(total_share) - F.col("full_words")
    lower_bound = F.try_divide(
        remaining_words, F.col("all_weight") - F.col("full_weight")
    )
    words_per_weight = (
        cumulative_df.where(weight > 0).select(F.max(lower_bound)).scalar()
    )
    target = F.least(capacity, weight * F.coalesce(words_per_weight, F.lit(0.0)))
    target_words = F.round("target").cast("long")
    divisor = F.greatest(size, F.lit(1))
    return cumulative_df.select("pool", size, target.alias("target")).withColumns(
        {
            "epochs": F.call_function("div", target_words, divisor),
            "budget": target_words % divisor,
        }
    )


def _last_keys(
    keys_df: DataFrame, budgets: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Find each source's cutoff key, where the cumulative word count exceeds the budget.

    ``last_rows`` rows share that key; selecting ``last_taken`` of them is closest to the budget.
    """
    # Keys are on a log scale, so no bucket holds much of a source however the qualities are scaled.
    buckets_per_unit = 4 * shuffle_partitions(keys_df.sparkSession)
    bucketed_df = keys_df.withColumn("range", F.floor(F.col("key") * buckets_per_unit))
    last_bucket = scratch.keep(
        _crossing(bucketed_df, "range", budgets.select("pool", "budget"))
    )
    rows = lookup(
        bucketed_df, last_bucket.select("pool", "range"), ["pool", "range"], "left_semi"
    )
    cutoffs = _crossing(rows, "key", last_bucket.select("pool", "budget"))
    num_selected = F.round(F.col("budget") / (F.col("size") / F.col("rows")))
    return cutoffs.select("pool", "key", "rows", num_selected).toDF(
        "pool", "last_key", "last_rows", "last_taken"
    )


def _number_ties(plan_df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``turn``: the row number within a partially selected cutoff key, otherwise 1."""
    is_partial = F.col("last_taken").between(1, F.col("last_rows") - 1)
    if cutoffs.where(is_partial).isEmpty():
        return plan_df.withColumn("turn", F.lit(1))
    is_tied = F.coalesce(is_partial & (F.col("key") == F.col("last_key")), F.lit(False))
    # Materializing makes the generated ids stable. They only break ties between identical rows.
    tiebreaker = F.struct(
        F.xxhash64(F.col("row").cast("string")), F.monotonically_increasing_id()
    )
    tied_df = materialize(plan_df.where(is_tied).withColumn("place", tiebreaker))
    numbered_df = number_rows(tied_df, ["pool"], ["place"], "turn").drop("place")
    return plan_df.where(~is_tied).withColumn("turn", F.lit(1)).unionByName(numbered_df)


def _crossing(keys_df: DataFrame, order_col: str, budgets: DataFrame) -> DataFrame:
    """Find the ``order_col`` group that exhausts each budget.

    Returns the group's size, row count and the ``budget`` remaining before it.
    """
    aggregates = F.sum("size").alias("size"), F.count("*").alias("rows")
    totals_df = (
        keys_df.groupBy("pool", order_col).agg(*aggregates).join(budgets, "pool")
    )
    prior_size = F.sum("size").over(
        Window.partitionBy("pool").orderBy(order_col)
    ) - F.col("size")
    remaining_df = totals_df.withColumn("budget", F.col("budget") - prior_size)
    return remaining_df.where(F.col("budget").between(0, F.col("size") - 1))
