"""Extract recurring topics from written feedback and compute their weight in each assignment.

Individual comments are too short for a topic model, so they are *pooled*: all comments on one
criterion of one assignment form a document, and the assignment's submission comments form another.
Praise and filler words are evenly distributed across pools, whereas topical terms are *bursty*
(concentrated in a few pools). Only bursty terms are used, so no stop-word list is needed for any
language.

Topics are the communities of the bipartite pool-term graph, found by label propagation (Raghavan
et al., 2007). Terms, pools and topics are all stored as DataFrames, so their number is unbounded,
and a topic specific to one course is preserved however many other courses there are.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from rubricate.functions.numbers import clamp, share_of
from rubricate.functions.rows import collect_in_order
from rubricate.functions.text import has_content, words
from rubricate.keys import ASSIGNMENT, CRITERION, TASK
from rubricate.operators.assessments import explode_items, matchable_assessments
from rubricate.operators.assignments import explode_criteria
from rubricate.operators.comments import explode_comments
from rubricate.operators.ordered import number_rows
from rubricate.operators.reviews import get_latest_matches, reviews_with_rubric
from rubricate.operators.skew import CachedJoinInput, lookup, split_by_group_size
from rubricate.session import max_group_rows, shuffle_partitions
from rubricate.sources.tables import Tables
from rubricate.storage.scratch import IterationCheckpoint, ScratchDirectory, materialize

_POOL_KEYS = [*ASSIGNMENT, "criterion_id"]
_MIN_BURSTINESS = 2.0
_TERMS_PER_LABEL = 8


def extract_peer_comments(tables: Tables) -> DataFrame:
    """Return each ``text`` from an assigned reviewer's latest assessment or submission comments.

    Rubric comments include their criterion_id and the ``share`` of points awarded.
    """
    assessments = matchable_assessments(tables.assessment_pages, items=True)
    items = explode_items(get_latest_matches(reviews_with_rubric(tables), assessments))
    items = items.where(~F.col("superseded") & has_content(F.col("comments")))
    rubric_comments = lookup(items, explode_criteria(tables.rubrics), CRITERION).select(
        *_POOL_KEYS,
        clamp(share_of("points", "max_points"), 0.0, 1.0).alias("share"),
        F.col("comments").alias("text"),
    )
    thread_comments = explode_comments(tables.submissions).withColumnsRenamed(
        {
            "submission_id": "asset_id",
            "author_id": "assessor_id",
            "comment_text": "text",
        }
    )
    reviewer_comments = lookup(
        thread_comments, tables.peer_reviews.select(*TASK).distinct(), TASK, "left_semi"
    )
    return rubric_comments.unionByName(
        reviewer_comments.select(*ASSIGNMENT, "text"), allowMissingColumns=True
    )


def extract_topics(comments: DataFrame) -> DataFrame:
    """Return one row per assignment and topic mentioned in its comments.

    ``weight`` is the topic's fraction of the assignment's mentions. ``mean_share`` is the mean
    share of points awarded with those mentions; a low value indicates that the class struggles.
    Courses with no bursty terms, such as a small course processed alone, fall back to their
    recurring terms.
    """
    with ScratchDirectory(comments.sparkSession) as scratch:
        texts = comments.where(F.isnotnull("text")).select(*_POOL_KEYS, "share", "text")
        texts = scratch.keep(
            texts.withColumn("number", F.monotonically_increasing_id())
        )
        term_counts = scratch.keep(_count_terms(texts, scratch))
        edges = materialize(_filter_bursty_terms(term_counts, texts.count(), scratch))
    terms = _propagate_labels(edges)
    rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("support"), "term")
    )
    top_terms = terms.withColumn("rank", rank).where(F.col("rank") <= _TERMS_PER_LABEL)
    labels = top_terms.groupBy("theme").agg(
        collect_in_order("term", "rank").alias("top_terms")
    )
    labels = materialize(labels.withColumn("all", F.lit(0)))
    labels = number_rows(labels, ["all"], ["theme"], "topic_id")
    topic_stats = (
        lookup(edges, terms, ["term"])
        .groupBy(*ASSIGNMENT, "theme")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.try_divide(F.sum("share_sum"), F.sum("scored")).alias("mean_share"),
        )
    )
    weight = F.col("mentions") / F.sum("mentions").over(Window.partitionBy(*ASSIGNMENT))
    return lookup(topic_stats, labels, ["theme"]).select(
        *ASSIGNMENT,
        "topic_id",
        "top_terms",
        "mentions",
        weight.alias("weight"),
        "mean_share",
    )


def _count_terms(texts: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Count comments per pool and term; ``recurs`` flags terms found in multiple distinct texts.

    ``pool`` is the lowest comment number in the pool, and ``size`` is its comment count. A text is
    much smaller than its term counts, so normal-sized pools are shuffled before tokenization.
    """
    normal_df, oversized_df = split_by_group_size(
        texts, _POOL_KEYS, max_group_rows(scratch.spark)
    )
    pool_aggs = {"pool": F.min("number"), "size": F.count("*")}

    def aggregate_terms(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("digest", F.xxhash64("text"))
            .withColumn("term", F.explode(F.array_distinct(words("text"))))
            .groupBy(*_POOL_KEYS, *pool_aggs, "term")
            .agg(
                F.count("*").alias("mentions"),
                (F.min("digest") != F.max("digest")).alias("recurs"),
                F.count("share").alias("scored"),
                F.sum("share").alias("share_sum"),
            )
            .drop("criterion_id")
        )

    window_cols = {
        name: agg.over(Window.partitionBy(*_POOL_KEYS))
        for name, agg in pool_aggs.items()
    }
    repartitioned = normal_df.repartition(
        shuffle_partitions(scratch.spark), *_POOL_KEYS
    )
    term_counts = aggregate_terms(repartitioned.withColumns(window_cols))
    if oversized_df is None:
        return term_counts
    oversized_df = oversized_df.withColumn("key", F.struct(*_POOL_KEYS))
    pool_stats = oversized_df.groupBy("key").agg(
        *(agg.alias(name) for name, agg in pool_aggs.items())
    )
    return term_counts.unionByName(
        aggregate_terms(lookup(oversized_df, scratch.keep(pool_stats), ["key"]))
    )


def _filter_bursty_terms(
    term_counts: DataFrame, total_comments: int, scratch: ScratchDirectory
) -> DataFrame:
    """Filter ``term_counts`` to bursty terms, or to recurring terms for courses that have none.

    A term's burstiness is the probability that another comment in the same pool also contains it,
    divided by the probability that any comment contains it. The term must also recur in distinct
    texts, which excludes copy-pasted comments.
    """
    mentions = F.col("mentions")
    cooccurrences = F.sum(mentions * F.try_divide(mentions - 1, F.col("size") - 1))
    # Discount the first co-occurrence, since rare terms can repeat within a pool by chance.
    burstiness = (cooccurrences - 1) * total_comments / F.pow(F.sum(mentions), 2)
    bursty_terms = (
        term_counts.groupBy("term")
        .agg((F.bool_or("recurs") & (burstiness >= _MIN_BURSTINESS)).alias("thematic"))
        .where("thematic")
    )
    # Materialize the term list first to avoid shuffling the counts if it is small.
    edges = scratch.keep(
        lookup(term_counts, scratch.keep(bursty_terms), ["term"], "left_semi")
    )
    covered_courses = scratch.keep(edges.select("course_id").distinct())
    return edges.unionByName(
        lookup(term_counts.where("recurs"), covered_courses, ["course_id"], "anti")
    )


def _propagate_labels(edges: DataFrame) -> DataFrame:
    """Return each term's label (``theme``) and its ``support``, starting from one label per term.

    Iterates until no term changes label. Convergence is guaranteed because pools and terms are
    updated alternately: each change either increases the edge weight within communities or, on a
    tie, moves to a label that sorts later.
    """
    # Log-scale the counts so that one very large course cannot dominate the topics of all others.
    # Integer sums are order-independent, so ties do not depend on partitioning.
    edge_weight = (
        F.round(100 * F.pow(F.log1p("mentions"), 2)).cast("long").alias("strength")
    )
    terms = IterationCheckpoint(
        edges.select("term", F.col("term").alias("theme")).distinct()
    )
    with CachedJoinInput(
        edges.select("pool", "term", edge_weight), ["pool"]
    ) as by_pool:
        labeled_edges = by_pool.rows.withColumn("theme", F.col("term"))
        while True:
            previous_labels = terms.rows.select("term", F.col("theme").alias("before"))
            observation = Observation()
            terms.advance(
                _select_top_label(
                    by_pool.lookup(_select_top_label(labeled_edges, "pool")), "term"
                )
                .join(previous_labels, "term", "left")
                .observe(
                    observation,
                    F.count_if(F.col("theme") != F.col("before")).alias("moved"),
                )
                .drop("before")
            )
            if observation.get["moved"] == 0:
                return terms.rows
            labeled_edges = lookup(by_pool.rows, terms.rows, ["term"])


def _select_top_label(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the label with the highest total edge weight for each node in ``node_col``."""
    votes = edges.groupBy(node_col, "theme").agg(F.sum("strength").alias("support"))
    top_label = F.max(F.struct("support", "theme"))
    return (
        votes.groupBy(node_col).agg(top_label.alias("best")).select(node_col, "best.*")
    )
