"""Detection of scoring patterns that suggest collusion or low effort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.numbers import SLACK, finite_or_null
from rubricate.keys import ASSIGNMENT
from rubricate.operators.skew import lookup
from rubricate.storage.scratch import materialize


def straight_liners(ratings: DataFrame, min_ratings: int = 3) -> DataFrame:
    """Find reviewers who gave the same score in all their ratings for an assignment."""
    score = F.col("score")
    kind = (
        F.when(score == 0, "zero")
        .when(score >= finite_or_null("maximum"), "full_marks")
        .otherwise("constant")
    )
    return (
        ratings.groupBy(*ASSIGNMENT, "assessor_id")
        .agg(
            F.count("*").alias("ratings"),
            F.max(score).alias("highest"),
            F.min(score).alias("score"),
            F.max("points_possible").alias("maximum"),
        )
        .where((F.col("ratings") >= min_ratings) & (score == F.col("highest")))
        .select(*ASSIGNMENT, "assessor_id", "ratings", score, kind.alias("kind"))
    )


def mutual_ratings(shares: DataFrame, high_share_threshold: float = 0.9) -> DataFrame:
    """Find pairs who rated each other in an assignment, and flag those who both gave high marks."""
    assessor = F.col("assessor_id")
    assessee = F.col("user_id")
    return (
        shares.where(assessor != assessee)
        .groupBy(
            *ASSIGNMENT,
            F.least(assessor, assessee).alias("person_a"),
            F.greatest(assessor, assessee).alias("person_b"),
        )
        .agg(
            F.avg(F.when(assessor < assessee, F.col("share"))).alias("a_to_b"),
            F.avg(F.when(assessor > assessee, F.col("share"))).alias("b_to_a"),
        )
        .dropna(subset=["a_to_b", "b_to_a"])
        .withColumn(
            "mutual_high", F.least("a_to_b", "b_to_a") >= high_share_threshold - SLACK
        )
    )


def full_mark_circles(shares: DataFrame) -> DataFrame:
    """Find directed triangles of full marks (a -> b -> c -> a), where a has the lowest id.

    Each triangle is found by closing the two-hop path through its lowest-degree vertex. A vertex
    has at most sqrt(2 * edges) higher-degree neighbors, so a user who exchanges full marks with the
    whole class is never the middle vertex of many paths.
    """
    edges = _full_mark_links(shares)
    incoming_edges = edges.where(~F.col("upward")).drop("upward")
    outgoing_edges = edges.where("upward").drop("upward")
    paths = lookup(
        incoming_edges.toDF("course_id", "first", "middle", "ratings_in"),
        outgoing_edges.toDF("course_id", "middle", "last", "ratings_out"),
        ["course_id", "middle"],
        "inner",
    )
    closing_edges = edges.drop("upward").toDF(
        "course_id", "last", "first", "ratings_back"
    )
    triangles = lookup(paths, closing_edges, ["course_id", "last", "first"], "inner")

    vertices = ["first", "middle", "last"]
    canonical_rotation = F.least(
        *[F.array(*vertices[shift:], *vertices[:shift]) for shift in range(3)]
    )
    return triangles.select(
        "course_id",
        *[
            canonical_rotation[index].alias(f"person_{letter}")
            for index, letter in enumerate("abc")
        ],
        (F.col("ratings_in") + F.col("ratings_out") + F.col("ratings_back")).alias(
            "ratings"
        ),
    )


def _full_mark_links(shares: DataFrame) -> DataFrame:
    """Build assessor-to-assessee edges, weighted by the number of full-mark ratings.

    ``upward`` is true if the assessee has the higher degree, with ties broken by id.
    """
    endpoints = ["assessor_id", "user_id"]
    full_marks = shares.where(
        (F.col("share") >= 1) & (F.col("assessor_id") != F.col("user_id"))
    )
    edges = full_marks.groupBy("course_id", *endpoints).agg(
        F.count("*").alias("ratings")
    )
    edges = materialize(edges)
    degree_ranks = (
        edges.select("course_id", F.explode(F.array(*endpoints)).alias("person"))
        .groupBy("course_id", "person")
        .agg(F.struct(F.count("*").alias("degree"), "person").alias("rank"))
    )
    for endpoint in endpoints:
        edges = lookup(
            edges,
            degree_ranks.toDF("course_id", endpoint, f"{endpoint}_rank"),
            ["course_id", endpoint],
        )
    is_upward = F.col("assessor_id_rank") < F.col("user_id_rank")
    return edges.select("course_id", *endpoints, "ratings", is_upward.alias("upward"))
