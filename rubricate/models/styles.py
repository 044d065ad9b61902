"""Cluster reviewers by score mean, score standard deviation and comment rate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.execution import concurrently
from rubricate.functions.numbers import snap_to_zero
from rubricate.functions.text import has_content
from rubricate.operators.assessments import matchable_assessments
from rubricate.operators.reviews import compute_score_shares
from rubricate.sources.tables import Tables
from rubricate.storage.scratch import materialize

FEATURES = ["mean_share", "sd_share", "comment_rate"]

_MIN_DEVIATION = 1e-12


def build_reviewer_profiles(tables: Tables, min_ratings: int = 3) -> DataFrame:
    """Compute ``FEATURES`` for reviewers with at least ``min_ratings`` ratings across courses."""
    has_comment = F.coalesce(F.exists("items.comments", has_content), F.lit(False))
    assessments = matchable_assessments(tables.assessment_pages, items=True)
    return (
        compute_score_shares(
            tables, assessments.withColumn("commented", has_comment).drop("items")
        )
        .groupBy("assessor_id")
        .agg(
            F.count("*").alias("ratings"),
            F.avg("share").alias("mean_share"),
            snap_to_zero(F.stddev_pop("share")).alias("sd_share"),
            F.avg(F.col("commented").cast("int")).alias("comment_rate"),
        )
        .where(F.col("ratings") >= min_ratings)
        .drop("ratings")
    )


def cluster_styles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 2
) -> DataFrame:
    """Add cluster_id from the lowest-cost of ``num_runs`` k-means runs on standardized features."""
    profiles = materialize(profiles)
    count, *moments = profiles.agg(
        F.count("*"), *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    if count == 0:
        return profiles.withColumn("cluster_id", F.lit(0).cast("long"))
    standardized = [
        (F.col(name) - mean) / stddev if stddev > _MIN_DEVIATION else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01)
        for seed in range(num_runs)
    ]
    models = concurrently(
        features_df.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_id = F.col("prediction").cast("long").alias("cluster_id")
    return best_model.transform(features_df).select(*profiles.columns, cluster_id)
