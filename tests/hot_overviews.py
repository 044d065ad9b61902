"""Run the overview report on skewed synthetic exports where one key holds a third of the reviews.

Spark event logs are written to the given directory so that a test can check the size of each task.
"""

import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rubricate import Tables, build_session
from rubricate.reports.overview import overview

NUM_REVIEWS = 60_000
NUM_COURSES = 200


def make_export_tables(spark: SparkSession, skew_case: str) -> Tables:
    def apply_skew(key_expr: str, *cases: str) -> str:
        return f"if(id % 3 = 0, 0, {key_expr})" if skew_case in cases else key_expr

    course_expr = apply_skew(f"id % {NUM_COURSES}", "pair", "assignment", "recipient")
    reviews = spark.range(NUM_REVIEWS).selectExpr(
        "id AS seq",
        f"{course_expr} AS course_id",
        f"{course_expr} AS assignment_id",
        f"{apply_skew('id % 20000', 'recipient', 'pair')} AS user_id",
        f"{apply_skew('id', 'pair')} AS assessor_id",
        f"{apply_skew('id % 20000', 'pair')} AS asset_id",
        "'completed' AS workflow_state",
    )
    courses = spark.range(NUM_COURSES).selectExpr("id", "id AS course_id")
    assessments_expr = "array(struct(assessor_id, asset_id AS artifact_id, 1D AS score)) AS assessments"
    enrollment_exprs = [
        "seq",
        "course_id",
        "user_id AS id",
        "'' AS name",
        "'student' AS enrollment_type",
    ]
    return Tables.of(
        assignments=courses.withColumn("rubric_settings", F.struct("id")),
        rubrics=courses.withColumn("points_possible", F.lit(1.0)),
        peer_reviews=reviews,
        course_users=reviews.where("seq = user_id").selectExpr(*enrollment_exprs),
        assessment_pages=reviews.where("seq = assessor_id").selectExpr(
            "seq AS page_id", "course_id", "course_id AS rubric_id", assessments_expr
        ),
    )


def main(event_log_dir: str) -> None:
    spark = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": event_log_dir,
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }
    )
    for skew_case in ("pair", "assignment", "recipient"):
        spark.sparkContext.setLocalProperty("hot", skew_case)
        overview(make_export_tables(spark, skew_case)).write.format("noop").mode(
            "append"
        ).save()
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1])
