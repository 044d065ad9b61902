"""Jobs that measure the quality of rubrics and their criteria."""

from pyspark.sql import DataFrame, SparkSession

from rubricate.analytics import criteria
from rubricate.sources.tables import Source, Tables


def criterion_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-criterion statistics to identify hard, easy or unused criteria."""
    tables = Tables.read(spark, source)
    return criteria.statistics(tables.assessment_pages_without_comments, tables.rubrics)


def criterion_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute score correlations between a rubric's criteria to find possibly redundant ones."""
    tables = Tables.read(spark, source)
    return criteria.correlations(
        tables.assessment_pages_without_comments, tables.rubrics
    )


def rubric_internal_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the internal consistency (Cronbach's alpha) of each rubric's criteria."""
    tables = Tables.read(spark, source)
    return criteria.internal_consistency(
        tables.assessment_pages_without_comments, tables.rubrics
    )
