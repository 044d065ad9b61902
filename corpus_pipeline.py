"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Stage outputs are checkpointed as Parquet, so losing an executor never recomputes an earlier stage.
All stages except the last preserve their input columns, regardless of column names. Every stage
processes texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.llm import (
    decontamination,
    jobs,
    language,
    mixing,
    near_duplicates,
    repeats,
)
from rubricate.storage.scratch import IterationCheckpoint, releasing_shuffles


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language, including null texts and those with no letters.

    A tie between languages counts as unidentified, and duplicate rows get the same result. Language
    dictionaries are built from the documents' own labels. If there are no labels, the stage warns
    and keeps every text that contains a letter.
    """
    return language.drop_unidentified(docs, language.build_dictionaries(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    If that row is duplicated, only one copy is kept. Null and empty texts form a single cluster.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring and drop documents left empty.

    Null and empty texts pass through unchanged, duplicate rows count as one document, and texts
    with the same id are ordered by hash. ``n_chars`` is recomputed from the deduplicated text.
    """
    deduplicated = repeats.strip_repeats(docs, length=100)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including those that match several equally.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time a document is selected for the mix, numbered by ``epoch``.

    Documents with no words are never selected. Duplicate rows rank equally, and as many are
    selected as fit the budget.
    """
    quality = mixing.symbol_free_share(F.col("text"))
    return mixing.mix(docs, mixing.cyclic_weights(jobs.SOURCE_WEIGHTS), quality)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    checkpoint = IterationCheckpoint(jobs.read(spark, sf_dir, "documents"))
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            checkpoint.advance(stage(spark, checkpoint.rows, sf_dir))
    return checkpoint.rows
