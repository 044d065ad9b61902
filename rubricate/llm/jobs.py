"""Predefined jobs with default settings. Each takes a SparkSession and a folder of Parquet tables.

The input tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, plus quality and toxic as 0 or 1).
"""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.llm import (
    boilerplate,
    decontamination,
    filter_audit,
    language,
    licences,
    mixing,
    near_duplicates,
    periodic_runs,
    personal_data,
    quality_model,
    quality_rules,
    repeats,
    token_counts,
)
from rubricate.storage.scratch import unique_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
BEST_GRADE = 3
# Reference implementation of the filter audit in plain DuckDB SQL, used to test the job.
FILTER_INTERACTIONS_SQL = (
    files(__package__) / "sql/filter_interactions.sql"
).read_text("utf-8")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the table at ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of ids held out from model training for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and the best match."""
    docs_df = read(spark, folder, "documents")
    benchmark_df = read(spark, folder, "benchmark")
    matches_df = decontamination.find_contamination(docs_df, benchmark_df)
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        F.get("matches", 0)["item_id"].alias("item_id"),
        F.get("matches", 0)["similarity"].alias("similarity"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters_df = near_duplicates.find_near_duplicates(read(spark, folder, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence family (null if it has no notice) and notice paragraphs."""
    df = read(spark, folder, "documents")
    notices_df = df.select(
        "doc_id", licences.train(df).scan(F.col("text")).alias("notices")
    )
    licence = licences.main_licence(F.col("notices"))
    return notices_df.select("doc_id", licence.alias("licence"), "notices")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's duplicate spans of 100+ bytes and hash the deduplicated text."""
    repeats_df = repeats.find_repeats(read(spark, folder, "documents"))
    return repeats_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    weight_fn = mixing.cyclic_weights(SOURCE_WEIGHTS)
    score = mixing.symbol_free_share(F.col("text"))
    df = mixing.plan_mix(read(spark, folder, "documents"), weight_fn, score)
    n_words = (F.col("size") * F.col("copies")).alias("taken")
    return df.select(
        "row.doc_id", "size", "source_size", "target", n_words, "row.source", "copies"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = boilerplate.extract_text(read(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select(
        "page_id", "url", "text", n_chars, "template_blocks", "marked_blocks"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with its margin and a flag for low-margin predictions."""
    df = read(spark, folder, "documents")
    pred = language.identify(
        F.col("text"), language.build_dictionaries(df.where(~held_out()))
    )
    pred_df = df.select("doc_id", held_out().alias("held_out"), pred.alias("guess"))
    return pred_df.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade and whether the top grade has probability >= 0.5.

    The labels define four grades: 0 for toxic junk, 1 for junk, 2 for toxic prose and 3 for prose.
    With no labels the model cannot be trained, so grades are null and every document is kept.
    """
    docs_df = read(spark, folder, "documents")
    labels_df = read(spark, folder, "labels")
    grade = (2 * F.col("quality") + 1 - F.col("toxic")).alias("grade")
    model = quality_model.fit(
        docs_df, labels_df.where(~held_out()).select("doc_id", grade)
    )
    graded_df = docs_df.select(
        "doc_id", model.predict(F.col("text"), BEST_GRADE).alias("grade")
    )
    is_kept = F.coalesce(F.col("grade.tail_probability") >= 0.5, F.lit(True))
    return graded_df.select("doc_id", "grade.*", is_kept.alias("kept"))


def document_tokens(
    spark: SparkSession,
    folder: str,
    cache_folder: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 512-token context.

    ``tokenizer`` defaults to a file in ``$TOKENIZER_DIR``. If ``cache_folder`` is omitted, a new
    cache is created in the shared scratch folder.
    """
    tokenizer_path = tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts_df = token_counts.count_tokens(
        read(spark, folder, "documents"),
        token_counts.TokenizerFile.read(tokenizer_path),
        cache_folder or unique_scratch_path(spark, "token-counts"),
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, distances from its language's norms and keep flag."""
    return quality_rules.judge(read(spark, folder, "documents"))


def looping_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's periodic runs and its text with every run collapsed to one period."""
    return periodic_runs.find_runs(read(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what five common filters remove per language at each step of every filter order."""
    docs_df = read(spark, folder, "documents")
    labels_df = read(spark, folder, "labels")
    filters = filter_audit.standard_filters(F.col("text"))
    return filter_audit.audit_filters(docs_df, filters, labels_df, part=F.col("lang"))


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``; count and hash the rule-based ones."""

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return personal_data.find_personal_data(read(spark, folder, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in personal_data.RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


JOBS = {
    job.__name__: job
    for job in (
        benchmark_contamination,
        near_duplicate_components,
        licence_notices,
        repeated_passages,
        source_mix,
        page_texts,
        document_languages,
        quality_grades,
        document_tokens,
        quality_verdicts,
        looping_texts,
        filter_interactions,
        personal_identifiers,
    )
}
