"""Test the built-in jobs and the corpus pipeline on sample, empty and edge-case tables."""

import html
import re
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from rubricate.llm import jobs
from rubricate.storage.scratch import materialize
from tests.llm.corpora import sort_rows, make_edge_case_df, generate_text, table

JOBS = [*jobs.JOBS.values(), corpus_pipeline.run]
LEAKED_TEXT = generate_text(900, 30)


def write_input_tables(spark, data_dir, docs_df, items=()) -> str:
    tables = {
        "documents": docs_df.withColumn("n_chars", F.length("text").cast("long")),
        "benchmark": spark.createDataFrame(items, "item_id BIGINT, text STRING"),
        "labels": spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT"),
        "pages": spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_input_tables(spark, tmp_path_factory.mktemp("empty"), table(spark, []))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_jobs_compute_derived_columns(spark, tmp_path):
    passage = "é" + generate_text(1, 40)
    other_texts = ["One Two\tTHREE", None, "w " * 513, "w " * 512]
    texts = [passage, f"<{passage}>{passage}", *other_texts]
    data_dir = write_input_tables(spark, tmp_path, table(spark, list(enumerate(texts))))

    fingerprint = f"{xxhash.xxh64_intdigest(b'one two three', 42):016x}"
    components = sorted(jobs.near_duplicate_components(spark, data_dir).collect())
    assert components[2:4] == [(2, fingerprint, 2), (3, "0" * 16, 3)]

    n_bytes = len(passage.encode())
    passages = sorted(jobs.repeated_passages(spark, data_dir).collect())
    assert passages[1] == (
        1,
        2 * n_bytes + 2,
        2 * n_bytes,
        2,
        sha256(b"<>").hexdigest(),
    )
    assert passages[3] == (3, 0, 0, 0, sha256(b"").hexdigest())

    sampled_tokens = [
        row.taken for row in sorted(jobs.source_mix(spark, data_dir).collect())
    ]
    assert sampled_tokens == [len((text or "").split()) for text in texts]
    assert all(row.kept for row in jobs.quality_grades(spark, data_dir).collect())

    word_tokenizer = Tokenizer(models.WordLevel({"w": 0}, unk_token="w"))
    word_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    word_tokenizer.save(tokenizer_path := f"{tmp_path}/words.json")
    token_counts = sorted(
        jobs.document_tokens(spark, data_dir, tokenizer=tokenizer_path).collect()
    )
    assert token_counts[3:] == [
        (3, 0, 0, False),
        (4, 1026, 513, True),
        (5, 1024, 512, False),
    ]


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = jobs.document_languages(spark, medium_dir).where("held_out")
    joined_df = predictions_df.join(jobs.read(spark, medium_dir, "documents"), "doc_id")
    assert (
        joined_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.97
    )


def test_quality_accuracy_on_held_out_documents(spark, medium_dir):
    labels_df = jobs.read(spark, medium_dir, "labels").where(jobs.held_out())
    joined_df = jobs.quality_grades(spark, medium_dir).join(labels_df, "doc_id")
    assert joined_df.selectExpr("avg(int(kept = (quality > toxic)))").first()[0] > 0.9


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = [
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = jobs.read(spark, medium_dir, "pages").collect()
    actual_df = jobs.page_texts(spark, medium_dir).select("page_id", "text")
    assert sort_rows(actual_df) == sort_rows(
        (page.page_id, extract_article(page.html)) for page in pages
    )


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path):
    passage = generate_text(800, 60)
    rows = [
        (n, generate_text(n, 100, lang), lang, lang)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    rows += [
        (40, "1234 5678"),
        (41, rows[0][1].upper()),
        (42, f"{generate_text(42, 100)} {passage}"),
        (43, f"{passage}\n{generate_text(43, 100)}"),
        (44, f"{generate_text(44, 100)} {LEAKED_TEXT}"),
    ]
    data_dir = write_input_tables(
        spark, tmp_path, table(spark, rows), [(1, LEAKED_TEXT)]
    )
    docs_df, expected_texts = jobs.read(spark, data_dir, "documents"), {
        row[0]: row[1] for row in rows
    }
    expected_changes = [
        {40: None},
        {41: None},
        {43: f"\n{generate_text(43, 100)}"},
        {44: None},
    ]
    for (_, stage), changes in zip(corpus_pipeline.STAGES, expected_changes):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected_texts = {
            n: text for n, text in (expected_texts | changes).items() if text
        }
        assert docs_df.dtypes == input_df.dtypes
        assert sort_rows(docs_df.drop("lang", "source")) == sort_rows(
            (n, t, len(t)) for n, t in expected_texts.items()
        )

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert sort_rows(mixed_df) == sort_rows(
        corpus_pipeline.mix_sources(spark, docs_df, data_dir)
    )
    epochs_df = mixed_df.groupBy("source").agg(F.max("epoch"))
    assert dict(epochs_df.collect()) == {"aa": 2, "bb": 1, "web": 2}


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=lambda s: s.__name__
)
def test_each_stage_preserves_columns_of_edge_case_rows(spark, tmp_path, stage):
    data_dir = write_input_tables(
        spark, tmp_path, make_edge_case_df(spark), [(1, LEAKED_TEXT)]
    )
    docs_df = jobs.read(spark, data_dir, "documents")
    result_df = stage(spark, docs_df, data_dir).drop("epoch")
    assert result_df.dtypes == docs_df.dtypes
    output_rows, input_rows = (
        set(sort_rows(df.drop("text", "n_chars"))) for df in (result_df, docs_df)
    )
    assert set() < output_rows <= input_rows
