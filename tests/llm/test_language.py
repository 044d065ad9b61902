import pytest
import zstandard
from pyspark.sql import functions as F

from rubricate.llm.language import build_dictionaries, drop_unidentified, identify
from tests.llm.corpora import (
    SYLLABLES,
    sort_rows,
    make_edge_case_df,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang) for n in range(100) for lang in SYLLABLES
    ]
    return build_dictionaries(table(spark, rows))


def predict_languages(spark, texts, dictionaries):
    docs_df = table(spark, list(enumerate(texts)))
    predictions_df = docs_df.select("doc_id", identify(F.col("text"), dictionaries))
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_identifies_language_of_unseen_texts(spark, dictionaries):
    languages = [*SYLLABLES] * 30
    texts = [generate_text(500 + n, 8 + n, lang) for n, lang in enumerate(languages)]
    predictions = predict_languages(spark, [*texts, texts[1].upper()], dictionaries)
    assert [prediction.lang for prediction in predictions] == [*languages, languages[1]]
    assert all(
        0 < prediction.score < 1 and not prediction.rejected
        for prediction in predictions
    )


def test_prediction_uses_full_text_not_just_prefix(spark, dictionaries):
    text = f"{generate_text(1, 2000, 'aa')} {generate_text(2, 20_000, 'cc')}"
    assert predict_languages(spark, [text], dictionaries)[0].lang == "cc"


def test_low_margin_prediction_is_rejected_but_reports_language(spark, dictionaries):
    unknown_script, *non_alphabetic = predict_languages(
        spark, ["ж", None, "", "1 + 2 ²"], dictionaries
    )
    assert tuple(unknown_script) == ("aa", 0.0, True)
    assert set(map(tuple, non_alphabetic)) == {("und", 0.0, True)}


def test_predictions_match_reference_zstd_compression(spark, dictionaries):
    def get_compressed_size(text: str, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        frame_options = {
            "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
            "write_content_size": False,
        }
        params = zstandard.ZstdCompressionParameters(
            compression_level=5, min_match=4, **frame_options
        )
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        ).compress
        data = f" {text.lower()}{' ' * 32}".encode()
        return sum(
            len(compress(data[offset : offset + 2048]))
            for offset in range(0, len(data), 2048)
        )

    texts = [
        f"{generate_text(n, 70, 'bb')} {generate_text(n, n % 2 * 150 + 15, 'cc')}"
        for n in range(700, 720)
    ]
    for text, prediction in zip(texts, predict_languages(spark, texts, dictionaries)):
        sizes = [
            (get_compressed_size(text, dictionary), lang)
            for lang, dictionary in dictionaries.items()
        ]
        (best_size, best_lang), (second_size, _), _ = sorted(sizes)
        assert (prediction.lang, prediction.score) == (
            best_lang,
            pytest.approx(1 - best_size / second_size),
        )


def test_unlabelled_corpus_warns_and_retains_alphabetic_documents(spark):
    docs_df = table(spark, [(1, "words", None), (2, "123", None), (3, None, None)])
    with pytest.warns(UserWarning, match="no language"):
        assert sort_rows(
            drop_unidentified(docs_df, build_dictionaries(docs_df)).select("doc_id")
        ) == [(1,)]


def test_dictionaries_sample_full_texts_independently_of_partitioning(spark):
    rows = [(n, generate_text(n, 200), f"lang{n % 2}") for n in range(50)] + [
        (50, generate_text(50, 9000), "rare")
    ]
    docs_df = table(spark, rows)
    actual = build_dictionaries(docs_df, sample_rows=5)
    full_text_counts = [
        sum(row[1].lower().encode() in dictionary for row in rows)
        for dictionary in actual.values()
    ]
    assert full_text_counts == [5, 5, 1]
    assert [len(dictionary.split()) for dictionary in actual.values()] == [
        1000,
        1000,
        9000,
    ]
    assert build_dictionaries(docs_df.repartition(7), sample_rows=5) == actual
    with pytest.raises(ValueError, match="more than 1"):
        build_dictionaries(docs_df, max_languages=1)


def test_handles_edge_case_rows(spark, dictionaries):
    docs_df = make_edge_case_df(spark)
    identified_df = drop_unidentified(
        docs_df.where("doc_id IS DISTINCT FROM 15"), dictionaries
    )
    assert identified_df.columns == docs_df.columns
    assert sort_rows(identified_df.select("doc_id")) == sort_rows(
        zip([*range(8), 14, 16, 16, 16, None, None])
    )
    assert not predict_languages(
        spark, [generate_text(99, 50)], build_dictionaries(docs_df)
    )[0].rejected
    assert tuple(predict_languages(spark, [generate_text(99, 50)], {})[0]) == (
        "und",
        0.0,
        True,
    )
