import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rubricate.llm.token_counts import TokenizerFile, count_tokens
from tests.llm.corpora import sort_rows, make_edge_case_rows, make_edge_case_df, table

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u180e\u2003a'sé1.\U0001f600",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def folder() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def byte_level(folder):
    path = folder / "byte_bpe_50k.json"
    return TokenizerFile.read(path).counter(), make_reference_token_counter(path)


def make_reference_token_counter(path: Path):
    if path.suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join))
def test_per_word_counting_matches_reference_tokenizer(byte_level, text):
    counter, reference_counter = byte_level
    assert counter(text) == reference_counter(text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_rows_match_reference_tokenizer(spark, folder, tmp_path, name):
    counter = make_reference_token_counter(folder / name)
    texts = [(row[0], row[1] or "") for row in make_edge_case_rows()]
    result_df = count_tokens(
        make_edge_case_df(spark), TokenizerFile.read(folder / name), str(tmp_path)
    )
    assert sort_rows(result_df) == sort_rows(
        (n, len(text.encode()), counter(text), False) for n, text in texts
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, folder, tmp_path):
    def run(texts, name="byte_bpe_50k.json"):
        docs = table(spark, list(enumerate(texts)))
        tokenizer = TokenizerFile.read(folder / name)
        rows = sorted(count_tokens(docs, tokenizer, str(tmp_path)).collect())
        return [row.cached for row in rows], spark.read.parquet(str(tmp_path)).count()

    assert run(["one", "one", "two words", None]) == ([False] * 4, 3)
    assert run(["two words", "new", "new", ""]) == ([True, False, False, True], 4)
    assert run(["one", "new"]) == ([True, True], 4)
    assert run(["one"], "piece_bpe_32k.model") == ([False], 5)
