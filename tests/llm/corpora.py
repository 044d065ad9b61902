"""Small synthetic test corpora. All text is generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ta ne ro mi sel van dor ith ing er ou la".split(),
    "bb": "ku zü sch pf ök gei ung bä tz wur ach eb".split(),
    "cc": "ña que lló ci ón ya gua ez jo mu ría xo".split(),
}
COMMON_WORDS = {
    "aa": "the of and to in is".split(),
    "bb": "der die und zu im ist".split(),
    "cc": "el de y que en es".split(),
}
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = """row data doc variant start size spans kept key pool weight copies leader fingerprint
    digest count all draw word words chars common grade host stream n_tokens pos _route""".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    words = [
        (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = [" ".join(words[start : start + 12]) for start in range(0, n_words, 12)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    return spark.createDataFrame(
        [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows], SCHEMA
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, and duplicate rows and IDs."""
    return [
        *[(doc_id, generate_text(doc_id, 120), "aa", "web") for doc_id in range(8)],
        (10, None, "aa", "web"),
        (11, "", "aa", None),
        (12, " \t\n\r\x0b\x0c", None, "web"),
        (13, "12 + 34 = 46 \x00 \U0001f600", None, None),
        (14, generate_text(14, 60_000), "aa", "books"),
        (15, "x" * 200_000, "aa", "books"),
        (16, generate_text(16, 80), "aa", "web"),
        (16, generate_text(16, 80), "aa", "web"),
        (16, generate_text(17, 80), "aa", "web"),
        (None, generate_text(18, 80), "aa", "web"),
        (None, generate_text(1, 120), "aa", "web"),
        (None, None, None, None),
    ]


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    """Return ``make_edge_case_rows`` with extra columns that collide with internal column names."""
    return table(spark, make_edge_case_rows()).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison, preserving duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
