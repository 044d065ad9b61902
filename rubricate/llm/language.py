"""Compression-based language identification.

Each language's dictionary is raw sample text. Zstandard can reference it during compression, so a
text compresses best with the dictionary of its own language.
"""

import warnings
from collections.abc import Mapping
from functools import partial

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubricate.llm.texts import map_texts

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PAGE_BYTES = 1500
# In larger blocks the compressor would match against earlier input instead of the dictionary.
_BLOCK_BYTES = 2048
# Zstandard stores very short inputs uncompressed, which would make all languages tie.
_PADDING = " " * 32
_SEARCH = {"compression_level": 5, "min_match": 4}


def build_dictionaries(
    labelled_df: DataFrame, sample_rows: int = 100, max_languages: int = 500
) -> dict[str, bytes]:
    """Build a dictionary per language from ``text`` and ``lang``, most frequent language first.

    Each dictionary concatenates the full text of up to ``sample_rows`` rows. Rows are oversampled
    by text hash and those closest to one page in length are selected, because predictions would be
    biased towards languages with larger dictionaries. Texts are deduplicated, and rows with no
    language or no letters are ignored. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    text = F.make_valid_utf8("text")
    unit_hash = F.xxhash64("text") / 2.0**64 + 0.5
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    agg_df = valid_df.groupBy("lang").agg(
        F.approx_count_distinct(unit_hash), F.count("*").alias("rows")
    )
    counts = dict(
        agg_df.orderBy(F.desc("rows"), "lang").drop("rows").take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not counts:
        return {}

    count_by_lang = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )
    candidates_df = valid_df.where(
        unit_hash * count_by_lang[F.col("lang")] < 3 * sample_rows + 50
    )
    deduped_df = candidates_df.select("lang", text.alias("text")).distinct()
    length_deviation = F.abs(F.log(F.octet_length("text") / _PAGE_BYTES))
    row_num = F.row_number().over(
        Window.partitionBy("lang").orderBy(length_deviation, "text")
    )
    sample_df = deduped_df.withColumn("turn", row_num).where(
        F.col("turn") <= sample_rows
    )
    concatenated_text = F.array_join(F.sort_array(F.collect_list("text")), " ")
    text_by_lang = dict(sample_df.groupBy("lang").agg(concatenated_text).collect())
    return {language: text_by_lang[language].lower().encode() for language in counts}


def identify(
    text: Column, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> Column:
    """Predict the language of ``text`` as a struct of ``lang``, ``score`` and ``rejected``.

    ``lang`` is the language whose dictionary compresses the full text best. ``score`` is the
    margin: the relative reduction in compressed size compared with the runner-up. Predictions with
    a margin below ``min_margin`` are still returned but flagged as rejected. Ties score 0 and
    resolve to the earlier language. A single language is compared with compression without a
    dictionary. If the text is null or has no letters, or there are no dictionaries, the result is
    ``und`` with score 0 and is rejected.
    """
    classify = partial(
        _classify, dictionaries=dict(dictionaries), min_margin=min_margin
    )
    result_type = "STRUCT<lang: STRING, score: DOUBLE, rejected: BOOLEAN>"
    return map_texts(classify, result_type, F.when(text.rlike(_LETTER), text))


def drop_unidentified(
    docs_df: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Drop rows whose ``text`` is rejected by ``identify``.

    With no dictionaries every row would be rejected. To avoid losing an unlabelled corpus, this
    case emits a warning and drops only texts with no letters.
    """
    if not dictionaries:
        warnings.warn(
            "no language is known, so every text with a letter is kept", stacklevel=2
        )
        return docs_df.where(F.col("text").rlike(_LETTER))
    return docs_df.where(~identify(F.col("text"), dictionaries, min_margin)["rejected"])


def _classify(
    texts: list[str], dictionaries: dict[str, bytes], min_margin: float
) -> list[tuple[str, float, bool]]:
    languages = list(dictionaries)
    contents = [*dictionaries.values(), *([b""] if len(languages) == 1 else [])]
    compressors = [_compressor(content) for content in contents]
    results = []
    for text in texts:
        if not text or not languages:
            results.append((UNDETERMINED, 0.0, True))
            continue
        data = f" {text}{_PADDING}".lower().encode()
        blocks = [data[i : i + _BLOCK_BYTES] for i in range(0, len(data), _BLOCK_BYTES)]
        sizes = [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in compressors
        ]
        best_idx = min(range(len(languages)), key=sizes.__getitem__)
        margin = max(
            1 - sizes[best_idx] / min(sizes[:best_idx] + sizes[best_idx + 1 :]), 0.0
        )
        results.append((languages[best_idx], margin, margin < min_margin))
    return results


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, **_SEARCH
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
