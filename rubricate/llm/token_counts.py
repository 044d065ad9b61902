"""Exact token counts, backed by a persistent cache so that each distinct text is tokenized once.

The cache is a Parquet table of content digests and counts, partitioned by a digest of the tokenizer
file and its library version. Changing the tokenizer therefore starts a new partition and leaves
existing counts untouched.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.execution import ship_by_value
from rubricate.operators.skew import lookup
from rubricate.storage.folders import Folder
from rubricate.storage.scratch import materialize

_CACHE_SCHEMA = "digest BINARY, n_tokens BIGINT"
_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_CHARS = 40
_WORD_BATCH_SIZE = 20_000
# Matches a word and its leading whitespace. A match ends only between a visible character and ASCII
# whitespace, where the byte-level pre-tokenizer always splits and all regex dialects agree.
_WORD_WITH_LEADING_SPACE = re.compile(
    r"[\s\u180e]*[^\t\n\r ]*(?:(?<=[\s\u180e])[\t\n\r ]+[^\t\n\r ]*)*"
)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, serialized with the job so executors need no copy of the file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        """Load a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file."""
        path = Path(path)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"{path} is none of {', '.join(_LIBRARY_BY_SUFFIX)}")
        return cls(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Return a hash of everything other than the text that affects a token count."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function that applies no special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _splits_on_word_boundaries(json.loads(self.content)):
            return _CachedTokenCounter(tokenizer).count
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_folder: str,
    normalise: Callable[[Column], Column] = F.make_valid_utf8,
) -> DataFrame:
    """Return ``n_bytes``, ``n_tokens`` and a ``cached`` flag for each ``doc_id``, ``text`` row.

    Null text is treated as empty. Text is hashed, measured and tokenized after ``normalise``; the
    default only repairs invalid UTF-8, since any other change could affect the count. Each distinct
    uncached text is tokenized once and its count is appended to the cache before this returns.
    Concurrent runs may append duplicate entries, which is harmless.
    """
    spark = docs.sparkSession
    text = normalise(F.coalesce("text", F.lit("")))
    hashed_docs = docs.select(
        "doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    doc_digests = materialize(hashed_docs.select("doc_id", n_bytes, "digest"))

    cache = Folder(spark, f"{cache_folder}/tokenizer={tokenizer.digest()}")
    if cache.exists():
        cached_counts = spark.read.schema(_CACHE_SCHEMA).parquet(cache.path)
    else:
        cached_counts = spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    joined = (
        doc_digests.select("digest").distinct().join(cached_counts, "digest", "left")
    )
    cache_results = materialize(
        joined.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    counts = cache_results.where("n_tokens IS NOT NULL").withColumn(
        "cached", F.lit(True)
    )

    cache_misses = materialize(cache_results.where("n_tokens IS NULL").select("digest"))
    if not cache_misses.isEmpty():
        distinct_texts = hashed_docs.select("digest", "text").dropDuplicates(["digest"])
        new_counts = materialize(
            _compute_token_counts(
                distinct_texts.join(cache_misses, "digest", "left_semi"), tokenizer
            )
        )
        new_counts.write.mode("append").parquet(cache.path)
        counts = counts.union(new_counts.withColumn("cached", F.lit(False)))
    return lookup(doc_digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_fn = None
        for batch in batches:
            count_fn = count_fn or tokenizer.counter()
            counts = pa.array(
                [count_fn(text.as_py()) for text in batch["text"]], pa.int64()
            )
            yield pa.record_batch([batch["digest"], counts], ["digest", "n_tokens"])

    ship_by_value()
    return texts.mapInArrow(tokenize_batches, _CACHE_SCHEMA)


def _splits_on_word_boundaries(config: dict) -> bool:
    """Return True if no token can span a word and the whitespace that follows it."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


class _CachedTokenCounter:
    """Sums per-word token counts, calling the tokenizer only for uncached words."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self.tokenizer, self.known = tokenizer, {}

    def count(self, text: str) -> int:
        words = _WORD_WITH_LEADING_SPACE.findall(text)
        total = 0
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            if len(self.known) > _MAX_CACHED_WORDS:
                self.known.clear()
            new_words = list(set(batch).difference(self.known))
            if new_words:
                encoding = self.tokenizer.encode(
                    new_words, is_pretokenized=True, add_special_tokens=False
                )
                counts = np.bincount(
                    np.array(encoding.word_ids, int), minlength=len(new_words)
                )
                self.known.update(zip(new_words, counts.tolist()))
            total += sum(map(self.known.__getitem__, batch))
            for word in new_words:
                if len(word) > _MAX_CACHED_WORD_CHARS:
                    del self.known[word]
        return total
