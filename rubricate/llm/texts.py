"""Word tokenization and hashing, and an Arrow UDF helper for processing text columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rubricate.execution import ship_by_value
from rubricate.llm.arrays import MULTIPLIER, chunks, scramble

# Pattern used for all word counts: a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 1 << 19
_LONG_WORD_BYTES = 32
_IN_WORD = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def map_texts(
    func: Callable[[list[str]], Sequence], result_type: str, text: Column
) -> Column:
    """Apply ``func``, which returns one value per text, to chunks of a text column.

    Nulls are passed as empty strings. Each chunk holds about 512 KiB or a single text, which bounds
    memory usage regardless of the session's Arrow batch size.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        batches = (
            texts[chunk].fill_null("").to_pylist()
            for chunk in chunks(sizes, _CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [pa.array(func(batch), arrow_type) for batch in batches]
        )

    ship_by_value()
    return F.arrow_udf(apply_in_chunks, result_type)(F.make_valid_utf8(text))


@dataclass(frozen=True)
class Words:
    """The case-folded alphanumeric tokens of a list of texts, in their original order."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenize ``texts``. The ``text`` field holds the index of each word's source text."""
        encoded = [text.casefold().encode() for text in texts]
        data = b" ".join([b"", *encoded, bytes(8)])
        in_word = _word_byte_mask(np.frombuffer(data, np.uint8))
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        counts = np.diff(
            starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in encoded)]))
        )
        return cls(
            data, starts, edges[1::2] - starts, np.arange(len(texts)).repeat(counts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def ngrams(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of each n-gram of ``size`` words within a single text."""
        count = max(len(hashes) - size + 1, 0)
        starts = np.flatnonzero(self.text[:count] == self.text[size - 1 :])
        return rolling_hashes(hashes, size)[starts], starts


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of ``size`` hashes into a single hash."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count]
    for offset in range(1, size):
        combined = combined * MULTIPLIER + hashes[offset : offset + count]
    return scramble(combined)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of ``data``, 8 bytes at a time. Requires 8 padding bytes after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = scramble(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = scramble(hashes[pending] + block)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    in_word = _IN_WORD.take(data)
    lead_idx = np.flatnonzero(data >= 0xC2)
    # Spaces and punctuation in U+0080-00BF, U+2000-203F and U+3000-303F are also word delimiters.
    two_byte = lead_idx[data[lead_idx] == 0xC2]
    three_byte = lead_idx[((data[lead_idx] | 1) == 0xE3) & (data[lead_idx + 1] == 0x80)]
    in_word[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return in_word
