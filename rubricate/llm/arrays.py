"""NumPy helpers for work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd number nearest to 2**64 divided by the golden ratio, the usual multiplier for hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def scramble(values: np.ndarray) -> np.ndarray:
    """Map 64-bit values one to one, so that every bit of a result depends on all input bits."""
    values = (values ^ (values >> 32)) * MULTIPLIER
    values = (values ^ (values >> 29)) * MULTIPLIER
    return values ^ (values >> 32)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one range after the other."""
    ends = lengths.cumsum()
    return (starts - ends + lengths).repeat(lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the row before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs whose first rows ``begins`` marks."""
    starts = begins.nonzero()[0]
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(begins)
    return starts, ends - starts


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as sorted spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    begins = np.ones(len(starts), bool)
    begins[1:] = starts[1:] > ends[:-1]
    first, count = runs(begins)
    return starts[first], ends[first + count - 1]


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into slices whose sizes add up to ``limit`` at most; a larger row stands alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            int(ends.searchsorted(ends[start] - sizes[start] + limit, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each 64-bit value, lowest bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """The inverse of ``to_bits``."""
    return np.packbits(bits, axis=None, bitorder="little").view("<u8")


def joined_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, end to end, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def positions_in(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each hash's index in the sorted hashes ``known``, or -1; fast when most are absent."""
    bits = min(len(known).bit_length() + 6, 26)
    occupied = np.zeros(1 << bits, bool)
    occupied[known >> (64 - bits)] = True
    likely = occupied[(values >> (64 - bits)).view(np.int64)].nonzero()[0]
    nearest = np.minimum(known.searchsorted(values[likely]), len(known) - 1)
    positions = np.full(len(values), -1)
    positions[likely] = np.where(known[nearest] == values[likely], nearest, -1)
    return positions
