"""Vectorised word splitting and n-gram hashing for a batch of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rollbook.llm.tasks import flat_bytes, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_1
    values ^= values >> 27
    values *= MIX_2
    values ^= values >> 31
    return values


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: 0x20 and 0x09 to 0x0D."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or part of a non-ASCII character."""
    return (data >= 0x80) | ((data | 0x20) - np.uint8(ord("a")) < 26)


class Words:
    """The whitespace-delimited words of a batch of texts, indexed across the batch. A null text has no words.

    Word i is `data[starts[i]:ends[i]]`. Text t spans the words `first[t]:first[t + 1]` and the
    bytes `offsets[t]:offsets[t + 1]`, the last of which is an appended newline.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flat_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
            )
        )
        boundaries = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            lengths.astype(np.uint64) * GOLDEN
            ^ blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
            if not len(pending):
                break
            bytes_left = lengths[pending] - offset
            hashes[pending] = (
                mix64(hashes[pending])
                ^ blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            pending = pending[bytes_left > 8]
        for index in pending:
            hashes[index] = xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `width` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.first[:-1], counts
        )


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = GOLDEN
) -> np.ndarray:
    """Hash each slice `hashes[start:end]` in time independent of its length.

    Uses a polynomial rolling hash, computed as the difference of two prefix sums. `base` must be odd.
    """
    powers = np.cumprod(np.full(len(hashes), base))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(int(base), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
