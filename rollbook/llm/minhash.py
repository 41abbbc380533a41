"""MinHash LSH banding of word n-gram sets, and exact intersection sizes for a bounded number of sets."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.tasks import lengths_to_offsets, concat_ranges, run_bounds
from rollbook.llm.words import GOLDEN, Words, mix64, rolling_hashes

# N-grams that occur in more sets than this are counted by matrix multiplication; the rest by enumerating pairs.
_SMALL_SET_COUNT = 8
_MATRIX_COLUMNS = 2048

# Well above 0.5, so random subsets of a group get the same core even if it is split evenly between two text variants.
_CORE_MIN_FRACTION = 0.6


def ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct lowercased n-grams as sorted 64-bit hashes.

    A text with fewer than `ngram_size` words is treated as a single n-gram.
    """
    words = Words(pc.utf8_lower(texts))
    widths = np.minimum(words.counts, ngram_size)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.first[:-1], counts)
    hashes = rolling_hashes(words.hashes, starts, starts + np.repeat(widths, counts))
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(counts))
    )
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in sorted_hashes
    ]


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are a candidate pair if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves `recall` for pairs of the given similarity."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "The similarity must be in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-similarity))
        raise ValueError(
            f"A recall of {recall} at similarity {similarity} takes at least {required_hashes} hashes"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each set and band. All sets must be non-empty."""
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64) << 32, (len(sets), 1))
        if sets:
            ngrams = np.concatenate(sets).astype(np.uint32)
            starts = lengths_to_offsets(list(map(len, sets)))[:-1]
            seeds = mix64(
                np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN
            ).view(np.uint32)
            permuted, minhashes = np.empty_like(ngrams), []
            for xor_mask, multiplier in seeds.reshape(-1, 2):
                np.multiply(
                    np.bitwise_xor(ngrams, xor_mask, out=permuted),
                    multiplier | 1,
                    out=permuted,
                )
                minhashes.append(np.minimum.reduceat(permuted, starts))
            for row in np.reshape(minhashes, (self.rows, self.bands, -1)):
                buckets = mix64(buckets ^ row.T)
        return buckets.astype(np.int64)


def find_core_clique(
    sets: list[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the *core* (n-grams common to most of the non-empty `sets`) and a mask of the sets close to it.

    Any two sets close to the same core have a Jaccard similarity of at least `threshold`. If they are missing m and
    n of its c elements and have e and f extra ones, their intersection is at least c - m - n and their union at most
    c + e + f. That ratio lies between (c - 2m) / (c + 2e) and (c - 2n) / (c + 2f), so a set counts as close if its
    own such ratio meets the threshold.
    """
    sizes = np.array(list(map(len, sets)))
    ngrams, inverse, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    in_core = doc_freqs > _CORE_MIN_FRACTION * len(sets)
    core = ngrams[in_core]
    n_shared = np.add.reduceat(
        in_core[inverse], lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    n_missing = len(core) - n_shared
    n_extra = sizes - n_shared
    return core, (len(core) - 2 * n_missing) / (len(core) + 2 * n_extra) >= threshold


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes as a symmetric matrix with a zero diagonal."""
    n_sets = len(sets)
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    set_ids = np.repeat(np.arange(n_sets), list(map(len, sets)))[order]
    bounds = run_bounds(ngrams[order])
    starts, doc_freqs = bounds[:-1], np.diff(bounds)

    counts = np.zeros((n_sets, n_sets), np.int32)
    for doc_freq in range(2, min(_SMALL_SET_COUNT, n_sets) + 1):
        offsets = starts[doc_freqs == doc_freq, None]
        if len(offsets):
            i, j = np.triu_indices(doc_freq, 1)
            np.add.at(
                counts.ravel(),
                (set_ids[offsets + i] * n_sets + set_ids[offsets + j]).ravel(),
                np.int32(1),
            )
    counts = counts + counts.T

    frequent = np.flatnonzero(doc_freqs > _SMALL_SET_COUNT)
    for start in range(0, len(frequent), _MATRIX_COLUMNS):
        cols = frequent[start : start + _MATRIX_COLUMNS]
        incidence = np.zeros((n_sets, len(cols)), np.float32)
        incidence[
            set_ids[concat_ranges(starts[cols], doc_freqs[cols])],
            np.repeat(np.arange(len(cols)), doc_freqs[cols]),
        ] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(counts, 0)
    return counts
