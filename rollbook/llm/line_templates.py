"""Task-local log template mining: assign lines to parse tree leaves and generalise each leaf's lines into templates.

The tree has a fixed depth. Its first level is a line's token count and the next levels are its leading tokens,
so a line's whole path reduces to one hash, its *leaf*. Lines are only compared within the same leaf.

See He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree" (2017).
"""

import numpy as np
import pyarrow as pa

from rollbook.llm.tasks import binary_array, lengths_to_offsets
from rollbook.llm.words import GOLDEN, Words, rolling_hashes

WILDCARD = 0

_VARIABLE = np.uint64(1)


class ParsedLines:
    """The tokenised non-blank lines of a batch. `texts` and `numbers` hold each line's text index and line number.

    Tokens containing a digit or an @ are masked as variables and compare equal to each other. Masking is
    skipped for lines where more than two thirds of the tokens would be masked, such as a row of numbers.
    """

    def __init__(self, texts: pa.Array, leading_tokens: int):
        words = Words(texts)
        line_ends = np.flatnonzero(words.data == ord("\n"))
        lengths = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
        non_blank = np.flatnonzero(lengths)
        lengths = lengths[non_blank]
        self.texts = (
            np.searchsorted(words.offsets, line_ends[non_blank], side="right") - 1
        )
        self.numbers = non_blank - np.searchsorted(line_ends, words.offsets)[self.texts]

        marker_positions = np.flatnonzero(
            (words.data - np.uint8(ord("0")) < 10) | (words.data == ord("@"))
        )
        is_variable = np.zeros(len(words.starts), bool)
        is_variable[np.searchsorted(words.ends, marker_positions, side="right")] = True
        self._offsets = offsets = lengths_to_offsets(lengths)
        is_variable &= np.repeat(
            3 * np.diff(lengths_to_offsets(is_variable)[offsets]) <= 2 * lengths,
            lengths,
        )
        self._tokens = np.where(is_variable, _VARIABLE, words.hashes)

        starts = offsets[:-1]
        ends = np.concatenate(
            [offsets[1:], starts + np.minimum(lengths, leading_tokens)]
        )
        line_hashes, prefix_hashes = rolling_hashes(
            self._tokens, np.tile(starts, 2), ends
        ).reshape(2, -1)
        self.hashes = line_hashes.view(np.int64)
        self.leaves = (prefix_hashes + lengths.astype(np.uint64) * GOLDEN).view(
            np.int64
        )

    def fingerprints(self) -> pa.Array:
        """Encode each line as 16-bit token hashes, never `WILDCARD`. That is enough to count matching positions."""
        return binary_array(
            np.maximum(self._tokens.astype(np.uint16), WILDCARD + 1), self._offsets
        )


def generalise(lines: np.ndarray, min_agreeing: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster a leaf's lines, given as rows of fingerprints, and return the templates and each line's template index.

    A line is assigned to the template with the most matching positions, provided at least `min_agreeing` match, and
    the mismatched positions become wildcards. Otherwise it starts a new template. Ties go to the earliest template.
    An input line may itself be a template, in which case its wildcards never count as matches.
    """
    templates = lines.copy()
    assignments = np.zeros(len(lines), np.int64)
    n_templates = 1
    has_wildcards = (lines == WILDCARD).any(1)
    for line_idx in range(1, len(lines)):
        is_match = templates[:n_templates] == lines[line_idx]
        if has_wildcards[line_idx]:
            is_match &= lines[line_idx] != WILDCARD
        match_counts = is_match.sum(1)
        best_idx = match_counts.argmax()
        if match_counts[best_idx] >= min_agreeing:
            templates[best_idx, ~is_match[best_idx]] = WILDCARD
        else:
            best_idx = n_templates
            n_templates = n_templates + 1
            templates[best_idx] = lines[line_idx]
        assignments[line_idx] = best_idx
    return templates[:n_templates], assignments
