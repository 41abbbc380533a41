"""Fuzzy matching of short licence notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle every occurrence
contains at least one seed unchanged, so one Aho-Corasick pass over a text finds all candidate positions. The
regex library's fuzzy matching then verifies each within a window slightly longer than the notice.
Documents are processed independently, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    inline,
    length,
    lit,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm.corpus import readable
from rollbook.llm.tasks import ship_package


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a licence. Words in `exact` distinguish it from similar ones and must match exactly."""

    label: str
    phrase: str
    max_edits: int
    exact: str = ""


# Names and standard notice wording of well-known licences.
NOTICES = (
    Notice("mit", "mit license", 1, exact="mit"),
    Notice("mit", "released under the mit license", 3, exact="mit"),
    Notice("mit", "licensed under the mit license", 3, exact="mit"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
        6,
    ),
    Notice("apache", "apache license", 2),
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("gpl", "general public license", 3),
    Notice("gpl", "gnu gpl", 0),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 3),
    Notice("epl", "eclipse public license", 3),
    Notice("bsd", "bsd license", 1, exact="bsd"),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("cc", "creative commons", 2),
    Notice("cc-by", "cc by 4 0", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc0", "cc0 1 0 universal", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("proprietary", "all rights reserved", 2),
)

_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("phrase", pa.string()),
        ("edits", pa.int32()),
        ("word", pa.int64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("matches", pa.list_(_MATCH_TYPE))]
)

# Lower-cases A to Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class NoticeFinder:
    """Finds notices in text normalised to lower-case, single-spaced words. Matches align to word boundaries."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self._patterns = []
        seed_refs = defaultdict(list)
        for notice_id, notice in enumerate(notices):
            phrase, n_seeds = notice.phrase, notice.max_edits + 1
            if b" ".join(_tokenize(phrase)).decode() != phrase or len(phrase) < n_seeds:
                raise ValueError(
                    f"{phrase!r} must be lower-case words with single spaces, and longer than its edits"
                )
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_refs[phrase[start:end]].append((notice_id, end - 1))
            self._patterns.append(
                regex.compile(
                    f"(?b)(?:{regex.escape(phrase)}){{e<={notice.max_edits}}}"
                )
            )
        self._seeds = ahocorasick.Automaton()
        for seed, refs in seed_refs.items():
            self._seeds.add_word(seed, refs)
        self._seeds.make_automaton()

    def scan(self, text: str) -> dict:
        words = _tokenize(text)
        norm_text = b" ".join(words).decode()
        hits = {
            (notice_id, end - offset)
            for end, refs in self._seeds.iter(norm_text)
            for notice_id, offset in refs
        }
        verified = {
            match
            for notice_id, start in hits
            for match in self._verify(norm_text, notice_id, start)
        }
        return {
            "n_words": len(words),
            "matches": self._describe(text, norm_text, verified) if verified else [],
        }

    def _verify(
        self, norm_text: str, notice_id: int, anchor: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (edits, start, end, notice_id) for each whole-word match starting near `anchor`."""
        notice = self.notices[notice_id]
        shifts = range(-notice.max_edits, notice.max_edits + 1)
        starts = [
            i
            for shift in shifts
            if (i := anchor + shift) == 0 or i > 0 and norm_text[i - 1 : i] == " "
        ]
        anchor += len(notice.phrase)
        ends = [
            i
            for shift in shifts
            if (i := anchor + shift) == len(norm_text) or norm_text[i : i + 1] == " "
        ]
        for start in starts:
            for end in ends:
                match = start < end and self._patterns[notice_id].fullmatch(
                    norm_text[start:end]
                )
                if match and set(notice.exact.split()) <= set(match[0].split(" ")):
                    yield sum(match.fuzzy_counts), start, end, notice_id

    def _describe(
        self, text: str, norm_text: str, verified: set[tuple[int, int, int, int]]
    ) -> list[dict]:
        """Resolve each notice's overlapping matches by fewest edits; return them in order with original offsets."""
        spaces = np.flatnonzero(
            np.frombuffer(norm_text.encode("utf-32-le"), np.uint32) == 0x20
        )
        translated = (
            text.encode().translate(_NORMALIZATION_TABLE).decode().encode("utf-32-le")
        )
        bounds = np.flatnonzero(
            np.diff(
                np.frombuffer(translated, np.uint32) == 0x20, prepend=True, append=True
            )
        )
        covered_words, matches = set(), []
        for edits, start, end, notice_id in sorted(verified):
            first, last = np.searchsorted(spaces, [start, end]).tolist()
            match_words = {(notice_id, word) for word in range(first, last + 1)}
            if covered_words.isdisjoint(match_words):
                covered_words |= match_words
                notice = self.notices[notice_id]
                values = (
                    notice.label,
                    notice.phrase,
                    edits,
                    first,
                    int(bounds[2 * first]),
                    int(bounds[2 * last + 1]),
                )
                matches.append(dict(zip(_MATCH_TYPE.names, values)))
        return sorted(
            matches, key=lambda match: (match["start"], match["end"], match["phrase"])
        )


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add `n_words`, `matches`, `labels` and `score` to `docs`, replacing any existing columns with those names.

    A match has the notice's `label` and `phrase`, its `edits`, the index of its first `word`, and its `start`
    and `end` in code points of the original text. Words are runs of digits, letters and non-ASCII characters;
    ASCII letters match case-insensitively. `labels` holds the sorted distinct labels. `score` is the highest
    similarity (1 - edits / phrase length) of any match, or 0 if there are none.

    Null and empty texts have no words or matches, and long texts are not truncated. Ties between overlapping
    matches of a notice go to the earliest. Duplicate rows and nulls in other columns pass through.
    """
    if not notices:
        raise ValueError("There must be at least one notice to look for")
    finder = NoticeFinder(notices)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def find_notices(texts: pa.Array) -> pa.Array:
        return pa.array(
            [finder.scan(text.as_py()) for text in texts], _SCAN_RESULT_TYPE
        )

    ship_package(docs.sparkSession)
    scanned = docs.drop(*_SCAN_RESULT_TYPE.names).select(
        "*", inline(array(find_notices(readable())))
    )
    similarities = transform(
        "matches", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    return scanned.withColumns(
        {
            "labels": array_sort(array_distinct("matches.label")),
            "score": coalesce(array_max(similarities), lit(0.0)),
        }
    )
