"""String helpers. A space means U+0020, and each function applies only the normalization it documents."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    left,
    levenshtein,
    lit,
    lower,
    octet_length,
    sequence,
    substr,
    translate,
    trim,
    try_validate_utf8,
    when,
)


def try_decode_utf8(column: str) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return try_validate_utf8(col(column).cast("string"))


def null_if_blank(column: str) -> Column:
    """Return the string unchanged, or null if it is empty or all spaces."""
    return when(trim(column) != "", col(column))


def folded_id(column: str) -> Column:
    """Trim an id and uppercase its ASCII letters."""
    return translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)


def normalize_name(column: str) -> Column:
    """Trim and lowercase a name, or return null if it is blank."""
    return when(trim(column) != "", lower(trim(column)))


def within_one_edit(a: Column, b: Column) -> Column:
    """Check whether two strings differ by at most one code point insertion, deletion or substitution.

    Spark's `levenshtein` takes quadratic time even with a threshold, so for long strings this finds
    the longest common prefix by binary search and compares the remaining suffixes.
    """

    def extend_prefix(prefix_len: Column, bit: Column) -> Column:
        candidate_len = prefix_len + F.pow(2, bit).cast("int")
        return when(
            left(a, candidate_len) == left(b, candidate_len), candidate_len
        ).otherwise(prefix_len)

    def suffixes_match(prefix_len: Column) -> Column:
        suffix_a, suffix_b, tail_a, tail_b = (
            substr(text, prefix_len + skip) for skip in (1, 2) for text in (a, b)
        )
        return (tail_a == tail_b) | (tail_a == suffix_b) | (suffix_a == tail_b)

    long_text_match = aggregate(
        sequence(lit(29), lit(0)), lit(0), extend_prefix, suffixes_match
    )
    return when(octet_length(a) <= 1000, levenshtein(a, b, 1) >= 0).otherwise(
        long_text_match
    )
