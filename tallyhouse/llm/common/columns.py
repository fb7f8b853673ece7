"""Shared column expressions for the corpus operators. All use only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RANDOM_BITS = 52


def quoted_col(column: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(column))


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def uniform(*values: Column | str) -> Column:
    """Hash the values to a uniform number in the open interval (0, 1), so task retries give the same result."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 64 - _RANDOM_BITS) + 0.5) / float(
        1 << _RANDOM_BITS
    )


def is_held_out(doc_id: Column, n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as held out for evaluation, by CRC-32 of the id. Null ids are always held out."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % n_folds == 0, F.lit(True)
    )
