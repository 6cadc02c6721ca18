"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, preserving order. Null input returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it while iterating over an array."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def assign_fold(n_folds: int) -> Column:
    """Assign a cross-validation fold by `doc_id`, deterministic across runs and engines. Null ids go to fold 0."""
    return (
        F.crc32(null_to_empty(F.col("doc_id").cast("string")).cast("binary")) % n_folds
    )
