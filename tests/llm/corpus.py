"""Small test corpora. All texts are synthetic, including the low-quality and edge-case ones."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.llm.tables import SCHEMAS
from tests.support import make_df

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "wen", "dar", "é", "ül")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score predicted strength margin kept size draw copies target threshold document n_words fences text_hash"
    " leader component_id held_out label row serial lane rank count rule verdict host listed col odd.name"
).split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PYTHON_OPERATORS = re.compile("Python|Pandas|Arrow|ExistingRDD")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").translate(ASCII_LOWER))


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "ÉCOLE école İ ΟΔΟΣ ß",
    "no\u00a0break\u2003em\u0085next\x1cfile",
    "nul\x00inside 😀 e\u0301 \u0301mark it's",
    "a b c d e f\na b c d e f\n\n \na b c d e f\r\nend\n",
    "x " * 40,
    "w" * 5000,
)
LONG_TEXT = random_text(random.Random(0), 400_000)


def documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of column overrides. IDs default to the zero-based row index."""
    records = (
        {
            "doc_id": doc_id,
            "lang": "xx",
            "source": "web",
            **(row if isinstance(row, dict) else {"text": row}),
        }
        for doc_id, row in enumerate(rows)
    )
    return make_df(spark, SCHEMAS["documents"], records)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, label int", rows)
