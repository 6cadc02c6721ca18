"""Production settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from pitchledger.llm.mixing import SourceMix, assign_cyclic_weights
from pitchledger.llm.quality_ranker import Ranker, fit_ranker, build_preference_pairs
from pitchledger.llm.tables import read_table
from pitchledger.llm.text import assign_fold
from pitchledger.llm.tokenizing import tokenize_and_chunk

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def label_is_held_out() -> Column:
    """Return a predicate matching the 20% of ids whose labels are held out for classifier evaluation."""
    return assign_fold(5) == 0


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load `doc_id` and `label_col` (aliased to `label`), excluding the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~label_is_held_out())
        .selectExpr("doc_id", f"{label_col} AS label")
    )


def train_quality_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    """Train the ranker on unfiltered documents, which still include the low-quality examples it needs."""
    preferences = build_preference_pairs(
        load_training_labels(spark, data_dir, "quality")
    )
    return fit_ranker(read_table(spark, data_dir, "documents"), preferences)


def build_training_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with a budget of 1.5 times the word count of `docs` and at most two epochs per document."""
    return SourceMix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), BUDGET_SHARE, MAX_EPOCHS
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into chunks. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_and_chunk(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT, drops_white_space=True
    )
