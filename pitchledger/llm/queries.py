"""Table-level queries that run the training-data operators with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.llm import recipe
from pitchledger.llm.language_model import score_likelihood
from pitchledger.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from pitchledger.llm.neighbours import nearest_neighbours
from pitchledger.llm.packing import pack_pieces
from pitchledger.llm.quality_ranker import score_quality
from pitchledger.llm.quality_rules import evaluate_quality_rules
from pitchledger.llm.tables import read_table
from pitchledger.llm.text import assign_fold
from pitchledger.llm.toxicity import fit_toxicity_model, score_toxicity


def _add_held_out_flag(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id", recipe.label_is_held_out().alias("held_out"), *scores.columns[1:]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return recipe.build_training_mix(
        read_table(spark, data_dir, "documents")
    ).allotments()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity probability of each document."""
    docs = read_table(spark, data_dir, "documents")
    return _add_held_out_flag(
        score_toxicity(
            docs,
            fit_toxicity_model(
                docs, recipe.load_training_labels(spark, data_dir, "toxic")
            ),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality ranker, using a pass threshold of 0.3."""
    docs = read_table(spark, data_dir, "documents")
    return _add_held_out_flag(
        score_quality(docs, recipe.train_quality_ranker(spark, data_dir), pass_mark=0.3)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed training sequences, with its token ids replaced by a checksum."""
    chunks = recipe.build_training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        recipe.SEQUENCE_TOKENS,
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules for its language and source."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on six of seven corpus folds."""
    return score_likelihood(
        read_table(spark, data_dir, "documents"), is_training=assign_fold(7) != 2
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )
