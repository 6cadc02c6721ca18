"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Every stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.llm import recipe
from pitchledger.llm.near_duplicates import drop_near_duplicates
from pitchledger.llm.packing import pack_pieces
from pitchledger.llm.quality_ranker import filter_by_quality_score
from pitchledger.llm.quality_rules import filter_by_quality_rules
from pitchledger.llm.tables import read_table
from pitchledger.runtime import new_scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return filter_by_quality_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality ranker and drop documents that score below the threshold."""
    return filter_by_quality_score(docs, recipe.train_quality_ranker(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that every source has its target share of words."""
    return recipe.build_training_mix(docs).documents()


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token ID chunks, each with a checksum and a position in a training sequence."""
    return pack_pieces(
        recipe.build_training_pieces(docs), recipe.SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, writing each stage's output to shared storage and freeing its scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
