"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Texts are sketched in one pass, and identical shingle sets are deduplicated. Chosen Path trees over the sketches
generate candidate pairs. Only the candidates' texts are then fetched, to verify matches on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.bloom import BloomFilter
from pitchledger.llm.chosen_path import find_candidate_edges
from pitchledger.llm.confirmation import exact_components
from pitchledger.llm.documents import (
    DOC_KEY,
    checkpoint_with_small_batches,
    key_columns,
    map_column,
    remove_documents,
)
from pitchledger.llm.shingles import sketch_texts
from pitchledger.operators.graphs import connected_components
from pitchledger.operators.joins import lookup
from pitchledger.runtime import checkpoint

# Orders documents by id, nulls last. The first in each group is the canonical document (`leader`).
CANONICAL_SORT_KEY = "struct(doc_id IS NULL AS anonymous, doc_id, text_hash)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose `width`-word shingles have a Jaccard similarity of at least `threshold`.

    There are no false positives, and each match is found with probability at least `recall`. `leaf_size` (sketches)
    and `chunk_size` (full shingle sets) are the size limits for brute-force comparison.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.999
    leaf_size: int = 250
    chunk_size: int = 2048
    seed: int = 0


def _assign_canonical_docs(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `DOC_KEY`, `n_shingles` and the canonical document of its group (`leader`)."""
    texts = docs.select(*key_columns(), "text")
    sketch_fn = partial(sketch_texts, width=config.width, seed=config.seed)
    sketched_docs = checkpoint_with_small_batches(
        map_column(
            texts,
            "text",
            sketch_fn,
            "n_shingles bigint, fingerprint binary, sketch binary",
        )
    )
    shingle_sets = checkpoint(
        sketched_docs.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.expr(f"min({CANONICAL_SORT_KEY}) AS leader"),
            F.expr("count(*) AS n_rows"),
            F.expr("first(sketch) AS sketch"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )

    edges = find_candidate_edges(
        shingle_sets, config.threshold, config.recall, config.leaf_size, config.seed
    )
    clusters = connected_components(edges).toDF("set_id", "cluster")
    candidates = checkpoint(
        shingle_sets.select("set_id", "fingerprint", "leader", "leader.*").join(
            clusters, "set_id"
        )
    )
    candidate_texts, _ = BloomFilter(candidates, *DOC_KEY).split(texts, *DOC_KEY)
    members = lookup(
        candidate_texts.dropDuplicates(DOC_KEY), candidates, DOC_KEY, "inner"
    ).select("cluster", "set_id", "text")
    components = exact_components(
        members, config.threshold, config.width, config.chunk_size
    )

    verified = candidates.join(components, "set_id")
    canonical_docs = verified.groupBy("component").agg(F.expr("min(leader) AS leader"))
    canonical_by_fingerprint = (
        lookup(verified.drop("leader"), canonical_docs, "component")
        .select("fingerprint", "leader")
        .unionByName(shingle_sets.filter("n_rows > 1").select("fingerprint", "leader"))
        .groupBy("fingerprint")
        .agg(F.expr("min(leader) AS leader"))
    )
    return lookup(sketched_docs, canonical_by_fingerprint, "fingerprint").selectExpr(
        *DOC_KEY, "n_shingles", f"nvl(leader, {CANONICAL_SORT_KEY}) AS leader"
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` per row.

    Texts are compared in full after ASCII lowercasing. A text shorter than the shingle width forms a single shingle,
    and a text with no words (including null or empty) matches nothing. The threshold is inclusive. Duplicate rows
    get the same result, and `component_id` is null only if all ids in the group are null. Other columns are
    ignored, and empty input produces an empty result.
    """
    return _assign_canonical_docs(docs, config).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups` and all rows with no words, preserving all columns."""
    removals = (
        _assign_canonical_docs(docs, config)
        .filter("n_shingles > 0")
        .groupBy(*DOC_KEY, F.expr(f"leader = {CANONICAL_SORT_KEY} AS spare_one"))
        .count()
        .filter("NOT spare_one OR count > 1")
    )
    return remove_documents(docs, removals)
