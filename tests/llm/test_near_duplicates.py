from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from pitchledger.llm import queries
from pitchledger.llm.chosen_path import plan_search
from pitchledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from pitchledger.llm.shingles import intersection_sizes
from pitchledger.llm.tables import read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    random_text,
    random_words,
    add_conflicting_columns,
)
from tests.support import assert_rows


def groups_by_brute_force(texts_by_id, threshold_pct):
    """Compute the expected group rows from the exact Jaccard similarity of every pair that shares a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts_by_id.items():
        words = split_lowercase_words(text)
        shingle_sets[doc_id] = {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in texts_by_id}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if groups[a] is not groups[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return words


def test_intersections_are_exact_for_rare_and_common_elements():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.3, 60)) for _ in range(400)]
    overlaps = intersection_sizes(sets)
    assert all(
        overlaps[a, b] == overlaps[b, a] == len({*sets[a]} & {*sets[b]})
        for a, b in combinations(range(90), 2)
    )


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert plan_search(1, 0.999) == (1, 128)
    assert (
        plan_search(0.85, 0.9)[0]
        < plan_search(0.85, 0.999)[0]
        < plan_search(0.7, 0.999)[0]
    )
    with pytest.raises(ValueError):
        plan_search(0.85, 1)


def test_corpus_groups_match_brute_force(spark, data_dir):
    texts_by_id = {
        row.doc_id: row.text
        for row in read_table(spark, data_dir, "documents").collect()
    }
    assert_rows(
        queries.near_duplicates(spark, data_dir), groups_by_brute_force(texts_by_id, 85)
    )


def test_edge_case_texts_and_near_threshold_pairs_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT[:-100_000],
        LONG_TEXT[:500_000],
    ]
    texts += ["a b c d", "a b c", "A\tb  c"]
    for pair_id in range(200):
        words = [f"{pair_id}.{position}" for position in range(104)]
        texts += [" ".join(words), " ".join(words[: 89 - pair_id % 2])]
    groups_df = near_duplicate_groups(
        add_conflicting_columns(documents(spark, texts)), SimilarityConfig(0.85)
    )
    assert_rows(groups_df, groups_by_brute_force(dict(enumerate(texts)), 85))


def test_clusters_edit_chains_and_boilerplate_exceeding_leaf_and_chunk_size(spark):
    rng = random.Random(10)
    original, revision, boilerplate = (random_words(rng, 150) for _ in range(3))
    texts = [
        apply_random_edits(rng, original, rng.choice([1, 1, 2, 3, 4, 8]))
        for _ in range(250)
    ] + [original] * 250
    texts += [apply_random_edits(rng, variant, 1) for variant in texts[:40]]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(60)]
    texts += [boilerplate + random_words(rng, rng.randint(12, 60)) for _ in range(100)]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(0.85, leaf_size=20, chunk_size=25)
    )
    assert_rows(groups_df, groups_by_brute_force(dict(enumerate(texts)), 85))


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rng = random.Random(11)
    a, b, c, d = (random_text(rng, 100) for _ in range(4))
    expected_rows = [(1, a), (1, b), (5, c), (None, d), (8, None), (8, None), (9, "")]
    duplicate_rows = [
        (1, a),
        (2, a + " more"),
        (2, a + " more"),
        (3, b.upper().replace("É", "é").replace("Ü", "ü")),
        (None, c),
    ]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in duplicate_rows + expected_rows
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows))
    )
    assert_rows(
        deduplicated_df,
        add_conflicting_columns(documents(spark, rows[len(duplicate_rows) :])),
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
