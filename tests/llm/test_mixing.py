from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from pitchledger.llm.mixing import (
    SourceMix,
    allocate_capped_targets,
    assign_cyclic_weights,
    compute_sampling_thresholds,
)
from pitchledger.llm.recipe import build_training_mix
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    PYTHON_OPERATORS,
    documents,
    random_text,
    add_conflicting_columns,
    words_of,
)
from tests.support import assert_rows, get_final_plan, make_df


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark,
        [{"source": source} for source in ("b", None, "😀", "B", "\uffee", "b", "a")],
    )
    expected = [("B", 3), ("a", 1), ("b", 2), ("\uffee", 3), ("😀", 1), (None, 2)]
    assert_rows(assign_cyclic_weights(docs_df, (3, 1, 2)), expected)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sources = [("a", 3.0, 10), ("b", 2.0, 280), ("c", 1.0, 710), ("empty", 3.0, 0)]
    targets_df = allocate_capped_targets(
        make_df(spark, "source string, weight double, source_size bigint", sources),
        1.5,
        2,
    )
    assert_rows(
        targets_df.select("source", "target"),
        [("a", 20.0), ("b", 560.0), ("c", 920.0), ("empty", 0.0)],
    )


def test_sampling_threshold_is_exact_within_boundary_bucket(spark):
    sizes_df = make_df(
        spark,
        "source string, size bigint, draw bigint",
        product("ab", [10], [1, 2, 3, 1 << 59]),
    )
    budgets_df = make_df(
        spark, "source string, budget double", [("a", 14.0), ("b", 26.0)]
    )
    assert_rows(compute_sampling_thresholds(sizes_df, budgets_df), [("a", 2), ("b", 4)])


def test_sources_reach_targets_with_edge_case_rows_and_skew(spark):
    rng = random.Random(2)
    sources = rng.choices(["hot", "b", "c", None], [6, 2, 1, 2], k=600)
    rows = [
        {"text": random_text(rng, rng.randint(1, 80)), "source": source}
        for source in sources
    ]
    rows += [{"text": text} for text in (*EDGE_CASE_TEXTS, LONG_TEXT)] + [
        {"source": "wordless", "text": None}
    ]
    rows += [
        {"doc_id": doc_id, "text": "said twice", "source": "b"}
        for doc_id in (9000, 9000, None)
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    mix = build_training_mix(docs_df)
    allocations = mix.allotments().collect()
    rows_by_source = defaultdict(list)

    assert sorted(row.size for row in allocations) == sorted(
        len(words_of(row["text"])) for row in rows
    )
    for row in allocations:
        rows_by_source[row.source].append(row)
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
    for source_rows in rows_by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(1.5 * sum(row.size for row in allocations))

    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns and not PYTHON_OPERATORS.search(
        get_final_plan(mixed_df)
    )
    expected = Counter(row.doc_id for row in allocations for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_mixes_are_nested_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [{"text": "w " * (1 + n % 7), "source": "ab"[n % 2]} for n in range(400)]
    )
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("a", 1.0), ("b", None), ("absent", 1.0)],
    )

    def sample_doc_ids(df, fraction):
        return {
            row.doc_id
            for row in SourceMix(df, weights_df, fraction).documents().collect()
        }

    small_sample = sample_doc_ids(docs_df, 0.1)
    assert small_sample == sample_doc_ids(
        docs_df.repartition(3), 0.1
    ) and small_sample < sample_doc_ids(docs_df, 0.3)
    assert {doc_id % 2 for doc_id in small_sample} == {0}


def test_empty_input_returns_empty_mix(spark):
    mix = build_training_mix(documents(spark, []))
    assert mix.allotments().collect() == mix.documents().collect() == []
