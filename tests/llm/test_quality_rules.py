from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pitchledger.llm.quality_rules import (
    filter_by_quality_rules,
    evaluate_quality_rules,
)
from pitchledger.llm.quantile_sketch import RELATIVE_ERROR, quantiles, sketch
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

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n", "é\t"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    boundary_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, LONG_TEXT, boundary_text]),
        (0, texts[0]),
        (None, "no id"),
    ]
    docs = documents(
        spark,
        [
            {"doc_id": doc_id, "text": text, "lang": None, "source": None}
            for doc_id, text in rows
        ],
    )
    evaluated_df = evaluate_quality_rules(add_conflicting_columns(docs))
    assert_rows(
        evaluated_df.select("doc_id", *COUNTS),
        [(doc_id, *expected_counts(text)) for doc_id, text in rows],
    )
    assert evaluated_df.filter("kept IS NULL OR (kept AND base_failed)").count() == 0


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    rng = random.Random(4)

    def make_tabular_text():
        return random_text(rng, 100).replace(" ", "| ")

    rows = [
        {"text": make_tabular_text(), "source": source}
        for source in ("web", "tiny", "tables")
    ]
    rows += [
        random_text(rng, 200).upper(),
        " ".join(random_text(rng, 4).replace(" ", "") for _ in range(100)),
    ]
    rows += [random_text(rng, rng.randint(10, 300)) for _ in range(400)]
    rows += [{"text": make_tabular_text(), "source": "tables"} for _ in range(60)]
    docs = add_conflicting_columns(documents(spark, rows))
    expected_rejections = [
        (0, "symbols"),
        (1, "symbols"),
        (3, "capitals"),
        (4, "word_length"),
    ]
    assert_rows(
        evaluate_quality_rules(docs)
        .filter("NOT kept")
        .select("doc_id", "failed_signals"),
        expected_rejections,
    )

    filtered_df = filter_by_quality_rules(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df, docs.filter("doc_id NOT IN (0, 1, 3, 4)"))
    plan = get_final_plan(filtered_df)
    assert "Exchange hashpartitioning" not in plan and not PYTHON_OPERATORS.search(plan)


def test_same_text_can_pass_in_one_source_and_fail_in_another(spark):
    rng = random.Random(5)
    rows = [
        {"text": random_text(rng, 100).replace(" ", "| "), "source": "tables"}
        for _ in range(60)
    ]
    rows += [random_text(rng, 100) for _ in range(60)]
    rows += [
        rows[0] | {"doc_id": 0},
        rows[0] | {"doc_id": 0, "source": "web"},
        None,
        "",
    ]
    filtered_df = filter_by_quality_rules(documents(spark, rows)).select(
        "doc_id", "source"
    )
    assert_rows(
        filtered_df,
        [(doc_id, "tables" if doc_id < 60 else "web") for doc_id in [0, *range(120)]],
    )


def test_merged_sketches_stay_within_error_bound(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 3, 2000)]
    )
    df = make_df(
        spark,
        "whole int, part int, x double",
        [(0, n % 7, x) for n, x in enumerate([*values, None])],
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    actual = quantiles(
        sketch(df, ["whole", "part"], "x"), ["whole"], probabilities
    ).first()
    assert actual.n == len(values)
    for name, probability in probabilities.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probability, method="inverted_cdf"), rel=RELATIVE_ERROR
        )


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_filter_returns_no_rows_without_valid_documents(spark, texts):
    assert [
        row.kept for row in evaluate_quality_rules(documents(spark, texts)).collect()
    ] == [False] * len(texts)
    assert filter_by_quality_rules(documents(spark, texts)).collect() == []
