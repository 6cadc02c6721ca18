from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from pitchledger.llm.tables import SCHEMAS
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    add_conflicting_columns,
    words_of,
)
from tests.support import make_df


def save_tables(spark, output_dir, rows, quality_labels):
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    label_rows = [(doc_id, quality, 0) for doc_id, quality in quality_labels.items()]
    make_df(spark, SCHEMAS["labels"], label_rows).write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [random_text(rng, rng.randint(60, 200)) for _ in range(120)]
    # Synthetic low-quality texts that pass every quality rule, so only the classifier can filter them out.
    low_quality_texts = [random_text(rng, 80).replace(" ", "! ") for _ in range(20)]
    near_duplicates = [text + " again" for text in clean_texts[:10]]
    texts = [
        *clean_texts,
        *low_quality_texts,
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:3000] * 400,
    ]
    rows = [
        {"text": text, "source": ["a", "b", None][doc_id % 3]}
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[20] | {"doc_id": 20}, rows[21] | {"doc_id": None, "lang": None}]
    save_tables(
        spark,
        tmp_path,
        rows,
        {doc_id: int(doc_id < 120) for doc_id in range(0, 140, 2)},
    )

    docs_df, results = (
        add_conflicting_columns(spark.read.parquet(f"{tmp_path}/documents.parquet")),
        {},
    )
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        results[name] = Counter(row.doc_id for row in docs_df.collect())

    assert results["quality_rules"] == Counter([*range(150), 20, None])
    assert results["quality_classifier"] == Counter(
        [*range(120), *range(140, 150), 20, None]
    )
    assert results["near_duplicates"] == Counter(range(120))
    mixed_word_count = sum(
        len(words_of(clean_texts[doc_id]))
        for doc_id in results["source_mixing"].elements()
    )
    assert abs(mixed_word_count - 1.5 * len(words_of(" ".join(clean_texts)))) <= 300
    assert (
        results["packing"] == results["source_mixing"]
        and max(results["packing"].values()) == 2
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    save_tables(spark, tmp_path, [], {})
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and {
        "doc_id",
        "ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)
