"""Document toxicity scoring with a subword model trained on labelled examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchledger.llm.documents import map_column, sample_labels, join_texts
from pitchledger.llm.subword_model import SubwordModel, train


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 8 << 20,
) -> SubwordModel:
    """Train a classifier on `labels` (`doc_id`, `label`: 1 is toxic) joined to the `text` of `docs`.

    Training uses a sample of at most `max_examples` full texts and `max_bytes` per label, excluding texts larger
    than a tenth of `max_bytes`. Null ids, null labels and ids with no matching document are ignored. Labels are
    deduplicated, and an id with both labels is an example of each class. With no examples, nothing is predicted toxic.
    """
    text_bytes = F.octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
    )
    examples = (
        join_texts(sample_labels(labels, max_examples), docs)
        .filter(10 * text_bytes <= max_bytes)
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    return train(examples["text"].combine_chunks(), examples["label"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row's full text, returning `doc_id`, `score` (0 to 1) and `predicted` (1 if score >= `threshold`).

    Null and empty texts get the model's prior. Duplicate rows are scored separately, extra columns are ignored, and
    empty input produces empty output. No shuffle is needed, and model size is bounded by the number of hash buckets.
    """
    text_df = docs.select("doc_id", "text")
    scores = map_column(
        text_df, "text", lambda texts: {"score": model.score(texts)}, "score double"
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
