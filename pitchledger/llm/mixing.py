"""Sample sources to target mixture weights without sorting or shuffling the documents.

Each document gets a deterministic sampling hash (`draw`). A source is repeated for as many full epochs as its target
allows, and the remainder is sampled with a hash threshold. The threshold comes from word count histograms by source
and hash bucket; only the bucket where the budget runs out is refined. Samples are nested: a larger budget yields a
superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.text import words
from pitchledger.operators.joins import lookup
from pitchledger.operators.ordering import add_global_row_number
from pitchledger.runtime import checkpoint, checkpoint_and_aggregate

DRAW_BITS = 60
BUCKET_BITS = 12


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, ordering sources by code point, nulls last."""
    sources = docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    numbered = add_global_row_number(sources, ["unnamed", "source"], "number")
    return numbered.select(
        "source",
        F.lit(list(weight_cycle))[(F.col("number") - 1) % len(weight_cycle)].alias(
            "weight"
        ),
    )


def allocate_capped_targets(
    sources: DataFrame, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Add a `target` column that allocates `budget_fraction` of the total `source_size` in proportion to `weight`.

    Each target is capped at `max_epochs` times the source size. The excess is redistributed to the rest by weight.
    """
    sources, total_size = checkpoint_and_aggregate(
        sources, "coalesce(sum(source_size), 0)"
    )
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        allocation = F.col("weight") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(allocation >= cap, cap)),
            F.sum(F.when(allocation < cap, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget_fraction * total_size - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(allocation, cap.cast("double")))
        words_per_weight = next_words_per_weight


def compute_sampling_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the `threshold` on `draw` for each source that brings the sampled word count closest to its `budget`."""
    pending = budgets.selectExpr("source", "0L AS bucket", "budget")
    thresholds = []
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucketed = doc_sizes.selectExpr(
            "source",
            "size",
            "draw",
            f"shiftright(draw, {shift + BUCKET_BITS}) AS bucket",
        )
        boundaries = (
            lookup(bucketed, pending, ["source", "bucket"], "inner")
            .groupBy("source", "budget", F.expr(f"shiftright(draw, {shift}) AS bucket"))
            .agg(
                F.expr("sum(size) AS size"),
                F.expr("if(min(draw) = max(draw), min(draw), NULL) AS only_draw"),
            )
            .withColumn(
                "budget",
                F.expr(
                    "budget - (sum(size) OVER (PARTITION BY source ORDER BY bucket) - size)"
                ),
            )
            .filter("0 <= budget AND budget < size")
            .selectExpr(
                "source",
                "bucket",
                "budget",
                "only_draw + int(2 * budget >= size) AS threshold",
            )
        )
        boundaries, n_pending = checkpoint_and_aggregate(
            boundaries, "count_if(threshold IS NULL)"
        )
        thresholds.append(
            boundaries.filter("threshold IS NOT NULL").select("source", "threshold")
        )
        pending = boundaries.filter("threshold IS NULL").drop("threshold")
        if not n_pending:
            break
    return reduce(DataFrame.unionByName, thresholds)


class SourceMix:
    """A source-weighted sample of `docs` (`doc_id`, `source`, `text`) with `budget_fraction` times their word count.

    `weights` has `source` and `weight` columns. Weights are summed per source, and sources without a positive weight
    are excluded. Documents are never split and appear at most `max_epochs` times, so each source is within half a
    document of its target. A null source is its own group, null text counts as zero words, and sources with no words
    are excluded. Rows with the same id and text are counted separately and sampled equally often. The result depends
    on `seed` but not on row order or partitioning. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget_fraction: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS
        ).alias("draw")
        word_count = F.size(words("text")).cast("long").alias("size")
        self._sized = checkpoint(
            docs.select("doc_id", "source", word_count, self._draw)
        )
        sources = (
            self._sized.selectExpr("source", "size", "0D AS weight")
            .unionByName(
                weights.selectExpr(
                    "source", "0L AS size", "greatest(double(weight), 0D) AS weight"
                )
            )
            .groupBy("source")
            .agg(F.expr("sum(size) AS source_size"), F.expr("sum(weight) AS weight"))
        )
        targets = allocate_capped_targets(
            sources, budget_fraction, max_epochs
        ).selectExpr("*", "floor(target / greatest(source_size, 1)) AS epochs")
        remaining_budgets = targets.selectExpr(
            "source", "target - epochs * source_size AS budget"
        ).filter("budget > 0")
        self.sources = checkpoint(
            lookup(
                targets,
                compute_sampling_thresholds(self._sized, remaining_budgets),
                "source",
            )
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.sources, "source").selectExpr(
            "*", "epochs + if(draw < threshold, 1, 0) AS copies"
        )

    def allotments(self) -> DataFrame:
        """Return each document's `size`, `copies` and sampled words (`taken`), with its source's size and `target`."""
        return self._with_copies(self._sized).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return one row of `docs` per sampled copy, preserving all input columns regardless of their names."""
        wrapped_docs = self._docs.select(
            F.struct("*").alias("document"), "source", self._draw
        )
        repeated = self._with_copies(wrapped_docs).selectExpr(
            "document", "explode(array_repeat(0, int(copies)))"
        )
        return repeated.select("document.*")
