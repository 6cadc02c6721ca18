"""Rule-based quality filtering, with thresholds that adapt to each language and source.

Two base rules apply to all documents: a minimum word count and a maximum fraction of words in repeated n-grams. The
other signals have no fixed threshold; a document fails one if it is an outlier for its language and source. Outliers
are detected with Tukey (IQR) fences, since tail quantiles would reject a fraction of even a clean source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.bloom import BloomFilter
from pitchledger.llm.quantile_sketch import quantiles, sketch
from pitchledger.llm.text import WORD_PATTERN, bind_once, null_to_empty, words
from pitchledger.operators.joins import lookup
from pitchledger.runtime import checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
BASE_FAILURE_CONDITION = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


@dataclass(frozen=True)
class QualitySignal:
    """The ratio `count / per`. Its fences are widened by `noise / sqrt(per)`, since short texts have noisy ratios."""

    count: str
    per: str
    noise: float = 1.0
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)

    def is_outside(self, fence: Column) -> Column:
        tolerance = F.try_divide(F.lit(self.noise), F.sqrt(self.per))
        return (self.value > fence["high"] + tolerance) | (
            F.lit(self.two_sided) & (self.value < fence["low"] - tolerance)
        )


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", noise=15.0, two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words"),
    "capitals": QualitySignal("n_capitals", "word_chars", noise=3.0),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", noise=2.0),
}


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words in repeated n-grams. N-grams are compared by 64-bit hash and sorted only if any repeat."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (prev_ngram["hash"] == ngram["hash"]) | (
                next_ngram["hash"] == ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            bind_once(
                bind_once(F.sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS),
        lambda start: F.xxhash64(
            *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )
    return F.when(
        F.size(tokens) > WINDOW_WORDS, bind_once(hashes, count_repeated_words)
    ).otherwise(0)


def text_counts(text: Column | str) -> Column:
    """Return a struct of the counts used by the quality rules, over the full text. Null is treated as empty.

    `word_chars` counts the code points in words. Lines count only if they contain a word, and are duplicates if they
    equal an earlier line. `n_repeat_words` counts the words covered by any 5-gram that occurs more than once.
    """
    text = null_to_empty(text)

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(tokens),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        words(text),
        lambda tokens: bind_once(
            lines_with_words, lambda lines: build_counts(tokens, lines)
        ),
    )


def _compute_text_counts(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so the counts are computed only once per text.
    return docs.select(
        passthrough_col, "lang", "source", F.inline_outer(F.array(text_counts("text")))
    )


def fit_fences(
    doc_stats: DataFrame, iqr_multiplier: float, min_documents: int
) -> DataFrame:
    """Compute `fences` (a map of signal to `low` and `high`) per `lang` and `source` from rows of `text_counts`.

    Fences lie `iqr_multiplier` IQRs beyond the quartiles of the documents that pass the base rules. A group with
    fewer than `min_documents` such documents falls back to its language's merged sketch, then to the corpus's.
    """
    values = F.create_map(
        *(
            part
            for name, signal in SIGNALS.items()
            for part in (F.lit(name), signal.value)
        )
    )
    samples = doc_stats.filter(f"NOT ({BASE_FAILURE_CONDITION})").select(
        "lang", "source", F.explode(values).alias("signal", "x")
    )
    sketches = checkpoint(sketch(samples, ["signal", "lang", "source"], "x"))
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    fence = F.struct(
        (F.col("q1") - margin).alias("low"), (F.col("q3") + margin).alias("high")
    )

    def compute_group_fences(name: str, keys: list[str], min_count: int) -> DataFrame:
        quartiles = quantiles(sketches, keys, {"q1": 0.25, "q3": 0.75})
        return quartiles.select(
            *keys, F.when(F.col("n") >= min_count, fence).alias(name)
        )

    candidates = compute_group_fences(
        "of_source", ["signal", "lang", "source"], min_documents
    )
    candidates = lookup(
        candidates,
        compute_group_fences("of_language", ["signal", "lang"], min_documents),
        ["signal", "lang"],
    )
    candidates = lookup(
        candidates, compute_group_fences("of_corpus", ["signal"], 0), "signal"
    )
    return candidates.groupBy("lang", "source").agg(
        F.expr(
            "map_from_entries(collect_list((signal, coalesce(of_source, of_language, of_corpus)))) AS fences"
        )
    )


def _apply_rules(doc_stats: DataFrame, fences: DataFrame) -> DataFrame:
    outliers = (
        F.when(signal.is_outside(F.col("fences")[name]), name)
        for name, signal in SIGNALS.items()
    )
    return (
        lookup(doc_stats, fences, ["lang", "source"])
        .withColumns(
            {
                "base_failed": F.expr(BASE_FAILURE_CONDITION),
                "failed_signals": F.array_compact(F.array(*outliers)),
            }
        )
        .selectExpr(
            "* EXCEPT (lang, source, fences, failed_signals, n_lines, n_capitals)",
            "NOT base_failed AND size(failed_signals) = 0 AS kept",
            "array_join(failed_signals, ',') AS failed_signals",
        )
    )


def evaluate_quality_rules(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_documents: int = 50
) -> DataFrame:
    """Return the text counts, `base_failed`, `kept` and `failed_signals` for each row of `docs`.

    `docs` needs `doc_id`, `text`, `lang` and `source`; other columns are ignored. Null and empty texts have no words
    and fail the base rules. A null language or source is its own group. Duplicate rows are counted and evaluated
    separately, and empty input produces an empty result.
    """
    doc_stats = checkpoint(_compute_text_counts(docs, F.col("doc_id")))
    return _apply_rules(
        doc_stats, checkpoint(fit_fences(doc_stats, iqr_multiplier, min_documents))
    )


def filter_by_quality_rules(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_documents: int = 50
) -> DataFrame:
    """Keep the rows that pass `evaluate_quality_rules`, preserving all columns.

    A Bloom filter of rejected text hashes avoids shuffling the texts to join them to their results. Nearly all
    passing rows miss the filter and are kept directly; possible matches are re-evaluated within their partitions.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    doc_stats = checkpoint(_compute_text_counts(docs, text_hash))
    fences = checkpoint(fit_fences(doc_stats, iqr_multiplier, min_documents))
    rejected_filter = BloomFilter(
        _apply_rules(doc_stats, fences).filter("NOT kept"), "text_hash"
    )
    keyed_docs = docs.select(
        F.struct("*").alias("document"), "lang", "source", "text", text_hash
    )
    possibly_rejected, accepted = rejected_filter.split(keyed_docs, "text_hash")
    false_positives = _apply_rules(
        _compute_text_counts(possibly_rejected, F.col("document")), fences
    ).filter("kept")
    return accepted.select("document.*").union(false_positives.select("document.*"))
