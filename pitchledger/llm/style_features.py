"""Language-agnostic style features: character classes, word shapes and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchledger.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    segment_sums,
    split_words,
)

PROSE_PUNCTUATION = ".,;:'\"()-?"
CHARACTER_CLASSES = (
    string.digits,
    ".",
    "!",
    "".join(sorted(set(string.punctuation) - set(PROSE_PUNCTUATION))),
)
LONG_WORD_LENGTH = 20
# Smoothing term added to the word count in every denominator, to avoid extreme rates for very short texts.
PRIOR_WORDS = 3


def _character_counts(vocabulary: pa.Array) -> list[np.ndarray]:
    """Count each word's characters by character class."""
    offsets = sizes_to_offsets(pc.binary_length(vocabulary).to_numpy())
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary.cast(pa.string())), ""
    )
    utf8_bytes = np.frombuffer(joined[0].as_py().encode(), np.uint8)
    return [
        segment_sums(
            np.isin(np.arange(256), list(char_class.encode()))[utf8_bytes], offsets
        )
        for char_class in CHARACTER_CLASSES
    ]


def _count_repeated_phrases(ngram_ids: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Count the n-grams that repeat an earlier one in each text. `ngram_ids` has one id per starting word."""
    sorted_ids = (np.sort(ids) for ids in np.split(ngram_ids, words.offsets[1:])[:-1])
    return np.array([np.count_nonzero(ids[1:] == ids[:-1]) for ids in sorted_ids])


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return a row of per-word rates for each full text, plus square roots to separate small rates from zero."""
    words = split_words(texts)
    vocabulary = words.vocabulary
    codes = words.codes.astype(np.int64)
    next_codes = np.roll(codes, -1)
    next_codes[words.offsets[1:][words.sizes > 0] - 1] = len(vocabulary)
    stripped = pc.ascii_trim(vocabulary, string.punctuation)
    lengths = pc.utf8_length(stripped).to_numpy()
    vocab_flags = [
        *(counts > 0 for counts in _character_counts(vocabulary)),
        lengths == 0,
        lengths >= LONG_WORD_LENGTH,
        pc.utf8_is_upper(stripped).to_numpy(zero_copy_only=False) & (lengths > 1),
        ~pc.utf8_is_alpha(pc.ascii_trim(vocabulary, PROSE_PUNCTUATION)).to_numpy(
            zero_copy_only=False
        ),
    ]
    counts = [
        *map(words.totals, vocab_flags),
        segment_sums(codes == next_codes, words.offsets),
        _count_repeated_phrases(codes, words),
        _count_repeated_phrases(codes * (len(vocabulary) + 1) + next_codes, words),
    ]
    rates = np.column_stack(counts) / (words.sizes + PRIOR_WORDS)[:, None]
    return np.column_stack([rates, np.sqrt(rates)])
