"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from pitchledger.llm.batches import (
    segments_to_list_array,
    sizes_to_offsets,
    pack_segments,
    segment_indices,
    split_batches,
    split_words,
    unpack_segments,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 64
WORD_DELIMITER = "\n"


class TextEncoder:
    """Encodes full texts. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        ids_per_text = [
            np.fromiter(
                self._tokenizer.encode_batch_fast(
                    [text or ""], add_special_tokens=False
                )[0].ids,
                TOKEN_ID_DTYPE,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), sizes_to_offsets(
            [len(ids) for ids in ids_per_text]
        )


class CachedWordEncoder(TextEncoder):
    """Caches token ids per word. Much faster than `TextEncoder`, and equivalent if the tokenizer drops whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._tokenizer.add_tokens([AddedToken(WORD_DELIMITER, normalized=False)])
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def _learn(self, words: pa.Array) -> None:
        batches = segments_to_list_array(
            words, np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        )
        ids, _ = super().encode(
            pc.binary_join_element_wise(
                pc.binary_join(batches, WORD_DELIMITER), "", WORD_DELIMITER
            )
        )
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(WORD_DELIMITER))
        word_ids = pack_segments(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = pa.concat_arrays([self._word_ids, word_ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
        while self._words.nbytes + self._word_ids.nbytes > MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                self._words[: len(self._words) // 2],
                self._word_ids[: len(self._words) // 2],
            )
        words = split_words(texts.cast(pa.string()))
        vocab_indices = (
            pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._learn(words.vocabulary.take(cache_misses))
        ids, offsets = unpack_segments(
            self._word_ids.take(cache_indices).take(words.codes), TOKEN_ID_DTYPE
        )
        return ids, offsets[words.offsets]


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, chunk_size: int
) -> pa.RecordBatch:
    sizes = np.diff(offsets)
    n_chunks = -(-sizes // chunk_size)
    doc_index = np.repeat(np.arange(len(sizes)), n_chunks)
    chunk_index = segment_indices(np.zeros_like(sizes), n_chunks)
    length = np.minimum(sizes[doc_index] - chunk_index * chunk_size, chunk_size)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": chunk_index * chunk_size,
            "length": length,
            "ids": pack_segments(ids, sizes_to_offsets(length)),
        }
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    chunk_size: int,
    eos_id: int,
    drops_white_space: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into chunks of `chunk_size` (the last may be shorter).

    Returns `doc_id`, `piece` (0-based chunk index), `start`, `length` and `ids` (little-endian uint32). Set
    `drops_white_space` if the tokenizer's output depends only on the words. `tokenizer_file` is read on the
    driver. Null or empty text encodes to just `eos_id`, duplicate rows are encoded separately, extra columns are
    ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Each Python worker caches its copy of a broadcast value, so an encoder stored there is reused across tasks.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in split_batches(batches, "text"):
            if not worker_cache.value:
                worker_cache.value["encoder"] = (
                    CachedWordEncoder if drops_white_space else TextEncoder
                )(tokenizer_json)
            ids, offsets = worker_cache.value["encoder"].encode(batch["text"])
            yield _split_into_chunks(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                sizes_to_offsets(np.diff(offsets) + 1),
                chunk_size,
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_partition, schema
    )
