"""Tokenize text with a `tokenizers` vocabulary file, producing ids in the binary format that training jobs read."""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from registerflow.llm.arrays import (
    from_byte_buffer,
    dictionary_encode_words,
    split_batches_by_size,
)

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 4 << 20
REMEMBERED_BYTES = 32 << 20
WORDS_PER_CALL = 256

_SPACING_PROBE = " One, two  three\n4\t5\r\nsix's\x0b\x0c7 "


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return each document's `doc_id` and `ids`: its token ids followed by `end_id`, as little-endian uint32.

    Null text is treated as empty and produces only `end_id`. No other special tokens are added, and texts
    are never truncated. Every input row produces one output row, including duplicates and rows with null
    ids. Other columns are dropped. Empty input returns an empty result.
    """
    tokenize_batches = make_batch_tokenizer(
        documents.sparkSession, tokenizer_path, end_id
    )
    return documents.select("doc_id", "text").mapInArrow(
        tokenize_batches, "doc_id BIGINT, ids BINARY"
    )


def make_batch_tokenizer(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> BatchTransform:
    """Build the Arrow batch transform used by `tokenize`. The vocabulary file is read on the driver and broadcast."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has a single core.
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        encoder = broadcast_state.value.pop("encoder", None) or _BatchEncoder(
            broadcast_state.value["definition"]
        )
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            tokens = encoder.encode(batch["text"].fill_null(""))
            offsets = tokens.offsets.to_numpy()
            ids = np.insert(tokens.values.to_numpy(), offsets[1:], end_id).astype(
                ID_TYPE, copy=False
            )
            byte_offsets = (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize
            doc_ids = batch["doc_id"].cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "ids": from_byte_buffer(ids, byte_offsets, pa.binary()),
                }
            )
        broadcast_state.value["encoder"] = encoder

    return tokenize_batches


class _BatchEncoder:
    """Batch text encoder. If the tokenizer discards whitespace, each distinct word is encoded once and cached."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        expected_ids = self._ids_of(_SPACING_PROBE)
        # Each tokenizer call encodes many words. A dedicated separator token isolates them and marks their boundaries.
        self._tokenizer.add_special_tokens(["\n"])
        self._separator = self._tokenizer.token_to_id("\n")
        self._drops_spaces = (
            self._encode_words(pa.array(_SPACING_PROBE.split())).values.to_pylist()
            == expected_ids
        )
        self._words = pa.array([], pa.string())
        self._ids = self._encode_words(self._words)
        if not self._drops_spaces:
            self._tokenizer = Tokenizer.from_str(definition)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if not self._drops_spaces:
            return pa.array(map(self._ids_of, texts.to_pylist()), pa.list_(pa.uint32()))
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        """Return token ids for distinct words. The cache keeps the first words seen, which tend to be frequent."""
        indices, new_words = dictionary_encode_words(self._words, words)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if self._words.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(indices)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        chunks = (
            words[start : start + WORDS_PER_CALL].to_pylist()
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._ids_of("\n".join([*chunk, ""])) for chunk in chunks
            ),
            np.uint32,
        )
        separator_indices = np.flatnonzero(ids == self._separator)
        offsets = np.append(
            0, separator_indices - np.arange(len(separator_indices))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
