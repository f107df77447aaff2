"""Encode whole documents into SentencePiece ids, and decode ids back into text.

Texts are split into words at boundaries that no piece can span, and only distinct words are segmented
by `piece_lattice`. The most frequent words would skew a join, so up to a fixed number of them are segmented
once and broadcast. The remaining words are joined back to the document blocks that contain them.
Blocks are stored as compressed dictionary indices in between, which avoids shuffling a row per word occurrence.
"""

import json
from base64 import b64encode
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    floor,
    from_json,
    get,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from registerflow.llm.arrays import (
    to_byte_buffer,
    run_start_mask,
    from_byte_buffer,
    split_batches_by_size,
)
from registerflow.llm.expressions import let, text_or_empty
from registerflow.llm.piece_lattice import SPACE_MARK, PieceModel, segment_words
from registerflow.llm.sharing import broadcast_by_value
from registerflow.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
BLOCKS_PER_LOOKUP = 4
BYTES_PER_STEP = 1 << 16
# The Viterbi fold is quadratic in word length, so longer words are split into chunks of this size.
PART_BYTES = 512
MAX_COMMON_WORD_BYTES = 32


class JoinableNgrams(NamedTuple):
    """Lookup tables of the byte n-grams that must not be split."""

    pairs: np.ndarray
    """Boolean mask of the byte bigrams that form a whole piece or lie within a character."""
    triples: np.ndarray
    """Bitset of the byte trigrams that occur within a piece."""


def encode(
    documents: DataFrame, model: PieceModel, max_common_words: int = 500_000
) -> DataFrame:
    """Tokenise each row's `text` into `ids`, dropping `text` and replacing any existing `ids` column.

    Null text is treated as empty and has no ids. Rows are encoded independently, so ties, duplicate rows and
    nulls in other columns pass through; empty input gives an empty result. The ids match those of the
    SentencePiece library for texts and words of any length. The one exception is a model without byte
    fallback, where each unknown character gets its own unknown piece.

    At most `max_common_words` words of up to `MAX_COMMON_WORD_BYTES` are broadcast, with no effect on the result.
    """
    texts = documents.drop("ids").withColumn("text", text_or_empty())
    other_cols = [name for name in texts.columns if name != "text"]
    texts = texts.toDF(
        *(
            name if name == "text" else f"carried_{i}"
            for i, name in enumerate(texts.columns)
        )
    )
    rules_bc = broadcast_by_value(
        texts.sparkSession, (model.proto, _build_joinable_ngrams(model))
    )
    counts = texts.select("text").mapInArrow(
        lambda batches: _count_words(batches, *rules_bc.value),
        "word STRING, count BIGINT",
    )
    top_words = _most_frequent_words(counts, max_common_words)
    common_vocab = (
        segment_words(top_words, model)
        .join(top_words, "word")
        .toArrow()
        .sort_by([("count", "descending")])
    )
    common_vocab = texts.sparkSession.sparkContext.broadcast(
        [common_vocab[name].combine_chunks() for name in ("word", "ids")]
    )

    blocks = texts.mapInArrow(
        lambda batches: _dictionary_encode_blocks(
            batches, *rules_bc.value, common_vocab.value[0]
        ),
        "rows BINARY, rare ARRAY<STRING>",
    )
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    rare_words = blocks.select("block", posexplode("rare").alias("number", "word"))
    rare_words = rare_words.join(segment_words(rare_words, model).hint("merge"), "word")
    rare_words = (
        rare_words.drop("word")
        .groupBy("block")
        .applyInArrow(_collect_rare_ids, "block BIGINT, rare BINARY")
    )
    joined = blocks.select("block", "rows").join(
        materialize(rare_words), "block", "left"
    )
    schema = StructType([*texts.drop("text").schema]).add(
        "ids", ArrayType(IntegerType())
    )
    return joined.mapInArrow(
        lambda batches: _expand_blocks_to_ids(batches, common_vocab.value[1]), schema
    ).toDF(*other_cols, "ids")


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of ids into text, returning null for a null array.

    Control pieces produce no output. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 bytes as U+FFFD. A literal `SPACE_MARK` in the original text decodes as a space.
    """
    processor = model.processor
    encoded = [
        b64encode(_piece_surface_bytes(processor, piece_id)).decode()
        for piece_id in range(len(processor))
    ]
    surfaces = from_json(lit(json.dumps(encoded)), "ARRAY<BINARY>").cast(
        "ARRAY<STRING>"
    )
    pieces = transform(ids, lambda piece_id: get(surfaces, piece_id))
    text = make_valid_utf8(
        array_join(pieces, "", null_replacement=processor.decode([processor.unk_id()]))
    )
    if not processor.normalize("a").startswith(SPACE_MARK):
        return text
    return let(
        text,
        lambda decoded: when(
            decoded.startswith(" "), substr(decoded, lit(2))
        ).otherwise(decoded),
    )


def _piece_surface_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace(SPACE_MARK, " ").encode()


def _build_joinable_ngrams(model: PieceModel) -> JoinableNgrams:
    pairs = np.zeros((256, 256), bool)
    triples = np.zeros((256, 256, 256), bool)
    pairs[:, 0x80:0xC0] = True
    for piece in map(str.encode, model.scores):
        if len(piece) == 2:
            pairs[piece[0], piece[1]] = True
        triples[list(piece[:-2]), list(piece[1:-1]), list(piece[2:])] = True
    return JoinableNgrams(pairs.ravel(), np.packbits(triples, bitorder="little"))


def _safe_split_mask(data: np.ndarray, joinable: JoinableNgrams) -> np.ndarray:
    """Return a mask of the byte boundaries, including both ends, that no piece or character can span."""
    is_spanned = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), BYTES_PER_STEP):
        chunk = data[start : start + BYTES_PER_STEP + 2]
        pairs = chunk[:-1].astype(np.int32) << 8 | chunk[1:]
        in_piece = (
            joinable.triples.take(pairs[:-1] << 5 | chunk[2:] >> 3) >> (chunk[2:] & 7)
            & 1
            > 0
        )
        chunk_mask = is_spanned[start + 1 : start + len(chunk)]
        chunk_mask |= joinable.pairs.take(pairs)
        chunk_mask[:-1] |= in_piece
        chunk_mask[1:] |= in_piece
    return ~is_spanned


def _split_blocks(
    batches: Iterator[pa.RecordBatch], proto: bytes, joinable: JoinableNgrams
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield each block of rows together with its normalised texts split into words."""
    processor = SentencePieceProcessor(model_proto=proto)
    for block in split_batches_by_size(batches, "text", BLOCK_BYTES):
        texts = block["text"].cast(pa.binary()).to_pylist()
        data, offsets = to_byte_buffer(
            pa.array(map(processor.normalize, texts), pa.binary())
        )
        is_boundary = _safe_split_mask(data, joinable)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for row in np.unique(
            np.searchsorted(
                offsets, boundaries[:-1][np.diff(boundaries) > PART_BYTES], side="right"
            )
            - 1
        ):
            is_boundary[offsets[row] + _find_split_offsets(processor, texts[row])] = (
                True
            )
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries, pa.string())
        yield block, pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets).astype(np.int32), words
        )


def _find_split_offsets(processor: SentencePieceProcessor, text: bytes) -> np.ndarray:
    """Find offsets that split a text with a very long word, such as a repeated letter, without changing its ids.

    Piece boundaries come from the SentencePiece library, and one is kept per `PART_BYTES`. Any subpath of
    an optimal path is itself optimal, so the lattice finds the same pieces between these offsets.
    """
    pieces = processor.encode_as_pieces(text.decode(errors="replace"))
    byte_pieces = {
        piece: bytes.fromhex(piece[3:5])
        for piece in set(pieces)
        if processor.is_byte(processor[piece])
    }
    data, offsets = to_byte_buffer(
        pa.array([byte_pieces.get(piece, piece) for piece in pieces], pa.binary())
    )
    starts = offsets[:-1][data[offsets[:-1]] & 0xC0 != 0x80]
    return starts[run_start_mask(starts // PART_BYTES)]


def _count_words(
    batches: Iterator[pa.RecordBatch], proto: bytes, joinable: JoinableNgrams
) -> Iterator[pa.RecordBatch]:
    for _, words in _split_blocks(batches, proto, joinable):
        yield pa.record_batch(
            words.values.value_counts().flatten(), names=["word", "count"]
        )


def _most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent short words, using the lowest count threshold that selects at most `limit`."""
    short_words = counts.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    totals = materialize(short_words.groupBy("word").agg(F.sum("count").alias("count")))
    totals = totals.withColumn(
        "level", floor(16 * log2("count"))
    )  # at most 1,024 log-scale buckets
    buckets = totals.groupBy("level").agg(
        F.sum(count("*")).over(Window.orderBy(desc("level"))).alias("admitted")
    )
    min_level = buckets.filter(col("admitted") <= limit).agg(F.min("level")).first()[0]
    return totals.filter(col("level") >= lit(min_level)).drop("level")


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch],
    proto: bytes,
    joinable: JoinableNgrams,
    common_words: pa.StringArray,
) -> Iterator[pa.RecordBatch]:
    """Yield each block's `rare` words and its `rows`, encoded as indices into the common words followed by `rare`."""
    blocks = _split_blocks(batches, proto, joinable)
    encoded_blocks = (
        (block.drop_columns("text"), words.offsets, words.values.dictionary_encode())
        for block, words in blocks
    )
    # Each lookup rehashes all common words, so batch several blocks per lookup.
    while group := list(islice(encoded_blocks, BLOCKS_PER_LOOKUP)):
        matches = (
            pc.index_in(
                pa.concat_arrays([encoded.dictionary for *_, encoded in group]),
                common_words,
            )
            .fill_null(-1)
            .to_numpy()
        )
        for block, offsets, encoded in group:
            index_map = matches[: len(encoded.dictionary)].copy()
            matches = matches[len(encoded.dictionary) :]
            rare_words = encoded.dictionary.filter(index_map < 0)
            index_map[index_map < 0] = len(common_words) + np.arange(len(rare_words))
            word_indices = pa.ListArray.from_arrays(
                offsets, pa.array(index_map).take(encoded.indices)
            )
            rows = _to_parquet_bytes(
                pa.table(
                    [*block.columns, word_indices], names=[*block.column_names, "ids"]
                )
            )
            yield pa.record_batch(
                {
                    "rows": [rows],
                    "rare": pa.ListArray.from_arrays([0, len(rare_words)], rare_words),
                }
            )


def _collect_rare_ids(words: pa.Table) -> pa.Table:
    return pa.table(
        {
            "block": words["block"][:1],
            "rare": [_to_parquet_bytes(words.sort_by("number").select(["ids"]))],
        }
    )


def _expand_blocks_to_ids(
    batches: Iterator[pa.RecordBatch], common_ids: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "rows", 1):
        rows = _from_parquet_bytes(batch["rows"][0])
        rare_ids = batch["rare"][0]
        lookup_chunks = [
            common_ids,
            *(
                _from_parquet_bytes(rare_ids)["ids"].cast(common_ids.type).chunks
                if rare_ids.is_valid
                else []
            ),
        ]
        word_indices = rows["ids"].combine_chunks()
        ids_per_word = pa.concat_arrays(lookup_chunks).take(word_indices.values)
        ids = pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_indices.offsets), ids_per_word.values
        )
        yield from rows.set_column(rows.num_columns - 1, "ids", ids).to_batches()


def _to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialise a table with an `ids` list column to Parquet bytes, which are far smaller to shuffle than its rows."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=["ids.list.element"],
    )
    return sink.getvalue().to_pybytes()


def _from_parquet_bytes(payload: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)
