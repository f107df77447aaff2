"""Segment words into SentencePiece pieces with a relational lattice and a Viterbi fold.

The edges of a word's lattice are its substrings that are in the vocabulary, and the minimum-cost path is
its encoding. For a unigram model, the cost of a path is the sum of its pieces' negated scores.

For a BPE model, the cost of a piece is the list of merges that build it, each encoded as its rank and
position. These lists are concatenated and sorted along a path, and paths are compared lexicographically. BPE
always applies the best-ranked, leftmost available merge, so its result is the path with the smallest list.

Spark interprets the fold, so the expression is kept small. Costs are relative to character-level encoding, so
single characters need no edges and only fill the gaps in the best path. A path is one integer array: its cost,
followed by a marker for each piece. Markers sort after all merges, so an additional merge is preferred to none.
"""

import json
from dataclasses import dataclass
from functools import cached_property
from math import frexp
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    expr,
    flatten,
    from_json,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from sentencepiece import SentencePieceProcessor

from registerflow.functions.evaluation import evaluate_once

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# Bit layout, high to low: a merge packs rank, position and precedence; a marker packs flag, size, position and id.
_MARK = 1 << 62
_RANK = 1 << 40
_POSITION = 1 << 24
_SIZE = _RANK

# At this fixed-point precision, even the longest word's total cost stays below `_MARK`.
_SCORE_BITS = 44


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE SentencePiece model."""

    proto: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a `.model` file on the driver; executors do not need access to it."""
        return cls(Path(path).read_bytes())

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The processor used for vocabulary lookups and text normalisation, never to produce a document's ids."""
        return SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def is_unigram(self) -> bool:
        """Whether this is a unigram model, the only type that supports n-best encoding."""
        try:
            return bool(self.processor.nbest_encode_as_ids("a", 1))
        except RuntimeError:
            return False

    @cached_property
    def scores(self) -> dict[str, float]:
        """Scores by piece, excluding control, unknown, byte and unused pieces."""
        processor = self.processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        return {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in normal_ids
        }

    @cached_property
    def piece_table(self) -> pa.Table:
        """Lookup table of each multi-character `piece` that can appear in an encoding, with its single-edge `path`."""
        costs = (_unigram_costs if self.is_unigram else _bpe_costs)(self.scores)
        pieces = [piece for piece in costs if len(piece) > 1]
        paths = [
            [
                *costs[piece],
                _MARK + len(piece) * _SIZE + self.processor.piece_to_id(piece),
            ]
            for piece in pieces
        ]
        return pa.table(
            {
                "piece": pa.array(pieces, pa.string()),
                "path": pa.array(paths, pa.list_(pa.int64())),
            }
        )

    @cached_property
    def characters(self) -> dict[str, list[int]]:
        """The encoding of each single-character piece, most frequent first."""
        return {
            piece: [self.processor.piece_to_id(piece)]
            for piece in self.scores
            if len(piece) == 1
        }


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct `word` with its `ids`. Words must be normalised and have 1 to 65,536 characters.

    An out-of-vocabulary character falls back to its UTF-8 bytes if the model has byte pieces, and to the unknown
    piece otherwise. The piece table is broadcast, as the vocabulary bounds its size. Words are repartitioned
    and sorted before the explode, so their edges are never shuffled and reach the aggregation already sorted.
    """
    spark = words.sparkSession
    max_piece_length = max(map(len, model.scores))
    substrings = (
        words.select("word")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "word")
        .distinct()
        .sortWithinPartitions("word")
        .withColumn("end", expr("explode(sequence(2, greatest(length(word), 2)))"))
        .withColumn(
            "size", expr(f"explode(sequence(2, least(end, {max_piece_length})))")
        )
        .selectExpr(
            "*", "end - size AS start", "substring(word, end - size + 1, size) AS piece"
        )
    )
    # Keep each word's first substring even if it is unmatched, so that words without edges are not dropped.
    matches = substrings.join(
        broadcast(spark.createDataFrame(model.piece_table)), "piece", "left"
    )
    shift = col("start").cast("long") * _POSITION
    edge = when(
        isnotnull("path"), struct("end", "size", "start", shift.alias("shift"), "path")
    )
    edges = matches.filter("path IS NOT NULL OR end = 2").select(
        "word", evaluate_once(edge).alias("edge")
    )
    lattices = edges.groupBy("word").agg(
        collect_list("edge").alias("edges"), F.max("edge.size").alias("reach")
    )
    segmented = lattices.select(
        "word",
        _path_to_pieces(_viterbi(sort_array("edges"), col("reach"), model)).alias(
            "pieces"
        ),
    )
    return segmented.select(
        "word", _ids(col("word"), col("pieces"), model).alias("ids")
    )


def _viterbi(edges: Column, max_lookback: Column, model: PieceModel) -> Column:
    """Find the best path through edges sorted by `end`, keeping the previous `max_lookback` best paths in `behind`."""
    extend_path = _extend_unigram_path if model.is_unigram else _extend_bpe_path

    def relax_edge(state: Column, edge: Column) -> Column:
        overlap = state.end - edge.start
        prefix = when(overlap > 0, element_at(state.behind, overlap)).otherwise(
            state.best
        )
        history = F.slice(
            flatten(
                array(array_repeat(state.best, edge.end - state.end), state.behind)
            ),
            1,
            max_lookback,
        )
        return struct(
            edge.end.alias("end"),
            least(state.best, extend_path(prefix, edge)).alias("best"),
            when(edge.end > state.end, history).otherwise(state.behind).alias("behind"),
        )

    initial_state = struct(
        lit(0), lit([0, 0] if model.is_unigram else [_MARK]), array()
    )
    initial_state = initial_state.cast(
        "STRUCT<end: INT, best: ARRAY<BIGINT>, behind: ARRAY<ARRAY<BIGINT>>>"
    )
    return aggregate(edges, initial_state, relax_edge).best


def _extend_unigram_path(path: Column, edge: Column) -> Column:
    cost = array(path[0] + edge.path[0], edge.path[1] - edge.shift)
    return concat(
        cost, F.slice(path, 3, F.size(path)), array(edge.path[2] + edge.shift)
    )


def _extend_bpe_path(path: Column, edge: Column) -> Column:
    return sort_array(
        flatten(array(path, transform(edge.path, lambda entry: entry + edge.shift)))
    )


def _path_to_pieces(path: Column) -> Column:
    """Unpack a path's markers into the `start`, `end` and `id` of each piece, ordered by position."""

    def unpack_marker(marker: Column) -> Column:
        start = (marker % _SIZE / _POSITION).cast("int")
        size = (marker % _MARK / _SIZE).cast("int")
        return struct(
            start.alias("start"),
            (start + size).alias("end"),
            (marker % _POSITION).cast("int").alias("id"),
        )

    return sort_array(
        transform(F.filter(path, lambda entry: entry > _MARK), unpack_marker)
    )


def _ids(word: Column, pieces: Column, model: PieceModel) -> Column:
    """Return the ids of the pieces, filling the gaps around them with single-character ids."""
    char_to_ids = from_json(
        lit(json.dumps(model.characters)), "MAP<STRING, ARRAY<INT>>"
    )

    def encode_character_at(position: Column) -> Column:
        character = substring(word, position, 1)
        return coalesce(char_to_ids[character], _fallback_ids(character, model))

    def encode_gap(start: Column, end: Column) -> Column:
        char_ids = transform(sequence(start + 1, end), encode_character_at)
        return when(start < end, flatten(char_ids)).otherwise(array())

    def append_piece_id(gap_ids: Column, piece_id: Column) -> Column:
        return when(isnull(piece_id), gap_ids).otherwise(
            array_append(gap_ids, piece_id)
        )

    gaps = zip_with(
        array_prepend(pieces.end, 0),
        array_append(pieces.start, length(word)),
        encode_gap,
    )
    return flatten(zip_with(gaps, pieces.id, append_piece_id))


def _fallback_ids(character: Column, model: PieceModel) -> Column:
    first_byte_id = model.processor.piece_to_id("<0x00>")
    if not model.processor.is_byte(first_byte_id):
        return array(lit(model.processor.unk_id()))
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda hex_byte: conv(hex_byte, 16, 10).cast("int") + first_byte_id
    )


def _unigram_costs(scores: dict[str, float]) -> dict[str, list[int]]:
    """Compute each piece's fixed-point cost relative to its characters. Ties favour the later, longer last piece."""
    scale = 2.0 ** (
        _SCORE_BITS - frexp(max(map(abs, scores.values())) + UNKNOWN_PENALTY)[1]
    )
    scaled_scores = {piece: round(score * scale) for piece, score in scores.items()}
    unk_score = min(scaled_scores.values()) - round(UNKNOWN_PENALTY * scale)
    return {
        piece: [
            sum(scaled_scores.get(char, unk_score) for char in piece) - piece_score,
            -len(piece) * (_POSITION + 1),
        ]
        for piece, piece_score in scaled_scores.items()
    }


def _bpe_costs(scores: dict[str, float]) -> dict[str, list[int]]:
    """Return the sorted, bit-packed merges of each piece that BPE can build."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    piece_merges = {
        piece: merges
        for piece in ranks
        if (merges := _simulate_bpe_merges(piece, ranks)) is not None
    }
    delays = sorted(
        {delay for merges in piece_merges.values() for _, delay in merges}, reverse=True
    )
    precedence = {delay: i for i, delay in enumerate(delays)}
    return {
        piece: sorted(sort_key + precedence[delay] for sort_key, delay in merges)
        for piece, merges in piece_merges.items()
    }


def _simulate_bpe_merges(
    piece: str, ranks: dict[str, int]
) -> list[tuple[int, int]] | None:
    """Return the sort key and delay of each BPE merge that builds a piece, or None if the piece is unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    sort_key = 0
    while len(boundaries) > 2:
        spans = zip(boundaries, boundaries[1:], boundaries[2:])
        candidates = [
            (ranks[piece[start:end]], start, mid)
            for start, mid, end in spans
            if piece[start:end] in ranks
        ]
        if not candidates:
            return None
        rank, start, mid = min(candidates)
        boundaries.remove(mid)
        # A merge delayed by its prerequisite merges inherits their sort key; among ties, the largest delay goes first.
        base_key = rank * _RANK + start * _POSITION
        sort_key = max(sort_key, base_key)
        merges.append((sort_key, sort_key - base_key))
    return merges
