"""Fill-in-the-middle (FIM): move a span of each text to its end, so that a left-to-right model learns to infill.

The formats follow Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022).

The transform is vectorized over each Arrow batch's byte buffer, which is scanned for the split points.
All bytes between two split points move by the same shift, so a difference array stores only the shift
changes, its cumulative sum gives each byte's target index, and a scatter builds the outputs. The inverse
locates the sentinels and gathers using the same shifts. Neither direction requires a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    substring,
    unhex,
)

from registerflow.llm.arrays import to_byte_buffer, from_byte_buffer
from registerflow.llm.expressions import pack_row, unpack_row, text_or_empty

PREFIX, MIDDLE, SUFFIX = range(3)
PLAIN, PSM, SPM = range(3)
FORMS = ["plain", "psm", "spm"]
# Output order of the prefix, middle and suffix for each format.
PART_ORDER = np.array(
    [[PREFIX, MIDDLE, SUFFIX], [PREFIX, SUFFIX, MIDDLE], [SUFFIX, PREFIX, MIDDLE]]
)

# Process this many bytes at a time to bound the size of index arrays, regardless of text or batch size.
TILE_BYTES = 1 << 18

_RESULT_SCHEMA = (
    "n BIGINT, form STRING, prefix_chars BIGINT, middle_chars BIGINT, output STRING"
)


@dataclass(frozen=True)
class FimConfig:
    """Sampling settings and sentinel tokens for the FIM transform."""

    seed: int = 1
    """Combined with the document ID to determine the split points and format. Use a new seed for each epoch."""
    percent: int = 90
    """Percentage of texts to transform (the FIM rate)."""
    spm_percent: int = 20
    """Percentage of transformed texts that use the suffix-prefix-middle (SPM) format."""
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    """Tokens inserted before the prefix, middle and suffix, respectively."""

    def __post_init__(self):
        has_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_nested or any(
            right.startswith(left[start:])
            for left, right in pairs
            for start in range(1, len(left))
        ):
            raise ValueError(
                "Sentinels that contain or overlap each other cannot be found again."
            )


def apply_fim(documents: DataFrame, settings: FimConfig = FimConfig()) -> DataFrame:
    """Split each text at two code point boundaries and reorder the parts, each preceded by its sentinel.

    Adds or replaces the following columns and preserves all others:

    - `n`: the text length in code points;
    - `form`: 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain' (unchanged);
    - `prefix_chars`, `middle_chars`: the lengths of these parts in code points, null if plain;
    - `output`: the text to train on.

    Null texts and IDs are treated as empty strings. Texts that are empty or contain a sentinel stay plain.
    Split points depend only on the seed, document ID and text length, so duplicate rows produce identical
    output. Texts are never truncated or chunked. Empty input produces an empty result.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def apply_fim_udf(texts: pa.Array, draws: pa.Array) -> pa.Array:
        return apply_fim_batch(
            texts, to_byte_buffer(draws)[0].view(">u4").reshape(-1, 4), settings
        )

    rows = pack_row(
        documents, result=apply_fim_udf(text_or_empty(), _random_draws(settings.seed))
    )
    return unpack_row(
        rows,
        **{name: col("result")[name] for name in rows.schema["result"].dataType.names},
    )


def invert_fim(rows: DataFrame, settings: FimConfig = FimConfig()) -> DataFrame:
    """Invert `apply_fim`: add or replace `restored`, the original text reconstructed from `output` and `form`.

    `restored` is null if either column is null, the format is unknown, or its sentinels are missing or out
    of order. Rows of any length are restored independently. Empty input produces an empty result.
    """

    @arrow_udf("string")
    def invert_fim_udf(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return invert_fim_batch(outputs, forms, settings)

    return rows.withColumn("restored", invert_fim_udf("output", "form"))


def apply_fim_batch(
    texts: pa.StringArray, draws: np.ndarray, settings: FimConfig
) -> pa.StructArray:
    """Compute the `apply_fim` columns for a batch of non-null texts, given four random numbers per text."""
    data, offsets = to_byte_buffer(texts)
    char_offsets = _byte_to_char_offsets(data, offsets)
    lengths = np.diff(char_offsets)
    has_sentinel = (_find_sentinels(texts, settings) >= 0).any(axis=1)
    is_plain = (lengths == 0) | has_sentinel | (draws[:, 2] % 100 >= settings.percent)
    forms = np.select(
        [is_plain, draws[:, 3] % 100 < settings.spm_percent], [PLAIN, SPM], PSM
    )

    char_splits = np.sort(draws[:, :2] % (lengths[:, None] + 1), axis=1)
    byte_splits = np.minimum(
        _char_to_byte_offsets(data, char_offsets[:-1, None] + char_splits),
        offsets[1:, None],
    )
    bounds = np.column_stack([offsets[:-1], byte_splits, offsets[1:]])
    targets, output_offsets = _output_layout(np.diff(bounds), forms, settings)

    output = np.empty(output_offsets[-1], np.uint8)
    for tile, target_indices in _iter_target_indices(
        bounds[:, :-1], targets, len(data)
    ):
        output[target_indices] = data[tile]
    for part, sentinel in enumerate(_sentinel_bytes(settings)):
        output[targets[~is_plain, part, None] + np.arange(-len(sentinel), 0)] = sentinel
    columns = {
        "n": pa.array(lengths),
        "form": pa.array(FORMS).take(forms),
        "prefix_chars": pa.array(char_splits[:, 0], mask=is_plain),
        "middle_chars": pa.array(char_splits[:, 1] - char_splits[:, 0], mask=is_plain),
        "output": from_byte_buffer(output, output_offsets, pa.string()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def invert_fim_batch(
    outputs: pa.StringArray, form_names: pa.StringArray, settings: FimConfig
) -> pa.StringArray:
    """Reconstruct the original texts of a batch. Inverse of `apply_fim_batch`."""
    data, offsets = to_byte_buffer(outputs)
    form_indices = pc.index_in(form_names, pa.array(FORMS))
    forms = form_indices.fill_null(PLAIN).to_numpy()
    order = PART_ORDER[forms]
    rows = np.arange(len(forms))[:, None]

    # Each part extends from its sentinel to the next. Plain text has no sentinels and is treated entirely as the suffix.
    sentinel_offsets = _find_sentinels(outputs, settings) * (forms != PLAIN)[:, None]
    widths = _sentinel_widths(forms, settings)
    sizes = np.empty_like(widths)
    sizes[rows, order] = (
        np.diff(sentinel_offsets[rows, order], append=np.diff(offsets)[:, None])
        - widths[rows, order]
    )
    has_inputs = pc.and_(form_indices.is_valid(), outputs.is_valid()).to_numpy(
        zero_copy_only=False
    )
    is_well_formed = (
        has_inputs & (sentinel_offsets.min(axis=1) == 0) & (sizes >= 0).all(axis=1)
    )

    bounds = np.append(0, np.cumsum(sizes * is_well_formed[:, None]))
    restored = np.empty(bounds[-1], np.uint8)
    for tile, source_indices in _iter_target_indices(
        bounds[:-1], offsets[:-1, None] + sentinel_offsets + widths, len(restored)
    ):
        restored[tile] = data[source_indices]
    return pc.if_else(
        is_well_formed, from_byte_buffer(restored, bounds[::3], pa.string()), None
    )


def _random_draws(seed: int) -> Column:
    """Hash the seed and `doc_id` into four 32-bit random numbers that are deterministic across task retries."""
    key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    return unhex(substring(sha2(key, 256), 1, 32))


def _output_layout(
    sizes: np.ndarray, forms: np.ndarray, settings: FimConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the part start offsets and row offsets of the output buffer, given the part sizes."""
    order = PART_ORDER[forms]
    rows = np.arange(len(forms))[:, None]
    ends = np.empty_like(sizes)
    ends[rows, order] = np.cumsum(
        (sizes + _sentinel_widths(forms, settings))[rows, order]
    ).reshape(sizes.shape)
    return ends - sizes, np.append(0, ends.max(axis=1))


def _iter_target_indices(
    starts: np.ndarray, targets: np.ndarray, size: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's slice and per-byte target indices for moving the parts at ascending `starts` to `targets`."""
    starts = starts.ravel()
    shift_deltas = np.diff(targets.ravel() - starts, prepend=0)
    shift = 0
    for tile in _tile_slices(size):
        in_tile = slice(*np.searchsorted(starts, [tile.start, tile.stop]))
        differences = np.zeros(tile.stop - tile.start, np.int64)
        differences[0] = shift
        # An empty part shares its start offset with the next part, so deltas at duplicate indices must accumulate.
        np.add.at(differences, starts[in_tile] - tile.start, shift_deltas[in_tile])
        shifts = np.cumsum(differences)
        shift = shifts[-1]
        yield tile, shifts + np.arange(tile.start, tile.stop)


def _byte_to_char_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the code points that start before each byte offset in a UTF-8 buffer."""
    return sum(
        (np.searchsorted(starts, offsets) for starts in _iter_char_starts(data)),
        np.zeros(len(offsets), np.int64),
    )


def _char_to_byte_offsets(data: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Convert code point indices to byte offsets in a UTF-8 buffer. One past the last index maps to the buffer length."""
    byte_offsets = np.full(numbers.shape, len(data))
    chars_seen = 0
    for starts in _iter_char_starts(data):
        in_tile = (numbers >= chars_seen) & (numbers < chars_seen + len(starts))
        byte_offsets[in_tile] = starts[numbers[in_tile] - chars_seen]
        chars_seen += len(starts)
    return byte_offsets


def _iter_char_starts(data: np.ndarray) -> Iterator[np.ndarray]:
    return (
        tile.start + np.flatnonzero(data[tile] & 0xC0 != 0x80)
        for tile in _tile_slices(len(data))
    )


def _tile_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + TILE_BYTES, size))
        for start in range(0, size, TILE_BYTES)
    )


def _sentinel_bytes(settings: FimConfig) -> list[np.ndarray]:
    return [
        np.frombuffer(sentinel.encode(), np.uint8) for sentinel in settings.sentinels
    ]


def _sentinel_widths(forms: np.ndarray, settings: FimConfig) -> np.ndarray:
    return np.outer(
        forms != PLAIN, [len(sentinel) for sentinel in _sentinel_bytes(settings)]
    )


def _find_sentinels(texts: pa.StringArray, settings: FimConfig) -> np.ndarray:
    """Return the byte offset of each sentinel's first occurrence in each text, or -1 if it is absent."""
    matches = (
        pc.find_substring(texts, sentinel).fill_null(-1)
        for sentinel in settings.sentinels
    )
    return np.column_stack([offsets.to_numpy() for offsets in matches])
