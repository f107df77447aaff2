"""Compute and merge Burrows-Wheeler transforms (BWTs) of small string collections.

The merge uses the interleave refinement of Holt and McMillan, "Merging of multi-string BWTs with
applications" (2014). As in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
algorithm" (2017), the pass that first separates two adjacent suffixes gives the length of their
longest common prefix (LCP), and blocks that cannot change are skipped.
"""

from collections.abc import Sequence

import numpy as np

from registerflow.llm.arrays import run_start_mask

# Alphabet: 0 is padding, TERMINATOR ends each string, and byte b is encoded as BYTE_SYMBOL_OFFSET + b.
TERMINATOR = 1
BYTE_SYMBOL_OFFSET = 2
SYMBOL_BITS = 9
MAX_SHARD_SYMBOLS = (1 << 21) - 1


def to_terminated_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode concatenated byte strings as symbols, appending TERMINATOR to each string."""
    return np.insert(
        data.astype(np.uint16) + BYTE_SYMBOL_OFFSET, offsets[1:], TERMINATOR
    )


def compute_bwt(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT (the symbol preceding each suffix, in sorted suffix order) and its suffix array."""
    suffix_array = _build_suffix_array(text)
    return text[suffix_array - 1], suffix_array


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs by the first `depth` bytes of their suffixes, without the source texts.

    Returns `(positions, lcp)`. For each row of the concatenated BWTs, `positions` gives the start of its
    block in the merged order; a block contains the suffixes that share their first `depth` bytes.
    `lcp[p]` is the LCP length of the suffixes at positions p - 1 and p, capped at `depth`, and 0 at both ends.

    After pass h, a block contains the suffixes that share their first h symbols. If block W splits, the
    blocks cW split the same way in the next pass, and are located through the LF mapping. A block is
    identified by its end offset, so only rows that split off toward its front need to be updated.
    """
    symbols = np.concatenate(bwts)
    lf = _lf_mapping(bwts)
    size = len(symbols)
    block_end = np.full(size, size, np.int32)
    block_start = np.zeros(size + 1, np.int32)
    lcp = np.full(size + 1, depth, np.int32)
    lcp[[0, size]] = 0

    symbol_order = np.argsort(symbols, kind="stable")
    rows = lf[symbol_order]
    context = symbols[symbol_order].astype(np.int32)
    string_count = np.count_nonzero(symbols == TERMINATOR)
    context[:string_count] = -np.arange(
        string_count
    )  # Make terminators unique so no prefix crosses a string boundary.

    for prefix_length in range(depth):
        if not len(rows):
            break
        parents = block_end.take(rows)
        is_parent_start = run_start_mask(parents)
        run_starts = np.flatnonzero(is_parent_start | run_start_mask(context))
        sizes = np.diff(run_starts, append=len(rows))
        parents = parents[run_starts]
        starts = (
            block_start.take(parents)
            + run_starts
            - np.maximum.accumulate(run_starts * is_parent_start[run_starts])
        )
        ends = starts + sizes

        splits = ends < parents
        rows = rows[np.repeat(splits, sizes)]
        splits = np.flatnonzero(splits)
        starts = starts[splits]
        ends = ends[splits].astype(np.int32)
        sizes = sizes[splits]
        parents = parents[splits]
        lcp[ends] = prefix_length
        block_start[ends] = starts
        np.maximum.at(block_start, parents, ends)
        block_end[rows] = context = np.repeat(ends, sizes)

        preceding = symbols.take(rows)
        symbol_order = np.argsort(preceding, kind="stable")[
            np.count_nonzero(preceding == TERMINATOR) :
        ]
        rows = lf.take(rows)[symbol_order]
        context = context[symbol_order]
    return block_start[block_end], lcp


def _lf_mapping(bwts: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the last-to-first (LF) mapping: each row to the same shard's row whose suffix starts one symbol earlier."""
    lf = np.empty(sum(map(len, bwts)), np.int32)
    offset = 0
    for symbols in bwts:
        lf[offset + np.argsort(symbols, kind="stable")] = np.arange(
            offset, offset + len(symbols)
        )
        offset += len(symbols)
    return lf


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Two ranks and a position are packed into one 64-bit sort key.
    """
    size = len(text)
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols.")
    bits = size.bit_length()
    prefix_length = (63 - bits) // SYMBOL_BITS
    padded = np.concatenate([text, np.zeros(prefix_length, text.dtype)])
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << SYMBOL_BITS | padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys = np.sort(keys << bits | suffixes)
        suffix_array[slots] = suffixes = keys & ((1 << bits) - 1)
        is_run_start = run_start_mask(keys >> bits)
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start) + 1
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] << bits | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array
