"""Order MinHash: text fingerprints whose similarity decreases as edit distance increases.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is tagged
with its occurrence number to distinguish repeats. Each signature slot selects the smallest tagged k-mers
under its own permutation, sorts them by position in the text, and hashes the resulting tuple.
Two texts match in a slot only if they contain those k-mers in the same order.

The permutations are rotations of a single hash ring, so one sort covers all slots and short texts leave
no slot empty. Only built-in, row-level expressions are used, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from registerflow.llm.expressions import let, text_or_empty

# Matches a word of up to 24 characters, or a chunk of a longer one. Chunks end at 'a', 'e', a non-ASCII character,
# or after eight characters, so each ideograph is its own token and boundaries resynchronize soon after an edit.
WORD_PATTERN = r"(?<!\S)\S{1,24}+(?!\S)|[!-~&&[^aeAE]]{1,7}+\S?|\S"
CHARACTER_PATTERN = r"(?s)."

# A sort key packs a hash into the high 32 bits and a position into the low 32 bits.
_MAX_POSITIONS = 1 << 32


def fingerprint(
    text: Column,
    k: int = 2,
    tuple_size: int = 2,
    slots: int = 64,
    unit: str = WORD_PATTERN,
) -> Column:
    """Compute a signature of `slots` integers over the full text, using k-mers of `k` tokens matching regex `unit`.

    A text with fewer than `k` tokens forms a single k-mer, so all texts with no tokens, including nulls,
    share a fingerprint. K-mers are repeated within a tuple if there are fewer than `tuple_size`.
    Hash ties are broken by position in the text.
    """

    def hash_kmers(tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - k, lit(0)))
        return transform(
            starts,
            lambda start: F.hash(*(get(tokens, start + offset) for offset in range(k))),
        )

    def build_signature(kmers: Column) -> Column:
        return let(
            _build_hash_ring(kmers),
            lambda ring: _tuple_hashes(kmers, ring, tuple_size, slots),
        )

    return let(
        let(regexp_extract_all(coalesce(text, lit("")), lit(unit), 0), hash_kmers),
        build_signature,
    )


def with_fingerprints(documents: DataFrame, **options) -> DataFrame:
    """Add or replace the `fingerprint` column, preserving all other columns.

    Only `text` is read, so ids may be null or duplicated, and equal texts get equal fingerprints. Null text is treated
    as empty. Texts are never truncated and need not contain spaces. Empty input produces an empty result.
    """
    return documents.withColumn("fingerprint", fingerprint(text_or_empty(), **options))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of slots, from 0 to 1, in which two fingerprints match."""
    matches = F.filter(
        zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return size(matches) / size(left)


def fingerprint_to_hex(signature: Column) -> Column:
    """Encode a fingerprint as a string with eight lowercase hex digits per slot."""
    hex_slots = transform(
        signature, lambda slot: lpad(F.hex(slot.bitwiseAND(_MAX_POSITIONS - 1)), 8, "0")
    )
    return lower(array_join(hex_slots, ""))


def _build_hash_ring(kmers: Column) -> Column:
    """Return all k-mer positions packed into sort keys, ordered by the hash of (k-mer, occurrence number)."""

    def rehash_with_occurrence(sorted_keys: Column) -> Column:
        def to_ring_key(key: Column, index: Column) -> Column:
            kmer = key.bitwiseAND(-_MAX_POSITIONS)
            is_repeat = get(sorted_keys, index - 1) >= kmer
            occurrence = when(
                is_repeat, index - _bisect_left(sorted_keys, kmer)
            ).otherwise(0)
            return _sort_key(F.hash(kmer, occurrence), _position_from_key(key))

        return sort_array(transform(sorted_keys, to_ring_key))

    return let(sort_array(transform(kmers, _sort_key)), rehash_with_occurrence)


def _tuple_hashes(kmers: Column, ring: Column, tuple_size: int, slots: int) -> Column:
    """For each slot, take the next `tuple_size` k-mers from its point on the ring and hash them in text order."""

    def hash_tuple(start_index: Column) -> Column:
        positions = array(
            *(
                _position_from_key(ring[(start_index + offset) % size(ring)])
                for offset in range(tuple_size)
            )
        )
        return F.hash(
            transform(sort_array(positions), lambda position: kmers[position])
        )

    ring_points = transform(
        sequence(lit(0), lit(slots - 1)),
        lambda slot: floor((slot / slots - 0.5) * 2**32),
    )
    start_indices = transform(
        ring_points, lambda point: _bisect_left(ring, point * _MAX_POSITIONS)
    )
    return transform(start_indices, hash_tuple)


def _sort_key(hashed: Column, position: Column) -> Column:
    return shiftleft(hashed.cast("long"), 32).bitwiseOR(position)


def _position_from_key(key: Column) -> Column:
    return key.bitwiseAND(_MAX_POSITIONS - 1)


def _bisect_left(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than `value` in a non-empty sorted array, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_values, next_count - 1) < value, next_count).otherwise(
            count
        )

    return aggregate(
        sequence(log2(size(sorted_values) + 0.5).cast("int"), lit(0)), lit(0), advance
    )
