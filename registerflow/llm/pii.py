"""Detect and redact PII, along with co-occurring terms that could re-identify it after masking.

The protected entities are email and IP addresses, card numbers and phone numbers. The disclosure risk of a
term t for an entity e is their pointwise mutual information over the documents of the corpus,

    PMI(e, t) = log(N * n(e, t) / (n(e) * n(t))),

which is bounded by the entity's information content IC(e) = log(N / n(e)). Following Sánchez
and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a term
discloses an entity if PMI(e, t) >= IC(e) / strictness. It is then replaced with a more general term, or
removed if that term is also disclosing. All steps use built-in Spark functions.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_union,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    first,
    format_string,
    greatest,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    mode,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from registerflow.llm.expressions import (
    content_hash,
    let,
    pack_row,
    unpack_row,
    text_or_empty,
)
from registerflow.operators.joins import join_details, semi_join
from registerflow.sources.scratch import materialize

# Regexes for protected entities. Possessive quantifiers, and anchoring to a run boundary or the previous
# match, keep matching linear and avoid stack overflows on texts of any length.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
PII_KINDS = [*ENTITY_PATTERNS, "term"]

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT, kind: STRING, replacement: STRING, covered: INT>>"
_ROUNDING_TOLERANCE = 1e-9


def word_class(word: Column) -> Column:
    """Map a word to `[number]`, `[name]` or `[word]` by its first character. This is the default generalisation."""
    first_char = substring(word, 1, 1)
    return (
        when(first_char.between("0", "9"), "[number]")
        .when(first_char != lower(first_char), "[name]")
        .otherwise("[word]")
    )


def sanitise(
    documents: DataFrame,
    strictness: float = 1.1,
    min_support: int = 2,
    generalise: Callable[[Column], Column] = word_class,
) -> DataFrame:
    """Add or replace the `pii_spans` and `sanitised_text` columns.

    Each span has a `start` and an exclusive `end` in code points, a `kind` from `PII_KINDS`, and a
    `replacement`. Spans are ordered by start, and spans of different kinds may overlap. An entity is
    replaced by its kind in brackets. Terms are only redacted in documents that contain the entity
    they disclose, so documents without PII are unchanged.

    At a `strictness` of 1 a term must never occur without the entity; higher values flag weaker associations.
    The two must co-occur in at least `min_support` distinct texts, since a single co-occurrence only shows that
    the term is rare. `generalise` maps a word in its original case to a broader term, or to null if there is none.
    Terms are case-insensitive, and each uses the most frequent generalisation of its flagged occurrences in the corpus.

    Null text is treated as empty. Only the text is read, so ids may be null or duplicated. Duplicate rows are all
    counted and get identical results. Texts are never truncated. Empty input gives an empty result.
    """
    rows = pack_row(documents, text=text_or_empty()).withColumn(
        "key", content_hash(col("text"))
    )
    pii_texts = rows.filter(_contains_entity(col("text"))).groupBy("key")
    pii_texts = materialize(
        pii_texts.agg(first("text").alias("text"), count("*").alias("copies"))
    )
    entities = materialize(
        _find_matches(pii_texts, ENTITY_PATTERNS).filter(
            _is_valid_entity(col("kind"), col("value"))
        )
    )

    terms = explode(_distinct_terms(col("text"), generalise)).alias("term")
    doc_frequencies = (
        rows.select(terms).groupBy("term").agg(count("*").alias("with_term"))
    )
    subjects = materialize(_group_entities_into_subjects(entities, min_support))
    text_terms = semi_join(pii_texts, subjects, ["key"]).select("key", "copies", terms)
    text_terms = join_details(text_terms, doc_frequencies, ["term"])
    disclosing_terms = materialize(
        _find_disclosing_terms(
            text_terms, subjects, documents.count(), strictness, min_support
        )
    )

    entity_spans = entities.select(
        "key",
        "start",
        "end",
        "kind",
        format_string("[%s]", "kind").alias("replacement"),
    )
    spans = materialize(
        _collect_spans(
            entity_spans.union(_term_spans(pii_texts, disclosing_terms, generalise))
        )
    )
    spans_or_empty = coalesce("spans", array().cast(_SPANS_TYPE))
    return unpack_row(
        join_details(rows, spans, ["key"], "left", screened=True),
        pii_spans=transform(spans_or_empty, lambda span: span.dropFields("covered")),
        sanitised_text=when(isnull("spans"), col("text")).otherwise(
            _replace_spans(col("text"), col("spans"))
        ),
    )


def _is_valid_entity(kind: Column, value: Column) -> Column:
    """Apply the checks that the entity patterns do not cover: IP octet ranges, digit counts and the Luhn checksum."""
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(kind == "ip", value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"))
        .when(kind == "card", length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(8, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    weighted = transform(
        split(reverse(digits), ""), lambda digit, i: digit.try_cast("int") * (i % 2 + 1)
    )
    checksum = aggregate(
        weighted,
        lit(0),
        lambda acc, value: acc + value - when(value > 9, 9).otherwise(0),
    )
    return checksum % 10 == 0


def _contains_entity(text: Column) -> Column:
    def has_valid_match(kind: str) -> Column:
        matches = regexp_extract_all(text, lit(ENTITY_PATTERNS[kind]), 0)
        return exists(matches, lambda value: _is_valid_entity(lit(kind), value))

    return text.rlike("[0-9@]") & reduce(or_, map(has_valid_match, ENTITY_PATTERNS))


def _find_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return each match's `kind`, `value`, `start` and `end`. Offsets are cumulative sums of match and gap lengths."""
    match_structs = [
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("value"),
            transform(split("text", pattern), lambda gap: length(gap)).alias("gap"),
        )
        for kind, pattern in patterns.items()
    ]
    cumulative_window = (
        Window.partitionBy("key", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.select("key", "copies", inline(array(*match_structs)))
        .select("key", "copies", "kind", posexplode(arrays_zip("value", "gap")))
        .select("key", "copies", "kind", "pos", "col.*")
        .filter("value IS NOT NULL")
        .withColumn(
            "end",
            F.sum(col("gap") + length("value")).over(cumulative_window).cast("int"),
        )
        .selectExpr(
            "key", "copies", "kind", "value", "end - length(value) AS start", "end"
        )
    )


def _distinct_terms(text: Column, generalise: Callable[[Column], Column]) -> Column:
    """Return a text's lowercased terms and their generalisations, deduplicated."""

    def add_generalisations(words: Column) -> Column:
        return array_union(
            transform(words, lambda w: lower(w)),
            array_compact(transform(words, generalise)),
        )

    return let(
        array_distinct(regexp_extract_all(text, lit(TERM_PATTERN), 0)),
        add_generalisations,
    )


def _group_entities_into_subjects(entities: DataFrame, min_support: int) -> DataFrame:
    """Return one row per text and `subject`, with the subject's document frequency in `with_subject`.

    Entities that occur in exactly the same texts have identical statistics and are grouped into one subject. This
    avoids a join explosion between a list of thousands of addresses and all the terms of its document.
    """
    text_entities = entities.select(
        "key", "copies", "kind", lower("value").alias("value")
    ).distinct()
    texts_digest = struct(
        *(bit_xor(xxhash64(lit(half), "key")).alias(half) for half in ("low", "high"))
    )
    entity_stats = text_entities.groupBy("kind", "value").agg(
        texts_digest.alias("subject"),
        F.sum("copies").alias("with_subject"),
        count("*").alias("texts"),
    )
    supported = entity_stats.filter(col("texts") >= min_support)
    return (
        join_details(text_entities, supported, ["kind", "value"])
        .select("key", "subject", "with_subject")
        .distinct()
    )


def _find_disclosing_terms(
    text_terms: DataFrame,
    subjects: DataFrame,
    doc_count: int,
    strictness: float,
    min_support: int,
) -> DataFrame:
    """Return the (`key`, `term`) pairs where the term discloses a subject of that text."""

    def discloses(cooccurrence_count: Column) -> Column:
        information_content = log(doc_count / col("with_subject"))
        pmi = log(cooccurrence_count / col("with_term")) + information_content
        return (information_content > 0) & (
            pmi >= information_content / strictness - _ROUNDING_TOLERANCE
        )

    # The subject's document frequency is an upper bound on the co-occurrence count, so prune common terms early.
    cooccurrences = materialize(
        join_details(text_terms, subjects, ["key"]).filter(
            discloses(col("with_subject"))
        )
    )
    disclosing_pairs = (
        cooccurrences.groupBy("subject", "term", "with_subject", "with_term")
        .agg(F.sum("copies").alias("together"), count("*").alias("texts"))
        .filter((col("texts") >= min_support) & discloses(col("together")))
    )
    return (
        semi_join(cooccurrences, disclosing_pairs, ["subject", "term"], unique=True)
        .select("key", "term")
        .distinct()
    )


def _term_spans(
    pii_texts: DataFrame,
    disclosing_terms: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return a span for each occurrence of a disclosing term, with its generalisation as the replacement if safe."""
    words = _find_matches(
        semi_join(pii_texts, disclosing_terms, ["key"]), {"term": TERM_PATTERN}
    )
    terms = words.withColumn("term", lower("value"))
    flagged = materialize(
        semi_join(terms, disclosing_terms, ["key", "term"], unique=True)
    )
    generalisations = flagged.groupBy("term").agg(
        mode(generalise(col("value")), deterministic=True).alias("broader")
    )
    unsafe = disclosing_terms.select(
        "key", col("term").alias("broader"), lit(True).alias("unsafe")
    )
    candidates = join_details(
        join_details(flagged, generalisations, ["term"]),
        unsafe,
        ["key", "broader"],
        "left",
    )
    replacement = coalesce(when(isnull("unsafe"), col("broader")), lit(""))
    return candidates.select(
        "key", "start", "end", "kind", replacement.alias("replacement")
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each text's `spans`, dropping terms inside an entity. `covered` is the maximum end of preceding spans."""
    sort_cols = ["start", desc("end"), "kind"]
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "end", "kind", "replacement", "covered").alias("span")
    return (
        spans.withColumn("covered", zeroifnull(F.max("end").over(preceding_window)))
        .filter("kind != 'term' OR end > covered")
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", -col("end"), span)))["span"].alias(
                "spans"
            )
        )
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Apply the span replacements. Slices a character array, since `substring` must scan to find its start offset."""

    def apply_replacements(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
            )

        outer_spans = F.filter(spans, lambda span: span.end > span.covered)
        parts = transform(
            outer_spans,
            lambda span: concat(slice_text(span.covered, span.start), span.replacement),
        )
        return concat(
            array_join(parts, ""), slice_text(array_max(spans.end), size(characters))
        )

    return let(split(text, ""), apply_replacements)
