"""Tests for redacting PII and the terms that disclose it. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql.functions import concat, lit, lower

from registerflow.llm import pii, queries
from registerflow.session import temporary_settings
from registerflow.sources.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
)
from tests.support import shuffled_rows, written_plans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_expected_entities(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def get_pii_spans(row, kinds) -> list[tuple[str, int, int]]:
    return [
        (span.kind, span.start, span.end)
        for kind in kinds
        for span in row.pii_spans
        if span.kind == kind
    ]


def test_entities_match_reference_without_python_udfs(spark, written_plans):
    fragments = [
        *"@.-+ (😀a0",
        "b@c.de",
        "1.2",
        "255.256",
        "007.",
        "+49 30",
        "4111 1111 1111 1111",
        "123456",
    ]
    rng = random.Random(0)
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(1500)
    ]
    sanitised_df = pii.sanitise(create_documents_df(spark, rows))
    sanitised_rows = sanitised_df.collect()
    expected = [
        (doc_id, text, find_expected_entities(text or "")) for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, row.text, get_pii_spans(row, REFERENCE_PATTERNS))
        for row in sanitised_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert {kind for *_, spans in expected for kind, *_ in spans} == set(
        REFERENCE_PATTERNS
    )
    assert all(
        row.sanitised_text == (row.text or "") and row.spans == "extra"
        for row in sanitised_rows
        if not row.pii_spans
    )
    plans = [
        *written_plans,
        sanitised_df._jdf.queryExecution().executedPlan().toString(),
    ]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_disclosing_terms_are_generalised_or_removed(spark):
    rows = [
        (1, "Zygmunt the baker of Marlow: zk@example.org"),
        (2, "Write to zk@example.org, the Marlow office of ZYGMUNT."),
        (3, "Only once: Quentin, +44 20 7946 0000"),
        (4, "Only once: Quentin, +44 20 7946 0000"),
        (5, "Nested 10.0.0.1@example.org and x10.0.0.2"),
        *(
            (doc_id, f"the market of town {doc_id} to write office")
            for doc_id in range(10, 40)
        ),
    ]
    sanitised_df = pii.sanitise(
        create_documents_df(spark, rows),
        generalise=lambda word: concat(lower(word)[1:2], lit("*")),
    )
    actual = {row.doc_id: row.sanitised_text for row in sanitised_df.collect()}
    assert actual == dict(rows) | {
        1: " the baker of ma*: [email]",
        2: "Write to [email], the ma* office of .",
        3: "Only once: Quentin, [phone]",
        4: "Only once: Quentin, [phone]",
        5: "Nested [email] and x[ip]",
    }


def test_masks_terms_correlated_with_an_email_and_keeps_other_rare_words(spark):
    rows = [
        (1, "Our photosynthesis handbook from 1987 is ready, write to ann@example.org"),
        (2, "Ask Zygmunt in room 4711 about xylophones: zk@example.org"),
        (3, "zk@example.org is Zygmunt, who repairs harpsichords in 4711"),
        (4, "for marzipan write to zygmunt, zk@example.org"),
        *(
            (doc_id, f"Ask in room {doc_id}, who is to write")
            for doc_id in range(10, 60)
        ),
    ]
    actual = {
        row.doc_id: row.sanitised_text
        for row in pii.sanitise(create_documents_df(spark, rows)).collect()
    }
    assert actual == dict(rows) | {
        1: "Our photosynthesis handbook from 1987 is ready, write to [email]",
        2: "Ask [name] in room [number] about xylophones: [email]",
        3: "[email] is [name], who repairs harpsichords in [number]",
        4: "for marzipan write to [name], [email]",
    }


@pytest.mark.parametrize("support", [1, 2])
def test_flagged_terms_match_brute_force_pmi(spark, support):
    rng, texts = random.Random(1), []
    for _ in range(300):
        person_ids = [0] * (rng.random() < 0.33) + rng.sample(
            range(1, 40), rng.choice([0, 0, 1, 2])
        )
        words = [f"w{rng.randrange(150)}" for _ in range(4)] + [
            f"n{person_id // 2}" for person_id in person_ids
        ]
        texts.append(
            " ".join(words + [f"p{person_id}@example.org" for person_id in person_ids])
        )
    texts += texts[:30]
    word_sets = [frozenset(text.split()) for text in texts]

    def discloses_entity(term: str, entity: str) -> bool:
        cooccurrences = [
            text for text, words in zip(texts, word_sets) if {term, entity} <= words
        ]
        information_content = math.log(
            len(texts) / sum(entity in words for words in word_sets)
        )
        pmi = (
            math.log(len(cooccurrences) / sum(term in words for words in word_sets))
            + information_content
        )
        return len(set(cooccurrences)) >= support and pmi >= information_content / 1.5

    def find_disclosing_terms(words: frozenset[str]) -> set[str]:
        entities = {word for word in words if "@" in word}
        return {
            term
            for term in words - entities
            if any(discloses_entity(term, entity) for entity in entities)
        }

    documents_df = create_documents_df(spark, list(enumerate(texts)))
    rows = pii.sanitise(
        documents_df, 1.5, support, generalise=lambda term: lit(None).cast("string")
    ).collect()
    actual = {
        row.doc_id: {
            row.text[start:end] for _, start, end in get_pii_spans(row, ["term"])
        }
        for row in rows
    }
    assert (
        actual == dict(enumerate(map(find_disclosing_terms, word_sets)))
        and sum(map(len, actual.values())) > 50
    )


def test_handles_long_character_runs_and_email_lists(spark):
    addresses = " ".join(f"user{i}@example.org" for i in range(5000))
    rows = [
        (1, "1" * 200_000 + " " + "a" * 200_000),
        (2, "x@y" + ".z" * 100_000),
        (3, addresses),
        (4, addresses + "!"),
    ]
    actual = {
        row.doc_id: row.sanitised_text
        for row in pii.sanitise(create_documents_df(spark, rows)).collect()
    }
    masked = " ".join(["[email]"] * 5000)
    assert actual == {1: rows[0][1], 2: "[email]", 3: masked, 4: masked + "!"}


def test_handles_input_without_pii(spark):
    assert pii.sanitise(create_documents_df(spark, [])).collect() == []
    assert (
        pii.sanitise(create_documents_df(spark, [(1, generate_text(1, 9))]))
        .first()
        .pii_spans
        == []
    )


def test_sample_documents_match_reference(spark, sample_dir, sample_texts):
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        spans = find_expected_entities(sample_texts[row.doc_id])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(
            formatted_spans.encode()
        ).hexdigest() and row.spans.startswith(formatted_spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]


def test_documents_without_pii_are_not_shuffled(spark):
    clean_rows = [(seed, generate_text(seed, 10)) for seed in range(500)]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sanitised_df = pii.sanitise(
            create_documents_df(spark, [*clean_rows, (500, "write to ana@example.org")])
        )
        with written_plans() as plans:
            texts_df = materialize(sanitised_df.select("doc_id", "sanitised_text"))
    assert to_sorted_tuples(texts_df.collect()) == to_sorted_tuples(
        [*clean_rows, (500, "write to [email]")]
    )
    assert shuffled_rows(*plans) < 20
