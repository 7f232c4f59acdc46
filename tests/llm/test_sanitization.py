"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm import sanitization
from curbcast.llm.identifiers import find_identifiers
from curbcast.llm.queries import personal_data_spans, read_corpus_table
from curbcast.llm.sanitization import DisclosurePolicy, disclosing_terms, sanitize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_matches(text):
    def is_valid(kind, candidate):
        digits = re.sub("[^0-9]", "", candidate)
        luhn = sum(
            int("0246813579"[int(d)] if i % 2 else d)
            for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        return {
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- (é0a",
                "a@b.c",
                "1.",
                "255.",
                "256",
                "0007.",
                "4111",
                "4111111111111111",
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=1_000)
def test_optimized_patterns_match_reference(parts):
    assert list(find_identifiers("".join(parts))) == reference_pii_matches(
        "".join(parts)
    )


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 500_000} {'9' * 500_000}.1.2.3 {'9' * 500_000} x@y.z"
    assert list(find_identifiers(text)) == [("email", len(text) - 5, len(text))]


def test_redacts_disclosing_terms_in_all_documents(spark):
    policy = DisclosurePolicy(phrases=("blue pox",))
    texts = [prose(seed, 30) for seed in range(300)]
    texts += [
        f"{prose(seed, 12)} Zorvath at 4471 zv@mail.example {prose(seed + 1, 12)}"
        for seed in range(6)
    ]
    texts += [f"{prose(seed, 12)} has Blue Pox, takes quellix" for seed in range(3)]
    texts += ["unique words near solo@mail.example"] * 5
    samples = ["😀é ZORVATH, 4471!", "quellix", "é +4 222 222 222 222 ip 10.0.0.1"]
    texts += [*samples, *EDGE_CASE_TEXTS]
    docs = add_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "spans"
    )

    terms = disclosing_terms(docs, policy)
    expected = [
        1
        + math.log(joint_count / (joint_count + 1)) / math.log(len(texts) / joint_count)
        for joint_count in (3, 6, 6)
    ]
    assert sorted(row.disclosure for row in terms.collect()) == pytest.approx(
        [*expected, 1.0, 1.0, 1.0]
    )

    table = sanitize(docs, terms, policy).toArrow()
    rows_by_text = {row["text"]: row for row in table.to_pylist()}
    assert [rows_by_text[text]["sanitized"] for text in samples] == [
        "😀é [name], [number]!",
        "[word]",
        "é [phone] ip [ip]",
    ]
    assert [
        (span["start"], span["end"]) for span in rows_by_text[samples[0]]["spans"]
    ] == [(3, 10), (12, 16)]
    assert [span["kind"] for span in rows_by_text[samples[2]]["spans"]] == [
        "ip",
        "card",
        "phone",
    ]
    assert (
        rows_by_text[texts[300]]["sanitized"]
        == f"{prose(0, 12)} [name]  [number] [email] {prose(1, 12)}"
    )
    assert (
        rows_by_text[texts[306]]["sanitized"] == f"{prose(0, 12)}  [protected],  [word]"
    )
    assert rows_by_text[texts[309]]["sanitized"] == "unique words near [email]"
    assert all(
        rows_by_text[text]["sanitized"] == (text or "")
        for text in (*texts[:300], *EDGE_CASE_TEXTS)
    )
    assert len(table) == len(texts)
    assert_conflicting_columns_preserved(table)


def test_redacts_names_far_from_identifier_or_in_repeated_signature(spark):
    body = prose(0, 200)
    signature = f"{prose(0, 12)} Brimwold bw@mail.example"
    texts = [f"{body} note{i}" for i in range(50)]
    letters = [f"Zorvath {body} letter{i} zv@mail.example" for i in range(3)]
    memos = [f"memo{i} {signature}" for i in range(3)]
    docs = make_documents(spark, enumerate([*texts, *letters, *memos]))
    sanitized = dict(
        collect_rows(sanitize(docs, disclosing_terms(docs)).select("text", "sanitized"))
    )
    assert [sanitized[text] for text in letters] == [
        f" {body} letter{i} [email]" for i in range(3)
    ]
    assert [sanitized[text] for text in memos] == [
        f"memo{i} {prose(0, 12)}  [email]" for i in range(3)
    ]
    assert all(sanitized[text] == text for text in texts)


@pytest.mark.parametrize("common_terms", [1, 1 << 20])
def test_disclosure_scores_match_brute_force(spark, monkeypatch, common_terms):
    monkeypatch.setattr(sanitization, "_COMMON_TERMS", common_terms)
    texts = [
        f"{prose(n, 40)} a{n % 40}@x.example b{n % 40}@x.example c{n % 7}@x.example"
        for n in range(150)
    ]
    texts += [*texts[:30], *(prose(n, 40) for n in range(150, 300))]
    inverted_index = defaultdict(set)
    for row, text in enumerate(texts):
        for word in text.split():
            inverted_index[word].add(row)
    entity_postings = [
        inverted_index.pop(word) for word in list(inverted_index) if "@" in word
    ]

    def compute_disclosure(term_rows, entity_rows):
        if len({texts[row] for row in term_rows & entity_rows}) < 3:
            return 0
        return 1 + math.log(len(term_rows & entity_rows) / len(term_rows)) / math.log(
            len(texts) / len(entity_rows)
        )

    max_scores = sorted(
        max(
            compute_disclosure(term_rows, entity_rows)
            for entity_rows in entity_postings
        )
        for term_rows in inverted_index.values()
    )
    actual = disclosing_terms(
        make_documents(spark, [(None, text) for text in texts]),
        DisclosurePolicy(generalize_from=0.45),
    )
    expected = [score for score in max_scores if score >= 0.45]
    assert expected and sorted(
        row.disclosure for row in actual.collect()
    ) == pytest.approx(expected)


@pytest.mark.parametrize("copies", [0, 4])
def test_no_disclosing_terms_for_empty_corpus_or_entity_in_every_document(
    spark, copies
):
    docs = make_documents(
        spark, [(i, f"write{i} to a@b.example") for i in range(copies)]
    )
    actual = sanitize(docs, disclosing_terms(docs)).select("sanitized")
    assert_same_rows(actual, [(f"write{i} to [email]",) for i in range(copies)])


def test_report_lists_all_direct_identifiers_first(spark, data_dir):
    texts = dict(
        collect_rows(
            read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    report = collect_rows(personal_data_spans(spark, data_dir))
    assert len(report) == len(texts)
    for doc_id, *counts, digest, spans in report:
        expected = reference_pii_matches(texts[doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and spans.startswith(serialized)
