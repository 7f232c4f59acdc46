"""Test that BPE encoding matches tiktoken on unsegmented text and round-trips losslessly."""

import hashlib
import struct
from dataclasses import replace

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm.bpe import SPLIT_PATTERN, decode_documents, encode_documents
from curbcast.llm.queries import read_corpus_table, standard_tokenizer, token_digests
from curbcast.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows


@pytest.fixture(scope="module")
def tokenizer():
    return standard_tokenizer()


@pytest.fixture(scope="module")
def in_segments(tokenizer):
    return replace(tokenizer, segment_chars=3)


@pytest.fixture(scope="module")
def at_once(tokenizer):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: b"".join(
        struct.pack("<I", token) for token in encoding.encode_ordinary(text or "")
    )


@given(
    parts=st.lists(
        st.sampled_from(
            [
                *" \t\n\r\x0b\x1c\x85\u00a0\u3000.,'_-@。é漢²😀7",
                "  ",
                "'s",
                "'ll",
                "the",
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_segmentation_preserves_token_ids(in_segments, at_once, parts):
    assert in_segments.encode("".join(parts)) == at_once("".join(parts))


@pytest.mark.parametrize("character", " \na7")
def test_round_trips_over_a_million_repeated_characters(tokenizer, character):
    text = f"start{character * 1_100_000}end"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_round_trips_edge_case_documents(spark, tokenizer, at_once):
    texts = [*EDGE_CASE_TEXTS * 2, "<|endoftext|>", prose(1, 50_000)]
    docs_df = add_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    result = decode_documents(encode_documents(docs_df, tokenizer), tokenizer).toArrow()
    expected = [
        (text, at_once(text), len(at_once(text)) // 4, (text or "").encode())
        for text in texts
    ]
    assert_same_rows(
        collect_rows(result.select(["text", "token_ids", "n_tokens", "decoded"])),
        expected,
    )
    assert_conflicting_columns_preserved(result)
    assert encode_documents(docs_df.limit(0), tokenizer).isEmpty()


def test_decode_returns_raw_bytes_or_null(spark, tokenizer):
    cases = [
        (struct.pack("<I", tokenizer.ranks[b"\xf0"]), b"\xf0"),
        (None, b""),
        (b"\x01", None),
        (b"\xff" * 4, None),
    ]
    encoded_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "token_ids binary"
    )
    assert_same_rows(decode_documents(encoded_df, tokenizer), cases)


def test_token_digests_match_tiktoken_in_single_pass(spark, data_dir, at_once):
    def compute_digests(text):
        token_bytes = at_once(text)
        return (
            len(token_bytes) // 4,
            hashlib.sha256(token_bytes).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )

    result_df = token_digests(spark, data_dir)
    assert get_query_plan(result_df).count("over_batches(") == 1
    doc_rows = collect_rows(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        result_df, [(doc_id, *compute_digests(text)) for doc_id, text in doc_rows]
    )
