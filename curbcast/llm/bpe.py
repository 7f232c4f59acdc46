"""Byte-level BPE encoding and decoding using tiktoken and a local rank file.

Token ids are packed as little-endian uint32 into one binary value per document, the layout that trainers memory-map.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.expressions import text_or_empty
from curbcast.llm.frames import with_struct_fields
from curbcast.llm.kernels import map_chunks
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# The published pre-tokenization pattern of the 50k byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe split points that no match or lookahead crosses: the start of whitespace, or punctuation after a word or number.
_SEGMENT_BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!-/:-@、。，]")


@dataclass(frozen=True)
class Tokenizer:
    """Byte-level BPE tokenizer that passes text to tiktoken in segments of about `segment_chars` characters."""

    ranks: dict[bytes, int] = field(repr=False)
    segment_chars: int = 1 << 15

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids, with no special tokens. Segmentation does not affect the result."""
        return b"".join(
            ids.astype("<u4").tobytes() for ids in self._encode_segments(text)
        )

    def decode(self, token_ids: bytes) -> bytes | None:
        """Decode packed ids to bytes, which may not be valid UTF-8. Return None if an id is truncated or unknown."""
        try:
            return self._by_pattern.decode_bytes(
                np.frombuffer(token_ids, "<u4").tolist()
            )
        except (KeyError, ValueError):
            return None

    def _encode_segments(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            boundary = _SEGMENT_BOUNDARY_PATTERN.search(
                text, start + self.segment_chars
            )
            segment = text[start : boundary.start() if boundary else len(text)]
            start += len(segment)
            if len(segment) <= 2 * self.segment_chars:
                yield self._by_pattern.encode_to_numpy(segment, disallowed_special=())
            else:
                # A very long run of characters can overflow the stack in tiktoken's regex engine.
                for match in regex.finditer(SPLIT_PATTERN, segment):
                    yield self._unsplit.encode_to_numpy(match[0], disallowed_special=())

    @cached_property
    def _by_pattern(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "split",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )


def load_tokenizer(rank_file: str | Path) -> Tokenizer:
    """Load a local file of base64 tokens and ranks. Ranks are serialized with tasks, so executors need no file."""
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each document's full text. Null or empty text produces no tokens."""

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(map(tokenizer.encode, texts.to_pylist()), pa.binary())

    return with_struct_fields(
        docs, _with_token_count(map_chunks(encode, "binary", text_or_empty()))
    )


def decode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column: empty for null ids, and null if decoding fails."""

    def decode(token_ids: pa.Array) -> pa.Array:
        return pa.array(map(tokenizer.decode, token_ids.to_pylist()), pa.binary())

    return docs.withColumn(
        "decoded", map_chunks(decode, "binary", F.coalesce("token_ids", F.lit(b"")))
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine `encode_documents` and `decode_documents`, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = [tokenizer.encode(text) for text in texts.to_pylist()]
        columns = [
            pa.array(encoded, pa.binary()),
            pa.array(map(tokenizer.decode, encoded), pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    result = map_chunks(round_trip, "token_ids binary, decoded binary", text_or_empty())
    return with_struct_fields(
        docs,
        _with_token_count(result["token_ids"]).withField("decoded", result["decoded"]),
    )


def _with_token_count(token_ids: Column) -> Column:
    return F.struct(
        token_ids.alias("token_ids"),
        (F.length(token_ids) / 4).cast("long").alias("n_tokens"),
    )
