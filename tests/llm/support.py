"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.session import create_local_dataframe
from curbcast.sources.tables import table_path

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"

# Null, empty and blank texts, unusual whitespace, NUL, non-ASCII characters, and a very long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "A\x00b a\x00B",
    "É é İ\u00a0x \x1c\x85 😀 😀",
    "x" * 300_000,
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "line",
    "note",
    "note_key",
    "document",
    "row",
    "site",
    "copy",
    "original",
    "trusted",
    "a.b`c",
)


def prose(seed: int, words: int, syllables: str = "an be co di el fo gu ha") -> str:
    """Generate deterministic text with `words` random words built from `syllables`."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = ((*row, None, None)[:4] + (len(row[1] or ""),) for row in rows)
    return create_local_dataframe(spark, padded_rows, DOCUMENTS_DDL).coalesce(3)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(table: pa.Table) -> None:
    assert len(set(table.column_names)) == len(table.column_names)
    assert all(
        set(table[name].to_pylist()) == {"theirs"} for name in CONFLICTING_COLUMNS
    )


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the corpus tables and `folds`, which flags documents held out from the language model."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        doc_ids = connection.sql("SELECT doc_id FROM documents").to_arrow_table()[
            "doc_id"
        ]
        held_out = [
            zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids.to_pylist()
        ]
        connection.register(
            "folds", pa.table({"doc_id": doc_ids, "held_out": held_out})
        )
        return connection.sql(sql).to_arrow_table()
