"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)` and consumes the full output of the previous stage. All stages except the last
preserve their input columns. `sf_dir` is the corpus table directory, from which the first stage reads its labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.bpe import encode_documents
from curbcast.llm.expressions import ASCII_WHITESPACE
from curbcast.llm.frames import stored
from curbcast.llm.jaccard_join import SimilaritySettings, drop_near_duplicates
from curbcast.llm.line_dedup import remove_boilerplate
from curbcast.llm.mixing import (
    fit_rates,
    replicate_rows,
    with_copy_counts,
    with_posteriors,
)
from curbcast.llm.quality_classifier import filter_quality_documents
from curbcast.llm.queries import (
    LANGUAGE_WEIGHTS,
    language_classifier,
    read_corpus_table,
    standard_classifier,
    standard_tokenizer,
)

# Shared by boilerplate removal and deduplication so that both stages agree on what counts as a near-duplicate.
DEDUP_SIMILARITY = SimilaritySettings()


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return filter_quality_documents(docs, standard_classifier(docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many sources, and drop documents that contain only boilerplate.

    Lines that are frequent only because an article is mirrored are preserved, so the next stage can keep one copy.
    Documents with no removed lines are unchanged.
    """
    cleaned = remove_boilerplate(
        _with_original_row(docs, "source"), copies=DEDUP_SIMILARITY
    )
    is_unchanged = F.col("n_removed_lines") == 0
    original = F.col("original")
    n_chars = F.when(is_unchanged, original["n_chars"]).otherwise(F.length("text"))
    retained_docs = cleaned.filter(
        is_unchanged | (F.btrim("text", F.lit(ASCII_WHITESPACE)) != "")
    )
    updated = original.withField("text", F.col("text")).withField("n_chars", n_chars)
    return retained_docs.select(updated.alias("original")).select("original.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Keeps the first document of each group and all documents with no words.
    """
    return drop_near_duplicates(docs, DEDUP_SIMILARITY)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to each language's target token share. A null `lang` is predicted."""
    posteriors = with_posteriors(
        _with_original_row(docs), language_classifier(docs)
    ).drop("text")
    return replicate_rows(
        with_copy_counts(fit_rates(posteriors, LANGUAGE_WEIGHTS).rows)
    ).select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null text produces no tokens."""
    return encode_documents(docs, standard_tokenizer()).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_per_group),
    ("source_mixing", mix_languages),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _with_original_row(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs plus the full row as a struct, so added columns cannot overwrite the originals."""
    return docs.select(
        "doc_id", "text", *extra_columns, F.struct("*").alias("original")
    )
