"""Corpus queries that run each operator with its standard settings, as functions of `(spark, sf_dir)`.

`sf_dir` contains the tables `documents`, `labels`, `embeddings` and `pages`, each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.bpe import Tokenizer, encode_and_decode, load_tokenizer
from curbcast.llm.embedding_dedup import near_duplicate_vectors
from curbcast.llm.identifiers import IDENTIFIER_FORMATS
from curbcast.llm.jaccard_join import SimilaritySettings, near_duplicate_groups
from curbcast.llm.language_model import fit_language_model, score_documents
from curbcast.llm.line_dedup import remove_boilerplate
from curbcast.llm.mixing import (
    DomainClassifier,
    fit_domain_classifier,
    fit_rates,
    with_copy_counts,
    with_posteriors,
)
from curbcast.llm.quality_classifier import (
    DEFAULT_QUALITY_THRESHOLD,
    QualityClassifier,
    fit_quality_classifier,
)
from curbcast.llm.quality_rules import apply_quality_rules, fit_likelihood_ratios
from curbcast.llm.sanitization import disclosing_terms, sanitize
from curbcast.llm.shingles import ShingleSettings
from curbcast.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from curbcast.sources.tables import table_path

# Target fraction of tokens per language in the training mix.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet."""
    return spark.read.parquet(table_path(sf_dir, name))


def standard_classifier(docs: DataFrame, sf_dir: str) -> QualityClassifier:
    """Train the quality classifier on 80% of the labels, holding out the rest for evaluation."""
    return fit_quality_classifier(
        docs,
        read_corpus_table(docs.sparkSession, sf_dir, "labels").filter(~_in_fold(5, 0)),
    )


def language_classifier(docs: DataFrame) -> DomainClassifier:
    """Fit a classifier for the languages in LANGUAGE_WEIGHTS, using `lang` as the label where it is set."""
    return fit_domain_classifier(
        docs,
        docs.select("doc_id", F.col("lang").alias("domain")),
        list(LANGUAGE_WEIGHTS),
    )


def standard_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level BPE tokenizer from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return load_tokenizer(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality probability and predicted label. `held_out` rows are excluded from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    score = standard_classifier(docs, sf_dir).probability()
    scored = docs.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DEFAULT_QUALITY_THRESHOLD).cast("int")
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in four or more sources, and return each cleaned text with its removed line count."""
    return remove_boilerplate(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id", "text", "n_removed_lines"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each text with a corpus language model and a unigram baseline. One of seven folds is `held_out`."""
    docs = read_corpus_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(7, 2)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    scores = score_documents(docs, model, keep=("doc_id", "held_out"))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose four-word shingle sets have Jaccard similarity >= 0.85."""
    return near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"),
        SimilaritySettings(0.85, ShingleSettings(words=4)),
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, using positively labelled documents as trusted text."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    trusted = read_corpus_table(spark, sf_dir, "labels").filter(F.col("quality") == 1)
    results = apply_quality_rules(docs, fit_likelihood_ratios(docs, trusted))
    return results.select(*results.drop("text", "log_ratio").columns, "log_ratio")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenized = encode_and_decode(
        read_corpus_table(spark, sf_dir, "documents"), standard_tokenizer()
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return tokenized.select("doc_id", "n_tokens", *digests)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's direct identifier counts by kind, a checksum of their spans, and all spans to redact."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_corpus_table(spark, sf_dir, "documents")
    return sanitize(docs, disclosing_terms(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_FORMATS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_FORMATS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's language posteriors, with the sampling rate and copy count fitted to LANGUAGE_WEIGHTS."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    classified = with_posteriors(docs, language_classifier(docs)).select(
        "doc_id", "n_tokens", "posteriors"
    )
    posterior_cols = (
        F.col("posteriors")[i].alias(f"p_{language}")
        for i, language in enumerate(LANGUAGE_WEIGHTS)
    )
    mix = with_copy_counts(fit_rates(classified, LANGUAGE_WEIGHTS).rows)
    return mix.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and group, linking same-label vectors with cosine similarity >= 0.93."""
    return near_duplicate_vectors(
        read_corpus_table(spark, sf_dir, "embeddings"), min_cosine=0.93
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    results = apply_url_rules(read_corpus_table(spark, sf_dir, "pages"), URL_RULES)
    return results.select("page_id", "host", "path", "rule", "verdict")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds` folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
