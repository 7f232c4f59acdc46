"""Quality rules: fixed limits on length and repetition, then a likelihood ratio against trusted text.

Words and word pairs are hashed into buckets. The trusted documents and the raw corpus each give a multinomial over
the buckets, and a document is scored by its mean log-likelihood ratio per n-gram. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.expressions import (
    ASCII_WHITESPACE,
    FIXED_POINT_SCALE,
    bind,
    hash_to_bucket,
    build_lookup_arrays,
    double_ngram_width,
    hash_each,
    split_words,
    sum_over,
    text_or_empty,
)
from curbcast.llm.frames import broadcast_if_small, stored, with_struct_fields

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = "[#*$%&|<>]"

_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityLimits:
    """What a document must meet. `min_log_ratio` is in nats per n-gram; 0 means as likely trusted as raw."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.1


@dataclass(frozen=True)
class LikelihoodRatios:
    """For each bucket, the log of its trusted share over its raw share, as a constant array of millionths."""

    buckets: int
    table: Column


def fit_likelihood_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 1 << 16,
    smoothing: float = 8.0,
) -> LikelihoodRatios:
    """Count the n-grams of all documents, and of those whose `doc_id` is in `trusted_ids`, in one pass.

    The raw counts are scaled to the trusted total, and both get `smoothing` more n-grams per bucket. Ratios thus stay
    near one until there is enough trusted text to tell, and are one without any. A repeated document counts each
    time, a repeated trusted id once, and a null id is never trusted.
    """
    marks = stored(trusted_ids.select("doc_id").distinct(), "trusted").withColumn(
        "trusted", F.lit(True)
    )
    marked = docs.select("doc_id", "text").join(
        broadcast_if_small(marks), "doc_id", "left"
    )
    grams = marked.select(
        "trusted",
        F.explode(
            bind(hash_each(split_words(text_or_empty())), _unigram_and_bigram_hashes)
        ).alias("gram"),
    )
    counts = grams.groupBy(hash_to_bucket(F.col("gram"), buckets).alias("bucket")).agg(
        F.count("*").alias("raw"), F.count("trusted").alias("trusted")
    )
    every_bucket = docs.sparkSession.range(buckets).toDF("bucket")
    counts = stored(
        every_bucket.join(counts, "bucket", "left").fillna(0), "gram-counts"
    )
    all_raw, all_trusted = counts.agg(F.sum("raw"), F.sum("trusted")).first()

    ratio = (F.col("trusted") + smoothing) / (
        F.col("raw") * (all_trusted / max(all_raw, 1)) + smoothing
    )
    return LikelihoodRatios(buckets, *build_lookup_arrays(counts, F.log(ratio)))


def apply_quality_rules(
    docs: DataFrame, ratios: LikelihoodRatios, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Add each whole text's measures and its verdict. A value on a limit passes; a null text has no words and fails.

    - `n_words`, `word_chars`, `n_symbols`: the words, their characters, and the characters among SYMBOLS.
    - `n_dup_lines`: the lines that hold a word and equal an earlier line.
    - `n_repeat_words`: the words inside any run of eight that the text holds more than once.
    - `log_ratio`: the mean log-likelihood ratio of its n-grams, or 0 without any.
    - `base_failed`: whether it is too short or too repetitive.
    - `kept`: whether it is neither, and its ratio is high enough.
    """
    text = text_or_empty()
    worded_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE)) != ""
    )

    def measures(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": bind(
                worded_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": bind(
                double_ngram_width(
                    double_ngram_width(double_ngram_width(hashes, 1), 2), 4
                ),
                _count_words_in_repeated_windows,
            ),
        }
        evidence = sum_over(
            _unigram_and_bigram_hashes(hashes),
            lambda gram: ratios.table[hash_to_bucket(gram, ratios.buckets)],
        )
        log_ratio = (
            evidence / FIXED_POINT_SCALE / F.greatest(2 * F.size(words) - 1, F.lit(1))
        ).alias("log_ratio")
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            log_ratio,
        )

    record = bind(
        split_words(text),
        lambda words: bind(hash_each(words), lambda hashes: measures(words, hashes)),
    )
    too_short = F.col("n_words") < limits.min_words
    failed = too_short | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    kept = ~failed & (F.col("log_ratio") >= limits.min_log_ratio)
    return with_struct_fields(docs, record).withColumns(
        {"base_failed": failed, "kept": kept}
    )


def _unigram_and_bigram_hashes(hashes: Column) -> Column:
    return F.concat(hashes, double_ngram_width(hashes, 1))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Sorting brings equal windows together. Each repeated one covers the words up to the next one's start."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, rank: Column) -> Column:
            return window["hash"].isin(
                F.get(ordered, rank - 1)["hash"], F.get(ordered, rank + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, rank: F.get(starts, rank + 1) - start)
        return sum_over(gaps, lambda gap: F.least(gap, F.lit(_WINDOW_WORDS)))

    placed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    any_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        any_repeat, bind(bind(F.sort_array(placed), repeated_starts), covered)
    ).otherwise(0)
