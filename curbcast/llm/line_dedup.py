"""Remove boilerplate: lines that appear on many different sites.

Lines are classified by distinct site count rather than frequency, so repetition within one site does not trigger
removal. HyperLogLog sketches estimate each line's site count in constant space, and exact counts are computed only
for lines whose estimate is within the error margin of the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.expressions import (
    ASCII_WHITESPACE,
    bind,
    sorted_contains,
    text_or_empty,
)
from curbcast.llm.frames import (
    broadcast_if_small,
    document_key,
    stored,
    with_struct_fields,
    join_annotations,
)
from curbcast.llm.jaccard_join import SimilaritySettings, near_duplicate_groups


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if it occurs with at least `min_sites` distinct values of `site_column`."""

    min_sites: int = 4
    site_column: str = "source"
    sketch_bits: int = 10

    @property
    def doubt(self) -> int:
        """Error margin around the threshold that requires an exact count: six HLL standard errors plus one site."""
        return 1 + math.ceil(6 * 1.04 / math.sqrt(2**self.sketch_bits) * self.min_sites)


def line_occurrences(docs: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Return (document, site, line) hashes, with one row per distinct non-blank line in each document."""
    site = F.col(rule.site_column)
    line_hashes = F.array_distinct(
        F.array_compact(F.transform(F.split(text_or_empty(), "\n"), _line_hash))
    )
    site_hash = F.when(site.isNotNull(), F.xxhash64(site))
    # Compute the key before the explode. In the same select, the full text would be rehashed for every line.
    keyed_docs = docs.select(
        document_key().alias("document"), site_hash.alias("site"), "text"
    )
    return keyed_docs.select("document", "site", F.explode(line_hashes).alias("line"))


def find_boilerplate_lines(occurrences: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Return (line, n_sites, exact) for boilerplate in materialized `occurrences`. `exact` is false for estimates."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", rule.sketch_bits))
    approx_counts = occurrences.groupBy("line").agg(estimate.alias("n_sites"))
    candidates = stored(
        approx_counts.filter(F.col("n_sites") >= rule.min_sites - rule.doubt),
        "line-spread",
    )
    is_above_margin = F.col("n_sites") > rule.min_sites + rule.doubt
    borderline = occurrences.join(
        broadcast_if_small(candidates.filter(~is_above_margin).select("line")),
        "line",
        "left_semi",
    )
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites"), F.lit(True).alias("exact")
    )
    return exact_counts.filter(F.col("n_sites") >= rule.min_sites).union(
        candidates.filter(is_above_margin).select("*", F.lit(False))
    )


def remove_boilerplate(
    docs: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    copies: SimilaritySettings | None = None,
) -> DataFrame:
    """Remove boilerplate lines from `text` and add their count as `n_removed_lines`. No rows are dropped.

    Text is split on line feeds, and lines are trimmed for comparison. Blank lines and null texts are preserved.
    Documents with a null site do not contribute to site counts but are still cleaned.

    Every line of an article mirrored on many sites looks like boilerplate, so all copies would be emptied. If `copies`
    is set, near duplicates under those settings keep the lines that reach the threshold only because of their own
    group, so that near-duplicate removal can retain one copy. All other boilerplate is still removed.
    """
    occurrences = stored(line_occurrences(docs, rule), "lines")
    boilerplate = stored(
        find_boilerplate_lines(occurrences, rule), "boilerplate"
    ).select("line")
    matches = occurrences.join(broadcast_if_small(boilerplate), "line", "left_semi")
    if copies is not None:
        matches = _filter_by_deduplicated_site_count(docs, matches, rule, copies)
    lines_to_remove = stored(
        matches.groupBy("document").agg(
            F.sort_array(F.collect_set("line")).alias("lines")
        ),
        "line-cuts",
    )
    annotated_docs, annotation_col = join_annotations(
        docs, broadcast_if_small(lines_to_remove, 1 + F.size("lines"))
    )
    text = F.col("text")
    boilerplate_hashes = F.col(annotation_col)
    unchanged = F.struct(
        text.alias("text"), F.lit(0).cast("long").alias("n_removed_lines")
    )

    def remove_lines(lines: Column) -> Column:
        def build_result(retained_lines: Column) -> Column:
            num_removed = (F.size(lines) - F.size(retained_lines)).cast("long")
            return F.struct(
                F.array_join(retained_lines, "\n").alias("text"),
                num_removed.alias("n_removed_lines"),
            )

        filtered_lines = F.filter(
            lines, lambda line: ~sorted_contains(boilerplate_hashes, _line_hash(line))
        )
        return bind(filtered_lines, build_result)

    cleaned = F.when(boilerplate_hashes.isNull(), unchanged).otherwise(
        bind(F.split(text_or_empty(), "\n"), remove_lines)
    )
    return with_struct_fields(annotated_docs, cleaned).drop(annotation_col)


def _filter_by_deduplicated_site_count(
    docs: DataFrame,
    matches: DataFrame,
    rule: BoilerplateRule,
    copies: SimilaritySettings,
) -> DataFrame:
    """Keep matches that still reach `min_sites` when the sites of the document's near-duplicate group count as one.

    Only documents in `matches` are grouped. A site where another group also contains the line is counted separately.
    """
    doc_keys = stored(
        matches.selectExpr("document as doc_id").distinct(), "line-carriers"
    )
    keyed_docs = docs.select(document_key().alias("doc_id"), "text")
    groups = near_duplicate_groups(
        keyed_docs.join(broadcast_if_small(doc_keys), "doc_id", "left_semi"), copies
    )
    groups = stored(
        groups.select("doc_id", "component_id").toDF("document", "group").distinct(),
        "copy-groups",
    )
    labeled_matches = stored(matches.join(groups, "document"), "grouped-lines")

    exclusive_group = F.when(F.min("group") == F.max("group"), F.min("group"))
    sites = (
        labeled_matches.filter(F.col("site").isNotNull())
        .groupBy("line", "site")
        .agg(exclusive_group.alias("group"))
    )
    group_site_counts = stored(
        sites.groupBy("line", "group").agg(F.count("*").alias("own")), "site-shares"
    )
    total_site_counts = group_site_counts.groupBy("line").agg(
        F.sum("own").alias("n_sites")
    )
    multi_site_groups = group_site_counts.filter(
        F.col("group").isNotNull() & (F.col("own") > 1)
    ).join(stored(total_site_counts, "site-totals"), "line")
    mirrored_lines = multi_site_groups.filter(
        F.col("n_sites") - F.col("own") + 1 < rule.min_sites
    ).select("line", "group")
    return labeled_matches.join(
        broadcast_if_small(stored(mirrored_lines, "mirrored-lines"), 2),
        ["line", "group"],
        "left_anti",
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(ASCII_WHITESPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))
