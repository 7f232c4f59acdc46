"""Exact, size-aware Jaccard similarity self-join of documents on their word shingles.

Two distinct sets with similarity above 0.5 share at least two tokens in their prefixes (each set's rarest tokens).
Light sets, those with short prefixes, enumerate all two-token subsets of the prefix and are joined on those subsets.
Heavy sets would generate too many subsets, so they scan their prefix tokens' posting lists and count matches instead.
The boundary is the prefix length that minimizes the total estimated cost. Every candidate is verified on all tokens.

The split follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (SIGMOD 2018).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.components import connected_components, with_component_id, with_root
from curbcast.llm.frames import document_key, unique_column_name, stored
from curbcast.llm.shingles import HASH_BITS, ShingleSettings, build_shingle_sets

# Cost of shuffling and sorting one row, relative to scanning one posting list entry.
ROW_COST = 100


@dataclass(frozen=True)
class SimilaritySettings:
    """Join settings. Documents match if the Jaccard similarity of their shingle sets is at least `threshold` (> 0.5).

    Text is split on ASCII whitespace, with A-Z lowercased. A text with too few words for a full shingle becomes a
    single shingle. `boundary` overrides the maximum prefix length of a light set; it does not affect results.
    """

    threshold: float = 0.8
    shingling: ShingleSettings = ShingleSettings()
    boundary: int | None = None

    def __post_init__(self) -> None:
        if not 0.5 < self.threshold <= 1:
            raise ValueError(
                "The similarity threshold must be above 0.5 and at most 1."
            )

    @property
    def share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def allows(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets with this overlap and sum of sizes meet the threshold, using integer arithmetic."""
        return (
            overlap * self.share.denominator
            >= (size_sum - overlap) * self.share.numerator
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the set members (doc_id, set_id, n_shingles) and all matching set pairs (left, right, jaccard).

    Exact duplicates share a set and are not expanded into pairs. A text without words has a null set and no matches.
    A large near-duplicate cluster produces very many pairs; `near_duplicate_groups` avoids enumerating them.
    """
    members, sets = build_shingle_sets(docs, similarity.shingling, similarity.share)
    postings = _build_inverted_index(sets, similarity).withColumns(
        {"group": F.col("set_id"), "outside": F.lit(True)}
    )
    return members.drop("document"), _verify_pairs(
        _generate_candidate_pairs(postings, similarity), sets, similarity
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) per row; component_id is the minimum id in its connected component.

    A null text or one without words has no shingles and matches nothing. Each row is compared on its own text,
    even when ids are null or duplicated. component_id is null if every id in the component is null.
    """
    return _assign_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each group, unchanged. Rows with equal id and text are deduplicated.

    Rows with a null id are kept only if every id in their group is null.
    """
    representatives = _assign_components(docs, similarity).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    key_col = unique_column_name(docs, "document")
    keys_to_keep = representatives.select(F.struct("doc_id", "document").alias(key_col))
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("document")
    )
    return (
        docs.withColumn(key_col, join_key)
        .dropDuplicates([key_col])
        .join(keys_to_keep.distinct(), key_col, "left_semi")
        .drop(key_col)
    )


def choose_light_prefix_length(prefix_stats: DataFrame) -> int:
    """Return the maximum light prefix length that minimizes the estimated cost over all sets.

    `prefix_stats` has one row per prefix: its token count (`tokens`), total posting list length (`scanned`) and number
    of distinct list leaders (`leaders`). A heavy set costs one row per token plus the scan. A light set costs one row
    per subset plus the posting lists of subsets whose tokens share a leader: those tokens come from the same cluster,
    so the subset is as frequent as they are. Lengths are bucketed, four buckets per doubling, to bound the collect.
    """
    num_tokens = F.col("tokens").cast("double")
    scan_cost = F.col("scanned")
    heavy_cost = ROW_COST * num_tokens + scan_cost
    light_cost = (
        ROW_COST * num_tokens * (num_tokens - 1) / 2
        + scan_cost * (num_tokens / F.col("leaders") - 1) / 2
    )
    buckets = prefix_stats.groupBy(F.floor(4 * F.log2(num_tokens))).agg(
        F.max("tokens"), F.sum(heavy_cost - light_cost)
    )
    lengths, savings = zip((0, 0.0), *sorted(row[1:] for row in buckets.collect()))
    return max(zip(accumulate(savings), lengths))[1]


def _assign_components(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign each member to a connected component without enumerating all pairs in a near-duplicate cluster.

    Each set is first compared only with the leaders of its posting lists, which connects most of a cluster in linear
    time. After that, only cross-component pairs can change the result, and all of those are checked.
    """
    members, sets = build_shingle_sets(docs, similarity.shingling, similarity.share)
    postings = _build_inverted_index(sets, similarity)
    posting = F.struct("set_id", "size", "reach")
    leader = F.col("leader")
    leader_candidates = postings.filter(
        (posting["set_id"] != leader["set_id"])
        & _passes_positional_filter(posting, leader, similarity)
    )
    leader_edges = stored(
        _verify_pairs(
            leader_candidates.select(*_canonical_pair(posting, leader)).distinct(),
            sets,
            similarity,
        ),
        "leader-links",
    )

    components = connected_components(leader_edges.select("left", "right"))
    labeled_postings = with_root(
        postings.withColumn("leader", leader["set_id"]), components, "set_id", "group"
    )
    labeled_postings = with_root(
        labeled_postings, components, "leader", "led_group"
    ).withColumn("outside", F.expr("group != led_group"))
    labeled_postings = stored(
        labeled_postings.drop("leader", "led_group"), "grouped-entries"
    )
    cross_component_edges = _verify_pairs(
        _generate_candidate_pairs(labeled_postings, similarity), sets, similarity
    )
    return with_component_id(
        members,
        cross_component_edges.select("left", "right").union(components),
        "doc_id",
        "set_id",
    )


def _build_inverted_index(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Build the postings (key, set_id, size, reach, leader, seeks, votes), backed by materialized tables.

    `key` is a token or a two-token subset, and `votes` is its token count. `reach` is an upper bound on the overlap
    with any set where the first two shared tokens include the key. Light sets appear in single-token posting lists
    only so that heavy sets can find them; `seeks` is false for those postings.
    """
    threshold = similarity.share
    min_overlap = F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    prefix_tokens = F.posexplode(
        F.slice("tokens", 1, (F.size("tokens") - min_overlap + 2).cast("int"))
    )
    tokens = sets.select(
        "set_id",
        "size",
        F.size("tokens").cast("long").alias("shared"),
        prefix_tokens.alias("place", "key"),
    )
    pruned_postings = _prune_posting_lists(
        tokens.withColumn("reach", F.expr("least(shared, shared - place + 1)")),
        similarity,
    )
    prefix = F.sort_array(F.collect_list(F.struct("key", "reach", "length", "leader")))
    prefixes = pruned_postings.groupBy("set_id", "size").agg(prefix.alias("prefix"))
    prefixes = stored(prefixes.filter(F.size("prefix") > 1), "prefixes")

    prefix_stats = prefixes.selectExpr(
        "size(prefix) as tokens",
        "aggregate(prefix.length, 0L, (total, length) -> total + length) as scanned",
        "size(array_distinct(prefix.leader.set_id)) as leaders",
    )
    is_heavy = F.size("prefix") > (
        choose_light_prefix_length(prefix_stats)
        if similarity.boundary is None
        else similarity.boundary
    )
    token_postings = prefixes.select(
        "set_id",
        "size",
        F.inline("prefix"),
        is_heavy.alias("seeks"),
        F.lit(1).alias("votes"),
    )
    light_prefixes = prefixes.filter(~is_heavy).select(
        "*", F.posexplode("prefix").alias("place", "later")
    )
    light_prefixes = light_prefixes.withColumn(
        "earlier", F.explode(F.slice("prefix.key", 1, F.col("place")))
    )
    subset_postings = light_prefixes.selectExpr(
        "xxhash64(earlier, later.key) as key", "set_id", "size", "later.reach"
    )
    subset_postings = _prune_posting_lists(subset_postings, similarity).withColumns(
        {"seeks": F.lit(True), "votes": F.lit(2)}
    )
    return token_postings.unionByName(stored(subset_postings, "subsets")).drop("length")


def _prune_posting_lists(
    postings: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Drop postings that cannot match, and add each list's `length` and `leader` (the set with highest reach / size).

    The smaller set of a matching pair could also match a set of its own size, so `smallest` is a lower bound on the
    size of any match.
    """
    size, max_overlap = F.col("size"), F.col("reach")
    list_stats = postings.groupBy("key").agg(
        F.count("*").alias("length"),
        F.min(F.when(similarity.allows(max_overlap, 2 * size), size)).alias("smallest"),
        F.max(
            F.struct((max_overlap / size).alias("share"), "set_id", "size", "reach")
        ).alias("leader"),
    )
    candidate_lists = stored(
        list_stats.filter((F.col("length") > 1) & F.col("smallest").isNotNull()),
        "lists",
    )
    return (
        postings.join(candidate_lists, "key")
        .filter(similarity.allows(max_overlap, size + F.col("smallest")))
        .drop("smallest")
    )


def _passes_positional_filter(
    left: Column, right: Column, similarity: SimilaritySettings
) -> Column:
    return similarity.allows(
        F.least(left["reach"], right["reach"]), left["size"] + right["size"]
    )


def _canonical_pair(first: Column, second: Column) -> tuple[Column, Column]:
    ids = (first["set_id"], second["set_id"])
    return F.least(*ids).alias("left"), F.greatest(*ids).alias("right")


def _generate_candidate_pairs(
    postings: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the cross-group pairs that share a subset or at least two indexed tokens.

    At least one set in such a pair is `outside` its posting list's main group, so only those postings probe the index.
    """
    posting = F.struct("set_id", "size", "reach", "seeks", "votes", "group", "outside")
    left, right = F.col("one"), F.col("other")
    probes = postings.filter("outside").select("key", posting.alias("one"))
    joined = probes.join(postings.select("key", posting.alias("other")), "key")
    is_canonical = ~right["outside"] | (left["set_id"] < right["set_id"])
    is_eligible = (left["seeks"] | right["seeks"]) & (left["group"] != right["group"])
    pairs = joined.filter(
        is_eligible & is_canonical & _passes_positional_filter(left, right, similarity)
    )
    match_counts = pairs.groupBy(*_canonical_pair(left, right)).agg(
        F.sum(left["votes"]).alias("votes")
    )
    return match_counts.filter(F.col("votes") >= 2).drop("votes")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return (left, right, jaccard) for the candidate pairs that meet the similarity threshold."""
    for side in ("left", "right"):
        pairs = pairs.join(sets.toDF(side, f"{side}_size", f"{side}_tokens"), side)
    overlap = F.explode(
        F.array(F.size(F.array_intersect("left_tokens", "right_tokens")).cast("long"))
    )
    pair_overlaps = pairs.select(
        "left",
        "right",
        F.expr("left_size + right_size as sizes"),
        overlap.alias("overlap"),
    )
    matches = pair_overlaps.filter(similarity.allows(F.col("overlap"), F.col("sizes")))
    return matches.selectExpr("left", "right", "overlap / (sizes - overlap) as jaccard")
