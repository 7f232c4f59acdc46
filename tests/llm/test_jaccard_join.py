"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from curbcast.llm.frames import document_key
from curbcast.llm.jaccard_join import (
    SimilaritySettings,
    choose_light_prefix_length,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from curbcast.llm.shingles import (
    ShingleSettings,
    find_frequent_sets,
    shard_postings,
    build_shingle_sets,
)
from curbcast.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    tokenize_lowercase,
    prose,
    reference_connected_components,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def make_near_duplicate_texts():
    """Generate texts of varying length, repeatedly edited so similarities fall on both sides of the threshold."""
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS * 2, "a b", "A  B", "a b c", "b a"]
    for seed, length in enumerate((4, 6, 7, 9, 12, 20, 20, 35, 60, 60, 150, 400)):
        variants = [f"{prose(seed, length)} {prose(99, length // 3)}".split()]
        for _ in range(30):
            words = list(rng.choice(variants[-4:]))
            for _ in range(rng.randint(0, 1 + length // 25)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randint(0, 1)] = rng.choices(
                    ["the", "of", f"new{pos}"], k=rng.randint(0, 1)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return list(enumerate(rng.sample(texts, len(texts))))


NEAR_DUPLICATE_ROWS = make_near_duplicate_texts()


def brute_force_jaccard_join(width, percent):
    def build_shingles(words):
        return frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        )

    sets = {
        doc_id: build_shingles(tokenize_lowercase(text))
        for doc_id, text in NEAR_DUPLICATE_ROWS
    }
    pairs = combinations(
        [(doc_id, shingles) for doc_id, shingles in sets.items() if shingles], 2
    )
    return sets, [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 100 * len(a & b) >= percent * len(a | b)
    ]


@pytest.mark.parametrize(("width", "percent", "boundary"), [(4, 85, None), (2, 60, 12)])
def test_near_duplicate_groups_match_brute_force(spark, width, percent, boundary):
    sets, edges = brute_force_jaccard_join(width, percent)
    similarity = SimilaritySettings(
        percent / 100,
        ShingleSettings(width, shard_shingles=3_000, hot_sets=8),
        boundary,
    )
    expected = [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in reference_connected_components(sets, edges).items()
    ]
    assert_same_rows(
        near_duplicate_groups(make_documents(spark, NEAR_DUPLICATE_ROWS), similarity),
        expected,
    )


@pytest.mark.parametrize(
    "boundary", [0, 6, 1_000], ids=["all heavy", "mixed", "all light"]
)
def test_finds_all_similar_pairs_for_any_light_prefix_length(spark, boundary):
    sets, edges = brute_force_jaccard_join(3, 80)
    members, pairs = find_similar_pairs(
        make_documents(spark, NEAR_DUPLICATE_ROWS),
        SimilaritySettings(0.8, ShingleSettings(3), boundary),
    )
    set_ids = dict(collect_rows(members.select("doc_id", "set_id")))
    inexact_pairs = [(a, b) for a, b in edges if sets[a] != sets[b]]
    expected = {
        (
            *sorted((set_ids[a], set_ids[b])),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in inexact_pairs
    }
    assert any(jaccard == 0.8 for _, _, jaccard in expected)
    assert_same_rows(pairs, list(expected))


def test_long_posting_lists_extend_light_prefix_unless_from_single_cluster(spark):
    def get_prefix_length(list_length, single_cluster=False):
        scan_stats = [
            (tokens, tokens * list_length, 1 if single_cluster else tokens)
            for tokens in (2, 3, 10, 40, 5_000)
        ]
        return choose_light_prefix_length(
            create_local_dataframe(
                spark, scan_stats, "tokens int, scanned long, leaders int"
            )
        )

    assert [get_prefix_length(list_length) for list_length in (2, 512, 8_192)] == [
        3,
        10,
        40,
    ]
    assert get_prefix_length(8_192, single_cluster=True) == 3


def test_postings_are_deduplicated_across_partitions(spark):
    text = " ".join(f"w{i}" for i in range(104))
    partition = [(None, text), (None, text.upper()), (7, text), (8, "")]
    docs = create_local_dataframe(
        spark, [*partition * 8, (9, f"{text} more")], "doc_id long, text string"
    )
    members, sets = build_shingle_sets(
        docs, ShingleSettings(hot_sets=8), SimilaritySettings().share
    )
    assert_same_rows(sets.selectExpr("size", "size(tokens)"), [(100, 100), (101, 100)])

    frequent_sets = find_frequent_sets(members, 8)
    empty_hot_shingles = spark.sparkContext.broadcast(np.zeros((2, 0), np.int64))
    postings = shard_postings(
        docs.withColumn("document", document_key()),
        frequent_sets,
        5,
        3,
        empty_hot_shingles,
    )
    assert postings.selectExpr("sum(size(tokens))").first()[0] == 100 + 101


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    long_text = prose(1, 100_000)
    short_text = prose(2, 50)
    expected = [
        (1, long_text),
        (4, short_text),
        (None, "alone"),
        (6, None),
        (7, None),
        (8, ""),
    ]
    duplicates = [
        (2, f"{long_text} more"),
        (3, long_text.upper()),
        (4, short_text),
        (None, short_text),
        (None, "alone"),
    ]
    docs = add_conflicting_columns(make_documents(spark, duplicates + expected))
    deduplicated = drop_near_duplicates(docs).toArrow()
    assert_same_rows(collect_rows(deduplicated.select(["doc_id", "text"])), expected)
    assert deduplicated.column_names == docs.columns
    assert_conflicting_columns_preserved(deduplicated)


def test_handles_empty_input_and_rejects_low_threshold(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="above 0.5"):
        SimilaritySettings(0.5)
