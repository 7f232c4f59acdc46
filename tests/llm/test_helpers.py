"""Tests for word hashing, connected components, and skew join handling."""

import random
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbcast.llm import frames
from curbcast.llm.components import connected_components, with_root
from curbcast.llm.kernels import hash_words, iter_chunk_slices
from curbcast.session import create_local_dataframe
from tests.llm.support import tokenize_lowercase, reference_connected_components
from tests.support import get_query_plan, collect_rows, spark_settings


@given(st.lists(st.text("aAaaaab\x00é \n\x0b\x1c", max_size=40), max_size=6))
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in tokenize_lowercase(text)]
    assert hashed.counts.tolist() == [len(tokenize_lowercase(text)) for text in texts]
    assert (
        len(set(zip(words, hashed.hashes)))
        == len(set(words))
        == len(set(hashed.hashes))
    )


def test_chunk_slices_cover_batch_in_order():
    texts = pa.array(["a" * length for length in (3, 0, 4, 50, 1, 9, 9)])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 10)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == texts.to_pylist()
    assert not list(iter_chunk_slices(texts[:0]))


def test_connected_components_of_long_chains_and_star_across_partitions(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 600)
    edges = [
        *pairwise(nodes[:150]),
        *pairwise(sorted(nodes[150:300])),
        *((nodes[300], node) for node in nodes[300:]),
    ]
    rng.shuffle(edges)
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, shuffle_conf):
        actual = collect_rows(
            connected_components(
                create_local_dataframe(spark, edges * 2, "one long, other long")
            )
        )
    roots = reference_connected_components(nodes, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_with_root_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        "id", F.expr("if(id % 3 = 0, 7, id) as node")
    )
    components = frames.stored(
        spark.range(1, 1_000).select("id", F.lit(0).cast("long").alias("root")),
        "components",
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with spark_settings(spark, skew_conf):
        joined_df = with_root(skewed_df, components, "node", "root")
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_query_plan(joined_df)


def test_broadcasts_only_small_tables(spark):
    def is_broadcast(values_per_row):
        with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            lookup_df = frames.broadcast_if_small(spark.range(10), values_per_row)
            return "Broadcast" in get_query_plan(spark.range(100).join(lookup_df, "id"))

    assert is_broadcast(1) and not is_broadcast(frames.BROADCAST_VALUES)
