"""Tests for intermediate data storage and caching. Cluster sessions are stubbed."""

from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from curbcast.workspace import cached, materialize, get_shared_root


def make_spark_stub(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_configured_directory_is_used_for_tables_and_checkpoints():
    session = make_spark_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_root(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_cluster_without_checkpoint_directory_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_spark_stub("yarn", {}))


def test_local_mode_reuses_temporary_directory():
    session = make_spark_stub("local[2]", {})
    assert get_shared_root(session) == get_shared_root(session)


def test_intermediate_tables_are_written_under_shared_root(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        urlparse(file).path.startswith(urlparse(get_shared_root(spark)).path)
        for file in files
    )


def test_equivalent_dataframes_stay_cached_until_last_context_exits(spark):
    with cached(spark.range(17)) as df:
        with cached(spark.range(17)), cached(spark.range(18)) as other_df:
            assert other_df.storageLevel.useMemory
        assert df.storageLevel.useMemory and not other_df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
