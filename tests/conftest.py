"""Shared fixtures for the Spark session and the sample tables under TEST_DATA_DIR."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.features import build_feature_table
from curbcast.operators.splits import split_by_quantile
from curbcast.session import build_session
from curbcast.workspace import materialize
from tests.awkward_tables import write_edge_case_tables
from tests.support import make_seasonal_panel


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def patterned_rows(spark: SparkSession) -> DataFrame:
    return split_by_quantile(
        materialize(build_feature_table(make_seasonal_panel(spark)), "patterned")
    )
