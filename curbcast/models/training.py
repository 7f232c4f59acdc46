"""Training and evaluation of candidate models."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from itertools import chain

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.models.catalog import ModelSpec
from curbcast.models.encoding import (
    FEATURES,
    Encoding,
    zone_cardinality,
    fit_encoding,
    fit_zone_index,
    finite_inputs_condition,
)
from curbcast.models.zone_trees import SUPPORTED_PARAMS, ZoneTreeTrainer
from curbcast.operators.scores import (
    METRICS_SCHEMA,
    PERSISTENCE_MODEL,
    error_metric_aggregates,
    persistence_forecast,
)
from curbcast.schema import COUNT_COL, PREDICTION_COL, SPLIT_COL, ZONE_HOUR_KEY
from curbcast.session import run_concurrently, create_local_dataframe
from curbcast.workspace import cached, checkpoint_dataframe

# Partition count multiple, and maximum and minimum target rows per partition. Only tiny tables get fewer partitions.
_PARTITION_STEP = 8
_MOST_ROWS = 125_000
_LEAST_ROWS = 1_000

# MLlib tree training is O(rows * zones). Above this many zones, trees are trained on blocks of whole zones instead.
_MAX_DENSE_ZONES = 512

_WEIGHT = "weight"

# Enough padding rows that every bootstrap sample includes one, and a tiny weight that keeps sums of counts exact.
_LEAST_FILLERS, _TRACE_WEIGHT = 64, 2.0**-24


def repartition_for_training(df: DataFrame) -> DataFrame:
    """Hash-partition by zone and hour, with a partition count that depends only on the row count.

    Partitions are balanced regardless of zone skew, and each is a random sample of the data. Seeded models draw
    random numbers by partition and row position, so this layout makes training reproducible on any cluster. It also
    yields the same rows in the same order when a lost partition is recomputed.
    """
    num_rows = max(1, df.count())
    num_partitions = min(
        _PARTITION_STEP * math.ceil(num_rows / _PARTITION_STEP / _MOST_ROWS),
        math.ceil(num_rows / _LEAST_ROWS),
    )
    return df.repartition(num_partitions, *ZONE_HOUR_KEY).sortWithinPartitions(
        F.xxhash64(*ZONE_HOUR_KEY), *ZONE_HOUR_KEY
    )


def fit_models(specs: Sequence[ModelSpec], train_df: DataFrame) -> list[PipelineModel]:
    """Fit each candidate model and its encoding on all of `train_df` and no other data.

    Candidates are fitted concurrently, and those with the same encoding and inputs share one encoded DataFrame.
    Only seeded models need deterministic partitioning. Without any, `train_df` is read as is, so pass a
    materialized table.
    """
    spark = train_df.sparkSession
    any_seeded = any(spec.is_seeded for spec in specs)
    with (
        cached(repartition_for_training(train_df))
        if any_seeded
        else nullcontext(train_df)
    ) as df:
        if any(
            df.filter(finite_inputs_condition(cols)).isEmpty()
            for cols in {spec.inputs for spec in specs}
        ):
            raise ValueError("There are no usable rows to train on.")
        zone_index = fit_zone_index(df)
        num_zones = zone_cardinality(zone_index)

        def uses_zone_trees(spec: ModelSpec) -> bool:
            is_supported = spec.grows_trees and spec.settings.keys() <= SUPPORTED_PARAMS
            return (
                num_zones > _MAX_DENSE_ZONES
                and is_supported
                and spec.settings.get("maxDepth") != 0
            )

        def encode(
            key: tuple[Encoding, Sequence[str]],
        ) -> tuple[PipelineModel, DataFrame, ZoneTreeTrainer]:
            kind, input_cols = key
            encoder = fit_encoding(df, kind, input_cols, zone_index)
            encoded_df = encoder.transform(df)
            features_df = encoded_df.select(FEATURES, COUNT_COL)
            # Truncate the lineage so the encoder and its zone labels are not serialized into hundreds of later jobs.
            # ZoneTreeTrainer stores its own smaller copy of the data.
            if any_seeded and any(
                (spec.encoding, spec.inputs) == key and not uses_zone_trees(spec)
                for spec in specs
            ):
                features_df = checkpoint_dataframe(features_df)
            trainer = ZoneTreeTrainer(
                encoded_df if kind is Encoding.TREE else features_df,
                kind,
                num_zones,
                input_cols,
            )
            return encoder, features_df, trainer

        encoding_keys = list({(spec.encoding, spec.inputs) for spec in specs})
        encoded_by_key = dict(
            zip(encoding_keys, run_concurrently(spark, encode, encoding_keys))
        )

        def fit(spec: ModelSpec) -> PipelineModel:
            encoder, features_df, trainer = encoded_by_key[spec.encoding, spec.inputs]
            regressor = spec.regressor(
                featuresCol=FEATURES, labelCol=COUNT_COL, **spec.settings
            )
            if uses_zone_trees(spec):
                model = trainer.fit(regressor)
            elif spec.grows_trees:
                model = _fit_tree_model(regressor, features_df, num_zones)
            else:
                model = regressor.fit(features_df)
            return PipelineModel([*encoder.stages, model])

        return run_concurrently(spark, fit, specs)


def fit_model(spec: ModelSpec, train_df: DataFrame) -> PipelineModel:
    """Fit a single candidate model."""
    return fit_models([spec], train_df)[0]


def evaluate_models(models: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Eagerly compute error metrics per `split` for each model and the persistence baseline.

    Each model is evaluated on the rows its encoding accepts, and the baseline on all rows. Models that share a
    fitted encoding are evaluated in a single scan.
    """
    forecasters = defaultdict(dict, {(): {PERSISTENCE_MODEL: persistence_forecast}})
    for name, model in models.items():
        forecasters[tuple(model.stages[:-1])][name] = model.stages[-1].transform

    def evaluate_group(stages: tuple) -> list[tuple]:
        scored_df = PipelineModel(list(stages)).transform(df)
        metric_exprs = []
        for index, forecast in enumerate(forecasters[stages].values()):
            scored_df = forecast(scored_df).withColumnRenamed(
                PREDICTION_COL, f"{PREDICTION_COL}_{index}"
            )
            metric_exprs.append(
                F.struct(*error_metric_aggregates(f"{PREDICTION_COL}_{index}"))
            )
        rows = scored_df.groupBy(SPLIT_COL).agg(*metric_exprs).collect()
        return [
            (name, split, *metrics)
            for split, *results in rows
            for name, metrics in zip(forecasters[stages], results)
        ]

    metric_rows = chain.from_iterable(
        run_concurrently(df.sparkSession, evaluate_group, forecasters)
    )
    return create_local_dataframe(
        df.sparkSession, metric_rows, f"model string, split string, {METRICS_SCHEMA}"
    )


def _fit_tree_model(estimator: Estimator, df: DataFrame, num_zones: int) -> Model:
    """Fit a tree model with the same encoding and settings regardless of zone cardinality or row count.

    MLlib rejects categorical features with more values than bins or rows, so each partition is padded with
    zero-weight copies of its first row. Bootstrapped models give the copies a tiny positive weight instead, because
    a tree that sampled no real rows would otherwise predict 0.
    """
    if df.schema[FEATURES].metadata["ml_attr"].get("attrs", {}).get("nominal"):
        estimator.setMaxBins(max(estimator.getMaxBins(), num_zones))
    uses_bootstrap = estimator.hasParam("bootstrap") and estimator.getBootstrap()
    is_first_row = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    copies = F.when(is_first_row, max(num_zones, _LEAST_FILLERS)).otherwise(0)
    weights = F.array_prepend(
        F.array_repeat(
            F.lit(_TRACE_WEIGHT if uses_bootstrap else 0.0), F.col("copies")
        ),
        1.0,
    )
    return estimator.setWeightCol(_WEIGHT).fit(
        df.withColumn("copies", copies).withColumn(_WEIGHT, F.explode(weights))
    )
