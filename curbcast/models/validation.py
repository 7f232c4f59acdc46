"""Model evaluation: cross-validation, grid search, backtesting, and feature set comparison.

Every model, including its encoding, is fitted from scratch on rows that precede the ones it is scored on.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise, product

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from curbcast.functions.clock import MICROS_PER_HOUR, instant, week_start
from curbcast.models.catalog import BOOSTED_TREES, CORE_MODELS, FOREST, RIDGE, ModelSpec
from curbcast.models.encoding import finite_inputs_condition
from curbcast.models.training import fit_model, fit_models
from curbcast.operators.panel import collect_distinct_hours
from curbcast.operators.scores import (
    METRICS_SCHEMA,
    PERSISTENCE_MODEL,
    PREVIOUS_COUNT_COL,
    mae,
    compute_regression_metrics,
    rmse,
)
from curbcast.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    filter_splits,
    split_by_quantile,
)
from curbcast.schema import HOUR_COL, SPLIT_COL, ZONE_HOUR_KEY
from curbcast.session import run_concurrently, create_local_dataframe
from curbcast.workspace import materialize

# Candidate values for each hyperparameter, per model family.
Grid = Sequence[tuple[ModelSpec, Mapping[str, Sequence]]]

DEFAULT_GRID: Grid = (
    (RIDGE, {"regParam": (0.01, 0.1, 1.0)}),
    (FOREST, {"maxDepth": (6, 10), "numTrees": (20, 60)}),
    (BOOSTED_TREES, {"maxDepth": (3, 6), "maxIter": (20, 60)}),
)

_CONCURRENT_FOLDS = 3

_FOLD_SCORES_SCHEMA = (
    "fold int, start timestamp, candidate int, model string, train_rows long, scored_rows long,"
    " rmse double, mae double, baseline_rmse double, baseline_mae double"
)


@dataclass(frozen=True)
class Fold:
    """Time series fold: train on rows before `start`, evaluate on [`start`, `end`). Bounds are epoch microseconds."""

    number: int
    start: int
    end: int


def rows_before_test(features: DataFrame) -> DataFrame:
    """Return a materialized feature table's valid train and validation rows, the only ones model selection may use."""
    return filter_splits(split_by_quantile(features), TRAIN, VALIDATION).filter(
        finite_inputs_condition()
    )


def rolling_folds(rows: DataFrame, num_folds: int = 3) -> list[Fold]:
    """Split the distinct hours into `num_folds` + 1 equal blocks; fold k scores block k. Empty blocks are skipped."""
    hours = collect_distinct_hours(rows)
    boundaries = [
        -(-block * len(hours) // (num_folds + 1)) for block in range(1, num_folds + 2)
    ]
    blocks = enumerate(pairwise(boundaries), start=1)
    return [
        Fold(number, hours[start], hours[end - 1] + 1)
        for number, (start, end) in blocks
        if start < end
    ]


def weekly_folds(rows: DataFrame, min_history_hours: int = 24) -> list[Fold]:
    """Return one fold per non-empty week that starts at least `min_history_hours` after the earliest row."""
    weeks = sorted(
        rows.groupBy(F.unix_micros(week_start(HOUR_COL)))
        .agg(F.unix_micros(F.min(HOUR_COL)))
        .collect()
    )
    starts = [
        start
        for start, _ in weeks
        if start >= weeks[0][1] + min_history_hours * MICROS_PER_HOUR
    ]
    return [
        Fold(number, start, start + 7 * 24 * MICROS_PER_HOUR)
        for number, start in enumerate(starts, start=1)
    ]


def score_folds(
    specs: Sequence[ModelSpec], rows: DataFrame, folds: Sequence[Fold]
) -> DataFrame:
    """Return model and persistence baseline metrics on the same rows, per fold and `candidate` (index in `specs`).

    The input is scanned once per fold and candidate, so pass a materialized table.
    """
    spark, hour = rows.sparkSession, F.col(HOUR_COL)
    metric_exprs = (
        F.count("*"),
        rmse(),
        mae(),
        rmse(PREVIOUS_COUNT_COL),
        mae(PREVIOUS_COUNT_COL),
    )

    def score_fold(fold: Fold) -> list[tuple]:
        train_df = rows.filter(hour < instant(fold.start))
        validation_df = rows.filter(
            (hour >= instant(fold.start)) & (hour < instant(fold.end))
        )
        models = fit_models(specs, train_df)
        train_count = train_df.count()
        results = run_concurrently(
            spark,
            lambda model: model.transform(validation_df).agg(*metric_exprs).first(),
            models,
        )
        return [
            (fold.number, fold.start, candidate, spec.name, train_count, *result)
            for candidate, (spec, result) in enumerate(zip(specs, results))
        ]

    # Later folds train on more rows. Submit them first so the slowest one does not become a straggler.
    scores = run_concurrently(spark, score_fold, reversed(folds), _CONCURRENT_FOLDS)[
        ::-1
    ]
    return create_local_dataframe(
        spark, chain.from_iterable(scores), _FOLD_SCORES_SCHEMA
    )


def cross_validate(
    rows: DataFrame, specs: Sequence[ModelSpec] = CORE_MODELS, num_folds: int = 3
) -> DataFrame:
    """Evaluate each model and the persistence baseline on rolling folds, adding each one's `mean_rmse` across folds."""
    scores_df = score_folds(specs, rows, rolling_folds(rows, num_folds))
    baseline_cols = {
        "model": F.lit(PERSISTENCE_MODEL),
        "rmse": F.col("baseline_rmse"),
        "mae": F.col("baseline_mae"),
    }
    scores_df = scores_df.unionByName(
        scores_df.filter(F.col("candidate") == 0).withColumns(baseline_cols)
    )
    mean_rmse = F.avg("rmse").over(Window.partitionBy("model"))
    return scores_df.select(
        "fold",
        "model",
        "train_rows",
        "scored_rows",
        "rmse",
        "mae",
        mean_rmse.alias("mean_rmse"),
    )


def grid_search(
    rows: DataFrame, grid: Grid = DEFAULT_GRID, num_folds: int = 2
) -> DataFrame:
    """Cross-validate every hyperparameter combination in the grid and flag the `best` of each model family.

    `settings` holds the arguments for `ModelSpec.with_settings` as JSON. Ties go to the combination listed first.
    """
    trials = [
        (spec, dict(zip(param_grid, values)))
        for spec, param_grid in grid
        for values in product(*param_grid.values())
    ]
    specs = [spec.with_settings(**params) for spec, params in trials]
    settings = F.get(F.lit([json.dumps(params) for _, params in trials]), "candidate")
    summary_df = (
        score_folds(specs, rows, rolling_folds(rows, num_folds))
        .groupBy("model", "candidate", settings.alias("settings"))
        .agg(
            F.count("*").cast("int").alias("folds"),
            F.avg("rmse").alias("mean_rmse"),
            F.max("rmse").alias("worst_rmse"),
            F.avg("mae").alias("mean_mae"),
            F.avg("baseline_rmse").alias("baseline_rmse"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("model").orderBy("mean_rmse", "candidate")
    )
    return summary_df.withColumns({"place": rank, "best": rank == 1}).drop("candidate")


def backtest_weekly(features: DataFrame, spec: ModelSpec = FOREST) -> DataFrame:
    """Run a weekly expanding-window backtest on a materialized feature table, against the persistence baseline."""
    valid_df = features.filter(finite_inputs_condition(spec.inputs))
    return score_folds([spec], valid_df, weekly_folds(valid_df)).select(
        F.to_date("start").alias("week_start"),
        "train_rows",
        "scored_rows",
        F.col("rmse").alias("model_rmse"),
        F.col("mae").alias("model_mae"),
        "baseline_rmse",
        "baseline_mae",
    )


def compare_feature_sets(
    tables: Mapping[str, DataFrame], spec: ModelSpec = FOREST
) -> DataFrame:
    """Train the same model on each named feature table and return its metrics per `feature_set` and split.

    Only zone-hours that are valid in every table are used, so all models are trained and scored on the same keys.
    """
    tagged_dfs = (
        table.withColumn("feature_set", F.lit(name)) for name, table in tables.items()
    )
    in_all_tables = F.count("*").over(Window.partitionBy(*ZONE_HOUR_KEY)) == len(tables)
    union_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .filter(finite_inputs_condition(spec.inputs))
        .withColumn("in_all", in_all_tables)
    )
    split_df = split_by_quantile(materialize(union_df.filter("in_all"), "feature-sets"))

    def score_feature_set(name: str) -> list[Row]:
        feature_set_df = split_df.filter(F.col("feature_set") == name)
        predictions_df = fit_model(
            spec, filter_splits(feature_set_df, TRAIN)
        ).transform(filter_splits(feature_set_df, VALIDATION, TEST))
        return compute_regression_metrics(
            predictions_df, "feature_set", SPLIT_COL
        ).collect()

    scores = chain.from_iterable(
        run_concurrently(split_df.sparkSession, score_feature_set, tables)
    )
    return create_local_dataframe(
        split_df.sparkSession,
        scores,
        f"feature_set string, split string, {METRICS_SCHEMA}",
    )
