"""Feature importance and calibration diagnostics for fitted models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.functions.keys import SEED, deterministic_uniform
from curbcast.models.encoding import (
    ZONE_INDEX,
    ZONE_ONE_HOT,
    find_stage,
    input_columns,
    filter_scorable_rows,
)
from curbcast.operators.sampling import sample_exact, sample_fraction
from curbcast.operators.scores import rmse
from curbcast.schema import COUNT_COL, PREDICTION_COL, ZONE_COL, ZONE_HOUR_KEY
from curbcast.session import create_local_dataframe
from curbcast.workspace import materialize

# Sample size for the calibration charts of the kernel and neural models.
CALIBRATION_POINTS = 5_000

# Approximate size of the random groups within which values are permuted.
_ROWS_PER_PERMUTATION_GROUP = 10_000

_IMPORTANCE_SCHEMA = "place int, feature string, imp double"


def feature_importance(
    spark: SparkSession, model: PipelineModel, size: int = 15
) -> DataFrame:
    """Return the top `size` features by importance, with columns `place`, `feature` and `imp`.

    For tree models, `imp` is the feature's share of the total squared error reduction. For the linear model, it is
    the absolute coefficient of the scaled feature. Other models return no rows; use `permutation_importance` instead.
    """
    regressor = model.stages[-1]
    if hasattr(type(regressor), "featureImportances"):
        importances = regressor.featureImportances.toArray()
    elif hasattr(type(regressor), "coefficients"):
        importances = abs(regressor.coefficients.toArray())
    else:
        return create_local_dataframe(spark, [], _IMPORTANCE_SCHEMA)
    top_features = sorted(
        zip(_get_feature_names(model), importances, strict=True),
        key=lambda x: (-x[1], x[0]),
    )[:size]
    ranked_rows = ((rank, *entry) for rank, entry in enumerate(top_features, start=1))
    return create_local_dataframe(spark, ranked_rows, _IMPORTANCE_SCHEMA)


def linear_terms(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a linear model's intercept and each feature's unscaled coefficient, standard deviation and importance."""
    regressor = model.stages[-1]
    stddevs = find_stage(model, StandardScalerModel).std.toArray()
    terms = [("intercept", regressor.intercept, None, None)]
    for name, scaled_coef, std in zip(
        _get_feature_names(model),
        regressor.coefficients.toArray(),
        stddevs,
        strict=True,
    ):
        coefficient = scaled_coef / std if std else 0.0
        terms.append((name, coefficient, std, abs(coefficient) * std))
    return create_local_dataframe(
        spark, terms, "term string, coefficient double, input_std double, imp double"
    )


def permute_values(df: DataFrame, values: Column, seed: int = SEED) -> DataFrame:
    """Add a `donated` column containing a random permutation of `values` across rows.

    Rows are randomly grouped and ordered, then values are cyclically shifted by one within each group. Every other
    row is equally likely to be the source. This requires one shuffle and no global sort.
    """
    num_groups = 1 + df.count() // _ROWS_PER_PERMUTATION_GROUP
    randomized_df = df.withColumn("draw", deterministic_uniform(ZONE_HOUR_KEY, seed))
    window = Window.partitionBy(F.floor(F.col("draw") * num_groups)).orderBy(
        "draw", *ZONE_HOUR_KEY
    )
    permuted_values = F.coalesce(
        F.lead("own").over(window), F.first("own").over(window)
    )
    return (
        randomized_df.withColumn("own", values)
        .withColumn("donated", permuted_values)
        .drop("draw", "own")
    )


def permutation_importance(
    model: PipelineModel, df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the increase in RMSE when each feature is permuted individually across the scorable rows.

    Each row is exploded into one variant per feature plus an unchanged baseline, so only one scoring pass is needed.
    """
    input_cols = input_columns(model)

    def build_variant(feature: str | None) -> Column:
        values = (
            F.col(f"donated.{name}" if name == feature else name).alias(name)
            for name in input_cols
        )
        is_changed = (
            ~F.col(f"donated.{feature}").eqNullSafe(F.col(feature))
            if feature
            else F.lit(False)
        )
        return F.struct(
            F.lit(feature).cast("string").alias("feature"),
            is_changed.alias("changed"),
            *values,
        )

    permuted_df = permute_values(
        filter_scorable_rows(model, df), F.struct(*input_cols), seed
    )
    variants = permuted_df.select(
        COUNT_COL, F.inline(F.array(*map(build_variant, [None, *input_cols])))
    )
    rmse_df = (
        model.transform(variants)
        .groupBy("feature")
        .agg(rmse().alias("rmse"), F.max("changed").alias("changed"))
    )
    base_rmse = F.max(F.when(F.col("feature").isNull(), F.col("rmse"))).over(
        Window.partitionBy()
    )
    shuffled_rmse = F.when(F.col("changed"), F.col("rmse")).otherwise(base_rmse)
    comparison_df = rmse_df.select(
        "feature", base_rmse.alias("base_rmse"), shuffled_rmse.alias("shuffled_rmse")
    )
    return comparison_df.dropna(subset=["feature"]).withColumn(
        "imp", F.col("shuffled_rmse") - F.col("base_rmse")
    )


def predicted_vs_actual(
    model: PipelineModel,
    df: DataFrame,
    fraction: float = 0.2,
    seed: int = SEED,
    size: int | None = None,
) -> DataFrame:
    """Sample actual and predicted counts for a calibration chart, with their overall maximum as `axis_max`.

    Samples approximately `fraction` of the scorable rows, or exactly `size` rows if `size` is given.
    """
    scorable = filter_scorable_rows(model, df)
    sample = (
        sample_fraction(scorable, fraction, seed=seed)
        if size is None
        else sample_exact(scorable, size, seed=seed)
    )
    points = materialize(
        model.transform(sample).select(*ZONE_HOUR_KEY, COUNT_COL, PREDICTION_COL),
        "calibration",
    )
    return points.withColumn(
        "axis_max", points.agg(F.max(F.greatest(COUNT_COL, PREDICTION_COL))).scalar()
    )


def _get_feature_names(model: PipelineModel) -> list[str]:
    """Return the feature names in feature vector order."""
    names = []
    for column in find_stage(model, VectorAssembler).getInputCols():
        if column == ZONE_ONE_HOT:
            names += [
                f"zone_{zone}"
                for zone in (*find_stage(model, StringIndexerModel).labels, "unknown")
            ]
        else:
            names.append(ZONE_COL if column == ZONE_INDEX else column)
    return names
