"""Three feature encodings that convert rows to model input vectors. Each is fitted on training data only.

All encodings drop rows with a null, NaN or infinite numeric input.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.functions.vectors import get_vector_element
from curbcast.models.standardizer import Standardizer, StandardizerModel
from curbcast.operators.splits import TRAIN, filter_splits
from curbcast.schema import (
    CALENDAR_COLUMNS,
    LAG_FEATURE_COLUMNS,
    MEAN_COLUMNS,
    SPLIT_COL,
    ZONE_COL,
)

# The numeric inputs, in vector order after the zone, and the subset available before the target hour starts.
NUMERIC_INPUTS = (*CALENDAR_COLUMNS, *MEAN_COLUMNS, *LAG_FEATURE_COLUMNS)
KNOWN_IN_ADVANCE = (*CALENDAR_COLUMNS, *LAG_FEATURE_COLUMNS)

FEATURES = "features"
ZONE_INDEX = "zone_index"
ZONE_ONE_HOT = "zone_indicators"


class Encoding(Enum):
    """How the zone and the numeric inputs are assembled into a feature vector."""

    TREE = "the zone as an unordered category, then the numeric inputs unchanged"
    LINEAR = "one indicator per zone, then the numeric inputs, all divided by their sample deviation"
    DENSE = "the zone id as a number, then the numeric inputs, all standardized; null zones are skipped"


def finite_inputs_condition(input_cols: Sequence[str] = NUMERIC_INPUTS) -> str:
    """Build a SQL predicate that checks that all `input_cols` are finite."""
    return " AND ".join(f"abs(double(`{name}`)) < double('inf')" for name in input_cols)


def fit_zone_index(train_df: DataFrame) -> StringIndexerModel:
    """Index the n zones from 0 by descending training frequency, ties alphabetically. Null and unseen zones get n."""
    return StringIndexer(
        inputCol=ZONE_COL, outputCol=ZONE_INDEX, handleInvalid="keep"
    ).fit(train_df)


def zone_cardinality(zone_indexer: StringIndexerModel) -> int:
    """Return the number of zone indices, including the extra bucket for null and unseen zones."""
    return len(zone_indexer.labels) + 1


def fit_encoding(
    train_df: DataFrame,
    encoding: Encoding,
    input_cols: Sequence[str] = NUMERIC_INPUTS,
    zone_indexer: StringIndexerModel | None = None,
) -> PipelineModel:
    """Fit the stages that add the `features` column, reusing a fitted `zone_indexer` if provided."""
    if encoding is Encoding.DENSE:
        columns = [ZONE_COL, *input_cols]
        stages = [
            _finite_filter_stage(columns),
            Standardizer(inputCols=columns, outputCol=FEATURES),
        ]
    else:
        zone_indexer = zone_indexer or fit_zone_index(train_df)
        vector_stages = (
            _tree_stages(input_cols)
            if encoding is Encoding.TREE
            else _linear_stages(input_cols)
        )
        stages = [_finite_filter_stage(input_cols), zone_indexer, *vector_stages]
    return Pipeline(stages=stages).fit(train_df)


def find_stage(
    model: PipelineModel, stage_type: type | tuple[type, ...]
) -> Transformer:
    """Return the first stage of the given type in a fitted pipeline."""
    return next(stage for stage in model.stages if isinstance(stage, stage_type))


def input_columns(model: PipelineModel) -> list[str]:
    """Return the feature table columns that a fitted pipeline reads, starting with the zone."""
    assembled_cols = find_stage(
        model, (VectorAssembler, StandardizerModel)
    ).getInputCols()
    return [
        ZONE_COL,
        *(
            name
            for name in assembled_cols
            if name not in (ZONE_COL, ZONE_INDEX, ZONE_ONE_HOT)
        ),
    ]


def filter_scorable_rows(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return the rows that a fitted pipeline would score."""
    return model.stages[0].transform(df)


def summarize_zone_index(df: DataFrame) -> DataFrame:
    """Return each zone's training row count, `zone_index`, and whether it appears in the train split (`known`)."""
    zones = df.groupBy(ZONE_COL).agg(
        F.count_if(F.col(SPLIT_COL) == TRAIN).alias("train_rows")
    )
    indexed_zones = fit_zone_index(filter_splits(df, TRAIN)).transform(zones)
    is_known = F.col(ZONE_COL).isNotNull() & (F.col("train_rows") > 0)
    return indexed_zones.select(
        ZONE_COL,
        "train_rows",
        _zone_index_as_int().alias(ZONE_INDEX),
        is_known.alias("known"),
    )


def encoded_columns(
    df: DataFrame, encoding: Encoding, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Fit an encoding on the train split and return all rows with `passthrough_cols`, then one column per vector slot.

    For one-hot encoded zones, only the active indicator is included, as `zone_slot` and `zone_value`.
    """
    encoder = fit_encoding(filter_splits(df, TRAIN), encoding)
    if encoding is Encoding.DENSE:
        names = ("zone_value", *NUMERIC_INPUTS)
        return encoder.transform(df).select(
            *passthrough_cols,
            *(F.col(FEATURES)[index].alias(name) for index, name in enumerate(names)),
        )

    encoded = encoder.transform(df)
    num_features = encoded.schema[
        find_stage(encoder, VectorAssembler).getOutputCol()
    ].metadata["ml_attr"]["num_attrs"]
    if encoding is Encoding.TREE:
        zone_cols = [_zone_index_as_int().alias(ZONE_INDEX)]
    else:
        active_indicator = get_vector_element(FEATURES, _zone_index_as_int())
        zone_cols = [
            F.lit(num_features).alias("width"),
            _zone_index_as_int().alias("zone_slot"),
            active_indicator.alias("zone_value"),
        ]
    slots = enumerate(NUMERIC_INPUTS, start=num_features - len(NUMERIC_INPUTS))
    return encoded.select(
        *passthrough_cols,
        *zone_cols,
        *(get_vector_element(FEATURES, index).alias(name) for index, name in slots),
    )


def _zone_index_as_int() -> Column:
    return F.col(ZONE_INDEX).cast("int")


def _finite_filter_stage(columns: Sequence[str]) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT * FROM __THIS__ WHERE {finite_inputs_condition(columns)}"
    )


def _linear_stages(input_cols: Sequence[str]) -> list:
    return [
        OneHotEncoder(inputCol=ZONE_INDEX, outputCol=ZONE_ONE_HOT, dropLast=False),
        VectorAssembler(inputCols=[ZONE_ONE_HOT, *input_cols], outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol=FEATURES),
    ]


def _tree_stages(input_cols: Sequence[str]) -> list:
    return [VectorAssembler(inputCols=[ZONE_INDEX, *input_cols], outputCol=FEATURES)]
