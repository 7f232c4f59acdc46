"""Queries for encoded model inputs, expanded into columns, and baseline forecast metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.encoding import Encoding, encoded_columns, summarize_zone_index
from curbcast.operators.scores import evaluate_baselines
from curbcast.operators.splits import TEST, VALIDATION, filter_splits
from curbcast.queries.features import split_by_row_quantile
from curbcast.schema import COUNT_COL, SPLIT_COL, ZONE_HOUR_KEY

LABELLED_ROW_COLUMNS = (*ZONE_HOUR_KEY, SPLIT_COL, COUNT_COL)


def naive_baseline_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate persistence and three other naive baselines on the validation and test splits."""
    return evaluate_baselines(
        filter_splits(split_by_row_quantile(spark, sf_dir), VALIDATION, TEST)
    )


def zone_numbering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index zones by frequency in the training split, reserving one extra index for unknown zones."""
    return summarize_zone_index(split_by_row_quantile(spark, sf_dir))


def tree_input_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tree model inputs: the zone index and 12 unscaled features."""
    return encoded_columns(
        split_by_row_quantile(spark, sf_dir), Encoding.TREE, LABELLED_ROW_COLUMNS
    )


def linear_input_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the linear model inputs: the one-hot zone and 12 features, scaled by training standard deviation."""
    return encoded_columns(
        split_by_row_quantile(spark, sf_dir), Encoding.LINEAR, LABELLED_ROW_COLUMNS
    )


def standardized_input_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 13 standardized features used by the kernel SVR and the neural network."""
    return encoded_columns(
        split_by_row_quantile(spark, sf_dir), Encoding.DENSE, LABELLED_ROW_COLUMNS
    )
