"""Tests for the training order of cross-validation folds."""

from unittest.mock import Mock

from pyspark.sql import functions as F

from curbcast.functions.clock import MICROS_PER_HOUR
from curbcast.models import catalog, validation
from curbcast.operators.scores import persistence_forecast
from curbcast.schema import COUNT_COL, HOUR_COL


def test_largest_fold_trains_first_and_scores_stay_in_chronological_order(
    spark, monkeypatch
):
    columns = {
        HOUR_COL: F.timestamp_seconds(F.col("id") * 3600),
        COUNT_COL: F.col("id"),
        "lag_1h": F.col("id") - 1,
    }
    folds = [
        validation.Fold(hour, hour * MICROS_PER_HOUR, (hour + 1) * MICROS_PER_HOUR)
        for hour in (1, 2, 3)
    ]
    mock_fit = Mock(return_value=[Mock(transform=persistence_forecast)])
    monkeypatch.setattr(validation, "fit_models", mock_fit)
    monkeypatch.setattr(validation, "_CONCURRENT_FOLDS", 1)
    scores = validation.score_folds(
        [catalog.FOREST], spark.range(4).withColumns(columns), folds
    ).collect()
    assert [call.args[1].count() for call in mock_fit.call_args_list] == [3, 2, 1]
    assert [(row.fold, row.train_rows) for row in scores] == [(1, 1), (2, 2), (3, 3)]
