"""Export predictions, metrics tables and the run summary for reports and dashboards."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.sources.files import write_text

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_predictions(
    predictions_df: DataFrame, path: str, num_files: int = 1
) -> DataFrame:
    """Overwrite the predictions as `num_files` Parquet files. Repartitioning preserves scoring parallelism."""
    return write_table(predictions_df.repartition(num_files), path)


def write_metrics_csv(report_df: DataFrame, path: str) -> None:
    """Overwrite a small report, such as a leaderboard, as one CSV file with a header, preserving row order."""
    report_df.coalesce(1).write.mode("overwrite").csv(
        path, header=True, timestampFormat=_TIMESTAMP_FORMAT
    )


def write_summary_json(summary_df: DataFrame, path: str) -> None:
    """Write a one-row summary as one indented JSON document, keeping nested and null fields."""
    options = {"timestampFormat": _TIMESTAMP_FORMAT, "ignoreNullFields": "false"}
    (document,) = summary_df.select(F.to_json(F.struct("*"), options)).first()
    write_text(
        summary_df.sparkSession, path, json.dumps(json.loads(document), indent=2) + "\n"
    )
