"""Reading values out of ML vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_vector_element(vector: Column | str, position: Column | int) -> Column:
    """The value at a 0-based position. A sparse vector is searched, not expanded to its full width."""
    parts = F.unwrap_udt(vector)
    position = F.lit(position)
    stored_at = F.when(parts["indices"].isNull(), position).otherwise(
        F.array_position(parts["indices"], position) - 1
    )
    return F.coalesce(F.get(parts["values"], stored_at.cast("int")), F.lit(0.0))
