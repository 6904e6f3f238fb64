"""Helpers for inspecting query plans and forcing large-input code paths on small inputs."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

_LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.gablemart.maxGroupRows": "20",
}


@contextmanager
def large_input_paths(spark: SparkSession) -> Iterator[None]:
    """Temporarily force the code paths used for large inputs.

    Uses many partitions and Arrow batches, shuffle joins, size checks on lookup tables,
    and a hot-key threshold of 20 rows.
    """
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("gablemart.operators.joins.SMALL_SIDE_BYTES", 0)
        patch.setattr("gablemart.operators.spatial.MAX_BROADCAST_BOXES", 17)
        for key, value in _LARGE_INPUT_SETTINGS.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in _LARGE_INPUT_SETTINGS:
                spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
