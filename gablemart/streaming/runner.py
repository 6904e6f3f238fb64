"""Helpers for running streaming queries until all available input is processed."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.dates import month_index
from gablemart.plans.warehouse.keys import keyed
from gablemart.sources.tables import stream_input
from gablemart.storage.tables import AppendTable, KeyedTable
from gablemart.storage.workspace import scratch_scope


def read_keyed_stream(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a source as a stream, keeping rows with a valid ``zip`` and ``month_start``."""
    return keyed(stream_input(spark, data_dir, source), source)


def batch_label(batch_id: int) -> str:
    """Return the load label that identifies a micro-batch's writes to a table."""
    return f"batch-{batch_id}"


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    name: str,
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID.

    Aggregations emit only updated rows. After a restart, an uncommitted batch is replayed with the
    same ID and rows.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], out_dir: str, name: str
) -> DataFrame:
    """Upsert each micro-batch's updated rows into the table ``name`` and return its contents."""
    table = KeyedTable(agg_df.sparkSession, f"{out_dir}/{name}", keys)
    run_batches(
        agg_df,
        lambda df, batch_id: table.upsert(df, batch_label(batch_id)),
        out_dir,
        name,
    )
    return table.read()


class MonthlyLog(AppendTable):
    """An append-only log of a stream's rows, partitioned by load and by month of ``time_col``.

    Lookups are pruned to the months a micro-batch covers, including those of late-arriving rows.
    """

    def __init__(self, df: DataFrame, path: str, time_col: str):
        super().__init__(df.sparkSession, path, df.schema)
        self._time = F.col(time_col)

    def add(self, df: DataFrame, label: str) -> None:
        """Append a micro-batch unless its label has already been written."""
        self.append(
            df.withColumn("month", _month_partition(self._time)),
            label,
            folder_by=["month"],
        )

    def around(
        self, df: DataFrame, label: str, window: timedelta = timedelta()
    ) -> DataFrame:
        """Read other batches' rows from month partitions within ``window`` of any row in ``df``."""
        month_range = F.sequence(
            _month_partition(self._time - window), _month_partition(self._time + window)
        )
        months = [
            month for (month,) in df.select(F.explode(month_range)).distinct().collect()
        ]
        history_df = self.read_other_loads(label, "month int")
        return history_df.filter(F.col("month").isin(months)).drop("month")


def _month_partition(event_time: Column) -> Column:
    return F.coalesce(month_index(event_time), F.lit(0))
