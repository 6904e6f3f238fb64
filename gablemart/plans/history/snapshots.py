"""Point-in-time snapshots of the yearly sales measures."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.operators.profile import diff_measures
from gablemart.operators.rollup import merge_subtotals, compute_subtotals
from gablemart.plans.history.deliveries import batch_index
from gablemart.plans.warehouse.keys import ZIP_YEAR, keyed
from gablemart.plans.warehouse.yearly import SALE_MEASURES
from gablemart.sources.tables import read_input
from gablemart.storage.tables import SnapshotTable
from gablemart.storage.workspace import materialize, resolve_output_folder

YEARLY_RUNS = (datetime(2022, 1, 1), datetime(2023, 1, 1), datetime(2024, 1, 1))


def _sales_as_of(sales: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Compute yearly sales as of each cutoff (earliest first) and as of now, in a single scan."""
    batched = keyed(sales, "sale_periods").withColumns(
        {"year": F.year("period_end"), "delivery": batch_index("last_updated", cutoffs)}
    )
    subtotals = materialize(
        compute_subtotals(batched, [*ZIP_YEAR, "delivery"], SALE_MEASURES)
    )
    columns = [*ZIP_YEAR, *(measure.name for measure in SALE_MEASURES)]
    return [
        merge_subtotals(
            subtotals.filter(f"delivery <= {batch_no}"), ZIP_YEAR, SALE_MEASURES
        ).select(columns)
        for batch_no in range(len(cutoffs) + 1)
    ]


def write_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Write one snapshot of the yearly sales measures per run and return the full history.

    The last run is treated as current and includes every row. Earlier runs are backfilled from
    the rows released before their run time.
    """
    history = SnapshotTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/sales_zip_year_history"
    )
    sales = read_input(spark, data_dir, "sale_periods")
    run_times = sorted(run_times)
    for run_time, snapshot in zip(run_times, _sales_as_of(sales, run_times[:-1])):
        history.write(snapshot, run_time)
    return history.read_history()


def snapshot_diff(
    spark: SparkSession, data_dir: str, since: datetime = YEARLY_RUNS[0]
) -> DataFrame:
    """Return the yearly sales measures that have been added or restated since a point in time."""
    old, new = _sales_as_of(read_input(spark, data_dir, "sale_periods"), [since])
    return diff_measures(old, new, ZIP_YEAR)
