"""Incremental refresh of the fact table.

The input is divided into logical partitions: the sales or listings of one batch in one Parquet
file, all appraisals, and the whole value index. A partition's ID (``part``) changes whenever its
files do. Per-partition subtotals and a ledger of merged partitions are stored with the fact table.

Each run compares the input with the ledger and reads measures from new files only. It then
re-aggregates only the ZIP-years affected by added or removed partitions. As a result, late-arriving
rows are included, a rewritten file replaces its earlier version, and every step is idempotent.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.operators.joins import drop_last_row, union_all
from gablemart.operators.reshape import suffix_columns
from gablemart.operators.rollup import Measure, merge_subtotals, compute_subtotals
from gablemart.plans.history.deliveries import batch_index
from gablemart.plans.quality.gate import check_rows
from gablemart.plans.warehouse import fact
from gablemart.plans.warehouse.inputs import value_cells
from gablemart.plans.warehouse.keys import ZIP_YEAR, keyed
from gablemart.plans.warehouse.yearly import (
    aggregate_yearly_appraisals,
    aggregate_yearly_index,
)
from gablemart.sources.tables import read_input
from gablemart.storage.tables import KeyedTable, Table
from gablemart.storage.workspace import materialize, resolve_output_folder

MONTHLY_CUTOFFS = (datetime(2022, 11, 1), datetime(2022, 12, 1), datetime(2023, 1, 1))

# Spark sizes tasks and broadcasts by compressed bytes, but subtotal rows are mostly null and about
# 20x larger in memory. Merges are sized by row count instead, which does not affect the result.
SUBTOTALS_PER_TASK = 250_000
MAX_BROADCAST_KEYS = 1_000_000

# Incremental sources map to (table, batch timestamp column); full-refresh ones to their tables.
_INCREMENTAL_SOURCES = {
    fact.SALE_SUFFIX: ("sale_periods", "last_updated"),
    fact.LISTING_SUFFIX: ("listing_months", "landed_at"),
}
_FULL_REFRESH_SOURCES = {
    fact.APPRAISAL_SUFFIX: ("appraisals", "tract_map", "tract_zip"),
    fact.INDEX_SUFFIX: ("home_values",),
}


def _get_fact_measures(*sources: str) -> list[Measure]:
    """Return the measures of the given sources, renamed to their fact table column names."""
    return [
        replace(m, name=m.name + s) for s in sources for m in fact.SOURCE_MEASURES[s]
    ]


class _InputPartitions:
    """The logical input partitions currently in a data directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        cutoffs: Sequence[datetime],
        closed_only: bool,
    ):
        def read_with_metadata(table: str) -> DataFrame:
            return read_input(spark, data_dir, table).selectExpr(
                "*",
                "unix_millis(_metadata.file_modification_time) AS modified",
                "xxhash64(_metadata.file_path, _metadata.file_size) AS file",
            )

        self._undated = {
            source: list(map(read_with_metadata, tables))
            for source, tables in _FULL_REFRESH_SOURCES.items()
        }
        self._dated = {}
        for source, (table, time_col) in _INCREMENTAL_SOURCES.items():
            df = read_with_metadata(table).withColumn(
                "last_batch", batch_index(time_col, cutoffs)
            )
            if source == fact.LISTING_SUFFIX:
                df = drop_last_row(df, "source_file", "line_no")
            self._dated[source] = df.filter(
                f"last_batch < {len(cutoffs) + (not closed_only)}"
            )

    def listed(self) -> DataFrame:
        """List the partitions, one row per ``part``, without reading any measure columns."""
        by_source = {}
        for source, (_, time_col) in _INCREMENTAL_SOURCES.items():
            fingerprint_sql = f"xxhash64(file, modified, last_batch, count(*), min({time_col}), max({time_col}))"
            per_file = self._dated[source].groupBy("file", "modified", "last_batch")
            by_source[source] = per_file.agg(F.expr(fingerprint_sql).alias("part"))
        for source, tables in self._undated.items():
            file_versions = union_all(
                df.select("file", "modified") for df in tables
            ).distinct()
            fingerprint_sql = (
                f"xxhash64('{source}', bit_xor(xxhash64(file, modified))) AS part"
            )
            by_source[source] = file_versions.selectExpr(
                fingerprint_sql, "0 AS last_batch"
            )
        return union_all(
            by_source[source].withColumn("source", F.lit(source))
            for source in by_source
        )

    def figures(
        self, partitions: DataFrame, min_mtimes: Mapping[str, int | None]
    ) -> DataFrame:
        """Compute subtotals for ``partitions``. Each of their sources must be in ``min_mtimes``."""
        (home_values,) = self._undated[fact.INDEX_SUFFIX]
        yearly = {
            fact.APPRAISAL_SUFFIX: aggregate_yearly_appraisals(
                *self._undated[fact.APPRAISAL_SUFFIX]
            ),
            fact.INDEX_SUFFIX: aggregate_yearly_index(value_cells(home_values)),
        }
        subtotal_dfs = [
            suffix_columns(df, ZIP_YEAR, source)
            .filter(F.lit(source in min_mtimes))
            .withColumn(
                "part",
                partitions.filter(F.col("source") == source).select("part").scalar(),
            )
            .withColumn("last_batch", F.lit(0))
            for source, df in yearly.items()
        ]
        for source, (table, _) in _INCREMENTAL_SOURCES.items():
            recent = self._dated[source].filter(
                F.col("modified") >= min_mtimes.get(source)
            )
            df = keyed(recent, table).withColumn("year", F.year("month_start"))
            partition_keys = ["file", "last_batch"]
            subtotals = compute_subtotals(
                df, [*ZIP_YEAR, *partition_keys], _get_fact_measures(source)
            )
            subtotal_dfs.append(
                subtotals.join(
                    partitions.select("part", *partition_keys), partition_keys
                ).drop("file")
            )
        return union_all(subtotal_dfs)


class IncrementalFactTable:
    """A stored fact table that is updated incrementally as its input changes."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ZIP_YEAR)
        self._subtotals = KeyedTable(spark, f"{path}_subtotals", [*ZIP_YEAR, "part"])
        self._ledger = Table(spark, f"{path}_ledger")

    def catch_up(
        self, data_dir: str, cutoffs: Sequence[datetime], closed_only: bool
    ) -> None:
        """Merge changes from the data directory, one batch at a time.

        Each cutoff closes a batch. All later rows form a final one, unless ``closed_only`` is set.
        """
        inputs = _InputPartitions(self.table.spark, data_dir, cutoffs, closed_only)
        partitions = self._compare(inputs.listed())
        changed = partitions.filter("NOT (is_offered AND is_merged)")
        change_summary = changed.groupBy("source").agg(
            F.expr("collect_set(last_batch) AS batches"),
            F.expr("any(is_offered) AS has_new"),
            F.expr("any(NOT is_offered) AS has_vanished"),
            F.expr("min(modified) AS oldest_file"),
        )
        if not (source_changes := change_summary.collect()):
            return
        # Write the ledger first, so partitions deleted after an interrupted run still get removed.
        self._note(partitions, merged_up_to=-1)
        min_mtimes = {
            row.source: row.oldest_file for row in source_changes if row.has_new
        }
        self._subtotals.upsert(
            inputs.figures(changed.filter("is_offered"), min_mtimes), "new"
        )
        for batch_no in sorted(
            {batch for row in source_changes for batch in row.batches}
        ):
            active = partitions.filter(
                f"IF(last_batch <= {batch_no}, is_offered, is_merged)"
            )
            self._merge(
                changed.filter(f"last_batch = {batch_no}"), active, f"batch-{batch_no}"
            )
            self._note(partitions, merged_up_to=batch_no)
        if any(row.has_vanished for row in source_changes):
            stale = self._subtotals.read(only=partitions.filter("NOT is_offered"))
            self._subtotals.upsert(
                stale.withColumn(KeyedTable.REMOVED, F.lit(True)), "vanished"
            )

    def read(self) -> DataFrame:
        """Read the fact table, including the ``last_batch`` that contributed to each row."""
        return self.table.read().select(*fact.FACT_COLUMNS, "last_batch")

    def _compare(self, input_partitions: DataFrame) -> DataFrame:
        """Flag input and ledger partitions with ``is_offered`` (in the input) and ``is_merged``."""
        dfs = [
            input_partitions.selectExpr("*", "true AS is_offered", "false AS is_merged")
        ]
        if self._ledger.exists():
            dfs.append(self._ledger.read().withColumn("is_offered", F.lit(False)))
        state_aggs = [
            F.max(c).alias(c) for c in ("file", "modified", "is_offered", "is_merged")
        ]
        return materialize(
            union_all(dfs).groupBy("part", "source", "last_batch").agg(*state_aggs)
        )

    def _note(self, partitions: DataFrame, merged_up_to: int) -> None:
        is_merged_sql = (
            f"is_offered AND (is_merged OR last_batch <= {merged_up_to}) AS is_merged"
        )
        pending_or_merged = partitions.filter(
            f"is_offered OR last_batch > {merged_up_to}"
        )
        self._ledger.write(
            pending_or_merged.selectExpr("part", "source", "last_batch", is_merged_sql)
        )

    def _merge(self, changed: DataFrame, active: DataFrame, label: str) -> None:
        """Upsert ZIP-years affected by ``changed`` partitions, recomputed from ``active`` ones.

        Rows are repartitioned by key before aggregation. Keys are unique within an input partition,
        so map-side aggregation would hold nearly every row of a task's files in memory.
        """
        all_subtotals = self._subtotals.read_all_writes()
        parallelism = self.table.spark.sparkContext.defaultParallelism
        num_tasks = max(
            parallelism, math.ceil(all_subtotals.count() / SUBTOTALS_PER_TASK)
        )
        keys = all_subtotals.join(changed, "part", "semi").select(ZIP_YEAR)
        affected_keys = keys.repartition(num_tasks, *ZIP_YEAR)
        join_strategy = (
            "broadcast" if keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
        )
        key_filter = affected_keys.distinct().hint(join_strategy)
        active_subtotals = self._subtotals.read(only=key_filter).join(
            active, "part", "semi"
        )
        repartitioned = union_all([active_subtotals, affected_keys]).repartition(
            num_tasks, *ZIP_YEAR
        )
        passthrough_cols = [
            *(measure.name for measure in _get_fact_measures(*_FULL_REFRESH_SOURCES)),
            "last_batch",
        ]
        passthrough_aggs = [F.max(name).alias(name) for name in passthrough_cols]
        updates = merge_subtotals(
            repartitioned,
            ZIP_YEAR,
            _get_fact_measures(*_INCREMENTAL_SOURCES),
            *passthrough_aggs,
        )
        self.table.upsert(
            updates.withColumn(KeyedTable.REMOVED, F.isnull("last_batch")), label
        )


def fact_monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS,
    closed_only: bool = False,
    enforce: bool = False,
) -> DataFrame:
    """Write the fact table as of the first cutoff, then merge each later batch into it.

    Rerun to merge newly arrived data or to resume an interrupted run. The cutoffs may change
    between runs. ``closed_only`` defers rows at or after the last cutoff to a later run.
    """
    fact_table = IncrementalFactTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/house_price_refreshed"
    )
    fact_table.catch_up(data_dir, cutoffs, closed_only)
    check_rows(fact_table.table.path, fact_table.read, enforce)
    return fact_table.read()
