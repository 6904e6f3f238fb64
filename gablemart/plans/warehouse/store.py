"""The three warehouse tables and the pipeline that builds and validates them."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from gablemart.operators.profile import profile_columns
from gablemart.plans.quality.gate import TableCheck, check_table
from gablemart.plans.warehouse import yearly
from gablemart.plans.warehouse.dimension import dimension_rows, select_dimension_columns
from gablemart.plans.warehouse.fact import combine_yearly_sources, build_yearly_fact
from gablemart.plans.warehouse.inputs import Inputs, filter_us_places
from gablemart.plans.warehouse.keys import quarantine
from gablemart.session import run_concurrently, create_report_df
from gablemart.storage import files
from gablemart.storage.tables import Table

STAGING_TABLE = "zip_uad_table"
FACT_TABLE = "house_price_table"
DIMENSION_TABLE = "zipcode_table"

_VALIDATED_MARKER = "_VALIDATED"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildResult:
    """The action taken per table (``built`` or ``kept``) and the final quality check results."""

    actions: dict[str, str]
    checks: dict[str, TableCheck]

    @property
    def passed(self) -> bool:
        """Whether all checked tables passed the quality gate."""
        return all(check.passed for check in self.checks.values())


@dataclass(frozen=True)
class _TableBuildTask:
    """The build steps for one final table.

    ``store`` also calls the key validation steps in ``screenings``, which are cached to run once.
    """

    screenings: Sequence[Callable[[], object]]
    store: Callable[[], BuildResult]


class Warehouse:
    """The staging, fact and dimension tables in one warehouse folder.

    ``strict`` raises on an unparseable key before any table is overwritten. ``enforce`` raises if a
    table fails the quality gate; otherwise the failure is only reported. ``legacy_labels`` writes
    the dimension with the labels used by earlier versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        strict: bool = False,
        enforce: bool = False,
        legacy_labels: bool = False,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.strict = strict
        self.enforce = enforce
        self.legacy_labels = legacy_labels
        self.tables = {
            n: Table(spark, f"{folder}/{n}")
            for n in (STAGING_TABLE, FACT_TABLE, DIMENSION_TABLE)
        }

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a warehouse table."""
        return self.tables[name].read()

    def register_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def stage_appraisals(
        self,
        appraisals: DataFrame,
        tract_map: DataFrame,
        tract_zip: DataFrame,
        force: bool = False,
    ) -> bool:
        """Stage yearly appraisals if absent or ``force`` is set. Return True if written."""
        return self.tables[STAGING_TABLE].write_if_absent(
            lambda: yearly.aggregate_yearly_appraisals(
                appraisals, tract_map, tract_zip
            ),
            force,
        )

    def build_fact(self, inputs: Inputs, force: bool = False) -> BuildResult:
        """Stage the appraisals, then overwrite and validate the fact table."""
        return self._run(self._fact_branch(inputs, force))

    def build_dimension(
        self, postal_places: DataFrame, dimension_df: DataFrame
    ) -> BuildResult:
        """Overwrite and validate the dimension, given ``dimension_rows`` for ``postal_places``."""
        return self._run(self._dimension_branch(postal_places, lambda: dimension_df))

    def build(self, inputs: Inputs, force: bool = False) -> BuildResult:
        """Build and validate the fact and dimension tables concurrently.

        A completed staging table is reused unless ``force`` is set, so this also resumes an
        interrupted run. Validation markers are written only if both tables pass.
        """
        get_dimension_df = partial(
            dimension_rows, inputs.postal_places, inputs.value_places
        )
        result = self._run(
            self._fact_branch(inputs, force),
            self._dimension_branch(inputs.postal_places, get_dimension_df),
        )
        if result.passed:
            for marker in self._markers():
                files.touch(self.spark, marker)
        log.info(
            "warehouse %s is %s",
            self.folder,
            "finished" if result.passed else "not finished",
        )
        return result

    def is_finished(self) -> bool:
        """Return whether the current fact and dimension tables both have a validation marker."""
        return all(files.exists(self.spark, marker) for marker in self._markers())

    def control_totals(self, result: BuildResult) -> DataFrame:
        """Return each column's row count, populated count and sum, with its table's verdict."""
        final_totals_df = create_report_df(
            self.spark,
            [
                (
                    name,
                    c.column_name,
                    c.row_count,
                    c.filled_count,
                    c.total,
                    check.verdict,
                )
                for name, check in result.checks.items()
                for c in check.profile
            ],
            """table_name string, column_name string, row_count bigint, filled_count bigint,
               total double, verdict string""",
        )
        staging_profile_df = profile_columns(self.read(STAGING_TABLE), with_totals=True)
        staging_totals_df = staging_profile_df.selectExpr(
            f"'{STAGING_TABLE}' AS table_name", "*"
        )
        return final_totals_df.unionByName(staging_totals_df, allowMissingColumns=True)

    def _markers(self) -> list[str]:
        return [
            f"{self.tables[name].path}/{_VALIDATED_MARKER}"
            for name in (FACT_TABLE, DIMENSION_TABLE)
        ]

    def _run(self, *tasks: _TableBuildTask) -> BuildResult:
        """Run the build tasks concurrently. In strict mode, validate all source keys first."""
        if self.strict:
            run_concurrently(
                self.spark, *[step for task in tasks for step in task.screenings]
            )
        results = run_concurrently(self.spark, *[task.store for task in tasks])
        return BuildResult(
            actions={
                name: action
                for result in results
                for name, action in result.actions.items()
            },
            checks={
                name: check
                for result in results
                for name, check in result.checks.items()
            },
        )

    def _fact_branch(self, inputs: Inputs, force: bool) -> _TableBuildTask:
        loaders = [
            cache(partial(yearly.load_sales, inputs.sales, self.folder, self.strict)),
            cache(
                partial(yearly.load_listings, inputs.listings, self.folder, self.strict)
            ),
        ]
        appraisal_inputs = (inputs.appraisals, inputs.tract_map, inputs.tract_zip)

        def build_table() -> BuildResult:
            stage = partial(self.stage_appraisals, *appraisal_inputs, force)
            staging_built, sales_df, listings_df = run_concurrently(
                self.spark, stage, *loaders
            )
            index_df = yearly.aggregate_yearly_index(inputs.value_cells)
            fact_df = combine_yearly_sources(
                self.read(STAGING_TABLE), sales_df, listings_df, index_df
            )
            actions = {
                STAGING_TABLE: "built" if staging_built else "kept",
                FACT_TABLE: "built",
            }
            return BuildResult(
                actions, {FACT_TABLE: self._store_and_check(FACT_TABLE, fact_df)}
            )

        return _TableBuildTask(loaders, build_table)

    def _dimension_branch(
        self, postal_places: DataFrame, get_df: Callable[[], DataFrame]
    ) -> _TableBuildTask:
        sources = {"postal_places": filter_us_places(postal_places)}
        quarantine_invalid_rows = cache(
            partial(quarantine, self.spark, sources, self.folder, self.strict)
        )

        def write_dimension() -> TableCheck:
            return self._store_and_check(
                DIMENSION_TABLE, select_dimension_columns(get_df(), self.legacy_labels)
            )

        def build_table() -> BuildResult:
            check, _ = run_concurrently(
                self.spark, write_dimension, quarantine_invalid_rows
            )
            return BuildResult({DIMENSION_TABLE: "built"}, {DIMENSION_TABLE: check})

        return _TableBuildTask([quarantine_invalid_rows], build_table)

    def _store_and_check(self, name: str, df: DataFrame) -> TableCheck:
        self.tables[name].write(df)
        return check_table(self.spark, self.tables[name].path, self.enforce)


def read_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the fact table from ``warehouse_dir`` if given; otherwise compute it from the inputs."""
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).read(FACT_TABLE)
    return build_yearly_fact(Inputs.from_tables(spark, data_dir))
