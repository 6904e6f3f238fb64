"""Publish the fact and dimension tables together, only after both pass the quality gate."""

from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gablemart.plans.warehouse.inputs import Inputs
from gablemart.plans.warehouse.store import (
    DIMENSION_TABLE,
    FACT_TABLE,
    BuildResult,
    Warehouse,
)
from gablemart.session import run_concurrently, create_report_df
from gablemart.storage import files
from gablemart.storage.tables import list_commits, next_commit
from gablemart.storage.workspace import resolve_output_folder, scratch_scope

# Maps each published table to the SQL expression for its total homes sold.
_HOMES_SOLD_SQL = {
    FACT_TABLE: "sum(homes_sold_redfin)",
    DIMENSION_TABLE: "double(NULL)",
}

_RELEASE_NUMBER_FILE = "_RELEASE"
_APPROVED = "_APPROVED"


@dataclass(frozen=True)
class PublishedTable:
    """Release number and control totals of a published table; all None before the first release."""

    release_no: int | None = None
    row_count: int | None = None
    homes_sold: float | None = None


class ReleasePublisher:
    """Publishes ``house_price_table`` and ``zipcode_table`` using write-audit-publish.

    A release is built and validated in ``_workshop``, then moved to a numbered folder under
    ``_releases``. A failing release stays there. A passing one is approved by a single marker file
    and then replaces the published tables. If a run is interrupted during those renames, the next
    run completes them first. No data is copied. Only one publisher may use a folder at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._workshop = Warehouse(spark, f"{folder}/_workshop")
        self._releases = f"{folder}/_releases"

    def next_number(self) -> int:
        """Return the highest existing release number, published or not, plus one."""
        return 1 + max(
            (int(c.label) for c in list_commits(self.spark, self._releases)), default=0
        )

    def offer(
        self, inputs: Inputs, release_no: int, reuse_staging: bool = False
    ) -> BuildResult:
        """Build a release and publish it if valid. ``reuse_staging`` reuses staged appraisals."""
        self.finish_publishing()
        with scratch_scope(self.spark):
            build_result = self._workshop.build(inputs, force=not reuse_staging)
        release_dir = next_commit(self.spark, self._releases, str(release_no)).path
        files.make_folder(self.spark, release_dir)
        for name in _HOMES_SOLD_SQL:
            files.rename(
                self.spark, self._workshop.tables[name].path, f"{release_dir}/{name}"
            )
            files.write_text_file(
                self.spark,
                f"{release_dir}/{name}/{_RELEASE_NUMBER_FILE}",
                str(release_no),
            )
        if build_result.passed:
            files.touch(self.spark, f"{release_dir}/{_APPROVED}")
            self.finish_publishing()
        return build_result

    def finish_publishing(self) -> None:
        """Publish any pending tables from the latest approved release."""
        for release in list_commits(self.spark, self._releases, f"/{_APPROVED}")[-1:]:
            for name in _HOMES_SOLD_SQL:
                pending_path = f"{release.path}/{name}"
                if files.exists(self.spark, pending_path):
                    files.replace_path(
                        self.spark, pending_path, f"{self.folder}/{name}"
                    )

    def live(self, name: str) -> PublishedTable:
        """Return a published table's release number and totals, reading its folder recursively."""
        path = f"{self.folder}/{name}"
        if not files.exists(self.spark, f"{path}/{_RELEASE_NUMBER_FILE}"):
            return PublishedTable()
        df = self.spark.read.parquet(path, recursiveFileLookup=True)
        totals = df.selectExpr("count(*)", _HOMES_SOLD_SQL[name]).first()
        return PublishedTable(
            int(files.read_text_file(self.spark, f"{path}/{_RELEASE_NUMBER_FILE}")),
            *totals,
        )

    def report(self, release_no: int, build_result: BuildResult) -> DataFrame:
        """Report each table's quality gate result, the action taken and its live release."""
        action = "published" if build_result.passed else "held"
        live_tables = run_concurrently(
            self.spark, *[partial(self.live, name) for name in _HOMES_SOLD_SQL]
        )
        return create_report_df(
            self.spark,
            [
                (
                    release_no,
                    name,
                    build_result.checks[name].verdict,
                    action,
                    *astuple(table),
                )
                for name, table in zip(_HOMES_SOLD_SQL, live_tables)
            ],
            """release_no int, table_name string, verdict string, action string, live_release int,
               row_count bigint, homes_sold double""",
        )


def publish_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Build the next release and publish it only if both tables pass the quality gate."""
    publisher = ReleasePublisher(spark, resolve_output_folder(spark, out_dir))
    release_no = publisher.next_number()
    build_result = publisher.offer(Inputs.from_tables(spark, data_dir), release_no)
    if enforce:
        for check in build_result.checks.values():
            check.enforce()
    return publisher.report(release_no, build_result)
