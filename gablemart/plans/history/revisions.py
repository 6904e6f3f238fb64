"""Jobs that track publisher restatements, keeping the latest revision or the full history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.values import nan_to_null
from gablemart.operators.joins import lookup_join, union_all
from gablemart.operators.ordering import first_per_key
from gablemart.plans.history.deliveries import split_into_batches
from gablemart.plans.warehouse.inputs import kept_listings
from gablemart.plans.warehouse.keys import ZIP_MONTH
from gablemart.session import run_concurrently
from gablemart.sources.tables import LISTING_COLUMNS, SALE_COLUMNS, read_input
from gablemart.storage.tables import KeyedTable, Table
from gablemart.storage.workspace import materialize, resolve_output_folder

PERIOD_KEY = ["table_id", "property_type", "period_end"]
RELEASE_ORDER = ["last_updated", "line_no"]

INITIAL_LOAD_CUTOFF = datetime(2022, 1, 1)

_FILE_COLUMNS = ["source_file", "landed_at"]

_KEY_REJECT_REASON_SQL = "CASE {} END".format(
    " ".join(f"WHEN {name} IS NULL THEN 'no_{name}'" for name in PERIOD_KEY)
)


class CurrentSales:
    """The latest revision of every sales period.

    Revisions are ranked by release order rather than load order, so loads are idempotent, can run
    in any order, and do not need to read the stored data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        path = f"{folder}/current_sale_periods"
        self.table = KeyedTable(spark, path, PERIOD_KEY, RELEASE_ORDER)

    def load(self, sales: DataFrame, label: str) -> None:
        """Upsert a batch; rows with a null key go to ``rejected/sale_revisions/<label>``."""
        flagged = sales.withColumn("reason", F.expr(_KEY_REJECT_REASON_SQL))
        revisions = flagged.filter("reason IS NULL").select(
            *PERIOD_KEY,
            "line_no",
            "region",
            "last_updated",
            *nan_to_null(*SALE_COLUMNS),
        )
        latest = first_per_key(
            revisions, PERIOD_KEY, [F.desc(name) for name in RELEASE_ORDER]
        )
        rejected_table = Table(
            self.spark, f"{self.folder}/rejected/sale_revisions/{label}"
        )
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(latest, label),
            lambda: rejected_table.write(flagged.filter("reason IS NOT NULL")),
        )


def sales_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = (INITIAL_LOAD_CUTOFF,),
) -> DataFrame:
    """Upsert sales in batches split at the cutoffs, keeping each period's latest revision."""
    current_sales = CurrentSales(spark, resolve_output_folder(spark, out_dir))
    sales = read_input(spark, data_dir, "sale_periods")
    for batch_no, batch in enumerate(
        split_into_batches(sales, "last_updated", cutoffs)
    ):
        current_sales.load(batch, f"load-{batch_no}")
    return current_sales.table.read()


class ListingHistory:
    """SCD Type 2 history of each ZIP's monthly listing measures.

    The table has one row per ZIP, month and ``landed_at``. Unchanged rows are also kept, with a
    null version number, because a late-arriving file may fall between them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, [*ZIP_MONTH, "landed_at"])

    def merge(self, listings: DataFrame) -> None:
        """Merge keyed listing rows from new files, closing the versions they supersede.

        Only the ZIP-months in those files are renumbered and rewritten.
        """
        df = listings.select(
            *ZIP_MONTH, *_FILE_COLUMNS, "line_no", *nan_to_null(*LISTING_COLUMNS)
        )
        if self.table.exists():
            merged_files = self.table.read_all_writes().select(_FILE_COLUMNS).distinct()
            new_df = materialize(lookup_join(df, merged_files, _FILE_COLUMNS, "anti"))
            df = union_all(
                [
                    new_df,
                    self.table.read(only=new_df.select(ZIP_MONTH)).select(
                        new_df.columns
                    ),
                ]
            )
        revisions = first_per_key(df, self.table.keys, [F.desc("line_no")])
        self.table.upsert(_assign_version_numbers(revisions), "files")

    def versions(self) -> DataFrame:
        """Return one row per version with all twelve measures; ``valid_to`` is null if current."""
        versioned = self.table.read().filter("version_no IS NOT NULL")
        return versioned.selectExpr(
            *ZIP_MONTH,
            "version_no",
            "landed_at AS valid_from",
            "valid_to",
            *LISTING_COLUMNS,
        )


def _assign_version_numbers(revisions: DataFrame) -> DataFrame:
    """Number the revisions that change a measure and set ``valid_to``, windowed by ZIP-month."""
    window_sql = f"OVER (PARTITION BY {', '.join(ZIP_MONTH)} ORDER BY landed_at)"
    measures_sql = f"struct({', '.join(LISTING_COLUMNS)})"
    opened_at_sql = f"IF({measures_sql} <=> lag({measures_sql}) {window_sql}, NULL, landed_at) AS opened_at"
    return revisions.selectExpr("*", opened_at_sql).selectExpr(
        "* EXCEPT (opened_at)",
        f"IF(opened_at IS NULL, NULL, int(count(opened_at) {window_sql})) AS version_no",
        f"lead(opened_at) IGNORE NULLS {window_sql} AS valid_to",
    )


def listing_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every version of the monthly listing measures; later runs merge only new files."""
    history = ListingHistory(
        spark, f"{resolve_output_folder(spark, out_dir)}/listing_history"
    )
    history.merge(kept_listings(spark, data_dir))
    measure_cols = ["median_listing_price", "active_listing_count"]
    return history.versions().select(
        *ZIP_MONTH, "version_no", "valid_from", "valid_to", *measure_cols
    )
