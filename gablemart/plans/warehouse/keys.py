"""How each source states its ZIP and month, and what happens if they cannot be read."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.errors import InvalidKeyError
from gablemart.functions.dates import parse_yyyymm
from gablemart.functions.keys import cast_key, labelled_key
from gablemart.operators.rollup import Measure, build_aggregates
from gablemart.operators.screening import KeySpec, validate_keys, with_valid_keys
from gablemart.session import run_concurrently
from gablemart.storage.tables import Table
from gablemart.storage.workspace import materialize

POSTAL_ZIP = KeySpec("zip", "postal_code", cast_key, "bad_zip")
REGION_ZIP = KeySpec("zip", "region", labelled_key, "bad_zip")
LISTING_MONTH = KeySpec("month_start", "month_date_yyyymm", parse_yyyymm, "bad_period")
SALE_MONTH = KeySpec(
    "month_start", "period_end", partial(F.trunc, format="month"), "bad_period"
)

SOURCE_KEYS = {
    "listing_months": (POSTAL_ZIP, LISTING_MONTH),
    "sale_periods": (REGION_ZIP, SALE_MONTH),
    "postal_places": (POSTAL_ZIP,),
}

ZIP_YEAR = ["zip", "year"]
ZIP_MONTH = ["zip", "month_start"]


def keyed(rows: DataFrame, source: str) -> DataFrame:
    """Return the rows with valid keys, adding ``zip`` and, for monthly sources, ``month_start``."""
    return with_valid_keys(rows, *SOURCE_KEYS[source])


def _quarantine_rejected_rows(
    rows: DataFrame, source: str, out_dir: str, strict: bool
) -> DataFrame:
    table = Table(rows.sparkSession, f"{out_dir}/rejected/{source}")
    rejected_df = table.write(rows.filter("rejected IS NOT NULL").select("rejected.*"))
    if strict and (first_row := rejected_df.orderBy("line_no").first()):
        raise InvalidKeyError(
            f"{source} line {first_row.line_no}: {first_row.reason} {first_row.raw_value!r}; "
            f"all rejected rows are in {table.path}"
        )
    return rejected_df


def quarantine(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    out_dir: str,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write and return the full rows that ``keyed`` drops per source, with the rejection reason.

    Rows are written to ``rejected/<source>``. If ``strict``, any rejected row then fails the run.
    """
    write_tasks = [
        partial(
            _quarantine_rejected_rows,
            validate_keys(rows, *SOURCE_KEYS[source]),
            source,
            out_dir,
            strict,
        )
        for source, rows in sources.items()
    ]
    return dict(zip(sources, run_concurrently(spark, *write_tasks)))


def roll_up_and_quarantine(
    rows: DataFrame,
    source: str,
    measures: Sequence[Measure],
    out_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Aggregate a monthly source by ZIP and year and quarantine its invalid rows in a single pass.

    Each rejected row forms its own group, so it is preserved through the aggregation.
    """
    validated_df = validate_keys(rows, *SOURCE_KEYS[source]).withColumn(
        "year", F.year("month_start")
    )
    aggregated_df = materialize(
        validated_df.groupBy(*ZIP_YEAR, "rejected").agg(*build_aggregates(measures))
    )
    _quarantine_rejected_rows(aggregated_df, source, out_dir, strict)
    return aggregated_df.dropna(subset=ZIP_YEAR).drop("rejected")
