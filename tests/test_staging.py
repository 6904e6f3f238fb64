"""Tests for staging history files into year-partitioned tables. Data and corruption are synthetic."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq

from gablemart.plans.history.staging import stage_history
from tests.comparing import assert_rows
from tests.test_odd_files import LISTINGS_HEADER, SALES_HEADER

SALE_RECORDS = (
    "2020-03-31\tZip Code: 007\tHouse\t100\n"
    '2021-03-31\tZip Code: 7\t"Two\nlines"\t1e999\n'
    "2020-02-30\tZip Code: 8\tHouse\t5\n"
    "2020-06-30\tNowhere\tHouse\t20\n"
    "2020-06-30\tZip Code: 7\tHouse\tNaN\n"
)
LISTING_TOTALS = [("listing_months", 2020, 2, 1, 2, 1, 6)]


def test_staging_is_idempotent_and_rejects_corrupt_files(spark, tmp_path, out_dir):
    sales_path = tmp_path / "in/sale_periods/all.gz"
    listings_path = tmp_path / "in/listing_months/all.csv"
    for path in (sales_path, listings_path):
        path.parent.mkdir(parents=True)
    sales_path.write_bytes(gzip.compress((SALES_HEADER + SALE_RECORDS).encode()))
    listings_path.write_text(LISTINGS_HEADER + "202001,7,3\n202001,7,3\nTotal\n")

    for _ in range(2):
        assert_rows(
            stage_history(spark, f"{tmp_path}/in", out_dir),
            [
                ("sale_periods", 2020, 3, 1, 5, 1, 120),
                ("sale_periods", 2021, 1, 2, 2, 1, None),
                ("sale_periods", None, 1, 3, 3, 1, 5),
                *LISTING_TOTALS,
            ],
        )
    year_partition = pq.read_table(Path(out_dir, "sale_periods_by_year/year=2021"))
    assert year_partition["property_type"].to_pylist() == ["Two\nlines"]

    sales_path.write_bytes(sales_path.read_bytes()[:-4])
    assert_rows(stage_history(spark, f"{tmp_path}/in", out_dir), LISTING_TOTALS)
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_files/sale_periods")
    assert_rows(rejected_df.select("file_name", "status"), [("all.gz", "unreadable")])
