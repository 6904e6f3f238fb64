"""The seven warehouse sources in a common structure, whether read from tables or raw feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gablemart.operators.joins import drop_last_row
from gablemart.operators.reshape import unpivot_dates
from gablemart.plans.warehouse.keys import keyed
from gablemart.sources.tables import read_input


def listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings, dropping each file's footer row, which holds the publisher's total."""
    return drop_last_row(
        read_input(spark, data_dir, "listing_months"), "source_file", "line_no"
    )


def kept_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing rows with valid keys, adding ``zip`` and ``month_start``."""
    return keyed(listing_rows(spark, data_dir), "listing_months")


def kept_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sale rows with valid keys, adding ``zip`` and ``month_start``."""
    return keyed(read_input(spark, data_dir, "sale_periods"), "sale_periods")


def value_cells(home_values: DataFrame) -> DataFrame:
    """Unpivot the value index to one ``zip``, ``month_end``, ``home_value`` row per observation."""
    with_zip_df = home_values.filter("regionname IS NOT NULL")
    return unpivot_dates(with_zip_df, ["regionname AS zip"], "month_end", "home_value")


def filter_us_places(postal_places: DataFrame) -> DataFrame:
    """Filter the worldwide postal table to the US, the only country the warehouse covers."""
    return postal_places.filter("country_code = 'US'")


@dataclass(frozen=True)
class Inputs:
    """Source DataFrames for one build. ``line_no`` gives file order and can be any sortable type.

    ``listings`` excludes footer rows. The value index is split into ``value_places``, its rows with
    place names, and ``value_cells``, its unpivoted monthly values.
    """

    appraisals: DataFrame
    tract_map: DataFrame
    tract_zip: DataFrame
    listings: DataFrame
    sales: DataFrame
    value_places: DataFrame
    value_cells: DataFrame
    postal_places: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        """Read the sources from their Parquet tables."""
        home_values = read_input(spark, data_dir, "home_values")
        return cls(
            appraisals=read_input(spark, data_dir, "appraisals"),
            tract_map=read_input(spark, data_dir, "tract_map"),
            tract_zip=read_input(spark, data_dir, "tract_zip"),
            listings=listing_rows(spark, data_dir),
            sales=read_input(spark, data_dir, "sale_periods"),
            value_places=home_values,
            value_cells=value_cells(home_values),
            postal_places=read_input(spark, data_dir, "postal_places"),
        )

    @classmethod
    def from_feeds(cls, feeds: Mapping[str, DataFrame]) -> "Inputs":
        """Build the inputs from decoded feeds, using file name and row number as the sort key."""
        sources = {
            name: df.selectExpr("struct(file_name, row_no) AS line_no", "*")
            for name, df in feeds.items()
        }
        return cls(
            appraisals=sources["appraisals"],
            tract_map=sources["tract_map"],
            tract_zip=sources["tract_zip"],
            listings=sources["listing_months"],
            sales=sources["sale_periods"],
            value_places=sources["home_values"],
            value_cells=sources["home_values"].selectExpr(
                "regionname AS zip", "inline(months)"
            ),
            postal_places=sources["postal_places"],
        )
