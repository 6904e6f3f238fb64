"""Join and aggregation steps."""

from pyspark.sql import DataFrame, SparkSession

from gablemart.operators.joins import (
    deduplicate_crosswalk,
    left_join_many,
    lookup_join,
    outer_join_many,
)
from gablemart.operators.reshape import suffix_columns
from gablemart.operators.rollup import annual_rollup, mean_numeric, rollup
from gablemart.plans.crosswalks.first_listed import read_crosswalks, map_tracts_to_zips
from gablemart.plans.warehouse import yearly
from gablemart.plans.warehouse.dimension import main_places, select_dimension_columns
from gablemart.plans.warehouse.fact import SALE_SUFFIX
from gablemart.plans.warehouse.inputs import Inputs, kept_listings, kept_sales
from gablemart.plans.warehouse.keys import ZIP_YEAR
from gablemart.sources.tables import read_input


def appraisals_by_2010_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map appraisals to 2010 tracts using the first crosswalk, dropping unmatched rows."""
    tract_map = read_input(spark, data_dir, "tract_map")
    tract_lookup = deduplicate_crosswalk(
        tract_map, "geoid_tract_20", "geoid_tract_10", "line_no"
    )
    appraisals = read_input(spark, data_dir, "appraisals")
    return lookup_join(
        appraisals, tract_lookup.toDF("tract", "tract_10").dropna(), ["tract"]
    )


def appraisals_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map appraisals to ZIPs using both crosswalks, dropping unmatched rows."""
    zip_lookup = map_tracts_to_zips(*read_crosswalks(spark, data_dir))
    return lookup_join(read_input(spark, data_dir, "appraisals"), zip_lookup, ["tract"])


def named_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add metro and county to each ZIP's first place, keeping ZIPs missing from the value index."""
    return select_dimension_columns(main_places(spark, data_dir))


def sale_counts_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the count measures of the sales feed per ZIP over all years."""
    sum_measures = [measure for measure in yearly.SALE_MEASURES if measure.is_sum]
    return rollup(kept_sales(spark, data_dir), ["zip"], sum_measures)


def sale_levels_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the prices and ratios of the sales feed per ZIP over all years."""
    mean_measures = [measure for measure in yearly.SALE_MEASURES if not measure.is_sum]
    return rollup(kept_sales(spark, data_dir), ["zip"], mean_measures)


def sales_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by market area and year, before areas are combined into ZIPs."""
    sales = read_input(spark, data_dir, "sale_periods")
    return annual_rollup(sales, ["table_id"], "period_end", yearly.SALE_MEASURES)


def listing_means_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average every numeric listing column per ZIP, including the publisher's quality flag."""
    return mean_numeric(kept_listings(spark, data_dir).drop("line_no"), ["zip"])


def tagged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fact table's source suffix to the yearly sales measures."""
    sales = yearly.aggregate_yearly_sales(read_input(spark, data_dir, "sale_periods"))
    return suffix_columns(sales, ZIP_YEAR, SALE_SUFFIX)


def _yearly_prices(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    inputs = Inputs.from_tables(spark, data_dir)
    return [
        yearly.aggregate_yearly_sales(inputs.sales).select(
            *ZIP_YEAR, "median_sale_price"
        ),
        yearly.aggregate_yearly_listings(inputs.listings).select(
            *ZIP_YEAR, "median_list_price"
        ),
        yearly.aggregate_yearly_index(inputs.value_cells),
    ]


def prices_where_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join list prices and the value index onto sale prices by ZIP and year."""
    return left_join_many(_yearly_prices(spark, data_dir), ZIP_YEAR)


def prices_anywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join sale prices, list prices and the value index by ZIP and year."""
    return outer_join_many(_yearly_prices(spark, data_dir), ZIP_YEAR)
