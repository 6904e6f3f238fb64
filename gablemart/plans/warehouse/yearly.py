"""Aggregate each price source to one row per ZIP and year.

Duplicates and revisions are all included. Published medians and quartiles are averaged without
weights, and snapshot measures such as inventory are summed over the year's periods. These are the
warehouse's long-standing definitions, not true medians or point-in-time levels. See
``gablemart.plans.markets`` for the weighted alternatives.
"""

from pyspark.sql import Column, DataFrame

from gablemart.operators.joins import lookup_join
from gablemart.operators.reshape import series_to_columns
from gablemart.operators.rollup import (
    annual_rollup,
    mean_of,
    merge_subtotals,
    compute_subtotals,
    sum_of,
)
from gablemart.plans.crosswalks.first_listed import map_tracts_to_zips
from gablemart.plans.warehouse.keys import ZIP_YEAR, keyed, roll_up_and_quarantine

# Filter for the appraisal series that combine all loan purposes.
ALL_PURPOSES = "purpose = 'Both'"

# Warehouse measures per source, in output column order. Each specifies the input series or column
# and an optional output alias.
APPRAISAL_MEASURES = (
    sum_of("COUNT", "value_count"),
    mean_of("MEAN", "value_mean"),
    mean_of("MEDIAN", "value_median"),
    mean_of("P25", "value_p25"),
    mean_of("P75", "value_p75"),
)

APPRAISAL_SERIES = tuple(measure.source for measure in APPRAISAL_MEASURES)

SALE_MEASURES = (
    mean_of("median_sale_price"),
    mean_of("median_list_price"),
    mean_of("median_ppsf"),
    sum_of("homes_sold"),
    sum_of("pending_sales"),
    sum_of("new_listings"),
    sum_of("inventory"),
    mean_of("avg_sale_to_list"),
)

LISTING_MEASURES = (
    mean_of("median_listing_price", "median_list_price"),
    mean_of("average_listing_price", "avg_list_price"),
    sum_of("active_listing_count", "active_list_count"),
    mean_of("median_days_on_market", "median_dom"),
    sum_of("new_listing_count", "new_list_count"),
    sum_of("price_increased_count", "price_increase_count"),
    sum_of("price_reduced_count"),
    sum_of("pending_listing_count", "pending_list_count"),
    mean_of(
        "median_listing_price_per_square_foot", "median_list_price_per_square_foot"
    ),
    mean_of("median_square_feet"),
    sum_of("total_listing_count", "total_list_count"),
    mean_of("pending_ratio"),
)

INDEX_MEASURES = (mean_of("home_value", "zhvi_usd_dominated"),)


def aggregate_yearly_appraisals(
    appraisals: DataFrame, tract_map: DataFrame, tract_zip: DataFrame
) -> DataFrame:
    """Aggregate appraisal statistics by ZIP and year, mapping each tract to its first-listed ZIP.

    Groups with no count are dropped. Rows are pre-aggregated by tract before the join, which
    reduces the catch-all tract to one row per year and avoids skew.
    """
    pivoted_df = series_to_columns(
        appraisals.filter(ALL_PURPOSES), "seriesid", "value", APPRAISAL_SERIES
    )
    measures = [*APPRAISAL_MEASURES, mean_of("COUNT", "mean_count")]
    tract_subtotals_df = compute_subtotals(pivoted_df, ["tract", "year"], measures)
    with_zip_df = lookup_join(
        tract_subtotals_df, map_tracts_to_zips(tract_map, tract_zip), ["tract"]
    )
    return (
        merge_subtotals(with_zip_df, ZIP_YEAR, measures)
        .filter("mean_count IS NOT NULL")
        .select(*ZIP_YEAR, *[measure.name for measure in APPRAISAL_MEASURES])
    )


def aggregate_yearly_sales(sales: DataFrame, *leading_columns: Column) -> DataFrame:
    """Aggregate sales by ZIP and period-end year, across all property types and market areas."""
    valid_df = keyed(sales, "sale_periods")
    return annual_rollup(
        valid_df, ["zip"], "period_end", SALE_MEASURES, *leading_columns
    )


def aggregate_yearly_listings(listings: DataFrame) -> DataFrame:
    """Aggregate monthly listings by ZIP and year. Footer rows must already be removed."""
    valid_df = keyed(listings, "listing_months")
    return annual_rollup(valid_df, ["zip"], "month_start", LISTING_MEASURES)


def load_sales(sales: DataFrame, out_dir: str, strict: bool) -> DataFrame:
    """Like ``aggregate_yearly_sales``, but quarantine the dropped rows in the same pass."""
    return roll_up_and_quarantine(sales, "sale_periods", SALE_MEASURES, out_dir, strict)


def load_listings(listings: DataFrame, out_dir: str, strict: bool) -> DataFrame:
    """Like ``aggregate_yearly_listings``, but quarantine the dropped rows in the same pass."""
    return roll_up_and_quarantine(
        listings, "listing_months", LISTING_MEASURES, out_dir, strict
    )


def aggregate_yearly_index(value_cells: DataFrame) -> DataFrame:
    """Average the home value index by ZIP and year, including values from duplicate ZIP rows."""
    return annual_rollup(value_cells, ["zip"], "month_end", INDEX_MEASURES)
