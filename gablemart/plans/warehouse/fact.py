"""Fact tables built by a full outer join of the price sources.

Every key present in any source gets a row. If a source lacks the key, all of its columns are null,
including sums, so a sum of 0 always means that the source had rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemart.operators.joins import outer_join_many
from gablemart.operators.reshape import suffix_columns
from gablemart.operators.rollup import mean_of, rollup, sum_of
from gablemart.plans.warehouse import yearly
from gablemart.plans.warehouse.inputs import Inputs
from gablemart.plans.warehouse.keys import ZIP_MONTH, ZIP_YEAR, keyed

# Column suffixes that identify each source's publisher in the fact table.
APPRAISAL_SUFFIX = "_uad"
SALE_SUFFIX = "_redfin"
LISTING_SUFFIX = "_realtor"
INDEX_SUFFIX = "_zillow"

SOURCE_MEASURES = {
    APPRAISAL_SUFFIX: yearly.APPRAISAL_MEASURES,
    SALE_SUFFIX: yearly.SALE_MEASURES,
    LISTING_SUFFIX: yearly.LISTING_MEASURES,
    INDEX_SUFFIX: yearly.INDEX_MEASURES,
}

FACT_COLUMNS = [
    *ZIP_YEAR,
    *(
        m.name + suffix
        for suffix, measures in SOURCE_MEASURES.items()
        for m in measures
    ),
]

# The column that holds each source's typical price.
PRICE_COLUMNS = {
    "appraisal": "value_median_uad",
    "index": "zhvi_usd_dominated_zillow",
    "listing": "median_list_price_realtor",
    "sale": "median_sale_price_redfin",
}


def combine_yearly_sources(
    appraisals: DataFrame, sales: DataFrame, listings: DataFrame, index: DataFrame
) -> DataFrame:
    """Join the yearly aggregates of the four sources into the fact table."""
    sources = zip(SOURCE_MEASURES, (appraisals, sales, listings, index))
    return outer_join_many(
        [suffix_columns(df, ZIP_YEAR, suffix) for suffix, df in sources], ZIP_YEAR
    )


def build_yearly_fact(inputs: Inputs) -> DataFrame:
    """Build the fact table at ZIP-year grain without writing it."""
    return combine_yearly_sources(
        yearly.aggregate_yearly_appraisals(
            inputs.appraisals, inputs.tract_map, inputs.tract_zip
        ),
        yearly.aggregate_yearly_sales(inputs.sales),
        yearly.aggregate_yearly_listings(inputs.listings),
        yearly.aggregate_yearly_index(inputs.value_cells),
    )


def build_monthly_fact(inputs: Inputs) -> DataFrame:
    """Build the fact table at ZIP-month grain from the three monthly sources."""
    sales = rollup(
        keyed(inputs.sales, "sale_periods"),
        ZIP_MONTH,
        [mean_of("median_sale_price", "sale_price"), sum_of("homes_sold")],
    )
    listings = rollup(
        keyed(inputs.listings, "listing_months"),
        ZIP_MONTH,
        [
            mean_of("median_listing_price", "list_price"),
            sum_of("active_listing_count", "active_listings"),
        ],
    )
    index = rollup(
        inputs.value_cells.withColumn("month_start", F.trunc("month_end", "month")),
        ZIP_MONTH,
        [mean_of("home_value")],
    )
    return outer_join_many([sales, listings, index], ZIP_MONTH)
