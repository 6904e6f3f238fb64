"""Detect each ZIP's transitions between the boom, standstill and decline market phases.

The market trend is an annualized growth rate centred on each month. It blends the value index with
listing prices and applies a penalty for inventory growth. Listing metrics are compared year over
year to remove seasonality. A phase must last a minimum number of months to count. Because the
window is centred, turning points are found retrospectively and are not suitable for alerting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.dates import month_start, month_index
from gablemart.functions.values import positive_or_null
from gablemart.operators.joins import outer_join_many
from gablemart.operators.ordering import first_per_key
from gablemart.plans.series.values import ValueSeries
from gablemart.plans.warehouse.inputs import kept_listings
from gablemart.plans.warehouse.keys import ZIP_MONTH

BOOM_THRESHOLD = 0.04
DECLINE_THRESHOLD = -0.02
MIN_PHASE_MONTHS = 4

# Months on either side of the moving average, and also its minimum number of observations.
SMOOTHING_MONTHS = 3

# Listing prices are much noisier than the index.
VALUE_WEIGHT = 0.8
LISTING_WEIGHT = 0.2

# Inventory growth of 10 percent lowers the trend by 0.2 percentage points.
SUPPLY_PENALTY_WEIGHT = 0.02

# A listing price that halves or doubles in a year is treated as a data entry error.
MAX_PRICE_CHANGE = 0.69

_ZIP_MONTH_WINDOW = "PARTITION BY zip ORDER BY month_no"


def _month_window_sql(first: int, last: int) -> str:
    """Build a range window between two calendar month offsets from the current row."""
    return f"OVER ({_ZIP_MONTH_WINDOW} RANGE BETWEEN {first} FOLLOWING AND {last} FOLLOWING)"


def _moving_average_sql(expr: str, shift: int = 0) -> str:
    window = _month_window_sql(shift - SMOOTHING_MONTHS, shift + SMOOTHING_MONTHS)
    return (
        f"IF(count({expr}) {window} >= {SMOOTHING_MONTHS}, avg({expr}) {window}, NULL)"
    )


def compute_market_trends(series: ValueSeries, listings: DataFrame) -> DataFrame:
    """Compute the value, listing price, supply and market trends per ZIP and ``month_no``."""
    latest_listings_df = first_per_key(
        listings, ZIP_MONTH, [F.desc("landed_at"), F.desc("line_no")]
    ).select(
        "zip",
        month_index("month_start").alias("month_no"),
        positive_or_null("median_listing_price").alias("price"),
        positive_or_null("active_listing_count").alias("stock"),
    )
    values_df = series.monthly().select("zip", "month_no", "growth")
    price_change_sql = (
        f"IF(abs(price_change) < {MAX_PRICE_CHANGE}D, price_change, NULL)"
    )
    blend_sql = f"{VALUE_WEIGHT}D * value_trend + {LISTING_WEIGHT}D * listing_trend"
    return (
        outer_join_many([values_df, latest_listings_df], ["zip", "month_no"])
        .selectExpr(
            "*",
            f"ln(price / max(price) {_month_window_sql(-12, -12)}) AS price_change",
            f"ln(stock / max(stock) {_month_window_sql(-12, -12)}) AS stock_change",
        )
        # Shift year-over-year changes by six months to align them with their midpoint.
        .selectExpr(
            "zip",
            "month_no",
            f"12 * {_moving_average_sql('growth')} AS value_trend",
            f"{_moving_average_sql(price_change_sql, shift=6)} AS listing_trend",
            f"{_moving_average_sql('stock_change', shift=6)} AS supply_trend",
        )
        .selectExpr(
            "*",
            f"""coalesce({blend_sql}, value_trend, listing_trend)
                - {SUPPLY_PENALTY_WEIGHT}D * coalesce(supply_trend, 0D) AS market_trend""",
        )
        .filter("market_trend IS NOT NULL")
    )


def detect_turning_points(trends_df: DataFrame) -> DataFrame:
    """Return the first month of each sustained phase that follows a different sustained phase."""
    phase_sql = f"""CASE WHEN market_trend >= {BOOM_THRESHOLD}D THEN 1
                     WHEN market_trend <= {DECLINE_THRESHOLD}D THEN -1 ELSE 0 END"""
    window = _month_window_sql(0, MIN_PHASE_MONTHS - 1)
    is_sustained_sql = f"count(*) {window} = {MIN_PHASE_MONTHS} AND min(phase) {window} = max(phase) {window}"
    phase_names_sql = "array('decline', 'standstill', 'boom')"
    return (
        trends_df.selectExpr("*", f"{phase_sql} AS phase")
        .selectExpr("*", f"{is_sustained_sql} AS lasts")
        .filter("lasts")
        .selectExpr("*", f"lag(phase) OVER ({_ZIP_MONTH_WINDOW}) AS prior")
        .filter("prior IS DISTINCT FROM phase")
        .selectExpr(
            "*", f"month_no - lag(month_no) OVER ({_ZIP_MONTH_WINDOW}) AS months_before"
        )
        .filter("prior IS NOT NULL")
        .select(
            "zip",
            month_start("month_no").alias("month_start"),
            F.expr(f"{phase_names_sql}[prior + 1] AS from_phase"),
            F.expr(f"{phase_names_sql}[phase + 1] AS to_phase"),
            F.expr("months_before AS from_phase_months"),
            "market_trend",
            "value_trend",
            "listing_trend",
            "supply_trend",
        )
    )


def market_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each ZIP's market turning points from home values and listings."""
    series = ValueSeries.read(spark, data_dir)
    listings_df = kept_listings(spark, data_dir)
    return detect_turning_points(compute_market_trends(series, listings_df))
