"""Monthly home value time series per ZIP."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gablemart.functions.dates import month_end
from gablemart.operators import reshape
from gablemart.plans.series.values import ValueSeries
from gablemart.sources.tables import read_input

MIN_VOLATILITY_MONTHS = 6


def _zip_month_window() -> WindowSpec:
    return Window.partitionBy("zip").orderBy("month_no")


def unpivot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide value index to one row per input row and month, skipping missing values."""
    id_columns = [
        "line_no",
        "regionname AS zip",
        "city",
        "metro",
        "countyname AS county",
    ]
    wide_df = read_input(spark, data_dir, "home_values")
    return reshape.unpivot_dates(wide_df, id_columns, "month_end", "home_value").select(
        "line_no", "month_end", "zip", "city", "metro", "county", "home_value"
    )


def value_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each ZIP's time series by linear interpolation.

    Distance is measured in months. The series is not extrapolated beyond its first or last value.
    """
    next_month, next_value = (
        F.lead(c).over(_zip_month_window()) for c in ("month_no", "home_value")
    )
    return (
        ValueSeries.read(spark, data_dir)
        .monthly()
        .withColumns({"span": next_month - F.col("month_no"), "next_value": next_value})
        .withColumn("step", F.expr("explode(sequence(0, coalesce(span, 1) - 1))"))
        .select(
            "zip",
            month_end(F.expr("month_no + step")).alias("month_end"),
            F.expr(
                """IF(step = 0, home_value,
                      home_value + (next_value - home_value) * step / span) AS home_value"""
            ),
            F.expr("step > 0 AS is_filled"),
        )
    )


def value_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 12-month mean, growth and volatility per ZIP and month.

    The window spans calendar months, so gaps do not extend it. Volatility is the sample standard
    deviation of monthly log growth and requires at least six observations.
    """
    window_12m = _zip_month_window().rangeBetween(-11, 0)
    prior_year_value = F.max("home_value").over(
        _zip_month_window().rangeBetween(-12, -12)
    )
    has_min_periods = F.count("growth").over(window_12m) >= MIN_VOLATILITY_MONTHS
    return (
        ValueSeries.read(spark, data_dir)
        .monthly()
        .select(
            "zip",
            "month_end",
            "home_value",
            F.count("home_value").over(window_12m).cast("int").alias("month_count"),
            F.avg("home_value").over(window_12m).alias("mean_12m"),
            (F.col("home_value") / prior_year_value).alias("ratio_12m"),
            F.when(has_min_periods, F.stddev_samp("growth").over(window_12m)).alias(
                "volatility_12m"
            ),
        )
    )


def value_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ZIP's maximum drawdown with its peak, trough and recovery months.

    ``trough_ratio`` is the minimum ratio of value to running peak; ties resolve to the earliest
    month. If there is no drawdown, the ratio is 1 and all three month columns are null.
    """
    cumulative_window = _zip_month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    drawdown_struct = F.expr("struct(home_value / peak AS ratio, month_end, peak)")

    def first_month_where(condition: str, alias: str) -> Column:
        return F.expr(
            f"min(month_end) FILTER (WHERE trough.ratio < 1 AND {condition}) AS {alias}"
        )

    return (
        ValueSeries.read(spark, data_dir)
        .monthly()
        .withColumn("peak", F.max("home_value").over(cumulative_window))
        .withColumn("trough", F.min(drawdown_struct).over(Window.partitionBy("zip")))
        .groupBy("zip")
        .agg(
            F.expr("min(trough.ratio) AS trough_ratio"),
            first_month_where("home_value = trough.peak", "peak_month"),
            first_month_where("month_end = trough.month_end", "trough_month"),
            first_month_where(
                "month_end > trough.month_end AND home_value >= trough.peak",
                "recovery_month",
            ),
        )
    )
