"""Approximate summaries of the largest tables. Shuffles small sketches, not rows or distinct keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.values import is_present
from gablemart.operators.joins import union_all
from gablemart.sources.tables import read_input

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

# Each HyperLogLog sketch has 2 ** 14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14

# Key column to monitor per table, where a publisher's catch-all value can appear.
MONITORED_KEYS = {"sale_periods": "region", "appraisals": "tract"}


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale price percentiles per state and year, with at most 0.1% rank error."""
    percentiles_sql = (
        f"approx_percentile(median_sale_price, array(0.1, 0.5, 0.9), {RANK_ACCURACY})"
    )
    return (
        read_input(spark, data_dir, "sale_periods")
        .filter("period_end IS NOT NULL")
        .filter(is_present("median_sale_price"))
        .groupBy("state_code", F.expr("year(period_end) AS year"))
        .agg(F.expr("count(*) AS row_count"), F.expr(f"{percentiles_sql} AS at"))
        .selectExpr("* EXCEPT (at)", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90")
    )


def approx_tract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tracts with appraisal values by state, by year and overall.

    One HyperLogLog sketch is built per state and year, then merged to compute the totals.
    """
    return (
        read_input(spark, data_dir, "appraisals")
        .filter("tract IS NOT NULL AND statepostal IS NOT NULL AND year IS NOT NULL")
        .filter(is_present("value"))
        .groupBy("statepostal", "year")
        .agg(
            F.expr("count(*) AS size"),
            F.hll_sketch_agg("tract", SKETCH_BITS).alias("tracts"),
        )
        .cube("statepostal", "year")
        .agg(
            F.expr("sum(size) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(tracts)) AS tract_estimate"),
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values making up at least ``share`` of a column's non-null rows, with counts.

    A frequent-items sketch yields at most ``2 / share`` candidates with no false negatives. A
    second pass counts each candidate and groups all other values into a single bucket.
    """
    values = df.selectExpr(f"{column} AS value").filter("value IS NOT NULL")
    candidates = values.stat.freqItems(["value"], share / 2).selectExpr(
        "explode(value_freqItems) AS candidate"
    )
    return (
        values.join(F.broadcast(candidates), F.expr("value = candidate"), "left")
        .groupBy("candidate")
        .count()
        .agg(
            F.expr("collect_list(struct(string(candidate), count)) AS counted"),
            F.expr("sum(count) AS total_rows"),
        )
        .selectExpr("inline(counted) AS (key_value, row_estimate)", "total_rows")
        .filter(f"key_value IS NOT NULL AND row_estimate >= {share:f} * total_rows")
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Detect skewed keys: catch-all regions and tracts with at least ``share`` of a source's rows."""
    return union_all(
        find_heavy_hitters(
            read_input(spark, data_dir, table), column, share
        ).selectExpr(f"'{table}' AS table_name", "*")
        for table, column in MONITORED_KEYS.items()
    )
