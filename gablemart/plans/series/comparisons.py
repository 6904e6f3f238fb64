"""Compare home values across ZIPs at the metro, state and national level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.dates import month_end
from gablemart.operators.correlation import find_top_correlated
from gablemart.operators.ordering import top_per_key
from gablemart.operators.quantiles import with_rank
from gablemart.plans.series.values import ValueSeries, december
from gablemart.plans.warehouse.jobs import value_index_zip_year

NUM_TIERS = 5
MIN_COMMON_MONTHS = 24


def top_appreciating_zips(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the top ZIPs by December-to-December value growth, per state and year."""
    series = ValueSeries.read(spark, data_dir)
    years = range(series.calendar.start // 12, series.calendar.stop // 12)
    growth_df = (
        series.packed(map(december, years), "state")
        .selectExpr("*", "posexplode(cells) AS (at, home_value)")
        .selectExpr(
            "state",
            f"at + {years.start} AS year",
            "zip",
            "home_value",
            "home_value / get(cells, at - 1) AS growth_ratio",
        )
        .dropna()
    )
    ranked_df = top_per_key(
        growth_df, ["state", "year"], [F.desc("growth_ratio"), "zip"], count
    )
    return ranked_df.select(
        "state", "year", "rank_no", "zip", "home_value", "growth_ratio"
    )


def price_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ZIP transitions between national value quintiles in consecutive years.

    Tier 1 is the lowest-value quintile of each year. Ties share a tier, and the shares sum to 1
    per year and ``from_tier``.
    """
    ranked_df = with_rank(
        value_index_zip_year(spark, data_dir), ["year"], "zhvi_usd_dominated"
    )
    return (
        ranked_df.selectExpr(
            "zip", "year", f"int(1 + {NUM_TIERS} * rows_below div group_rows) AS tier"
        )
        .selectExpr(
            "*",
            "lag(struct(year, tier)) OVER (PARTITION BY zip ORDER BY year) AS prior",
        )
        .filter("prior.year = year - 1")
        .groupBy("year", F.expr("prior.tier AS from_tier"), F.expr("tier AS to_tier"))
        .agg(F.expr("count(*) AS zip_count"))
        .selectExpr(
            "*",
            "zip_count / sum(zip_count) OVER (PARTITION BY year, from_tier) AS zip_share",
        )
    )


def metro_chain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked monthly value index per metro from ZIPs present in consecutive months.

    ZIPs that enter or leave the data therefore cause no jump. The index starts at 100 and is
    carried forward in months with no matched ZIPs.
    """
    window = "OVER (PARTITION BY metro ORDER BY month_no)"
    return (
        ValueSeries.read(spark, data_dir)
        .monthly("metro")
        .filter("metro IS NOT NULL")
        .groupBy("metro", "month_no")
        .agg(
            F.expr("count(growth) AS matched"),
            F.expr("coalesce(avg(growth), 0D) AS growth"),
        )
        .selectExpr(
            "*",
            f"100 * exp(sum(growth) {window}) AS chain_index",
            f"coalesce(lead(month_no) {window} - month_no, 1) AS span",
        )
        .withColumn("step", F.expr("explode(sequence(0, span - 1))"))
        .select(
            "metro",
            month_end(F.expr("month_no + step")).alias("month_end"),
            F.expr("IF(step = 0, matched, 0) AS matched_zips"),
            F.expr("IF(step = 0, exp(growth), 1D) AS link_ratio"),
            "chain_index",
        )
    )


def comoving_zips(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """For each ZIP, find the ZIPs in the same metro with the most correlated monthly growth.

    Each pair is compared over the months where both have a growth value, requiring at least 24.
    These peers are the best proxies when a ZIP's own data is missing or unreliable.
    """
    series = ValueSeries.read(spark, data_dir)
    growth_df = series.packed(series.calendar, "metro")
    peers_df = find_top_correlated(
        growth_df, "zip", "metro", "growths", count, MIN_COMMON_MONTHS
    )
    return peers_df.toDF("zip", "rank_no", "peer_zip", "month_count", "correlation")
