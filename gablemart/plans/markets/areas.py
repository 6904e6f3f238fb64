"""Geographic rollups of the fact table. ``places`` has one row per ZIP to avoid double counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.values import safe_divide
from gablemart.operators.joins import lookup_join
from gablemart.operators.quantiles import with_rank
from gablemart.plans.warehouse.dimension import main_places
from gablemart.plans.warehouse.store import read_fact


def compute_area_totals(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate each year by county, metro, state and nation; unknown places form their own group."""
    grouping_sets = [
        ["state", "county", "year"],
        ["metro", "year"],
        ["state", "year"],
        ["year"],
    ]
    level_sql = """CASE WHEN grouping(county) = 0 THEN 'county' WHEN grouping(metro) = 0 THEN 'metro'
                    WHEN grouping(state) = 0 THEN 'state' ELSE 'nation' END"""
    return (
        lookup_join(
            fact, places.select("zip", "state", "county", "metro"), ["zip"], "left"
        )
        .groupingSets(grouping_sets, "state", "county", "metro", "year")
        .agg(
            F.expr(f"{level_sql} AS geo_level"),
            F.expr("count(*) AS zip_count"),
            F.expr("coalesce(sum(value_count_uad), 0D) AS appraisal_count"),
            F.expr("coalesce(sum(homes_sold_redfin), 0D) AS homes_sold"),
            F.expr("avg(median_sale_price_redfin) AS sale_price"),
            F.expr("avg(median_list_price_realtor) AS list_price"),
            F.expr("avg(zhvi_usd_dominated_zillow) AS home_value"),
        )
        .selectExpr("geo_level", "* EXCEPT (geo_level)")
    )


def rank_metros_by_supply(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Compute supply and price cuts per metro-year; rank 1 has the least inventory per home sold."""
    metros = places.select("zip", "metro").filter("metro IS NOT NULL")
    price_cut_share = safe_divide(
        F.sum("price_reduced_count_realtor"), F.sum("active_list_count_realtor")
    )
    metro_metrics = (
        lookup_join(fact, metros, ["zip"])
        .groupBy("metro", "year")
        .agg(
            F.expr("count(*) AS zip_count"),
            safe_divide(F.sum("inventory_redfin"), F.sum("homes_sold_redfin")).alias(
                "supply_ratio"
            ),
            price_cut_share.alias("price_cut_share"),
            F.expr("avg(median_dom_realtor) AS days_on_market"),
        )
    )
    ranked = with_rank(metro_metrics, ["year"], "supply_ratio")
    return ranked.selectExpr(*metro_metrics.columns, "int(rows_below + 1) AS heat_rank")


def geo_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll the facts up to county, metro, state and nation per year."""
    return compute_area_totals(
        read_fact(spark, data_dir, warehouse_dir), main_places(spark, data_dir)
    )


def metro_market_heat(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the metros each year by inventory per home sold, lowest first."""
    return rank_metros_by_supply(
        read_fact(spark, data_dir, warehouse_dir), main_places(spark, data_dir)
    )
