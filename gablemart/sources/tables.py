"""Input table schemas and readers. Each table is a ``<table>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from gablemart.storage import files

# Measure columns of the listings feed, using the source column names.
LISTING_COLUMNS = (
    "median_listing_price",
    "average_listing_price",
    "active_listing_count",
    "median_days_on_market",
    "new_listing_count",
    "price_increased_count",
    "price_reduced_count",
    "pending_listing_count",
    "median_listing_price_per_square_foot",
    "median_square_feet",
    "total_listing_count",
    "pending_ratio",
)

# Measure columns of the sales feed, using the source column names.
SALE_COLUMNS = (
    "median_sale_price",
    "median_list_price",
    "median_ppsf",
    "homes_sold",
    "pending_sales",
    "new_listings",
    "inventory",
    "avg_sale_to_list",
)

# Postal columns in file order: nine string columns followed by three numeric columns.
POSTAL_NAMES = (
    "country_code",
    "postal_code",
    "place_name",
    "admin_name1",
    "admin_code1",
    "admin_name2",
    "admin_code2",
    "admin_name3",
    "admin_code3",
)
POSTAL_COORDINATES = ("latitude", "longitude", "accuracy")

FILES_PER_BATCH_SETTING = "spark.gablemart.filesPerBatch"


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


# home_values gains a column every month, so its schema is inferred from its files.
SCHEMAS = {
    "appraisals": """
        tract bigint, seriesid string, purpose string, year int, value double,
        statepostal string""",
    "tract_map": """
        line_no bigint, geoid_tract_20 bigint, geoid_tract_10 bigint, arealand_shared double""",
    "tract_zip": "line_no bigint, tract bigint, zip bigint, res_ratio double",
    "listing_months": f"""
        line_no bigint, source_file string, landed_at timestamp_ntz, month_date_yyyymm string,
        postal_code string, zip_name string, {_columns_ddl(LISTING_COLUMNS, "double")},
        quality_flag double""",
    "sale_periods": f"""
        line_no bigint, table_id bigint, region string, state_code string,
        parent_metro_region string, property_type string, period_begin date, period_end date,
        {_columns_ddl(SALE_COLUMNS, "double")}, last_updated timestamp_ntz""",
    "postal_places": f"""
        line_no bigint, {_columns_ddl(POSTAL_NAMES, "string")}, {_columns_ddl(POSTAL_COORDINATES, "double")}""",
    "raw_files": """
        file_id bigint, feed string, file_name string, fetched_at timestamp_ntz,
        content_length bigint, content binary""",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table whose files all share the same schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_as_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, merging the schemas of all its files."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet", mergeSchema=True)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, or the merged schema if none is declared."""
    if table not in SCHEMAS:
        return read_as_stored(spark, data_dir, table)
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream an input table, with up to ``spark.gablemart.filesPerBatch`` files per micro-batch."""
    if not files.glob_paths(spark, f"{data_dir}/{table}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no {table}.parquet")
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
