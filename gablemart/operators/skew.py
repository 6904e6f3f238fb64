"""Data skew handling: detect keys with too many rows for one task, then isolate or salt them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemart.storage.workspace import materialize

GROUP_ROWS_SETTING = "spark.gablemart.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

# Caps the broadcast list of hot keys. A key beyond the cap has at most 1/100,000 of the rows, and
# is processed unsplit like any regular key.
MAX_HOT_KEYS = 100_000

SALT_COLUMN = "_salt"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys with more than ``spark.gablemart.maxGroupRows`` rows, and the ``_shards`` needed."""
    max_rows = int(
        df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))
    )
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"int(ceil(count(*) / {max_rows})) AS _shards"))
        .filter("_shards > 1")
        .orderBy(F.desc("_shards"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys (``None`` if none is hot)."""
    hot_keys = materialize(find_hot_keys(df, keys))
    if hot_keys.isEmpty():
        return df, None
    return tuple(
        df.join(F.broadcast(hot_keys), list(keys), how) for how in ("anti", "semi")
    )


def salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str], row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a join, preserving all matches.

    A hot key's rows in ``skewed_df`` are distributed across salts by ``row_id``, and only hot keys
    are replicated in ``other_df``. The salt is a hash, so it is deterministic across task retries.
    """
    hot_keys = F.broadcast(find_hot_keys(skewed_df, keys))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn(SALT_COLUMN, F.expr(salt_sql))
            .drop("_shards")
        )

    return (
        add_salt(skewed_df, f"pmod(hash({row_id}), coalesce(_shards, 1))"),
        add_salt(other_df, "explode(sequence(0, coalesce(_shards, 1) - 1))"),
    )
