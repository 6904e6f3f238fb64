"""Key parsing and validation, for filtering or quarantining rows with invalid keys."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemart.functions.values import quoted


@dataclass(frozen=True)
class KeySpec:
    """A key column ``name`` parsed from ``source``. ``fault`` is the rejection reason if null."""

    name: str
    source: str
    parse: Callable[[str], Column]
    fault: str


def _parse_keys(df: DataFrame, keys: tuple[KeySpec, ...]) -> DataFrame:
    # With a plain projection, predicate pushdown would parse every key twice. Filters on a
    # generator's output are not pushed down, and this one yields exactly one row per input row.
    parsed_keys = F.struct(*[key.parse(key.source).alias(key.name) for key in keys])
    return df.select("*", F.inline(F.array(parsed_keys)))


def with_valid_keys(df: DataFrame, *keys: KeySpec) -> DataFrame:
    """Add the parsed key columns and drop rows where any key fails to parse."""
    return _parse_keys(df, keys).filter(
        " AND ".join(f"{key.name} IS NOT NULL" for key in keys)
    )


def validate_keys(df: DataFrame, *keys: KeySpec) -> DataFrame:
    """All rows with their keys, and the struct ``rejected`` where any of these cannot be read.

    It holds the whole row, and the ``reason`` and ``raw_value`` of its first faulty key.
    """
    reason_cases = " ".join(
        f"WHEN {key.name} IS NULL THEN '{key.fault}'" for key in keys
    )
    value_cases = " ".join(
        f"WHEN {key.name} IS NULL THEN string({key.source})" for key in keys
    )
    fields = [*map(quoted, df.columns), f"CASE {reason_cases} END AS reason"]
    struct_sql = f"struct({', '.join(fields)}, CASE {value_cases} END AS raw_value)"
    is_invalid = " OR ".join(f"{key.name} IS NULL" for key in keys)
    return _parse_keys(df, keys).selectExpr(
        "*", f"IF({is_invalid}, {struct_sql}, NULL) AS rejected"
    )
