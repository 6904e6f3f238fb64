"""Fuzzy name matching by symmetric deletion, avoiding an all-pairs comparison within each group.

Two names within ``k`` edits become equal when at most ``k`` characters are deleted from each, and
the same holds for their first ``n`` characters. Joining on these deletion variants therefore finds
every match for any ``n``. Edit distance is always computed on the full names.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemart.operators.ordering import first_per_key

# A longer prefix produces more variants per name but fewer candidates to compare.
INDEXED_CHARACTERS = 16


def _with_deletion_variants(
    df: DataFrame, name_col: str, max_deletions: int
) -> DataFrame:
    variants = f"array(left({name_col}, {INDEXED_CHARACTERS}))"
    for _ in range(max_deletions):
        variants = f"""array_distinct(flatten(transform({variants}, text ->
            transform(sequence(0, length(text)), at -> left(text, at) || substr(text, at + 2)))))"""
    return df.selectExpr("*", f"explode({variants}) AS _variant")


def fuzzy_match(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    order_by: str,
    max_edits: int,
) -> DataFrame:
    """Match each distinct key and name in ``df`` to the closest ``reference_df`` row of that key.

    The result has the input name, the reference row's other columns and the Levenshtein
    ``distance``. Ties are broken by the lowest ``order_by``. Names with no match within
    ``max_edits`` are omitted, and null names and keys never match.
    """
    query_names = df.select(*keys, name_col).distinct()
    reference_names = first_per_key(
        reference_df, [*keys, name_col], [order_by]
    ).withColumnRenamed(name_col, "_known")
    matches = (
        _with_deletion_variants(query_names, name_col, max_edits)
        .join(
            _with_deletion_variants(reference_names, "_known", max_edits),
            [*keys, "_variant"],
        )
        .withColumn("distance", F.levenshtein(name_col, "_known", max_edits))
        .filter("distance >= 0")
    )
    return first_per_key(
        matches.drop("_variant", "_known"), [*keys, name_col], ["distance", order_by]
    )
