"""Pivoting and unpivoting between wide and long tables."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemart.functions.dates import date_array_sql
from gablemart.functions.values import is_present, quoted
from gablemart.operators.rollup import Measure

_DATE_COLUMN = re.compile(r"d_(\d{4})_(\d\d)_(\d\d)|(\d{4})-(\d\d)-(\d\d)", re.ASCII)


def _parse_column_date(name: str) -> date | None:
    match = _DATE_COLUMN.fullmatch(name)
    try:
        return date(*(int(part) for part in match.groups() if part)) if match else None
    except ValueError:
        return None


def find_date_columns(wide_df: DataFrame) -> dict[date, str]:
    """Return the columns named ``d_YYYY_MM_DD`` or ``YYYY-MM-DD``, keyed by date, oldest first."""
    return dict(
        sorted(
            (day, name) for name in wide_df.columns if (day := _parse_column_date(name))
        )
    )


def unpivot_dates(
    wide_df: DataFrame, id_exprs: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Unpivot the date columns into rows, keeping ``id_exprs`` and dropping null and NaN values.

    Dates are inferred from the column names, so a new month needs no code change. Exploding one
    array keeps the generated code small, whereas ``DataFrame.unpivot`` adds a branch per column.
    """
    cols_by_date = find_date_columns(wide_df)
    values_sql = ", ".join(f"double({quoted(name)})" for name in cols_by_date.values())
    packed = wide_df.selectExpr(
        *id_exprs, f"CAST(array({values_sql}) AS array<double>) AS _cells"
    )
    id_cols = [quoted(name) for name in packed.columns[:-1]]
    return (
        packed.selectExpr(
            *id_cols, f"posexplode_outer(_cells) AS (_position, {value_col})"
        )
        .filter(is_present(value_col))
        .selectExpr(
            *id_cols,
            f"{date_array_sql(cols_by_date)}[_position] AS {date_col}",
            value_col,
        )
    )


def series_to_columns(
    df: DataFrame, label_col: str, value_col: str, series: Sequence[str]
) -> DataFrame:
    """Filter to non-missing values of ``series`` and add a column per series, null for others."""
    labels = F.col(label_col)
    values = F.col(value_col)
    filtered = df.filter(labels.isin(*series) & is_present(value_col))
    return filtered.withColumns(
        {name: F.when(labels == name, values) for name in series}
    )


def pivot_series(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    measures: Sequence[Measure],
) -> DataFrame:
    """Pivot a long table to one column per series, each with its own aggregate, in one pass.

    A measure's source is the label of its series. A missing series is null, even for sums.
    """
    sparse_df = series_to_columns(
        df.dropna(subset=keys), label_col, value_col, [m.source for m in measures]
    )
    return sparse_df.groupBy(*keys).agg(
        *[
            (F.sum if m.is_sum else F.avg)(quoted(m.source)).alias(m.name)
            for m in measures
        ]
    )


def suffix_columns(df: DataFrame, keys: Sequence[str], suffix: str) -> DataFrame:
    """Append ``suffix`` to every non-key column name to identify its source."""
    return df.toDF(*[name if name in keys else name + suffix for name in df.columns])
