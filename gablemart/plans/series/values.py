"""Home value time series, built from the positive values in each ZIP's first-listed row."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.dates import date_array_sql
from gablemart.functions.values import quoted
from gablemart.operators.ordering import first_per_key
from gablemart.operators.reshape import find_date_columns
from gablemart.sources.tables import read_input


def december(year: int) -> int:
    """Return the ``month_index`` of December in the given year."""
    return year * 12 + 11


class ValueSeries:
    """Time series views of the wide value index. Months are identified by ``month_index``."""

    def __init__(self, home_values: DataFrame):
        self._rows = home_values.filter("regionname IS NOT NULL")
        date_columns = find_date_columns(home_values)
        self._days = {day.year * 12 + day.month - 1: day for day in date_columns}
        self._columns = {
            month: quoted(date_columns[day]) for month, day in self._days.items()
        }
        self.calendar = range(
            min(self._days, default=0), max(self._days, default=-1) + 1
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ValueSeries":
        """Load the series from the ``home_values`` table in ``data_dir``."""
        return cls(read_input(spark, data_dir, "home_values"))

    def packed(self, months: Iterable[int], *extra_columns: str) -> DataFrame:
        """Return one row per ``zip`` with the given months' values in the ``cells`` array.

        ``growths`` holds the log growth between consecutive values, so it is one element shorter.
        Only the requested month columns are read.
        """
        month_columns_sql = ", ".join(
            self._columns.get(month, "NULL") for month in months
        )
        nullify_invalid_sql = "value -> IF(value > 0, nanvl(value, NULL), NULL)"
        series_df = self._rows.selectExpr(
            "line_no",
            "regionname AS zip",
            *extra_columns,
            f"transform(CAST(array({month_columns_sql}) AS array<double>), {nullify_invalid_sql}) AS cells",
        )
        log_growth_sql = "transform(slice(cells, 2, size(cells)), (value, at) -> ln(value / cells[at]))"
        deduplicated_df = first_per_key(series_df, ["zip"], ["line_no"]).drop("line_no")
        return deduplicated_df.withColumn("growths", F.expr(log_growth_sql))

    def monthly(self, *extra_columns: str) -> DataFrame:
        """Return ``month_no``, ``month_end``, ``home_value`` and ``growth`` per observed ZIP-month.

        ``growth`` is the log growth, or null if the previous calendar month has no value.
        The output stays partitioned by ZIP, so windows over a ZIP need no additional shuffle.
        """
        dates_sql = date_array_sql(self._days.get(month) for month in self.calendar)
        return (
            self.packed(self.calendar, *extra_columns)
            .selectExpr("*", "posexplode(cells) AS (at, home_value)")
            .filter("home_value IS NOT NULL")
            .selectExpr(
                "zip",
                *extra_columns,
                f"at + {self.calendar.start} AS month_no",
                f"{dates_sql}[at] AS month_end",
                "home_value",
                "ln(home_value / get(cells, at - 1)) AS growth",
            )
        )

    def yearly_profiles(self, first_year: int, last_year: int) -> DataFrame:
        """Return ``packed`` December values for ZIPs that have one for every year in the range."""
        year_end_df = self.packed(map(december, range(first_year, last_year + 1)))
        return year_end_df.filter(
            "forall(growths, growth -> abs(growth) < double('Infinity'))"
        )
