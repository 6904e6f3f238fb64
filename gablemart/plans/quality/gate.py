"""Data quality gate: a stored table must be readable, non-empty and have no all-null columns."""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from gablemart.errors import TableContentError, UnreadableTableError
from gablemart.operators.profile import profile_columns
from gablemart.session import run_concurrently, create_report_df
from gablemart.storage.tables import open_table

# Spark errors caused by the stored files. Other failures do not indicate a problem with the table.
_READ_ERROR_PATTERN = re.compile(
    r"\[(PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER"
    r"|CANNOT_MERGE_SCHEMAS).*"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableCheck:
    """Quality check result for one table path. An unreadable table has only a ``read_error``."""

    path: str
    row_count: int | None = None
    column_count: int | None = None
    all_null_columns: str | None = None
    read_error: str | None = None
    profile: Sequence[Row] = field(default=(), repr=False)

    @property
    def name(self) -> str:
        """The base name of the table directory."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def verdict(self) -> str:
        """The first matching status: ``unreadable``, ``empty``, ``all_null_column`` or ``pass``."""
        if self.read_error:
            return "unreadable"
        if not self.row_count:
            return "empty"
        return "all_null_column" if self.all_null_columns else "pass"

    @property
    def passed(self) -> bool:
        """Whether the table passed all checks."""
        return self.verdict == "pass"

    def enforce(self) -> None:
        """Raise ``UnreadableTableError`` or ``TableContentError`` if the table did not pass."""
        if self.read_error:
            raise UnreadableTableError(f"{self.path} cannot be read: {self.read_error}")
        if not self.row_count:
            raise TableContentError(f"{self.path} has no rows")
        if self.all_null_columns:
            raise TableContentError(
                f"{self.path} has no value in: {self.all_null_columns}"
            )


def _catch_read_errors(path: str, run_check: Callable[[], TableCheck]) -> TableCheck:
    try:
        return run_check()
    except UnreadableTableError as error:
        return TableCheck(path, read_error=str(error))
    except (PySparkException, Py4JJavaError) as error:
        if error_match := _READ_ERROR_PATTERN.search(str(error)):
            return TableCheck(path, read_error=error_match[0])
        raise


def _profile_table(path: str, read: Callable[[], DataFrame]) -> TableCheck:
    stats = profile_columns(read(), with_totals=True).collect()
    all_null_cols = sorted(
        c.column_name.lower() for c in stats if c.row_count and not c.filled_count
    )
    return TableCheck(
        path, stats[0].row_count, len(stats), ",".join(all_null_cols), profile=stats
    )


def count_rows(spark: SparkSession, path: str) -> int | None:
    """Count a stored table's rows without decoding its values; return None if it is unreadable."""
    check = _catch_read_errors(
        path, lambda: TableCheck(path, open_table(spark, path).count())
    )
    return check.row_count


def check_rows(
    path: str, read: Callable[[], DataFrame], enforce: bool = False
) -> TableCheck:
    """Check the table that ``read`` loads from ``path``, in one pass over all its columns."""
    check = _catch_read_errors(path, partial(_profile_table, path, read))
    log.log(
        logging.INFO if check.passed else logging.WARNING,
        "%s: %s",
        check.verdict,
        check,
    )
    if enforce:
        check.enforce()
    return check


def check_table(spark: SparkSession, path: str, enforce: bool = False) -> TableCheck:
    """Check all current rows of any stored table or plain Parquet directory."""
    return check_rows(str(path), partial(open_table, spark, path), enforce)


def check_tables(spark: SparkSession, paths: Sequence[str]) -> list[TableCheck]:
    """Check several tables concurrently; a failed check does not stop the others."""
    return run_concurrently(
        spark, *[partial(check_table, spark, path) for path in paths]
    )


def build_gate_report(spark: SparkSession, checks: Iterable[TableCheck]) -> DataFrame:
    """Build a report with one row per table check."""
    return create_report_df(
        spark,
        [
            (c.name, c.row_count, c.column_count, c.all_null_columns, c.verdict)
            for c in checks
        ],
        """table_name string, row_count bigint, column_count int, all_null_columns string,
           verdict string""",
    )
