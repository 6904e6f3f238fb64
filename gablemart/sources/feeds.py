"""File layouts and column parsers for the seven source feeds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column

from gablemart.functions.cells import (
    double_cell,
    integer_cell,
    text_cell,
    whole_number_cell,
)
from gablemart.functions.dates import parse_date
from gablemart.sources.tables import (
    LISTING_COLUMNS,
    POSTAL_COORDINATES,
    POSTAL_NAMES,
    SALE_COLUMNS,
)
from gablemart.sources.unpacking import FileLayout


@dataclass(frozen=True)
class Feed:
    """A feed's file format. ``columns`` maps lowercase column names to their parsers."""

    layout: FileLayout
    columns: Mapping[str, Callable[[Column], Column]]
    optional: tuple[str, ...] = ()
    has_footer: bool = False
    has_month_columns: bool = False

    @property
    def needed(self) -> list[str]:
        """The required columns. A file missing any of them is rejected."""
        return [name for name in self.columns if name not in self.optional]


FEEDS = {
    "appraisals": Feed(
        FileLayout("zip", ","),
        {
            "tract": integer_cell,
            "seriesid": text_cell,
            "purpose": text_cell,
            "year": partial(integer_cell, data_type="int"),
            "value": double_cell,
        },
    ),
    "tract_map": Feed(
        FileLayout("plain", "|"),
        {
            "geoid_tract_20": integer_cell,
            "geoid_tract_10": integer_cell,
            "arealand_shared": double_cell,
        },
        optional=("arealand_shared",),
    ),
    "tract_zip": Feed(
        FileLayout("workbook"),
        {
            "tract": whole_number_cell,
            "zip": whole_number_cell,
            "res_ratio": double_cell,
        },
        optional=("res_ratio",),
    ),
    "listing_months": Feed(
        FileLayout("plain", ","),
        {
            **dict.fromkeys(
                ("month_date_yyyymm", "postal_code", "zip_name"), text_cell
            ),
            **dict.fromkeys((*LISTING_COLUMNS, "quality_flag"), double_cell),
        },
        optional=("zip_name",),
        has_footer=True,
    ),
    "sale_periods": Feed(
        FileLayout("gzip", "\t"),
        {
            "period_end": parse_date,
            **dict.fromkeys(("region", "property_type"), text_cell),
            **dict.fromkeys(SALE_COLUMNS, double_cell),
        },
    ),
    "home_values": Feed(
        FileLayout("plain", ","),
        {
            "regionname": integer_cell,
            **dict.fromkeys(("city", "metro", "countyname"), text_cell),
        },
        has_month_columns=True,
    ),
    "postal_places": Feed(
        FileLayout("zip", "\t", fixed_header=(*POSTAL_NAMES, *POSTAL_COORDINATES)),
        {
            **dict.fromkeys(POSTAL_NAMES, text_cell),
            **dict.fromkeys(POSTAL_COORDINATES, double_cell),
        },
    ),
}
