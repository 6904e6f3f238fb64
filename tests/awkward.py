"""Small, randomly generated test tables with a high rate of edge cases.

Keys are skewed so that a third of the rows share one, and values have low cardinality to produce
ties. The data includes nulls, NaN, zeros, malformed keys, extreme dates and coordinates at the
poles and the antimeridian.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

from gablemart.sources.feeds import FEEDS
from gablemart.sources.tables import LISTING_COLUMNS, SALE_COLUMNS
from tests.building import NAN, month_cells, month_column

ZIPS = [417, *range(1000, 1150), 999_999_999_999_999_999]
TRACTS = [*range(50, 130), 9_000_000_000_000_000_000]
STATES = ["AA", "AA", "BB", "aa", "", None]
METROS = ["Big, AA", "Big, AA", "Big, AA", "Small", "small", 'O\'Hara "x"', "", None]
BAD_ZIPS = [
    None,
    "",
    "Total",
    "417-0001",
    "٤١٧",
    "+417",
    "417\n",
    "\t417",
    "4 17",
    "1" * 19,
]
BAD_MONTHS = [
    None,
    "202013",
    "202000",
    "2020-03",
    "000001",
    "20203",
    "202003\n",
    "２０２００３",
]

# The first timestamp falls in a daylight saving gap in the test session's time zone.
TIMES = [
    datetime(2022, 3, 13, 2, 30),
    datetime(2021, 12, 1),
    datetime(2022, 1, 1),
    datetime(2022, 2, 1, 0, 0, 0, 1),
    datetime(2022, 10, 31, 23, 59, 59),
    datetime(2022, 11, 1),
    datetime(2022, 12, 1),
    datetime(2023, 1, 1),
]


class _RandomDataGenerator(Random):
    def key(self, keys: list):
        return keys[0] if self.random() < 1 / 3 else self.choice(keys)

    def spoil(self, value, *edge_cases):
        return self.choice(edge_cases or [None]) if self.random() < 0.08 else value

    def number(self, scale: float = 1.0):
        return self.spoil(
            self.randint(5, 12) * scale, None, NAN, 0.0, -scale, 100 * scale
        )

    def zip_text(self, zips: list):
        text = self.choice(["{}", "{:05d}", " {} "]).format(self.key(zips))
        return self.spoil(text, *BAD_ZIPS)

    def table(self, count: int, make_row) -> list[dict]:
        """Generate ``count`` rows plus duplicates, with shuffled, non-contiguous line numbers."""
        rows = [make_row(self) for _ in range(count)]
        rows += self.choices(rows, k=count // 8)
        line_numbers = self.sample(range(3 * len(rows)), len(rows))
        return [
            {**row, "line_no": n, "file_id": n} for row, n in zip(rows, line_numbers)
        ]


def _make_appraisal_row(dice: _RandomDataGenerator) -> dict:
    series = dice.choice(["COUNT", "COUNT", "MEAN", "MEDIAN", "P25", "P75"])
    return {
        "tract": dice.spoil(dice.key(TRACTS), None, 7),
        "seriesid": dice.spoil(series, None, "count", "MEAN ", "OTHER"),
        "purpose": dice.spoil(
            dice.choice(["Both", "Both", "Purchase"]), None, "both", "Refinance"
        ),
        "year": dice.spoil(dice.choice([2019, 2021, 2022]), None, 1),
        "value": dice.number(),
        "statepostal": dice.choice(STATES),
    }


def _make_tract_map_row(dice: _RandomDataGenerator) -> dict:
    return {
        "geoid_tract_20": dice.spoil(dice.choice(TRACTS)),
        "geoid_tract_10": dice.spoil(dice.key(TRACTS)),
        "arealand_shared": dice.number(),
    }


def _make_tract_zip_row(dice: _RandomDataGenerator) -> dict:
    return {
        "tract": dice.spoil(dice.key(TRACTS)),
        "zip": dice.spoil(dice.choice(ZIPS)),
        "res_ratio": dice.number(1 / 16),
    }


def _make_listing_row(dice: _RandomDataGenerator) -> dict:
    month = f"{dice.choice([2021, 2022])}{dice.randint(1, 12):02d}"
    landed_at = dice.choice(TIMES)
    return {
        "source_file": f"{landed_at:%Y%m%d}{dice.choice('ab')}.csv",
        "landed_at": landed_at,
        "month_date_yyyymm": dice.spoil(
            month, f" {month} ", "150002", "201901", *BAD_MONTHS
        ),
        "postal_code": dice.zip_text(ZIPS[:12]),
        **dict.fromkeys(LISTING_COLUMNS, dice.spoil(4.0, None, NAN, 0.0, -1.0, 9.0)),
        "median_listing_price": dice.number(50_000),
    }


def _make_sale_row(dice: _RandomDataGenerator) -> dict:
    period_end = date(dice.choice([2021, 2022]), dice.randint(1, 12), 1) - timedelta(
        days=1
    )
    region = dice.spoil(
        "Zip Code: {}", "{}", "Zip Code:{}", "a: {}: b", "a: b: {}", "a\n: {}"
    )
    return {
        "table_id": dice.spoil(dice.key(list(range(30)))),
        "region": dice.spoil(region.format(dice.zip_text([*ZIPS[:25], ZIPS[-1]]))),
        "state_code": dice.choice(STATES),
        "property_type": dice.spoil(
            dice.choice(["House", "Condo"]), None, " HOUSE", " ", "ÉTAGE"
        ),
        "period_begin": dice.spoil(
            period_end - timedelta(dice.choice([90, 90, 0, -400, 1500]))
        ),
        "period_end": dice.spoil(period_end, None, date(2022, 3, 1)),
        **{name: dice.number() for name in SALE_COLUMNS},
        "median_sale_price": dice.number(50_000),
        "last_updated": dice.spoil(dice.choice(TIMES)),
    }


def _make_home_value_row(dice: _RandomDataGenerator) -> dict:
    """Generate a cyclical value series with gaps. ZIPs can share a seed, and seed 0 is flat."""
    seed = dice.randrange(60)
    rng = Random(seed)
    level, values = 1e5 * rng.randint(1, 4), []
    for month in range(120):
        level *= 1 + bool(seed) * (
            0.01 * math.sin(month / 9 + seed) + rng.gauss(0, 0.004)
        )
        values.append(float(round(level)))
    if dice.random() < 0.6:
        start, stop = sorted(dice.choices(range(-40, 170), k=2))
        values = [
            dice.spoil(value, None, NAN, 0.0, -1.0) if start <= month < stop else None
            for month, value in enumerate(values)
        ]
    monthly_values = month_cells(2013, values)
    del monthly_values[month_column(2018, 5)]
    return {
        "regionname": dice.spoil(dice.choice(ZIPS)),
        "state": dice.choice(STATES),
        "city": dice.choice(["Ash", "Elm", None]),
        "metro": dice.choice(METROS),
        "countyname": dice.choice(["North", "South", "NaN", None]),
        **monthly_values,
    }


def _make_postal_place_row(dice: _RandomDataGenerator) -> dict:
    lat, lon = dice.key([(40.0, -100.0), (40.1, -100.1), (89.95, 0.0), (-12.0, 179.99)])
    if dice.random() < 0.7:
        lat = min(lat + dice.uniform(-0.1, 0.1), 90.0)
        lon = (lon + dice.uniform(-0.1, 0.1) + 180) % 360 - 180
    return {
        "country_code": dice.spoil("US", None, "us", "US ", "DE"),
        "postal_code": dice.zip_text(ZIPS),
        "place_name": dice.choice(
            ["Ash", "Elm", "Oak", "", None, f"Hamlet {dice.randrange(99)}"]
        ),
        "admin_code1": dice.spoil(dice.choice(STATES), "CC", "DD"),
        "latitude": dice.spoil(lat, None, NAN, 91.0, -60.0),
        "longitude": dice.spoil(lon, None, NAN, 181.0),
        "accuracy": dice.number(),
    }


def _make_download_row(dice: _RandomDataGenerator) -> dict:
    content = dice.randbytes(dice.randrange(4))
    return {
        "feed": dice.spoil(dice.key(list(FEEDS)), "", "unheard/of"),
        "file_name": dice.key(["a", "A", "a ", "../b", ""]),
        "fetched_at": dice.choice(TIMES),
        "content": content,
        "content_length": dice.spoil(len(content), 9, 0),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "appraisals": generator.table(3000, _make_appraisal_row),
        "tract_map": generator.table(170, _make_tract_map_row),
        "tract_zip": generator.table(220, _make_tract_zip_row),
        "listing_months": generator.table(1500, _make_listing_row),
        "sale_periods": generator.table(2000, _make_sale_row),
        "home_values": generator.table(130, _make_home_value_row),
        "postal_places": generator.table(400, _make_postal_place_row),
        "raw_files": generator.table(120, _make_download_row),
    }
