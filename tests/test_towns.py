"""Tests for ZIP-to-town resolution against hand-computed and brute-force results. Names are synthetic."""

import unicodedata
from functools import cache
from random import Random

from gablemart.operators.spelling import fuzzy_match
from gablemart.plans.geography.towns import zip_master_record
from gablemart.statements import build_statement
from tests.building import records, write_tables
from tests.comparing import assert_rows, run_sql


@cache
def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def normalize_name(name: str) -> str:
    unaccented = "".join(
        c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn"
    )
    return unaccented.strip(" ").encode().lower().decode()


def test_master_record_handles_each_match_type_and_breaks_ties(
    spark, tmp_path, as_on_a_cluster
):
    places = records(
        "postal_code place_name admin_code1",
        ("1", None, "AA"),
        ("1", "Upton", "AA"),
        ("1", "Cañón Alto", "AA"),
        ("2", "Norby", "AA"),
        ("2", "Corby", "AA"),
        ("8", "Øm", "AA"),
    )
    reported_towns = records(
        "regionname city state",
        (1, "Upton", None),
        (1, " CANON ALTO ", "BB"),
        (1, "Upton", "AA"),
        (3, "Torby", "AA"),
        (4, "Corby", "BB"),
        (5, "Corbyton", "AA"),
        (6, None, "AA"),
        (7, "øm😀", "AA"),
    )
    data_dir = write_tables(
        tmp_path,
        postal_places=[place | {"country_code": "US"} for place in places],
        home_values=[town | {"d_2020_01_31": 1.0} for town in reported_towns],
    )
    assert_rows(
        zip_master_record(spark, data_dir),
        [
            (1, "Cañón Alto", "AA", "postal", 3, 0),
            (2, "Norby", "AA", "postal", 4, None),
            (3, "Norby", "AA", "matched", 4, 1),
            (4, "Corby", "BB", "claimed", None, None),
            (5, "Corbyton", "AA", "claimed", None, None),
            (6, None, None, "unknown", None, None),
            (7, "Øm", "AA", "matched", 6, 2),
            (8, "Øm", "AA", "postal", 6, None),
        ],
    )


def test_fuzzy_match_finds_names_of_any_length(spark, as_on_a_cluster):
    rng = Random(5)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "😀"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    candidates = ["".join(rng.choices("abc", k=rng.randrange(25))) for _ in range(80)]
    queries = {add_typos(name) for name in candidates * 4}
    best_matches = {
        q: min((edits(q, name), n) for n, name in enumerate(candidates))
        for q in queries
    }
    matches_df = fuzzy_match(
        spark.createDataFrame(
            [(0, name) for name in (*queries, None)], "k int, name string"
        ),
        spark.createDataFrame(
            [(0, *row) for row in enumerate(candidates)], "k int, n int, name string"
        ),
        ["k"],
        "name",
        "n",
        max_edits=2,
    )
    expected = [(name, *best) for name, best in best_matches.items() if best[0] <= 2]
    assert_rows(matches_df.select("name", "distance", "n"), expected)


def test_master_record_matches_brute_force_on_sample_data(spark, large_sample_dir):
    def query_rows(sql: str) -> list[tuple]:
        return [
            tuple(row.values()) for row in run_sql(sql, large_sample_dir).to_pylist()
        ]

    places = query_rows(
        f"SELECT zip, city, state, line_no FROM ({build_statement('dimension_rows')})"
    )
    home_value_rows = query_rows(
        "SELECT regionname, city, state FROM home_values ORDER BY line_no DESC"
    )
    reported_towns = {row[0]: row[1:] for row in home_value_rows if None not in row}

    def resolve_town(zip_code: int) -> tuple:
        city, state = reported_towns.get(zip_code, (None, None))
        zip_places = [place for place in places if place[0] == zip_code]
        scored = [
            (
                (
                    None
                    if None in (city, place[1])
                    else edits(normalize_name(city), normalize_name(place[1]))
                ),
                place,
            )
            for place in zip_places
            or [p for p in places if state is not None and p[2] == state]
        ]
        if matches := [
            (d, place) for d, place in scored if zip_places or d in (0, 1, 2)
        ]:
            distance, place = min(matches, key=lambda m: (m[0] is None, m[0], m[1][3]))
            return (
                *place[1:3],
                "postal" if zip_places else "matched",
                place[3],
                distance,
            )
        return city, state, "unknown" if city is None else "claimed", None, None

    zips = {
        row[0]
        for row in places
        + query_rows(f"SELECT zip FROM ({build_statement('house_price_fact')})")
    }
    expected = [(zip_code, *resolve_town(zip_code)) for zip_code in zips]
    assert {row[3] for row in expected} == {"postal", "matched", "claimed", "unknown"}
    assert_rows(zip_master_record(spark, large_sample_dir), expected)
