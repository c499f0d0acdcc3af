"""Test the repeat-sales index and comparable sales on synthetic data."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import numpy as np

from citygrain.jobs import market, sql
from citygrain.operators.joins import BROADCAST_BYTES
from citygrain.operators.spatial.patches import ROWS_PER_PATCH
from citygrain.plans import deeds
from tests.support import (
    assert_same_rows,
    data_dir,
    connect_duckdb,
    make_df,
    haversine,
    measure_scratch_bytes,
    session_conf,
    union_find,
)

SALES_SCHEMA = """
    id_mutation string, arrondissement int, date_mutation date, longitude double, latitude double,
    nombre_pieces_principales int, prix_m2 double, valeur_fonciere double, type_local string,
    surface_reelle_bati double"""


def test_index_chains_in_both_directions_and_is_null_for_disconnected_years(spark):
    dwellings = [
        (1, {2020: 100.0, 2022: 121.0}),
        (1, {2021: 200.0, 2022: 220.0}),
        (1, {2024: 50.0, 2025: 99.0}),
        (2, {2023: 100.0, 2024: 200.0}),
        (2, {2023: 100.0, 2024: 800.0}),
        (None, {2020: 1.0, 2021: 2.0}),
        (3, {2020: 1.0}),
    ]
    rows = [
        (f"{n}-{year}", district, date(year, 1, 1), n, 0, None, 1, price)
        for n, (district, prices) in enumerate(dwellings)
        for year, price in prices.items()
    ]
    rows.append(("within the year", 3, date(2020, 12, 31), 6, 0, None, 1, 2.0))
    assert_same_rows(
        deeds.repeat_sales_index(make_df(spark, rows, SALES_SCHEMA)).collect(),
        [
            *[
                (1, 2020, 2020, 1, 100.0),
                (1, 2021, 2020, 1, 110.0),
                (1, 2022, 2020, 2, 121.0),
            ],
            *[(1, 2024, 2020, 1, None), (1, 2025, 2020, 1, None)],
            *[(2, 2023, 2023, 2, 100.0), (2, 2024, 2023, 2, 400.0)],
        ],
    )
    assert deeds.repeat_sales_index(make_df(spark, [], SALES_SCHEMA)).collect() == []


def test_index_matches_least_squares_over_all_pairs(spark):
    source_dir, expected = data_dir("sf0.1"), []
    pairs = connect_duckdb(source_dir).sql(f"""
        SELECT arrondissement, year(date_mutation - holding_days) AS bought,
               year(date_mutation) AS sold, ln(valeur_fonciere / previous_valeur) AS gain
        FROM ({sql.statement("repeat_sales")}) WHERE bought <> sold""")
    for district, group in pairs.df().groupby("arrondissement"):
        counts = Counter([*group.bought, *group.sold])
        years = sorted(counts)
        sold, bought = (
            np.equal.outer(group[side].values, years) for side in ("sold", "bought")
        )
        effects = np.linalg.lstsq(sold * 1.0 - bought, group.gain)[0]
        (connected_years,) = (
            nodes
            for nodes in union_find(zip(group.bought, group.sold))
            if years[0] in nodes
        )
        for year, effect in zip(years, effects - effects[0]):
            index = 100 * math.exp(effect) if year in connected_years else None
            expected.append((int(district), year, years[0], counts[year], index))
    assert len(expected) > 50
    assert_same_rows(market.repeat_sales_index(spark, source_dir).collect(), expected)


def test_comparables_match_brute_force_under_spatial_skew(spark, any_size):
    rng, rows = random.Random(5), []
    for n in range(1_200):
        spread = rng.choice([0, 0.002, 0.05])
        coords = rng.choice([(2.35, 48.85)] * 9 + [(179.999, 0.0)])
        lon, lat = (
            (value + rng.uniform(-spread, spread) + 180) % 360 - 180 for value in coords
        )
        day = date(2021, 1, 1) + timedelta(
            rng.choice([0, 1, 365, 366, rng.randrange(700)])
        )
        rows.append(
            (f"s{n}", 1, day, lon, lat, rng.choice([2, 2, None]), rng.uniform(5e3, 2e4))
        )
    excluded_rows = [("copies", *rows[0][1:])] * 2 + [
        ("undated", 1, None, *rows[0][3:])
    ]
    excluded_rows += [
        (str(lon), *rows[0][1:3], lon, 48.85, 2, 1.0) for lon in (None, math.nan, 181)
    ]

    expected = []
    for sale_id, _, sale_date, *coords, rooms, price in rows:
        candidates = sorted(
            (
                haversine(coords, other_coords),
                sale_date - other_date,
                other_id,
                other_price,
            )
            for other_id, _, other_date, *other_coords, other_rooms, other_price in rows
            if other_rooms == rooms and 1 <= (sale_date - other_date).days <= 365
        )
        nearest = [c for c in candidates if c[0] <= 1_000][:5]
        median = statistics.median(c[3] for c in nearest) if nearest else None
        expected.append(
            (sale_id, price, [c[2] for c in nearest], median, median and price / median)
        )
    assert {len(row[2]) for row in expected} == set(range(6))
    sales_df = make_df(spark, rows + excluded_rows, SALES_SCHEMA)
    assert_same_rows(deeds.comparable_sales(sales_df).collect(), expected)
    assert deeds.comparable_sales(sales_df.limit(0)).collect() == []


def test_comparables_span_spatial_partitions_without_shuffling_candidates(spark):
    rng, rows = random.Random(6), []
    for n in range(8_000):
        day = date(2021, 1, 1) + timedelta(rng.randrange(700))
        spread = rng.choice([0.002, 0.02])
        rows.append(
            (f"s{n}", 1, day, rng.gauss(2.35, spread), rng.gauss(48.85, spread), 2, 9e3)
        )
    sales_df = make_df(spark, rows, SALES_SCHEMA)
    with session_conf(
        spark, {BROADCAST_BYTES.key: 1_000_000, ROWS_PER_PATCH.key: 1_000}
    ):
        actual, scratch_bytes = measure_scratch_bytes(
            spark, lambda: deeds.comparable_sales(sales_df).collect()
        )
    assert len(actual) == len(rows)
    comparables = {row.id_mutation: row.comparable_ids for row in actual}
    for sale_id, _, sale_date, *coords, _, _ in rows[::40]:
        candidates = sorted(
            (haversine(coords, other_coords), sale_date - other_date, other_id)
            for other_id, _, other_date, *other_coords, _, _ in rows
            if 1 <= (sale_date - other_date).days <= 365
        )
        assert comparables[sale_id] == [c[2] for c in candidates[:5] if c[0] <= 1_000]
    assert scratch_bytes < 1_000 * len(rows)
