"""Test models, sketches and iterative jobs against brute-force results or accuracy targets."""

import json
import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from citygrain.jobs import blocks, geography, market, sql
from citygrain.plans import deeds, models
from citygrain.plans.silver import clean_tables
from tests.support import (
    assert_same_rows,
    data_dir,
    connect_duckdb,
    haversine,
    jts,
    collect_sorted,
    union_find,
)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def db(folder):
    return connect_duckdb(folder)


@pytest.fixture(scope="module")
def sales(db):
    return db.sql(sql.statement("clean_sales")).df()


def load_layer_shapes(db, layer):
    rows = db.sql(
        f"SELECT feature_id, props_json, geom_json FROM map_features WHERE layer = '{layer}'"
    )
    parsed = (
        (feature_id, json.loads(props or "{}"), json.loads(geom))
        for feature_id, props, geom in rows.fetchall()
        if geom
    )
    return [row for row in parsed if row[2]["coordinates"]]


def get_line_parts(line):
    return (
        [line["coordinates"]] if line["type"] == "LineString" else line["coordinates"]
    )


def load_district_shapes(spark, db):
    rows = db.sql("SELECT c_ar::INT, surface, geom_json FROM districts").fetchall()
    return [
        (district_id, area, jts(spark, json.loads(geom)))
        for district_id, area, geom in rows
    ]


def test_hedonic_index_matches_row_level_least_squares(spark, folder, sales):
    rows = sales.dropna(subset=["annee", "arrondissement"])
    year_dummies = pd.get_dummies(rows.annee)
    controls = [
        pd.get_dummies(rows.arrondissement, drop_first=True),
        rows.type_local == "Maison",
    ]
    design = np.column_stack(
        [year_dummies, *controls, np.log(rows.surface_reelle_bati)]
    ).astype(float)
    coefficients = np.linalg.lstsq(design, np.log(rows.prix_m2))[0]
    expected = [
        (
            int(year),
            int(year_dummies[year].sum()),
            100 * math.exp(coefficient - coefficients[0]),
        )
        for year, coefficient in zip(year_dummies, coefficients)
    ]
    assert_same_rows(market.hedonic_price_index(spark, folder).collect(), expected)


def test_estimates_outperform_district_median_baseline(spark, folder, sales):
    predictions = market.estimate_sale_prices(spark, folder).toPandas()
    training = sales[(sales.annee < sales.annee.max()).fillna(False)]
    district_medians = training.groupby("arrondissement").prix_m2.median().to_dict()
    baseline = predictions.arrondissement.map(district_medians).fillna(
        training.prix_m2.median()
    )

    def median_relative_error(estimates):
        return (estimates / predictions.prix_m2 - 1).abs().median()

    assert len(predictions) == (sales.annee == sales.annee.max()).sum()
    assert predictions.prix_m2_estime.between(500, 50000).all()
    assert median_relative_error(
        predictions.prix_m2_estime
    ) < 0.9 * median_relative_error(baseline)


def test_holdout_prices_do_not_leak_into_estimates(spark, folder):
    sales_df = clean_tables(spark, folder)["sales"]
    altered_df = sales_df.withColumn(
        "prix_m2", F.expr("IF(annee = 2025, 777D, prix_m2)")
    )
    original_rows, altered_rows = (
        models.estimate_sale_prices(df).drop("prix_m2").collect()
        for df in (sales_df, altered_df)
    )
    assert_same_rows(original_rows, altered_rows)


def test_models_handle_empty_training_data(spark, folder):
    sales_df = clean_tables(spark, folder)["sales"]
    single_year_df = models.estimate_sale_prices(sales_df.where("annee = 2025"))
    assert collect_sorted(single_year_df.select("prix_m2_estime").distinct()) == [
        (None,)
    ]
    assert models.estimate_sale_prices(sales_df.limit(0)).isEmpty()
    assert models.hedonic_price_index(sales_df.limit(0)).isEmpty()


def test_approx_quantiles_are_within_rank_error(spark):
    folder = data_dir("sf0.1")
    prices = (
        connect_duckdb(folder)
        .sql(sql.statement("plausible_sales"))
        .df()
        .groupby("code_commune")
        .prix_m2
    )
    rows = market.approx_price_quantiles(spark, folder).collect()
    assert len(rows) == prices.ngroups
    for commune, count, *estimates in rows:
        values = prices.get_group(commune).to_numpy()
        assert count == len(values)
        for p, estimate in zip((0.1, 0.25, 0.5, 0.75, 0.9), estimates, strict=True):
            assert (values < estimate).sum() <= (p + 0.001) * count + 1
            assert (values <= estimate).sum() >= (p - 0.001) * count - 1


def test_approx_deed_counts_are_within_tolerance_and_ignore_duplicates(spark):
    lots_df = spark.range(300_000).selectExpr(
        "string(id DIV 2) AS id_mutation",
        "array('75101', '75102', '92001')[int(id % 3)] AS code_commune",
    )
    counts, counts_with_duplicates = (
        dict(
            collect_sorted(
                deeds.approx_distinct_deeds(df).select("area_code", "nb_deeds")
            )
        )
        for df in (lots_df, lots_df.union(lots_df).repartition(5))
    )
    exact_counts = dict.fromkeys(["75101", "75102", "92001", "92"], 100_000) | {
        "75": 150_000,
        "all": 150_000,
    }
    assert counts == counts_with_duplicates == pytest.approx(exact_counts, rel=0.03)


def test_cycle_network_components_match_union_find(spark, folder, db):
    edges = [
        (lane, tuple(path[end]))
        for lane, _, line in load_layer_shapes(db, "cycle_lanes")
        for path in get_line_parts(line)
        for end in (0, -1)
    ]
    components = [
        [node for node in nodes if isinstance(node, int)] for nodes in union_find(edges)
    ]
    expected = [
        (lane, min(lanes), len(lanes)) for lanes in components for lane in lanes
    ]
    assert_same_rows(
        geography.cycle_network_components(spark, folder).collect(), expected
    )


def test_green_area_matches_polygon_clipping(spark, folder, db):
    spaces = [
        (props.get("surface_totale_reelle") or 0, jts(spark, shape))
        for _, props, shape in load_layer_shapes(db, "green_spaces")
    ]
    expected = []
    for district_id, district_area, district in load_district_shapes(spark, db):
        intersecting = (
            (area, space) for area, space in spaces if space.intersects(district)
        )
        green_area = math.fsum(
            area * space.intersection(district).getArea() / space.getArea()
            for area, space in intersecting
        )
        expected.append((district_id, green_area, green_area / district_area * 100))
    assert_same_rows(
        geography.green_area_by_district(spark, folder).collect(), expected
    )


def test_lane_lengths_match_line_clipping(spark, folder, db):
    lanes = [
        (line, jts(spark, line)) for _, _, line in load_layer_shapes(db, "cycle_lanes")
    ]
    expected = []
    for district_id, district_area, district in load_district_shapes(spark, db):
        paths = (
            path
            for line, shape in lanes
            if shape.intersects(district)
            for path in get_line_parts(line)
        )
        km = 0.0
        for a, b in (
            pair for path in paths for pair in pairwise(path) if pair[0] != pair[1]
        ):
            segment = jts(spark, {"type": "LineString", "coordinates": [a, b]})
            km += (
                haversine(a, b)
                / 1000
                * segment.intersection(district).getLength()
                / math.dist(a, b)
            )
        expected.append((district_id, km, km / district_area * 1e6))
    assert_same_rows(
        geography.cycle_lane_length_by_district(spark, folder).collect(), expected
    )


def test_missing_block_prices_are_imputed_from_neighbours(spark):
    folder = data_dir("sf0.001")
    db = connect_duckdb(folder)
    blocks_by_vertex = defaultdict(set)
    neighbours = defaultdict(set)
    for block, x, y in (
        db.sql(sql.statement("block_vertices")).select("code_iris, x, y").fetchall()
    ):
        blocks_by_vertex[x, y].add(block)
    for adjacent_blocks in blocks_by_vertex.values():
        for block in adjacent_blocks:
            neighbours[block] |= adjacent_blocks

    observed = (
        db.sql(sql.statement("block_prices"))
        .select("code_iris, prix_m2_median")
        .fetchall()
    )
    known, frontier, step = (
        {},
        {block: (price, 0) for block, price in observed if price},
        0,
    )
    while frontier:
        known, step = known | frontier, step + 1
        neighbour_prices = {
            b: [known[n][0] for n in neighbours[b] if n in known]
            for b in neighbours.keys() - known
        }
        frontier = {
            block: (sum(prices) / len(prices), step)
            for block, prices in neighbour_prices.items()
            if prices
        }
    assert step > 2
    expected = [(block, *known.get(block, (None, None))) for block, _ in observed]
    assert_same_rows(blocks.fill_block_prices(spark, folder).collect(), expected)


def test_block_clusters_are_compact_and_ordered_by_price(spark, folder, db):
    typology = blocks.block_typology(spark, folder).toPandas()
    complete_cases = (
        db.sql(sql.statement("block_affordability"))
        .df()
        .dropna(subset=["prix_m2_median", "revenu_median"])
    )
    assert sorted(typology.code_iris) == sorted(complete_cases.code_iris)

    features = typology[["prix_m2_median", "surface_median", "revenu_median"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(typology.cluster).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.prix_m2_median.is_monotonic_increasing
    )
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) + 1 == typology.cluster).mean() >= 0.98
    assert (
        sq_distances[np.arange(len(typology)), typology.cluster - 1].sum()
        <= scaled.size / 2
    )
