"""End-to-end job tests on a small synthetic dataset of edge cases, and on empty sources."""

import json
import math

import pytest

from citygrain.cli import discover_jobs, main
from citygrain.jobs import districts, gold, market, quality, silver, sql
from citygrain.operators import medians
from citygrain.plans.cleaning.registers import clean_sales
from citygrain.plans.cleaning.statistics import CITY_EXPOSURE_COLUMNS, INCOME_FIELDS
from citygrain.settings import City, SaleFilterRules
from citygrain.sources.jdbc import read_jdbc_table
from citygrain.sources.raw import SCHEMAS, RawTables
from tests.support import (
    assert_same_table,
    connect_duckdb,
    append_raw_rows,
    physical_plan,
    session_conf,
    collect_sorted,
)

HEADERS = {
    "income": ";".join(["IRIS", *INCOME_FIELDS.values()]),
    "crime": "annee;Code_departement;indicateur;taux_pour_mille",
    "noise": "Année;A Lden;lden_b;A Ln dB;Seuil LDEN",
    "air": ";".join(
        [
            "Année",
            *CITY_EXPOSURE_COLUMNS,
            "du 2e ardt soumis NO2",
            "hors ardt soumis NO2",
        ]
    ),
    "catalog": "id;source;nom;description;producteur;url;licence;format;frequence_maj;periode;"
    "indicateur;tags",
}


def square(west, south, size):
    east, north = west + size, south + size
    ring = [[west, south], [east, south], [east, north], [west, north], [west, south]]
    return json.dumps({"type": "Polygon", "coordinates": [ring]})


def point(lon, lat):
    return json.dumps({"type": "Point", "coordinates": [lon, lat]})


def sale_row(
    deed_id, price, area, commune="75101", day="2021-06-01", kind="Appartement"
):
    return deed_id, day, price, None, None, commune, kind, area, 2, 2.5, 48.5


def stat_lines(**lines_by_file):
    lines = [
        (name, line_number, text)
        for name, header in HEADERS.items()
        for line_number, text in enumerate(
            [header, *lines_by_file.get(name, [])], start=1
        )
    ]
    return [(i, *line) for i, line in enumerate(lines)]


def write_tables(directory, **tables):
    for name in SCHEMAS:
        append_raw_rows(directory, name, tables.get(name, []))
    return str(directory)


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    features = [
        (
            "green_spaces",
            '{"nom_ev":"Both","surface_totale_reelle":100}',
            square(2.75, 48.25, 0.5),
        ),
        (
            "green_spaces",
            '{"nsq_espace_vert":"x","surface_totale_reelle":7.5}',
            square(2.1, 48.1, 0.1),
        ),
        ("green_spaces", '{"nom_ev":', None),
        ("green_spaces", '{"nom_ev":"a"} and more', square(2.1, 48.1, 0.1) + "}"),
        ("green_spaces", '{"nsq_espace_vert":{"a":[1]},"nom_ev":"kept"}', None),
        (
            "bike_stations",
            '{"stationcode":"01","capacity":5,"code_insee_commune":"75056"}',
            point(2.5, 48.5),
        ),
        (
            "bike_stations",
            '{"capacity":7,"code_insee_commune":"75056"}',
            point(2.5, 48.5),
        ),
        (
            "bike_stations",
            '{"stationcode":"02","capacity":9,"code_insee_commune":"75056"}',
            point(3, 48.5),
        ),
        (
            "bike_stations",
            '{"stationcode":"03","capacity":9,"code_insee_commune":"92001"}',
            point(2.5, 48.5),
        ),
        ("restaurants", None, point(3.5, 48.5)),
        ("restaurants", "{}", square(3.4, 48.4, 0.1)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("town"),
        districts=[
            ("1", "75101", "West", 2e6, square(2, 48, 1)),
            ("2", "75102", "East", 0.0, square(3, 48, 1)),
            ("3", "75103", "Shapeless", 1e6, "not a shape"),
            ("IV", "75104", "Unnumbered", 1e6, square(2, 48, 2)),
        ],
        property_sales=[
            sale_row("lowest", 500_000.0, 1000.0),
            sale_row("lowest", 500_000.0, 1000.0),
            sale_row("highest", 500_000.0, 10.0, day="2024-02-29", kind="Maison"),
            sale_row("undated", 9_000.0, 1.0, commune="75102", day="2023-02-29"),
            sale_row("no district", 9_000.0, 1.0, commune="751AB"),
            sale_row("too cheap", 499.99, 1.0),
            sale_row("too dear", 50_000.01, 1.0),
            sale_row("too large", 9e6, 1000.1),
            sale_row("no area", 9_000.0, 0.0),
            sale_row("no price", math.nan, 1.0),
            sale_row("padded", 9_000.0, 1.0, kind="Maison "),
            sale_row("elsewhere", 9_000.0, 1.0, commune="07501"),
        ],
        rents=[
            {
                "id_quartier": 1,
                "annee": year,
                "loyer_ref": rent,
                "loyer_max": math.nan,
                "code_quartier_insee": code,
            }
            for year, rent, code in [
                (2025, 25.0, "7510101"),
                (2025, 25.05, "7510102"),
                (2024, 20.0, "7510201"),
                (2026, math.nan, "7510201"),
                (None, 30.0, "75"),
            ]
        ],
        social_housing=[
            {
                "annee": 2020,
                "arrondissement_texte": "Ville 1er",
                "nb_logements": 2**31 - 1,
            },
            {
                "annee": 2020,
                "arrondissement_texte": "01",
                "nb_logements": 1,
                "id_livraison": "a",
            },
            {"annee": 2020, "arrondissement_texte": "75002"},
        ],
        map_features=[(i, *feature) for i, feature in enumerate(features)],
        stat_lines=stat_lines(
            income=[
                "751010101; 30000 ;12,5",
                "751020101;0;ns",
                "751020102;nd;50",
                "920010101;1;1",
            ],
            crime=[
                '2020;75;"Vols; a.b";NA',
                '2020;75;"Vols; a.b";1,5',
                '2020;75;"Vols; a.b";9',
                ";75;x;1",
            ],
            noise=["2020;60;70.1;NA;99", "n/a;61;;50;99", "2022;;NA;50;99"],
            air=["2020;<100;5;7;NA", ";1;1;1;1"],
            catalog=["A;sales;;;;;;CSV|API", "B;unknown"],
        ),
    )


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("nothing"), stat_lines=stat_lines())


def test_clean_sales_keeps_boundary_values_and_duplicates(spark, town):
    cleaned_df = silver.clean_sales(spark, town).select(
        "id_mutation", "arrondissement", "annee"
    )
    assert collect_sorted(cleaned_df) == [
        ("highest", 1, 2024),
        ("lowest", 1, 2021),
        ("lowest", 1, 2021),
        ("no district", None, 2021),
        ("undated", 2, None),
    ]
    funnel = sorted(quality.sales_cleaning_funnel(spark, town).collect())
    assert [stage.nb_rows for stage in funnel] == [12, 11, 10, 7, 5]


def test_city_and_sale_filter_rules_are_configurable(spark, town):
    raw_df = RawTables(spark, town).table("property_sales")
    other_city_df = clean_sales(raw_df, City("Far", "07", "075"))
    assert collect_sorted(other_city_df.select("id_mutation")) == [("elsewhere",)]
    assert clean_sales(raw_df, rules=SaleFilterRules(max_price_m2=600)).count() == 2


def test_build_for_custom_city_exports_over_jdbc(spark, town, tmp_path, database):
    path_args = ["--data", town, "--output", str(tmp_path)]
    main(
        ["build", *path_args, "--city", "Far", "07", "075", "--jdbc-url", database],
        spark,
    )
    sales_df = read_jdbc_table(spark, database, "dvf_transactions")
    assert collect_sorted(sales_df.select("arrondissement", "prix_m2")) == [(1, 9000.0)]
    geometries_df = read_jdbc_table(spark, database, "geo_arrondissements")
    assert collect_sorted(geometries_df.select("arrondissement", "srid")) == [
        (1, 4326),
        (2, 4326),
        (3, None),
    ]


def test_sales_scan_uses_predicate_pushdown_and_column_pruning(
    spark, town, monkeypatch
):
    plans = []
    original_checkpoint = medians.checkpoint_and_measure

    def capture_plan(histogram, **metrics):
        plans.append(physical_plan(histogram))
        return original_checkpoint(histogram, **metrics)

    monkeypatch.setattr(medians, "checkpoint_and_measure", capture_plan)
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        market.price_trend(spark, town)
    scan = plans[0].partition("PushedFilters")[2]
    assert "StringStartsWith(code_commune,75)" in scan and "In(type_local" in scan
    assert "adresse_nom_voie" not in scan


def test_scorecard_fills_nulls_with_zero_before_scoring(spark, town):
    rows = sorted(gold.district_scorecard(spark, town).collect())
    expected = {
        "evol_prix_2021_2024_pct": [9900.0, 0.0, 0.0],
        "loyer_ref_median": [25.02, 0.0, 0.0],
        "nb_logements_sociaux": [2**31, 0, 0],
        "nb_programmes": [1, 0, 0],
        "indice_pression_immo": [0.67, 0.0, 0.0],
        "nb_restos_bars": [0, 1, 0],
        "nb_espaces_verts": [1, 1, 0],
        "surface_verte_m2": [107.5, 100.0, 0.0],
        "nb_stations_velib": [1, 0, 0],
        "capacite_velib": [12, 0, 0],
        "score_iau": [40.0, 60.0, 40.0],
        "score_ist": [50.0, 50.0, 50.0],
    }
    assert {name: [row[name] for row in rows] for name in expected} == expected


def test_year_without_data_falls_back_to_scorecard(spark, town):
    assert collect_sorted(districts.district_year_detail(spark, town, year=2024)) == [
        (1, 2024, 50000.0, 1, True, 25.02, False),
        (2, 2024, 9000.0, 1, False, 20.0, True),
        (3, 2024, 0.0, 0, False, 0.0, False),
    ]


def test_catalog_includes_source_without_table(spark, town):
    catalog_df = gold.source_catalog(spark, town).select(
        "id", "nom", "format", "nb_lignes"
    )
    assert collect_sorted(catalog_df) == [
        ("A", None, ["CSV", "API"], 5),
        ("B", None, [], None),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "clean_rents",
        "clean_income",
        "clean_crime",
        "clean_noise",
        "clean_air_quality",
        "clean_districts",
        "clean_green_spaces",
        "clean_bike_stations",
        "social_housing_indicators",
        "rent_stats",
        "whole_deed_prices",
        "duplicate_keys",
    ],
)
def test_job_matches_reference_sql_on_edge_cases(spark, town, name):
    expected = connect_duckdb(town).sql(sql.statement(name)).to_arrow_table()
    assert_same_table(discover_jobs()[name](spark, town).toArrow(), expected)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("rebuild_all_layers", 22),
        ("publish_serving_tables", 8),
        ("build_summary", 1),
        ("history_audit", 4),
        ("clean_crime", 0),
        ("district_choropleth", 0),
        ("block_choropleth", 0),
        ("fill_block_prices", 0),
        ("block_typology", 0),
        ("trees_per_green_space", 0),
        ("cycle_network_components", 0),
        ("nearest_transit_station", 0),
        ("stream_counter_daily_totals", 0),
    ],
)
def test_job_handles_empty_sources(spark, nothing, name, rows):
    assert len(discover_jobs()[name](spark, nothing).collect()) == rows
