"""Test jobs against hand-calculated results for a small synthetic city.

Districts 1 and 2 are the squares west and east of longitude 2, between latitudes 46 and 48. The
origin of Lambert-93, at longitude 3 and latitude 46.5, lies in district 2 and in census block A.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from citygrain.cli import discover_jobs
from citygrain.plans.cleaning.statistics import CITY_EXPOSURE_COLUMNS, INCOME_FIELDS
from tests.support import assert_same_rows, append_raw_rows


def box(west, south, east, north):
    ring = [[west, south], [west, north], [east, north], [east, south], [west, south]]
    return {"type": "Polygon", "coordinates": [ring]}


def point(lon, lat):
    return {"type": "Point", "coordinates": [lon, lat]}


def line(*positions):
    return {"type": "LineString", "coordinates": positions}


def sale_row(
    transaction_id,
    day,
    price,
    area,
    rooms=2,
    commune="75101",
    kind="Appartement",
    lon=1.0,
):
    return transaction_id, day, price, None, None, commune, kind, area, rooms, lon, 47.0


def rent_row(
    neighborhood_id, code, reference_rent, rooms=2, lease="non meublé", place=None
):
    return (
        neighborhood_id,
        2021,
        None,
        None,
        rooms,
        None,
        lease,
        reference_rent,
        float("nan"),
        1.0,
        code,
        place,
    )


def fields(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


FEATURES = [
    (
        "green_spaces",
        {"nom_ev": "astride", "surface_totale_reelle": 80},
        box(1.5, 47, 3.5, 47.5),
    ),
    (
        "green_spaces",
        {"nom_ev": "corner", "surface_totale_reelle": "?"},
        box(4, 48, 5, 49),
    ),
    ("green_spaces", {"nom_ev": "shapeless", "surface_totale_reelle": 5}, None),
    (
        "transit_stations",
        {"nom_gares": "in", "mode": "TRAM", "res_com": "T1"},
        point(1, 47),
    ),
    ("transit_stations", {"nom_gares": "on the border", "mode": "RER"}, point(2, 47)),
    (
        "bike_stations",
        {"stationcode": "007", "capacity": 9, "code_insee_commune": "75056"},
        None,
    ),
    (
        "bike_stations",
        {"stationcode": "1", "code_insee_commune": "92012"},
        point(1, 47),
    ),
    ("restaurants", {"name": " Café ", "type": "bar"}, point(3, 46.5)),
    ("restaurants", {"name": "far", "type": "pub"}, point(9, 47)),
    ("cycle_lanes", {"nom": "through", "arrondissement": 7}, line([-1, 47], [5, 47])),
    ("cycle_lanes", {"nom": "outside"}, line([5, 47], [6, 47])),
]
FILES = {
    "income": [
        ";".join(["IRIS", *INCOME_FIELDS.values()]),
        '751010001;" 12,5 ";ns',
        "751020001;1 200;3",
        "75A020001;7;nan",
        "920010001;9;9",
    ],
    "crime": [
        "Code_departement;annee;indicateur;taux_pour_mille",
        *("75;2021;Vols;NA", "75;2021;Vols;1,5", "75;2021;Vols;9"),
        *('75;2021;"Coups; ""x""";2', "075;2022;Vols;3", "75;;Vols;4"),
    ],
    "noise": [
        "Année;a Lden;b_lden;c LDEN;a Ln b",
        "2021;60;60.5;1;NA",
        "x;70;;1;50",
        "2023;;;1;50",
    ],
    "air": [
        ";".join(
            [
                "Année",
                "1er ardt soumis NO2",
                "2e ardt soumis PM10",
                *CITY_EXPOSURE_COLUMNS,
            ]
        ),
        *("2021;30;1;<100;40", ";1;1;1;1"),
    ],
}
BLOCK_RING = [
    {"x": x, "y": y} for x, y in box(699e3, 6599e3, 701e3, 6601e3)["coordinates"][0]
]
TABLES = {
    "districts": [
        ("1", "75101", "West", 1e6, json.dumps(box(0, 46, 2, 48))),
        ("02", "75102", "East", 2e6, json.dumps(box(2, 46, 4, 48))),
        ("x", "75100", "Unnumbered", 1.0, "{}"),
    ],
    "census_blocks": [
        ("751020001", "A", "75102", "East", [BLOCK_RING]),
        ("751010001", "B", "75101", "West", None),
        ("920010001", "C", "92001", "Suburb", [BLOCK_RING]),
    ],
    "property_sales": [
        sale_row("a", "2021-01-01", 100_000.0, 20.0),
        sale_row("b", "2021-01-01", 140_000.0, 20.0),
        sale_row("c", "2022-01-11", 210_000.0, 20.0),
        *[sale_row("d", "2024-05-05", 400_000.0, 50.0, rooms=6, lon=3.0)] * 2,
        sale_row("d", "2024-05-05", 400_000.0, None, kind="Dépendance"),
        sale_row("e", "2021-02-02", 30_000.0, 10.0, commune="92001"),
        sale_row("f", "2021-02-02", 100.0, 10.0, kind="Maison"),
    ],
    "rents": [
        rent_row(1, "7510101", 20.0, place=" 47.5 ,1"),
        rent_row(2, "7510102", 30.0, place="47.5"),
        rent_row(3, "7510", 9.0, lease="Meublé"),
        rent_row(4, "7510103", float("nan")),
    ],
    "social_housing": fields(
        "annee arrondissement_texte nb_logements geo_point_2d",
        (2020, "Ville 01e", 5, "47, 1"),
        (2022, "1 et 2", 3, "47, 2"),
        (2022, "75011", 8, None),
        (2022, "99999999999", 1, None),
        (None, "1", 1, None),
    ),
    "trees": fields(
        "id_arbre arrondissement_texte geo_point_2d",
        *[(1, "SECTEUR 93 NORD", "47, 3")] * 2,
        (2, "BOIS", "47, 1"),
        *((n, f"VILLE {n}E ARRDT", None) for n in range(3, 8)),
    ),
    "facilities": fields(
        "type_equipement domaine code_commune lambert_x lambert_y",
        *[("B1", "Commerces", "75101", 700e3, 6600e3)] * 2,
        ("C1", "Enseignement", "75101", None, 6600e3),
        ("B1", "Commerces", "92001", 700e3, 6600e3),
    ),
    "monuments": fields(
        "id_monument departement coordonnees",
        ("kept", "75", "47,1"),
        ("unreadable", "75", "north"),
        ("blank", "75", ""),
        *((code, code, "47,1") for code in ("75;92", "075", "75 ")),
    ),
    "health_workers": fields(
        "nom profession code_insee coordonnees",
        ("commas", "b", "75101", "48,85, 2,35"),
        ("nan", "a", "75101", "nan, nan"),
        (None, "b", "75102", "47, 1"),
        ("suburb", "c", "92001", "47, 1"),
    ),
    "map_features": [
        (feature_id, layer, json.dumps(properties), geometry and json.dumps(geometry))
        for feature_id, (layer, properties, geometry) in enumerate(FEATURES)
    ],
    "stat_lines": [
        (100 * file_no + line_no, name, line_no, text)
        for file_no, (name, lines) in enumerate(FILES.items())
        for line_no, text in enumerate(lines, start=1)
    ],
}

CRIME = [('Coups; "x"', 2.0), ("Vols", 1.5)]
# Job name -> (space-separated select expressions, all expected rows).
EXPECTED = {
    "clean_rents": (
        "id_quartier arrondissement loyer_max latitude longitude",
        [
            (1, 1, None, 47.5, 1.0),
            (2, 1, None, 47.5, None),
            (3, None, None, None, None),
        ],
    ),
    "clean_social_housing": (
        "annee arrondissement longitude",
        [(2020, 1, 1.0), (2022, 1, 2.0), (2022, 75011, None)],
    ),
    "clean_income": (
        "code_commune arrondissement revenu_median taux_pauvrete",
        [("75101", 1, 12.5, None), ("75A02", 2, 7.0, None)],
    ),
    "clean_crime": (
        "annee indicateur taux_pour_mille",
        [(2021, *rate) for rate in CRIME],
    ),
    "clean_noise": (
        "annee lden_moyen ln_moyen",
        [(2021, 60.2, None), (None, 70.0, 50.0)],
    ),
    "clean_air_quality": (
        "line_no colonne valeur",
        [
            (2, "arr_01_nb_personnes_no2", 30.0),
            (2, "pm25_parisiens_depasse_vr", None),
            (2, "no2_parisiens_depasse_vr", 40.0),
        ],
    ),
    "clean_trees": (
        "arrondissement longitude",
        [(93, 3.0), (93, 3.0), *((n, None) for n in range(3, 8))],
    ),
    "clean_bike_stations": ("id_station capacity longitude", [("007", 9, None)]),
    "clean_districts": (
        "arrondissement surface_m2 srid geom_type nb_polygons nb_holes nb_vertices",
        [(1, 1e6, 4326, "Polygon", 1, 0, 5), (2, 2e6, 4326, "Polygon", 1, 0, 5)],
    ),
    "clean_blocks": (
        "nom_iris nb_polygons nb_vertices round(min_lon,3) round(max_lat,3)",
        [("A", 1, 5, 2.987, 46.509), ("B", 0, 0, None, None)],
    ),
    "clean_green_spaces": (
        "nom arrondissement surface_m2",
        [
            ("astride", 1, 80.0),
            ("astride", 2, 80.0),
            ("corner", 2, None),
            ("shapeless", None, 5.0),
        ],
    ),
    "clean_transit_stations": ("nom_station arrondissement ligne", [("in", 1, "T1")]),
    "clean_facilities": (
        "type_equipement arrondissement longitude latitude",
        [("B1", 2, 3.0, 46.5)] * 2,
    ),
    "clean_monuments": (
        "id_monument arrondissement",
        [("kept", 1), ("unreadable", None)],
    ),
    "clean_restaurants": ("name arrondissement cuisine", [(" Café ", 2, None)]),
    "clean_health_workers": (
        "nom arrondissement latitude longitude",
        [("commas", None, 48.0, 85.0), (None, 1, 47.0, 1.0)],
    ),
    "clean_cycle_lanes": (
        "nom arrondissement",
        [("through", 1), ("through", 2), ("outside", None)],
    ),
    "rental_yield": ("*", [(1, 2021, 2, 2, 6_000.0, 25.0, 5.0)]),
    "commune_price_trend": (
        "*",
        [
            ("75101", 2021, 2, 6_000.0, None),
            ("75101", 2022, 1, 10_500.0, 75.0),
            ("75101", 2024, 2, 8_000.0, None),
            ("92001", 2021, 1, 3_000.0, None),
        ],
    ),
    "whole_deed_prices": (
        "id_mutation nb_rows nb_dwellings prix_m2 plausible",
        [
            ("a", 1, 1, 5_000.0, True),
            ("b", 1, 1, 7_000.0, True),
            ("c", 1, 1, 10_500.0, True),
            ("d", 3, 2, 4_000.0, True),
            ("f", 1, 1, 10.0, False),
        ],
    ),
    "repeat_sales": (
        "*",
        [
            ("b", 1, date(2021, 1, 1), 140_000.0, "a", 100_000.0, 0, 40.0),
            ("c", 1, date(2022, 1, 11), 210_000.0, "b", 140_000.0, 375, 50.0),
        ],
    ),
    # Shop and bar counts normalize to 100 and 0; the three constant counts (total weight 0.55) to 50.
    "block_attractiveness": (
        "*",
        [("751020001", 2, 0, 0, 1, 0, 72.5), ("751010001", 0, 0, 0, 0, 0, 27.5)],
    ),
    "category_frequencies": (
        "*",
        [
            ("type_local", 1, "Appartement", 5),
            ("type_local", 2, "Dépendance", 1),
            ("type_local", 3, "Maison", 1),
            ("domaine", 1, "Commerces", 2),
            ("domaine", 2, "Enseignement", 1),
            ("profession", 1, "b", 2),
            ("profession", 2, "a", 1),
            ("mode", 1, "TRAM", 1),
            ("type", 1, "bar", 1),
        ],
    ),
    "district_code_agreement": (
        "*",
        [
            ("sales", 1, 1, "agree", 3),
            ("sales", 1, 2, "differ", 2),
            ("social_housing", 1, 1, "agree", 1),
            ("social_housing", 1, None, "outside", 1),
            ("social_housing", 75011, None, "no_point", 1),
            ("trees", 93, 2, "differ", 2),
            *(("trees", n, None, "no_point", 1) for n in range(3, 8)),
        ],
    ),
    "top_districts_by_score": (
        "*",
        [
            ("score_iau", 1, 2, 67.5),
            ("score_iau", 2, 1, 32.5),
            ("score_iqv", 1, 1, 65.0),
            ("score_iqv", 2, 2, 35.0),
            ("score_imm", 1, 1, 70.0),
            ("score_imm", 2, 2, 30.0),
        ],
    ),
    "top_districts_by_source": (
        "*",
        [
            ("social_housing", 1, 1, 8.0),
            ("social_housing", 2, 75011, 8.0),
            ("green_spaces", 1, 1, 80.0),
            ("green_spaces", 2, 2, 80.0),
            ("monuments", 1, 1, 1.0),
            ("trees", 1, 93, 2.0),
            *(("trees", n - 1, n, 1.0) for n in range(3, 7)),
            ("cycle_lanes", 1, 1, 1.0),
            ("cycle_lanes", 2, 2, 1.0),
            ("restaurants", 1, 2, 1.0),
            ("health_workers", 1, 1, 0.0),
        ],
    ),
    "export_map_layers": (
        "*",
        [
            *(
                (name, 1)
                for name in ("bike_stations", "transit_stations", "restaurants")
            ),
            *((name, 2) for name in ("districts", "blocks", "facilities", "monuments")),
            ("health_workers", 2),
            ("cycle_lanes", 3),
            ("green_spaces", 4),
        ],
    ),
    "green_area_by_district": (
        "arrondissement surface_verte_m2",
        [(1, 20.0), (2, 60.0)],
    ),
    "amenities_near_sales": (
        "id_mutation nb_commerces nb_monuments",
        [("a", 0, 1), ("b", 0, 1), ("c", 0, 1), ("d", 0, 0), ("d", 0, 0)],
    ),
    "score_pairs": (
        "*",
        [
            (1, 2, 1, "score_iau", "Attractivité", 32.5, 67.5),
            (1, 2, 2, "score_iqv", "Qualité vie", 65.0, 35.0),
            (1, 2, 3, "score_imm", "Mobilité", 70.0, 30.0),
            (1, 2, 4, "score_ist", "Tranquillité", 75.0, 25.0),
        ],
    ),
    "district_timeline": (
        "*",
        [
            (1, 2020, None, 5, 5, None, None, None, []),
            (1, 2021, 6_000.0, 0, 5, 30.0, 60.2, None, CRIME),
            (1, 2022, 10_500.0, 3, 8, None, None, None, []),
            (1, 2024, 8_000.0, 0, 8, None, None, None, []),
            (2, 2021, None, 0, 0, None, 60.2, None, CRIME),
            *(
                (2, year, None, 0, 0, None, None, None, [])
                for year in (2020, 2022, 2024)
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory, request):
    """Yield a future per selected job, run concurrently as one small job underuses the cores."""
    data_dir = tmp_path_factory.mktemp("town")
    for table, rows in TABLES.items():
        append_raw_rows(data_dir, table, rows)

    def run_job(name):
        return (
            discover_jobs()[name](spark, str(data_dir))
            .selectExpr(*EXPECTED[name][0].split())
            .collect()
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name)
        for name in (i.callspec.params["name"] for i in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(runs, name):
    assert_same_rows(runs[name].result(), EXPECTED[name][1])
