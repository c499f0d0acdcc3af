import json
import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from citygrain.functions import geometry, numbers, text, times
from citygrain.functions.json import object_fields, parse_strict
from citygrain.functions.projection import lambert_latitude, lambert_longitude
from citygrain.functions.sphere import EARTH_RADIUS_M, great_circle_m
from tests.support import make_df, collect_sorted


def evaluate_expression(spark, build_expr, values, data_type="string"):
    df = make_df(spark, list(enumerate(values)), f"i int, v {data_type}")
    return [row[1] for row in sorted(df.select("i", build_expr(F.col("v"))).collect())]


def assert_cases(spark, build_expr, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, build_expr, cases, data_type)))
        == cases
    )


def test_parse_decimal_accepts_only_finite_decimal_literals(spark):
    valid = {" 12,5 ": 12.5, "-.5": -0.5, "+3.": 3.0, "1e3": 1000.0}
    invalid = [
        "ns",
        "nan",
        "NaN",
        "Infinity",
        "1 200",
        "",
        None,
        "1d",
        "0x1p3",
        "1e999",
        "1\n",
    ]
    assert_cases(spark, text.parse_decimal_comma, valid | dict.fromkeys(invalid))
    assert_cases(spark, text.parse_decimal, {"12,5": None, "12.5": 12.5, "<100": None})


def test_integer_parsing(spark):
    assert_cases(
        spark,
        text.parse_integer,
        {"2021": 2021, " 07 ": 7, "2021.0": None, "9" * 11: None},
    )
    assert_cases(
        spark,
        text.first_integer,
        {
            "Ville 11e": 11,
            "07": 7,
            "12 et 13": 12,
            "BOIS": None,
            "٣": None,
            "2147483648": None,
        },
    )


def test_parse_two_digits(spark):
    assert_cases(
        spark,
        lambda v: text.parse_two_digits(v, -2),
        {"75111": 11, "7511A": None, "7": None, "75+1": None},
    )
    assert_cases(
        spark,
        lambda v: text.parse_two_digits(v, 4),
        {"751103701": 10, "7511": None, None: None},
    )


def test_parse_lat_lon(spark):
    assert_cases(
        spark,
        lambda v: F.array(*text.parse_lat_lon(v).values()),
        {
            " 48.85,2.35 ": [48.85, 2.35],
            "48,85, 2,35": [48.0, 85.0],
            "48.85": [48.85, None],
            "48.85; 2.35": [None, None],
            "nan, nan": [None, None],
        },
    )


def test_parse_date_requires_valid_iso_date(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "14/06/2022",
        "2024-02-29 ",
        "2024",
        "0000-01-01",
        None,
    ]
    assert_cases(
        spark,
        times.parse_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_iso_timestamp_requires_utc_offset(spark):
    equivalent = [
        "04:00:00Z",
        "05:00:00+01:00",
        "05:00+01:00",
        "05:00:00.000+0100",
        "02:00:00-02",
    ]
    cases = {f"2025-11-03T{time}": 1762142400 for time in equivalent}
    cases |= dict.fromkeys(
        ["2025-11-03T04:00:00", "2025-11-31T04:00:00Z", "2025-11-03", None]
    )
    assert_cases(spark, lambda v: F.unix_seconds(times.parse_iso_timestamp(v)), cases)


def test_utc_functions_ignore_session_time_zone(spark):
    # 02:30 on this date falls in the session time zone's DST gap.
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    fractional_ts = datetime(2025, 11, 3, 0, 0, 1, 500, tzinfo=UTC)

    def build_utc_strings(v):
        hour = times.format_utc(times.utc_hour(v))
        return F.array(times.format_utc_iso(v), hour, times.utc_day(v).cast("string"))

    expected = {
        dst_gap_ts: ["2025-03-09T02:30:00", "2025-03-09 02:00:00", "2025-03-09"],
        fractional_ts: [
            "2025-11-03T00:00:01.000500",
            "2025-11-03 00:00:00",
            "2025-11-03",
        ],
        None: [None, None, None],
    }
    assert_cases(spark, build_utc_strings, expected, "timestamp")


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_rounding_modes_match_reference_implementations(spark, digits):
    values = [i / 200 for i in range(-2000, 2000)]
    step = Decimal(1).scaleb(-digits)
    references = {
        numbers.round_scaled: lambda x: float(np.round(x, digits)),
        numbers.round_exact: lambda x: round(x, digits),
        numbers.round_half_away: lambda x: float(
            Decimal(repr(x)).quantize(step, ROUND_HALF_UP)
        ),
        numbers.round_half_up: lambda x: float(
            math.floor(Decimal(repr(x)) / step + Decimal("0.5")) * step
        ),
    }
    actual = evaluate_expression(
        spark,
        lambda v: F.array(*(round_fn(v, digits) for round_fn in references)),
        values,
        "double",
    )
    assert actual == [
        [reference(value) for reference in references.values()] for value in values
    ]
    assert "-0.0," not in str(actual).replace("]", ",")


def test_round_half_away_tolerates_float_error_near_ties(spark):
    cases = {25.025 - 1e-12: 25.03, 25.025 - 1e-7: 25.02, 1e300: 1e300, None: None}
    assert_cases(spark, lambda v: numbers.round_half_away(v, 2), cases, "double")


def test_row_mean_skips_nulls(spark):
    df = make_df(
        spark, [(60.0, None, 70.0), (None, None, None)], "a double, b double, c double"
    )
    assert collect_sorted(df.select(numbers.row_mean([df.a, df.b, df.c]))) == [
        (None,),
        (65.0,),
    ]


def test_strict_json_parsing_requires_exactly_one_value(spark):
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        "{'a':1}",
        '{"a":',
        "",
    ]
    # Injection attempts that close any JSON wrapper the parser adds around the input.
    malformed += ['{}],"complete":true} x', '{}],"x":[{}', '{},"x":1', "{},{}]} x"]
    cases = {' {"a":1} ': '{"a":1}'} | dict.fromkeys([*malformed, None])
    assert_cases(spark, lambda v: F.to_json(parse_strict(v, "a: int")), cases)
    df = make_df(spark, zip(cases), "text string")
    assert (
        dict(
            df.selectExpr("*", f"to_json({object_fields('text', 'a: int')})").collect()
        )
        == cases
    )


def to_lambert(lon, lat):
    """Project lon/lat to Lambert-93 using the mapping agency's published constants."""
    e = 0.0818191910428158
    n = 0.725607765053267
    c = 11754255.426096
    pole_y = 12655612.049876
    sin_lat = math.sin(math.radians(lat))
    radius = c * math.exp(-n * (math.atanh(sin_lat) - e * math.atanh(e * sin_lat)))
    angle = n * math.radians(lon - 3)
    return 700000 + radius * math.sin(angle), pole_y - radius * math.cos(angle)


def test_lambert_projection_round_trip(spark):
    points = [(3.0, 46.5), (2.35, 48.85), (-4.5, 48.4), (9.2, 41.4), (-1.36, -5.98)]
    df = make_df(
        spark,
        [(*p, *to_lambert(*p)) for p in points],
        "lon double, lat double, x double, y double",
    )
    errors_df = df.selectExpr(
        f"{lambert_longitude('x', 'y')} - lon", f"{lambert_latitude('x', 'y')} - lat"
    )
    assert np.abs(errors_df.collect()).max() < 1e-10


def test_great_circle_distance(spark):
    cases = [("0", "0", "0", "1"), ("10", "20", "-170", "-20"), ("1", "NULL", "0", "0")]
    distance_exprs = (
        great_circle_m(*(f"({coord})" for coord in case)) for case in cases
    )
    row = spark.range(1).selectExpr(*distance_exprs).first()
    assert row[:2] == pytest.approx(
        [EARTH_RADIUS_M * math.pi / 180, EARTH_RADIUS_M * math.pi]
    )
    assert row[2] is None


def test_geojson_round_trip(spark):
    ring = [[0.1, 0.2], [1.0, 0.0], [1.0, 1.5], [0.1, 0.2]]
    coordinates = [
        ring[0],
        ring,
        ring,
        [ring, ring],
        [ring, ring],
        [[ring], [ring, ring]],
    ]
    shapes = [
        {"type": kind, "coordinates": c}
        for kind, c in zip(geometry.ALL_GEOMETRY_TYPES, coordinates)
    ]
    df = make_df(spark, [(json.dumps(shape),) for shape in shapes], "text string")
    result_df = df.select("text", geometry.from_geojson("text").alias("g")).select(
        "text", geometry.to_geojson("g")
    )
    assert all(
        json.loads(before) == json.loads(after) for before, after in result_df.collect()
    )


def test_invalid_geometries_parse_to_null(spark):
    positions = [
        "[[0,0],[1]]",
        "[[0,0],null]",
        '[[0,0],["a",1]]',
        '[[0,0],["NaN",1]]',
        "[0,0]",
        "[]",
    ]
    invalid = [f'{{"type":"LineString","coordinates":{p}}}' for p in positions]
    invalid += [
        '{"type":"Point","coordinates":[1,2]}',
        '{"type":"LineString"',
        "",
        None,
    ]
    line = '{"type":"LineString","coordinates":[[0,0],[1,1]]}'
    invalid += [line + " x", line + line, line + "}", line[:-1], line.replace('"', "'")]
    assert_cases(
        spark,
        lambda _: geometry.from_geojson("v", geometry.LINES),
        dict.fromkeys(invalid),
    )


def test_winding_order_determines_shells_and_holes(spark):
    def make_ring(west, size, clockwise):
        corners = [
            (west, 0),
            (west + size, 0),
            (west + size, size),
            (west, size),
            (west, 0),
        ]
        return [
            {"x": x, "y": y} for x, y in (reversed(corners) if clockwise else corners)
        ]

    rings = [
        make_ring(0, 10, True),
        make_ring(1, 2, False),
        make_ring(20, 5, True),
        [],
        make_ring(21, 1, False),
    ]
    df = make_df(
        spark,
        [(rings,), ([],), (None,)],
        "rings array<array<struct<x: double, y: double>>>",
    )
    shapes_df = df.select(geometry.from_rings("rings", geometry.LAMBERT_93).alias("g"))
    summary_df = shapes_df.select(
        "g.kind", *geometry.ring_counts("g").values(), geometry.area("g")
    )
    assert {tuple(row) for row in summary_df.collect()} == {
        ("MultiPolygon", 2, 2, 20, 120.0),
        (None,) * 5,
    }


def test_only_supported_coordinate_systems_are_reprojected(spark):
    def reproject(srid):
        df = spark.range(1).select(
            geometry.point("700000D", "6600000D", srid).alias("g")
        )
        return tuple(df.select(geometry.to_wgs84("g")).first()[0].parts[0][0][0])

    assert reproject(geometry.LAMBERT_93) == pytest.approx((3.0, 46.5))
    assert reproject(geometry.WGS84) == (700000, 6600000)
    with pytest.raises(PySparkException, match="EPSG:3857"):
        reproject(3857)
