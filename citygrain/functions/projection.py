"""Closed-form conversion from Lambert-93 (EPSG:2154) to longitude and latitude in Spark SQL.

The formulas are the inverse Lambert conformal conic in Snyder, *Map Projections: A Working
Manual* (USGS Professional Paper 1395). Latitude uses his series in the conformal latitude instead
of iteration. The series is accurate to 1e-10 degrees and compiles to straight-line code.
"""

import math

# Definition of Lambert-93: the GRS80 ellipsoid, two standard parallels and the false origin.
_SEMI_MAJOR_AXIS_M = 6378137.0
_FLATTENING = 1 / 298.257222101
_STANDARD_PARALLELS = (44.0, 49.0)
_ORIGIN_LON, _ORIGIN_LAT = 3.0, 46.5
_ORIGIN_X, _ORIGIN_Y = 700000.0, 6600000.0

_E2 = _FLATTENING * (2 - _FLATTENING)


def _parallel_radius(latitude: float) -> float:
    phi = math.radians(latitude)
    return _SEMI_MAJOR_AXIS_M * math.cos(phi) / math.sqrt(1 - _E2 * math.sin(phi) ** 2)


def _isometric_latitude(latitude: float) -> float:
    sin_phi = math.sin(math.radians(latitude))
    e = math.sqrt(_E2)
    return math.atanh(sin_phi) - e * math.atanh(e * sin_phi)


_SOUTH, _NORTH = _STANDARD_PARALLELS
_CONE_CONSTANT = math.log(_parallel_radius(_SOUTH) / _parallel_radius(_NORTH)) / (
    _isometric_latitude(_NORTH) - _isometric_latitude(_SOUTH)
)
_EQUATOR_RADIUS = (
    _parallel_radius(_SOUTH)
    / _CONE_CONSTANT
    * math.exp(_CONE_CONSTANT * _isometric_latitude(_SOUTH))
)
_POLE_Y = _ORIGIN_Y + _EQUATOR_RADIUS * math.exp(
    -_CONE_CONSTANT * _isometric_latitude(_ORIGIN_LAT)
)
_SERIES_COEFFICIENTS = (
    _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    4279 * _E2**4 / 161280,
)


def lambert_longitude(x: str, y: str) -> str:
    """Convert Lambert-93 coordinates in metres to longitude in degrees."""
    theta = f"atan2({x} - {_ORIGIN_X}D, {_POLE_Y}D - {y})"
    return f"({_ORIGIN_LON}D + degrees({theta}) / {_CONE_CONSTANT}D)"


def lambert_latitude(x: str, y: str) -> str:
    """Convert Lambert-93 coordinates in metres to latitude in degrees."""
    radius = f"hypot({x} - {_ORIGIN_X}D, {_POLE_Y}D - {y})"
    conformal_lat = f"(pi() / 2 - 2 * atan(pow({radius} / {_EQUATOR_RADIUS}D, {1 / _CONE_CONSTANT}D)))"
    terms = (
        f"{coeff}D * sin({2 * n} * {conformal_lat})"
        for n, coeff in enumerate(_SERIES_COEFFICIENTS, start=1)
    )
    return f"degrees({conformal_lat} + {' + '.join(terms)})"
