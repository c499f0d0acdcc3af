"""Great-circle distances on a spherical Earth model, as Spark SQL fragments."""

EARTH_RADIUS_M = 6371008.8


def is_valid_lon_lat(lon: str, lat: str) -> str:
    """Test whether longitude and latitude are both within their valid ranges."""
    return f"(abs({lon}) <= 180 AND abs({lat}) <= 90)"


def great_circle_m(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Compute the haversine distance in metres from coordinates in degrees; null if any is null."""
    haversine = f"""pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    # For antipodal points, rounding error can push the argument of asin just above 1.
    return f"(2 * {EARTH_RADIUS_M}D * nanvl(asin(sqrt(abs({haversine}))), pi() / 2))"
