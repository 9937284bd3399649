"""Geospatial expressions for coordinate validation and distance."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371


def is_valid_position(latitude: str, longitude: str) -> str:
    """Check that coordinates are in range and not (0, 0), which phones report when they have no location fix."""
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND ({latitude} <> 0 OR {longitude} <> 0))"


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the haversine distance in kilometres between two positions given in degrees."""
    lat_term, lon_term = (
        f"pow(sin(radians({b} - {a}) / 2), 2)"
        for a, b in ((lat_a, lat_b), (lon_a, lon_b))
    )
    half_angle = f"asin(sqrt({lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term}))"
    # For antipodal points, rounding error can push the sine just above 1.
    return f"(2 * {EARTH_RADIUS_KM} * nanvl({half_angle}, pi() / 2))"
