"""Coordinate text handling.

City files give coordinates as a body and a hemisphere letter (``12.34N``,
``56.78W``).  The warehouse stores signed text (``12.34``, ``-56.78``); geographic
jobs need numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climstar.functions.numeric import col_

# Hemisphere letters that keep the sign, and those that flip it.
POSITIVE_LETTERS = ("N", "E")
NEGATIVE_LETTERS = ("S", "W")
# Unsigned body of a well-formed coordinate: digits, optionally a point and digits.
COORDINATE_BODY = r"^[0-9]+(\.[0-9]+)?\z"


def signed_coordinate(c: str | Column) -> Column:
    """Signed text of a hemisphere-lettered coordinate.

    A final upper-case N or E is dropped; a final S or W is dropped and a minus
    is put in front.  Any other ending (lower case, digit, empty, NULL) gives
    NULL.  The body is kept as it is, unchecked.
    """
    c = col_(c)
    last = F.substring(c, -1, 1)
    body = F.substring(c, F.lit(1), F.length(c) - 1)
    return (F.when(last.isin(*POSITIVE_LETTERS), body)
             .when(last.isin(*NEGATIVE_LETTERS), F.concat(F.lit("-"), body)))


def coordinate_value(signed: str | Column, limit: float) -> Column:
    """Number of a signed coordinate text, NULL unless it parses as a finite
    number within ``[-limit, limit]``."""
    signed = col_(signed)
    value = signed.try_cast("double")
    ok = value.isNotNull() & ~F.isnan(value) & (value >= -limit) & (value <= limit)
    return F.when(ok, value)


def latitude_value(signed: str | Column) -> Column:
    return coordinate_value(signed, 90.0)


def longitude_value(signed: str | Column) -> Column:
    return coordinate_value(signed, 180.0)


def coordinate_fault(c: str | Column, axis: str) -> Column:
    """Name of the first failing check of a lettered coordinate, or NULL.

    Checks in order: ``ending`` (last character is not N, S, E or W),
    ``axis`` (a latitude ending E or W, a longitude ending N or S),
    ``body`` (the rest is not digits with an optional point and digits),
    ``range`` (latitude body above 90, longitude body above 180).
    """
    c = col_(c)
    last = F.substring(c, -1, 1)
    body = F.substring(c, F.lit(1), F.length(c) - 1)
    if axis == "latitude":
        wrong_axis, limit = ("E", "W"), 90.0
    else:
        wrong_axis, limit = ("N", "S"), 180.0
    ending_ok = c.isNotNull() & last.isin(*POSITIVE_LETTERS, *NEGATIVE_LETTERS)
    return (F.when(~ending_ok | c.isNull(), F.lit("ending"))
             .when(last.isin(*wrong_axis), F.lit("axis"))
             .when(~body.rlike(COORDINATE_BODY), F.lit("body"))
             .when(body.try_cast("double") > F.lit(limit), F.lit("range")))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = 6371.0) -> Column:
    """Great-circle distance on a sphere, in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))
