"""Geographic expressions: geohash cells and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
EARTH_RADIUS_M = 6371000.0


def geohash(lat: Column, lon: Column, precision: int = 2) -> Column:
    """Standard geohash of a point, longitude bit first.

    Bit ``i`` halves the current range; a value equal to the split point goes
    to the upper half.  Each bit is ``floor((x - lo) / (hi - lo) * 2^k)`` read
    at the right position, which is exact for the dyadic interval bounds.
    """
    bits = 5 * precision
    lon_bits = (bits + 1) // 2
    lat_bits = bits // 2

    def cell(x: Column, lo: float, hi: float, n: int) -> Column:
        scaled = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(2 ** n)))
        # the maximum value itself falls in the last cell
        return F.least(F.greatest(scaled, F.lit(0)), F.lit(2 ** n - 1)).cast("bigint")

    lon_cell = cell(lon, -180.0, 180.0, lon_bits)
    lat_cell = cell(lat, -90.0, 90.0, lat_bits)
    chars = []
    for c in range(precision):
        code = F.lit(0).cast("bigint")
        for j in range(5):
            i = 5 * c + j
            if i % 2 == 0:          # longitude bit
                src, n, k = lon_cell, lon_bits, i // 2
            else:                   # latitude bit
                src, n, k = lat_cell, lat_bits, i // 2
            bit = F.shiftright(src, n - 1 - k).bitwiseAND(F.lit(1))
            code = code + F.shiftleft(bit, 4 - j)
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), (code + 1).cast("int"), F.lit(1)))
    return F.when(lat.isNotNull() & lon.isNotNull(), F.concat(*chars))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
