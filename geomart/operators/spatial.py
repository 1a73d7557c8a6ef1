"""Distance joins and nearest-neighbour search on the sphere without pairing
everything with everything.

Points are mapped to unit vectors and bucketed into cubes whose edge is the
chord length of the search radius. Two points within the radius are at most
one chord apart, so they lie in the same or in adjacent cubes: each right-hand
point is copied to its 27 surrounding cubes, the sides are equi-joined on the
cube, and the exact haversine distance filters the candidates. Candidate
counts stay within a constant factor of the true pairs.

Nearest neighbours grow the radius: a left point whose best candidate lies
within the current radius is final (anything closer would have been found);
the others retry with a radius ``growth`` times larger, until it covers the globe.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.geo import EARTH_RADIUS_M, haversine_km, unit_vector

HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_M / 1000


def _cell_size(radius_km: float) -> float:
    angle = min(math.pi, radius_km / (EARTH_RADIUS_M / 1000))
    chord = 2 * math.sin(angle / 2)
    return chord * (1 + 1e-9) + 1e-12


def _cells(df: DataFrame, lat: str, lng: str, size: float) -> DataFrame:
    x, y, z = unit_vector(lat, lng)
    return df.select("*", F.floor(x / size).alias("_cx"), F.floor(y / size).alias("_cy"),
                     F.floor(z / size).alias("_cz"))


def within_radius(left: DataFrame, right: DataFrame, radius_km: float,
                  left_cols=("id_a", "lat_a", "lng_a"), right_cols=("id_b", "lat_b", "lng_b")) -> DataFrame:
    """Pairs (id_a, id_b, distance_km) with distance_km <= radius_km.

    ``left`` and ``right`` carry an id, a latitude and a longitude under the
    given names; rows with a NULL coordinate never pair.
    """
    size = _cell_size(radius_km)
    ia, lat_a, lng_a = left_cols
    ib, lat_b, lng_b = right_cols
    a = _cells(left.where(F.col(lat_a).isNotNull() & F.col(lng_a).isNotNull()), lat_a, lng_a, size)
    b = _cells(right.where(F.col(lat_b).isNotNull() & F.col(lng_b).isNotNull()), lat_b, lng_b, size)
    shifts = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                       for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)])
    b = (b.select("*", F.explode(shifts).alias("_s"))
         .select(ib, lat_b, lng_b, (F.col("_cx") + F.col("_s.dx")).alias("_cx"),
                 (F.col("_cy") + F.col("_s.dy")).alias("_cy"), (F.col("_cz") + F.col("_s.dz")).alias("_cz")))
    pairs = a.select(ia, lat_a, lng_a, "_cx", "_cy", "_cz").join(b, ["_cx", "_cy", "_cz"])
    dist = haversine_km(lat_a, lng_a, lat_b, lng_b)
    return (pairs.select(ia, ib, dist.alias("distance_km"))
            .where(F.col("distance_km") <= F.lit(radius_km)))


def nearest(left: DataFrame, right: DataFrame, start_km: float = 50.0, growth: float = 4.0,
            left_cols=("id_a", "lat_a", "lng_a"), right_cols=("id_b", "lat_b", "lng_b")) -> DataFrame:
    """For every left point, the right point at the least distance (ties: smallest id_b).

    Returns (id_a, id_b, distance_km); left points without any right point are absent.
    """
    ia = left_cols[0]
    ib = right_cols[0]
    remaining = left.where(F.col(left_cols[1]).isNotNull() & F.col(left_cols[2]).isNotNull())
    found = []
    radius = start_km
    while True:
        pairs = within_radius(remaining, right, radius, left_cols, right_cols)
        best = (pairs.groupBy(ia).agg(F.min(F.struct("distance_km", ib)).alias("_b"))
                .select(ia, F.col(f"_b.{ib}").alias(ib), F.col("_b.distance_km").alias("distance_km"))
                ).checkpoint()
        found.append(best)
        if radius >= HALF_CIRCUMFERENCE_KM:
            break
        remaining = remaining.join(best.select(ia), ia, "left_anti").checkpoint()
        if remaining.isEmpty():
            break
        radius = min(radius * growth, HALF_CIRCUMFERENCE_KM)
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
