"""Exact nearest-neighbour search on the globe, within a radius, without comparing all pairs in dense areas.

Points are indexed in a 3D grid of cubes, which has no discontinuity at the poles or the date line. Cubes with few sites
are searched exhaustively. In an oversized cube, a few representative sites tighten each query point's search radius.
The cube is then subdivided, and each query searches only the child cubes still within its radius.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asin,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from porchlight.functions.geo import EARTH_RADIUS_M, UNITS_PER_DEGREE, to_units
from porchlight.operators.groups import collect_buckets
from porchlight.operators.joins import salted_join
from porchlight.sources.scratch import checkpoint, stage

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
_REPRESENTATIVE_SITES = 8
_RADIANS_PER_UNIT = math.pi / 180 / UNITS_PER_DEGREE
# Well above floating-point error and well below coordinate resolution. Sites closer than this count as coincident.
_TOLERANCE_M = 1e-6


def nearest_site(
    points_df: DataFrame, sites_df: DataFrame, radius_m: float, capacity: int = 64
) -> DataFrame:
    """Return the nearest site's ``site_id`` and ``distance_m`` for each distinct point with a site within ``radius_m``.

    Both DataFrames have ``latitude`` and ``longitude`` with at most eight decimals, and ``sites_df`` has ``site_id``.
    Ties go to the lowest id. ``capacity`` is the maximum number of sites in a cube before it is subdivided.
    """
    sites_df = _with_cartesian_coordinates(
        sites_df.groupBy("latitude", "longitude").agg(F.min("site_id").alias("site_id"))
    )
    cube_size_m = 2 * (radius_m + _TOLERANCE_M)
    queries_df = _with_cartesian_coordinates(
        points_df.select("latitude", "longitude").distinct()
    ).withColumn("reach", lit(float(radius_m)))
    query_cubes_df = checkpoint(_explode_to_cubes(queries_df, cube_size_m, inside=None))
    candidate_dfs = []
    while True:
        sites_df = sites_df.withColumn(
            "cube",
            struct(*(floor(col(axis) / cube_size_m).alias(axis) for axis in _AXES)),
        )
        members_df = sites_df.select("cube", "site_id", "north", "east", "narrowing")
        representatives = when(
            col("crowded"), F.slice(sort_array("members"), 1, _REPRESENTATIVE_SITES)
        ).otherwise(col("members"))
        cubes_df = checkpoint(
            collect_buckets(members_df, "cube", ["site_id"], capacity).withColumn(
                "members", representatives
            )
        )
        matches_df = (
            salted_join(query_cubes_df, cubes_df, ["cube"])
            .withColumn("best", _closest("members"))
            .drop("members")
        )
        oversized_df = cubes_df.filter("crowded").select("cube")
        if cube_size_m < _TOLERANCE_M or oversized_df.isEmpty():
            candidate_dfs.append(matches_df)
            break
        matches_df = stage(matches_df)
        candidate_dfs.append(matches_df)
        min_distance_m = _haversine_to_metres(
            F.min("best.haversine").over(Window.partitionBy("north", "east"))
        )
        queries_df = (
            matches_df.withColumn("reach", least("reach", min_distance_m))
            .filter("crowded")
            .drop("best", "crowded")
        )
        sites_df = salted_join(
            checkpoint(sites_df), oversized_df, ["cube"], "left_semi"
        )
        cube_size_m /= _SPLITS_PER_AXIS
        query_cubes_df = checkpoint(
            _explode_to_cubes(queries_df, cube_size_m, inside=col("cube"))
        )

    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .groupBy("latitude", "longitude")
        .agg(F.min("best").alias("best"))
        .select(
            "latitude",
            "longitude",
            "best.site_id",
            _haversine_to_metres(col("best.haversine")).alias("distance_m"),
        )
        .filter(col("distance_m") <= radius_m)
    )


def _with_cartesian_coordinates(points_df: DataFrame) -> DataFrame:
    latitude = radians("latitude")
    longitude = radians("longitude")
    # Compute the cosine as a sine so that it is exactly 0 at the poles, where all longitudes coincide.
    cos_latitude = sin(
        (90 * UNITS_PER_DEGREE - F.abs(to_units("latitude"))) * _RADIANS_PER_UNIT
    )
    return points_df.withColumns(
        {
            "north": to_units("latitude"),
            "east": to_units("longitude"),
            "narrowing": cos_latitude,
            "x": EARTH_RADIUS_M * cos_latitude * cos(longitude),
            "y": EARTH_RADIUS_M * cos_latitude * sin(longitude),
            "z": EARTH_RADIUS_M * sin(latitude),
        }
    )


def _explode_to_cubes(
    queries_df: DataFrame, cube_size_m: float, inside: Column | None
) -> DataFrame:
    """Return one row per query point and cube in its search radius, limited to the parent cube ``inside`` if given."""
    search_radius = col("reach") + _TOLERANCE_M
    squared_distance = lit(0.0)
    for axis in _AXES:
        position, index = col(axis), col(f"_{axis}")
        low = floor((position - search_radius) / cube_size_m)
        high = floor((position + search_radius) / cube_size_m)
        if inside is not None:
            low = greatest(low, inside[axis] * _SPLITS_PER_AXIS)
            high = least(high, inside[axis] * _SPLITS_PER_AXIS + _SPLITS_PER_AXIS - 1)
        queries_df = queries_df.withColumn(
            f"_{axis}", explode(when(low <= high, sequence(low, high)))
        )
        axis_distance = greatest(
            index * cube_size_m - position,
            position - (index + 1) * cube_size_m,
            lit(0.0),
        )
        squared_distance += axis_distance * axis_distance
    # Euclidean distance is a lower bound on great-circle distance, so no site within the search radius is pruned.
    return (
        queries_df.filter(squared_distance <= search_radius * search_radius)
        .withColumn("cube", struct(*(col(f"_{axis}").alias(axis) for axis in _AXES)))
        .drop(*(f"_{axis}" for axis in _AXES))
    )


def _closest(sites_col: str) -> Column:
    """Return the ``haversine`` and ``site_id`` of the site nearest to the row's query point.

    Coordinates are subtracted as integers, so symmetrically placed sites tie exactly.
    """

    def build_sort_key(site: Column) -> Column:
        dlon = F.abs(site["east"] - col("east"))
        sin_half_dlat = sin((site["north"] - col("north")) * (_RADIANS_PER_UNIT / 2))
        sin_half_dlon = sin(
            least(dlon, 360 * UNITS_PER_DEGREE - dlon) * (_RADIANS_PER_UNIT / 2)
        )
        haversine = (
            sin_half_dlat * sin_half_dlat
            + col("narrowing") * site["narrowing"] * sin_half_dlon * sin_half_dlon
        )
        return struct(haversine.alias("haversine"), site["site_id"].alias("site_id"))

    return array_min(transform(sites_col, build_sort_key))


def _haversine_to_metres(haversine: Column) -> Column:
    return 2 * EARTH_RADIUS_M * asin(least(sqrt(haversine), lit(1.0)))
