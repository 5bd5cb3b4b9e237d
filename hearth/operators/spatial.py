"""Spatial joins on latitude/longitude: exact nearest neighbour and
within-distance matching, both as equi-joins on grid cells.

No pair of all points and all places is ever formed.  A point first meets the
places of nearby cells, which settles it if one is close enough.  The rest
descend a tree of cells and leave out each cell that is too far to matter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.geo import EARTH_RADIUS_M, METRES_PER_DEGREE, haversine_m
from hearth.operators.relational import best_per_key
from hearth.session import cut_lineage

#: Cell sizes in degrees of the search in a point's surroundings.
NEAREST_LEVELS = (0.004, 0.032)
#: Cell sizes in degrees of the tree, from its leaves up; each divides the next.
TREE_LEVELS = (0.005, 0.04, 0.32, 2.56, 20.48)


def _edge_radius(lat, lon, cy, cx, cell: float):
    """Distance in metres from a point to the border of the 3 x 3 block of
    cells around its own cell: any place outside the block is farther.  The
    block ends at the 180 degree meridian, as the cells beyond have other
    numbers; for a point that lies past it the distance is negative."""
    lat_lo = (cy - 1) * cell
    lat_hi = (cy + 2) * cell
    lon_lo = F.greatest((cx - 1) * cell, F.lit(-180.0))
    lon_hi = F.least((cx + 2) * cell, F.lit(180.0))
    d_lat = F.least(lat - lat_lo, lat_hi - lat)
    d_lon = F.least(lon - lon_lo, lon_hi - lon)
    to_parallel = F.radians(d_lat) * EARTH_RADIUS_M
    to_meridian = F.asin(
        F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(F.least(F.radians(d_lon), F.lit(math.pi / 2))))
    ) * EARTH_RADIUS_M
    return F.least(to_parallel, to_meridian)


def _in_surroundings(pending: DataFrame, places: DataFrame, cell: float) -> DataFrame:
    """The nearest place of each point whose 3 x 3 block of cells proves it:
    the place is closer than the block's border."""
    cells = places.select("*", F.floor(F.col("_alat") / cell).alias("_qy"), F.floor(F.col("_alon") / cell).alias("_qx"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    probe = pending.select(
        "*", F.floor(F.col("_plat") / cell).alias("_py"), F.floor(F.col("_plon") / cell).alias("_px"), F.explode(offsets).alias("_n")
    ).select("_plat", "_plon", "_py", "_px", (F.col("_py") + F.col("_n.dy")).alias("_qy"), (F.col("_px") + F.col("_n.dx")).alias("_qx"))
    cand = probe.join(cells, ["_qy", "_qx"]).select(
        "_plat", "_plon", "_py", "_px", "_pid", haversine_m("_plat", "_plon", "_alat", "_alon").alias("_d")
    )
    best = best_per_key(cand, ["_plat", "_plon", "_py", "_px"], ["_d", "_pid"], ["_d", "_pid"])
    safe = _edge_radius(F.col("_plat"), F.col("_plon"), F.col("_py"), F.col("_px"), cell)
    return best.where(F.col("_d") < safe).select("_plat", "_plon", "_pid", "_d")


def _in_tree(pending: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest place of each point, by descending a tree of cells.

    Each cell is known by one of its places.  That place is no closer than the
    nearest one, and no place of its cell is closer than it by more than the
    cell's diagonal.  So a point keeps only the cells that may hold a place as
    close as the closest known one, and opens these.  Distances are great-circle
    ones throughout, so meridians and poles need no care."""

    def cell_of(size: float) -> Column:
        return F.struct(F.floor(F.col("_alat") / size).alias("y"), F.floor(F.col("_alon") / size).alias("x"))

    # Cells of each size with their places, from the leaves up; a cell's parent is the cell that holds its place.
    levels, below = [], places
    for size in TREE_LEVELS:
        below = below.groupBy(cell_of(size).alias("_cell")).agg(F.min(F.struct("_pid", "_alat", "_alon")).alias("_one")).select("_cell", "_one.*")
        levels.append(below)
    by_point = Window.partitionBy("_plat", "_plon")
    # The largest cells are at most 10 x 19 in number, whatever the table holds.
    largest = levels[-1].agg(F.collect_list(F.struct("_cell", "_alat", "_alon"))).scalar()
    near = pending.withColumn("_all", largest).select("_plat", "_plon", F.inline("_all"))
    for k in range(len(TREE_LEVELS) - 1, -1, -1):
        diagonal = math.radians(TREE_LEVELS[k]) * math.sqrt(2) * EARTH_RADIUS_M + 0.01
        near = near.select("_plat", "_plon", "_cell", haversine_m("_plat", "_plon", "_alat", "_alon").alias("_d"))
        near = near.withColumn("_least", F.min("_d").over(by_point)).where(F.col("_d") - diagonal <= F.col("_least"))
        inner = levels[k - 1] if k else places.withColumn("_cell", F.lit(None))
        opened = inner.withColumn("_parent", cell_of(TREE_LEVELS[k]))
        near = near.select("_plat", "_plon", F.col("_cell").alias("_parent")).join(opened, "_parent")
    found = near.select("_plat", "_plon", "_pid", haversine_m("_plat", "_plon", "_alat", "_alon").alias("_d"))
    return best_per_key(found, ["_plat", "_plon"], ["_d", "_pid"], ["_pid", "_d"])


def nearest(
    points: DataFrame,
    places: DataFrame,
    *,
    point_cols: Sequence[str] = ("latitude_degrees", "longitude_degrees"),
    place_cols: Sequence[str] = ("latitude", "longitude"),
    place_id: str = "address_id",
    levels: Sequence[float] = NEAREST_LEVELS,
) -> DataFrame:
    """For each distinct point, the place at the smallest great-circle
    distance (ties: smaller ``place_id``).  Returns the point columns,
    ``place_id`` and ``distance_meters``.

    Points with a place nearby are settled in their surroundings, on cells of
    the sizes ``levels``; the others, however far from any place or close to
    the 180 degree meridian, by the tree.  Of places on one spot only that with
    the smallest id takes part, so a spot that many places share costs no more
    than another.
    """
    plat, plon = point_cols
    alat, alon = place_cols
    pending = points.select(F.col(plat).alias("_plat"), F.col(plon).alias("_plon")).where(
        F.col("_plat").isNotNull() & F.col("_plon").isNotNull()
    ).distinct()
    spots = places.where(F.col(alat).isNotNull() & F.col(alon).isNotNull()).groupBy(
        F.col(alat).alias("_alat"), F.col(alon).alias("_alon")
    ).agg(F.min(place_id).alias("_pid"))
    spots = cut_lineage(spots)
    pending = cut_lineage(pending)
    found = []
    for cell in levels:
        # One materialised result per level: the settled points feed the output
        # and the rest the next level, without recomputing the join.
        found.append(cut_lineage(_in_surroundings(pending, spots, cell)))
        pending = cut_lineage(pending.join(found[-1].select("_plat", "_plon"), ["_plat", "_plon"], "left_anti"))
        if pending.isEmpty():
            break
    else:
        found.append(_in_tree(pending, spots))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select(
        F.col("_plat").alias(plat),
        F.col("_plon").alias(plon),
        F.col("_pid").alias(place_id),
        F.col("_d").alias("distance_meters"),
    )


def within_distance(
    points: DataFrame,
    places: DataFrame,
    meters: float,
    *,
    point_cols: Sequence[str] = ("latitude_degrees", "longitude_degrees"),
    place_cols: Sequence[str] = ("latitude", "longitude"),
    keep: Sequence[str] = ("name",),
    cell: float = 0.01,
) -> DataFrame:
    """Left join of points to places strictly closer than ``meters``.

    Each place is copied into every grid cell its disc touches (a handful),
    each point looks only into its own cell, and the exact distance is the
    join's residual; points with no place near get NULL ``keep`` columns.  Cells
    are numbered around the globe, so a disc may cross the 180 degree meridian;
    ``cell`` has to divide 360.
    """
    plat, plon = point_cols
    alat, alon = place_cols
    around = round(360 / cell)
    dlat = meters / METRES_PER_DEGREE * 1.000001
    # Sine of the widest angle that the disc spans; a disc that holds a pole spans all.
    reach = F.sin(F.radians(F.lit(min(dlat, 90.0)))) / F.greatest(F.cos(F.radians(F.col(alat))), F.lit(1e-12))
    dlon = F.when(reach < 1, F.degrees(F.asin(F.least(reach, F.lit(1.0)))) * 1.000001).otherwise(F.lit(180.0))
    west = F.floor((F.col(alon) - dlon) / cell)
    east = F.least(F.floor((F.col(alon) + dlon) / cell), west + (around - 1))
    spread = places.where(F.col(alat).isNotNull() & F.col(alon).isNotNull()).select(
        F.col(alat).alias("_alat"),
        F.col(alon).alias("_alon"),
        *[F.col(k).alias(f"_k_{k}") for k in keep],
        F.explode(
            F.sequence(F.floor((F.col(alat) - dlat) / cell), F.floor((F.col(alat) + dlat) / cell))
        ).alias("_cy"),
        F.sequence(west, east).alias("_columns"),
    ).withColumn("_cx", F.explode("_columns")).withColumn("_cx", F.pmod("_cx", F.lit(around))).drop("_columns")
    pts = points.select(
        "*", F.floor(F.col(plat) / cell).alias("_py"), F.pmod(F.floor(F.col(plon) / cell), F.lit(around)).alias("_px")
    )
    cond = (
        (pts["_py"] == spread["_cy"])
        & (pts["_px"] == spread["_cx"])
        & (haversine_m(pts[plat], pts[plon], spread["_alat"], spread["_alon"]) < F.lit(meters))
    )
    joined = pts.join(spread, cond, "left")
    return joined.select(*[pts[c] for c in points.columns], *[F.col(f"_k_{k}").alias(k) for k in keep])
