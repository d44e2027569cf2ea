"""Hot spots: places of any shape where points lie densely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgepoint.operators.components import connected_components
from edgepoint.operators.joins import paired_join
from edgepoint.session import lookup_join, stored

RADIUS = 0.01
LEAST_PART = 400  # a point is dense when at least one in so many of all points is near it
_CELLS_PER_RADIUS = 1.5  # so that points of one cell are always near each other, and near points at most two cells apart


def _cells_around(cell: str = "cell") -> Column:
    """The 25 cells that can hold points near those of a cell, itself included."""
    steps = F.sequence(F.lit(-2), F.lit(2))
    return F.array_distinct(F.flatten(F.transform(steps, lambda i: F.transform(
        steps, lambda j: F.struct((F.col(cell)["x"] + i).alias("x"), (F.col(cell)["y"] + j).alias("y"))))))


def _near(radius: float) -> Column:
    dx, dy = F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y")
    return dx * dx + dy * dy <= radius * radius


def _as_others(places: DataFrame, *more: str) -> DataFrame:
    return places.select("cell", F.col("x").alias("other_x"), F.col("y").alias("other_y"), *more)


def _dense_places(places: DataFrame, total: int, radius: float, least_part: int) -> DataFrame:
    """The rows of ``places`` (cell, x, y, n, first) with enough points near them.

    Totals of cells settle most places: a full cell is dense throughout, and where all cells
    around hold too few points no place is dense.  Distances are computed for the rest alone.
    """
    cells = stored(places.groupBy("cell").agg(F.sum("n").alias("n")), "point-cells")
    around = cells.select(F.explode(_cells_around()).alias("cell"), "n").groupBy("cell").agg(F.sum("n").alias("around"))
    settled = (cells.join(around, "cell").where(F.col("around") * least_part >= total)
               .select("cell", (F.col("n") * least_part >= total).alias("full")))
    open_places = stored(lookup_join(places, settled, "cell"), "open-places")
    reach = open_places.where("not full").select("x", "y", F.explode(_cells_around()).alias("cell"))
    counted = (paired_join(reach, _as_others(places, "n"), "cell").where(_near(radius))
               .groupBy("x", "y").agg(F.sum("n").alias("near")).where(F.col("near") * least_part >= total).select("x", "y"))
    dense = open_places.where("full").select(*places.columns).unionByName(
        open_places.where("not full").join(counted, ["x", "y"], "left_semi").select(*places.columns))
    return stored(dense, "dense-places")


def hot_spots(points: DataFrame, x: str = "latitude", y: str = "longitude", id_col: str = "line_id",
              radius: float = RADIUS, least_part: int = LEAST_PART) -> DataFrame:
    """(id, spot_id, incidents): every dense point, its spot's least id and the number of dense points there.

    Points at most ``radius`` apart are near each other, and a point is near itself.  A point is
    dense when the points near it are at least one in ``least_part`` of all.  Chains of dense
    points, each near the next, make a spot.  Points with a null coordinate or id are ignored.

    Equal locations are counted once, with their number of points.  The dense points of one cell
    belong together, so spots are found by linking cells, of which few can be dense.
    """
    points = points.select(F.col(id_col), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    cell = F.struct(*[F.rint(F.col(c) * (_CELLS_PER_RADIUS / radius)).alias(c) for c in ("x", "y")])
    places = stored(points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("first"))
                    .select(cell.alias("cell"), "x", "y", "n", "first"), "point-places")
    total = places.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    dense = _dense_places(places, total, radius, least_part)

    cells = stored(dense.groupBy("cell").agg(F.min("first").alias("node"), F.sum("n").alias("n")), "dense-cells")
    named = lookup_join(dense, cells.select("cell", "node"), "cell")
    reach = stored(named.select("x", "y", "node", F.explode(_cells_around()).alias("cell")), "dense-reach")
    others = stored(_as_others(named, F.col("node").alias("other")), "dense-others")
    links = paired_join(reach, others, "cell").where((F.col("node") < F.col("other")) & _near(radius)).select("node", "other").distinct()
    joined = connected_components(links, "node", "other")
    spots = stored(cells.join(joined, "node", "left").select("cell", "n", F.coalesce("component", "node").alias("spot_id")), "spot-cells")
    sizes = spots.groupBy("spot_id").agg(F.sum("n").alias("incidents"))
    spot_of = lookup_join(dense.select("cell", "x", "y"), spots.join(sizes, "spot_id").select("cell", "spot_id", "incidents"), "cell").drop("cell")
    return lookup_join(points, spot_of, ["x", "y"]).select(id_col, "spot_id", "incidents")
