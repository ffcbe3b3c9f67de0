"""Totals inside areas of interest.

Areas are cut into squares of a grid first.  Points meet only the areas of
their own square, and only in squares that an area's border runs through are
they tested against its edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.sizing import broadcast_if_small


def _edges(corners: Column) -> Column:
    """Pairs of neighbouring corners, the last one joined to the first."""
    following = F.concat(F.slice(corners, 2, F.size(corners)), F.slice(corners, 1, 1))
    return F.zip_with(corners, following, lambda a, b: F.struct(a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2")))


def _side(edge: Column, lon: Column, lat: Column) -> Column:
    """Positive left of an edge, negative right of it, 0 on its line."""
    return (edge["x2"] - edge["x1"]) * (lat - edge["y1"]) - (edge["y2"] - edge["y1"]) * (lon - edge["x1"])


def holds(edges: Column, lon: Column, lat: Column) -> Column:
    """Whether a point lies in a polygon or on its border."""
    on_border = lambda e: ((_side(e, lon, lat) == 0) & lon.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                           & lat.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
    to_the_right = lambda e: ((e["y1"] > lat) != (e["y2"] > lat)) & ((_side(e, lon, lat) > 0) == (e["y2"] > e["y1"]))
    return F.exists(edges, on_border) | (F.size(F.filter(edges, to_the_right)) % 2 == 1)


def area_squares(areas: DataFrame) -> DataFrame:
    """Squares of one degree that each area (area, corners) reaches into.

    `edges` is null where the square lies wholly inside the area.
    """
    span = lambda axis: F.sequence(*(F.floor(f(F.col("corners")[axis])) for f in (F.array_min, F.array_max)))
    squares = areas.select("area", _edges(F.col("corners")).alias("edges"), F.explode(span("lon")).alias("west"), "corners")
    squares = squares.select("area", "edges", "west", F.explode(span("lat")).alias("south"))
    margin = 1e-6  # rounding may only make a square count as one on the border
    west, south, east, north = F.col("west") - margin, F.col("south") - margin, F.col("west") + 1 + margin, F.col("south") + 1 + margin

    def touches(e: Column) -> Column:
        sides = [_side(e, lon, lat) for lon in (west, east) for lat in (south, north)]
        return ((F.least(e["x1"], e["x2"]) <= east) & (F.greatest(e["x1"], e["x2"]) >= west) & (F.least(e["y1"], e["y2"]) <= north)
                & (F.greatest(e["y1"], e["y2"]) >= south) & (F.least(*sides) <= 0) & (F.greatest(*sides) >= 0))

    border = F.exists("edges", touches)
    inside = holds(F.col("edges"), F.col("west") + 0.5, F.col("south") + 0.5)
    return squares.where(border | inside).select("area", "west", "south", F.when(border, F.col("edges")).alias("edges"))


def area_totals(points: DataFrame, areas: DataFrame, column: str = "hours", max_broadcast_squares: int = 300_000) -> DataFrame:
    """Total of `column` in each area, calendar month and year (UTC) that has points there.

    `areas` has a name `area` and `corners`, an array of (lon, lat) in order;
    edges are straight in degrees, belong to the area and don't cross the date
    line.  A point counts in each area that holds it.
    """
    squares = broadcast_if_small(area_squares(areas), max_broadcast_squares)
    placed = points.select("lon", "lat", "timestamp", column, F.floor("lon").alias("west"), F.floor("lat").alias("south")).join(squares, ["west", "south"])
    held = placed.where(F.col("edges").isNull() | holds(F.col("edges"), F.col("lon"), F.col("lat")))
    months = held.groupBy("area", F.date_trunc("month", "timestamp").alias("month")).agg(F.sum(column).alias("total"))
    grains = F.array(*(F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "month").alias("period_start")) for g in ("month", "year")))
    return months.select("area", F.inline(grains), "total").groupBy("area", "grain", "period_start").agg(F.sum("total").alias("total"))
