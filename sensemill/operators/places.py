"""Find each account's frequently visited places by grid-based clustering of location fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import columns, to_named_columns
from sensemill.functions.geo import is_valid_position
from sensemill.functions.times import local_day
from sensemill.operators.components import connected_components
from sensemill.session import materialize

# Adjacency is symmetric, so four of a cell's eight neighbours are enough to find every edge.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Edges are partitioned by square tiles with this many cells per side, so most places are merged within one task.
_TILE_CELLS = 256


def find_frequent_places(
    records: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
    cells_per_degree: int = 1000,
    min_fixes: int = 3,
) -> DataFrame:
    """Cluster each account's dense grid cells into places, connecting cells that share an edge or corner.

    Each place is identified by its smallest cell and has cell, distinct fix and day counts and a mean position.
    """
    cells = materialize(_find_dense_cells(records, config, cells_per_degree, min_fixes))
    neighbours = ", ".join(
        _cell_id(lat_offset, lon_offset)
        for lat_offset, lon_offset in _NEIGHBOUR_OFFSETS
    )
    edges = (
        cells.selectExpr("*", f"explode(array({neighbours})) AS neighbour")
        .join(cells.selectExpr("node AS neighbour"), "neighbour", "left_semi")
        .withColumns(
            columns(
                tile=f"array(cell_lat DIV {_TILE_CELLS}, cell_lon DIV {_TILE_CELLS})"
            )
        )
        .repartition("user_id", "tile")
        .select("node", "neighbour")
    )
    # Cells are exploded by day to count distinct days. Sum only each cell's first row to avoid double counting.
    first_row_filter = "FILTER (WHERE day_no = 0)"
    aggs = {
        "n_cells": f"count(*) {first_row_filter}",
        "n_fixes": f"sum(n) {first_row_filter}",
        "n_days": "count(DISTINCT day)",
        "latitude": f"double(sum(latitudes) {first_row_filter}) / sum(n) {first_row_filter}",
        "longitude": f"double(sum(longitudes) {first_row_filter}) / sum(n) {first_row_filter}",
    }
    return (
        cells.join(connected_components(edges), "node", "left")
        .selectExpr("*", "posexplode(days) AS (day_no, day)")
        .groupBy("user_id", *to_named_columns(place="coalesce(component, node)"))
        .agg(*to_named_columns(least_cell="min(struct(cell_lat, cell_lon))", **aggs))
        .selectExpr("user_id", "least_cell.*", *aggs)
    )


def _find_dense_cells(
    records: DataFrame, config: StudyConfig, cells_per_degree: int, min_fixes: int
) -> DataFrame:
    """Return the cells with at least ``min_fixes`` distinct fixes, with their coordinate sums and distinct days.

    The collected set of days stays small because it is bounded by the number of calendar days.
    """
    cell_cols = to_named_columns(
        cell_lat=f"int(floor(latitude * {cells_per_degree}))",
        cell_lon=f"int(floor(longitude * {cells_per_degree}))",
    )
    days_expr = f"collect_set({local_day('ts', config.zone)})"
    return (
        records.filter(
            f"sensor = 'LOCATION' AND ts IS NOT NULL AND {is_valid_position('latitude', 'longitude')}"
        )
        .select("user_id", "ts", "latitude", "longitude")
        .distinct()
        .groupBy("user_id", *cell_cols)
        .agg(
            *to_named_columns(
                n="count(*)",
                latitudes="sum(latitude)",
                longitudes="sum(longitude)",
                days=days_expr,
            )
        )
        .filter(f"n >= {min_fixes}")
        .selectExpr("*", f"{_cell_id(0, 0)} AS node")
    )


def _cell_id(lat_offset: int, lon_offset: int) -> str:
    return f"concat_ws(' ', cell_lat + {lat_offset}, cell_lon + {lon_offset}, user_id)"
