"""Grid layout that assigns each node a unique cell and places adjacent nodes close together."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, floor, least, lit, row_number, sqrt

from playatlas.graph.components import connected_components
from playatlas.graph.network import STEPS_PER_CHECKPOINT, Graph, own
from playatlas.graph.paths import distances_from, sample_origins
from playatlas.operators.joins import lookup_join
from playatlas.operators.ranking import with_position
from playatlas.sources.scratch import materialize

AXES = ("x", "y")

# Measured in cells. A width of 1 would stretch a tight cluster into a line.
STRIP_WIDTH = 4


def _landmark_positions(
    graph: Graph, components: DataFrame, n_landmarks: int
) -> DataFrame:
    """Compute node coordinates within each component using landmark MDS (de Silva and Tenenbaum, 2004)."""

    def fit_landmark_mds(distances: pd.DataFrame) -> pd.DataFrame:
        origins, row_indices = np.unique(distances["origin"], return_inverse=True)
        squared_distances = np.zeros((len(origins), len(origins)))
        squared_distances[row_indices, np.searchsorted(origins, distances["node"])] = (
            distances["hops"] ** 2
        )
        means = squared_distances.mean(axis=0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            (means + means[:, None] - means.mean() - squared_distances) / 2
        )
        projection = (
            np.where(
                eigenvalues > 1e-9,
                eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-9)),
                0,
            )
            / 2
        )
        return pd.DataFrame(
            {
                "origin": origins,
                "mean_square": means,
                "x": projection[:, -1],
                "y": projection[:, -2],
            }
        )

    landmarks = sample_origins(components, n_landmarks)
    distances = distances_from(graph, landmarks, components)
    projections = (
        distances.join(landmarks.withColumnRenamed("origin", "node"), "node")
        .groupBy("component")
        .applyInPandas(
            fit_landmark_mds, "origin bigint, mean_square double, x double, y double"
        )
    )
    proximity = col("mean_square") - F.pow("hops", 2)
    coordinates = (F.sum(proximity * col(axis)).alias(axis) for axis in AXES)
    return distances.join(projections, "origin").groupBy("node").agg(*coordinates)


def _apply_attraction(graph: Graph, positions: DataFrame) -> DataFrame:
    """Repeatedly move each node toward the mean position of its neighbors, weighted by squared edge weight."""
    weight = F.pow("weight", 2)
    for _ in range(STEPS_PER_CHECKPOINT):
        coords = (
            (0.25 * own(axis) + 0.75 * F.sum(weight * col(axis)) / F.sum(weight)).alias(
                axis
            )
            for axis in AXES
        )
        positions = (
            graph.send(positions.select("node", *AXES)).groupBy("node").agg(*coords)
        )
    return materialize(positions)


def _assign_grid_cells(positions: DataFrame, components: DataFrame) -> DataFrame:
    """Assign nodes to a square grid per component: sort by x into strips, by y into rows, then by x within a row."""
    with_side = (
        positions.select("node", *AXES)
        .join(components, "node")
        .withColumn("side", ceil(sqrt("size")))
    )
    strip_start = floor(col("position") / (STRIP_WIDTH * col("side"))) * STRIP_WIDTH
    width = least(col("side") - col("strip_start"), lit(STRIP_WIDTH))
    index_in_strip = (
        row_number().over(
            Window.partitionBy("component", "strip_start").orderBy("y", "node")
        )
        - 1
    )
    index_in_row = (
        row_number().over(
            Window.partitionBy("component", "strip_start", "row").orderBy("x", "node")
        )
        - 1
    )
    return (
        with_position(with_side, ["x", "node"], ["component"])
        .withColumn("strip_start", strip_start)
        .withColumn("row", floor(index_in_strip / width))
        .select(
            "node",
            "component",
            "side",
            (col("strip_start") + index_in_row).alias("x"),
            col("row").alias("y"),
        )
    )


def _pack_components(cells: DataFrame) -> DataFrame:
    """Shelf-pack the component grids into a roughly square area, largest first, with one cell of padding."""
    squares = cells.where((col("x") == 0) & (col("y") == 0)).select(
        "component", (col("side") + 1).alias("pitch")
    )
    area = squares.agg(F.sum(F.pow("pitch", 2))).first()[0] or 0
    per_row = floor(math.ceil(math.sqrt(area)) / col("pitch"))
    height = ceil(col("count") / per_row) * col("pitch")
    # The unpartitioned window is small: n nodes yield at most about (3n)^(1/3) distinct side lengths.
    top = F.sum(height).over(Window.orderBy(desc("pitch"))) - height
    shelves = squares.groupBy("pitch").count().select("pitch", top.alias("top"))
    placements = lookup_join(
        with_position(squares, ["component"], ["pitch"]), shelves, "pitch"
    )
    return lookup_join(cells, placements, "component").select(
        "node",
        "component",
        (col("position") % per_row * col("pitch") + col("x")).cast("double").alias("x"),
        (col("top") + floor(col("position") / per_row) * col("pitch") + col("y"))
        .cast("double")
        .alias("y"),
    )


def grid_layout(
    graph: Graph, extra_nodes: DataFrame, n_landmarks: int = 24, passes: int = 2
) -> DataFrame:
    """Return ``(node, component, x, y)`` for the graph's nodes and for ``extra_nodes``, which may be isolated.

    Landmark MDS sets each component's overall shape. Each pass then moves adjacent nodes closer together and
    respaces the component evenly by sorting, which replaces the all-pairs repulsion of a force-directed layout.
    """
    if n_landmarks < 2 or passes < 1:
        raise ValueError("a layout needs at least two landmarks and one pass")
    components = connected_components(graph.links)
    positions = materialize(_landmark_positions(graph, components, n_landmarks))
    for _ in range(passes):
        positions = _assign_grid_cells(_apply_attraction(graph, positions), components)
    isolated = extra_nodes.select("node").join(components, "node", "left_anti")
    isolated_cells = isolated.withColumns(
        {"component": col("node"), "side": lit(1), "x": lit(0), "y": lit(0)}
    )
    return _pack_components(materialize(positions.unionByName(isolated_cells)))
