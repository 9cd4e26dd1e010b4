"""Win probabilities and removal effects for the states of an absorbing Markov chain.

Let N be the fundamental matrix, the expected number of visits to one state from another. The probability of
ever reaching state c is N[start, c] / N[c, c]. Removing c loses the wins of exactly the paths that reach it,
so solving the chain once gives the removal effects of all states.

N is the inverse of I - Q, where Q is the transition matrix. It is computed by tiled Gauss-Jordan elimination, with
one shuffle per block of states. Unlike path simulation, this is no slower when a crawler produces very long paths.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, row_number, try_divide

from tillflow.operators.keyed import join_on, union_all
from tillflow.sources.scratch import materialize, temporary_folder

BLOCK_STATES = 256

# The synthetic start and win states occupy the first two indices of the first block.
_START, _WIN = 0, 1
_TILE_SCHEMA = "down int, across int, cells binary"


def removal_effects(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return ``state``, ``win_probability`` and ``removal_effect``, which is null if no path reaches a win.

    ``states`` holds each string ``state``, its number of ``starts`` and the probability ``wins`` of a direct
    transition to a win. ``transitions`` holds the probability ``chance`` of moving from ``source`` to ``target``.
    Every state must be able to reach an absorbing state.
    """
    num_blocks = max(math.ceil(states.count() / BLOCK_STATES), 1)
    with temporary_folder(states.sparkSession, "markov") as temp_dir:
        local_index = (
            row_number().over(Window.partitionBy("block").orderBy("state")) + _WIN
        )
        indexed = states.withColumn(
            "block", pmod(F.hash("state"), num_blocks)
        ).withColumn("place", local_index)
        indexed = materialize(indexed, temp_dir)
        width = (indexed.select(F.max("place")).first()[0] or _WIN) + 1

        tiles = _build_tiles(indexed, transitions, num_blocks, width)
        for pivot in range(num_blocks):
            tiles = materialize(
                _eliminate_pivot(tiles, pivot, num_blocks, width), temp_dir
            )
        solution = materialize(
            indexed.join(_extract_expected_visits(tiles, width), ["block", "place"])
        )

    total_wins = solution.selectExpr("sum(starts * win_probability)").scalar()
    lost_wins = expr("visits_from_start / visits_from_self * win_probability")
    return solution.select(
        "state",
        "win_probability",
        try_divide(lost_wins, total_wins).alias("removal_effect"),
    )


def _build_tiles(
    states: DataFrame, transitions: DataFrame, num_blocks: int, width: int
) -> DataFrame:
    """Return I - Q as square tiles, omitting all-zero tiles."""
    for side, index_cols in (
        ("source", ("down", "row")),
        ("target", ("across", "column")),
    ):
        transitions = join_on(
            transitions,
            states.select("state", "block", "place").toDF(side, *index_cols),
            [side],
        )
    entries = [
        transitions.drop("source", "target"),
        states.selectExpr(
            "0 AS down",
            f"{_START} AS row",
            "block AS across",
            "place AS column",
            "starts AS chance",
        ),
        states.selectExpr(
            "block AS down",
            "place AS row",
            "0 AS across",
            f"{_WIN} AS column",
            "wins AS chance",
        ),
        states.sparkSession.range(num_blocks).selectExpr(
            "int(id) AS down", "int(id) AS across"
        ),
    ]

    def build_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        cells = np.eye(width) * (key[0] == key[1])
        np.subtract.at(
            cells,
            (tile["row"].to_numpy(), tile["column"].to_numpy()),
            tile["chance"].to_numpy(),
        )
        return _encode_tile(key, cells)

    return (
        union_all(entries)
        .fillna(0)
        .groupBy("down", "across")
        .applyInArrow(build_tile, _TILE_SCHEMA)
    )


def _eliminate_pivot(
    tiles: DataFrame, pivot: int, num_blocks: int, width: int
) -> DataFrame:
    """Run one in-place Gauss-Jordan step. Each tile depends on its previous value and the pivot row and column."""

    def explode_targets(axis: str) -> str:
        return f"explode(if({axis} = {pivot}, sequence(0, {num_blocks - 1}), array({axis}))) AS to_{axis}"

    def update_tile(key: tuple[pa.Scalar, ...], inputs: pa.Table) -> pa.Table:
        block_row, block_col = (part.as_py() for part in key)
        input_tiles = {
            (row["down"], row["across"]): _decode_tile(row["cells"], width)
            for row in inputs.to_pylist()
        }
        zeros = np.zeros((width, width))
        cells = np.linalg.inv(input_tiles[pivot, pivot])
        if block_col != pivot:
            cells = cells @ input_tiles.get((pivot, block_col), zeros)
        if block_row != pivot:
            cells = -input_tiles.get((block_row, pivot), zeros) @ cells
        if pivot not in (block_row, block_col):
            cells += input_tiles.get((block_row, block_col), zeros)
        return _encode_tile(key, cells)

    replicated = tiles.selectExpr("*", explode_targets("down")).selectExpr(
        "*", explode_targets("across")
    )
    return replicated.groupBy("to_down", "to_across").applyInArrow(
        update_tile, _TILE_SCHEMA
    )


def _extract_expected_visits(inverse: DataFrame, width: int) -> DataFrame:
    """Extract the start row, win column and diagonal of the inverse, keyed by ``block`` and ``place``."""

    def extract_measures(tile: pa.Table) -> pa.Table:
        block_row, block_col, cells = (column[0].as_py() for column in tile.columns)
        cells = _decode_tile(cells, width)
        zeros = np.zeros(width)
        return pa.table(
            {
                "block": np.full(width, max(block_row, block_col)),
                "place": np.arange(width),
                "visits_from_start": cells[_START] if block_row == 0 else zeros,
                "win_probability": cells[:, _WIN] if block_col == 0 else zeros,
                "visits_from_self": (
                    cells.diagonal() if block_row == block_col else zeros
                ),
            }
        )

    measures = ("visits_from_start", "win_probability", "visits_from_self")
    return (
        inverse.filter("down = 0 OR across = 0 OR down = across")
        .groupBy("down", "across")
        .applyInArrow(
            extract_measures,
            "block bigint, place bigint, "
            + ", ".join(f"{name} double" for name in measures),
        )
        .groupBy("block", "place")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _decode_tile(cells: bytes, width: int) -> np.ndarray:
    return np.frombuffer(cells).reshape(width, width)


def _encode_tile(key: tuple[pa.Scalar, ...], cells: np.ndarray) -> pa.Table:
    return pa.table({"down": [key[0]], "across": [key[1]], "cells": [cells.tobytes()]})[
        : int(cells.any())
    ]
