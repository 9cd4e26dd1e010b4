"""Iterative graph algorithms built on joins. Each pass is materialized in shared storage to truncate the lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillflow.operators.keyed import join_on, union_all
from tillflow.sources.scratch import materialize, temporary_folder

_STEPS_PER_PASS = 8


def connected_components(edges: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the undirected ``edges`` (``source``, ``target``).

    Each component is identified by one of its nodes. Every pass contracts each node into the lowest-hash
    node known to be connected to it. This shrinks even a long chain by a constant factor, so the number of
    passes is logarithmic in the component size (Bögeholz, Brand and Todor, 2020). The result is materialized
    in the shared scratch directory, or in its subdirectory ``output_dir`` if given.
    """
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        mappings = []
        while not edges.isEmpty():
            leaders = materialize(
                _find_local_leaders(edges, seed=len(mappings)), temp_dir
            )
            mapping = leaders.groupBy("node").agg(
                expr("min(struct(hash, leader)).leader AS component")
            )
            mappings.append(mapping)
            edges = leaders.selectExpr("node AS source", "leader AS target")
            for side in ("source", "target"):
                edges = (
                    join_on(edges, mapping.toDF(side, "merged"), [side])
                    .withColumn(side, col("merged"))
                    .drop("merged")
                )
            edges = materialize(edges.filter("source != target").distinct(), temp_dir)

        components = edges.select("source", "target").toDF("node", "component")
        for mapping in reversed(mappings):
            joined = join_on(
                mapping, components.toDF("component", "final"), ["component"], "left"
            )
            components = joined.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(components, output_dir)


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node index in its component. ``edges`` has shape ``(2, num_edges)``."""
    labels = np.arange(num_nodes)
    while (labels[edges[0]] != labels[edges[1]]).any():
        np.minimum.at(labels, labels[edges].max(axis=0), labels[edges].min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _find_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the connected node with the lowest ``hash`` in the same Arrow batch."""

    def assign_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(
                [batch["source"], batch["target"]]
            ).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [batch["source_hash"], batch["target_hash"]]
            )
            hash_order = np.argsort(hashes)
            ranks = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)

            leaders = label_components(ranks, len(hashes))
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "leader": nodes.take(leaders),
                    "hash": hashes[hash_order][leaders],
                }
            )

    node_type = edges.schema["source"].dataType.simpleString()
    hashed = edges.selectExpr(
        "*",
        *(f"xxhash64({side}, {seed}) AS {side}_hash" for side in ("source", "target")),
    )
    return hashed.mapInArrow(
        assign_leaders, f"node {node_type}, leader {node_type}, hash bigint"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``: its stationary probability under a random walk.

    With probability ``damping`` the walk follows one of ``edges`` (``source``, ``target``, ``weight``).
    Otherwise, and at dangling nodes, it teleports to a random node. Every score is within the relative
    ``tolerance`` of its limit: if an iteration changes no score by more than epsilon times the teleport term,
    all scores have a relative error of at most epsilon, and normalizing them to sum to 1 at most doubles it.
    """
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    weighted = join_on(edges, totals, ["source"]).selectExpr(
        "source", "target", f"{damping}D * weight / total AS share"
    )
    # Zero-weight self-loops keep every node in each iteration and carry its teleport probability.
    self_loops = (
        nodes.selectExpr("node AS source")
        .join(totals, "source", "left")
        .selectExpr(
            "source",
            "source AS target",
            "0D AS share",
            f"nvl2(total, 1 - {damping}D, 1D) AS jumping",
        )
    )

    with temporary_folder(nodes.sparkSession, "page-rank") as temp_dir:
        transitions = materialize(union_all([weighted, self_loops]), temp_dir)
        scores = transitions.filter("jumping IS NOT NULL").selectExpr(
            "source", "1D AS score", "0D AS previous", "jumping"
        )
        teleport = 0.0
        while True:
            stats = scores.selectExpr(
                "max(abs(score - previous)) AS change",
                "avg(score * jumping) AS jump",
                "sum(score) AS total",
            ).first()
            if stats.total is None or stats.change <= teleport * tolerance / (
                2 + tolerance
            ):
                return materialize(
                    scores.select("source", col("score") / stats.total).toDF(
                        "node", "score"
                    )
                )
            teleport = stats.jump
            for _ in range(_STEPS_PER_PASS):
                scores = (
                    join_on(transitions, scores.select("source", "score"), ["source"])
                    .groupBy("target")
                    .agg(
                        expr(f"{teleport!r}D + sum(share * score)"),
                        expr("max(nvl2(jumping, score, NULL))"),
                        F.max("jumping"),
                    )
                    .toDF("source", "score", "previous", "jumping")
                )
            scores = materialize(scores, temp_dir)
