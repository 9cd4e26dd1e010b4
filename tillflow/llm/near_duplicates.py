"""Near-duplicate document clustering using BagMinHash LSH and exact multiset Jaccard similarity.

Texts with identical shingle multisets are first deduplicated into one node, so exact copies add no further cost.
Nodes with the same band hash share an LSH bucket. Overlapping buckets are grouped into a cell, so each text is
shuffled about once instead of once per band. Tasks compute exact similarities within a cell and emit a spanning
forest rather than all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from tillflow.llm.bags import ShingleBags, hash_bands, count_overlaps
from tillflow.llm.batches import Measures, compute_text_metrics, mix64
from tillflow.llm.columns import (
    document_sort_key,
    document_key,
    get_unused_column_name,
    with_struct_fields,
)
from tillflow.llm.tables import DOCUMENTS, read_corpus_table
from tillflow.operators.bloom import filter_definite_misses, filter_possible_matches
from tillflow.operators.graphs import connected_components, label_components
from tillflow.operators.keyed import deduplicate, join_on, repeat_rows
from tillflow.session import get_shuffle_partitions
from tillflow.sources.scratch import materialize, temporary_folder

# Approximate maximum shingles per block of a cell. Each text counts as at least _MIN_SHINGLES.
BLOCK_SHINGLES = 2**20
_MIN_SHINGLES = 1024
# Cells are split further to use idle partitions, down to this many texts per block.
SMALL_BLOCK_TEXTS = 32
# Approximate shingles per shard when counting how many texts contain each shingle.
SHARD_SHINGLES = 2**18
_MULTIPLE = -1
# A bucket is assigned to the cell of the node with the largest total bucket size within this many hops.
_CELL_RADIUS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their multisets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    With the default bands, the false negative rate is 1 in 12,000 at a similarity of 0.8 and 1 in 5 million at 0.85.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows_per_band: int = 7


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` (the cluster's row count) and ``is_duplicate`` for each row.

    A cluster is a connected component of matching texts. Its canonical document has the lowest id, which becomes
    the ``class_id``; all others are duplicates. Texts are split on whitespace and lowercased. A text shorter than
    one shingle only matches texts with the same words, and null text is treated as empty. Rows with a null id are
    included but rank last when choosing the canonical document. Rows with the same id and text get the same
    result, while rows that share only an id are separate documents. Other columns are ignored, and empty input
    produces an empty result.
    """
    return _assign_clusters(docs, config).selectExpr(
        "key.doc_id",
        "original.doc_id AS class_id",
        "class_size",
        "key != original AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one canonical row, with all its columns, per cluster from ``cluster_near_duplicates``."""
    key = get_unused_column_name(docs, "key")
    clusters = (
        _assign_clusters(docs, config)
        .filter("class_size > 1")
        .select("key", "original")
        .toDF(key, f"{key}_kept")
    )
    keyed_docs = docs.withColumn(key, document_key())
    count = clusters.count()
    candidates = filter_possible_matches(
        keyed_docs, clusters, [key], count
    ).dropDuplicates([key])
    canonical_docs = candidates.join(
        clusters.filter(f"{key} != {key}_kept").select(key).distinct(), key, "left_anti"
    )
    return (
        filter_definite_misses(keyed_docs, clusters, [key], count)
        .unionByName(canonical_docs)
        .drop(key)
    )


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, its cluster's canonical key (``original``), and the ``class_size``."""
    texts = docs.select(document_key().alias("key"), "text")
    with temporary_folder(docs.sparkSession, "near-duplicates") as temp_dir:
        sketches = materialize(_compute_sketches(texts, config), temp_dir)
        unique_sketches = deduplicate(sketches, ["digest"], [document_sort_key("key")])
        nodes = materialize(
            unique_sketches.withColumn("node", monotonically_increasing_id()), temp_dir
        )

        members = materialize(_assign_cells(nodes, temp_dir), temp_dir)
        members = materialize(_with_shingles(members, texts, config), temp_dir)
        leaders = materialize(_cluster_within_blocks(members, config), temp_dir)
        if not members.filter("blocks > 1").isEmpty():
            leaders = leaders.union(
                materialize(
                    _cluster_across_blocks(members, leaders, config, temp_dir), temp_dir
                )
            )
        edges = leaders.filter("node != leader").selectExpr(
            "node AS source", "leader AS target"
        )

        components = nodes.join(connected_components(edges, temp_dir), "node", "left")
        components = components.selectExpr(
            "digest", "coalesce(component, node) AS component"
        )
        assignments = materialize(
            join_on(sketches, components, ["digest"]).select("key", "component"),
            temp_dir,
        )
        clusters = assignments.groupBy("component").agg(
            F.min(document_sort_key("key"))["key"].alias("original"),
            F.count("*").alias("class_size"),
        )
        return materialize(
            join_on(assignments, clusters, ["component"]).drop("component")
        )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with the ``digest`` and ``size`` of its shingle multiset and its LSH ``buckets``."""

    def sketch_chunk(chunk: pa.Array) -> Measures:
        bags = ShingleBags.of_texts(chunk, config.width)
        band_hashes = hash_bands(
            bags.signatures(config.bands * config.rows_per_band), config.bands
        )
        return {
            "digest": bags.digests(),
            "size": bags.sizes(),
            "buckets": list(band_hashes),
        }

    fields = compute_text_metrics(
        texts.sparkSession,
        sketch_chunk,
        "digest binary, size bigint, buckets array<bigint>",
    )
    return with_struct_fields(texts, fields).drop("text")


def _assign_cells(nodes: DataFrame, temp_dir: str) -> DataFrame:
    """Return the nodes of each ``cell``, along with the cell's number of ``blocks`` and its ``anchor``.

    All nodes in a bucket share a cell. A node's ``crowd`` score is the total size of its buckets. The anchor is
    the member with the highest score, which is usually the text the others were copied from.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().filter("count > 1")
    node_buckets = materialize(
        join_on(node_buckets, bucket_sizes, ["bucket"]), temp_dir
    )
    node_scores = node_buckets.groupBy("node").agg(
        expr("struct(sum(count) AS size, node) AS crowd")
    )

    node_labels = node_scores.withColumnRenamed("crowd", "home")
    for _ in range(_CELL_RADIUS):
        bucket_labels = (
            node_buckets.join(node_labels, "node")
            .groupBy("bucket")
            .agg(F.max("home").alias("home"))
        )
        labeled_entries = join_on(node_buckets, bucket_labels, ["bucket"])
        node_labels = labeled_entries.groupBy("node").agg(F.max("home").alias("home"))

    members = (
        labeled_entries.groupBy("node")
        .agg(collect_set("home.node").alias("cells"))
        .join(node_scores, "node")
        .join(nodes, "node")
        .select(explode("cells").alias("cell"), "node", "key", "size", "crowd")
    )
    num_blocks = _block_count(lit(True), get_shuffle_partitions(nodes.sparkSession))
    cells = members.groupBy("cell").agg(
        num_blocks.alias("blocks"), F.max("crowd")["node"].alias("anchor")
    )
    return join_on(members.drop("crowd"), cells, ["cell"]).withColumn(
        "member", monotonically_increasing_id()
    )


def _block_count(condition: Column, parallelism: int) -> Column:
    """Return the number of blocks for a cell's rows that satisfy ``condition``.

    Uses enough blocks for each to fit in memory, and splits further, up to ``parallelism``, to distribute the work.
    """
    min_blocks = (
        F.sum(when(condition, greatest("size", lit(_MIN_SHINGLES))).otherwise(0))
        / BLOCK_SHINGLES
    )
    return ceil(
        greatest(
            min_blocks, least(count_if(condition) / SMALL_BLOCK_TEXTS, lit(parallelism))
        )
    )


def _with_shingles(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Re-read each member's text and add its shingle set as the ``elements`` column."""

    def shingle_chunk(chunk: pa.Array) -> Measures:
        return {"elements": ShingleBags.of_texts(chunk, config.width).elements()}

    candidate_texts = filter_possible_matches(
        texts, members, ["key"], members.count()
    ).dropDuplicates(["key"])
    elements = compute_text_metrics(
        texts.sparkSession, shingle_chunk, "elements array<bigint>"
    )
    return with_struct_fields(members.join(candidate_texts, "key"), elements).drop(
        "key", "text"
    )


def _cluster_within_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compare the texts in each block with each other and with the cell's anchor.

    This fully resolves a cell of highly similar texts, regardless of its size.
    """
    anchors = repeat_rows(
        members.filter("node = anchor AND blocks > 1"), "blocks"
    ).withColumn("tile", col("copy") - 1)
    others = members.filter("node != anchor OR blocks = 1").withColumn(
        "tile", expr("pmod(xxhash64(node), blocks)")
    )
    tiles = others.unionByName(anchors, allowMissingColumns=True)
    return _cluster_tiles(tiles.withColumn("probes", lit(True)), config)


def _cluster_across_blocks(
    members: DataFrame, leaders: DataFrame, config: SimilarityConfig, temp_dir: str
) -> DataFrame:
    """Compare texts not yet connected to their anchor with the rest of their cell, one pair of blocks per task.

    Texts with too many unique shingles cannot reach the threshold and are pruned first. Documents that only
    share a passage are therefore never compared, no matter how many there are.
    """
    members = members.filter("blocks > 1")
    anchor_status = leaders.groupBy("cell", "node").agg(
        expr("bool_or(leader = anchor) AS settled")
    )
    candidates = (
        members.join(anchor_status, ["cell", "node"])
        .join(_unshared(members), "member", "left")
        .filter(
            col("settled")
            | (expr("(size - coalesce(unshared, 0)) / size") >= config.threshold)
        )
    )
    candidates = materialize(candidates, temp_dir)

    blocks_per_side = math.isqrt(get_shuffle_partitions(members.sparkSession))
    cells = candidates.groupBy("cell").agg(
        _block_count(~col("settled"), blocks_per_side).alias("loose"),
        _block_count(col("settled"), blocks_per_side).alias("firm"),
    )
    tiles = (
        join_on(candidates, cells.filter("loose > 0"), ["cell"])
        .withColumn(
            "block",
            expr(
                "if(settled, loose + pmod(xxhash64(node), firm), pmod(xxhash64(node), loose))"
            ),
        )
        .withColumn(
            "other", expr("explode(sequence(0L, if(settled, loose, loose + firm) - 1))")
        )
        .filter("other != block")
        .withColumns(
            {
                "tile": expr("sort_array(array(block, other))"),
                "probes": expr("block < other"),
            }
        )
    )
    return _cluster_tiles(tiles, config).filter("node != leader")


def _unshared(members: DataFrame) -> DataFrame:
    """Count the elements unique to each ``member`` within its cell, as ``unshared``.

    Each batch is pre-aggregated to one entry per element, so elements common to a cell add little to the shuffle.
    """
    num_shards = math.ceil(members.select(F.sum("size")).first()[0] / SHARD_SHINGLES)

    def find_unique_owners(
        elements: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distinct, first_indices, counts = np.unique(
            elements, return_index=True, return_counts=True
        )
        return distinct, np.where(counts == 1, owners[first_indices], _MULTIPLE)

    def shard_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            salts = mix64(batch["cell"].to_numpy()).view(np.int64)
            salted_elements = batch["elements"].flatten().to_numpy() ^ np.repeat(
                salts, sizes
            )
            elements, owners = find_unique_owners(
                salted_elements, np.repeat(batch["member"].to_numpy(), sizes)
            )
            entries = pa.table(
                {"shard": elements % num_shards, "element": elements, "holder": owners}
            )
            grouped = entries.group_by("shard", use_threads=False).aggregate(
                [("element", "list"), ("holder", "list")]
            )
            yield from grouped.to_batches()

    def count_unshared(shard: pa.Table) -> pa.Table:
        _, owners = find_unique_owners(
            *(pc.list_flatten(column).to_numpy() for column in shard.columns[1:])
        )
        return pa.table(
            list(np.unique(owners[owners != _MULTIPLE], return_counts=True)),
            ["member", "unshared"],
        )

    return (
        members.select("cell", "member", "size", "elements")
        .mapInArrow(
            shard_elements,
            "shard bigint, element_list array<bigint>, holder_list array<bigint>",
        )
        .groupBy("shard")
        .applyInArrow(count_unshared, "member bigint, unshared bigint")
        .groupBy("member")
        .agg(F.sum("unshared").alias("unshared"))
    )


def _cluster_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Link each tile's ``probes`` to matching texts and pick a ``leader`` per component, preferring the anchor."""

    def assign_leaders(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        tile = tile.take(np.lexsort([nodes, nodes != tile["anchor"].to_numpy()]))
        sizes = tile["size"].to_numpy()
        probes = np.flatnonzero(tile["probes"].to_numpy())
        overlaps = count_overlaps(tile["elements"].combine_chunks(), probes)
        probe_idx, match_idx = np.nonzero(
            overlaps / (sizes[probes, None] + sizes - overlaps) >= config.threshold
        )
        leaders = label_components(np.stack([probes[probe_idx], match_idx]), len(tile))
        return tile.select(["cell", "anchor", "node"]).append_column(
            "leader", tile["node"].take(leaders)
        )

    tile_rows = tiles.select(
        "cell", "tile", "anchor", "node", "size", "probes", "elements"
    )
    return tile_rows.groupBy("cell", "tile").applyInArrow(
        assign_leaders, "cell bigint, anchor bigint, node bigint, leader bigint"
    )


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, DOCUMENTS))
