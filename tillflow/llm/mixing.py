"""Weighted source interleaving using proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source's documents are randomly ordered, concatenated and split into fixed-size blocks. For weight w, block j
(zero-based) is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Scheduling released blocks
earliest deadline first meets all deadlines, so in any prefix of the mix every source is less than one block from its
target share. Weights are converted to integer shares without rounding, and the schedule repeats with a period equal
to their sum. Each task computes one range of slots, and the result does not depend on the number of ranges.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tillflow.llm.columns import collect_at_most, create_literal_df
from tillflow.llm.tables import DOCUMENTS, read_corpus_table
from tillflow.session import get_shuffle_partitions
from tillflow.sources.scratch import materialize

BLOCK_SIZE = 4096
MAX_SOURCES = 10_000

Weights = Mapping[str | None, float]

_SLICES_PER_PARTITION = 4
_BATCH_TURNS = 2**14
_TURN_COLUMNS = ("number", "turn", "release", "deadline", "slot")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    slots: int | None = None,
    *,
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Schedule each row, once per ``epoch``, in a mix of ``slots`` blocks weighted by ``source``.

    ``size`` defaults to the character count and can be overridden, e.g. with a token count. Null sizes and sizes
    below 1 count as 1. Each row gets its starting ``offset`` within its source, the ``block`` containing that offset,
    and the block's ``release``, ``deadline`` and ``slot``. The mix is the ``selected`` rows ordered by ``slot`` and
    ``offset``. These columns and the source's ``weight`` replace any with the same names; others are preserved.

    If ``slots`` is omitted, the mix ends when the first source is exhausted. Otherwise an exhausted source leaves its
    slots empty. Null is treated like any other source. A source without a positive weight gets no slots and is never
    selected, and the weight of a source with no rows is redistributed. Duplicate rows are scheduled separately.
    Empty input returns an empty DataFrame.

    Weights are interpreted as their printed decimal values. Slots are computed for one period or until every block is
    scheduled, whichever comes first, so a tiny weight on a large source costs as many slots as it takes to exhaust it.
    """
    spark = docs.sparkSession
    if len(weights) > MAX_SOURCES or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            f"Give finite weights that are not negative, for at most {MAX_SOURCES} sources"
        )
    input_aliases = [f"own_{index}" for index in range(len(docs.columns))]
    rows, lengths = _assign_source_offsets(docs, input_aliases, _row_size(size), seed)
    sources = [source for source in lengths if weights.get(source, 0) > 0]
    shares = _to_integer_shares([weights[source] for source in sources])
    scheduler = _FairScheduler(shares)
    block_counts = [-(-epochs * lengths[source] // block_size) for source in sources]
    # A source is exhausted at the turn after its last block. If all are exhausted in the first period, nothing repeats.
    horizon = min(
        scheduler.period,
        max((scheduler.deadline(*turn) for turn in enumerate(block_counts)), default=0),
    )
    cycle_lengths = [
        min(share, count + 1) for share, count in zip(shares, block_counts)
    ]

    plan = {
        source: (i, shares[i] / scheduler.period, block_counts[i], cycle_lengths[i])
        for i, source in enumerate(sources)
    }
    plan_df = create_literal_df(
        spark,
        [
            (source, length, *plan.get(source, (-1, 0.0, None, None)))
            for source, length in lengths.items()
        ],
        "name string, length bigint, number bigint, weight double, blocks bigint, cycle bigint",
    )
    schedule_df = materialize(_schedule_turns(spark, scheduler, horizon, cycle_lengths))

    def join_schedule(blocks_df: DataFrame) -> DataFrame:
        keyed_df = blocks_df.withColumn("turn", expr("coalesce(block % cycle, block)"))
        slot_columns = {
            name: expr(f"(block div cycle) * {horizon} + {name}")
            for name in ("release", "deadline", "slot")
        }
        return keyed_df.join(schedule_df, ["number", "turn"], "left").withColumns(
            slot_columns
        )

    if slots is None:
        slots = (
            join_schedule(plan_df.withColumnRenamed("blocks", "block"))
            .agg(F.min("slot"))
            .first()[0]
            or 0
        )
    scheduled_rows = join_schedule(
        rows.join(broadcast(plan_df), expr("source <=> name"))
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("offset", expr("epoch * length + offset"))
        .withColumn("block", expr(f"offset div {block_size}"))
    )
    added_columns = {
        name: col(name)
        for name in (
            "weight",
            "epoch",
            "offset",
            "block",
            "release",
            "deadline",
            "slot",
        )
    }
    added_columns["selected"] = coalesce(col("slot") < slots, lit(False))
    input_columns = (
        col(alias).alias(name)
        for alias, name in zip(input_aliases, docs.columns)
        if name.lower() not in added_columns
    )
    return scheduled_rows.select(
        *input_columns, *(column.alias(name) for name, column in added_columns.items())
    )


def select_mixed_documents(docs: DataFrame, weights: Weights, slots: int) -> DataFrame:
    """Return the rows selected by ``mix_sources`` in mix order, with only the input columns.

    Equal slot ranges hold equal amounts of text, so the rows can be range-partitioned without sampling.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    packed_df = docs.select(
        "doc_id", "source", "text", struct(*_non_text_columns(docs)).alias("others")
    )
    mix = (
        mix_sources(packed_df, weights, slots)
        .filter("selected")
        .repartitionById(
            n_partitions, expr(f"int(slot * {n_partitions} div {max(slots, 1)})")
        )
        .sortWithinPartitions("slot", "offset")
    )
    return mix.select(
        *(
            (col(name) if name == "text" else mix["others"][name]).alias(name)
            for name in docs.columns
        )
    )


def compute_balanced_quotas(
    docs: DataFrame, share: float = 0.9, block_size: int = BLOCK_SIZE
) -> dict[str | None, int]:
    """Return the most even per-source block quotas that cover ``share`` of the corpus without repetition.

    Small sources are included in full and the largest share a common cap, as in UniMax (Chung et al., 2023). Use the
    quotas as weights and their sum as the number of slots.
    """
    lengths = _collect_source_lengths(
        docs.select(col("source").cast("string"), _row_size(None).alias("size"))
    )
    block_counts = {
        source: -(-length // block_size) for source, length in lengths.items()
    }
    budget, cap = share * sum(block_counts.values()), 0
    for n_allocated, count in enumerate(sorted(block_counts.values())):
        cap = max(
            cap, min(count, math.ceil(budget / (len(block_counts) - n_allocated)))
        )
        budget -= cap
    return {source: min(count, cap) for source, count in block_counts.items()}


def schedule_period(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots among the first ``sum(shares)``, earliest deadline first with ties broken by source."""
    slots_by_source: list[list[int]] = [[] for _ in shares]
    for source, _, slot in _FairScheduler(shares).served(0, sum(shares)):
        slots_by_source[source].append(slot)
    return slots_by_source


class _FairScheduler:
    """Earliest-deadline-first block scheduler. Sources are identified by their index in the integer ``shares``.

    A source is pending at a slot if its latest block released before that slot is still unscheduled. All its earlier
    blocks were already due, so the pending sources are the only state a range needs from the preceding ranges.
    """

    def __init__(self, shares: Sequence[int]) -> None:
        self.shares, self.period = shares, sum(shares)

    def release(self, source: int, block: int) -> int:
        return block * self.period // self.shares[source]

    def deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.period // self.shares[source])

    def released_before(self, slot: int) -> list[int]:
        return [-(-slot * share // self.period) for share in self.shares]

    def served(
        self, start: int, end: int, pending: Collection[int] = ()
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(source, block, slot)`` for each assignment in a range, given the sources ``pending`` at its start."""
        next_block = self.released_before(start)
        for source in pending:
            next_block[source] -= 1
        waiting = sorted(
            (self.release(source, block), source)
            for source, block in enumerate(next_block)
        )
        ready = []
        for slot in range(start, end):
            while waiting and waiting[0][0] <= slot:
                source = heapq.heappop(waiting)[1]
                heapq.heappush(
                    ready, (self.deadline(source, next_block[source]), source)
                )
            if ready:
                source = heapq.heappop(ready)[1]
                yield source, next_block[source], slot
                next_block[source] += 1
                heapq.heappush(
                    waiting, (self.release(source, next_block[source]), source)
                )

    def crowded_out(self, start: int, end: int) -> list[int]:
        """Return the sources that are pending after a range even if none were pending at its start."""
        next_block = self.released_before(start)
        for source, block, _ in self.served(start, end):
            next_block[source] = block + 1
        return [
            source
            for source, count in enumerate(self.released_before(end))
            if next_block[source] < count
        ]

    def pending_after(
        self,
        start: int,
        end: int,
        pending: Collection[int],
        always_pending: Collection[int],
    ) -> list[int]:
        """Return the sources that are pending after a range, without iterating over its slots.

        ``always_pending`` is the result of ``crowded_out``. All other blocks released in the range fit within it, and
        a previously pending block fits in any free slot. Of these, the blocks with the latest deadlines stay pending,
        bringing the total to the excess of released blocks over slots.
        """
        before = self.released_before(start)
        after = self.released_before(end)
        candidates = {
            source for source, count in enumerate(after) if count > before[source]
        }.union(pending)
        by_deadline = sorted(
            (self.deadline(source, after[source] - 1), source)
            for source in candidates.difference(always_pending)
        )
        surplus = sum(after) - end - len(always_pending)
        return [
            *always_pending,
            *(source for _, source in by_deadline[len(by_deadline) - surplus :]),
        ]


def _schedule_turns(
    spark: SparkSession,
    scheduler: _FairScheduler,
    horizon: int,
    cycle_lengths: Sequence[int],
) -> DataFrame:
    """Return the ``release``, ``deadline`` and ``slot`` of each source's first ``cycle_lengths`` blocks.

    Only the first ``horizon`` slots are scheduled. Tasks make two passes over their ranges. Between passes, the driver
    collects only a list of sources per range.
    """
    n_tasks = max(
        min(get_shuffle_partitions(spark), horizon // max(len(cycle_lengths), 1)), 1
    )
    ranges = list(pairwise(horizon * task // n_tasks for task in range(n_tasks + 1)))

    def iter_range_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
        return (index for batch in batches for index in batch["id"].to_pylist())

    def find_always_pending(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index in iter_range_ids(batches):
            sources = pa.array(
                [scheduler.crowded_out(*ranges[index])], pa.list_(pa.int32())
            )
            yield pa.record_batch({"id": [index], "sources": sources})

    pending: list[list[int]] = [[]]
    first_pass_df = spark.range(0, n_tasks - 1, numPartitions=n_tasks).mapInArrow(
        find_always_pending, "id bigint, sources array<int>"
    )
    for index, always_pending in sorted(first_pass_df.collect()):
        pending.append(
            scheduler.pending_after(*ranges[index], pending[-1], always_pending)
        )

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        assignments = (
            (
                source,
                block,
                scheduler.release(source, block),
                scheduler.deadline(source, block),
                slot,
            )
            for index in iter_range_ids(batches)
            for source, block, slot in scheduler.served(*ranges[index], pending[index])
            if block < cycle_lengths[source]
        )
        while batch := list(islice(assignments, _BATCH_TURNS)):
            yield pa.record_batch(
                {
                    name: pa.array(values, pa.int64())
                    for name, values in zip(_TURN_COLUMNS, zip(*batch))
                }
            )

    schema = ", ".join(f"{name} bigint" for name in _TURN_COLUMNS)
    return spark.range(0, n_tasks, numPartitions=n_tasks).mapInArrow(
        schedule_partition, schema
    )


def _to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers exactly proportional to ``weights``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    shares = [int(weight * scale) for weight in exact_weights]
    divisor = math.gcd(*shares)
    return [share // divisor for share in shares]


def _row_size(size: Column | None) -> Column:
    return greatest(F.length("text") if size is None else size, lit(1)).cast("bigint")


def _non_text_columns(docs: DataFrame) -> list[Column]:
    return [
        col("`{}`".format(name.replace("`", "``")))
        for name in docs.columns
        if name != "text"
    ]


def _collect_source_lengths(sizes_df: DataFrame) -> dict[str | None, int]:
    totals = collect_at_most(
        sizes_df.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
    )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _assign_source_offsets(
    docs: DataFrame, input_aliases: Sequence[str], size: Column, seed: int
) -> tuple[DataFrame, dict[str | None, int]]:
    """Return all rows with their ``source`` and ``offset``, and the total length of each source.

    Each source is split into random slices that are pre-aggregated, so no task sorts more than a slice of a skewed
    source. Input columns are renamed to ``input_aliases`` and kept separate, so Spark can prune any that the caller
    drops before the shuffle.
    """
    sort_hash = xxhash64("doc_id", "text", lit(seed))
    slice_bits = (
        _SLICES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    rows = (
        docs.select("*", col("source").cast("string"), size, sort_hash)
        .toDF(*input_aliases, "source", "size", "draw")
        .withColumn(
            "slice",
            struct("source", shiftright("draw", 64 - slice_bits).alias("number")),
        )
    )

    slice_sizes = materialize(
        rows.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("slice.number")
    )
    slice_starts = slice_sizes.select(
        "slice", (cumulative_size - col("size")).alias("start")
    )
    slice_window = (
        Window.partitionBy("slice")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = col("start") + F.sum("size").over(slice_window) - col("size")
    return rows.join(slice_starts, "slice").select(
        *input_aliases, "source", offset.alias("offset")
    ), _collect_source_lengths(slice_sizes)


def query_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that covers 90% of the corpus by downsampling the largest sources."""
    docs = read_corpus_table(spark, data_dir, DOCUMENTS).select(
        "doc_id", "source", "text"
    )
    quotas = compute_balanced_quotas(docs)
    return mix_sources(docs, quotas, sum(quotas.values())).drop("text")
