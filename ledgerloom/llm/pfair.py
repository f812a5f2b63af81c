"""Earliest-deadline-first Pfair scheduling of blocks, computed in independent segments of slots.

See Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation" (1996).
With a weight of w, zero-based block j is released at slot floor(j / w) and due before slot
ceil((j + 1) / w). Each slot is assigned the released block with the earliest deadline. After t
slots, every source's block count differs from w * t by less than one.

To start mid-schedule, a task needs the blocks pending at that point. No deadline is missed, so only
the latest block of each source can be pending. The backlog size after a slot depends only on the
weights, and its minimum since a block's release is that block's *capacity* (the ``room`` column):
at most that many of the blocks released up to then are still pending. The pending blocks are the
lowest-priority ones that fit these capacities. One pass computes the capacities and a second fills
the slots, giving the same order as a sequential run from the start.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.llm import tasks

SLOTS_PER_SEGMENT = 1 << 16

_CAPACITIES_SCHEMA = "start long, number long, block long, room long"
_SLOTS_SCHEMA = "slot long, number long, block long, release long, deadline long"
_LAST_SLOT = (1 << 63) - 1


class Block(NamedTuple):
    """A block from the source with index ``number``. Higher-priority blocks sort first."""

    deadline: int
    number: int
    block: int
    release: int


class Shares:
    """Scheduling windows derived from integer shares of any size. A share of 0 has no blocks."""

    def __init__(self, shares: Sequence[int]):
        self._shares, self._total = shares, sum(shares)
        self.numbers = [source for source, share in enumerate(shares) if share]

    def block(self, source: int, block_index: int) -> Block:
        share = self._shares[source]
        deadline = min(-(-(block_index + 1) * self._total // share), _LAST_SLOT)
        return Block(deadline, source, block_index, block_index * self._total // share)

    def released_before(self, source: int, slot: int) -> int:
        return -(-slot * self._shares[source] // self._total)

    def releases(self, start: int, end: int) -> list[list[Block]]:
        """Return the blocks released at each slot in ``[start, end)``."""
        released: list[list[Block]] = [[] for _ in range(start, end)]
        for source in self.numbers:
            indices = range(
                self.released_before(source, start), self.released_before(source, end)
            )
            for block in map(partial(self.block, source), indices):
                released[block.release - start].append(block)
        return released


def build_pfair_schedule(
    spark: SparkSession, shares: Shares, n_slots: int, stretch: int = SLOTS_PER_SEGMENT
) -> DataFrame:
    """Return the first ``n_slots`` slots of the schedule.

    The columns are ``slot``, ``number``, ``block``, ``release`` and ``deadline``. Ties go to the
    lower source index. Each task holds one segment of ``stretch`` slots and one row per source;
    the segment size does not affect the result.
    """
    stretch = max(min(stretch, n_slots), 1)
    starts = spark.range(0, n_slots, stretch)
    capacities = tasks.map_batches(
        starts, partial(_compute_capacities, shares, stretch), _CAPACITIES_SCHEMA
    )
    since_release = Window.partitionBy("number", "block").orderBy("start")
    capacities = capacities.withColumn("room", F.min("room").over(since_release))
    # These rows are few but expensive to process, so data size must not determine parallelism.
    capacities = capacities.repartition(spark.sparkContext.defaultParallelism, "start")
    slots = tasks.map_groups(
        capacities, ["start"], partial(_fill_slots, shares, stretch), _SLOTS_SCHEMA
    )
    return slots.filter(col("slot") < n_slots)


def _compute_capacities(
    shares: Shares, stretch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Yield each source's latest block before a segment, and its capacity in the prior segment."""
    for start in (start for batch in batches for start in batch["id"].to_pylist()):
        prev_start = start - stretch
        backlog = (
            sum(shares.released_before(n, prev_start) for n in shares.numbers)
            - prev_start
        )
        backlog += np.cumsum(
            [len(blocks) - 1 for blocks in shares.releases(prev_start, start)]
        )
        suffix_min = np.minimum.accumulate(backlog[::-1])[::-1]
        latest = [
            shares.block(n, shares.released_before(n, start) - 1)
            for n in shares.numbers
        ]
        yield {
            "start": [start] * len(latest),
            "number": shares.numbers,
            "block": [block.block for block in latest],
            "room": suffix_min[
                [max(block.release - prev_start, 0) for block in latest]
            ],
        }


def _fill_slots(
    shares: Shares, stretch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    capacities = pa.Table.from_batches(batches).sort_by("room").to_pylist()
    start = capacities[0]["start"]
    pending = []
    scheduled = []
    for row in capacities:
        heapq.heappush(pending, shares.block(row["number"], row["block"]))
        if len(pending) > row["room"]:
            heapq.heappop(pending)
    for released in shares.releases(start, start + stretch):
        for block in released:
            heapq.heappush(pending, block)
        scheduled.append(heapq.heappop(pending))
    yield {"slot": start + np.arange(stretch)} | dict(
        zip(Block._fields, zip(*scheduled))
    )
