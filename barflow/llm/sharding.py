"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has many virtual nodes on a hash ring. A row is assigned to the first node clockwise from its key hash, and
overflows clockwise if that node's shard is full. All rows between two nodes follow the same probe sequence, so overflow
is computed from a bounded number of aggregate counts, and each row only needs its rank within its cell.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from barflow.llm.joins import lookup_join
from barflow.llm.scratch import Scratch, keep
from barflow.sources.files import Location

# Arcs with many rows are split into buckets for ranking. Buckets are sized so that the whole input would fill this
# many, which bounds the broadcast size.
_MAX_BUCKETS = 65_536
_MIN_BUCKET_ROWS = 100

# Placement phases, by the number of rows sharing a key: several, more than a shard's capacity, or one.
_GROUPED, _OVERSIZED, _SINGLE = range(3)


@dataclass(frozen=True)
class Ring:
    """A consistent hash ring with bounded shard sizes.

    Without ``slack``, shard sizes differ by at most one row. With it, no shard exceeds the mean by more than that
    fraction. Slack keeps more rows on their primary shard, so fewer move when a shard is added.
    """

    shards: int
    virtual_nodes: int = 128
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard and a virtual node, and its slack cannot be negative."
            )

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes' sorted ring positions and their shards. Adding a shard does not move existing nodes."""
        names = (
            f"{shard}/{node}".encode()
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )
        points = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64).view(
            np.int64
        )
        order = np.argsort(points)
        return points[order], order // self.virtual_nodes

    def capacities(self, rows: int) -> list[int]:
        if self.slack:
            return [int(np.ceil((1 + self.slack) * rows / self.shards))] * self.shards
        return [
            rows // self.shards + (shard < rows % self.shards)
            for shard in range(self.shards)
        ]


class _Cell(NamedTuple):
    """A group of rows placed consecutively: one bucket (``lane``) of the arc that ends at ``node``."""

    turn: int
    node: int
    crowd: int  # hash of a hot (key, identity) pair that needs its own buckets; 0 for all other rows
    lane: int
    rows: int


def assign_shards(
    df: DataFrame, ring: Ring, key: Column, identity: Column
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based row index per shard, replacing columns of the same names.

    Rows with the same ``key`` hash to the same ring position. These groups are placed first, then groups that exceed
    shard capacity, and single rows last, so a group is split only if its shard is too small for its groups.
    ``identity`` orders the rows in a group. Null is treated as a regular value, and rows with the same key and identity
    get distinct slots in arbitrary order. The result is otherwise independent of input order and partitioning. Empty
    input gives empty output. The result is materialized, so drop unneeded large columns first.
    """
    spark, (points, node_shards) = df.sparkSession, ring.nodes()
    input_cols = df.drop("shard", "slot").columns
    hashes = xxhash64(key).alias("point"), xxhash64(identity).alias("identity")
    rows = df.select(struct("*").alias("own"), *hashes)

    @arrow_udf("long")
    def next_node(point: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(points, point.to_numpy()) % len(points))

    with Scratch() as scratch:
        rows = scratch.store(
            rows.withColumns(
                {"node": next_node("point"), "serial": monotonically_increasing_id()}
            )
        )
        rows = scratch.store(_with_cells(rows, ring, scratch), rows)

        cell_keys = list(_Cell._fields[:-1])
        range_cols = ["start", "end", "shard", "first_slot"]
        cells = sorted(
            _Cell(*row) for row in rows.groupBy(*cell_keys).count().collect()
        )
        columns = list(zip(*_place(cells, node_shards.tolist(), ring))) or [[]] * len(
            cell_keys + range_cols
        )
        schema = "turn int, node long, crowd long, lane long, start long, end long, shard int, first_slot long"
        plan = spark.createDataFrame(pa.table(columns, cell_keys + range_cols), schema)

        cell_window = Window.partitionBy(*cell_keys).orderBy("point", "identity")
        ranked = rows.withColumn("rank", row_number().over(cell_window) - 1)
        assigned = ranked.join(broadcast(plan), cell_keys).where(
            col("rank").between(col("start"), col("end") - 1)
        )
        slot = col("first_slot") + col("rank") - col("start")
        materialized = keep(assigned.select("own", "shard", slot.alias("slot")))
    return materialized.select(
        *(col("own")[name].alias(name) for name in input_cols), "shard", "slot"
    )


def write_shards(
    assigned: DataFrame, folder: Location, file_rows: int = 100_000
) -> None:
    """Write Parquet to a new folder, partitioned by shard and by ranges of ``file_rows`` slots, and sorted by slot."""
    partitioned = assigned.withColumn(
        "slot_range", expr(f"slot div {file_rows}")
    ).repartition("shard", "slot_range")
    ordered = partitioned.sortWithinPartitions("shard", "slot_range", "slot")
    ordered.write.partitionBy("shard", "slot_range").parquet(folder.path)


def _with_cells(rows: DataFrame, ring: Ring, scratch: Scratch) -> DataFrame:
    """Add the cell key columns to each row. No cell greatly exceeds the target bucket size, even with skewed data."""
    n_rows = rows.count()
    n_buckets = ceil(count("*") / max(n_rows // _MAX_BUCKETS + 1, _MIN_BUCKET_ROWS))
    arcs = rows.groupBy("node").agg(n_buckets.alias("arc_lanes"))
    hot_keys = (
        rows.groupBy("point", "identity")
        .agg(n_buckets.alias("crowd_lanes"))
        .where(col("crowd_lanes") > 1)
    )
    group_sizes = scratch.store(rows.groupBy("point").count().where(col("count") > 1))

    with_sizes = lookup_join(rows, group_sizes, ["point"], col("serial"), "left").join(
        broadcast(arcs), "node"
    )
    group_size = col("count")
    min_capacity = min(ring.capacities(n_rows))
    cell_cols = {
        "turn": when(group_size.isNull(), _SINGLE)
        .when(group_size > min_capacity, _OVERSIZED)
        .otherwise(_GROUPED),
        "crowd": when(col("crowd_lanes").isNull(), 0).otherwise(
            xxhash64("point", "identity")
        ),
        "lane": coalesce(
            pmod(xxhash64("serial"), "crowd_lanes"), pmod("identity", "arc_lanes")
        ),
    }
    with_cell_keys = with_sizes.join(
        broadcast(hot_keys), ["point", "identity"], "left"
    ).withColumns(cell_cols)
    return with_cell_keys.select("own", "point", "identity", *_Cell._fields[:-1])


def _place(
    cells: Sequence[_Cell], node_shards: Sequence[int], ring: Ring
) -> Iterator[tuple]:
    """Yield each cell's rank ranges with their assigned shard and first slot.

    All rows in a phase try their primary shard before any overflows, so overflow never displaces a row of that phase.
    """
    capacities = ring.capacities(sum(cell.rows for cell in cells))
    loads = [0] * ring.shards
    for _, phase_cells in groupby(cells, attrgetter("turn")):
        pending = {
            node: deque((cell, 0) for cell in group)
            for node, group in groupby(phase_cells, attrgetter("node"))
        }
        while pending:
            for node, queue in pending.items():
                shard = node_shards[node % len(node_shards)]
                while queue and loads[shard] < capacities[shard]:
                    cell, offset = queue.popleft()
                    n_assigned = min(
                        cell.rows - offset, capacities[shard] - loads[shard]
                    )
                    yield *cell[:-1], offset, offset + n_assigned, shard, loads[shard]
                    loads[shard] += n_assigned
                    if offset + n_assigned < cell.rows:
                        queue.appendleft((cell, offset + n_assigned))
            pending = {node + 1: queue for node, queue in pending.items() if queue}
