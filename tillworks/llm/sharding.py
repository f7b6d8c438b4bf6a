"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (WSDM 2013). Linked documents
are initially hash-partitioned. In each iteration they propose a move to the most common shard among their neighbours,
and every shard accepts the best proposals up to its quota. Unlinked documents do not affect the edge cut, so they skip
the iterations and are assigned last to fill each shard to the target size.

Votes are pre-aggregated before the shuffle and running totals are computed in bands, so even a hub with a third of all
links causes no task skew. A group larger than a shard is split, as are the rows of an id with that many duplicates.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.ranking import count_up_to, running_total
from tillworks.storage.scratch import Workspace, materialize

_ROWS_PER_BAND, _LEAST_BAND_BITS = 1 << 18, 10
_NODES_PER_FILE = 1 << 20


def build_group_links(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each `doc_id` to its group's minimum id: one link per row instead of all pairs. Null groups are ignored."""
    members = docs.select(F.col("doc_id").alias("one"), F.col(group_col).alias("group"))
    hubs = members.groupBy("group").agg(
        F.min("one").alias("other"), F.count("*").alias("members")
    )
    return (
        lookup(members, hubs.filter("members > 1"), "group")
        .filter("one != other")
        .select("one", "other")
    )


def shard_documents(
    docs: DataFrame, links: DataFrame, num_shards: int, *, max_steps: int = 12
) -> DataFrame:
    """Add or replace the zero-based `shard` column and the consecutive `slot` index within each shard.

    `docs` must have integer `doc_id` and `size` columns and is read several times. `links` has two id columns. Each
    shard's size differs from the mean by at most the largest row's size. Slots are ordered by a hash of the id, which
    randomizes the order within a shard. Iteration stops when the last step did not reduce the edge cut and no document
    benefits from moving to a shard with enough capacity, or after `max_steps`, since neighbours that move
    simultaneously can oscillate. Ties are broken deterministically by hash.

    Rows with the same `doc_id`, including null, are treated as one document and get adjacent slots. If their combined
    size exceeds the largest row's, they are instead assigned individually by input position, and linked unless the id
    is null. Sizes that are null or below 1 count as 1. Duplicate links count once; null links, self-loops and links to
    unknown ids are ignored. With fewer documents than shards, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = F.greatest(F.col("size").cast("long"), F.lit(1)).alias("size")
    rows = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.col("doc_id").alias("node"), size
    )
    rows, pairs = _split_oversized_ids(rows, links.toDF("one", "other"))
    sizes = rows.select("node", "size")
    pairs = pairs.filter("one != other")
    with Workspace() as workspace:
        edges = pairs.selectExpr(
            "stack(2, one, other, other, one) AS (node, neighbour)"
        ).distinct()
        edges = workspace.store(
            "edges",
            lookup(edges, sizes.select("node"), {"neighbour": "node"}, "left_semi"),
        )
        contributions = sizes.withColumn("degree", F.lit(0)).union(
            edges.selectExpr("node", "0", "1")
        )
        nodes = contributions.groupBy("node").agg(
            F.sum("size").alias("size"), F.sum("degree").alias("degree")
        )
        nodes = workspace.store("nodes", nodes.filter("size > 0"))
        num_nodes, total_size = nodes.agg(F.count("*"), F.sum("size")).first()
        layout = _ShardLayout(num_shards, (total_size or 0) / num_shards, num_nodes)

        linked = nodes.filter("degree > 0").withColumn(
            "shard", F.pmod(F.hash("node"), F.lit(num_shards))
        )
        linked = _propagate_labels(workspace, linked, edges, layout, max_steps)
        assignments = materialize(
            layout.filed(layout.level(workspace, linked, nodes.filter("degree = 0")))
        )

    assigned = lookup(rows, assignments, "node", null_safe=True)
    numbered = layout.queue(assigned, F.lit(1), ["shard"])
    return numbered.select("row.*", "shard", (F.col("running_total") - 1).alias("slot"))


def _split_oversized_ids(
    rows: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each `node` whose total size exceeds the largest row's, and return the updated rows and links.

    The first row of an oversized id keeps the id and its links. The other rows become separate nodes linked to it.
    """
    weights = rows.groupBy("node").agg(
        F.sum("size").alias("weight"), F.max("size").alias("largest")
    )
    max_node_size, max_row_size = weights.agg(F.max("weight"), F.max("largest")).first()
    if max_node_size == max_row_size:
        return rows, pairs
    oversized = materialize(
        weights.filter(F.col("weight") > max_row_size).select("node")
    )
    to_split, unchanged = (
        lookup(rows, oversized, "node", how, null_safe=True)
        for how in ("left_semi", "left_anti")
    )
    # Materialize so that the generated ids are stable across reads and retries.
    numbered = materialize(
        to_split.withColumn("number", F.monotonically_increasing_id())
    )
    first_rows = numbered.groupBy("node").agg(F.min("number").alias("first"))
    split_rows = lookup(numbered, first_rows, "node", null_safe=True).selectExpr(
        "row", "if(number = first, node, xxhash64(node, number)) AS node", "size"
    )
    return unchanged.union(split_rows), pairs.union(
        split_rows.select("node", "row.doc_id")
    )


class _ShardLayout:
    def __init__(self, num_shards: int, capacity: float, num_nodes: int) -> None:
        self.shards, self.capacity = num_shards, capacity
        self.band_bits = max(
            (num_nodes // _ROWS_PER_BAND).bit_length(), _LEAST_BAND_BITS
        )
        self.files = num_nodes // _NODES_PER_FILE

    def filed(self, nodes: DataFrame) -> DataFrame:
        """Coalesce based on the node count, so that iterations do not write a small file per shuffle partition."""
        return nodes.coalesce(
            max(self.files, nodes.sparkSession.sparkContext.defaultParallelism)
        )

    def rooms(self, nodes: DataFrame) -> Column:
        """Return an array of each shard's remaining capacity."""
        loads = dict(nodes.groupBy("shard").sum("size").collect())
        return F.lit(
            [self.capacity - loads.get(shard, 0) for shard in range(self.shards)]
        )

    def queue(
        self,
        nodes: DataFrame,
        value: Column,
        group_by: Sequence[str],
        link_col: str | None = None,
    ) -> DataFrame:
        """Add the `running_total` of `value` within each group.

        Nodes are ordered by descending `link_col` per byte, if given, bucketed in powers of two, and then by hash.
        """
        node_hash = F.xxhash64("node")
        band = F.shiftright(node_hash, 64 - self.band_bits)
        if link_col:
            band += F.shiftleft(
                F.floor(F.log2(F.col("size") / (F.col(link_col) + 1e-3))),
                self.band_bits,
            )
        return running_total(nodes, value, [node_hash, F.col("node")], group_by, band)

    def admit(self, proposals: DataFrame) -> DataFrame:
        """Apply the moves that fit the target shard's quota: its free capacity plus what it can swap with others."""
        flows = proposals.groupBy("shard", "target").agg(F.sum("size").alias("flow"))
        pair_window = Window.partitionBy(
            F.least("shard", "target"), F.greatest("shard", "target")
        )
        swapped = F.when(
            F.count("*").over(pair_window) == 2, F.min("flow").over(pair_window)
        ).otherwise(0)
        quotas = (
            flows.withColumn("swapped", swapped)
            .selectExpr("stack(2, target, swapped, shard, -flow) AS (target, change)")
            .groupBy("target")
            .agg((self.capacity + F.sum("change")).alias("quota"))
        )
        # Safe to broadcast: there is only one quota row per shard.
        requests = proposals.filter("target != shard").join(
            F.broadcast(quotas), "target"
        )
        # A node larger than the entire quota must not block the nodes queued after it.
        requested_size = F.expr("if(size <= quota, size, 0)")
        moved = self.queue(requests, requested_size, ["target"], "gain").selectExpr(
            "node",
            "size",
            "degree",
            "if(greatest(size, running_total) <= quota, target, shard) AS shard",
        )
        return moved.union(proposals.filter("target = shard").select(*moved.columns))

    def level(
        self, workspace: Workspace, linked: DataFrame, unlinked: DataFrame
    ) -> DataFrame:
        """Rebalance the shards and return each `node` with its final `shard`.

        Overloaded shards evict their least connected nodes, which fill the other shards along with the unlinked nodes.
        """
        queued = self.queue(linked, F.col("size"), ["shard"], "held")
        fits = _queue_midpoint() <= self.capacity
        linked = workspace.store(
            "levelled",
            self.filed(queued.select("node", "size", "shard", fits.alias("stays"))),
        )
        loads = dict(linked.filter("stays").groupBy("shard").sum("size").collect())
        free_capacities = [
            max(self.capacity - loads.get(shard, 0), 0) for shard in range(self.shards)
        ]

        unassigned = (
            linked.filter("NOT stays")
            .select("node", "size")
            .union(unlinked.select("node", "size"))
        )
        bounds = accumulate(
            _reduce_capacities(
                free_capacities, self.shards * self.capacity - sum(loads.values())
            )
        )
        shard = count_up_to(
            F.lit([float(bound) for bound in bounds]), self.shards, _queue_midpoint()
        )
        assigned = self.queue(unassigned, F.col("size"), []).select(
            "node", F.least(shard, F.lit(self.shards - 1))
        )
        return linked.filter("stays").select("node", "shard").union(assigned)


def _propagate_labels(
    workspace: Workspace,
    nodes: DataFrame,
    edges: DataFrame,
    layout: _ShardLayout,
    max_steps: int,
) -> DataFrame:
    """Run label propagation and return the last `_propose_moves` result.

    The result includes each node's shard and its number of neighbours in that shard.
    """
    best_cut = float("inf")
    for step in range(max_steps + 1):
        nodes = workspace.store("placed", layout.filed(nodes)) if step else nodes
        proposals = workspace.store(
            "wishes",
            layout.filed(_propose_moves(nodes, edges, layout.rooms(nodes), step)),
        )
        edge_cut, can_gain = proposals.agg(
            F.sum(F.col("degree") - F.col("held")), F.max("can_gain")
        ).first()
        if not edge_cut or not can_gain and edge_cut >= best_cut:
            break
        nodes = layout.admit(proposals)
        best_cut = min(edge_cut, best_cut)
    return proposals


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, free_capacities: Column, step: int
) -> DataFrame:
    """Add each node's same-shard neighbour count (`held`), proposed shard (`target`) and net `gain` in local links.

    `can_gain` is true if a shard with enough capacity is better than the node's current one. The node then targets the
    best such shard; otherwise it targets the best shard overall, in case a swap is possible. A hub, whose neighbours
    have no other links, benefits from any shard that can fit them all if its own cannot, since they will follow it.

    Two neighbours moving simultaneously would only swap shards. A node therefore follows a neighbour of higher rank
    (higher degree), and moves towards other neighbours only as such a hub or, after the first step, with 50%
    probability based on a hash.
    """
    ranked = nodes.withColumn(
        "rank", F.shiftleft("degree", 24) + F.pmod(F.xxhash64("node"), F.lit(1 << 24))
    )
    neighbours = ranked.selectExpr(
        "node AS neighbour", "shard AS option", "rank AS pull", "size AS weight"
    )
    votes = (
        lookup(edges, neighbours, "neighbour")
        .groupBy("node", "option")
        .agg(
            F.count("*").alias("votes"),
            F.max("pull").alias("pull"),
            F.sum("weight").alias("weight"),
        )
    )
    candidate = "struct(votes, pull, option)"
    aggs = (
        "sum(if(option = shard, votes, 0)) AS held",
        f"max({candidate}) AS best",
        f"max(if(option != shard AND size <= room, {candidate}, NULL)) AS free",
        "max(if(option != shard, struct(room + weight AS space, option), NULL)) AS widest",
        "sum(weight) AS weight",
        "sum(if(option != shard, weight, 0)) AS away",
        "max(pull) AS pull",
    )
    options = ranked.join(votes, "node").withColumn(
        "room", free_capacities[F.col("option")]
    )
    stats = (
        options.groupBy(*ranked.columns)
        .agg(*map(F.expr, aggs))
        .withColumn("room", free_capacities[F.col("shard")])
    )
    is_hub = "pull < rank AND shiftright(pull, 24) = 1"
    should_move_hub = (
        f"{is_hub} AND away > greatest(room, 0) AND size + weight <= widest.space"
    )
    has_better_shard = "free.votes > held"
    stats = stats.withColumns(
        {
            "leads": F.expr(should_move_hub),
            "best": F.expr(f"if({has_better_shard}, free, best)"),
        }
    )
    may_move = f"best.pull > rank OR {step} > 0 AND xxhash64(node, {step}) > 0"
    return stats.selectExpr(
        *nodes.columns,
        "held",
        f"CASE WHEN leads THEN widest.option WHEN {may_move} THEN best.option ELSE shard END AS target",
        "if(leads, degree, best.votes) - held AS gain",
        f"(leads OR {has_better_shard}) IS TRUE AS can_gain",
    )


def _queue_midpoint() -> Column:
    """Return a node's queue position, defined as the midpoint of its interval in the running total."""
    return F.col("running_total") - F.col("size") / 2


def _reduce_capacities(capacities: list[float], target_total: float) -> list[float]:
    """Subtract the same amount from every capacity, clamping at zero, so that they sum to `target_total`."""
    prefix_sums = accumulate(sorted(capacities, reverse=True))
    reduction = max(
        (total - target_total) / count for count, total in enumerate(prefix_sums, 1)
    )
    return [max(capacity - reduction, 0) for capacity in capacities]
