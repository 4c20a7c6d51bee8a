"""The trie of conversation prefixes, with totals of every subtree, by time-forward processing.

A node is a distinct sequence of first turns. Totals flow upwards: the nodes of a shard are sorted by reverse
level order, and each sends its totals to its parent through a priority queue that writes what exceeds its
memory to disk. When the parent's turn comes, its children's totals are the queue's first entries.

A shard is the subtree below a prefix that few conversations share. Busy prefixes, shared by many, are few by
their definition; they form one last shard, which receives the summed totals of the shard roots below them.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.llm.tables import map_texts, staged
from phenoforge.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# A prefix is identified by the value of a polynomial over its turns' digests: two parts of a long conversation,
# read by two tasks, can then be put together.
PRIME, BASE = 2**127 - 1, 0x1F3D5B79A2C4E6081F3D5B79A2C4E609
ROOT = bytes(16)
# Busy prefixes have more conversations than this, and than this share of all turns: so there are at most 100,000.
BUSY_CONVERSATIONS, BUSY_SHARE = 1000, 100_000
IN_MEMORY = 200_000
IDS_TOGETHER = 4096
NODES = "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class SpillingQueue:
    """A priority queue of tuples that keeps a bounded number in memory and the others in sorted files.

    The files are nameless and vanish with the task, in the folder that Spark names for spilling.
    """

    def __init__(self, in_memory: int = IN_MEMORY) -> None:
        self.in_memory, self.heap, self.runs = in_memory, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.in_memory:
            self.heap.sort()
            file = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
            for item in self.heap:
                pickle.dump(item, file)
            file.seek(0)
            heapq.heappush(self.runs, (pickle.load(file), len(self.runs), len(self.heap) - 1, file))
            self.heap = []

    def pop_all(self, address: tuple) -> Iterator[tuple]:
        """Remove and return the items that begin with ``address``. No smaller one may be left."""
        n = len(address)
        while True:
            if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
                item, number, left, file = self.runs[0]
                if item[:n] != address:
                    return
                if left:
                    heapq.heapreplace(self.runs, (pickle.load(file), number, left - 1, file))
                else:
                    heapq.heappop(self.runs)
                    file.close()
            elif self.heap and self.heap[0][:n] == address:
                item = heapq.heappop(self.heap)
            else:
                return
            yield item


def step(state: int, high: int, low: int) -> int:
    return (state * BASE + ((high & (2**64 - 1)) << 64 | low & (2**64 - 1)) + 1) % PRIME


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``part, conv_id, high, low, n_words`` in the order of the conversations, in partitions that keep it.

    A very long conversation spreads over several partitions.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit(1), text, role).alias("low"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
    )
    order = ("conv_id", F.asc_nulls_first("turn"), "role", "high", "low")
    placed = narrow.repartitionByRange(*order).sortWithinPartitions(*order)
    return cut_lineage(placed.select(F.spark_partition_id().alias("part"), "conv_id", "high", "low", "n_words"))


def begun_conversations(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition, how many turns its first conversation already had before, and their prefix."""

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        first = last = part = None
        n = state = 0
        for part, conv_id, high, low in rows:
            if conv_id != last:
                first = conv_id if last is None else first
                last, n, state = conv_id, 0, 0
            n, state = n + 1, step(state, high, low)
        if last is not None:
            yield part, first, last, n, state.to_bytes(16)

    begun, held, last = {}, (0, 0), None
    ends = map_texts(ordered, rows_of, "part int, first long, last long, n long, state binary", ("part", "conv_id", "high", "low"))
    for r in sorted(ends.collect()):  # one row for each partition
        before = begun[r.part] = held if r.first == last else (0, 0)
        state = int.from_bytes(r.state)
        held = (before[0] + r.n, (before[1] * pow(BASE, r.n, PRIME) + state) % PRIME) if r.first == r.last else (r.n, state)
        last = r.last
    return begun


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, n_words``: the prefix that ends with each turn, and the one before it."""
    ordered = ordered_turns(turns)
    begun = begun_conversations(ordered)

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        last = None
        for part, conv_id, high, low, n_words in rows:
            if conv_id != last:
                depth, state = begun[part] if last is None else (0, 0)
                last, node = conv_id, state.to_bytes(16)
            parent, depth, state = node, depth + 1, step(state, high, low)
            node = state.to_bytes(16)
            yield conv_id, depth, node, parent, n_words

    schema = "conv_id long, depth long, node binary, parent binary, n_words long"
    return map_texts(ordered, rows_of, schema, ("part", "conv_id", "high", "low", "n_words"), rows_per_batch=10_000)


def time_forward(nodes: DataFrame, in_memory: int = IN_MEMORY) -> DataFrame:
    """Totals of every node's subtree, given nodes with a ``shard`` and what they got ``from_below`` the shards.

    The root of a shard has its own ``node`` as ``shard``. It comes out without ``parent_conv_id``.
    """

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        queue = SpillingQueue(in_memory)
        for shard, depth, node, parent, conv_id, n_convs, n_words, n_children, n_leaves, saved in rows:
            for *_, child, child_conv, convs, children, leaves, tokens in queue.pop_all((-depth, node)):
                yield child, node, child_conv, depth + 1, conv_id, convs, children, leaves, tokens
                n_children, n_leaves, saved = n_children + 1, n_leaves + leaves, saved + tokens
            totals = (n_convs, n_children, n_leaves or 1, saved + (n_convs - 1) * n_words)
            if node == shard:
                yield node, parent, conv_id, depth, None, *totals
            else:
                queue.push((1 - depth, parent, node, conv_id, *totals))

    columns = ("shard", "depth", "node", "parent", "conv_id", "n_convs", "n_words", "n_children", "n_leaves", "saved_tokens")
    ordered = nodes.sortWithinPartitions("shard", F.desc("depth"), "node")
    return map_texts(ordered, rows_of, NODES, columns, rows_per_batch=10_000)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, in_memory: int = IN_MEMORY) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns(conv_id, turn, role, text)``, as its nodes and as the node where each conversation ends.

    Turns are taken by ``turn`` (null first, then by role and text); a null role or text is empty. Rows without
    ``conv_id`` are left out. ``conversations(conv_id)`` may name further conversations, which have no turns.

    Nodes: ``node`` and ``parent`` (keys), ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree) and ``saved_tokens``: the words that
    need not be stored again because conversations share them, summed over the subtree. The root has depth 0; without
    any conversation there is no node. Ends: ``conv_id, node``.
    """
    rows = staged(prefixes(turns), "prefixes")
    totals = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    same = [F.first(c).alias(c) for c in ("depth", "parent", "n_words")]
    nodes = staged(rows.groupBy("node").agg(*totals, *same), "trie-nodes")
    limit = max(BUSY_CONVERSATIONS, rows.count() // BUSY_SHARE)
    busy = nodes.where(F.col("n_convs") > limit)
    is_busy = F.broadcast(busy.select("node", F.lit(True).alias("busy")))
    by_conversation = staged(
        rows.join(is_busy, "node", "left").groupBy("conv_id").agg(
            F.max_by("node", "depth").alias("end"), F.min_by("node", F.when(F.col("busy").isNull(), F.col("depth"))).alias("shard")
        ),
        "conversation-ends",
    )
    ends = by_conversation.select("conv_id", F.col("end").alias("node"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(silent.select("conv_id", F.lit(ROOT)))

    nothing = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    light = nodes.where(F.col("n_convs") <= limit).join(by_conversation.select("conv_id", "shard"), "conv_id")
    below = staged(time_forward(light.select("*", *nothing).repartition("shard"), in_memory), "trie-shards")
    roots = below.where("parent_conv_id is null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    root = ends.agg(*totals).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("n_words"),
    )
    top = busy.unionByName(root).join(roots, "node", "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"])
    above = staged(time_forward(top.withColumn("shard", F.lit(ROOT)).coalesce(1), in_memory), "trie-top")
    parents = F.broadcast(above.select(F.col("node").alias("parent"), F.col("conv_id").alias("busy_conv_id")))
    linked = below.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "busy_conv_id"))
    return linked.select(above.columns).union(above), ends


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256``: the digest of the ids, ascending and joined by commas, that end at each node.

    Ids are joined in bounded groups first, so that a node where very many end is one short stream.
    """
    together = ends.groupBy("node", F.expr(f"conv_id div {IDS_TOGETHER}").alias("part")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        last = digest = None
        for node, ids in rows:
            if node != last:
                if last is not None:
                    yield last, digest.hexdigest()
                last, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if last is not None:
            yield last, digest.hexdigest()

    ordered = together.repartition("node").sortWithinPartitions("node", "part")
    digests = map_texts(ordered, rows_of, "node binary, ends_sha256 string", ("node", "ids"))
    return nodes.join(digests, "node", "left").fillna(hashlib.sha256().hexdigest(), "ends_sha256")
