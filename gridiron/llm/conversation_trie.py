"""Prefix trie of conversations: which opening turns are shared, and what sharing them saves.

Conversations are sorted by their turns and cut into shards, so that those with the same
opening stand together. Each shard numbers its different turns and builds a ternary search
tree over those numbers, into which the sequences go middle first, so that it stays
balanced. One pass from the last node to the first then adds up members, leaves and savings.

A node whose members lie in several shards appears in each of them. Every shard knows how
many turns it shares with its neighbours, so it counts only what no earlier shard has
counted; such nodes are merged by plain sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.plans.storage import read_table, write_table

_NODES = (
    "shard int, node binary, parent binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NOTHING = hashlib.sha256(b"").hexdigest()


class _Trie:
    """Nodes as parallel lists; node 0 is the root, and a parent comes before its children."""

    def __init__(self) -> None:
        self.turn, self.size, self.depth, self.parent = [-1], [0], [0], [-1]
        self.low, self.high, self.next = [-1], [-1], [-1]

    def _add(self, parent: int, turn: int, size: int) -> int:
        for own, value in (
            (self.turn, turn), (self.size, size), (self.depth, self.depth[parent] + 1), (self.parent, parent),
            (self.low, -1), (self.high, -1), (self.next, -1),
        ):
            own.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node of a sequence of turns, added with all before it where missing."""
        node = 0
        for turn, size in zip(turns, sizes):
            parent, links, at = node, self.next, node
            while (node := links[at]) >= 0 and self.turn[node] != turn:
                links, at = (self.low if turn < self.turn[node] else self.high), node
            if node < 0:
                node = links[at] = self._add(parent, turn, size)
        return node

    def line(self, node: int, depth: int) -> list[int]:
        """Nodes from the root to ``node``, down to ``depth``."""
        out = []
        while node >= 0:
            if self.depth[node] <= depth:
                out.append(node)
            node = self.parent[node]
        return out[::-1]


def _middle_first(n: int) -> Iterator[int]:
    parts = [(0, n)]
    while parts:
        start, end = parts.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            parts += [(start, middle), (middle + 1, end)]


def _shard_nodes(table: pa.Table) -> pa.RecordBatch:
    """All nodes of one shard, whose rows are sorted by turns and id."""
    shard, earlier, later = (table.column(c)[0].as_py() for c in ("shard", "earlier", "later"))
    ids = table.column("conv_id").to_pylist()
    turns = table.column("turns").combine_chunks()
    bounds = np.concatenate(([0], np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False)))).tolist()
    digests = turns.flatten().to_pylist()
    _, codes = np.unique(np.array(digests, "S16"), return_inverse=True)
    codes, sizes = codes.tolist(), table.column("sizes").combine_chunks().flatten().to_pylist()

    sequences = [codes[a:b] for a, b in zip(bounds, bounds[1:])]
    firsts = [i for i, own in enumerate(sequences) if not i or own != sequences[i - 1]]
    trie, ends, found = _Trie(), {}, {}
    for i in _middle_first(len(firsts)):
        row = firsts[i]
        node = trie.insert(sequences[row], sizes[bounds[row] : bounds[row + 1]])
        ends[node] = ids[row : firsts[i + 1] if i + 1 < len(firsts) else len(ids)]
        found[row] = node

    n = len(trie.turn)
    seen_before = trie.line(found[0], earlier)
    goes_on = trie.line(found[firsts[-1]], later)
    first_here, last_here = [True] * n, [True] * n
    for node in seen_before:
        first_here[node] = False
    for node in goes_on:
        last_here[node] = False
    members, children, leaves, saved = ([0] * n for _ in range(4))
    least = [None] * n
    for node in range(n - 1, -1, -1):
        own = ends.get(node)
        if own:
            members[node] += len(own)
            least[node] = own[0] if least[node] is None else min(least[node], own[0])
        if trie.next[node] < 0 and last_here[node]:
            leaves[node] += 1
        saved[node] += trie.size[node] * (members[node] - first_here[node])
        parent = trie.parent[node]
        if parent >= 0:
            members[parent] += members[node]
            children[parent] += first_here[node]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            least[parent] = least[node] if least[parent] is None else min(least[parent], least[node])

    # Nodes of several shards are named by the digest of their turns.
    names: dict[int, bytes] = {}
    for row, line in ((0, seen_before), (firsts[-1], goes_on)):
        running = hashlib.md5(usedforsecurity=False)
        for depth, node in enumerate(line):
            if depth:
                running.update(digests[bounds[row] + depth - 1])
            names[node] = running.copy().digest()
    listed = {node: ",".join(map(str, own)) for node, own in ends.items()}
    text = lambda node: listed.get(node, "") if node in names else hashlib.sha256(listed[node].encode()).hexdigest() if node in listed else _NOTHING
    above = trie.parent
    columns = [
        [shard] * n,
        [names.get(v) for v in range(n)],
        [names.get(p) for p in above],
        trie.depth,
        least,
        [None if p < 0 or p in names else least[p] for p in above],
        members, children, leaves, saved,
        [text(v) for v in range(n)],
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()])],
        names=[f.split()[0] for f in _NODES.split(", ")],
    )


def _each_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of every shard; only one shard's rows are held at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for start, end in zip(cuts, cuts[1:]):
            if held and end > start and held[0].column("shard")[0].as_py() != shards[start]:
                yield _shard_nodes(pa.Table.from_batches(held))
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield _shard_nodes(pa.Table.from_batches(held))


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose pieces arrive in order."""
    node, running = None, None
    for batch in batches:
        done = []
        for name, piece in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = name, hashlib.sha256()
            else:
                running.update(b",")
            running.update(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "digest"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], names=["node", "digest"])


def prefix_trie(turns: DataFrame, folder: str, conversations: DataFrame | None = None, shard_turns: int = 200_000) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) on.

    ``turns``: rows ``conv_id, turn, role, text``, ordered by ``turn`` (null first; ties by role,
    then in a fixed order). A null role or text is empty; rows without ``conv_id`` are left out,
    and repeated rows are turns of their own. ``conversations``: ids (``conv_id``) that exist even
    without turns. Without any conversation there is no node.

    - ``conv_id``, ``parent_conv_id``: smallest member of the node and of the node one turn shorter
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations with this opening, openings one turn
      longer, and openings within it that no conversation continues
    - ``saved_tokens``: UTF-8 bytes of text that need not be read again if each opening within it
      is read once
    - ``ends_sha256``: digest of the ids, ascending and joined by commas, that end here

    A conversation is held by one task as 28 bytes a turn. ``folder``: a new shared folder.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    step = F.struct(F.col("turn"), role.alias("role"), digest.alias("digest"), F.octet_length(text).alias("size"))
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.union(conversations.select("conv_id", F.lit(None).cast(steps.schema["step"].dataType)))
    whole = steps.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    write_table(whole.select("conv_id", F.col("steps.digest").alias("turns"), F.col("steps.size").alias("sizes")), f"{folder}/turns")
    stored = read_table(spark, f"{folder}/turns")
    shards = 1 + (stored.agg(F.sum(F.size("turns"))).first()[0] or 0) // shard_turns
    # Equal conversations are told apart by their ids, so any number of them can be split.
    write_table(stored.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id()), f"{folder}/sorted")
    rows = read_table(spark, f"{folder}/sorted")

    edges = rows.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    order = Window.orderBy("shard")  # one row per shard
    common = lambda a, b: F.when(F.col(a).isNull() | F.col(b).isNull(), -1).otherwise(
        F.coalesce(F.nullif(F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False), F.lit(0)) - 1, F.size(a))
    )
    edges = edges.withColumns({"before": F.lag("last").over(order), "after": F.lead("first").over(order)})
    edges = edges.select("shard", common("first", "before").alias("earlier"), common("last", "after").alias("later"))
    by_shard = rows.join(edges, "shard").repartition("shard").sortWithinPartitions("shard", "turns", "conv_id")
    write_table(by_shard.mapInArrow(_each_shard, _NODES), f"{folder}/nodes")
    nodes = read_table(spark, f"{folder}/nodes")

    parts = nodes.where("node IS NOT NULL")
    pieces = parts.where("ends != ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    merged = parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums)
    write_table(merged.join(pieces.mapInArrow(_digest_lists, "node binary, digest string"), "node", "left"), f"{folder}/merged")
    merged = read_table(spark, f"{folder}/merged")
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("named"))
    # A shard's own nodes look up merged parents by shard, so that no parent gathers all its children.
    local = parts.select("shard", F.col("node").alias("parent")).join(names, "parent")
    single = nodes.where("node IS NULL").join(local, ["shard", "parent"], "left")
    columns = ["conv_id", "depth", F.coalesce("parent_conv_id", "named").alias("parent_conv_id"), *_COUNTS]
    return single.select(*columns, F.col("ends").alias("ends_sha256")).union(
        merged.withColumn("parent_conv_id", F.lit(None).cast("long"))
        .join(names, "parent", "left")
        .select(*columns, F.coalesce("digest", F.lit(_NOTHING)).alias("ends_sha256"))
    )
