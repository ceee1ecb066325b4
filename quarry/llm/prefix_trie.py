"""The trie of conversations that begin alike, with what sharing each beginning would save.

Conversations are sorted by their ids and indexed some thousand at a time. Such a shard has a bitmap for each turn at
each position, with a bit for every conversation that has it there. From the root on, the bitmap of a node
meets those of the turns that follow, which yields its children, their sizes and the conversations that end there.
Nodes of different shards are the same when the hashes of their paths are.

A node belongs to its smallest conversation, so each conversation owns one stretch of a path, which hangs on that of a
smaller one. Totals over subtrees are summed up along that much smaller tree, in steps that double.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

#: Conversations and turns of one shard. A longer conversation goes on in the next shard.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 17
ROOT = bytes(16)
PARTS = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
                   ("bytes", pa.int64()), ("first_end", pa.int64()), ("ends", pa.string())])


class Shard:
    """Conversations in the order of their ids, indexed by position and turn."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.turns: list[list[tuple[bytes, int]]] = []
        self.begins: dict[tuple[int, bytes], int] = {}
        self.postings: dict[tuple[int, bytes], int] = {}
        self.starts: list[int] = []
        self.ended = 0
        self.size = 0

    def open(self, conversation: int, depth: int = 0, node: bytes = ROOT) -> None:
        """Add a conversation, or the rest of one whose first turns another shard has."""
        self.begins[depth, node] = self.begins.get((depth, node), 0) | 1 << len(self.ids)
        self.ids.append(conversation)
        self.turns.append([])
        self.starts.append(depth)

    def add(self, turn: bytes, size: int) -> None:
        """Add a turn to the conversation opened last."""
        place = self.starts[-1] + len(self.turns[-1]), turn
        self.postings[place] = self.postings.get(place, 0) | 1 << len(self.ids) - 1
        self.turns[-1].append((turn, size))
        self.size += 1

    def nodes(self, goes_on: bool) -> tuple[list[tuple], tuple[int, bytes]]:
        """This shard's part of every node, and depth and node that the last conversation has come to.

        When that one goes on in the next shard, it ends at none of these nodes.
        """
        ending: dict[int, int] = {}
        for i in range(len(self.ids) - goes_on):
            depth = self.starts[i] + len(self.turns[i])
            ending[depth] = ending.get(depth, 0) | 1 << i
        open_depth = self.starts[-1] + len(self.turns[-1]) if goes_on else -1
        found, reached = [], (0, ROOT)
        waiting = [(members, depth, node, None, 0) for (depth, node), members in self.begins.items()]
        while waiting:
            members, depth, node, parent, size = waiting.pop()
            ends = members & ending.get(depth, 0)
            if parent is not None or not depth:
                found.append((node, parent, depth, self.ids[(members & -members).bit_length() - 1], members.bit_count(), size, *self._listed(ends)))
            rest = members & ~ends
            if depth == open_depth and rest >> len(self.ids) - 1:
                reached = depth, node
                rest ^= 1 << len(self.ids) - 1
            while rest:
                first = (rest & -rest).bit_length() - 1
                turn, size = self.turns[first][depth - self.starts[first]]
                child = rest & self.postings[depth, turn]
                rest &= ~child
                waiting.append((child, depth + 1, hashlib.blake2b(node + turn, digest_size=16).digest(), node, size))
        return found, reached

    def _listed(self, members: int) -> tuple[int | None, str | None]:
        ids = []
        while members:
            low = members & -members
            ids.append(self.ids[low.bit_length() - 1])
            members ^= low
        return (ids[0], ",".join(map(str, ids))) if ids else (None, None)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of nodes from turns that are sorted by conversation; a row without a turn only names one."""
    shard, current = Shard(), None

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*found, strict=True), PARTS, strict=True)], schema=PARTS)

    for batch in batches:
        for conversation, turn, size in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "digest", "bytes")), strict=True):
            same = conversation == current
            if shard.size >= SHARD_TURNS or len(shard.ids) >= SHARD_CONVERSATIONS and not same:
                found, reached = shard.nodes(same)
                yield rows(found)
                shard = Shard()
                if same:
                    shard.open(conversation, *reached)
            if not same:
                shard.open(conversation)
                current = conversation
            if turn is not None:
                shard.add(turn, size)
    if shard.ids:
        yield rows(shard.nodes(False)[0])


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's list of conversations, whose parts come one after another."""
    node = digest = None
    for batch in batches:
        done = []
        for own, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if own == node:
                digest.update(b"," + ends.encode())
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(ends.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], pa.binary()), pa.array([x for _, x in done])], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _subtree_totals(paths: DataFrame) -> DataFrame:
    """Sums of ``saved`` and ``leaves`` over each path and all that hang on it: (path, saved, leaves).

    ``up`` is the path that a path hangs on. After each round, sums reach twice as far down and ``up`` twice as far up.
    """
    found = paths.select("path", "up", "saved", "leaves")
    while found.where("up is not null").limit(1).count():
        below = found.where("up is not null").groupBy(F.col("up").alias("path")).agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
        summed = stored(found.join(stored(below, "trie-below"), "path", "left"), "trie-summed")
        above = found.where("up is not null").select(F.col("path").alias("up"), F.col("up").alias("next_up"))
        found = stored(summed.join(above, "up", "left").select(
            "path", F.col("next_up").alias("up"), (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves")), "trie-totals")
    return found.select("path", "saved", "leaves")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one (depth 0) included.

    Takes ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other columns are ignored. Turns count in the
    order of ``turn``, null ones first, ties in a fixed order. A null role or text counts as empty, and so is equal to
    an empty one; rows without a conv_id belong to no conversation and are left out. ``conversations`` may name
    further ones by their ``conv_id``, which have no turns. Without any conversation there are no rows.

    Returns node and parent (16-byte keys; the root has no parent), conv_id (the smallest that begins so), depth,
    parent_conv_id, n_convs, n_children, n_leaves (nodes without children at or below the node), saved_tokens (for
    each node at or below it the UTF-8 bytes of its last text, times all conversations but one) and ends_sha256 (the
    digest of the conv_ids that end there, ascending and joined by commas).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    # Stored, as ranges are drawn from a sample that reads the rows once more.
    ordered = stored(rows, "trie-turns").repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "digest")
    parts = stored(ordered.mapInArrow(_parts, "node binary, parent binary, depth long, conv_id long, n_convs long, bytes long, first_end long, ends string"), "trie-parts")

    ends = (parts.where("ends is not null").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
            .mapInArrow(_end_digests, "node binary, ends_sha256 string"))
    nodes = stored(parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                             F.sum("n_convs").alias("n_convs"), F.first("bytes").alias("bytes")), "trie-nodes")
    children = stored(nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")), "trie-children")
    parents = stored(nodes.join(children, "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "trie-parents")
    nodes = stored(nodes.join(parents, "parent", "left"), "trie-linked")
    nodes = stored(nodes.join(children, "node", "left").join(stored(ends, "trie-ends"), "node", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), F.col("n_children").isNull().cast("long").alias("leaves")), "trie-counted")

    top = F.when(~F.col("parent_conv_id").eqNullSafe(F.col("conv_id")), F.struct("parent_conv_id", (F.col("depth") - 1).alias("depth")))
    paths = stored(nodes.groupBy(F.col("conv_id").alias("path")).agg(F.max(top).alias("top"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
                   .select("path", F.col("top.parent_conv_id").alias("up"), F.col("top.depth").alias("at"), "saved", "leaves"), "trie-paths")
    hanging = (paths.where("up is not null").select("path", "up", "at").join(_subtree_totals(paths), "path").groupBy(F.col("up").alias("conv_id"), F.col("at").alias("depth"))
               .agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves")))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return nodes.join(stored(hanging, "trie-hanging"), ["conv_id", "depth"], "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.sum(F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).over(below).alias("n_leaves"),
        F.sum(F.col("saved") + F.coalesce("more_saved", F.lit(0))).over(below).alias("saved_tokens"), "ends_sha256")
