"""The prefix trie of all conversations, built as a burst trie.

Conversations that begin alike share nodes; a node stands for the first turns of
all conversations that start with them. A container holds the distinct
conversations below one node, the container's head. It starts at the root; while a
container holds too many, it bursts: its head becomes a node of its own and its
conversations move to one container for each next turn. What is left is small enough
to be sorted and swept: conversations in order pass by once, and every node is
finished when the first one that lacks it comes.

A turn is known by a key of fixed width, so a conversation is the string of its
turns' keys, and a node is a prefix of such a string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import cut_lineage

# 32 digits of an MD5 hash, then the size of the turn's text in bytes.
HASH, KEY = 32, 40
# A container of more distinct conversations bursts.
CONTAINER = 20_000
# Finished nodes are handed over so many at a time.
ROWS = 10_000
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_with"]


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the keys of its turns in order, of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conv_ids`` may name
    further conversations (``conv_id``), which need not have any turn. Turns without a
    number come first, and turns of one number are ordered by their keys, so repeated
    rows are repeated turns. A NULL role or text counts as empty. Rows without a conv_id
    are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)),
                   F.lpad(F.hex(F.octet_length(text)), KEY - HASH, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", key.alias("key")).alias("turn"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.array_join("turns.key", "").alias("path")))


class Node:
    """A node whose conversations are passing by."""

    __slots__ = ("key", "conv_id", "n_convs", "n_leaves", "saved", "ends_with", "children")

    def __init__(self, key: str):
        self.key, self.children = key, []
        self.n_convs = self.n_leaves = self.saved = 0
        self.conv_id = self.ends_with = None

    def add(self, conv_id: int, n_convs: int) -> None:
        self.n_convs += n_convs
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)


def sweep(head: str, conversations: Iterator[tuple[str, int, int]]) -> Iterator[tuple]:
    """All nodes of a container from its distinct conversations (path, how many, smallest id) in order of path.

    Yields the values of ``COLUMNS``; the head comes last and has no parent. A node
    waits for its parent to be finished, so at most one container's nodes are held.
    """
    top = len(head) // KEY
    stack = [Node(head[-KEY:])]

    def finish() -> Iterator[tuple]:
        node, depth = stack.pop(), top + len(stack)
        node.n_leaves = node.n_leaves or 1
        node.saved += (node.n_convs - 1) * int(node.key[HASH:] or "0", 16)
        for child in node.children:
            yield row(child, depth + 1, node.conv_id)
        if stack:
            # What stays of a finished node are its numbers.
            node.children = len(node.children)
            parent = stack[-1]
            parent.children.append(node)
            parent.add(node.conv_id, node.n_convs)
            parent.n_leaves += node.n_leaves
            parent.saved += node.saved
        else:
            node.children = len(node.children)
            yield row(node, depth, None)

    def row(node: Node, depth: int, parent: int | None) -> tuple:
        return (node.conv_id, depth, parent, node.n_convs, node.children, node.n_leaves, node.saved, node.ends_with)

    for path, n_convs, first in conversations:
        keys = [path[at:at + KEY] for at in range(len(head), len(path), KEY)]
        shared = 0
        while shared < min(len(keys), len(stack) - 1) and stack[shared + 1].key == keys[shared]:
            shared += 1
        while len(stack) > shared + 1:
            yield from finish()
        stack += map(Node, keys[shared:])
        stack[-1].add(first, n_convs)
        stack[-1].ends_with = first
    while stack:
        yield from finish()


def _swept(containers: DataFrame) -> DataFrame:
    """The nodes of all containers (``head``, ``path``, ``n_convs``, ``first``); ``head`` is kept for the heads alone."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def all_rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("head", "path", "n_convs", "first")))

        def nodes() -> Iterator[tuple]:
            for head, own in groupby(all_rows(), lambda r: r[0]):
                for node in sweep(head, (r[1:] for r in own)):
                    yield (head if node[2] is None else None, *node)

        finished = nodes()
        while some := list(islice(finished, ROWS)):
            head, *numbers = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(head, pa.string()), *(pa.array(c, pa.int64()) for c in numbers)],
                                             ["head", *COLUMNS])

    return (containers.select("head", "path", "n_convs", "first").repartition("head").sortWithinPartitions("head", "path")
            .mapInArrow(rows, "head string, " + ", ".join(f"{c} long" for c in COLUMNS)))


def conversation_trie(paths: DataFrame) -> DataFrame:
    """One row for each node of the trie of all conversations (``conv_id``, ``path``).

    Returns conv_id (the smallest of the node's conversations; with the depth it
    names the node), depth (turns from the root, which has none), parent_conv_id (NULL
    for the root), n_convs, n_children, n_leaves (nodes without children below it or
    itself), saved_bytes (text that a shared prefix saves in the node's subtree: each
    node's n_convs - 1 times the size of its last text) and ends_with (the smallest
    conv_id among the conversations that end here, NULL if none does). No
    conversations give no nodes.

    Equal conversations are counted before anything else. A burst takes one pass over
    the conversations concerned, so there are as many passes as turns that more than
    ``CONTAINER`` distinct conversations have in common.
    """
    waiting = cut_lineage(paths.groupBy("path").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("first")))
    settled, bursts = [], []
    while True:
        width = len(bursts) * KEY
        waiting = waiting.withColumn("head", F.substring("path", 1, width))
        large = cut_lineage(waiting.groupBy("head").agg(
            F.count("*").alias("size"), F.min("first").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
            F.min(F.when(F.length("path") == width, F.col("first"))).alias("ends_with")).where(F.col("size") > CONTAINER))
        if not large.head(1):
            break
        settled.append(waiting.join(large.select("head"), "head", "left_anti"))
        bursts.append(large.drop("size").withColumn("depth", F.lit(len(bursts)).cast("long")))
        waiting = cut_lineage(waiting.join(large.select("head"), "head", "left_semi").where(F.length("path") > width)
                              .drop("head"))
    nodes = _swept(reduce(DataFrame.unionByName, settled, waiting))
    if not bursts:
        return nodes.drop("head")

    # Burst heads take the sums of all containers below them.
    nodes, burst = cut_lineage(nodes), reduce(DataFrame.unionByName, bursts)
    text_size = F.coalesce(F.conv(F.expr(f"right(head, {KEY - HASH})"), 16, 10).cast("long"), F.lit(0))
    burst = burst.withColumn("saved_bytes", (F.col("n_convs") - 1) * text_size).withColumn("n_leaves", F.lit(0))
    parts = (nodes.where("head is not null").select("head", "depth", "n_leaves", "saved_bytes", F.lit(False).alias("burst"))
             .unionByName(burst.select("head", "depth", "n_leaves", "saved_bytes", F.lit(True).alias("burst"))))
    above = F.explode(F.expr("sequence(if(burst, depth, depth - 1), 0, -1)")).alias("at")
    sums = (parts.where("burst or depth > 0").select("*", above)
            .groupBy(F.expr(f"substring(head, 1, int(at) * {KEY})").alias("head"))
            .agg(F.count_if(F.col("at") == F.col("depth") - 1).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                 F.sum("saved_bytes").alias("saved_bytes")))
    tops = (nodes.where("head is not null").drop("parent_conv_id")
            .unionByName(burst.drop("n_leaves", "saved_bytes").join(sums, "head")))
    parents = burst.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, F.expr(f"substring(head, 1, int(depth - 1) * {KEY})"))
    return (tops.withColumn("parent", parent).join(parents, "parent", "left").select(COLUMNS)
            .unionByName(nodes.where("head is null").select(COLUMNS)))


def end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of equal conversations, ascending and joined by commas, with the smallest as ``ends_with``.

    The ids pass by in order, so however many there are, a task holds one batch.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, digest = None, None, None
        for batch in batches:
            done = []
            for path, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
                if path != last:
                    if last is not None:
                        done.append((first, digest.hexdigest()))
                    last, first, digest = path, conv_id, sha256(b"%d" % conv_id)
                else:
                    digest.update(b",%d" % conv_id)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()),
                                              pa.array([d[1] for d in done], pa.string())], ["ends_with", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_pylist([{"ends_with": first, "ends_sha256": digest.hexdigest()}])

    return (paths.select(F.md5("path").alias("path"), "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
            .mapInArrow(rows, "ends_with long, ends_sha256 string"))


def trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of ``conversation_trie`` with a digest of the ids of the conversations that end at each."""
    paths = cut_lineage(conversation_paths(turns, conv_ids))
    return (conversation_trie(paths).join(end_digests(paths), "ends_with", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved_bytes").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
