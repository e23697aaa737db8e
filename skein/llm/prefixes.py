"""The prefix tree of conversations: which beginnings they share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.columns import word_count
from skein.session import partitions_for, ship_package, write_and_read

#: Bytes of a turn's id.
WIDTH = 16
#: Bytes of turn ids, about, that one task builds a tree of.
TREE_BYTES = 8 << 20
PARTS = ("node binary, parent binary, part int, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, ends array<bigint>")


class RadixNode:
    """A node of an adaptive radix tree over byte strings.

    ``path`` holds all bytes between the parent and this node, the first one
    included, by which the parent finds it.  ``index`` fits the number of
    children: up to 16, their first bytes; up to 48, a place for each of the
    256 bytes; beyond that there is none and ``children`` has 256 places.
    """

    __slots__ = ("path", "index", "children", "rows")

    def __init__(self, path: bytes, rows: list[int]):
        self.path, self.index, self.children, self.rows = path, bytearray(), [], rows

    def child(self, byte: int) -> RadixNode | None:
        if self.index is None:
            return self.children[byte]
        if len(self.index) == 256:
            return self.children[self.index[byte] - 1] if self.index[byte] else None
        at = self.index.find(byte)
        return None if at < 0 else self.children[at]

    def add(self, node: RadixNode) -> None:
        byte = node.path[0]
        if self.index is None:
            self.children[byte] = node
            return
        if len(self.children) == 48:
            children, self.index = self.children, None
            self.children = [None] * 256
            for other in (*children, node):
                self.children[other.path[0]] = other
            return
        self.children.append(node)
        if len(self.index) == 256:
            self.index[byte] = len(self.children)
        elif len(self.index) < 16:
            self.index.append(byte)
        else:
            self.index = bytearray(256)
            for place, other in enumerate(self.children, 1):
                self.index[other.path[0]] = place

    def split(self, length: int) -> None:
        """Keep ``length`` bytes of the path, and leave the rest and all below to a single child."""
        lower = RadixNode(self.path[length:], self.rows)
        lower.index, lower.children = self.index, self.children
        self.path, self.index, self.children, self.rows = self.path[:length], bytearray(), [], []
        self.add(lower)

    def insert(self, key: bytes, row: int) -> None:
        """Put ``row`` where ``key`` leads from here."""
        node, at = self, 0
        while True:
            if not key.startswith(node.path, at):
                node.split(common_prefix(node.path, key[at:at + len(node.path)]))
            at += len(node.path)
            if at == len(key):
                node.rows.append(row)
                return
            below = node.child(key[at])
            if below is None:
                node.add(RadixNode(key[at:], [row]))
                return
            node = below


def common_prefix(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common before they differ."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def turn_nodes(tree: RadixNode) -> Iterator[tuple[bytes, int, int, list[int]]]:
    """The depths of ``tree`` at which a turn ends, each before those below it: ``(id, parent, depth, rows)``.

    ``id`` is a digest of all turns so far, ``parent`` the number of the node above in this order.
    """
    yield hashlib.blake2b(digest_size=WIDTH).digest(), -1, 0, tree.rows
    count, todo = 1, [(c, 0, 0, hashlib.blake2b(digest_size=WIDTH)) for c in tree.children if c]
    while todo:
        node, start, parent, digest = todo.pop()
        digest, end, at = digest.copy(), start + len(node.path), start
        for depth in range(start // WIDTH + 1, end // WIDTH + 1):
            digest.update(node.path[at - start:depth * WIDTH - start])
            at = depth * WIDTH
            yield digest.digest(), parent, depth, node.rows if at == end else []
            parent, count = count, count + 1
        digest.update(node.path[at - start:])
        todo += [(c, end, parent, digest) for c in node.children if c]


def tree_part(rows: pd.DataFrame, part: int, before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """What one part of the sorted conversations adds to each node of the whole tree.

    ``rows(path, words, conv_id)`` lie between the path ``before`` and the
    path ``after``.  A node that reaches beyond the part gets its numbers from
    several: it counts as a child, and its text as needed once, where it begins;
    it counts as a leaf where it ends, if nothing follows it there.
    """
    rows = rows.sort_values(["path", "conv_id"], ignore_index=True)
    paths, words, ids = rows["path"].tolist(), rows["words"].tolist(), rows["conv_id"].tolist()
    begun = -1 if before is None else common_prefix(before, paths[0]) // WIDTH
    goes_on = -1 if after is None else common_prefix(paths[-1], after) // WIDTH
    tree = RadixNode(b"", [])
    for row, path in enumerate(paths):
        tree.insert(path, row)
    nodes = list(turn_nodes(tree))
    first, last = [min(n[3], default=len(paths)) for n in nodes], [max(n[3], default=-1) for n in nodes]
    least = [min((ids[r] for r in n[3]), default=None) for n in nodes]
    children, leaves, saved = ([0] * len(nodes) for _ in range(3))
    for i in range(len(nodes) - 1, -1, -1):
        _, up, depth, _ = nodes[i]
        new = first[i] > 0 or depth > begun
        if i + 1 == len(nodes) or nodes[i + 1][1] != i:  # nothing below
            leaves[i] = int(last[i] < len(paths) - 1 or depth > goes_on)
        if depth:
            saved[i] += (last[i] - first[i] + 1 - new) * int(words[first[i]][depth - 1])
            first[up], last[up] = min(first[up], first[i]), max(last[up], last[i])
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
            children[up] += new
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    return pd.DataFrame({
        "node": [n[0] for n in nodes], "parent": [nodes[n[1]][0] if n[2] else None for n in nodes], "part": part,
        "depth": [n[2] for n in nodes], "conv_id": least, "n_convs": [b - a + 1 for a, b in zip(first, last)],
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends": [[ids[r] for r in n[3]] for n in nodes]})


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conversations(conv_id, turn, role, text)`` as one row each: ``(conv_id, turns)``.

    ``turns`` lists, in order, a 16-byte id of role and text and the number of
    words.  A null turn comes first; equal turns follow the order of their ids.
    A null role or text is empty.  Repeated rows are separate turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text)))
    turns = F.sort_array(F.collect_list(F.struct("turn", name.alias("id"), word_count(text).cast("int").alias("words"))))
    return conversations.groupBy("conv_id").agg(
        F.transform(turns, lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("turns"))


def prefix_tree(conversations: DataFrame, part_bytes: int = TREE_BYTES) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of ``conversations(conv_id, turns)`` (see ``conversation_paths``): its nodes, and where they end.

    Each distinct sequence of turns with which a conversation begins is a
    node; its members are the conversations that begin so.  The nodes are
    ``(node, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens)``: ``conv_id`` is the smallest member, ``n_leaves`` counts the
    nodes without children in the subtree, itself included, and
    ``saved_tokens`` the words in it that need not be stored or computed again
    when members share a node.  The second table ``(node, part, ends)`` lists
    the conversations with no further turn, in ascending blocks by ``part``.

    Rows without an id take no part; an id that comes twice is two members.
    A conversation without turns ends at the root.  No conversations have no tree.

    Conversations are sorted by the ids of their turns, so that those with a
    common beginning are neighbours, and cut into parts of equal size.  Each
    part becomes an adaptive radix tree; the numbers of its nodes add up.  A
    beginning that very many share is thus spread over many tasks.
    """
    ship_package(conversations.sparkSession)
    hexes = F.transform("turns", lambda t: F.hex(t["id"]))
    paths = write_and_read(
        conversations.where("conv_id IS NOT NULL")
        .select("conv_id", F.unhex(F.array_join(hexes, "")).alias("path"), F.col("turns.words").alias("words")), "paths")
    parts = write_and_read(paths.repartitionByRange(partitions_for(paths, part_bytes), "path", "conv_id")
                           .withColumn("part", F.spark_partition_id()), "sorted-paths")
    in_order = Window.orderBy("part")  # one row for each part
    ends = parts.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "part", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))

    def build(key: tuple, rows: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
        return tree_part(rows, key[0], ends["before"][0], ends["after"][0])

    found = write_and_read(parts.groupBy("part").cogroup(ends.groupBy("part")).applyInPandas(build, PARTS), "tree-parts")
    nodes = write_and_read(found.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "tree")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").select("node", "depth", "conv_id", "parent_conv_id", "n_convs",
                                                         "n_children", "n_leaves", "saved_tokens"),
            found.where(F.size("ends") > 0).select("node", "part", "ends"))


def list_digests(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined numbers of each node of ``blocks(node, part, ends)``, read block by block."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, numbers in zip(batch["node"], batch["ends"]):
                if key == node:
                    state.update(b",")
                else:
                    done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(",".join(map(str, numbers)).encode())
            yield pd.DataFrame([d for d in done if d[0] is not None], columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})

    return (blocks.repartition("node").sortWithinPartitions("node", "part")
            .mapInPandas(digest, "node binary, ends_sha256 string"))


def prefix_report(conversations: DataFrame, part_bytes: int = TREE_BYTES) -> DataFrame:
    """Every node of the prefix tree, with a digest of the conversations that end there."""
    nodes, ends = prefix_tree(conversations, part_bytes)
    return (nodes.join(list_digests(ends), "node", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("node"))
