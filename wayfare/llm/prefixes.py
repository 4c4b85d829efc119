"""The prefix tree of conversations, built with z-fast tries.

A node of the tree is a distinct sequence of first turns.  Every task builds a
trie of its conversations.  The trie is compacted: a chain of nodes without
branches is one edge.  Its nodes lie in a hash table under one prefix each, the
one whose length is the two-fattest number (divisible by the greatest power of
two) on the edge.  A binary search over such lengths finds the edge where a
conversation leaves the trie in as many lookups as its number of turns has
bits.  Edges are then expanded to one row per node, and the tasks' rows are
added up.  So a first turn that very many conversations share is one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.storage import stored

#: Bytes of a prefix's hash.
WIDTH = 16
#: The hash of the empty prefix.
ROOT = bytes(WIDTH)
#: Turns that a task's trie holds before it is emptied into rows.
HELD_TURNS = 2_000_000


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the greatest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """The end of an edge; ``path`` holds the hashes of all prefixes up to there, or more."""

    __slots__ = ("parent", "path", "points", "depth", "sums", "least", "children")

    def __init__(self, parent: Node | None, path: bytes, points: bytes, depth: int, width: int):
        self.parent, self.path, self.points, self.depth = parent, path, points, depth
        self.sums = [0] * width
        self.least: int | None = None
        self.children: dict[bytes, Node] = {}

    def prefix(self, depth: int) -> bytes:
        return self.path[WIDTH * depth : WIDTH * (depth + 1)]

    @property
    def handle(self) -> bytes:
        return self.prefix(two_fattest(self.parent.depth, self.depth))


class ZFastTrie:
    """Sequences of turns with ``width`` numbers each, which are added up over every subtree."""

    def __init__(self, width: int):
        self.width = width
        self.root = Node(None, ROOT, bytes(8), 0, width)
        self.handles: dict[bytes, Node] = {}
        self.turns = 0

    def _search(self, path: bytes, length: int) -> Node:
        """The node at which the sequence leaves the trie, or that node's parent."""
        found, low, high = self.root, 0, length
        while low < high:
            middle = two_fattest(low, high)
            node = self.handles.get(path[WIDTH * middle : WIDTH * (middle + 1)])
            if node is None:
                high = middle - 1
            else:
                found, low = node, node.depth
        return found

    def _leaf(self, parent: Node, path: bytes, points: bytes, length: int) -> Node:
        leaf = Node(parent, path, points, length, self.width)
        parent.children[leaf.prefix(parent.depth + 1)] = leaf
        self.handles[leaf.handle] = leaf
        self.turns += length - parent.depth
        return leaf

    def _split(self, node: Node, depth: int) -> Node:
        """A new node on the edge that leads to ``node``."""
        del self.handles[node.handle]
        upper = Node(node.parent, node.path, node.points, depth, self.width)
        upper.parent.children[upper.prefix(upper.parent.depth + 1)] = upper
        upper.children[node.prefix(depth + 1)] = node
        node.parent = upper
        self.handles[upper.handle], self.handles[node.handle] = upper, node
        return upper

    def _place(self, path: bytes, points: bytes, length: int) -> Node:
        node = self._search(path, length)
        if node.depth <= length and node.prefix(node.depth) == path[WIDTH * node.depth : WIDTH * (node.depth + 1)]:
            if node.depth == length:
                return node
            child = node.children.get(path[WIDTH * (node.depth + 1) : WIDTH * (node.depth + 2)])
            if child is None:
                return self._leaf(node, path, points, length)
            node = child
        low, high = node.parent.depth, min(node.depth, length)
        while low < high:  # the longest common prefix lies on this edge
            middle = (low + high + 1) // 2
            if node.prefix(middle) == path[WIDTH * middle : WIDTH * (middle + 1)]:
                low = middle
            else:
                high = middle - 1
        upper = self._split(node, low)
        return upper if low == length else self._leaf(upper, path, points, length)

    def insert(self, path: bytes, points: bytes, length: int, sums: tuple[int, ...], least: int | None = None) -> None:
        """Add the first ``length`` turns of a sequence; ``least`` is the number whose minimum nodes keep."""
        node = self._place(path, points, length)
        for i, value in enumerate(sums):
            node.sums[i] += value
        if least is not None and (node.least is None or least < node.least):
            node.least = least

    def expanded(self) -> Iterator[pa.RecordBatch]:
        """One row per node of the tree, edges expanded; ``before`` are the code points of the turns above."""
        nodes, waiting = [], [self.root]
        while waiting:
            nodes.append(node := waiting.pop())
            waiting.extend(node.children.values())
        for node in reversed(nodes):  # children come before their parents
            if node.parent is not None:
                node.parent.sums = [a + b for a, b in zip(node.parent.sums, node.sums)]
                if node.least is not None and (node.parent.least is None or node.least < node.parent.least):
                    node.parent.least = node.least
        start = 0
        while start < len(nodes):
            end, rows = start, 0
            while end < len(nodes) and rows < 100_000:
                rows += nodes[end].depth - nodes[end].parent.depth if end else 1
                end += 1
            yield self._rows(nodes[start:end])
            start = end

    def _rows(self, nodes: list[Node]) -> pa.RecordBatch:
        tops = [node.parent.depth if node.parent else -1 for node in nodes]
        sizes = np.array([node.depth - top for node, top in zip(nodes, tops)])
        ids = b"".join(node.path[WIDTH * (top + 1) : WIDTH * (node.depth + 1)] for node, top in zip(nodes, tops))
        above = b"".join(
            node.path[WIDTH * top : WIDTH * node.depth] if node.parent else ROOT for node, top in zip(nodes, tops)
        )
        before = b"".join(
            node.points[8 * top : 8 * node.depth] if node.parent else bytes(8) for node, top in zip(nodes, tops)
        )
        depths = np.concatenate([np.arange(top + 1, node.depth + 1) for node, top in zip(nodes, tops)])
        edges = np.repeat(np.arange(len(nodes)), sizes)
        kind = pa.binary(WIDTH)
        count = int(sizes.sum())
        columns = {
            "node": pa.Array.from_buffers(kind, count, [None, pa.py_buffer(ids)]).cast(pa.binary()),
            "parent": pa.Array.from_buffers(kind, count, [None, pa.py_buffer(above)]).cast(pa.binary()),
            "depth": pa.array(depths.astype(np.int64)),
            "before": pa.array(np.frombuffer(before, "<i8")),
            "least": pa.array([node.least for node in nodes], pa.int64()).take(pa.array(edges)),
        }
        for i in range(self.width):
            columns[f"sum{i}"] = pa.array(np.array([node.sums[i] for node in nodes], np.int64)[edges])
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def gathered_turns(rows: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the turns of each conversation of a table ``conv_id, turn, role, text``.

    ``turns`` are ordered by ``turn``, null first, then by role and text.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped = rows.filter("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))
    return grouped.select("conv_id", F.expr("transform(turns, t -> struct(t.role, t.text))").alias("turns"))


def hashed_paths(conversations: DataFrame) -> DataFrame:
    """``(conv_id, length, path, points)``: hashes of all prefixes and their sizes in code points, both packed."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, paths, points = [], [], []
            for turns in batch.column("turns").to_pylist():
                state, hashes, sizes = xxhash.xxh3_128(), [ROOT], [0]
                for turn in turns or []:
                    role, text = (turn["role"] or "").encode(), turn["text"] or ""
                    data = text.encode()
                    # The lengths keep apart what belongs to the role, the text and the next turn.
                    state.update(len(role).to_bytes(8, "little") + role + len(data).to_bytes(8, "little"))
                    state.update(data)
                    hashes.append(state.digest())
                    sizes.append(sizes[-1] + len(text))
                lengths.append(len(hashes) - 1)
                paths.append(b"".join(hashes))
                points.append(np.array(sizes, "<i8").tobytes())
            found = [pa.array(lengths, pa.int64()), pa.array(paths, pa.binary()), pa.array(points, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *found], ["conv_id", "length", "path", "points"])

    return conversations.select(F.col("conv_id").cast("long"), "turns").mapInArrow(
        hashed, "conv_id long, length long, path binary, points binary"
    )


def tree_sums(
    paths: DataFrame, insertions: Callable[[dict], list[tuple]], width: int, held_turns: int
) -> DataFrame:
    """Rows of all tasks' tries, not yet added up: ``node, parent, depth, before, least, sum0, ...``.

    ``insertions(row)`` gives the sequences that a row of ``paths`` adds, each
    as its number of turns, its ``width`` numbers and its least number.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie(width)
        for batch in batches:
            for row in batch.to_pylist():
                for length, sums, least in insertions(row):
                    trie.insert(row["path"], row["points"], length, sums, least)
            if trie.turns > held_turns:
                yield from trie.expanded()
                trie = ZFastTrie(width)
        yield from trie.expanded()

    sums = "".join(f", sum{i} long" for i in range(width))
    return paths.mapInArrow(build, f"node binary, parent binary, depth long, before long, least long{sums}")


def ending_ids(paths: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` for nodes at which conversations end.

    Hashes their ``conv_id`` in ascending order, joined by commas.  The ids are
    sorted by Spark and read one by one, so any number of copies fits a task.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            nodes, found = [], []
            for node, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if node == current:
                    state.update(b",%d" % conv_id)
                    continue
                if current is not None:
                    nodes.append(current)
                    found.append(state.hexdigest())
                current, state = node, hashlib.sha256(b"%d" % conv_id)
            yield rows(nodes, found)
        if current is not None:
            yield rows([current], [state.hexdigest()])

    def rows(nodes: list[bytes], found: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.binary()), pa.array(found, pa.string())], ["node", "ends_sha256"]
        )

    ends = paths.select(F.expr(f"substring(path, -{WIDTH})").alias("node"), "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        digests, "node binary, ends_sha256 string"
    )


def _long(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0)).cast("long")


def prefix_tree(conversations: DataFrame, held_turns: int = HELD_TURNS) -> DataFrame:
    """The tree of all first turns that ``conversations(conv_id, turns)`` have in common.

    ``turns`` is an array of ``(role, text)``, as :func:`gathered_turns` makes
    it; null roles and texts count as empty, a null array has no turns.  Each
    distinct sequence of first turns is a node, from the empty one; the
    conversations that start with it are its members.  Returns per node:

    * ``conv_id``: its least member, ``depth``: its number of turns, and
      ``parent_conv_id``: the least member of its parent (null for the root),
    * ``n_convs``: its members, ``n_children``, and ``n_leaves``: the nodes
      without children in its subtree, which includes itself,
    * ``saved_tokens``: the code points of the turns in its subtree that need
      no second pass, as other members share them,
    * ``ends_sha256``: the digest of the ids of members without further turns.

    ``conv_id`` must be an integer, not null and unique; a conversation must fit
    into one row.  An empty table has no nodes.  Other columns are not used.
    A task's trie holds about ``held_turns`` turns, which does not change the result.
    """
    paths = stored(hashed_paths(conversations), "conversation-paths")
    members = tree_sums(paths.select("conv_id", "length", "path", "points"), _membership, 1, held_turns)
    nodes = (
        members.filter("least is not null")
        .groupBy("node", "parent", "depth")
        .agg(F.min("least").alias("conv_id"), F.sum("sum0").alias("n_convs"))
    )
    nodes = stored(nodes, "prefix-nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", _long("n_children")), "prefix-nodes")
    # A conversation is the least member of a node and of all nodes below on its
    # path.  The turns above are another one's, and saved.
    own = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first_own"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf")
    )
    owned = paths.join(own, "conv_id", "left").select("length", "path", "points", "first_own", "leaf")
    below = (
        tree_sums(owned, _shared_turns, 3, held_turns)
        .groupBy("node")
        .agg(F.sum(F.col("sum1") - F.col("sum0") * F.col("before")).alias("saved_tokens"), F.sum("sum2").alias("n_leaves"))
    )
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = F.col("depth") == 0
    return (
        nodes.withColumn("parent", F.when(~top, F.col("parent")))
        .join(below, "node", "left")
        .join(ending_ids(paths), "node", "left")
        .join(above, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            _long("n_leaves").alias("n_leaves"),
            _long("saved_tokens").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def _membership(row: dict) -> list[tuple]:
    return [(row["length"], (1,), row["conv_id"])]


def _shared_turns(row: dict) -> list[tuple]:
    """The part of a conversation that another one owns, with its size, and the leaf that it owns itself."""
    shared = row["length"] if row["first_own"] is None else row["first_own"] - 1
    found = []
    if shared > 0:
        size = int.from_bytes(row["points"][8 * shared : 8 * shared + 8], "little")
        found.append((shared, (1, size, 0), None))
    if row["leaf"]:
        found.append((row["length"], (0, 0, 1), None))
    return found
