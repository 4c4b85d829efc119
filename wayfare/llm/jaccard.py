"""Near-duplicate groups by Jaccard similarity of word shingles, found with parity sketches.

A sketch has B blocks.  Every shingle of a document flips one bit of one block,
so two documents' sketches differ in at most as many bits, and hence blocks, as
their shingle sets differ in elements.  Similarity bounds that difference by
some D for documents of about one size; with B > D blocks some block must be
equal, and documents that share no block need no comparison.  A block's bits
are held as their Zobrist hash: the XOR of one random word per odd bit.

The steps:

1. Documents with equal shingle sets become one node.
2. Nodes are dealt out by (size band, block, block hash); blocks found in one
   node only are dropped, which leaves a small part of them.  So are nodes left
   with fewer blocks than a linked pair has in common.
3. Nodes that share blocks, directly or through others, form clusters.
4. Exact set intersections within each cluster give the links.

Tables of nodes and of documents are merge-joined, as in
:mod:`wayfare.llm.components`: none of them is ever built in the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.components import components
from wayfare.llm.shingles import mixed, shingle_set
from wayfare.llm.storage import likely_in, stored

#: Shingles that one comparison task holds; larger clusters are compared part by part.
TASK_SHINGLES = 2_000_000


def size_bands(percent: int) -> np.ndarray:
    """Lower bounds of the size bands: a linked pair lies in one band or in two neighbours.

    Sets below the first bound are linked only if they are equal.
    """
    bounds = [-(-percent // (100 - percent))]
    while bounds[-1] < 2**40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def sketch_keys(shingles: np.ndarray, percent: int, bounds: np.ndarray) -> tuple[np.ndarray, int]:
    """Keys of the sketch blocks of a sorted shingle set, and how many of them linked sets share at least.

    With B = D + r blocks, a linked pair has r equal blocks or more.  Empty
    blocks, which unrelated sets share, are left out.  Of e empty blocks at most
    e are equal, so r - e others are.  Only where e is r or more, and all equal
    blocks might be empty, those are among the keys too.
    """
    band = int(np.searchsorted(bounds, len(shingles), "right")) - 1
    keys, least = [], len(shingles)
    for low in {max(band - 1, 0), band} if band >= 0 else ():
        differing = int((100 - percent) * (bounds[low + 1] - 1) // percent)
        spare = 4 + differing // 5
        blocks = np.uint64(differing + spare)
        block = ((shingles >> np.uint64(32)) * blocks) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        hashes = np.bitwise_xor.reduceat(mixed(shingles), starts)
        numbers = block[starts]
        empty = int(blocks) - len(numbers)
        least = min(least, max(spare - empty, 1))
        if empty >= spare:
            numbers = np.concatenate((numbers, np.setdiff1d(np.arange(blocks, dtype=np.uint64), numbers)))
            hashes = np.concatenate((hashes, np.zeros(empty, np.uint64)))
        keys.append(mixed(hashes ^ mixed(numbers + np.uint64(low << 40))))
    return (np.concatenate(keys), least) if keys else (np.empty(0, np.uint64), 0)


def _texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes | None]:
    return batch.column(name).cast(pa.binary()).to_pylist()


def _node(shingles: np.ndarray) -> int:
    return int(np.array(xxhash.xxh3_64_intdigest(shingles.tobytes()), np.uint64).view(np.int64))


def shingle_counts(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, node)``; ``node`` names the shingle set and is null for an empty one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in _texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(found) for found in sets], pa.int64()),
                    pa.array([_node(found) if len(found) else None for found in sets], pa.int64()),
                ],
                ["doc_id", "n_shingles", "node"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_shingles long, node long")


def shared_blocks(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(key, node, least)`` for the sketch blocks that two or more nodes have in common.

    ``least`` is the number of blocks that the node shares with any node it is linked to.
    """
    bounds, names = size_bands(percent), ["key", "node", "least"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are sent once
        for batch in batches:
            keys, nodes, leasts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
            for text in _texts(batch):
                found = shingle_set(text, width)
                node = _node(found)
                if node in seen:
                    continue
                if len(seen) >= 1_000_000:
                    seen.clear()
                seen.add(node)
                found, least = sketch_keys(found, percent, bounds)
                keys.append(found)
                nodes.append(np.full(len(found), node))
                leasts.append(np.full(len(found), least, np.int32))
            columns = np.concatenate(keys).view(np.int64), np.concatenate(nodes), np.concatenate(leasts)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted; the last one of a batch waits for the next batch."""
        before, held = None, None
        for batch in batches:
            columns = [batch.column(name).to_numpy() for name in names]
            if held is not None:
                columns = [np.append(last, column) for last, column in zip(held, columns)]
            if not len(columns[0]):
                continue
            keys, nodes, _ = columns
            new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])))
            columns = [column[new] for column in columns]
            keys = columns[0]
            same = keys[1:] == keys[:-1]
            common = np.concatenate(([keys[0] == before], same)) | np.append(same, False)
            yield pa.RecordBatch.from_arrays([pa.array(column[:-1][common[:-1]]) for column in columns], names)
            before = keys[-2] if len(keys) > 1 else before
            held = [column[-1:] for column in columns]
        if held is not None and held[0][0] == before:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in held], names)

    kind = "key long, node long, least int"
    return (
        docs.select("text")
        .mapInArrow(sketch, kind)
        .repartition("key")
        .sortWithinPartitions("key", "node")
        .mapInArrow(shared, kind)
    )


def linkable(shared: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose nodes have enough blocks in common with others to be linked.

    A phrase that many documents use makes a few of their blocks equal, which
    does not join them any more.
    """
    enough = shared.groupBy("node").agg(F.count("*").alias("blocks"), F.min("least").alias("least"))
    return shared.join(enough.filter("blocks >= least").select("node").hint("merge"), "node", "left_semi").select("key", "node")


def linked_within(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest node that it reaches by links within this group."""
    order = np.argsort(nodes)
    sizes = np.array([len(sets[i]) for i in order])
    flat = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    _, code = np.unique(flat, return_inverse=True)
    by_code = np.argsort(code, kind="stable")
    holders = owner[by_code]
    counts = np.bincount(code)
    first = np.cumsum(counts) - counts
    ends = np.cumsum(sizes)
    root = np.arange(len(order))
    for i in range(len(order)):
        own = code[ends[i] - sizes[i] : ends[i]]
        own = own[counts[own] > 1]
        if not len(own):
            continue
        runs = counts[own]
        shift = np.repeat(first[own] - (np.cumsum(runs) - runs), runs)
        both = np.bincount(holders[shift + np.arange(len(shift))], minlength=len(order))[: i + 1]
        both[i] = sizes[i]  # shingles of this set alone were left out
        linked = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[: i + 1] - both))
        roots = np.unique(root[linked])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    found = np.empty(len(nodes), np.int64)
    found[order] = nodes[order][root]
    return found


def node_links(docs: DataFrame, counts: DataFrame, shared: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join every group of similar nodes; ``shared`` holds their common blocks."""
    lowest = shared.groupBy("key").agg(F.min("node").alias("a"))
    touching = shared.join(lowest.hint("merge"), "key").filter("a <> node").select("a", F.col("node").alias("b")).distinct()
    clusters = components(touching)
    heads = counts.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = stored(clusters.hint("merge").join(heads, "node"), "members")
    sizes = members.groupBy("label").agg(F.ceil(F.sum("n") / TASK_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("node"), "parts")
    # A cluster of several parts is compared as pairs of parts, each pair in its own task.
    placed = members.hint("merge").join(sizes, "label").select(
        "doc_id",
        "node",
        "label",
        part.alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"),
    )
    texts = likely_in(docs.select("doc_id", "text"), members, "doc_id").join(
        placed.select(
            "doc_id", "node", "label", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
        ).hint("merge"),
        "doc_id",
    )

    def compare(table: pa.Table) -> pa.Table:
        found = {}
        for node, text in zip(table.column("node").to_pylist(), table.column("text").cast(pa.binary()).to_pylist()):
            shingles = shingle_set(text, width)
            if _node(shingles) == node:  # else another row with this doc_id
                found[node] = shingles
        if not found:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        nodes = np.array(list(found), np.int64)
        roots = linked_within(nodes, list(found.values()), percent)
        return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})

    return texts.groupBy("label", "low", "high").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar word shingles.

    Two documents are linked when their sets of distinct ``width``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to.  Documents
    whose text is null, empty or blank have no shingles and stay alone; equal
    texts are one group; other columns of ``docs`` are not used.  ``doc_id``
    must not be null and should be unique.
    """
    docs = docs.select("doc_id", "text")
    counts = stored(shingle_counts(docs, width), "shingle-counts")
    shared = stored(linkable(stored(shared_blocks(docs, width, percent), "shared-blocks")), "linkable-blocks")
    links = components(node_links(docs, counts, shared, width, percent))
    grouped = counts.join(links.hint("merge"), "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).alias("alone"),
        F.coalesce("label", "node").alias("group"),
    )
    first = grouped.groupBy("alone", "group").agg(F.min("doc_id").alias("component_id"))
    same = F.col("all.alone").eqNullSafe(F.col("first.alone")) & F.col("all.group").eqNullSafe(F.col("first.group"))
    return grouped.alias("all").join(first.alias("first"), same).select("doc_id", "n_shingles", "component_id")
