"""The trie of conversation prefixes: how much text conversations share from their first turn on."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.shared import stored

_NODE = (
    "depth int, key binary, parent_key binary, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends binary"
)
_PART = f"{_NODE}, chars bigint, open boolean, shard bigint, place bigint"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 300_000) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns are ordered by ``turn``, null first.  Equal
    ``turn`` values come in the same arbitrary order in all conversations.  Two turns are equal if role and text are; null counts as empty.  ``conversations`` may list
    ids (``conv_id``) of conversations without turns, too.  Rows without ``conv_id`` and other columns are ignored.
    Without any conversation there is no row.

    Columns: ``conv_id`` (the smallest of the conversations that start with the sequence), ``depth``,
    ``parent_conv_id`` (null at depth 0), ``n_convs``, ``n_children``, ``n_leaves`` (sequences without a continuation at or
    below it), ``saved_tokens`` (characters that needn't be repeated at or below it) and ``ends_sha256`` (checksum of
    the ids of the conversations that end there, ascending and joined by commas).

    1. Distinct turns get a number; a conversation becomes a list of numbers, and equal lists one row.
    2. The lists are sorted across the cluster and cut into shards of about ``shard_turns`` turns.  Each shard is a ternary search tree,
       built from the middle of the shard outwards so that it is balanced.
    3. A sequence on the path to a shard's first or last list may go on in the next shard.  One task joins
       these few in their order; all others are complete within their shard.
    """
    spark = turns.sparkSession
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("said"),
        F.length(text).cast("long").alias("chars"),
    )
    numbers = said.groupBy("said").agg(F.max("chars").alias("chars")).withColumn("id", F.monotonically_increasing_id())
    numbers = stored(numbers.select("said", F.struct("id", "chars").alias("step")), "turn-numbers")
    paths = said.select("conv_id", "turn", "said").join(numbers, "said").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "step"))).alias("turns")
    ).select("conv_id", F.col("turns.step").alias("path"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = ids.join(paths, "conv_id", "full").withColumn("path", F.coalesce("path", F.array().cast(paths.schema["path"].dataType)))
    listed = F.unhex(F.md5(F.array_join(F.col("path.id").cast("array<string>"), ",")))
    paths = stored(paths.withColumn("ends", listed), "conversation-paths")

    lists = paths.groupBy("ends").agg(F.first("path").alias("path"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = lists.repartitionByRange(shuffled, "path").sortWithinPartitions("path")
    parts = stored(ranges.select("path.id", "path.chars", "n", "conv_id", "ends").mapInArrow(partial(_shards, shard_turns), _PART), "trie-parts")
    open_nodes = parts.where("open").repartition(1).sortWithinPartitions("shard", "place")
    joined = stored(open_nodes.mapInArrow(_joined, _NODE), "trie-joints")

    nodes = parts.where("not open").select(joined.columns).unionByName(joined)
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    nodes = nodes.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(_checksums(paths), "ends", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )


class _Shard:
    """A ternary search tree: each node has a turn's number, smaller and larger siblings, and its first child."""

    def __init__(self):
        self.number, self.chars, self.up, self.depth = [-1], [0], [-1], [0]
        self.smaller, self.larger, self.child = [0], [0], [0]
        self.members, self.least, self.ends = [0], [None], [None]

    def add(self, numbers: list[int], chars: list[int], members: int, conv_id: int, ends: bytes) -> None:
        at = 0
        for number, length in zip(numbers, chars, strict=True):
            links, slot = self.child, at
            while (found := links[slot]) and self.number[found] != number:
                links, slot = (self.smaller if number < self.number[found] else self.larger), found
            if not found:
                found = links[slot] = len(self.number)
                for column, value in (
                    (self.number, number), (self.chars, length), (self.up, at), (self.depth, self.depth[at] + 1),
                    (self.smaller, 0), (self.larger, 0), (self.child, 0), (self.members, 0), (self.least, None), (self.ends, None),
                ):
                    column.append(value)
            at = found
        self.members[at], self.least[at], self.ends[at] = members, conv_id, ends

    def path(self, numbers: list[int]) -> list[int]:
        at, nodes = 0, [0]
        for number in numbers:
            at = self.child[at]
            while self.number[at] != number:
                at = self.smaller[at] if number < self.number[at] else self.larger[at]
            nodes.append(at)
        return nodes


def _from_middle(n: int) -> Iterator[int]:
    """0 to n - 1, each range's middle before its halves."""
    ranges = [(0, n)]
    for start, end in ranges:
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def _rows(columns: list[list], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if columns[0]:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema, strict=True)], schema=schema)


_BINARY, _LONG = pa.binary(), pa.int64()
_NODE_ARROW = pa.schema(
    [("depth", pa.int32()), ("key", _BINARY), ("parent_key", _BINARY)]
    + [(c, _LONG) for c in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", _BINARY)]
)
_PART_ARROW = pa.schema([*_NODE_ARROW, ("chars", _LONG), ("open", pa.bool_()), ("shard", _LONG), ("place", _LONG)])


def _shards(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard of sorted lists; those that may go on in another shard are open."""
    lists, size, shard = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            lists.append(row)
            size += len(row[0]) + 1
            if size >= most:
                yield from _rows(_tree(lists, shard), _PART_ARROW)
                lists, size, shard = [], 0, shard + 1
    if lists:
        yield from _rows(_tree(lists, shard), _PART_ARROW)


def _tree(lists: list[tuple], shard: int) -> list[list]:
    tree = _Shard()
    for i in _from_middle(len(lists)):
        tree.add(*lists[i])
    first, last = tree.path(lists[0][0]), tree.path(lists[-1][0])
    size = len(tree.number)
    # Open nodes are joined in the order first path, last path; a shared one counts in the first.
    place = dict(zip(last, range(len(first), len(first) + len(last)), strict=True)) | {node: i for i, node in enumerate(first)}
    keys = [b""] * size
    for i in range(1, size):  # a parent comes before its children
        keys[i] = xxhash.xxh128_digest(keys[tree.up[i]] + tree.number[i].to_bytes(8, "little"))
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    members, least = tree.members, tree.least
    for i in range(size - 1, -1, -1):
        if i not in place:
            leaves[i] = leaves[i] or 1
            saved[i] += (members[i] - 1) * tree.chars[i]
        up = tree.up[i]
        if up < 0:
            continue
        members[up] += members[i]
        least[up] = least[i] if least[up] is None else min(least[up], least[i])
        if i not in place:  # open children are added when they are joined
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    parents = [None if up < 0 or up in place else least[up] for up in tree.up]
    parent_keys = [None if up < 0 else keys[up] for up in tree.up]
    return [
        tree.depth, keys, parent_keys, least, parents, members, children, leaves, saved, tree.ends,
        tree.chars, [i in place for i in range(size)], [shard] * size, [place.get(i, 0) for i in range(size)],
    ]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join open nodes that are the same sequence in several shards.

    They come in the order of their lists, so a sequence is complete as soon as another follows at its depth: only
    the current path is kept.
    """
    path, done = [], []

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
            if path:
                path[-1]["n_children"] += 1
                path[-1]["n_leaves"] += node["n_leaves"]
                path[-1]["saved_tokens"] += node["saved_tokens"]
            done.append(node)

    def rows() -> Iterator[pa.RecordBatch]:
        yield from _rows([[node[c] for node in done] for c in _NODE_ARROW.names], _NODE_ARROW)
        done.clear()

    for batch in batches:
        for node in batch.to_pylist():
            depth = node["depth"]
            if len(path) > depth and path[depth]["key"] == node["key"]:
                same = path[depth]
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    same[c] += node[c]
                same["conv_id"] = min(same["conv_id"], node["conv_id"])
                same["ends"] = same["ends"] or node["ends"]
            else:
                close(depth)
                path.append(node)
        yield from rows()
    close(0)
    yield from rows()


def _checksums(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each list's conversations: columns ends, ends_sha256.

    Ids are sorted and written out on all machines.  A checksum needs them in one place, but only one piece at a time.
    """

    piece = pa.schema([("ends", _BINARY), ("first", _LONG), ("ids", pa.string())])
    checksum = pa.schema([("ends", _BINARY), ("ends_sha256", pa.string())])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, ids = batch.column("ends").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [i for i in range(len(ends)) if not i or ends[i] != ends[i - 1]]
            pieces = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ends)], strict=True)]
            yield from _rows([[ends[i] for i in starts], [ids[i] for i in starts], pieces], piece)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            found = {"ends": [], "ends_sha256": []}
            for ends, ids in zip(batch.column("ends").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if ends == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current is not None:
                    found["ends"].append(current)
                    found["ends_sha256"].append(digest.hexdigest())
                current, digest = ends, hashlib.sha256(ids.encode())
            yield from _rows(list(found.values()), checksum)
        if current is not None:
            yield from _rows([[current], [digest.hexdigest()]], checksum)

    shuffled = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ids = paths.select("ends", "conv_id").repartitionByRange(shuffled, "ends", "conv_id").sortWithinPartitions("ends", "conv_id")
    pieces = sorted_ids.mapInArrow(written, "ends binary, first bigint, ids string")
    return pieces.repartition("ends").sortWithinPartitions("ends", "first").mapInArrow(hashed, "ends binary, ends_sha256 string")
