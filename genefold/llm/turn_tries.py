"""A prefix trie over conversations: which first turns are shared, by how many, and what sharing them saves.

Turns are numbered by a dictionary, so a conversation is a short row of
numbers.  Distinct rows are sorted into ranges.  Each range builds a ternary
search tree, inserting medians first to keep it balanced, and adds up its nodes
from the leaves to the root.  Neighbouring ranges only share the nodes along
their common border; those are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genefold.llm.common import stored

#: Turns that one task holds in its tree (under 200 MB).
TURNS_PER_RANGE = 200_000
#: Conversation ids whose text one task writes before they are hashed in order: 2^12.
BLOCK_BITS = 12
NOBODY = hashlib.sha256(b"").hexdigest()
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, border string, parent_border string")


def conversation_turns(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """``conv_id`` and ``turns``: each conversation's turns in order, as (id, bytes of the text).

    Equal (role, text) get the same id.  Null roles and texts are empty; a null
    ``order`` comes first, and turns with equal ones are ordered by a digest of
    their content.  Rows without a conversation id are left out.  Texts are read
    once and never shuffled.
    """
    said_by, said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    keyed = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv_id"), F.col(order).alias("place"), F.octet_length(said).cast("bigint").alias("bytes"),
        F.unhex(F.sha2(F.concat(F.length(said_by).cast("string"), F.lit(":"), said_by, said), 256)).alias("key"))
    # The dictionary is stored, so that its numbers stay the same when a task is repeated.
    dictionary = stored(keyed.select("key").distinct().withColumn("id", F.monotonically_increasing_id()), "turn-dictionary")
    placed = F.sort_array(F.collect_list(F.struct("place", "key", "id", "bytes")))
    return keyed.join(dictionary, "key").groupBy("conv_id").agg(placed.alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["id"], t["bytes"])).alias("turns"))


def _hashed_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per path from its blocks of ids, which come one after the other: only one block is held at a time."""
    path, digest, first, members = None, None, None, 0
    for batch in batches:
        done = []
        for key, ids, low, n in zip(batch["path"], batch["ids"], batch["low"], batch["n"]):
            if key != path:
                if path is not None:
                    done.append((path, members, first, digest.hexdigest()))
                path, digest, first, members = key, hashlib.sha256(ids.encode()), low, n
            else:
                digest.update(b"," + ids.encode())
                members += n
        yield pd.DataFrame(done, columns=["path", "n", "low", "ends"])
    if path is not None:
        yield pd.DataFrame([(path, members, first, digest.hexdigest())], columns=["path", "n", "low", "ends"])


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """Each distinct row of turns once: ``ids``, ``sizes``, and of its conversations the number, smallest id and digest.

    However many conversations are equal, their ids are written in blocks by
    many tasks, and one task only hashes the finished blocks in order.
    """
    ids = F.transform("turns", lambda t: t["id"])
    keyed = stored(conversations.select(
        "conv_id", ids.alias("ids"), F.transform("turns", lambda t: t["bytes"]).alias("sizes"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("path")), "turn-paths")
    blocks = keyed.groupBy("path", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.min("conv_id").alias("low"), F.count("*").alias("n"))
    members = blocks.repartition("path").sortWithinPartitions("path", "block").mapInPandas(
        _hashed_in_order, "path string, n long, low long, ends string")
    # The conversation with the smallest id stands for all of its path.
    return keyed.join(members, (keyed["path"] == members["path"]) & (keyed["conv_id"] == members["low"])).select(
        "ids", "sizes", "n", "low", "ends")


class TurnTree:
    """A ternary search tree whose nodes stand for the distinct beginnings of rows of turns.

    ``less`` and ``more`` lead to other turns at the same place, ``down`` to the
    next place.  Node 0 is the empty beginning.
    """

    def __init__(self):
        self.turn, self.less, self.more, self.down = [-1], [0], [0], [0]
        self.parent, self.depth, self.bytes = [-1], [0], [0]

    def _new(self, turn: int, parent: int, size: int) -> int:
        for column, value in ((self.turn, turn), (self.less, 0), (self.more, 0), (self.down, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.bytes, size)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, ids: list[int], sizes: list[int]) -> int:
        """The node at which this row of turns ends, made if it is new."""
        at = 0
        for turn, size in zip(ids, sizes):
            links, place = self.down, at
            while (node := links[place]) and self.turn[node] != turn:
                links, place = (self.less if turn < self.turn[node] else self.more), node
            if not node:
                node = links[place] = self._new(turn, at, size)
            at = node
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from the empty beginning to ``node``."""
        found = [node]
        while found[-1]:
            found.append(self.parent[found[-1]])
        return found[::-1]


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every stretch before its halves."""
    stretches = [(0, n)]
    while stretches:
        low, high = stretches.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += [(low, middle), (middle + 1, high)]


def _border_keys(tree: TurnTree, end: int, shared: int) -> dict[int, str]:
    """Keys of the first nodes on the way to ``end``, down to depth ``shared``, which other ranges hold as well."""
    keys, digest = {}, hashlib.sha256()
    for node in tree.path(end)[: shared + 1]:
        digest.update(b"%d," % tree.turn[node])
        keys[node] = digest.hexdigest()
    return keys


def _range_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """All nodes of one range of sorted paths; of border nodes, this range's part."""
    rows = rows.sort_values("place")
    tree, ends = TurnTree(), [0] * len(rows)
    ids, sizes = ([list(map(int, v)) for v in rows[c]] for c in ("ids", "sizes"))
    for i in medians_first(len(rows)):
        ends[i] = tree.insert(ids[i], sizes[i])
    size = len(tree.turn)
    convs, low, leaves, saved, children = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
    digests = [NOBODY] * size
    for node, n, first, digest in zip(ends, rows["n"], rows["low"], rows["ends"]):
        convs[node], low[node], digests[node] = int(n), int(first), digest
    before, after = int(rows["before"].iloc[0]), int(rows["after"].iloc[0])
    earlier = _border_keys(tree, ends[0], before)
    border = earlier | _border_keys(tree, ends[-1], after)
    goes_on = ends[-1] if tree.depth[ends[-1]] == after else None
    # Nodes are numbered from the root on, so backwards every node comes after all that lie below it.
    for node in range(size - 1, -1, -1):
        if not tree.down[node] and node != goes_on:
            leaves[node] = 1
        # A node that the range before holds too is counted there.
        saved[node] += (convs[node] - (node not in earlier)) * tree.bytes[node]
        above = tree.parent[node]
        if above >= 0:
            convs[above] += convs[node]
            low[above] = low[node] if low[above] is None else min(low[above], low[node])
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            children[above] += node not in earlier
    found = [(low[i], tree.depth[i], low[above] if above >= 0 else None, convs[i], children[i], leaves[i], saved[i], digests[i],
              border.get(i), border.get(above)) for i, above in enumerate(tree.parent)]
    return pd.DataFrame(found, columns=[c.split()[0] for c in NODES.split(", ")]).astype({"parent_conv_id": "Int64"})


def _common(a: str, b: str) -> F.Column:
    """How many first elements two different arrays share."""
    return F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)) - 1


def prefix_trie(conversations: DataFrame, turns_per_range: int = TURNS_PER_RANGE) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0) down.

    ``conversations`` has distinct ``conv_id`` and ``turns`` as from
    ``conversation_turns``; null turns are none.  A node's members are the
    conversations that start with it, and its subtree includes itself.
    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's
    conv_id, null at the root), n_convs, n_children, n_leaves (childless nodes of
    the subtree), saved_tokens (over the subtree, the bytes of each node's last text
    for every member but one) and ends_sha256 (of the comma-joined ids of the
    conversations that end here).  No conversations give no nodes.

    A conversation is one row of numbers and is never split, whatever its length.
    """
    none = F.array().cast("array<struct<id: bigint, bytes: bigint>>")
    paths = stored(distinct_paths(conversations.select("conv_id", F.coalesce("turns", none).alias("turns"))), "distinct-paths")
    held = paths.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    ranges = paths.repartitionByRange(held // turns_per_range + 1, "ids").sortWithinPartitions("ids")
    ranged = stored(ranges.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")), "turn-ranges")
    # One row per range, with how much its first and last path share with the ranges beside it.
    in_order = Window.orderBy("range")
    borders = ranged.groupBy("range").agg(F.min("ids").alias("first"), F.max("ids").alias("last")).select(
        "range", "first", "last", F.lag("last").over(in_order).alias("earlier"), F.lead("first").over(in_order).alias("later")).select(
        "range", F.coalesce(_common("earlier", "first"), F.lit(-1)).alias("before"), F.coalesce(_common("last", "later"), F.lit(-1)).alias("after"))
    nodes = stored(ranged.join(borders, "range").groupBy("range").applyInPandas(_range_nodes, NODES), "turn-nodes")
    merged = nodes.where("border IS NOT NULL").groupBy("border").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NOBODY, F.col("ends_sha256"))), F.lit(NOBODY)).alias("ends_sha256"),
        F.min("parent_border").alias("parent_border"))
    parents = merged.select(F.col("border").alias("parent_border"), F.col("conv_id").alias("merged_parent"))
    columns = [c.split()[0] for c in NODES.split(", ")]
    whole = nodes.where("border IS NULL").select(*columns).union(merged.select(*columns)).join(parents, "parent_border", "left")
    return whole.withColumn("parent_conv_id", F.coalesce("merged_parent", "parent_conv_id")).select(*columns[:8])
