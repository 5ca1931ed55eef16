"""Prefix trie of conversations: which openings they share, and what a cache of them would save.

Conversations are dealt into shards by ranges of their ids. A shard holds
vertical bitmaps: for each turn at each position, the set of its conversations
that have it there. Going depth first from the root, the bitmap of a node is
intersected with those of its members' next turns, which gives the children;
counting bits gives the members. Nodes of different shards are the same where
the digests of their paths are, so a shared opening leaves a shard as one row,
however many conversations begin with it.

What a node's whole subtree adds up to is summed within each shard as well:
each node counts where its smallest conversation lies and nowhere else.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.session import Staging

#: Ids of a shard: its bitmaps have as many bits at most.
SHARD_IDS = 4096

_LOCAL = pa.schema([
    ("shard", pa.int64()), ("node", pa.int64()), ("parent", pa.int64()), ("path", pa.binary()), ("depth", pa.int64()),
    ("first", pa.int64()), ("members", pa.int64()), ("text_bytes", pa.int64()), ("ended", pa.list_(pa.int64())),
])
_SUMMED = pa.schema([
    ("path", pa.binary()), ("depth", pa.int64()), ("first", pa.int64()), ("parent_first", pa.int64()), ("members", pa.int64()),
    ("children", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64()),
])


class Trie(NamedTuple):
    """A node is known by the smallest conversation that passes it and its depth.

    `nodes` has conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves
    and saved_bytes: the text bytes in and below the node that a cache of
    shared openings would not have to read again. `ends` lists the
    conversations that end at a node: conv_id, depth, shard and `ids`, which
    ascend over the shards of a node. Nodes where none ends are not in it.
    """

    nodes: DataFrame
    ends: DataFrame


def _ids(bits: int, convs: np.ndarray) -> np.ndarray:
    held = np.frombuffer(bits.to_bytes(len(convs) // 8 + 1, "little"), np.uint8)
    return convs[np.flatnonzero(np.unpackbits(held, bitorder="little", count=len(convs)))]


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _shard_trie(turns: pa.Table) -> pa.Table:
    """The nodes of one shard, each before the nodes below it."""
    shard = turns["shard"][0].as_py()
    convs = np.unique(turns["conv"].to_numpy())
    turns = turns.filter(pc.is_valid(turns["digest"]))
    order = pc.sort_indices(turns, [(c, "ascending") for c in ("conv", "turn", "digest")], null_placement="at_start")
    turns = turns.take(order)
    digests, sizes = turns["digest"].to_pylist(), turns["text_bytes"].to_pylist()
    starts = np.searchsorted(turns["conv"].to_numpy(), np.append(convs, convs[-1] + 1)).tolist()

    having, ending = defaultdict(int), defaultdict(int)
    for i, (start, stop) in enumerate(zip(starts, starts[1:])):
        for position, digest in enumerate(digests[start:stop]):
            having[position, digest] |= 1 << i
        ending[stop - start] |= 1 << i

    nodes, waiting = [], [((1 << len(convs)) - 1, 0, b"", None)]
    while waiting:
        members, depth, path, parent = waiting.pop()
        first, ended = _lowest(members), members & ending.get(depth, 0)
        node = len(nodes)
        nodes.append((
            shard, node, parent, path, depth, int(convs[first]), members.bit_count(), sizes[starts[first] + depth - 1] if depth else 0,
            _ids(ended, convs) if ended else [],
        ))
        going_on = members ^ ended
        while going_on:
            turn = digests[starts[_lowest(going_on)] + depth]
            child = going_on & having[depth, turn]
            waiting.append((child, depth + 1, hashlib.blake2b(path + turn, digest_size=16).digest(), node))
            going_on ^= child
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*nodes), _LOCAL)], schema=_LOCAL)


def _subtree_sums(nodes: pa.Table) -> pa.Table:
    """What the nodes of one shard add to their own rows, to their parents' and to those of all nodes above."""
    nodes = nodes.sort_by("node")
    parents, firsts = nodes["parent"].to_pylist(), nodes["first"].to_pylist()
    own = nodes["own"].to_numpy().astype(np.int64)
    saved = ((nodes["members"].to_numpy() - own) * nodes["text_bytes"].to_numpy()).tolist()
    leaves = (own * nodes["leaf"].to_numpy()).tolist()
    children = [0] * len(parents)
    for node in range(len(parents) - 1, 0, -1):
        parent = parents[node]
        saved[parent] += saved[node]
        leaves[parent] += leaves[node]
        children[parent] += int(own[node])
    above = [None if p is None else firsts[p] for p in parents]
    columns = [nodes["path"], nodes["depth"], nodes["first"], above, nodes["members"], children, leaves, saved]
    return pa.Table.from_arrays(
        [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else pa.array(c, f.type) for c, f in zip(columns, _SUMMED)], schema=_SUMMED
    )


def _turn_digest(role: Column, text: Column) -> Column:
    """16 bytes that tell (role, text) pairs apart."""
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.substring(F.sha2(said.cast("binary"), 256), 1, 32))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> Trie:
    """The trie of all conversations, whose ids are whole numbers.

    Turns follow their number, nulls first; turns with the same number follow
    an order that depends on their role and text only. A null role or text is
    empty. Repeated rows are turns of their own. Rows without a conversation id
    are left out. `conversations` may name ids in a column called as in
    `turns`: those without turns end at the root. Without any conversation
    there are no nodes, not even a root.
    """
    staging = Staging(turns.sparkSession)
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        _turn_digest(role, text).alias("digest"), F.octet_length(text).cast("long").alias("text_bytes"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")), allowMissingColumns=True)
    rows = rows.where(F.col("conv").isNotNull()).withColumn("shard", F.floor(F.col("conv") / SHARD_IDS))
    local = staging.write(rows.groupBy("shard").applyInArrow(
        _shard_trie, "shard long, node long, parent long, path binary, depth long, first long, members long, text_bytes long, ended array<long>"
    ))
    whole = local.groupBy("path").agg(F.min("first").alias("conv_id"), (F.sum("members") == F.sum(F.size("ended"))).alias("leaf"))
    known = staging.write(local.join(whole, "path"))
    summed = known.select(
        "shard", "node", "parent", "path", "depth", F.col("conv_id").alias("first"), "members", "text_bytes", "leaf",
        (F.col("first") == F.col("conv_id")).alias("own"),
    ).groupBy("shard").applyInArrow(
        _subtree_sums, "path binary, depth long, first long, parent_first long, members long, children long, leaves long, saved long"
    )
    nodes = summed.groupBy("path").agg(
        F.min("first").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_first").alias("parent_conv_id"),
        F.sum("members").alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_bytes"),
    ).drop("path")
    ends = known.where(F.size("ended") > 0).select("conv_id", "depth", "shard", F.col("ended").alias("ids"))
    return Trie(nodes, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): the SHA-256 of all ids that end at a node, ascending and joined by commas.

    The lists of a node pass one after the other, so none is ever held whole.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                listed = ",".join(map(str, ids)).encode()
                if node == (conv, depth):
                    digest.update(b"," + listed)
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv, depth), hashlib.sha256(listed)
            yield _rows(done)
        if node:
            yield _rows([(*node, digest.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "depth", "ends_sha256"])

    by_node = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard")
    return by_node.mapInArrow(digests, "conv_id long, depth long, ends_sha256 string")
