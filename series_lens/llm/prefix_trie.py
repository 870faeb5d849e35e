"""The trie of conversation prefixes: which opening turns conversations share, and what sharing them saves.

A conversation becomes a path of 16-byte turn digests. Paths in sorted order visit the trie in
preorder, so ranges of that order are shards whose tries are built apart, each as balanced parentheses.
Blocks of the parentheses' nesting depth with their minima find where a subtree closes; ranks of leaf
pairs and cumulative sums then give its leaves and savings. Only nodes on the paths at a shard's two
ends can go on in other shards. Every shard knows its neighbours' nearest paths, so it counts what is new or
ends there, and the parts of shared nodes simply add up.

Null roles and texts count as empty, null turns come first, and turns of equal number are put in the
order of their digests. Repeated rows are turns of their own. Rows without a conversation id are left out.
Other columns are ignored. An empty table gives no nodes. Memory is bounded by the turns of a shard or of the
longest conversation, at 16 bytes a turn before the search; texts are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lens.llm.storage import stored

TURNS_PER_SHARD = 400_000
BLOCK = 64
TOKEN = 16
_IDS_PER_CHUNK = 500
_NO_MEMBERS = hashlib.sha256(b"").hexdigest()
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_NODES = ("shard int, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
          "node binary, parent_node binary, parent_conv_id long, ends_sha256 string, ends array<string>")


def _turn_digest() -> Column:
    """A turn as 32 hexadecimal digits: 96 bits of hash and the bytes of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))

    def digits(value: Column, n: int) -> Column:
        return F.right(F.concat(F.lit("0" * n), F.hex(value)), F.lit(n))

    return F.concat(digits(F.xxhash64(role, text), 16), digits(F.xxhash64(F.lit(1), text, role), 8),
                    digits(F.octet_length(text).cast("long"), 8))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path`` from rows of ``conv_id, turn, role, text``; ``conversations`` adds ids without turns."""
    token = F.struct("turn", _turn_digest().alias("token"))
    listed = (turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), token.alias("token"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list("token")).alias("tokens")))
    paths = listed.select("conv_id", F.unhex(F.array_join(F.col("tokens.token"), "")).alias("path"))
    if conversations is None:
        return paths
    ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
    return ids.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each opened parenthesis closes. ``excess`` is the nesting depth after each parenthesis."""
    level = excess[opens]
    blocks = np.full(-(-len(excess) // BLOCK) * BLOCK, -1, excess.dtype)
    blocks[:len(excess)] = excess
    blocks = blocks.reshape(-1, BLOCK)
    least = [blocks.min(1)]
    while len(least[-1]) > 1:
        row = np.append(least[-1], [-1] * (len(least[-1]) % 2)).astype(excess.dtype)
        least[-1] = row
        least.append(row.reshape(-1, 2).min(1))
    closes = np.full(len(opens), -1, np.int64)
    waiting, at = np.arange(len(opens)), opens.copy()
    for _ in range(BLOCK):
        at = at + 1
        inside = at % BLOCK > 0
        hit = inside & (blocks.ravel()[np.minimum(at, blocks.size - 1)] < level[waiting])
        closes[waiting[hit]] = at[hit]
        going = inside & ~hit
        waiting, at = waiting[going], at[going]
        if not len(waiting):
            break
    waiting = np.flatnonzero(closes < 0)
    place, entered = opens[waiting] // BLOCK, []
    for row in least[:-1]:
        right = np.minimum(place + 1, len(row) - 1)
        hit = (place % 2 == 0) & (row[right] < level[waiting])
        entered.append((waiting[hit], right[hit]))
        waiting, place = waiting[~hit], place[~hit] // 2
    found, place = np.empty(0, np.int64), np.empty(0, np.int64)
    for k in range(len(entered) - 1, -1, -1):
        found, place = np.concatenate([found, entered[k][0]]), np.concatenate([place, entered[k][1]])
        if k:
            place = 2 * place
            place += least[k - 1][place] >= level[found]
    closes[found] = place * BLOCK + (blocks[place] < level[found, None]).argmax(1)
    return closes


def _shared_turns(body: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each path has in common with the one before it."""
    row = np.repeat(np.arange(1, len(lengths)), lengths[1:])
    depth = np.arange(len(row)) - np.repeat(np.cumsum(lengths[1:]) - lengths[1:], lengths[1:])
    other = starts[row - 1] + depth
    inside = depth < lengths[row - 1]
    same = inside & (body[np.where(inside, other, 0)] == body[starts[row] + depth]).all(1)
    shared = lengths.copy()
    shared[0] = 0
    differ = np.flatnonzero(~same)
    rows, first = np.unique(row[differ], return_index=True)
    shared[rows] = depth[differ[first]]
    return shared


def _prefix_keys(path: bytes, upto: int) -> list[bytes]:
    """A key for each prefix of 0 to ``upto`` turns."""
    digest = xxhash.xxh3_128()
    keys = [digest.digest()]
    for k in range(upto):
        digest.update(path[k * TOKEN:(k + 1) * TOKEN])
        keys.append(digest.digest())
    return keys


def _joined_ids(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def shard_nodes(ids: np.ndarray, paths: list[bytes], before: bytes | None, after: bytes | None) -> dict[str, list]:
    """The trie nodes of one shard, whose paths are sorted; ``before`` and ``after`` are its neighbours' paths."""
    rows = [before or b"", *paths, after or b""]
    lengths = np.array([len(p) // TOKEN for p in rows])
    body = np.frombuffer(b"".join(rows), "<u8").reshape(-1, 2)
    if not len(body):
        body = np.zeros((1, 2), np.uint64)
    common = _shared_turns(body, np.cumsum(lengths) - lengths, lengths)
    old = int(common[1]) if before is not None else -1
    onward = int(common[-1]) if after is not None else -1
    starts, lengths = (np.cumsum(lengths) - lengths)[1:-1], lengths[1:-1]
    kept = common[1:-1].copy()
    kept[0] = -1

    # Each path first closes what it doesn't share with the one before, then opens its own turns.
    closed = np.concatenate([[0], lengths[:-1] - kept[1:]])
    opened = lengths - kept
    counts = np.stack([closed, opened], 1).ravel()
    signs = np.repeat(np.tile(np.array([-1, 1], np.int32), len(lengths)), counts)
    signs = np.concatenate([signs, np.full(lengths[-1] + 1, -1, np.int32)])
    excess = np.cumsum(signs, dtype=np.int32)
    opens = np.flatnonzero(signs > 0)
    closes = find_close(excess, opens)

    nodes = len(opens)
    depth = excess[opens].astype(np.int64) - 1
    row = np.repeat(np.arange(len(lengths)), opened)
    new = (row > 0) | (depth > old)
    size = np.where(depth > 0, body[np.where(depth > 0, starts[row] + depth - 1, 0), 1] >> np.uint64(32), 0)
    size = size.astype(np.uint32).byteswap().astype(np.int64)
    members = np.searchsorted(np.cumsum(closed + opened), closes, "right") - row
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([row, row + members], 1).ravel())[::2]

    leaf = signs[opens + 1] < 0
    leaf[-1] &= onward < lengths[-1]
    within = (closes - opens + 1) // 2
    here = np.arange(nodes)

    def in_subtree(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[here + within] - total[here]

    order = np.lexsort((here, depth))
    keys = depth[order] * nodes + order
    parent = order[np.maximum(np.searchsorted(keys, (depth - 1) * nodes + here) - 1, 0)]
    children = np.bincount(parent[new & (depth > 0)], minlength=nodes)

    names: list[bytes | None] = [None] * nodes
    for k, key in enumerate(_prefix_keys(paths[0], old)) if old >= 0 else ():
        names[k] = key
    last_spine, k = [], nodes - 1
    while k:
        last_spine.append(k)
        k = int(parent[k])
    for k, key in zip([0, *last_spine[::-1]], _prefix_keys(paths[-1], onward) if onward >= 0 else (), strict=False):
        names[k] = key

    digests, texts = [_NO_MEMBERS] * nodes, [None] * nodes
    ending = np.cumsum(opened) - 1
    cuts = np.flatnonzero(np.diff(ending, prepend=-1, append=-1)).tolist()
    for first, end in zip(cuts[:-1], cuts[1:], strict=True):
        k = int(ending[first])
        if names[k] is None:
            digests[k] = hashlib.sha256(_joined_ids(ids[first:end]).encode()).hexdigest()
        else:
            texts[k] = [_joined_ids(ids[i:min(i + _IDS_PER_CHUNK, end)]) for i in range(first, end, _IDS_PER_CHUNK)]
    above = [names[k] if d else None for k, d in zip(parent.tolist(), depth.tolist(), strict=True)]
    return {"conv_id": smallest, "depth": depth, "n_convs": members, "n_children": children,
            "n_leaves": in_subtree(leaf), "saved_bytes": in_subtree((members - new) * size), "node": names,
            "parent_node": above,
            "parent_conv_id": pa.array(smallest[parent], mask=np.array([a is not None for a in above]) | (depth == 0)),
            "ends_sha256": digests, "ends": texts}


def _build_shard(paths: pa.Table, neighbours: pa.Table) -> pa.Table:
    paths = paths.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    before, after = (neighbours.column(c)[0].as_py() for c in ("before", "after"))
    found = shard_nodes(paths.column("conv_id").to_numpy(), paths.column("path").to_pylist(), before, after)
    types = {"node": pa.binary(), "parent_node": pa.binary(), "ends_sha256": pa.string(), "ends": pa.list_(pa.string())}
    shard = pa.array(np.full(len(found["depth"]), paths.column("shard")[0].as_py(), np.int32))
    return pa.table({"shard": shard, **{c: pa.array(v, types.get(c, pa.int64())) for c, v in found.items()}})


def _chained_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its pieces of text in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([k for k, _ in done], pa.binary()),
                                          "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()),
                                          "ends_sha256": pa.array([digest.hexdigest()])})


def _merged(shared: DataFrame) -> DataFrame:
    """Nodes that several shards hold, put together."""
    pieces = (shared.select("node", "shard", F.posexplode("ends").alias("piece", "text"))
              .repartition("node").sortWithinPartitions("node", "shard", "piece").select("node", "text"))
    digests = pieces.mapInArrow(_chained_digests, "node binary, ends_sha256 string")
    return shared.groupBy("node").agg(
        F.min("shard").alias("shard"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in _COUNTS), F.min("parent_node").alias("parent_node"),
    ).join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_MEMBERS)))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None,
                 turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per distinct sequence of opening turns of the conversations (see ``conversation_paths``).

    ``conv_id`` is the smallest conversation that starts with it and ``parent_conv_id`` that of the sequence one
    turn shorter. ``n_convs``, ``n_children`` and ``n_leaves`` count conversations, next turns and childless nodes in
    the subtree. ``saved_bytes`` is what storing each turn of the subtree once saves. ``ends_sha256`` digests the
    ids of the conversations that end here.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    total = paths.agg(F.sum(F.octet_length("path") / TOKEN + 1)).first()[0] or 0
    shards = int(total // turns_per_shard) + 1
    ranged = stored(paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()),
                    "path-ranges")
    # One row per shard.
    in_order = F.expr("row_number() over (order by shard)")
    ends = stored(ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
                  .withColumn("place", in_order), "shard-ends")
    earlier = ends.select((F.col("place") + 1).alias("place"), F.col("last").alias("before"))
    later = ends.select((F.col("place") - 1).alias("place"), F.col("first").alias("after"))
    neighbours = ends.select("shard", "place").join(earlier, "place", "left").join(later, "place", "left").drop("place")
    nodes = stored(ranged.groupBy("shard").cogroup(neighbours.groupBy("shard")).applyInArrow(_build_shard, _NODES),
                   "shard-nodes")

    shared = nodes.where(F.col("node").isNotNull())
    merged = stored(_merged(shared), "shared-nodes")
    parents = shared.select("shard", "node").join(merged.select("node", F.col("conv_id").alias("parent_conv_id")), "node")
    parents = parents.withColumnRenamed("node", "parent_node")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    whole = nodes.where(F.col("node").isNull())
    below_shared = whole.where(F.col("parent_node").isNotNull()).drop("parent_conv_id")
    joined = below_shared.select("shard", "parent_node", *(c for c in columns if c != "parent_conv_id")).unionByName(
        merged.select("shard", "parent_node", *(c for c in columns if c != "parent_conv_id")))
    return whole.where(F.col("parent_node").isNull()).select(columns).unionByName(
        joined.join(parents, ["shard", "parent_node"], "left").select(columns))
