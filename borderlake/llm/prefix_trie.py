"""Find what conversations have in common from their first turn on, as a trie of turns."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from borderlake.llm.scratch import Scratch

ROOT = bytes(16)
LOCAL_NODE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()),
    ("members", pa.list_(pa.int64())), ("ended", pa.list_(pa.int64())),
])


class Shard:
    """The trie of some conversations, from vertical bitmaps.

    Conversation number i of the shard is bit i.  For each place and turn there is a
    bitmap of the conversations that have this turn there.  From a node, whose bitmap
    has all that begin alike, each child is the intersection with one of the bitmaps of
    the next place; those left over have ended.
    """

    def __init__(self):
        self.ids: list[int] = []
        self.turns: list[list[bytes]] = []
        self.starts: dict[tuple[bytes, int], int] = defaultdict(int)
        self.posted: dict[tuple[int, bytes], int] = defaultdict(int)
        self.going: dict[int, int] = defaultdict(int)
        self.words: dict[bytes, int] = {}
        self.rows = 0

    def begin(self, conv_id: int, node: bytes = ROOT, depth: int = 0) -> None:
        """A conversation that starts at ``node``: the root, or where another shard stopped."""
        self.starts[node, depth] |= 1 << len(self.ids)
        self.ids.append(conv_id)
        self.turns.append([b""] * depth)

    def add(self, turn: bytes, words: int) -> None:
        """The next turn of the conversation begun last."""
        place, bit = len(self.turns[-1]), 1 << len(self.ids) - 1
        self.turns[-1].append(turn)
        self.posted[place, turn] |= bit
        self.going[place] |= bit
        self.words[turn] = words
        self.rows += 1

    def _members(self, group: int) -> list[int]:
        members = []
        while group:
            low = group & -group
            members.append(self.ids[low.bit_length() - 1])
            group ^= low
        return members

    def nodes(self, unfinished: bool) -> tuple[pa.RecordBatch, bytes]:
        """All nodes below the starts, depth first, and the node that the last conversation reached.

        With ``unfinished`` it goes on in another shard, and so doesn't end there.
        """
        last, reached, found = 1 << len(self.ids) - 1, ROOT, []
        stack = [(node, None, depth, 0, group) for (node, depth), group in self.starts.items()]
        while stack:
            node, parent, depth, words, group = stack.pop()
            rest = group & self.going[depth]
            ended = group ^ rest
            if ended & last:
                reached, ended = node, ended ^ last if unfinished else ended
            # A start below the root is a node that the shard before has already given.
            if parent is not None or depth == 0:
                found.append((node, parent, depth, words, self._members(group), self._members(ended)))
            while rest:
                turn = self.turns[(rest & -rest).bit_length() - 1][depth]
                child = group & self.posted[depth, turn]
                key = hashlib.blake2b(node + turn, digest_size=16).digest()
                stack.append((key, node, depth + 1, self.words[turn], child))
                rest &= ~child
        columns = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, LOCAL_NODE, strict=True)], schema=LOCAL_NODE), reached


def _shards(conversations: int, rows: int):
    """Tries of up to so many conversations and turns, from rows in order of conversation and turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, current = Shard(), None
        for batch in batches:
            for conv_id, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "code", "words")), strict=True):
                if conv_id != current:
                    if len(shard.ids) >= conversations or shard.rows >= rows:
                        yield shard.nodes(False)[0]
                        shard = Shard()
                    shard.begin(conv_id)
                    current = conv_id
                elif shard.rows >= 2 * rows:
                    depth = len(shard.turns[-1])
                    found, node = shard.nodes(True)
                    yield found
                    shard = Shard()
                    shard.begin(conv_id, node, depth)
                if turn is not None:
                    shard.add(turn, words)
        if shard.ids:
            yield shard.nodes(False)[0]

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, comma-joined, from sorted rows of one node after the other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ended").to_pylist(), strict=True):
            text = ",".join(map(str, ids)).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, silent: DataFrame | None = None, conversations: int = 2000, rows: int = 50_000) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    A node of depth d stands for the first d turns, each with its role and text; the root, of
    depth 0, for none.  ``silent(conv_id)`` may name conversations without turns, which
    count at the root.  Turns come in order of ``turn``, nulls first; those with the same number in an order that
    depends on their content alone.  Null roles and texts are empty, repeated rows are
    repeated turns, rows with a null ``conv_id`` are ignored, and so are other columns.
    Without conversations there is no root either.

    Turns are hashed first, so texts are never shuffled.  Conversations lie in order of
    their ids in shards of about ``conversations`` conversations or ``rows`` turns; ``Shard`` finds the nodes
    of each, and nodes of the same beginning are then added up.  What a subtree holds is
    summed without going down level by level: a node counts for its smallest
    conversation, and each conversation brings its sums to all nodes that it runs through.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id`` (that of the node above), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (words that need not be
    read again when each node of the subtree is read once, not once per conversation), and
    ``ends_sha256`` (digest of the ids of the conversations that end there, in order and comma-joined).
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    told = turns.select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("code"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    if silent is not None:
        told = told.unionByName(silent.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    local = scratch.keep(
        told.where("conv_id IS NOT NULL").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "code")
        .select("conv_id", "code", "words").mapInArrow(
            _shards(conversations, rows),
            "node binary, parent binary, depth long, words long, members array<long>, ended array<long>")
    )
    nodes = scratch.keep(
        local.groupBy("node", "parent", "depth", "words")
        .agg(F.sum(F.size("members")).alias("n_convs"), F.min(F.col("members")[0]).alias("conv_id"))
    )
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    # The nodes that count for one conversation are a path down to its end.
    below = W.partitionBy("conv_id").orderBy(F.desc("depth"))
    counted = scratch.keep(
        nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumns({
            "own_saved": F.sum((F.col("n_convs") - 1) * F.col("words")).over(below),
            "own_leaves": F.sum((F.col("n_children") == 0).cast("long")).over(below),
        })
    )
    paths = counted.groupBy("conv_id").agg(
        F.max("own_saved").alias("saved"), F.max("own_leaves").alias("leaves"), F.min("depth").alias("top")
    )
    # All conversations that join a node from the side bring the whole of their own paths.
    joined = (
        local.select("node", "depth", F.explode("members").alias("conv_id")).join(paths, "conv_id").where("depth < top")
        .groupBy("node").agg(F.sum("saved").alias("side_saved"), F.sum("leaves").alias("side_leaves"))
    )
    ends = (
        local.where("size(ended) > 0").select("node", "ended").repartition("node").sortWithinPartitions("node", F.col("ended")[0])
        .mapInArrow(_digests, "node binary, ends_sha256 string")
    )
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        counted.join(joined, "node", "left").join(ends, "node", "left").join(above, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            (F.col("own_leaves") + F.coalesce("side_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("own_saved") + F.coalesce("side_saved", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
