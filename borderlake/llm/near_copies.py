"""Link documents that share most of their word shingles: circulant MinHash, then exact Jaccard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from borderlake.llm.components import connected_components
from borderlake.llm.scratch import Scratch
from borderlake.llm.text_batches import distinct_shingles, mixed, small_batches, text_bytes
from borderlake.sources.readers import table_path

UNIVERSE = 1 << 20


class CirculantMinHash:
    """MinHash signatures of which all coordinates come from two permutations.

    Shingles are folded into ``UNIVERSE`` slots.  The first permutation breaks up
    any order among the slots; coordinate k is the smallest value that the second
    one, shifted by k places around its circle, gives to a slot of the set.  The
    shifted values of one slot lie side by side, so a slot costs one slice.
    """

    def __init__(self, size: int, seed: int = 11):
        shuffle = np.random.default_rng(seed)
        self.first = shuffle.permutation(UNIVERSE)
        circle = shuffle.permutation(UNIVERSE).astype(np.uint32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate((circle, circle[:size])), size)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = self.first[(shingles >> np.uint64(44)).astype(np.int64)]
        parts = [self.shifted[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)]
        return np.minimum.reduce(parts)


def _band_keys(words: int, bands: int, rows: int):
    """Arrow batches of ``doc_id, text`` to ``doc_id, n_shingles, set_a, set_b, keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(bands * rows)
        salt = mixed(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in small_batches(batches, "text"):
            hashes, at = distinct_shingles(*text_bytes(batch.column("text")), words)
            sizes = np.diff(at)
            keys = np.zeros((len(sizes), bands), np.uint64)
            sums = np.zeros((len(sizes), 2), np.uint64)
            for i in np.flatnonzero(sizes):
                own = hashes[at[i] : at[i + 1]]
                sums[i] = own.sum(), mixed(own ^ np.uint64(0xA5A5A5A5)).sum()
                total = salt
                for column in minhash.signature(own).reshape(bands, rows).T:
                    total = mixed(total + column)
                keys[i] = total
            lists = pa.ListArray.from_arrays(
                np.concatenate(([0], np.cumsum(np.where(sizes > 0, bands, 0)))).astype(np.int32),
                keys[sizes > 0].ravel().view(np.int64),
            )
            a, b = sums.view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(a.copy()), pa.array(b.copy()), lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )

    return run


def _shingle_sets(words: int):
    """Arrow batches of ``doc_id, text, parts`` to ``doc_id, parts, shingles`` (packed 64-bit hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, at = distinct_shingles(*text_bytes(batch.column("text")), words)
            packed = [hashes[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("parts"), pa.array(packed, pa.binary())],
                ["doc_id", "parts", "shingles"],
            )

    return run


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs whose Jaccard similarity is at least ``percent`` / 100, exactly.

    Only shingles found on both sides count for an intersection, so the sets become
    rows of a small 0/1 matrix over those, and all intersections are one product.
    """
    a, b = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(a, b)
    shared = np.zeros((len(left), len(right)), np.float32)

    def matrix(hashes: np.ndarray, sets: list[np.ndarray], part: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(part, hashes), len(part) - 1)
        there = part[place] == hashes
        out = np.zeros((len(sets), len(part)), np.float32)
        out[np.repeat(np.arange(len(sets)), [len(s) for s in sets])[there], place[there]] = 1
        return out

    for i in range(0, len(common), 8192):
        part = common[i : i + 8192]
        shared += matrix(a, left, part) @ matrix(b, right, part).T
    sizes = np.add.outer([len(s) for s in left], [len(s) for s in right])
    return np.nonzero((100 * shared >= percent * (sizes - shared)) & (shared > 0))


def _spanning_links(percent: int):
    """Compare the two blocks of one group and return links enough to connect what is linked."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        block = table.column("block").to_numpy()
        sides = [np.flatnonzero(block == k) for k in sorted(set(block.tolist()))]
        left, right = sides[0], sides[-1]
        found = similar_pairs([sets[i] for i in left], [sets[i] for i in right], percent)
        parent = np.arange(len(ids))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        links = []
        for i, j in zip(left[found[0]], right[found[1]], strict=True):
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((ids[i], ids[j]))
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def near_copies(
    docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 40, rows: int = 6, block: int = 1000
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    1. Each text becomes a set of ``words``-word shingles and ``bands`` keys of
       ``rows`` coordinates of a circulant MinHash signature.  At a similarity of
       0.8 a pair shares no key with a chance of 5 in a million.
    2. Texts with equal sets are one class and go on as one document.
    3. Classes that share a key, directly or through others, make a cluster.
    4. Within a cluster all pairs are compared on their full sets.  Large clusters
       are cut, in order of set size, into blocks of ``block`` classes, and each task
       compares two blocks whose sizes allow a link.  It returns links enough to
       connect what belongs together, so never more than it has classes.

    Rows without words, or with a null text, link with nothing.  Rows that repeat an
    id are one document if their texts are equal; ids must not be null.  Other
    columns are ignored.
    Returns ``doc_id, n_shingles, component_id, kept``: ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks the row that bears it.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    hashed = scratch.keep(texts.mapInArrow(
        _band_keys(words, bands, rows), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
    ))
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = hashed.where("n_shingles > 0")
    classes = filled.groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    firsts = classes.select(F.col("first").alias("doc_id")).join(filled, "doc_id")
    keyed = scratch.keep(firsts.select("doc_id", F.explode("keys").alias("key")))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    near = keyed.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    clusters = connected_components(near, scratch).toDF("doc_id", "cluster")

    parts = _comparisons(firsts.select("doc_id", "n_shingles").join(clusters, "doc_id"), percent, block)
    sets = texts.join(parts, "doc_id").select("doc_id", "text", "parts").mapInArrow(
        _shingle_sets(words), "doc_id long, parts array<struct<cluster:long,left:int,right:int,block:int>>, shingles binary"
    )
    links = (
        sets.select("doc_id", "shingles", F.inline("parts")).groupBy("cluster", "left", "right")
        .applyInArrow(_spanning_links(percent), "a long, b long")
    )
    linked = connected_components(links, scratch).toDF("first", "component")
    found = (
        filled.join(classes, same_set).join(linked, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )
    alone = hashed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _comparisons(members: DataFrame, percent: int, block: int) -> DataFrame:
    """``doc_id, parts``: the pairs of blocks in which a member of ``members(doc_id, n_shingles, cluster)`` is compared.

    Blocks hold members of like set size; two blocks meet only if the smallest set
    of the larger one is not too large for the largest set of the smaller one.
    """
    place = F.row_number().over(W.partitionBy("cluster").orderBy("n_shingles", "doc_id")) - 1
    placed = members.withColumn("block", F.floor(place / block).cast("int"))
    blocks = placed.groupBy("cluster", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    left = blocks.select("cluster", F.col("block").alias("left"), F.col("most").alias("left_most"))
    right = blocks.select("cluster", F.col("block").alias("right"), F.col("least").alias("right_least"))
    pairs = left.join(right, "cluster").where(f"left <= right AND {percent} * right_least <= 100 * left_most")
    sides = F.array_distinct(F.array("left", "right"))
    parts = (
        pairs.select("cluster", "left", "right", F.explode(sides).alias("block")).groupBy("cluster", "block")
        .agg(F.collect_list(F.struct("cluster", "left", "right", "block")).alias("parts"))
    )
    return placed.join(parts, ["cluster", "block"]).select("doc_id", "parts")


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents that share 80 % of their four-word shingles."""
    return near_copies(spark.read.parquet(table_path(source_dir, "documents")), words=4)
