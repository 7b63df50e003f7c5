"""Find the vectors with the largest inner product to given ones, through balanced posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from borderlake.llm.scratch import Scratch
from borderlake.sources.readers import table_path

# Vectors whose inner products can be ranked: every component is a finite number and one is not zero.
USABLE = """forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))
            AND exists(embedding, x -> x <> 0)"""
LENGTH = "sqrt(aggregate(embedding, 0D, (total, x) -> total + CAST(x AS DOUBLE) * x))"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one size as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def balanced_centroids(points: np.ndarray, lists: int, seed: int = 5) -> np.ndarray:
    """Centres of ``lists`` groups of about equal size.

    The points are halved again and again, each time across the line between two
    centres that were moved to the middle of their halves.
    """
    random, centres, open_groups = np.random.default_rng(seed), [], [(np.arange(len(points)), lists)]
    while open_groups:
        group, parts = open_groups.pop()
        if parts == 1 or len(group) < 2:
            centres.append(points[group].mean(axis=0))
            continue
        first = len(group) * (parts // 2) // parts or 1
        own = points[group]
        one, other = own[random.choice(len(group), 2, replace=False)]
        for _ in range(5):
            order = np.argsort(own @ (other - one), kind="stable")
            one, other = own[order[:first]].mean(axis=0), own[order[first:]].mean(axis=0)
        open_groups += [(group[order[first:]], parts - parts // 2), (group[order[:first]], parts // 2)]
    return np.array(centres)


@dataclass(frozen=True)
class CentroidGraph:
    """The lists' centres, each linked with its nearest ones and with the next in order, so that all hang together.

    Largest inner products become smallest distances: vectors are divided by the
    greatest length ``longest`` and get one more component that fills them up to length 1;
    in those asked for it is 0.
    """

    centres: np.ndarray
    neighbours: np.ndarray
    longest: float

    @classmethod
    def over(cls, centres: np.ndarray, longest: float, degree: int = 24) -> CentroidGraph:
        count, near = len(centres), []
        for rows in np.array_split(centres, max(1, count * count >> 22)):
            far = (centres**2).sum(axis=1) - 2 * rows @ centres.T
            near.append(np.argpartition(far, min(degree, count - 1), axis=1)[:, : degree + 1])
        ring = np.arange(count)[:, None] + [-1, 1]
        return cls(centres, np.hstack((np.concatenate(near), ring % count)), longest)

    @staticmethod
    def filled(vectors: np.ndarray, longest: float) -> np.ndarray:
        scaled = vectors / longest
        return np.column_stack((scaled, np.sqrt(np.maximum(0.0, 1 - (scaled**2).sum(axis=1)))))

    @staticmethod
    def asked(vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return np.column_stack((scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.zeros(len(vectors))))

    def distances(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distance from each point to the centres that a walk over the graph meets, infinite for all others.

        The walk starts in a few places and goes on from every centre that is at most ``ratio``
        times as far as the nearest one met so far.
        """
        met = np.full((len(points), len(self.centres)), np.inf)
        walked = np.zeros(met.shape, bool)
        starts = np.unique(np.linspace(0, len(self.centres) - 1, 8).astype(int))
        rows, nodes = np.repeat(np.arange(len(points)), len(starts)), np.tile(starts, len(points))
        while len(rows):
            met[rows, nodes] = np.sqrt(((points[rows] - self.centres[nodes]) ** 2).sum(axis=1))
            ahead = (met <= ratio * met.min(axis=1, keepdims=True)) & ~walked
            walked |= ahead
            rows, nodes = np.nonzero(ahead)
            new = np.zeros(met.shape, bool)
            new[rows[:, None], self.neighbours[nodes]] = True
            rows, nodes = np.nonzero(new & np.isinf(met))
        return met


def _homes(graph: CentroidGraph, boundary: float, copies: int):
    """Add ``lists``: the nearest list of each vector, then others that are hardly farther."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                far = graph.distances(graph.filled(_matrix(batch.column("embedding")), graph.longest), max(boundary, 1.1))
                order = np.argsort(far, axis=1, kind="stable")[:, :copies]
                near = np.take_along_axis(far, order, axis=1)
                lists = [o[n <= boundary * n[0]].tolist() for o, n in zip(order, near, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], [*batch.schema.names, "lists"])

    return run


def _probes(graph: CentroidGraph, ratio: float, sizes: np.ndarray, least: int):
    """Add ``lists``, nearest first: those at most ``ratio`` times as far as the nearest, and more while they hold under ``least`` vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                points = graph.asked(_matrix(batch.column("embedding")))
                lists, open_rows, reach = [None] * len(points), np.arange(len(points)), ratio
                while len(open_rows):
                    far = graph.distances(points[open_rows], max(reach, 1.1))
                    chosen = far <= reach * far.min(axis=1, keepdims=True)
                    done = (chosen @ sizes >= least) | chosen.all(axis=1)
                    for row, own, away in zip(open_rows[done], chosen[done], far[done], strict=True):
                        lists[row] = sorted(np.flatnonzero(own).tolist(), key=away.__getitem__)
                    open_rows, reach = open_rows[~done], 1.5 * reach
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], [*batch.schema.names, "lists"])

    return run


def _largest(queries: np.ndarray, asked: np.ndarray, vectors: np.ndarray, ids: pa.ListArray, k: int) -> tuple[np.ndarray, ...]:
    """``row, score, vec_id, column`` of the ``k`` largest inner products of each query, in order.

    A product of matrices finds the candidates; their scores are then summed up one by
    one, so that equal vectors have equal scores wherever they are compared.
    """
    rough = asked @ vectors.T
    cut = max(0, rough.shape[1] - k - 1)
    least = np.partition(rough, cut, axis=1)[:, cut : cut + 1]
    row, column = np.nonzero(rough >= least - 1e-9 * np.abs(rough).max(axis=1, keepdims=True))
    score = (asked[row] * vectors[column]).sum(axis=1) + 0.0
    counts, offsets = np.diff(ids.offsets.to_numpy()), ids.offsets.to_numpy()
    times = counts[column]
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    row, column, score = np.repeat(row, times), np.repeat(column, times), np.repeat(score, times)
    vec_id = ids.values.to_numpy()[offsets[column] + place]
    other = vec_id != queries[row]
    row, column, score, vec_id = row[other], column[other], score[other], vec_id[other]
    order = np.lexsort((vec_id, -score, row))
    row = row[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], score[order][first], vec_id[order][first], column[order][first]


def _compared(k: int):
    """The best of one block of a list for each of a block of queries, as far as they reach its score ``least``."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        if len(vectors) and len(queries):
            asked = queries.column("vec_id").to_numpy()
            row, score, vec_id, _ = _largest(
                asked, _matrix(queries.column("embedding")), _matrix(vectors.column("embedding")), vectors.column("ids").combine_chunks(), k
            )
            enough = score >= queries.column("least").to_numpy()[row]
            columns = [asked[row][enough], score[enough], vec_id[enough]]
        return pa.table(dict(zip(("query_id", "score", "vec_id"), columns, strict=True)))

    return run


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, with their ``rank``."""
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(entries: DataFrame, asked: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """``query_id, score, vec_id, lists`` of the ``k`` nearest of all ``entries`` to a few vectors, by comparing them all."""
    queries, wanted = np.array([q for q, _ in asked], np.int64), np.array([v for _, v in asked], float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            ids = batch.column("ids")
            row, score, vec_id, column = _largest(queries, wanted, _matrix(batch.column("embedding")), ids, k)
            new = pa.Table.from_arrays(
                [pa.array(row), pa.array(-score), pa.array(vec_id), batch.column("lists").take(pa.array(column))], ["row", "far", "vec_id", "lists"])
            both = new if best is None else pa.concat_tables([best, new])
            both = both.sort_by([("row", "ascending"), ("far", "ascending"), ("vec_id", "ascending")])
            rows = both.column("row").to_numpy()
            best = both.filter(pa.array(np.arange(len(rows)) - np.searchsorted(rows, rows) < k))
        if best is not None:
            own = pa.array(queries[best.column("row").to_numpy()])
            yield from pa.table([own, pa.array(-best.column("far").to_numpy()), best.column("vec_id"), best.column("lists")],
                                names=["query_id", "score", "vec_id", "lists"]).to_batches()

    each = entries.select("embedding", "ids", "lists").mapInArrow(run, "query_id long, score double, vec_id long, lists array<int>")
    return ranked(each, k)


def ratio_for_recall(graph: CentroidGraph, entries: DataFrame, queries: DataFrame, k: int, recall: float, audited: int) -> float:
    """How much farther than the nearest list others must be searched to find a share ``recall`` of the true neighbours.

    ``audited`` queries are compared with all vectors.
    """
    asked = [(r[0], r[1]) for r in queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(audited).collect()]
    if not asked:
        return 1.0
    far = dict(zip([q for q, _ in asked], graph.distances(graph.asked(np.array([v for _, v in asked], float)), np.inf), strict=True))
    true = exact_neighbours(entries, asked, k).select("query_id", "lists").collect()
    needed = [far[r["query_id"]][r["lists"]].min() / max(far[r["query_id"]].min(), 1e-12) for r in true]
    return float(np.quantile(needed, recall, method="higher")) * (1 + 1e-9) if needed else 1.0


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96, list_size: int = 500, sample: int = 100_000,
    boundary: float = 1.05, copies: int = 4, audited: int = 400, block: int = 2000,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product to each row of ``queries``.

    Both have ``vec_id, embedding``; a query never finds its own id.

    1. Equal vectors are one entry, which keeps as many of their smallest ids as can be among the nearest.
    2. A sample of at most ``sample`` entries gives balanced lists of about ``list_size``
       entries, but no more lists than an eighth of the sample; beyond that, lists grow.
    3. Each entry goes to its nearest list, and to up to ``copies`` in all if it lies near
       a boundary: their centres are at most ``boundary`` times as far as the nearest.
    4. A query searches the lists whose centres are at most a certain ratio farther than the
       nearest one.  The ratio is measured: ``audited`` queries are compared with all
       vectors, and it is the smallest that finds a share ``recall`` of what they should find.
    5. Queries and lists meet in blocks of at most about ``block`` rows each.  The nearest list comes first;
       the others then only give what is at least as near as the ``k``-th found there.

    Scores are doubles over the vectors as given.  Ties go to the smaller id, and with fewer
    than ``k`` other vectors all are returned.  Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do those of another size than most.  Rows with a
    null id are ignored, and ids repeated in ``queries`` are asked once.
    Returns ``query_id, rank, vec_id, score``.
    """
    scratch = Scratch(vectors.sparkSession, "nearest-vectors")
    known, wanted = (t.select(F.col("vec_id").cast("long"), "embedding").where("vec_id IS NOT NULL").where(USABLE) for t in (vectors, queries))
    sizes = known.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(F.expr(LENGTH)).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known, wanted = (t.where(F.size("embedding") == most["size"]) for t in (known, wanted))
    wanted = wanted.dropDuplicates(["vec_id"])

    same = ["one", "two"]
    order = W.partitionBy(*same).orderBy("vec_id")
    entries = scratch.keep(
        known.withColumns({"one": F.xxhash64("embedding"), "two": F.hash("embedding")})
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
        .groupBy(*same).agg(F.first("embedding").alias("embedding"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .select("embedding", "ids")
    )
    fitted = entries.orderBy(F.xxhash64("ids"), "ids").limit(sample).select("embedding").toArrow().column(0)
    points = CentroidGraph.filled(_matrix(fitted), most["longest"])
    lists = max(1, min(round(entries.count() / list_size), len(points) // 8))
    graph = CentroidGraph.over(balanced_centroids(points, lists), most["longest"])

    def with_lists(table: DataFrame, run) -> DataFrame:
        return scratch.keep(table.mapInArrow(run, table.withColumn("lists", F.array(F.lit(0))).schema))

    entries = with_lists(entries, _homes(graph, boundary, copies))
    ratio = ratio_for_recall(graph, entries, wanted, k, recall, audited)
    held = np.zeros(len(graph.centres), int)
    for first, n in entries.groupBy(F.col("lists")[0]).count().collect():
        held[first] = n
    probes = with_lists(wanted, _probes(graph, ratio, held, k + 1))

    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.explode("lists").alias("list")).groupBy("list").agg(F.ceil(F.count("*") / block).cast("int").alias(name))

    def searched(probes: DataFrame) -> DataFrame:
        # One row per list, so its size is bounded by the sample.
        parts = F.broadcast(blocks(entries, "vector_blocks").join(blocks(probes, "query_blocks"), "list"))

        def dealt(table: DataFrame, own: str, other: str, spread) -> DataFrame:
            placed = table.withColumn("list", F.explode("lists")).drop("lists").join(parts, "list")
            every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
            return placed.select("*", F.pmod(spread, F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block"), every).drop("vector_blocks", "query_blocks")

        key = ["list", "vector_block", "query_block"]
        return (
            dealt(entries, "vector", "query", F.xxhash64("ids")).groupBy(*key)
            .cogroup(dealt(probes, "query", "vector", F.xxhash64("vec_id")).groupBy(*key))
            .applyInArrow(_compared(k), "query_id long, score double, vec_id long")
        )

    # What the nearest list holds is found first: from the others only what is as near as its k-th can be among the k nearest.
    unbounded = F.lit(float("-inf"))
    first = scratch.keep(searched(probes.withColumns({"lists": F.slice("lists", 1, 1), "least": unbounded})))
    reached = ranked(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    others = probes.withColumn("lists", F.expr("slice(lists, 2, size(lists))")).where(F.size("lists") > 0)
    others = scratch.keep(others.join(reached, "vec_id", "left").withColumn("least", F.coalesce("least", unbounded)))
    found = first.union(searched(others))
    # A neighbour is found in up to ``copies`` lists, so that many times k rows hold the k nearest.
    return ranked(ranked(found, k * copies).drop("rank").distinct(), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one, by inner product."""
    vectors = spark.read.parquet(table_path(source_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
