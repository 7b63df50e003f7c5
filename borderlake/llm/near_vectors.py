"""Link embeddings that point almost the same way, by descent on a graph of neighbours."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from borderlake.llm.components import connected_components
from borderlake.llm.scratch import Scratch
from borderlake.sources.readers import table_path


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 as packed doubles; null for those that have no direction."""
    for batch in batches:
        units = []
        for values in batch.column("embedding").to_pylist():
            vector = np.array([math.nan if v is None else v for v in values or []], float)
            # Scaled first, so that squares of very large or small components stay finite.
            most = np.abs(vector).max(initial=0.0)
            usable = np.isfinite(most) and most > 0
            units.append((vector / most / np.linalg.norm(vector / most)).tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary())], ["vec_id", "label", "unit"]
        )


def _search_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors with a byte per component: enough to rank neighbours, and an eighth of the size to shuffle."""
    for batch in batches:
        units = [np.frombuffer(unit) for unit in batch.column("unit").to_pylist()]
        codes = [np.rint(u * (127 / np.abs(u).max())).astype(np.int8).tobytes() for u in units]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(codes, pa.binary())], ["vec_id", "code"])


def _leaves(trees: int, seed: int):
    """Each vector once per tree, with the leaf it falls into: the sides of ``depth`` random planes it lies on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            ids, leaves = [], []
            for vec_id, label, unit, depth in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "unit", "depth")), strict=True):
                vector = np.frombuffer(unit)
                shape = (trees if depth else 1, depth, len(vector))
                if shape not in planes:
                    planes[shape] = np.random.default_rng((seed, *shape)).standard_normal(shape)
                sides = (planes[shape] @ vector > 0) @ (1 << np.arange(depth))
                leaves += [f"{label}/{len(vector)}/{tree}/{side}" for tree, side in enumerate(sides.tolist())]
                ids += [vec_id] * len(sides)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(leaves, pa.string())], ["vec_id", "group"])

    return run


def _by_key(batches: Iterator[pa.RecordBatch], value: str, vector: str, kind: type) -> Iterator[tuple[np.ndarray, ...]]:
    """``side, vec_id, value, vector`` of the rows with one ``key``, which lie together."""

    def arrays(rows: list[tuple]) -> tuple[np.ndarray, ...]:
        sides, ids, values, vectors = zip(*rows, strict=True)
        return np.array(sides), np.array(ids), np.array(values), np.frombuffer(b"".join(vectors), kind).reshape(len(ids), -1)

    key, rows = None, []
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("key", "side", "vec_id", value, vector))
        for row_key, *row in zip(*columns, strict=True):
            if row_key != key and rows:
                yield arrays(rows)
                rows = []
            key = row_key
            rows.append(row)
    if rows:
        yield arrays(rows)


def _closest(cosines: np.ndarray, bars: np.ndarray, size: int, room: int, near: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of what may enter the rows' lists: the ``size`` closest, and up to ``room`` links."""

    def among(most: int) -> np.ndarray:
        return cosines >= -np.partition(-cosines, most - 1, axis=1)[:, most - 1 : most] if cosines.shape[1] > most else True

    return np.nonzero((cosines > bars[:, None]) & (among(size) | (cosines >= near) & among(room)))


def _neighbours(size: int, room: int, near: float):
    """For each key, the pairs of a left and a right row that may enter the list of either.

    Rows of side 0 are on both sides, those of side 1 left only and those of side 2 right only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def rows() -> pa.RecordBatch:
            vec_id, other, cosine = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array(vec_id, pa.int64()), pa.array(other, pa.int64()), pa.array(cosine, pa.float32())], ["vec_id", "other", "cosine"])

        for side, ids, bars, codes in _by_key(batches, "bar", "code", np.int8):
            vectors = codes.astype(np.float32)
            vectors /= np.linalg.norm(vectors, axis=1)[:, None]
            left, right = np.flatnonzero(side < 2), np.flatnonzero(side != 1)
            cosines = vectors[left] @ vectors[right].T
            cosines[ids[left][:, None] == ids[right]] = -2
            one_way = np.flatnonzero(side[left] == 1)
            for table, own, others in ((cosines, left, right), (cosines[one_way].T, right, left[one_way])):
                if table.size:
                    row, column = _closest(table, bars[own], size, room, near)
                    held.append((ids[own[row]], ids[others[column]], table[row, column]))
                    count += len(row)
            if count > 100_000:
                yield rows()
                held, count = [], 0
        if held:
            yield rows()

    return run


def _links(threshold: float):
    """Links between the two blocks of each pair, or within one block: ``vec_id, low, n``.

    ``n`` counts the links of a vector, where one that stands for several counts as often;
    ``low`` is the smallest vector that it hangs together with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for side, ids, copies, vectors in _by_key(batches, "copies", "unit", float):
            left, right = np.flatnonzero(side < 2), np.flatnonzero(side != 1)
            linked, same = vectors[left] @ vectors[right].T >= threshold, side[0] == 0
            if same:
                np.fill_diagonal(linked, False)
            rows, columns = linked.any(axis=1), linked.any(axis=0)
            if not rows.any():
                continue
            left, right, linked = left[rows], right[columns], linked[rows][:, columns]
            counts, other_counts = linked @ copies[right], copies[left] @ linked
            low, other_low = _lowest(linked, ids[left], ids[right])
            if same:
                found = ids[left], np.minimum(low, other_low), counts
            else:
                found = (np.concatenate(x) for x in ((ids[left], ids[right]), (low, other_low), (counts, other_counts)))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["vec_id", "low", "n"])

    return run


def _lowest(linked: np.ndarray, low: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and the columns of ``linked``, the smallest id that each hangs together with."""
    most = np.iinfo(np.int64).max
    while True:
        next_other = np.minimum(other, np.where(linked, low[:, None], most).min(axis=0))
        next_low = np.minimum(low, np.where(linked, next_other, most).min(axis=1))
        if (next_low == low).all() and (next_other == other).all():
            return low, other
        low, other = next_low, next_other


def _compare(vectors: DataFrame, groups: DataFrame, block: int, run: Callable, schema: str) -> DataFrame:
    """``run`` over all pairs of vectors within each group of ``groups(vec_id, group)``, block against block."""
    sizes = groups.groupBy("group").count().where("count > 1").select("group", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    placed = groups.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.concat_ws("/", "group", F.least("block", other), F.greatest("block", other)).alias("key"),
        F.when(other == F.col("block"), 0).when(F.col("block") < other, 1).otherwise(2).alias("side")))
    rows = vectors.join(placed.select("vec_id", F.inline(pairs)), "vec_id")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


NEIGHBOUR = "vec_id long, other long, cosine float"


def _lists(found: DataFrame, size: int, room: int, near: float) -> DataFrame:
    """The ``size`` closest neighbours of each vector; a list that is full of links holds up to ``room``."""
    pairs = found.groupBy("vec_id", "other").agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
    rank = F.row_number().over(W.partitionBy("vec_id").orderBy(F.desc("cosine"), "other"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= room).where((F.col("rank") <= size) | (F.col("cosine") >= near)).drop("rank")


def neighbours_of_neighbours(codes: DataFrame, lists: DataFrame, size: int, room: int, near: float, block: int) -> DataFrame:
    """``lists(vec_id, other, cosine, fresh)`` after one round of descent.

    Every vector is the pivot between those that list it and those that it lists: the
    latter are compared with each other and with the former.  The work grows with the
    length of the lists, even where very many list the same vector; they are
    dealt to several tasks then.  Pivots around which nothing is ``fresh`` are left out.
    """
    around = (
        lists.select(F.col("vec_id").alias("pivot"), F.col("other").alias("vec_id"), F.lit(0).alias("side"), "fresh")
        .union(lists.select(F.col("other").alias("pivot"), "vec_id", F.lit(1), "fresh"))
        .groupBy("pivot", "vec_id").agg(F.min("side").alias("side"), F.max("fresh").alias("fresh"))
    )
    parts = F.greatest(F.lit(1), F.ceil(F.count_if(F.col("side") == 1) / block)).cast("int").alias("parts")
    pivots = around.groupBy("pivot").agg(parts, F.max("fresh").alias("any_fresh")).where("any_fresh")
    part = F.when(F.col("side") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("vec_id"), "parts").cast("int")))
    placed = around.join(pivots, "pivot").select("pivot", "vec_id", "side", F.explode(part).alias("part"))
    # What a neighbour must exceed to enter a list: nothing while there is room, else its last one; a link always may.
    bar = F.when(F.count("*") >= size, F.least(F.min("cosine"), F.lit(near - 1e-6))).otherwise(-1.5).cast("float").alias("bar")
    rows = placed.join(codes.join(lists.groupBy("vec_id").agg(bar), "vec_id"), "vec_id").select(
        F.concat_ws("/", "pivot", "part").alias("key"), "side", "vec_id", "bar", "code")
    found = rows.repartition("key").sortWithinPartitions("key").mapInArrow(_neighbours(size, room, near), NEIGHBOUR)
    return _lists(lists.withColumn("fresh", F.lit(False)).union(found.withColumn("fresh", F.lit(True))), size, room, near)


def link_recall(units: DataFrame, linked: DataFrame, threshold: float, sample: int = 1000, enough: int = 50, most: int = 64_000) -> float:
    """Share of its true links that ``linked(vec_id, n_links)`` has for a vector, on average.

    ``sample`` vectors are compared with all others; those without links do not count.
    While fewer than ``enough`` have any, four times as many are taken, ``most`` in the
    end.  Where even these have no link, there is nothing to measure, and 1 is returned.
    """
    asked = units.orderBy(F.xxhash64("vec_id")).limit(sample).select("vec_id", "label", "unit").collect()
    groups: dict[tuple, list] = {}
    for r in asked:
        groups.setdefault((r["label"], len(r["unit"])), []).append((r["vec_id"], bytes(r["unit"])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[tuple, list] = {}
            for vec_id, label, unit, copies in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "unit", "copies")), strict=True):
                if (label, len(unit)) in groups:
                    rows.setdefault((label, len(unit)), []).append((vec_id, unit, copies))
            for key, others in rows.items():
                (own, own_units), (ids, units, copies) = zip(*groups[key], strict=True), zip(*others, strict=True)
                a, b = (np.frombuffer(b"".join(u)).reshape(len(u), -1) for u in (own_units, units))
                true = ((a @ b.T >= threshold) & (np.array(own)[:, None] != np.array(ids))) @ np.array(copies)
                some = np.flatnonzero(true)
                yield pa.RecordBatch.from_arrays([pa.array(np.array(own)[some], pa.int64()), pa.array(true[some], pa.int64())], ["vec_id", "n"])

    true = units.select("vec_id", "label", "unit", "copies").mapInArrow(run, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n")).collect()
    if len(true) < enough and len(asked) == sample < most:
        return link_recall(units, linked, threshold, min(4 * sample, most), enough, most)
    found = dict(map(tuple, linked.where(F.col("vec_id").isin([r[0] for r in true])).select("vec_id", "n_links").collect()))
    shares = [min(1.0, found.get(vec_id, 0) / n) for vec_id, n in true]
    return sum(shares) / len(shares) if shares else 1.0


def near_vectors(
    vectors: DataFrame, threshold: float = 0.93, leaf: int = 128, trees: int = 3, size: int = 8, block: int = 1000,
    recall: float = 0.98, descents: int = 3, most_rounds: int = 3, seed: int = 3,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``, by descent on a neighbour graph.

    1. Equal vectors are compared as one, which counts as often as it occurs.
    2. The first graph: random planes part each label into leaves of about ``leaf``
       vectors, in several ``trees``, and each vector lists its ``size`` closest in them.
    3. The descent: vectors are compared with the neighbours of their neighbours, and closer
       ones enter the lists.  A list that is full of links may have more to find,
       so its room doubles every time.  The descent ends when fewer than one
       entry in a hundred is new, or after ``descents`` times.
    4. Lists are ranked by vectors of a byte per component.  All that hangs together by
       them is compared in doubles, in blocks, which keeps the edges that reach ``threshold``.
    5. An audit compares some vectors with all others.  While less than ``recall`` of their
       links was found, new trees are added and the descent goes on; after ``most_rounds``
       audits labels are compared whole, in blocks, which finds every link.

    Vectors that are null, zero, or hold a null or a non-finite component, and those
    without a label, link with nothing; so do vectors of different lengths.
    ``vec_id`` must be unique and not null.  Other columns are ignored.
    Returns ``vec_id, n_links, component_id, kept``.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    every = scratch.keep(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").mapInArrow(
        _unit_vectors, "vec_id long, label string, unit binary"
    ).withColumn("digest", F.md5("unit")))
    usable = every.where("unit IS NOT NULL AND label IS NOT NULL")
    firsts = scratch.keep(usable.groupBy("label", "digest").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    depth = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / leaf))).cast("int").alias("depth")
    units = scratch.keep(
        usable.select("vec_id", "label", "unit").join(firsts.select(F.col("first").alias("vec_id"), "copies"), "vec_id")
        .join(firsts.groupBy("label").agg(depth), "label")
    )
    codes = scratch.keep(units.select("vec_id", "unit").mapInArrow(_search_codes, "vec_id long, code binary"))
    near, room, lists = threshold - 0.01, size, None
    for done in range(most_rounds + 1):
        if done == most_rounds:
            groups = units.select("vec_id", F.concat_ws("/", "label", F.octet_length("unit")).alias("group"))
        else:
            leaves = scratch.keep(units.mapInArrow(_leaves(trees, seed + done), "vec_id long, group string"))
            first = _compare(codes.withColumn("bar", F.lit(-1.5)), leaves, block, _neighbours(size, room, near), NEIGHBOUR)
            first = first.withColumn("fresh", F.lit(True))
            lists = scratch.keep(_lists(first if lists is None else lists.withColumn("fresh", F.lit(False)).union(first), size, room, near))
            for _ in range(descents):
                room *= 2
                lists = scratch.keep(neighbours_of_neighbours(codes, lists, size, room, near, block))
                fresh, entries = lists.agg(F.count_if("fresh"), F.count("*")).first()
                if 100 * fresh <= entries:
                    break
            close = lists.where(F.col("cosine") >= near).select(F.col("vec_id").alias("a"), F.col("other").alias("b"))
            groups = connected_components(close, scratch).toDF("vec_id", "group")
        edges = scratch.keep(_compare(units, groups, block, _links(threshold), "vec_id long, low long, n long"))
        links = edges.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
        if done == most_rounds or link_recall(units, links, threshold) >= recall:
            break
    components = connected_components(edges.select(F.col("vec_id").alias("a"), F.col("low").alias("b")), scratch).toDF("first", "component")
    ends = (
        firsts.join(components, "first", "left").join(links.withColumnRenamed("vec_id", "first"), "first", "left")
        .select("label", "digest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first").alias("component_id"))
    )
    return (
        every.select("vec_id", "label", "digest").join(ends, ["label", "digest"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links of all embeddings with others of their label at a cosine of 0.93 or more."""
    return near_vectors(spark.read.parquet(table_path(source_dir, "embeddings")))
