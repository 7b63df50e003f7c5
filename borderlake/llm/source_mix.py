"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from borderlake.llm.scratch import Scratch
from borderlake.sources.readers import table_path

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, ceiling: float = 2.0
) -> DataFrame:
    """Words to take from each source of ``sizes(source_key, source_size)``.

    Sources in code-point order, the null source (key '') last, get ``weights`` in
    turn.  Together they take ``share`` times all words, by weight; no source takes
    more than ``ceiling`` times its own, and what it cannot take goes to the others
    by weight.  The level at which that settles is found by sorting the sources by
    the level at which each is full, with running sums over one row per source.
    """
    order = W.orderBy(F.col("source_key") == "", "source_key")
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    full = weighted.withColumn("most", ceiling * F.col("source_size")).withColumn("full_at", F.expr("most / weight"))
    by_level = W.orderBy("full_at", "source_key")
    everything = W.partitionBy().rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    before = F.coalesce(F.sum("most").over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing))
    levels = full.withColumn("level", (share * F.sum("source_size").over(everything) - before) / rest)
    settled = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    return levels.withColumn("settled", settled["level"]).select(
        "source_key", "source_size",
        F.least("most", F.coalesce(F.col("weight") * F.col("settled"), "most")).alias("target"),
    )


def _taken(start: Column | str) -> Column:
    """Whole numbers crossed by ``docs`` steps of ``rate`` that begin after ``start`` steps from ``offset``."""
    start = F.col(start) if isinstance(start, str) else start
    rate, offset = F.col("rate"), F.col("offset")
    return F.floor(offset + (start + F.col("docs")) * rate) - F.floor(offset + start * rate)


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, ceiling: float = 2.0,
    seed: int = 7, draws: int = 64, slots: int = 256,
) -> DataFrame:
    """How many copies of each document a mix takes, so that each source meets its target.

    A document's expected copies are its source's target over its size.  They are
    summed up within the source, a random offset is added, and a document is taken
    once for every whole number that its sum crosses, so at most ``ceil(rate)``
    times.  Documents lie in order of size, so that neighbours can stand in for
    each other, and of ``draws`` random offsets the one that comes closest to the
    target is used; the counts per size tell which.

    The running sum is made of three parts, none of which needs a source in one
    task: over the distinct sizes of the source, over ``slots`` hash slots of one
    size, and over the documents of one slot.  The same rows and ``seed`` give the
    same mix.

    Null texts and texts without words have size 0.  A null source is a source.
    Repeated rows are counted and taken one by one.  Other columns are ignored.
    Returns ``doc_id, size, source_size, target, copies, taken``; ``taken`` is the
    number of words that the mix takes from the document.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = Scratch(docs.sparkSession, "source-mix").keep(docs.select(
        "doc_id", key.alias("source_key"), size.alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(slots)).alias("slot"),
    ))
    by_slot = rows.groupBy("source_key", "size", "slot").agg(F.count("*").alias("docs"))
    by_size = by_slot.groupBy("source_key", "size").agg(F.sum("docs").alias("docs"))
    sources = by_size.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = source_targets(sources, weights, share, ceiling).withColumn("rate", rate)

    def docs_before(over) -> Column:
        return F.coalesce(F.sum("docs").over(over.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))

    sized = by_size.withColumn("start", docs_before(W.partitionBy("source_key").orderBy("size"))).join(rated, "source_key")
    unit = F.pmod(F.xxhash64("source_key", F.lit(seed), "draw"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    offsets = (
        sized.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).withColumn("offset", unit)
        .groupBy("source_key", "draw", "offset")
        .agg(F.abs(F.sum(F.col("size") * _taken("start")) - F.max("target")).alias("miss"))
        .groupBy("source_key").agg(F.min(F.struct("miss", "draw", "offset"))["offset"].alias("offset"))
    )
    starts = (
        by_slot.withColumn("slot_start", docs_before(W.partitionBy("source_key", "size").orderBy("slot"))).drop("docs")
        .join(sized.drop("docs"), ["source_key", "size"]).join(offsets, "source_key")
    )
    place = F.row_number().over(W.partitionBy("source_key", "size", "slot").orderBy("doc_id")) - 1
    return (
        rows.withColumn("place", place).withColumn("docs", F.lit(1)).join(starts, ["source_key", "size", "slot"])
        .withColumn("copies", _taken(F.col("start") + F.col("slot_start") + F.col("place")).cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's size and target."""
    return mix_sources(spark.read.parquet(table_path(source_dir, "documents"))).drop("copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` takes them, with all their columns.

    Rows that repeat an id all come as often as the first of them.
    """
    copies = mix_sources(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = copies.where("copies > 0").select(F.struct(F.col("doc_id").alias("id"), "copies").alias("__mix"))
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("__mix.id")))
    repeated = F.explode(F.sequence(F.lit(1), F.col("__mix.copies")))
    return joined.withColumn("__copy", repeated).select(*[docs[c] for c in docs.columns])
