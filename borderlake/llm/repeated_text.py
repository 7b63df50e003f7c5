"""Remove long strings that occur elsewhere in the corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from borderlake.llm.common_substrings import repeated_positions
from borderlake.llm.scratch import Scratch
from borderlake.llm.text_batches import BYTES_AT_ONCE, SpanHashes, small_batches, text_bytes
from borderlake.sources.readers import table_path

ROW = ["doc_id", "text_key"]
SPANS = "doc_id long, text_key long, start int, stop int"


def anchored_runs(raw: np.ndarray, at: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """Cut the string starts of each text into runs that share an anchor.

    The anchor of a string of ``length`` bytes is the ``gram`` bytes in it with the
    smallest hash, so equal strings have equal anchors wherever they lie.
    """
    n = len(raw)
    if n < length:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "starts", "key", "context")}
    hashes = SpanHashes(raw)
    begins = np.arange(n - gram + 1)
    grams = hashes.of(begins, begins + gram)
    bits = np.uint64(n.bit_length())
    lowest, have, span = (grams >> bits << bits) | begins.astype(np.uint64), 1, length - gram + 1
    while have < span:
        step = min(have, span - have)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        have += step
    anchor = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + length <= at[text + 1])
    anchor = anchor[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    counts = np.diff(np.append(np.flatnonzero(new), len(starts)))
    first = starts[new]
    return {
        "text": text[first], "start": first - at[text[first]], "starts": counts, "key": grams[anchor[new]].view(np.int64),
        "context": hashes.of(first, first + counts - 1 + length).view(np.int64),
    }


def _runs(length: int, gram: int):
    """Arrow batches of ``doc_id, text_key, text`` to one row per anchored run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = anchored_runs(*text_bytes(batch.column("text")), length, gram)
            text = pa.array(found.pop("text"))
            ids = {c: batch.column(c).take(text) for c in ROW}
            found["start"], found["starts"] = found["start"].astype(np.int32), found["starts"].astype(np.int32)
            yield pa.RecordBatch.from_pydict(ids | found)

    return run


def _contexts(length: int):
    """The bytes of each distinct run that has company: its string starts and what follows the last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = []
            for doc_id, text_key, text, runs in zip(*(batch.column(c).to_pylist() for c in (*ROW, "text", "runs")), strict=True):
                raw = text.encode()
                rows += [
                    (r["key"], doc_id, text_key, r["start"], r["copies"] > 1, r["contexts"], raw[r["start"] : r["start"] + r["starts"] - 1 + length])
                    for r in runs if r["first"] and r["contexts"] > 1
                ]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.int32(), pa.bool_(), pa.int64(), pa.binary()), strict=True)],
                ["key", *ROW, "start", "copied", "contexts", "bytes"],
            )

    return run


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``key`` as tables of some megabytes that hold each key whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column("key")[-1].as_py() != keys[0]:
            changes = np.append(0, changes)
        done = 0
        for change in changes.tolist():
            if sum(b.nbytes for b in held) + batch.slice(done, change - done).nbytes > BYTES_AT_ONCE:
                yield pa.Table.from_batches([*held, batch.slice(done, change - done)])
                held, done = [], change
        held.append(batch.slice(done))
    if held:
        yield pa.Table.from_batches(held)


def _shared_spans(length: int):
    """Spans of the strings that runs of one key share with each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(b for b in batches if b.num_rows):
            raw, at = text_bytes(table.column("bytes").combine_chunks())
            repeated = repeated_positions(raw, at, length)
            edge = np.diff(np.concatenate(([0], repeated.astype(np.int8), [0])))
            # A run's last string ends its text, so no stretch of starts goes on into the next text.
            first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
            text = np.searchsorted(at, first, "right") - 1
            new = ~table.column("copied").to_numpy()[text]
            first, last, text = first[new], last[new], text[new]
            start = table.column("start").to_numpy()[text] - at[text]
            ids = [table.column(c).take(pa.array(text)).combine_chunks() for c in ROW]
            spans = [pa.array((start + x).astype(np.int32)) for x in (first, last + length)]
            yield pa.RecordBatch.from_arrays([*ids, *spans], [*ROW, "start", "stop"])

    return run


def _single_strings(length: int):
    """Every string of a run by itself, as a hash, for keys with too many runs for one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "bytes"):
            raw, at = text_bytes(batch.column("bytes"))
            text = np.repeat(np.arange(len(at) - 1), np.diff(at) - length + 1)
            place = np.arange(len(text)) - np.searchsorted(text, text)
            first = at[text] + place
            strings = SpanHashes(raw).of(first, first + length).view(np.int64)
            ids = [batch.column(c).take(pa.array(text)) for c in ("key", *ROW)]
            start = (batch.column("start").to_numpy()[text] + place).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*ids, pa.array(start), pa.array(strings)], ["key", *ROW, "start", "string"])

    return run


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each text where they touch or overlap, and cut them out."""
    for batch in small_batches(batches, "text"):
        joined, rest = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            raw, own, kept, done = text.encode(), [], [], 0
            for span in sorted(spans, key=lambda s: s["start"]):
                if own and span["start"] <= own[-1]["stop"]:
                    own[-1]["stop"] = max(own[-1]["stop"], span["stop"])
                else:
                    own.append(span)
            for span in own:
                kept.append(raw[done : span["start"]])
                done = span["stop"]
            joined.append(own)
            rest.append(b"".join([*kept, raw[done:]]))
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ROW), pa.array(joined, spans_type), pa.array(rest, pa.binary())], [*ROW, "spans", "rest"]
        )


def repeated_text(docs: DataFrame, length: int = 400, gram: int = 96, crowd: int = 4000) -> DataFrame:
    """What is left of each document without the strings of ``length`` bytes that occur more than once.

    1. The string starts of every text are cut into runs with a common anchor of ``gram``
       bytes, longer than lines that many documents share for other reasons.  Equal
       strings have equal anchors, so only runs of one anchor need comparing, and an
       anchor seen once needs nothing.
    2. Runs with the same bytes are equal as a whole: all their strings repeat, and
       one of them stands for all from here on.
    3. The distinct runs of an anchor are searched for common strings on a
       Burrows-Wheeler transform (``common_substrings``), many anchors at a time.
       An anchor with more than ``crowd`` distinct runs does not go to one task:
       its strings are counted one by one by their hashes, with partial sums.

    Strings are UTF-8 bytes and may lie in the same document; overlaps count.  Only
    documents with something to remove are returned.  Null and short texts have
    nothing.  Repeated rows remove each other.  Other columns are ignored.
    Returns ``doc_id, text_key, spans, rest``: ``text_key`` is ``xxhash64(text)``,
    ``spans`` the removed ``start, stop`` in bytes, ``rest`` the remaining bytes.
    """
    scratch = Scratch(docs.sparkSession, "repeated-text")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").where(
        F.octet_length("text") >= length
    )
    runs = texts.mapInArrow(_runs(length, gram), "doc_id long, text_key long, start int, starts int, key long, context long")
    by_key, by_context = W.partitionBy("key"), W.partitionBy("key", "context")
    first = F.row_number().over(by_context.orderBy(*ROW, "start")) == 1
    company = (
        runs.withColumn("runs", F.count("*").over(by_key)).where("runs > 1").drop("runs")
        .withColumns({"copies": F.count("*").over(by_context), "first": first})
        .withColumn("contexts", F.count_if("first").over(by_key))
        .groupBy(*ROW).agg(F.collect_list(F.struct("start", "starts", "key", "copies", "contexts", "first")).alias("runs"))
    )
    found = scratch.keep(texts.join(company, ROW))

    copied = found.select(*ROW, F.inline("runs")).where("copies > 1").selectExpr(
        *ROW, "start", f"start + starts - 1 + {length} AS stop"
    )
    contexts = scratch.keep(found.mapInArrow(
        _contexts(length), "key long, doc_id long, text_key long, start int, copied boolean, contexts long, bytes binary"
    ))
    shared = (
        contexts.where(F.col("contexts") <= crowd).repartition("key").sortWithinPartitions("key")
        .mapInArrow(_shared_spans(length), SPANS)
    )
    strings = contexts.where(F.col("contexts") > crowd).mapInArrow(
        _single_strings(length), "key long, doc_id long, text_key long, start int, string long"
    )
    common = strings.groupBy("key", "string").count().where("count > 1").drop("count")
    crowded = strings.join(common, ["key", "string"]).selectExpr(*ROW, "start", f"start + {length} AS stop")
    spans = copied.union(shared).union(crowded).groupBy(*ROW).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return found.select(*ROW, "text").join(spans, ROW).mapInArrow(
        _without_spans, "doc_id long, text_key long, spans array<struct<start:int,stop:int>>, rest binary"
    )


def text_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes that each document loses with all 400-byte strings that also occur elsewhere, and a digest of the rest.

    A repeated row comes back as often as it is there, each with nothing left of its strings.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    lost = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    cut = repeated_text(docs).select(
        *ROW, lost.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("rest_sha256")
    ).dropDuplicates(ROW)
    whole = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text.cast("binary"), 256).alias("text_sha256"),
    )
    return whole.join(cut, ROW, "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("rest_sha256", "text_sha256").alias("kept_sha256"),
    )
