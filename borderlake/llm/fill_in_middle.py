"""Rearrange texts so that a language model learns to fill in a missing middle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borderlake.llm.text_batches import small_batches
from borderlake.sources.readers import table_path

# Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHUNK = 1 << 16


class BoundarySet:
    """The byte offsets at which a text may be cut: where each character starts, and the end.

    Offsets are kept by chunks of 65,536, each in the smallest of three containers: an
    array of places, a bitmap, or the starts and lengths of runs.  Cumulative
    cardinalities lead from the number of a boundary to its container.
    """

    def __init__(self, text: bytes):
        raw = np.frombuffer(text, np.uint8)
        self.containers = []
        for low in range(0, len(text) + 1, CHUNK):
            here = np.append((raw[low : low + CHUNK] & 0xC0) != 0x80, [True] if len(text) < low + CHUNK else []).astype(bool)
            self.containers.append(self._container(here))
        self.up_to = np.cumsum([size for size, _, _ in self.containers])

    @staticmethod
    def _container(here: np.ndarray) -> tuple[int, str, tuple[np.ndarray, ...]]:
        size = int(np.count_nonzero(here))
        edges = np.flatnonzero(np.diff(here, prepend=False, append=False))
        costs = {"run": 2 * len(edges), "array": 2 * size, "bitmap": CHUNK // 8}
        kind = min(costs, key=costs.get)
        if kind == "run":
            starts, lengths = edges[::2].astype(np.uint16), edges[1::2] - edges[::2]
            return size, kind, (starts, np.cumsum(lengths))
        if kind == "array":
            return size, kind, (np.flatnonzero(here).astype(np.uint16),)
        bits = np.packbits(here)
        return size, kind, (bits, np.cumsum(np.bitwise_count(bits), dtype=np.uint32))

    def __len__(self) -> int:
        return int(self.up_to[-1])

    def select(self, number: int) -> int:
        """Byte offset of boundary ``number``, counted from 0."""
        at = int(np.searchsorted(self.up_to, number, "right"))
        size, kind, parts = self.containers[at]
        number -= int(self.up_to[at]) - size
        if kind == "array":
            return at * CHUNK + int(parts[0][number])
        part = int(np.searchsorted(parts[1], number, "right"))
        before = int(parts[1][part - 1]) if part else 0
        if kind == "run":
            return at * CHUNK + int(parts[0][part]) + number - before
        return at * CHUNK + 8 * part + int(np.flatnonzero(np.unpackbits(parts[0][part : part + 1]))[number - before])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row, text, first, second`` to ``row, n, cuts, pieces``: the text in three, cut at two random places."""
    for whole in batches:
        for batch in small_batches(iter([whole]), "text"):
            sizes, cuts, pieces = [], [], []
            for text, *random in zip(*(batch.column(c).to_pylist() for c in ("text", "first", "second")), strict=True):
                text = text.encode()
                boundaries = BoundarySet(text)
                low, high = sorted(number % len(boundaries) for number in random)
                one, two = boundaries.select(low), boundaries.select(high)
                sizes.append(len(boundaries) - 1)
                cuts.append([low, high])
                pieces.append([text[:one].decode(), text[one:two].decode(), text[two:].decode()])
            columns = [pa.array(sizes, pa.int64()), pa.array(cuts, pa.list_(pa.int64())), pa.array(pieces, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n", "cuts", "pieces"])


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Every text of ``docs(doc_id, text)`` as a training text whose middle comes last.

    Two places between characters are drawn for each document.  They part the text into
    prefix, middle and suffix, each of which may be empty.  ``form`` says what was made of it:

    - ``psm``: prefix, suffix, middle, each behind its marker
    - ``spm``: suffix, prefix, middle, for ``suffix_first`` percent of the texts rearranged
    - ``plain``: the text as it is, for all but ``percent`` percent, and for texts that are
      empty or hold a marker

    Draws depend on ``seed`` and the id alone, so rows that share an id are cut by the same numbers.
    Null texts count as empty, and a null id draws like an empty one.  Other columns are ignored.
    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``; the lengths are in
    characters, and null for plain texts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def drawn(place: int) -> Column:
        return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")

    text = F.coalesce("text", F.lit(""))
    taken = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | taken | (drawn(2) % 100 >= percent), "plain")
        .when(drawn(3) % 100 < suffix_first, "spm").otherwise("psm")
    )
    rows = docs.select(F.struct("doc_id", form.alias("form")).alias("row"), text.alias("text"), drawn(0).alias("first"), drawn(1).alias("second"))
    schema = rows.select("row", F.lit(0).cast("long").alias("n"), F.array(F.lit(0).cast("long")).alias("cuts"), F.array(F.lit("")).alias("pieces")).schema
    prefix, middle, suffix = (F.col("pieces")[i] for i in range(3))
    output = (
        F.when(F.col("row.form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("row.form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(prefix, middle, suffix))
    )
    low, high = F.col("cuts")[0], F.col("cuts")[1]
    moved = F.col("row.form") != "plain"
    return rows.mapInArrow(_cut, schema).select(
        "row.doc_id", "n", "row.form", F.when(moved, low).alias("prefix_chars"), F.when(moved, high - low).alias("middle_chars"), output.alias("output")
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""

    def between(marker: str, end: str | None) -> Column:
        rest = F.substring_index(output, marker, -1)
        return F.substring_index(rest, end, 1) if end else rest

    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document was cut, with digests of the training text and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(table_path(source_dir, "documents")))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
