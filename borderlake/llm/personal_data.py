"""Find personal data in texts: sure patterns, and further spans that boosted trees select."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderlake.llm.scratch import Scratch
from borderlake.llm.text_batches import small_batches
from borderlake.sources.readers import table_path

# Kinds with a pattern of their own, then the kinds that only the trees add, in the order of reports.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("number", "secret")

# Thresholds for the scores of added kinds are whole parts of one.
SCORE_STEPS = 1000

EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match takes all digits it can, so none starts inside a run of digits.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9](?:[\x20().-]{0,2}[0-9]){3,}+")
VALUE = re.compile(r"[=:]\x20?[\"']?([^\s\"'=:]{8,}+)")
SECRET_NAME = re.compile(r"(?:token|secret|password|passwd|key)\W{0,3}$", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, looked for around each "@" so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and EMAIL_NAME.match(text[start - 1]):
            start -= 1
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """``kind, start, end, valid`` of all pattern matches; spans that are not valid only look like personal data."""
    for start, end in emails(text):
        yield "email", start, end, True
    for m in IP.finditer(text):
        yield "ip", *m.span(), all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        yield "card", *m.span(), 13 <= len(digits) <= 19 and passes_luhn(digits)
    for m in PHONE.finditer(text):
        yield "phone", *m.span(), 9 <= sum(c.isdigit() for c in m[0]) <= 15


def features(text: str, start: int, end: int) -> list[float]:
    """What a span looks like and what stands around it."""
    span, size = text[start:end], end - start
    counts, numerals = Counter(span), [c for c in span if c in "0123456789"]
    digits, letters = len(numerals), sum(c.isalpha() for c in span)
    before, after = text[max(0, start - 12) : start], text[end : end + 12]
    return [
        float(size), float(digits), digits / size, letters / size, float(len(counts)),
        -sum(n / size * math.log2(n / size) for n in counts.values()),
        float(sum(span.count(c) for c in " -")), float(span.count(".")), float(span.count("@")), float(span[0] == "+"),
        float(before[-1:] in "=:\"'" and before != ""), float(before[-1:].isalnum()), float(after[:1].isalnum()),
        float(sum(c.isdigit() for c in before)), float(sum(c.isdigit() for c in after)), float(passes_luhn("".join(numerals))),
    ]


class Taken:
    """Stretches of a text that hold sure personal data, joined where they overlap and kept in order."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts, self.ends = [], []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def around(self, start: int, end: int, least: int = 1) -> Iterator[tuple[int, int]]:
        """The parts of a span, ``least`` characters or longer, that lie outside."""
        at = bisect_right(self.ends, start)
        while start < end:
            stop = min(end, self.starts[at]) if at < len(self.starts) else end
            if stop - start >= least:
                yield start, stop
            start = self.ends[at] if at < len(self.ends) else end
            at += 1


def candidates(text: str) -> Iterator[tuple[str, int, int, bool | None, int | None, list[float]]]:
    """``kind, start, end, base, label, features`` of everything that may be personal data.

    A label says that a span is personal data (1) or not (0) for sure; where it is missing, the
    trees decide.  They learn from the labelled ones:

    - sure: card and phone numbers that pass their checks, and values named as secrets
    - sure not: short numbers, numbers as long as a card's that fail its check, and unnamed values with few digits
    - open: other long numbers, and unnamed values that look random

    A phone number stands once more without its plus, as an example of what to
    look for.  Its ``base`` is missing: it is for learning only.
    """
    sure = []
    for kind, start, end, valid in base_spans(text):
        if valid:
            sure.append((start, end))
            yield kind, start, end, True, 1, features(text, start, end)
            if kind == "phone":
                yield "number", start + 1, end, None, 1, features(text, start + 1, end)
    taken = Taken(sure)
    for m in NUMBER.finditer(text):
        if [*taken.around(*m.span())] == [m.span()]:
            digits = sum(c in "0123456789" for c in m[0])
            label = 0 if digits < 9 or 13 <= digits <= 19 else None
            yield "number", *m.span(), False, label, features(text, *m.span())
    for m in VALUE.finditer(text):
        named = SECRET_NAME.search(text, max(0, m.start() - 12), m.start())
        for start, end in taken.around(*m.span(1), 8):
            label = 1 if named else None if sum(c.isdigit() for c in text[start:end]) >= 3 else 0
            yield "secret", start, end, False, label, features(text, start, end)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.int32(), pa.list_(pa.float64())]
    names = ["kind", "start", "end", "base", "label", "features"]
    for batch in small_batches(batches, "text"):
        found = [(i, *c) for i, text in enumerate(batch.column("text").to_pylist()) for c in candidates(text)]
        rows, *columns = zip(*found, strict=True) if found else [[]] * 7
        ids = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "text_key")]
        yield pa.RecordBatch.from_arrays(
            [*ids, *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", "text_key", *names]
        )


def train_selector(found: DataFrame, precision: float = 0.95) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Boosted trees over labelled candidates, and for each kind the score from which on they are trusted.

    All labelled candidates are used.  A fifth of them, chosen by a hash of where they
    stand, is kept back from the trees; a threshold is the lowest score, in steps of a thousandth, at which
    ``precision`` of those of its kind above it are personal data.  Without both labels in both parts there
    is nothing to learn, and the result is None.
    """
    place = F.xxhash64("doc_id", "start", "end", "kind")
    rows = (
        found.where("label IS NOT NULL AND kind NOT IN ('email', 'ip')")
        .select("label", F.when(F.col("kind") == "secret", "secret").otherwise("number").alias("kind"),
                array_to_vector("features").alias("features"), (F.pmod(place, F.lit(5)) == 0).alias("kept_back"))
    )
    counts = {(r["kept_back"], r["label"]) for r in rows.groupBy("kept_back", "label").count().collect()}
    if len(counts) < 4:
        return None
    model = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=5).fit(rows.where("NOT kept_back"))
    step = F.floor(vector_to_array("probability")[1] * SCORE_STEPS).alias("step")
    judged = model.transform(rows.where("kept_back")).groupBy("kind", step).agg(F.count("*").alias("n"), F.sum("label").alias("right"))
    # At most one row per kind and step.
    return model, trusted_from([tuple(r) for r in judged.collect()], precision)


def trusted_from(judged: list[tuple[str, int, int, int]], precision: float) -> dict[str, float]:
    """For each kind the lowest score, at least a half, above which a share ``precision`` is right.

    ``judged`` has ``kind, step, n, right``: of ``n`` candidates whose score lies in a step, ``right`` are personal data.
    """
    thresholds = {}
    for kind in ADDED_KINDS:
        all_n, all_right, thresholds[kind] = 0, 0, 1.0
        for step, n, right in sorted((j[1:] for j in judged if j[0] == kind), reverse=True):
            all_n, all_right = all_n + n, all_right + right
            if all_right >= precision * all_n:
                thresholds[kind] = max(step / SCORE_STEPS, 0.5)
    return thresholds


def personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data, one row each: ``doc_id, text_key, kind, start, end, base``.

    E-mail addresses, IP addresses, card and phone numbers that pass their checks are
    always found (``base``), and so are values named as secrets.  Generators with high recall
    propose further numbers and values; boosted trees, trained on this corpus, select among them by form and
    context.  A corpus with too few examples to learn from has none of these.  Added spans do not overlap base spans.  Positions count characters, the
    end is exclusive; ``text_key`` is ``xxhash64(text)`` and tells rows apart that
    share an id.  Null and empty texts hold nothing.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").where("text <> ''")
    found = Scratch(docs.sparkSession, "personal-data").keep(texts.mapInArrow(
        _candidates, "doc_id long, text_key long, kind string, start int, end int, base boolean, label int, features array<double>"
    ))
    columns = ["doc_id", "text_key", "kind", "start", "end", "base"]
    sure = found.where("base OR NOT base AND label = 1").select(*columns)
    selector = train_selector(found)
    if selector is None:
        return sure
    model, thresholds = selector
    least = F.when(F.col("kind") == "secret", thresholds["secret"]).otherwise(thresholds["number"])
    undecided = found.where("NOT base AND label IS NULL").withColumn("features", array_to_vector("features"))
    return sure.union(model.transform(undecided).where(vector_to_array("probability")[1] >= least).select(*columns))


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind, a digest of the sure spans, and all spans."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    kinds = F.array(*map(F.lit, BASE_KINDS + ADDED_KINDS))
    place = F.struct(F.array_position(kinds, F.col("kind")).alias("order"), "start", "end", "kind", "base")
    spans = personal_data(docs).distinct().groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(place)).alias("found"))

    def listed(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(spans, ["doc_id", "text_key"], "left")
    rows = rows.withColumn("found", F.coalesce("found", F.array().cast(spans.schema["found"].dataType)))
    counts = [F.expr(f"CAST(size(filter(found, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}") for k in BASE_KINDS]
    return rows.select(
        "doc_id", *counts, F.sha2(listed(F.filter("found", lambda s: s["base"])), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
