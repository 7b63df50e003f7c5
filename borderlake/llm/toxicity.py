"""Score texts for toxicity with a weighted grammar of insults, threats and their contexts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderlake.llm.scratch import Scratch
from borderlake.llm.text_batches import small_batches
from borderlake.sources.readers import table_path

# Words that give an insult or a threat its meaning; insults themselves are learned from labelled texts.
TARGETS = "you your he she they them him her people everyone du ihr sie tu vous ils ellos usted vosotros"
NEGATIONS = "not no never isn aren don doesn nicht kein keine pas jamais nunca"
REPORTS = "said says called wrote quoted claimed reported alleged sagte schrieb nannte dit dijo"
THREATS = "kill murder shoot stab strangle behead lynch rape"

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;\n]")

# The grammar works on clauses written as one letter per word: i insult, h threat, t target,
# n negation, r report, "." any other.  Each rule rewrites what it matches, in this order.
REWRITES = [
    (re.compile(r"(?<=n)(\.{0,2})[ih]"), r"\1d"),  # denied: a negation up to two words before
    (re.compile(r"(?<=r)([^ih]*)[ih]"), r"\1q"),  # quoted: what someone is said to have said
    (re.compile(r"(?<=t)(\.{0,3})i|i(?=\.{0,3}t)"), r"\1a"),  # an insult aimed at someone
    (re.compile(r"h(?=\.{0,3}t)"), "k"),  # a threat against someone
]
WEIGHTS = {"i": 1.0, "a": 1.5, "k": 2.0, "h": 0.3, "d": 0.6, "q": 0.6}


@dataclass(frozen=True)
class Grammar:
    """Word beginnings that mark insults, with weights, and the line that turns a text's weight into a probability."""

    insults: dict[str, float]
    slope: float = 2.0
    intercept: float = -2.0


class Scorer:
    """Sums the weights of all clauses of a text that the grammar matches."""

    def __init__(self, grammar: Grammar):
        self.insults = grammar.insults
        self.kinds = {w: k for k, words in (("t", TARGETS), ("n", NEGATIONS), ("r", REPORTS), ("h", THREATS)) for w in words.split()}
        self.triggers = ahocorasick.Automaton()
        self.lengths = sorted({len(i) for i in grammar.insults})
        for word in (*grammar.insults, *THREATS.split()):
            self.triggers.add_word(word, len(word))
        if len(self.triggers):
            self.triggers.make_automaton()

    def insult(self, word: str) -> float:
        return next((self.insults[word[:n]] for n in self.lengths if word[:n] in self.insults), 0.0)

    def weight(self, text: str) -> float:
        text, done, total = text.lower(), 0, 0.0
        for last, size in self.triggers.iter(text):
            start = last - size + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            begin = max(done, *(text.rfind(mark, done, start) + 1 for mark in ".!?;\n"))
            end = CLAUSE_END.search(text, start)
            done = end.end() if end else len(text)
            words = WORD.findall(text, begin, done)
            strength = [self.insult(w) for w in words]
            letters = "".join("i" if s else self.kinds.get(w, ".") for w, s in zip(words, strength, strict=True))
            for pattern, output in REWRITES:
                letters = pattern.sub(output, letters)
            total += sum(WEIGHTS.get(x, 0.0) * (s or 1.0) for x, s in zip(letters, strength, strict=True))
        return total


def _weights(grammar: Grammar):
    """Arrow batches of ``row, text`` to ``row, weight``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(grammar)
        for batch in small_batches(batches, "text"):
            weights = [scorer.weight(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(weights, pa.float64())], ["row", "weight"])

    return run


def text_weights(docs: DataFrame, grammar: Grammar, column: str = "doc_id") -> DataFrame:
    """``column, weight`` for every row of ``docs``."""
    rows = docs.select(F.struct(column).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    schema = rows.select("row", F.lit(0.0).alias("weight")).schema
    return rows.mapInArrow(_weights(grammar), schema).select(f"row.{column}", "weight")


def _fit_line(weights: np.ndarray, toxic: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one number, by Newton's steps."""
    x, beta = np.column_stack((weights, np.ones(len(weights)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - ridge * beta
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def learn_grammar(examples: DataFrame, evidence: float = 12.0) -> Grammar:
    """Learn insults from ``examples(doc_id, text, toxic)``, some thousands as ``labelled_examples`` gives them.

    A word beginning of three to ten letters counts as an insult if texts that hold
    it are toxic so much more often than others that chance would need ``evidence``
    nats.  Of beginnings that contain each other the one with most evidence stays,
    and it weighs the more the fewer clean texts hold it.
    Rows without a text or label teach nothing; without any toxic example only threats are known.
    """
    used = examples.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", "toxic")
    counts = {int(r["toxic"] > 0): r["n"] for r in used.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).agg(F.count("*").alias("n")).collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return Grammar({})
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    starts = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(3), F.greatest(F.lit(3), F.least(F.lit(10), F.length(w)))), lambda n: w.substr(F.lit(1), n))))
    share = toxic / (toxic + clean)
    precision = F.expr("(yes + 0.5D) / (yes + no + 1)")
    strength = F.col("yes") * F.log(precision / share) + F.col("no") * F.log((1 - precision) / (1 - share))
    strong = (
        used.select("toxic", F.explode(F.array_distinct(starts)).alias("start")).where("length(start) >= 3")
        .groupBy("start").agg(F.count_if(F.col("toxic") > 0).alias("yes"), F.count_if(F.col("toxic") <= 0).alias("no"))
        .withColumns({"precision": precision, "strength": strength}).where(f"precision > 0.6 AND strength >= {evidence}")
        .orderBy(F.desc("strength"), F.desc(F.length("start")), "start").select("start", "precision").collect()
    )
    insults: dict[str, float] = {}
    for start, precise in strong:
        if not any(start.startswith(i) or i.startswith(start) for i in insults):
            insults[start] = 2 * precise - 1
    grammar = Grammar(insults)
    seen = text_weights(used.select(F.struct(F.col("toxic").cast("int").alias("toxic")).alias("label"), "text"), grammar, "label")
    rows = seen.select("label.toxic", "weight").collect()
    slope, intercept = _fit_line(np.array([r["weight"] for r in rows]), np.array([float(r["toxic"] > 0) for r in rows]))
    return Grammar(grammar.insults, max(slope, 0.0), intercept)


def probability(weight, grammar: Grammar):
    """Toxicity between 0 and 1 for a text's weight."""
    return 1 / (1 + F.exp(-(weight * grammar.slope + grammar.intercept)))


def held_out(doc_id):
    """Whether a document is kept back from learning: a quarter of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_examples(docs: DataFrame, labels: DataFrame, most: int = 8000) -> DataFrame:
    """Texts with their label, of at most ``most`` labelled documents, without those kept back.

    Which ones are used depends on their ids alone.  The ids are picked first and sent to
    the documents, so only the texts picked are moved; they are stored, for later steps.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    return Scratch(docs.sparkSession, "toxicity-examples").keep(texts.join(F.broadcast(picked), "doc_id"))


def toxicity_scores(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, by a grammar learned from the labelled ones that are not kept back."""
    docs, labels = (spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "labels"))
    grammar = learn_grammar(labelled_examples(docs, labels))
    score = probability(F.col("weight"), grammar)
    return text_weights(docs, grammar).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, grammar: Grammar, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns.

    Texts in which the grammar matches nothing stay, null and empty ones too, whatever share of the labels is toxic.
    """
    rows = docs.select(F.struct(F.struct("*").alias("whole")).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    scored = rows.mapInArrow(_weights(grammar), rows.select("row", F.lit(0.0).alias("weight")).schema)
    return scored.where((F.col("weight") == 0) | (probability(F.col("weight"), grammar) < threshold)).select("row.whole.*")
