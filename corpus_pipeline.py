"""Turn raw documents into token ids for training a language model, in five stages.

    from corpus_pipeline import run
    run(spark, "hdfs:///landing/texts").write.parquet("hdfs:///tokens")

The folder holds ``documents.parquet`` (doc_id, text, source, and any other columns)
and ``labels.parquet`` (doc_id, toxic), from which the toxicity stage learns.  Every
stage takes all documents that the one before kept, and its result is written to the
cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderlake.llm import byte_bpe, line_templates, near_copies, source_mix, toxicity
from borderlake.llm.scratch import Scratch
from borderlake.sources.readers import table_path


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars``, where there is one, brought up to date."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*[docs[c] for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the grammar learned from the labelled ones does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    grammar = toxicity.learn_grammar(toxicity.labelled_examples(docs, labels))
    return toxicity.without_toxic(docs, grammar)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document has; a document of which nothing is left goes."""
    # Other columns travel in one, so that none is taken for a count of lines.
    others = F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others")
    rest = line_templates.drop_recurring_lines(docs.select("doc_id", "text", others))
    left = rest.where("n_dropped = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    return _with_length(left.select("text", "others.*"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    copies = near_copies.near_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return source_mix.mixed_documents(docs)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded_sha256``: packed token ids, and a digest of what they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_and_decode(docs, ranks).select(
        "doc_id", F.expr("CAST(octet_length(ids) / 4 AS BIGINT)").alias("n_tokens"), "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_targets),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
