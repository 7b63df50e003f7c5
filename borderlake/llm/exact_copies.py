"""Find documents whose texts are equal apart from white space, by progressive refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderlake.sources.readers import table_path

# The characters that do not count when two texts are compared: blank, and U+0009 to U+000D.
WHITE_SPACE = " \t\n\u000b\f\r"


def exact_copies(docs: DataFrame, head: int = 64, slots: int = 1 << 20, every_digest: bool = False) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are compared in three steps, each only for rows that the step before
    left with company: by length, by a hash of the first ``head`` characters, and
    by the SHA-256 of the whole text.  What a step hands to the next is small
    whatever the input: the lengths that occur twice, then at most ``slots``
    hash slots, so both are broadcast and no text is shuffled.  Two texts in one
    slot only cost a digest.

    Of equal texts the row with the most characters stays, then the smallest id.
    Null counts as an empty text; empty texts are equal to each other.  Rows that
    repeat an id are rows of their own, and other columns are ignored.

    Returns ``doc_id, keep_id, group_size, kept, digest``; ``digest`` is null for
    texts that were told apart without one, unless ``every_digest`` is set.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", F.length(text).cast("long").alias("points"), F.translate(text, WHITE_SPACE, "").alias("bare")
    ).withColumn("size", F.length("bare"))

    sizes = rows.groupBy("size").count().where("count > 1").select("size", F.lit(True).alias("same_size"))
    slot = F.pmod(F.xxhash64("size", F.substring("bare", 1, head)), F.lit(slots))
    sized = rows.join(F.broadcast(sizes), "size", "left").withColumn("slot", F.when(F.col("same_size"), slot))
    heads = (
        sized.where("slot IS NOT NULL").groupBy("slot").count().where("count > 1")
        .select("slot", F.lit(True).alias("same_head"))
    )
    digest = F.sha2("bare", 256)
    told = sized.join(F.broadcast(heads), "slot", "left").select(
        "doc_id", "points", (digest if every_digest else F.when(F.col("same_head"), digest)).alias("digest"),
        F.coalesce("same_head", F.lit(False)).alias("shared"),
    )
    groups = (
        told.where("shared").groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("points"), "doc_id")).alias("first"))
        .where("group_size > 1")
        .select(F.col("digest").alias("key"), "group_size", F.col("first.doc_id").alias("keep_id"))
    )
    # Rows without company get a key of their own, so that they spread over all tasks.
    key = F.when(F.col("shared"), F.col("digest")).otherwise(F.col("doc_id").cast("string"))
    joined = told.withColumn("key", key).join(groups, "key", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "digest",
    )


def text_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: which one stays for its text, and the digest of the text without white space."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return exact_copies(docs, every_digest=True).withColumnRenamed("digest", "text_sha256")


# The same result in one pass of SQL.
TEXT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS points,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
), g AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY points DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY text_sha256) AS group_size
  FROM t
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM g
"""
