"""Streaming jobs: running counts, record dedupe and a fact merge, all restartable.

Each job reads a folder of delivered Parquet files as a file stream under the
declared schema, keeps its progress in a checkpoint folder, and by default
runs with ``availableNow``: it processes every file not yet seen, then stops.
Starting it again resumes from the checkpoint, so no file is lost or counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borderlake.operators.labels import PORT_LIST, label_list
from borderlake.operators.modeling import fact_columns
from borderlake.schemas import ADMISSIONS_SCHEMA, I94_FACT


def read_delivered(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int = 1000) -> DataFrame:
    """Admission files in ``folder`` matching ``file_glob``, as a stream under the declared schema.

    A match may be a file or a folder of part files.
    """
    return (
        spark.readStream.schema(ADMISSIONS_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{folder.rstrip('/')}/{file_glob}")
    )


def _run(writer, once: bool = True):
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def arrival_counts(
    spark: SparkSession, folder: str, labels: DataFrame, target: str, checkpoint: str,
    file_glob: str = "*.parquet", once: bool = True,
):
    """Keep running record counts per file month and port in the Parquet table ``target``.

    The port code is trimmed and upper-cased before counting.  The counts
    live in the stream's state; every batch rewrites ``target`` with the
    current totals and their port names (a small table: months x ports).
    """
    stream = read_delivered(spark, folder, file_glob)
    counts = stream.groupBy(
        F.col("i94yr").try_cast("int").alias("file_year"),
        F.col("i94mon").try_cast("int").alias("file_month"),
        F.upper(F.trim("i94port")).alias("port_code"),
    ).agg(F.count(F.lit(1)).alias("records"))
    names = label_list(labels, PORT_LIST).select(F.col("code").alias("__code"), F.col("label").alias("port_name"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        named = batch.join(F.broadcast(names), batch["port_code"] == names["__code"], "left")
        named.select("file_year", "file_month", "port_code", "port_name",
                     F.col("records").cast("bigint")).write.mode("overwrite").parquet(target)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)


def dedupe_records(
    spark: SparkSession, folder: str, target: str, checkpoint: str,
    file_glob: str = "*.parquet", once: bool = True,
):
    """Append each distinct record (all 28 values) to ``target`` once, across restarts.

    The stream's state store remembers every record seen; the Parquet file
    sink commits each batch exactly once.
    """
    stream = read_delivered(spark, folder, file_glob)
    writer = (
        stream.dropDuplicates()
        .writeStream.format("parquet").outputMode("append")
        .option("path", target).option("checkpointLocation", checkpoint)
    )
    return _run(writer, once)


def _latest_per_cicid(df: DataFrame) -> DataFrame:
    """One row per cicid: the latest (year, i94_month); ties go to the smallest row."""
    rest = [c for c in I94_FACT.columns if c not in ("cicid", "year", "i94_month")]
    order = [F.col("year").desc_nulls_last(), F.col("i94_month").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]
    w = Window.partitionBy("cicid").orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def current_version(spark: SparkSession, target: str, before: int | None = None) -> str | None:
    """Folder of the newest committed version of a merged table (optionally older than ``before``)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        version = int(name[2:])
        if before is not None and version >= before:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")) and (best is None or version > best):
            best = version
    return None if best is None else f"{target.rstrip('/')}/v={best}"


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged fact table as of its last committed version."""
    path = current_version(spark, target)
    if path is None:
        return spark.createDataFrame([], I94_FACT.schema)
    return spark.read.schema(I94_FACT.schema).parquet(path).select(*I94_FACT.columns)


def upsert_fact(
    spark: SparkSession, folder: str, target: str, checkpoint: str,
    file_glob: str = "*.parquet", once: bool = True,
):
    """Merge streamed records into a fact keyed by cicid; the latest file month wins.

    Records are mapped to fact columns as the fact builder does, without its
    cleaning filter.  Batch ``b`` merges into the newest version older than
    ``b`` and writes version ``b``; a version counts once its write has
    committed, so a batch replayed after a stop rebuilds the same version.
    """
    stream = read_delivered(spark, folder, file_glob)
    mapped = stream.select(*fact_columns(stream))

    def merge(batch: DataFrame, batch_id: int) -> None:
        base = current_version(spark, target, before=batch_id)
        rows = batch
        if base is not None:
            rows = spark.read.schema(I94_FACT.schema).parquet(base).select(*I94_FACT.columns).unionByName(batch)
        _latest_per_cicid(rows).write.mode("overwrite").parquet(f"{target.rstrip('/')}/v={batch_id}")

    writer = mapped.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, once)
