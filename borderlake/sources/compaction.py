"""Merge the small files that month-by-month loading leaves in a lake table.

Only partition folders that hold more files than their size calls for are rewritten.
Their new version is written in full beside the table and held against the old one;
then folder after folder changes places with it.  A folder moves out before the new one
moves in, and where a run was stopped in between, the next one moves the old one back:
no stop loses or doubles a row.  Readers should wait until a run has ended.  The replaced
files stay under ``_compacted`` in the lake for the user to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borderlake.schemas import TableSpec
from borderlake.sources import lake

TARGET_BYTES = 128 << 20


class Folders:
    """Moves and lists folders of any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.fs.exists(self.path(path))

    def inside(self, path: str) -> list[str]:
        """Names of the folders in ``path``, in order."""
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(self.path(path)) if s.isDirectory())

    def leaves(self, path: str, below: str = "") -> list[str]:
        """Relative paths of the partition folders under ``path`` that hold files."""
        names = [n for n in self.inside(f"{path}/{below}" if below else path) if "=" in n]
        if not names:
            return [below] if below else []
        return [leaf for n in names for leaf in self.leaves(path, f"{below}/{n}" if below else n)]

    def encoded(self, path: str) -> str:
        """``path`` as it stands in the ``_metadata`` of rows read from it."""
        return self.path(path).toUri().toString()

    def move(self, source: str, target: str) -> None:
        self.fs.mkdirs(self.path(target).getParent())
        if not self.fs.rename(self.path(source), self.path(target)):
            raise OSError(f"could not move {source} to {target}")


def restore_stopped(folders: Folders, table: str, runs: str) -> int:
    """Move back what a stopped run had moved out of ``table`` without putting the new version in its place."""
    moved = 0
    for run in reversed(folders.inside(runs)):
        for leaf in folders.leaves(f"{runs}/{run}/old"):
            if not folders.exists(f"{table}/{leaf}"):
                folders.move(f"{runs}/{run}/old/{leaf}", f"{table}/{leaf}")
                moved += 1
    return moved


def _content(rows: DataFrame) -> tuple:
    """A count and checksums that no reordering changes, and a lost, doubled or altered row does."""
    mixed = F.xxhash64(*[part for c in rows.columns for part in (F.col(c), F.col(c).isNull())])
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(mixed.cast("decimal(20,0)")), F.bit_xor(F.xxhash64(mixed))).first())


def _folder(path: str) -> Column:
    """The folder of a file path."""
    return F.expr(f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)")


def compact_table(
    spark: SparkSession, root: str, spec: TableSpec, partition_by: list[str] | None = None, target_bytes: int = TARGET_BYTES
) -> tuple[int, int]:
    """Merge the files of one lake table; returns how many data files it had and has.

    A partition of less than ``target_bytes`` becomes one file, and none gets more files than it had.
    Sizes come from the file listing, so no file of a folder that stays is opened, and merged
    rows are written as they come, so a task does not hold those of a whole file.
    """
    table = lake.table_location(root, spec.name)
    runs = f"{root.rstrip('/')}/_compacted/{spec.name}"
    columns = partition_by or [spec.partition_by]
    folders = Folders(spark, root)
    restore_stopped(folders, table, runs)

    def files() -> DataFrame:
        return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table).select("path", "length")

    sizes = files().groupBy(_folder("path").alias("folder")).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    sizes = sizes.withColumn("wanted", F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1))).persist()
    before = sizes.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]
    # A row per folder to rewrite, which is also what has to be moved.
    plan = [(r["folder"], r["wanted"]) for r in sizes.where("files > wanted").collect()]
    sizes.unpersist()
    if not plan:
        return before, before
    start = len(plan[0][0].rsplit(f"/{spec.name}.parquet/", 1)[0]) + len(f"/{spec.name}.parquet/")
    leaves = [folder[start:] for folder, _ in plan]
    run = f"{runs}/{len(folders.inside(runs)):06d}"
    rows = spark.read.schema(spec.schema).option("basePath", table).parquet(*[f"{table}/{leaf}" for leaf in leaves])
    parts = spark.createDataFrame(
        [(folders.encoded(folder), i, wanted) for i, (folder, wanted) in enumerate(plan)], "folder string, part int, wanted long")
    place = F.pmod(F.xxhash64("file_path", "row_index"), F.col("wanted"))
    named = rows.select("*", "_metadata.file_path", "_metadata.row_index").withColumn("folder", _folder("file_path"))
    dealt = named.join(F.broadcast(parts), "folder").select(*spec.columns, "part", place.alias("place")).repartition("part", "place")
    with lake.unsorted_writes(spark):
        dealt.select(*spec.columns).write.partitionBy(*columns).parquet(f"{run}/new")
    new = spark.read.schema(spec.schema).option("basePath", f"{run}/new").parquet(f"{run}/new")
    if _content(rows.select(*spec.columns)) != _content(new.select(*spec.columns)):
        raise RuntimeError(f"the rewritten files of {spec.name} differ from the old ones; the table is as it was")
    for leaf in leaves:
        folders.move(f"{table}/{leaf}", f"{run}/old/{leaf}")
        folders.move(f"{run}/new/{leaf}", f"{table}/{leaf}")
    return before, files().count()
