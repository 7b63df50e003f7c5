"""Tables that an operator writes once and reads again, in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from borderlake.session import ensure_checkpoint_dir


class Scratch:
    """A new folder for one call of one operator, under ``spark.checkpoint.dir``.

    ``keep`` writes a table there and reads it back, which cuts lineage: a lost
    executor costs a reread of files, not a rerun of the steps before.
    """

    def __init__(self, spark: SparkSession, operator: str):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{operator}-{uuid.uuid4().hex}"
        self.count = 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
