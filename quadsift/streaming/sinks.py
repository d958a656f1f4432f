"""Exactly-once storage for streaming results without a transactional table format.

``UpsertLog`` stores what an update-mode query emits: each micro-batch's
changed rows go to a folder named by batch id.  A batch replayed after a
restart recomputes the same rows from the same offsets and state, and adds
them to the same folder; since the current state of a key is its row from the
highest batch id, an identical second copy changes nothing.  Nothing is
ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class UpsertLog:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("append").parquet(f"{self.path}/batch_id={batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return fs.exists(jvm_path)

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """Latest row of every key (empty with ``schema`` before the first batch)."""
        if not self.exists(spark):
            return spark.createDataFrame([], schema)
        log = spark.read.parquet(self.path)
        latest = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return log.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r", "batch_id")

    def foreach_batch(self):
        return lambda df, batch_id: self.write_batch(df, batch_id)
