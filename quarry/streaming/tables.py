"""A table updated in place by streaming micro-batches.

Each micro-batch writes a full new version of the table under ``version=<batch id>`` and then
appends its batch id to a commit log; readers see the latest committed version. A batch that is
re-run after a failure overwrites its own version, so no batch is applied twice, and the
streaming checkpoint guarantees no input file is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import exists


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def latest_version(self, below: int | None = None) -> int | None:
        if not exists(self.spark, self._commits):
            return None
        log = self.spark.read.schema("batch_id BIGINT").parquet(self._commits)
        if below is not None:
            log = log.where(F.col("batch_id") < below)
        return log.agg(F.max("batch_id")).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={version}")

    def write_version(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch_id BIGINT").write.mode("append").parquet(self._commits)

    def previous(self, batch_id: int) -> DataFrame:
        return self.read(self.latest_version(below=batch_id))
