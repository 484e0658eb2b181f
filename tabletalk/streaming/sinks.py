"""Exactly-once outputs for streaming aggregates.

Each micro-batch stores its rows under ``<table>/batch_id=<n>``, replacing that folder, so a
micro-batch that is replayed after a failure rewrites the same folder instead of appending
twice.  How the rows of several batches combine is up to the job: the first row of every key,
or the sum of changes.  Every so many batches the writer combines all of them into a snapshot
(``<table>-snapshot``, published in one step).  Readers take the snapshot and only the batches
after it, so reading does not slow down with age; folders up to the snapshot's batch may be
removed by the storage's retention rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabletalk.sources import versions

SNAPSHOT_EVERY = 20


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def batch_log_writer(table_path: str, combine: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs each batch; ``combine`` takes and returns logged rows."""
    table_path = table_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            combined = combine(read_batch_log(batch.sparkSession, table_path, batch.schema))
            versions.publish(combined.select(*batch.columns, F.lit(batch_id).cast("long").alias("batch_id")),
                             f"{table_path}-snapshot")
    return write


def read_batch_log(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The snapshot's rows and those of later batches, with their ``batch_id`` (empty before the first)."""
    table_path = table_path.rstrip("/")
    full = StructType([StructField(f.name, f.dataType) for f in schema.fields] + [StructField("batch_id", LongType())])
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], full)
    log = spark.read.schema(full).parquet(table_path)
    snapshot = versions.current(spark, f"{table_path}-snapshot")
    if snapshot is None:
        return log
    through = snapshot.agg(F.max("batch_id")).first()[0]
    return log if through is None else snapshot.select(*log.columns).union(log.filter(F.col("batch_id") > through))
