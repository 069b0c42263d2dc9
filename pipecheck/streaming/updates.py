"""A keyed table maintained by a stream: an update log read as the latest row per key.

Each micro-batch writes the rows it changed to ``<folder>/batch=<id>``. A replayed
micro-batch (after a failure or restart) overwrites its own folder with the same
rows, so the log is exactly-once without a transactional table format. Readers see,
per key, the row of the highest micro-batch. Only changed keys are written per batch,
so the cost of a micro-batch grows with its input, not with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_updates(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_log(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame | None:
    """Every logged row with its ``batch`` number, optionally only batches up to ``upto``."""
    try:
        log = spark.read.option("basePath", folder).parquet(folder)
    except AnalysisException:
        return None
    if upto is not None:
        log = log.filter(F.col("batch") <= upto)
    return log


def latest(spark: SparkSession, folder: str, keys: Sequence[str], upto: int | None = None) -> DataFrame | None:
    """The current table: per key, the row written by the highest micro-batch."""
    log = read_log(spark, folder, upto)
    if log is None:
        return None
    cols = [c for c in log.columns if c not in keys and c != "batch"]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch").alias("_row")).select(*keys, "_row.*")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
