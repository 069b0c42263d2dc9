"""Idempotent table writers.

Every writer refuses a production target first. Table data lives at an explicit
path (on shared storage) and may also be registered in the session catalog under a
``namespace.table`` name, so readers can use either.

A replace writes the new contents once, into a folder of their own, and only then
points the table's name at it. The old files stay as they are, so ``df`` may read the
table it replaces, no reader sees a half-written table, and a failed write leaves the
old table in use.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecheck.config import refuse_production


@dataclass(frozen=True)
class Target:
    """Where a table lives: a storage path, an optional catalog name and its environment."""

    path: str
    name: str | None = None
    env: str = "staging"


def _quote(name: str) -> str:
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def register(spark: SparkSession, target: Target) -> None:
    """Create the namespace if missing and point the catalog name at the target's path."""
    if not target.name:
        return
    parts = target.name.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote('.'.join(parts[:-1]))}")
    q = _quote(target.name)
    if spark.catalog.tableExists(target.name):
        if spark.catalog.getTable(target.name).tableType != "EXTERNAL":
            raise ValueError(f"{target.name} keeps its own files; only tables over a given path can be replaced")
        if spark.table(target.name).schema == spark.read.parquet(target.path).schema:
            spark.sql(f"ALTER TABLE {q} SET LOCATION '{target.path}'")
            spark.sql(f"REFRESH TABLE {q}")
            return
        spark.sql(f"DROP TABLE {q}")  # the name only: the files of an external table stay
    spark.catalog.createTable(target.name, path=target.path, source="parquet")


def write_version(df: DataFrame, target: Target) -> Target:
    """Write ``df`` as a new version of the table; its readers see it once ``register`` points the name there."""
    refuse_production(target.env)
    version = replace(target, path=f"{target.path}/version-{uuid.uuid4().hex[:12]}")
    df.write.parquet(version.path)
    return version


def replace_table(df: DataFrame, target: Target) -> DataFrame:
    """Replace the table with ``df``; running it again with the same input changes nothing.

    Each call writes one new version folder below ``target.path`` and returns the table
    read from it. The catalog name, if any, moves to that folder after the write.
    """
    version = write_version(df, target)
    register(df.sparkSession, version)
    return df.sparkSession.read.parquet(version.path)


def append_table(df: DataFrame, target: Target) -> DataFrame:
    """Create the namespace and table if missing, then append ``df``.

    Existing files are never touched. A second append of the same rows duplicates
    them: an append is not rerunnable.
    """
    refuse_production(target.env)
    spark = df.sparkSession
    if target.name and not spark.catalog.tableExists(target.name):
        parts = target.name.split(".")
        if len(parts) > 1:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote('.'.join(parts[:-1]))}")
        spark.catalog.createTable(target.name, path=target.path, source="parquet", schema=df.schema)
    if target.name:  # the table may live elsewhere than at ``target.path``
        df.select(*spark.table(target.name).columns).write.insertInto(target.name)
        return spark.table(target.name)
    df.write.mode("append").parquet(target.path)
    return spark.read.parquet(target.path)


def write_partitioned(df: DataFrame, target: Target, partition_by: Sequence[str]) -> DataFrame:
    """Replace the whole table with ``df``, partitioned by ``partition_by``.

    Rows are first brought together by partition value, large values split over several
    tasks, so a partition gets a few files however many tasks computed its rows. Unlike
    ``replace_table`` this writes in place, as later partition overwrites need one folder:
    after a failed write the table is incomplete until the write is repeated.
    """
    refuse_production(target.env)
    df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(target.path)
    return df.sparkSession.read.schema(df.schema).parquet(target.path)  # an empty table has no files to tell it


def overwrite_partitions(df: DataFrame, target: Target, partition_by: Sequence[str]) -> DataFrame:
    """Rewrite only the partitions present in ``df``; all other partitions' files stay untouched.

    Uses Spark's dynamic partition overwrite. ``df`` must not read from ``target``.
    """
    refuse_production(target.env)
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(target.path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(target.path)


class MergeSourceError(ValueError):
    """Raised when a merge source has a null key or two rows for one key."""


def merge_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], update_columns: Sequence[str], check_source: bool = True
) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``keys`` (as a new DataFrame, not written).

    Target rows whose key matches a source row keep every column but take the
    source's non-null values of ``update_columns``; all other target rows stay as they
    are, duplicates included. Source rows whose key is in no target row are added,
    with the target's other columns null. ``source`` must hold one row per key with
    no null keys; with ``check_source`` that is verified first (one aggregation over
    the source) and a :class:`MergeSourceError` is raised otherwise.
    """
    if check_source:
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        bad = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter((F.col("_n") > 1) | null_key)
        if not bad.isEmpty():
            raise MergeSourceError("merge source has null or repeated keys")
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in update_columns]).withColumn("_src", F.lit(True))
    joined = target.join(src, list(keys), "left")
    updated = joined.select(
        *[
            (F.coalesce(F.col(f"_src_{c}"), F.col(c)).alias(c) if c in update_columns else F.col(c))
            for c in target.columns
        ]
    )
    # Only keys that the source names matter here, so the target's other keys never shuffle.
    tkeys = target.select(*keys).join(source.select(*keys), list(keys), "left_semi").distinct()
    inserts = source.join(tkeys, list(keys), "left_anti").select(
        *[
            (F.col(c) if c in keys or c in update_columns else F.lit(None).cast(target.schema[c].dataType)).alias(c)
            for c in target.columns
        ]
    )
    return updated.unionByName(inserts)
