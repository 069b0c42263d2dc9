"""Tables whose every version stays readable, changed file by file.

A version is a list of data files. A change looks up the files that hold its keys, rewrites those, and lists
the new files beside all others: a small correction of a large table reads one column of it and writes a
few files. Rows that are known to change again can be kept in files apart, so that several changes in a row,
however widely their keys are spread, write all other rows once at most. Data files are never changed or
removed, so any version can be read or restored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pipecheck.config import refuse_production
from pipecheck.operators.writers import merge_upsert

_LOG = "version int, label string, file string"


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``path`` on shared storage, with the schema of its rows and the most rows of a data file."""

    spark: SparkSession
    path: str
    schema: str
    key: str
    env: str = "staging"
    file_rows: int = 1_000_000

    def _log(self) -> DataFrame:
        """One row per version and data file; a version without rows has one with a null file."""
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.path}/versions")
        except AnalysisException:  # no version yet
            return self.spark.createDataFrame([], _LOG)

    def versions(self) -> dict[int, str]:
        """Version numbers with the labels they were written under."""
        return dict(sorted(map(tuple, self._log().select("version", "label").distinct().collect())))

    def files(self, version: int | None = None) -> list[str]:
        """Data files of a version, of the latest by default."""
        version = max(self.versions()) if version is None else version
        return sorted(r["file"] for r in self._log().filter((F.col("version") == version) & F.col("file").isNotNull()).collect())

    def read(self, version: int | None = None) -> DataFrame:
        return self.read_files(self.files(version))

    def read_files(self, files: list[str]) -> DataFrame:
        """The rows of some data files."""
        return self.spark.read.schema(self.schema).parquet(*map(unquote, files)) if files else self.spark.createDataFrame([], self.schema)

    def holding(self, keys: DataFrame, files: list[str]) -> set[str]:
        """Those of ``files`` that hold a row of one of the ``keys``."""
        if not files:
            return set()
        held = self.read_files(files).select(self.key, F.col("_metadata.file_path").alias("file"))
        return {r["file"] for r in held.join(keys.select(self.key), self.key, "left_semi").select("file").distinct().collect()}

    def sums(self, *columns: Column) -> DataFrame:
        """Each version's ``version, label`` and sums of ``columns``; a data file is read once, however many versions list it."""
        log = self._log()
        files = [r["file"] for r in log.filter("file is not null").select("file").distinct().collect()]
        names = [f"_{i}" for i in range(len(columns))]
        rows = self.read_files(files).select(
            (F.col("_metadata.file_path") if files else F.lit("")).alias("file"), *[c.alias(n) for c, n in zip(columns, names)])
        per_file = rows.groupBy("file").agg(*[F.sum(n).alias(n) for n in names])
        return log.join(per_file, "file", "left").groupBy("version", "label").agg(*[F.sum(n).alias(n) for n in names])

    def _commit(self, label: str, files: list[str], rows: DataFrame | None, apart: DataFrame | None = None) -> int:
        """Write ``rows`` to new files and list them with ``files`` as the next version, in one last write."""
        refuse_production(self.env)
        version = max(self.versions(), default=-1) + 1
        if rows is not None:
            data = f"{self.path}/data/version={version}-{abs(hash(label))}"
            if apart is None:
                # Files that cover a range of keys each: a later change then meets few of them.
                writer = rows.repartitionByRange(self.key).sortWithinPartitions(self.key).write
            else:
                named = apart.select(self.key).distinct().withColumn("_named", F.lit(True))
                writer = rows.join(named, self.key, "left").withColumn("_apart", F.col("_named").isNotNull()).drop("_named").write.partitionBy("_apart")
            writer.mode("overwrite").option("maxRecordsPerFile", self.file_rows).parquet(data)
            written = self.spark.read.schema(self.schema).parquet(data).select(F.col("_metadata.file_path").alias("file")).distinct()
            files = files + [r["file"] for r in written.collect()]
        log = self.spark.createDataFrame([(version, label, f) for f in files or [None]], _LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return version

    def create(self, rows: DataFrame, label: str = "", apart: DataFrame | None = None) -> int:
        """Write all ``rows`` as the next version, those with a key in ``apart`` to files of their own."""
        return self._commit(label, [], rows, apart)

    def restore(self, version: int) -> int:
        """Make the rows of an earlier version the next version; no data is written."""
        return self._commit(f"restore {version}", self.files(version), None)

    def adopt(self, table: DataFrame, label: str = "") -> int:
        """List the files of an existing Parquet ``table`` as the next version; no data is written, the files must stay."""
        # Named as ``change`` finds them; ``inputFiles`` spells the same paths differently.
        files = table.select(F.col("_metadata.file_path").alias("file")).distinct().collect()
        return self._commit(label, [r["file"] for r in files], None)

    def change(
        self, deleted: DataFrame | None, upserts: DataFrame | None, update_columns: Sequence[str] = (), label: str = "",
        within: list[str] | None = None, apart: DataFrame | None = None,
    ) -> int:
        """Remove the rows of the ``deleted`` keys and upsert ``upserts`` (one row per key), as ``merge_upsert`` does.

        Only files that hold one of these keys are read whole and rewritten; keys new to the table get new files.
        ``within`` names the only files that can hold them, if that is known. Rewritten rows with a key in ``apart``
        go to files of their own.
        """
        refuse_production(self.env)
        files, keys = self.files(), reduce(DataFrame.unionAll, [df.select(self.key) for df in (deleted, upserts) if df is not None])
        touched = self.holding(keys, files if within is None else within)
        rows = self.read_files(sorted(touched))
        if deleted is not None:
            rows = rows.join(deleted, self.key, "left_anti").select(*rows.columns)
        if upserts is not None:
            rows = merge_upsert(rows, upserts, [self.key], update_columns)
        changes = bool(touched) or (upserts is not None and not upserts.isEmpty())
        return self._commit(label, [f for f in files if f not in touched], rows if changes else None, apart)
