"""Declared schemas of the platform's raw tables and readers that use them.

Reading with a declared schema avoids inference, lets Parquet prune columns, and
fails fast when a landed file drifts from the contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS, _B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "raw_sales": _schema(
        ("sale_id", _L), ("user_id", _L), ("amount", _D), ("currency", _S), ("channel", _S),
        ("sale_ts", _TS), ("loaded_at", _TS), ("batch_id", _L), ("source_file", _S), ("note", _S),
    ),
    "user_accounts": _schema(
        ("user_id", _L), ("country_code", _S), ("segment", _S), ("created_at", _TS),
        ("is_test_account", _B),
    ),
    "sale_corrections": _schema(
        ("correction_id", _L), ("sale_id", _L), ("action", _S), ("amount", _D), ("user_id", _L),
        ("corrected_at", _TS), ("reason", _S),
    ),
    "spec_files": _schema(("path", _S), ("content", _S), ("modified_at", _TS)),
    "runbook_files": _schema(("path", _S), ("content", _S), ("modified_at", _TS)),
    "manifest_files": _schema(
        ("manifest_id", _L), ("project", _S), ("generated_at", _TS), ("content", _S),
    ),
    "asset_owners": _schema(("uid", _S), ("owner", _S), ("updated_at", _TS)),
    "incidents": _schema(
        ("issue_id", _S), ("run_id", _S), ("trace_url", _S), ("error_log", _S),
        ("pipeline_code", _S), ("file_path", _S), ("schema_info", _S), ("runbook", _S),
        ("diagnosis", _S), ("opened_at", _TS), ("target_env", _S), ("manifest_id", _L),
    ),
    "fix_attempts": _schema(
        ("run_id", _S), ("attempt_no", _I), ("proposed_fix", _S), ("test_result", _S),
        ("semantic_result", _S), ("finished_at", _TS),
    ),
    "run_steps": _schema(
        ("run_id", _S), ("step_no", _I), ("node", _S), ("recorded_at", _TS), ("attempts", _I),
        ("status", _S), ("tier", _S), ("test_result", _S), ("semantic_result", _S),
        ("blast_radius", _L), ("pr_url", _S),
    ),
}

SALES_COLUMNS = [f.name for f in SCHEMAS["raw_sales"].fields]


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a stream of Parquet files, declared schema, no inference.

    The table may be one file or a folder of files. The file stream source needs a
    folder or a glob, so the location is given as a one-character glob that matches
    exactly ``<name>.parquet``, file or folder alike.
    """
    location = table_path(data_dir, name)
    return spark.readStream.schema(SCHEMAS[name]).parquet(location[:-1] + "[" + location[-1] + "]")
