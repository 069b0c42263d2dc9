"""Check specs: one YAML file per issue, ``config/checks/<issue_id>.yaml`` or ``.yml``.

The YAML text is decoded on the executors with ``mapInPandas`` (the only place the
package runs Python per row); every file yields a row with a status instead of an
exception, so one bad spec never fails the batch. ``.yaml`` wins over ``.yml``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipecheck.operators.checks import DEFAULT_TOLERANCE

SPEC_PATH = r"^config/checks/([^/]+)\.(yaml|yml)$"

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("issue_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("catalog", T.StringType()),
        T.StructField("key_columns", T.ArrayType(T.StringType())),
        T.StructField("sum_columns", T.ArrayType(T.StringType())),
        T.StructField("baseline_row_count", T.LongType()),
        T.StructField("row_count_tolerance", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


def _is_number(v: object) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _str_list(v: object) -> list[str] | None:
    if v is None:
        return []
    if isinstance(v, list):
        return [str(x) for x in v if x is not None]
    return None


def parse_spec(text: str | None) -> dict:
    """Decode one spec's YAML text into the typed fields and a status.

    ``empty``: no YAML value (blank or comments only). ``malformed``: does not parse,
    is not a mapping, lacks ``iceberg_table``, has a non-numeric baseline or tolerance,
    or lists columns that are not a list. Else ``ok``.
    """
    import yaml

    out = {k: None for k in ("status", "table_name", "catalog", "key_columns", "sum_columns",
                             "baseline_row_count", "row_count_tolerance", "error")}
    try:
        doc = yaml.safe_load(text) if text is not None else None
    except Exception as exc:  # any YAML error is a malformed spec
        out.update(status="malformed", error=f"yaml: {exc}")
        return out
    if doc is None:
        out.update(status="empty", error="spec holds no value")
        return out
    if not isinstance(doc, dict):
        out.update(status="malformed", error="spec is not a mapping")
        return out
    table = doc.get("iceberg_table")
    if table is None:
        out.update(status="malformed", error="iceberg_table is missing")
        return out
    baseline = doc.get("baseline_row_count")
    if "baseline_row_count" in doc and baseline is not None and not _is_number(baseline):
        out.update(status="malformed", error="baseline_row_count is not a number")
        return out
    tolerance = doc.get("row_count_tolerance", DEFAULT_TOLERANCE)
    if "row_count_tolerance" in doc and not _is_number(tolerance):
        out.update(status="malformed", error="row_count_tolerance is not a number")
        return out
    keys, sums = _str_list(doc.get("key_columns")), _str_list(doc.get("sum_columns"))
    if keys is None or sums is None:
        out.update(status="malformed", error="key_columns and sum_columns must be lists")
        return out
    if baseline is not None and isinstance(baseline, float) and not math.isfinite(baseline):
        out.update(status="malformed", error="baseline_row_count is not a finite number")
        return out
    catalog = doc.get("catalog")
    out.update(
        status="ok",
        table_name=str(table),
        catalog=None if catalog is None else str(catalog),
        key_columns=keys,
        sum_columns=sums,
        baseline_row_count=None if baseline is None else int(baseline),
        row_count_tolerance=float(tolerance),
    )
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for issue_id, path, content in zip(pdf["issue_id"], pdf["path"], pdf["content"]):
            rec = parse_spec(content)
            rec["issue_id"], rec["path"] = issue_id, path
            rows.append(rec)
        yield pd.DataFrame(rows, columns=PARSED_SCHEMA.fieldNames())


def spec_catalog(spec_files: DataFrame) -> DataFrame:
    """One typed spec row per issue id, with ``status`` ok, empty or malformed.

    Columns: issue_id, path, status, table_name, catalog, key_columns, sum_columns,
    baseline_row_count, row_count_tolerance, error.
    """
    files = (
        spec_files.select("path", "content")
        .withColumn("issue_id", F.regexp_extract("path", SPEC_PATH, 1))
        .withColumn("ext", F.regexp_extract("path", SPEC_PATH, 2))
        .filter(F.col("ext") != "")
    )
    # .yaml beats .yml for the same issue id.
    rank = Window.partitionBy("issue_id").orderBy(F.when(F.col("ext") == "yaml", 0).otherwise(1))
    chosen = files.withColumn("_r", F.row_number().over(rank)).filter("_r = 1").select("issue_id", "path", "content")
    return chosen.mapInPandas(_parse_batches, PARSED_SCHEMA)


def duplicate_spec_files(spec_files: DataFrame) -> DataFrame:
    """Issues with both a ``.yaml`` and a ``.yml`` spec: which is used, which ignored, and if they differ."""
    files = spec_files.select(
        F.regexp_extract("path", SPEC_PATH, 1).alias("issue_id"),
        F.regexp_extract("path", SPEC_PATH, 2).alias("ext"),
        "path",
        "content",
    ).filter(F.col("ext") != "")
    yaml_ = files.filter(F.col("ext") == "yaml").select(
        "issue_id", F.col("path").alias("used_path"), F.col("content").alias("_used"))
    yml = files.filter(F.col("ext") == "yml").select(
        "issue_id", F.col("path").alias("ignored_path"), F.col("content").alias("_ignored"))
    return yaml_.join(yml, "issue_id").select(
        "issue_id", "used_path", "ignored_path",
        F.coalesce(F.col("_used").eqNullSafe(F.col("_ignored")), F.lit(False)).alias("same_content"),
    )
