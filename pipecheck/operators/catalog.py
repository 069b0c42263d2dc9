"""Output statistics of tables found by name in Spark's catalogs."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pipecheck.config import refuse_production
from pipecheck.operators.stats import output_stats

STATS = T.StructType([
    T.StructField("issue_id", T.StringType()), T.StructField("measure", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("value", T.DoubleType())])


def catalog_statistics(spark: SparkSession, specs: DataFrame, catalogs: Mapping[str, str], env: str = "staging") -> DataFrame:
    """Row count, null counts and sums that each usable spec asks for, one row per measure.

    A spec names its catalog (``default`` if it names none) and its table. ``catalogs`` says which Spark
    catalog stands behind a name; other names are Spark's own. Any table that the catalog holds is read, each
    by one aggregation over the columns that its specs list. A table that is missing or cannot be read, a missing
    column or a sum over text gives that spec one ``error`` row and leaves all others as they are.
    """
    refuse_production(env)
    wanted: dict[tuple[str, str], list] = {}
    for spec in specs.filter("status = 'ok'").select("issue_id", "catalog", "table_name", "key_columns", "sum_columns").collect():  # a folder of files
        wanted.setdefault((spec["catalog"] or "default", spec["table_name"]), []).append(spec)

    def read(place: tuple[str, str]) -> list[tuple]:
        catalog, name = place
        rows = []
        try:
            parts = [catalogs.get(catalog, catalog), *name.split(".")]
            for part in parts:
                refuse_production(part)
            table = spark.table(".".join(f"`{p.replace('`', '``')}`" for p in parts))
            numeric = {f.name for f in table.schema.fields if isinstance(f.dataType, T.NumericType)}
            usable = [s for s in wanted[place] if set(s["key_columns"] or ()) <= set(table.columns) and set(s["sum_columns"] or ()) <= numeric]
            columns = lambda kind: sorted({c for s in usable for c in s[kind] or ()})
            found = output_stats(table, columns("key_columns"), columns("sum_columns")).first() if usable else None
            for s in usable:
                rows.append((s["issue_id"], "row_count", "", float(found["row_count"])))
                rows += [(s["issue_id"], "null_count", c, float(found["null_counts"][c])) for c in dict.fromkeys(s["key_columns"] or ())]
                rows += [(s["issue_id"], "sum", c, found["column_sums"][c]) for c in dict.fromkeys(s["sum_columns"] or ())]
        except Exception:
            rows = []
        counted = {r[0] for r in rows}
        return rows + [(s["issue_id"], "error", "", None) for s in wanted[place] if s["issue_id"] not in counted]

    # Independent scans, submitted together so that the cluster runs them side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(wanted)))) as pool:
        rows = [r for some in pool.map(read, wanted) for r in some]
    return spark.createDataFrame(rows, STATS)
