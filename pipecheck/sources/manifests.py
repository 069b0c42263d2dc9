"""Lineage manifests: JSON documents with ``nodes``, ``sources`` and ``child_map``.

Each document is parsed once with ``from_json`` into typed maps, then flattened into
a node table (section, document position, both file paths) and a distinct edge
table. Map entries keep their document order, so ``posexplode`` gives the position.
Null, truncated or non-object documents yield a health row, never an exception.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = ("original_file_path", "path", "resource_type")
# Variants keep each entry as it is: one that is no object or list leaves all others readable.
_ENTRIES = T.MapType(T.StringType(), T.VariantType())
DOCUMENT = T.StructType([T.StructField(name, _ENTRIES) for name in ("nodes", "sources", "child_map")])
SECTIONS = ("nodes", "sources")


def parse_manifests(manifest_files: DataFrame) -> DataFrame:
    """Parse each document once: ``manifest_id, project, generated_at, status, doc``.

    status: ``missing`` (null content), ``corrupt`` (not a valid JSON object),
    ``no_child_map`` (no ``child_map`` key) or ``ok`` (an empty child map is ok). Text after the object,
    single quotes and the like make a document corrupt: what is left of it must not look like a small graph.
    """
    whole = F.from_json(
        F.concat(F.lit("["), "content", F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    keys = F.when(F.size(whole) == 1, F.map_keys(F.get(whole, 0)))
    status = (
        F.when(F.col("content").isNull(), F.lit("missing"))
        .when(keys.isNull(), F.lit("corrupt"))
        .when(~F.array_contains(keys, "child_map"), F.lit("no_child_map"))
        .otherwise(F.lit("ok"))
    )
    parsed = manifest_files.select(
        "manifest_id", "project", "generated_at", status.alias("status"),
        F.from_json("content", DOCUMENT, {"mode": "PERMISSIVE"}).alias("doc"),
    )
    return parsed.withColumn("doc", F.when(F.col("status").isin("ok", "no_child_map"), F.col("doc")))


def manifest_nodes(parsed: DataFrame) -> DataFrame:
    """One row per entry of ``nodes`` and ``sources`` of every parseable manifest.

    Columns: manifest_id, section, ordinal (0-based document position within the
    section), uid, original_file_path, path, resource_type. A field that is absent or not
    a string is null.
    """
    parts = []
    for section in SECTIONS:
        parts.append(
            parsed.filter(F.col("doc").isNotNull()).select(
                "manifest_id",
                F.lit(section).alias("section"),
                F.posexplode(F.col(f"doc.{section}")).alias("ordinal", "uid", "entry"),
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.select(
        "manifest_id", "section", F.col("ordinal").cast("int"), "uid",
        *[_text(F.try_variant_get("entry", f"$.{f}", "variant")).alias(f) for f in FIELDS],
    )


def _text(value: Column) -> Column:
    """A JSON string as text; null for anything else."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def manifest_edges(parsed: DataFrame) -> DataFrame:
    """Distinct ``(manifest_id, parent, child)`` of every child map; ids kept exactly, self-loops too.

    A value that is not a list, or an element that is not a string, gives no edge and costs no other its own.
    """
    return (
        parsed.filter(F.col("status") == "ok")
        .select("manifest_id", F.explode("doc.child_map").alias("parent", "children"))
        .select("manifest_id", "parent", F.explode(F.try_variant_get("children", "$", "array<variant>")).alias("child"))
        .select("manifest_id", "parent", _text(F.col("child")).alias("child"))
        .filter(F.col("child").isNotNull())
        .distinct()
    )


def manifest_health(parsed: DataFrame, edges: DataFrame) -> DataFrame:
    """Per manifest: status and node, source and distinct edge counts (null where unknowable)."""
    n_edges = edges.groupBy("manifest_id").agg(F.count(F.lit(1)).cast("long").alias("_edges"))
    readable = F.col("status").isin("ok", "no_child_map")
    return parsed.join(n_edges, "manifest_id", "left").select(
        "manifest_id",
        "project",
        "status",
        F.when(readable, F.coalesce(F.size("doc.nodes"), F.lit(-1))).cast("long").alias("n_nodes"),
        F.when(readable, F.coalesce(F.size("doc.sources"), F.lit(-1))).cast("long").alias("n_sources"),
        F.when(F.col("status") == "ok", F.coalesce("_edges", F.lit(0))).cast("long").alias("n_edges"),
    ).withColumn(
        "n_nodes", F.when(F.col("n_nodes") < 0, F.lit(0)).otherwise(F.col("n_nodes")).cast("long")
    ).withColumn(
        "n_sources", F.when(F.col("n_sources") < 0, F.lit(0)).otherwise(F.col("n_sources")).cast("long")
    )
