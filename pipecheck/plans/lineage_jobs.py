"""Lineage jobs: manifest tables, blast radii, descendants, cycles, depth and components.

Each job parses the manifests once, writes the node, edge and health tables to its
run folder, and runs the searches over those written tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipecheck.config import run_folder
from pipecheck.functions import is_test_id
from pipecheck.operators import lineage as L
from pipecheck.sources import manifests as M
from pipecheck.sources.tables import read_table


@dataclass
class Lineage:
    """Flattened manifests of one job run, written once to its folder."""

    folder: str
    manifests: DataFrame
    nodes: DataFrame
    edges: DataFrame
    health: DataFrame


def load_lineage(spark: SparkSession, data_dir: str, label: str) -> Lineage:
    folder = run_folder(spark, label)
    files = read_table(spark, data_dir, "manifest_files")
    parsed = M.parse_manifests(files)
    out = {}
    parsed_path = f"{folder}/parsed"
    parsed.write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    for name, df in (("nodes", M.manifest_nodes(parsed)), ("edges", M.manifest_edges(parsed))):
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        out[name] = spark.read.parquet(f"{folder}/{name}")
    health = M.manifest_health(parsed, out["edges"])
    manifests = parsed.select("manifest_id", "project", "generated_at", "status")
    return Lineage(folder, manifests, out["nodes"], out["edges"], health)


def _ok(lin: Lineage, df: DataFrame) -> DataFrame:
    return df.join(lin.health.filter(F.col("status") == "ok").select("manifest_id"), "manifest_id", "left_semi")


def manifest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parseable manifest flattened to one row per node and source entry."""
    return load_lineage(spark, data_dir, "manifest-nodes").nodes


def manifest_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable manifest's child map as distinct parent-child edges."""
    return load_lineage(spark, data_dir, "manifest-edges").edges


def manifest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest snapshot: whether lineage can be computed, with entry and edge counts."""
    return load_lineage(spark, data_dir, "manifest-health").health


def incident_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per incident run: run_id, issue_id, manifest_id, file_path."""
    inc = read_table(spark, data_dir, "incidents")
    return inc.select("run_id", "issue_id", "manifest_id", "file_path").dropDuplicates(["run_id"])


def resolved_runs(spark: SparkSession, data_dir: str, lin: Lineage) -> DataFrame:
    """Incident runs with the node that their changed file stands for, and whether it is ``known``."""
    index = L.path_index(lin.nodes)
    return L.resolve_changes(incident_runs(spark, data_dir), lin.health, index)


def roots_of(resolved: DataFrame) -> DataFrame:
    """Distinct changed nodes, to start a search from."""
    return resolved.filter("known").select("manifest_id", F.col("node_id").alias("root")).distinct()


def incident_radius(spark: SparkSession, data_dir: str, lin: Lineage) -> DataFrame:
    resolved = resolved_runs(spark, data_dir, lin)
    reach = L.reachable(spark, lin.edges, roots_of(resolved), f"{lin.folder}/reach")
    return L.attach_radius(resolved, L.radius_per_root(reach))


def incident_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident run: the changed file's node and the count of non-test assets downstream."""
    lin = load_lineage(spark, data_dir, "blast-radius")
    return incident_radius(spark, data_dir, lin).select("run_id", "node_id", "blast_radius", "unknown", "small")


def _run_descendants(spark: SparkSession, data_dir: str, lin: Lineage) -> DataFrame:
    resolved = resolved_runs(spark, data_dir, lin)
    reach = L.reachable(spark, lin.edges, roots_of(resolved), f"{lin.folder}/reach")
    runs = resolved.filter("known").select("run_id", "manifest_id", F.col("node_id").alias("root"))
    return runs.join(reach, ["manifest_id", "root"])


def incident_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asset downstream of each incident's changed node, tests flagged, with distance."""
    lin = load_lineage(spark, data_dir, "descendants")
    d = _run_descendants(spark, data_dir, lin)
    return d.select("run_id", F.col("node").alias("descendant"), is_test_id("node").alias("is_test"), "distance")


def upstream_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared sources feeding each incident's changed node, directly or through other assets."""
    lin = load_lineage(spark, data_dir, "upstream")
    resolved = resolved_runs(spark, data_dir, lin)
    reach = L.reachable(spark, lin.edges, roots_of(resolved), f"{lin.folder}/reach-up", reverse=True)
    runs = resolved.filter("known").select("run_id", "manifest_id", F.col("node_id").alias("root"))
    up = runs.join(reach.filter(F.col("node").startswith("source.")), ["manifest_id", "root"])
    return up.select("run_id", F.col("node").alias("source_id"), "distance")


def _owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_owners").select("uid", "owner").distinct()


def downstream_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner teams affected by each incident's change, with their non-test downstream asset counts.

    Counts are made once per changed node and then given to every run that changed it,
    so a node shared by many runs is not expanded into runs times descendants.
    """
    lin = load_lineage(spark, data_dir, "owners")
    resolved = resolved_runs(spark, data_dir, lin)
    reach = L.reachable(spark, lin.edges, roots_of(resolved), f"{lin.folder}/reach").filter(~is_test_id("node"))
    owners = _owners(spark, data_dir).withColumnRenamed("uid", "node")
    # Pairs of root and node, and of asset and owner, occur once, so rows are assets.
    per_root = reach.join(owners, "node", "left").groupBy("manifest_id", "root", "owner").agg(
        F.count(F.lit(1)).cast("long").alias("n_assets")
    )
    runs = resolved.filter("known").select("run_id", "manifest_id", F.col("node_id").alias("root"))
    return runs.join(per_root, ["manifest_id", "root"]).select("run_id", "owner", "n_assets")


def impact_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner team: incident runs that touched their assets and distinct assets affected.

    Works at the level of changed nodes, not runs: many runs share a changed node (a hot
    issue can own a large share of runs), so owned descendants are found once per node
    and runs are only counted per node. A run has one changed node, so summing runs over
    the distinct nodes that touch an owner counts each run once.
    """
    lin = load_lineage(spark, data_dir, "owner-impact")
    resolved = resolved_runs(spark, data_dir, lin)
    reach = L.reachable(spark, lin.edges, roots_of(resolved), f"{lin.folder}/reach").filter(~is_test_id("node"))
    owners = _owners(spark, data_dir).withColumnRenamed("uid", "node")
    owned = reach.join(owners, "node").select("manifest_id", "root", "node", "owner")
    runs_per_root = resolved.filter("known").groupBy("manifest_id", F.col("node_id").alias("root")).agg(
        F.count_distinct("run_id").alias("_runs")
    )
    touched = owned.select("owner", "manifest_id", "root").distinct().join(runs_per_root, ["manifest_id", "root"])
    n_runs = touched.groupBy("owner").agg(F.sum("_runs").cast("long").alias("n_runs"))
    n_assets = owned.groupBy("owner").agg(F.count_distinct("manifest_id", "node").cast("long").alias("n_assets"))
    return n_runs.join(n_assets, "owner").select("owner", "n_runs", "n_assets")


def all_file_radii(spark: SparkSession, lin: Lineage) -> DataFrame:
    """Blast radius of every file path of every usable manifest, written to the run folder."""
    index = _ok(lin, L.path_index(lin.nodes))
    roots = index.select("manifest_id", F.col("node_id").alias("root")).distinct()
    reach = L.reachable(spark, lin.edges, roots, f"{lin.folder}/reach-all")
    radii = L.radius_per_root(reach).withColumnRenamed("root", "node_id")
    out = index.join(radii, ["manifest_id", "node_id"], "left").select(
        "manifest_id", "file_path", "node_id", F.coalesce("blast_radius", F.lit(0)).cast("long").alias("blast_radius")
    ).withColumn("small", F.col("blast_radius") <= L.SMALL_RADIUS)
    path = f"{lin.folder}/file_radii"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def change_impact_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blast radius of a change to every file of every usable manifest."""
    lin = load_lineage(spark, data_dir, "all-files")
    return all_file_radii(spark, lin)


def snapshot_impact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose blast radius differs between consecutive usable snapshots of a project."""
    lin = load_lineage(spark, data_dir, "snapshot-drift")
    radii = all_file_radii(spark, lin)
    snaps = lin.manifests.join(lin.health.filter(F.col("status") == "ok").select("manifest_id"), "manifest_id")
    w = Window.partitionBy("project").orderBy("generated_at", "manifest_id")
    pairs = snaps.select("manifest_id", F.lag("manifest_id").over(w).alias("previous_manifest")).filter(
        F.col("previous_manifest").isNotNull()
    )
    after = pairs.join(radii.select("manifest_id", "file_path", F.col("blast_radius").alias("after")), "manifest_id")
    before = pairs.join(
        radii.select(F.col("manifest_id").alias("previous_manifest"), "file_path", F.col("blast_radius").alias("before")),
        "previous_manifest",
    )
    both = after.join(before, ["manifest_id", "previous_manifest", "file_path"], "full")
    return both.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        "manifest_id", "file_path", "previous_manifest", "before", "after"
    )


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes that lie on a cycle, with the size of the set of ids on cycles through them."""
    lin = load_lineage(spark, data_dir, "cycles")
    roots = lin.edges.select("manifest_id", F.col("parent").alias("root")).distinct()
    reach = L.reachable(spark, lin.edges, roots, f"{lin.folder}/reach-all")
    return L.cycle_members(reach)


def lineage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every model of every usable manifest: all descendants and levels a change travels."""
    lin = load_lineage(spark, data_dir, "depth")
    models = _ok(lin, lin.nodes.filter(F.col("section") == "nodes")).select("manifest_id", F.col("uid").alias("root")).distinct()
    reach = L.reachable(spark, lin.edges, models, f"{lin.folder}/reach")
    agg = reach.groupBy("manifest_id", "root").agg(
        F.count(F.lit(1)).cast("long").alias("reach"), F.max("distance").cast("int").alias("depth")
    )
    return models.join(agg, ["manifest_id", "root"], "left").select(
        "manifest_id", F.col("root").alias("node_id"),
        F.coalesce("reach", F.lit(0)).cast("long").alias("reach"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
    )


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected clusters of each usable manifest's assets."""
    lin = load_lineage(spark, data_dir, "components")
    entries = _ok(lin, lin.nodes).select("manifest_id", F.col("uid").alias("node_id"))
    ends = lin.edges.select("manifest_id", F.col("parent").alias("node_id")).unionByName(
        lin.edges.select("manifest_id", F.col("child").alias("node_id"))
    )
    ids = entries.unionByName(ends).distinct()
    return L.weak_components(spark, ids, lin.edges, f"{lin.folder}/components")


def ambiguous_file_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """File paths claimed by several manifest entries, where resolution silently takes the first."""
    lin = load_lineage(spark, data_dir, "ambiguous")
    return L.path_claimants(lin.nodes).select(
        "manifest_id", "file_path", F.size("ids").cast("int").alias("n_entries"),
        F.col("ids")[0].alias("chosen_id"), "ids",
    )


def snapshot_intervals(manifests: DataFrame, until) -> DataFrame:
    """Each snapshot's validity interval ``[valid_from, valid_to)`` within its project,
    exploded into the UTC days it covers (``day``), so an as-of lookup becomes an equi-join
    on ``(project, day)`` plus a range test. The window runs over snapshots only.

    Snapshots with the same time are ordered by id; the last one wins. ``until`` bounds
    the open interval of each project's latest snapshot.
    """
    from pipecheck.functions import utc_day

    w = Window.partitionBy("project").orderBy("generated_at", "manifest_id")
    iv = manifests.select(
        "project", "manifest_id", F.col("generated_at").alias("valid_from"),
        F.lead("generated_at").over(w).alias("valid_to"),
    )
    last_day = F.coalesce(utc_day("valid_to"), utc_day(F.lit(until)))
    return iv.withColumn(
        "day", F.explode(F.sequence(utc_day("valid_from"), F.greatest(utc_day("valid_from"), last_day)))
    )


def stale_manifest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose lineage came from a manifest other than the project's latest at opening time.

    The latest snapshot at opening time is an as-of lookup: each run meets only the
    snapshot intervals of its project that cover its opening day, so a project with very
    many runs is spread over days instead of sorted in one task.
    """
    from pipecheck.functions import utc_day

    inc = read_table(spark, data_dir, "incidents").select("run_id", "manifest_id", "opened_at").dropDuplicates(["run_id"])
    man = read_table(spark, data_dir, "manifest_files").select("manifest_id", "project", "generated_at")
    used = inc.filter(F.col("manifest_id").isNotNull()).join(man, "manifest_id")
    until = used.agg(F.max("opened_at")).first()[0]
    if until is None:
        return used.select(
            "run_id", "project", F.col("manifest_id").alias("used_manifest"),
            F.lit(None).cast("long").alias("current_manifest"), F.lit(None).cast("string").alias("reason"),
        )
    iv = snapshot_intervals(man, until).select(
        "project", "day", F.col("manifest_id").alias("current_manifest"), "valid_from", "valid_to"
    )
    runs = used.select("run_id", "project", "opened_at", utc_day("opened_at").alias("day"))
    hit = runs.join(iv, ["project", "day"]).filter(
        (F.col("valid_from") <= F.col("opened_at")) & (F.col("valid_to").isNull() | (F.col("opened_at") < F.col("valid_to")))
    ).select("run_id", "current_manifest")
    j = used.join(hit, "run_id", "left")
    future = F.col("generated_at") > F.col("opened_at")
    stale = future | ~F.col("manifest_id").eqNullSafe(F.col("current_manifest"))
    return j.filter(stale).select(
        "run_id", "project", F.col("manifest_id").alias("used_manifest"), "current_manifest",
        F.when(future, F.lit("from_future")).otherwise(F.lit("newer_exists")).alias("reason"),
    )


def approx_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident's blast radius estimated from each node's descendants with the least hashes."""
    lin = load_lineage(spark, data_dir, "approx-radius")
    resolved = resolved_runs(spark, data_dir, lin)
    est = L.approx_radius_per_node(spark, lin.edges, f"{lin.folder}/sketches")
    j = resolved.join(est.withColumnRenamed("node", "node_id"), ["manifest_id", "node_id"], "left")
    approx = F.when(~F.col("known"), F.lit(float(L.UNKNOWN_RADIUS))).otherwise(F.coalesce("approx", F.lit(0.0)))
    return j.select(
        "run_id", "node_id", (~F.col("known")).alias("unknown"), approx.alias("approx_blast_radius"),
        (F.col("known") & (approx <= L.SMALL_RADIUS)).alias("small"),
    )
