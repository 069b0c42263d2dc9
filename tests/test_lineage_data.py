"""Lineage jobs over the landed manifests and incidents, against a plain-Python walk."""

import json

import duckdb

from pipecheck.plans import lineage_jobs


def radii_by_file(content):
    """File path to blast radius; empty for an unusable manifest. Sets grow until they stay the same."""
    try:
        doc = json.loads(content or "null")
    except ValueError:
        return {}
    if not isinstance(doc, dict) or "child_map" not in doc:
        return {}
    below = {parent: frozenset(children) for parent, children in (doc["child_map"] or {}).items()}
    owner = {}
    for entries in (doc.get("nodes"), doc.get("sources")):
        for uid, entry in (entries or {}).items():
            owner.setdefault(entry.get("original_file_path"), uid)
            owner.setdefault(entry.get("path"), uid)
    radii = {}
    for file, uid in owner.items():
        reach, size = below.get(uid, frozenset()), -1
        while size != len(reach):
            size = len(reach)
            reach = reach.union(*(below.get(x, ()) for x in reach))
        radii[file] = len([x for x in reach if x.split(".")[0] not in ("test", "unit_test")])
    radii.pop(None, None)
    return radii


def expected_radii(data_dir):
    con = duckdb.connect()
    files = {m: radii_by_file(c) for m, c in con.execute(f"SELECT manifest_id, content FROM '{data_dir}/manifest_files.parquet'").fetchall()}
    runs = con.execute(f"SELECT DISTINCT run_id, manifest_id, file_path FROM '{data_dir}/incidents.parquet'").fetchall()
    return {run: files.get(manifest, {}).get(path, 9999) for run, manifest, path in runs}


def test_incident_blast_radius_on_data(spark, mid_dir):
    got = {r.run_id: r.blast_radius for r in lineage_jobs.incident_blast_radius(spark, mid_dir).collect()}
    assert got == expected_radii(mid_dir)


def test_descendants_agree_with_radius(spark, small_dir):
    radii = {r.run_id: (r.blast_radius, r.unknown) for r in lineage_jobs.incident_blast_radius(spark, small_dir).collect()}
    desc = lineage_jobs.incident_descendants(spark, small_dir).filter("NOT is_test").groupBy("run_id").count().collect()
    counts = {r.run_id: r["count"] for r in desc}
    for run, (n, unknown) in radii.items():
        assert (n == 9999) if unknown else (counts.get(run, 0) == n)


def test_approx_blast_radius_bounds(spark, mid_dir):
    exact = expected_radii(mid_dir)
    for r in lineage_jobs.approx_blast_radius(spark, mid_dir).collect():
        e = exact[r.run_id]
        if e == 9999 and r.unknown:
            assert r.approx_blast_radius == 9999.0
        elif e == 0:
            assert r.approx_blast_radius == 0.0
        else:
            assert abs(r.approx_blast_radius - e) <= 0.1 * e, (r.run_id, e, r.approx_blast_radius)
