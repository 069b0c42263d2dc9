"""Near-duplicate vectors within a label, by search in a neighbour graph.

Vectors are dealt to their nearest cluster centres, several each, so that close vectors share a
shard. A robust-pruned graph is built per shard; the neighbours that a vector got in different
shards are united; then each shard is searched with the united lists, from its medoid, widening
as long as vectors in range turn up. Every link is verified by its cosine in double precision.
A sample of vectors is compared with all others to measure recall; if that is too low, the whole
is repeated with more shards per vector.

Equal vectors are one node of the graph however often they occur. A shard that grew too large is
cut into blocks, and each pair of blocks is searched as a shard of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecheck.llm import flat_graph
from pipecheck.llm.graph import components, in_groups
from pipecheck.llm.stage import save

#: Vectors that a shard should hold, those of one block when it holds far more, and shards per vector.
SHARD, BLOCK, OVERLAP = 600, 2000, 3
#: Vectors that centres are fitted to, centres in all, and vectors compared with all others.
SAMPLE, CENTRES, AUDIT = 50_000, 8192, 200


def unit(vectors) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def find_centres(classes: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Cluster centres of each (label, size) group that one shard cannot hold."""
    large = {(r["label"], r["dims"]): r["count"] for r in classes.groupBy("label", "dims").count().where(F.col("count") > SHARD).collect()}
    total = sum(large.values())
    if not total:
        return {}
    share = min(1.0, SAMPLE / total)
    chosen = classes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < int(share * (1 << 20))).select("label", "dims", "vector").toPandas()
    out = {}
    for key, group in chosen.groupby(["label", "dims"]):
        if key in large:
            x = unit(group["vector"])
            centres = x[: max(1, min(len(x), -(-OVERLAP * large[key] // SHARD), CENTRES * large[key] // total))]
            for _ in range(5):
                nearest = (x @ centres.T).argmax(axis=1)
                sums = np.stack([x[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
                centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
            out[tuple(int(k) for k in key)] = centres
    return out


def _local(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return unit(group.column("vector").to_pylist()), np.array(group.column("node").to_pylist(), object)


def _build(group: pa.Table) -> Iterator[pa.RecordBatch]:
    x, nodes = _local(group)
    near = [nodes[a].tolist() for a in flat_graph.build(x)] if len(x) > 1 else [[]]
    yield pa.RecordBatch.from_arrays([pa.array(nodes.tolist(), pa.binary()), pa.array(near, pa.list_(pa.binary()))], ["node", "near"])


def _search(threshold: float):
    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        if group.num_rows < 2:
            return
        x, nodes = _local(group)
        place = {node: i for i, node in enumerate(nodes)}
        out = [{place[b] for b in near or () if b in place} for near in group.column("near").to_pylist()]
        for i, near in enumerate([*out]):
            for j in tuple(near):
                out[j].add(i)
        a, b = flat_graph.search(x, [np.fromiter(near, np.int64, len(near)) for near in out], threshold)
        # A pair may share several shards and units: it counts in the first shard, and where its blocks meet.
        shard, low, high = (group.column(c)[0].as_py() for c in ("shard", "low", "high"))
        shards, block = [set(s) for s in group.column("shards").to_pylist()], group.column("block").to_numpy()
        counts = (np.minimum(block[a], block[b]) == low) & (np.maximum(block[a], block[b]) == high)
        counts &= np.array([min(shards[i] & shards[j]) == shard for i, j in zip(a, b)], bool)
        a, b = a[counts], b[counts]
        copies, label = group.column("copies").to_numpy(), np.arange(len(x))
        links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
        while a.size:
            least = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, least)
            np.minimum.at(label, b, least)
            if (label == before).all():
                break
        found = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[found].tolist(), pa.binary()), pa.array(links[found].astype(np.int64)), pa.array(nodes[label[found]].tolist(), pa.binary())], ["node", "links", "mate"])

    return run


def search_links(classes: DataFrame, centres: dict[tuple[int, int], np.ndarray], threshold: float, overlap: int) -> DataFrame:
    """``node``, ``links`` (rows linked with it, by copies) and ``mate`` (a node of its component)."""
    known = classes.sparkSession.sparkContext.broadcast(centres)  # at most CENTRES vectors

    def nearest(labels: pd.Series, vectors: pd.Series) -> pd.Series:
        out = []
        for label, vector in zip(labels, vectors):
            own = known.value.get((label, len(vector)))
            out.append([0] if own is None else np.argsort(-(own @ unit([vector])[0]))[:overlap].tolist())
        return pd.Series(out)

    dealt = classes.withColumn("shards", F.pandas_udf(nearest, "array<int>")("label", "vector"))
    members = save(dealt.withColumn("shard", F.explode("shards")), "members")
    keys = ["label", "dims", "shard"]
    blocks = F.when(F.col("count") > 2 * BLOCK, F.ceil(F.col("count") / BLOCK)).otherwise(1)
    units = (
        members.join(members.groupBy(*keys).count().withColumn("blocks", blocks.cast("int")), keys)
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks", "count", "id")
    )
    keys += ["low", "high"]
    lists = in_groups(units.select(*keys, "node", "vector"), keys, _build, "node binary, near array<binary>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return save(in_groups(units.join(united, "node"), keys, _search(threshold), "node binary, links long, mate binary"), "near")


def recall(classes: DataFrame, found: DataFrame, threshold: float) -> float:
    """Share of true links found for up to ``AUDIT`` classes, each compared with every other."""
    share = min(1.0, AUDIT / max(1, classes.count()))
    sample = classes.where(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1 << 20)) < int(share * (1 << 20))).select("node", "label", "dims", "vector").toPandas()
    queries = {key: (group["node"].map(bytes).tolist(), unit(group["vector"])) for key, group in sample.groupby(["label", "dims"])}
    if not queries:
        return 1.0

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby(["label", "dims"]):
                if key in queries:
                    nodes, x = queries[key]
                    near = (x @ unit(rows["vector"]).T >= threshold) @ rows["copies"].to_numpy()
                    own = rows.set_index(rows["node"].map(bytes))["copies"]
                    yield pd.DataFrame({"node": nodes, "true": near - [own.get(n, 0) for n in nodes]})

    true = classes.select("node", "label", "dims", "vector", "copies").mapInPandas(compare, "node binary, true long").groupBy("node").agg(F.sum("true").alias("true"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    total, reached = true.join(links, "node", "left").agg(F.sum("true"), F.sum(F.least("true", F.coalesce("links", F.lit(0))))).first()
    return reached / total if total else 1.0


def near_vectors(
    vectors: DataFrame, threshold: float = 0.93, min_recall: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """Per row: its id, ``n_links``, ``component_id`` (smallest id reachable) and ``kept``.

    Only vectors of one label and size are compared. Rows whose label or vector is null, or whose
    vector is empty, zero or holds null or non-finite numbers, link with nothing. Rows that repeat
    link with each other. Other columns are ignored.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    vector = F.col("vector")
    usable = F.col("label").isNotNull() & vector.isNotNull() & F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector"))
    node = F.when(F.coalesce(usable, F.lit(False)), F.unhex(F.md5(F.to_json(F.struct("label", "vector")))))
    rows = save(rows.withColumn("node", node), "vectors")
    classes = save(
        rows.where("node is not null").groupBy("node").agg(F.min("label").alias("label"), F.min("vector").alias("vector"), F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("vector")), "classes")
    centres = find_centres(classes)
    most, overlap = max([1, *map(len, centres.values())]), OVERLAP
    found = search_links(classes, centres, threshold, overlap)
    while overlap < most and recall(classes, found, threshold) < min_recall:
        overlap *= 2
        found = search_links(classes, centres, threshold, overlap)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("node").alias("a"), F.col("mate").alias("b")))
    grouped = classes.join(parts, "node", "left").join(links, "node", "left").select(
        "node", "id", "copies", F.coalesce("component", "node").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    result = grouped.join(smallest, "component").select("node", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return (
        rows.select("id", "node").join(result, "node", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").cast(kind).alias("component_id"))
        .select(F.col("id").alias(id_column), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )
