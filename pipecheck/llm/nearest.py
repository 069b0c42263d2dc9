"""Nearest neighbours by inner product, found in a hierarchical k-means tree.

The tree is fitted to a bounded sample; all vectors are then dealt to its leaves. A query walks the
tree best bin first: of all branches seen so far, a priority queue gives the one whose centre has
the largest inner product. How many leaves a query visits is calibrated: some queries are compared with
every vector, and visits widen until the leaves in reach hold the wanted share of their true
neighbours. Within a leaf every vector is compared.

Neighbouring leaves form a region. A task holds one region and the queries that visit any of its leaves, so a
query travels once for each region, not for each leaf. Regions and their queries are cut into blocks of bounded
size. Equal vectors are one entry with its smallest ids, so neither a vector that fills a third of the table nor
its queries cost more than one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecheck.llm.graph import in_groups
from pipecheck.llm.stage import save

#: Numbers of the sample that the tree is fitted to, branches of a node, vectors of a leaf, and leaves at
#: most: beyond LEAVES x LEAF vectors leaves grow with the table.
SAMPLE, BRANCHES, LEAF, LEAVES = 4_000_000, 12, 256, 8192
#: Queries that are compared with every vector, and the share of true neighbours that leaves in reach must hold.
AUDIT, RECALL = 256, 0.95
#: Numbers of a region's vectors that a task holds, about, and regions of a small table.
REGION, REGIONS = 2_000_000, 8

Tree = dict[str, list]  # "centres": per node, the centres of its branches; "to": what each leads to


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == dims).all():
        return values.reshape(-1, dims)
    out = np.zeros((sizes.size, dims))
    out[np.repeat(np.arange(sizes.size), sizes), np.arange(values.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _split(x: np.ndarray, branches: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres of up to ``branches`` clusters, and the cluster of each row."""
    centres = x[random.choice(len(x), branches, replace=False)]
    for _ in range(8):
        own = ((centres * centres).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)
        kept = np.unique(own)
        centres = np.stack([x[own == k].mean(axis=0) for k in kept])
    return centres, np.searchsorted(kept, own)


def fit_tree(x: np.ndarray, leaf: int) -> Tree:
    """A tree whose leaves hold about ``leaf`` rows of ``x``; nodes are numbered from 0, leaves from -1 down."""
    random, tree, leaves = np.random.default_rng(0), {"centres": [], "to": []}, 0
    waiting = [(x, None)]
    while waiting:
        rows, above = waiting.pop()
        centres, own = _split(rows, min(BRANCHES, -(-len(rows) // leaf)), random) if len(rows) > leaf else (rows[:1], np.zeros(len(rows), int))
        if len(centres) < 2 and above is not None:
            leaves += 1
            tree["to"][above[0]][above[1]] = -leaves
            continue
        node = len(tree["to"])
        if above is not None:
            tree["to"][above[0]][above[1]] = node
        tree["centres"].append(centres)
        tree["to"].append([0] * len(centres))
        waiting += [(rows[own == k], (node, k)) for k in range(len(centres))]
        if len(centres) < 2:  # a table of one leaf
            waiting, leaves, tree["to"][node] = [], 1, [-1]
    tree["leaves"] = leaves
    return tree


def deal(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf of each row: down the nearest centres."""
    out, waiting = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        centres = tree["centres"][node]
        own = ((centres * centres).sum(axis=1) - 2 * x[rows] @ centres.T).argmin(axis=1)
        for k, to in enumerate(tree["to"][node]):
            if (some := rows[own == k]).size:
                if to < 0:
                    out[some] = -to - 1
                else:
                    waiting.append((to, some))
    return out


def visit(tree: Tree, query: np.ndarray, leaves: int) -> list[int]:
    """The first ``leaves`` leaves that a best-bin-first walk reaches."""
    queue, out = [(0.0, 0)], []
    while queue and len(out) < leaves:
        _, at = heapq.heappop(queue)
        if at < 0:
            out.append(-at - 1)
        else:
            for near, to in zip((tree["centres"][at] @ query).tolist(), tree["to"][at]):
                heapq.heappush(queue, (-near, to))
    return out


def _share(wanted: int, count: int) -> Column:
    """A part of all entries, by hash, that holds about ``wanted`` of ``count``."""
    return F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(min(1.0, wanted / max(1, count)) * (1 << 30))


def calibrate(entries: DataFrame, tree: Tree, dims: int, k: int, n: int, target: float) -> int:
    """Leaves that queries must visit until these hold ``target`` of their true neighbours."""
    chosen = entries.where("asked").select("node", "vector")
    chosen = chosen.where(_share(AUDIT, chosen.count())).toPandas()  # about AUDIT rows
    if chosen.empty:
        return 1
    queries = entries.sparkSession.sparkContext.broadcast(matrix(pa.array(chosen["vector"].map(list)), dims))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, leaf = np.full((len(queries.value), 0), -np.inf), np.zeros((len(queries.value), 0), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                near = np.hstack([near, queries.value @ matrix(part.column(0), dims).T])
                leaf = np.hstack([leaf, np.broadcast_to(part.column(1).to_numpy(), (len(near), part.num_rows))])
                best = np.argsort(-near, axis=1)[:, : k + 1]
                near, leaf = np.take_along_axis(near, best, 1), np.take_along_axis(leaf, best, 1)
        query = np.repeat(np.arange(len(near)), near.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(-near.ravel()), pa.array(leaf.ravel())], ["query", "far", "leaf"])

    every = entries.select("vector", "leaf").mapInArrow(compare, "query long, far double, leaf long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("far"))
    true = every.withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("query").agg(F.collect_list("leaf").alias("leaves")).collect()  # k + 1 rows a query
    turns = []
    for row in true:
        turn = {leaf: i for i, leaf in enumerate(visit(tree, queries.value[row["query"]], tree["leaves"]))}
        turns += [turn[leaf] for leaf in row["leaves"]]
    return int(np.sort(turns)[min(len(turns) - 1, int(np.ceil(target * len(turns))))]) + 1


def _compare(dims: int, k: int):
    """The best of a region's vectors for each query, from the leaves that it visits."""
    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        asks = group.column("asks")
        queries, known = group.filter(asks).combine_chunks(), group.filter(pc.invert(asks)).sort_by("leaf").combine_chunks()
        if not queries.num_rows or not known.num_rows:
            return
        x, leaf = matrix(known.column("vector").combine_chunks(), dims), known.column("leaf").to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], leaf[1:] != leaf[:-1], [True]]))
        ids, copies = known.column("ids").combine_chunks().flatten().to_numpy(), pc.list_value_length(known.column("ids")).to_numpy()
        first_id, own = np.cumsum(copies) - copies, np.array(known.column("node").to_pylist(), object)
        most = min(k + 1, len(x))
        for start in range(0, queries.num_rows, 128):
            part = queries.slice(start, 128)
            q, leaves, node = matrix(part.column("vector").combine_chunks(), dims), part.column("leaves").combine_chunks(), part.column("node")
            at, visited = leaves.value_parent_indices().to_numpy(), leaves.flatten().to_numpy()
            near = np.full((len(q), len(x)), -np.inf)
            for a, b in zip(edges, edges[1:]):
                if (some := at[visited == leaf[a]]).size:
                    near[some, a:b] = q[some] @ x[a:b].T
            # Products of a matrix may differ in the last digit: take a little more, then compare exactly.
            least = np.maximum(np.partition(near, -most, axis=1)[:, -most], -1e300)
            i, j = np.nonzero(near >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
            exact = np.concatenate([(x[j[c : c + 50_000]] * q[i[c : c + 50_000]]).sum(axis=1) for c in range(0, i.size, 50_000)] or [np.empty(0)])
            same = own[j] == np.array(node.to_pylist(), object)[i]
            count = copies[j]
            row = np.repeat(np.arange(i.size), count)
            vec = ids[first_id[j][row] + np.arange(row.size) - np.repeat(np.cumsum(count) - count, count)]
            order = np.lexsort([vec, -exact[row], i[row]])
            row, vec = row[order], vec[order]
            each = np.bincount(i[row], minlength=len(q))
            kept = np.arange(row.size) - np.repeat(np.cumsum(each) - each, each) < k + 1
            row, vec = row[kept], vec[kept]
            found = pa.StructArray.from_arrays([pa.array(-exact[row]), pa.array(vec), pa.array(same[row].astype(bool))], ["far", "id", "same"])
            ends = np.concatenate([[0], np.cumsum(np.minimum(each, k + 1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([node.combine_chunks(), pa.ListArray.from_arrays(pa.array(ends), found)], ["node", "near"])

    return run


def nearest_vectors(
    vectors: DataFrame, queries: Column, k: int = 20, target: float = RECALL, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of largest inner product for each row where ``queries`` is true.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id (an integer column) and ``score``, nearest first and
    ties by smaller id. A row is no neighbour of itself, but rows that repeat it are. Fewer rows than ``k`` are all
    returned. Vectors that are null, empty or zero or hold null or non-finite numbers take no part; of vectors of
    several lengths the shorter ones end in zeros. Other columns are ignored.
    """
    vector = F.col("vector")
    usable = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    rows = save(rows.where(vector.isNotNull() & usable & F.col("id").isNotNull()).withColumn("node", F.unhex(F.md5(F.to_json(F.struct("vector"))))), "vectors")
    # The k + 1 smallest ids of equal vectors: the limit applies before rows are shuffled.
    place = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    first = rows.select("node", "id").withColumn("place", place).where(F.col("place") <= k + 1).groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = rows.groupBy("node").agg(F.first("vector").alias("vector"), F.max("asked").alias("asked"))
    entries = save(distinct.join(first, "node"), "entries")
    n, dims = entries.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()

    sample = entries.where(_share(SAMPLE // dims, n)).select("vector").toPandas()
    x = matrix(pa.array(sample["vector"].map(list)), dims) if len(sample) else np.zeros((1, dims))
    tree = fit_tree(x, max(8, int(np.ceil(len(x) * max(LEAF / max(1, n), 1 / LEAVES)))))
    shared = entries.sparkSession.sparkContext.broadcast(tree)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = deal(shared.value, matrix(batch.column("vector"), dims))
            yield batch.append_column("leaf", pa.array(leaf))

    kind = rows.schema["vector"].dataType.simpleString()
    entries = save(entries.mapInArrow(dealt, f"node binary, vector {kind}, asked boolean, ids array<long>, leaf long"), "leaves")
    visits = calibrate(entries, tree, dims, k, n, target)

    leaves = tree["leaves"]
    regions = min(leaves, max(REGIONS, n * dims // REGION))

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, query in enumerate(matrix(batch.column("vector"), dims)):
                near = np.sort(visit(shared.value, query, visits))
                own, first = np.unique(near * regions // leaves, return_index=True)
                out += [(i, region, some) for region, some in zip(own.tolist(), np.split(near, first[1:]))]
            at = pa.array([i for i, _, _ in out], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(at), batch.column("vector").take(at), pa.array([r for _, r, _ in out], pa.int64()), pa.array([s for _, _, s in out], pa.list_(pa.int64()))],
                ["node", "vector", "region", "leaves"])

    asking = entries.where("asked").select("node", "vector").mapInArrow(visited, f"node binary, vector {kind}, region long, leaves array<long>")
    asking = save(asking, "visits")
    known = entries.withColumn("region", F.floor(F.col("leaf") * regions / leaves))
    blocks = lambda df, name: df.groupBy("region").agg(F.ceil(F.count("*") * dims / (2 * REGION)).cast("int").alias(name))
    sizes = F.broadcast(blocks(known, "known").join(blocks(asking, "asking"), "region"))  # at most LEAVES rows
    block = lambda own, other, by: [F.pmod(F.xxhash64("node"), own).cast("int").alias(by[0]), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(by[1])]
    nothing = lambda kind, name: F.lit(None).cast(kind).alias(name)
    keys = ["region", "a", "b"]
    columns = [*keys, "asks", "node", "vector", "ids", "leaf", "leaves"]
    known = known.join(sizes, "region").select(
        "region", *block("known", "asking", "ab"), F.lit(False).alias("asks"), "node", "vector", "ids", "leaf", nothing("array<long>", "leaves")).select(columns)
    asks = asking.join(sizes, "region").select(
        "region", *block("asking", "known", "ba"), F.lit(True).alias("asks"), "node", "vector", nothing("array<long>", "ids"), nothing("long", "leaf"), "leaves").select(columns)
    found = in_groups(known.unionAll(asks), keys, _compare(dims, k), "node binary, near array<struct<far double, id long, same boolean>>")
    near = save(found.groupBy("node").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near")), "nearest")

    own = F.array_position(F.transform("near", lambda v: v["same"] & (v["id"] == F.col("id"))), F.lit(True)).cast("int")
    others = F.when(F.col("own") == 0, F.slice("near", 1, k)).otherwise(
        F.concat(F.slice("near", F.lit(1), F.greatest(F.col("own") - 1, F.lit(0))), F.slice("near", F.col("own") + 1, F.lit(k))))
    return (
        rows.where("asked").select("id", "node").join(near, "node").withColumn("own", own)
        .select("id", F.posexplode(others).alias("place", "v"))
        .select(F.col("id").alias("query_id"), (F.col("place") + 1).alias("rank"), F.col("v.id").alias(id_column), (-F.col("v.far")).alias("score")))
