"""Reproducible shuffle of a table into equal shards.

Rows get global numbers 0..n-1 in key order. A Feistel network, walked until it lands inside
0..n-1, permutes those numbers; the permuted place gives shard and slot. Both directions are
plain arithmetic: anyone who knows the row count and the seed can compute where row ``i`` went
(``place_of``) or which row lies in a slot (``row_at``) without reading the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecheck.llm.stage import save, without

ROUNDS = 6
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _network(x: np.ndarray, half: int, seed: int, backwards: bool) -> np.ndarray:
    """One pass over a domain of ``2 * half`` bits."""
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    left, right = x >> bits, x & mask
    keys = _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed % 2**64))
    for key in keys[::-1] if backwards else keys:
        if backwards:
            left, right = right ^ (_mix(left + key) & mask), left
        else:
            left, right = right, left ^ (_mix(right + key) & mask)
    return left << bits | right


def permute(rows, n: int, seed: int = 0, backwards: bool = False) -> np.ndarray:
    """Places of ``rows`` (each in 0..n-1) under a bijection of 0..n-1, or its inverse.

    The network works on the next even power of two, at most four times ``n``; a value that
    lands outside 0..n-1 is sent through again, which keeps the map one to one.
    """
    out = np.array(rows, dtype=np.uint64)
    half = max(1, ((max(n, 2) - 1).bit_length() + 1) // 2)
    todo = np.arange(out.size)
    while todo.size:
        out[todo] = _network(out[todo], half, seed, backwards)
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def place_of(row: int, n: int, shards: int, seed: int = 0) -> tuple[int, int]:
    """(shard, slot) of global row ``row``."""
    at = int(permute([row], n, seed)[0])
    return at % shards, at // shards


def row_at(shard: int, slot: int, n: int, shards: int, seed: int = 0) -> int:
    """Global row number that lies in ``slot`` of ``shard``."""
    return int(permute([slot * shards + shard], n, seed, backwards=True)[0])


def number_rows(df: DataFrame, key: str) -> DataFrame:
    """``df`` as a struct column ``row`` and its global number ``at`` in order of ``key``.

    Rows with equal keys are ordered by a hash of the whole row, so the numbers do not depend
    on how the input was split into files; rows equal in every column are interchangeable.
    A key that many rows share is cut across sort partitions like any other.
    """
    ties = F.xxhash64(F.to_json(F.struct("*")))
    keyed = df.select(F.struct("*").alias("row"), F.col(key).alias("key"), ties.alias("tie"), F.monotonically_increasing_id().alias("copy"))
    order = ["key", "tie", "copy"]
    local = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = save(
        keyed.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("row", F.spark_partition_id().alias("part"), local.alias("local")),
        "numbered",
    )
    # One row per partition: small whatever the table holds.
    totals = rows.groupBy("part").agg(F.count("*").alias("n"))
    first = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    return rows.join(F.broadcast(first), "part").select("row", (F.col("first") + F.col("local")).alias("at"))


def shard_rows(df: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0..shards-1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. Null keys sort first, repeated rows get places of
    their own, and an empty table stays empty. Input columns named ``shard`` or ``slot`` are
    replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered = number_rows(df.select(*without(df, "shard", "slot")), key)
    n = numbered.count()

    @F.pandas_udf("long")
    def place(at: pd.Series) -> pd.Series:
        return pd.Series(permute(at.to_numpy(), n, seed))

    return (
        numbered.withColumn("at", place("at"))
        .select("row.*", (F.col("at") % shards).cast("int").alias("shard"), F.floor(F.col("at") / shards).cast("long").alias("slot"))
    )
