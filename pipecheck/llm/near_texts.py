"""Near-duplicate texts: a Jaccard join on word n-grams with Bayesian pruning.

Texts with equal n-gram sets form one class, and classes are compared, not rows. MinHash values
in bands put classes that may be alike into common buckets. Within a bucket the values of two
classes are compared a few at a time; a pair is dropped as soon as the posterior probability
that its similarity reaches the threshold falls below a tolerance. What remains is verified on
the full n-gram sets.

Large buckets are cut into blocks and each pair of blocks is one unit of work. A pair of classes
counts in the first band it shares only, and buckets with the members of an earlier one are
skipped, so every link is found once. Results are counts per class and one spanning link each:
pairs are never written out.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecheck.llm.graph import components, in_groups
from pipecheck.llm.stage import save, slices

#: 14 bands of 3 values miss a pair of similarity 0.8 once in 20,000 cases, more alike ones less.
BANDS, WIDTH, VALUES, STEP = 14, 3, 64, 16
#: Classes in one block of a bucket.
BLOCK = 1024
_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, VALUES, dtype=np.uint64)


def _word_hash(word: str) -> int:
    """Case and punctuation around a word do not count; punctuation alone does."""
    plain = word.lower().strip(string.punctuation)
    return xxhash.xxh3_64_intdigest(plain or word)


def gram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words; shorter texts are one run."""
    rows = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    running = rows.flatten().dictionary_encode()
    hashes = np.array([_word_hash(w) for w in running.dictionary.to_pylist()], dtype=np.uint64)
    hashes = hashes[running.indices.to_numpy()] if len(hashes) else hashes
    empty = np.uint64(xxhash.xxh3_64_intdigest(""))
    cuts = rows.offsets.to_numpy() - rows.offsets[0].as_py()
    factor, out = np.uint64(0x9E3779B97F4A7C15), []
    for a, b in zip(cuts, cuts[1:]):
        own = hashes[a:b]
        own = own[own != empty]
        runs = max(1, own.size - words + 1)
        total = np.zeros(runs if own.size else 0, np.uint64)
        for k in range(min(words, own.size)):
            total = (total ^ own[k : k + runs]) * factor
            total ^= total >> np.uint64(29)
        out.append(np.unique(total))
    return out


def min_values(grams: np.ndarray) -> np.ndarray:
    """``VALUES`` MinHash values of 32 bits."""
    least = np.full(VALUES, 2**64 - 1, dtype=np.uint64)
    for at in range(0, grams.size, 4096):
        least = np.minimum(least, (np.multiply.outer(_FACTORS, grams[at : at + 4096]) + _SHIFTS[:, None]).min(axis=1))
    return (least >> np.uint64(32)).astype("<u4")


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For 16, 32, ... compared values, the fewest matches that keep a pair.

    With an even prior on similarity, ``m`` of ``n`` matches leave it at or above the threshold
    ``t`` with the probability that n + 1 draws of chance ``t`` succeed at most ``m`` times.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _profile(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1, 1000):
                sets = gram_sets(rows.column(1), words)
                content = [xxhash.xxh3_128_digest(s.tobytes()) if s.size else None for s in sets]
                values = [min_values(s).tobytes() if s.size else None for s in sets]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(content, pa.binary()), pa.array(values, pa.binary())], ["id", "content", "min_values"])

    return run


def _grams(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 0, 500):
                sets = [s.tobytes() for s in gram_sets(rows.column(0), words)]
                content = [xxhash.xxh3_128_digest(s) for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(content, pa.binary()), pa.array(sets, pa.binary())], ["content", "grams"])

    return run


def _compare(threshold: float, tolerance: float):
    need = least_matches(threshold, tolerance)

    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        band, low, high = (group.column(i)[0].as_py() for i in (1, 2, 3))
        at = {name: group.column(name) for name in group.column_names}
        block = at["block"].to_numpy()
        values = np.frombuffer(b"".join(at["min_values"].to_pylist()), "<u4").reshape(-1, VALUES)
        keys = np.ascontiguousarray(values[:, : BANDS * WIDTH]).view(f"V{4 * WIDTH}")
        copies = at["copies"].to_numpy()
        sets = [np.frombuffer(x, "<u8") for x in at["grams"].to_pylist()]
        sizes = np.array([s.size for s in sets])
        grams, places = np.unique(np.concatenate(sets), return_inverse=True)
        places = np.split(places, np.cumsum(sizes)[:-1])
        marked = np.zeros(grams.size, bool)
        links, label = np.zeros(len(sets), np.int64), np.arange(len(sets))
        second = np.flatnonzero(block == high)
        for i in np.flatnonzero(block == low):
            others = second[second > i] if low == high else second
            matches = 0
            for n, least in enumerate(need):
                if not others.size:
                    break
                part = slice(n * STEP, (n + 1) * STEP)
                matches = matches + (values[others, part] == values[i, part]).sum(axis=1)
                stay = matches >= least
                others, matches = others[stay], matches[stay]
            if others.size and band:
                others = others[~(keys[others, :band] == keys[i, :band]).any(axis=1)]  # counted in an earlier band
            if not others.size:
                continue
            marked[places[i]] = True
            both = np.add.reduceat(marked[np.concatenate([places[j] for j in others])], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            marked[places[i]] = False
            others = others[both >= threshold * (sizes[i] + sizes[others] - both) - 1e-9]
            if others.size:
                links[i] += copies[others].sum()
                links[others] += copies[i]
                joined = np.unique(label[np.append(others, i)])
                if joined.size > 1:
                    label[np.isin(label, joined)] = joined[0]
        found = np.flatnonzero(links)
        if found.size:
            content = at["content"].combine_chunks() if isinstance(at["content"], pa.ChunkedArray) else at["content"]
            yield pa.RecordBatch.from_arrays([content.take(pa.array(found)), pa.array(links[found]), content.take(pa.array(label[found]))], ["content", "links", "mate"])

    return run


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5, tolerance: float = 1e-6, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per row of ``docs``: its id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose n-gram sets have a Jaccard similarity of ``threshold``
    or more; ``class_id`` is the smallest id reachable over such links. Texts shorter than
    ``words`` words are one n-gram. Null texts and texts without words link with nothing and are
    their own class. Rows that repeat, ids included, link like any others; a row without an id has
    a null class unless a linked row has one. Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = save(source.mapInArrow(_profile(words), f"id {kind}, content binary, min_values binary"), "profiles")
    classes = save(
        rows.where("content is not null").groupBy("content")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("min_values").alias("min_values")), "classes")

    key = lambda b: F.struct(F.lit(b).alias("band"), F.substring("min_values", b * WIDTH * 4 + 1, WIDTH * 4).alias("key"))
    banded = classes.select("content", F.explode(F.array(*[key(b) for b in range(BANDS)])).alias("bucket")).select("content", "bucket.*")
    buckets = banded.groupBy("band", "key").agg(
        F.count("*").alias("size"), F.expr("bit_xor(xxhash64(content))").alias("mark"), F.expr("bit_xor(xxhash64(content, 1))").alias("mark2")).where("size > 1")
    first = buckets.groupBy("size", "mark", "mark2").agg(F.min(F.struct("band", "key")).alias("bucket")).select("size", "bucket.*")
    members = save(banded.join(first, ["band", "key"]), "members")

    wanted = members.select("content").distinct().join(classes, "content")
    ids = wanted.select(F.col("id").alias("wanted")).distinct()
    texts = source.join(ids, F.col("id").eqNullSafe(F.col("wanted"))).select("text").mapInArrow(_grams(words), "content binary, grams binary")
    blocks = F.ceil(F.col("size") / BLOCK)
    units = (
        members.withColumn("block", F.pmod(F.xxhash64("content", F.lit(2)), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .select("key", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "content")
        .join(wanted.select("content", "copies", "min_values").join(texts.dropDuplicates(["content"]), "content"), "content")
    )
    found = save(in_groups(units, ["key", "band", "low", "high"], _compare(threshold, tolerance), "content binary, links long, mate binary"), "near")
    links = found.groupBy("content").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("content").alias("a"), F.col("mate").alias("b"))).withColumnRenamed("node", "content")
    grouped = classes.join(parts, "content", "left").join(links, "content", "left").select(
        "content", "id", "copies", F.coalesce("component", "content").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("class_id"))
    result = grouped.join(smallest, "component").select("content", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    worded = rows.where("content is not null").select("id", "content").join(result, "content").select("id", "class_id", "n_links")
    wordless = rows.where("content is null").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return worded.unionAll(wordless).withColumnRenamed("id", id_column)


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near duplicates: of each class the row with the smallest id stays.

    Rows that share that id and class all carry the same id; they stay. So do rows without an id.
    """
    key = options.get("id_column", "doc_id")
    found = near_duplicates(docs, **options)
    copies = found.where(F.col(key) != F.col("class_id")).select(key).distinct()
    return docs.join(copies, key, "left_anti").select(docs.columns)
