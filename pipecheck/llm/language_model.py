"""Probability of texts under a byte model and a word model learnt from the same corpus.

The byte model is context-tree weighting (see ``context_tree``); its probability of a text is the
code length in bits, negated and rescaled. The word model counts words. Both are tables that grow
with the corpus, so they are never sent whole to a task: documents are dealt into blocks, each
block asks for the words and byte strings it holds, and gets their values back.

Words and byte strings are held as numbers. They travel in buckets, one row for each bucket of a
block, as compressed differences of sorted numbers: about a byte for each string in place of eight.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecheck.llm import context_tree as ct
from pipecheck.llm.stage import save, slices

#: Documents in one block.
BLOCK = 8192
#: Words have buckets below zero; the texts of a block come after all its buckets.
TEXT = 1 << 16
#: Stands for the end of a text: no word holds a line end.
END = "\n"


def word_key(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2**63


def running_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the running words as places among them, and where each text ends."""
    rows = pc.ascii_split_whitespace(texts)
    words = rows.flatten().dictionary_encode()
    distinct, at = words.dictionary.to_pylist(), words.indices.to_numpy()
    ends = (rows.offsets.to_numpy() - rows.offsets[0].as_py())[1:]
    if "" in distinct:  # between the marks of white space at an edge
        real = at != distinct.index("")
        ends = np.concatenate([[0], np.cumsum(real)])[ends]
        at = at[real]
    return distinct, at, ends


def strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` before it as one number, and where each text ends.

    Zero bytes stand before a text, and one after it ends it.
    """
    parts = [bytes(ct.DEPTH) + t.encode() + b"\0" for t in texts.to_pylist()]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
    codes = np.zeros(max(0, data.size - ct.DEPTH), np.int64)
    for k in range(ct.DEPTH + 1):
        codes |= data[ct.DEPTH - k : data.size - k] << 8 * k
    sizes = np.array([len(p) for p in parts], np.int64)
    ends = np.cumsum(sizes)
    real = np.ones(codes.size, bool)
    for end in ends[:-1]:
        real[end - ct.DEPTH : end] = False  # the next text's own start
    return codes[real], np.cumsum(sizes - ct.DEPTH)


def turned(strings: np.ndarray) -> np.ndarray:
    """The bytes before the last in reverse order, so that sorting puts like contexts together; turns back too."""
    return strings.byteswap() & ((1 << 56) - 1) | strings & 255


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compress numbers: first the lowest bytes of all, then the next."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T), "zstd", asbytes=True)


def _spread(data: bytes, size: int, kind: type = np.int64) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, width * size, "zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _values(row: dict) -> np.ndarray:
    """Word counts are exact; a logarithm keeps seven digits, half the disk of sixteen."""
    return _spread(row["values"], row["size"], np.float64 if row["bucket"] < 0 else np.float32)


def _keys(row: dict) -> np.ndarray:
    return np.cumsum(_spread(row["keys"], row["size"]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _add(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of some (keys, counts), and the sum of each key's counts."""
    keys, counts = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _count(texts: pa.Array) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """(keys, counts) of the words and of the byte strings of some texts."""
    words, at, _ = running_words(texts)
    counts = np.bincount(at, minlength=len(words))
    keys = [word_key(w) for w, n in zip(words, counts) if n] + [word_key(END)]
    codes = np.sort(turned(strings(texts)[0]))
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return (np.array(keys, np.int64), np.append(counts[counts > 0], len(texts))), (codes[first], np.diff(np.append(first, codes.size)))


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and byte strings of each block with their counts in learning texts, one row per bucket."""
    def dealt(block: int, words: list, codes: list) -> Iterator[pa.RecordBatch]:
        for parts, bucket in ((words, lambda keys: -1 - (keys & 63)), (codes, lambda keys: ((keys >> 40 & 65535) * 40503 & 65535) >> 7)):
            keys, counts = _add(parts)  # strings with the same two bytes before the last share a bucket
            buckets = bucket(keys)
            order = np.argsort(buckets, kind="stable")
            cuts = np.flatnonzero(np.diff(buckets[order])) + 1
            for own in np.split(order, cuts):
                yield _row(block=block, bucket=int(buckets[own[0]]), size=own.size, keys=_squeeze(np.diff(keys[own], prepend=0)), counts=_squeeze(counts[own]))

    last, words, codes = None, [], []
    for batch in batches:
        for rows in slices(batch, 2, 512):
            for block in pc.unique(rows.column(0)).to_pylist():
                if block != last and words:
                    yield from dealt(last, words, codes)
                    words, codes = [], []
                last = block
                for learn in (True, False):
                    texts = rows.column(2).filter(pc.and_(pc.equal(rows.column(0), block), pc.equal(rows.column(1), learn)))
                    if len(texts):
                        for parts, (keys, counts) in zip((words, codes), _count(texts)):
                            parts.append((keys, counts * learn))
                            if len(parts) > 6:
                                parts[:] = [_add(parts)]
    if words:
        yield from dealt(last, words, codes)


def _row(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each bucket in all blocks with their counts in the corpus."""
    for bucket, rows in groupby(_rows(batches), lambda row: row["bucket"]):
        parts = []
        for row in rows:
            parts.append((_keys(row), _spread(row["counts"], row["size"])))
            if len(parts) > 16:
                parts = [_add(parts)]
        keys, counts = _add(parts)
        yield _row(bucket=bucket, size=keys.size, keys=_squeeze(np.diff(keys, prepend=0)), counts=_squeeze(counts), total=int(counts.sum()), known=int((counts > 0).sum()))


def _top_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        keys, counts = turned(_keys(row)), _spread(row["counts"], row["size"]).astype(float)
        orders = ct.in_order(keys)
        for bit in range(8):
            _, below, logs = ct.local_tree(keys, counts, bit, orders)
            value = (keys >> (7 - bit)) & 1
            size = 1 << 16
            place = ct.nodes(keys, bit, 1)
            sums = [np.bincount(place, counts * (1 - value), size), np.bincount(place, counts * value, size), np.bincount((below >> 8 & 255) << 8 | below & 255, logs, size)]
            used = np.unique(place)
            yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(s[used]) for s in sums]], ["node", "zeros", "ones", "logs"])


def key_values(counted: DataFrame) -> DataFrame:
    """``values`` of the keys of each bucket: a word's count, or log10 probability of a string's last byte."""
    sums = counted.where("bucket >= 0").select("size", "keys", "counts").mapInArrow(_top_nodes, "node long, zeros double, ones double, logs double").groupBy("node").agg(
        F.sum("zeros"), F.sum("ones"), F.sum("logs")).toPandas().to_numpy()  # at most 65,280 rows
    place = sums[:, 0].astype(np.int64)
    top = ct.top_tree(place, *sums[:, 1:].T)

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            values = _spread(row["counts"], row["size"]).astype(float)
            if row["bucket"] >= 0:
                values = ct.log10_chances(turned(_keys(row)), values, top).astype(np.float32)
            yield _row(bucket=row["bucket"], size=row["size"], keys=row["keys"], values=_squeeze(values))

    return counted.select("bucket", "size", "keys", "counts").mapInArrow(value, "bucket long, size long, keys binary, values binary")


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values that each block asked for; a bucket's own row comes before those of the blocks."""
    for bucket, rows in groupby(_rows(batches), lambda row: row["bucket"]):
        whole = next(rows)
        keys, values = _keys(whole), _values(whole)
        for row in rows:
            yield _row(block=row["block"], bucket=bucket, size=row["size"], keys=row["keys"], values=_squeeze(values[np.searchsorted(keys, _keys(row))]))


def _score(total: int, distinct: int):
    below = total + 0.1 * (distinct + 1)

    def look_up(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([_keys(r) for r in rows])
        order = np.argsort(keys, kind="stable")
        return keys[order], np.concatenate([_values(r) for r in rows])[order].astype(np.float64)

    def scored(part: pa.RecordBatch, word_keys: np.ndarray, word_counts: np.ndarray, string_keys: np.ndarray, string_logs: np.ndarray) -> pa.RecordBatch:
        end = word_counts[np.searchsorted(word_keys, word_key(END))]
        texts = pa.array(part.column("text").to_pylist(), pa.string())
        words, at, ends = running_words(texts)
        keys = np.array([word_key(w) if w else word_keys[0] for w in words], np.int64)
        counts = word_counts[np.searchsorted(word_keys, keys)][at] if words else np.empty(0)
        logs = np.concatenate([[0], np.cumsum(np.log10((counts + 0.1) / below))])
        known = np.concatenate([[0], np.cumsum(counts > 0)])
        begins = np.concatenate([[0], ends[:-1]])
        codes, stops = strings(texts)
        # Looked up in order, neighbours in the table are read one after the other.
        codes = turned(codes)
        order = np.argsort(codes)
        codes = codes[order]
        first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        values = np.empty(codes.size)
        values[order] = np.repeat(string_logs[np.searchsorted(string_keys, codes[first])], np.diff(np.append(first, codes.size)))
        score = np.add.reduceat(values, np.concatenate([[0], stops[:-1]]))
        return pa.RecordBatch.from_arrays([
            part.column("id"),
            pa.array((ends - begins + 1).astype(np.int64)), pa.array((known[ends] - known[begins] + (end > 0)).astype(np.int64)),
            pa.array(np.full(part.num_rows, total, np.int64)), pa.array(logs[ends] - logs[begins] + np.log10((end + 0.1) / below)), pa.array(score),
        ], ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tables = [], ()
        for batch in batches:
            block, text = batch.column("block").to_numpy(), batch.column("bucket").to_numpy() == TEXT
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (text[1:] != text[:-1])) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                part = batch.slice(start, stop - start)
                if not part.num_rows:
                    continue
                if not text[start]:
                    tables = ()
                    held += part.select(["bucket", "size", "keys", "values"]).to_pylist()
                    continue
                if held:
                    tables = *look_up([r for r in held if r["bucket"] < 0]), *look_up([r for r in held if r["bucket"] >= 0])
                    held = []
                for at in range(0, part.num_rows, 512):
                    yield scored(part.slice(at, 512), *tables)

    return run


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text; both models learn from the rows where ``learn`` is true.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (those seen while learning),
    ``train_tokens``, ``base_score`` (log10 probability from smoothed word counts) and ``score``
    (log10 probability of the text's bytes from the context tree). A-Z count as a-z. Null texts are
    empty, repeated rows are scored each, other columns are ignored. With nothing to learn from, each
    bit has a chance of one half.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    block = F.floor(F.monotonically_increasing_id() / BLOCK)
    blocks = save(docs.select(block.alias("block"), F.coalesce(learn, F.lit(False)).alias("learn"), text.alias("text"), F.col(id_column).alias("id")), "blocks")
    asked = save(blocks.select("block", "learn", "text").mapInArrow(_ask, "block long, bucket long, size long, keys binary, counts binary"), "asked")
    counted = save(asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_add_up, "bucket long, size long, keys binary, counts binary, total long, known long"), "counted")
    total, distinct = counted.where("bucket < 0").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    nothing = lambda name, kind: F.lit(None).cast(kind).alias(name)
    both = key_values(counted).withColumn("block", F.lit(-1).cast("long")).unionByName(asked.select("block", "bucket", "size", "keys", nothing("values", "binary")))
    answers = both.repartition("bucket").sortWithinPartitions("bucket", "block").mapInArrow(_answer, "block long, bucket long, size long, keys binary, values binary")
    rows = answers.select("*", nothing("id", kind), nothing("text", "string")).unionAll(
        blocks.select("block", F.lit(TEXT).cast("long").alias("bucket"), nothing("size", "long"), nothing("keys", "binary"), nothing("values", "binary"), "id", "text"))
    out = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.repartition("block").sortWithinPartitions("block", "bucket").mapInArrow(_score(total, distinct), out).withColumnRenamed("id", id_column)
