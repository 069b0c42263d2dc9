"""Group the spelling variants of all words: pairs that one inserted, deleted or replaced letter parts.

A word is a row of letter counts. One edit changes it little: two words are near only if the squared
distance of their counts is two at most, and a matrix product gives that distance for all pairs of a
block. Blocks are small because an edit touches at most two letters: with all letters in four classes,
near words agree in the counts of two whole classes at least, so words meet by the counts of each two
classes. A pair that agrees in more than two is kept in the first such block only. Blocks of very many
words are cut, and every two cuts meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecheck.llm.stage import save

#: Letters of the words that are compared, after A-Z became a-z.
LETTERS = "[a-zÀ-ÿ]+"
#: Columns of letter counts (letters that share one only cost a needless look) and their classes.
COLUMNS, CLASSES = 64, 4
PAIRS = list(combinations(range(CLASSES), 2))
#: Words of one cut of a block.
CUT = 8192
#: Distinct words that a task counts before it passes them on, and letters it reads at once.
HELD, PART = 300_000, 1 << 20


def _parts(text: str) -> Iterator[str]:
    """A text in parts of bounded length, cut between words."""
    edge, start = re.compile(f"(?!{LETTERS}).", re.DOTALL), 0
    while len(text) - start > PART:
        found = edge.search(text, start + PART)
        stop = found.end() if found else len(text)
        yield text[start:stop]
        start = stop
    yield text[start:] if start else text


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts = re.compile(LETTERS), Counter()

    def passed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            for text in pc.ascii_lower(batch.column(0).slice(start, 64)).to_pylist():
                for part in _parts(text or ""):
                    counts.update(words.findall(part))
            if len(counts) > HELD:
                yield passed_on()
                counts.clear()
    yield passed_on()


def letter_counts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter counts of each word, the code points of all words in a row, and where each word starts."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(words).to_numpy()
    row = np.repeat(np.arange(sizes.size), sizes)
    counts = np.bincount(row * COLUMNS + points % COLUMNS, minlength=sizes.size * COLUMNS).reshape(-1, COLUMNS)
    return counts, points, np.cumsum(sizes) - sizes


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word and two classes: a hash of the counts of both classes' letters."""
    weights = np.random.default_rng(1).integers(-2**62, 2**62, (COLUMNS, len(PAIRS)))
    for k, pair in enumerate(PAIRS):
        weights[~np.isin(np.arange(COLUMNS) % CLASSES, pair), k] = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            keys = letter_counts(part.column(0))[0] @ weights + np.arange(len(PAIRS))
            again = pa.array(np.repeat(np.arange(part.num_rows), len(PAIRS)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.tile(np.arange(len(PAIRS), dtype=np.int32), part.num_rows)), *[c.take(again) for c in part.columns]],
                ["block", "pair", "word", "n"])


def _may_be_near(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A quick look at bytes: false only if more than one edit parts a pair."""
    width = 24
    row, at = np.repeat(np.arange(sizes.size), sizes), np.arange(points.size) - np.repeat(starts, sizes)
    left, right = np.zeros((2, sizes.size, width), np.uint8)
    short = sizes[row] <= width
    left[row[short], at[short]] = points[short]
    right[row[short], (width - sizes[row] + at)[short]] = points[short]
    same = lambda side: ((side[a] == side[b]) & (side[a] != 0)).sum(axis=1)
    ahead = same(left)
    return (sizes[b] > width) | np.where(sizes[a] == sizes[b], ahead >= sizes[a] - 1, ahead + same(right) >= sizes[a])


def _one_edit(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns word ``a`` into ``b``, which is as long or one letter longer."""
    def common(back: bool) -> np.ndarray:
        length, same = np.zeros(a.size, np.int64), np.arange(a.size)
        while same.size:
            at = length[same]
            same = same[at < sizes[a[same]]]
            at = length[same]
            i, j = starts[a[same]] + at, starts[b[same]] + at
            if back:
                i, j = starts[a[same]] + sizes[a[same]] - 1 - at, starts[b[same]] + sizes[b[same]] - 1 - at
            same = same[points[i] == points[j]]
            length[same] += 1
        return length

    return common(False) + common(True) >= sizes[b] - 1


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a block with near words there: how many, and the one of largest count."""
    def whole_blocks() -> Iterator[pa.Table]:
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("block", "low", "high")])
            last = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
            if held and (keys[:, 0] != before).any():
                yield pa.Table.from_batches(held)
                held = []
            before = keys[:, -1]
            if last.size:
                yield pa.Table.from_batches([*held, batch.slice(0, last[-1] + 1)])
                held = [batch.slice(last[-1] + 1)]
            else:
                held.append(batch)
        if held:
            yield pa.Table.from_batches(held)

    for table in whole_blocks():
        yield from _near_in_blocks(table.combine_chunks())


def _alike(counts: np.ndarray, first: np.ndarray, own: np.ndarray, all_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose squared distance is two at most.

    Block ``k`` compares ``own[k]`` rows from ``first[k]`` on with the ``all_[k]`` rows from there on.
    """
    x = counts.astype(np.float32 if counts.max(initial=0) < 1000 else np.float64)
    square, found = (x * x).sum(axis=1), []

    def compare(start: np.ndarray, rows: np.ndarray, others: np.ndarray, real: np.ndarray | None) -> None:
        apart = x[rows] @ x[others].swapaxes(-1, -2)
        apart *= -2
        apart += square[rows][..., None]
        apart += square[others][..., None, :]
        *group, i, j = np.nonzero(apart <= 2 if real is None else (apart <= 2) & real)
        group = group[0] if group else 0
        found.append(np.stack([start[group] + i, others[..., j] if others.ndim == 1 else others[group, j]]))

    small = own * all_ <= 1024
    for k in np.flatnonzero(~small):
        others = np.arange(first[k], first[k] + all_[k])
        for row in range(first[k], first[k] + own[k], 512):
            compare(np.array([row]), np.arange(row, min(row + 512, first[k] + own[k])), others, None)
    # Small blocks of like size are multiplied together.
    up = lambda n: 1 << np.ceil(np.log2(n)).astype(int)
    shape = up(own) * 4096 + up(all_)
    for wanted in np.unique(shape[small]):
        some, height, width = np.flatnonzero(small & (shape == wanted)), wanted // 4096, wanted % 4096
        step = max(1, (1 << 20) // (height * width + (height + width) * COLUMNS))
        for at in range(0, some.size, step):
            k = some[at : at + step]
            place = lambda size: np.minimum(first[k][:, None] + np.arange(size), len(x) - 1)
            real = (np.arange(height) < own[k][:, None])[:, :, None] & (np.arange(width) < all_[k][:, None])[:, None, :]
            compare(first[k], place(height), place(width), real)
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    return a[a < b], b[a < b]


def _near_in_blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
    words, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
    counts, points, starts = letter_counts(words)
    sizes = np.diff(np.append(starts, points.size))
    low, high, cut, pair = (table.column(c).to_numpy() for c in ("low", "high", "cut", "pair"))
    keys = np.stack([table.column("block").to_numpy(), low, high])
    block = np.cumsum(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
    # In order of length, words meet those as long and those one letter longer.
    order = np.lexsort([sizes, block])
    key = block[order] * (sizes.max() + 2) + sizes[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    own = np.diff(np.append(first, key.size))
    longer = np.append(key[first[1:]] == key[first[:-1]] + 1, False)
    every = own + np.where(longer, np.append(own[1:], 0), 0)
    some = every > 1
    a, b = (order[p] for p in _alike(counts[order], first[some], own[some], every[some]))
    meet = (np.minimum(cut[a], cut[b]) == low[a]) & (np.maximum(cut[a], cut[b]) == high[a])
    a, b = a[meet], b[meet]
    for test in (_may_be_near, _one_edit):
        near = test(points, starts, sizes, a, b)
        a, b = a[near], b[near]
    # Classes in which a pair differs; it counts in the first two that it agrees in.
    differs = (counts[a] != counts[b]).reshape(-1, COLUMNS // CLASSES, CLASSES).any(axis=1)
    agrees = np.stack([~differs[:, p].any(axis=1) for p in map(list, PAIRS)], axis=1)
    own = agrees.argmax(axis=1) == pair[a]
    a, b = np.concatenate([a[own], b[own]]), np.concatenate([b[own], a[own]])
    if a.size:
        # Words are in order within a block, so places order them too.
        order = np.lexsort([b, -n[b], a])
        a, b = a[order], b[order]
        begin = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(a[begin])), pa.array(np.diff(np.append(begin, a.size))), pa.array(-n[b[begin]]), words.take(pa.array(b[begin]))],
            ["word", "n_near", "less", "mate"])


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` with near words: ``n_near`` and ``best`` (``less``: minus its ``n``; ``mate``)."""
    keyed = save(words.select("word", "n").mapInArrow(_keys, "block long, pair int, word string, n long"), "letters")
    sizes = keyed.groupBy("block").count().where("count > 1")
    cuts = F.when(F.col("count") > 2 * CUT, F.ceil(F.col("count") / CUT)).otherwise(1).cast("int")
    units = (
        keyed.join(sizes.withColumn("cuts", cuts), "block")
        .withColumn("cut", F.pmod(F.xxhash64("word"), "cuts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        .select("block", F.least("cut", "other").alias("low"), F.greatest("cut", "other").alias("high"), "cut", "pair", "word", "n"))
    keys = ["block", "low", "high"]
    found = units.repartition(*keys).sortWithinPartitions(*keys, "word").mapInArrow(_near, "word string, n_near long, less long, mate string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "mate")).alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms from each word ends. Chains have no cycles.

    Every step doubles the way that each word has gone, so a chain of a thousand takes ten steps.
    """
    now = save(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = save(now.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        now = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return now


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, factor: int = 2, text_column: str = "text") -> DataFrame:
    """Every word with its usual spelling.

    Words are runs of Latin letters in all whole texts, A-Z lower-cased, of ``min_length`` letters and
    ``min_count`` occurrences (``n``) at least. Near words differ by one inserted, deleted or replaced
    letter. ``form`` is the near word of largest ``n`` (then the first in code-point order) if it occurs
    ``factor`` times as often as the word, else null; ``form_n`` its ``n``. ``root`` is the end of the chain
    of forms, the word itself without a form; ``n_near`` counts near words. Null and empty texts hold no
    words, repeated rows count each, other columns are ignored.
    """
    counted = docs.select(text_column).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = save(counted.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    near = words.join(near_words(words), "word", "left")
    usual = -F.col("best.less") >= factor * F.col("n")
    found = save(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.mate")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "near-words")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
