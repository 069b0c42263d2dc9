"""Find benchmark items inside documents, allowing a few edits.

An item may differ from its copy by ``budget`` edits (insert, delete, replace a character).
Cut into ``budget + 1`` pieces, at least one piece must then occur unchanged, so every copy
shows up as an exact piece hit. One automaton finds all pieces in one pass over a text, and
Myers' bit-parallel distance, with one bit per item character, verifies the place of each hit.
Texts are compared in lower case, with everything but letters and digits read as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Benchmark characters searched for in one pass over the documents; about 100 bytes of memory each.
PASS_CHARS = 2_000_000


def plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def edit_budget(size: int, rate: float) -> int:
    return int(size * rate)


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``item`` in ``budget + 1`` nearly equal pieces with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def myers(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    size = len(item)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, (size, 0)
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        plus, minus = down | (full & ~(across | up)), up & across
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
        plus, minus = plus << 1 & full, minus << 1 & full
        same |= down
        up, down = minus | (full & ~(same | plus)), plus & same
        if score < best[0]:
            best = (score, at)
    return best


class Finder:
    """Searches texts for a list of (id, plain item); items under ``min_chars`` only as whole words without edits."""

    def __init__(self, items: list[tuple[int, str]], rate: float, min_chars: int = 0):
        import ahocorasick

        self.items = [(key, item, edit_budget(len(item), rate) if len(item) >= min_chars else -1) for key, item in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item, budget) in enumerate(self.items):
            for offset, piece in pieces(item, max(0, budget)):
                found.setdefault(piece, []).append((n, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """(item id, edits, end of the copy) of the closest copy of each item in ``text``."""
        best: dict[int, tuple[int, int]] = {}
        tried: dict[int, int] = {}
        for end, (size, places) in self.automaton.iter(text):
            for n, offset in places:
                _, item, budget = self.items[n]
                start = end + 1 - size - offset
                if best.get(n, (1, 0))[0] == 0 or tried.get(n) == start:
                    continue  # an exact copy is known, or another piece led to this very place
                tried[n] = start
                if budget < 0:
                    if text[start - 1 : start] in ("", " ") and text[end + 1 : end + 2] in ("", " "):
                        best[n] = (0, end + 1)
                    continue
                if start >= 0 and text.startswith(item, start):
                    best[n] = (0, start + len(item))
                    continue
                low = max(0, start - budget)
                edits, stop = myers(item, text[low : start + len(item) + budget])
                if edits <= budget and edits < best.get(n, (budget + 1, 0))[0]:
                    best[n] = (edits, low + stop)
        return [(self.items[n][0], edits, stop) for n, (edits, stop) in best.items()]


def find_items(
    docs: DataFrame, benchmark: DataFrame, rate: float = 0.05, min_chars: int = 40,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per document and item found in it: both ids, ``edits`` and ``end``.

    ``rate`` edits per item character are allowed; ``end`` is where the closest copy ends in the
    document's plain text. Items with fewer than ``min_chars`` plain characters must occur word for
    word. Null texts and those without letters or digits match nothing. Items of equal text are
    found under each of their ids, repeated rows of one item once. A benchmark larger than
    ``PASS_CHARS`` is searched for in several passes, so a task holds a bounded part of it.
    """
    key_type, item_type = docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    items = benchmark.select(F.col(item_column).alias("key"), plain(F.col(item_text)).alias("item")).where("item != ''").distinct()
    total = items.agg(F.sum(F.length("item"))).first()[0] or 0
    passes = -(-total // PASS_CHARS) or 1
    texts = docs.select(F.col(id_column).alias("id"), plain(F.col(text_column)).alias("text")).where("text != ''")
    found = []
    for n in range(passes):
        part = docs.sparkSession.sparkContext.broadcast(
            [tuple(r) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == n).collect()])

        def search(batches: Iterator[pa.RecordBatch], part=part) -> Iterator[pa.RecordBatch]:
            finder = Finder(part.value, rate, min_chars)
            for batch in batches:
                if not part.value:
                    continue
                rows = [(key, *hit) for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for hit in finder.search(text)]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "item", "edits", "end"])

        types = [pa_type(key_type), pa_type(item_type), pa.int32(), pa.int64()]
        found.append(texts.mapInArrow(search, f"id {key_type}, item {item_type}, edits int, end long"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "edits", "end")


def pa_type(name: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[name]


def clean_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Documents that hold no benchmark item, with all of their columns."""
    found = find_items(docs, benchmark, **options)
    key = options.get("id_column", "doc_id")
    return docs.join(found.select(key).distinct(), key, "left_anti").select(docs.columns)
