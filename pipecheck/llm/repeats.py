"""Remove long strings of bytes that occur more than once anywhere in a corpus.

A string of ``length`` bytes is repeated when it starts at two places of any texts. All strings
that start at neighbouring places and share the same anchor, the half-length piece with the
smallest hash inside them, form one run. Equal strings have equal anchors, so only runs whose
anchor occurs again can hold repeats; all others are dropped on their hashes alone.

Runs with equal bytes are repeated as a whole. Runs that share an anchor but differ somewhere are
compared by suffix sorting (see ``suffixes``), one copy of each. An anchor with very many
different runs is spread over tasks by the content of each string instead. If so many runs could
share a string that one task cannot hold them, its copies are dealt into blocks: each block is sorted,
then one copy of each string from every block.

Texts are known by their MD5 digest, so equal texts are treated alike and rows need no key.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecheck.llm.graph import in_groups
from pipecheck.llm.language_model import running_words
from pipecheck.llm.stage import save, without
from pipecheck.llm.suffixes import sort_suffixes

#: Different runs of one anchor that are sorted in one task, about 1 MB.
GROUP = 2000
#: Single strings in one block, as a multiple of the runs.
BLOCK = 10
#: Bytes of text that are hashed at once; longer texts are read in overlapping parts.
PART = 1 << 20
#: Strings of a run that are looked at together.
TILE = 16
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64((1 << 24) - 1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse modulo 2^64."""
    if _powers[0].size < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            out = np.full(n, base, np.uint64)
            out[0] = 1
            _powers[i] = np.multiply.accumulate(out)
    return _powers[0][:n], _powers[1][:n]


def runs_of(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, first start, last start + 1, anchor hash, anchor's distance from the first start)."""
    piece = length // 2
    span = length - piece + 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if data.size < length:
        return
    up, down = _power(data.size + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[1:])])
    hashes = (total[piece:] - total[:-piece]) * down[: data.size - piece + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_BASE)
    # The smallest hash of each span; its place in the low bits makes the leftmost win.
    least = (hashes & ~_PLACE) | np.arange(hashes.size, dtype=np.uint64)
    have = 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    anchor = (least & _PLACE).astype(np.int64)
    first = np.concatenate([[0], ends[:-1]])
    for i in range(len(texts)):
        if ends[i] - first[i] < length:
            continue
        own = anchor[first[i] : ends[i] - length + 1]
        cuts = np.flatnonzero(np.diff(own)) + 1
        starts = np.concatenate([[0], cuts])
        keys = hashes[own[starts]].view(np.int64)
        yield from zip([i] * len(starts), starts.tolist(), [*cuts.tolist(), len(own)], keys.tolist(), (own[starts] - first[i] - starts).tolist())


def _scan(length: int):
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int32()]

    def rows(parts: list[tuple[bytes, int, bytes]]) -> Iterator[pa.RecordBatch]:
        found = [
            (anchor, xxhash.xxh3_64_intdigest(parts[i][2][a : b + length - 1]) - 2**63, parts[i][0], parts[i][1] + a, parts[i][1] + b, lead)
            for i, a, b, anchor, lead in runs_of([text for *_, text in parts], length)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], ["anchor", "content", "text", "start", "stop", "lead"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                key, text = key.as_py(), text.as_py()
                for at in range(0, len(text) - length + 1, PART):  # parts overlap, so that each string is in one
                    held.append((key, at, text[at : at + PART + length - 1]))
                    size += len(held[-1][2])
                    if size >= PART:
                        yield from rows(held)
                        held, size = [], 0
        yield from rows(held)

    return run


def _sort_group(length: int):
    """Which strings of runs that occur once are repeated in other runs of the same anchor.

    A block of single strings (``block`` from 0 on) also gives one copy of each string, to be compared
    with those of other blocks; ``copies`` over 1 marks those whose places are already given.
    """
    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, part, block = (group.column(c)[0].as_py() for c in ("anchor", "part", "block"))
        rows = group.select(["text", "start", "lead", "copies", "bytes"]).to_pylist()
        # Equal strings lie equally far from the anchor; a tile is a stretch of such distances.
        tiles = defaultdict(list)
        for n, row in enumerate(rows):
            count = len(row["bytes"]) - length + 1
            for tile in range((row["lead"] - count + 1) // TILE, row["lead"] // TILE + 1):
                low, high = max(0, row["lead"] - tile * TILE - TILE + 1), min(count - 1, row["lead"] - tile * TILE)
                whole = high - low == TILE - 1
                tiles[tile].append((n, low, high, row["bytes"][high : low + length] if whole else None))
        found = defaultdict(list)
        several = []
        for parts in tiles.values():
            # Strings of a full tile share all but a few outer bytes; without a partner in those it cannot repeat.
            seen = defaultdict(int)
            for *_, core in parts:
                seen[core] += 1
            parts = [p for p in parts if p[3] is None or seen[p[3]] > 1 or seen[None]]
            if len(parts) < 2:
                continue
            text = b"".join(rows[n]["bytes"][low : high + length] for n, low, high, _ in parts)
            sizes = [high - low + length for _, low, high, _ in parts]
            base = np.cumsum([0, *sizes[:-1]])
            starts = np.concatenate([b + np.arange(high - low + 1) for b, (_, low, high, _) in zip(base, parts)])
            owner = [(n, low + k) for n, low, high, _ in parts for k in range(high - low + 1)]
            for equal in sort_suffixes(text, starts, length):
                if len(equal) > 1:
                    several.append(owner[equal[0]][0])
                    for i in equal:
                        found[owner[i][0]].append(owner[i][1])
        out = [(rows[n]["text"], rows[n]["start"] + a, rows[n]["start"] + b + length, *[None] * 5)
               for n, places in found.items() if rows[n]["copies"] == 1 for a, b in _stretches(sorted(places))]
        if block >= 0:
            one_each = [(rows[n], 2) for n in several] + [(row, row["copies"]) for n, row in enumerate(rows) if n not in found]
            out += [(row["text"], row["start"], None, anchor, part, row["lead"], copies, row["bytes"]) for row, copies in one_each]
        if out:
            types = [pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["text", "from", "to", "anchor", "part", "lead", "copies", "bytes"])

    return run


def _stretches(places: list[int]) -> Iterator[tuple[int, int]]:
    first = last = places[0]
    for p in places[1:]:
        if p > last + 1:
            yield first, last
            first = p
        last = p
    yield first, last


def _fetch(length: int, group: int):
    """The bytes of each wanted run; runs of crowded anchors as one row per string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                out = []
                for row in batch.slice(i, 100).to_pylist():
                    for r in row["wanted"]:
                        data = row["data"][r["start"] : r["stop"] + length - 1]
                        if r["variants"] <= group:
                            out.append((r["anchor"], 0, -1, row["text"], r["start"], r["lead"], r["copies"], data))
                        else:
                            # Each run holds a string once at most, so this many blocks are enough for any string.
                            blocks = -(-r["variants"] // (BLOCK * group))
                            block = xxhash.xxh3_64_intdigest(row["text"] + b"%d" % r["start"]) % blocks if blocks > 1 else -1
                            for k in range(r["stop"] - r["start"]):
                                string = data[k : k + length]
                                out.append((r["anchor"], xxhash.xxh3_64_intdigest(string) - 2**63, block, row["text"], r["start"] + k, r["lead"] - k, r["copies"], string))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["anchor", "part", "block", "text", "start", "lead", "copies", "bytes"])

    return run


def _merged(found: np.ndarray | None) -> list[dict]:
    """Spans in order, those that touch as one."""
    merged: list[dict] = []
    for start, end in sorted((s["from"], s["to"]) for s in found) if found is not None else ():
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def _cut(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(data, spans):
        merged = _merged(found)
        edges = [0, *[e for s in merged for e in (s["start"], s["end"])], len(text)]
        out.append((merged, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
    return pd.DataFrame(out, columns=["spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 400, text_column: str = "text", group: int = GROUP) -> DataFrame:
    """``docs`` with ``spans`` (removed byte ranges, merged) and ``kept`` (all other bytes).

    Every byte covered by a string of ``length`` bytes that also starts elsewhere is removed, its
    first occurrence included. Null texts count as empty; shorter texts stay whole; rows that repeat
    remove each other. Anchors with more than ``group`` different runs are spread. Input columns named ``spans`` or ``kept`` are replaced.
    """
    cut = F.pandas_udf(_cut, "struct<spans:array<struct<start:int,end:int>>,kept:binary>")
    return _with_repeats(docs.select(*without(docs, "spans", "kept")), length, text_column, group).select("row", cut("data", "found").alias("cut")).select("row.*", "cut.*")


def _with_repeats(docs: DataFrame, length: int, text_column: str, group: int = GROUP) -> DataFrame:
    """Each ``row`` of ``docs`` with its ``data`` and the repeated ranges ``found`` there, not merged."""
    data = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    named = docs.select(F.unhex(F.md5(data)).alias("text"), data.alias("data"))
    runs = save(named.where(F.octet_length("data") >= length).mapInArrow(_scan(length), "anchor long, content long, text binary, start int, stop int, lead int"), "runs", "gzip")
    again = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    runs = save(runs.join(again, "anchor", "left_semi"), "repeated")

    same = ["anchor", "content", "lead"]
    variants = save(runs.groupBy(*same).agg(F.count("*").alias("copies"), F.min(F.struct("text", "start", "stop")).alias("at")), "variants")
    whole = runs.join(variants.where("copies > 1").select(*same), same, "left_semi").select("text", F.col("start").alias("from"), (F.col("stop") + length - 1).alias("to"))

    mixed = variants.groupBy("anchor").agg(F.count("*").alias("variants"), F.min("copies").alias("least")).where("variants > 1 and least = 1")
    wanted = (
        variants.join(mixed, "anchor").select("at.text", F.struct("anchor", "at.start", "at.stop", "lead", "copies", "variants").alias("run"))
        .groupBy("text").agg(F.collect_list("run").alias("wanted"))
    )
    texts = named.join(wanted.select("text"), "text", "left_semi").dropDuplicates(["text"])
    pieces = texts.join(wanted, "text").mapInArrow(_fetch(length, group), "anchor long, part long, block long, text binary, start int, lead int, copies long, bytes binary")
    out = "text binary, from int, to int, anchor long, part long, lead int, copies long, bytes binary"
    partly = save(in_groups(pieces, ["anchor", "part", "block"], _sort_group(length), out), "partly")
    one_each = partly.where("bytes is not null").select("anchor", "part", F.lit(-1).cast("long").alias("block"), "text", F.col("from").alias("start"), "lead", "copies", "bytes")
    across = in_groups(one_each, ["anchor", "part"], _sort_group(length), out)

    spans = whole.unionAll(partly.where("bytes is null").select("text", "from", "to")).unionAll(across.select("text", "from", "to")).distinct().groupBy("text").agg(F.collect_list(F.struct("from", "to")).alias("found"))
    kept = docs.select(F.struct(*docs.columns).alias("row"), F.unhex(F.md5(data)).alias("text"), data.alias("data"))
    return kept.join(spans, "text", "left").select("row", "data", "found")


def as_text(data: str) -> Column:
    """Bytes as text. A cut may fall inside a character; what is left of it is not text."""
    return F.replace(F.make_valid_utf8(F.col(data).cast("string")), F.lit("\ufffd"), F.lit(""))


def _word_hashes(texts: pd.Series) -> pd.Series:
    out: list[bytes] = []
    for start in range(0, len(texts), 200):
        words, at, ends = running_words(pa.array(texts.iloc[start : start + 200], pa.string()).fill_null(""))
        hashes = np.array([xxhash.xxh32_intdigest(w) for w in words], np.uint32)[at].tobytes() if at.size else b""
        out += [hashes[4 * a : 4 * b] for a, b in zip([0, *ends], ends)]
    return pd.Series(out, dtype=object)


def _without_words(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans):
        if cuts := _merged(found):
            starts = [m.start() for m in re.finditer(r"[^ \t\n\v\f\r]+", text)] + [len(text)]
            edges = [0, *[starts[e] for cut in cuts for e in (-(-cut["start"] // 4), cut["end"] // 4)], len(text)]
            text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        out.append(text)
    return pd.Series(out, dtype=object)


def remove_repeated_words(docs: DataFrame, words: int = 51, text_column: str = "text") -> DataFrame:
    """``docs`` without the passages of ``words`` words or more that occur again anywhere; ``cut`` tells which texts held one.

    Each word is four bytes of hash, so a passage has the same length however long its words are.
    White space may differ between the copies. Texts without such a passage stay as they are; null stays null.
    """
    docs = docs.select(*without(docs, "cut"))
    # Saved, so that no task runs two Python workers and no text is hashed twice.
    hashed = save(docs.select(F.struct(*docs.columns).alias("doc"), F.pandas_udf(_word_hashes, "binary")(text_column).alias("words")), "word-hashes", "gzip")
    found = _with_repeats(hashed, 4 * words, "words").select("row.doc", "found")
    rest = F.pandas_udf(_without_words, "string")(f"doc.{text_column}", "found")
    return found.select("doc", rest.alias("rest"), F.col("found").isNotNull().alias("cut")).select(
        *[F.col("rest" if c == text_column else f"doc.`{c}`").alias(c) for c in docs.columns], "cut")
