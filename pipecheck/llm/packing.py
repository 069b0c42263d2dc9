"""Pack documents into token sequences of one length: concatenate and cut.

First pass: every partition encodes its documents once, in order, and keeps each document's
place among the partition's own tokens. The partitions' totals, one number each, are summed up
to give the place where each partition starts. Second pass: every document then knows its global
token offset and is cut at the multiples of the sequence length, without looking at any other.
Only the very last sequence needs padding.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecheck.llm.stage import save, slices

#: Words that an encoder remembers at most, in about 50 bytes each.
CACHED_WORDS = 1_000_000


class WordTable:
    """Token ids of many words in a few flat arrays; a word is known by 128 bits of its hash."""

    def __init__(self):
        self._keys, self._order = np.empty((0, 2), np.uint64), np.empty(0, np.uint64)  # sorted by the first half
        self._first, self._size, self._ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each word, given its key; -1 for unknown words."""
        if not len(self):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self._order, keys[:, 0]), len(self) - 1)
        return np.where((self._keys[at] == keys).all(axis=1), at, -1)

    def add(self, words: dict[str, bytes]) -> None:
        """Add words that the table lacks."""
        size = np.array([len(x) // 4 for x in words.values()], np.int64)
        keys = np.concatenate([self._keys, word_keys(words)])
        order = np.argsort(keys[:, 0])
        self._first = np.concatenate([self._first, self._ids.size + np.cumsum(size) - size])[order]
        self._keys, self._order, self._size = keys[order], keys[order, 0], np.concatenate([self._size, size])[order]
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(words.values()), "<u4")])

    def ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words at some places, one word after the other, and where each word ends."""
        count = self._size[at]
        ends = np.cumsum(count)
        places = np.repeat(self._first[at] - (ends - count), count)
        places += np.arange(places.size)
        return self._ids[places], ends


def word_keys(words: Iterable[str]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    Right for tokenizers that ignore case and white space and split words from punctuation, so
    that a text's tokens are those of its words in turn. Arrow and numpy handle the running words;
    Python sees the distinct ones only.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known = WordTable()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Unsigned 32-bit ids of each text; null counts as empty."""
        rows = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        running = rows.flatten().dictionary_encode()
        words = running.dictionary.to_pylist()
        if len(self._known) > CACHED_WORDS:
            self._known = WordTable()
        keys = word_keys(words)
        places = self._known.find(keys)
        if (places < 0).any():
            self._learn([words[i] for i in np.flatnonzero(places < 0)])
            places = self._known.find(keys)
        ids, ends = self._known.ids(places[running.indices.to_numpy()])
        cuts = np.concatenate([[0], ends])[rows.offsets.to_numpy() - rows.offsets[0].as_py()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, new: list[str]) -> None:
        """Encode new words; letters with punctuation after them as two parts."""
        parts = {w: (stem, w[len(stem):]) for w in new if (stem := w.rstrip(string.punctuation)).lower().isalpha()}
        stems, tails = {stem for stem, _ in parts.values()}, {tail for _, tail in parts.values()}
        pieces = [*stems.difference(new), *tails]  # a new word is no known piece
        at = self._known.find(word_keys(pieces))
        ids, ends = self._known.ids(at[at >= 0])
        data, ends = ids.tobytes(), (4 * ends).tolist()
        found = dict(zip([pieces[i] for i in np.flatnonzero(at >= 0)], [data[a:b] for a, b in zip([0, *ends], ends)]))
        fresh = self._encode_letters(list(stems - found.keys()))
        others = [*(w for w in new if w not in parts), *(tails - found.keys())]
        for start in range(0, len(others), 256):
            some = others[start : start + 256]
            fresh.update(zip(some, [_pack(x.ids) for x in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]))
        found |= fresh
        self._known.add(fresh | {w: found[stem] + found[tail] for w, (stem, tail) in parts.items() if tail})

    def _encode_letters(self, stems: list[str]) -> dict[str, bytes]:
        """Encode words of letters a thousand at a time, which is far faster than one by one."""
        out = {}
        for at in range(0, len(stems), 1000):
            some = stems[at : at + 1000]
            found = self._tokenizer.encode(" ".join(some), add_special_tokens=False)
            ends = np.cumsum(np.bincount(found.word_ids, minlength=len(some))) * 4
            ids = _pack(found.ids)
            out.update(zip(some, [ids[a:b] for a, b in zip([0, *ends], ends)]))
        return out


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``ids`` (with ``end_id`` last), ``part`` and ``before``: tokens before it in its partition."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file, a few MB
    end = _pack([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        encoder = WordEncoder(definition.value)
        for batch in batches:
            for rows in slices(batch, 1, 1000):
                ids = [x.tobytes() + end for x in encoder.encode(rows.column(1))]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts)],
                    ["id", "ids", "part", "before"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"id {kind}, ids binary, part int, before long")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    Columns: the id column, ``start`` (the document's tokens before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.
    Every document ends with ``end_id``, so null and empty texts are one piece of one token;
    repeated rows are packed once each; other columns are ignored; an empty table has no pieces.
    """
    tokens = save(encode_documents(docs, tokenizer_path, end_id, id_column, text_column), "tokens")
    sizes = tokens.groupBy("part").agg(F.max(F.col("before") + F.octet_length("ids") / 4).cast("long").alias("n"))
    # One row per partition: small whatever the table holds.
    first = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    total = (F.octet_length("ids") / 4).cast("long")
    placed = tokens.join(F.broadcast(first), "part").select("id", "ids", (F.col("first") + F.col("before")).alias("at"), total.alias("doc_tokens"))
    windows = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))
    cut = placed.select("*", F.explode(windows).alias("sequence_id"))
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("at"))
    stop = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("at"))
    return (
        cut.withColumns({"start": start.cast("long"), "length": (stop - start).cast("long")})
        .select(
            F.col("id").alias(id_column), "start", "length",
            F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
            "doc_tokens", F.col("sequence_id").cast("long").alias("sequence_id"),
            (F.col("at") + F.col("start") - F.col("sequence_id") * length).cast("long").alias("offset"),
        )
    )


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Whole sequences: ``sequence_id``, padded ``ids``, and ``pieces`` (document, start, offset, length)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "start", F.col(id_column), "ids")))
    pad = _pack([pad_id])
    joined = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return (
        pieces.groupBy("sequence_id").agg(parts.alias("parts"))
        .select(
            "sequence_id", F.rpad(joined, length * 4, F.lit(pad)).alias("ids"),
            F.transform("parts", lambda p: F.struct(p[id_column].alias(id_column), p["start"].alias("start"), p["offset"].alias("offset"), p["length"].alias("length"))).alias("pieces"),
        )
    )
