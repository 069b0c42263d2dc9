"""Operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from pipecheck.llm import chat, context_tree, decontamination, language_model, near_texts, near_vectors, packing, quality, repeats, sharding, suffixes, urls

DOCS = "doc_id long, text string, shard string, score string"
TOKENIZER = f"{os.environ.get('TOKENIZER_DIR')}/word_bpe_49k.json"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, null, empty and long ones, a repeated row."""
    base = [words(i, 80) for i in range(30)]
    near = [base[0].replace(base[0].split()[40], "changed", 1) for _ in range(2)]
    shared = [words(90 + i, 5) + " " + base[5] + " " + words(95 + i, 5) for i in range(3)]
    texts = [*base, *near, *shared, base[1], base[1], None, "", "one two", "One two.", "abcd" * 600, words(7, 3000)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).repartition(3)


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_is_one_to_one_and_invertible(n):
    places = sharding.permute(np.arange(n), n, seed=4)
    assert sorted(places) == list(range(n))
    assert (sharding.permute(places, n, seed=4, backwards=True) == np.arange(n)).all()
    assert sharding.row_at(*sharding.place_of(n - 1, n, 3), n, 3) == n - 1


def test_shards_are_even_gapless_and_independent_of_files(docs):
    first = sharding.shard_rows(docs, "doc_id", 4).select("doc_id", "shard", "slot").collect()
    again = sharding.shard_rows(docs.repartition(7), "doc_id", 4).select("doc_id", "shard", "slot").collect()
    assert sorted(first) == sorted(again)
    sizes = Counter(r["shard"] for r in first)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in first) == sorted((s, i) for s, n in sizes.items() for i in range(n))


def test_pieces_join_to_the_tokens_of_each_text(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    unique = docs.distinct()
    pieces = packing.pack_documents(unique, TOKENIZER, length=64).orderBy("sequence_id", "offset").collect()
    got, at = {}, 0
    for p in pieces:
        assert p["sequence_id"] * 64 + p["offset"] == at
        at += p["length"]
        got.setdefault(p["doc_id"], []).append((p["start"], p["ids"]))
    for doc_id, text, *_ in unique.collect():
        ids = b"".join(x for _, x in sorted(got[doc_id]))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_odd_words_are_encoded_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    texts = ["don't I'LL it's, x's''s", "ΑΣ ΣΑΣ. É́a", "a b \x0bc", "İstanbul ß ẞ's", "日本語。テスト हिन्दी", "²½x a_b __a", "x́ ́x a.́"]
    encoder, plain = packing.WordEncoder(open(TOKENIZER, encoding="utf-8").read()), Tokenizer.from_file(TOKENIZER)
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_chats_read_back_as_written(spark):
    # Made-up turns that hold the format's own control strings.
    rows = [(1, 0, "user", "a<|user|>b<\\|"), (1, 1, "user", "</s>[INST] <\\\\|"), (1, 2, "assistant", "<"), (1, 3, "assistant", "|x"), (2, 0, None, None), (2, 1, "a|>b", "\n")]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = {r[0]: (r[1], r[2]) for r in chats.select("conv_id", chat.read_turns(chats["text"]), chat.learned_text(chats["segments"])).collect()}
    for conv in (1, 2):
        own = [r for r in rows if r[0] == conv]
        assert [tuple(t) for t in read[conv][0]] == [(r[2] or "", r[3] or "") for r in own]
        assert read[conv][1] == "".join(r[3] for r in own if r[2] == "assistant")


def test_longest_url_rule_decides_and_the_model_judges_the_rest(spark):
    rules = [urls.Rule("net", "/", "block"), urls.Rule("a.net", "/en/", "allow")]
    rows = [(f"http://{'x' * (i % 3)}a.net/en/{i}",) for i in range(40)] + [(f"http://b.net/pills/{i}",) for i in range(40)]
    rows += [("HTTP://C.org/en/1?q",), ("http://c.org/pills/9",), (None,), ("no address",), ("http://xa.net",)]
    got = {r["url"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "url string"), rules).collect()}
    assert got["http://a.net/en/0"]["rule"] == "a.net/en/" and got["http://xa.net/en/1"]["rule"] == "net/"
    assert (got["HTTP://C.org/en/1?q"]["host"], got["HTTP://C.org/en/1?q"]["path"]) == ("c.org", "/en/1")
    assert got["http://c.org/pills/9"]["verdict"] == "block" and got["HTTP://C.org/en/1?q"]["verdict"] == "allow"
    assert got[None]["host"] == "" and got["no address"]["rule"] is None and got["http://xa.net"]["rule"] is None


def test_url_model_reads_queries_and_addresses_without_a_scheme(spark):
    # Made-up addresses; only the query tells the blocked ones.
    rules = [urls.Rule("a.net", "/", "allow"), urls.Rule("b.net", "/", "block")]
    rows = [(f"http://{host}.net/x?q={word}{i}",) for i in range(30) for host, word in (("a", "garden"), ("b", "pills"))]
    rows += [("http://c.org/x?q=pillspills",), ("http://c.org/x?q=gardengarden",), ("c.org/x?q=pillspills",), ("c.org/x#gardengarden",)]
    got = {r["url"]: r["verdict"] for r in urls.judge_urls(spark.createDataFrame(rows, "url string"), rules).collect()}
    assert [got[r[0]] for r in rows[-4:]] == ["block", "allow", "block", "allow"]


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.collect()
    sets = [set(s.tolist()) for s in near_texts.gram_sets(pa.array([r["text"] for r in rows], pa.string()), 5)]
    linked = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    got = near_texts.near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["n_links"]) for r in got) == sorted((r["doc_id"], len(x)) for r, x in zip(rows, linked))
    for i, r in enumerate(rows):
        for j in linked[i]:
            assert {g["class_id"] for g in got if g["doc_id"] == r["doc_id"]} == {g["class_id"] for g in got if g["doc_id"] == rows[j]["doc_id"]}


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(n)) for n in (rng.randint(1, 12), rng.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.myers(item, text)[0] == min(row)


def test_edited_benchmark_items_are_found(spark):
    item = words(50, 40)
    edited = item.upper().replace("A", "", 2).replace(" ", ",  ")
    docs = spark.createDataFrame([(1, f"so {edited} it is"), (2, words(51, 200)), (3, None), (4, item)], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, None), (11, "yes")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.find_items(docs, bench).collect()}
    assert found == {(1, 9): 2, (4, 9): 0}
    assert sorted(r["doc_id"] for r in decontamination.clean_documents(docs, bench).collect()) == [2, 3]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:10] + rng.normal(size=(10, 16)) * 0.05, base[:3]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i < 40 else (i - 40) % 2 if i < 50 else (i - 50) % 2) for i, v in enumerate(x)]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, x[0].tolist(), None), (94, [], 0), (95, [1.0, None], 0)]
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = near_vectors.unit([r[1] for r in rows])
    for i, row in enumerate(rows):
        near = [j for j, other in enumerate(rows) if j != i and other[2] == row[2] and unit[i] @ unit[j] >= 0.93]
        assert got[i]["n_links"] == len(near) and got[i]["component_id"] == min([i, *near])
    assert all(got[r[0]]["n_links"] == 0 and got[r[0]]["kept"] for r in odd)


def test_quality_is_learnt_from_text_alone(spark):
    rows = [(i, words(i, 60) if i % 2 else words(i, 60).upper().replace(" ", "!! ")) for i in range(300)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5000, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in quality.score_documents(docs, labels).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 2 == 1) for i in range(200, 300)]) > 0.95
    assert got[900] == got[901]


def test_word_scores_equal_brute_force_and_bytes_sum_to_one(docs):
    learn = docs["doc_id"] % 3 != 0
    rows = [(r["doc_id"], [*(r["text"] or "").lower().split(), "\n"]) for r in docs.collect()]
    count = Counter(w for i, text in rows if i % 3 for w in text)
    total = sum(count.values())
    want = sorted((i, len(t), sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t)) for i, t in rows)
    got = sorted(tuple(r) for r in language_model.score_texts(docs, learn).select("doc_id", "n_tokens", "base_score").collect())
    assert [g[:2] for g in got] == [w[:2] for w in want] and np.allclose([g[2] for g in got], [w[2] for w in want])
    every = (np.int64(97) << 8) + np.arange(256)  # all bytes after one context
    counts = np.where(np.arange(256) == 98, 5.0, 0.0)
    node = context_tree.nodes(every, 0, 1)[:1]
    top = context_tree.top_tree(node, np.array([5.0]), np.array([0.0]), np.array([-1.0]))
    assert np.isclose((10 ** context_tree.log10_chances(every, counts, top)).sum(), 1)


def test_byte_scores_follow_the_sixth_byte_back(spark):
    # Made-up texts: only the byte six places back tells which byte follows "-----".
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a-----b", "c-----d"]) for _ in range(60)) for _ in range(40)] + ["a-----b" * 9, "a-----d" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, docs["doc_id"] < 40).collect()}
    assert got[40] > got[41] + 9


def test_byte_scores_equal_one_table_of_all_strings(docs):
    rows = docs.collect()
    texts = [(r["text"] or "").lower() for r in rows]
    every, stops = language_model.strings(pa.array(texts))
    learnt, _ = language_model.strings(pa.array([t for r, t in zip(rows, texts) if r["doc_id"] % 3]))
    keys = np.unique(every)
    counts = np.bincount(np.searchsorted(keys, learnt), minlength=keys.size).astype(float)
    nodes = []
    for bit in range(8):
        _, below, logs = context_tree.local_tree(keys, counts, bit, context_tree.in_order(keys))
        place, value = context_tree.nodes(keys, bit, 1), keys >> (7 - bit) & 1
        sums = [np.bincount(place, counts * (1 - value), 1 << 16), np.bincount(place, counts * value, 1 << 16), np.bincount((below >> 8 & 255) << 8 | below & 255, logs, 1 << 16)]
        nodes.append(np.stack([np.unique(place), *[s[np.unique(place)] for s in sums]]))
    top = context_tree.top_tree(*(x.astype(np.int64) if i == 0 else x for i, x in enumerate(np.concatenate(nodes, axis=1))))
    values = context_tree.log10_chances(keys, counts, top)[np.searchsorted(keys, every)]
    want = np.add.reduceat(values, [0, *stops[:-1]])
    got = language_model.score_texts(docs, docs["doc_id"] % 3 != 0).collect()
    assert np.allclose(sorted((r["doc_id"], r["score"]) for r in got), sorted(zip([r["doc_id"] for r in rows], want)))


def test_suffixes_are_in_order_and_equal_ones_together():
    rng = random.Random(5)
    for length in (8, 13, 40, 100):
        text = bytes(rng.choice(b"ab") for _ in range(200)) * 2
        starts = np.arange(len(text) - length + 1)
        groups = suffixes.sort_suffixes(text, starts, length)
        strings = [text[i : i + length] for group in groups for i in group]
        assert strings == sorted(strings) and len(strings) == len(starts) and len(groups) == len(set(strings))


@pytest.mark.parametrize("group", [2, 2000])
def test_repeated_bytes_equal_brute_force(docs, group):
    length = 100
    rows = docs.collect()
    texts = [(r["text"] or "").encode() for r in rows]
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    want = []
    for r, t in zip(rows, texts):
        gone = {k for i in range(len(t) - length + 1) if count[t[i : i + length]] > 1 for k in range(i, i + length)}
        want.append((r["doc_id"], hashlib.sha256(bytes(c for k, c in enumerate(t) if k not in gone)).hexdigest()))
    got = repeats.remove_repeats(docs, length, group=group).collect()
    assert sorted((r["doc_id"], hashlib.sha256(r["kept"]).hexdigest()) for r in got) == sorted(want)


def test_a_passage_in_many_surroundings_is_cut_everywhere(spark):
    # Made-up texts around one passage; every run at its edges is different.
    length, passage = 60, words(70, 40)
    texts = [f"{words(200 + i, 12)} {passage} {words(400 + i, 12)}" for i in range(60)]
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    want = []
    for n, t in enumerate(texts):
        gone = {k for i in range(len(t) - length + 1) if count[t[i : i + length]] > 1 for k in range(i, i + length)}
        want.append((n, "".join(c for k, c in enumerate(t) if k not in gone).encode()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeats.remove_repeats(docs, length, group=1).select("doc_id", "kept").collect()
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in got) == want


def test_pipeline_cuts_a_shared_passage_of_51_words(spark):
    # Made-up documents that share nothing but the passage of very short words; a passage of 50 words stays.
    passage, short = " ".join("abcdefghijklmnopqrstuvwxyz"[i % 26] * (1 + i // 26) for i in range(51)), words(85, 50)
    texts = [f"{words(81 + i, 150)}\n{passage} {words(91 + i, 150)} {short}." for i in range(2)] + [words(99, 200), None, "é\t"]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got == {i: t and t.replace(passage + " ", "") for i, t in enumerate(texts)}


def test_near_texts_without_ids_link(spark):
    text = words(70, 60)
    rows = [(None, text), (None, text + " more"), (5, text + " other")]
    found = near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["n_links"] for r in found] == [2, 2, 2] and {r["class_id"] for r in found} == {5}


def test_short_benchmark_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "So, what is the Capital of Peru?"), (2, "what is the capital of perugia"), (3, "what is the capitol of peru")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "What is the capital of Peru?"), (8, "??")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_items(docs, items).collect()] == [(1, 7, 0, 30)]


def test_equal_strings_of_many_runs_are_sorted_in_bounded_blocks():
    # Made-up runs of one anchor that all hold the same string.
    rows = [{"text": hashlib.md5(b"%d" % i).digest(), "data": b"x" * 40, "wanted": [{"anchor": 1, "start": 0, "stop": 1, "lead": 3, "copies": 1, "variants": 4000}]} for i in range(4000)]
    found = Counter()
    for batch in repeats._fetch(40, 20)(iter([pa.RecordBatch.from_pylist(rows)])):
        found.update(tuple(r[k] for k in ("anchor", "part", "block") if k in r) for r in batch.to_pylist())
    assert found.total() == 4000 and max(found.values()) < 300


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels, bench = spark.createDataFrame([], "doc_id long, quality int"), spark.createDataFrame([], "item_id long, text string")
    results = [
        sharding.shard_rows(none, "doc_id", 4), packing.pack_documents(none, TOKENIZER), near_texts.near_duplicates(none), repeats.remove_repeats(none),
        quality.score_documents(none, labels), decontamination.find_items(none, bench), language_model.score_texts(none, none["doc_id"] > 0),
        near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        urls.judge_urls(spark.createDataFrame([], "url string"), []), chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
