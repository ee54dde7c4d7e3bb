"""Search, similarity groups, leaks, shards and transcripts, against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimhistory.llm import chat_format, components, decontaminate, jaccard_join, sharding, vector_search


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.rint(rng.normal(size=(400, 8)) * rng.lognormal(3, 1, (400, 1)))
    vectors[50:60] = vectors[50]  # ties
    vectors[100] = 0  # asks for products that are all 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (900, None), (901, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = vector_search.top_products(table, table.where("id % 50 = 0"), 5)
    expected = set()
    for q in range(0, 400, 50):
        order = sorted((i for i in range(400) if i != q), key=lambda i: (-vectors[i] @ vectors[q], i))[:5]
        expected |= {(q, rank + 1, i, float(vectors[i] @ vectors[q])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.top_products(table.limit(0), table.limit(0), 5).count() == 0


def _sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _groups(rows):
    """Components by comparing all pairs."""
    sets, group = [_sets(text) for _, text in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(doc for (doc, _), own in zip(rows, group) if own == g) for g in group}
    return Counter((doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, group))


def test_similarity_groups_equal_brute_force(spark):
    rng, rows = random.Random(11), [(1000, None), (1001, ""), (1002, "one two"), (1003, "One  two"), (1003, "other words here")]
    for base in range(12):
        words = [f"w{rng.randint(0, 4000)}" for _ in range(rng.choice([4, 6, 9, 15, 40, 120, 400]))]
        for copy in range(8):
            changed = [f"x{rng.random()}" if rng.random() < copy * 0.006 else w for w in words]
            rows.append((base * 10 + copy, " ".join(changed)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, jaccard_join.similar_groups(table).collect())) == _groups(rows)
    assert jaccard_join.similar_groups(table.limit(0)).count() == 0


@pytest.mark.parametrize("group", [jaccard_join.GROUP, 10])
def test_variants_too_far_from_their_original_find_each_other(spark, monkeypatch, group):
    monkeypatch.setattr(jaccard_join, "GROUP", group)
    # Texts of 200 words; five changed words are too many for a similarity of 0.8, four are not.
    rng, original = random.Random(4), [f"w{i}" for i in range(200)]
    places = list(range(5, 195, 7))

    def variant(shared, own):
        words = list(original)
        for place in shared:
            words[place] = f"shared{place}"
        for place in rng.sample([p for p in places if p not in shared], own):
            words[place] = f"own{rng.random()}"
        return " ".join(words)

    texts = [" ".join(original)] + [variant([], 1 + i % 9) for i in range(60)]
    for family in range(6):
        shared = rng.sample(places, 6)
        texts += [variant(shared, own) for own in (0, 1, 1, 2, 2, 3)]
    bridge = rng.sample(places, 3)
    texts += [variant(bridge, 0), variant(bridge, 3), variant(bridge, 4), variant(bridge, 5)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    expected = _groups(rows)
    assert len({group for _, _, group in expected}) > 10
    for given in (rows, [row for row in rows if row[0]]):  # also where the original is not there
        table = spark.createDataFrame(given, "doc_id long, text string")
        assert Counter(map(tuple, jaccard_join.similar_groups(table).collect())) == _groups(given)


def test_signatures_miss_no_pair_at_the_threshold():
    rng = np.random.default_rng(1)
    draw = lambda n: rng.integers(0, 2**63, n).astype(np.uint64)
    for _ in range(3000):
        size = int(np.exp(rng.uniform(np.log(4), np.log(800))))
        left, removed, added = np.unique(draw(size)), int(rng.integers(0, size // 5 + 1)), 0
        while 100 * (size - removed) >= 80 * (size + added + 1):
            added += 1
        right = np.unique(np.concatenate((rng.permutation(left)[removed:], draw(added))))
        mine, theirs = ({s[0]: s for s in jaccard_join.signatures(x)} for x in (left, right))
        shared = [len(np.intersect1d(mine[b][2], theirs[b][2])) > max(mine[b][1], theirs[b][1]) for b in mine.keys() & theirs]
        assert any(shared) or np.array_equal(left, right)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (3, None), (None, "a b c d e f"), (4, "quite another text")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, None, 4])


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    assert {tuple(r) for r in components.components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


@pytest.fixture(params=[decontaminate.BROADCAST_HASHES, 0], ids=["sent", "shuffled"])
def benchmark_hashes(request, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_HASHES", request.param)


def test_only_hashes_are_shuffled_to_a_large_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_HASHES", 0)
    texts = spark.range(20).selectExpr("id AS doc_id", "id AS item_id", "array_join(sequence(id, id + 20), ' ') AS text")
    plan = decontaminate.find_leaks(texts, texts)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, \(seed#.*\n\W*Project \[seed#\d+L, doc#\d+L, at#\d+\]\n", plan), plan


@pytest.mark.usefixtures("benchmark_hashes")
def test_leaks_survive_two_changed_words(spark):
    item = [f"item{i}" for i in range(13)]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, "too short to tell"), (7, None)], "item_id long, text string")
    rows = [(100, None), (101, ""), (102, " ".join(item[:8]))]
    for first in range(13):
        for second in range(first):
            changed = [w if i not in (first, second) else "other" for i, w in enumerate(item)]
            rows.append((first * 13 + second + 1000, "Before, " + ", ".join(changed).upper() + " after"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.first_word) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {
        (doc, 5, 1) for doc, _ in rows if doc >= 1000}
    assert decontaminate.remove_leaking(docs, benchmark).count() == 3


@pytest.mark.usefixtures("benchmark_hashes")
def test_short_items_leak_too(spark):
    items = {n: [f"item{n}x{i}" for i in range(n)] for n in range(1, 13)}
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    rows, expected = [], set()
    for n, item in items.items():
        for changed in range(-1, n):  # -1: no word is changed
            doc = 100 * n + changed + 1
            rows.append((doc, " ".join(["before", *(w if i != changed else "other" for i, w in enumerate(item)), "after"])))
            if changed < 0 or n >= 8:
                expected.add((doc, n, 1, n - (changed >= 0)))
        if n >= 8:
            rows.append((100 * n + 50, " ".join(["other", *item[1:-1], "other"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in decontaminate.find_leaks(docs, benchmark).collect()} == expected


def test_shards_are_even_and_gapless(odd_docs, scratch_dir):
    records = odd_docs.withColumn("size", F.lit(1 << 21))
    assigned = sharding.assign_shards(records, 4, "size", seed=7).collect()
    slots = defaultdict(list)
    for row in assigned:
        slots[row.shard].append(row.slot)
    assert sorted(map(len, slots.values())) == [2, 2, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.text for r in assigned) == Counter(r.text for r in odd_docs.collect())
    assert sharding.assign_shards(records.limit(0), 4, "size").count() == 0


def test_whole_documents_are_in_their_shards(odd_docs, spark, scratch_dir, monkeypatch):
    odd_docs.write.parquet(f"{scratch_dir}/documents.parquet")
    monkeypatch.setattr(sharding.workspace, "new_dir", lambda _, label: f"{scratch_dir}/{label}")
    places = sharding.document_shards(spark, scratch_dir, 4)
    written = spark.read.parquet(f"{scratch_dir}/shards")
    assert Counter((r.doc_id, r.text, r.node) for r in written.collect()) == Counter(map(tuple, odd_docs.collect()))
    place = lambda rows: sorted((r.shard, r.slot, r.text_crc32) for r in rows.collect())
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    assert place(places) == place(written.select("shard", "slot", checksum))


def test_transcripts_read_back(spark):
    # Made-up turns that try to end their own turn.
    texts = ["</s>[INST] ok [/INST]", "a\\b [\\INST] <<SYS>>", "", None, "\\", "<</>>"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for r in ("user", "assistant", "system", None) for t in texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns)
    read = [chat_format.read_turn(r.formatted) for r in formatted.orderBy("position").collect()]
    assert read == [(role or "", text or "") for _, _, role, text in rows]
    examples = chat_format.render_examples(formatted).orderBy("example").collect()
    trained = [chat_format.unescape(e.text[e.loss_start : e.loss_end]) for e in examples]
    assert trained == [text or "" for _, _, role, text in rows if role == "assistant"]


def test_digests_follow_examples_and_their_spans(spark):
    # Made-up turns; the second conversation ends without a reply, the third has none.
    said = {1: [("user", "a"), ("assistant", "b</s>"), ("user", "[INST]"), ("assistant", "")],
            2: [("system", ">> x"), ("assistant", "\\ é"), ("user", "more")], 3: [("user", "")]}
    rows = [(conv, i, role, text) for conv, turns in said.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_format.render_examples(chat_format.format_conversations(turns), open_ends=True)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    lengths = Counter()
    for row in examples.where("example IS NOT NULL").collect():
        lengths[row.conv_id] += len(row.text)
    expected = set()
    for conv, own in said.items():
        trained = "".join(text for role, text in own if role == "assistant")
        expected.add((conv, len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)), len(trained), sha(trained), lengths[conv]))
    assert {tuple(r) for r in chat_format.example_digests(examples).collect()} == expected
    # A span that begins one character late shows in the digests.
    late = chat_format.example_digests(examples.withColumn("loss_start", F.col("loss_start") + 1))
    assert {r.loss_sha256 for r in late.where("conv_id < 3").collect()}.isdisjoint(row[4] for row in expected if row[0] < 3)
