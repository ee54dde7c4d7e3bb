"""Token pieces against the public tokenizer; places against capacity, gaps and best fit by hand."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimhistory.llm import packing


@pytest.fixture(scope="module")
def vocabulary_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, packing.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(vocabulary_path):
    return Tokenizer.from_file(vocabulary_path)


# Made up to cover white space of every kind at every place.
TEXTS = ["", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "a\nb\n", "it 's  it's\t\tx ", "　a  b\xa0c  \r\n", "12 345 déjà  vu 🙂 🙂",
         "x" * 5000, "a <|endoftext|> b", "<|endoftext|>", "word " * 3000, "\x1c \x1d\x1c a", "end.\n\n\nNext  "]


def test_ids_equal_library(vocabulary_path, library):
    import json
    with open(vocabulary_path, "rb") as f:
        encode = packing.text_encoder(json.load(f))
    rng, parts = random.Random(3), [" ", " ", " ", "\n", "\t", "\xa0", "　", "'s", "a", "B", "7", "é", ".", "中", "\x1f", "²"]
    for text in TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(4000)]:
        assert np.frombuffer(encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def check_places(rows, capacity):
    """Every sequence is filled from 0 without a gap, and no sequence exceeds the capacity."""
    places = defaultdict(list)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def test_documents_are_whole_after_packing(spark, vocabulary_path, library):
    texts = [None, *TEXTS, "same text", "same text"]
    docs = spark.createDataFrame([(i // 2, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    packed = packing.pack_documents(docs, vocabulary_path, capacity=64)
    rows = packed.collect()
    check_places(rows, 64)
    expected = Counter()
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        first = (len(ids) - 1) % 64 + 1
        for piece, start in enumerate([0, *range(first, len(ids), 64)]):
            part = ids[start : first if piece == 0 else start + 64]
            expected[i // 2, piece, start, zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, zlib.crc32(r.token_ids)) for r in rows) == expected
    whole = {r.sequence_id: r.token_ids for r in packing.sequences(packed).collect()}
    for row in rows:
        assert whole[row.sequence_id][row.offset : row.offset + row.length] == np.frombuffer(row.token_ids, "<i4").tolist()
    assert packing.pack_documents(docs.limit(0), vocabulary_path).count() == 0


def best_fit_by_hand(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, gap in enumerate(gaps) if gap >= length]
        if fitting:
            gaps[min(fitting, key=gaps.__getitem__)] -= length
        else:
            gaps.append(capacity - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(12))
def test_runs_use_as_few_sequences_as_best_fit(seed):
    rng, capacity = random.Random(seed), 100
    most = rng.choice([5, 30, 60, 100])
    lengths = [rng.randint(1, most) for _ in range(rng.randint(1, 600))] + [rng.randint(1, most)] * rng.choice([0, 300])
    counts = Counter(lengths)
    used, ranks = defaultdict(list), defaultdict(list)
    for length, first, end, sequence, each, offset in packing.best_fit_runs(counts, capacity):
        for rank in range(first, end):
            ranks[length].append(rank)
            used[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
    assert all(sorted(ranks[n]) == list(range(counts[n])) for n in counts)
    for held in used.values():
        ends = [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(used) == best_fit_by_hand(lengths, capacity)


def test_query_packs_every_document(spark, data_dir, library):
    rows = packing.document_sequences(spark, data_dir("odd")).collect()
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet").collect()
    n = check_places(rows, 1024)
    tokens = Counter()
    for row in rows:
        tokens[row.doc_id] += row.length
    expected = Counter()
    for doc in docs:
        expected[doc.doc_id] += len(library.encode(doc.text or "", add_special_tokens=False).ids) + 1
    assert tokens == expected
    assert n <= 1.02 * max(sum(tokens.values()) / 1024, sum(r.length > 512 for r in rows))
