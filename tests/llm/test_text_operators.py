"""Tokens, secrets, languages and scores, against the public tokenizers or plain Python."""

from __future__ import annotations

import json
import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimhistory.llm import byte_bpe, context_mixing, language_id, lm_scores, secrets, token_counts


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, byte_bpe.RANKS_FILE)


def test_transducer_equals_merging(ranks_path):
    with open(ranks_path, "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    machine, rng, tokens, pieces = byte_bpe.Transducer(ranks), random.Random(5), list(ranks), []
    for _ in range(3000):
        piece = b"".join(rng.choices(tokens, k=rng.randint(1, 5)))
        assert machine.encode(piece) == library._encode_single_piece(piece)
        pieces.append(piece)
    together = machine.encode_all(pieces)
    assert [np.frombuffer(ids, "<i4").tolist() for ids in together] == [library._encode_single_piece(p) for p in pieces]


def test_words_encoded_together_equal_whole_texts(ranks_path, odd_texts, monkeypatch):
    with open(ranks_path, "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for limit in ("WORDS_KEPT", "STATES_KEPT"):
        monkeypatch.setattr(byte_bpe, limit, 50)  # so that both are forgotten again and again
    words = byte_bpe.WordEncoder(byte_bpe.Transducer(ranks), byte_bpe.SPLIT_PATTERN)
    rng, parts = random.Random(3), [" ", " ", " ", "\n", "\t", "\xa0", "\u3000", "'s", "a", "Bee", "7", "é", ".", "中", "\x1f", "²"]
    for _ in range(60):
        texts = [t or "" for t in odd_texts] if _ == 0 else ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(40)]
        for text, ids in zip(texts, words.encode(texts)):
            assert np.frombuffer(ids, "<i4").tolist() == library.encode_ordinary(text), repr(text)


def test_texts_split_together_as_the_pattern_splits_each():
    rng = random.Random(7)
    parts = [" ", " ", "\n", "\t", "\xa0", "\u3000", "'", "'", "s", "re", "ve", "l", "ll", "a", "Bee", "7", "é", ".", "中", "\x1f", "²", "🙂"]
    for _ in range(1000):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(rng.randint(0, 6))]
        pieces, starts = byte_bpe.split_texts(texts)
        found = [piece.decode() for piece in pieces.to_pylist()]
        assert [found[a:b] for a, b in zip(starts, starts[1:])] == [regex.findall(byte_bpe.SPLIT_PATTERN, t) for t in texts]


def test_encoding_round_trip(odd_docs, odd_texts, ranks_path):
    coded = byte_bpe.decode_tokens(byte_bpe.encode_texts(odd_docs, ranks_path), ranks_path)
    assert Counter(r.decoded for r in coded.collect()) == Counter(t or "" for t in odd_texts)
    assert coded.limit(0).count() == 0 and "node" in coded.columns


def test_token_counts_equal_library(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_counts.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(odd_docs, path).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
    with open(path) as f:
        counter = token_counts.MergeCounter(json.load(f))
    for text in ["a <|endoftext|> b", "ΑΣ", "<|endoftext|><|startoftext|>", "it'S\u0085"]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_secrets_follow_names_and_constants():
    # Invented credentials.
    text = 'BASE = "q8Zr7Lk2Pw" + "9Xc4Vb1N"\nclient_secret = BASE\ncolour = "a1b2c3d4e5"\ntoken = "short"\n'
    assert [text[s.start : s.end] for s in secrets.text_spans(text)] == ["q8Zr7Lk2Pw", "9Xc4Vb1N"]
    assert secrets.text_spans("The token of the day: a plain sentence, nothing else.") == []


def test_words_with_marks_around_them_are_encoded_once(ranks_path, monkeypatch):
    with open(ranks_path, "rb") as f:
        machine = byte_bpe.Transducer(byte_bpe.parse_ranks(f.read()))
    read, encode_all = [], machine.encode_all
    monkeypatch.setattr(machine, "encode_all", lambda pieces: read.extend(pieces) or encode_all(pieces))
    words = byte_bpe.WordEncoder(machine, byte_bpe.SPLIT_PATTERN)
    words.encode(["a river, a river. (river", "the river!"])
    assert read.count(b" river") == 1


def test_transitions_outgrow_their_table(ranks_path, monkeypatch):
    with open(ranks_path, "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    pieces = [b" transitions", b" outgrow", b" their", b" first", b" table"]
    expected = byte_bpe.Transducer(ranks).encode_all(pieces)
    monkeypatch.setattr(byte_bpe, "MOVES_KEPT", 4)
    small = byte_bpe.Transducer(ranks)
    assert small.encode_all(pieces) == expected
    assert [np.array(small.encode(p), "<i4").tobytes() for p in pieces] == expected


@pytest.mark.parametrize("text", [
    # Invented credentials.
    'client_secret: str = "q8Zr7Lk2Pw9X"',
    'client_secret: Optional[str] = "q8Zr7Lk2Pw9X"',
    'const clientSecret: string | null = "q8Zr7Lk2Pw9X";',
    'var clientSecret string = "q8Zr7Lk2Pw9X"',
    'config["api_secret"] = "q8Zr7Lk2Pw9X"',
    "config['api_secret']['value'] = 'q8Zr7Lk2Pw9X'",
    'client_secret = (\n    "q8Zr7Lk2Pw9X"\n)',
    'client_secret = \\\n    "q8Zr7Lk2Pw9X"',
    '{"client_secret":\n  "q8Zr7Lk2Pw9X"}',
    '{"client_secret"\n  : "q8Zr7Lk2Pw9X"}',
    "client_secret: >-\n  q8Zr7Lk2Pw9X\nother: 1",
    "client_secret:\n  q8Zr7Lk2Pw9X\n",
    "client_secret: Union[" + ", ".join(f"Type{i}" for i in range(80)) + '] = "q8Zr7Lk2Pw9X"',
    "client_secret:" + "\n" * 700 + "  q8Zr7Lk2Pw9X\n",
    "client_secret" + "\n" * 700 + ' = "q8Zr7Lk2Pw9X"',
    "client_secret =" + " " * 700 + '(\n    "q8Zr7Lk2Pw9X"\n)',
    'client_secret] = "q8Zr7Lk2Pw9X"',
    'db_pwd = "qhZrxLkvPwmX"',
    "DB_PWD=qhZrxLkvPwmX\n",
])
def test_secrets_in_every_form_of_assignment(text):
    found = {text[s.start : s.end] for s in secrets.literal_spans(text)}
    assert found in ({"q8Zr7Lk2Pw9X"}, {"qhZrxLkvPwmX"})


@pytest.mark.parametrize("text", [
    'colour: str = "a1b2c3d4e5"\ntoken = str(5)', "secret:\n  item_12345: 7", 'password = "user_password"',
    "token = default_value\n", "The secret: understanding each other.", 'if token:\n    colour = "a1b2c3d4e5"',
    'if token: colour = "a1b2c3d4e5"',
])
def test_no_secrets_in_other_values(text):
    assert secrets.literal_spans(text) == []


def test_failed_match_is_not_read_again():
    # The first match takes "secret" as its value, so no second one begins there.
    assert [s for s in secrets.pattern_spans("token=secret: abcdefghijklmnop") if s.kind == "assign"] == []


def test_redaction(spark):
    # Invented credentials.
    docs = spark.createDataFrame([("password = abcdef123456 ok",), (None,), ("",)], "text string")
    assert [r.text for r in secrets.redact(docs).collect()] == ["[secret] ok", None, ""]


def test_languages_held_out(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    held_out = language_id.in_fold("doc_id", 0)
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.where(held_out), model)
    assert found.where(F.col("language.lang") == F.col("lang")).count() >= 0.97 * found.count()


def test_languages_of_odd_texts(odd_docs):
    nothing = language_id.fit(odd_docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert nothing.languages == []
    model = language_id.fit(odd_docs.select("text", F.lit("xx").alias("lang")))
    for row in language_id.identify(odd_docs, model).collect():
        assert (row.language.lang == "und") == (not any(c.isalpha() for c in row.text or ""))
        assert 0 <= row.language.score <= 1


def test_bits_of_running_texts_need_little_memory():
    symbols, starts = np.arange(2_000_000, dtype=np.int32) % 5, np.arange(0, 2_000_000, 1000)
    code = context_mixing.shannon_code(np.ones(5, np.int64))
    tracemalloc.start()
    try:
        parts = sum(len(part.starts) for part in context_mixing.text_bits(symbols, starts, code, 12))
        assert parts == len(symbols) and tracemalloc.get_traced_memory()[1] < 16_000_000
    finally:
        tracemalloc.stop()


def test_scores_equal_plain_counts(odd_docs, odd_texts):
    scored = lm_scores.score_texts(odd_docs.withColumn("learns", F.lit(True)), "learns").collect()
    words = lambda text: (text or "").encode().lower().split() + [b""]
    counts = Counter(w for text in odd_texts for w in words(text))
    total = sum(counts.values())
    base = lambda text: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words(text))
    assert sorted(round(r.base_score, 6) for r in scored) == sorted(round(base(t), 6) for t in odd_texts)
    assert all(r.score < 0 and r.n_known == r.n_tokens and r.train_tokens == total for r in scored)


def test_words_are_counted_before_they_leave_their_batch(spark, capsys):
    """The texts are made up for the test."""
    texts = [("  The\x0bcat\x1c THE\r\n", True), ("the É é\x85", False), (None, True), ("", None)]
    counted = lm_scores.count_words(spark.createDataFrame(texts, "text string, learns boolean"), "learns")
    assert dict(map(tuple, counted.collect())) == {"the": 2, "cat\x1c": 1, "É": 0, "é\x85": 0, "": 2}
    counted.explain()
    assert "Generate" not in capsys.readouterr().out


def test_score_depends_on_the_order_of_words(spark):
    """The sentences are made up for the test."""
    pairs = [("the", "cat"), ("a", "dog"), ("one", "bird"), ("my", "fish")]
    seen = [(f"{a} {b} saw {c} {d}", True) for a, b in pairs for c, d in pairs] * 5
    asked = [("my fish saw the cat", False), ("fish the saw my cat", False)]
    rows = spark.createDataFrame(seen + asked, "text string, learns boolean").withColumn("id", F.col("text"))
    scored = {r.id: r for r in lm_scores.score_texts(rows, "learns").where("NOT learns").collect()}
    ordered, shuffled = (scored[text] for text, _ in asked)
    assert round(ordered.base_score, 9) == round(shuffled.base_score, 9)
    assert ordered.score > shuffled.score + 1 and ordered.score > ordered.base_score


def test_no_code_begins_another():
    counts = np.array([1, 50, 3, 3, 900, 1, 7])
    lengths, codes = context_mixing.shannon_code(counts)
    texts = [format(int(c), f"0{n}b") for n, c in zip(lengths, codes)]
    assert not any(a != b and b.startswith(a) for a in texts for b in texts) and len(set(texts)) == len(texts)


def test_scores_without_training_text(odd_docs):
    scored = lm_scores.score_texts(odd_docs.withColumn("learns", F.lit(False)), "learns").collect()
    assert len(scored) == odd_docs.count() and all(r.n_known == 0 and r.score < 0 for r in scored)
