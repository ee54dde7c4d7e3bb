"""Scoring texts with a language model that is learned from the corpus itself.

A text is a sequence of words and an end. Logistic context mixing (see ``context_mixing``)
predicts it from start to end, each word from the words before it. The most frequent words
have binary codes of their own. All others share one, which is followed by the word itself.
Its probability mixes its share of such training words with a byte model learned from all
different training words; the weight of the second is the share of these words that occur
once (Good and Turing's estimate of how often the next word is new).

The vocabulary grows with the corpus, so it stays a distributed table. Only its most
frequent words, of a bounded number, are sent to every executor; the other words of a text
are looked up by a join. The slots for contexts grow with the corpus up to a bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm import context_mixing as cm
from dimhistory.llm.language_id import in_fold
from dimhistory.sources.tables import read_table
from dimhistory.sources.workspace import new_dir

#: Most words that every executor holds.
FREQUENT_WORDS = 200_000
#: Texts split into words at a time.
TEXT_BATCH = 4096
#: Words scored at a time, and words in one step of counting or learning.
WORD_BATCH, LEARNING_STEP = 4096, 512
#: Least and most bits that number the slots of a context in running text.
TEXT_SLOT_BITS = (12, 19)
#: Slots in one row while tables are summed.
BLOCK = 1 << 13
#: The end of a text among its words; no word is empty.
END = ""
#: Columns that scoring adds.
ADDED = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


class Totals(NamedTuple):
    """Training words, different ones, and those that occur once."""

    words: int
    different: int
    single: int


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), size):
            yield batch.slice(at, size)


def _split(texts: pa.Array) -> pa.ListArray:
    """The lower-cased words of every text, and its end; only A to Z are lower-cased."""
    # The space that is added to every text leaves an empty word behind it: the end.
    spaced = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), " ", "")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(spaced))


def count_words(docs: DataFrame, learns: str) -> DataFrame:
    """All words of ``text`` with ``n``, how often they occur in rows where column ``learns`` is true."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, TEXT_BATCH):
            found = _split(batch.column(0))
            words = found.flatten().dictionary_encode()
            learned = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), found.value_lengths().to_numpy())
            n = np.bincount(words.indices.to_numpy(), learned, len(words.dictionary)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(n)], ["word", "n"])

    learning = F.coalesce(F.col(learns), F.lit(False))
    return docs.select("text", learning).mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _bits(words: pa.Array) -> cm.Bits:
    return cm.bits([w.encode("utf-8", "replace") for w in words.to_pylist()])


class Model(NamedTuple):
    """What each slot predicts, and how the predictions are mixed."""

    predictions: np.ndarray
    mixer: cm.Mixer


def _fit(rows: DataFrame, bits_of: Callable[[pa.RecordBatch], Iterator[cm.Bits]], contexts: int, slots: int) -> Model:
    """Learn from all ``rows``, whose batches ``bits_of`` turns into bits.

    Each task counts into its own table, and the tasks' tables are summed block by block.
    Each task then learns weights online, and the weights are averaged.
    """
    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * slots, np.uint32)
        for batch in batches:
            for part in bits_of(batch):
                cm.count(part, seen)
        blocks = seen.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([b.astype(np.float32).tobytes() for b in blocks[used]], pa.binary())],
            ["block", "counts"])

    def add(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK, np.float32)
        for batch in rows:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_py(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])],
                                         ["block", "counts"])

    table = np.zeros((2 * slots // BLOCK, BLOCK), np.float32)
    schema = "block int, counts binary"
    for row in rows.mapInArrow(tables, schema).groupBy("block").applyInArrow(add, schema).collect():
        table[row.block] = np.frombuffer(row.counts, np.float32)
    table = table.reshape(2, slots)
    shared = rows.sparkSession.sparkContext.broadcast(cm.predictions_without_self(table))

    def mixers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, steps = cm.Mixer.new(contexts), 0
        for batch in batches:
            for part in bits_of(batch):
                mixer, steps = cm.learn(part, shared.value, mixer), steps + 1
        if steps:
            yield pa.RecordBatch.from_arrays([pa.array([steps]), *(pa.array([part.ravel().tolist()]) for part in mixer)],
                                             ["steps", "weights", "ones", "seen"])

    learned = rows.mapInArrow(mixers, "steps long, weights array<double>, ones array<double>, seen array<double>")
    parts = F.array(*(F.struct(F.lit(part).alias("part"), F.col(name).alias("values"))
                      for part, name in enumerate(cm.Mixer._fields)))
    sums = (
        learned.select("steps", F.inline(parts)).select("steps", "part", F.posexplode("values").alias("at", "value"))
        .groupBy("part", "at").agg(F.sum(F.col("value") * F.col("steps")).alias("weighted"), F.sum("steps").alias("steps"),
                                   F.sum("value").alias("total"))
        .collect()
    )
    mixer = cm.Mixer.new(contexts)
    for row in sums:
        mixer[row.part].ravel()[row.at] = row.weighted / row.steps if row.part == 0 else row.total
    shared.unpersist()
    return Model(cm.predictions(table), mixer)


def fit_byte_model(words: DataFrame) -> Model:
    """Learn how words are spelled from all different ones in column ``word``."""
    return _fit(words.select("word"), lambda batch: (_bits(part.column(0)) for part in _slices([batch], LEARNING_STEP)),
                cm.CONTEXTS, cm.SLOTS)


def _running_bits(lists: pa.ListArray, code: cm.Code, slot_bits: int) -> Iterator[cm.Bits]:
    starts = np.cumsum(np.append(0, lists.value_lengths().to_numpy()))[:-1]
    return cm.text_bits(lists.flatten().to_numpy(), starts, code, slot_bits)


def fit_text_model(texts: DataFrame, code: cm.Code, slot_bits: int) -> Model:
    """Learn running text from all rows of column ``symbols``, each a whole text."""
    return _fit(texts.select("symbols"), lambda batch: _running_bits(batch.column(0), code, slot_bits),
                cm.TEXT_CONTEXTS, cm.TEXT_CONTEXTS << slot_bits)


def score_texts(docs: DataFrame, learns: str) -> DataFrame:
    """Score every whole ``text`` with a model learned from the rows where column ``learns`` is true.

    Adds ``n_tokens`` (words and the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under word counts plus a half), ``score`` (under the
    mixed model) and ``bits_per_byte`` of the lower-cased words with one separator each.

    A NULL or empty text is only its end. Every row is kept, repeated rows and other columns
    included; columns that already have these names are replaced. Without any training text,
    all words count as new.
    """
    folder = new_dir(docs.sparkSession, "scores")
    counts = _stored(count_words(docs, learns), f"{folder}/counts")
    row = counts.where("n > 0").agg(F.sum("n"), F.count("*"), F.sum((F.col("n") == 1).cast("long"))).first()
    totals = Totals(*(v or 0 for v in row))
    is_frequent = _is_frequent(counts)
    frequent = counts.where(is_frequent).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    known = frequent.column("n").to_numpy()
    others = totals.words - int(known.sum())
    base_of = lambda n: np.log10((n + 0.5) / (totals.words + 0.5 * (totals.different + 1)))
    # The last symbol stands for every word that is not frequent.
    code = cm.shannon_code(np.append(known, max(others, totals.single, 1)))
    slot_bits = min(max(totals.words.bit_length(), TEXT_SLOT_BITS[0]), TEXT_SLOT_BITS[1])

    sc = docs.sparkSession.sparkContext
    spelling = sc.broadcast(fit_byte_model(counts.where("n > 0")))
    new_share = min(max(totals.single / others, 1e-6), 0.5) if others else 1.0

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, WORD_BATCH):
            n = batch.column(1).to_numpy().astype(float)
            spelled = 10 ** cm.log10_probability(_bits(batch.column(0)), *spelling.value)
            seen = (1 - new_share) * n / max(others, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(base_of(n)),
                 pa.array(np.log10(np.maximum(seen + new_share * spelled, 1e-300)))], ["word", "n", "base", "score"])

    words = counts.where(~is_frequent).select("word", "n").mapInArrow(add_scores, "word string, n long, base double, score double")
    settled = _stored(_settle(docs, frequent.column("word"), base_of(known)), f"{folder}/texts")
    running = sc.broadcast(fit_text_model(settled.where(F.col("_kept")[learns]), code, slot_bits))

    @F.arrow_udf("double")
    def read(symbols: pa.Array) -> pa.Array:
        by_symbol, at = np.empty(len(symbols.flatten())), 0
        for part in _running_bits(symbols, code, slot_bits):
            by_symbol[at : at + len(part.starts)] = cm.log10_probability(part, *running.value)
            at += len(part.starts)
        starts = np.cumsum(np.append(0, symbols.value_lengths().to_numpy()))[:-1]
        return pa.array(np.add.reduceat(by_symbol, starts))

    return _look_up(settled.withColumn("score", read("symbols")).drop("symbols"), words, totals)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written once, compressed, and read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_frequent(words: DataFrame) -> Column:
    """Whether a word is among the most frequent, at most ``FREQUENT_WORDS``: all above the least count that keeps to it."""
    octave = F.floor(F.log2("n") * 8)
    left, least = FREQUENT_WORDS, None
    for row in words.where("n > 0").groupBy(octave.alias("octave")).count().orderBy(F.desc("octave")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row.octave
    return F.coalesce((F.col("n") > 0) & (octave >= least), F.lit(False)) if least is not None else F.lit(False)


def _settle(docs: DataFrame, frequent: pa.ChunkedArray, base: np.ndarray) -> DataFrame:
    """Every text as ``symbols``, with the sums over its frequent words and the ``rest`` of its words."""
    # The last number stands for all other words.
    shared = docs.sparkSession.sparkContext.broadcast((frequent.combine_chunks(), np.append(base, 0.0)))

    def settled(texts: pa.Array) -> pa.StructArray:
        numbered, base = shared.value
        found = _split(texts)
        words, lengths = found.flatten(), found.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        symbols = pc.fill_null(pc.index_in(words, numbered), len(numbered)).to_numpy()
        known = symbols < len(numbered)
        n_known = np.add.reduceat(known, starts, dtype=np.int64)
        size = np.add.reduceat(pc.binary_length(words).to_numpy(), starts, dtype=np.int64) + lengths
        lists = lambda values, lengths: pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), values)
        return pa.StructArray.from_arrays(
            [pa.array(lengths, pa.int64()), pa.array(size), pa.array(n_known), pa.array(np.add.reduceat(base[symbols], starts)),
             lists(pa.array(symbols), lengths), lists(words.filter(pa.array(~known)), lengths - n_known)],
            ["n_tokens", "bytes", "n_known", "base", "symbols", "rest"])

    @F.arrow_udf("struct<n_tokens: long, bytes: long, n_known: long, base: double, symbols: array<int>, rest: array<string>>")
    def settle(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([settled(column.slice(at, TEXT_BATCH)) for at in range(0, len(column), TEXT_BATCH)])

    kept = [c for c in docs.columns if c != "text" and c not in ADDED]
    return docs.select(F.struct(*kept).alias("_kept"), settle("text").alias("_own")).select("_kept", "_own.*")


def _look_up(settled: DataFrame, words: DataFrame, totals: Totals) -> DataFrame:
    """Add the scores of the ``rest`` of each text's words, which are in ``words``."""
    settled = settled.withColumn("_row", F.monotonically_increasing_id())
    # One more row per text carries its other columns. Its word is unlike any real one, and unlike
    # those of other texts, so these rows spread evenly in the join.
    own_word = F.concat(F.lit(" "), F.col("_row").cast("string"))
    parts = settled.select("_row", F.struct("_kept", "n_tokens", "bytes", "n_known", "base", "score").alias("_all"),
                           F.explode(F.array_append("rest", own_word)).alias("word"))
    parts = parts.withColumn("_all", F.when(F.col("word").startswith(" "), F.col("_all")))
    looked_up = parts.join(words, "word", "left").groupBy("_row").agg(
        F.max_by("_all", F.col("_all").isNotNull()).alias("_all"),
        F.sum((F.col("n") > 0).cast("long")).alias("n"), F.sum("base").alias("base"), F.sum("score").alias("score"))
    score = F.col("_all.score") + F.coalesce("score", F.lit(0.0))
    return looked_up.select(
        "_all._kept.*", "_all.n_tokens",
        (F.col("_all.n_known") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(totals.words).cast("long").alias("train_tokens"),
        (F.col("_all.base") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        score.alias("score"), (-score * math.log2(10) / F.col("_all.bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", in_fold("doc_id", 1).alias("held_out"))
    return score_texts(docs.withColumn("learns", ~F.col("held_out")), "learns").drop("learns")
