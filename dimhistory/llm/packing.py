"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence and placed from the longest to the
shortest, each in the sequence whose free space (its gap) exceeds it least. All pieces of one
length are alike, so a step places them together: they go to the smallest gaps that hold
them, in order of rank; gaps that received pieces shrink, and the next length follows.

The steps need only the number of pieces of each length, at most one number per length up to
the size of a sequence. They yield *runs*: pieces of a length with successive ranks that go
to successive sequences. The pieces themselves stay distributed. Each knows its rank among
those of its length from its partition's counts and finds its run by a join, so neither a
task nor the driver ever holds more than its own share of them.
"""

from __future__ import annotations

import hashlib
import json
import os
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.llm.byte_bpe import SPLIT_PATTERN
from dimhistory.llm.token_counts import byte_symbols
from dimhistory.llm.workers import once
from dimhistory.sources import workspace
from dimhistory.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Bytes of token ids after which a task hands its pieces over.
BATCH_BYTES = 8 << 20

_RUN_TYPE = "length int, first_rank long, end_rank long, first_sequence long, per_sequence int, used int"
_PIECE_TYPE = "doc_id {id}, piece int, start long, length int, token_ids binary, part int, nth long"


def text_encoder(definition: dict) -> Callable[[str], bytes]:
    """A function from a text to its token ids, for a byte-level vocabulary in ``tokenizers`` JSON.

    The vocabulary's tokens are numbered in the order of their merges. A special token's own
    text in a document counts as that token, as it does by default in ``tokenizers``. Ids are
    the bytes of little-endian 32-bit integers.
    """
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in definition["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in definition["model"]["vocab"].items()
             if token not in special}
    library = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        marked = any(mark in text for mark in special)
        ids = library.encode(text, allowed_special="all") if marked else library.encode_ordinary(text)
        return np.fromiter(ids, "<i4", len(ids)).tobytes()

    return encode


def cut(size: int, capacity: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of ``size`` tokens: all full but perhaps the first."""
    first = (size - 1) % capacity + 1
    return [(0, first), *((at, at + capacity) for at in range(first, size, capacity))]


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end_token: int = 2,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of every document and ``end_token``, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before the piece),
    ``length`` and ``token_ids`` (little-endian 32-bit integers), and for :func:`place` the task
    that made the piece (``part``) and its number there among those of its length (``nth``).
    A NULL or empty text has the end token alone. Repeated rows each count; other columns are
    not kept.
    """
    with open(vocabulary_path, "rb") as f:
        content = f.read()
    kind = dict(docs.dtypes)[doc_id]
    ending = np.array([end_token], "<i4").tobytes()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = once(f"encoder-{hashlib.sha256(content).hexdigest()}", lambda: text_encoder(json.loads(content)))
        part, numbers = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, waiting = [], 0
            for at, value in enumerate(batch.column(1)):
                coded = encode(value.as_py() or "") + ending
                for piece, (start, end) in enumerate(cut(len(coded) // 4, capacity)):
                    rows.append((at, piece, start, end - start, coded[4 * start : 4 * end], numbers[end - start]))
                    numbers[end - start] += 1
                waiting += len(coded)
                if waiting >= BATCH_BYTES or at == len(batch) - 1:
                    at_row, pieces, starts, lengths, ids, nth = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at_row)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                         pa.array(lengths, pa.int32()), pa.array(ids, pa.binary()),
                         pa.array([part] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                        ["doc_id", "piece", "start", "length", "token_ids", "part", "nth"])
                    rows, waiting = [], 0

    return docs.select(doc_id, text).mapInArrow(split, _PIECE_TYPE.format(id=kind))


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as few sequences as best fit needs.

    A run ``(length, first_rank, end_rank, first_sequence, per_sequence, used)`` puts the pieces
    of that length and those ranks into sequences from ``first_sequence`` on, ``per_sequence`` in
    each, after the ``used`` tokens these hold already. A sequence at least halves its gap
    whenever it takes pieces, and a length splits at most two runs, so there are at most about
    ``2 * capacity * log2(capacity)`` runs, however many pieces there are.
    """
    runs, sequences = [], 0
    gaps: list[int] = []  # in rising order
    holding: dict[int, list[tuple[int, int]]] = {}  # gap -> (first sequence, number of sequences)

    def keep(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in holding:
                insort(gaps, gap)
                holding[gap] = []
            holding[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                needed = -(-(total - rank) // (capacity // length))
                keep(capacity, sequences, needed)
                sequences += needed
                continue
            gap = gaps[at]
            first, number = holding[gap].pop()
            each = min(gap // length, total - rank)
            filled = min(number, (total - rank) // each)
            runs.append((length, rank, rank + filled * each, first, each, capacity - gap))
            rank += filled * each
            keep(gap - each * length, first, filled)
            if number > filled:
                holding[gap].append((first + filled, number - filled))
            if not holding[gap]:
                del holding[gap]
                gaps.remove(gap)
    return runs


def place(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, in place of ``part`` and ``nth``.

    The pieces' other columns stay, whether they include the token ids or not.
    """
    spark = pieces.sparkSession
    shares = pieces.groupBy("part", "length").agg(F.count("*").alias("number"))
    # One number for each length up to the capacity.
    counts = {r.length: r.total for r in shares.groupBy("length").agg(F.sum("number").alias("total")).collect()}
    runs = spark.createDataFrame(best_fit_runs(counts, capacity), _RUN_TYPE)
    before = F.sum("number").over(Window.partitionBy("length").orderBy("part")) - F.col("number")
    shares = shares.withColumn("before", before)
    # The part of each run that falls to each task's pieces; ranks there start from ``before``.
    spans = shares.join(runs, "length").where("first_rank < before + number AND end_rank > before")
    spans = spans.select("part", "length", "before", "first_rank", "end_rank", "first_sequence", "per_sequence", "used")
    rank = F.expr("before + nth - first_rank")
    return (pieces.join(spans, ["part", "length"]).where("before + nth >= first_rank AND before + nth < end_rank")
            .withColumn("sequence_id", F.expr("first_sequence") + F.floor(rank / F.col("per_sequence")))
            .withColumn("offset", F.expr("used") + (rank % F.col("per_sequence")) * F.col("length"))
            .select(*[c for c in pieces.columns if c not in ("part", "nth")], "sequence_id", "offset"))


def store_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, **options) -> DataFrame:
    """:func:`token_pieces`, written once to the session's workspace, so that numbers never change."""
    path = workspace.new_dir(docs.sparkSession, "pieces")
    token_pieces(docs, vocabulary_path, capacity, **options).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, **options) -> DataFrame:
    """Tokenise every document and give each of its pieces a place in a sequence.

    See :func:`token_pieces` for the options, the columns and NULL texts. ``sequence_id`` counts
    from 0, and the pieces of a sequence follow each other from ``offset`` 0 without a gap.
    """
    return place(store_pieces(docs, vocabulary_path, capacity, **options), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed training sequences: ``sequence_id`` and its ``token_ids`` as ``array<int>``."""
    @F.arrow_udf("array<int>")
    def numbers(column: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(value.as_py(), "<i4") for value in column], pa.list_(pa.int32()))

    ordered = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))  # one sequence at most
    joined = packed.groupBy("sequence_id").agg(ordered.alias("parts"))
    whole = F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["token_ids"]))
    return joined.select("sequence_id", numbers(whole).alias("token_ids"))


def document_sequences(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1,024 tokens, with their checksum.

    ``vocabulary_path`` defaults to the 50k byte vocabulary in the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary_path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = store_pieces(read_table(spark, tables_dir, "documents"), vocabulary_path)
    return place(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32",
        F.col("sequence_id").cast("long"), F.col("offset").cast("long"))
