"""Ranked lexical search: the documents whose words match a query best, by a BM25-like score.

Each task indexes its own documents in blocks of bounded size, for the words of the queries
only, and finds every query's best documents in each block. The best of all blocks are the
result. Word weights and the mean length come from all documents first, so a document has
the same score in whatever block it is.

Within a block a query's words have lists of documents of very different length. The short
ones are summed term by term into accumulators. These then act as one more list, with their
largest sum as its bound, and the search continues document by document over it and the long
lists. Lists whose bounds together cannot lift a document into the result bring in no new
documents; they are only looked up for documents that the other lists found and that can
still succeed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.sources.tables import read_table

#: Words of queries searched for at once, and words that a task indexes before it searches.
QUERY_WORDS, BLOCK_WORDS = 500_000, 2_000_000
#: Documents that short lists name together per block, and documents looked at in one step.
SHORT, STEP = 2048, 4096

# ASCII letters become small, digits and all bytes outside ASCII stay, the rest separates words.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def split_words(text: str | None) -> list[bytes]:
    """The words of a whole text in order: ASCII letters in lower case, digits, characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class _List:
    """Documents in rising order with what a word (or several) adds to their scores."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray):
        self.docs, self.scores, self.bound = docs, scores, int(scores.max(initial=0))

    def add_to(self, docs: np.ndarray, sums: np.ndarray) -> None:
        """Add this list's scores for ``docs``, skipping everything else."""
        at = np.searchsorted(self.docs, docs)
        at[at == len(self.docs)] = 0
        found = self.docs[at] == docs
        sums[found] += self.scores[at[found]]


def _summed(lists: list[_List]) -> _List:
    """One list with the sums of several, term at a time."""
    docs = np.concatenate([x.docs for x in lists])
    order = np.argsort(docs, kind="stable")
    docs, scores = docs[order], np.concatenate([x.scores for x in lists])[order]
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    return _List(docs[starts], np.add.reduceat(scores, starts))


def best_documents(lists: list[_List], k: int, short: int = SHORT, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """The documents with the ``k`` largest sums above 0 over ``lists``, and the sums.

    Equal sums go to the smaller document number.
    """
    lists = sorted((x for x in lists if x.bound), key=lambda x: len(x.docs))
    few = sum(total <= short for total in accumulate(len(x.docs) for x in lists))
    if few:
        lists = [_summed(lists[:few]), *lists[few:]]
    # A sum over the short lists is a lower bound of its document's score.
    least = max(1, int(np.partition(lists[0].scores, -k)[-k])) if few and len(lists[0].docs) >= k else 1
    lists.sort(key=lambda x: x.bound)
    reach = [0, *accumulate(x.bound for x in lists)]
    best, sums = np.array([], np.int64), np.array([], np.int64)
    end = max((int(x.docs[-1]) + 1 for x in lists), default=0)
    for start in range(0, end, step):
        optional = sum(r < least for r in reach[1:])  # together these cannot reach the least score
        parts = []
        for x in lists[optional:]:
            a, b = np.searchsorted(x.docs, (start, start + step))
            if a < b:
                parts.append(_List(x.docs[a:b], x.scores[a:b]))
        if not parts:
            continue
        found = _summed(parts)
        docs, totals = found.docs, found.scores
        for i in range(optional - 1, -1, -1):
            able = totals + reach[i + 1] >= least
            docs, totals = docs[able], totals[able]
            lists[i].add_to(docs, totals)
        able = totals >= least
        docs, totals = np.concatenate([best, docs[able]]), np.concatenate([sums, totals[able]])
        order = np.lexsort((docs, -totals))[:k]
        best, sums = docs[order], totals[order]
        if len(best) == k:
            least = max(least, int(sums[-1]))
    return best, sums


class _Block:
    """Documents of one task with the postings of the queries' words."""

    def __init__(self, numbers: dict[bytes, int]):
        self._number, self.ids, self.lengths, self._words, self.size = numbers.get, [], [], [], 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        words = split_words(text)
        if words:
            known = np.fromiter(filter(None, map(self._number, words)), np.int64)
            self._words.append(known + (len(self.ids) << 32))
            self.ids.append(doc_id)
            self.lengths.append(len(words))
            self.size += len(known) + 1

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word number, document number and occurrences, by word and document.

        Documents are numbered by id, so that equal scores are in order; a NULL id comes last.
        """
        order = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is None, self.ids[i]))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.ids, self.lengths = [self.ids[i] for i in order], [self.lengths[i] for i in order]
        pairs = np.concatenate(self._words)
        keys, times = np.unique((pairs & 0xFFFFFFFF) << 32 | place[pairs >> 32], return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, times


def _blocks(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[_Block]:
    block = _Block(numbers)
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            block.add(doc_id.as_py(), text.as_py())
            if block.size >= BLOCK_WORDS:
                yield block
                block = _Block(numbers)
    if block.size:
        yield block


def _search(docs: DataFrame, queries: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """The best documents of every block for queries that fit into each task."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(w for _, words in queries for w in words), 1)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(numbers) + 1, np.int64), 0, 0
        for block in _blocks(batches, numbers):
            holding += np.bincount(block.postings()[0], minlength=len(holding))
            documents, length = documents + len(block.ids), length + sum(block.lengths)
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-1, 0, *held.tolist()], pa.int64()),
                                          pa.array([documents, length, *holding[held].tolist()], pa.int64())], ["word", "number"])

    # One number for each word of these queries, the documents (-1) and their length (0).
    counts = dict(docs.mapInArrow(count, "word long, number long").groupBy("word").agg(F.sum("number")).collect())
    documents, length = counts.get(-1, 0), counts.get(0, 0)
    weights = np.array([0] + [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1)))
                              for i in range(1, len(numbers) + 1)], np.int64)
    wanted = [(query, [numbers[w] for w in words]) for query, words in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, numbers):
            words, places, times = block.postings()
            norms = 10 + 90 * np.array(block.lengths, np.int64) * documents // length
            scores = weights[words] * (1_000_000_000 * times // (1000 * times + 8 * norms[places]))
            bounds = np.searchsorted(words, np.arange(len(numbers) + 2))
            lists = {w: _List(places[a:b], scores[a:b]) for w, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b}
            found = [(query, block.ids[doc], score) for query, own in wanted
                     for doc, score in zip(*map(np.ndarray.tolist, best_documents([lists[w] for w in own if w in lists], k)))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((),) * 3)],
                                             ["query_id", "doc_id", "score"])

    return docs.mapInArrow(search, "query_id long, doc_id long, score long")


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The different queries with their words, as many at a time as every task can hold."""
    block, size = [], 0
    for query_id, text in queries.distinct().toLocalIterator():
        words = list(dict.fromkeys(split_words(text)))
        if block and size + len(words) > QUERY_WORDS:
            yield block
            block, size = [], 0
        block.append((query_id, words))
        size += len(words)
    yield block


def best_matches(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents for every query: ``query_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` (long) and ``text``, ``queries`` has ``query_id`` (long) and ``text``;
    other columns are not kept. Only documents with a score above 0 are returned, equal scores by
    rising ``doc_id``. Repeated documents each have a rank; repeated queries count once. Texts
    that are NULL or have no words match nothing. Queries beyond ``QUERY_WORDS`` words are
    searched in further passes over the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    queries = queries.select(F.col("query_id").cast("long"), "text")
    found = None
    for block in _query_blocks(queries):
        part = _search(docs, block, k)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The documents that resemble each benchmark item most, for a review of leaks by hand."""
    items = read_table(spark, tables_dir, "benchmark").withColumnRenamed("item_id", "query_id")
    return best_matches(read_table(spark, tables_dir, "documents"), items, k).withColumnRenamed("query_id", "item_id")
