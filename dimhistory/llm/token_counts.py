"""Token counts by byte-pair merging, without producing tokens.

Only the number of tokens is needed, for example to find texts over a model's context
length. Each word starts as one symbol per byte. A heap holds the adjacent pairs that
can merge, ordered by merge rank and then by position; a doubly linked list holds the
symbols. Popping the lowest pair, merging it and pushing its two new neighbours repeats
until the heap is empty. Each merge removes one symbol, so the count is the number of
bytes minus the number of merges.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm.workers import Memo, once
from dimhistory.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Word counts kept by each worker.
WORDS_KEPT = 250_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print in Latin-1 stand for themselves; the others take the code points
    from 256 on, in order.
    """
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printing else chr(next(spare)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of texts under a vocabulary in the ``tokenizers`` JSON format.

    Reads the merges, the word-end suffix, the added tokens and the split pattern of a
    vocabulary whose normalisation is NFC, white space runs to one space, lower case.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        symbols: dict[str, int] = {}
        number = lambda symbol: symbols.setdefault(symbol, len(symbols))
        bytes_as = byte_symbols()
        self._inner = [number(s) for s in bytes_as]
        self._last = [number(s + model["end_of_word_suffix"]) for s in bytes_as]
        self._merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merges[number(left), number(right)] = rank, number(left + right)
        split = definition["pre_tokenizer"]["pretokenizers"][0]
        self._words = regex.compile(split["pattern"]["Regex"]).findall
        added = [t["content"] for t in definition["added_tokens"]]
        self._added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self._known = Memo(self.count_word, WORDS_KEPT)

    def count_word(self, word: str) -> int:
        """Tokens of one word of the split pattern."""
        data = word.encode()
        symbols = [self._inner[b] for b in data[:-1]] + [self._last[data[-1]]]
        before, after = list(range(-1, len(data) - 1)), [*range(1, len(data)), -1]
        heap: list[tuple[int, int, int, int, int]] = []

        def push(left: int, right: int) -> None:
            merge = self._merges.get((symbols[left], symbols[right]))
            if merge:
                heapq.heappush(heap, (merge[0], left, symbols[left], symbols[right], merge[1]))

        for at in range(len(data) - 1):
            push(at, at + 1)
        merges = 0
        while heap:
            _, left, was_left, was_right, merged = heapq.heappop(heap)
            right = after[left]
            if right < 0 or symbols[left] != was_left or symbols[right] != was_right:
                continue  # one of the two has merged elsewhere since
            merges += 1
            symbols[left], symbols[right] = merged, -1
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
                push(left, following)
            if before[left] >= 0:
                push(before[left], left)
        return len(data) - merges

    def count(self, text: str) -> int:
        """Tokens of a text. An added token's own text counts as that one token."""
        total, start = 0, 0
        for found in self._added.finditer(text):
            total += 1 + self._count_plain(text[start : found.start()])
            start = found.end()
        return total + self._count_plain(text[start:])

    def _count_plain(self, text: str) -> int:
        # Letters change case one by one: a capital sigma never takes its word-final form.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return sum(map(self._known.__getitem__, self._words(plain)))


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of a whole text, without begin or end tokens, as a bigint.

    A NULL or empty text has 0. Every row is kept, repeated rows and other columns
    included; a column already named ``into`` is replaced.
    """
    with open(vocabulary_path, "rb") as f:
        content = f.read()

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        counter = once(f"merges-{hashlib.sha256(content).hexdigest()}", lambda: MergeCounter(json.loads(content)))
        return pa.array([counter.count(value.as_py() or "") for value in column], pa.int64())

    return docs.withColumn(into, count(F.col(text)))


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether the tokens exceed a context of ``limit``.

    ``vocabulary_path`` defaults to the 49k word vocabulary in the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary_path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary_path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
