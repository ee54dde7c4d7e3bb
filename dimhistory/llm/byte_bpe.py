"""Byte-level BPE encoding as a finite-state transducer, and streaming decoding.

Each piece of a text (a match of the split pattern) is encoded on its own. A greedy
merge loop would rescan the piece after every merge; here the merges are compiled into
a transducer that reads the bytes once, left to right.

The encoding of a byte string is the only sequence of tokens in which every adjacent
pair is *stable*: merging the bytes of both tokens gives back those two tokens. While
reading, the transducer therefore follows every place where the token being read may
have begun: a state holds, for each such place, the token before it and the position in the
prefix tree of the vocabulary. Each byte yields the one token that can end there. Which of
these tokens count is settled by what follows, within the length of the longest token; they
are read off from the end of the piece. States and transitions are determinised when first
met and kept in flat tables of a bounded size, in which many pieces advance together.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm.workers import Memo, list_array, once, release_unused
from dimhistory.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries kept by each worker: encoded pieces, states and tested token pairs.
WORDS_KEPT, STATES_KEPT, PAIRS_KEPT = 200_000, 300_000, 50_000
#: States for which their table grows at a time; slots for transitions, a power of two.
STATES_ADDED, MOVES_KEPT = 32_768, 1 << 21
_MIX = 0x9E3779B97F4A7C15
#: Longest piece that is kept and encoded with others, in bytes; pieces encoded together, and bytes of the texts.
LONGEST_WORD, WORDS_TOGETHER, BYTES_TOGETHER = 192, 4096, 1 << 20
NO_MERGE = 1 << 60
DECODE_CHUNK = 4096


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the lines ``<base64> <rank>`` of a rank file."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Transducer:
    """Reads a piece byte by byte and emits its token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._children: list[dict[int, int]] = [{}]
        self._token_at: list[int] = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self._children[node]:
                    self._children[node][byte] = len(self._children)
                    self._children.append({})
                    self._token_at.append(-1)
                node = self._children[node][byte]
            self._token_at[node] = rank
        self._halves = Memo(self._last_merge, len(ranks))
        self._stable = Memo(self._is_stable, PAIRS_KEPT)
        self._length = np.zeros(max(self._bytes, default=0) + 1, np.int64)
        self._length[list(self._bytes)] = list(map(len, self._bytes.values()))
        self._forget()

    def _forget(self) -> None:
        """Start with the first state alone: no place but the beginning, nothing read."""
        self._number: dict[tuple, int] = {}
        self._starts: list[bytes] = []
        self._ended = np.full(STATES_ADDED, -1, np.int32)
        self._moves, self._keys, self._next = 0, np.zeros(MOVES_KEPT, np.int64), np.zeros(MOVES_KEPT, np.int32)
        self._state([-1, 0])

    def _state(self, places: list[int]) -> int:
        """The number of a determinised state.

        ``places`` lists where the token being read may have begun, each as two numbers: the
        token before it (-1: none) and the position in the prefix tree of the bytes read since.
        """
        starts = array("i", places).tobytes()
        if starts not in self._number:
            self._number[starts] = number = len(self._starts)
            self._starts.append(starts)
            if number == len(self._ended):
                self._ended = np.concatenate([self._ended, np.full(STATES_ADDED, -1, np.int32)])
            if places and places[-1] == 0:
                self._ended[number] = places[-2]
        return self._number[starts]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where the transitions ``keys`` stand in the hash table, or the free slots in which they belong."""
        slots = (keys.astype(np.uint64) * np.uint64(_MIX) >> np.uint64(32)).astype(np.int64) & (len(self._keys) - 1)
        there = self._keys[slots]
        rest = np.flatnonzero((there != keys) & (there != 0))
        while len(rest):
            slots[rest] = (slots[rest] + 1) & (len(self._keys) - 1)
            there = self._keys[slots[rest]]
            rest = rest[(there != keys[rest]) & (there != 0)]
        return slots

    def _slot(self, key: int) -> int:
        """The same for one transition."""
        slot = ((key * _MIX & (1 << 64) - 1) >> 32) & (len(self._keys) - 1)
        while self._keys[slot] not in (0, key):
            slot = (slot + 1) & (len(self._keys) - 1)
        return slot

    def _add(self, key: int, following: int) -> None:
        """Keep a transition; the table stays half empty."""
        if 2 * self._moves >= len(self._keys):
            keys, states = self._keys, self._next
            self._moves, self._keys, self._next = 0, np.zeros(2 * len(keys), np.int64), np.zeros(2 * len(keys), np.int32)
            for slot in np.flatnonzero(keys).tolist():
                self._add(int(keys[slot]), int(states[slot]))
        slot = self._slot(key)
        self._keys[slot], self._next[slot], self._moves = key, following, self._moves + 1

    def _last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        parts = [bytes([b]) for b in self._bytes[token]]
        while len(parts) > 2:
            joined = [self._ranks.get(a + b, NO_MERGE) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None

    def _is_stable(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of both tokens gives back the two tokens.

        Undoes merges at the border, latest first. The tokens that met there would have
        merged if their rank came before the merge that took one of them away; of equal
        ranks the left one comes first.
        """
        left, right = pair
        taken = NO_MERGE
        while True:
            if self._ranks.get(self._bytes[left] + self._bytes[right], NO_MERGE) < taken:
                return False
            from_left, from_right = self._halves[left], self._halves[right]
            if from_left and (left > right or not from_right):
                taken, left = left, from_left[1]
            elif from_right:
                taken, right = right + 1, from_right[0]
            else:
                return True

    def _step(self, key: int) -> None:
        """Work out where a byte leads from a state, and the token that may end there.

        ``key`` is one more than the state's number times 256 and the byte.
        """
        moved, ended, byte = [], -1, key - 1 & 255
        places = iter(memoryview(self._starts[key - 1 >> 8]).cast("i"))
        for last, node in zip(places, places):
            node = self._children[node].get(byte)
            if node is None:
                continue
            if self._children[node]:
                moved += last, node
            token = self._token_at[node]
            if ended < 0 and token >= 0 and (last < 0 or self._stable[last, token]):
                ended = token
        if ended >= 0:
            moved += ended, 0
        self._add(key, self._state(moved))

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece, byte by byte."""
        if len(self._starts) > STATES_KEPT:
            self._forget()
        state, ended = 0, []
        for byte in piece:
            key = (state << 8 | byte) + 1
            if not self._keys[self._slot(key)]:
                self._step(key)
            state = int(self._next[self._slot(key)])
            ended.append(int(self._ended[state]))
        found, at = [], len(piece)
        while at:
            found.append(ended[at - 1])
            at -= self._length[found[-1]]
        return found[::-1]

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of many pieces as little-endian 32-bit integers; all advance together by a byte."""
        if len(self._starts) > STATES_KEPT:
            self._forget()
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        data, state = np.frombuffer(b"".join(pieces), np.uint8), np.zeros(len(pieces), np.int64)
        ended = np.zeros((len(pieces), int(lengths.max(initial=0))), np.int32)
        for at in range(ended.shape[1]):
            active = int(np.searchsorted(-lengths, -at))  # pieces longer than this
            keys = (state[:active] << 8 | data[begins[:active] + at]) + 1
            slots = self._slots(keys)
            new = keys[self._keys[slots] == 0]
            if len(new):
                for key in np.unique(new).tolist():
                    self._step(key)
                slots = self._slots(keys)
            state[:active] = self._next[slots]
            ended[:active, at] = self._ended[state[:active]]
        # From each end back to the token before; what is read last comes first.
        ids, taken, at, rows = np.zeros(ended.shape, "<i4"), np.zeros(len(pieces), np.int64), lengths.copy(), np.arange(len(pieces))
        while len(rows := rows[at[rows] > 0]):
            token = ended[rows, at[rows] - 1]
            taken[rows] += 1
            ids[rows, ids.shape[1] - taken[rows]] = token
            at[rows] -= self._length[token]
        whole, width = ids.tobytes(), 4 * ids.shape[1]
        coded: list[bytes] = [b""] * len(pieces)
        for row, (piece, number) in enumerate(zip(order.tolist(), taken.tolist()), 1):
            coded[piece] = whole[row * width - 4 * number : row * width]
        return coded


def _transducer(content: bytes) -> Transducer:
    return once(f"transducer-{hashlib.sha256(content).hexdigest()}", lambda: Transducer(parse_ranks(content)))


def _kinds() -> np.ndarray:
    """The kind of every character: 0 white space, 1 letter, 2 number, 3 anything else."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(every), 3, np.uint8)
    for kind, runs in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        for run in regex.finditer(runs, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def split_texts(texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
    """All matches of ``SPLIT_PATTERN`` in the texts, and where those of each text begin and the last ones end.

    A match is a run of characters of one kind, but white space gives its last character to what
    follows: a space joins it, anything else stands alone. An apostrophe may take letters after it.
    """
    whole = "".join(texts)
    size, data = len(whole), whole.encode()
    chars = np.frombuffer((whole + "\0\0").encode("utf-32-le"), np.uint32)
    kinds = once("character-kinds", _kinds)[chars]
    starts = np.cumsum([0, *map(len, texts)])
    is_first = np.zeros(len(chars), bool)
    is_first[starts] = True
    begins = is_first.copy()
    begins[1:size] |= kinds[1:size] != kinds[: size - 1] if size else False
    after = np.flatnonzero(begins[1:size] & ~is_first[1:size] & (kinds[: max(size - 1, 0)] == 0)) + 1
    begins[after - 1] = True
    begins[after[chars[after - 1] == ord(" ")]] = False

    marks = np.flatnonzero(chars[:size] == ord("'"))
    marks = marks[begins[marks] & ~is_first[marks + 1]]
    second, third = chars[marks + 1], np.where(is_first[marks + 2], 0, chars[marks + 2])
    short = np.isin(second, [ord(c) for c in "stmd"])
    long = np.logical_or.reduce([(second == ord(a)) & (third == ord(b)) for a, b in ("re", "ve", "ll")])
    begins[marks[short | long] + 1] = False
    begins[marks[short] + 2] = begins[marks[long] + 3] = True

    at = np.flatnonzero(begins[: size + 1])
    offsets = at
    if len(data) > size:
        widths = 1 + (chars >= 0x80).view(np.uint8) + (chars >= 0x800) + (chars >= 0x10000)
        offsets = (np.cumsum(widths, dtype=np.int32) - widths)[at]
    pieces = pa.Array.from_buffers(pa.binary(), len(at) - 1,
                                   [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return pieces, np.searchsorted(at, starts)


class WordEncoder:
    """Encodes whole texts by their pieces, most of which have been met before.

    Each different piece of many texts is looked up once. New ones are encoded together, and
    those that many groups of texts had are kept.
    """

    def __init__(self, machine: Transducer, pattern: str):
        self._machine, self._pattern = machine, pattern
        self._known, self._ids = pa.array([], pa.binary()), pa.array([], pa.binary())
        self._met = np.zeros(0, np.int32)

    def _split(self, texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        if self._pattern == SPLIT_PATTERN:
            return split_texts(texts)
        found = [regex.findall(self._pattern, text) for text in texts]
        return pa.array([p.encode() for pieces in found for p in pieces], pa.binary()), np.cumsum([0, *map(len, found)])

    def _encode_new(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """The token ids of different pieces, those of similar length together."""
        lengths = pc.binary_length(pieces).to_numpy()
        order, coded = np.argsort(lengths, kind="stable"), []
        few = int(np.count_nonzero(lengths <= LONGEST_WORD))
        for at in range(0, few, WORDS_TOGETHER):
            coded += self._machine.encode_all(pieces.take(pa.array(order[at : min(at + WORDS_TOGETHER, few)])).to_pylist())
        coded += (np.array(self._machine.encode(pieces[i].as_py()), "<i4").tobytes() for i in order[few:].tolist())
        return pa.array(coded, pa.binary()).take(pa.array(np.argsort(order)))

    def _keep(self, pieces: pa.BinaryArray, ids: pa.BinaryArray) -> None:
        """Keep new pieces, unless they are long. When there are too many, those met most often stay."""
        short = pc.less_equal(pc.binary_length(pieces), LONGEST_WORD)
        self._known = pa.concat_arrays([self._known, pieces.filter(short)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(short)])
        self._met = np.append(self._met, np.ones(len(self._known) - len(self._met), np.int32))
        if len(self._known) > WORDS_KEPT:
            often = np.argsort(-self._met, kind="stable")[: WORDS_KEPT // 2]
            self._known, self._ids = self._known.take(pa.array(often)), self._ids.take(pa.array(often))
            self._met = self._met[often] // 2

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian 32-bit integers."""
        pieces, starts = self._split(texts)
        coded = pieces.dictionary_encode()
        found = pc.index_in(coded.dictionary, self._known)
        is_new = found.is_null().to_numpy(zero_copy_only=False)
        place = found.fill_null(0).to_numpy().copy()
        self._met[place[~is_new]] += 1
        place[is_new] = len(self._known) + np.arange(np.count_nonzero(is_new))
        new = coded.dictionary.filter(pa.array(is_new))
        new_ids = self._encode_new(new)
        ids = pa.concat_arrays([self._ids, new_ids]).take(pa.array(place)).take(coded.indices)
        self._keep(new, new_ids)
        ends = np.frombuffer(ids.buffers()[1], np.int32)[starts].tolist() if len(ids) else [0] * len(starts)
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


def _groups(column: pa.Array) -> Iterator[pa.Array]:
    """The texts of a column in order, about ``BYTES_TOGETHER`` at a time; a longer text is alone or the last."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(column):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + BYTES_TOGETHER, "right")))
        yield column[at:end]
        at = end


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of a whole text as ``array<int>`` in column ``into``.

    A NULL or empty text has no tokens (an empty array). Every row is kept, repeated rows
    and other columns included; a column already named ``into`` is replaced.
    """
    with open(ranks_path, "rb") as f:
        content = f.read()
    digest = hashlib.sha256(content).hexdigest()

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        words = once(f"words-{digest}-{pattern}", lambda: WordEncoder(_transducer(content), pattern))
        gc.disable()  # the tables hold many objects that live on, and scanning them again and again is slow
        try:
            coded = [ids for group in _groups(column) for ids in words.encode([text or "" for text in group.to_pylist()])]
            return list_array((np.frombuffer(ids, "<i4") for ids in coded), pa.int32())
        finally:
            gc.enable()
            release_unused()

    return docs.withColumn(into, encode(F.col(text)))


def _token_table(ranks: dict[bytes, int]) -> pa.BinaryArray:
    """The bytes of each token at its id; NULL where there is none."""
    table: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def _joined(table: pa.BinaryArray, ids: pa.Array) -> bytes:
    """The bytes of all ``ids`` in a row."""
    found = table.take(ids)
    if found.null_count:
        raise KeyError("an id that is not in the vocabulary")
    return found.buffers()[2].to_pybytes()


def decode_tokens(tokens: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text of the token ids in column ``ids``.

    Ids are decoded in chunks. A character may be split between tokens and between chunks,
    so an incremental UTF-8 decoder carries its unfinished bytes over; bytes that are no
    UTF-8 become U+FFFD. No ids (NULL or an empty array) give an empty text; an id that is
    not in the vocabulary is an error.
    """
    with open(ranks_path, "rb") as f:
        content = f.read()
    digest = hashlib.sha256(content).hexdigest()

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        tokens = once(f"tokens-{digest}", lambda: _token_table(parse_ranks(content)))

        def text(row: pa.Array) -> str:
            stream = codecs.getincrementaldecoder("utf-8")("replace")
            return "".join(stream.decode(_joined(tokens, row[at : at + DECODE_CHUNK]), final=at + DECODE_CHUNK >= len(row))
                           for at in range(0, len(row), DECODE_CHUNK))

        return pa.array([text(row.values) if row.is_valid else "" for row in column], pa.string())

    return tokens.withColumn(into, decode(F.col(ids)))


def document_token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document: how many, and digests of the ids and of the text decoded from them.

    ``ranks_path`` defaults to the 50k rank file in the folder ``TOKENIZER_DIR`` names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = decode_tokens(encode_texts(docs, ranks_path).drop("text"), ranks_path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
