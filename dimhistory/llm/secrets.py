"""Finding secrets by reading the assignments in a text.

Three fixed patterns find the plain cases: a value after a telling name, access key ids
and long hexadecimal runs. Source code and configuration files hide more, so the lines
that assign something are also read as such: every ``name = literal``, ``name: literal``
or ``"name": "literal"`` becomes a pair, also where it is broken over lines. Declared types
and subscripts are read past to the names they belong to, quoted literals joined by ``+``
count as one, and a name assigned from another name takes over its literal. A literal is
then scored by how sensitive its names are and by how random it looks.

Prose rarely assigns anything, so most lines are never lexed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.sources.tables import read_table

ASSIGN, ACCESS, HEX, LITERAL = KINDS = ("assign", "access", "hex", "literal")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

#: Parts of a name that make what it holds sensitive, with their weight.
SENSITIVE_NAMES = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3,
    "apikey": 3, "token": 3, "private": 2, "auth": 2, "bearer": 2, "signature": 2, "key": 1, "access": 1,
    "session": 1, "salt": 1, "dsn": 1, "cert": 1,
}
#: Least score of a literal that is reported: weight of its names plus its bits per character,
#: less ``NO_DIGIT`` for one without digits, which only a strongly sensitive name makes up for.
LEAST_SCORE, NO_DIGIT = 5.0, 1.0
LEAST_LENGTH = 8

_ASSIGNING = re.compile(r"[:=]")
_QUOTED = r"""'(?:[^'\\\r\n]|\\.)*'|"(?:[^"\\\r\n]|\\.)*\""""
_TOKEN = re.compile(rf"""(?P<quoted>{_QUOTED})|(?P<name>[A-Za-z_$][\w$]*(?:[.-][A-Za-z_$][\w$]*)*)"""
                    r"""|(?P<operator>:=|=>|==|!=|<=|>=|[:=+])|(?P<bare>[A-Za-z0-9/_.@%-]+)|(?P<other>\S)""", re.ASCII)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_BARE_VALUE = re.compile(r"[A-Za-z0-9+/_.@%$!~=-]+")
#: The end of a line whose value stands on the next one, and what stands between operator and value.
_OPEN_END = re.compile(r"""(?:[:=][\x20\t]*(?:[(\\]|[|>][-+]?)?|["'][\x20\t]*[+\\]|[\w$"'\]][\x20\t]*\\)\Z""")
_TO_VALUE = re.compile(r"\s*(?:(?:[(\\]|[|>][-+]?)[\x20\t\r]*\n\s*)?")
_SPACE = re.compile(r"\s*")
#: Words before a name whose colon begins a block, not a type.
CONDITIONS = {"if", "elif", "while", "in", "not", "and", "or", "case", "as"}


class Span(NamedTuple):
    """A secret's kind and place, in code points, the end exclusive."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Matches of the three fixed patterns, leftmost first and not overlapping within a kind."""
    return [
        *(Span(ASSIGN, m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12),
        *(Span(ACCESS, *m.span()) for m in _ACCESS.finditer(text)),
        *(Span(HEX, *m.span()) for m in _HEX.finditer(text)),
    ]


def name_weight(name: str) -> int:
    """How sensitive a name is: the highest weight of its parts, split at case changes and symbols."""
    return max((SENSITIVE_NAMES.get(part.lower(), 0) for part in _NAME_PART.findall(name)), default=0)


def bits_per_character(value: str) -> float:
    counts = Counter(value).values()
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts) if value else 0.0


def assigning_lines(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each line that holds a colon or an equals sign, with the lines it is continued on."""
    end = 0
    while found := _ASSIGNING.search(text, end):
        least = end
        start = text.rfind("\n", least, found.start()) + 1 or least
        if not text[start : found.start()].strip():  # the name stands on a line before
            start = text.rfind("\n", least, least + len(text[least:start].rstrip())) + 1 or least
        end, line, in_brackets = found.end(), start, False
        while True:
            end = text.find("\n", end)
            end = len(text) if end < 0 else end
            last = text[line:end].rstrip()
            following = _SPACE.match(text, end).end()
            is_open = _OPEN_END.search(last)
            in_brackets |= bool(is_open) and last.endswith("(")
            joined = last[-1:] in ("'", '"') and text[following : following + 1] in (("+", "'", '"') if in_brackets else ("+",))
            if following == len(text) or not (is_open or joined):
                break
            end = line = following
        yield start, end


def bracket_starts(text: str, tokens: list[tuple[str, int, int]]) -> dict[int, int]:
    """For each closing square or angle bracket the token that opens it, or itself if none does."""
    starts, opened = {}, []
    for i, (kind, start, _) in enumerate(tokens):
        if kind == "other" and text[start] in "[<":
            opened.append(i)
        elif kind == "other" and text[start] in "]>":
            starts[i] = opened.pop() if opened else i
    return starts


def target_names(text: str, tokens: list[tuple[str, int, int]], brackets: dict[int, int], at: int) -> list[str]:
    """The names that the operator at ``at`` assigns to: variables, subscript keys and declared types."""
    word = lambda i: text[tokens[i][1] : tokens[i][2]] if i >= 0 else ""
    is_name = lambda i: i >= 0 and tokens[i][0] in ("name", "quoted")

    def ending(i: int) -> tuple[list[str], int]:
        names = []
        while i in brackets:
            names += [word(inside).strip("\"'") for inside in range(i, brackets[i] - 1, -1) if is_name(inside)]
            i = brackets[i] - 1
        if is_name(i):
            names.append(word(i).strip("\"'"))
            i -= 1
        return names, i

    names, before = ending(at - 1)
    if names and word(at) in ("=", ":="):
        while word(before) in ("|", "&", "*"):  # a type of several parts
            more, before = ending(before - 1)
            names += more
        if word(before) == ":":
            declared, first = ending(before - 1 - (word(before - 1) == "?"))
            if word(first) not in CONDITIONS and "\n" not in text[tokens[before][2] : tokens[at][1]]:
                names += declared
        elif is_name(before):
            names.append(word(before))
    return names


def assignments(text: str) -> Iterator[tuple[list[str], list[tuple[int, int]], str | None]]:
    """Each assignment as its target names, the places of its literals, and the name it copies, if any."""
    for line_start, line_end in assigning_lines(text):
        tokens = [(m.lastgroup, m.start(), m.end()) for m in _TOKEN.finditer(text, line_start, line_end)]
        brackets = bracket_starts(text, tokens)
        for at in range(1, len(tokens) - 1):
            kind, start, end = tokens[at]
            if kind != "operator" or text[start:end] not in (":", "=", ":=", "=>"):
                continue
            names = target_names(text, tokens, brackets, at)
            if not names:
                continue
            begin, following, literals = _TO_VALUE.match(text, end, line_end).end(), at + 1, []
            while following < len(tokens) and tokens[following][1] < begin:
                following += 1
            if following == len(tokens):
                continue
            first = following
            if "\n" in text[end:begin] and first + 1 < len(tokens) and text[slice(*tokens[first + 1][1:])] in (":", "=", ":=", "=>"):
                continue  # the next line assigns to a name of its own
            while following < len(tokens) and tokens[following][0] == "quoted":
                literals.append((tokens[following][1] + 1, tokens[following][2] - 1))
                following += 1
                if following < len(tokens) and text[tokens[following][1] : tokens[following][2]] in ("+", "\\"):
                    following += 1
            if literals:
                yield names, literals, None
                continue
            value = _BARE_VALUE.match(text, tokens[first][1], line_end)
            if value:
                copied = tokens[first][0] == "name" and value.end() == tokens[first][2] and text[value.end() : value.end() + 1] != "("
                yield names, [value.span()], value[0] if copied else None


def _is_written_out(text: str, start: int, end: int) -> bool:
    """Whether a value without digits is a literal, not a word of prose or code: quoted, or all that follows ``name=``."""
    return text[start - 1] in "\"'" or text[start - 1] == "=" and text[end : end + 1] in ("", "\r", "\n")


def literal_spans(text: str) -> list[Span]:
    """Literals that look random and are held, directly or through other names, by a sensitive name."""
    held: dict[str, list[tuple[int, int]]] = {}
    weights: dict[tuple[tuple[int, int], ...], int] = {}
    for names, literals, copied in assignments(text):
        if copied in held:
            literals = held[copied]
        held.update(dict.fromkeys(names, literals))
        weights[tuple(literals)] = max(weights.get(tuple(literals), 0), *map(name_weight, names))
    spans = set()
    for literals, weight in weights.items():
        value = "".join(text[start:end] for start, end in literals)
        if not weight or len(value) < LEAST_LENGTH or any(c.isspace() for c in value):
            continue
        score = weight + bits_per_character(value)
        if not any(c.isdigit() for c in value):
            # A value that is itself a telling name, such as "access_token", says what is meant and is no secret.
            score -= NO_DIGIT if _is_written_out(text, *literals[0]) and not name_weight(value) else score
        if score >= LEAST_SCORE:
            spans.update(Span(LITERAL, start, end) for start, end in literals if end > start)
    return sorted(spans)


def text_spans(text: str) -> list[Span]:
    """All secrets of a text by place, then kind."""
    return sorted(pattern_spans(text) + literal_spans(text), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the places of all secrets in a whole text, as an array of (kind, start, end).

    A NULL or empty text has none (an empty array). Every row is kept, repeated rows and
    other columns included; a column already named ``into`` is replaced.
    """
    arrow_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPAN_TYPE)
    def spans(column: pa.Array) -> pa.Array:
        return pa.array([[s._asdict() for s in text_spans(value.as_py() or "")] for value in column], arrow_type)

    return docs.withColumn(into, spans(F.col(text)))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in a text by ``mark``; overlapping places become one. NULL stays NULL."""

    def clean(value: str | None) -> str | None:
        parts, kept = [], 0
        for span in text_spans(value) if value else ():
            if span.start >= kept:
                parts += [value[kept : span.start], mark]
            kept = max(kept, span.end)
        return "".join(parts) + value[kept:] if parts else value

    @F.arrow_udf("string")
    def apply(column: pa.Array) -> pa.Array:
        return pa.array([clean(value.as_py()) for value in column], pa.string())

    return docs.withColumn(text, apply(F.col(text)))


def _written(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))
    return F.concat_ws(",", parts)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all places as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        count(ASSIGN).alias("n_assign"),
        count(ACCESS).alias("n_access"),
        count(HEX).alias("n_hex"),
        F.sha2(_written(F.filter("secrets", lambda s: s.kind != LITERAL)), 256).alias("base_sha256"),
        _written(F.col("secrets")).alias("spans"),
    )
