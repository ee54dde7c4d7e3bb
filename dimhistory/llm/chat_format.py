"""Chat transcripts as training examples, one per assistant reply.

Every reply becomes an example of its own: all turns before it are context, and only the
reply is trained on. ``format_conversations`` formats each turn once, with its place in the
conversation, and ``render_examples`` spells out every example: the transcript up to the
end of its reply, with the span to train on.

The template marks turns with control strings. Where a text contains one, a backslash
goes inside it, so a text can neither end its own turn nor begin another, and reading
back gives exactly the text that was written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strings around a turn, by role; any other role is written into its marks.
USER_MARKS = ("[INST] ", " [/INST]")
ASSISTANT_MARKS = (" ", " </s>")
OTHER_MARKS = ("<<", ">> ", " <</>>")
CONTROL_STRINGS = ("[INST]", "[/INST]", "</s>", "<<", ">>")


def escape(text: Column) -> Column:
    """A text in which no control string is left; NULL becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    if formatted.startswith(USER_MARKS[0]):
        return "user", unescape(formatted[len(USER_MARKS[0]) : -len(USER_MARKS[1])])
    if formatted.startswith(OTHER_MARKS[0]):
        role, text = formatted[len(OTHER_MARKS[0]) : -len(OTHER_MARKS[2])].split(OTHER_MARKS[1], 1)
        return unescape(role), unescape(text)
    return "assistant", unescape(formatted[len(ASSISTANT_MARKS[0]) : -len(ASSISTANT_MARKS[1])])


def read_turns(transcript: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in a row of formatted turns."""
    at = 0
    while at < len(transcript):
        marks = next((m for m in (USER_MARKS, OTHER_MARKS) if transcript.startswith(m[0], at)), ASSISTANT_MARKS)
        end = transcript.index(marks[-1], at + len(marks[0])) + len(marks[-1])
        yield read_turn(transcript[at:end])
        at = end


def format_conversations(turns: DataFrame) -> DataFrame:
    """The transcript of every conversation: one row per turn, in the order of ``turn``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not kept.
    Returns ``conv_id``, ``position`` (from 0), ``formatted``, ``start`` (characters before
    the turn) and ``example``: the number, from 0, of the example whose reply this turn is,
    NULL for turns that are context only. The characters to train on are those of the reply
    between its marks.

    Repeated turns all stay, ties ordered by role and text. A NULL text or role is empty; rows
    with a NULL ``conv_id`` form one conversation. The running sums hold one turn at a time,
    so a conversation may be of any length.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.col("text"))
    formatted = (
        F.when(role == "user", F.concat(F.lit(USER_MARKS[0]), text, F.lit(USER_MARKS[1])))
        .when(role == "assistant", F.concat(F.lit(ASSISTANT_MARKS[0]), text, F.lit(ASSISTANT_MARKS[1])))
        .otherwise(F.concat(F.lit(OTHER_MARKS[0]), escape(role), F.lit(OTHER_MARKS[1]), text, F.lit(OTHER_MARKS[2])))
    )
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    is_reply = role == "assistant"
    return turns.withColumn("formatted", formatted).select(
        "conv_id",
        (F.count("*").over(so_far) - 1).alias("position"),
        "formatted",
        (F.sum(F.char_length("formatted")).over(so_far) - F.char_length("formatted")).alias("start"),
        F.when(is_reply, F.sum(is_reply.cast("long")).over(so_far) - 1).alias("example"),
    )


def render_examples(transcripts: DataFrame, open_ends: bool = False) -> DataFrame:
    """Every example spelled out: ``conv_id``, ``example``, ``text``, and the span to train on.

    ``loss_start`` and ``loss_end`` are character offsets into ``text``, the end exclusive. The
    texts grow with the square of a conversation's length. With ``open_ends``, a conversation
    that does not end with a reply also gives its whole transcript, where ``example`` and the
    span are NULL, since there is nothing to train on.
    """
    in_order = Window.partitionBy("conv_id").orderBy("position")
    context = in_order.rowsBetween(Window.unboundedPreceding, 0)
    is_reply = F.col("example").isNotNull()
    return (
        transcripts.withColumn("is_last", F.lead("position").over(in_order).isNull())
        .withColumn("text", F.concat_ws("", F.collect_list("formatted").over(context)))
        .where(is_reply | (F.col("is_last") & F.lit(open_ends)))
        .select("conv_id", "example", "text",
                F.when(is_reply, F.col("start") + len(ASSISTANT_MARKS[0])).alias("loss_start"),
                F.when(is_reply, F.char_length("text") - len(ASSISTANT_MARKS[1])).alias("loss_end"))
    )


def example_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say when read back: a check that formatting lost nothing.

    ``examples`` come from ``render_examples`` with ``open_ends``. Returns per conversation the
    number of turns and a digest of all roles and texts, both read from its longest example, the
    length and digest of all text inside the spans to train on, and the characters of all its
    examples. Examples are read one after the other.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(conv_id: int | None, texts: Iterator[tuple]) -> tuple:
        loss_chars, loss, formatted_chars, longest = 0, hashlib.sha256(), 0, ""
        for _, longest, start, end in texts:
            if start is not None:
                formatted_chars += len(longest)
                trained = unescape(longest[start:end])
                loss_chars += len(trained)
                loss.update(trained.encode())
        n_turns, turns = 0, hashlib.sha256()
        for role, text in read_turns(longest):
            n_turns += 1
            turns.update(f"{role}\n{text}\n".encode())
        return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = (digest(conv_id, texts) for conv_id, texts in groupby(rows, key=itemgetter(0)))
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)

    return (
        examples.repartition("conv_id").sortWithinPartitions("conv_id", F.char_length("text"))
        .select("conv_id", "text", "loss_start", "loss_end")
        .mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long")
    )
