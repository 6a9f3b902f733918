"""Chat examples by prefix-target expansion, and reading them back.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trainable. Built from DataFrame functions only.

A turn is written as ``<|im_start|>role``, a newline, its text and
``<|im_end|>``. Control strings that occur inside a text or a role (of this
template and of other common ones) get a backslash after their first
character, so no text can open or close a turn; reading takes it out again.

Turns are ordered by turn number, then role and text, so ties and repeated
rows have one defined order. Null texts and roles count as empty, and turns
without a conversation id form one conversation. An example holds its whole
context, so a conversation must fit in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.expressions import let, numbers, plain

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
#: What follows the first character of a control string.
_TAILS = r"(\||/?s>|<SYS>>|</SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, r"$1$2$3")


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def expand(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trainable: str = "assistant",
) -> DataFrame:
    """One example per assistant turn.

    Returns ``conversation``, ``example`` (from 0), ``formatted``, and the place
    of the trainable text in it: ``loss_start`` (from 0) and ``loss_chars``, in
    code points. Turns after the last reply, or a conversation without one,
    end in an example with nothing to train on.
    """
    header = F.concat(F.lit(START), F.replace(escape(plain(f"`{role}`")), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    row = F.struct(
        F.col(f"`{turn}`").alias("turn"),
        plain(f"`{role}`").alias("role"),
        plain(f"`{text}`").alias("plain"),
        header.alias("header"),
        escape(plain(f"`{text}`")).alias("text"),
    )
    whole = turns.groupBy(F.col(f"`{conversation}`").alias("conversation")).agg(
        F.sort_array(F.collect_list(row)).alias("turns")
    )
    written = whole.select(
        "conversation",
        "turns",
        F.transform("turns", lambda t: F.concat(t["header"], t["text"], F.lit(END + "\n"))).alias("written"),
    )
    ends = lambda all_turns, i: (F.get(all_turns, i)["role"] == trainable) | (i == F.size(all_turns) - 1)
    targets = let(F.col("turns"), lambda t: F.filter(numbers(F.size(t)), lambda i: ends(t, i)))
    each = written.select("*", F.posexplode(targets).alias("example", "at"))
    target = F.get("turns", F.col("at"))
    context = _joined(F.slice("written", F.lit(1), F.col("at")))
    placed = each.select(
        "conversation", "example", target.alias("target"), context.alias("context"), F.get("written", "at").alias("own")
    )
    reply = F.col("target.role") == trainable
    return placed.select(
        "conversation",
        "example",
        F.concat("context", "own").alias("formatted"),
        (F.length("context") + F.length("target.header")).alias("loss_start"),
        F.when(reply, F.length("target.text")).otherwise(0).alias("loss_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: an array of (role, text)."""
    pieces = let(F.split(formatted, r"<\|im_start\|>"), lambda p: F.slice(p, F.lit(2), F.size(p)))

    def turn(piece: Column) -> Column:
        header = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(header) + 2, F.length(piece) - F.length(header) - len(END) - 2)
        role = F.replace(header, F.lit(LINE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def digests(examples: DataFrame) -> DataFrame:
    """What a reader of the examples finds in each conversation.

    The turns come from its longest example and the trainable text from the
    loss spans of all of them, in order.
    """
    span = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_chars")))
    grouped = examples.groupBy("conversation").agg(
        F.max_by("formatted", "example").alias("formatted"),
        F.sort_array(F.collect_list(F.struct("example", span.alias("text")))).alias("spans"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    read = grouped.select(
        "conversation",
        "formatted_chars",
        read_turns(F.col("formatted")).alias("turns"),
        _joined(F.col("spans.text")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conversation",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(_joined(lines), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
