"""Chat conversations as training examples, one for each reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text may be learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
#: Stands for a line break inside a role, whose name ends at the first one.
ROLE_BREAK = "<|nl|>"
LEARNED_ROLE = "assistant"


def escape(text: str | Column) -> Column:
    """``text`` in which no control string can appear: every ``<|`` gets a
    backslash between its characters, one more than were there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str | Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` rows into training examples.

    Returns one row per assistant turn: ``conv_id``, ``example`` (from 1),
    ``text`` (all turns up to and including the reply), ``loss_start`` and
    ``loss_end`` (the reply's text within it, in characters, end exclusive)
    and ``whole`` (true if no turn follows).  Turns after the last reply, and
    conversations without one, give one more row with the whole conversation
    and an empty loss range, so nothing of the input is lost.

    Turns are ordered by number; ties by role, then text.  Null texts and roles
    are empty, null turn numbers come first, repeated rows are repeated turns,
    and rows with a null ``conv_id`` form one conversation.  Other columns are
    ignored.  A conversation has to fit into one row; its examples are written
    one after the other, never held together.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", ROLE_BREAK)
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    formatted = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("raw"),
            F.concat(head, body, F.lit(f"{TURN_END}\n")).alias("text"),
            F.length(body).alias("chars"),
        ).alias("t"),
    )
    ordered = formatted.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id",
        F.col("t.text").alias("texts"),
        F.col("t.chars").alias("chars"),
        F.expr(f"filter(sequence(1, size(t)), i -> t[i - 1].role = '{LEARNED_ROLE}')").alias("replies"),
    )
    n = F.size("texts")
    rest = F.coalesce(F.try_element_at("replies", F.lit(-1)), F.lit(0)) < n
    ends = F.when(rest, F.concat("replies", F.array(n))).otherwise(F.col("replies"))
    expanded = ordered.select(
        "*", rest.alias("rest"), F.size(ends).alias("examples"), F.posexplode(ends).alias("at", "upto")
    ).select(
        "conv_id",
        (F.col("at") + 1).alias("example"),
        F.array_join(F.slice("texts", F.lit(1), F.col("upto")), "").alias("text"),
        F.element_at("chars", F.col("upto")).alias("chars"),
        (F.col("upto") == n).alias("whole"),
        (F.col("rest") & (F.col("at") == F.col("examples") - 1)).alias("unlearned"),
    )
    end = F.length("text") - len(TURN_END) - 1
    return expanded.select(
        "conv_id",
        "example",
        "text",
        F.when(F.col("unlearned"), end).otherwise(end - F.col("chars")).alias("loss_start"),
        end.alias("loss_end"),
        "whole",
    )


def read_turns(text: str) -> Column:
    """The ``role`` and ``text`` of every turn in a formatted text column."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        cut = F.instr(part, "\n")
        return F.struct(
            unescape(F.replace(F.substr(part, F.lit(1), cut - 1), F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substr(part, cut + 1, F.length(part) - cut - len(TURN_END) - 1)).alias("text"),
        )

    return F.transform(parts, turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Figures and SHA-256 digests per conversation, read back from its examples.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_chars`` and ``loss_sha256`` all text that may be learned from.
    """
    learned = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    turns = F.when(F.col("whole"), read_turns("text"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = examples.select(
        "conv_id",
        F.struct("example", learned.alias("learned")).alias("part"),
        F.length("text").alias("chars"),
        F.size(turns).alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, line), ""), 256).alias("turns_sha256"),
        "whole",
    )
    loss = F.array_join(F.sort_array(F.collect_list("part"))["learned"], "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max(F.when(F.col("whole"), F.col("n_turns"))).cast("long").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            loss.alias("loss"),
            F.sum("chars").cast("long").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
