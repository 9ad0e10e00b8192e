"""Format conversations as training examples, one for each assistant turn.

A turn is written ``[INST]role[/INST]text</s>``.  Where a text or a role holds
one of these marks, a backslash is put after the mark's first character, and
one more where there already are some; so marks in the output are always marks
of the template, and taking one backslash away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
MARK = r"([<\[])(\\*)(/s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                    role: str = "role", text: str = "text", learner: str = "assistant") -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_length, final)``: one row per ``learner`` turn.

    ``text`` holds all turns up to that reply; only the ``loss_length``
    characters from position ``loss_start`` (counted from 1), the reply itself,
    are to be learned.  Turns after the last reply, or a conversation without
    one, come as a last example without anything to learn, so that no turn is lost.
    ``final`` marks the example that ends its conversation.

    Turns are ordered by number, then role, then text, repeated ones included.
    A NULL text is empty and a NULL role is written as an empty one.  Turns
    without a ``conv_id`` form one conversation with a NULL id.  Other columns
    are ignored.
    """
    parts = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    reply = escape(F.col("text"))
    written = parts.select(
        "conv_id", "turn", "role", "text", (F.col("role") == learner).alias("learn"),
        F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE)).alias("head"), reply.alias("body"))
    lists = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", "role", "text", "learn", "head", "body"))).alias("turns"))
    # An example ends with each reply; its text is the conversation's text up to there.
    ends = F.filter(F.transform("turns", lambda t, i: F.struct(
        (i + 1).alias("example"), t["learn"].alias("learn"))),
        lambda e: e["learn"] | (e["example"] == F.size("turns")))
    examples = lists.select("conv_id", "turns", F.explode(ends).alias("end"))
    upto = F.slice("turns", 1, F.col("end.example"))
    whole = F.array_join(F.transform(upto, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    length = F.length(F.element_at("turns", F.col("end.example"))["body"])
    learn = F.col("end.learn")
    return examples.select(
        "conv_id", F.col("end.example").alias("example"), whole.alias("text"), learn.alias("_learn"),
        length.alias("_length"), (F.col("end.example") == F.size("turns")).alias("final")).select(
            "conv_id", "example", "text",
            F.when(F.col("_learn"), F.length("text") - len(END) - F.col("_length") + 1).alias("loss_start"),
            F.when(F.col("_learn"), F.col("_length")).otherwise(0).alias("loss_length"), "final")


def read_turns(text: Column) -> Column:
    """Turns of a formatted text: an array of ``role`` and ``text``."""
    pieces = F.split(text, END, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(OPEN) + 1, F.length(p)), CLOSE, 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, CLOSE) + len(CLOSE), F.length(p))).alias("text")))


def read_back(examples: DataFrame) -> DataFrame:
    """Counts and digests of what the examples of each conversation hold.

    Turns are read from the example that ends the conversation, replies from
    the part of each example that is to be learned.
    """
    turns = read_turns(F.when(F.col("final"), F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    reply = unescape(F.substring("text", F.col("loss_start"), F.col("loss_length")))
    rows = examples.select("conv_id", "example", F.length("text").alias("chars"), "final",
                           reply.alias("reply"), turns.alias("turns"))
    rows = rows.select("conv_id", "example", "chars", "reply", F.when(F.col("final"), F.struct(
        F.size("turns").cast("long").alias("n"), F.sha2(said, 256).alias("digest"))).alias("whole"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.when(
        F.col("reply").isNotNull(), F.struct("example", "reply")))), lambda r: r["reply"]), "")
    read = rows.groupBy("conv_id").agg(F.max("whole").alias("whole"), replies.alias("learned"),
                                       F.sum("chars").alias("formatted_chars"))
    return read.select(
        "conv_id", F.col("whole.n").alias("n_turns"), F.col("whole.digest").alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
