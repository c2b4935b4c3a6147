r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context and only its text
is trained on. A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``. Inside roles and texts a
backslash goes between ``<`` and ``|`` (``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``), so they can't
hold a control string and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BREAK, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One training example per assistant turn: conv_id, n_turns, text, loss_start and loss_end.

    Takes conv_id, turn, role and text; other columns are ignored. Turns are ordered by turn (null
    first), then role and text; repeated rows stay. Null roles and texts count as empty.
    ``loss_start`` and ``loss_end`` bound the trained part of ``text`` in code points. Turns behind the
    last reply are in a closing example of which nothing is trained.
    """
    turns = conversations.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(
        F.lit(START), escape(t["role"]), F.lit(BREAK), escape(t["text"]), F.lit(END)))
    count = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: (
        (F.element_at("turns", i)["role"] == "assistant") | (i == count)))
    examples = ordered.withColumn("written", written).withColumn("n_turns", F.explode(ends))
    last = F.element_at("turns", F.col("n_turns"))
    text = F.array_join(F.slice("written", F.lit(1), F.col("n_turns")), "")
    loss_end = F.length("text") - len(END)
    trained = F.when(last["role"] == "assistant", F.length(escape(last["text"]))).otherwise(0)
    return (examples.select("conv_id", "n_turns", text.alias("text"), trained.alias("trained"))
            .select("conv_id", "n_turns", "text", (loss_end - F.col("trained")).alias("loss_start"),
                    loss_end.alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted text."""
    parts = F.slice(F.split(text, r"<\|im_end\|>", -1), F.lit(1),
                    F.size(F.split(text, r"<\|im_end\|>", -1)) - 1)
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(F.substr(part, F.lit(len(START) + 1)), BREAK, 1)).alias("role"),
        unescape(F.substring_index(part, BREAK, -1)).alias("text")))


def trained_text() -> Column:
    """The unescaped text under an example's loss mask."""
    return unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
