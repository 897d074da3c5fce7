"""Formatting conversations for training, by Spark expressions only.

A conversation's turns are collected as structs and sorted; adjacent turns of one role
become one message. In the formatted text a message is::

    <s>role[TURN]first text[TURN]second text</s>

These three control strings never occur elsewhere: inside roles and texts they get a
backslash, which reading removes again. The text comes in segments that say whether
the loss is computed on them, as it is on assistants' texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import col

OPEN, CLOSE, TURN = "<s>", "</s>", "[TURN]"
#: What stands before and after the backslashes in an escaped control string.
HEAD, TAIL = r"</?|\[", r"s>|TURN\]"


def escape(text: Column) -> Column:
    """One backslash more inside every control string and every escaped one."""
    return F.regexp_replace(text, rf"((?:{HEAD})\\*)(?={TAIL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"((?:{HEAD})\\*)\\(?={TAIL})", "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant", id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, segments): structs of ``text`` and ``trained``, which joined give the formatted text.

    A null text or role counts as empty. Turns are ordered by number, then role and
    text, with null numbers first; repeated rows are turns of their own. Rows with a null
    id form one conversation. A conversation has to fit into one row of a table, as
    its formatted text does.
    """
    plain = lambda name: F.coalesce(col(name).cast("string"), F.lit(""))
    grouped = turns.groupBy(col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(
        col(turn_col).alias("turn"), plain(role_col).alias("role"), plain(text_col).alias("text")))).alias("turns"))
    role = lambda i: F.get(F.col("turns"), i)["role"]

    def segments(turn: Column, i: Column) -> Column:
        first = (i == 0) | (role(i - 1) != turn["role"])
        start = F.when(first, F.concat(F.when(i > 0, CLOSE).otherwise(""), F.lit(OPEN), escape(turn["role"]))).otherwise("")
        return F.array(F.struct(F.concat(start, F.lit(TURN)).alias("text"), F.lit(False).alias("trained")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("trained")))

    end = F.array(F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("trained")))
    return grouped.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), end).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """Everything that the loss is computed on, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Structs of role and text for every turn of a formatted text."""
    inside = F.substring(text, F.lit(len(OPEN) + 1), F.char_length(text) - len(OPEN + CLOSE))
    messages = F.transform(F.split(inside, CLOSE + OPEN), lambda m: F.split(m, r"\[TURN\]"))
    return F.flatten(F.transform(messages, lambda m: F.transform(
        F.slice(m, F.lit(2), F.size(m) - 1),
        lambda t: F.struct(unescape(F.get(m, F.lit(0))).alias("role"), unescape(t).alias("text")))))
