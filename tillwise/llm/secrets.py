"""Secrets in texts: known forms, and literals assigned to sensitive names.

Three regular expressions find the known forms. Beside them, a small lexer reads
source code and configuration: at each assignment sign it takes the name before and
the expression behind. That is made of literals, bare or in any usual quotes, and of
names, which stand for what was assigned to them earlier in the text. Literals joined
by a plus sign or by standing side by side are one value; alternatives and a call's
arguments are values of their own. A value is a secret if it reaches a sensitive name
and its characters look random, and then all literals that it is made of are.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import col, keyed_text, slices

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "literal")

#: Starts at whole runs of name characters and never gives back any, so a long run is read once.
ASSIGNMENT = re.compile(r"""(?<![\w$.-])([\w$.-]++)["'\]]{0,2}[\x20\t]*+(?::[\x20\t]*+(?i:&?str|string|bytes)[\x20\t]*+=(?!=)|:=|=>|=(?!=)|:(?![:/]))""")
NAME = re.compile(r"[A-Za-z_$].*")
#: Brackets and calls, a literal or name, and closing brackets. On a line of its own, a value needs quotes.
TERM = re.compile(r"""(?x)
    [\x20\t]*+ (?:\\?\r?\n\s*+(?=\w{0,2}["'`(]))?+ (?P<open>(?:[\w$.]*+[(\[]\s*+)*+)
    (?: \w{0,2}? (?: \"""(?P<long>(?:[^"\\]|\\[\s\S]|"(?!""))*+)\""" | '''(?P<long_single>(?:[^'\\]|\\[\s\S]|'(?!''))*+)'''
        | "(?P<double>(?:[^"\\\n]|\\[\s\S])*+)" | '(?P<single>(?:[^'\\\n]|\\[\s\S])*+)' | `(?P<tick>(?:[^`\\]|\\[\s\S])*+)` )
      | (?P<bare>[\w$./+~-]++=*+) )
    (?P<close>(?:\s*+[)\]])*+)""")
LITERALS = ("long", "long_single", "double", "single", "tick", "bare")
#: What joins the next term to a value, or begins another value.
LINK = re.compile(r"""[\x20\t]*+(?:(?P<join>\+|\.(?=\s)|\\?\s*+(?=\w{0,2}["'`]))|(?P<next>,|\|\||\?\?|or\b))\s*+""")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: How much each part of a name says about what it holds.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "token": 2, "credential": 3,
    "credentials": 3, "apikey": 3, "key": 1, "auth": 1, "api": 1, "private": 1, "access": 1, "bearer": 2,
    "signature": 1, "salt": 1,
}
#: Words and gaps for other values that examples are filled with; only the rest of a literal can be random.
FILLING = re.compile(r"(?i)example|changeme|placeholder|dummy|your|password|secret|token|key|\$?\{+[^{}\n]*\}+|<[^<>\n]*>")
MASK = frozenset("xX*.-_")
ENOUGH = 3.0
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Span(NamedTuple):
    """A found secret; places count code points and ``end`` is exclusive."""

    start: int
    kind: int
    end: int


def known_forms(text: str) -> list[Span]:
    """Matches of the three expressions, each leftmost and without overlap."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def sensitivity(name: str) -> int:
    return sum(SENSITIVE.get(part.lower(), 0) for part in set(NAME_PARTS.findall(name)))


def randomness(chars: Counter, in_call: bool = False) -> float:
    """0 to 2 for how often a value's characters occur: bits a character, and whether letters mix with digits.

    In a call, text without digits is the name of a setting.
    """
    n, mixed = chars.total(), any(map(str.isdigit, chars)) and any(map(str.isalpha, chars))
    if n < 8 or MASK.issuperset(chars) or any(map(str.isspace, chars)) or in_call and not mixed:
        return -9.0
    return min(1.0, sum(k / n * math.log2(n / k) for k in chars.values()) / 4) + mixed


class Value(NamedTuple):
    """One value of an expression: its literals' places, the assignments it uses, and its characters."""

    literals: list[tuple[int, int]]
    used: list[int]
    chars: Counter
    in_call: bool


def values(text: str, at: int, latest: dict[str, int], known: list[list[Value]]) -> list[Value]:
    """The values of the expression at ``at``; ``latest`` tells which assignment a name stands for."""
    found, depth, fresh = [], 0, True
    while term := TERM.match(text, at):
        depth += term["open"].count("(")
        if fresh:
            found.append(Value([], [], Counter(), "(" in term["open"].lstrip("( \t\n") or bool(found) and depth > 0))
        if term["bare"] in latest:
            found[-1].used.append(latest[term["bare"]])
            for value in known[latest[term["bare"]]][:1]:
                found[-1].chars.update(value.chars)
        else:
            found[-1].literals.append(term.span(next(k for k in LITERALS if term[k] is not None)))
        depth, link = depth - term["close"].count(")"), LINK.match(text, term.end())
        if not link or link["next"] == "," and depth <= 0:
            break
        at, fresh = link.end(), link["join"] is None
    for value in found:
        value.chars.update(FILLING.sub("", "".join(text[a:b] for a, b in value.literals)))
    return found


def assigned_secrets(text: str) -> Iterator[tuple[int, int]]:
    """Places of literals that make up a random value of a sensitive name.

    An expression can only use names assigned before it. So going back from the last
    assignment, each hands its sensitivity to those it uses, however long the chain,
    and what a secret is made of is secret too.
    """
    latest: dict[str, int] = {}
    weights: list[int] = []
    expressions: list[list[Value]] = []
    for found in ASSIGNMENT.finditer(text):
        if name := NAME.search(found[1]):
            expressions.append(values(text, found.end(), latest, expressions))
            weights.append(sensitivity(name[0]))
            latest[name[0]] = len(weights) - 1
    secret = [False] * len(weights)
    while expressions:
        weight, part = weights.pop(), secret.pop()
        for value in expressions.pop():
            hit = part or weight > 0 and weight + randomness(value.chars, value.in_call) >= ENOUGH
            for k in value.used:
                weights[k], secret[k] = max(weights[k], weight), secret[k] or hit
            if hit:
                yield from (place for place in value.literals if place[0] < place[1])


def secrets(text: str | None) -> list[Span]:
    """All secrets of a whole text, by their start; a literal inside a known form is that form."""
    text = text or ""
    found = known_forms(text)
    starts, reach = [s.start for s in found], [0, *accumulate((s.end for s in found), max)]
    more = {Span(start, 3, end) for start, end in assigned_secrets(text) if reach[bisect_left(starts, end)] < end}
    return sorted(found + list(more))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row; spans are structs of kind, start and end.

    A null or empty text has no spans. Repeated rows and null ids stay, and other
    columns are left behind. Texts longer than a batch are read whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in secrets(text.as_py())]
                     for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, SPANS)], names=["doc_id", "spans"])

    return keyed_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by the name of its kind in angle brackets."""
    parts, done = [], 0
    for span in secrets(text):
        if span.end > done:
            if span.start >= done:
                parts += [text[done:span.start], f"<{KINDS[span.kind]} removed>"]
            done = span.end
    return "".join([*parts, text[done:]]) if parts else text


def without_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns, with secrets in the text replaced; null texts stay null."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn(text_col, redacted(col(text_col)))
