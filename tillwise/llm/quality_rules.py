"""Quality rules: a decision list over text statistics, learned from labels.

Statistics of each text are plain Spark expressions. Sequential covering learns
the list: a rule grows by the threshold that gains most information about bad
texts, is pruned on rows held back, and the rows it covers are set aside before
the next rule. Each step is one Spark aggregation over counts of binned
statistics, so all labelled rows take part and nothing but counts reaches the
driver. The finished list is one conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import WORD_BREAK, col, whole_row

SYMBOLS = r"[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals"]


def per(count: str, base: str) -> Column:
    return F.col(count) / F.greatest(F.col(base), F.lit(1))


def measures() -> dict[str, Column]:
    """What rules may test, from the counts of ``statistics``."""
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_share": per("n_repeat_words", "n_words"),
        "distinct_share": per("n_distinct_words", "n_words"),
        "duplicate_lines_per_word": per("n_dup_lines", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "mean_word_length": per("word_chars", "n_words"),
    }


def statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each input row as a struct ``row``, with the counts of its whole text.

    A null text counts as empty, and repeated rows are counted each on their own.
    Three-word windows are compared by hashes. Sorting brings equal windows together; for
    that, as much of a hash as there is room for is packed with the position into one
    long, and neighbours that agree there are compared by their whole hashes.
    """
    text = F.coalesce(col(text_col).cast("string"), F.lit(""))
    worded = docs.select(whole_row(docs), text.alias("text"),
                         F.array_remove(F.split(text, WORD_BREAK), "").alias("words"))
    n, bits = F.size("words"), F.length(F.bin(F.size("words")))

    def hashed(i: Column) -> Column:
        return F.xxhash64(*(F.get("words", i + k) for k in range(3)))

    def packed(i: Column) -> Column:
        return F.call_function("shiftleft", hashed(i), bits).bitwiseOR(i.cast("long"))

    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), packed)).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = worded.select(
        "row", "words", bits.alias("bits"), F.sort_array(windows).alias("windows"), n.cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))

    at = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1).cast("int")

    def same(a: Column, b: Column) -> Column:
        return (F.call_function("shiftrightunsigned", a.bitwiseXOR(b), F.col("bits")) == 0) & (hashed(at(a)) == hashed(at(b)))

    # The second neighbours count too, should another window with the same bits lie between.
    repeated = F.filter("windows", lambda x, i: reduce(Column.__or__, (same(x, F.get("windows", i + k)) for k in (-1, 1, -2, 2))))
    covered = F.flatten(F.transform(repeated, lambda x: F.sequence(at(x), at(x) + 2)))
    # As a generated row: a filter on a statistic then waits for it, where Spark would
    # otherwise move the filter down and compute the statistic again inside it.
    return counted.select(F.inline(F.array(F.struct(
        "row", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"), "n_distinct_words", "n_capitals"))))


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float
    step: int

    def holds(self) -> Column:
        value = measures()[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def in_bins(self) -> Column:
        return F.col(self.measure) > self.step if self.above else F.col(self.measure) <= self.step


Rule = tuple[Condition, ...]


def both(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def verdict(rules: list[Rule]) -> Column:
    """The list as one expression: the first rule that holds rejects the text."""
    out = F.when(base_failed(), False)
    for rule in rules:
        out = out.when(both([c.holds() for c in rule]), False)
    return out.otherwise(True)


def fine_thresholds(rows: DataFrame, steps: int, support: int) -> dict[str, list[float]]:
    """Quantiles of each measure that grow finer toward both ends.

    What lies beyond the outermost of them is divided into ``steps`` parts again, until
    fewer than ``support`` rows are left, so that a few extreme texts can be told apart
    among any number of others.
    """
    shares = [k / steps for k in range(1, steps)]
    found: dict[str, set[float]] = {name: set() for name in measures()}
    parts = [(name, (False, True), value) for name, value in measures().items()]
    while parts:
        cuts = rows.agg(*(F.when(F.count(v) >= support, F.percentile_approx(v, shares, 1000)).alias(f"part{k}")
                          for k, (*_, v) in enumerate(parts))).first()
        beyond = []
        for (name, ends, _), new in zip(parts, cuts):
            if new:
                found[name].update(new)
                value = measures()[name]
                beyond += [(name, (above,), F.when(value > max(new) if above else value < min(new), value)) for above in ends]
        parts = beyond
    return {name: sorted(cuts) for name, cuts in found.items()}


def below(value: Column, thresholds: list[float]) -> Column:
    """How many thresholds lie below the value."""
    return F.size(F.filter(F.lit(thresholds), lambda t: value > t))


def best_condition(counts: list, thresholds: dict[str, list[float]], inside: Rule, support: int) -> Condition | None:
    """The threshold with the highest information gain over the counts by bin.

    Only thresholds with at least ``support`` bad texts on their side are looked at.
    """
    bins: dict[str, dict[int, tuple[int, int]]] = {}
    for r in counts:
        bins.setdefault(r["measure"], {})[r["step"]] = (r["bad"], r["good"])
    best, gain = None, 1e-9
    for measure, by_step in bins.items():
        bad, good = (sum(x[k] for x in by_step.values()) for k in (0, 1))
        if not bad or not good:
            return None
        before, low_bad, low_good = math.log2(bad / (bad + good)), 0, 0
        for step, threshold in enumerate(thresholds[measure]):
            b, g = by_step.get(step, (0, 0))
            low_bad, low_good = low_bad + b, low_good + g
            for above, p, n in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                if p >= support and (new := p * (math.log2(p / (p + n)) - before)) > gain:
                    best, gain = Condition(measure, above, threshold, step), new
    return None if best in inside else best


def learn_rules(labelled: DataFrame, folder: str, good: str = "good", key: str = "key", steps: int = 24,
                max_conditions: int = 3, precision: float = 0.97, support: int = 5) -> list[Rule]:
    """Rules that reject bad texts, from ``statistics`` rows with a boolean label.

    A third of the rows, by a hash of ``key``, prunes; a rule enters the list only
    if it is right for a share of at least ``precision`` of the pruning rows that
    it covers, and covers ``support`` of them. The rows of a rule that fails are no
    longer learned from, and learning ends when no condition has ``support`` bad
    texts left. Rows with a null label or failing the base checks take no part;
    without usable rows the list is empty. Counts by bin are kept in ``folder``,
    which all executors share.
    """
    rows = labelled.where(F.col(good).isNotNull() & ~base_failed())
    thresholds = fine_thresholds(rows, steps, max(1, support))
    if not any(thresholds.values()):
        return []
    bins = [below(m, thresholds[name]).alias(name) for name, m in measures().items()]
    held = (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("held")
    rows.select(held, *bins, good).groupBy("held", *measures()).agg(
        F.count_if(~F.col(good)).alias("bad"), F.count_if(good).alias("good")).write.parquet(folder)
    cells = rows.sparkSession.read.parquet(folder)
    growing, pruning = cells.where("not held"), cells.where("held")
    columns = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("step")) for m in measures()))
    rules: list[Rule] = []
    while True:
        rule: Rule = ()
        while len(rule) < max_conditions:
            inside = growing.where(both([c.in_bins() for c in rule]))
            counts = inside.select("bad", "good", F.explode(columns).alias("at")).groupBy("at.measure", "at.step").agg(
                F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()
            if not (condition := best_condition(counts, thresholds, rule, max(1, support))):
                break
            rule += (condition,)
        if not rule:
            return rules
        starts = [both([c.in_bins() for c in rule[:k]]) for k in range(1, len(rule) + 1)]
        sums = pruning.agg(*(F.coalesce(F.sum(F.when(s, F.col(x))), F.lit(0)) for s in starts for x in ("bad", "good"))).first()
        scored = [(b / max(1, b + g), b, -k) for k, (b, g) in enumerate(zip(sums[::2], sums[1::2]))]
        share, covered, k = max((x for x in scored if x[0] >= precision), key=lambda x: x[1:], default=(0, 0, 0))
        if share < precision or covered < support:
            growing = growing.where(~both([c.in_bins() for c in rule]))
            continue
        rule = rule[:1 - k]
        rules.append(rule)
        covered_cells = both([c.in_bins() for c in rule])
        growing, pruning = growing.where(~covered_cells), pruning.where(~covered_cells)
