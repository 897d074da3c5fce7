"""URL filters: fixed host rules, then a character language-model ratio.

The models are tables of how often each string of up to six characters stands in
accepted and in rejected URLs; they grow with the URLs. The likelihood of a character
after the five before it is interpolated with those after four and fewer, by how often
each context was seen. A URL's score is its mean log-likelihood difference a character.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import col, whole_row

#: Stand before and after a URL, so that its first and last characters have contexts too.
START, END = "\x02", "\x03"
#: Characters of the longest strings that are counted, and the likelihood of a character never seen.
LONGEST, UNSEEN = 6, 1 / 256
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SITE = r"(?s)^.*?://[^/?#]*"


@dataclass(frozen=True)
class UrlRule:
    """Holds for a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and for text without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, PARTS, 1), CAPITALS, SMALL), F.regexp_extract(url, PARTS, 2)


def by_rules(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct of the longest fitting rule's name and verdict; null if none fits."""
    chosen = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        found = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.allow).alias("allow"))
        chosen = F.when(rule.fits(host, path), found).otherwise(chosen)
    return chosen


def marked(url: Column) -> Column:
    """A URL between its marks. Scheme and host are in small letters, all else is as it was."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    site = F.regexp_extract(url, SITE, 0)
    return F.concat(F.lit(START), F.translate(site, CAPITALS, SMALL), F.substring(url, F.char_length(site) + 1, F.char_length(url)), F.lit(END))


def endings(text: Column, most: int) -> Column:
    """The last one, two and up to ``most`` characters of a text, as far as it has them."""
    return F.transform(F.sequence(F.lit(1), F.least(F.char_length(text), F.lit(most))), lambda n: F.right(text, n))


def longest_strings(text: Column) -> Column:
    """For each character after the start mark, the string of at most ``LONGEST`` that ends with it."""
    return F.transform(F.sequence(F.lit(2), F.char_length(text)), lambda end: F.substring(
        text, F.greatest(end - LONGEST + 1, F.lit(1)), F.least(end, F.lit(LONGEST))))


def train(urls: DataFrame, url_col: str = "url", allow_col: str = "allow") -> DataFrame:
    """(string, allowed, blocked): how often labelled URLs of either kind have each string.

    Rows without a label are ignored; without labelled rows the table is empty. The
    start mark is counted as well: every string then is seen as often as a character
    follows it, unless it ends the URL.
    """
    labelled = urls.where(col(allow_col).isNotNull()).select(col(allow_col).alias("allow"), marked(col(url_col)).alias("text"))
    longest = labelled.select("allow", F.explode(F.concat(F.array(F.lit(START)), longest_strings(F.col("text")))).alias("longest"))
    counts = [F.count_if("allow").alias("allowed"), F.count_if(~F.col("allow")).alias("blocked")]
    sums = [F.sum(c).alias(c) for c in ("allowed", "blocked")]
    return longest.groupBy("longest").agg(*counts).select(
        F.explode(endings(F.col("longest"), LONGEST)).alias("string"), "allowed", "blocked").groupBy("string").agg(*sums)


def ratios(strings: DataFrame, model: DataFrame, weight: float) -> DataFrame:
    """(longest, ratio): log-likelihood difference of the last character of each string.

    Every string looks up its own endings and those of its context. Endings that the
    model lacks count as never seen, which leaves the likelihood of the shorter ones.
    """
    seen = model.where(F.char_length("string") == 1).agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("allowed", "blocked"))).first()
    context = F.left("longest", F.char_length("longest") - 1)
    parts = strings.select("longest", F.posexplode(endings(F.col("longest"), LONGEST)).alias("at", "string")).union(
        strings.where(F.char_length("longest") > 1).select(
            "longest", F.posexplode(endings(context, LONGEST - 1)).alias("at", "string")).withColumn("at", -1 - F.col("at")))
    found = parts.join(model, "string", "left").groupBy("longest").agg(*(
        F.coalesce(F.sum(F.when(F.col("at") == at, F.col(kind))), F.lit(0)).alias(f"{kind}{at}")
        for kind in ("allowed", "blocked") for at in range(1 - LONGEST, LONGEST)))

    def likelihood(kind: str, total: int) -> Column:
        out = (F.col(f"{kind}0") + weight * UNSEEN) / (total + weight)
        for at in range(1, LONGEST):
            out = (F.col(f"{kind}{at}") + weight * out) / (F.col(f"{kind}{-at}") + weight)
        return out

    return found.select("longest", (F.log(likelihood("allowed", seen[0])) - F.log(likelihood("blocked", seen[1]))).alias("ratio"))


def score(urls: DataFrame, model: DataFrame, url_col: str = "url", weight: float = 2.0) -> DataFrame:
    """Each input row as a struct ``row`` with its mean ratio a character, ``score``.

    A null URL is scored as an empty one, repeated rows stay apart, and no rows give none. ``weight`` says how
    many sightings of a context outweigh the next shorter one. Each different URL is
    scored once, by joins, as the model may be larger than a task's memory.
    """
    rows = urls.select(whole_row(urls), marked(col(url_col)).alias("text"))
    places = rows.select("text").distinct().select("text", F.explode(longest_strings(F.col("text"))).alias("longest"))
    known = ratios(places.select("longest").distinct(), model, weight)
    # Under a computed key both sides are dealt anew, and Spark can split strings that most URLs share.
    known = known.select(F.concat("longest", F.lit("")).alias("longest"), "ratio")
    scores = places.join(known, "longest").groupBy("text").agg(F.avg("ratio").alias("score"))
    return rows.join(scores, "text").select("row", "score")


def calibrate(scored: DataFrame, allow_col: str = "allow", wrong: float = 0.05) -> float:
    """A limit between the scores of accepted and of rejected URLs; 0 if there are none of either.

    It lies halfway between the scores that a share ``wrong`` of the accepted ones stays
    below and of the rejected ones gets above.
    """
    allow = F.col("row").getField(allow_col)
    good, bad = scored.agg(F.percentile_approx(F.when(allow, F.col("score")), wrong, 1000),
                           F.percentile_approx(F.when(~allow, F.col("score")), 1 - wrong, 1000)).first()
    return 0.0 if good is None or bad is None else (good + bad) / 2
