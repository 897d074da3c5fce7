"""The text operators applied to the tables of one folder.

Each job takes the session and a folder holding ``documents.parquet`` and its
companions, and returns one DataFrame. Vocabulary files come from ``vocabulary_path``
or, without it, from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import chat, decontaminate, packing, quality_rules, quality_votes, records, repeats, secrets, simhash, spelling, toxicity, tries, urls
from tillwise.llm.labels import labelled_sample, remainder
from tillwise.llm.text import keyed_text
from tillwise.llm.tokens import read_vocabulary
from tillwise.session import subdir

WORD_VOCABULARY, WORD_END = "word_bpe_49k.json", 2
BYTE_VOCABULARY, BYTE_END = "byte_bpe_50k.json", 0
#: Labelled texts that the classifiers learn from, at most about so many.
RULE_SAMPLE, LEXICON_SAMPLE, VOTER_SAMPLE = 20_000, 20_000, 2_500
SHINGLE, DISTANCE = 3, 2
URL_RULES = [
    urls.UrlRule("org", "/", True), urls.UrlRule("example.org", "/es/", False), urls.UrlRule("example.org", "/en/1", False),
    urls.UrlRule("com", "/fr/", True), urls.UrlRule("com", "/de/", False),
]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the storage that all executors share."""
    return subdir(spark, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows from a table in shared storage, so that later steps don't compute them again."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def learned_rules(docs: DataFrame, labels: DataFrame) -> list[quality_rules.Rule]:
    sample = labelled_sample(keyed_text(docs), labels, "quality", RULE_SAMPLE)
    known = quality_rules.statistics(sample).withColumns({"good": F.col("row.label") == 1, "key": F.col("row.doc_id")})
    return quality_rules.learn_rules(stored(known.drop("row"), "rule-sample"), fresh_folder(docs.sparkSession, "rule-counts"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the learned rules keep it."""
    docs = table(spark, base_dir, "documents")
    rules = learned_rules(docs, table(spark, base_dir, "labels"))
    return quality_rules.statistics(keyed_text(docs)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.base_failed().alias("base_failed"), quality_rules.verdict(rules).alias("kept"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is; a fifth of the labels is held out from learning."""
    docs, held_out = table(spark, base_dir, "documents"), remainder(F.col("doc_id"), 5) == 0
    sample = stored(labelled_sample(keyed_text(docs), table(spark, base_dir, "labels"), "toxic", LEXICON_SAMPLE, ~held_out), "toxicity-sample")
    return scored(toxicity.toxicity(docs, toxicity.learn_lexicon(sample)), held_out, 0.5)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good each document is by its labelled neighbours; a quarter of the labels is held out."""
    docs, held_out = table(spark, base_dir, "documents"), remainder(F.col("doc_id"), 4) == 2
    sample = labelled_sample(keyed_text(docs), table(spark, base_dir, "labels"), "quality", VOTER_SAMPLE, ~held_out)
    return scored(quality_votes.quality(docs, quality_votes.learn_voters(sample)), held_out, 0.7)


def scored(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    vocabulary = read_vocabulary(vocabulary_path, WORD_VOCABULARY)
    pieces = packing.pack_documents(table(spark, base_dir, "documents"), vocabulary, WORD_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page: by the longest fitting rule, else by models of the URLs that rules decided."""
    parts = urls.url_parts(F.col("url"))
    pages = table(spark, base_dir, "pages").select("page_id", "url", parts[0].alias("host"), parts[1].alias("path"))
    ruled = urls.by_rules(F.col("host"), F.col("path"), URL_RULES)
    pages = pages.select("*", ruled["rule"].alias("rule"), ruled["allow"].alias("allow"))
    scores = stored(urls.score(pages, stored(urls.train(pages), "url-model")), "url-scores")
    limit = urls.calibrate(scores)
    allow = F.coalesce("row.allow", F.col("score") >= limit)
    return scores.select("row.page_id", "row.host", "row.path", "row.rule",
                         F.when(allow, "allow").otherwise("block").alias("verdict"), "score")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint, and the smallest id among those that are nearly the same."""
    groups = duplicate_groups(table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    prints = stored(simhash.fingerprints(docs, SHINGLE), "fingerprints")
    return simhash.near_duplicates(prints, fresh_folder(docs.sparkSession, "near-duplicates"), DISTANCE)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the number of shared shingles."""
    return decontaminate.contained_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of secrets in every document: counts of the known forms, a digest of them, and all spans."""
    found = secrets.find_secrets(table(spark, base_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "literal")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what a reader of the formatted texts finds."""
    formatted = chat.format_conversations(turns).select(
        "conv_id", chat.formatted_text(F.col("segments")).alias("text"), chat.trained_text(F.col("segments")).alias("trained"))
    read = formatted.select("conv_id", "text", "trained", chat.read_turns(F.col("text")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))


def token_records(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write all documents' token ids as record files, and report them as read back."""
    path = fresh_folder(spark, "token-records")
    vocabulary = read_vocabulary(vocabulary_path, BYTE_VOCABULARY)
    records.write_records(table(spark, base_dir, "documents"), path, vocabulary, BYTE_END)
    found = records.read_records(spark, path).select(
        "shard", "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return found.join(F.broadcast(records.starts(spark, path)), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document an earlier one has in passages of 50 words or more, and a digest of the others."""
    docs = table(spark, base_dir, "documents")
    left = repeats.without_repeats(docs, repeats.repeated_spans(docs, fresh_folder(spark, "repeats"), 50))
    return left.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words that occur three times or more, the more frequent spelling next to each, and the word it leads to."""
    return spelling.variants(spelling.word_counts(docs, letters=5, least=3), fresh_folder(docs.sparkSession, "spelling"))


def conversation_prefixes(talks: DataFrame) -> DataFrame:
    """The prefix tree of conversations, with the tokens that shared beginnings save; a word counts as one."""
    return tries.prefix_tree(talks, fresh_folder(talks.sparkSession, "prefix-tree")).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_words").alias("saved_tokens"), "ends_sha256")
