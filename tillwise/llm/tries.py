"""A prefix tree of conversations: which beginnings they share, and how much that saves.

Conversations are hashed turn by turn, so that each prefix has one key. Identical ones
collapse into a weighted sequence with a list of its ends. A sequence that is no proper
prefix of another is a leaf. Everything else is a sum over the prefixes of the weighted
sequences, which Spark adds up before it shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import col

WORD = r"[^\x20\x09-\x0D]+"
#: Ends are listed in blocks of so many neighbouring ids.
END_BLOCK = 4096
CHAINS = "conv_id long, keys array<binary>, words array<long>"


def conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, turns): one row for each conversation, with its turns as structs of role and text.

    Turns are ordered by number, then role and text, with null numbers first; repeated
    rows are turns of their own. A null role or text is empty. Rows without an id are
    left out.
    """
    plain = lambda name: F.coalesce(col(name).cast("string"), F.lit(""))
    grouped = turns.where(col(id_col).isNotNull()).groupBy(col(id_col).cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct(col(turn_col).alias("turn"), plain(role_col).alias("role"), plain(text_col).alias("text")))).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def chains(talks: DataFrame) -> DataFrame:
    """Keys of all prefixes of each conversation, the empty one first, and the words up to their end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, words = [], []
            for turns in batch.column("steps").to_pylist():
                key, n = md5().digest(), 0
                keys.append([key])
                words.append([n])
                for turn in turns:
                    key, n = md5(key + turn["digest"]).digest(), n + turn["words"]
                    keys[-1].append(key)
                    words[-1].append(n)
            yield pa.record_batch([batch.column("conv_id"), pa.array(keys, pa.list_(pa.binary())), pa.array(words, pa.list_(pa.int64()))],
                                  names=["conv_id", "keys", "words"])

    digest = lambda t: F.unhex(F.md5(F.concat(F.char_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    return talks.select("conv_id", F.transform("turns", lambda t: F.struct(
        digest(t).alias("digest"), F.regexp_count(t["text"], F.lit(WORD)).cast("long").alias("words"))).alias("steps")).mapInArrow(run, CHAINS)


def end_digests(members: DataFrame) -> DataFrame:
    """(key, ends_sha256) from rows of (conv_id, key): the digest of each key's ids, ascending and joined by commas.

    Ids are joined in blocks first; the digest then runs over a key's blocks in order
    and never holds more than a batch of them.
    """
    blocks = members.groupBy("key", F.floor(F.col("conv_id") / END_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        row = lambda: pa.record_batch([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])
        for batch in batches:
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids")):
                if key == last:
                    digest.update(b",")
                else:
                    if digest:
                        yield row()
                    last, digest = key, sha256()
                digest.update(ids.as_py().encode())
        if digest:
            yield row()

    return blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(run, "key binary, ends_sha256 string")


def prefix_tree(talks: DataFrame, folder: str) -> DataFrame:
    """One row for each different prefix of the conversations, the empty one included.

    ``talks`` has one row for each ``conv_id``, with ``turns`` as ``conversations``
    returns them. A node is the first ``depth`` turns of conversation ``conv_id``, the
    smallest with them. ``n_convs`` conversations start with it, and ``ends_sha256`` is
    the digest of those that end there. ``saved_words`` counts the words that need not be
    read again, for the node and all below it. The digests of one conversation have to
    fit into a row, 24 bytes a turn. No conversations give no nodes. ``folder`` is a new
    one that all executors share.
    """
    spark = talks.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    chained = stored(chains(talks), "chains")
    members = chained.select("conv_id", F.element_at("keys", -1).alias("key"))
    sequences = stored(members.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).join(
        chained.select("conv_id", "keys", "words"), "conv_id"), "sequences")

    prefixes = sequences.select("conv_id", "n", F.size("keys").alias("size"), F.inline(F.transform("keys", lambda k, i: F.struct(
        k.alias("node"), F.get("keys", i - 1).alias("parent"), i.alias("depth")))))
    nodes = stored(prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.sum("n").alias("n_convs"), F.max(F.col("depth") + 1 < F.col("size")).alias("inner")), "nodes")

    # Nodes that name a sequence as their smallest are the lower part of its path, or none
    # of it. Counting their words there counts each node once.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"))
    leaves = sequences.select("conv_id", "key").join(nodes.where("inner").select(F.col("node").alias("key")), "key", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # The words of all turns from a depth on.
    rest = lambda depth: F.element_at("words", -1) - F.coalesce(F.get("words", depth - 1), F.lit(0))
    parts = sequences.join(own, "conv_id", "left").withColumn("top", F.coalesce("top", F.size("keys"))).join(leaves, "conv_id", "left").select(F.col("leaf"), F.inline(F.transform("keys", lambda k, i: F.struct(
        k.alias("node"), (F.col("n") * rest(i) - rest(F.greatest(i, "top"))).alias("saved")))))
    sums = parts.groupBy("node").agg(F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum("saved").alias("saved_words"))

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").join(sums, "node").join(children, "node", "left").join(
        end_digests(members).withColumnRenamed("key", "node"), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_words",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
