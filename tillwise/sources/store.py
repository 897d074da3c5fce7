"""Stored tables on any Hadoop-compatible file system.

``TableStore`` keeps every table as immutable version folders and publishes a
set of versions at once by creating a new, numbered manifest file. A reader
always sees the tables of one complete refresh: a failed refresh leaves the
previous manifest current and no half-written table visible.

``merge_by_bucket`` keeps an upserted table in hash buckets of its key. It writes new
versions of the buckets that a batch touches and publishes them in the same way, so a
merge that stops half-way changes nothing and can be run again.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.session import subdir

MANIFEST_DIR, BUCKET_DIR = "_manifests", "buckets"


def _jvm_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _jvm_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file whole or not at all; fails if it already exists.

    It is written under another name first, so a crash leaves no half-written file
    that readers would find.
    """
    fs, part = _fs(spark, path), f"{path}.{uuid.uuid4().hex}.part"
    out = fs.create(_jvm_path(spark, part), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(_jvm_path(spark, path)) or not fs.rename(_jvm_path(spark, part), _jvm_path(spark, path)):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    row = spark.read.option("wholetext", True).text(path).first()
    return row[0] if row else ""


def run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def _manifests(spark: SparkSession, root: str) -> list[str]:
    return [n for n in list_names(spark, f"{root}/{MANIFEST_DIR}") if n.endswith(".json")]


def read_manifest(spark: SparkSession, root: str) -> dict:
    """The latest published content below ``root``; empty if there is none."""
    names = _manifests(spark, root)
    return json.loads(read_text(spark, f"{root}/{MANIFEST_DIR}/{names[-1]}")) if names else {}


def add_manifest(spark: SparkSession, root: str, content: dict) -> None:
    names = _manifests(spark, root)
    number = int(names[-1].split(".")[0]) + 1 if names else 1
    write_text_once(spark, f"{root}/{MANIFEST_DIR}/{number:012d}.json", json.dumps(content, sort_keys=True))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows from a new table in shared storage, so that later steps and lost
    executors don't compute them again. Joins with it can split a hot key."""
    path = subdir(df.sparkSession, "steps", f"{name}-{run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Versioned tables under ``root`` with atomically published manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def manifest(self) -> dict[str, dict]:
        """The current manifest: table name -> {path, partition_by}; empty if none."""
        return read_manifest(self.spark, self.root)

    def exists(self) -> bool:
        return bool(self.manifest())

    def write(self, df: DataFrame, name: str, version: str, partition_by: list[str] | None = None) -> dict:
        """Write ``df`` as a new version of ``name``; nothing is published yet."""
        path = f"{self.root}/{name}/v={version}"
        if partition_by:
            # Rebalancing lets adaptive execution pack small partitions and split
            # a skewed one before the files are written.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return {"path": path, "partition_by": partition_by or [], "columns": df.columns,
                "schema": df.schema.json()}

    def publish(self, entries: dict[str, dict]) -> None:
        """Make the given versions current together with the untouched ones."""
        current = self.manifest()
        current.update(entries)
        add_manifest(self.spark, self.root, current)

    def read(self, name: str) -> DataFrame:
        """The current version of ``name``, columns in their written order and types."""
        return self.read_entry(self.spark, self.manifest()[name])

    @staticmethod
    def read_entry(spark: SparkSession, entry: dict) -> DataFrame:
        """Read one written version, columns in their written order and types."""
        schema = StructType.fromJson(json.loads(entry["schema"]))
        df = spark.read.schema(schema).option("basePath", entry["path"]).parquet(entry["path"])
        return df.select(*entry["columns"])


def bucket_of(key_col: str, buckets: int):
    """Hash bucket of a key; NULL keys land in one fixed bucket."""
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(buckets)).cast("int")


def merge_by_bucket(spark: SparkSession, batch: DataFrame, target: str, key_col: str, buckets: int,
                    combine: Callable[[DataFrame], DataFrame]) -> None:
    """Upsert ``batch`` into the bucketed table at ``target``.

    Only buckets present in the batch are read and written: ``combine`` gets the union
    of their stored rows and the batch rows and returns the new rows.
    """
    touched = [r[0] for r in batch.select(bucket_of(key_col, buckets)).distinct().collect()]
    if touched:
        rows = read_bucketed(spark, target, batch.schema, touched).unionByName(batch)
        publish_buckets(spark, combine(rows).withColumn("bucket", bucket_of(key_col, buckets)), target, touched)


def publish_buckets(spark: SparkSession, rows: DataFrame, target: str, touched: list[int]) -> None:
    """Replace the ``touched`` buckets by ``rows``, which name theirs in ``bucket``."""
    version = run_id()
    rows.hint("rebalance", "bucket").withColumn("version", F.lit(version)).write.mode("append").partitionBy("bucket", "version").parquet(
        f"{target}/{BUCKET_DIR}")
    current = read_manifest(spark, target)
    for bucket in touched:
        current.pop(str(bucket), None)
        if path_exists(spark, f"{target}/{BUCKET_DIR}/bucket={bucket}/version={version}"):
            current[str(bucket)] = version
    add_manifest(spark, target, current)


def read_bucketed(spark: SparkSession, target: str, schema: StructType, buckets: list[int] | None = None) -> DataFrame:
    """The current rows of a bucketed table, or of some ``buckets``; none if it was never written."""
    base = f"{target}/{BUCKET_DIR}"
    paths = [f"{base}/bucket={b}/version={v}" for b, v in read_manifest(spark, target).items() if buckets is None or int(b) in buckets]
    if not paths:
        return spark.createDataFrame([], schema)
    # Reading the folders by name leaves out versions that are old or were never published.
    return spark.read.schema(schema).parquet(*paths)
