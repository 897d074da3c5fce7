"""Helpers shared by the text operators that work inside Python tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are the text between runs of the space and the five ASCII
#: controls tab to carriage return. ``bytes.split()`` splits at the same six.
WORD_BREAK = r"[\x20\x09-\x0D]+"
SPACE = re.compile(rb"[\x20\x09-\x0D]")
SLICE_BYTES = 8 << 20
RUN_BYTES = 1 << 20


def col(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def keyed_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (long) and the text, whatever else the table carries."""
    return docs.select(col(id_col).cast("long").alias("doc_id"), col(text_col).cast("string").alias("text"))


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut so that one slice holds few texts or one very long one."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0))
        part = np.cumsum(sizes) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def whole_row(docs: DataFrame) -> Column:
    """All columns in one struct ``row``, so that no added column can clash with them."""
    return F.struct(*map(col, docs.columns)).alias("row")


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows whose id is not among those of ``ids``, a table of one column; null ids and all columns stay."""
    gone = ids.toDF("gone").distinct()
    return docs.select(whole_row(docs)).join(gone, F.col("row")[id_col] == F.col("gone"), "left_anti").select("row.*")


def word_runs(text: str | None, overlap: int) -> Iterator[list[bytes]]:
    """Words of a text, A-Z in lower case, in runs of about a megabyte.

    Each run starts with the last ``overlap`` words of the one before, so that every
    window of ``overlap + 1`` words lies whole in exactly one run. A text with fewer
    words than that gives one short run, a text without words none.
    """
    data, at, words = (text or "").encode().lower(), 0, []
    while at < len(data):
        cut = SPACE.search(data, at + RUN_BYTES)
        end = cut.start() if cut else len(data)
        if fresh := data[at:end].split():
            words = words[max(0, len(words) - overlap):] + fresh
            if len(words) > overlap:
                yield words
        at = end
    if 0 < len(words) <= overlap:
        yield words


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
