"""Packing tokenized documents into training sequences by minimum bin slack.

Each task packs the documents it reads, window by window, so nothing is shuffled
and a task's memory is bounded by one window. Whole sequences are cut off long
documents; the rest is a multiset of lengths below the capacity. For the longest
piece left, a subset-sum over bitsets finds the lengths that fill the sequence
closest to its capacity, and backtracking gives how many of each length to take.
The pattern is used as often as the counts allow. If even the best one leaves a
noticeable gap, a further piece is cut to fill it, and the rest of that piece stays in
the multiset. Less than one sequence is left over for the next window. What is left
when a task ends is cut at powers of two, which need no padding.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillwise.llm.text import keyed_text, slices
from tillwise.llm.tokens import encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` closest without passing it.

    Bit s of a state says that some sub-multiset has the sum s. Counts go in as
    powers of two, so a length with many copies costs few steps.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left > 0:
            lot = min(lot, left)
            steps.append((length, lot, reach))
            reach |= (reach << (length * lot)) & mask
            left, lot = left - lot, lot * 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, Counter()
    for length, lot, before in reversed(steps):
        if not before >> total & 1:
            total -= length * lot
            used[length] += lot
    return used


def patterns(counts: dict[int, int], capacity: int, slack: int) -> Iterator[tuple[Counter, int, int, int]]:
    """(lengths, times, cut, gap): fill patterns, how often to use each, and what to cut.

    If no lengths fill a sequence to within ``slack``, a piece of length ``cut`` gives its
    first ``gap`` tokens to it, and the rest of it stays. What is left in the end is
    less than a sequence.
    """
    counts = Counter({n: c for n, c in counts.items() if c})
    while counts:
        longest = max(counts)
        used = closest_fill(counts - Counter([longest]), capacity - longest)
        used[longest] += 1
        gap, cut = capacity - sum(n * c for n, c in used.items()), 0
        need = Counter(used)
        if gap > slack:
            # Whatever is left is longer than the gap, or it would be part of the fill.
            cut = max(counts - used, default=0)
            if not cut:
                return
            need[cut] += 1
        times = min(counts[n] // c for n, c in need.items())
        for n, c in need.items():
            counts[n] -= c * times
        if cut:
            counts[cut - gap] += times
        counts = +counts
        yield used, times, cut, gap


class Packer:
    """Sequences of one task; pieces are (doc_id, start, doc_tokens, ids)."""

    def __init__(self, capacity: int, slack: int, first_id: int):
        self.capacity, self.slack, self.next_id = capacity, slack, first_id
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, doc_tokens, self.next_id, offset, ids))
            offset += length
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, step = len(ids) // 4, self.capacity * 4
        for at in range(0, len(ids), step):
            piece = (doc_id, at // 4, total, ids[at:at + step])
            if len(piece[3]) == step:
                self.emit([piece])
            else:
                self.waiting[len(piece[3]) // 4].append(piece)

    def pack(self) -> None:
        for used, times, cut, gap in patterns({n: len(p) for n, p in self.waiting.items()}, self.capacity, self.slack):
            for _ in range(times):
                row = [self.waiting[n].pop() for n, c in used.items() for _ in range(c)]
                if cut:
                    doc_id, start, doc_tokens, ids = self.waiting[cut].pop()
                    row.append((doc_id, start, doc_tokens, ids[:gap * 4]))
                    self.waiting[cut - gap].append((doc_id, start + gap, doc_tokens, ids[gap * 4:]))
                self.emit(row)

    def finish(self) -> None:
        """Lay the rest, less than a sequence, end to end and cut it at powers of two."""
        left = sum(n * len(p) for n, p in self.waiting.items())
        row, room = [], 0
        for piece in (p for n in sorted(self.waiting, reverse=True) for p in self.waiting[n]):
            doc_id, start, doc_tokens, ids = piece
            while ids:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                    left -= room
                cut = min(room, len(ids) // 4)
                row.append((doc_id, start, doc_tokens, ids[:cut * 4]))
                start, ids, room = start + cut, ids[cut * 4:], room - cut
                if not room:
                    self.emit(row)
                    row = []
        self.waiting.clear()

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 6 + [pa.binary()])],
                               names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096, slack: int = 4,
                   window_tokens: int = 2_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence and its ids.

    ``ids`` holds little-endian unsigned 32-bit token ids. Each document ends with
    ``end_id``; a null or empty text has that id alone. Repeated rows are packed
    each on their own, a null doc_id stays null, and an empty table gives no rows.
    ``capacity`` has to be a power of two, as then no sequence of the last,
    partly filled window needs padding.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity has to be a power of two")
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        packer, tokens = Packer(capacity, slack, TaskContext.get().partitionId() << 36), 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text) + end
                packer.add(doc_id, ids)
                tokens += len(ids) // 4
                if tokens >= window_tokens:
                    packer.pack()
                    yield packer.take()
                    tokens = 0
        packer.pack()
        packer.finish()
        yield packer.take()

    return keyed_text(docs, id_col, text_col).mapInArrow(run, PIECES)
