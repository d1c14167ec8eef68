"""Packing tokenised documents into fixed-length training sequences.

Bounded-space online best fit: pieces arrive one by one, each goes to the open sequence
that it fills best, and at most a fixed number of sequences stay open. Open sequences are
kept by free space, and one bit for each amount of free space tells where any are, so the
best one is found with two bit operations. When too many are open, the fullest closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.frames import rebatch
from barcast.llm.tokens import load_tokenizer, with_end
from barcast.session import cut_lineage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
BATCH_BYTES = 4 << 20
FILLED = 1000  # each packer leaves about one sequence half empty
STRETCH = 1000  # pieces that may change places where the documents have an order


class OpenSequences:
    """The open sequences of one packing task."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.marks = 0  # bit f is set while a sequence with f free places is open
        self.opened = self.used = 0

    def _take(self, free: int, position: int) -> int:
        number = self.by_free[free].pop(position)
        if not self.by_free[free]:
            self.marks ^= 1 << free
        self.opened -= 1
        return number

    def place(self, lengths: list[int]) -> tuple[list[int], list[int]]:
        """Sequence number and offset of every piece, placed in the order given."""
        numbers, offsets = [], []
        for length in lengths:
            fitting = self.marks >> length
            if fitting:
                free = length + (fitting & -fitting).bit_length() - 1
                number = self._take(free, -1)
            else:
                free, number = self.capacity, self.used
                self.used += 1
            numbers.append(number)
            offsets.append(self.capacity - free)
            free -= length
            if free:
                self.by_free[free].append(number)
                self.marks |= 1 << free
                self.opened += 1
                if self.opened > self.most_open:
                    self._take((self.marks & -self.marks).bit_length() - 1, 0)
        return numbers, offsets


def cut(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents: document index, piece number, start within the document, length.

    Only a document above ``capacity`` is cut; its first piece takes the remainder, so all
    later ones fill a sequence exactly.
    """
    count = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), count)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    first = sizes - (count - 1) * capacity
    start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
    return doc, piece, start, np.where(piece == 0, first[doc], capacity)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   open_bins: int = 4096, packers: int | None = None, id_col: str = "doc_id",
                   text_col: str = "text", order: tuple[str, str] | None = None) -> DataFrame:
    """One row for each piece of a document, with the sequence and offset it was given.

    Every document becomes its token ids and one ``end_id``; a null or empty text is a
    document of one token. Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. An empty table gives no rows, other columns of ``docs`` are ignored, and
    repeated rows are packed each for itself. Pieces are dealt by document to ``packers``
    packers that work independently (by default so many that each fills about ``FILLED`` sequences); only
    the small piece rows are shuffled, never texts or ids.

    ``order`` names two whole-number columns that documents are sorted by. Each packer then gets a
    stretch of that order, and ``sequence_id`` follows it: only within about ``STRETCH`` pieces
    do long ones go first, and small ones may fill gaps of earlier sequences.
    """
    turn, place = (F.coalesce(F.col(c).cast("long"), F.lit(0)) if order else F.lit(0).cast("long") for c in order or ("", ""))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)
        for batch in rebatch(batches, "text", BATCH_BYTES):
            flat, sizes = with_end(*encoder.encode(batch.column("text").to_pylist()), end_id)
            doc, piece, start, length = cut(sizes, capacity)
            begin = (np.cumsum(sizes) - sizes)[doc] + start
            raw = memoryview(flat.astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * b:4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(doc)) for c in ("turn", "place", "doc_id")), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), pa.array(sums, pa.int64())],
                names=["turn", "place", "doc_id", "piece", "start", "length", "ids_crc32"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first, sequences = TaskContext.get().partitionId() << 40, OpenSequences(capacity, open_bins)
        for batch in batches:
            batch = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            size = STRETCH if order else max(1, batch.num_rows)
            for begin in range(0, batch.num_rows, size):
                part = batch.slice(begin, size)
                # Largest first within what has arrived, which leaves the small ones to fill gaps.
                part = part.take(np.argsort(-part.column("length").to_numpy(), kind="stable"))
                numbers, offsets = sequences.place(part.column("length").to_pylist())
                placed = [pa.array(np.array(numbers, np.int64) + first), pa.array(offsets, pa.int64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *placed], names=[*part.schema.names, "sequence_id", "offset"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       turn.alias("turn"), place.alias("place"))
    # Texts are read once: the small rows of their pieces tell how many packers there should be.
    pieces = cut_lineage(rows.mapInArrow(tokenise, "turn long, place long, " + PIECES))
    if packers is None:
        packers = max(1, (pieces.agg(F.sum("length")).first()[0] or 0) // (capacity * FILLED))
    dealt = pieces.repartitionByRange(packers, "turn", "place") if order else pieces.repartition(packers, "doc_id")
    dealt = dealt.sortWithinPartitions("turn", "place", "doc_id", "piece", "ids_crc32")
    return dealt.mapInArrow(pack, PIECES + ", sequence_id long, offset long")
