"""Looking up corpus-wide counts for every document, without a row for every word.

Documents are stored in blocks of some tens of megabytes. A block asks for the counts of
its distinct keys (hashes of words, n-grams or shingles): its sorted keys go, as one array
for each range of keys, to the task that owns the range. That task adds up what all blocks
report and answers each block with totals alone, in the order in which the block asked.
A key reaches its task once for each block that has it, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.frames import rebatch

BLOCK_BYTES = 16 << 20
RANGE_KEYS = 3_000_000
_ZSTD = pa.Codec("zstd", 1)


def squeeze(array: np.ndarray) -> bytes:
    """An integer array as bytes, with the like bytes of all numbers together, compressed."""
    raw = np.ascontiguousarray(array.view(np.uint8).reshape(len(array), -1).T) if len(array) else np.zeros(0, np.uint8)
    return len(array).to_bytes(8, "little") + _ZSTD.compress(raw.tobytes(), asbytes=True)


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    raw = np.frombuffer(_ZSTD.decompress(data[8:], decompressed_size=size * width), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, size).T).view(kind).reshape(-1)


def store_blocks(docs: DataFrame, path: str, apart: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write ``docs`` (with a ``text`` column) as blocks and return them.

    Columns: ``block``, ``apart``, ``text_bytes`` and ``docs``, the packed rows. Rows for which
    the boolean column ``apart`` holds get blocks of their own.
    """
    def pack(number: int, apart_: bool, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for batch in batches:
                out.write_batch(batch)
        size = sum(b.column("text").nbytes for b in batches)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([apart_]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()])],
                                          names=["block", "apart", "text_bytes", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        held: dict[bool, list[pa.RecordBatch]] = {False: [], True: []}
        size = {False: 0, True: 0}
        for batch in rebatch(batches, "text", block_bytes // 4):  # one incoming batch may exceed a block
            marks = batch.column(apart).fill_null(False) if apart else pa.array(np.zeros(batch.num_rows, bool))
            for side in (False, True):
                part = batch.filter(marks if side else pc.invert(marks))
                if part.num_rows:
                    held[side].append(part)
                    size[side] += part.column("text").nbytes
                if size[side] >= block_bytes:
                    yield pack(number, side, held[side])
                    held[side], size[side], number = [], 0, number + 1
        for side in (False, True):
            if held[side]:
                yield pack(number, side, held[side])
                number += 1

    schema = "block long, apart boolean, text_bytes long, docs binary"
    docs.mapInArrow(run, schema).write.option("compression", "uncompressed").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def unpack(data: bytes) -> pa.Table:
    """The rows of one block."""
    return pa.ipc.open_stream(pa.py_buffer(data)).read_all().combine_chunks()


def ask_counts(blocks: DataFrame, keys_of: Callable[[pa.Table], tuple[np.ndarray, list[np.ndarray]]], kinds: int,
               path: str) -> DataFrame:
    """Add up counts of keys over all blocks and answer every block.

    ``keys_of`` gives a block's distinct keys in ascending order and ``kinds`` arrays with its
    counts of them. The result, stored at ``path``, has a row for each block and range of keys:
    ``block, part, totals``; ``answers_of`` puts a block's rows together. One more row a range,
    with a null block, sums up its odd and even keys: ``sums`` holds, for both, the number of
    keys counted in the first kind and the sum of every kind.
    """
    size = blocks.agg(F.coalesce(F.sum("text_bytes"), F.lit(0)).alias("n")).first().n
    bits = max(3, int(size // 5 // RANGE_KEYS).bit_length())  # a word takes some 5 bytes

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("docs")):
                keys, counts = keys_of(unpack(data.as_py()))
                ends = np.searchsorted(keys, np.arange(1, 1 << bits).astype(np.uint64) << np.uint64(64 - bits))
                bounds = [0, *ends.tolist(), len(keys)]
                for part in range(1 << bits):
                    cut = slice(bounds[part], bounds[part + 1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([block]), pa.array([squeeze(np.diff(keys[cut], prepend=np.uint64(0)))]),
                         pa.array([[squeeze(c[cut].astype(np.uint32)) for c in counts]], pa.list_(pa.binary()))],
                        names=["part", "block", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        blocks_ = table.column("block").to_pylist()
        keys = [np.cumsum(unsqueeze(k.as_py(), np.uint64), dtype=np.uint64) for k in table.column("keys")]
        sizes = [len(k) for k in keys]
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        begin = np.flatnonzero(first)
        group = np.empty(len(keys), np.int32)
        group[order] = np.cumsum(first, dtype=np.int32) - 1
        totals, sums = [], [[], []]
        for kind in range(kinds):
            counts = np.concatenate([unsqueeze(c[kind].as_py(), np.uint32) for c in table.column("counts")])
            total = np.add.reduceat(counts[order].astype(np.int64), begin) if len(begin) else np.zeros(0, np.int64)
            odd = (keys[begin] & np.uint64(1)).astype(bool)
            for side in (0, 1):
                mine = total[odd == bool(side)]
                sums[side] += ([int((mine > 0).sum())] if not kind else []) + [int(mine.sum())]
            totals.append(total[group].astype(np.uint64))
        ends = np.cumsum(sizes)
        rows = [[squeeze(t[e - n:e]) for t in totals] for e, n in zip(ends, sizes)]
        return pa.table({"block": pa.array([*blocks_, None], pa.int64()), "part": pa.array([part] * (len(rows) + 1), pa.int32()),
                         "totals": pa.array([*rows, None], pa.list_(pa.binary())),
                         "sums": pa.array([*[None] * len(rows), sums[0] + sums[1]], pa.list_(pa.int64()))})

    schema = "block long, part int, totals array<binary>, sums array<long>"
    asked = blocks.select("block", "docs").mapInArrow(request, "part int, block long, keys binary, counts array<binary>")
    asked.groupBy("part").applyInArrow(answer, schema).write.option("compression", "uncompressed").parquet(path)
    return blocks.sparkSession.read.schema(schema).parquet(path)


def answers_of(table: pa.Table, kinds: int) -> list[np.ndarray]:
    """Totals of all keys of one block, in ascending order of keys, for each kind of count."""
    table = table.sort_by("part")
    return [np.concatenate([unsqueeze(t[k].as_py(), np.uint64) for t in table.column("totals")]).view(np.int64)
            for k in range(kinds)]


def with_answers(blocks: DataFrame, answers: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``run`` to the rows of every block and the answers it got."""
    def each(block: pa.Table, answer: pa.Table) -> pa.Table:
        return run(unpack(block.column("docs")[0].as_py()), answer)

    given = answers.where("block is not null").select("block", "part", "totals")
    return blocks.select("block", "docs").groupBy("block").cogroup(given.groupBy("block")).applyInArrow(each, schema)
