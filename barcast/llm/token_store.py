"""Compressed storage of tokenised corpora, in document order.

A store is a Parquet dataset. Each row is a run of whole documents: their ids and lengths,
and their token ids as independently coded and checksummed blocks (``codec``). Rows are
numbered within a part, parts follow document order, so the position of any document in
the whole token stream follows from a few counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import codec
from barcast.llm.frames import rebatch, texts
from barcast.llm.tokens import load_tokenizer, with_end

ROWS = "part int, run int, tokens_before long, n_tokens long, documents binary, lengths binary, blocks array<binary>"
BATCH_BYTES = 2 << 20


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Tokenise every text, append ``end_id`` and store the ids in ascending document order.

    A null or empty text is a document of one id. Rows with equal ids keep their own
    entries; rows without an id come first. An empty table makes an empty store.
    """

    def run(part: int, number: int, before: int, ids: list, sizes: list, tokens: list) -> pa.RecordBatch:
        flat, lengths = np.concatenate(tokens), np.concatenate(sizes)
        names = pa.concat_arrays(ids)
        known = np.asarray(names.is_valid())
        packed = np.concatenate([names.fill_null(0).to_numpy(), known.astype(np.int64)])
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([before]),
             pa.array([len(flat)]), pa.array([zlib.compress(packed.tobytes(), 1)]),
             pa.array([zlib.compress(lengths.astype("<i8").tobytes(), 1)]),
             pa.array([codec.encode(flat)], pa.list_(pa.binary()))],
            names=["part", "run", "tokens_before", "n_tokens", "documents", "lengths", "blocks"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = load_tokenizer(tokenizer), TaskContext.get().partitionId()
        ids, sizes, tokens, held, before, number = [], [], [], 0, 0, 0
        for batch in rebatch(batches, "text", BATCH_BYTES):
            flat, size = with_end(*encoder.encode(batch.column("text").to_pylist()), end_id)
            ids.append(batch.column("doc_id"))
            sizes.append(size)
            tokens.append(flat)
            held += len(flat)
            if held >= codec.BLOCK * 3 // 4:
                yield run(part, number, before, ids, sizes, tokens)
                ids, sizes, tokens, held, before, number = [], [], [], 0, before + held, number + 1
        if ids:
            yield run(part, number, before, ids, sizes, tokens)

    ordered = texts(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(store, ROWS).write.option("compression", "uncompressed").mode("error").parquet(path))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Decode a store: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` is taken over
    the decoded ids as little-endian unsigned 32-bit integers. A damaged block fails the
    read.
    """
    stored = spark.read.schema(ROWS).parquet(path)
    # One number for each part, of which there are as many as tasks wrote the store.
    parts = sorted(stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    starts, total = {}, 0
    for part, n in parts:
        starts[part], total = total, total + n

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names = np.frombuffer(zlib.decompress(row["documents"]), np.int64)
                names, known = np.split(names, 2)
                lengths = np.frombuffer(zlib.decompress(row["lengths"]), "<i8")
                flat = codec.decode(row["blocks"]).astype("<u4")
                begin = np.cumsum(lengths) - lengths
                raw = memoryview(flat).cast("B")
                sums = [zlib.crc32(raw[4 * b:4 * (b + n)]) for b, n in zip(begin.tolist(), lengths.tolist())]
                columns = [pa.array(names, mask=known == 0), pa.array(begin + row["tokens_before"] + starts[row["part"]]),
                           pa.array(lengths), pa.array(sums, pa.int64())]
                if with_ids:
                    offsets = pa.array(np.append(begin, len(flat)).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(flat.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=names_out)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    names_out = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    return stored.select("part", "tokens_before", "documents", "lengths", "blocks").mapInArrow(load, schema)
