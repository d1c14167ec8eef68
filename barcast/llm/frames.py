"""Small helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Unicode white-space characters, as tokenizers see them.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_EDGE = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
STRETCH = 2 << 20  # characters of text that are worked on at a time


def texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator works on, as ``doc_id`` and ``text``; a null text is empty."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def fold_of(column: str, folds: int) -> Column:
    """Stable fold number of a row: crc32 of the value written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % F.lit(folds)


def rebatch(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut incoming batches so that each holds about ``max_bytes`` of ``column`` (one row at least)."""
    for batch in batches:
        size = max(1, batch.column(column).nbytes)
        rows = max(1, batch.num_rows * max_bytes // size)
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def bounded_sample(df: DataFrame, key: str, group: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of every value of ``group`` (all rows where there are fewer).

    Rows are chosen by a hash of ``key``, so the choice depends neither on partitioning
    nor on order. ``group`` is a label to be learned: its few values are sent to every task, so
    the texts stay where they are.
    """
    share = df.groupBy(group).agg((F.lit(float(per_group)) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.join(F.broadcast(share), group).where(draw < F.col("_share")).drop("_share")


def with_sampled_labels(docs: DataFrame, labels: DataFrame, marks: list[str], per_group: int = 4000) -> DataFrame:
    """``docs`` that have a label, about ``per_group`` for every combination of ``marks``.

    Labels are sampled before the join, so a bounded number of them goes to every task and the
    texts stay where they are.
    """
    chosen = bounded_sample(labels.select("doc_id", *marks).dropna().withColumn("_group", F.concat_ws(",", *marks)), "doc_id", "_group", per_group)
    return docs.join(F.broadcast(chosen.drop("_group")), "doc_id")


def stretches(text: str, most: int = STRETCH) -> Iterator[str]:
    """Cut a text into stretches of about ``most`` characters, no word of which is cut."""
    begin = 0
    while len(text) - begin > most and (edge := _EDGE.search(text, begin + most)):
        yield text[begin:edge.start()]
        begin = edge.start()
    yield text[begin:]


def stretches_of(texts: list[str], most: int = STRETCH) -> Iterator[tuple[list[int], list[str]]]:
    """All texts in groups of about ``most`` characters, longer texts in several stretches.

    Each group comes as the numbers of the texts and their next stretches.
    """
    numbers, parts, held = [], [], 0
    for number, text in enumerate(texts):
        for part in stretches(text, most):
            if numbers and held + len(part) > most:
                yield numbers, parts
                numbers, parts, held = [], [], 0
            numbers.append(number)
            parts.append(part)
            held += len(part)
    if numbers:
        yield numbers, parts
