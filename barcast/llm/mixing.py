"""Interleaving sources so that every stretch of the result keeps the target weights.

Each source is cut into blocks of equal size. Block ``i`` of a source with weight ``w`` may
be placed from slot ``floor(i / w)`` on and must be placed before slot ``ceil((i + 1) / w)``;
taking, for every slot, the released block with the earliest deadline keeps each source
less than one block away from its share at all times (Pfair scheduling). With weights in
whole parts of a period the schedule repeats after each period, so one period is worked out
from the weights alone and every block finds its slot by arithmetic.
"""

from __future__ import annotations

import heapq
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 4096  # slots, at least
SLOTS_OF_SOURCE = 8  # on average, at least
BUCKET_ROWS = 2_000


def whole_parts(weights: dict[str, float], period: int) -> dict[str, int]:
    """Weights as whole parts of ``period``, at least 1 each, by largest remainder."""
    if len(weights) > period:
        raise ValueError("more sources than slots in a period")
    total = sum(weights.values())
    exact = {s: w / total * (period - len(weights)) for s, w in weights.items()}
    parts = {s: 1 + int(x) for s, x in exact.items()}
    rest = period - sum(parts.values())
    for source in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[:rest]:
        parts[source] += 1
    return parts


def schedule(parts: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source within one period, earliest deadline first."""
    period = sum(parts.values())
    slots: dict[str, list[int]] = {s: [] for s in parts}
    waiting = [(0, s) for s in sorted(parts)]  # by release
    released: list[tuple[int, str]] = []  # by deadline
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            heapq.heappush(released, (ceil((len(slots[source]) + 1) * period / parts[source]), source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        if len(slots[source]) < parts[source]:
            heapq.heappush(waiting, (len(slots[source]) * period // parts[source], source))
    return slots


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_size: int = 1 << 16,
                id_col: str = "doc_id", source_col: str = "source", size: Column | None = None) -> DataFrame:
    """``doc_id, source, block, slot, place`` of every row; sorted by slot and place, the mix.

    ``weights`` default to the square root of each source's size, which lifts small sources;
    a source without a weight gets the smallest one given. ``size`` is a row's size (by
    default the characters of ``text``, one at least) and ``block_size`` is in the same unit;
    a document belongs to the block in which it begins. Every row is placed once: when a
    source ends, the others go on at their own pace. A null source counts as the source
    named by the empty string. Rows of a source follow a hash of their id.

    One row for each source reaches the driver. Running sizes are built from buckets of about
    ``BUCKET_ROWS`` rows, so a source with most of all rows is still spread over many tasks.
    """
    if size is None:
        size = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       size.cast("long").alias("size")).withColumn("draw", F.xxhash64("doc_id", F.lit("mix")))
    totals = {r.source: (r.n, r.size) for r in rows.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
    if weights is None:
        weights = {s: size_ ** 0.5 for s, (_, size_) in totals.items()}
    least = min(weights.values(), default=1.0)
    period = max(PERIOD, SLOTS_OF_SOURCE * len(totals))
    parts = whole_parts({s: weights.get(s, least) for s in totals}, period) if totals else {}
    slots = docs.sparkSession.createDataFrame(list(schedule(parts).items()) if parts else [], "source string, slots array<long>")

    buckets = max(1, max((n for n, _ in totals.values()), default=1) // BUCKET_ROWS)
    rows = rows.withColumn("bucket", F.pmod(F.shiftright("draw", 20), F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "bucket").agg(F.sum("size").alias("n")).select(
        "source", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("begin", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["source", "bucket"])
    placed = placed.withColumn("begin", F.col("begin") + F.col("start")).withColumn("block", F.floor(F.col("begin") / F.lit(block_size)))
    # The schedule has a few slots for each source, so it is safe to send to every task.
    turn = F.size("slots").cast("long")
    return placed.join(F.broadcast(slots), "source").select(
        "doc_id", "source", "block",
        (F.floor(F.col("block") / turn) * period + F.element_at("slots", (F.pmod("block", turn) + 1).cast("int"))).alias("slot"),
        (F.col("begin") - F.col("block") * block_size).alias("place"))
