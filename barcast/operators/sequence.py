"""Row-ordered computations per series, split into bounded blocks.

Moving averages, lags, leads and the exponential average all walk a series row by
row. A naive ``Window.partitionBy("symbol")`` puts a whole series into one task, so a
single hot series (an index re-fetched all day) becomes one straggler task. Here every
series is cut into blocks of at most ``block_rows`` rows:

1. ``number_rows`` gives each row its 1-based position within the series. Rows are
   first grouped by a coarse, order-preserving bucket (a year, a delivered batch);
   bucket sizes are counted with a partial aggregate, turned into offsets over the
   small table of buckets, and combined with a ``row_number`` inside each bucket.
2. ``halo_blocks`` assigns position blocks and copies the few rows near a block edge
   into the neighbouring block, so row-framed windows over ``(symbol, block)`` see
   exactly the rows they would see over the whole series.
3. ``blocked_ema`` evaluates the exponential recurrence as a parallel scan: each block
   is reduced to an affine map of its carry-in, the maps are composed into prefixes
   chunk by chunk (``exclusive_prefix``), and each block is then finished in parallel
   with its carry-in.

Every shuffle is keyed by ``(symbol, block)``, so no task ever holds more than one
block of one series, whatever the skew between series.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.session import cut_lineage
from barcast.workers import ship_by_value

DEFAULT_BLOCK_ROWS = 1 << 16

# Internal helper columns, removed before results are returned.
_BUCKET = "_bucket"
_BLOCK = "_block"
_CORE = "_core"


def number_rows(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    pos_col: str = "pos",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row within ``key`` in ``order``.

    ``bucket`` must be non-null and non-decreasing along ``order`` within a key (for
    example the year of the date, or the delivered batch). Work is spread over
    ``(key, bucket)`` groups, so no task sees a whole series. ``counted``, when given, has
    as many rows in every such group and is cheaper to read: bucket sizes are taken from it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    with_bucket = df.withColumn(_BUCKET, bucket)
    counts = (with_bucket if counted is None else counted.withColumn(_BUCKET, bucket)).groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _BUCKET, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    return (
        with_bucket.join(offsets, [*keys, _BUCKET])
        .withColumn(pos_col, (F.col("_offset") + F.row_number().over(in_bucket)).cast("long"))
        .drop(_BUCKET, "_offset")
    )


def halo_blocks(
    df: DataFrame,
    pos_col: str = "pos",
    before: int = 0,
    after: int = 0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Assign position blocks, copying edge rows into neighbouring blocks.

    Adds ``_block`` (the block a copy belongs to) and ``_core`` (true for the row's own
    copy). A row within ``before`` rows of its block's end is also copied to the next
    block, and one within ``after`` rows of its start to the previous block.
    """
    if before >= block_rows or after >= block_rows:
        raise ValueError("window reach must be smaller than the block size")
    zero_based = F.col(pos_col) - 1
    own = F.floor(zero_based / block_rows).cast("long")
    offset = zero_based % block_rows
    targets = F.array_compact(
        F.array(
            own,
            F.when(offset >= block_rows - before, own + 1),
            F.when((offset < after) & (own > 0), own - 1),
        )
    )
    return (
        df.withColumn("_own", own)
        .withColumn(_BLOCK, F.explode(targets))
        .withColumn(_CORE, F.col(_BLOCK) == F.col("_own"))
        .drop("_own")
    )


def windowed_over_blocks(
    df: DataFrame,
    key: str,
    pos_col: str,
    columns: Callable[[Window], dict[str, Column]],
    before: int,
    after: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Evaluate row-framed window columns per ``key`` ordered by ``pos_col``, in blocks.

    ``columns(w)`` returns the new columns as expressions over the window ``w``; their
    frames may reach at most ``before`` rows back and ``after`` rows ahead. The result
    keeps the ``_block`` column, hash-partitioned by ``(key, _block)``, so a following
    per-block step needs no new shuffle; drop it when done.
    """
    blocked = halo_blocks(df, pos_col, before, after, block_rows)
    w = Window.partitionBy(key, _BLOCK).orderBy(pos_col)
    exprs = columns(w)
    return blocked.select("*", *[e.alias(n) for n, e in exprs.items()]).where(F.col(_CORE)).drop(_CORE)


# ---------------------------------------------------------------------------
# Exponential moving average as a blocked affine scan.
#
# With a = 2/(n+1), the first non-null value x starts the average (y = x); after it,
# a row with value x whose previous non-null value lies g rows back gives
#     y = (r*y_prev + a*x) / (r + a),   r = (1-a)**g,
# and a row with a null value repeats y_prev. Each step is affine in y_prev, so a run
# of rows composes to one affine map, kept relative to the run's first non-null row
# (its "anchor"). The gap between two runs depends only on positions, so two
# consecutive run maps compose into one; block maps are therefore combined
# associatively, chunk by chunk, and no task folds an unbounded number of them.
# ---------------------------------------------------------------------------


def _alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def _run_average(values: np.ndarray, span: int) -> np.ndarray:
    """The recurrence over rows that begin with a value; null rows repeat the last average."""
    return pd.Series(values).ewm(span=span, adjust=False).mean().to_numpy()


def _block_summary(positions: np.ndarray, values: np.ndarray, span: int) -> tuple:
    """Map of a block relative to its anchor: y_end = a_end * y_anchor + b_end."""
    idx = np.flatnonzero(~np.isnan(values))
    if not len(idx):
        return None, None, None, 1.0, 0.0
    a = _alpha(span)
    r = (1.0 - a) ** np.diff(positions[idx]).astype(float)
    from_zero = values[idx[0]:].copy()
    from_zero[0] = 0.0
    coef_b = float(_run_average(from_zero, span)[-1])
    return int(positions[idx[0]]), float(values[idx[0]]), int(positions[idx[-1]]), float(np.prod(r / (r + a))), coef_b


def _finish_block(positions: np.ndarray, values: np.ndarray, span: int, y_in, last_in) -> np.ndarray:
    """Averages of one block, starting from the carried-in state."""
    carried = y_in is not None and not pd.isna(y_in)
    out = np.full(len(values), float(y_in) if carried else np.nan)
    idx = np.flatnonzero(~np.isnan(values))
    if not len(idx):
        return out
    run = values[idx[0]:].copy()
    if carried:
        a = _alpha(span)
        r = (1.0 - a) ** float(positions[idx[0]] - last_in)
        run[0] = (r * float(y_in) + a * run[0]) / (r + a)
    out[idx[0]:] = _run_average(run, span)
    return out


_MAP = "_map"
_PREFIX = "_prefix"


def _summary_struct(anchor_pos: Column | None = None, anchor_x: Column | None = None,
                    last_pos: Column | None = None, coef_a: Column | None = None,
                    coef_b: Column | None = None) -> Column:
    """A block map as one struct: anchor position and value, last position, y = a*y_anchor + b."""
    return F.struct(
        (F.col("anchor_pos") if anchor_pos is None else anchor_pos).cast("long").alias("anchor_pos"),
        (F.col("anchor_x") if anchor_x is None else anchor_x).cast("double").alias("anchor_x"),
        (F.col("last_pos") if last_pos is None else last_pos).cast("long").alias("last_pos"),
        (F.col("coef_a") if coef_a is None else coef_a).cast("double").alias("coef_a"),
        (F.col("coef_b") if coef_b is None else coef_b).cast("double").alias("coef_b"),
    )


def _empty_summary() -> Column:
    """The map of a run with no value: it changes nothing."""
    null_long, null_double = F.lit(None).cast("long"), F.lit(None).cast("double")
    return _summary_struct(null_long, null_double, null_long, F.lit(1.0), F.lit(0.0))


def _compose(alpha: Column, left: Column, right: Column) -> Column:
    """The map of run ``left`` followed by run ``right`` (both relative to their anchors).

    ``right``'s anchor follows ``left``'s last value by a known gap g, so it becomes
    y_anchor = k*y + c with r = (1-a)**g, k = r/(r+a) and c = a*x/(r+a): affine in the
    value leaving ``left``, and the two maps compose into one.
    """
    r = F.pow(F.lit(1.0) - alpha, (right["anchor_pos"] - left["last_pos"]).cast("double"))
    k = r / (r + alpha)
    c = alpha * right["anchor_x"] / (r + alpha)
    both = _summary_struct(
        left["anchor_pos"], left["anchor_x"], right["last_pos"],
        right["coef_a"] * k * left["coef_a"],
        right["coef_a"] * (k * left["coef_b"] + c) + right["coef_b"],
    )
    return F.when(right["anchor_pos"].isNull(), left).when(left["anchor_pos"].isNull(), right).otherwise(both)


def exclusive_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    combine: Callable[[Column, Column], Column],
    identity: Column,
    fanout: int = 1024,
    levels: int = 2,
) -> DataFrame:
    """For each row, ``combine`` folded over the ``_map`` of all earlier rows of its keys.

    ``order`` is an integer column and ``combine`` must be associative with
    ``identity`` as its neutral element. Rows are cut into chunks of ``fanout``
    consecutive orders; each chunk is reduced to one map, the chunk maps get their own
    prefixes one level up, and each row then folds only the earlier rows of its own
    chunk. A fold never sees more than ``fanout`` maps except at the top level, which
    holds ``n / fanout**(levels - 1)`` of them. Returns ``keys``, ``order`` and
    ``_prefix``.
    """
    keys = list(keys)
    item = F.struct(F.col(order).alias("o"), F.col(_MAP).alias("m"))

    def fold(items: Column, start: Column) -> Column:
        return F.aggregate(F.array_sort(items), start, lambda acc, e: combine(acc, e["m"]))

    if levels <= 1:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select(*keys, order, fold(F.collect_list(item).over(earlier), identity).alias(_PREFIX))

    chunk = f"_chunk{levels}"
    with_chunk = df.select(*keys, order, _MAP, F.floor(F.col(order) / fanout).cast("long").alias(chunk))
    chunk_maps = with_chunk.groupBy(*keys, chunk).agg(F.collect_list(item).alias("_items")).select(
        *keys, chunk, fold(F.col("_items"), identity).alias(_MAP)
    )
    chunk_prefix = exclusive_prefix(chunk_maps, keys, chunk, combine, identity, fanout, levels - 1)
    earlier = Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = with_chunk.select(*keys, chunk, order, F.collect_list(item).over(earlier).alias("_earlier"))
    return inner.join(chunk_prefix.withColumnRenamed(_PREFIX, "_chunk_prefix"), [*keys, chunk]).select(
        *keys, order, fold(F.col("_earlier"), F.col("_chunk_prefix")).alias(_PREFIX)
    )


def blocked_ema(
    df: DataFrame,
    key: str,
    pos_col: str,
    value_col: str,
    spans: Sequence[int],
    block_rows: int = DEFAULT_BLOCK_ROWS,
    out_names: Sequence[str] | None = None,
    summary_source: DataFrame | None = None,
    prefix_fanout: int = 1024,
    prefix_levels: int = 2,
    start: DataFrame | None = None,
    last_name: str | None = None,
) -> DataFrame:
    """Add one exponential moving average of ``value_col`` per span, per ``key``.

    ``df`` must carry the 1-based ``pos_col`` from ``number_rows``. If ``df`` already
    has a ``_block`` column (from ``windowed_over_blocks``), its partitioning is
    reused; otherwise blocks are assigned here. ``summary_source``, when given, is a
    cheaper frame with the same ``key``, ``pos_col`` and ``value_col`` rows (for example
    the numbered rows before a window pass) from which the block maps are computed.
    Block maps are composed in chunks of ``prefix_fanout`` over ``prefix_levels``
    levels (see ``exclusive_prefix``).

    ``start`` continues averages from earlier rows: it has one row per ``key`` with those
    averages under ``out_names`` and ``last_pos``, the position of the last value in them,
    counted like ``pos_col`` (0 or less before its first row). ``last_name`` adds the
    position of the last value up to each row, from which a later call can go on.
    """
    spans = list(spans)
    names = list(out_names or [f"ema_{s}" for s in spans])
    if _BLOCK not in df.columns:
        df = df.withColumn(_BLOCK, F.floor((F.col(pos_col) - 1) / block_rows).cast("long"))

    # Phase 1: one summary row per block and span (tiny output).
    summary_schema = T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField(_BLOCK, T.LongType()),
            T.StructField("span", T.IntegerType()),
            T.StructField("anchor_pos", T.LongType()),
            T.StructField("anchor_x", T.DoubleType()),
            T.StructField("last_pos", T.LongType()),
            T.StructField("coef_a", T.DoubleType()),
            T.StructField("coef_b", T.DoubleType()),
        ]
    )

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(pos_col)
        positions = pdf[pos_col].to_numpy(dtype=np.int64)
        values = pdf[value_col].to_numpy(dtype=float)
        rows = []
        for s in spans:
            rows.append((pdf[key].iat[0], int(pdf[_BLOCK].iat[0]), s, *_block_summary(positions, values, s)))
        return pd.DataFrame(rows, columns=summary_schema.fieldNames())

    source = df if summary_source is None else summary_source
    narrow = source.select(
        key, F.floor((F.col(pos_col) - 1) / block_rows).cast("long").alias(_BLOCK), pos_col, value_col
    )
    # Stored, as the prefixes read the maps more than once.
    summaries = cut_lineage(narrow.groupBy(key, _BLOCK).applyInPandas(summarize, summary_schema))

    if start is not None:  # what went before is one more block in front
        states = F.explode(F.array(*[F.struct(F.lit(s).alias("span"), F.col(n).alias("y")) for s, n in zip(spans, names)]))
        summaries = summaries.unionByName(start.select(key, "last_pos", states.alias("s")).where("s.y is not null").select(
            key, F.lit(-1).cast("long").alias(_BLOCK), "s.span", F.col("last_pos").alias("anchor_pos"), F.col("s.y").alias("anchor_x"),
            "last_pos", F.lit(1.0).alias("coef_a"), F.lit(0.0).alias("coef_b")))

    # State entering each block: the composition of all earlier blocks' maps, found
    # chunk by chunk so that no task folds more than a bounded run of block maps.
    maps = summaries.select(key, "span", _BLOCK, _summary_struct().alias(_MAP))
    alpha = F.lit(2.0) / (F.col("span").cast("double") + F.lit(1.0))
    prefixes = exclusive_prefix(maps, [key, "span"], _BLOCK, lambda left, right: _compose(alpha, left, right),
                                _empty_summary(), fanout=prefix_fanout, levels=prefix_levels)
    before = F.col(_PREFIX)
    carry = prefixes.select(
        key,
        _BLOCK,
        F.concat(F.lit("_y_"), F.col("span").cast("string")).alias("_name_y"),
        F.concat(F.lit("_l_"), F.col("span").cast("string")).alias("_name_l"),
        F.when(before["anchor_pos"].isNotNull(), before["coef_a"] * before["anchor_x"] + before["coef_b"]).alias("y"),
        before["last_pos"].alias("last"),
    )
    carry_wide = carry.groupBy(key, _BLOCK).agg(
        *[F.max(F.when(F.col("_name_y") == f"_y_{s}", F.col("y"))).alias(f"_y_{s}") for s in spans],
        *[F.max(F.when(F.col("_name_l") == f"_l_{s}", F.col("last"))).alias(f"_l_{s}") for s in spans],
    )

    # Phase 2: finish every block in parallel from its carried-in state. Rows stay where their
    # block lies: a join that brings averages back to them would shuffle all columns once more.
    carried_columns = [c for c in carry_wide.columns if c not in (key, _BLOCK)]
    finished_schema = T.StructType(
        [f for f in df.schema.fields if f.name != _BLOCK]
        + [T.StructField(n, T.DoubleType()) for n in names]
        + ([T.StructField(last_name, T.LongType())] if last_name else [])
    )

    def finish(table: pa.Table) -> pa.Table:
        table = table.sort_by(pos_col)
        positions = table.column(pos_col).to_numpy()
        values = table.column(value_col).cast(pa.float64()).to_numpy()
        carried = {c: table.column(c)[0].as_py() for c in carried_columns}
        done = table.drop_columns([*carried_columns, _BLOCK])
        for s, name in zip(spans, names):
            averages = _finish_block(positions, values, s, carried[f"_y_{s}"], carried[f"_l_{s}"])
            done = done.append_column(name, pa.array(averages, from_pandas=True))
        if last_name:
            last = pc.fill_null_forward(pa.array(positions, mask=np.isnan(values)))
            before_block = carried[f"_l_{spans[0]}"]
            done = done.append_column(last_name, last if before_block is None else last.fill_null(before_block))
        return done

    return df.join(carry_wide, [key, _BLOCK], "left").groupBy(key, _BLOCK).applyInArrow(finish, finished_schema)


# The per-block functions run in Python workers; ship them with the task.
ship_by_value(sys.modules[__name__])
