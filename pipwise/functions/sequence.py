"""The sequenced layout shared by every ordered job.

A series is the set of rows of one key (a symbol, an instrument, an order) in a
stated order. Ordered work is usually written as a window over
``partitionBy(key)``, which sends a key's whole history to one task; a key
holding a third of all rows would then run in one task. The helpers here keep
every task bounded instead:

* :func:`positions` numbers rows 0, 1, 2, ... within their key. Rows are first
  ranked inside coarse time buckets (bounded work per task); the per-bucket row
  counts, a table of one row per key and bucket, give each bucket its offset.
* :func:`with_halo` cuts the numbered rows into fixed-size blocks and copies the
  last ``halo`` rows of each block into the next one, so a window frame that
  looks back at most ``halo`` rows is exact inside a block.
* :func:`rolled` evaluates many bounded frames (means, sums, extremes, deviations)
  over such blocks, each for a whole block at once.
* :func:`linear_scan` evaluates recurrences ``y[t] = a*y[t-1] + b[t]`` (EMAs,
  Wilder smoothing, running sums) block by block and carries block results.
* :func:`carry_last` is a forward (or backward) fill of the last non-null value,
  bucket by bucket, with a carry taken from the bucket summaries.

All of it is built from window functions, aggregates and joins on small
summaries; nothing is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

UNB = Window.unboundedPreceding

# Largest block a recurrence uses; also the block size of plain running sums.
MAX_BLOCK = 1 << 16
# Blocks of a recurrence are cut so that a**block stays above e**-LOG_RANGE (no overflow of a**-i).
LOG_RANGE = 300.0


def micros_bucket(ts: str | Column, width_seconds: int) -> Column:
    """Bucket number of a timestamp for buckets of ``width_seconds``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000)).cast("long")


def month_bucket(ts: str | Column) -> Column:
    """Months since 1970 of a timestamp; the usual bucket for hour bars."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 12 + F.month(c)).cast("long")


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column,
              pos: str = "pos", count: str | None = "n_rows") -> DataFrame:
    """Add ``pos``: the 0-based row number within ``keys`` by ``order``.

    ``bucket`` must not decrease along ``order`` (a time bucket of the ordering
    timestamp). Ranking happens per (key, bucket); offsets come from a window
    over the per-bucket counts. ``count`` optionally names a column with the
    key's total row count.
    """
    keys = list(keys)
    d = df.withColumn("_pb", bucket)
    d = d.withColumn("_pl", F.row_number().over(Window.partitionBy(*keys, "_pb").orderBy(*order)) - 1)
    counts = d.groupBy(*keys, "_pb").agg(F.count(F.lit(1)).alias("_pn"))
    wk = Window.partitionBy(*keys).orderBy("_pb")
    counts = counts.withColumn("_po", F.coalesce(F.sum("_pn").over(wk.rowsBetween(UNB, -1)), F.lit(0)))
    cols = [*keys, "_pb", "_po"]
    if count:
        counts = counts.withColumn(count, F.sum("_pn").over(wk.rowsBetween(UNB, Window.unboundedFollowing)))
        cols.append(count)
    d = d.join(counts.select(*cols), [*keys, "_pb"])
    return d.withColumn(pos, (F.col("_po") + F.col("_pl")).cast("long")).drop("_pb", "_pl", "_po")


def with_halo(df: DataFrame, pos: str = "pos", block_rows: int = 4096, halo: int = 128) -> DataFrame:
    """Cut numbered rows into blocks of ``block_rows`` and copy the last ``halo``
    rows of each block into the next block, flagged ``_halo``.

    Use :func:`block_window` for windows, then :func:`drop_halo`. A frame that
    reaches at most ``halo`` rows back (chained frames add up) is then exact.
    """
    if halo > block_rows:
        raise ValueError("halo must not exceed the block size")
    blk = F.floor(F.col(pos) / F.lit(block_rows)).cast("long")
    in_tail = (F.col(pos) % F.lit(block_rows)) >= F.lit(block_rows - halo)
    copies = F.when(in_tail, F.array(F.struct(blk.alias("b"), F.lit(False).alias("h")),
                                     F.struct((blk + 1).alias("b"), F.lit(True).alias("h")))) \
        .otherwise(F.array(F.struct(blk.alias("b"), F.lit(False).alias("h"))))
    d = df.withColumn("_bc", F.explode(copies))
    return d.withColumn("_blk", F.col("_bc.b")).withColumn("_halo", F.col("_bc.h")).drop("_bc")


def block_window(keys: Sequence[str], pos: str = "pos") -> Window:
    return Window.partitionBy(*keys, "_blk").orderBy(pos)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_halo")).drop("_blk", "_halo")


def _block_rows(a: float) -> int:
    if a <= 0.0 or a >= 1.0:
        return MAX_BLOCK
    return max(1, min(MAX_BLOCK, int(LOG_RANGE / abs(math.log(a)))))


def linear_scan(df: DataFrame, keys: Sequence[str], specs: Sequence[tuple[str, Column, float]],
                pos: str = "pos") -> DataFrame:
    """Add, for each ``(out, b, a)``, ``out[t] = a*out[t-1] + b[t]`` along ``pos``
    (``out[-1] = 0``, a null ``b`` counts as 0), for ``0 <= a <= 1``. All specs
    share one pass: one window, one summary aggregate and one join.

    Inside a block of B rows, ``sum_j a**(i-j) b_j`` is ``a**i * cumsum(b_j a**-j)``
    with local indices, and B is chosen so that ``a**-B`` cannot overflow for
    any spec. Each block then adds ``a**(i+1)`` times the previous block's final
    value. When ``a**B`` is below double precision, the previous block's local
    final value is that final value; otherwise (``a`` near 1) block finals are
    chained exactly over the block summaries. ``a == 1`` gives running sums.
    """
    keys = list(keys)
    for _, _, a in specs:
        if not 0.0 <= a <= 1.0:
            raise ValueError(f"scan factor {a} must lie in [0, 1]")
    B = min(_block_rows(a) for _, _, a in specs)
    d = df.withColumn("_sb", F.floor(F.col(pos) / F.lit(B)).cast("long")) \
        .withColumn("_si", (F.col(pos) - F.col("_sb") * F.lit(B)).cast("double"))
    w = Window.partitionBy(*keys, "_sb").orderBy(pos).rowsBetween(UNB, 0)
    aggs = [F.max("_si").alias("_smax")]
    sv = {}
    for k, (_, b, a) in enumerate(specs):
        bb = F.coalesce(b.cast("double"), F.lit(0.0))
        sv[f"_sv{k}"] = bb if a in (0.0, 1.0) else bb * F.pow(F.lit(a), -F.col("_si"))
        aggs.append(F.sum(f"_sv{k}").alias(f"_ss{k}"))
    d = d.withColumns(sv)
    summ = d.groupBy(*keys, "_sb").agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy("_sb")
    chained = [(k, a) for k, (_, _, a) in enumerate(specs) if 0.0 < a < 1.0 and a ** B > 1e-20]
    if chained:
        summ = _chain_blocks(summ, keys, chained)
    chained_ids = {k for k, _ in chained}
    carries = {}
    for k, (_, _, a) in enumerate(specs):
        if k in chained_ids:
            continue
        if a == 1.0:
            carry = F.sum(f"_ss{k}").over(wk.rowsBetween(UNB, -1))
        elif a == 0.0:
            carry = F.lit(0.0)
        else:
            carry = F.lag(F.pow(F.lit(a), F.col("_smax")) * F.col(f"_ss{k}"), 1).over(wk)
        carries[f"_sc{k}"] = F.coalesce(carry, F.lit(0.0))
    summ = summ.withColumns(carries)
    carry_cols = [f"_sc{k}" for k in range(len(specs))]
    d = d.join(summ.select(*keys, "_sb", *carry_cols), [*keys, "_sb"])
    outs = {}
    for k, (out, _, a) in enumerate(specs):
        if a == 1.0:
            val = F.sum(f"_sv{k}").over(w) + F.col(f"_sc{k}")
        elif a == 0.0:
            val = F.col(f"_sv{k}")
        else:
            val = F.pow(F.lit(a), F.col("_si")) * F.sum(f"_sv{k}").over(w) \
                + F.pow(F.lit(a), F.col("_si") + 1) * F.col(f"_sc{k}")
        outs[out] = val
    d = d.withColumns(outs)
    return d.drop("_sb", "_si", *[f"_sv{k}" for k in range(len(specs))], *carry_cols)


def _chain_blocks(summ: DataFrame, keys: list[str], chained: list[tuple[int, float]]) -> DataFrame:
    """Exact carries ``C[k] = a**(len[k-1]) * (a*C[k-1]) + end[k-1]`` over block summaries.

    Only used when ``a`` is so close to 1 that block results do not fade within a
    block. The summary holds one row per key and block, so the grouped pandas
    fold sees a few rows per key, never the series itself.
    """
    import pandas as pd

    key_types = ", ".join([f"`{c}` {t}" for c, t in summ.select(*keys, "_sb").dtypes])
    schema = key_types + ", " + ", ".join([f"_sc{k} double" for k, _ in chained])

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_sb")
        res = pdf[[*keys, "_sb"]].copy()
        lens = pdf["_smax"].to_numpy(dtype=float)
        for k, a in chained:
            ends = np.power(a, lens) * pdf[f"_ss{k}"].to_numpy(dtype=float)
            carry = np.zeros(len(pdf))
            c = 0.0
            for j in range(len(pdf)):
                carry[j] = c
                c = ends[j] + a * np.power(a, lens[j]) * c
            res[f"_sc{k}"] = carry
        return res

    folded = summ.groupBy(*keys).applyInPandas(fold, schema=schema)
    return summ.join(folded, [*keys, "_sb"])


def varying_scan(df: DataFrame, keys: Sequence[str], specs: Sequence[tuple[str, Column, Column]], pos: str = "pos",
                 block_rows: int = 4096, stage: Callable[[DataFrame], DataFrame] = lambda d: d) -> DataFrame:
    """Add, for each ``(out, m, b)``, ``out[t] = m[t]*out[t-1] + b[t]`` along ``pos``; ``m = 0`` starts anew.

    A null ``b`` leaves the result null until the next start. Each block of rows is composed
    into one step ``m*x + b`` of the value ``x`` that enters it, and the entering values follow
    from a table of one row per key and block. ``df`` passes through pandas, so keep it narrow.
    """
    import pandas as pd

    keys, n = list(keys), len(specs)
    d = df.withColumn("_vb", F.floor(F.col(pos) / F.lit(block_rows)).cast("long"))
    d = d.withColumns({f"_vm{k}": m.cast("double") for k, (_, m, _) in enumerate(specs)}) \
        .withColumns({f"_va{k}": b.cast("double") for k, (_, _, b) in enumerate(specs)})

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(pos)
        for k in range(n):
            m, a = pdf[f"_vm{k}"].to_numpy(float, copy=True), pdf[f"_va{k}"].to_numpy(float, copy=True)
            for i in range(1, len(m)):
                if m[i] != 0:
                    a[i] += m[i] * a[i - 1]
                    m[i] *= m[i - 1]
            pdf[f"_vm{k}"], pdf[f"_va{k}"] = m, a
        return pdf

    within = stage(d.groupBy(*keys, "_vb").applyInPandas(compose, schema=d.schema))
    steps = [f"_v{c}{k}" for k in range(n) for c in "ma"]
    ends = within.groupBy(*keys, "_vb").agg(F.max_by(F.struct(*steps), pos).alias("_l")).select(*keys, "_vb", "_l.*")

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_vb")
        for k in range(n):
            m, a = pdf[f"_vm{k}"].to_numpy(float), pdf[f"_va{k}"].to_numpy(float)
            enters = np.zeros(len(m))
            for i in range(1, len(m)):
                enters[i] = a[i - 1] if m[i - 1] == 0 else m[i - 1] * enters[i - 1] + a[i - 1]
            pdf[f"_ve{k}"] = enters
        return pdf[[*keys, "_vb", *[f"_ve{k}" for k in range(n)]]]

    key_types = ", ".join(f"`{c}` {t}" for c, t in ends.select(*keys, "_vb").dtypes)
    enters = ends.groupBy(*keys).applyInPandas(fold, schema=key_types + "".join(f", _ve{k} double" for k in range(n)))
    out = within.join(enters, [*keys, "_vb"])
    out = out.withColumns({name: F.when(F.col(f"_vm{k}") == 0, F.col(f"_va{k}"))
                          .otherwise(F.col(f"_vm{k}") * F.col(f"_ve{k}") + F.col(f"_va{k}")) for k, (name, _, _) in enumerate(specs)})
    return out.drop("_vb", *steps, *[f"_ve{k}" for k in range(n)])


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
               cols: dict[str, Column], descending: bool = False, previous: bool = False) -> DataFrame:
    """For each ``out -> value`` in ``cols``, add ``out``: the last non-null ``value``
    up to and including this row along ``order`` (the next one when ``descending``).
    With ``previous``, also add ``prev_{out}``: the same fill as of the previous row.

    Rows are filled inside (key, bucket) partitions; a bucket's starting value
    is the last non-null value of earlier buckets, read from a one-row-per-bucket
    summary. ``bucket`` must not decrease along ``order``.
    """
    keys = list(keys)
    ocols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    d = df.withColumn("_cb", bucket).withColumns({f"_cv_{out}": v for out, v in cols.items()})
    w = Window.partitionBy(*keys, "_cb").orderBy(*ocols).rowsBetween(UNB, 0)
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if descending else F.max_by
    aggs = [pick(F.col(f"_cv_{out}"), F.when(F.col(f"_cv_{out}").isNotNull(), ordering)).alias(f"_ce_{out}")
            for out in cols]
    summ = d.groupBy(*keys, "_cb").agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy(F.col("_cb").desc() if descending else F.col("_cb").asc())
    summ = summ.withColumns({f"_cp_{out}": F.last(f"_ce_{out}", ignorenulls=True).over(wk.rowsBetween(UNB, -1))
                             for out in cols})
    d = d.join(summ.select(*keys, "_cb", *[f"_cp_{o}" for o in cols]), [*keys, "_cb"])
    d = d.withColumns({out: F.coalesce(F.last(f"_cv_{out}", ignorenulls=True).over(w), F.col(f"_cp_{out}"))
                       for out in cols})
    if previous:
        wo = Window.partitionBy(*keys, "_cb").orderBy(*ocols)
        first = F.row_number().over(wo) == 1
        d = d.withColumns({f"prev_{out}": F.when(first, F.col(f"_cp_{out}")).otherwise(F.lag(out, 1).over(wo))
                           for out in cols})
    return d.drop("_cb", *[f"_cv_{o}" for o in cols], *[f"_cp_{o}" for o in cols])


def ordered(df: DataFrame, keys: Sequence[str] = ("symbol",), order: Sequence[str] = ("ts",),
            bucket: Column | None = None) -> DataFrame:
    """:func:`positions` for a series ordered by columns, bucketed by month of the first."""
    b = bucket if bucket is not None else month_bucket(order[0])
    return positions(df, keys, [F.col(c) for c in order], b)


def windowed(df: DataFrame, keys: Sequence[str], columns, halo: int, pos: str = "pos",
             block_rows: int = 4096) -> DataFrame:
    """Add columns built by ``columns(w)`` (a dict of name -> Column, or a list of
    such dicts applied in turn) where ``w`` is the block window ordered by
    ``pos``; exact for frames reaching back at most ``halo`` rows in total."""
    d = with_halo(df, pos, max(block_rows, halo), halo)
    w = block_window(keys, pos)
    steps = columns if isinstance(columns, list) else [columns]
    for step in steps:
        built = step(w) if callable(step) else step
        if built:
            d = d.withColumns(built)
    return drop_halo(d)


def _trailing(kind: str, x: np.ndarray, n: int) -> np.ndarray:
    """``kind`` of each ``n`` neighbouring values, for all places at once, adding up from the oldest value to the newest."""
    width = len(x) - n + 1
    parts = [x[k : k + width] for k in range(n)]
    if kind in ("min", "max"):
        return reduce(np.minimum if kind == "min" else np.maximum, parts)
    if kind in ("first_min", "first_max"):
        best, place = parts[0].copy(), np.ones(width)
        for k, part in enumerate(parts[1:], 2):
            better = part < best if kind == "first_min" else part > best
            best[better], place[better] = part[better], k
        return place
    if kind == "sd":
        mean, squares = np.zeros(width), np.zeros(width)
        for k, part in enumerate(parts, 1):
            apart = part - mean
            mean += apart / k
            squares += apart * (apart - apart / k)
        return np.sqrt(squares / (n - 1))
    total = np.zeros(width)
    for part in parts:
        total += part
    return total / n if kind == "avg" else total


def rolled(df: DataFrame, keys: Sequence[str], frames: dict[str, tuple[str, Column, int]], halo: int, pos: str = "pos",
           block_rows: int = 4096) -> DataFrame:
    """Add, for each ``out -> (kind, value, n)``, the ``kind`` of the last ``n`` values along ``pos``, null until none of them is null.

    Kinds are ``avg``, ``sum``, ``min``, ``max``, ``sd`` (sample), and ``first_min`` and ``first_max``: at which of the
    ``n`` rows, from 1 for the oldest, the extreme is first reached. A window function goes through all ``n`` rows
    again for each row; here a block of rows is done at once, so many long frames cost little. ``n`` is at most ``halo`` + 1.
    """
    if not frames:
        return df
    # One column for all values: the optimizer takes very long over many names for the same value.
    d = with_halo(df, pos, max(block_rows, halo), halo).withColumn("_in", F.array(*[x.cast("double") for _, x, _ in frames.values()]))
    kept, kinds = df.columns, {out: (kind, n) for out, (kind, _, n) in frames.items()}
    schema = StructType([*[StructField(f.name, f.dataType) for f in df.schema.fields], *[StructField(out, DoubleType()) for out in frames]])

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(pos)
        own = np.flatnonzero(~rows["_halo"].to_numpy())
        result = rows.select(kept).take(own)
        inputs = rows["_in"].combine_chunks().flatten()
        valid, given = (a.to_numpy(zero_copy_only=False).reshape(-1, len(kinds)).T.copy() for a in (inputs.is_valid(), inputs))
        for (out, (kind, n)), ok, x in zip(kinds.items(), valid, given):
            held = np.cumsum(np.append(0, ok))
            values, full = np.zeros(len(x)), np.zeros(len(x), bool)
            if len(x) >= n:
                full[n - 1 :] = held[n:] - held[:-n] == n
                values[n - 1 :] = _trailing(kind, x, n)
            result = result.append_column(out, pa.array(values[own], mask=~full[own]))
        return result

    return d.groupBy(*keys, "_blk").applyInArrow(run, schema)


def running_extreme(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                    cols: dict[str, tuple[str, Column]]) -> DataFrame:
    """For each ``out -> ("max" | "min", value)``, add the running max or min of ``value``
    up to and including this row along ``order``, bucket by bucket with a carry from
    the per-bucket extremes of earlier buckets."""
    keys = list(keys)
    d = df.withColumn("_rb", bucket)
    w = Window.partitionBy(*keys, "_rb").orderBy(*[F.col(c) for c in order]).rowsBetween(UNB, 0)
    aggs, outs = [], []
    for out, (kind, v) in cols.items():
        d = d.withColumn(f"_rv_{out}", v)
        fn = F.max if kind == "max" else F.min
        aggs.append(fn(f"_rv_{out}").alias(f"_re_{out}"))
    summ = d.groupBy(*keys, "_rb").agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(UNB, -1)
    for out, (kind, _) in cols.items():
        fn = F.max if kind == "max" else F.min
        summ = summ.withColumn(f"_rp_{out}", fn(f"_re_{out}").over(wk))
        outs.append(f"_rp_{out}")
    d = d.join(summ.select(*keys, "_rb", *outs), [*keys, "_rb"])
    for out, (kind, _) in cols.items():
        fn, pick = (F.max, F.greatest) if kind == "max" else (F.min, F.least)
        d = d.withColumn(out, pick(fn(f"_rv_{out}").over(w), F.col(f"_rp_{out}")))
    return d.drop("_rb", *[f"_rv_{o}" for o in cols], *outs)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                 cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``{prefix}{c}``: the value of ``c`` on the previous row of the key along
    ``order`` (null on the first row), nulls included.

    Every row carries a non-null struct of its values, so the struct carried as of the
    previous row is that row's; this needs no row numbering.
    """
    d = carry_last(df, keys, order, bucket, {"_row": F.struct(*[F.col(c) for c in cols])}, previous=True)
    return d.withColumns({f"{prefix}{c}": F.col(f"prev__row.{c}") for c in cols}).drop("_row", "prev__row")
