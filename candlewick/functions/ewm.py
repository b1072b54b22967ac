"""Exponential moving average over ordered series, as native Spark windows.

The recursion ``y_k = (1 - a) y_(k-1) + a x_k`` (``a = 2 / (span + 1)``,
``y_0 = x_0``) has no built-in window function.  It is evaluated as a block
scan instead of a per-series Python loop:

* Missing values.  Over the rows that hold a value, with ``g`` rows since
  the previous value, the step is ``y = q y_prev + p x`` with
  ``w = (1 - a)^g``, ``q = w / (w + a)``, ``p = a / (w + a)`` (``p = 1`` on the
  first value).  Without holes ``q = 1 - a`` and ``p = a``.  Rows without a
  value repeat the last result.
* Closed form.  With ``C`` the running sum of ``-ln q``,
  ``y_k = sum_j exp(-(C_k - C_j)) p_j x_j``.  ``C = lam * rn + D`` where
  ``lam = -ln(1 - a)``, ``rn`` is the row index and ``D`` is a running sum
  that only changes after a hole, so ``C`` stays accurate on long series.
* Blocks.  Rows are cut into blocks of ``R`` consecutive rows.  Inside a
  block the sum is a running window sum of ``exp(C_j - base) p_j x_j`` with
  ``base`` the block's first ``C``; because ``C`` grows by at most ``lam`` per
  row, exponents stay below ``EXPONENT_RANGE`` and nothing overflows.
* Carry.  ``y_k = local_k + exp(-(C_k - C_e)) * local_e`` where ``e`` is the
  last valued row before the block.  What ``local_e`` leaves out lies at
  least a whole block further back; blocks are long enough (see
  :func:`min_block_rows`) that it weighs below ``exp(-39)``, under double
  precision.

All windows after the row index are ordered by ``(block, order)``, so the
block-level running sums (``partitionBy(key, block)``) and the series-level
carries (``partitionBy(key)``) share one sort, and the hash partitioning on
the series key satisfies both: no exchange beyond the one the caller's
series window already has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest exponent used inside a block: exp(600) ~ 1e260 leaves room for
# prices up to ~1e40 times thousands of rows before a double overflows.
EXPONENT_RANGE = 600.0
# History older than one block weighs at most exp(-TRUNCATION) ~ 1e-17.
TRUNCATION = 39.0
BLOCK_COLUMN = "_ewm_block"
ROW_COLUMN = "_ewm_rn"


@dataclass(frozen=True)
class EmaSpec:
    """One moving average: read ``source``, write ``target``, with ``span``."""

    source: str
    target: str
    span: float

    @property
    def alpha(self) -> float:
        return 2.0 / (self.span + 1.0)

    @property
    def decay_rate(self) -> float:
        return -math.log1p(-self.alpha)


def block_rows(spans: Sequence[float]) -> int:
    """Rows per block so every listed span keeps exponents in range."""
    lam = max(EmaSpec("", "", s).decay_rate for s in spans)
    return max(1, int(EXPONENT_RANGE // lam))


def _slowest_decay(alpha: float, gaps: bool) -> float:
    """Smallest growth of the clock C per row, as a share of ``-ln(1 - alpha)``.

    Without holes C grows by exactly ``lam`` per row.  After a hole of g
    rows it grows by ``g lam + ln((1 - a)^g + a)``, which per row can be
    smaller; the minimum over hole lengths bounds how slowly history fades.
    """
    if not gaps:
        return 1.0
    lam = -math.log1p(-alpha)
    g = np.arange(1, 5000, dtype=float)
    growth = (g * lam + np.log(np.power(1.0 - alpha, g) + alpha)) / (g * lam)
    return float(growth.min())


def min_block_rows(spans: Sequence[float], gaps: bool) -> int:
    """Shortest block for which the history a carry leaves out is below
    ``exp(-TRUNCATION)`` for every span."""
    need = 1
    for span in spans:
        spec = EmaSpec("", "", span)
        rate = spec.decay_rate * _slowest_decay(spec.alpha, gaps)
        need = max(need, math.ceil(TRUNCATION / rate))
    return need


def add_row_blocks(
    df: DataFrame, by: Sequence[str], order: Sequence[str], rows: int
) -> DataFrame:
    """Add the per-series row index and its block number."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(ROW_COLUMN, F.row_number().over(w) - 1).withColumn(
        BLOCK_COLUMN, F.floor(F.col(ROW_COLUMN) / F.lit(rows))
    )


def with_ema(
    df: DataFrame,
    specs: Sequence[EmaSpec],
    by: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("trade_date",),
    gaps: bool = True,
    rows: int | None = None,
) -> DataFrame:
    """Add one EMA column per spec, computed within each series of ``by``.

    ``gaps=False`` is a fast path for inputs known to have no NULL values
    (clean bars); ``gaps=True`` handles holes as described in the module doc.
    Reuses an existing row index / block column when the frame already has
    one (for example a second pass over the first pass's output).
    """
    by, order = list(by), list(order)
    spans = [s.span for s in specs]
    size = rows or block_rows(spans)
    if size < min_block_rows(spans, gaps) or size > block_rows(spans):
        raise ValueError(
            f"block of {size} rows cannot serve spans {spans}: needs "
            f"{min_block_rows(spans, gaps)}..{block_rows(spans)} rows; split the spans"
        )
    if BLOCK_COLUMN not in df.columns:
        df = add_row_blocks(df, by, order, size)
    rn, blk = F.col(ROW_COLUMN), F.col(BLOCK_COLUMN)
    series = Window.partitionBy(*by).orderBy(blk, *order)
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    upto = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block_upto = (
        Window.partitionBy(*by, BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def tmp(spec: EmaSpec, name: str) -> str:
        return f"_ewm_{spec.target}_{name}"

    # Step 1: log-decay clock C and input weight p of every valued row.
    for s in specs:
        a, lam = s.alpha, s.decay_rate
        x = F.col(s.source)
        if gaps:
            prev = tmp(s, "prev")
            df = df.withColumn(prev, F.last(F.when(x.isNotNull(), rn), True).over(before))
            g = rn - F.col(prev)
            w = F.pow(F.lit(1.0 - a), g)
            gap_cost = F.when(x.isNotNull() & (g > 1), F.log(w + F.lit(a))).otherwise(0.0)
            df = df.withColumn(tmp(s, "D"), F.sum(gap_cost).over(upto))
            clock = F.lit(lam) * rn + F.col(tmp(s, "D"))
            weight = (
                F.when(F.col(prev).isNull(), F.lit(1.0))
                .when(g == 1, F.lit(a))
                .otherwise(F.lit(a) / (w + F.lit(a)))
            )
        else:
            clock = F.lit(lam) * rn
            weight = F.when(rn == 0, F.lit(1.0)).otherwise(F.lit(a))
        df = df.withColumns({tmp(s, "C"): clock, tmp(s, "p"): weight})

    # Series are measured from their first value, so that a constant one stays exactly constant.
    df = df.withColumns({tmp(s, "zero"): F.first(s.source, True).over(upto) for s in specs})

    # Step 2: running sums inside each block, relative to the block's first C.
    df = df.withColumns(
        {tmp(s, "base"): F.first(tmp(s, "C")).over(block_upto) for s in specs}
    )
    local = {}
    for s in specs:
        e = F.col(tmp(s, "C")) - F.col(tmp(s, "base"))
        term = F.when(F.col(s.source).isNotNull(), F.exp(e) * F.col(tmp(s, "p")) * (F.col(s.source) - F.col(tmp(s, "zero"))))
        local[tmp(s, "S")] = F.sum(term).over(block_upto)
    df = df.withColumns(local)
    df = df.withColumns(
        {
            tmp(s, "L"): F.exp(F.col(tmp(s, "base")) - F.col(tmp(s, "C"))) * F.col(tmp(s, "S"))
            for s in specs
        }
    )

    # Step 3: carry the previous block's last local value into each block.
    prev_state = {}
    for s in specs:
        state = F.struct(F.col(tmp(s, "C")).alias("c"), F.col(tmp(s, "L")).alias("l"), blk.alias("b"))
        prev_state[tmp(s, "prevstate")] = F.last(
            F.when(F.col(s.source).isNotNull(), state), True
        ).over(before)
    df = df.withColumns(prev_state)
    carry = {}
    for s in specs:
        ps = F.col(tmp(s, "prevstate"))
        starts = F.col(s.source).isNotNull() & ps.isNotNull() & (ps["b"] != blk)
        carry[tmp(s, "carry")] = F.last(F.when(starts, ps), True).over(upto)
    df = df.withColumns(carry)
    result = {}
    for s in specs:
        cs = F.col(tmp(s, "carry"))
        carried = F.when(
            cs.isNotNull() & (cs["b"] < blk),
            F.exp(cs["c"] - F.col(tmp(s, "C"))) * cs["l"],
        ).otherwise(F.lit(0.0))
        result[tmp(s, "y")] = F.when(F.col(s.source).isNotNull(), F.col(tmp(s, "L")) + carried + F.col(tmp(s, "zero")))
    df = df.withColumns(result)
    if gaps:
        df = df.withColumns(
            {s.target: F.last(tmp(s, "y"), True).over(upto) for s in specs}
        )
    else:
        df = df.withColumns({s.target: F.col(tmp(s, "y")) for s in specs})
    return df.drop(*[c for c in df.columns if c.startswith("_ewm_") and c not in (ROW_COLUMN, BLOCK_COLUMN)])


def drop_ema_helpers(df: DataFrame) -> DataFrame:
    return df.drop(ROW_COLUMN, BLOCK_COLUMN)

