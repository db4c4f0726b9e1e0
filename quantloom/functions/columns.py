"""Column-expression helpers shared by the operators.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or either side is NULL (never raises)."""
    return F.try_divide(col(a), col(b))


def ret(x, prev) -> Column:
    """Simple return x / prev - 1, NULL on a zero or NULL divisor."""
    return safe_div(x, prev) - F.lit(1.0)


def clip(x, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (greatest/least would skip it)."""
    x = col(x)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def round_half_even(x, places: int) -> Column:
    """Banker's rounding to a number of decimal places."""
    return F.bround(col(x), places)


def round_double_exact(x, places: int) -> Column:
    """Round a double half-even by its exact binary value, as Python's
    ``round`` does (``bround`` rounds the shortest decimal form instead, so
    40.149999999999998578... written "40.15" would go up).

    ``x * 10**places`` is split into the rounded product and its exact error
    (Dekker's product with a Veltkamp split; exact for places <= 6, whose
    powers of ten have at most 14 significant bits, while |x * 10**places|
    < 2**52). The product's fraction settles the rounding unless it is
    exactly one half, where the error's sign decides and a zero error is a
    true tie that goes to the even neighbour.
    """
    x = col(x)
    scale = float(10 ** places)
    p = x * F.lit(scale)
    c = F.lit(134217729.0) * x  # 2**27 + 1
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    f = F.floor(p)
    frac = p - f
    up = F.when(frac > 0.5, True).when(frac < 0.5, False) \
        .when(err > 0, True).when(err < 0, False).otherwise(f % 2 != 0)
    out = (f + F.when(up, 1).otherwise(0)).cast("double") / F.lit(scale)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(out)


def nan_to_null(x) -> Column:
    x = col(x)
    return F.when(~F.isnan(x), x)


def symbol_window(key: str | list[str] = "symbol", order: str = "date") -> WindowSpec:
    keys = [key] if isinstance(key, str) else key
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """Row frame holding the current row and the n - 1 rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling(agg: Column, x, w: WindowSpec, n: int) -> Column:
    """A rolling aggregate over the last n rows, NULL unless all n rows
    exist and hold a non-null x."""
    frame = trailing(w, n)
    return F.when(F.count(col(x)).over(frame) == n, agg.over(frame))


def latest_rows(df: DataFrame, keys: list[str], order) -> DataFrame:
    """The newest row of each key by ``order`` (a column name, or a struct
    whose later fields break ties).

    One partial-then-final aggregate: every task keeps only its newest
    candidate per key before the shuffle, so a hot key sends one row per task
    instead of its whole group, and no window sorts the group.
    """
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*rest), col(order)).alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def forward_fill(x, w: WindowSpec, default=None) -> Column:
    """Last non-null value so far along w, then an optional default."""
    filled = F.last(col(x), ignorenulls=True).over(running(w))
    return filled if default is None else F.coalesce(filled, F.lit(default))


def ema_block_length(alpha: float, eps: float = 1e-20) -> int:
    """Rows after which a weight (1 - alpha)^i falls below eps.

    Older rows change an exponential average by less than eps relative, far
    below double precision, so two such blocks carry the whole history.
    """
    return max(2, int(math.ceil(math.log(eps) / math.log(1.0 - alpha))))


def with_full_history_ema(df, x: str, span: int, out: str,
                          key: str = "symbol", order: str = "date"):
    """Weight-normalised exponential average over each key's full history.

    EMA_t = sum_i (1-a)^i x[t-i] / sum_i (1-a)^i over non-null x, i counting
    rows (NULL rows included). The series is cut into blocks of K rows with K
    from :func:`ema_block_length`; within a block, running sums of x scaled by
    (1-a)^-q (q = offset in the block, bounded so no overflow) give the block's
    part, and the previous block's total carries the rest of the history.
    Everything is running or partition sums, so the cost is linear in rows and
    it runs inside the JVM. Expects a 0-based row index column ``_rn``.
    """
    alpha = 2.0 / (span + 1.0)
    beta = 1.0 - alpha
    k = ema_block_length(alpha)
    log_b = math.log(beta)
    blk, q = f"_{out}_blk", f"_{out}_q"
    wk = Window.partitionBy(key, blk).orderBy(order)
    wsym = Window.partitionBy(key).orderBy(order)
    xv = F.col(x)
    scale = F.exp(-F.col(q) * F.lit(log_b))  # (1-a)^-q, q < K
    df = (df.withColumn(blk, F.floor(F.col("_rn") / F.lit(k)))
            .withColumn(q, F.col("_rn") - F.col(blk) * F.lit(k)))
    pn, pd_ = f"_{out}_pn", f"_{out}_pd"
    df = (df.withColumn(pn, F.sum(F.when(xv.isNotNull(), xv * scale)).over(running(wk)))
            .withColumn(pd_, F.sum(F.when(xv.isNotNull(), scale)).over(running(wk))))
    end_scale = F.lit(beta ** (k - 1))
    is_end = F.col(q) == F.lit(k - 1)
    prev = wsym.rowsBetween(Window.unboundedPreceding, -1)
    tn = F.last(F.when(is_end, F.coalesce(F.col(pn), F.lit(0.0)) * end_scale), ignorenulls=True).over(prev)
    td = F.last(F.when(is_end, F.coalesce(F.col(pd_), F.lit(0.0)) * end_scale), ignorenulls=True).over(prev)
    decay = F.exp(F.col(q) * F.lit(log_b))  # (1-a)^q
    num = decay * F.coalesce(F.col(pn), F.lit(0.0)) + decay * F.lit(beta) * F.coalesce(tn, F.lit(0.0))
    den = decay * F.coalesce(F.col(pd_), F.lit(0.0)) + decay * F.lit(beta) * F.coalesce(td, F.lit(0.0))
    # Without a new value both sums only shrink alike, so the average stays. It
    # is carried, as blocks that hold no value do not reach further back.
    df = df.withColumn(out, F.last(F.when(xv.isNotNull() & (den > 0), num / den), ignorenulls=True)
                       .over(running(wsym)))
    return df.drop(blk, q, pn, pd_)
