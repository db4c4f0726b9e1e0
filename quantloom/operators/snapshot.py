"""The rule-based technical snapshot, evaluated for every symbol and bar.

The snapshot looks back a bounded number of bars (250 for a target, 60 for
context series), so each value is a window over at most 250 rows of one
symbol; all windows share ``partitionBy(symbol).orderBy(date)`` and run after a
single shuffle. Context series join through a date-keyed as-of table whose
size is bounded by the calendar. Scores, drivers and forecasts are row-local
array expressions, so they add no shuffle.

Means that are rounded to cents and then compared are computed in exact
decimal arithmetic: a mean of twenty two-decimal prices lands exactly on a
half cent about one time in twenty, where binary floating point would round
either way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantloom import config
from quantloom.functions.columns import (
    clip, ret, round_double_exact, round_half_even, symbol_window, trailing,
)


def W():
    return symbol_window()


PRICE_DECIMAL = "decimal(20,8)"
DRIVER = "struct<name:string,impact:double>"
PATTERN = "struct<name:string,side:string,strength:int>"


def lag(c, k=1) -> Column:
    return F.lag(c, k).over(W())


def row_count() -> Column:
    return F.count(F.lit(1)).over(W().rowsBetween(Window.unboundedPreceding, 0))


# Sums of prices are exact in whole units of 1e-8.
PRICE_UNITS = 100_000_000
EXACT = "decimal(38,0)"


def close_units() -> Column:
    return F.round(F.col("close") * F.lit(float(PRICE_UNITS))).cast("long")


def close_sum_units(n: int) -> Column:
    """Exact sum of the last n closes, in price units. Whole parts and
    fractions are summed apart, each in a long, so large prices fit."""
    whole = F.floor("close")
    fraction = F.round((F.col("close") - whole) * F.lit(float(PRICE_UNITS))).cast("long")
    frame = trailing(W(), n)
    return (F.sum(whole).over(frame).cast("decimal(28,0)") * F.lit(PRICE_UNITS).cast("decimal(9,0)")
            + F.sum(fraction).over(frame)).cast(EXACT)


def exact_mean_close(n: int) -> Column:
    """Mean of the last n closes (as a double of the exact mean)."""
    return close_sum_units(n).cast("double") / F.lit(float(n * PRICE_UNITS))


def half_even_cents(whole: Column, fraction: Column, n: int) -> Column:
    """The mean of n prices rounded half-even to cents, given the sums of their
    whole parts and of their fractions (in price units). All steps are whole
    numbers in longs, so a mean exactly on a half cent is a true tie."""
    unit = PRICE_UNITS // 100
    whole_part = lambda a, b: F.call_function("div", a, b)
    rest = F.pmod(whole * 100, F.lit(n))
    left, per_cent = rest * unit + fraction, F.lit(n * unit)
    over = F.pmod(left, per_cent)
    cents = whole_part(whole * 100 - rest, F.lit(n)) + whole_part(left - over, per_cent)
    up = (over * 2 > per_cent) | ((over * 2 == per_cent) & (cents % 2 != 0))
    return (cents + F.when(up, 1).otherwise(0)).cast("double") / F.lit(100.0)


def exact_percentile(c: str, q: float, n: int) -> Column:
    """The q-quantile of the last n values by linear interpolation between
    order statistics, in exact decimal arithmetic (the frame must be full)."""
    pos = q * (n - 1)
    lo = int(pos)
    frac = pos - lo
    ordered = F.array_sort(F.collect_list(F.col(c).cast(PRICE_DECIMAL)).over(trailing(W(), n)))
    a, b = F.element_at(ordered, lo + 1), F.element_at(ordered, min(lo + 2, n))
    return a + (b - a) * F.lit(frac).cast("decimal(10,8)")


def full_frame(c: str, n: int) -> Column:
    return F.count(c).over(trailing(W(), n)) == n


def trailing_bars(bars: DataFrame, instruments: DataFrame, as_of: str,
                  target_bars: int = config.SNAPSHOT_TARGET_BARS,
                  context_bars: int = config.SNAPSHOT_CONTEXT_BARS,
                  min_bars: int = config.SNAPSHOT_MIN_BARS) -> DataFrame:
    """The bars a snapshot as of ``as_of`` works on: the newest n bars per
    symbol (n by role), age 0 newest; a target with too few bars is skipped."""
    roles = instruments.select("symbol", "role")
    b = bars.filter(F.col("date") <= F.lit(as_of).cast("date")).join(roles, "symbol", "left")
    newest = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    n = F.when(F.col("role") == "target", target_bars).otherwise(context_bars)
    b = b.withColumn("age", F.row_number().over(newest) - 1).filter(F.col("age") < n)
    b = b.withColumn("_have", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    keep = (F.col("role") != "target") | F.col("role").isNull() | (F.col("_have") >= min_bars)
    return b.filter(keep).select("symbol", F.col("age").cast("int").alias("age"), "date",
                                 "open", "high", "low", "close")


def snapshot_rsi(bars: DataFrame, periods=(14, 7)) -> DataFrame:
    """RSI over the last n changes with gains averaged over up days only (0
    if none) and losses over down days only (0.001 if none), to one place."""
    ch = F.col("close") - lag("close")
    out = {}
    for n in periods:
        frame = trailing(W(), n)
        g = F.coalesce(F.avg(F.when(ch > 0, ch)).over(frame), F.lit(0.0))
        loss = F.coalesce(F.avg(F.when(ch < 0, -ch)).over(frame), F.lit(0.001))
        value = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / loss)
        out[f"rsi_{n}"] = F.when(full_frame("close", n + 1), round_half_even(value, 1))
    return bars.withColumns(out)


def _recursive_emas(closes: Column, fast: int, slow: int) -> Column:
    """Recursive EMAs e <- (x - e) a + e from the first close, folded once
    over the array; also keeps the values before the last close."""
    af, aslow = 2.0 / (fast + 1), 2.0 / (slow + 1)
    first = closes[0]
    init = F.struct(first.alias("f"), first.alias("s"), first.alias("pf"), first.alias("ps"))
    return F.aggregate(
        F.slice(closes, 2, F.greatest(F.size(closes) - 1, F.lit(0))), init,
        lambda acc, x: F.struct(((x - acc["f"]) * F.lit(af) + acc["f"]).alias("f"),
                                ((x - acc["s"]) * F.lit(aslow) + acc["s"]).alias("s"),
                                acc["f"].alias("pf"), acc["s"].alias("ps")))


def _windowed_ema(b: DataFrame, span: int, lookback: int, out: str) -> DataFrame:
    """Recursive EMA (e <- (x - e) a + e, seeded with the first close) over the
    non-null closes of the last ``lookback`` rows, and the same without the
    window's last close, in linear time.

    Unrolled, the recursion over the window's m closes is
    e = a S + b^m x_first with S = sum_j b^(n_t - n_j) x_j, n_j counting
    non-null closes. S is a block-anchored running sum: blocks of ``lookback``
    rows keep exponents bounded; the part of the window in the previous block
    is that block's total minus its running sum ``lookback`` rows back (a fixed
    offset lag). Expects ``_rn`` (row index from 0), ``_n`` (non-null closes
    so far), ``_xf`` (first close of the window) and ``_xl`` (last close).
    """
    a = 2.0 / (span + 1.0)
    beta = 1.0 - a
    lb = math.log(beta)
    L = lookback
    x = F.col("close")
    blk, q = F.floor(F.col("_rn") / L), F.col("_rn") % L
    p_, end_ = f"_{out}_p", f"_{out}_end"
    b = b.withColumns({"_blk": blk, "_q": q})
    wb = Window.partitionBy("symbol", "_blk").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    # anchor of a block: closes counted before it
    b = b.withColumn("_anchor", F.first(F.col("_n") - F.when(x.isNotNull(), 1).otherwise(0)).over(wb))
    b = b.withColumn(p_, F.sum(F.when(x.isNotNull(), x * F.exp(-(F.col("_n") - F.col("_anchor")) * lb)))
                     .over(wb))
    prev_rows = W().rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn(end_, F.last(F.when(F.col("_q") == L - 1, F.struct(
        F.coalesce(F.col(p_), F.lit(0.0)).alias("p"), F.col("_anchor").alias("a"))), ignorenulls=True)
        .over(prev_rows))
    here = F.coalesce(F.col(p_), F.lit(0.0)) * F.exp((F.col("_n") - F.col("_anchor")) * lb)
    tail = (F.col(f"{end_}.p") - F.coalesce(F.lag(p_, L).over(W()), F.lit(0.0))) * F.exp(
        (F.col("_n") - F.col(f"{end_}.a")) * lb)
    S = here + F.when(F.col("_blk") > 0, tail).otherwise(F.lit(0.0))
    m = F.col("_m")
    e = F.lit(a) * S + F.exp(m * lb) * F.col("_xf")
    e_prev = F.lit(a) * (S - F.col("_xl")) / F.lit(beta) + F.exp((m - 1) * lb) * F.col("_xf")
    return b.withColumns({out: e, f"{out}_prev": e_prev}).drop(p_, end_, "_blk", "_q", "_anchor")


def macd_state(bars: DataFrame, fast: int = 12, slow: int = 26, lookback: int = 250) -> DataFrame:
    """MACD from recursive EMAs over the last ``lookback`` closes, the same
    without the last close, and whether it is rising (on rounded values)."""
    x = F.col("close")
    run = W().rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy("symbol").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    b = bars.withColumns({
        "_rn": F.row_number().over(W()) - 1,
        "_n": F.count(x).over(run),
        "_next": F.last(x, ignorenulls=True).over(back),  # first close at or after the row
        "_xl": F.last(x, ignorenulls=True).over(run),
    })
    start_next = F.lag("_next", lookback - 1).over(W())
    first_close = F.first(x, ignorenulls=True).over(run)
    b = b.withColumns({
        "_xf": F.when(F.col("_rn") >= lookback - 1, start_next).otherwise(first_close),
        "_m": F.col("_n") - F.coalesce(F.lag("_n", lookback).over(W()), F.lit(0)),
    })
    b = _windowed_ema(b, fast, lookback, "_ef")
    b = _windowed_ema(b, slow, lookback, "_es")
    ok = F.col("_m") >= 2
    b = b.withColumns({
        "macd": F.when(ok, round_half_even(F.col("_ef") - F.col("_es"), 2)),
        "macd_prev": F.when(ok, round_half_even(F.col("_ef_prev") - F.col("_es_prev"), 2)),
    })
    b = b.withColumn("state", F.when(F.col("macd").isNotNull(),
                                     F.when(F.col("macd") > F.col("macd_prev"), "Bullish")
                                     .otherwise("Bearish")))
    return b.drop("_rn", "_n", "_next", "_xl", "_xf", "_m", "_ef", "_es", "_ef_prev", "_es_prev")


def macd_state_by_fold(bars: DataFrame, fast: int = 12, slow: int = 26,
                       lookback: int = 250) -> DataFrame:
    """The same MACD state by folding the recursion over each row's window of
    closes (cost grows with the look-back); kept as the plain statement of the
    rule that the linear-time version is checked against."""
    closes = F.collect_list("close").over(trailing(W(), lookback))
    b = bars.withColumn("_closes", closes)
    b = b.withColumn("_ema", F.when(F.size("_closes") >= 2, _recursive_emas(F.col("_closes"), fast, slow)))
    macd = round_half_even(F.col("_ema.f") - F.col("_ema.s"), 2)
    prev = round_half_even(F.col("_ema.pf") - F.col("_ema.ps"), 2)
    b = b.withColumns({"macd": macd, "macd_prev": prev})
    b = b.withColumn("state", F.when(F.col("macd").isNotNull(),
                                     F.when(F.col("macd") > F.col("macd_prev"), "Bullish")
                                     .otherwise("Bearish")))
    return b.drop("_closes", "_ema")


# Squares of larger closes leave a long; their bands are computed in doubles.
LARGE_CLOSE = 4e7


def _exact_band_cents(s: Column, d: Column, n: int, k: float, sign: int) -> Column:
    """``mean + sign * k * sd`` of n closes, rounded half-even to cents,
    exactly: with closes in price units, ``s`` the sum and ``d = n * (sum of
    squares) - s^2``, the band is ``(s + sign * k * sqrt(d)) / n`` units. A
    double gives the candidate cent; the comparison with the half cent above
    it is settled in integers by squaring, so true ties round to even."""
    per_cent = n * PRICE_UNITS // 100
    approx = (s.cast("double") + F.lit(sign * k) * F.sqrt(d.cast("double"))) / F.lit(float(per_cent))
    cents = F.floor(approx).cast(EXACT)
    half = (F.lit(2) * cents + F.lit(1)) * F.lit(per_cent // 2)
    k2 = k * k
    k2d = (F.lit(int(k2)) if k2 == int(k2) else F.lit(k2).cast("decimal(20,8)")) * d
    if sign > 0:
        gap = half - s  # band > half  <=>  k*sqrt(d) > gap
        cmp = F.when(gap < 0, 1).otherwise(F.signum(k2d - gap * gap))
    else:
        gap = s - half  # band > half  <=>  gap > k*sqrt(d)
        cmp = F.when(gap < 0, -1).otherwise(F.signum(gap * gap - k2d))
    even = F.when(cents % 2 == 0, cents).otherwise(cents + 1)
    rounded = F.when(cmp > 0, cents + 1).when(cmp < 0, cents).otherwise(even)
    return rounded.cast("double") / F.lit(100.0)


def bollinger(bars: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bands ``mean +- k * population sd`` of the last n closes, rounded
    half-even to cents, and the close's position between them (share of the
    band width in percent, from the rounded bands, in doubles, rounded to one
    place).
    The bands are exact for closes below ``LARGE_CLOSE``, so a band on a half
    cent always rounds to even whatever the floating-point order of a sum."""
    frame = trailing(W(), n)
    # The sum of squares needs 128 bits; each close (in price units, below
    # 2**53) is split as h * 2**26 + l, so c^2 = h^2 * 2**52 + 2hl * 2**26 +
    # l^2 and all three window sums stay in longs. Only the per-row
    # combination uses decimals.
    units = F.when(F.abs("close") < LARGE_CLOSE, close_units())
    hi_, lo_ = F.shiftright("_u", 26), F.col("_u").bitwiseAND(F.lit((1 << 26) - 1))
    b = bars.withColumn("_u", units).withColumns({
        "_s": F.sum("_u").over(frame),
        "_hh": F.sum(hi_ * hi_).over(frame),
        "_hl": F.sum(F.lit(2) * hi_ * lo_).over(frame),
        "_ll": F.sum(lo_ * lo_).over(frame)})
    q = (F.col("_hh").cast(EXACT) * F.lit(1 << 52) + F.col("_hl").cast(EXACT) * F.lit(1 << 26)
         + F.col("_ll").cast(EXACT))
    ok = full_frame("close", n)
    b = b.withColumn("_exact", full_frame("_u", n)).withColumn("_d", F.when(F.col("_exact"), F.lit(n) * q - F.col("_s").cast(EXACT) * F.col("_s").cast(EXACT)))
    s_, d = F.col("_s").cast(EXACT), F.col("_d")
    mean, spread = F.avg("close").over(frame), F.lit(k) * F.stddev_pop("close").over(frame)
    b = b.withColumns({"upper": F.when(F.col("_exact"), _exact_band_cents(s_, d, n, k, 1))
                       .when(ok, round_half_even(mean + spread, 2)),
                       "lower": F.when(F.col("_exact"), _exact_band_cents(s_, d, n, k, -1))
                       .when(ok, round_half_even(mean - spread, 2))})
    u, lo = F.col("upper"), F.col("lower")
    # The share of the band is taken first, then scaled to percent, and the
    # double is rounded half-even by its exact binary value.
    pos = F.when(u == lo, F.lit(50.0)).otherwise(
        round_double_exact((F.col("close") - lo) / (u - lo) * F.lit(100.0), 1))
    return b.withColumn("position", F.when(ok, pos)).drop("_u", "_s", "_hh", "_hl", "_ll", "_d", "_exact")


def ma_signals(bars: DataFrame, periods=None) -> DataFrame:
    """For each period with enough history: the rounded mean close, a
    bullish/bearish reading of the close against it and the distance in
    percent; kept as an array of the periods present."""
    periods = periods or config.MA_PERIODS
    # One running sum each serves all periods: the last n bars are a difference.
    so_far = W().rowsBetween(Window.unboundedPreceding, 0)
    whole = F.floor("close")
    fraction = F.round((F.col("close") - whole) * F.lit(float(PRICE_UNITS))).cast("long")
    b = bars.withColumns({"_whole": F.sum(whole).over(so_far), "_fraction": F.sum(fraction).over(so_far),
                          "_closes": F.count("close").over(so_far)})
    last = lambda c, n: F.col(c) - F.coalesce(F.lag(c, n).over(W()), F.lit(0))
    b = b.withColumns({f"{c}{n}": last(c, n) for c in ("_whole", "_fraction", "_closes") for n in periods})
    b = b.withColumns({f"_mean{n}": half_even_cents(F.col(f"_whole{n}"), F.col(f"_fraction{n}"), n) for n in periods})
    items = []
    for n in periods:
        value = F.col(f"_mean{n}")
        item = F.struct(F.lit(n).alias("period"), value.alias("value"),
                        F.when(F.col("close") > value, "Bullish").otherwise("Bearish").alias("signal"),
                        round_half_even(F.lit(100.0) * (F.col("close") - value) / value, 2)
                        .alias("distance_pct"))
        items.append(F.when(F.col(f"_closes{n}") == n, item))
    return b.select(*bars.columns, F.array_compact(F.array(*items)).alias("ma_signals"))


def ma_cross(bars: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    # fast mean > slow mean, compared exactly as slow * sum_fast > fast * sum_slow
    state = F.when(close_sum_units(fast) * F.lit(slow) > close_sum_units(slow) * F.lit(fast),
                   "bullish").otherwise("bearish")
    return bars.withColumn("cross", F.when(full_frame("close", slow), state))


def support_resistance(bars: DataFrame, n: int = 20) -> DataFrame:
    frame = trailing(W(), n)
    ok = full_frame("high", n) & full_frame("low", n) & full_frame("close", n)
    r2, s2 = F.max("high").over(frame), F.min("low").over(frame)
    b = bars.withColumns({
        "resistance_2": F.when(ok, round_half_even(r2, 2)),
        "resistance_1": F.when(ok, round_half_even(exact_percentile("high", 0.75, n), 2).cast("double")),
        "support_1": F.when(ok, round_half_even(exact_percentile("low", 0.25, n), 2).cast("double")),
        "support_2": F.when(ok, round_half_even(s2, 2)),
    })
    total = (F.col("resistance_2").cast(PRICE_DECIMAL) + F.col("support_2").cast(PRICE_DECIMAL)
             + F.col("close").cast(PRICE_DECIMAL))
    return b.withColumn("pivot", round_half_even(total / F.lit(3), 2).cast("double"))


def snapshot_returns(bars: DataFrame) -> DataFrame:
    """Percent returns over 1, 5 and 20 bars (0 without enough history) and
    the 14-bar ATR with its percent of the close."""
    n = row_count()

    def pct(k):
        return (F.col("close") - lag("close", k)) / lag("close", k) * F.lit(100.0)

    pc = lag("close")
    tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc))
    b = bars.withColumns({
        "ret1": pct(1),
        "ret5": F.when(n > 6, pct(5)).otherwise(F.lit(0.0)),
        "ret20": F.when(n > 21, pct(20)).otherwise(F.lit(0.0)),
        "_tr": tr,
    })
    frame = trailing(W(), 14)
    b = b.withColumn("atr", F.when((n > 14) & (F.count("_tr").over(frame) == 14),
                                   round_half_even(F.avg("_tr").over(frame), 2)))
    return b.withColumn("atr_pct", round_half_even(F.col("atr") / F.col("close") * F.lit(100.0), 2)).drop("_tr")


def _pattern(cond: Column, name: Column, side: str, strength: int) -> Column:
    return F.when(cond, F.struct(name.alias("name"), F.lit(side).alias("side"),
                                 F.lit(strength).alias("strength")))


def chart_patterns(bars: DataFrame) -> DataFrame:
    """Named patterns of the recent bars, in a fixed order, each with a side
    and strength. Needs the snapshot RSI-14 column."""
    c, n = F.col("close"), row_count()
    c4, c9 = lag("close", 4), lag("close", 9)
    prev19 = W().rowsBetween(-19, -1)
    ma20 = F.avg("close").over(trailing(W(), 20))
    dist = (c - ma20) / ma20 * F.lit(100.0)
    dist_txt = F.format_string("%+.1f", round_half_even(dist, 1))
    rsi = F.col("rsi_14")
    items = [
        _pattern((n >= 10) & (c > c4) & (c4 > c9), F.lit("Higher Highs"), "bullish", 75),
        _pattern((n >= 10) & (c < c4) & (c4 < c9), F.lit("Lower Lows"), "bearish", 75),
        _pattern((n >= 20) & (c > F.max("high").over(prev19)), F.lit("20-Day Breakout"), "bullish", 80),
        _pattern((n >= 20) & (c < F.min("low").over(prev19)), F.lit("20-Day Breakdown"), "bearish", 80),
        _pattern((n >= 20) & (dist > 3), F.concat(F.lit("Extended Above MA20 ("), dist_txt, F.lit("%)")),
                 "bearish", 60),
        _pattern((n >= 20) & (dist < -3), F.concat(F.lit("Extended Below MA20 ("), dist_txt, F.lit("%)")),
                 "bullish", 60),
        _pattern(rsi > 70, F.lit("RSI Overbought"), "bearish", 55),
        _pattern(rsi < 30, F.lit("RSI Oversold"), "bullish", 55),
    ]
    return bars.withColumn("patterns", F.array_compact(F.array(*items)).cast(f"array<{PATTERN}>"))


CONTEXT_SYMBOLS = ["dxy", "vix", "spx", "crude_oil", "silver_spot"]


def cross_asset_context(rows: DataFrame, bars: DataFrame,
                        symbols: list[str] | None = None) -> DataFrame:
    """For each row (symbol, date, close), the latest bar of each context
    series dated on or before the row's date and the bar before it.

    Context bars are pivoted to one row per date, then spread over every
    calendar day by carrying the latest bar forward; an equi-join on date then
    answers the as-of lookup. That table is bounded by the calendar.
    """
    symbols = symbols or CONTEXT_SYMBOLS
    w = Window.partitionBy("symbol").orderBy("date")
    ctx = (bars.filter(F.col("symbol").isin(symbols))
           .select("symbol", "date", F.struct(F.col("close").alias("c"),
                                              F.lag("close").over(w).alias("p")).alias("bar")))
    wide = ctx.groupBy("date").pivot("symbol", symbols).agg(F.first("bar"))
    span = bars.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    dw = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    dense = days.join(wide, "date", "left").select(
        "date", *[F.last(s, ignorenulls=True).over(dw).alias(s) for s in symbols])
    j = rows.join(F.broadcast(dense), "date", "left")

    def pct(s):
        return F.coalesce(F.lit(100.0) * ret(F.col(f"{s}.c"), F.col(f"{s}.p")), F.lit(0.0))

    silver = F.col("silver_spot.c")
    return j.select(
        *rows.columns,
        pct("dxy").alias("dxy_ch"),
        F.coalesce(F.col("vix.c"), F.lit(20.0)).alias("vix"),
        F.coalesce(F.col("vix.c") - F.col("vix.p"), F.lit(0.0)).alias("vix_ch"),
        pct("spx").alias("spx_r"),
        pct("crude_oil").alias("oil_r"),
        pct("silver_spot").alias("silver_r"),
        F.when(silver > 0, round_half_even(F.col("close") / silver, 1)).otherwise(F.lit(0.0))
        .alias("price_ratio"))


def snapshot_regime(df: DataFrame) -> DataFrame:
    """Named regime from cross-asset moves, momentum and volatility, in
    percent units; the first matching rule wins."""
    c = F.col
    regime = (F.when((c("vix_ch") > 2) & (c("spx_r") < -0.5), "Risk-Off / Flight to Safety")
               .when(F.abs(c("dxy_ch")) > 0.3, "USD-Dominant")
               .when(c("ret20") > 5, "Trend / Momentum")
               .when(c("oil_r") > 1.5, "Inflation Hedge")
               .when((F.abs(c("ret5")) < 1) & (c("atr_pct") < 1), "Low Vol / Range-Bound")
               .otherwise("Mixed / Transitional"))
    return df.withColumn("regime", regime)


def rule_score(df: DataFrame) -> DataFrame:
    """The 1-10 rule score: adjustments for RSI, moving averages, MACD,
    momentum, dollar, volatility, equities, patterns and band position, in
    that order, clipped to [1, 10]. ``score`` is unrounded, ``daily_bias``
    rounded to one place."""
    c = F.col
    rsi = c("rsi_14")
    ma = c("ma_signals")
    n_bull = F.size(F.filter(ma, lambda m: m["signal"] == "Bullish"))
    n_bear = F.size(F.filter(ma, lambda m: m["signal"] == "Bearish"))
    steps = [
        F.when(rsi > 70, -0.8).when(rsi < 30, 0.8).otherwise(0.0),
        (n_bull - n_bear) * F.lit(0.25),
        F.when((c("macd") > 0) & (c("macd") > c("macd_prev")), 0.4)
         .when((c("macd") < 0) & (c("macd") < c("macd_prev")), -0.4).otherwise(0.0),
        F.when(c("ret5") > 2, 0.7).when(c("ret5") > 0, 0.2).when(c("ret5") < -2, -0.7)
         .when(c("ret5") < 0, -0.2).otherwise(0.0),
        F.when(c("dxy_ch") < -0.3, 0.6).when(c("dxy_ch") > 0.3, -0.6).otherwise(0.0),
        F.when(c("vix_ch") > 2, 0.5).when(c("vix_ch") < -2, -0.4).otherwise(0.0),
        F.when(c("spx_r") < -1, 0.5).when(c("spx_r") > 1, -0.3).otherwise(0.0),
    ]
    score = F.lit(5.0)
    for s in steps:
        score = score + s
    score = F.aggregate(c("patterns"), score, lambda acc, p: acc + F.when(
        p["side"] == "bullish", p["strength"] / F.lit(250.0)).otherwise(-p["strength"] / F.lit(250.0)))
    pos = c("position")
    score = score + F.when(pos > 90, -0.3).when(pos < 10, 0.3).otherwise(0.0)
    df = df.withColumn("score", F.least(F.greatest(score, F.lit(1.0)), F.lit(10.0)))
    return df.withColumn("daily_bias", round_half_even("score", 1))


def weekly_bias(df: DataFrame) -> DataFrame:
    s = F.col("score")
    ws = clip(s + F.col("ret5") * F.lit(0.15), 1.0, 10.0)
    prob = F.least(F.greatest((s * 8 + 8).cast("int"), F.lit(25)), F.lit(85))
    conf = F.least(F.greatest((F.abs(s - 5) * 14 + 35).cast("int"), F.lit(20)), F.lit(90))
    return df.withColumns({"ws": ws, "weekly_bias": round_half_even(ws, 1),
                           "weekly_probability": prob, "weekly_confidence": conf})


def next_weekdays(d: Column, n: int = 5) -> Column:
    """The n weekdays after d (a Friday gives Monday to Friday)."""
    days = F.sequence(F.date_add(d, 1), F.date_add(d, n + 4))
    return F.slice(F.filter(days, lambda x: ~F.dayofweek(x).isin(1, 7)), 1, n)


def five_day_forecast(df: DataFrame) -> DataFrame:
    """Five weekday forecasts of bias, expected move, price target and
    confidence from the weekly bias, the 4-bar trend and RSI extremes."""
    c = F.col
    n = row_count()
    trend = F.when(n > 5, (c("close") - lag("close", 4)) / lag("close", 4)).otherwise(F.lit(0.0))
    df = df.withColumn("_trend", trend)
    rsi = c("rsi_14")

    def move(i):
        base = c("_trend") * F.lit(0.3) + (F.lit(5.0) - c("ws")) * F.lit(0.001) * F.lit(1 + i * 0.1)
        adj = F.when(rsi > 70, -0.003 * (i + 1)).when(rsi < 30, 0.003 * (i + 1)).otherwise(0.0)
        return base + adj

    moves = F.array(*[move(i) for i in range(5)])
    dates = next_weekdays(c("date"))
    df = df.withColumns({"_moves": moves, "_dates": dates})
    fc = F.transform(F.sequence(F.lit(0), F.lit(4)), lambda i: F.struct(
        F.element_at(c("_dates"), i + 1).alias("date"),
        round_half_even(clip(c("ws") + F.element_at(c("_moves"), i + 1) * F.lit(200.0), 1.0, 10.0), 1)
        .alias("bias"),
        round_half_even(F.element_at(c("_moves"), i + 1) * F.lit(100.0), 2).alias("expected_move_pct"),
        round_half_even(c("close") * (F.lit(1.0) + F.aggregate(
            F.slice(c("_moves"), 1, i + 1), F.lit(0.0), lambda a, m: a + m * F.lit(100.0)) / F.lit(100.0)), 2)
        .alias("price_target"),
        F.greatest(F.lit(25), (F.lit(70) - i * 8)).alias("confidence")))
    return df.withColumn("five_day_forecast", fc).drop("_trend", "_moves", "_dates")


def _driver(cond: Column, name: Column, impact: Column) -> Column:
    return F.when(cond, F.struct(name.alias("name"),
                                 F.least(impact.cast("int"), F.lit(99)).cast("double").alias("impact")))


def _fmt(pattern: str, *cols: Column) -> Column:
    return F.format_string(pattern, *cols)


def rule_drivers(df: DataFrame, n: int = 8) -> DataFrame:
    """Bullish and bearish rule drivers with impact scores, patterns after
    them at their strength; the top n per side by impact, ties in rule
    order. Sorting a short array inside each row needs no shuffle."""
    c = F.col
    dxy, vix, vch, r5, spx, oil, macd = (c("dxy_ch"), c("vix"), c("vix_ch"), c("ret5"), c("spx_r"),
                                         c("oil_r"), c("macd"))

    def r2(x):
        return round_half_even(x, 2)

    bull = [
        _driver(dxy < 0, _fmt("USD weakness (DXY %+.2f%%)", r2(dxy)), F.abs(dxy) * 70 + 40),
        _driver(vch > 0, _fmt("VIX rising (%.1f, %+.1f)", round_half_even(vix, 1), round_half_even(vch, 1)),
                vch * 12 + 42),
        _driver(r5 > 0, _fmt("5d momentum +(%+.2f%%)", r2(r5)), r5 * 14 + 42),
        _driver(spx < 0, _fmt("Equities falling (SPX %+.2f%%)", r2(spx)), F.abs(spx) * 22 + 32),
        _driver(c("state") == "Bullish", _fmt("MACD bullish (%+.1f)", round_half_even(macd, 1)),
                F.abs(macd) * 1.5 + 38),
        _driver(oil > 0.5, _fmt("Oil rising (%+.2f%%)", r2(oil)), oil * 10 + 32),
    ]
    bear = [
        _driver(dxy >= 0, _fmt("USD strength (DXY %+.2f%%)", r2(dxy)), F.abs(dxy) * 70 + 30),
        _driver(vch <= 0, _fmt("VIX declining (%.1f, %+.1f)", round_half_even(vix, 1), round_half_even(vch, 1)),
                F.abs(vch) * 10 + 28),
        _driver(r5 <= 0, _fmt("5d momentum -(%+.2f%%)", r2(r5)), F.abs(r5) * 14 + 32),
        _driver(spx >= 0, _fmt("Equities rising (SPX %+.2f%%)", r2(spx)), spx * 14 + 22),
        _driver(c("state") != "Bullish", _fmt("MACD bearish (%+.1f)", round_half_even(macd, 1)),
                F.abs(macd) * 1.5 + 28),
        _driver(oil < -0.5, _fmt("Oil falling (%+.2f%%)", r2(oil)), F.abs(oil) * 8 + 22),
    ]

    def side(rules, name):
        pats = F.transform(F.filter(c("patterns"), lambda p: p["side"] == name),
                           lambda p: F.struct(p["name"].alias("name"),
                                              p["strength"].cast("double").alias("impact")))
        allr = F.concat(F.array_compact(F.array(*rules)).cast(f"array<{DRIVER}>"), pats)
        idx = F.transform(allr, lambda d, i: F.struct(i.alias("i"), d.alias("d")))
        ranked = F.array_sort(idx, lambda a, b: F.when(a["d"]["impact"] > b["d"]["impact"], -1)
                              .when(a["d"]["impact"] < b["d"]["impact"], 1).otherwise(a["i"] - b["i"]))
        return F.transform(F.slice(ranked, 1, n), lambda e: e["d"])

    return df.withColumns({"bullish_drivers": side(bull, "bullish"),
                           "bearish_drivers": side(bear, "bearish")})


def indicator_pass(bars: DataFrame) -> DataFrame:
    """Every per-symbol window the snapshot needs, in one pass."""
    b = snapshot_rsi(bars)
    b = macd_state(b)
    b = bollinger(b)
    b = ma_signals(b)
    b = ma_cross(b)
    b = support_resistance(b)
    b = snapshot_returns(b)
    b = chart_patterns(b)
    return b.withColumn("_bars", row_count())


def score_snapshot(df: DataFrame) -> DataFrame:
    """Regime, rule score, weekly bias, forecast and drivers of rows that
    already carry the indicators and the cross-asset context."""
    return rule_drivers(five_day_forecast(weekly_bias(rule_score(snapshot_regime(df)))))


def technical_snapshot(bars: DataFrame, instruments: DataFrame,
                       min_bars: int = config.SNAPSHOT_MIN_BARS) -> DataFrame:
    """The nested snapshot record of every target instrument and bar."""
    targets = instruments.filter(F.col("role") == "target").select("symbol")
    t = bars.join(targets, "symbol", "left_semi")
    ind = indicator_pass(t).filter(F.col("_bars") >= min_bars)
    scored = score_snapshot(cross_asset_context(ind, bars))
    c = F.col
    return scored.select(
        "symbol", "date",
        F.struct(*[round_half_even(x, 2).alias(x) for x in ("open", "high", "low", "close")]).alias("price"),
        "daily_bias", round_half_even("ret1", 2).alias("daily_move_pct"),
        "weekly_bias", round_half_even("ret5", 2).alias("weekly_move_pct"),
        "weekly_probability", "weekly_confidence", "regime",
        "bullish_drivers", "bearish_drivers",
        F.struct(round_half_even("dxy_ch", 2).alias("dxy_change"), round_half_even("vix", 1).alias("vix"),
                 round_half_even("vix_ch", 2).alias("vix_change"), round_half_even("spx_r", 2).alias("spx_return"),
                 round_half_even("oil_r", 2).alias("oil_return"),
                 round_half_even("silver_r", 2).alias("silver_return"),
                 c("price_ratio").alias("gold_silver_ratio")).alias("context"),
        "rsi_14", "rsi_7",
        F.struct(c("macd").alias("value"), c("state").alias("signal"), c("macd_prev").alias("prev"))
        .alias("macd"),
        "atr", "atr_pct",
        F.struct("upper", "lower", "position").alias("bollinger"),
        "ma_signals", "cross",
        F.struct("resistance_1", "resistance_2", "support_1", "support_2", "pivot")
        .alias("support_resistance"),
        "patterns", "five_day_forecast",
        F.struct(round_half_even("ret1", 2).alias("d1"), round_half_even("ret5", 2).alias("d5"),
                 round_half_even("ret20", 2).alias("d20")).alias("returns"))
