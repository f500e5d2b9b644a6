"""Signal and backtest analytics: expected changes, signals, per-hour profit,
summaries, equity curves, threshold sweeps, trade legs.

Threshold sweeps are one pass over the data: each row is placed in the bucket
of the largest threshold it clears, and per-threshold totals are suffix sums
over at most ``n_thresholds + 1`` buckets per symbol, instead of one copy of
the data per threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipwise.functions.exprs import is_jpy
from pipwise.functions.sequence import carry_last, linear_scan, month_bucket, ordered, previous_row

# One pip in price units, the fixed cost per trade in pips (spread and commission, before
# slippage), and the position size used when the symbol configuration gives none.
PIP = 1e-4
BASE_COST_PIPS = 0.4
DEFAULT_POSITION = 100000


def backtest_frame(masked: DataFrame, predictions: DataFrame, base: str = "close") -> DataFrame:
    """Per symbol in ts order (bars after the stale mask, with the predictions made at
    each bar: ``symbol, ts, prediction, scale``): the change expected for this bar is the
    previous bar's ``base + prediction * scale`` minus this bar's open, and the actual
    change is close minus open. Nulls become 0; JPY pairs are divided by 100 (pips)."""
    p = predictions.select("symbol", "ts", "prediction", "scale")
    d = masked.select("symbol", "ts", "open", "close").join(p, ["symbol", "ts"], "left") \
        .withColumn("_lvl", F.col(base) + F.col("prediction") * F.col("scale"))
    d = previous_row(d, ["symbol"], ["ts"], month_bucket("ts"), ["_lvl"], prefix="prev")
    d = d.withColumn("_lvl", F.col("prev_lvl"))
    pip_scale = F.when(is_jpy("symbol"), F.lit(100.0)).otherwise(F.lit(1.0))
    exp = F.coalesce(F.col("_lvl") - F.col("open"), F.lit(0.0)) / pip_scale
    act = F.coalesce(F.col("close") - F.col("open"), F.lit(0.0)) / pip_scale
    return d.select("symbol", "ts", exp.alias("expected"), act.alias("actual"))


def pnl(expected: Column, actual: Column, thresh, slip) -> Column:
    """``actual*sign(expected) - 1e-4 (0.4 + slip)``, or 0 when ``|expected| < 1e-4 thresh``."""
    th = thresh if isinstance(thresh, Column) else F.lit(float(thresh))
    sl = slip if isinstance(slip, Column) else F.lit(float(slip))
    return F.when(F.abs(expected) < th * PIP, F.lit(0.0)) \
        .otherwise(actual * F.signum(expected) - F.lit(PIP) * (F.lit(BASE_COST_PIPS) + sl))


def backtest_pnl(bt: DataFrame, thresh: float = 2.5, slip: float = 0.3) -> DataFrame:
    return bt.select("symbol", "ts", "expected", "actual",
                     pnl(F.col("expected"), F.col("actual"), thresh, slip).alias("pnl"))


def backtest_summary(p: DataFrame) -> DataFrame:
    taken = F.col("pnl") != 0
    agree = F.signum("expected") * F.signum("actual")
    return p.groupBy("symbol").agg(F.sum("pnl").alias("total_pnl"), F.count_if(taken).alias("trades"),
                                   F.avg(F.when(taken, agree)).alias("hit"))


def equity_curves(bt: DataFrame, thresholds: Sequence[float] = (1.5, 2.0, 2.5),
                  slips: Sequence[float] = (0.1, 0.3, 0.5)) -> DataFrame:
    """Running profit per symbol for each threshold and slippage, in ts order."""
    grid = F.array(*[F.struct(F.lit(float(t)).alias("thresh"), F.lit(float(s)).alias("slip"))
                     for t in thresholds for s in slips])
    d = ordered(bt.select("symbol", "ts", "expected", "actual")).select(
        "symbol", "ts", "pos", "expected", "actual", F.explode(grid).alias("_g"))
    d = d.select("symbol", "ts", "pos", F.col("_g.thresh").alias("thresh"), F.col("_g.slip").alias("slip"),
                 pnl(F.col("expected"), F.col("actual"), F.col("_g.thresh"), F.col("_g.slip")).alias("pnl"))
    d = linear_scan(d, ["symbol", "thresh", "slip"], [("equity", F.col("pnl"), 1.0)])
    return d.select("symbol", "thresh", "slip", "ts", "equity")


def sweep_thresholds(lower: float = 1.0, upper: float = 5.0, n_checks: int = 101) -> list[float]:
    step = (upper - lower) / (n_checks - 1)
    return [lower + step * j for j in range(n_checks)]


def threshold_sweep(bt: DataFrame, lower: float = 1.0, upper: float = 5.0, n_checks: int = 101,
                    slips: Sequence[float] = (0.3, 0.5)) -> DataFrame:
    """Per symbol, threshold and slippage: total profit, profitable-trade count and the
    mean over taken trades, plus the sample deviation of ``expected``; one pass.

    A row trades at threshold j iff ``|expected| >= 1e-4 * t_j``; thresholds rise with j,
    so each row only needs its largest such j. Totals at j are sums over rows whose
    largest index is at least j.
    """
    step = (upper - lower) / (n_checks - 1)
    e, a = F.col("expected"), F.col("actual")
    mag = F.abs(e) / F.lit(PIP)
    guess = F.least(F.lit(n_checks - 1), F.floor((mag - F.lit(lower)) / F.lit(step))).cast("int")

    def t_of(j: Column) -> Column:
        return F.lit(lower) + F.lit(step) * j

    # Correct the estimate by the exact test used in the definition.
    j0 = F.greatest(F.lit(-1), guess)

    def clears(j: Column) -> Column:
        return (j >= 0) & (j < n_checks) & ~(F.abs(e) < t_of(j) * F.lit(PIP))

    j1 = F.when(clears(j0 + 1), j0 + 1).when(clears(j0), j0).otherwise(j0 - 1)
    gain = a * F.signum(e)
    trades = F.col("_j") >= 0
    aggs = [F.count_if(trades).alias("_cnt"), F.sum(F.when(trades, gain)).alias("_gain"),
            F.count(F.lit(1)).alias("_rows"), F.sum(e).alias("_s1"), F.sum(e * e).alias("_s2")]
    for k, s in enumerate(slips):
        cost = F.lit(PIP) * (F.lit(BASE_COST_PIPS) + F.lit(float(s)))
        aggs.append(F.count_if(trades & (gain - cost == 0)).alias(f"_zero{k}"))
    # One pass over the rows: a few sums per (symbol, largest threshold index cleared).
    per = bt.withColumn("_j", j1).groupBy("symbol", "_j").agg(*aggs)
    n, s1, s2 = F.sum("_rows"), F.sum("_s1"), F.sum("_s2")
    sd = per.groupBy("symbol").agg(F.when(
        n > 1, F.sqrt(F.greatest(F.lit(0.0), F.try_divide(s2 - s1 * s1 / n, n - 1)))).alias("expected_sd"))
    grid = per.select("symbol").distinct().crossJoin(
        F.broadcast(bt.sparkSession.range(n_checks).select(F.col("id").cast("int").alias("_j"))))
    full = grid.join(per.filter(F.col("_j") >= 0), ["symbol", "_j"], "left") \
        .na.fill(0, ["_cnt", "_gain"] + [f"_zero{k}" for k in range(len(slips))])
    w = Window.partitionBy("symbol").orderBy(F.col("_j").desc()).rowsBetween(Window.unboundedPreceding, 0)
    full = full.select("symbol", "_j", F.sum("_cnt").over(w).alias("_n"), F.sum("_gain").over(w).alias("_g"),
                       *[F.sum(f"_zero{k}").over(w).alias(f"_z{k}") for k in range(len(slips))])
    rows = []
    for k, s in enumerate(slips):
        cost = PIP * (BASE_COST_PIPS + s)
        total = F.col("_g") - F.col("_n") * F.lit(cost)
        trades = F.col("_n") - F.col(f"_z{k}")
        rows.append(full.select("symbol", t_of(F.col("_j")).alias("thresh"), F.lit(float(s)).alias("slip"),
                                total.alias("_total"), trades.alias("trades")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.join(sd, "symbol")


def threshold_sweep_total(bt: DataFrame, **kw) -> DataFrame:
    s = threshold_sweep(bt, **kw)
    return s.select("symbol", "thresh", "slip", (100 * F.col("_total")).alias("total"), "expected_sd")


def threshold_sweep_mean(bt: DataFrame, **kw) -> DataFrame:
    s = threshold_sweep(bt, **kw)
    mean = F.when(F.col("trades") > 0, 10000 * F.col("_total") / F.col("trades"))
    return s.select("symbol", "thresh", "slip", mean.alias("mean_return"), F.col("trades").cast("long"))


def expected_change(eh: DataFrame, predictions: DataFrame, base: str = "mid", current: str = "close") -> DataFrame:
    """Expected price change per symbol hour: ``base + prediction * scale - current``,
    from a model's scaled prediction (``symbol, ts, prediction, scale``); null when any
    term is null."""
    p = predictions.select("symbol", "ts", "prediction", "scale")
    d = eh.select("symbol", "ts", base, current).join(p, ["symbol", "ts"], "left")
    e = F.col(base) + F.col("prediction") * F.col("scale") - F.col(current)
    return d.select("symbol", "ts", e.alias("expected"))


def trade_signal(changes: DataFrame, pips: float = 2.5) -> DataFrame:
    """BUY at or above the pip threshold, SELL at or below its negative, else WAIT."""
    th = F.when(is_jpy("symbol"), F.lit(pips * 1e-2)).otherwise(F.lit(pips * PIP))
    e = F.col("expected")
    sig = F.when(e >= th, F.lit("BUY")).when(e <= -th, F.lit("SELL")).otherwise(F.lit("WAIT"))
    return changes.select("symbol", "ts", "expected", sig.alias("signal"))


def signal_to_trades(signals: DataFrame, sizes: DataFrame) -> DataFrame:
    """Trade legs and resulting position per symbol from a signal series, starting flat.

    The position after any row is set by the last non-WAIT signal so far, so it is a
    carried fill; a row's legs depend only on the previous position and its signal.
    """
    s = signals.select("symbol", "ts", "signal")
    d = carry_last(s, ["symbol"], ["ts"], month_bucket("ts"),
                   {"_state": F.when(F.col("signal").isin("BUY", "SELL"), F.col("signal"))}, previous=True)
    d = d.withColumnRenamed("prev__state", "_prev")
    size_tab = sizes.select("symbol", F.col("position_size").alias("_size"))
    d = d.join(size_tab, "symbol", "left").withColumn("_size", F.coalesce("_size", F.lit(DEFAULT_POSITION)))
    sig, prev, size = F.col("signal"), F.col("_prev"), F.col("_size")
    sgn = F.when(sig == "BUY", F.lit(1)).otherwise(F.lit(-1))
    open_leg = F.struct(F.lit(1).alias("leg"), (sgn * size).alias("qty"), (sgn * size).alias("position"))
    close_leg = F.struct(F.lit(1).alias("leg"), (sgn * size).alias("qty"), F.lit(0).cast("long").alias("position"))
    second = F.struct(F.lit(2).alias("leg"), (sgn * size).alias("qty"), (sgn * size).alias("position"))
    legs = F.when(~sig.isin("BUY", "SELL"), F.array().cast("array<struct<leg:int,qty:bigint,position:bigint>>")) \
        .when(prev.isNull(), F.array(open_leg)) \
        .when(prev == sig, F.array().cast("array<struct<leg:int,qty:bigint,position:bigint>>")) \
        .otherwise(F.array(close_leg, second))
    out = d.select("symbol", "ts", F.explode(legs).alias("_l"))
    return out.select("symbol", "ts", F.col("_l.leg").cast("int").alias("leg"), F.col("_l.qty").cast("long").alias("qty"),
                      F.col("_l.position").cast("long").alias("position"))


def prediction_outcomes(r: DataFrame, log: DataFrame, cost_pips: float = 0.7, thresh_pips: float = 2.5) -> DataFrame:
    """Score each logged prediction (``symbol, ts, prediction``: the change expected over
    the next hour) against the hourly bar that follows it; no following bar, no outcome."""
    d = r.select("symbol", "ts", "close").join(log.select("symbol", "ts", "prediction"), ["symbol", "ts"])
    nxt = r.select("symbol", (F.col("ts") - F.expr("INTERVAL 1 HOUR")).alias("ts"),
                   F.col("open").alias("_on"), F.col("close").alias("_cn"))
    j = d.join(nxt, ["symbol", "ts"])
    exp = F.col("close") + F.col("prediction") - F.col("_on")
    act = F.col("_cn") - F.col("_on")
    out = j.select("symbol", "ts", exp.alias("expected"), act.alias("actual"))
    pn = F.when(F.abs("expected") < F.lit(thresh_pips * PIP), F.lit(0.0)) \
        .otherwise(F.col("actual") * F.signum("expected") - F.lit(cost_pips * PIP))
    return out.withColumn("pnl", pn)


def signal_outcomes(signals: DataFrame, hours: DataFrame, cost_pips: float = 0.7) -> DataFrame:
    """Profit of following each signal for the hour after it, and each symbol's running total.

    ``hours`` holds the hour bars that the market then gave. A signal is scored by the bar that starts
    exactly one hour after it and by no later one. Without that bar a BUY or SELL has a null profit, which
    counts as 0 in the total.
    """
    following = hours.select("symbol", (F.col("ts") - F.expr("INTERVAL 1 HOUR")).alias("ts"),
                             ((F.col("close") - F.col("open")) / F.when(is_jpy("symbol"), 100.0).otherwise(1.0)).alias("actual"))
    d = signals.select("symbol", "ts", "signal").join(following, ["symbol", "ts"], "left")
    cost = F.lit(cost_pips * PIP)
    d = d.withColumn("pnl", F.when(F.col("signal") == "BUY", F.col("actual") - cost).when(F.col("signal") == "SELL", -F.col("actual") - cost).otherwise(0.0))
    d = linear_scan(ordered(d), ["symbol"], [("total_pnl", F.coalesce("pnl", F.lit(0.0)), 1.0)])
    return d.select("symbol", "ts", "signal", "actual", "pnl", "total_pnl")


def regression_metrics(target: DataFrame, predictions: DataFrame) -> DataFrame:
    """Forecasts (``symbol, ts, prediction``) scored against the target ``y`` per symbol:
    MAE, R squared against the population variance of ``y``, rows used."""
    d = target.select("symbol", "ts", "y").join(
        predictions.select("symbol", "ts", F.col("prediction").alias("_p")), ["symbol", "ts"])
    u = d.filter(F.col("y").isNotNull() & F.col("_p").isNotNull())
    e = F.col("y") - F.col("_p")
    g = u.groupBy("symbol").agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("_mse"),
                                F.var_pop("y").alias("_var"), F.count(F.lit(1)).alias("n"))
    return g.select("symbol", "mae", F.when(F.col("_var") != 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"), "n")
