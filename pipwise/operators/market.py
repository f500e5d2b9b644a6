"""Market-message operators: trade tape, top of book, quote changes, depth, options.

Tick tables are the largest and most skewed (one instrument can carry a large
share of all messages). Every "latest value so far" is a bucketed carried fill
(:func:`carry_last`); comparisons with the previous message read the same fill as
of that message, so no instrument's message history is processed by one task and
the messages are shuffled once.
Final-state views are aggregates with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.functions.sequence import carry_last, micros_bucket

# Tick fields by code.
BID_SIZE, BID, ASK, ASK_SIZE, LAST, LAST_SIZE, VOLUME = 0, 1, 2, 3, 4, 5, 8
LAST_TIME, TRADE_PRINT = 45, 48
QUOTE_FIELDS = [BID_SIZE, BID, ASK, ASK_SIZE, LAST, LAST_SIZE, VOLUME, LAST_TIME]
# Default bucket width for message-level fills: one minute of messages per task slice.
TICK_BUCKET_SECONDS = 60
# Option model values at or above this mean "not computed".
NOT_COMPUTED = 1e9


def tick_bucket(ts: str = "ts", seconds: int = TICK_BUCKET_SECONDS) -> Column:
    return micros_bucket(ts, seconds)


def _num(c: Column) -> Column:
    """The number that a text holds; null for other texts and for nan and infinities."""
    v = F.trim(c).try_cast("double")
    return F.when(F.abs(v) < float("inf"), v)


def decode_prints(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode field-48 ``text`` (``price;size;epoch_ms;volume;wap;single``) of ``rows`` into
    typed columns; rows without six parts, or whose first five parts are not all
    numbers, are dropped. ``keep`` lists extra columns carried along."""
    keep = keep or []
    parts = F.split(F.col("text"), ";")
    p = rows.filter(F.col("field") == TRADE_PRINT).select("seq", "con_id", "ts", *keep, parts.alias("_p"))
    vals = {name: _num(F.col("_p")[i]) for i, name in enumerate(["price", "size", "_ms", "volume", "wap"])}
    p = p.select("seq", "con_id", "ts", *keep, "_p", *[v.alias(k) for k, v in vals.items()])
    ok = (F.size("_p") == 6)
    for k in vals:
        ok = ok & F.col(k).isNotNull()
    p = p.filter(ok)
    print_ts = F.timestamp_micros(F.round(F.col("_ms") * 1000).cast("long"))
    single = F.lower(F.trim(F.col("_p")[5])) == "true"
    return p.select("seq", "con_id", "ts", print_ts.alias("print_ts"), "price", "size", "volume", "wap",
                    single.alias("single"), *keep)


def trade_tape(ticks: DataFrame) -> DataFrame:
    """Decode field-48 prints into typed rows, dropping the unparsable ones."""
    return decode_prints(ticks)


def _sec_types(instruments: DataFrame) -> DataFrame:
    """con_id -> upper-cased security type. Joins to it are left to adaptive execution,
    which broadcasts it after measuring its size and falls back to a sort-merge join."""
    return instruments.select("con_id", F.upper(F.trim("sec_type")).alias("_sec"))


def _quote_updates(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Messages with the value each one sets, per field (null when it sets nothing)."""
    t = ticks.join(_sec_types(instruments), "con_id", "left")
    v, f = F.col("value"), F.col("field")
    ok = v.isNotNull() & (v >= 0)
    side_ok = F.coalesce(F.col("can_auto_execute"), F.lit(False)) | (F.col("_sec") == "OPT")

    def take(code: int, need_side: bool = False) -> Column:
        cond = (f == code) & ok
        if need_side:
            cond = cond & side_ok
        return F.when(cond, v)

    last_time = F.when(f == LAST_TIME, F.timestamp_micros(F.round(_num(F.col("text")) * 1_000_000).cast("long")))
    return t.select("con_id", "ts", "seq", "field", "text",
                    take(BID, True).alias("_bid"), take(ASK, True).alias("_ask"), take(LAST).alias("_last"),
                    take(BID_SIZE).alias("_bid_size"), take(ASK_SIZE).alias("_ask_size"),
                    take(LAST_SIZE).alias("_last_size"), take(VOLUME).alias("_volume"),
                    last_time.alias("_last_trade_ts"))


BOOK_COLS = ["bid", "ask", "last", "bid_size", "ask_size", "last_size", "volume", "last_trade_ts"]


def book_state(ticks: DataFrame, instruments: DataFrame, fields: list[int] | None = None,
               previous: bool = False, bucket_seconds: int = TICK_BUCKET_SECONDS) -> DataFrame:
    """Every message of ``fields`` with each book column's latest accepted value up to it
    (and, with ``previous``, as of the message before it: ``prev_<column>``).

    ``bucket_seconds`` bounds the work of one task to that much time of one instrument;
    lower it when a single instrument is very busy."""
    fields = QUOTE_FIELDS if fields is None else fields
    u = _quote_updates(ticks.filter(F.col("field").isin(fields)), instruments)
    filled = carry_last(u, ["con_id"], ["ts", "seq"], tick_bucket("ts", bucket_seconds),
                        {c: F.col(f"_{c}") for c in BOOK_COLS}, previous=previous)
    return filled.drop(*[f"_{c}" for c in BOOK_COLS])


def top_of_book(ticks: DataFrame, instruments: DataFrame, bucket_seconds: int = TICK_BUCKET_SECONDS) -> DataFrame:
    """One row per quote, size, volume or last-time message with the book as it stands after it."""
    return book_state(ticks, instruments, bucket_seconds=bucket_seconds).select("con_id", "ts", "seq", *BOOK_COLS)


QUOTE = ["bid", "bid_size", "ask", "ask_size"]


def _changed(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return cond


def quote_changes(ticks: DataFrame, instruments: DataFrame, bucket_seconds: int = TICK_BUCKET_SECONDS) -> DataFrame:
    """Book messages after which bid, ask or either size differs (null-safely) from the book
    after the previous message; the first message of an instrument counts when any of the
    four is set. The previous book comes from the same carried fill, so no second pass
    over the messages is needed."""
    b = book_state(ticks, instruments, previous=True, bucket_seconds=bucket_seconds)
    return b.filter(_changed(QUOTE)).select("con_id", "ts", "seq", *QUOTE)


def side_ticks(ticks: DataFrame, instruments: DataFrame, bucket_seconds: int = TICK_BUCKET_SECONDS) -> DataFrame:
    """One row per changed side of each quote change; the first change of an instrument gives
    both. The quote only changes at quote-change rows, so the previous quote change holds
    the book as of the previous message."""
    b = book_state(ticks, instruments, previous=True, bucket_seconds=bucket_seconds).filter(_changed(QUOTE))
    none_before = F.lit(True)
    for c in QUOTE:
        none_before = none_before & F.col(f"prev_{c}").isNull()
    bid, ask = none_before | _changed(["bid", "bid_size"]), none_before | _changed(["ask", "ask_size"])
    legs = F.array(F.when(bid, F.struct(F.lit("Bid").alias("side"), F.col("bid").alias("price"),
                                        F.col("bid_size").alias("size"))),
                   F.when(ask, F.struct(F.lit("Ask").alias("side"), F.col("ask").alias("price"),
                                        F.col("ask_size").alias("size"))))
    out = b.select("con_id", "ts", "seq", F.explode(F.filter(legs, lambda x: x.isNotNull())).alias("_s"))
    return out.select("con_id", "ts", "seq", "_s.side", "_s.price", "_s.size")


def trade_quote_asof(ticks: DataFrame, instruments: DataFrame,
                     bucket_seconds: int = TICK_BUCKET_SECONDS) -> DataFrame:
    """Each decoded print with the bid, ask and sizes in force after its own message.

    Prints are part of the message sequence the book is carried along, so each print
    reads the book at its own position and is decoded in the same pass (no join back)."""
    state = book_state(ticks, instruments, [BID, ASK, BID_SIZE, ASK_SIZE, TRADE_PRINT], bucket_seconds=bucket_seconds)
    tape = decode_prints(state, ["bid", "ask", "bid_size", "ask_size"])
    return tape.select("seq", "con_id", "ts", "price", "size", "bid", "ask", "bid_size", "ask_size")


def depth_book(depth: DataFrame) -> DataFrame:
    """Final book: each (instrument, side, level) holds its latest message; nothing shifts."""
    latest = F.max_by(F.struct("price", "size", "ts"), F.struct("ts", "seq"))
    g = depth.groupBy("con_id", "side", "position").agg(latest.alias("_l"))
    return g.select("con_id", "side", "position", "_l.price", "_l.size", "_l.ts")


def _latest(value: Column, cond: Column) -> Column:
    return F.max_by(value, F.when(cond, F.struct("ts", "seq")))


def option_stats(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Latest implied volatility, open interest and option volume per option contract."""
    opts = (instruments.filter(F.upper(F.trim("sec_type")) == "OPT")
                       .select("con_id", F.upper(F.trim("option_right")).alias("_right")))
    # Every option with a message of any field gets a row.
    t = ticks.join(opts, "con_id")
    ok = F.col("value").isNotNull() & (F.col("value") >= 0)
    f = F.col("field")
    g = t.groupBy("con_id", "_right").agg(
        *[_latest(F.col("value"), ok & (f == code)).alias(f"_f{code}") for code in (24, 22, 27, 28, 29, 30, VOLUME)])
    call = F.col("_right").isin("C", "CALL")
    put = F.col("_right").isin("P", "PUT")
    oi = F.coalesce(F.when(call, F.col("_f27")).when(put, F.col("_f28")), F.col("_f22"))
    vol = F.coalesce(F.when(call, F.col("_f29")).when(put, F.col("_f30")), F.col(f"_f{VOLUME}"))
    return g.select("con_id", F.bround("_f24", 2).alias("implied_vol"), oi.alias("open_interest"), vol.alias("volume"))


GREEKS = ["imp_vol", "pv_dividend", "delta", "gamma", "vega", "theta", "opt_price"]


def option_greeks(option_updates: DataFrame) -> DataFrame:
    """Blend the latest bid, ask and last model values: the larger of last and the bid-ask
    mean when both sides are non-zero, else last. ``und_price`` is the latest row's.
    Values of 1e9 or more mean "not computed" and count as null, the underlying price too."""
    f = F.col("field")
    cleaned = option_updates.select("con_id", "ts", "seq", "field",
                                    *[F.when(F.col(m) < NOT_COMPUTED, F.col(m)).alias(m) for m in [*GREEKS, "und_price"]])
    row = F.struct(*GREEKS)
    g = cleaned.groupBy("con_id").agg(
        _latest(row, f == 10).alias("_bid"), _latest(row, f == 11).alias("_ask"), _latest(row, f == 12).alias("_last"),
        F.max_by(F.col("und_price"), F.struct("ts", "seq")).alias("und_price"))
    cols = []
    for m in GREEKS:
        b, a, last = F.col(f"_bid.{m}"), F.col(f"_ask.{m}"), F.col(f"_last.{m}")
        both = b.isNotNull() & a.isNotNull() & (b != 0) & (a != 0)
        cols.append(F.when(both, F.greatest(last, (b + a) / 2)).otherwise(last).alias(m))
    return g.select("con_id", *cols, "und_price")


def option_board(instruments: DataFrame, ticks: DataFrame, option_updates: DataFrame) -> DataFrame:
    """Calls and puts side by side per exchange, underlying, currency, expiry and strike.

    Each side holds the final quote and the blended implied volatility and delta of its contract;
    of several contracts for one side the lowest id counts. A side that is not listed is null.
    """
    right = F.upper(F.trim("option_right"))
    side = F.when(right.isin("C", "CALL"), "call").when(right.isin("P", "PUT"), "put")
    opts = instruments.filter(F.upper(F.trim("sec_type")) == "OPT").select(
        "con_id", "exchange", F.upper(F.trim("symbol")).alias("underlying"), "currency", "expiry", "strike", side.alias("side"))
    opts = opts.filter(F.col("side").isNotNull() & F.col("expiry").isNotNull() & F.col("strike").isNotNull())
    quoted = _quote_updates(ticks.filter(F.col("field").isin(BID, ASK)).join(opts.select("con_id").distinct(), "con_id", "left_semi"), instruments)
    quotes = quoted.groupBy("con_id").agg(_latest(F.col("_bid"), F.col("_bid").isNotNull()).alias("bid"),
                                          _latest(F.col("_ask"), F.col("_ask").isNotNull()).alias("ask"))
    values = ["con_id", "bid", "ask", "imp_vol", "delta"]
    rows = opts.join(quotes, "con_id", "left").join(option_greeks(option_updates).select("con_id", "imp_vol", "delta"), "con_id", "left")
    keys = ["exchange", "underlying", "currency", "expiry", "strike"]
    g = rows.groupBy(*keys).agg(*[F.min_by(F.struct(*values), F.when(F.col("side") == s, F.col("con_id"))).alias(s) for s in ("call", "put")])
    return g.select(*keys, *[F.col(f"{s}.{v}").alias(f"{s}_{v}") for s in ("call", "put") for v in values])


def hourly_print_bars(tape: DataFrame) -> DataFrame:
    """Hour bars per instrument from decoded prints: first and last by (ts, seq), max, min."""
    order = F.struct("ts", "seq")
    g = tape.groupBy("con_id", F.date_trunc("hour", "ts").alias("hour"))
    return g.agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", order).alias("close")).withColumnRenamed("hour", "ts")


def quote_spread_stats(changes: DataFrame) -> DataFrame:
    """Per instrument and hour, over quote snapshots holding both sides: how many, the
    mean, largest and smallest quoted spread (ask - bid) and the mean midpoint."""
    q = changes.filter(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    spread = F.col("ask") - F.col("bid")
    g = q.groupBy("con_id", F.date_trunc("hour", "ts").alias("hour"))
    return g.agg(F.count(F.lit(1)).alias("quotes"), F.avg(spread).alias("mean_spread"),
                 F.max(spread).alias("max_spread"), F.min(spread).alias("min_spread"),
                 F.avg((F.col("ask") + F.col("bid")) / 2).alias("mean_mid")).withColumnRenamed("hour", "ts")
