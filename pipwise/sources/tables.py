"""Readers for the recorded tables, each with an explicit schema.

Every reader takes the folder that holds the tables and returns the raw rows
with only the columns a job asks for, so the Parquet scan prunes columns and
receives the job's filters (see ``explain()``: ``ReadSchema``/``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


L, S, D, I, T, B = LongType(), StringType(), DoubleType(), IntegerType(), TimestampType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "tick_messages": _schema(("seq", L), ("con_id", L), ("ts", T), ("field", I), ("value", D), ("text", S),
                             ("can_auto_execute", B)),
    "depth_updates": _schema(("seq", L), ("con_id", L), ("ts", T), ("position", I), ("operation", I), ("side", I),
                             ("price", D), ("size", L)),
    "option_updates": _schema(("seq", L), ("con_id", L), ("ts", T), ("field", I), ("imp_vol", D), ("delta", D),
                              ("opt_price", D), ("pv_dividend", D), ("gamma", D), ("vega", D), ("theta", D),
                              ("und_price", D)),
    "hour_bars": _schema(("seq", L), ("symbol", S), ("bar_time", S), ("open", S), ("high", S), ("low", S),
                         ("close", S)),
    "minute_bars": _schema(("seq", L), ("symbol", S), ("bar_time", S), ("open", S), ("high", S), ("low", S),
                           ("close", S), ("vol", S)),
    "vendor_bars": _schema(("seq", L), ("req_id", L), ("symbol", S), ("date", S), ("open", D), ("high", D),
                           ("low", D), ("close", D), ("volume", L), ("count", L), ("wap", D)),
    "research_hours": _schema(("seq", L), ("symbol", S), ("ts", T), ("open", D), ("high", D), ("low", D), ("close", D), ("mid", D), ("avg", D),
                              ("spread", D)),
    "order_events": _schema(("seq", L), ("order_id", L), ("account", S), ("con_id", L), ("symbol", S), ("ts", T),
                            ("status", S), ("action", S), ("order_type", S), ("total_qty", L), ("filled", L),
                            ("remaining", L), ("avg_fill_price", D), ("limit_price", D), ("aux_price", D),
                            ("trail_percent", D), ("trigger_price", D), ("parent_id", L), ("reason", S)),
    "account_updates": _schema(("seq", L), ("account", S), ("ts", T), ("key", S), ("value", S), ("currency", S)),
    "portfolio_updates": _schema(("seq", L), ("account", S), ("con_id", L), ("symbol", S), ("ts", T),
                                 ("position", L), ("market_price", D), ("market_value", D), ("average_cost", D),
                                 ("unrealized_pnl", D), ("realized_pnl", D)),
    "instruments": _schema(("con_id", L), ("symbol", S), ("sec_type", S), ("exchange", S), ("currency", S),
                           ("expiry", S), ("strike", D), ("option_right", S), ("multiplier", S),
                           ("min_tick", DecimalType(12, 8)), ("listed_ts", T)),
    "symbol_config": _schema(("symbol", S), ("base", S), ("currency", S), ("sec_type", S), ("con_id", L),
                             ("active", S), ("position_size", L), ("initial_margin", D), ("maint_margin", D),
                             ("order_id_prefix", L), ("params_path", S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One recorded table, typed by its declared schema, optionally pruned to ``columns``."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
